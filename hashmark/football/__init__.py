"""DataFrame transformations for football plays, teams, players, props and drafts."""
