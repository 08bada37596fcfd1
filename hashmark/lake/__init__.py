"""The bronze, silver and warehouse layers and their load strategies."""
