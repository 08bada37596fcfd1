"""The landed tables as the jobs see them, with NaN as null, for use in the other SQL modules."""


def _nan_to_null(table: str, columns: str) -> str:
    replaced = ", ".join(
        f"CASE WHEN NOT isnan({name}) THEN {name} END AS {name}"
        for name in columns.split()
    )
    return f"(SELECT * REPLACE ({replaced}) FROM {table})"


WEEKLY_STATS = """
    completions attempts passing_yards passing_tds interceptions sacks sack_yards sack_fumbles sack_fumbles_lost
    passing_air_yards passing_yards_after_catch passing_first_downs passing_epa passing_2pt_conversions pacr dakota
    carries rushing_yards rushing_tds rushing_fumbles rushing_fumbles_lost rushing_first_downs rushing_epa
    rushing_2pt_conversions receptions targets receiving_yards receiving_tds receiving_fumbles receiving_fumbles_lost
    receiving_air_yards receiving_yards_after_catch receiving_first_downs receiving_epa receiving_2pt_conversions racr
    target_share air_yards_share wopr special_teams_tds fantasy_points fantasy_points_ppr
""".split()

PLAYS = _nan_to_null("pbp", "spread_line total_line temp wind vegas_wp")
STATES = _nan_to_null("game_states", "away_spread")
WIN_TOTALS = _nan_to_null("win_totals", "line")
PROJECTIONS = _nan_to_null("projections", "site_proj points")
WEEKLY = _nan_to_null("player_weekly", " ".join(WEEKLY_STATS))

# The plays that have an offense, with s = 1 for the home side and -1 for the away side.
PLAYS_WITH_SIDE_SIGN = f"(SELECT *, if(posteam_type = 'home', 1, -1) AS s FROM {PLAYS} WHERE posteam_type IN ('home', 'away'))"

IN_ALL_SEASONS = "season BETWEEN 1999 AND 2022"
DECIMAL_PATTERN = r"'[+-]?[0-9]+(\.[0-9]+)?'"

# The exact figures of a numeric column called v.
NUMERIC_STATS = """
    avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min_value, quantile_cont(v, 0.25) AS p25,
    quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max_value
"""
