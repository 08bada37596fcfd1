"""Reference SQL for the export jobs."""

from hashmark.plans.tables_sql import PLAYS, WEEKLY

_PLAY_STRING_COLUMNS = """
    game_id season_type start_time home_team away_team location roof surface weather posteam posteam_type defteam
    play_type game_half side_of_field yrdln play_desc
"""
_WEEKLY_STRING_COLUMNS = "player_id player_name player_display_name position_group headshot_url recent_team season_type"
_PREVIEW_COLUMNS = ("game_id", "play_id", "landed_at", "play_type", "posteam")


def _empty_to_null(columns: str) -> str:
    return (
        "* REPLACE ("
        + ", ".join(f"nullif({name}, '') AS {name}" for name in columns.split())
        + ")"
    )


EXPORTED_PLAYS = f"SELECT {_empty_to_null(_PLAY_STRING_COLUMNS)} FROM {PLAYS}"
EXPORTED_QB_WEEKS = f"SELECT {_empty_to_null(_WEEKLY_STRING_COLUMNS)} FROM {WEEKLY} WHERE season = 2022 AND position = 'QB'"

PREVIEW_PLAYS = f"""
WITH placed AS (
    SELECT row_number() OVER (ORDER BY {", ".join(f"{name} NULLS FIRST" for name in _PREVIEW_COLUMNS)}) AS n,
        greatest(count(*) OVER () - 5, 0) AS skipped, {", ".join(_PREVIEW_COLUMNS)}
    FROM pbp
)
SELECT 'head' AS which_end, n::INT AS place, * EXCLUDE (n, skipped) FROM placed WHERE n <= 5
UNION ALL SELECT 'tail', (n - skipped)::INT, * EXCLUDE (n, skipped) FROM placed WHERE n > skipped
"""

SORT_PLAYS_BY_CLOCK = """
SELECT row_number() OVER (ORDER BY game_seconds_remaining DESC NULLS LAST, game_id, play_id) AS row_no,
    game_seconds_remaining, game_id, play_id
FROM pbp
"""
