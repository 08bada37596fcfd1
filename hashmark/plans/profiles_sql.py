"""SQL equivalents of the profiling jobs."""

from hashmark.plans.tables_sql import NUMERIC_STATS, PLAYS, WEEKLY, WEEKLY_STATS

_PLAY_STRING_COLUMNS = """
    season_type start_time home_team away_team location roof surface weather posteam posteam_type defteam
    side_of_field yrdln
""".split()
_PLAY_NUMERIC_COLUMNS = """
    season week home_score away_score result total spread_line total_line div_game temp wind qtr half_seconds_remaining
    game_seconds_remaining down ydstogo goal_to_go yardline_100 score_differential home_timeouts_remaining
    away_timeouts_remaining away_beat_spread home_beat_spread
""".split()


def _numeric_profile(name: str) -> str:
    subquery = f"(SELECT {name}::DOUBLE AS v FROM used)"
    return f"SELECT '{name}' AS column_name, count(v) AS non_null, {NUMERIC_STATS} FROM {subquery}"


def _text_profile(name: str) -> str:
    return f"""
SELECT '{name}' AS column_name, coalesce(sum(n), 0)::BIGINT AS non_null, count(*) AS n_unique,
    first(v ORDER BY n DESC, v) AS top_value, max(n) AS top_freq
FROM (SELECT {name} AS v, count(*) AS n FROM used WHERE v IS NOT NULL GROUP BY v)"""


PROFILE_WEEKLY_STATS = f"""
WITH used AS {WEEKLY}
{" UNION ALL ".join(map(_numeric_profile, ["season", "week", *WEEKLY_STATS]))}
"""

PROFILE_PLAYS = f"""
WITH used AS (
    SELECT *, if(result > spread_line, 1, 0) AS away_beat_spread, if(spread_line > result, 1, 0) AS home_beat_spread
    FROM {PLAYS} WHERE season_type = 'REG'
)
{" UNION ALL BY NAME ".join([*map(_text_profile, _PLAY_STRING_COLUMNS), *map(_numeric_profile, _PLAY_NUMERIC_COLUMNS)])}
"""

WIND_COVERAGE = f"""
SELECT season, count(*) AS n_plays FROM {PLAYS} WHERE season_type = 'REG' AND wind IS NOT NULL GROUP BY season
"""

PROFILE_PLAY_INDICATORS = """
WITH used AS (SELECT 'down_' || down AS down_str, location, surface, roof FROM pbp WHERE season_type = 'REG'),
counts AS (
    SELECT name, category, count(*) AS n, (SELECT count(*) FROM used) AS n_rows
    FROM used UNPIVOT (category FOR name IN (COLUMNS(*))) GROUP BY name, category
    QUALIFY category > min(category) OVER (PARTITION BY name)
)
SELECT concat(name, '_', category, '#' || nullif(spelling, 1)) AS column_name, n_rows AS non_null, n / n_rows AS mean,
    sqrt(n * (1 - mean) / (n_rows - 1)) AS std
FROM (SELECT *, row_number() OVER (PARTITION BY name, lower(category) ORDER BY category) AS spelling FROM counts)
"""
