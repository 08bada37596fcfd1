"""SQL equivalents of the data lake jobs."""

from hashmark.football.players import DESCRIPTIVE_COLUMNS
from hashmark.plans.tables_sql import (
    DECIMAL_PATTERN,
    IN_ALL_SEASONS,
    NUMERIC_STATS,
    PLAYS,
    WEEKLY,
    WEEKLY_STATS,
    WIN_TOTALS,
)
from hashmark.sources.schemas import GRAINS

_INTEGER_STATS = """
    completions attempts passing_tds sack_fumbles sack_fumbles_lost passing_2pt_conversions carries rushing_tds
    rushing_2pt_conversions receptions targets receiving_tds receiving_2pt_conversions
""".split()


def _season_sum(stat: str) -> str:
    sum_expr = (
        f"coalesce(sum({stat}), 0)::{'BIGINT' if stat in _INTEGER_STATS else 'DOUBLE'}"
    )
    return f"{sum_expr} AS {'wopr_x' if stat == 'wopr' else stat}"


LOAD_PLAYER_SEASONAL = f"""
SELECT player_id, season, season_type,
    {", ".join(f"max({name}) FILTER (is_last_week) AS {name}" for name in DESCRIPTIVE_COLUMNS)},
    {", ".join(map(_season_sum, WEEKLY_STATS))}, count(*) AS games
FROM (
    SELECT *, week = max(week) OVER (PARTITION BY player_id, season, season_type) AS is_last_week
    FROM {WEEKLY} WHERE {IN_ALL_SEASONS}
) GROUP BY player_id, season, season_type
"""

LOAD_ROSTERS = f"""
WITH cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM rosters WHERE {IN_ALL_SEASONS})
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), kinds AS (
    SELECT column_name, CASE
        WHEN column_name IN ('season', 'week', 'entry_year', 'rookie_year') THEN 'number'
        WHEN suffix(column_name, '_id') OR count(cell) = 0 THEN 'text'
        WHEN count(cell) = count(*) FILTER (try_cast(cell AS DATE)::VARCHAR = cell AND len(cell) = 10) THEN 'date'
        WHEN bool_and(regexp_full_match(cell, {DECIMAL_PATTERN})) THEN 'number'
        ELSE 'text' END AS kind
    FROM cells GROUP BY column_name
)
SELECT column_name, kind, count(*) AS n_rows, count(cell) AS non_null, {NUMERIC_STATS}
FROM (SELECT *, CASE WHEN kind = 'number' THEN cell::DOUBLE END AS v FROM cells JOIN kinds USING (column_name))
GROUP BY ALL
"""


def _split_numeric_and_text(name: str) -> str:
    is_numeric = f"bool_and(regexp_full_match({name}, {DECIMAL_PATTERN})) OVER ()"
    return f"if({is_numeric}, {name}::DOUBLE, NULL) AS {name}_number, if({is_numeric}, NULL, {name}) AS {name}_text"


LOAD_SC_LINES = f"SELECT * EXCLUDE (line), {_split_numeric_and_text('line')} FROM sc_lines WHERE {IN_ALL_SEASONS}"

LOAD_WIN_TOTALS = f"""
SELECT team, season, line, {_split_numeric_and_text("over_odds")}, {_split_numeric_and_text("under_odds")}
FROM {WIN_TOTALS} WHERE {IN_ALL_SEASONS}
"""

BUILD_SILVER_PLAYS = f"""
SELECT * EXCLUDE (game_date, yards_gained, vegas_wp, play_desc, landed_at) FROM {PLAYS} WHERE {IN_ALL_SEASONS}
"""


def _grain_audit(dataset: str) -> str:
    source = {"pbp": PLAYS, "player_weekly": WEEKLY, "win_totals": WIN_TOTALS}.get(
        dataset, dataset
    )
    keys = ", ".join(GRAINS[dataset])
    return f"""
SELECT '{dataset}' AS dataset, coalesce(sum(n), 0)::BIGINT AS n_rows,
    coalesce(sum(n) FILTER (NOT is_key), 0)::BIGINT AS null_key_rows, count(*) FILTER (is_key) AS n_keys,
    count(*) FILTER (is_key AND n > 1) AS repeated_keys, count(*) FILTER (is_key AND versions > 1) AS conflicting_keys
FROM (
    SELECT {" AND ".join(f"{key} IS NOT NULL" for key in GRAINS[dataset])} AS is_key, sum(copies) AS n,
        count(*) AS versions
    FROM (SELECT *, count(*) AS copies FROM {source} GROUP BY ALL) GROUP BY {keys}
)"""


AUDIT_TABLE_GRAINS = " UNION ALL ".join(map(_grain_audit, GRAINS))
