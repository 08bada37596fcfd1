"""SQL equivalents of the prop jobs.

SQL cannot parse HTML, so these queries read a ``raw_quotes`` table containing the output of ``extract_props``.
"""

from hashmark.football.props import PROP_STATS
from hashmark.plans.tables_sql import DECIMAL_PATTERN, WEEKLY

_SIDES = ("over", "under")
_KNOWN_STAT = f"stat IN {tuple(PROP_STATS)}"


def _qualify_latest(keys: str) -> str:
    return f"QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY (captured_at, page_id, player_no) DESC) = 1"


def _cleaned_columns(side: str) -> str:
    line_expr = f"replace(replace({side}_line, 'Over ', ''), 'Under ', '')"
    return f"{line_expr} AS {side}_line, replace({side}_odds, chr(8722), '-') AS {side}_odds"


def _numeric_columns(side: str) -> str:
    return f"""
    CASE WHEN regexp_full_match(q.{side}_line, {DECIMAL_PATTERN}) THEN q.{side}_line::DOUBLE END AS {side}_line,
    CASE WHEN regexp_full_match(q.{side}_odds, '[+-]?[0-9]{{1,9}}') THEN q.{side}_odds::INT END AS {side}_odds"""


def _wide_columns(stat: str) -> str:
    sources = {
        f"{side}_{suffix}": f"{side}_{suffix}"
        for side in _SIDES
        for suffix in ("line", "odds")
    }
    sources["timestamp"] = "captured_at"
    return ", ".join(
        f"max({source}) FILTER (stat = '{stat}') AS {stat}_{name}"
        for name, source in sources.items()
    )


_CLEANED_QUOTES = (
    f"(SELECT * REPLACE ({', '.join(map(_cleaned_columns, _SIDES))}) FROM raw_quotes)"
)
_N_PRICES = " + ".join(
    f"({side}_{suffix} IS NOT NULL)::INT"
    for side in _SIDES
    for suffix in ("line", "odds")
)

PLAYER_PROPS_WIDE = f"""
SELECT player_name, {", ".join(map(_wide_columns, PROP_STATS))}
FROM (FROM {_CLEANED_QUOTES} WHERE {_KNOWN_STAT} {_qualify_latest("player_name, stat")}) GROUP BY player_name
"""

EXPORT_REC_YARDS_PROPS = """
SELECT url, page_id, player_no, player_name, over_line, over_odds, under_line, under_odds
FROM raw_quotes JOIN (
    SELECT url, page_id FROM prop_pages WHERE suffix(url, '=rec-yards')
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY captured_at DESC, page_id DESC) = 1
) USING (page_id)
"""

CLEAN_PROP_LINES = f"""
SELECT * EXCLUDE (n_texts), n_texts - ({_N_PRICES}) AS unreadable
FROM (
    SELECT page_id, player_no, stat, player_name, captured_at, {_N_PRICES} AS n_texts, {",".join(map(_numeric_columns, _SIDES))}
    FROM {_CLEANED_QUOTES} q
)
"""

_PRICED_QUOTES = f"""(
    SELECT *, captured_at::DATE AS capture_date, year(captured_at)::INT AS season
    FROM ({CLEAN_PROP_LINES}) WHERE over_line IS NOT NULL
)"""

PROP_LINE_MOVEMENT = f"""
SELECT *, lag(line) OVER series AS previous_line, line - lag(line) OVER series AS day_change,
    line - first(line) OVER series AS total_change
FROM (
    SELECT player_name, stat, capture_date, over_line AS line,
        count(*) OVER (PARTITION BY player_name, stat, capture_date) AS n_quotes
    FROM {_PRICED_QUOTES} {_qualify_latest("player_name, stat, capture_date")}
) WINDOW series AS (PARTITION BY player_name, stat ORDER BY capture_date)
"""

_LINES_AND_WEEKS = f"""
WITH lines AS (
    SELECT player_name, stat, season, over_line AS line
    FROM {_PRICED_QUOTES} WHERE {_KNOWN_STAT} {_qualify_latest("player_name, stat, season")}
), weeks AS (
    SELECT player_id, player_display_name AS player_name, season, season_type,
        unnest({list(PROP_STATS)}) AS stat, unnest([{", ".join(PROP_STATS.values())}]) AS v
    FROM {WEEKLY}
)"""

SETTLE_PLAYER_PROPS = f"""
{_LINES_AND_WEEKS}
SELECT player_name, stat, season, line, count(DISTINCT player_id) AS n_players,
    if(n_players = 1, coalesce(sum(v), 0), NULL) AS actual,
    CASE WHEN n_players = 0 THEN 'unmatched' WHEN n_players > 1 THEN 'ambiguous' WHEN actual > line THEN 'over'
        WHEN actual < line THEN 'under' ELSE 'push' END AS outcome
FROM lines LEFT JOIN (FROM weeks WHERE season_type = 'REG') USING (player_name, stat, season)
GROUP BY player_name, stat, season, line
"""

PROPS_AGAINST_VARIANCE = f"""
{_LINES_AND_WEEKS}, history AS (
    SELECT player_name, stat, season AS history_season, count(v) AS n_weeks, avg(v) AS weekly_mean,
        stddev_samp(v) AS weekly_std
    FROM weeks GROUP BY ALL HAVING n_weeks > 10
)
SELECT l.*, history_season, n_weeks, weekly_mean, weekly_std,
    (line - 17 * weekly_mean) / nullif(sqrt(17) * weekly_std, 0) AS line_z
FROM lines l ASOF LEFT JOIN history h ON l.player_name = h.player_name AND l.stat = h.stat AND season > history_season
"""

PROP_FAIR_ODDS = f"""
WITH newest AS (
    SELECT * REPLACE (
        if(over_odds = 'EVEN', '100', over_odds) AS over_odds, if(under_odds = 'EVEN', '100', under_odds) AS under_odds
    )
    FROM {_CLEANED_QUOTES} {_qualify_latest("player_name, stat")}
), chances AS (
    SELECT *, if(over_odds < 0, -over_odds, 100) / (abs(over_odds) + 100) AS over_chance,
        CASE WHEN over_line = under_line AND abs(over_odds) >= 100 AND abs(under_odds) >= 100
            THEN over_chance + if(under_odds < 0, -under_odds, 100) / (abs(under_odds) + 100) END AS both_chances
    FROM (SELECT player_name, stat, captured_at, {",".join(map(_numeric_columns, _SIDES))} FROM newest q)
)
SELECT player_name, stat, captured_at, over_line AS line, over_odds, under_odds,
    over_chance / both_chances AS over_prob, both_chances - 1 AS margin
FROM chances
"""

LATEST_PROPS = f"""
SELECT player_name, stat, count(*) OVER (PARTITION BY player_name, stat) AS n_quotes, page_id, captured_at,
    over_line, over_odds, under_line, under_odds
FROM ({CLEAN_PROP_LINES}) {_qualify_latest("player_name, stat")}
"""
