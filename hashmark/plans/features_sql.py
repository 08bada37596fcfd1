"""Reference SQL for the feature jobs."""

from hashmark.plans.tables_sql import PLAYS, PLAYS_WITH_SIDE_SIGN, STATES

_DECAY = "exp(-4 * (3600 - game_seconds_remaining) / 3600)"
_THREE_WAY_LABEL = (
    "CASE sign(s * (result - spread_line)) WHEN 1 THEN 1 WHEN -1 THEN 0 ELSE 2 END"
)


def _model_frame_query(label_expr: str, extra_features: str = "") -> str:
    return f"""
SELECT game_id, play_id, season, {label_expr} AS cover_result,
    s * spread_line * {_DECAY} AS spread_time, score_differential, score_differential / {_DECAY} AS diff_time_ratio,
    if(s = 1, 1, 0) AS posteam_is_home, half_seconds_remaining, game_seconds_remaining, down, ydstogo, yardline_100,
    posteam_timeouts_remaining, defteam_timeouts_remaining,
    if(game_half = 'Half1' AND posteam_type IS DISTINCT FROM receiver, 1, 0) AS receive_2h_ko,
    if(play_type = 'extra_point', 1, 0) AS is_pat,
    score_differential - s * spread_line AS spread_line_differential {extra_features}
FROM {PLAYS_WITH_SIDE_SIGN} LEFT JOIN (
    SELECT game_id, posteam_type AS receiver FROM pbp WHERE play_type = 'kickoff'
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY play_id, posteam_type NULLS LAST) = 1
) USING (game_id)
WHERE spread_line + score_differential + half_seconds_remaining + game_seconds_remaining + down + ydstogo
    + yardline_100 + posteam_timeouts_remaining + defteam_timeouts_remaining IS NOT NULL
"""


COVER_MODEL_FRAME = _model_frame_query("if(s * (result - spread_line) > 0, 1, 0)")
COVER_MODEL_FRAME_3WAY = _model_frame_query(
    _THREE_WAY_LABEL, ", if(spread_line % 1 = 0, 0, 1) AS is_half_point_spread"
)

GAME_STATE_FEATURES = f"""
WITH states AS (
    SELECT DISTINCT *, if(posteam = home_team, 1, -1) AS s,
        CASE WHEN regexp_full_match(clock_time, ' *[0-9][0-9]?:[0-9][0-9]? *') THEN
            (4 - qtr) * 900 + 60 * split_part(clock_time, ':', 1)::INT + split_part(clock_time, ':', 2)::INT
        END AS game_seconds_remaining
    FROM {STATES}
)
SELECT state_id, s * away_spread * {_DECAY} AS spread_time, s * (home_score - away_score) AS score_differential,
    score_differential / {_DECAY} AS diff_time_ratio, if(s = 1, 1, 0) AS posteam_is_home,
    game_seconds_remaining - if(qtr < 3, 1800, 0) AS half_seconds_remaining, game_seconds_remaining,
    down, ydstogo, yardline_100,
    if(s = 1, home_timeouts_remaining, away_timeouts_remaining) AS posteam_timeouts_remaining,
    if(s = 1, away_timeouts_remaining, home_timeouts_remaining) AS defteam_timeouts_remaining,
    receive_2h_ko, is_pat, score_differential - s * away_spread AS spread_line_differential,
    if(away_spread = floor(away_spread), 0, 1) AS is_half_point_spread
FROM states
"""

SPREAD_OUTCOME_FLAGS = f"""
SELECT game_id, play_id, if(posteam = away_team, 1, 0) AS away_team_on_offense,
    if(result > spread_line, 1, 0) AS away_beat_spread, if(spread_line > result, 1, 0) AS home_beat_spread,
    result + spread_line > 0 AS beat_spread, result + total AS over_under
FROM {PLAYS} WHERE season_type = 'REG'
"""

COVER_LABEL_COUNTS = f"""
SELECT cover_result, ['defteam_covers', 'posteam_covers', 'push'][cover_result + 1] AS label_name, n_plays,
    row_number() OVER (ORDER BY n_plays DESC, cover_result)::INT AS place
FROM (SELECT {_THREE_WAY_LABEL} AS cover_result, count(*) AS n_plays FROM {PLAYS_WITH_SIDE_SIGN} GROUP BY ALL)
"""

COVER_RATE_BY_STATE = f"""
SELECT season, posteam_is_home, spread_line_differential > 0 AS ahead_of_spread,
    count(*) AS n_plays, count(DISTINCT game_id) AS n_games, avg(cover_result) AS cover_rate
FROM ({COVER_MODEL_FRAME}) GROUP BY ALL
"""

JOIN_CONTEXT_BY_CLOCK = """
SELECT l.game_id, l.season, l.game_seconds_remaining, l.play_id, r.play_id AS context_play_id,
    r.away_team, r.home_team, r.away_score, r.home_score, r.posteam
FROM pbp l LEFT JOIN pbp r USING (game_id, season, game_seconds_remaining)
WHERE l.down IS NOT NULL
"""

SEASON_OF_GAME_DATE = """
SELECT game_date, legacy_season, calendar_season, count(*) AS n_plays,
    count(*) FILTER (season <> legacy_season) AS legacy_misses,
    count(*) FILTER (season <> calendar_season) AS calendar_misses
FROM (
    SELECT *, (year(game_date) - if(month(game_date) <= 9, 0, 1))::INT AS legacy_season,
        (year(game_date) - if(month(game_date) >= 9, 0, 1))::INT AS calendar_season
    FROM pbp WHERE game_date IS NOT NULL
) GROUP BY ALL
"""
