"""SQL equivalents of the team jobs."""

from hashmark.plans.tables_sql import DECIMAL_PATTERN, NUMERIC_STATS, PLAYS, WIN_TOTALS

TEAM_SPREAD_RECORDS = f"""
WITH games AS (
    SELECT DISTINCT game_id, season, home_team, away_team, result, spread_line
    FROM {PLAYS} WHERE result + spread_line IS NOT NULL
), sides AS (
    SELECT season, home_team AS team, result - spread_line AS margin FROM games
    UNION ALL SELECT season, away_team, spread_line - result FROM games
)
SELECT season, team, count(*) AS games, count(*) FILTER (margin > 0) AS covers, count(*) FILTER (margin < 0) AS misses,
    count(*) FILTER (margin = 0) AS pushes, covers / nullif(covers + misses, 0) AS cover_rate,
    avg(margin) AS mean_margin
FROM sides GROUP BY season, team
"""

PLAYS_WITH_TEAM_CONTEXT = f"""
WITH games AS (
    SELECT DISTINCT game_id, season, week, home_team, away_team, result FROM pbp WHERE result IS NOT NULL
), sides AS (
    SELECT season, week, home_team AS team, result AS margin FROM games
    UNION ALL SELECT season, week, away_team, -result FROM games
), records AS (
    SELECT w.season, w.week, w.posteam, count(*) FILTER (margin > 0) AS wins_before,
        count(*) FILTER (margin < 0) AS losses_before, count(*) FILTER (margin = 0) AS ties_before
    FROM (SELECT DISTINCT season, week, posteam FROM pbp) w
    LEFT JOIN sides ON sides.season = w.season AND sides.team = w.posteam AND sides.week < w.week
    GROUP BY ALL
), totals AS (
    SELECT season, team AS posteam, max(line) AS preseason_win_total FROM {WIN_TOTALS} GROUP BY ALL
)
SELECT game_id, play_id, season, week, posteam, wins_before, losses_before, ties_before, preseason_win_total
FROM pbp LEFT JOIN records USING (season, week, posteam) LEFT JOIN totals USING (season, posteam)
"""

RECONCILE_SPREAD_LINES = f"""
WITH quotes AS (
    SELECT game_id, min(quote) AS quote_min, max(quote) AS quote_max
    FROM (
        SELECT game_id, CASE WHEN regexp_full_match(line, {DECIMAL_PATTERN}) THEN line::DOUBLE END
            * CASE side WHEN home_team THEN -1 WHEN away_team THEN 1 END + 0 AS quote
        FROM sc_lines
    ) GROUP BY game_id
), spreads AS (
    SELECT game_id, min(spread_line) AS spread_min, max(spread_line) AS spread_max FROM {PLAYS} GROUP BY game_id
)
SELECT game_id, if(COLUMNS('_m') = 0, 0, COLUMNS('_m')),
    CASE WHEN quote_min IS NULL AND spread_min IS NULL THEN 'neither'
        WHEN quote_min IS NULL THEN 'no_quote'
        WHEN spread_min IS NULL THEN 'no_spread'
        WHEN quote_min = quote_max AND quote_max = spread_min AND spread_min = spread_max THEN 'match'
        ELSE 'differs' END AS status
FROM quotes FULL JOIN spreads USING (game_id)
"""

WEATHER_FEATURES = f"""
SELECT game_id, weather, temp, if(regexp_matches(weather, '[Rr][Aa][Ii][Nn]'), 1, 0) AS is_rain,
    CASE WHEN temp IS NOT NULL THEN
        1 + 10 * (rank() OVER (ORDER BY temp NULLS LAST) - 1) // count(temp) OVER ()
    END::INT AS temp_decile
FROM (SELECT DISTINCT game_id, weather, temp FROM {PLAYS})
"""

PROFILE_TEAM_OFFENSE = f"""
WITH snaps AS (
    SELECT *, yards_gained::DOUBLE AS v FROM pbp WHERE posteam IS NOT NULL AND down + yards_gained IS NOT NULL
), yards AS (
    SELECT posteam, count(*) AS n_plays, count(DISTINCT game_id) AS n_games, {NUMERIC_STATS}
    FROM snaps GROUP BY posteam
), play_types AS (
    SELECT posteam, first(play_type ORDER BY n DESC, play_type) AS top_play_type
    FROM (SELECT posteam, play_type, count(*) AS n FROM snaps WHERE play_type IS NOT NULL GROUP BY ALL) GROUP BY posteam
)
SELECT * EXCLUDE (min_value, max_value) FROM yards LEFT JOIN play_types USING (posteam)
"""

SETTLE_WIN_TOTALS = f"""
WITH games AS (
    SELECT DISTINCT ON (game_id) season, home_team, away_team, result FROM pbp WHERE season_type = 'REG'
    ORDER BY (result IS NOT NULL, landed_at, season, home_team, away_team, result) DESC
), sides AS (
    SELECT season, home_team AS team, result AS margin FROM games UNION ALL SELECT season, away_team, -result FROM games
), records AS (
    SELECT season, team, count(margin) AS played, count(*) FILTER (margin > 0) AS won,
        greatest(if(season < 2021, 16, 17), count(*)) - played AS games_left
    FROM sides GROUP BY season, team
), totals AS (
    SELECT season, team, max(line) AS line FROM {WIN_TOTALS} WHERE line IS NOT NULL GROUP BY ALL
)
SELECT season, team, line AS preseason_win_total, coalesce(played, 0) AS games, coalesce(won, 0) AS wins, games_left,
    CASE WHEN won IS NULL THEN 'unmatched' WHEN won > line THEN 'over' WHEN won + games_left < line THEN 'under'
        WHEN games_left = 0 THEN 'push' ELSE 'open' END AS outcome
FROM totals LEFT JOIN records USING (season, team)
"""
