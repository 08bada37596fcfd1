"""Batch SQL equivalents of the streaming jobs' final tables, computed over the full input."""

from hashmark.plans.tables_sql import PLAYS_WITH_SIDE_SIGN, WEEKLY

SEASON_TOTALS = """
SELECT season, count(*) AS stored_rows, count(DISTINCT game_id) AS stored_games,
    coalesce(sum(yards_gained), 0)::BIGINT AS yards, max(landed_at) AS last_landed_at
FROM pbp GROUP BY season
"""

LIVE_GAMES = f"""
SELECT game_id, count(*) OVER (PARTITION BY game_id) AS n_rows, play_id, landed_at, game_seconds_remaining,
    s * score_differential AS home_lead, home_lead - spread_line AS home_cover_margin
FROM {PLAYS_WITH_SIDE_SIGN} WHERE score_differential IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY game_id ORDER BY play_id DESC, landed_at DESC, home_lead DESC, home_cover_margin DESC NULLS LAST,
        game_seconds_remaining DESC NULLS LAST
) = 1
"""

FANTASY_VARIANCE = f"""
SELECT player_id, season, count(completions) AS n_weeks, n_weeks > 10 AS is_qualified,
    avg(fantasy_points) AS fantasy_points_mean, stddev_samp(fantasy_points) AS fantasy_points_std,
    avg(fantasy_points_ppr) AS fantasy_points_ppr_mean, stddev_samp(fantasy_points_ppr) AS fantasy_points_ppr_std
FROM {WEEKLY} GROUP BY player_id, season
"""
