"""SQL equivalents of the player jobs."""

from hashmark.football.players import VARIANCE_STATS
from hashmark.plans.tables_sql import WEEKLY

_MEAN_STD_AGGREGATES = ", ".join(
    f"avg({stat}) AS {stat}_mean, stddev_samp({stat}) AS {stat}_std"
    for stat in VARIANCE_STATS
)

PLAYER_STAT_VARIANCE = f"""
SELECT player_display_name, season, {_MEAN_STD_AGGREGATES},
    CASE WHEN count(completions) > 10 THEN count(completions)::DOUBLE END AS count_mean, 0 * count_mean AS count_std
FROM {WEEKLY} WHERE season BETWEEN 2018 AND 2022 AND player_display_name IS NOT NULL
GROUP BY player_display_name, season
"""

QUALIFIED_PLAYER_VARIANCE = f"""
SELECT player_id, season, count(completions) AS n_weeks, {_MEAN_STD_AGGREGATES}
FROM {WEEKLY} GROUP BY player_id, season HAVING n_weeks > 10
"""

_SUMS = "coalesce(sum(COLUMNS('^(targets|attempts|receiving_.*|passing_.*|fantasy_points_ppr)$')), 0)"

SEASON_TEAM_SHARES = f"""
WITH used AS (SELECT * FROM {WEEKLY} WHERE season_type = 'REG' AND recent_team IS NOT NULL),
p AS (SELECT player_id, season, {_SUMS} FROM used GROUP BY player_id, season),
t AS (
    SELECT weeks.player_id, season, {_SUMS}
    FROM (SELECT DISTINCT player_id, recent_team, season, week FROM used) weeks
    JOIN used USING (recent_team, season, week) GROUP BY weeks.player_id, season
)
SELECT player_id, season,
    p.targets / nullif(t.attempts, 0) AS tgt_sh,
    p.receiving_air_yards / nullif(t.passing_air_yards, 0) AS ay_sh,
    p.receiving_yards_after_catch / nullif(t.passing_yards_after_catch, 0) AS yac_sh,
    1.5 * tgt_sh + 0.8 * ay_sh AS wopr_y,
    p.receiving_yards / nullif(t.passing_yards, 0) AS ry_sh,
    p.receiving_tds / nullif(t.passing_tds, 0) AS rtd_sh,
    p.receiving_first_downs / nullif(t.passing_first_downs, 0) AS rfd_sh,
    (p.receiving_tds + p.receiving_first_downs) / nullif(t.passing_tds + t.passing_first_downs, 0) AS rtdfd_sh,
    (ry_sh + rtd_sh) / 2 AS dom,
    0.8 * ry_sh + 0.2 * rtd_sh AS w8dom,
    p.receiving_yards / nullif(t.attempts, 0) AS yptmpa,
    p.fantasy_points_ppr / nullif(t.fantasy_points_ppr, 0) AS ppr_sh
FROM p JOIN t USING (player_id, season)
"""

WEEKS_WITH_QUALIFIED_COUNTS = f"""
SELECT player_display_name, season, player_id, week, {", ".join(VARIANCE_STATS)},
    if(player_display_name IS NOT NULL AND count(completions) OVER w > 10, count(completions) OVER w, NULL) AS n_weeks
FROM {WEEKLY} WINDOW w AS (PARTITION BY player_display_name, season)
"""
