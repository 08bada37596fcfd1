"""Reference SQL for the fantasy jobs."""

from hashmark.plans.tables_sql import PROJECTIONS


def _draft_ctes(qb_bonus: int = 0) -> str:
    return f"""
WITH sheet AS (SELECT * REPLACE (points + if(position = 'QB', {qb_bonus}, 0) AS points) FROM {PROJECTIONS}),
listed AS (SELECT * FROM sheet QUALIFY row_number() OVER (PARTITION BY player ORDER BY input_order) = 1),
picks AS (SELECT DISTINCT draft_id, team, player FROM draft_log),
teams AS (
    SELECT draft_id, team, round(coalesce(sum(points), 0), 6) AS team_points, count(player) AS n_players
    FROM picks LEFT JOIN listed USING (player) GROUP BY ALL
), best AS (
    SELECT *, count(*) OVER (PARTITION BY draft_id) AS n_teams FROM teams
    QUALIFY row_number() OVER (PARTITION BY draft_id ORDER BY team_points DESC, team) = 1
), standings AS (
    SELECT player, count(DISTINCT picks.draft_id) AS drafts, count(best.n_teams) AS wins,
        row_number() OVER (ORDER BY count(best.n_teams) DESC, input_order) AS overall_rank
    FROM listed LEFT JOIN picks USING (player) LEFT JOIN best USING (draft_id, team) GROUP BY player, input_order
)"""


def _rankings_query(qb_bonus: int = 0) -> str:
    return f"""
{_draft_ctes(qb_bonus)}, levels AS (
    SELECT position, points AS level FROM sheet WHERE points IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY position ORDER BY points DESC)
        = CASE position WHEN 'QB' THEN 12 WHEN 'RB' THEN 36 WHEN 'WR' THEN 48 WHEN 'TE' THEN 12 END
)
SELECT input_order, player, position, points, points - level AS vorp, overall_rank,
    CASE WHEN position IS NOT NULL AND points IS NOT NULL THEN
        rank() OVER (PARTITION BY position ORDER BY points DESC NULLS LAST)
        + (count(*) OVER (PARTITION BY position, points) - 1) / 2
    END AS position_rank
FROM sheet JOIN standings USING (player) LEFT JOIN levels USING (position)
"""


BEST_TEAM_PER_DRAFT = f"{_draft_ctes()} SELECT * FROM best"
WINNER_APPEARANCES = f"{_draft_ctes()} SELECT player, drafts, wins, wins / nullif(drafts, 0) AS win_rate FROM standings"
DRAFT_WINS = f"{_draft_ctes()} SELECT player, wins, overall_rank FROM standings"
FANTASY_RANKINGS = _rankings_query()

FANTASY_RANKINGS_QB_BONUS = f"""
SELECT raised.*, plain.overall_rank - raised.overall_rank AS rank_gain
FROM ({_rankings_query(22)}) raised JOIN ({FANTASY_RANKINGS}) plain USING (input_order)
"""

AVERAGE_DRAFT_POSITIONS = f"""
SELECT player, position, vorp, count(*) AS drafts, avg(pick) AS mean_pick, min(pick) AS earliest_pick,
    max(pick) AS latest_pick
FROM (FROM ({FANTASY_RANKINGS}) QUALIFY row_number() OVER (PARTITION BY player ORDER BY input_order) = 1)
JOIN (SELECT player, draft_id, min(pick_no) AS pick FROM draft_log GROUP BY ALL) USING (player)
GROUP BY ALL
"""
