"""Reference SQL for the evaluation jobs."""

from hashmark.plans.tables_sql import PLAYS_WITH_SIDE_SIGN

_PREDICTIONS = f"""(
    SELECT *, if(season >= 2021, 'validate', 'build') AS set_type, floor(abs(spread_line))::BIGINT AS spread_size,
        vegas_wp::DOUBLE AS p, if(s * result > 0, 1, 0) AS y
    FROM {PLAYS_WITH_SIDE_SIGN} WHERE result IS NOT NULL AND vegas_wp BETWEEN 0 AND 1
)"""


def _roc_auc_by(key: str) -> str:
    """Build a query that computes ROC-AUC per ``key`` from the rank sum of the positives (Mann-Whitney U)."""
    return f"""
SELECT {key}, count(*) FILTER (y = 1) AS positives, count(*) FILTER (y = 0) AS negatives,
    (sum(y * mean_rank) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS roc_auc
FROM (
    SELECT *, rank() OVER (PARTITION BY {key} ORDER BY p) + (count(*) OVER (PARTITION BY {key}, p) - 1) / 2 AS mean_rank
    FROM {_PREDICTIONS}
) GROUP BY {key}
"""


EVAL_ROC_AUC = _roc_auc_by("set_type")
ROC_AUC_BY_SEASON = _roc_auc_by("season")

EVAL_BY_SPREAD_SIZE = f"""
SELECT spread_size, count(*) AS observations, count(DISTINCT game_id) AS n_games, avg(y) AS observed_rate,
    avg(p) AS mean_probability, any_value(roc_auc) AS roc_auc
FROM {_PREDICTIONS} JOIN ({_roc_auc_by("spread_size")}) USING (spread_size) GROUP BY spread_size
"""

EVAL_CALIBRATION_BINS = f"""
WITH edges AS (SELECT k::INT + 1 AS bin, if(k = 99, 1, k * (1::DOUBLE / 99)) AS edge FROM range(100) t(k))
SELECT set_type, bin, count(*) AS observations, avg(y) AS observed_rate, avg(p) AS mean_probability
FROM {_PREDICTIONS} e ASOF JOIN edges ON e.p >= edges.edge GROUP BY ALL
"""

EVAL_CONFUSION_COUNTS = f"""
SELECT set_type, count(*) AS n_rows,
    count(*) FILTER (p > 0.5 AND y = 1) AS true_positive, count(*) FILTER (p > 0.5 AND y = 0) AS false_positive,
    count(*) FILTER (p < 0.5 AND y = 0) AS true_negative, count(*) FILTER (p < 0.5 AND y = 1) AS false_negative
FROM {_PREDICTIONS} GROUP BY ALL
"""

EVAL_LOG_LOSS = f"""
SELECT set_type, count(*) AS n_rows, avg(-(y * ln(q) + (1 - y) * ln(1 - q))) AS log_loss
FROM (SELECT *, least(greatest(p, pow(2, -23)), 1 - pow(2, -23)) AS q FROM {_PREDICTIONS}) GROUP BY ALL
"""

EVAL_PR_AUC = f"""
WITH points AS (
    SELECT DISTINCT set_type, p, sum(y) OVER at_least AS hits, avg(y) OVER at_least AS share
    FROM {_PREDICTIONS} WINDOW at_least AS (PARTITION BY set_type ORDER BY p DESC)
), strips AS (
    SELECT *, (hits - lag(hits, 1, 0) OVER curve) * (share + lag(share, 1, share) OVER curve) / 2 AS area
    FROM points WINDOW curve AS (PARTITION BY set_type ORDER BY p DESC)
)
SELECT set_type, max(hits)::BIGINT AS positives, count(*) AS n_thresholds, sum(area) / nullif(positives, 0) AS pr_auc
FROM strips GROUP BY set_type
"""

EVAL_CONFUSION_MATRIX = f"""
WITH outcomes AS (
    SELECT [0, 2, 1][sign(s * (result - spread_line)) + 2] AS actual,
        [0, 2, 1][sign(score_differential - s * spread_line) + 2] AS predicted, 1 AS present
    FROM {PLAYS_WITH_SIDE_SIGN}
), cells AS (
    SELECT unnest([0, 0, 0, 1, 1, 1, 2, 2, 2]) AS actual, unnest([0, 1, 2, 0, 1, 2, 0, 1, 2]) AS predicted
)
SELECT actual, predicted, count(present) AS n_rows FROM cells LEFT JOIN outcomes USING (actual, predicted) GROUP BY ALL
"""

EVAL_CLASSIFICATION_REPORT = f"""
WITH matrix AS ({EVAL_CONFUSION_MATRIX}), diagonal AS (
    SELECT actual, n_rows AS hits, sum(n_rows) OVER (PARTITION BY actual) AS support,
        sum(n_rows) OVER (PARTITION BY predicted) AS picks
    FROM matrix QUALIFY actual = predicted
), classes AS (
    SELECT *, coalesce(hits / nullif(picks, 0), 0) AS p, coalesce(hits / nullif(support, 0), 0) AS r,
        coalesce(2 * p * r / nullif(p + r, 0), 0) AS f, greatest(sum(support) OVER (), 1) AS n
    FROM diagonal
)
SELECT ['defteam_covers', 'posteam_covers', 'push'][actual + 1] AS label, p AS "precision", r AS recall, f AS f1,
    support::BIGINT AS support
FROM classes
UNION ALL SELECT 'accuracy', sum(hits / n), sum(hits / n), sum(hits / n), sum(support)::BIGINT FROM classes
UNION ALL SELECT 'macro_avg', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM classes
UNION ALL SELECT 'weighted_avg', sum(p * support / n), sum(r * support / n), sum(f * support / n), sum(support)::BIGINT
FROM classes
"""

GAME_PROBABILITY_SWINGS = f"""
WITH chances AS (
    SELECT game_id, play_id, if(s = 1, vegas_wp::DOUBLE, 1 - vegas_wp::DOUBLE) AS h
    FROM {PLAYS_WITH_SIDE_SIGN} WHERE vegas_wp BETWEEN 0 AND 1
    QUALIFY row_number() OVER (PARTITION BY game_id, play_id ORDER BY landed_at DESC, h DESC) = 1
)
SELECT game_id, count(*) AS n_plays, arg_min(h, play_id) AS first_prob, arg_max(h, play_id) AS last_prob,
    min(h) AS min_prob, max(h) AS max_prob, coalesce(sum(abs(swing)), 0) AS total_swing,
    first(play_id ORDER BY abs(swing) DESC, play_id) FILTER (swing IS NOT NULL) AS top_play_id,
    first(swing ORDER BY abs(swing) DESC, play_id) FILTER (swing IS NOT NULL) AS top_swing
FROM (SELECT *, lead(h) OVER (PARTITION BY game_id ORDER BY play_id) - h AS swing FROM chances) GROUP BY game_id
"""
