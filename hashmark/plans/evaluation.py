"""Jobs that evaluate the two baselines for the cover models.

One is the feed's win probability for the offense. The other predicts that the current standing against the
spread will hold.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashmark.football.plays import (
    select_feed_win_probabilities,
    predict_cover_baseline,
)
from hashmark.football.swings import compute_game_swings, get_home_win_probabilities
from hashmark.functions.spread import COVER_CLASS_NAMES
from hashmark.operators import metrics
from hashmark.operators.splits import split_by_season
from hashmark.sources.landing import read_dataset


def _read_feed_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_by_season(
        select_feed_win_probabilities(
            read_dataset(spark, data_dir, "pbp", having=["vegas_wp"])
        )
    )


def eval_calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the offense's observed win rate in each calibration bin of the feed's win probability.

    In a well-calibrated bin the observed rate is close to the mean probability. Bin 100 contains only probability 1.
    """
    return metrics.calibration_bins(
        _read_feed_predictions(spark, data_dir), ["set_type"]
    )


def eval_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count true and false positives and negatives for the feed's win probability at a 0.5 threshold.

    Probabilities of exactly 0.5 are excluded from all four counts.
    """
    grouped = _read_feed_predictions(spark, data_dir).groupBy("set_type")
    return grouped.agg(F.count("*").alias("n_rows"), *metrics.confusion_counts())


def eval_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log loss of the feed's win probability.

    Probabilities are clipped away from 0 and 1 so that a single wrong prediction cannot make the loss infinite.
    """
    return (
        _read_feed_predictions(spark, data_dir)
        .groupBy("set_type")
        .agg(F.count("*").alias("n_rows"), metrics.log_loss())
    )


def eval_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC-AUC of the feed's win probability.

    This is the probability that a winning offense is ranked above a losing one, with ties counting as half.
    """
    return metrics.roc_auc(_read_feed_predictions(spark, data_dir), ["set_type"])


def eval_pr_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the precision-recall curve of the feed's win probability."""
    return metrics.pr_auc(_read_feed_predictions(spark, data_dir), ["set_type"])


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the per-season ROC-AUC of the feed's win probability in a single pass.

    The estimate is within 0.003 of the exact value, and only sketches are shuffled.
    """
    return metrics.estimate_roc_auc(_read_feed_predictions(spark, data_dir), ["season"])


def eval_by_spread_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the feed's win probability by spread size, to compare lopsided and close games.

    Returns calibration and exact ROC-AUC for each absolute spread, rounded down to whole points.
    """
    predictions_df = _read_feed_predictions(spark, data_dir).filter(
        F.isnotnull("spread_line")
    )
    binned_df = predictions_df.withColumn("spread_size", F.floor(F.abs("spread_line")))
    rates_df = binned_df.groupBy("spread_size").agg(
        F.count("*").alias("observations"),
        F.countDistinct("game_id").alias("n_games"),
        F.avg("label").alias("observed_rate"),
        F.avg("probability").alias("mean_probability"),
    )
    return rates_df.join(
        metrics.roc_auc(binned_df, ["spread_size"]).select("spread_size", "roc_auc"),
        "spread_size",
    )


def eval_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three-class confusion matrix of the current-standing baseline."""
    return metrics.confusion_matrix(
        predict_cover_baseline(read_dataset(spark, data_dir, "pbp")),
        [*COVER_CLASS_NAMES],
    )


def eval_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support per cover class for the current-standing baseline."""
    return metrics.classification_report(
        eval_confusion_matrix(spark, data_dir), COVER_CLASS_NAMES
    )


def game_probability_swings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the feed's home win probability per game: range, total swing and the play with the largest swing.

    A play's swing is the next play's probability minus its own, so a single-play game has none. Ties for the largest
    swing go to the earliest play. Redelivered plays are deduplicated.
    """
    return compute_game_swings(
        get_home_win_probabilities(
            read_dataset(spark, data_dir, "pbp", having=["vegas_wp"])
        )
    )
