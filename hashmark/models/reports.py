"""CSV evaluation reports for trained models."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.football.features import LABEL
from hashmark.functions.spread import COVER_CLASS_NAMES, cover_class_name
from hashmark.operators import metrics
from hashmark.operators.splits import TEST, TRAINING, in_set
from hashmark.scratch import materialize
from hashmark.session import run_concurrently
from hashmark.sources.formats import write_csv


def _write_reports(reports: Mapping[str, DataFrame], output_dir: str) -> None:
    spark = next(iter(reports.values())).sparkSession
    run_concurrently(
        spark,
        (
            partial(write_csv, report, f"{output_dir}/{name}")
            for name, report in reports.items()
        ),
    )


def report_cover_model(predictions: DataFrame, output_dir: str) -> DataFrame:
    """Write calibration, confusion counts, metrics and predictions, and return the metrics per ``set_type``."""
    materialized_df = materialize(predictions)
    scored_df = materialized_df.select(
        "set_type",
        F.col(LABEL).alias("label"),
        F.col("cover_prob").alias("probability"),
    )
    counts_df = scored_df.groupBy("set_type").agg(
        F.count("*").alias("n_rows"),
        F.sum("label").alias("n_covers"),
        *metrics.confusion_counts(),
        metrics.log_loss(),
    )
    metrics_df = materialize(
        counts_df.join(
            metrics.roc_auc(scored_df, ["set_type"]).select("set_type", "roc_auc"),
            "set_type",
        )
    )
    reports = {
        "calibration": metrics.calibration_bins(scored_df, ["set_type"]),
        "confusion": metrics_df.drop("n_covers", "log_loss", "roc_auc"),
        "metrics": metrics_df.select("set_type", "log_loss", "roc_auc"),
        "predictions": materialized_df,
    }
    _write_reports(reports, output_dir)
    return metrics_df


def report_three_way_model(predictions: DataFrame, output_dir: str) -> DataFrame:
    """Write label counts and per-class test metrics, and return the training and test confusion matrices."""
    classes = [*COVER_CLASS_NAMES]
    axes = {"set_type": [TRAINING, TEST], "actual": classes, "predicted": classes}
    confusion_df = materialize(
        metrics.count_cells(predictions.withColumnRenamed(LABEL, "actual"), axes)
    )
    label_counts_df = confusion_df.groupBy("actual").agg(
        F.sum("n_rows").alias("actual_rows")
    )
    reports = {
        "label_counts": label_counts_df.withColumn(
            "label_name", cover_class_name(F.col("actual"))
        ),
        "test_measures": metrics.classification_report(
            confusion_df.filter(in_set(TEST)), COVER_CLASS_NAMES
        ),
    }
    _write_reports(reports, output_dir)
    return confusion_df.join(label_counts_df, "actual").select(
        *confusion_df.columns, "actual_rows"
    )
