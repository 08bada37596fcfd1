"""Audit reports for the data lake, logged separately from the data."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.lake.bronze import BRONZE_DATASETS
from hashmark.lake.tables import Lake, Table
from hashmark.operators.columns import create_local_dataframe
from hashmark.operators.profile import describe_table
from hashmark.operators.unions import union_all


def append_audit_log(log_table: Table, report: DataFrame) -> DataFrame:
    """Append a report to an audit log with a ``recorded_at`` timestamp, and return the stored rows without it."""
    now = F.lit(datetime.now(UTC))
    log_table.append(report.withColumn("recorded_at", now))
    return log_table.read().filter(F.col("recorded_at") == now).drop("recorded_at")


def record_profile(lake: Lake, dataset: str, df: DataFrame) -> DataFrame:
    """Log and return the types, shape and numeric profile of a loaded dataset."""
    return append_audit_log(lake.audit(f"{dataset}_profiles"), describe_table(df))


def build_manifest(lake: Lake, seasons: Sequence[int]) -> DataFrame:
    """Return the row count, file count, size and modification time of each expected bronze object.

    An object is a play-by-play season or a snapshot. Sizes and times come from file metadata, not file contents.
    """
    expected_objects = [
        *(f"pbp/{season}" for season in seasons),
        *(name for name in BRONZE_DATASETS if name != "pbp"),
    ]
    schema = (
        "object_name string, count bigint, length bigint, modificationTime timestamp"
    )
    stats = [
        create_local_dataframe(
            lake.spark, [(name, 0, None, None) for name in expected_objects], schema
        )
    ]
    for dataset in BRONZE_DATASETS:
        table = lake.bronze(dataset)
        if table.exists():
            name = (
                F.format_string("pbp/%d", "season")
                if dataset == "pbp"
                else F.lit(dataset)
            ).alias("object_name")
            files = lake.spark.read.load(table.path, "binaryFile")
            stats += [
                files.select(name, "length", "modificationTime"),
                table.read().groupBy(name).count(),
            ]
    return (
        union_all(stats)
        .filter(F.col("object_name").isin(expected_objects))
        .groupBy("object_name")
        .agg(
            (F.count("length") > 0).alias("is_present"),
            F.sum("count").alias("n_rows"),
            F.nullifzero(F.count("length")).alias("n_files"),
            F.sum("length").alias("size_bytes"),
            F.max("modificationTime").alias("modified_at"),
        )
    )
