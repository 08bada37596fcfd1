"""Idempotent streaming sinks for lake tables: replaying a micro-batch after a failure does not change the result."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from hashmark.lake.tables import Table
from hashmark.operators.ordering import greatest_per_key

# Number of micro-batches between compactions, which remove superseded rows from an upserted table.
COMPACT_AFTER = 50


def for_each_batch(
    rows: DataFrame, progress_dir: str, handle: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Call ``handle`` with each micro-batch and an idempotency key that is stable across replays."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handle(batch_df, f"{query_id or progress_dir}#{batch_id}")

    return rows.writeStream.option("checkpointLocation", progress_dir).foreachBatch(
        process_batch
    )


def append_by_season(
    table: Table, rows: DataFrame, progress_dir: str
) -> DataStreamWriter:
    """Append rows exactly once with Spark's file sink, partitioned by season. The table must have no other writer."""
    table.declare(rows.schema)
    writer = rows.writeStream.format("parquet").partitionBy("season")
    return writer.options(path=table.path, checkpointLocation=progress_dir)


def read_latest_rows(table: Table, keys: Sequence[str]) -> DataFrame:
    """Return the latest row per key from a table written by ``upsert``."""
    return greatest_per_key(table.read(), keys, ["batch_no"]).drop("batch_no")


def upsert(
    table: Table,
    keys: Sequence[str],
    agg_df: DataFrame,
    progress_dir: str,
    compact_after: int = COMPACT_AFTER,
) -> DataStreamWriter:
    """Upsert a streaming aggregate into a table. Each batch appends only changed keys; see ``read_latest_rows``."""

    def write_batch(updates_df: DataFrame, batch_id: int) -> None:
        table.append(updates_df.withColumn("batch_no", F.lit(batch_id).cast("bigint")))
        if (batch_id + 1) % compact_after == 0:
            table.replace(greatest_per_key(table.read(), keys, ["batch_no"]))

    return (
        agg_df.writeStream.option("checkpointLocation", progress_dir)
        .foreachBatch(write_batch)
        .outputMode("update")
    )
