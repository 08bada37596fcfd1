"""Read and reconcile play-by-play files written to the bronze layer by legacy loaders."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashmark.operators.unions import union_tagged
from hashmark.sources.foreign import read_indexed_csv, read_json
from hashmark.sources.schemas import schema_of

_READERS = {"csv": read_indexed_csv, "json": read_json}


def read_legacy_plays(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """Read plays from a ``csv`` and/or ``json`` folder with the current schema, tagged with their ``file_format``."""
    dfs = {
        file_format: _READERS[file_format](spark, path, schema_of("pbp"))
        for file_format, path in folders.items()
    }
    return union_tagged(dfs, "file_format")


def compute_legacy_totals(plays: DataFrame) -> DataFrame:
    """Compute control totals per format and season to detect lost rows, numbers or text before migration.

    Distinct plays are counted exactly using bitmaps: up to 64 adjacent ids in a game share one word and shuffle row.
    """
    play_id = F.col("play_id")
    bitmask = F.call_function(
        "shiftleft",
        F.lit(1).cast("bigint"),
        F.zeroifnull(play_id.bitwiseAND(63)).cast("int"),
    )
    metrics = {
        "n_rows": F.count("*"),
        "n_plays": F.bit_count(F.bit_or(bitmask)),
        "n_downs": F.count("down"),
        "yards": F.sum("yards_gained"),
        "desc_chars": F.sum(F.length("play_desc")),
    }
    return (
        plays.groupBy("file_format", "season", "game_id", F.shiftright(play_id, 6))
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .groupBy("file_format", "season")
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in metrics))
    )
