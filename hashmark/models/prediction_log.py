"""A persistent log of scoreboard requests and their predictions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashmark.lake.tables import Table
from hashmark.models.boosting import BoostedClassifier
from hashmark.models.cover import score_states

_REQUEST_KEY = ("state_id", "asked_at")


def _as_json(*columns: str) -> Column:
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def build_log_entries(states_df: DataFrame, model: BoostedClassifier) -> DataFrame:
    """Build one log entry per request, with the request in ``query`` and the prediction in ``result``, both as JSON."""
    query_columns = [name for name in states_df.columns if name not in _REQUEST_KEY]
    return score_states(states_df, model).select(
        *_REQUEST_KEY,
        "spread_line_differential",
        "is_scored",
        "cover_prob",
        _as_json(*query_columns).alias("query"),
        _as_json("cover_prob").alias("result"),
    )


def log_new_requests(
    log_table: Table, states_df: DataFrame, model: BoostedClassifier
) -> None:
    """Score and append only the requests that are not yet logged, so that redelivery is idempotent.

    The log is partitioned by ``asked_week``. A redelivered request keeps its ``asked_at``, so only the partitions for
    the weeks in ``states_df`` are scanned, regardless of the size of the log.
    """
    week = F.trunc(F.col("asked_at").cast("date"), "week")
    logged_df = log_table.read_touched(
        states_df.select(week.alias("asked_week")), "asked_week", states_df.schema
    )
    entries_df = build_log_entries(
        states_df.distinct().join(logged_df, "state_id", "left_anti"), model
    )
    log_table.append(
        entries_df.withColumn("asked_week", week).hint("rebalance", "asked_week"),
        ["asked_week"],
    )
