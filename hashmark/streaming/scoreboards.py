"""Streaming inference for scoreboard requests."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from hashmark.lake.tables import Table
from hashmark.models.boosting import BoostedClassifier
from hashmark.models.prediction_log import log_new_requests
from hashmark.streaming.sinks import for_each_batch


def log_requests(
    log: Table, model: BoostedClassifier, states: DataFrame, progress_dir: str
) -> DataStreamWriter:
    """Return a stream writer that scores and logs each request exactly once.

    Requests are deduplicated against the prediction log. This handles both duplicate deliveries and retried
    micro-batches without unbounded streaming state.
    """
    return for_each_batch(
        states,
        progress_dir,
        lambda requests_df, _: log_new_requests(log, requests_df, model),
    )
