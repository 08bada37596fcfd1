"""Join separately stored predictions back to their plays."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from hashmark.operators.joins import hot_keys, salted_join
from hashmark.session import run_concurrently
from hashmark.sources.schemas import PLAY_KEY

logger = logging.getLogger(__name__)


def attach_predictions(
    plays: DataFrame,
    predictions: DataFrame,
    observation: Observation | str = "attach_predictions",
) -> DataFrame:
    """Join one prediction per play key onto the plays, dropping unscored plays.

    Both sides have similar row counts, so neither is broadcast, and heavily duplicated play keys are salted to avoid
    skew. Input row counts are logged. Whenever the result is computed, the input and output row counts are reported
    to ``observation``: either an ``Observation`` or the name under which Spark listeners receive the metrics.
    """
    n_plays, n_predictions = run_concurrently(
        plays.sparkSession, [plays.count, predictions.count]
    )
    logger.info("Joining %d plays to %d predictions.", n_plays, n_predictions)
    (hot_key_values,) = (
        plays.groupBy(*PLAY_KEY)
        .count()
        .agg(hot_keys(PLAY_KEY, "count", n_plays))
        .first()
    )
    input_counts = F.lit(n_plays).alias("n_plays"), F.lit(n_predictions).alias(
        "n_predictions"
    )
    return salted_join(plays, predictions, PLAY_KEY, hot_key_values).observe(
        observation, *input_counts, F.count("*").alias("n_joined")
    )
