"""In-game swings in the home team's win probability."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hashmark.functions.situation import has_offense
from hashmark.operators.ordering import greatest_per_key
from hashmark.sources.schemas import PLAY_KEY


def get_home_win_probabilities(plays: DataFrame) -> DataFrame:
    """Return each play's home win ``prob`` from the feed's latest valid estimate, breaking ties by highest ``prob``."""
    side = F.col("posteam_type")
    offense_prob = F.col("vegas_wp").cast("double")
    valid = plays.filter(has_offense(side) & F.col("vegas_wp").between(0, 1))
    home_prob = (
        F.when(side == "home", offense_prob).otherwise(1 - offense_prob).alias("prob")
    )
    return greatest_per_key(
        valid.select(*PLAY_KEY, "landed_at", home_prob), PLAY_KEY, ["landed_at"]
    ).drop("landed_at")


def _swing_sort_key(swing: Column, play_id: Column) -> Column:
    """Build a key that sorts swings by magnitude, ranking the earlier play higher on ties. Null if ``swing`` is null."""
    sort_fields = F.abs(swing).alias("size"), F.bitwise_not(play_id).alias("earliness")
    return F.when(
        swing.isNotNull(),
        F.struct(*sort_fields, play_id.alias("play_id"), swing.alias("swing")),
    )


def compute_game_swings(win_probs: DataFrame, stretch_bits: int = 16) -> DataFrame:
    """Compute each game's ``prob`` range, total absolute swing and the play preceding the largest swing.

    Plays are pre-aggregated in buckets of ``2 ** stretch_bits`` play ids. The one-row bucket summaries are then merged,
    adding the swing across each bucket boundary, so no task has to hold an entire game.
    """
    bucket_window = Window.partitionBy("game_id", "stretch").orderBy("play_id")
    swing = F.col("swing")
    bucket_stats = (
        win_probs.withColumn("stretch", F.shiftright("play_id", stretch_bits))
        .withColumn("swing", F.lead("prob").over(bucket_window) - F.col("prob"))
        .groupBy("game_id", "stretch")
        .agg(
            F.count("*").alias("n_plays"),
            F.min_by("prob", "play_id").alias("first_prob"),
            F.max_by("prob", "play_id").alias("last_prob"),
            F.min("prob").alias("min_prob"),
            F.max("prob").alias("max_prob"),
            F.max("play_id").alias("last_play_id"),
            F.zeroifnull(F.sum(F.abs(swing))).alias("total_swing"),
            F.max(_swing_sort_key(swing, F.col("play_id"))).alias("top"),
        )
    )
    boundary_swing = F.lead("first_prob").over(
        Window.partitionBy("game_id").orderBy("stretch")
    ) - F.col("last_prob")
    largest_swing = F.max(
        F.greatest("top", _swing_sort_key(swing, F.col("last_play_id")))
    )
    return (
        bucket_stats.withColumn("swing", boundary_swing)
        .groupBy("game_id")
        .agg(
            F.sum("n_plays").alias("n_plays"),
            F.min_by("first_prob", "stretch").alias("first_prob"),
            F.max_by("last_prob", "stretch").alias("last_prob"),
            F.min("min_prob").alias("min_prob"),
            F.max("max_prob").alias("max_prob"),
            F.sum(F.col("total_swing") + F.zeroifnull(F.abs(swing))).alias(
                "total_swing"
            ),
            largest_swing["play_id"].alias("top_play_id"),
            largest_swing["swing"].alias("top_swing"),
        )
    )
