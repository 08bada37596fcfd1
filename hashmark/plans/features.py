"""Jobs that derive labels and features from plays and game states."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashmark.football import features, plays
from hashmark.football.features import (
    COVER_FEATURES,
    FRAME_BASE_COLUMNS,
    LABEL,
    THREE_WAY_FEATURES,
)
from hashmark.functions import dates, spread
from hashmark.operators.profile import value_counts
from hashmark.sources.landing import read_dataset
from hashmark.sources.schemas import PLAY_KEY


def cover_model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cover label and 14 features for each complete play.

    A play is complete when its offense, spread line and all numeric inputs are non-null. Pushes and unfinished games
    get label 0.
    """
    return features.with_play_features(read_dataset(spark, data_dir, "pbp")).select(
        *FRAME_BASE_COLUMNS, *COVER_FEATURES
    )


def cover_model_frame_3way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the three-class label, with push as its own class, and 15 features for each complete play.

    The extra feature flags half-point spreads, which cannot push.
    """
    features_df = features.with_play_features(
        read_dataset(spark, data_dir, "pbp"), three_way=True
    )
    return features_df.select(*FRAME_BASE_COLUMNS, *THREE_WAY_FEATURES)


def game_state_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 15 model features for each manually entered game state.

    Redelivered requests are deduplicated. Malformed fields produce null features rather than an error.
    """
    states_df = read_dataset(spark, data_dir, "game_states")
    return features.with_state_features(states_df).select(
        "state_id", *THREE_WAY_FEATURES
    )


def spread_outcome_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label regular-season plays with possession, spread outcome and the legacy targets.

    The spread flags keep their swapped legacy names: ``away_beat_spread`` marks a home cover.
    """
    flagged_df = plays.with_outcome_flags(
        plays.filter_regular_season(read_dataset(spark, data_dir, "pbp"))
    )
    flag_cols = [
        "away_team_on_offense",
        "away_beat_spread",
        "home_beat_spread",
        "beat_spread",
        "over_under",
    ]
    return flagged_df.select(*PLAY_KEY, *flag_cols)


def cover_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays per three-class cover label, ranked by frequency.

    Use this to check class imbalance before training, since pushes are rare. Incomplete plays are included.
    """
    label = spread.cover_label_3way(
        F.col("posteam_type"), F.col("spread_line"), F.col("result")
    )
    counts_df = value_counts(
        read_dataset(spark, data_dir, "pbp").select(label.alias(LABEL)),
        LABEL,
        "n_plays",
    )
    label_name = spread.cover_class_name(F.col(LABEL)).alias("label_name")
    return counts_df.select(LABEL, label_name, "n_plays", F.col("place").cast("int"))


def cover_rate_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the offense's cover rate by season, home or away, and whether it is currently ahead of the spread.

    This is the baseline that any cover model has to beat.
    """
    is_ahead = (F.col("spread_line_differential") > 0).alias("ahead_of_spread")
    return (
        features.with_row_features(read_dataset(spark, data_dir, "pbp"))
        .groupBy("season", "posteam_is_home", is_ahead)
        .agg(
            F.count("*").alias("n_plays"),
            F.countDistinct("game_id").alias("n_games"),
            F.avg(LABEL).alias("cover_rate"),
        )
    )


def join_context_by_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join teams and final scores to plays from scrimmage on the game clock, keeping all matching rows.

    Clock values are not unique, so the join fans out. The scoring jobs pass their context columns through instead.
    """
    pbp_df = read_dataset(spark, data_dir, "pbp")
    return plays.join_game_context(
        pbp_df.filter(F.isnotnull("down")).select(*plays.CLOCK_KEY, "play_id"), pbp_df
    )


def season_of_game_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each game date's season with the legacy and calendar rules, and count the plays each misassigns.

    The legacy rule is correct only in September, which is why the loaders use the calendar rule.
    """
    game_date = F.col("game_date")
    rules = {
        "legacy": dates.legacy_season(game_date),
        "calendar": dates.calendar_season(game_date),
    }
    mismatch_counts = (
        F.count_if(F.col("season") != rule).alias(f"{name}_misses")
        for name, rule in rules.items()
    )
    return (
        read_dataset(spark, data_dir, "pbp")
        .filter(game_date.isNotNull())
        .groupBy(
            game_date, *(rule.alias(f"{name}_season") for name, rule in rules.items())
        )
        .agg(F.count("*").alias("n_plays"), *mismatch_counts)
    )
