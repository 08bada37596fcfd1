"""Jobs that split, scale, impute and encode play data for modelling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashmark.football.plays import (
    CATEGORY_COLUMNS,
    select_play_categories,
    filter_regular_season,
)
from hashmark.operators import splits
from hashmark.operators.encoding import Vocabulary, with_indicator_names
from hashmark.operators.scaling import (
    MISSING_CATEGORY,
    fill_missing,
    fit_medians,
    fit_scales,
)
from hashmark.scratch import resolve_output_folder
from hashmark.sources.landing import read_dataset
from hashmark.sources.schemas import PLAY_KEY

_CATEGORY_FILLS = dict.fromkeys(("posteam", "roof", "surface"), MISSING_CATEGORY)


def _filter_build_seasons(plays: DataFrame) -> DataFrame:
    return plays.filter(~splits.is_validation())


def split_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out the latest seasons for validation and split earlier seasons into training and test sets by game.

    All plays in a game share its outcome, so splitting a game across sets would cause target leakage. About a third
    of the earlier games go to the test set.
    """
    return (
        splits.split_by_game(read_dataset(spark, data_dir, "pbp"))
        .groupBy("game_id", "season", "set_type")
        .agg(F.count("*").alias("n_plays"))
        .select(
            "game_id",
            "season",
            "n_plays",
            splits.is_validation().alias("is_validation"),
            "set_type",
        )
    )


def split_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically split plays 80/20 into training and test sets.

    Assignment depends only on the play key, so duplicates of a play go to the same set.
    """
    return splits.split_by_key(
        read_dataset(spark, data_dir, "pbp").select(*PLAY_KEY, "season"), PLAY_KEY
    )


def scale_play_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize score differential and time remaining.

    All seasons are scaled, but validation seasons are excluded when fitting the mean and standard deviation.
    """
    plays = read_dataset(spark, data_dir, "pbp")
    scalers = fit_scales(
        _filter_build_seasons(plays), ["score_differential", "game_seconds_remaining"]
    )
    scaled_columns = (
        scaler.apply(F.col(name)).alias(f"{name}_scaled")
        for name, scaler in scalers.items()
    )
    return plays.select(*PLAY_KEY, "season", *scaled_columns)


def impute_play_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute numeric columns with medians from the model-building seasons, and categorical columns with a constant.

    ``n_filled`` counts the imputed values in each row. Empty strings are not treated as missing.
    """
    numeric_columns = ["spread_line", "wind", "temp", "vegas_wp"]
    plays = read_dataset(spark, data_dir, "pbp").withColumn(
        "vegas_wp", F.col("vegas_wp").cast("double")
    )
    fill_values = (
        fit_medians(_filter_build_seasons(plays), numeric_columns) | _CATEGORY_FILLS
    )
    return fill_missing(
        plays.select(*PLAY_KEY, *numeric_columns, *_CATEGORY_FILLS),
        fill_values,
        count="n_filled",
    )


def one_hot_play_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode team, roof and surface using a vocabulary fitted on the model-building seasons.

    Vectors are sparse, stored as a size (``*_width``) and an active index (``*_slot``). Nulls map to the ``missing``
    category, and unseen values get a null index.
    """
    plays = fill_missing(read_dataset(spark, data_dir, "pbp"), _CATEGORY_FILLS)
    encoded = Vocabulary.fit(_filter_build_seasons(plays), [*_CATEGORY_FILLS]).one_hot(
        plays
    )
    return encoded.select(
        *PLAY_KEY,
        *(
            f"{name}_{suffix}"
            for name in _CATEGORY_FILLS
            for suffix in ("slot", "width")
        ),
    )


def dummies_drop_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dummy-encode down, location, surface and roof for regular-season plays, dropping the first category of each.

    Each row lists the names of its active indicators. The dropped category serves as the regression baseline.
    """
    categories = select_play_categories(
        filter_regular_season(read_dataset(spark, data_dir, "pbp"))
    )
    return with_indicator_names(categories, CATEGORY_COLUMNS).drop(*CATEGORY_COLUMNS)


def encode_labels(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Label-encode play types and results from 0 in sorted order, and save the class lists for decoding."""
    plays = read_dataset(spark, data_dir, "pbp")
    vocabulary = Vocabulary.fit(plays, ["play_type", "result"])
    vocabulary.save(f"{resolve_output_folder(spark, output_dir)}/label_classes")
    return vocabulary.encode(plays).select(
        *PLAY_KEY, "play_type", "play_type_code", "result", "result_code"
    )
