"""Deterministic training, test and validation splits. None of them requires a shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashmark.functions.basic import deterministic_uniform
from hashmark.seasons import FIRST_VALIDATION_SEASON

TRAINING = "training"
TEST = "test"
BUILD = "build"
VALIDATE = "validate"
SEED = 42


def is_validation(cutoff_season: int = FIRST_VALIDATION_SEASON) -> Column:
    """Return whether the row's season is held out for validation."""
    return F.col("season") >= cutoff_season


def in_set(*set_types: str) -> Column:
    """Return whether the row's ``set_type`` is one of ``set_types``."""
    return F.col("set_type").isin(*set_types)


def split_by_season(
    df: DataFrame, cutoff_season: int = FIRST_VALIDATION_SEASON
) -> DataFrame:
    """Add ``set_type``: ``validate`` from ``cutoff_season`` onward, otherwise ``build``."""
    return df.withColumn(
        "set_type", F.when(is_validation(cutoff_season), VALIDATE).otherwise(BUILD)
    )


def split_by_key(
    df: DataFrame, keys: Sequence[str], test_fraction: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Add ``set_type``: ``test`` or ``training``, sampled deterministically per key."""
    return df.withColumn(
        "set_type",
        F.when(deterministic_uniform(seed, *keys) < test_fraction, TEST).otherwise(
            TRAINING
        ),
    )


def split_by_game(
    df: DataFrame,
    test_fraction: float = 0.33,
    cutoff_season: int = FIRST_VALIDATION_SEASON,
    seed: int = SEED,
) -> DataFrame:
    """Add ``set_type``: ``validate`` from ``cutoff_season`` onward, and ``test`` or ``training`` per earlier game.

    All plays in a game share its outcome, so splitting a game across training and test would cause label leakage.
    """
    split_df = split_by_key(df, ["game_id"], test_fraction, seed)
    return split_df.withColumn(
        "set_type",
        F.when(is_validation(cutoff_season), VALIDATE).otherwise(F.col("set_type")),
    )


def assign_fold(keys: Sequence[str], n_folds: int, seed: int) -> Column:
    """Assign each key a fold index from 0 to ``n_folds - 1``."""
    return F.floor(deterministic_uniform(seed, *keys) * n_folds).cast("int")
