"""Jobs that profile the landing datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from hashmark.football.plays import (
    CATEGORY_COLUMNS,
    select_play_categories,
    filter_regular_season,
    with_outcome_flags,
)
from hashmark.lake.silver import modelling_columns
from hashmark.operators import profile, sketches
from hashmark.operators.columns import columns_of_type
from hashmark.operators.encoding import describe_indicators
from hashmark.scratch import materialize, resolve_output_folder
from hashmark.sources.formats import write_csv
from hashmark.sources.landing import read_dataset
from hashmark.sources.schemas import PLAY_KEY

# Key columns, and columns used only by the boosted models.
_EXCLUDED_COLUMNS = (
    *PLAY_KEY,
    "play_type",
    "game_half",
    "posteam_timeouts_remaining",
    "defteam_timeouts_remaining",
)

_MAIN_NUMERIC_COLUMNS = (
    "score_differential",
    "game_seconds_remaining",
    "yardline_100",
    "yards_gained",
    "spread_line",
    "temp",
    "wind",
    "vegas_wp",
)


def profile_weekly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, exact quartiles and range for each numeric ``player_weekly`` column."""
    return profile.describe_numeric(read_dataset(spark, data_dir, "player_weekly"))


def profile_plays(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Profile the numeric and string columns of the regular-season modelling data and write the result as CSV.

    Reports the distinct count and mode for string columns, and exact quartiles for numeric columns.
    """
    plays = with_outcome_flags(
        filter_regular_season(read_dataset(spark, data_dir, "pbp"))
    )
    columns = [name for name in modelling_columns() if name not in _EXCLUDED_COLUMNS]
    summary = materialize(
        profile.describe_all(
            plays.select(*columns, "away_beat_spread", "home_beat_spread")
        )
    )
    write_csv(summary, f"{resolve_output_folder(spark, output_dir)}/play_profile")
    return summary


def wind_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the regular-season plays with a wind reading, for each season that has any.

    Wind is missing for entire seasons, which is why no model uses it.
    """
    plays = filter_regular_season(read_dataset(spark, data_dir, "pbp", having=["wind"]))
    return profile.non_null_by_group(plays, ["season"], "wind", "n_plays")


def approx_play_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of the main numeric play columns per season in a single pass.

    Each estimate is an actual column value with a relative rank error of at most 0.001.
    """
    return sketches.estimate_percentiles(
        read_dataset(spark, data_dir, "pbp"), ["season"], _MAIN_NUMERIC_COLUMNS
    )


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate distinct count of each string column of the play table in a single pass."""
    plays = read_dataset(spark, data_dir, "pbp")
    return sketches.estimate_distinct(plays, columns_of_type(plays, StringType))


def profile_play_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency of each down, location, surface and roof indicator across regular-season plays."""
    categories = select_play_categories(
        filter_regular_season(read_dataset(spark, data_dir, "pbp"))
    )
    return describe_indicators(categories, CATEGORY_COLUMNS)
