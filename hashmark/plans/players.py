"""Jobs that compute season-level player statistics."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashmark.football import players
from hashmark.scratch import materialize, resolve_output_folder
from hashmark.session import run_concurrently
from hashmark.sources.formats import write_csv
from hashmark.sources.landing import read_dataset


def player_stat_variance(
    spark: SparkSession,
    data_dir: str,
    *,
    first_season: int = 2018,
    last_season: int = 2022,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute the mean and standard deviation of 14 weekly stats per player display name and season.

    Writes both the result and the weekly rows as CSV. Unqualified players are retained. For a qualified season,
    ``count_mean`` is the number of weeks and ``count_std`` is 0.
    """
    weekly = read_dataset(
        spark, data_dir, "player_weekly", range(first_season, last_season + 1)
    )
    folder = resolve_output_folder(spark, output_dir)
    is_qualified = F.col("is_qualified")
    count_columns = {
        "count_mean": F.when(is_qualified, F.col("n_weeks").cast("double")),
        "count_std": F.when(is_qualified, 0.0),
    }
    stats = players.compute_weekly_variance(
        weekly, ["player_display_name", "season"]
    ).withColumns(count_columns)
    variance = materialize(stats.drop("n_weeks", "is_qualified"))
    exports = {"weekly_stats": weekly, "player_variance": variance}
    run_concurrently(
        spark,
        (partial(write_csv, df, f"{folder}/{name}") for name, df in exports.items()),
    )
    return variance


def qualified_player_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly means and standard deviations per player ID and season, for seasons of more than ten weeks.

    Grouping by ID separates players who share a name. Short seasons are excluded because their standard deviations
    are mostly noise.
    """
    variance = players.compute_weekly_variance(
        read_dataset(spark, data_dir, "player_weekly"), ["player_id", "season"]
    )
    return variance.filter("is_qualified").drop("is_qualified")


def season_team_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's share of team passing and fantasy production per season.

    Team totals include only the weeks the player played. A share is null when the team total is 0.
    """
    return players.compute_team_shares(read_dataset(spark, data_dir, "player_weekly"))


def weeks_with_qualified_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every weekly row with its 14 stats, adding the week count for player-seasons of more than ten weeks."""
    keys = ["player_display_name", "season"]
    weekly = read_dataset(spark, data_dir, "player_weekly").select(
        *keys, "player_id", "week", *players.VARIANCE_STATS
    )
    return players.with_qualified_counts(weekly, keys)
