"""Jobs that compute team and game statistics."""

from pyspark.sql import DataFrame, SparkSession

from hashmark.football import teams
from hashmark.sources.landing import read_dataset
from hashmark.sources.schemas import PLAY_KEY


def team_spread_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's record against the spread per season.

    Each game counts once per team, regardless of its play count. Pushes are excluded from the cover rate.
    """
    return teams.compute_spread_records(read_dataset(spark, data_dir, "pbp"))


def plays_with_team_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each play with the offense's season-to-date record and preseason win total.

    Only games from earlier weeks count, so the columns can be used as features without data leakage.
    """
    plays = teams.with_team_context(
        read_dataset(spark, data_dir, "pbp"),
        read_dataset(spark, data_dir, "win_totals"),
    )
    context_columns = [
        "wins_before",
        "losses_before",
        "ties_before",
        "preseason_win_total",
    ]
    return plays.select(*PLAY_KEY, "season", "week", "posteam", *context_columns)


def team_power_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's power rating per season from its scoring margins and its opponents' ratings.

    Ratings average 100, and the difference between two ratings is the expected margin between those teams.
    """
    return teams.compute_power_ratings(read_dataset(spark, data_dir, "pbp"))


def reconcile_spread_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each game's spread in the play table with the separate betting lines dataset.

    The status is ``match``, ``differs``, ``no_quote``, ``no_spread`` or ``neither``.
    """
    return teams.reconcile_spreads(
        read_dataset(spark, data_dir, "pbp"), read_dataset(spark, data_dir, "sc_lines")
    )


def weather_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a rain flag and a temperature decile for each game.

    Games are weighted equally regardless of play count, and equal temperatures share a decile.
    """
    return teams.extract_game_weather(read_dataset(spark, data_dir, "pbp"))


def profile_team_offense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each offense across all seasons: yards per play with exact quartiles, and its most common play type."""
    return teams.build_offense_profiles(read_dataset(spark, data_dir, "pbp"))


def settle_win_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settle each team's preseason win total against its actual regular-season wins.

    The outcome is ``over``, ``under``, ``push``, ``open`` (remaining games could still change it) or ``unmatched``.
    """
    return teams.settle_win_totals(
        read_dataset(spark, data_dir, "win_totals"),
        read_dataset(spark, data_dir, "pbp"),
    )
