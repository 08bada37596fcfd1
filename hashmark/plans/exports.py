"""Jobs that export and preview data for downstream consumers. Export jobs read back and return their output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashmark.operators.ordering import head_tail, with_row_number, sort_balanced
from hashmark.scratch import resolve_output_folder
from hashmark.session import use_all_cores
from hashmark.sources.formats import read_files, write_files
from hashmark.sources.landing import read_dataset, read_delivery
from hashmark.sources.schemas import PLAY_KEY


def _export(
    df: DataFrame, path: str, file_format: str, *partition_by: str
) -> DataFrame:
    write_files(df, path, file_format, *partition_by)
    return read_files(df.sparkSession, path, file_format, df.schema)


def export_plays_csv(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export all plays as CSV, partitioned by season. Long free-text fields round-trip unchanged.

    Nulls and empty strings are both written as empty fields and read back as null.
    """
    plays_df = use_all_cores(read_delivery(spark, data_dir, "pbp"), "season")
    return _export(
        plays_df,
        f"{resolve_output_folder(spark, output_dir)}/plays_csv",
        "csv",
        "season",
    )


def export_plays_zip(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export all plays as zipped CSV files.

    Each archive contains one CSV file with a header and can be opened with standard tools.
    """
    plays_df = use_all_cores(read_delivery(spark, data_dir, "pbp"))
    return _export(
        plays_df, f"{resolve_output_folder(spark, output_dir)}/plays_zip", "zip"
    )


def export_position_weekly(
    spark: SparkSession,
    data_dir: str,
    *,
    season: int = 2022,
    position: str = "QB",
    output_dir: str | None = None,
) -> DataFrame:
    """Export one position's weekly stats for a season as CSV."""
    weekly_df = read_dataset(spark, data_dir, "player_weekly", [season]).filter(
        F.col("position") == position
    )
    return _export(
        weekly_df, f"{resolve_output_folder(spark, output_dir)}/position_weekly", "csv"
    )


def preview_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last five plays, ordered by game, play and landing time."""
    sort_cols = [*PLAY_KEY, "landed_at", "play_type", "posteam"]
    return head_tail(read_dataset(spark, data_dir, "pbp").select(*sort_cols), sort_cols)


def sort_plays_by_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a global row number to all plays in descending order of time remaining.

    Null clock values sort last. Ties are broken by game and play ID.
    """
    plays_df = read_dataset(spark, data_dir, "pbp").select(
        "game_seconds_remaining", *PLAY_KEY
    )
    sorted_df = sort_balanced(plays_df, F.desc("game_seconds_remaining"), *PLAY_KEY)
    return with_row_number(sorted_df, "row_no").select("row_no", *plays_df.columns)
