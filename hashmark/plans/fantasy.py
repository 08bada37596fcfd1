"""Jobs that compute fantasy player valuations from projections and draft logs."""

from pyspark.sql import DataFrame, SparkSession

from hashmark.football import fantasy
from hashmark.operators.columns import project
from hashmark.scratch import materialize, resolve_output_folder
from hashmark.sources.foreign import REQUIRED_HEADINGS, read_projection_sheet
from hashmark.sources.formats import write_csv
from hashmark.sources.landing import read_dataset

# Maps the rankings report's columns to their CSV headers.
_REPORT_HEADINGS = {
    "player": "Player",
    "position": "Position",
    "points": "Projected Fantasy Points",
    "vorp": "VORP",
    "overall_rank": "Overall Rank",
    "position_rank": "Position Rank",
}


def _read_picks_and_projections(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_dataset(spark, data_dir, "draft_log"), read_dataset(
        spark, data_dir, "projections"
    )


def best_team_per_draft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the team with the most projected points in each recorded draft.

    Incomplete drafts are included. Picks are deduplicated, and ties go to the lowest draft slot.
    """
    return fantasy.select_best_teams(*_read_picks_and_projections(spark, data_dir))


def winner_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each player was drafted, both overall and by a draft's best team."""
    return fantasy.count_draft_appearances(
        *_read_picks_and_projections(spark, data_dir)
    )


def fantasy_rankings(
    spark: SparkSession,
    data_dir: str,
    *,
    sheet: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute each projected player's value over replacement, overall rank and position rank, and write them as CSV.

    Overall rank is based on how often a player was on a draft's best team. ``sheet`` is an optional CSV path that
    overrides the landed projections; it requires the headers Player, Position and Projected Fantasy Points.
    """
    if sheet:
        projections_df = read_projection_sheet(spark, sheet, REQUIRED_HEADINGS)
    else:
        projections_df = read_dataset(spark, data_dir, "projections")
    rankings_df = materialize(
        fantasy.rankings(read_dataset(spark, data_dir, "draft_log"), projections_df)
    )
    report_df = project(
        rankings_df.sortWithinPartitions("overall_rank"), _REPORT_HEADINGS
    )
    write_csv(report_df, f"{resolve_output_folder(spark, output_dir)}/fantasy_rankings")
    return rankings_df


def fantasy_rankings_qb_bonus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the rankings with a 22-point quarterback bonus and report each player's rank gain.

    The bonus models quarterback scarcity. It can change overall rank, but not position rank or VORP.
    """
    return fantasy.rank_with_bonus(
        *_read_picks_and_projections(spark, data_dir), fantasy.QB_BONUS
    )


def average_draft_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's average draft position (ADP) and value over replacement."""
    return fantasy.summarize_draft_positions(
        *_read_picks_and_projections(spark, data_dir)
    )
