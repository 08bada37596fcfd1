"""Jobs that extract and analyze player props from stored betting pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashmark.football import props
from hashmark.operators.columns import project
from hashmark.scratch import materialize, resolve_output_folder
from hashmark.session import use_all_cores
from hashmark.sources.formats import write_csv
from hashmark.sources.landing import read_dataset

# Maps column names to CSV headers for the raw export.
_RAW_HEADINGS = {
    "player_name": "Player Name",
    "over_line": "Over Line",
    "over_odds": "Over Odds",
    "under_line": "Under Line",
    "under_odds": "Under Odds",
}


def _read_prop_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return use_all_cores(read_dataset(spark, data_dir, "prop_pages"))


def extract_props(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each player's raw over/under lines and odds from every page.

    Missing cells become null, and pages without the selected card produce no rows. Malformed pages never fail the job.
    """
    return props.raw_quotes(_read_prop_pages(spark, data_dir)).drop("url")


def player_props_wide(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Pivot the latest lines and odds for eight stats to one row per player and write the result as CSV."""
    pivoted = materialize(props.pivot_quotes(extract_props(spark, data_dir)))
    write_csv(pivoted, f"{resolve_output_folder(spark, output_dir)}/player_props")
    return pivoted


def export_rec_yards_props(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export the raw receiving-yards lines from the latest page for each URL as CSV.

    If the latest page is empty, that URL produces no rows, since older lines are no longer offered.
    """
    pages = read_dataset(spark, data_dir, "prop_pages").filter(
        F.col("url").endswith("=rec-yards")
    )
    quotes = materialize(
        props.raw_quotes(props.get_latest_pages(pages)).drop("stat", "captured_at")
    )
    write_csv(
        project(quotes, _RAW_HEADINGS),
        f"{resolve_output_folder(spark, output_dir)}/rec_yards_props",
    )
    return quotes


def extract_outcome_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the text of every outcome label in the expanded sections of each page."""
    return props.outcome_labels(_read_prop_pages(spark, data_dir))


def clean_prop_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the full history of prop lines and odds into numeric columns.

    Non-numeric values, such as ``EVEN``, become null and are counted in ``unreadable``.
    """
    quotes = props.parse_quote_prices(extract_props(spark, data_dir))
    return quotes.select(
        "page_id",
        "player_no",
        "stat",
        "player_name",
        "captured_at",
        *props.PRICE_COLUMNS,
        "unreadable",
    )


def audit_prop_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages with misaligned or unmatched titles and cells.

    Titles and cells are paired by position, so one missing cell shifts the lines of every later player.
    """
    return props.audit_pages(_read_prop_pages(spark, data_dir))


def prop_line_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily line movement for each player prop.

    The daily line is that day's last parseable over line. Changes are relative to the previous and first quoted days.
    """
    return props.compute_line_movement(clean_prop_lines(spark, data_dir))


def settle_player_props(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settle each player's latest season-long line against their actual season total.

    Pages identify players only by name, so a prop is ``unmatched`` or ``ambiguous`` unless exactly one player matches.
    """
    lines = props.get_season_lines(clean_prop_lines(spark, data_dir))
    return props.settle_season_lines(
        lines, read_dataset(spark, data_dir, "player_weekly")
    )


def props_against_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each player's latest season-long line with their historical weekly mean and standard deviation.

    ``line_z`` is the z-score of the line relative to a 17-week total at the historical mean.
    """
    lines = props.get_season_lines(clean_prop_lines(spark, data_dir))
    return props.compare_lines_to_history(
        lines, read_dataset(spark, data_dir, "player_weekly")
    )


def prop_fair_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the no-vig implied probability of the over and the bookmaker's margin from each prop's latest odds."""
    return props.compute_fair_odds(extract_props(spark, data_dir))
