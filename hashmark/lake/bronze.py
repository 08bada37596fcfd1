"""Load datasets from the landing zone into the bronze layer.

Play-by-play data is large and past seasons never change, so it is loaded incrementally by season. The other
datasets are cleaned and fully overwritten.
"""

import logging
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from hashmark.football.players import season_rollup
from hashmark.lake.tables import Lake, Table
from hashmark.operators.columns import columns_of_type, create_local_dataframe
from hashmark.operators.harmonize import harmonize_types
from hashmark.seasons import SeasonRequest, resolve_seasons, season_on
from hashmark.session import run_concurrently, use_all_cores
from hashmark.sources.formats import UnsupportedFormatError, check_format
from hashmark.sources.landing import read_delivery
from hashmark.sources.schemas import schema_of

logger = logging.getLogger(__name__)

DEFAULT_FORMAT = "json"

WRITE = "write"
REPLACE = "replace"
SKIP_EXISTS = "skip_exists"
SKIP_EMPTY = "skip_empty"
LOADED = "loaded"
DRY_RUN = "dry_run"
EMPTY = "empty"
REJECTED = "rejected"


class LoadRequest(NamedTuple):
    """Arguments for a single ``load_dataset`` call."""

    dataset: str
    seasons: SeasonRequest = None
    file_format: str = DEFAULT_FORMAT
    dry_run: bool = False


class SeasonPlan(NamedTuple):
    """The planned load action for a season and the inputs that determined it."""

    season: int
    source_rows: int
    is_stored: bool
    is_current: bool
    action: str


def latest_season(plays: DataFrame) -> int | None:
    """Return the season in progress at the latest ``landed_at``, or ``None`` if there are no plays."""
    latest_date = plays.agg(F.max("landed_at").cast("date")).first()[0]
    return latest_date and season_on(latest_date)


def plan_seasons(
    source: DataFrame, table: Table, seasons: Sequence[int], current_season: int | None
) -> list[SeasonPlan]:
    """Plan a load without executing it: missing seasons are written and the current season is overwritten."""
    row_counts = dict(
        source.filter(F.col("season").isin(*seasons))
        .groupBy("season")
        .count()
        .collect()
    )
    stored = table.seasons()

    def get_action(season: int) -> str:
        if season not in row_counts:
            return SKIP_EMPTY
        if season not in stored:
            return WRITE
        return REPLACE if season == current_season else SKIP_EXISTS

    plan = [
        SeasonPlan(
            season,
            row_counts.get(season, 0),
            season in stored,
            season == current_season,
            get_action(season),
        )
        for season in seasons
    ]
    for entry in plan:
        logger.info(
            "Season %d has %d rows: %s", entry.season, entry.source_rows, entry.action
        )
    return plan


def load_seasons(
    source: DataFrame,
    table: Table,
    seasons: Sequence[int],
    current_season: int | None,
    file_format: str = "parquet",
    seasons_per_step: int | None = None,
) -> list[SeasonPlan]:
    """Execute and return the plan from ``plan_seasons``.

    Set ``seasons_per_step`` to write a long backfill in batches. After an interruption, rerunning the same call skips
    the completed seasons and resumes with the rest.
    """
    table.finish_load()
    plan = plan_seasons(source, table, seasons, current_season)
    pending_seasons = [
        entry.season for entry in plan if entry.action in (WRITE, REPLACE)
    ]
    while pending_seasons:
        batch_seasons = pending_seasons[:seasons_per_step]
        batch = use_all_cores(
            source.filter(F.col("season").isin(batch_seasons)), "season"
        )
        table.replace_partitions(
            batch,
            ["season"],
            [f"season={season}" for season in batch_seasons],
            file_format,
        )
        pending_seasons = pending_seasons[len(batch_seasons) :]
    return plan


def replace_seasons(plays: DataFrame, table: Table) -> None:
    """Overwrite only the season partitions present in ``plays``, including past seasons, in Parquet format."""
    seasons = [season for (season,) in plays.select("season").distinct().collect()]
    if None in seasons:
        raise ValueError("Plays without a season cannot be stored by season.")
    table.replace_partitions(
        use_all_cores(plays, "season"),
        ["season"],
        [f"season={season}" for season in seasons],
    )


def load_snapshot(
    df: DataFrame, table: Table, file_format: str = "parquet", dry_run: bool = False
) -> str:
    """Overwrite the table and return the load status. An empty source is treated as a failed delivery and skipped."""
    if df.isEmpty():
        return EMPTY
    if dry_run:
        return DRY_RUN
    table.replace(df, file_format)
    return LOADED


def clean_rosters(rosters: DataFrame) -> DataFrame:
    """Cast mixed-type columns to consistent types. ID columns remain strings to preserve leading zeros."""
    return harmonize_types(
        rosters,
        [
            name
            for name in columns_of_type(rosters, StringType)
            if not name.endswith("_id")
        ],
    )


def clean_game_lines(lines: DataFrame) -> DataFrame:
    """Cast ``line`` to double if all its values are numeric."""
    return harmonize_types(lines, ["line"], ["double"])


def clean_win_totals(win_totals: DataFrame) -> DataFrame:
    """Cast each odds column to double if all its values are numeric."""
    return harmonize_types(win_totals, ["over_odds", "under_odds"], ["double"])


# Maps each snapshot to its source dataset in the landing zone and the transform to apply.
_SNAPSHOT_SOURCES: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]] = {
    "player_weekly": ("player_weekly", use_all_cores),
    "player_seasonal": ("player_weekly", season_rollup),
    "rosters": ("rosters", clean_rosters),
    "sc_lines": ("sc_lines", clean_game_lines),
    "win_totals": ("win_totals", clean_win_totals),
}
BRONZE_DATASETS = ("pbp", *_SNAPSHOT_SOURCES)


def prepare_snapshot(
    spark: SparkSession, data_dir: str, dataset: str, seasons: Sequence[int] | None
) -> DataFrame:
    """Read and clean a snapshot of ``dataset`` for the given seasons, or for all seasons if ``None``."""
    source_dataset, transform = _SNAPSHOT_SOURCES[dataset]
    return transform(read_delivery(spark, data_dir, source_dataset, seasons))


def load_dataset(
    lake: Lake,
    data_dir: str,
    dataset: str,
    seasons: SeasonRequest = None,
    file_format: str = DEFAULT_FORMAT,
    dry_run: bool = False,
    current_season: int | None = None,
    seasons_per_step: int | None = None,
) -> str:
    """Load a bronze dataset using its load strategy, and return ``loaded``, ``dry_run`` or ``empty``.

    ``seasons`` accepts numbers, strings or ``"all"`` and defaults to ``current_season``, which is derived from
    today's date if omitted. The dataset and format are validated before anything is read or written.
    """
    check_format(file_format)
    if dataset not in BRONZE_DATASETS:
        raise ValueError(
            f"Unknown dataset {dataset!r}; use one of {', '.join(BRONZE_DATASETS)}."
        )
    (current_season,) = resolve_seasons(current_season)
    requested = resolve_seasons(seasons, current_season)
    table = lake.bronze(dataset)
    if dataset in _SNAPSHOT_SOURCES:
        return load_snapshot(
            prepare_snapshot(lake.spark, data_dir, dataset, requested),
            table,
            file_format,
            dry_run,
        )

    plays = read_delivery(lake.spark, data_dir, dataset, requested)
    if dry_run:
        plan = plan_seasons(plays, table, requested, current_season)
    else:
        plan = load_seasons(
            plays, table, requested, current_season, file_format, seasons_per_step
        )
    if not any(entry.source_rows for entry in plan):
        return EMPTY
    return DRY_RUN if dry_run else LOADED


def run_load_requests(
    lake: Lake,
    data_dir: str,
    requests: Sequence[LoadRequest],
    current_season: int | None = None,
) -> DataFrame:
    """Run the load requests and report each one's outcome and resulting table row count.

    Different datasets load concurrently; requests for the same dataset run in order. An unsupported format is
    reported as ``rejected`` and does not stop the other requests.
    """

    def run_request(call_no: int, request: LoadRequest) -> tuple:
        try:
            outcome = load_dataset(
                lake, data_dir, *request, current_season=current_season
            )
        except UnsupportedFormatError:
            outcome = REJECTED
        table = lake.bronze(request.dataset)
        return (
            call_no,
            request.dataset,
            request.file_format,
            outcome,
            table.read().count() if table.exists() else 0,
        )

    def run_dataset_requests(dataset: str) -> list[tuple]:
        return [
            run_request(call_no, req)
            for call_no, req in enumerate(requests, start=1)
            if req.dataset == dataset
        ]

    datasets = dict.fromkeys(request.dataset for request in requests)
    reports = run_concurrently(
        lake.spark, (partial(run_dataset_requests, dataset) for dataset in datasets)
    )
    schema = "call_no int, dataset string, file_format string, outcome string, stored_rows bigint"
    return create_local_dataframe(
        lake.spark, sorted(row for report in reports for row in report), schema
    )


def compute_season_totals(plays: DataFrame) -> DataFrame:
    """Compute per-season control totals for reconciling stored plays with their source."""
    return plays.groupBy("season").agg(
        F.count("*").alias("stored_rows"),
        F.countDistinct("game_id").alias("stored_games"),
        F.zeroifnull(F.sum("yards_gained")).alias("yards"),
        F.max("landed_at").alias("last_landed_at"),
    )


def build_season_report(table: Table, **plans: Sequence[SeasonPlan]) -> DataFrame:
    """Return one row per planned season, with an action column for each named plan and the current table totals."""
    actions = [
        (entries[0].season, *(entry.action for entry in entries))
        for entries in zip(*plans.values(), strict=True)
    ]
    report = create_local_dataframe(
        table.spark,
        actions,
        ", ".join(["season int", *(f"{name} string" for name in plans)]),
    )
    return report.join(
        compute_season_totals(table.read(if_absent=schema_of("pbp"))), "season", "left"
    ).fillna(0)
