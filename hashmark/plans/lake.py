"""Jobs that load, audit and profile the data lake. Jobs that write data read it back to build their result."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from hashmark.lake import audit, bronze, silver, warehouse
from hashmark.lake.corrections import BUCKETS_PER_SEASON, LATEST_PLAYS, merge_plays
from hashmark.lake.cover_frame import StoredCoverFrame
from hashmark.lake.deliveries import load_deliveries
from hashmark.lake.silver import MODELLING_PLAYS
from hashmark.lake.tables import Lake
from hashmark.operators.columns import columns_of_type, create_local_dataframe
from hashmark.operators.grain import audit_grain
from hashmark.operators.unions import union_tagged
from hashmark.seasons import ALL_SEASONS
from hashmark.session import run_concurrently
from hashmark.sources import filesystem
from hashmark.sources.landing import read_delivery
from hashmark.sources.schemas import GRAINS, schema_of

CURRENT_SEASON = ALL_SEASONS[-1]


def _load_all_plays(lake: Lake, data_dir: str) -> None:
    bronze.load_dataset(
        lake, data_dir, "pbp", "all", "parquet", current_season=CURRENT_SEASON
    )


def _load_full_snapshot(lake: Lake, data_dir: str, dataset: str) -> None:
    bronze.load_snapshot(
        read_delivery(lake.spark, data_dir, dataset), lake.bronze(dataset)
    )


def _refresh_snapshot(
    lake: Lake, data_dir: str, dataset: str, seasons: Sequence[int] | None = ALL_SEASONS
) -> DataFrame:
    snapshot_df = bronze.prepare_snapshot(lake.spark, data_dir, dataset, seasons)
    bronze.load_snapshot(snapshot_df, lake.bronze(dataset))
    return lake.bronze(dataset).read(if_absent=snapshot_df.schema)


def _split_numeric_and_text(df: DataFrame, *columns: str) -> DataFrame:
    """Split columns with inferred types into ``<column>_number`` and ``<column>_text`` to keep the schema stable."""
    string_cols = columns_of_type(df, StringType)
    exprs = {}
    for name in columns:
        exprs[f"{name}_number"] = (
            F.lit(None) if name in string_cols else F.col(name)
        ).cast("double")
        exprs[f"{name}_text"] = (
            F.col(name) if name in string_cols else F.lit(None)
        ).cast("string")
    return df.withColumns(exprs).drop(*columns)


def load_pbp_seasons(
    spark: SparkSession, data_dir: str, *, lake_root: str | None = None
) -> DataFrame:
    """Load plays into bronze by season and report each season's load action and stored contents.

    Past seasons are immutable, so they are written once and their late-arriving rows are ignored. Only the current
    season is overwritten.
    """
    table = Lake.at(spark, lake_root).bronze("pbp")
    plays_df = read_delivery(spark, data_dir, "pbp", ALL_SEASONS)
    return bronze.build_season_report(
        table, action=bronze.load_seasons(plays_df, table, ALL_SEASONS, CURRENT_SEASON)
    )


def plan_pbp_load(
    spark: SparkSession, data_dir: str, *, lake_root: str | None = None
) -> DataFrame:
    """Dry-run a load of all plays and return the planned action for each season.

    The current season is inferred from the latest landing time. Nothing is written.
    """
    table = Lake.at(spark, lake_root).bronze("pbp")
    plays_df = read_delivery(spark, data_dir, "pbp")
    plan = bronze.plan_seasons(
        plays_df, table, ALL_SEASONS, bronze.latest_season(plays_df)
    )
    schema = "season int, source_rows bigint, is_stored boolean, is_current boolean, action string"
    return create_local_dataframe(spark, plan, schema)


def merge_play_corrections(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_root: str | None = None,
    buckets_per_season: int = BUCKETS_PER_SEASON,
) -> DataFrame:
    """Upsert landed plays from any season into the silver table that holds the latest version of each play.

    An older version never overwrites a newer one, so out-of-order and duplicate deliveries are safe.
    """
    table = Lake.at(spark, lake_root).silver(LATEST_PLAYS)
    merge_plays(table, read_delivery(spark, data_dir, "pbp"), buckets_per_season)
    return table.read()


def propagate_play_corrections(
    spark: SparkSession, data_dir: str, *, lake_root: str | None = None
) -> DataFrame:
    """Apply late-arriving and corrected plays to the play and feature tables, and log the changed feature rows.

    ``change`` is ``insert``, ``update`` or ``delete``; deletes carry the old values. A new opening kickoff also affects
    plays outside the delivery. Both tables match a full rebuild afterwards, and a replay is a no-op that logs nothing.
    """
    return StoredCoverFrame.in_lake(Lake.at(spark, lake_root)).apply(
        read_delivery(spark, data_dir, "pbp")
    )


def load_mixed_deliveries(
    spark: SparkSession, data_dir: str, *, lake_root: str | None = None
) -> DataFrame:
    """Load a directory of Parquet, CSV and JSON play deliveries into one bronze table, and log the status of each.

    Each directory entry is one delivery, and together they overwrite the seasons they contain. Schemas are merged
    across deliveries. A delivery missing ``game_id``, ``play_id`` or ``season`` is rejected.
    """
    lake = Lake.at(spark, lake_root)
    names = filesystem.list_names(spark, data_dir)
    paths = [f"{data_dir}/{name}" for name in names if not name.startswith(("_", "."))]
    if not paths:
        raise FileNotFoundError(f"{data_dir} holds no deliveries.")
    audit.append_audit_log(
        lake.audit("deliveries"), load_deliveries(lake.bronze("pbp"), paths)
    )
    return lake.bronze("pbp").read()


def load_player_seasonal(
    spark: SparkSession, data_dir: str, *, lake_root: str | None = None
) -> DataFrame:
    """Aggregate weekly player stats by season and overwrite their bronze snapshot.

    Returns one row per player, season and season type. ``games`` counts the weekly rows, and an all-null stat sums
    to 0.
    """
    return _refresh_snapshot(Lake.at(spark, lake_root), data_dir, "player_seasonal")


def load_rosters(
    spark: SparkSession, data_dir: str, *, lake_root: str | None = None
) -> DataFrame:
    """Infer types for mixed-type roster columns, overwrite the bronze snapshot, and log and return its profile.

    To avoid data loss, a string column is cast to a date or number only if every value parses. IDs remain strings.
    """
    lake = Lake.at(spark, lake_root)
    return audit.record_profile(
        lake, "rosters", _refresh_snapshot(lake, data_dir, "rosters")
    )


def load_sc_lines(
    spark: SparkSession, data_dir: str, *, lake_root: str | None = None
) -> DataFrame:
    """Infer types for the game betting lines, overwrite their bronze snapshot and log its profile.

    ``line`` is stored as a number if every value is numeric, otherwise as a string. It is returned as
    ``line_number`` or ``line_text``.
    """
    lake = Lake.at(spark, lake_root)
    snapshot_df = _refresh_snapshot(lake, data_dir, "sc_lines")
    audit.record_profile(lake, "sc_lines", snapshot_df)
    return _split_numeric_and_text(snapshot_df, "line")


def load_win_totals(
    spark: SparkSession, data_dir: str, *, lake_root: str | None = None
) -> DataFrame:
    """Infer types for the preseason win total odds, overwrite their bronze snapshot and log its profile.

    A single ``EVEN`` keeps the whole column a string. Each odds column is returned as a ``_number``/``_text`` pair.
    """
    lake = Lake.at(spark, lake_root)
    snapshot_df = _refresh_snapshot(lake, data_dir, "win_totals")
    audit.record_profile(lake, "win_totals", snapshot_df)
    return _split_numeric_and_text(snapshot_df, "over_odds", "under_odds")


def build_silver_plays(
    spark: SparkSession, data_dir: str, *, lake_root: str | None = None
) -> DataFrame:
    """Build the all-seasons modelling extract from bronze. The subsequent current-season build leaves it unchanged.

    The extract drops free text and other unused columns so that the models do not have to read them.
    """
    lake = Lake.at(spark, lake_root)
    columns = silver.modelling_columns()
    _load_all_plays(lake, data_dir)
    for seasons in (ALL_SEASONS, [CURRENT_SEASON]):
        silver.build_extract(
            lake.bronze("pbp"), lake.silver(MODELLING_PLAYS), seasons, columns
        )
    return (
        lake.silver(MODELLING_PLAYS).read(if_absent=schema_of("pbp")).select(*columns)
    )


def lake_manifest(
    spark: SparkSession, data_dir: str, *, lake_root: str | None = None
) -> DataFrame:
    """Build and log a manifest of bronze objects with their size and age.

    Missing objects are listed too, to expose gaps in the history. Without ``lake_root``, the main feeds load first.
    """
    lake = Lake.at(spark, lake_root)
    if lake_root is None:
        tasks = [
            partial(_load_full_snapshot, lake, data_dir, name)
            for name in ("player_weekly", "rosters", "sc_lines")
        ]
        run_concurrently(spark, [partial(_load_all_plays, lake, data_dir), *tasks])
    return audit.append_audit_log(
        lake.audit("manifests"), audit.build_manifest(lake, ALL_SEASONS)
    )


def audit_table_grains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each landed dataset's expected grain for null keys, duplicate keys and conflicting versions.

    The feeds do not enforce key uniqueness, so this shows how much a join on those keys would fan out.
    """
    audits = {
        name: audit_grain(read_delivery(spark, data_dir, name), keys)
        for name, keys in GRAINS.items()
    }
    return union_tagged(audits, "dataset")


def load_to_warehouse(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_root: str | None = None,
    database: str = "football",
) -> DataFrame:
    """Load all feeds and seasons through the lake into a star schema in ``database``; return row and key counts.

    Plays come from the silver table of latest versions, so a rerun also picks up corrections to past seasons. The
    warehouse holds one row per key, so end users can join and aggregate without handling corrections themselves.
    """
    lake = Lake.at(spark, lake_root)

    def load_silver_plays() -> DataFrame:
        latest_df = merge_play_corrections(spark, data_dir, lake_root=lake.root)
        return latest_df.select(
            *silver.modelling_columns(), "yards_gained", "landed_at"
        )

    datasets = ("player_weekly", "rosters", "sc_lines", "win_totals")
    tasks = [
        partial(_refresh_snapshot, lake, data_dir, name, seasons=None)
        for name in datasets
    ]
    warehouse.load_warehouse(
        lake, database, *run_concurrently(spark, [load_silver_plays, *tasks])
    )
    audits = {
        name: audit_grain(spark.table(f"{database}.{name}").select(*keys), keys).select(
            "n_rows", "n_keys"
        )
        for name, keys in warehouse.WAREHOUSE_KEYS.items()
    }
    return union_tagged(audits, "table_name")
