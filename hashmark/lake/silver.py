"""Build the play-by-play extract used for modelling. Jobs read it when the silver layer is their ``data_dir``."""

from collections.abc import Sequence

from pyspark.sql import functions as F

from hashmark.lake.bronze import DRY_RUN, LOADED, SKIP_EXISTS
from hashmark.lake.tables import Table
from hashmark.operators.columns import project
from hashmark.sources.schemas import schema_of

# Named after the dataset, so that the silver layer can be a job's ``data_dir``.
MODELLING_PLAYS = "pbp"

# Free text, delivery metadata and values only known after the snap.
_NON_MODELLING_COLUMNS = (
    "game_date",
    "yards_gained",
    "vegas_wp",
    "play_desc",
    "landed_at",
)


def modelling_columns() -> list[str]:
    """Return the play columns that describe the game and the pre-snap situation."""
    return [
        name for name in schema_of("pbp").names if name not in _NON_MODELLING_COLUMNS
    ]


def build_extract(
    bronze: Table,
    silver: Table,
    seasons: Sequence[int],
    columns: Sequence[str],
    dry_run: bool = False,
) -> str:
    """Copy the given seasons and columns from bronze, unless the extract exists. Raise if a column is missing."""
    if not dry_run:
        silver.finish_load()
    if silver.exists():
        return SKIP_EXISTS
    extract = project(
        bronze.read(if_absent=schema_of("pbp")).filter(F.col("season").isin(*seasons)),
        columns,
    )
    if dry_run:
        return DRY_RUN
    silver.replace(extract, partition_by=["season"] if "season" in columns else [])
    return LOADED


def refresh_extract(bronze: Table, silver: Table) -> None:
    """Overwrite the extract with the modelling columns of every season currently in bronze."""
    silver.replace(project(bronze.read(), modelling_columns()), partition_by=["season"])
