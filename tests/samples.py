"""Small sample tables for tests. All teams, players and data quality issues are synthetic."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from hashmark.operators.columns import create_local_dataframe
from hashmark.sources.schemas import DECLARED_DATASETS, schema_of

_DEFAULTS = {
    "pbp": {
        "game_id": "g1",
        "play_id": 10,
        "season": 2020,
        "week": 1,
        "season_type": "REG",
        "home_team": "HOME",
        "away_team": "AWAY",
        "result": -15,
        "spread_line": -6.5,
        "posteam": "HOME",
        "posteam_type": "home",
        "play_type": "run",
        "game_half": "Half1",
        "half_seconds_remaining": 1796,
        "game_seconds_remaining": 3596,
        "down": 1,
        "ydstogo": 10,
        "yardline_100": 75,
        "score_differential": 0,
        "posteam_timeouts_remaining": 3,
        "defteam_timeouts_remaining": 3,
        "landed_at": datetime(2020, 9, 14),
    },
    "game_states": {
        "state_id": 1,
        "asked_at": datetime(2022, 10, 2),
        "away_team": "AWAY",
        "home_team": "HOME",
        "posteam": "AWAY",
        "away_score": 0,
        "home_score": 0,
        "away_timeouts_remaining": 3,
        "home_timeouts_remaining": 2,
        "away_spread": -3.0,
        "qtr": 1,
        "clock_time": "15:00",
        "down": 1,
        "ydstogo": 10,
        "yardline_100": 75,
        "receive_2h_ko": 0,
        "is_pat": 0,
    },
    "player_weekly": {
        "player_id": "p1",
        "season": 2022,
        "week": 1,
        "season_type": "REG",
        "recent_team": "HOME",
    },
    "rosters": {"season": 2022, "team": "HOME"},
    "prop_pages": {
        "page_id": 1,
        "url": "board?subcategory=rec-yards",
        "captured_at": datetime(2022, 8, 1),
    },
    "draft_log": {
        "draft_id": 1,
        "pick_no": 1,
        "team": 0,
        "logged_at": datetime(2022, 8, 1),
    },
}

# Columns that are never null in the source feeds, and datasets whose ID determines a row's content.
_NON_NULL_COLUMNS = {
    "pbp": "game_id play_id season week home_team away_team landed_at",
    "player_weekly": "player_id season season_type week",
    "rosters": "season team",
    "sc_lines": "game_id season",
    "win_totals": "season team",
    "prop_pages": "page_id url captured_at",
    "game_states": "state_id asked_at",
    "draft_log": "draft_id pick_no team logged_at",
    "projections": "input_order player",
}
_DATASETS_WITH_IDS = ("prop_pages", "projections", "game_states")


def table(spark: SparkSession, dataset: str, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame with the dataset's schema, filling unspecified columns with defaults or nulls."""
    schema = schema_of(dataset)
    records = [
        dict.fromkeys(schema.names) | _DEFAULTS.get(dataset, {}) | row for row in rows
    ]
    return create_local_dataframe(
        spark, [[*record.values()] for record in records], schema.toDDL()
    )


def write_landing_folder(
    spark: SparkSession, folder: Path, **datasets: Iterable[dict]
) -> str:
    """Write sample datasets to a landing folder as Parquet and return the folder path."""
    for dataset, rows in datasets.items():
        table(spark, dataset, rows).write.parquet(str(folder / f"{dataset}.parquet"))
    return str(folder)


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in ascending order."""
    selected_df = df.select(*columns) if columns else df
    return [
        tuple(row)
        for row in selected_df.orderBy(
            *range(1, len(selected_df.columns) + 1)
        ).collect()
    ]


def read_csv_folder(folder: Path) -> pd.DataFrame:
    """Read a folder's CSV files with pandas and concatenate them in filename order."""
    files = sorted(folder.glob("*.csv"))
    return pd.concat(
        [pd.read_csv(file, float_precision="round_trip") for file in files],
        ignore_index=True,
    )


def get_file_mtimes(folder: Path | str) -> dict[str, int]:
    """Map each file under a folder to its modification time in nanoseconds."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def write_dirty_copy(source: str, target: Path) -> None:
    """Copy the datasets, injecting random nulls, exact duplicates and near-duplicates with values from other rows."""
    rng = np.random.default_rng(7)
    for dataset in DECLARED_DATASETS:
        arrow_table = pq.read_table(Path(source, f"{dataset}.parquet"))
        if dataset in _DATASETS_WITH_IDS:
            arrow_table = arrow_table.take(
                np.unique(arrow_table[0], return_index=True)[1]
            )
        n_rows, n_duplicates = len(arrow_table), len(arrow_table) // 10 + 1
        if dataset not in _DATASETS_WITH_IDS:
            base_indices, other_indices = rng.integers(n_rows, size=(2, n_duplicates))
            mixed_columns = [
                column.take(
                    np.where(
                        rng.random(n_duplicates) < 0.15, other_indices, base_indices
                    )
                )
                for column in arrow_table.columns
            ]
            arrow_table = pa.concat_tables(
                [arrow_table, pa.table(mixed_columns, schema=arrow_table.schema)]
            )
        non_null_columns = _NON_NULL_COLUMNS[dataset].split()
        columns = [
            (
                column
                if name in non_null_columns
                else pc.if_else(rng.random(len(arrow_table)) < 0.03, None, column)
            )
            for name, column in zip(
                arrow_table.column_names, arrow_table.columns, strict=True
            )
        ]
        arrow_table = pa.table(columns, names=arrow_table.column_names)
        if dataset not in ("prop_pages", "projections"):
            arrow_table = pa.concat_tables(
                [arrow_table, arrow_table.take(rng.integers(n_rows, size=n_duplicates))]
            )
        pq.write_table(
            arrow_table.take(rng.permutation(len(arrow_table))),
            target / f"{dataset}.parquet",
        )
