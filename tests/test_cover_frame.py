from datetime import datetime

import pytest

from hashmark.football.features import with_play_features
from hashmark.lake import cover_frame
from hashmark.lake.corrections import get_latest_versions, merge_plays
from hashmark.lake.cover_frame import FRAME_COLUMNS, StoredCoverFrame
from hashmark.lake.tables import Lake
from hashmark.plans.lake import propagate_play_corrections
from tests.comparing import assert_same_rows
from tests.samples import get_file_mtimes, write_landing_folder, table, to_sorted_tuples

LATE_ARRIVAL = {"landed_at": datetime(2023, 1, 1)}
INITIAL_PLAYS = [
    {"play_id": 5, "play_type": "kickoff", "down": None},
    *({"play_id": play_id} for play_id in (10, 20)),
    *({"game_id": "g2", "play_id": play_id} for play_id in (10, 20, 30, 40)),
    {"game_id": "g3", "season": 2005},
]
DELIVERED_PLAYS = [
    {
        "play_id": 1,
        "play_type": "kickoff",
        "down": None,
        "posteam_type": "away",
        **LATE_ARRIVAL,
    },
    {"play_id": 20, "down": None, **LATE_ARRIVAL},
    {"play_id": 30, **LATE_ARRIVAL},
    {"game_id": "g2", "play_id": 10, "yards_gained": 9, **LATE_ARRIVAL},
    {"game_id": "g2", "play_id": 20, "down": 4, "landed_at": datetime(2019, 1, 1)},
    {"game_id": "g2", "play_id": 30, "season": 2021, **LATE_ARRIVAL},
    {"game_id": "g2", "play_id": 40, "down": 2},
]
CHANGE_COLUMNS = (
    "game_id",
    "play_id",
    "season",
    "down",
    "receive_2h_ko",
    "change",
    "was_delivered",
)
EXPECTED_CHANGES = [
    ("g1", 10, 2020, 1, 1, "update", False),
    ("g1", 20, 2020, 1, 0, "delete", True),
    ("g1", 30, 2020, 1, 1, "insert", True),
    ("g2", 30, 2021, 1, 1, "update", True),
    ("g2", 40, 2020, 2, 1, "update", True),
]


@pytest.fixture
def tables(spark, tmp_path):
    return StoredCoverFrame.in_lake(Lake(spark, str(tmp_path / "lake")))


def assert_matches_full_rebuild(spark, tables):
    plays_df = get_latest_versions(table(spark, "pbp", INITIAL_PLAYS + DELIVERED_PLAYS))
    assert_same_rows(
        spark.read.parquet(tables.plays.path).select(plays_df.columns), plays_df
    )
    feature_dfs = spark.read.parquet(tables.frame.path), with_play_features(plays_df)
    assert_same_rows(*(df.select(*FRAME_COLUMNS) for df in feature_dfs))


def test_delivery_updates_affected_games_and_replay_is_noop(spark, tables, tmp_path):
    tables.rebuild(table(spark, "pbp", INITIAL_PLAYS))
    other_season_mtimes = get_file_mtimes(f"{tables.frame.path}/season=2005")
    assert (
        to_sorted_tuples(
            tables.apply(table(spark, "pbp", DELIVERED_PLAYS * 2)), *CHANGE_COLUMNS
        )
        == EXPECTED_CHANGES
    )
    assert_matches_full_rebuild(spark, tables)
    mtimes_before_replay = get_file_mtimes(tmp_path)
    assert (
        other_season_mtimes
        and other_season_mtimes.items() < mtimes_before_replay.items()
    )
    assert tables.apply(table(spark, "pbp", DELIVERED_PLAYS)).isEmpty()
    assert get_file_mtimes(tmp_path) == mtimes_before_replay


def test_crash_after_logging_does_not_lose_or_duplicate_changes(
    spark, tables, monkeypatch
):
    tables.rebuild(table(spark, "pbp", INITIAL_PLAYS))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(cover_frame, "rewrite_buckets", lambda *_: 1 / 0)
        tables.apply(table(spark, "pbp", DELIVERED_PLAYS))
    assert (
        to_sorted_tuples(
            tables.apply(table(spark, "pbp", DELIVERED_PLAYS)), *CHANGE_COLUMNS
        )
        == EXPECTED_CHANGES
        == to_sorted_tuples(tables.log.read(), *CHANGE_COLUMNS)
    )
    assert_matches_full_rebuild(spark, tables)


def test_initial_load_logs_inserts_and_each_delivery_increments_revision(spark, tables):
    assert (
        to_sorted_tuples(tables.apply(table(spark, "pbp", INITIAL_PLAYS)), "change")
        == [("insert",)] * 7
    )
    assert (
        to_sorted_tuples(
            tables.apply(table(spark, "pbp", DELIVERED_PLAYS)), *CHANGE_COLUMNS
        )
        == EXPECTED_CHANGES
    )
    assert to_sorted_tuples(tables.log.read().groupBy("revision").count()) == [
        (1, 7),
        (2, 5),
    ]


def test_job_builds_missing_cover_frame_before_applying_corrections(
    spark, tables, tmp_path
):
    merge_plays(tables.plays, table(spark, "pbp", INITIAL_PLAYS), buckets_per_season=3)
    landing_dir = write_landing_folder(spark, tmp_path / "landed", pbp=DELIVERED_PLAYS)
    assert (
        to_sorted_tuples(
            propagate_play_corrections(
                spark, landing_dir, lake_root=str(tmp_path / "lake")
            ),
            *CHANGE_COLUMNS,
        )
        == EXPECTED_CHANGES
    )
