"""Tests that loads and exports keep shuffle and write sizes bounded relative to their input."""

import gzip
import json

import pytest

from hashmark.lake import bronze
from hashmark.lake.corrections import merge_plays
from hashmark.lake.cover_frame import StoredCoverFrame
from hashmark.lake.legacy import compute_legacy_totals
from hashmark.lake.tables import Lake
from hashmark.operators.joins import key_hash, key_sieve
from hashmark.plans.exports import export_plays_csv
from hashmark.plans.lake import load_mixed_deliveries, load_to_warehouse
from hashmark.sources.landing import read_dataset
from tests.costs import write_multi_file_plays, measured
from tests.samples import write_landing_folder, session_settings


@pytest.fixture(scope="module")
def landed(spark, medium_dir, tmp_path_factory):
    return write_multi_file_plays(spark, medium_dir, tmp_path_factory.mktemp("landed"))


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


def test_json_load_compresses_output_with_minimal_shuffle(
    spark, landed, lake, tmp_path
):
    landing_dir, full_shuffle_size = landed
    with measured(spark) as metrics:
        bronze.load_dataset(lake, landing_dir, "pbp", "all", "json")
    payloads = [
        gzip.decompress(file.read_bytes())
        for file in tmp_path.glob("lake/bronze/pbp/*/*.json.gz")
    ]
    records = [
        json.loads(line) for payload in payloads for line in payload.splitlines()
    ]
    assert len(records) == read_dataset(spark, landing_dir, "pbp").count()
    assert (
        metrics["wrote"] < sum(map(len, payloads)) / 5
        and metrics["shuffled"] < full_shuffle_size / 10
    )


def test_merge_is_idempotent_and_avoids_full_shuffle(spark, landed, lake):
    landing_dir, full_shuffle_size = landed
    with measured(spark) as metrics:
        changed = [
            merge_plays(lake.silver("plays"), read_dataset(spark, landing_dir, "pbp"))
            for _ in range(2)
        ]
    assert changed[0] and not changed[1] and metrics["shuffled"] < full_shuffle_size


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark):
    with key_sieve(spark.range(0, 9000, 3).select(key_hash(["id"])), ["id"]) as split:
        matched, unmatched = (
            {row.id for row in df.collect()}
            for df in split(spark.range(9000).selectExpr("int(id)"))
        )
    assert (
        set(range(0, 9000, 3)) <= matched
        and len(matched) < 3050
        and unmatched == set(range(9000)) - matched
    )


def test_incremental_update_shuffles_only_affected_games_with_auto_broadcast_disabled(
    spark, landed, lake
):
    (landing_dir, full_shuffle_size), cover_frame = landed, StoredCoverFrame.in_lake(
        lake
    )
    plays_df = read_dataset(spark, landing_dir, "pbp")
    cover_frame.rebuild(plays_df)
    single_game_df = plays_df.filter(plays_df.game_id == plays_df.first().game_id)
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), measured(spark) as metrics:
        assert cover_frame.apply(single_game_df).isEmpty()
    assert metrics["shuffled"] < full_shuffle_size / 10


def test_large_deliveries_load_to_bronze_with_minimal_shuffle(spark, landed):
    landing_dir, full_shuffle_size = landed
    with measured(spark) as metrics:
        df = load_mixed_deliveries(spark, landing_dir)
    assert (
        df.count() == read_dataset(spark, landing_dir, "pbp").count()
        and metrics["shuffled"] < full_shuffle_size / 10
    )


def test_warehouse_load_avoids_full_shuffle(spark, medium_dir, tmp_path):
    write_landing_folder(
        spark, tmp_path, player_weekly=[], rosters=[], sc_lines=[], win_totals=[]
    )
    landing_dir, full_shuffle_size = write_multi_file_plays(spark, medium_dir, tmp_path)
    with measured(spark) as metrics:
        load_to_warehouse(spark, landing_dir, database="lean")
    assert metrics["shuffled"] < full_shuffle_size / 2


def test_legacy_totals_count_plays_exactly_with_less_shuffle_than_distinct(spark):
    play_id = "if(id % 1000 = 0, NULL, (id DIV 2 - 20000) + (id DIV 90000) * 4000000000000) AS play_id"
    columns = (
        "'csv' AS file_format",
        "2020 AS season",
        "nullif(string(id DIV 30000), '1') AS game_id",
        "1 AS down",
    )
    df = spark.range(0, 100_000, 1, 2).selectExpr(
        play_id, *columns, "hash(id) AS yards_gained", "'ab' AS play_desc"
    )
    with measured(spark) as baseline_metrics:
        n_plays = df.select("game_id", "play_id").distinct().count()
    with measured(spark) as metrics:
        (totals,) = compute_legacy_totals(df).collect()
    total_yards = df.groupBy().sum("yards_gained").first()[0]
    assert totals == ("csv", 2020, 100_000, n_plays, 100_000, total_yards, 200_000)
    assert metrics["shuffled"] < baseline_metrics["shuffled"] / 5


def test_large_csv_exports_are_written_without_a_shuffle(spark, landed):
    landing_dir, _ = landed
    with measured(spark) as metrics:
        exported_df = export_plays_csv(spark, landing_dir)
    assert (
        exported_df.count() == read_dataset(spark, landing_dir, "pbp").count()
        and metrics["shuffled"] == 0
    )
