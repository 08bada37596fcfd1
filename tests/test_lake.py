from datetime import datetime
from itertools import permutations
from pathlib import Path

import pandas as pd
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from hashmark.lake import bronze, legacy, silver
from hashmark.lake.corrections import VERSION_ORDER, get_latest_versions, merge_plays
from hashmark.lake.tables import Lake, Table
from hashmark.operators.columns import MissingColumnsError, empty_to_null
from hashmark.operators.unions import union_tagged
from hashmark.plans import features, profiles
from hashmark.plans import lake as jobs
from hashmark.sources import filesystem
from hashmark.sources.formats import FILE_FORMATS, UnsupportedFormatError
from hashmark.sources.landing import read_dataset
from hashmark.sources.schemas import PLAY_KEY
from tests.comparing import assert_same_rows, run_sql
from tests.samples import get_file_mtimes, write_landing_folder, table, to_sorted_tuples


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


def make_season_plays(spark, *seasons, **columns):
    return table(spark, "pbp", [{"season": season, **columns} for season in seasons])


def read_with_plain_reader(lake_table, file_format="parquet"):
    """Read the table's path directly with Spark, as an external consumer would."""
    return lake_table.spark.read.load(lake_table.path, file_format)


def test_load_writes_only_missing_and_current_seasons(spark, lake):
    target = lake.bronze("pbp")
    seasons = [2019, 2020, 2021, 2022]
    bronze.load_seasons(
        make_season_plays(spark, 2020, 2022, week=1), target, seasons, 2022
    )
    mtimes_before = get_file_mtimes(f"{target.path}/season=2020")
    plan = bronze.load_seasons(
        make_season_plays(spark, 2018, 2020, 2021, 2022, 2022, week=2),
        target,
        seasons,
        2022,
    )
    assert [entry.action for entry in plan] == [
        "skip_empty",
        "skip_exists",
        "write",
        "replace",
    ]
    for df in (target.read(), read_with_plain_reader(target)):
        assert to_sorted_tuples(df, "season", "week") == [
            (2020, 1),
            (2021, 2),
            (2022, 2),
            (2022, 2),
        ]
    assert mtimes_before == get_file_mtimes(f"{target.path}/season=2020")
    (replaced_partition,) = Path(lake.root).glob("bronze/_pbp/*/old/season=2022")
    assert pd.read_parquet(replaced_partition).week.tolist() == [1]
    with pytest.raises(ValueError, match="stored as parquet"):
        bronze.load_seasons(
            make_season_plays(spark, 2022), target, seasons, 2022, "json"
        )


def test_backfill_resumes_after_failure(spark, lake):
    target = lake.bronze("pbp")
    seasons = [2013, 2014, 2015, 2016]
    plays = make_season_plays(spark, *seasons, *seasons).repartition(2)
    failing_df = plays.withColumn(
        "week",
        F.when(F.col("season") == 2015, F.raise_error("made-up crash")).otherwise(1),
    )
    with pytest.raises(Exception, match="made-up crash"):
        bronze.load_seasons(
            failing_df, target, seasons, 2022, "json", seasons_per_step=1
        )
    assert target.seasons() == {2013, 2014}
    plan = bronze.load_seasons(plays, target, seasons, 2022, "json", seasons_per_step=1)
    assert [entry.action for entry in plan] == [
        "skip_exists",
        "skip_exists",
        "write",
        "write",
    ]
    assert_same_rows(target.read(), plays)


def test_incomplete_staged_output_is_not_committed(spark, lake):
    target = lake.bronze("pbp")
    bronze.load_seasons(make_season_plays(spark, 2014), target, [2014], 2022, "json")
    make_season_plays(spark, 2015, 2015).write.json(
        f"{target.loading_folder}/new/season=2015"
    )
    assert target.seasons() == {2014}
    bronze.load_seasons(
        make_season_plays(spark, 2014, 2015), target, [2014, 2015], 2022, "json"
    )
    assert to_sorted_tuples(read_with_plain_reader(target, "json"), "season") == [
        (2014,),
        (2015,),
    ]


@pytest.mark.parametrize("n_renames", range(5))
def test_next_load_completes_commit_interrupted_between_renames(
    spark, lake, monkeypatch, n_renames
):
    def rename_or_fail(*args):
        if len(completed_renames) == n_renames:
            raise OSError("made-up crash")
        completed_renames.append(original_rename(*args))

    target = lake.bronze("pbp")
    completed_renames = []
    original_rename = filesystem.rename
    bronze.load_seasons(
        make_season_plays(spark, 2021, 2022, week=1), target, [2021, 2022], 2022
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(filesystem, "rename", rename_or_fail)
        bronze.load_seasons(
            make_season_plays(spark, 2022, week=2), target, [2022], 2022
        )
    bronze.load_seasons(make_season_plays(spark), target, [2022], 2022)
    assert to_sorted_tuples(read_with_plain_reader(target), "season", "week") == [
        (2021, 1),
        (2022, 2),
    ]


def test_bronze_schema_evolves_when_season_adds_column(spark, lake, tmp_path):
    for season, extra_columns in [(2021, {}), (2022, {"epa": F.lit(0.5)})]:
        make_season_plays(spark, season).withColumns(extra_columns).write.parquet(
            str(tmp_path / "pbp.parquet"), mode="append"
        )
        bronze.load_dataset(lake, str(tmp_path), "pbp", season, "parquet")
    assert to_sorted_tuples(lake.bronze("pbp").read(), "season", "epa") == [
        (2021, None),
        (2022, 0.5),
    ]


@pytest.mark.parametrize("delivery", ["json lines", "json array", "csv"])
def test_loads_json_and_csv_source_files(spark, lake, small_dir, tmp_path, delivery):
    plays = (
        pd.read_parquet(f"{small_dir}/pbp.parquet")
        .astype({"game_date": "string"})
        .assign(stadium="Made-up Park")
    )
    if delivery == "csv":
        plays.to_csv(tmp_path / "pbp.csv")
    else:
        plays.to_json(
            tmp_path / "pbp.json",
            orient="records",
            date_format="iso",
            lines=delivery == "json lines",
        )
    assert bronze.load_dataset(lake, str(tmp_path), "pbp", "all", "parquet") == "loaded"
    source_df = read_dataset(spark, small_dir, "pbp").withColumn(
        "stadium", F.lit("Made-up Park")
    )
    assert_same_rows(
        empty_to_null(lake.bronze("pbp").read()),
        empty_to_null(source_df),
        tolerance=1e-6,
    )


def test_missing_column_fails_only_dependent_jobs_and_is_named_in_error(
    spark, tmp_path
):
    make_season_plays(spark, 2022, wind=3.0).drop("spread_line").write.parquet(
        str(tmp_path / "pbp.parquet")
    )
    for job in (
        features.cover_model_frame,
        features.cover_label_counts,
        jobs.load_pbp_seasons,
    ):
        with pytest.raises(
            (MissingColumnsError, AnalysisException), match="spread_line"
        ):
            job(spark, str(tmp_path))
    assert to_sorted_tuples(profiles.wind_coverage(spark, str(tmp_path))) == [(2022, 1)]


def test_jobs_accept_bronze_and_silver_layers_as_input(spark, lake, small_dir):
    jobs.build_silver_plays(spark, small_dir, lake_root=lake.root)
    for layer in ("bronze", "silver"):
        features_df = features.cover_model_frame(spark, f"{lake.root}/{layer}")
        assert_same_rows(features_df, features.cover_model_frame(spark, small_dir))


def test_storage_error_is_not_treated_as_missing_table(spark, lake):
    assert not lake.bronze("pbp").exists()
    with pytest.raises(FileNotFoundError):
        lake.bronze("pbp").read()
    with pytest.raises(Py4JJavaError):
        Table(spark, "nowhere://bucket/pbp").exists()


def test_snapshot_load_overwrites_table_unless_input_is_empty_or_dry_run(spark, lake):
    target = lake.bronze("snapshot")
    statuses = [
        bronze.load_snapshot(make_season_plays(spark, 2020, 2021), target, "csv"),
        bronze.load_snapshot(make_season_plays(spark, 2022), target, "json"),
        bronze.load_snapshot(make_season_plays(spark), target),
        bronze.load_snapshot(make_season_plays(spark, 1999), target, dry_run=True),
    ]
    assert statuses == ["loaded", "loaded", "empty", "dry_run"]
    assert (
        to_sorted_tuples(target.read(), "season")
        == to_sorted_tuples(read_with_plain_reader(target, "json"), "season")
        == [(2022,)]
    )


@pytest.mark.parametrize("file_format", FILE_FORMATS)
@pytest.mark.parametrize("dataset", ["pbp", "rosters"])
def test_datasets_load_in_every_format(spark, lake, small_dir, dataset, file_format):
    assert (
        bronze.load_dataset(lake, small_dir, dataset, ["2021", 2022], file_format)
        == "loaded"
    )
    bronze_df = lake.bronze(dataset).read()
    source_df = read_dataset(spark, small_dir, dataset, [2021, 2022])
    assert bronze_df.columns == source_df.columns
    assert to_sorted_tuples(bronze_df, "season", "week") == to_sorted_tuples(
        source_df, "season", "week"
    )
    if dataset == "rosters":
        dtypes = dict(bronze_df.dtypes)
        assert (dtypes["birth_date"], dtypes["weight"], dtypes["espn_id"]) == (
            "date",
            "double",
            "string",
        )


def test_dry_runs_and_invalid_requests_write_nothing(lake, small_dir):
    for dataset in bronze.BRONZE_DATASETS:
        assert (
            bronze.load_dataset(lake, small_dir, dataset, "all", dry_run=True)
            == "dry_run"
        )
        assert bronze.load_dataset(lake, small_dir, dataset, 1950) == "empty"
    with pytest.raises(UnsupportedFormatError):
        bronze.load_dataset(lake, small_dir, "rosters", "all", "xml")
    with pytest.raises(ValueError, match="Unknown dataset"):
        bronze.load_dataset(lake, small_dir, "mascots", "all")
    assert not Path(lake.root).exists()


def test_rejected_request_does_not_block_remaining_requests(spark, lake, small_dir):
    requests = [
        bronze.LoadRequest("sc_lines", "all", file_format)
        for file_format in ("xml", "csv")
    ]
    n_rows = read_dataset(spark, small_dir, "sc_lines").count()
    report = bronze.run_load_requests(
        lake, small_dir, [*requests, bronze.LoadRequest("pbp", dry_run=True)], 2022
    )
    assert to_sorted_tuples(report) == [
        (1, "sc_lines", "xml", "rejected", 0),
        (2, "sc_lines", "csv", "loaded", n_rows),
        (3, "pbp", "json", "dry_run", 0),
    ]


def test_reads_legacy_pandas_exports_without_data_loss(spark, small_dir, tmp_path):
    plays = pd.read_parquet(f"{small_dir}/pbp.parquet").astype(
        {"play_id": float, "game_date": "string"}
    )
    paths = {
        file_format: str(tmp_path / f"pbp.{file_format}")
        for file_format in ("csv", "json")
    }
    plays.to_csv(paths["csv"])
    plays.to_json(paths["json"], orient="records", date_format="iso")
    source_df = union_tagged(
        dict.fromkeys(paths, read_dataset(spark, small_dir, "pbp")), "file_format"
    )
    legacy_df = legacy.read_legacy_plays(spark, paths)
    assert_same_rows(empty_to_null(legacy_df), empty_to_null(source_df), tolerance=1e-6)
    assert_same_rows(
        legacy.compute_legacy_totals(legacy_df), legacy.compute_legacy_totals(source_df)
    )


def test_load_planning_does_not_modify_files(spark, lake, small_dir):
    bronze.load_dataset(lake, small_dir, "pbp", [2021, 2022])
    mtimes_before = get_file_mtimes(lake.root)
    actions = dict(
        to_sorted_tuples(
            jobs.plan_pbp_load(spark, small_dir, lake_root=lake.root),
            "season",
            "action",
        )
    )
    assert (actions[2001], actions[2021], actions[2022]) == (
        "skip_empty",
        "skip_exists",
        "replace",
    )
    assert get_file_mtimes(lake.root) == mtimes_before


def test_silver_extract_is_built_once(spark, lake):
    source = lake.bronze("pbp")
    extract = lake.silver("plays")
    source.replace(make_season_plays(spark, 2020, 2021, 2022), partition_by=["season"])
    with pytest.raises(MissingColumnsError, match="epa"):
        silver.build_extract(source, extract, [2020], ["season", "epa"])
    assert (
        silver.build_extract(source, extract, [2020], ["season", "week"], dry_run=True)
        == "dry_run"
    )
    assert (
        silver.build_extract(source, extract, [2020, 2021], ["season", "week"])
        == "loaded"
    )
    assert (
        silver.build_extract(source, extract, [2022], ["season", "week"])
        == "skip_exists"
    )
    assert to_sorted_tuples(extract.read()) == [(2020, 1), (2021, 1)]


def version(play_id, day, **columns):
    return {"play_id": play_id, "landed_at": datetime(2022, 1, day), **columns}


BATCHES = [
    [
        version(1, 1, yards_gained=9),
        version(2, 1, season=2019),
        version(3, 1, yards_gained=None),
    ],
    [
        version(1, 2, yards_gained=4),
        version(1, 2, yards_gained=4),
        version(3, 1, yards_gained=-5),
    ],
    [version(2, 3, season=2021), version(4, 1)],
]


@pytest.mark.parametrize("order", list(permutations(range(3)))[::2])
def test_merge_is_independent_of_batch_order(spark, lake, order):
    target = lake.silver("plays")
    for batch_index in order:
        merge_plays(target, table(spark, "pbp", BATCHES[batch_index]))
    expected = [(1, 2020, 4), (2, 2021, None), (3, 2020, -5), (4, 2020, None)]
    assert (
        to_sorted_tuples(
            read_with_plain_reader(target), "play_id", "season", "yards_gained"
        )
        == expected
    )
    assert target.seasons() == {2020, 2021}


def test_replayed_batch_writes_nothing(spark, lake, dirty_dir):
    target = lake.silver("plays")
    plays = read_dataset(spark, dirty_dir, "pbp")
    batches = plays.randomSplit([1.0, 1.0], seed=1)
    assert all([merge_plays(target, batch) for batch in batches])
    mtimes_before = get_file_mtimes(lake.root)
    assert merge_plays(target, batches[0]) == []
    assert get_file_mtimes(lake.root) == mtimes_before
    columns = [*PLAY_KEY, *VERSION_ORDER]
    assert_same_rows(
        target.read().select(columns), get_latest_versions(plays).select(columns)
    )


def test_merge_rewrites_only_affected_bucket(spark, lake):
    target = lake.silver("plays")
    merge_plays(
        target,
        table(spark, "pbp", [version(1, 1, game_id=f"g{i}") for i in range(99)]),
        buckets_per_season=8,
    )
    mtimes_before = get_file_mtimes(f"{target.path}/season=2020")
    assert merge_plays(
        target, table(spark, "pbp", [version(1, 2, yards_gained=7)])
    ) == [2020]
    changed_buckets = {
        Path(file).parent
        for file, _ in mtimes_before.items()
        ^ get_file_mtimes(f"{target.path}/season=2020").items()
    }
    assert (
        len(changed_buckets) == 1
        and len({Path(file).parent for file in mtimes_before}) == 8
    )
    assert read_with_plain_reader(target).agg(
        F.count("*"), F.sum("yards_gained")
    ).first() == (99, 7)


def test_warehouse_retains_all_seasons_and_applies_late_corrections(
    spark, lake, tmp_path
):
    season_rows = [{"season": season} for season in (1998, 2010, 2023)]
    other_datasets = {
        "player_weekly": season_rows,
        "rosters": season_rows,
        "sc_lines": [],
        "win_totals": [],
    }
    initial_batch = [
        version(1, 1, game_id=f"g{row['season']}", yards_gained=1, **row)
        for row in season_rows
    ]
    correction_batch = [version(1, 2, game_id="g2010", season=2010, yards_gained=9)]
    for name, plays in [("first", initial_batch), ("second", correction_batch)]:
        landing_dir = write_landing_folder(
            spark, tmp_path / name, pbp=plays, **other_datasets
        )
        jobs.load_to_warehouse(
            spark, landing_dir, lake_root=lake.root, database="rerun"
        )
    assert to_sorted_tuples(
        spark.table("rerun.fact_play"), "season", "yards_gained"
    ) == [(1998, 1), (2010, 9), (2023, 1)]
    assert to_sorted_tuples(spark.table("rerun.fact_player_week"), "season") == [
        (1998,),
        (2010,),
        (2023,),
    ]


def test_manifest_matches_file_metadata_and_is_appended_to_audit_log(
    spark, lake, small_dir
):
    for dataset in ("pbp", "rosters"):
        bronze.load_dataset(lake, small_dir, dataset, "all", "parquet")
    mtimes_before = get_file_mtimes(f"{lake.root}/bronze")
    for _ in range(2):
        manifest = {
            row.object_name: row
            for row in jobs.lake_manifest(
                spark, small_dir, lake_root=lake.root
            ).collect()
        }
    assert len(manifest) == 29 and lake.audit("manifests").read().count() == 58
    assert get_file_mtimes(f"{lake.root}/bronze") == mtimes_before
    assert (
        manifest["pbp/2001"][1:]
        == manifest["sc_lines"][1:]
        == (False, 0, None, None, None)
    )
    for name, pattern, seasons in [
        ("pbp/2022", "pbp/season=2022", [2022]),
        ("rosters", "rosters", None),
    ]:
        stats = [
            file.stat() for file in Path(lake.root).glob(f"bronze/{pattern}/*.parquet")
        ]
        n_rows = read_dataset(spark, small_dir, name.split("/")[0], seasons).count()
        assert manifest[name][1:5] == (
            True,
            n_rows,
            len(stats),
            sum(stat.st_size for stat in stats),
        )
        assert manifest[name].modified_at.timestamp() == pytest.approx(
            max(stat.st_mtime for stat in stats), abs=0.01
        )


def test_warehouse_has_unique_keys_and_referential_integrity(spark, lake, dirty_dir):
    report = jobs.load_to_warehouse(
        spark, dirty_dir, lake_root=lake.root, database="star"
    )
    expected_sql = """
        SELECT 'dim_game' AS table_name, count(DISTINCT game_id) AS n_rows FROM pbp
        UNION ALL SELECT 'fact_play', count(DISTINCT (game_id, play_id)) FROM pbp
        UNION ALL SELECT 'fact_player_week', count(DISTINCT (player_id, season, week)) FROM player_weekly
        UNION ALL SELECT 'dim_player', count(player_id)
            FROM (SELECT player_id FROM rosters UNION SELECT player_id FROM player_weekly)
    """
    counts = {
        name: n_rows for name, n_rows, n_keys in report.collect() if n_rows == n_keys
    }
    assert len(counts) == 5
    assert all(
        counts[row["table_name"]] == row["n_rows"]
        for row in run_sql(expected_sql, dirty_dir).to_pylist()
    )
    anti_joins = [
        "star.fact_play ANTI JOIN star.dim_game USING (game_id)",
        "star.fact_player_week ANTI JOIN star.dim_player USING (player_id)",
        "star.dim_game g ANTI JOIN star.dim_team_season t ON g.season = t.season AND g.away_team = t.team",
    ]
    assert [spark.sql(f"SELECT * FROM {join}").count() for join in anti_joins] == [
        0,
        0,
        0,
    ]
    wins, losses = spark.sql(
        "SELECT sum(wins), sum(losses) FROM star.dim_team_season"
    ).first()
    assert wins == losses > 0
