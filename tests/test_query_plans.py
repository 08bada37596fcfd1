"""Tests for the physical plan properties that jobs need to scale to large or skewed data."""

import re

import pytest
from pyspark.sql import functions as F

from hashmark.football import fantasy, features, players, plays, teams
from hashmark.lake import bronze
from hashmark.lake.tables import Lake
from hashmark.models.stored_predictions import attach_predictions
from hashmark.operators.encoding import Vocabulary
from hashmark.plans import evaluation, preparation, profiles, props
from hashmark.plans import fantasy as fantasy_jobs
from hashmark.plans import features as feature_jobs
from hashmark.plans import teams as team_jobs
from hashmark.scratch import materialize
from hashmark.sources.landing import read_dataset
from tests.comparing import assert_same_rows
from tests.samples import session_settings, table

# Simulate large tables with test-sized data: disable automatic broadcast joins and lower skew thresholds to kilobytes.
# Skew join optimization is not forced, to match an externally created SparkSession.
LARGE_TABLE_CONF = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def with_hot_key(spark, data_dir, dataset, **key):
    """Return the dataset with about half of its rows assigned to one key to simulate skew."""
    df = read_dataset(spark, data_dir, dataset).withColumn("is_hot", F.rand(1) < 0.5)
    skewed_columns = {
        name: F.when(F.col("is_hot"), value).otherwise(F.col(name))
        for name, value in key.items()
    }
    return materialize(df.withColumns(skewed_columns).drop("is_hot").repartition(8))


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = get_final_plan(profiles.wind_coverage(spark, small_dir))
    assert "EqualTo(season_type,REG)" in plan and "IsNotNull(wind)" in plan
    assert "ReadSchema: struct<season:int,season_type:string,wind:double>" in plan


def test_bronze_season_filter_uses_partition_pruning(spark, small_dir, tmp_path):
    lake = Lake(spark, str(tmp_path))
    bronze.load_dataset(lake, small_dir, "pbp", "all", "parquet")
    assert re.search(
        r"PartitionFilters: \[[^]]*= 2022",
        get_final_plan(lake.bronze("pbp").read().where("season = 2022")),
    )


@pytest.mark.parametrize(
    "job",
    [
        preparation.split_plays,
        preparation.scale_play_features,
        feature_jobs.spread_outcome_flags,
    ],
)
def test_row_wise_jobs_do_not_shuffle(spark, small_dir, job):
    assert "Exchange" not in get_final_plan(job(spark, small_dir))


@pytest.mark.parametrize(
    "job",
    [
        feature_jobs.cover_model_frame,
        evaluation.eval_by_spread_size,
        evaluation.eval_confusion_matrix,
        profiles.profile_weekly_stats,
        team_jobs.plays_with_team_context,
        team_jobs.profile_team_offense,
        fantasy_jobs.winner_appearances,
    ],
)
def test_jobs_avoid_python_udfs_cross_joins_and_single_partition_shuffles(
    spark, small_dir, job
):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Pandas|SinglePartition",
        get_final_plan(job(spark, small_dir)),
    )


@pytest.mark.parametrize(
    "job",
    [props.prop_line_movement, props.audit_prop_pages, props.extract_outcome_labels],
)
def test_pages_are_scanned_once(spark, small_dir, job):
    assert get_final_plan(job(spark, small_dir)).count("scan_pages(") == 1


@pytest.mark.parametrize(
    "job",
    [evaluation.eval_roc_auc, evaluation.eval_pr_auc, profiles.profile_weekly_stats],
)
def test_running_totals_scan_source_once(spark, small_dir, job):
    assert get_final_plan(job(spark, small_dir)).count("FileScan") == 1


@pytest.mark.parametrize(
    ("job", "column", "n_scans"),
    [
        (fantasy_jobs.winner_appearances, "draft_id", 1),
        (team_jobs.plays_with_team_context, "game_id", 2),
    ],
)
def test_large_table_is_not_rescanned_per_metric(
    spark, small_dir, job, column, n_scans
):
    plan = get_final_plan(job(spark, small_dir))
    assert plan.count(f"FileScan parquet [{column}") == n_scans


SKEWED_JOIN_CASES = {
    "game": ("pbp", {"game_id": "hot"}, features.with_play_features),
    "team": (
        "pbp",
        {"posteam": "hot"},
        lambda df: Vocabulary.fit(df, ["posteam"]).one_hot(df),
    ),
    "player": (
        "player_weekly",
        {"player_id": "hot"},
        lambda df: players.with_qualified_counts(df, ["player_id"]),
    ),
}


@pytest.mark.parametrize(
    ("dataset", "key", "transform"), SKEWED_JOIN_CASES.values(), ids=SKEWED_JOIN_CASES
)
def test_hot_key_uses_skew_join_when_lookup_is_too_large_to_broadcast(
    spark, medium_dir, dataset, key, transform
):
    skewed_df = with_hot_key(spark, medium_dir, dataset, **key)
    with session_settings(spark, LARGE_TABLE_CONF):
        assert "skew=true" in get_final_plan(transform(skewed_df))


def test_team_shares_use_skew_join_for_hot_team_week(spark, medium_dir):
    key = {
        "recent_team": "hot",
        "season": 1,
        "week": 1,
        "player_id": F.rand(2).cast("string"),
    }
    weekly_df = with_hot_key(spark, medium_dir, "player_weekly", **key)
    with session_settings(spark, LARGE_TABLE_CONF):
        assert "skew=true" in get_final_plan(players.compute_team_shares(weekly_df))


def test_team_context_uses_skew_join_for_hot_offense_key(spark, medium_dir):
    skewed_df = with_hot_key(spark, medium_dir, "pbp", posteam="hot", season=1, week=1)
    with session_settings(spark, LARGE_TABLE_CONF):
        assert "skew=true" in get_final_plan(
            teams.with_team_context(
                skewed_df, read_dataset(spark, medium_dir, "win_totals")
            )
        )


def test_winning_picks_use_skew_join_for_hot_draft_key(spark, medium_dir):
    picks = with_hot_key(spark, medium_dir, "draft_log", draft_id=0, team=0)
    with session_settings(spark, LARGE_TABLE_CONF):
        winning_picks = fantasy.get_winning_picks(
            picks, read_dataset(spark, medium_dir, "projections")
        )
        assert re.search(r"skew=true\) \[draft_id", get_final_plan(winning_picks))


def test_prediction_join_distributes_duplicate_play_keys_across_partitions(spark):
    plays = spark.range(0, 24_000, 1, 12).selectExpr(
        "'g' AS game_id", "if(id % 2 = 0, 0, id) AS play_id", "id"
    )
    predictions = spark.range(0, 24_000, 3).selectExpr(
        "'g' AS game_id", "id AS play_id", "id / 24000 AS probability"
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = attach_predictions(plays, predictions)
        assert_same_rows(joined_df, plays.join(predictions, ["game_id", "play_id"]))
        assert max(joined_df.rdd.glom().map(len).collect()) < 6000
        assert len(re.findall("Merge|ShuffledHash", get_final_plan(joined_df))) == 1


@pytest.mark.parametrize(("clock", "n_pairs"), [(900, 16_000_000), (None, 4000)])
def test_game_context_join_distributes_hot_clock_key_across_partitions(
    spark, clock, n_pairs
):
    skewed_df = materialize(
        table(spark, "pbp", [{"game_seconds_remaining": clock}] * 4000)
    )
    joined_df = plays.join_game_context(
        skewed_df.select(*plays.CLOCK_KEY, "play_id"), skewed_df
    )
    partition_sizes = [
        count
        for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == n_pairs and max(partition_sizes) < n_pairs / 3
