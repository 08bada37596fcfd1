import json
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from hashmark.football import fantasy
from hashmark.lake.tables import Lake, Table
from hashmark.plans.streams import stream_plays_to_bronze
from hashmark.sources.schemas import schema_of
from hashmark.streaming import aggregates, sinks
from hashmark.streaming.cover_features import LiveCoverFeatures
from hashmark.streaming.draft_wins import LiveDraftWins
from hashmark.streaming.replay import run_available_now, read_input_stream, replay
from tests.comparing import assert_same_rows
from tests.samples import table, to_sorted_tuples


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Return a helper that appends rows to the input directory and runs a streaming job on them.

    If ``crash_after`` is set, the job fails after that many table writes and is restarted from its checkpoint.
    """
    input_dir = str(tmp_path / "inbox")

    def append_and_run(job, dataset, rows, crash_after=None):
        def run_query():
            run_available_now(
                job(
                    read_input_stream(spark, input_dir, schema_of(dataset)),
                    str(tmp_path / "progress"),
                )
            )

        def write_then_crash(*args):
            writes.append(original_write(*args))
            if len(writes) == crash_after:
                raise OSError("made-up crash")

        table(spark, dataset, rows).write.parquet(input_dir, mode="append")
        if crash_after:
            writes, original_write = [], Table._swap_in
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="made-up crash"
            ):
                patch.setattr(Table, "_swap_in", write_then_crash)
                run_query()
        run_query()

    return append_and_run


def test_replay_processes_each_row_exactly_once_across_batches_and_runs(spark):
    runs = []

    def job(df, checkpoint_dir):
        runs.append([])
        return sinks.for_each_batch(
            df,
            checkpoint_dir,
            lambda batch_df, _: runs[-1].append(to_sorted_tuples(batch_df)),
        )

    replay(spark.range(500), job)
    assert [len(batches) for batches in runs] == [2, 1]
    assert sorted(
        row for batches in runs for batch in batches for row in batch
    ) == to_sorted_tuples(spark.range(500))


def test_backfill_rejects_existing_table(spark, lake, small_dir):
    lake.bronze("pbp").append(table(spark, "pbp", [{}]), ["season"])
    with pytest.raises(FileExistsError):
        stream_plays_to_bronze(spark, small_dir, lake_root=lake.root)


def test_batch_names_use_query_id_instead_of_checkpoint_path(deliver, tmp_path):
    batch_names = []
    job = partial(
        sinks.for_each_batch,
        handle=lambda _, batch_name: batch_names.append(batch_name),
    )
    for _ in range(2):
        deliver(job, "pbp", [{}])
    query_id = json.loads((tmp_path / "progress/metadata").read_text())["id"]
    assert batch_names == [f"{query_id}#0", f"{query_id}#1"]


def remove_last_checkpoint_commit(checkpoint_dir):
    """Clear the checkpoint's commit log to simulate a crash between writing and committing the first batch."""
    for file in (checkpoint_dir / "commits").iterdir():
        file.unlink()


def test_batch_retried_after_crash_is_appended_once(spark, lake, deliver, tmp_path):
    bronze_table = lake.bronze("pbp")
    deliver(
        partial(sinks.append_by_season, bronze_table),
        "pbp",
        [{"season": 2021}, {"season": 2021}],
    )
    remove_last_checkpoint_commit(tmp_path / "progress")
    deliver(
        partial(sinks.append_by_season, bronze_table),
        "pbp",
        [{"season": 2021}, {"season": 1999}],
    )
    for df in (bronze_table.read(), spark.read.parquet(bronze_table.path)):
        assert to_sorted_tuples(df, "season") == [(1999,), (2021,), (2021,), (2021,)]
    with pytest.raises(ValueError, match="written by a stream"):
        bronze_table.replace_partitions(
            table(spark, "pbp", [{}]), ["season"], ["season=2020"]
        )


def test_batch_reads_only_affected_partitions(spark, lake):
    log_table = lake.silver("log")
    log_table.append(spark.range(0, 20, 1, 1).selectExpr("id", "id AS day"), ["day"])
    pruned_df = log_table.read_touched(
        spark.range(3).selectExpr("id * 19 AS day"), "day"
    )
    assert (
        to_sorted_tuples(pruned_df, "id") == [(0,), (19,)]
        and len(pruned_df.inputFiles()) == 2
    )


def test_late_play_is_counted_without_overwriting_latest_game_state(
    lake, deliver, tmp_path
):
    job = partial(aggregates.LIVE_GAMES.follow, lake)
    deliver(
        job, "pbp", [{"play_id": 9, "score_differential": 7, "posteam_type": "away"}]
    )
    remove_last_checkpoint_commit(tmp_path / "progress")
    deliver(job, "pbp", [{"play_id": 1}])
    live_games_df = aggregates.LIVE_GAMES.read(lake)
    assert to_sorted_tuples(
        live_games_df, "n_rows", "play_id", "home_lead", "home_cover_margin"
    ) == [(2, 9, -7, -0.5)]


def test_upsert_compacts_table(lake, deliver):
    counts_table = lake.silver("counts")

    def job(plays_df, checkpoint_dir):
        return sinks.upsert(
            counts_table,
            ["week"],
            plays_df.groupBy("week").count(),
            checkpoint_dir,
            compact_after=2,
        )

    for weeks in ([1, 2], [2], [2, 3], [3]):
        deliver(job, "pbp", [{"week": week} for week in weeks])
    assert to_sorted_tuples(sinks.read_latest_rows(counts_table, ["week"])) == [
        (1, 1),
        (2, 3),
        (3, 2),
    ]
    assert counts_table.read().count() == 3


@pytest.mark.parametrize("crash_after", [None, 1, 2])
def test_late_kickoffs_update_stored_features(lake, deliver, crash_after):
    def make_kickoff(play_id, receiving_side):
        return {
            "play_id": play_id,
            "play_type": "kickoff",
            "down": None,
            "posteam_type": receiving_side,
        }

    def read_features():
        return to_sorted_tuples(features.read(), "game_id", "play_id", "receive_2h_ko")

    features = LiveCoverFeatures.in_lake(lake)
    deliver(features.follow, "pbp", [{}, {}, {"game_id": "g2"}])
    assert read_features() == [("g1", 10, 1), ("g1", 10, 1), ("g2", 10, 1)]
    deliver(
        features.follow,
        "pbp",
        [make_kickoff(5, "home"), {"play_id": 11, "posteam_type": "away"}],
        crash_after,
    )
    assert read_features() == [
        ("g1", 10, 0),
        ("g1", 10, 0),
        ("g1", 11, 1),
        ("g2", 10, 1),
    ]
    deliver(
        features.follow,
        "pbp",
        [make_kickoff(1, "away"), make_kickoff(7, "home")],
        crash_after,
    )
    assert read_features() == [
        ("g1", 10, 1),
        ("g1", 10, 1),
        ("g1", 11, 0),
        ("g2", 10, 1),
    ]
    assert features.rows.read().filter("game_id = 'g2'").count() == 1


@pytest.mark.parametrize("crash_after", [None, 1, 2])
def test_late_pick_retracts_previous_draft_win(spark, lake, deliver, crash_after):
    points = {"a": 10.0, "b": 6.0, "c": 5.0}
    projections = [
        {"input_order": i, "player": name, "points": points[name]}
        for i, name in enumerate(points)
    ]
    wins = LiveDraftWins.in_lake(lake, table(spark, "projections", projections))
    initial_picks = [
        {"team": 0, "player": "a"},
        {"team": 1, "player": "b"},
        {"draft_id": 2, "player": "c"},
    ]
    late_picks = [{"team": 0, "player": "a"}, {"team": 1, "player": "c"}]
    deliver(wins.follow, "draft_log", initial_picks)
    assert to_sorted_tuples(wins.read()) == [("a", 1, 1), ("b", 0, 3), ("c", 1, 2)]
    deliver(wins.follow, "draft_log", late_picks, crash_after)
    assert to_sorted_tuples(wins.read()) == [("a", 0, 3), ("b", 1, 2), ("c", 2, 1)]
    picks_df = table(spark, "draft_log", initial_picks + late_picks)
    assert_same_rows(
        wins.read(),
        fantasy.overall_ranks(fantasy.count_player_wins(picks_df, wins.projections)),
    )
