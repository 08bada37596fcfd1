"""Backfills that replay a landing table through a streaming job, stopping and resuming the query during the replay.

Each returns the job's output table. To process live data, start the same jobs on ``read_input_stream``.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hashmark.football.features import PLAY_INPUTS
from hashmark.lake.bronze import compute_season_totals
from hashmark.lake.tables import Lake, Table
from hashmark.models import cover
from hashmark.session import use_all_cores
from hashmark.sources.landing import read_dataset, read_delivery
from hashmark.streaming import aggregates
from hashmark.streaming.cover_features import LiveCoverFeatures
from hashmark.streaming.draft_wins import LiveDraftWins
from hashmark.streaming.replay import replay
from hashmark.streaming.scoreboards import log_requests
from hashmark.streaming.sinks import append_by_season


def _require_empty(table: Table) -> None:
    if table.exists():
        raise FileExistsError(
            f"{table.path} already has rows, which a backfill would add again."
        )


def _backfill(
    aggregate: aggregates.LiveAggregate, df: DataFrame, lake_root: str | None
) -> DataFrame:
    lake = Lake.at(df.sparkSession, lake_root)
    replay(df.select(*aggregate.inputs), partial(aggregate.follow, lake))
    return aggregate.read(lake)


def stream_plays_to_bronze(
    spark: SparkSession, data_dir: str, *, lake_root: str | None = None
) -> DataFrame:
    """Append plays to the season-partitioned bronze table exactly once and return its per-season totals."""
    plays = read_delivery(spark, data_dir, "pbp")
    table = Lake.at(spark, lake_root).bronze("pbp")
    _require_empty(table)
    replay(plays.hint("rebalance", "season"), partial(append_by_season, table))
    return compute_season_totals(table.read())


def stream_cover_features(
    spark: SparkSession, data_dir: str, *, lake_root: str | None = None
) -> DataFrame:
    """Incrementally update the cover model's feature table, correcting a game when its first kickoff arrives late.

    The final table matches ``cover_model_frame`` regardless of micro-batch boundaries.
    """
    features = LiveCoverFeatures.in_lake(Lake.at(spark, lake_root))
    _require_empty(features.rows)
    replay(read_dataset(spark, data_dir, "pbp").select(*PLAY_INPUTS), features.follow)
    return features.read()


def stream_live_games(
    spark: SparkSession, data_dir: str, *, lake_root: str | None = None
) -> DataFrame:
    """Track each game's latest lead and margin against the spread, handling out-of-order plays."""
    return _backfill(
        aggregates.LIVE_GAMES, read_dataset(spark, data_dir, "pbp"), lake_root
    )


def stream_latest_props(
    spark: SparkSession, data_dir: str, *, lake_root: str | None = None
) -> DataFrame:
    """Track each player's latest prop line as captured pages arrive.

    Late-arriving pages are counted but never overwrite a newer capture.
    """
    return _backfill(
        aggregates.LATEST_PROPS,
        use_all_cores(read_dataset(spark, data_dir, "prop_pages")),
        lake_root,
    )


def stream_player_variance(
    spark: SparkSession, data_dir: str, *, lake_root: str | None = None
) -> DataFrame:
    """Update the mean and standard deviation of fantasy points per player and season as weekly rows arrive."""
    return _backfill(
        aggregates.FANTASY_VARIANCE,
        read_dataset(spark, data_dir, "player_weekly"),
        lake_root,
    )


def stream_score_game_states(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    lake_root: str | None = None,
) -> DataFrame:
    """Score scoreboard requests as they arrive, and log each one exactly once."""
    model = cover.saved_model(spark, data_dir, model_dir, three_way=True)
    prediction_log = Lake.at(spark, lake_root).audit("predictions")
    replay(
        read_dataset(spark, data_dir, "game_states"),
        partial(log_requests, prediction_log, model),
    )
    return prediction_log.read().drop("query", "result", "asked_week")


def stream_draft_wins(
    spark: SparkSession, data_dir: str, *, lake_root: str | None = None
) -> DataFrame:
    """Update players' best-team counts and overall ranks as picks arrive, including late picks that change a winner."""
    wins = LiveDraftWins.in_lake(
        Lake.at(spark, lake_root), read_dataset(spark, data_dir, "projections")
    )
    replay(read_dataset(spark, data_dir, "draft_log"), wins.follow)
    return wins.read()
