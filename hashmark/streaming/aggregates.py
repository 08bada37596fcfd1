"""Stateful streaming aggregations that reuse the batch definitions unchanged.

No watermark is set, so corrections apply however late they arrive and the state keeps one row per key indefinitely.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from hashmark.football import players, plays, props
from hashmark.lake.tables import Lake
from hashmark.sources.schemas import PLAY_KEY
from hashmark.streaming.sinks import read_latest_rows, upsert

_PLAYER_SEASON = ("player_id", "season")
_FANTASY_POINTS = ("fantasy_points", "fantasy_points_ppr")


@dataclass(frozen=True)
class LiveAggregate:
    """A silver table with one row per key, aggregated from the ``inputs`` columns of all rows received so far."""

    name: str
    keys: Sequence[str]
    inputs: Sequence[str]
    compute: Callable[[DataFrame], DataFrame]

    def follow(
        self, lake: Lake, stream_df: DataFrame, checkpoint_dir: str
    ) -> DataStreamWriter:
        """Return a stream writer that upserts the rows changed by each micro-batch of ``stream_df``."""
        return upsert(
            lake.silver(self.name), self.keys, self.compute(stream_df), checkpoint_dir
        )

    def read(self, lake: Lake) -> DataFrame:
        """Return the latest row for each key."""
        return read_latest_rows(lake.silver(self.name), self.keys)


def _latest_props(pages: DataFrame) -> DataFrame:
    return props.get_latest_quotes(props.parse_quote_prices(props.raw_quotes(pages)))


def _fantasy_variance(weekly: DataFrame) -> DataFrame:
    return players.compute_weekly_variance(weekly, _PLAYER_SEASON, _FANTASY_POINTS)


LIVE_GAMES = LiveAggregate(
    name="live_games",
    keys=["game_id"],
    inputs=[
        *PLAY_KEY,
        "landed_at",
        "game_seconds_remaining",
        "posteam_type",
        "score_differential",
        "spread_line",
    ],
    compute=plays.live_games,
)
LATEST_PROPS = LiveAggregate(
    name="latest_props",
    keys=props.PROP_KEY,
    inputs=["page_id", "url", "html", "captured_at"],
    compute=_latest_props,
)
FANTASY_VARIANCE = LiveAggregate(
    name="fantasy_variance",
    keys=_PLAYER_SEASON,
    inputs=[*_PLAYER_SEASON, "completions", *_FANTASY_POINTS],
    compute=_fantasy_variance,
)
