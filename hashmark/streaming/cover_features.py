"""Incrementally maintain the cover model's feature table from plays that may arrive out of order.

One feature depends on the game's first kickoff, which may arrive after its other plays. If a late kickoff changes the
receiving team, the game's existing rows are appended again with a higher ``revision``, and readers skip older revisions.
Each micro-batch therefore writes only its own plays and those of revised games. Both tables are partitioned by a hash
of the game ID's season prefix, and a micro-batch reads only the partitions that contain its games.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from hashmark.football import features
from hashmark.football.features import COVER_FEATURES, FRAME_BASE_COLUMNS
from hashmark.lake.tables import Lake, Table
from hashmark.operators.joins import lookup_join
from hashmark.scratch import materialized
from hashmark.streaming.sinks import for_each_batch

_STORED_COLUMNS = (
    *FRAME_BASE_COLUMNS,
    *COVER_FEATURES,
    "game_half",
    "posteam_type",
    "revision",
    "shelf",
)


def _partition_key() -> Column:
    return F.crc32(F.substring("game_id", 1, 4)).alias("shelf")


@dataclass(frozen=True)
class LiveCoverFeatures:
    """Maintains the feature table (``rows``) and a change log of each game's first kickoff and revision (``games``)."""

    rows: Table
    games: Table

    @classmethod
    def in_lake(cls, lake: Lake) -> "LiveCoverFeatures":
        """Create an instance backed by the default silver tables."""
        return cls(lake.silver("cover_features"), lake.silver("first_kickoffs"))

    def follow(self, plays_df: DataFrame, checkpoint_dir: str) -> DataStreamWriter:
        """Return a stream writer that applies each micro-batch of ``plays_df``."""
        return for_each_batch(
            plays_df.select(*features.PLAY_INPUTS), checkpoint_dir, self.apply
        )

    def apply(self, plays_df: DataFrame, batch_id: str) -> None:
        """Append a micro-batch's new and revised rows. The game log is written last to keep retries idempotent."""
        if self.games.has_batch(batch_id):
            return
        with materialized(self._advance_games(plays_df)) as games_df:
            if not self.rows.has_batch(batch_id):
                self.rows.append_batch(
                    self._rows_due(plays_df, games_df).hint("rebalance", "shelf"),
                    batch_id,
                    ["shelf"],
                )
            changed_df = games_df.filter("is_changed").select(
                "game_id", "kickoff", "revision", "shelf"
            )
            self.games.append_batch(changed_df, batch_id, ["shelf"])

    def read(self) -> DataFrame:
        """Return the label and features of every complete play at its latest revision."""
        revisions_df = (
            self.games.read()
            .filter("revision > 0")
            .groupBy("game_id")
            .agg(F.max("revision").alias("current"))
        )
        df = lookup_join(self.rows.read(), revisions_df, ["game_id"])
        return df.filter(F.col("revision") == F.zeroifnull("current")).select(
            *FRAME_BASE_COLUMNS, *COVER_FEATURES
        )

    def _advance_games(self, plays_df: DataFrame) -> DataFrame:
        """Compute the updated first kickoff and revision for each game in the micro-batch."""
        incoming_df = plays_df.groupBy("game_id").agg(
            features.first_kickoff().alias("kickoff")
        )
        log_df = self.games.read_touched(
            plays_df.select(_partition_key()),
            "shelf",
            incoming_df.withColumn("revision", F.lit(0)).schema,
        )
        existing_df = log_df.groupBy("game_id").agg(
            F.min("kickoff").alias("known"), F.max("revision").alias("revision")
        )
        kickoff = F.least("known", "kickoff")
        is_new = F.isnull("revision")
        is_revised = ~is_new & ~kickoff["receiver"].eqNullSafe(F.col("known.receiver"))
        return incoming_df.join(existing_df, "game_id", "left").select(
            "game_id",
            _partition_key(),
            kickoff.alias("kickoff"),
            (F.zeroifnull("revision") + is_revised.cast("int")).alias("revision"),
            is_revised.alias("is_revised"),
            (is_new | ~kickoff.eqNullSafe(F.col("known"))).alias("is_changed"),
        )

    def _rows_due(self, plays_df: DataFrame, games_df: DataFrame) -> DataFrame:
        """Return the micro-batch's feature rows, plus updated copies of the existing rows of revised games."""
        pending_df = features.with_row_features(plays_df)
        stale_revisions_df = games_df.filter("is_revised").select(
            "game_id", (F.col("revision") - 1).alias("revision")
        )
        if not stale_revisions_df.isEmpty():
            candidates_df = self.rows.read_touched(
                stale_revisions_df.select(_partition_key()), "shelf"
            )
            existing_df = lookup_join(
                candidates_df,
                stale_revisions_df,
                stale_revisions_df.columns,
                "left_semi",
            ).drop("revision", "shelf")
            pending_df = pending_df.unionByName(existing_df, allowMissingColumns=True)
        updated_df = features.with_kickoff_feature(
            lookup_join(pending_df, games_df, ["game_id"]), F.col("kickoff.receiver")
        )
        return updated_df.select(*_STORED_COLUMNS)
