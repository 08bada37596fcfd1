"""Incrementally count how often each player is on a draft's winning team, from picks that may arrive out of order.

A late pick can change the winner, so each micro-batch scores the affected drafts with and without its picks,
retracts the previous winners' counts and credits the new winners. Unaffected drafts are not recomputed.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from hashmark.football import fantasy
from hashmark.lake.tables import Lake, Table
from hashmark.operators.joins import lookup_join
from hashmark.streaming.sinks import for_each_batch

# Picks are partitioned by draft ID range, so a micro-batch reads only the affected partitions.
_DRAFTS_PER_PARTITION = 100_000


@dataclass(frozen=True)
class LiveDraftWins:
    """Maintains the ``picks`` received so far and each player's ``wins``, scored with ``projections``."""

    picks: Table
    wins: Table
    projections: DataFrame

    @classmethod
    def in_lake(cls, lake: Lake, projections: DataFrame) -> "LiveDraftWins":
        """Create an instance backed by the default silver tables."""
        return cls(lake.silver("draft_picks"), lake.silver("draft_wins"), projections)

    def follow(self, picks_df: DataFrame, checkpoint_dir: str) -> DataStreamWriter:
        """Return a stream writer that applies each micro-batch of ``picks_df``."""
        return for_each_batch(
            picks_df.select("draft_id", "team", "player"), checkpoint_dir, self.apply
        )

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        """Update win counts, then append the picks. This order ensures a retry still sees the pre-batch picks."""
        batch_df = batch_df.withColumn(
            "shelf", F.expr(f"draft_id DIV {_DRAFTS_PER_PARTITION}")
        )
        if not self.wins.has_batch(batch_id):
            totals_df = (
                self._stored_wins()
                .unionByName(self._changes(batch_df))
                .groupBy("player")
                .sum("wins")
            )
            self.wins.replace(totals_df.toDF("player", "wins"), batch=batch_id)
        if not self.picks.has_batch(batch_id):
            self.picks.append_batch(batch_df, batch_id, ["shelf"])

    def read(self) -> DataFrame:
        """Return the current win count and overall rank of every player in ``projections``."""
        players_df = fantasy.deduplicate_projections(self.projections)
        return fantasy.overall_ranks(
            players_df.join(self._stored_wins(), "player", "left").fillna(0, "wins")
        )

    def _stored_wins(self) -> DataFrame:
        return self.wins.read(
            if_absent=StructType.fromDDL("player string, wins bigint")
        )

    def _changes(self, batch_df: DataFrame) -> DataFrame:
        """Return win deltas for affected drafts: -1 per player on the previous winning team, +1 on the current one."""
        candidates_df = self.picks.read_touched(batch_df, "shelf", batch_df.schema)
        existing_df = lookup_join(
            candidates_df,
            batch_df.select("draft_id").distinct(),
            ["draft_id"],
            "left_semi",
        )
        signed_df = existing_df.withColumn(
            "sign", F.explode(F.lit([-1, 1]))
        ).unionByName(batch_df.withColumn("sign", F.lit(1)))
        winners_df = fantasy.get_winning_picks(
            signed_df.withColumn("draft_id", F.struct("draft_id", "sign")),
            self.projections,
        )
        return winners_df.select(
            "player", F.col("draft_id.sign").cast("bigint").alias("wins")
        )
