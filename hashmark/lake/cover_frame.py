"""The cover model's feature table: labels and features for each play, updated incrementally as corrections arrive."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.football.features import (
    COVER_FEATURES,
    FRAME_BASE_COLUMNS,
    with_play_features,
)
from hashmark.lake.corrections import (
    LATEST_PLAYS,
    get_bucket_column,
    merge_plays,
    rewrite_buckets,
    touched_games,
    get_dedup_order,
)
from hashmark.lake.tables import Lake, Table
from hashmark.operators.columns import create_local_dataframe
from hashmark.scratch import materialized
from hashmark.sources.schemas import PLAY_KEY

FRAME_COLUMNS = (*FRAME_BASE_COLUMNS, *COVER_FEATURES)
CHANGE_COLUMNS = (*FRAME_COLUMNS, "change", "was_delivered")


def _build_feature_frame(plays: DataFrame) -> DataFrame:
    return with_play_features(plays).select(*FRAME_COLUMNS, get_bucket_column(plays))


def _diff_frames(old: DataFrame, new: DataFrame, batch: DataFrame) -> DataFrame:
    """Return each changed play's new row (or old row, for deletes) with its ``change`` type and ``old_season``."""

    def pack_values(df: DataFrame, alias: str) -> DataFrame:
        return df.select(*PLAY_KEY, F.struct(*new.drop(*PLAY_KEY).columns).alias(alias))

    changed = (
        pack_values(old, "old")
        .join(pack_values(new, "new"), list(PLAY_KEY), "full")
        .filter("NOT old <=> new")
    )
    batch_keys = batch.select(*PLAY_KEY, F.lit(True).alias("delivered")).distinct()
    flagged = changed.join(batch_keys, list(PLAY_KEY), "left").withColumn(
        "row", F.coalesce("new", "old")
    )
    return flagged.select(
        *PLAY_KEY,
        "row.*",
        F.when(F.isnull("old"), "insert")
        .when(F.isnull("new"), "delete")
        .otherwise("update")
        .alias("change"),
        F.isnotnull("delivered").alias("was_delivered"),
        F.col("old.season").alias("old_season"),
    )


@dataclass(frozen=True)
class StoredCoverFrame:
    """The deduplicated ``plays`` table, the derived feature table (``frame``) and its change ``log``."""

    plays: Table
    frame: Table
    log: Table

    @classmethod
    def in_lake(cls, lake: Lake) -> "StoredCoverFrame":
        """Create an instance using the default table locations in ``lake``."""
        return cls(
            lake.silver(LATEST_PLAYS),
            lake.silver("cover_frame"),
            lake.audit("cover_frame_changes"),
        )

    def rebuild(self, batch: DataFrame) -> None:
        """Upsert a batch of plays and rebuild the entire feature table without logging changes."""
        merge_plays(self.plays, batch, order=get_dedup_order(batch))
        features = _build_feature_frame(self.plays.read())
        partition_by = ("season", get_bucket_column(features))
        self.frame.replace(
            features.hint("rebalance", *partition_by), partition_by=partition_by
        )

    def apply(self, batch: DataFrame) -> DataFrame:
        """Upsert a batch of plays, recompute features for the affected games and return the logged changes.

        Entire games are recomputed because the opening kickoff affects all their plays. Only changed buckets are
        rewritten. The feature table is written last, so retrying the batch after a crash detects the same changes.
        """
        self.frame.finish_load()
        if not self.frame.exists():
            self.rebuild(batch.limit(0))
        merge_plays(self.plays, batch, order=get_dedup_order(batch))
        plays = self.plays.read()
        stored = self.frame.read()
        with touched_games(batch, get_bucket_column(plays)) as game_filter:
            diff = _diff_frames(
                game_filter.roughly(stored),
                _build_feature_frame(game_filter.roughly(plays)),
                batch,
            )
            with materialized(game_filter.exactly(diff)) as changes:
                logged_changes = self._log_once(changes.select(*CHANGE_COLUMNS))
                rewrite_buckets(
                    self.frame,
                    changes,
                    changes.filter("change != 'delete'").select(*stored.columns),
                )
        return logged_changes

    def _log_once(self, changes: DataFrame) -> DataFrame:
        """Idempotently append the changes as the next ``revision`` and read them back.

        Consecutive revisions cannot be identical, so a matching latest revision must come from an interrupted run.
        """
        digest = changes.agg(F.hex(F.bit_xor(F.xxhash64(*CHANGE_COLUMNS)))).first()[0]
        if digest is None:
            return create_local_dataframe(
                changes.sparkSession, [], changes.schema.toDDL()
            )
        if not self.log.has_batch(digest):
            revision = F.lit(len(self.log.partitions()) + 1)
            self.log.append_batch(
                changes.withColumn("revision", revision), digest, ["revision"]
            )
        return self.log.read(
            partitions=[f"revision={len(self.log.partitions())}"]
        ).drop("revision")
