"""Upsert plays into a table that keeps only the latest version of each play.

The table is partitioned by season and game hash bucket, so a correction rewrites one bucket rather than a full season.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.lake.tables import Table
from hashmark.operators.columns import quoted
from hashmark.operators.joins import key_hash, key_sieve
from hashmark.operators.ordering import greatest_per_key
from hashmark.operators.unions import union_all
from hashmark.scratch import materialized
from hashmark.session import use_all_cores
from hashmark.sources.schemas import PLAY_KEY

# The path ends in the dataset name so that its parent directory can be used as a job's ``data_dir``.
LATEST_PLAYS = "latest/pbp"

# The latest delivery takes precedence. The other columns break ties, so the result is independent of batch order.
VERSION_ORDER = ("landed_at", "yards_gained", "ydstogo", "yardline_100", "posteam_type")
BUCKETS_PER_SEASON = 4

# The bucket count is encoded in the column name so that a table keeps the count it was created with.
_BUCKET_PREFIX = "game_hash_mod_"


def get_latest_versions(plays: DataFrame) -> DataFrame:
    """Deduplicate plays, keeping the full row of each play's latest version."""
    return greatest_per_key(plays, PLAY_KEY, VERSION_ORDER)


def get_dedup_order(plays: DataFrame) -> list[str]:
    """Return the ordering used by ``get_latest_versions``: ``VERSION_ORDER``, then all other non-key columns."""
    return [
        *VERSION_ORDER,
        *(
            quoted(name)
            for name in plays.columns
            if name not in (*PLAY_KEY, *VERSION_ORDER)
        ),
    ]


def get_bucket_column(
    df: DataFrame, buckets_per_season: int = BUCKETS_PER_SEASON
) -> str:
    """Return the name of the existing bucket column, falling back to the name for a new table."""
    bucket_cols = (name for name in df.columns if name.startswith(_BUCKET_PREFIX))
    return next(bucket_cols, f"{_BUCKET_PREFIX}{buckets_per_season}")


def _with_bucket(df: DataFrame, bucket: str) -> DataFrame:
    return df.withColumn(
        bucket,
        F.pmod(F.xxhash64("game_id"), F.lit(int(bucket.removeprefix(_BUCKET_PREFIX)))),
    )


def _select_key_hashes(plays: DataFrame) -> DataFrame:
    return plays.select(key_hash(PLAY_KEY).alias("key_hash"))


class AffectedGamesFilter(NamedTuple):
    """Filters for a set of games. ``roughly`` avoids a shuffle but allows false positives; ``exactly`` removes them."""

    roughly: Callable[[DataFrame], DataFrame]
    exactly: Callable[[DataFrame], DataFrame]


@contextmanager
def touched_games(batch: DataFrame, bucket: str) -> Iterator[AffectedGamesFilter]:
    """Yield filters that restrict a stored table to the games in ``batch``, pruning unaffected buckets."""
    with (
        materialized(_with_bucket(batch.select("game_id").distinct(), bucket)) as games,
        key_sieve(games.select(key_hash(["game_id"])), ["game_id"]) as split,
    ):
        bucket_ids = [
            bucket_id for (bucket_id,) in games.select(bucket).distinct().collect()
        ]

        def prefilter(df: DataFrame) -> DataFrame:
            return split(df.filter(F.col(bucket).isin(bucket_ids)))[0]

        yield AffectedGamesFilter(
            prefilter,
            lambda df: prefilter(df).join(games.drop(bucket), "game_id", "left_semi"),
        )


def rewrite_buckets(table: Table, changes: DataFrame, new_rows: DataFrame) -> list[int]:
    """Replace the plays listed in ``changes`` with ``new_rows`` and return the affected seasons.

    ``changes`` holds each play's key, bucket, ``season`` and ``old_season``. Only those buckets are read and written.
    """
    bucket = get_bucket_column(changes)
    affected = (
        changes.select(F.explode(F.array("season", "old_season")), bucket)
        .dropna()
        .distinct()
        .collect()
    )
    if affected:
        partition_by = ("season", bucket)
        partitions = [f"season={season}/{bucket}={idx}" for season, idx in affected]
        replaced = changes.filter(F.isnotnull("old_season"))
        with key_sieve(_select_key_hashes(replaced), PLAY_KEY) as split:
            candidates, unchanged = split(table.read(partitions=partitions))
            merged = union_all(
                [candidates.join(replaced, list(PLAY_KEY), "left_anti"), new_rows]
            )
            table.replace_partitions(
                union_all([unchanged, merged.hint("rebalance", *partition_by)]),
                partition_by,
                partitions,
            )
    return sorted({season for season, _ in affected})


def _select_upserts(versions: DataFrame, order: Sequence[str]) -> DataFrame:
    latest_version = F.max(F.struct(F.struct(*order), "is_stored", "season")).alias(
        "winner"
    )
    old_season = F.max(F.when(F.col("is_stored"), F.col("season"))).alias("old_season")
    keys = (*PLAY_KEY, get_bucket_column(versions))
    latest_per_play = versions.groupBy(*keys).agg(latest_version, old_season)
    return latest_per_play.filter("NOT winner.is_stored").select(
        *keys, "winner.season", "old_season"
    )


def _detect_changed_plays(versions: DataFrame, order: Sequence[str]) -> DataFrame:
    """Return incoming plays that are new or differ from the stored version, flagging those with conflicting versions.

    Versions are compared by a 64-bit hash of the ``order`` columns to avoid shuffling the columns themselves.
    """
    bucket = get_bucket_column(versions)
    digest = F.xxhash64(*order, *map(F.isnull, order))
    incoming = versions.filter("NOT is_stored").select(
        *PLAY_KEY, bucket, "season", digest.alias("digest")
    )
    stored = versions.filter("is_stored").select(
        *PLAY_KEY, "season", digest.alias("digest")
    )
    join_condition = [F.col(name).eqNullSafe(F.col(f"old_{name}")) for name in PLAY_KEY]
    joined = incoming.join(
        stored.toDF(*(f"old_{name}" for name in stored.columns)), join_condition, "left"
    )
    has_conflict = (F.count("old_digest") > 0) | (F.min("digest") < F.max("digest"))
    return (
        joined.filter("NOT digest <=> old_digest")
        .groupBy(*PLAY_KEY, bucket)
        .agg(
            *(F.max(name).alias(name) for name in ("season", "old_season")),
            has_conflict.alias("is_contested"),
        )
    )


@contextmanager
def _changes(
    stored: DataFrame, batch: DataFrame, order: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield the plays to upsert, with the incoming version's ``season`` and the stored version's ``old_season``."""
    versions = union_all(
        [
            stored.withColumn("is_stored", F.lit(True)),
            batch.withColumn("is_stored", F.lit(False)),
        ]
    )
    with materialized(_detect_changed_plays(versions, order)) as changed:
        conflicts = changed.filter("is_contested")
        inserts = changed.filter("NOT is_contested").drop("is_contested")
        with key_sieve(_select_key_hashes(conflicts), PLAY_KEY) as split:
            conflicting_versions = split(versions)[0].join(
                conflicts, list(PLAY_KEY), "left_semi"
            )
            with materialized(_select_upserts(conflicting_versions, order)) as upserts:
                yield union_all([inserts, upserts])


def merge_plays(
    table: Table,
    batch: DataFrame,
    buckets_per_season: int = BUCKETS_PER_SEASON,
    order: Sequence[str] = VERSION_ORDER,
) -> list[int]:
    """Upsert a batch of plays and return the seasons that changed.

    An incoming version must rank above the stored one on the ``order`` columns. Only changed buckets are rewritten,
    so replaying a batch is a no-op. A correction may move a play to another season.
    ``buckets_per_season`` applies only at table creation; a bucket should be a few gigabytes at most.
    """
    table.finish_load()
    stored = table.read(if_absent=batch.schema)
    bucket = get_bucket_column(stored, buckets_per_season)
    batch = _with_bucket(batch, bucket)
    partition_by = ("season", bucket)
    if not table.exists():
        version_counts = _select_key_hashes(batch).groupBy("key_hash").count()
        with key_sieve(
            version_counts.filter("count > 1").drop("count"), PLAY_KEY
        ) as split:
            duplicates = split(batch)[0]
            unique = split(use_all_cores(batch, *partition_by))[1]
            table.replace(
                union_all(
                    [
                        unique,
                        get_latest_versions(duplicates).hint(
                            "rebalance", *partition_by
                        ),
                    ]
                ),
                "parquet",
                partition_by,
            )
        return sorted(table.seasons())

    with (
        touched_games(batch, bucket) as game_filter,
        _changes(game_filter.roughly(stored), batch, order) as changes,
    ):
        join_keys = [*PLAY_KEY, "season"]
        new_rows = greatest_per_key(
            batch.join(changes, join_keys, "left_semi"), join_keys, VERSION_ORDER
        )
        return rewrite_buckets(table, changes, new_rows)
