"""Distributed aggregation of per-n-gram metrics using Spark's shuffle.

Stored as rows, the n-grams of a corpus would be several times its size. Tasks therefore pre-aggregate their n-grams
and shuffle them as compressed packets, partitioned by the leading bits of the n-gram hash. This keeps shards balanced
regardless of word skew, and even the most frequent n-gram appears at most once per packet.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashmark.llm.batches import find_run_starts
from hashmark.llm.hash_arrays import leading_bits
from hashmark.llm.words import sequence_hashes

PACKET_DDL = "shard long, packet binary, report array<long>"
# Maximum number of hash bits that one shuffle partitions by, so packets stay large regardless of the shard count.
FANOUT_BITS = 8

_PACKET_ARROW_SCHEMA = pa.schema(
    {"shard": pa.int64(), "packet": pa.binary(), "report": pa.list_(pa.int64())}
)
_MAX_BUFFERED_NGRAMS = 1 << 20


class NgramCounts(NamedTuple):
    """Distinct n-grams sorted by ``keys``. ``grams`` and ``figures`` (the metrics) have one column per n-gram."""

    keys: np.ndarray
    grams: np.ndarray
    figures: np.ndarray


CountsHandler = Callable[[int, NgramCounts], Iterator[pa.RecordBatch]]


def _fast_argsort(values: np.ndarray) -> np.ndarray:
    """Argsort by packing indices into the low bits for a vectorized sort. Several times faster than ``np.argsort``."""
    index_bits = len(values).bit_length()
    truncated_bits = max(int(values.max(initial=0)).bit_length() + index_bits - 64, 0)
    packed = values.astype(np.uint64) >> truncated_bits << index_bits | np.arange(
        len(values), dtype=np.uint64
    )
    order = np.sort(packed).view(np.int64) & (1 << index_bits) - 1
    return order[np.argsort(values[order], kind="stable")] if truncated_bits else order


def _sum_segments(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the values between consecutive ``bounds``, using the smallest unsigned dtype that fits the result."""
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, dtype=np.uint64, out=prefix_sums[1:])
    sums = np.diff(prefix_sums[bounds])
    return sums.astype(np.min_scalar_type(sums.max()))


def aggregate_ngrams(ngrams: np.ndarray, metrics: Iterable[np.ndarray]) -> NgramCounts:
    """Group by n-gram and sum each metric."""
    keys = sequence_hashes(ngrams)
    order = _fast_argsort(keys)
    starts = find_run_starts(keys[order])
    bounds = np.append(starts, len(keys))
    unique_indices = order[starts]
    sums = [
        (
            _sum_segments(row[order], bounds)
            if row.any()
            else np.zeros(len(starts), np.uint8)
        )
        for row in metrics
    ]
    return NgramCounts(
        keys[unique_indices], ngrams.take(unique_indices, axis=1), np.array(sums)
    )


def _encode_packet(ngrams: np.ndarray, metrics: np.ndarray) -> bytes:
    """Delta-encode the sorted first words, split into byte planes and compress, to about five bytes per trigram."""
    table = np.vstack([ngrams, metrics]).take(_fast_argsort(ngrams[0]), axis=1)
    table[0, 1:] = np.diff(table[0])
    planes = np.stack(
        [
            (table >> 8 * byte_index).astype(np.uint8)
            for byte_index in range(table.itemsize)
        ]
    )
    return bytes([table.itemsize]) + zstandard.compress(planes, 1)


def _decode_packet(packet: bytes, n_rows: int) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packet[1:]), np.uint8).reshape(
        packet[0], n_rows, -1
    )
    table = np.stack(list(planes), axis=-1).view(f"<u{packet[0]}")[..., 0]
    table[0] = np.cumsum(table[0], dtype=table.dtype)
    return table


def build_packets(
    counted: NgramCounts, shard_bits: int, sorted_bits: int = 0
) -> pa.RecordBatch:
    """Encode n-grams as packets for the next stage of the shuffle into ``2 ** shard_bits`` shards."""
    shards = leading_bits(counted.keys, min(shard_bits, sorted_bits + FANOUT_BITS))
    starts = find_run_starts(shards)
    packets = [
        _encode_packet(counted.grams[:, a:b], counted.figures[:, a:b])
        for a, b in pairwise([*starts, len(shards)])
    ]
    return pa.record_batch(
        [shards[starts].tolist(), packets, [None] * len(packets)], _PACKET_ARROW_SCHEMA
    )


def report(totals: Iterable[int]) -> pa.RecordBatch:
    """Build a single-row batch that holds a shard's totals instead of a packet."""
    return pa.record_batch(
        [[None], [None], [list(map(int, totals))]], _PACKET_ARROW_SCHEMA
    )


def _merge_packets(
    batches: Iterator[pa.RecordBatch], n_words: int, n_metrics: int
) -> NgramCounts:
    """Aggregate a stream of packets, with memory use bounded by the number of distinct n-grams."""
    tables = [np.empty((n_words + n_metrics, 0), np.uint8)]
    n_buffered = 0
    for packet in filter(
        None, (packet for batch in batches for packet in batch["packet"].to_pylist())
    ):
        if n_buffered > _MAX_BUFFERED_NGRAMS:
            tables = [
                np.vstack(aggregate_ngrams(*np.split(np.hstack(tables), [n_words]))[1:])
            ]
            n_buffered = 0
        tables.append(_decode_packet(packet, n_words + n_metrics))
        n_buffered += tables[-1].shape[1]
    return aggregate_ngrams(*np.split(np.hstack(tables), [n_words]))


def _shuffle_and_reduce(
    df: DataFrame,
    task_id: Column,
    n_tasks: int,
    n_words: int,
    n_metrics: int,
    handle: CountsHandler,
) -> DataFrame:
    """Shuffle packets to the partition given by ``task_id``, aggregate them there and pass the result to ``handle``."""

    def reduce_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield from handle(key[0].as_py(), _merge_packets(batches, n_words, n_metrics))

    keyed_df = df.select(task_id.cast("int").alias("task"), "packet")
    return (
        keyed_df.repartitionById(n_tasks, "task")
        .groupBy("task")
        .applyInArrow(reduce_group, PACKET_DDL)
    )


def _forward_packets(
    shard_bits: int, sorted_bits: int, _task: int, counted: NgramCounts
) -> Iterator[pa.RecordBatch]:
    yield build_packets(counted, shard_bits, sorted_bits)


def reduce_shards(
    df: DataFrame,
    n_words: int,
    n_metrics: int,
    shard_bits: int,
    finalize: CountsHandler,
) -> DataFrame:
    """Aggregate the packets in ``df`` by shard and apply ``finalize`` to every shard, including empty ones."""
    df = df.filter(F.col("packet").isNotNull())
    n_shards = 1 << shard_bits
    for sorted_bits in range(FANOUT_BITS, shard_bits, FANOUT_BITS):
        n_salts = n_shards >> sorted_bits
        # A retried task may split its packets differently, so all packets from one task must use the same salt.
        task_id = F.col("shard") * n_salts + F.spark_partition_id() % n_salts
        df = _shuffle_and_reduce(
            df,
            task_id,
            n_shards,
            n_words,
            n_metrics,
            partial(_forward_packets, shard_bits, sorted_bits),
        )
    all_shards_df = df.sparkSession.range(
        n_shards, numPartitions=1 + (n_shards >> 20)
    ).toDF("shard")
    df = df.unionByName(all_shards_df, allowMissingColumns=True)
    return _shuffle_and_reduce(
        df, F.col("shard"), n_shards, n_words, n_metrics, finalize
    )
