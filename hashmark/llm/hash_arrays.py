"""Read-only lookup tables from 64-bit hashes to rows of integers, stored as sorted arrays that workers memory-map.

A table is sharded by the leading bits of the hash, with one Arrow file per shard. Within a shard, the next bits index
a directory of bucket offsets, so only the following 32 or 64 bits need to be stored. Value rows are highly repetitive,
so they are dictionary-encoded and each entry stores only a row index.
"""

import uuid
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.fs

from hashmark.llm.batches import lengths_to_offsets, find_run_starts
from hashmark.llm.words import sequence_hashes

_ENTRIES_PER_BUCKET_BITS = 4
# Operating systems limit the number of memory mappings per process, usually to 65,530.
_MAX_MAPPED_SHARDS = 8192


def leading_bits(keys: np.ndarray, n_bits: int) -> np.ndarray:
    """Return the top ``n_bits`` of each key, using the smallest dtype that holds them."""
    return (keys >> (64 - n_bits) if n_bits else np.zeros_like(keys)).astype(
        np.min_scalar_type((1 << n_bits) - 1)
    )


def write_shard(
    filesystem: pa.fs.FileSystem,
    path: str,
    shard_bits: int,
    keys: np.ndarray,
    values: np.ndarray,
    stored_bits: int,
) -> None:
    """Write one shard from sorted, distinct ``keys`` and a ``values`` array with one column per key.

    With 32 ``stored_bits``, the false positive rate for missing keys is about four in a billion; with 64, it is zero.
    The write is atomic and idempotent, so task retries are safe.
    """
    bucket_bits = max(len(keys).bit_length() - _ENTRIES_PER_BUCKET_BITS, 0)
    buckets = leading_bits(keys << shard_bits, bucket_bits)
    encoded = pa.array(sequence_hashes(values)).dictionary_encode()
    row_numbers = encoded.indices.to_numpy()
    unique_indices = np.empty(len(encoded.dictionary), np.intp)
    unique_indices[row_numbers] = np.arange(len(keys))
    arrays = {
        "starts": lengths_to_offsets(
            np.bincount(buckets, minlength=1 << bucket_bits)
        ).astype(np.int32),
        "hashes": leading_bits(keys << (shard_bits + bucket_bits), stored_bits),
        "row_numbers": row_numbers.astype(np.min_scalar_type(len(unique_indices))),
        "rows": values[:, unique_indices].T.astype(np.uint64).ravel(),
    }
    batch = pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(array)], array)
            for name, array in arrays.items()
        }
    )
    temp_path = f"{path}.{uuid.uuid4().hex}.pending"
    with filesystem.open_output_stream(temp_path) as sink, pa.ipc.new_file(
        sink, batch.schema
    ) as writer:
        writer.write(batch)
    filesystem.move(temp_path, path)


class MappedTable:
    """Lookup table backed by local ``{path_prefix}-{shard}.arrow`` files, each memory-mapped on first use."""

    def __init__(self, path_prefix: str, shard_bits: int, n_values: int) -> None:
        self._stem = path_prefix
        self._shard_bits = shard_bits
        self._n_values = n_values
        self._arrays = lru_cache(_MAX_MAPPED_SHARDS)(self._map)

    def _map(self, shard: int) -> list[np.ndarray]:
        with pa.memory_map(f"{self._stem}-{shard}.arrow") as file:
            return [
                column.values.to_numpy()
                for column in pa.ipc.open_file(file).get_batch(0).columns
            ]

    def _search_shard(
        self, shard: int, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the keys found in the shard, and their value rows."""
        starts, hashes, row_numbers, rows = self._arrays(shard)
        if not len(hashes):
            return np.zeros(0, np.intp), rows.reshape(0, self._n_values)
        bucket_bits = (len(starts) - 1).bit_length() - 1
        buckets = leading_bits(keys << self._shard_bits, bucket_bits).astype(np.intp)
        targets = leading_bits(
            keys << (self._shard_bits + bucket_bits), 8 * hashes.itemsize
        )
        positions = starts[buckets]
        ends = starts[buckets + 1]
        # Binary search all buckets at once for the last entry less than or equal to each target.
        for power in reversed(range(int((ends - positions).max()).bit_length())):
            probes = positions + (1 << power)
            positions = np.where(
                (probes < ends) & (hashes.take(probes, mode="clip") <= targets),
                probes,
                positions,
            )
        hits = np.flatnonzero(
            (positions < ends) & (hashes.take(positions, mode="clip") == targets)
        )
        return hits, rows.reshape(-1, self._n_values).take(
            row_numbers[positions[hits]], axis=0
        )

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """Return one column of values per key, with zeros for missing keys."""
        shards = leading_bits(keys, self._shard_bits)
        order = np.argsort(shards, kind="stable")
        rows = [np.zeros((1, self._n_values), np.uint64)]
        row_indices = np.zeros(len(keys), np.intp)
        n_rows = 1
        for start, stop in pairwise([*find_run_starts(shards[order]), len(keys)]):
            key_indices = order[start:stop]
            hits, values = self._search_shard(
                int(shards[key_indices[0]]), keys[key_indices]
            )
            row_indices[key_indices[hits]] = n_rows + np.arange(len(hits))
            rows.append(values)
            n_rows += len(hits)
        return np.vstack(rows).take(row_indices, axis=0).T
