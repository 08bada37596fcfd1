"""Benchmark contamination detection using approximate substring matching.

By the pigeonhole principle, if an item matches with at most ``k`` edits, at least one of its ``k + 1`` segments matches
exactly. An Aho-Corasick automaton finds these segments, and Myers' bit-parallel algorithm computes the edit distance
around them. The same argument applies to groups of segments: some group of ``g`` segments has fewer than ``g`` edits.
A group fits in a machine word, so the many spurious hits are first filtered by a vectorised check against their group.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import chain, islice

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashmark.llm.batches import (
    WorkerCache,
    lengths_to_offsets,
    byte_view,
    map_slices,
    concat_ranges,
)
from hashmark.llm.documents import document_key, pack_rows, valid_utf8_text, unpack_rows
from hashmark.scratch import materialize

BLOCK_BYTES = 1 << 20

_WORD_BITS = 64
_PIECES_PER_GROUP = 4
_HITS_PER_STEP = 1 << 13
_SPACE = ord(" ")
_PUNCTUATION_AS_SPACE = np.array(
    [b if b > 127 or chr(b).isalnum() else _SPACE for b in range(256)], np.uint8
)


def _normalise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase the texts and collapse each non-alphanumeric run to one space. Return the bytes and text offsets."""
    data, offsets = byte_view(
        pc.utf8_lower(pc.replace_substring_regex(texts, r"[^\x00-\x7f\pL\pM\pN]+", " "))
    )
    data = _PUNCTUATION_AS_SPACE[data]
    is_space = data == _SPACE
    extra_spaces = np.flatnonzero(is_space[1:] & is_space[:-1]) + 1
    return np.delete(data, extra_spaces), offsets - np.searchsorted(
        extra_spaces, offsets
    )


def _build_byte_masks(pattern: bytes) -> list[int]:
    """Return, for each byte value, a bitmask of its positions in ``pattern``."""
    masks = [0] * 256
    for position, byte in enumerate(pattern):
        masks[byte] |= 1 << position
    return masks


def _myers_step[Bits: (int, np.ndarray)](
    match_mask: Bits, v_pos: Bits, v_neg: Bits
) -> tuple[Bits, Bits, Bits, Bits]:
    """Advance the edit distance matrix by one column. Return the vertical, then horizontal, +1 and -1 delta masks."""
    diagonal = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
    h_pos = v_neg | ~(diagonal | v_pos)
    h_neg = v_pos & diagonal
    shifted = h_pos << 1
    return h_neg << 1 | ~(diagonal | shifted), shifted & diagonal, h_pos, h_neg


def substring_distance(pattern: bytes, text: bytes) -> int:
    """Return the minimum Levenshtein distance between ``pattern`` and any substring of ``text``."""
    masks = _build_byte_masks(pattern)
    all_bits = (1 << len(pattern)) - 1
    last_bit = (1 << len(pattern)) >> 1
    v_pos, v_neg = all_bits, 0
    min_distance = distance = len(pattern)
    for byte in text:
        v_pos, v_neg, h_pos, h_neg = _myers_step(
            masks[byte], v_pos & all_bits, v_neg & all_bits
        )
        distance += bool(h_pos & last_bit) - bool(h_neg & last_bit)
        min_distance = min(min_distance, distance)
    return min_distance


class ItemMatcher:
    """Approximate substring search index over one block of (item_id, text) pairs."""

    def __init__(
        self, items: Sequence[tuple[object, str]], edit_rate: float, min_length: int
    ) -> None:
        data, offsets = _normalise(pa.array([text for _, text in items], pa.string()))
        patterns = (
            data[start:end].tobytes().strip()
            for start, end in zip(offsets[:-1], offsets[1:], strict=True)
        )
        self._items = [
            (item_id, pattern, int(edit_rate * len(pattern)))
            for (item_id, _), pattern in zip(items, patterns, strict=True)
            if len(pattern) >= max(min_length, 1)
        ]
        groups, masks, postings = [], [], {}
        for item_idx, (_, pattern, max_edits) in enumerate(self._items):
            bounds = np.arange(max_edits + 2) * len(pattern) // (max_edits + 1)
            group_size = np.clip(
                _WORD_BITS // np.diff(bounds).max(), 1, _PIECES_PER_GROUP
            )
            for segments in np.array_split(
                np.arange(max_edits + 1), -(-(max_edits + 1) // group_size)
            ):
                start = bounds[segments[0]]
                for segment in segments:
                    segment_text = pattern[
                        bounds[segment] : bounds[segment + 1]
                    ].decode("latin-1")
                    postings.setdefault(segment_text, []).append(
                        (len(groups), bounds[segment + 1] - 1 - start)
                    )
                group_pattern = pattern[start : bounds[segments[-1] + 1]][:_WORD_BITS]
                groups.append((item_idx, start, len(group_pattern), len(segments) - 1))
                masks.append(np.array(_build_byte_masks(group_pattern), np.uint64))

        self._item_of, self._start_of, self._length_of, self._budget_of = (
            np.array(groups, np.int64).reshape(-1, 4).T
        )
        self._masks = np.array(masks, np.uint64).ravel()
        self._uses = np.array(list(chain.from_iterable(postings.values())), np.int64)
        self._use_bounds = lengths_to_offsets(
            [len(entries) for entries in postings.values()]
        )
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for segment_id, segment_text in enumerate(postings):
            self._automaton.add_word(segment_text, segment_id)
        self._automaton.make_automaton()

    def _piece_hits(self, content: bytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of the groups with a segment in ``content`` and their starts, assuming no edits."""
        hit_iter = (
            self._automaton.iter(content.decode("latin-1")) if self._items else iter(())
        )
        while len(
            hits := np.fromiter(
                chain.from_iterable(islice(hit_iter, _HITS_PER_STEP)), np.int64
            )
        ):
            hit_ends, segments = hits.reshape(-1, 2).T
            n_postings = self._use_bounds[segments + 1] - self._use_bounds[segments]
            for batch in np.array_split(
                np.arange(len(segments)),
                min(len(segments), 1 + n_postings.sum() // (1 << 15)),
            ):
                groups, end_offsets = self._uses[
                    concat_ranges(self._use_bounds[segments[batch]], n_postings[batch])
                ].T
                yield groups, np.repeat(
                    hit_ends[batch], n_postings[batch]
                ) - end_offsets

    def _groups_fit(
        self, data: np.ndarray, groups: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the groups that match near their start offset with fewer edits than segments."""
        lengths = self._length_of[groups]
        max_edits = self._budget_of[groups]
        last_bit = np.uint64(1) << (lengths - 1).astype(np.uint64)
        mask_offsets = 256 * groups
        scan_starts = starts - max_edits
        v_pos = ~np.zeros_like(last_bit)
        v_neg = np.zeros_like(last_bit)
        min_distance = lengths.astype(np.int8)
        distance = lengths.astype(np.int8)
        for step in range((lengths + 2 * max_edits).max()):
            match_mask = self._masks.take(
                mask_offsets + data.take(scan_starts + step, mode="clip")
            )
            v_pos, v_neg, h_pos, h_neg = _myers_step(match_mask, v_pos, v_neg)
            distance += h_pos & last_bit != 0
            distance -= h_neg & last_bit != 0
            np.minimum(min_distance, distance, out=min_distance)
        return min_distance <= max_edits

    def find(self, texts: pa.Array) -> list[list[tuple[object, int]]]:
        """Return the (item_id, edits) matches for each text."""
        data, offsets = _normalise(texts)
        content, candidates = data.tobytes(), {}
        for groups, starts in self._piece_hits(content):
            is_match = self._groups_fit(data, groups, starts)
            groups = groups[is_match]
            starts = starts[is_match]
            for item_idx, start in zip(
                self._item_of[groups].tolist(),
                (starts - self._start_of[groups]).tolist(),
            ):
                candidates.setdefault(item_idx, set()).add(start)

        matches = [{} for _ in range(len(texts))]
        for item_idx, starts in candidates.items():
            _, pattern, max_edits = self._items[item_idx]
            for text_idx, start, end in _merge_windows(
                np.array(sorted(starts)) - max_edits,
                len(pattern) + 2 * max_edits,
                offsets,
            ):
                edits = substring_distance(pattern, content[start:end])
                if edits <= min(max_edits, matches[text_idx].get(item_idx, max_edits)):
                    matches[text_idx][item_idx] = edits
        return [
            [
                (self._items[item_idx][0], edits)
                for item_idx, edits in item_edits.items()
            ]
            for item_edits in matches
        ]


def _merge_windows(
    starts: np.ndarray, length: int, offsets: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    """Merge overlapping windows at sorted ``starts`` and split at text boundaries. Yield (text index, start, end)."""
    for run in np.split(starts, np.flatnonzero(np.diff(starts) > length) + 1):
        start = max(run[0], 0)
        end = min(run[-1] + length, offsets[-1])
        for text_idx in range(
            np.searchsorted(offsets, start, "right") - 1, np.searchsorted(offsets, end)
        ):
            yield text_idx, max(start, offsets[text_idx]), min(
                end, offsets[text_idx + 1]
            )


def _match_benchmark_block(
    items: DataFrame, edit_rate: float, min_length: int
) -> Column:
    matcher = WorkerCache(
        items.sparkSession,
        ItemMatcher,
        list(map(tuple, items.collect())),
        edit_rate,
        min_length,
    )
    return_type = f"array<struct<item_id: {items.schema['item_id'].dataType.simpleString()}, edits: int>>"
    return map_slices(
        lambda texts: matcher.get().find(texts), return_type, valid_utf8_text()
    ).alias("matches")


def _find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    edit_rate: float,
    min_length: int,
    block_bytes: int,
) -> DataFrame:
    """Return packed rows with their ``matches``. Results of all but the last block are materialized and joined back."""
    if not 0 <= edit_rate < 1:
        raise ValueError("edit_rate must be at least 0 and less than 1.")
    items = (
        benchmark.select("item_id", valid_utf8_text().alias("text"))
        .filter(F.col("text") != "")
        .distinct()
    )
    n_blocks = (
        1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes
    )
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    match_cols = (
        _match_benchmark_block(items.filter(block_id == n), edit_rate, min_length)
        for n in range(n_blocks)
    )

    block_matches = [
        materialize(
            docs.select(document_key(), match_col).select(
                "doc", F.explode("matches").alias("match")
            )
        )
        for match_col in islice(match_cols, n_blocks - 1)
    ]
    rows = pack_rows(docs, document_key(), next(match_cols))
    if block_matches:
        doc_matches = (
            reduce(DataFrame.union, block_matches)
            .groupBy("doc")
            .agg(F.collect_set("match").alias("earlier"))
        )
        rows = rows.join(materialize(doc_matches), "doc", "left")
        rows = rows.withColumn(
            "matches", F.concat("matches", F.coalesce("earlier", F.array()))
        )
    return rows.select(
        "row", F.sort_array(F.array_distinct("matches")).alias("matches")
    )


def with_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    edit_rate: float = 0.1,
    min_length: int = 20,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``matches``, the sorted (item_id, edits) of ``benchmark`` items in the text, and a ``contaminated`` flag.

    Matching ignores case, punctuation and spacing. An item of ``n`` bytes matches any substring within
    ``floor(edit_rate * n)`` single-byte edits, with no false negatives. Items that are null or shorter than
    ``min_length`` bytes are skipped to avoid spurious matches. Duplicate items count once.

    The benchmark is broadcast in blocks of about ``block_bytes``, and the documents are scanned once per block.
    """
    rows = _find_benchmark_matches(docs, benchmark, edit_rate, min_length, block_bytes)
    return unpack_rows(
        rows, {"matches": F.col("matches"), "contaminated": F.size("matches") > 0}
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    edit_rate: float = 0.1,
    min_length: int = 20,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows that ``with_benchmark_matches`` would flag as contaminated."""
    return (
        _find_benchmark_matches(docs, benchmark, edit_rate, min_length, block_bytes)
        .filter(F.size("matches") == 0)
        .select("row.*")
    )
