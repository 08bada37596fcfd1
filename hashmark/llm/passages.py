"""Passage-level deduplication using hashes of sliding sentence spans."""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.llm.batches import (
    byte_view,
    list_array,
    map_slices,
    find_run_starts,
    struct_array,
)
from hashmark.llm.documents import (
    bloom_semi_join,
    join_document_results,
    document_key,
    seniority,
    unpack_rows,
    text_or_empty,
    working_tables,
)
from hashmark.llm.words import TokenizedTexts, split_words
from hashmark.scratch import materialize

_IS_SENTENCE_TERMINATOR = np.isin(np.arange(256), list(b".!?"))
_IS_CLOSING_MARK = np.isin(np.arange(256), list(b"\"')]"))

_SPANS_SCHEMA = "array<struct<hash: long, check: long, first: int, last: int>>"
_DEDUPED_TEXT_SCHEMA = "text string, n_sentences long, n_removed long, removed array<struct<start: long, end: long>>"


class SpanRule(NamedTuple):
    """Minimum size of a span: ``sentences`` consecutive sentences and ``words`` words, or else ``long_words`` words.

    The ``words`` threshold prevents chance matches on a few short sentences, while ``long_words`` lets fewer, longer
    sentences match. Sentences with more than ``longest_sentence`` words are split.

    Surrounding text only affects sentence boundaries within ``longest_sentence`` words of a passage's ends, so a
    repeated passage of ``long_words + 2 * longest_sentence`` words (51 by default) always contains a duplicate span.
    """

    sentences: int = 3
    words: int = 20
    long_words: int = 25
    longest_sentence: int = 13


def _find_sentence_boundaries(
    words: TokenizedTexts, hashes: np.ndarray, max_words: int
) -> np.ndarray:
    """Return the index of each sentence's first word, followed by the total word count."""
    last_byte = words.data[words.ends - 1]
    prev_byte = words.data[np.maximum(words.ends - 2, words.starts)]
    is_boundary = np.ones(len(words.starts) + 1, bool)
    is_boundary[1:] = _IS_SENTENCE_TERMINATOR[last_byte] | (
        _IS_CLOSING_MARK[last_byte] & _IS_SENTENCE_TERMINATOR[prev_byte]
    )
    is_boundary[
        np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))
    ] = True
    is_boundary[words.bounds] = True

    # Content-defined chunking: split every window that has no boundary after its minimum-hash word. This way, a
    # passage that lacks punctuation or is pasted mid-sentence is still split consistently wherever it appears.
    n_boundaries = np.cumsum(is_boundary)
    min_indices = window_starts = np.flatnonzero(
        n_boundaries[max_words:] == n_boundaries[:-max_words]
    )
    for shift in range(1, max_words):
        min_indices = np.where(
            hashes[window_starts + shift] < hashes[min_indices],
            window_starts + shift,
            min_indices,
        )
    is_boundary[min_indices + 1] = True
    return np.flatnonzero(is_boundary)


def _hash_spans(rule: SpanRule, texts: pa.Array) -> pa.Array:
    """Return 128-bit hashes of the shortest span starting at each sentence and the shortest span ending at it."""
    words = split_words(texts)
    word_hashes = words.hashes()
    boundaries = _find_sentence_boundaries(words, word_hashes, rule.longest_sentence)
    indices = np.arange(len(boundaries))
    text_bounds = np.searchsorted(boundaries, words.bounds)
    min_stops, long_stops = (
        np.searchsorted(boundaries, boundaries + n)
        for n in (rule.words, rule.long_words)
    )
    max_starts, long_starts = (
        np.searchsorted(boundaries, boundaries - n, "right") - 1
        for n in (rule.words, rule.long_words)
    )
    starts = np.concatenate(
        [
            indices,
            np.maximum(np.minimum(indices - rule.sentences, max_starts), long_starts),
        ]
    )
    stops = np.concatenate(
        [
            np.minimum(np.maximum(indices + rule.sentences, min_stops), long_stops),
            indices,
        ]
    )

    text_indices = np.repeat(np.arange(len(texts)), np.diff(text_bounds))
    in_range = (starts >= 0) & (stops < len(boundaries))
    span_keys = np.sort(starts[in_range] * len(boundaries) + stops[in_range])
    starts, stops = np.divmod(span_keys[find_run_starts(span_keys)], len(boundaries))
    in_same_text = text_indices[starts] == text_indices[stops - 1]
    starts = starts[in_same_text]
    stops = stops[in_same_text]

    hash_buffer = memoryview(word_hashes)
    word_ranges = zip(
        boundaries[starts].tolist(), boundaries[stops].tolist(), strict=True
    )
    digests = b"".join(
        [xxhash.xxh3_128_digest(hash_buffer[start:stop]) for start, stop in word_ranges]
    )
    hashes, checks = np.frombuffer(digests, np.int64).reshape(-1, 2).T
    text_starts = text_bounds[text_indices[starts]]
    spans = struct_array(
        hash=hashes,
        check=checks,
        first=starts - text_starts,
        last=stops - 1 - text_starts,
    )
    return list_array(np.searchsorted(starts, text_bounds), spans)


def _remove_sentences(
    data: bytes, starts: np.ndarray, ends: np.ndarray, is_removed: np.ndarray
) -> tuple[bytes, list[tuple]]:
    """Remove sentence runs from one text, with their trailing whitespace (leading whitespace at the end of a line)."""
    kept_chunks = []
    removed_ranges = []
    position = 0
    char_offset = 0
    for first, stop in (
        np.flatnonzero(np.diff(is_removed, prepend=False, append=False))
        .reshape(-1, 2)
        .tolist()
    ):
        is_last = stop == len(starts)
        start = starts[first]
        end = len(data) if is_last else starts[stop]
        if first and (is_last or b"\n" in data[ends[stop - 1] : end]):
            start, end = ends[first - 1], ends[stop - 1]
        kept_chunks.append(data[position:start])
        char_start = char_offset + len(kept_chunks[-1].decode(errors="replace"))
        position = end
        char_offset = char_start + len(data[start:end].decode(errors="replace"))
        removed_ranges.append((char_start, char_offset))
    return b"".join([*kept_chunks, data[position:]]), removed_ranges


def _remove_spans(rule: SpanRule, texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove from each text the sentences covered by its inclusive (first, last) ranges."""
    words = split_words(texts)
    boundaries = _find_sentence_boundaries(words, words.hashes(), rule.longest_sentence)
    text_bounds = np.searchsorted(boundaries, words.bounds)
    starts = words.starts[boundaries[:-1]]
    ends = words.ends[boundaries[1:] - 1]

    text_indices = np.repeat(
        np.arange(len(texts)), pc.list_value_length(spans).fill_null(0).to_numpy()
    )
    firsts, lasts = (
        text_bounds[text_indices] + field.to_numpy()
        for field in spans.flatten().flatten()
    )
    is_removed = (
        np.cumsum(
            np.bincount(firsts, minlength=len(boundaries))
            - np.bincount(lasts + 1, minlength=len(boundaries))
        )
        > 0
    )

    data, offsets = byte_view(texts)
    deduped = [
        data[start:end].tobytes()
        for start, end in zip(offsets[:-1], offsets[1:], strict=True)
    ]
    removed_ranges = [[] for _ in deduped]
    n_removed = np.zeros(len(texts), np.int64)
    for i in text_indices[find_run_starts(text_indices)]:
        sentences = slice(text_bounds[i], text_bounds[i + 1])
        offset = offsets[i]
        deduped[i], removed_ranges[i] = _remove_sentences(
            deduped[i],
            starts[sentences] - offset,
            ends[sentences] - offset,
            is_removed[sentences],
        )
        n_removed[i] = is_removed[sentences].sum()
    return struct_array(
        text=pa.array(deduped, pa.binary()).view(pa.string()),
        n_sentences=np.diff(text_bounds),
        n_removed=n_removed,
        removed=pa.array(
            removed_ranges,
            pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        ),
    )


def _find_duplicate_spans(docs: DataFrame, rule: SpanRule) -> DataFrame:
    """Return a materialized (doc, spans) table of duplicate spans, excluding the first occurrence of each."""
    with working_tables(docs.sparkSession) as store:
        span_hashes = map_slices(
            partial(_hash_spans, rule), _SPANS_SCHEMA, text_or_empty()
        )
        spans = store(docs.select(document_key(), span_hashes.alias("spans"))).select(
            "doc", F.inline("spans")
        )
        # Most spans are unique, and the first 64 bits of the hash are enough to filter them out.
        duplicate_hashes = store(
            spans.groupBy("hash").count().filter(F.col("count") > 1).select("hash")
        )
        candidates = store(bloom_semi_join(spans, duplicate_hashes, "hash"))
        sort_key = F.struct(seniority().alias("seniority"), "first")
        first_occurrences = store(
            candidates.groupBy("hash", "check").agg(F.min(sort_key).alias("original"))
        )
        duplicates = candidates.join(first_occurrences, ["hash", "check"]).filter(
            sort_key != F.col("original")
        )
        return materialize(
            duplicates.groupBy("doc").agg(
                F.collect_set(F.struct("first", "last")).alias("spans")
            )
        )


def drop_repeated_passages(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove from ``text`` every sentence inside a span that duplicates an earlier one.

    A sentence ends at a line feed or at a word ending in ``.``, ``!`` or ``?``, optionally followed by a closing quote
    or bracket. Spans are compared by their words, ignoring whitespace and ASCII case. The first occurrence is the
    earliest one in the document with the smallest id (nulls last); repeats within a document are also removed.
    Duplicate rows are not deduplicated against each other. Texts too short to contain a span are unchanged.

    Adds ``n_sentences`` (before removal), ``n_removed`` and ``removed``, the (start, end) ranges removed from the
    original text, as code point offsets with an exclusive end.
    """
    if min(rule) < 1:
        raise ValueError("A span needs at least one sentence and one word.")
    deduped = map_slices(
        partial(_remove_spans, rule),
        _DEDUPED_TEXT_SCHEMA,
        F.coalesce("row.text", F.lit("")),
        "spans",
    )
    joined = join_document_results(docs, _find_duplicate_spans(docs, rule)).select(
        "row", deduped.alias("cut")
    )
    return unpack_rows(
        joined,
        {name: F.col("cut")[name] for name in joined.schema["cut"].dataType.names},
    )
