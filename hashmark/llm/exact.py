"""Exact deduplication using polynomial fingerprints with byte-for-byte verification.

A text's fingerprint is its length and the sum of ``byte[i] * base ** i`` under two prime moduli. A chunk starting
at ``offset`` contributes its own hash times ``base ** offset``, so the chunks of a very large text can be hashed by
separate tasks and then summed.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hashmark.llm.batches import byte_view, list_array, map_slices
from hashmark.llm.documents import (
    Materializer,
    bloom_semi_join,
    join_document_results,
    document_key,
    select_documents,
    unpack_rows,
    text_or_empty,
    working_tables,
)
from hashmark.scratch import materialize

CHUNK_BYTES = 1 << 16
# The two largest primes below 2 ** 31, so the sum over a chunk of up to 2 ** 24 bytes fits in 63 bits.
MODULI = (2_147_483_647, 2_147_483_629)
_MAX_CHUNK_BYTES = 1 << 24
_HASH_BASE = 1_000_000_007


def _compute_base_powers(moduli: np.ndarray, count: int) -> np.ndarray:
    """Return at least ``count`` powers of the hash base, with one row per modulus."""
    powers = np.ones_like(moduli)
    multiplier = _HASH_BASE % moduli
    while powers.shape[1] < count:
        powers = np.hstack([powers, powers * multiplier % moduli])
        multiplier = multiplier * multiplier % moduli
    return powers


def _hash_chunks(
    moduli: Sequence[int], chunks: pa.Array, offsets: pa.Array
) -> pa.Array:
    """Compute each chunk's contribution to its text's fingerprint, per modulus."""
    data, bounds = byte_view(chunks)
    lengths = np.diff(bounds)
    primes = np.array(moduli)
    powers = _compute_base_powers(primes[:, None], lengths.max())
    hashes = (
        np.array(
            [
                powers[:, :size] @ data[start : start + size]
                for start, size in zip(bounds, lengths)
            ]
        )
        % primes
    )
    shifts = np.array(
        [
            [pow(_HASH_BASE, offset, prime) for prime in moduli]
            for offset in offsets.to_pylist()
        ]
    )
    return list_array(
        len(moduli) * np.arange(len(chunks) + 1), (hashes * shifts % primes).ravel()
    )


def _explode_chunks(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    """Explode ``text`` into (offset, chunk) rows. An empty text produces one empty chunk."""

    def split_chunks(data: Column) -> Column:
        offsets = F.sequence(
            F.lit(0), F.greatest(F.length(data) - 1, F.lit(0)), F.lit(chunk_bytes)
        )
        return F.transform(
            offsets,
            lambda pos: F.struct(
                pos.alias("offset"),
                F.substring(data, pos + 1, chunk_bytes).alias("chunk"),
            ),
        )

    # Bind the text to a lambda variable so it is cast to binary once rather than once per chunk.
    return texts.select(
        "*",
        F.inline(F.transform(F.array(F.col("text").cast("binary")), split_chunks)[0]),
    ).drop("text")


def compute_fingerprints(
    docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, moduli: Sequence[int] = MODULI
) -> DataFrame:
    """Return one (doc, fingerprint, n_rows) row per document. The fingerprint does not depend on ``chunk_bytes``."""
    if not 0 < chunk_bytes <= _MAX_CHUNK_BYTES:
        raise ValueError(f"chunk_bytes must lie between 1 and {_MAX_CHUNK_BYTES}.")
    texts = docs.select(document_key(), text_or_empty().alias("text")).withColumn(
        "size", F.octet_length("text")
    )
    terms = map_slices(
        partial(_hash_chunks, moduli), "array<long>", "chunk", "offset"
    ).alias("terms")

    short_df = _explode_chunks(
        texts.filter(F.col("size") <= chunk_bytes), chunk_bytes
    ).select("doc", "size", terms)
    short_df = short_df.groupBy("doc", "size", "terms").agg(
        F.count("*").alias("n_rows")
    )

    # The shuffle that counts duplicate rows also distributes a long text's chunks across tasks.
    long_df = _explode_chunks(texts.filter(F.col("size") > chunk_bytes), chunk_bytes)
    long_df = (
        long_df.groupBy(long_df.columns)
        .agg(F.count("*").alias("n_rows"))
        .select("doc", "size", "n_rows", terms)
    )
    term_sums = F.array(
        *(F.sum(F.col("terms")[index]) % prime for index, prime in enumerate(moduli))
    )
    long_df = long_df.groupBy("doc", "size", "n_rows").agg(term_sums.alias("terms"))

    return short_df.unionByName(long_df).select(
        "doc", F.struct("size", "terms").alias("fingerprint"), "n_rows"
    )


def _find_hash_collisions(
    docs: DataFrame, fingerprints: DataFrame, chunk_bytes: int, store: Materializer
) -> DataFrame:
    """Compare texts that share a fingerprint chunk by chunk, and return (doc, differences) for those that differ.

    Partial aggregation deduplicates identical chunks map-side, so a heavily duplicated chunk yields one row per task.
    ``differences`` lists the (offset, version) of each chunk that differs from the first version at that offset.
    Texts are equal if and only if both their fingerprints and their differences are equal.
    """
    shared_fingerprints = store(
        fingerprints.groupBy("fingerprint").count().filter(F.col("count") > 1)
    )
    candidates = store(
        fingerprints.join(shared_fingerprints, "fingerprint", "left_semi").select(
            "doc", "fingerprint"
        )
    )
    texts = bloom_semi_join(
        docs.select(document_key(), text_or_empty().alias("text")), candidates, "doc"
    ).join(candidates, "doc")
    chunks = _explode_chunks(texts, chunk_bytes)

    version = F.row_number().over(
        Window.partitionBy("fingerprint", "offset").orderBy("chunk")
    )
    variants = store(
        chunks.drop("doc")
        .distinct()
        .withColumn("version", version)
        .filter(F.col("version") > 1)
    )
    mismatches = (chunks.limit(0) if variants.isEmpty() else chunks).join(
        variants, ["fingerprint", "offset", "chunk"]
    )
    return mismatches.groupBy("doc").agg(
        F.sort_array(F.collect_set(F.struct("offset", "version"))).alias("differences")
    )


def _build_duplicate_groups(
    docs: DataFrame, chunk_bytes: int, moduli: Sequence[int]
) -> DataFrame:
    """Group identical texts and return a materialized table of (doc, keeper, group_size)."""
    with working_tables(docs.sparkSession) as store:
        fingerprints = store(compute_fingerprints(docs, chunk_bytes, moduli))
        verified = fingerprints.join(
            store(_find_hash_collisions(docs, fingerprints, chunk_bytes, store)),
            "doc",
            "left",
        )
        members = verified.select(
            "doc", "n_rows", F.struct("fingerprint", "differences").alias("content")
        )
        groups = members.groupBy("content").agg(
            F.max("doc").alias("keeper"), F.sum("n_rows").alias("group_size")
        )
        return materialize(
            members.join(store(groups), "content").select("doc", "keeper", "group_size")
        )


def mark_exact_duplicates(
    docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, moduli: Sequence[int] = MODULI
) -> DataFrame:
    """Group identical texts, and add ``keep_id``, ``group_size`` (in rows) and ``kept``.

    The document with the largest id is kept, with null ids sorting lowest. Null and empty texts form one group. All
    duplicates of the kept row are also marked as kept. Fingerprint collisions cost time but never merge distinct texts.
    """
    results = {
        "keep_id": F.col("keeper.doc_id"),
        "group_size": F.col("group_size"),
        "kept": F.col("doc") == F.col("keeper"),
    }
    return unpack_rows(
        join_document_results(docs, _build_duplicate_groups(docs, chunk_bytes, moduli)),
        results,
    )


def drop_exact_duplicates(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Return exactly one row per distinct text: the one ``mark_exact_duplicates`` keeps, even if it is duplicated."""
    return select_documents(
        docs,
        _build_duplicate_groups(docs, chunk_bytes, MODULI).filter(
            F.col("doc") == F.col("keeper")
        ),
    )
