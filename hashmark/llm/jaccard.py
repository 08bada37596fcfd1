"""Near-duplicate detection using an exact Jaccard similarity self-join on word shingles.

1. Collapse documents with identical shingle sets into one node.
2. Assign nodes to overlapping blocks by prefix filtering: similar sets must share some of their rarest shingles. This
   preserves every link and avoids searching the whole corpus.
3. Prune candidate pairs in each block with an R-tree over count vectors. This shuffles the vectors but not the sets.
4. Partition the remaining candidates into disjoint groups, and verify the pairs that pass the R-tree on their sets.
5. Compute connected components from the verified links.

Shingles are compared by 64-bit hashes, and whole sets by 128-bit hashes.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.llm.batches import (
    lengths_to_offsets,
    list_array,
    map_slices,
    iter_slices,
    struct_array,
)
from hashmark.llm.components import connected_components
from hashmark.llm.documents import (
    Materializer,
    bloom_semi_join,
    join_document_results,
    document_key,
    select_documents,
    seniority,
    unpack_rows,
    text_or_empty,
    working_tables,
)
from hashmark.llm.rtree import count_vector, meets_jaccard_threshold, size_class
from hashmark.llm.tiles import BlockSearch
from hashmark.llm.words import shingle_sets
from hashmark.operators.joins import lookup_join
from hashmark.scratch import materialize

_SET_SUMMARY_SCHEMA = "set_hash binary, size long, keys array<array<long>>"
_COUNTERS_PER_ROW = 1 << 13
# A set emits one extra blocking key per this many shingles and must match that many more, making chance matches rare.
_SHINGLES_PER_EXTRA_KEY = 25
_SIZE_CLASS_BITS = 15


class JoinSettings(NamedTuple):
    """Settings for linking documents whose sets of ``width``-word shingles meet the Jaccard ``similarity`` threshold.

    The other two settings affect only performance. ``counters`` is the number of two-byte entries in the broadcast
    shingle frequency table; increase it to keep blocks small on a large corpus. ``tile_bytes`` limits memory use
    per task.
    """

    width: int = 5
    similarity: float = 0.8
    counters: int = 1 << 20
    tile_bytes: int = 4 << 20


def _rank_shingles_by_frequency(
    docs: DataFrame, width: int, n_counters: int
) -> np.ndarray:
    """Count shingles in a fixed number of hashed counters and return each counter's rank by ascending frequency.

    Any shingle ordering produces the same links, but frequency order prevents boilerplate from creating large blocks.
    """
    n_rows = -(-n_counters // _COUNTERS_PER_ROW)
    row_bounds = _COUNTERS_PER_ROW * np.arange(n_rows + 1)

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(row_bounds[-1], np.int64)
        for texts in (
            batch["text"][row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"])
        ):
            np.add.at(
                counts,
                _counter_indices(
                    np.concatenate(shingle_sets(texts, width)), len(counts)
                ),
                1,
            )
        if counts.any():
            yield pa.record_batch(
                {"row": np.arange(n_rows), "counts": list_array(row_bounds, counts)}
            )

    def sum_counts(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            batch["counts"].flatten().to_numpy().reshape(-1, _COUNTERS_PER_ROW).sum(0)
            for batch in batches
        )
        yield pa.record_batch({"row": [key[0].as_py()], "counts": [total]})

    schema = "row long, counts array<long>"
    partial_counts = docs.select(text_or_empty().alias("text")).mapInArrow(
        count_shingles, schema
    )
    totals = partial_counts.groupBy("row").applyInArrow(sum_counts, schema).toArrow()
    counts = np.zeros((n_rows, _COUNTERS_PER_ROW), np.int64)
    for row, total in zip(
        totals["row"].to_numpy(), totals["counts"].to_numpy(), strict=True
    ):
        counts[row] = total
    _, ranks = np.unique(counts.ravel(), return_inverse=True)
    return (ranks // (1 + (ranks.max() >> 16))).astype(np.uint16)


def _counter_indices(shingles: np.ndarray, n_counters: int) -> np.ndarray:
    return ((shingles >> 32) * n_counters >> 32).astype(np.intp)


def _compute_blocking_keys(
    shingles: np.ndarray, rarity: np.ndarray, threshold: Fraction
) -> list[np.ndarray]:
    """Return the set's prefix (its rarest shingles) once per size class that it or a smaller similar set can have.

    A similar set lacks at most ``size - min_size`` of these shingles, so the prefix contains the first shared ones.
    """
    size = len(shingles)
    if not size:
        return []
    min_size = -(-size * threshold.numerator // threshold.denominator)
    order = np.argsort(rarity[_counter_indices(shingles, len(rarity))], kind="stable")
    prefix = shingles[
        order[: size - min_size + 1 + size // _SHINGLES_PER_EXTRA_KEY]
    ] & ~np.uint64(_SIZE_CLASS_BITS)
    return [
        prefix | level for level in range(size_class(min_size), size_class(size) + 1)
    ]


def _to_hash_list_array(hash_arrays: list[np.ndarray]) -> pa.Array:
    flattened = np.concatenate([np.empty(0, np.uint64), *hash_arrays])
    return list_array(
        lengths_to_offsets([len(hashes) for hashes in hash_arrays]),
        flattened.view(np.int64),
    )


def _summarize_shingle_sets(
    width: int, threshold: Fraction, rarity: Broadcast, texts: pa.Array
) -> pa.Array:
    sets = shingle_sets(texts, width)
    keys = [
        _compute_blocking_keys(shingles, rarity.value, threshold) for shingles in sets
    ]
    return struct_array(
        set_hash=pa.array([xxhash.xxh3_128_digest(shingles) for shingles in sets]),
        size=pa.array([len(shingles) for shingles in sets]),
        keys=list_array(
            lengths_to_offsets([len(prefixes) for prefixes in keys]),
            _to_hash_list_array([*chain.from_iterable(keys)]),
        ),
    )


def _compute_shingle_sets(width: int, texts: pa.Array) -> pa.Array:
    sets = shingle_sets(texts, width)
    return struct_array(
        vector=pa.array([count_vector(shingles) for shingles in sets]),
        shingles=_to_hash_list_array(sets),
    )


def _build_postings(nodes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per blocking key, with its ``rank`` in the set and the set's required key overlap (``needs``)."""
    min_size = F.expr(
        f"(size * {threshold.numerator} + {threshold.denominator - 1}) div {threshold.denominator}"
    )
    min_shared = (F.floor(min_size / _SHINGLES_PER_EXTRA_KEY) + 1).cast("int")
    prefixes = nodes.select("node", "size", F.explode("keys").alias("keys"))
    return prefixes.select(
        "node", "size", F.posexplode("keys").alias("rank", "key")
    ).withColumn("needs", min_shared)


def _assign_blocks(
    nodes: DataFrame, threshold: Fraction, store: Materializer
) -> DataFrame:
    """Return (node, block) assignments such that any two similar nodes share a block.

    Keys with the same minimum node (``leader``) form one block. Near duplicates share hundreds of keys but few leaders.
    """
    postings = _build_postings(nodes, threshold)
    key_stats = postings.groupBy("key").agg(
        F.min("node").alias("leader"), F.count("*").alias("n_nodes")
    )
    shared_keys = store(key_stats.filter(F.col("n_nodes") > 1).select("key", "leader"))

    level = F.col("key").bitwiseAND(_SIZE_CLASS_BITS).alias("level")
    grouped = postings.join(shared_keys, "key").groupBy("node", "size", "needs", level)
    matches = grouped.agg(
        F.sort_array(F.collect_list("rank")).alias("ranks"),
        F.collect_set("leader").alias("leaders"),
    )
    # Positional filter: up to the last required key, only shared keys can count towards the overlap with a similar set.
    max_overlap = (
        F.col("size") - F.try_element_at("ranks", "needs") + F.col("needs") - 1
    )
    candidates = (
        matches.withColumn("max_overlap", max_overlap)
        .dropna()
        .withColumn("leader", F.explode("leaders"))
    )
    members = store(
        candidates.select(
            "node", "size", "max_overlap", F.xxhash64("leader", "level").alias("block")
        )
    )

    # Pages from the same template share keys, but most have too much unique content to match even the shortest page.
    with_min_size = lookup_join(
        members,
        members.groupBy("block").agg(F.min("size").alias("least_size")),
        ["block"],
    )
    may_link = meets_jaccard_threshold(
        F.col("max_overlap"), F.col("size") + F.col("least_size"), threshold
    )
    return store(with_min_size.filter(may_link).select("node", "block"))


def _build_node_shingle_sets(
    docs: DataFrame, nodes: DataFrame, width: int
) -> DataFrame:
    """Recompute shingles for one document per node. ``nodes`` is expected to be small relative to the corpus."""
    node_docs = nodes.select(F.col("first.doc").alias("doc"), "node", "size", "n_rows")
    texts = bloom_semi_join(
        docs.select(document_key(), text_or_empty().alias("text")), node_docs, "doc"
    ).dropDuplicates(["doc"])
    set_col = map_slices(
        partial(_compute_shingle_sets, width),
        "vector binary, shingles array<long>",
        "text",
    )
    sets = texts.join(node_docs, "doc").select(
        "node", "size", "n_rows", set_col.alias("set")
    )
    return sets.select(
        "node", "size", "n_rows", F.length("set.vector").alias("dimensions"), "set.*"
    )


def _build_nodes(summaries: DataFrame) -> DataFrame:
    """Return one node per distinct non-empty set. Node ids are stable only after the result is materialized."""
    grouped = summaries.filter(F.col("size") > 0).groupBy("set_hash", "size")
    nodes = grouped.agg(
        F.min(seniority()).alias("first"),
        F.count("*").alias("n_rows"),
        F.first("keys").alias("keys"),
    )
    return nodes.withColumn("node", F.monotonically_increasing_id())


def _assign_document_components(
    summaries: DataFrame, nodes: DataFrame, links: DataFrame, store: Materializer
) -> DataFrame:
    """Map documents to the connected components of ``links`` and return (doc, n_shingles, keeper, n_links)."""
    components = connected_components(links.select("node", "root"), store)
    degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    node_stats = nodes.join(components, "node", "left").join(degrees, "node", "left")
    n_links = (F.zeroifnull("n_links") + F.col("n_rows") - 1).alias("n_links")
    assignments = store(
        node_stats.select(
            "set_hash", "first", F.coalesce("component", "node").alias("group"), n_links
        )
    )
    canonical_docs = assignments.groupBy("group").agg(
        F.min("first")["doc"].alias("keeper")
    )
    documents = summaries.select(
        "doc", "set_hash", F.col("size").alias("n_shingles")
    ).distinct()
    doc_groups = documents.join(
        lookup_join(assignments, canonical_docs, ["group"]), "set_hash", "left"
    )
    canonical_doc = F.coalesce("keeper", "doc").alias("keeper")
    return doc_groups.select(
        "doc", "n_shingles", canonical_doc, F.zeroifnull("n_links").alias("n_links")
    )


def _build_similarity_groups(
    docs: DataFrame, settings: JoinSettings, count_links: bool
) -> DataFrame:
    width = settings.width
    threshold = Fraction(settings.similarity).limit_denominator(10_000)
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need at least one word, and the similarity must be above 0 and at most 1."
        )
    with working_tables(docs.sparkSession) as store:
        rarity = docs.sparkSession.sparkContext.broadcast(
            _rank_shingles_by_frequency(docs, width, settings.counters)
        )
        summary_col = map_slices(
            partial(_summarize_shingle_sets, width, threshold, rarity),
            _SET_SUMMARY_SCHEMA,
            text_or_empty(),
        )
        summaries = store(
            docs.select(document_key(), summary_col.alias("set")).select("doc", "set.*")
        )
        nodes = store(_build_nodes(summaries))
        members = _assign_blocks(nodes, threshold, store)
        sets = store(
            _build_node_shingle_sets(
                docs,
                store(nodes.drop("keys").join(members, "node", "left_semi")),
                width,
            )
        )

        search = BlockSearch(threshold, settings.tile_bytes, store)
        candidate_groups = connected_components(
            search.possible_links(members, sets).select("node", "root"), store
        )
        links = search.verified_links(
            candidate_groups.toDF("node", "block"), sets, count_links
        )
        return materialize(_assign_document_components(summaries, nodes, links, store))


def mark_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings(), count_links: bool = False
) -> DataFrame:
    """Link similar documents and add ``n_shingles`` and ``component_id``, the smallest id in the connected component.

    The threshold is inclusive. A text shorter than the shingle width forms a single shingle, and a text with no words
    is never linked. ``component_id`` is null only if every id in the component is null.

    ``count_links`` adds ``n_links``, the number of other rows linked to each row, including duplicate texts and rows.
    This requires visiting every link between distinct sets, so runtime grows with the number of links.
    """
    results = {
        "n_shingles": F.col("n_shingles"),
        "component_id": F.col("keeper.doc_id"),
    }
    if count_links:
        results["n_links"] = F.col("n_links")
    return unpack_rows(
        join_document_results(
            docs, _build_similarity_groups(docs, settings, count_links)
        ),
        results,
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return exactly one row per ``mark_near_duplicates`` component, keeping the one with the smallest id."""
    groups = _build_similarity_groups(docs, settings, count_links=False)
    return select_documents(docs, groups.filter(F.col("doc") == F.col("keeper")))
