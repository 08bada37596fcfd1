"""Set similarity search within blocks, split into work units of bounded size.

A block too large for one task is split into tiles, and each tile pair is a work unit. A unit returns each set's
component root and link count, so its output is linear in its input regardless of how many pairs it finds.

Large clusters of near-duplicates do not need an all-pairs comparison. Each tile is first searched on its own, which
connects a dense cluster in linear time. Only the sets outside a block's largest connected component are then compared
with all others.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashmark.llm.batches import lengths_to_offsets, find_run_starts
from hashmark.llm.components import connected_components, union_edges
from hashmark.llm.documents import Materializer
from hashmark.llm.rtree import CountTree, as_points, meets_jaccard_threshold
from hashmark.operators.joins import lookup_join
from hashmark.session import shuffle_partitions

# Minimum size estimate per set, which bounds a work unit's pair count as well as its size in bytes.
_MIN_SET_BYTES = 4096
_WORDS_PER_STEP = 1 << 20

LinkSearchFn = Callable[
    [pa.Table, np.ndarray, CountTree], tuple[np.ndarray, np.ndarray]
]


def _compute_overlaps(
    tokens: np.ndarray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute exact overlaps for pairs of the sets concatenated in ``tokens``, using bitmaps of the shared tokens."""
    _, token_ids, counts = np.unique(tokens, return_inverse=True, return_counts=True)
    is_shared = counts > 1
    set_ids = np.repeat(np.arange(len(sizes)), sizes)[is_shared[token_ids]]
    bit_indices = (np.cumsum(is_shared) - 1)[token_ids[is_shared[token_ids]]]
    n_words = 1 + is_shared.sum() // 64
    bitmaps = np.zeros((len(sizes), n_words), np.uint64)
    np.add.at(
        bitmaps.ravel(),
        set_ids * n_words + bit_indices // 64,
        np.uint64(1) << (bit_indices % 64).astype(np.uint64),
    )
    batch_size = max(1, _WORDS_PER_STEP // n_words)
    batches = (
        slice(start, start + batch_size) for start in range(0, len(left), batch_size)
    )
    popcounts = (
        np.bitwise_count(bitmaps[left[batch]] & bitmaps[right[batch]])
        for batch in batches
    )
    return np.concatenate(
        [popcount.sum(axis=1, dtype=np.int64) for popcount in popcounts]
    )


def _find_candidate_links(
    threshold: Fraction, sets: pa.Table, units: np.ndarray, tree: CountTree
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the R-tree's candidate pairs into components without verifying them."""
    roots = np.arange(len(sets))
    for left, right in tree.candidate_pairs(threshold):
        roots = union_edges(roots, left, right)
    return roots, np.zeros_like(units)


def _find_verified_links(
    threshold: Fraction, sets: pa.Table, units: np.ndarray, tree: CountTree
) -> tuple[np.ndarray, np.ndarray]:
    """Merge candidate pairs whose exact Jaccard similarity meets ``threshold``, and count each set's linked rows."""
    sizes = sets["size"].to_numpy()
    n_rows = sets["n_rows"].to_numpy()
    tokens = sets["shingles"].combine_chunks().flatten().to_numpy()
    token_bounds = lengths_to_offsets(sizes)
    unit_bounds = np.append(find_run_starts(units), len(sets))
    batches = (np.array(batch, np.int32) for batch in tree.candidate_pairs(threshold))
    pairs = np.hstack([np.empty((2, 0), np.int32), *batches])
    pairs = pairs[:, np.argsort(units[pairs[0]], kind="stable")]

    roots = np.arange(len(sets))
    n_links = np.zeros(len(sets), np.int64)
    for pair_start, pair_stop in pairwise(
        [*find_run_starts(units[pairs[0]]), pairs.shape[1]]
    ):
        start, stop = unit_bounds[units[pairs[0, pair_start]] :][:2]
        left, right = pairs[:, pair_start:pair_stop] - start
        unit_slice = slice(start, stop)
        overlaps = _compute_overlaps(
            tokens[token_bounds[start] : token_bounds[stop]],
            sizes[unit_slice],
            left,
            right,
        )
        is_link = meets_jaccard_threshold(
            overlaps, sizes[unit_slice][left] + sizes[unit_slice][right], threshold
        )
        left, right = left[is_link], right[is_link]
        roots[unit_slice] = start + union_edges(np.arange(stop - start), left, right)
        np.add.at(n_links[unit_slice], left, n_rows[unit_slice][right])
        np.add.at(n_links[unit_slice], right, n_rows[unit_slice][left])
    return roots, n_links


def _search_units(search: LinkSearchFn, sets: pa.Table) -> pa.Table:
    """Run ``search`` over complete work units with the same dimensions, using one shared R-tree."""
    sets = sets.sort_by(
        [(name, "ascending") for name in ("block", "tile_pair", "node")]
    )
    is_unit_start = np.zeros(len(sets), bool)
    for name in ("block", "tile_pair"):
        is_unit_start[find_run_starts(sets[name].to_numpy())] = True
    units = np.cumsum(is_unit_start) - 1
    tiles, partners, nodes = (
        sets[name].to_numpy() for name in ("tile", "partner", "node")
    )
    points = as_points(sets["vector"].to_pylist(), sets["dimensions"][0].as_py())
    cells = 2 * units + (tiles > partners)
    partner_cells = 2 * units + (partners > tiles)

    roots, n_links = search(
        sets, units, CountTree(points, sets["size"].to_numpy(), cells, partner_cells)
    )
    edges = pa.table({"node": nodes, "root": nodes[roots], "n_links": n_links})
    return edges.filter((nodes != nodes[roots]) | (n_links > 0))


def _run_units(
    seats: DataFrame, sets: DataFrame, search: LinkSearchFn, tile_bytes: int
) -> DataFrame:
    """Search the tile assignments in ``seats``, pairing each ``tile`` with ``first_partner`` through ``last_partner``."""
    n_replicas = F.col("last_partner") - F.col("first_partner") + 1
    total_bytes = (
        seats.agg(F.sum(F.col("bytes").cast("double") * n_replicas)).first()[0] or 0
    )
    n_tasks = shuffle_partitions(seats.sparkSession)
    n_batches = max(n_tasks, int(total_bytes // tile_bytes))

    joined_df = seats.select(
        "block", "node", "dimensions", "tile", "first_partner", "last_partner"
    ).join(sets, "node")
    replicated_df = joined_df.withColumn(
        "partner", F.explode(F.sequence("first_partner", "last_partner"))
    )
    units_df = replicated_df.withColumn(
        "tile_pair",
        F.shiftleft(F.least("tile", "partner"), 32) + F.greatest("tile", "partner"),
    )
    batched_df = units_df.withColumn(
        "batch", F.pmod(F.xxhash64("block", "tile_pair"), F.lit(n_batches))
    )
    # Work units are compute-heavy for their size, so AQE must not coalesce these partitions.
    batches = batched_df.repartition(n_tasks, "batch", "dimensions").groupBy(
        "batch", "dimensions"
    )
    return batches.applyInArrow(
        lambda table: _search_units(search, table), "node long, root long, n_links long"
    )


def _with_tile_assignment(
    members_df: DataFrame, tile: Column, first_partner: Column, last_partner: Column
) -> DataFrame:
    return members_df.withColumns(
        {"tile": tile, "first_partner": first_partner, "last_partner": last_partner}
    )


def _assign_all_tile_pairs(members_df: DataFrame) -> DataFrame:
    return _with_tile_assignment(
        members_df,
        F.pmod(F.xxhash64("node"), "n_tiles"),
        F.lit(0),
        F.col("n_tiles") - 1,
    )


def _assign_intra_tile_pairs(members_df: DataFrame) -> DataFrame:
    """Tile large blocks twice with different hashes, so that components found within tiles connect across tiles."""
    tilings_df = members_df.withColumn(
        "cut", F.explode(F.sequence(F.lit(0), F.least(F.col("n_tiles") - 1, F.lit(1))))
    )
    tile = F.col("cut") * F.col("n_tiles") + F.pmod(
        F.xxhash64("node", "cut"), "n_tiles"
    )
    return _with_tile_assignment(tilings_df, tile, tile, tile)


def _assign_unresolved_tile_pairs(
    members_df: DataFrame, components_df: DataFrame
) -> DataFrame:
    """Assign all tile pairs except those where both tiles contain only sets from the block's largest component."""
    labelled_df = members_df.join(components_df, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    sizes_df = labelled_df.groupBy("block", "component").count()
    largest_df = sizes_df.groupBy("block").agg(
        F.max(F.struct("count", "component")).alias("largest")
    )
    n_unresolved_tiles = F.ceil(
        F.col("n_tiles") * (F.col("n_sets") - F.col("largest.count")) / F.col("n_sets")
    )
    n_resolved_tiles = F.ceil(
        F.col("n_tiles") * F.col("largest.count") / F.col("n_sets")
    )
    is_unresolved = F.col("component") != F.col("largest.component")
    node_hash = F.xxhash64("node")
    tile = F.when(is_unresolved, F.pmod(node_hash, n_unresolved_tiles)).otherwise(
        n_unresolved_tiles + F.pmod(node_hash, n_resolved_tiles)
    )
    n_partners = n_unresolved_tiles + F.when(is_unresolved, n_resolved_tiles).otherwise(
        0
    )
    return _with_tile_assignment(
        lookup_join(labelled_df, largest_df, ["block"]).filter(n_unresolved_tiles > 0),
        tile,
        F.lit(0),
        n_partners - 1,
    )


@dataclass(frozen=True)
class BlockSearch:
    """Finds edges (node, root, n_links) that connect the similar sets within each block.

    ``members_df`` has columns (block, node), and ``sets`` has (node, size, n_rows, dimensions, vector, shingles).
    """

    threshold: Fraction
    tile_bytes: int
    store: Materializer

    def possible_links(self, members_df: DataFrame, sets: DataFrame) -> DataFrame:
        """Connect the candidate pairs that the count vector bound cannot rule out."""
        vectors_df = sets.drop("n_rows", "shingles").withColumn(
            "bytes", F.col("dimensions")
        )
        return self._connect(
            self._weigh(members_df, vectors_df), vectors_df, _find_candidate_links
        )

    def verified_links(
        self, members_df: DataFrame, sets: DataFrame, count_links: bool
    ) -> DataFrame:
        """Connect sets whose exact Jaccard similarity meets the threshold. Each node must be in at most one block.

        Summing a node's ``n_links`` gives its link count only with ``count_links``, which visits each link exactly once.
        """
        sets = sets.withColumn("bytes", 8 * F.col("size"))
        sized_df = self._weigh(members_df, sets)
        if count_links:
            return self._run(
                _assign_all_tile_pairs(sized_df), sets, _find_verified_links
            )
        return self._connect(sized_df, sets, _find_verified_links)

    def _weigh(self, members_df: DataFrame, sets: DataFrame) -> DataFrame:
        """Drop singleton blocks and add each member's byte size and its block's set count, tile count and dimensions."""
        sized_df = members_df.join(sets, "node").withColumn(
            "bytes", F.greatest("bytes", F.lit(_MIN_SET_BYTES))
        )
        block_stats_df = sized_df.groupBy("block").agg(
            F.count("*").alias("n_sets"),
            F.least(F.count("*"), F.ceil(F.sum("bytes") / self.tile_bytes)).alias(
                "n_tiles"
            ),
            F.min("dimensions").alias("dimensions"),
        )
        non_singleton_df = block_stats_df.filter(F.col("n_sets") > 1)
        return self.store(
            lookup_join(
                sized_df.select("block", "node", "bytes"),
                non_singleton_df,
                ["block"],
                "inner",
            )
        )

    def _connect(
        self, members_df: DataFrame, sets: DataFrame, search: Callable
    ) -> DataFrame:
        edges_df = self._run(_assign_intra_tile_pairs(members_df), sets, search)
        multi_tile_df = members_df.filter(F.col("n_tiles") > 1)
        if multi_tile_df.isEmpty():
            return edges_df
        components_df = connected_components(
            edges_df.select("node", "root"), self.store
        )
        return edges_df.union(
            self._run(
                self.store(_assign_unresolved_tile_pairs(multi_tile_df, components_df)),
                sets,
                search,
            )
        )

    def _run(self, seats: DataFrame, sets: DataFrame, search: Callable) -> DataFrame:
        payload_df = sets.drop("dimensions", "bytes")
        return self.store(
            _run_units(
                seats, payload_df, partial(search, self.threshold), self.tile_bytes
            )
        )
