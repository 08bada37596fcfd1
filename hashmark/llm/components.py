"""In-memory and distributed connected components."""

from contextlib import ExitStack

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashmark.llm.documents import Materializer
from hashmark.scratch import materialized

_EDGES_PER_FILE = 1_000_000


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add edges to a union-find forest and return the new roots. ``roots[i]`` is the minimum node connected to ``i``."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _orient_edges(
    edges: DataFrame, src: Column, dst: Column, moved: Column
) -> DataFrame:
    """Orient edges from the larger endpoint, ``node``, to the smaller, ``target``. Drop self-loops and duplicates."""
    endpoints = F.greatest(src, dst).alias("node"), F.least(src, dst).alias("target")
    return edges.filter(src != dst).groupBy(*endpoints).agg(F.max(moved).alias("moved"))


def _shortcut_links(links: DataFrame, parents: DataFrame) -> DataFrame:
    """Run one iteration: redirect parent links to grandparents, and move other links to their endpoints' parents."""
    joined = links.join(parents, "node").join(
        parents.toDF("target", "beyond"), "target", "left"
    )
    is_parent_link = F.col("target") == F.col("parent")
    src = F.when(is_parent_link, F.col("node")).otherwise(F.col("parent"))
    return _orient_edges(
        joined,
        src,
        F.coalesce("beyond", "target"),
        ~is_parent_link | F.col("beyond").isNotNull(),
    )


def connected_components(edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Return (node, component) for each node with an edge to another node.

    ``edges`` is a materialized DataFrame with two node id columns. Each component is labelled with its minimum node id.
    Hooking and pointer jumping repeat until every component is a star. Iterations use only aggregations and lookup
    joins, so even a node with a third of the edges is distributed like any other. Each iteration is checkpointed to
    the shared folder, replacing the previous one.
    """
    # The session's partition count is sized for the corpus. The graph is far smaller, and no iteration adds edges.
    n_files = max(
        edges.sparkSession.sparkContext.defaultParallelism,
        edges.count() // _EDGES_PER_FILE,
    )
    src, dst = map(F.col, edges.columns)
    with ExitStack() as checkpoints:

        def checkpoint(df: DataFrame) -> DataFrame:
            return checkpoints.enter_context(materialized(df.coalesce(n_files)))

        links = checkpoint(_orient_edges(edges, src, dst, F.lit(True)))
        while links.agg(F.max("moved")).first()[0]:
            with checkpoints.pop_all():
                parents = checkpoint(
                    links.groupBy("node").agg(F.min("target").alias("parent"))
                )
                links = checkpoint(_shortcut_links(links, parents))
        roots = (
            links.select("target", F.col("target").alias("component"))
            .distinct()
            .coalesce(n_files)
        )
        return materialize(
            links.select("node", F.col("target").alias("component")).union(roots)
        )
