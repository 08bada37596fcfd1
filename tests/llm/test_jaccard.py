import math
import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from hashmark.llm import jaccard, tiles
from hashmark.llm.components import connected_components, union_edges
from hashmark.llm.documents import working_tables
from hashmark.llm.jaccard import (
    JoinSettings,
    drop_near_duplicates,
    mark_near_duplicates,
)
from hashmark.llm.rtree import CountTree, as_points, count_vector
from hashmark.operators.columns import create_local_dataframe
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    collect_in_input_order,
    random_words,
    words_of,
)


def connected_component_roots(n_nodes, edges):
    roots = list(range(n_nodes))
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        roots = (
            [low if root == high else root for root in roots] if low != high else roots
        )
    return roots


def join_by_brute_force(rows, width, threshold):
    word_lists = [words_of(text) for _, text in rows]
    sets = [
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        - {()}
        for words in word_lists
    ]
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(sets), 2)
        if left and len(left & right) >= Fraction(str(threshold)) * len(left | right)
    ]
    roots = connected_component_roots(len(rows), edges)
    for row_no, shingles in enumerate(sets):
        ids = [
            doc_id
            for (doc_id, _), root in zip(rows, roots)
            if root == roots[row_no] and doc_id is not None
        ]
        yield len(shingles), min(ids, default=None), sum(
            row_no in edge for edge in edges
        )


def make_near_duplicates():
    rng, texts = random.Random(1), []
    boilerplate = random_words(rng, 25)
    for n_words, n_copies in [
        (3, 3),
        (8, 6),
        (20, 10),
        (66, 25),
        (130, 70),
        (258, 12),
        (1030, 6),
        (20_000, 3),
    ]:
        original = random_words(rng, n_words)
        for _ in range(n_copies):
            variant = original[: n_words - rng.randrange(1 + n_words // 8)]
            for _ in range(rng.randrange(2 + n_words // 40)):
                variant[rng.randrange(len(variant))] = random_words(rng, 1)[0]
            texts.append(variant)
    source_words = random_words(rng, 400)
    texts += [source_words[start : start + 100] for start in range(0, 300, 6)]
    texts += [boilerplate + random_words(rng, rng.randrange(12)) for _ in range(30)]
    # With four-word shingles, the first two have a Jaccard similarity of exactly 17 / 20; the third falls just below.
    boundary_words = random_words(rng, 23)
    texts += [
        boundary_words,
        boundary_words[:20],
        boundary_words[4:],
        ["A", "b"],
        ["a\tB"],
        ["É"],
        ["é"],
    ]
    rng.shuffle(texts)
    return [*enumerate(" ".join(words) for words in texts), *EDGE_CASE_DOCUMENTS]


@pytest.mark.parametrize(
    ("settings", "count_links"),
    [
        (JoinSettings(4, 0.85), True),
        (JoinSettings(4, 0.85, tile_bytes=20_000), False),
        (JoinSettings(2, 0.6, counters=1, tile_bytes=30_000), True),
    ],
    ids=["usual", "tiled", "tiled and counted"],
)
def test_similarity_join_matches_brute_force(spark, settings, count_links):
    rows = make_near_duplicates()
    columns = ["n_shingles", "component_id", "n_links"][: 2 + count_links]
    marked = mark_near_duplicates(documents(spark, rows), settings, count_links)
    expected = join_by_brute_force(rows, settings.width, settings.similarity)
    assert collect_in_input_order(marked, *columns) == [
        row[: len(columns)] for row in expected
    ]


@pytest.mark.parametrize("n_own_words", [1, 25], ids=["near copies", "one template"])
def test_avoids_all_pairs_comparison_for_many_similar_documents(
    spark, monkeypatch, n_own_words
):
    def run_units_spy(assignments, *args):
        shuffled_row_counts.append(
            assignments.selectExpr("sum(last_partner - first_partner + 1)").first()[0]
            or 0
        )
        return run_units(assignments, *args)

    shuffled_row_counts = []
    run_units = tiles._run_units
    words = random_words(random.Random(5), 150)
    monkeypatch.setattr(tiles, "_run_units", run_units_spy)
    unique_words = (
        [f"own{doc_id}.{n}" for n in range(n_own_words)] for doc_id in range(3000)
    )
    rows = [
        (n, " ".join([*words[: n % 150], *inserted, *words[n % 150 :]]))
        for n, inserted in enumerate(unique_words)
    ]
    marked = mark_near_duplicates(
        documents(spark, rows), JoinSettings(tile_bytes=100_000)
    )
    assert len(set(collect_in_input_order(marked, "component_id"))) == (
        1 if n_own_words == 1 else len(rows)
    )
    assert sum(shuffled_row_counts) < 15 * len(rows)


def test_keeps_one_row_per_component(spark):
    words = random_words(random.Random(2), 120)
    chain = [
        (doc_id, " ".join(words[start : start + 100]))
        for doc_id, start in [(None, 0), (7, 9), (3, 18), (3, 18)]
    ]
    deduplicated = drop_near_duplicates(
        documents(spark, [*chain, (4, "other"), (4, "another"), (5, None), (6, "")])
    )
    assert collect_in_input_order(deduplicated, "doc_id", "text") == [
        chain[2],
        (4, "other"),
        (4, "another"),
        (5, None),
        (6, ""),
    ]


@pytest.mark.parametrize(
    "threshold", [Fraction(17, 20), Fraction(4, 5), Fraction(1, 5), Fraction(1)]
)
def test_sets_at_threshold_share_enough_blocking_keys_when_differing_shingles_are_rarest(
    threshold,
):
    frequencies = np.array([0, 1], np.uint16)
    rare = np.arange(1, 4000, dtype=np.uint64) << 8
    common = np.arange(1, 400, dtype=np.uint64) << 8 | 1 << 63
    for overlap in range(1, 300):
        n_differences = int(overlap / threshold) - overlap
        for split in {0, n_differences // 3, n_differences // 2}:
            sets = [
                np.concatenate([unique, common[:overlap]])
                for unique in np.split(rare[:n_differences], [split])
            ]
            left_keys, right_keys = (
                jaccard._compute_blocking_keys(shingles, frequencies, threshold)
                for shingles in sets
            )
            n_shared = max(
                len(np.intersect1d(a, b)) for a in left_keys for b in right_keys
            )
            assert (
                n_shared
                > math.ceil(threshold * len(sets[1])) // jaccard._SHINGLES_PER_EXTRA_KEY
            )


def test_count_tree_yields_exactly_the_pairs_meeting_overlap_bound():
    rng = np.random.default_rng(3)
    tokens = rng.integers(1 << 62, size=600).astype(np.uint64)
    sets = [
        tokens[start:][:size]
        for start, size in zip(rng.integers(300, size=200), rng.integers(64, 300, 200))
    ]
    points = as_points([count_vector(hashes) for hashes in sets], 64)
    sizes = np.array([len(hashes) for hashes in sets])
    cells = rng.integers(3, size=len(sets))
    partner_cells = np.array([0, 2, 1])[cells]
    batches = CountTree(points, sizes, cells, partner_cells).candidate_pairs(
        Fraction(4, 5)
    )
    expected = [
        (i, j)
        for i, j in combinations(range(len(sets)), 2)
        if partner_cells[i] == cells[j]
        and 9 * int(np.minimum(points[i], points[j]).sum()) >= 4 * (sizes[i] + sizes[j])
    ]
    assert (
        sorted(tuple(sorted(pair)) for batch in batches for pair in zip(*batch))
        == expected
    )
    assert 0 < len(expected) < 1000


def test_counts_exceeding_uint8_do_not_drop_candidate_pairs():
    skewed_counts = count_vector(np.arange(1000, dtype=np.uint64) << 20)
    tree = CountTree(
        as_points([skewed_counts] * 2, 64),
        np.array([1000, 1000]),
        np.zeros(2, int),
        np.zeros(2, int),
    )
    assert sum(len(left) for left, _ in tree.candidate_pairs(Fraction(1))) == 1


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(4)
    path = rng.sample(range(200), 200)
    edges = [*zip(path, path[1:]), *((399, leaf) for leaf in range(200, 399))]
    edges += [tuple(rng.sample(range(400, 700), 2)) for _ in range(200)]
    roots = connected_component_roots(700, edges)
    assert union_edges(np.arange(700), *np.array(edges).T).tolist() == roots
    with working_tables(spark) as store:
        components = connected_components(
            create_local_dataframe(spark, edges, "a long, b long"), store
        ).collect()
    assert sorted(components) == [
        (node, roots[node])
        for node in sorted({node for edge in edges for node in edge})
    ]
