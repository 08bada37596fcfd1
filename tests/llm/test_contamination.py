import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hashmark.llm.contamination import (
    ItemMatcher,
    drop_contaminated,
    substring_distance,
    with_benchmark_matches,
)
from hashmark.operators.columns import create_local_dataframe
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, collect_in_input_order

# These benchmark questions, and their perturbed copies below, are synthetic test data.
QUESTION = "Which river flows through the café district of Old Marrowtown, and where does it end?"
OTHER_QUESTION = "How many lanterns hang above the northern gate?"
ITEMS = [
    (1, QUESTION),
    (1, QUESTION),
    (2, OTHER_QUESTION),
    (3, None),
    (4, "one"),
    (None, "A text without an ID!"),
]


def reference_edit_distance(pattern, text):
    offsets = np.arange(len(text) + 1)
    text_bytes = np.frombuffer(text, np.uint8)
    row = np.zeros_like(offsets)
    for i, byte in enumerate(pattern, 1):
        row = np.concatenate(
            [[i], np.minimum(row[1:] + 1, row[:-1] + (text_bytes != byte))]
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row.min()


@settings(max_examples=200, deadline=None, database=None)
@given(st.text("abc", min_size=1, max_size=150), st.text("abc", max_size=200))
def test_bit_parallel_distance_matches_dynamic_programming(pattern, text):
    assert substring_distance(
        pattern.encode(), text.encode()
    ) == reference_edit_distance(pattern.encode(), text.encode())


@pytest.mark.parametrize("edit_rate", [0, 0.01, 0.1, 0.25])
def test_finds_all_matches_within_max_edit_distance(edit_rate):
    rng = random.Random(9)

    def random_text(length):
        return "".join(rng.choices("abcd", k=length))

    def perturb(text):
        for _ in range(rng.randrange(2 + int(1.8 * edit_rate * len(text)))):
            pos = rng.randrange(len(text))
            text = (
                text[:pos]
                + random_text(rng.randrange(2))
                + text[pos + rng.randrange(2) :]
            )
        return text

    items = list(
        enumerate(random_text(length) for length in (20, 21, 39, 64, 65, 100, 130, 250))
    )
    padding = [(0, 0), (0, 9), (40, 0), (40, 9)] * 15
    texts = [
        random_text(left) + perturb(rng.choice(items)[1]) + random_text(right)
        for left, right in padding
    ]
    texts += [items[-1][1][:120], "", items[-1][1][120:]]
    distances = [
        [
            (i, reference_edit_distance(item.encode(), text.encode()))
            for i, item in items
        ]
        for text in texts
    ]
    expected = [
        [(i, edits) for i, edits in row if edits <= edit_rate * len(items[i][1])]
        for row in distances
    ]
    assert (
        list(map(sorted, ItemMatcher(items, edit_rate, 20).find(pa.array(texts))))
        == expected
    )
    assert sum(map(bool, expected)) > 20


@pytest.mark.parametrize("block_bytes", [60, 1 << 20])
def test_matching_tolerates_case_punctuation_and_small_edits(spark, block_bytes):
    rows = [
        (1, f"Intro.\n{QUESTION.upper().replace(' ', ' — ')} {OTHER_QUESTION}"),
        (
            2,
            "filler " * 500_000
            + QUESTION.replace("river", "rivr").replace("Old", "Odd"),
        ),
        (3, QUESTION[:50]),
        *EDGE_CASE_DOCUMENTS,
    ]
    docs = documents(spark, rows)
    benchmark = create_local_dataframe(spark, ITEMS, "item_id long, text string")
    result = collect_in_input_order(
        with_benchmark_matches(docs, benchmark, block_bytes=block_bytes),
        "contaminated",
        "matches",
    )
    matches_by_row = {
        row_no: matches
        for row_no, (contaminated, matches) in enumerate(result)
        if contaminated
    }
    assert len(result) == len(rows) and matches_by_row == {
        0: [(1, 0), (2, 0)],
        1: [(1, 2)],
        7: [(None, 0)],
    }
    clean_rows = collect_in_input_order(
        drop_contaminated(docs, benchmark, block_bytes=block_bytes), "row_no"
    )
    assert clean_rows == [
        (row_no,) for row_no in range(len(rows)) if row_no not in matches_by_row
    ]


def test_empty_benchmark_drops_no_documents(spark):
    benchmark = create_local_dataframe(spark, [], "item_id string, text string")
    assert drop_contaminated(
        documents(spark, EDGE_CASE_DOCUMENTS), benchmark
    ).count() == len(EDGE_CASE_DOCUMENTS)
