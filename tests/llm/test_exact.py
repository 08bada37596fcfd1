from itertools import product

import pytest
from pyspark.sql import functions as F

from hashmark.llm.exact import (
    MODULI,
    drop_exact_duplicates,
    compute_fingerprints,
    mark_exact_duplicates,
)
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, collect_in_input_order

LARGE_TEXT = "ü0123456789" * 30_000
SHORT_ROWS = [
    *enumerate(["".join(letters) for letters in product("abé", repeat=4)] * 2),
    (500, "One"),
    *EDGE_CASE_DOCUMENTS,
]
ROWS = [
    *SHORT_ROWS,
    (600, LARGE_TEXT),
    (601, LARGE_TEXT),
    (601, LARGE_TEXT),
    (602, LARGE_TEXT[:-1] + "x"),
]


def group_by_brute_force(rows):
    for doc_id, text in rows:
        member_ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        keep_id = max(
            (member_id for member_id in member_ids if member_id is not None),
            default=None,
        )
        yield keep_id, len(member_ids), doc_id == keep_id


@pytest.mark.parametrize(
    ("rows", "options"),
    [(ROWS, {}), (SHORT_ROWS, {"chunk_bytes": 2, "moduli": [3]})],
    ids=["usual", "colliding"],
)
def test_groups_rows_by_identical_text(spark, rows, options):
    marked = mark_exact_duplicates(
        documents(spark, rows).withColumn("KEPT", F.lit("replaced")), **options
    )
    assert collect_in_input_order(marked, "keep_id", "group_size", "kept") == list(
        group_by_brute_force(rows)
    )


def test_chunked_fingerprint_matches_full_text_polynomial_hash(spark):
    texts = ["", "x", "splits é in two " * 9]
    polynomials = [
        sum(byte * 1_000_000_007**i for i, byte in enumerate(text.encode()))
        for text in texts
    ]
    expected = [
        (len(text.encode()), [value % prime for prime in MODULI])
        for text, value in zip(texts, polynomials)
    ]
    for chunk_bytes in (8, 1000):
        fingerprints = compute_fingerprints(
            documents(spark, enumerate(texts)), chunk_bytes
        )
        assert [
            row.fingerprint for row in fingerprints.orderBy("doc").collect()
        ] == expected


def test_keeps_one_row_per_distinct_text(spark):
    docs = documents(spark, ROWS)
    deduplicated = drop_exact_duplicates(docs)
    expected = {
        row for row, (_, _, is_kept) in zip(ROWS, group_by_brute_force(ROWS)) if is_kept
    }
    assert deduplicated.columns == docs.columns
    assert sorted(
        collect_in_input_order(deduplicated, "doc_id", "text"), key=str
    ) == sorted(expected, key=str)
