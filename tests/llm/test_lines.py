from collections import Counter

from hashmark.llm.lines import drop_common_lines
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    ascii_lower,
    collect_in_input_order,
)


def drop_common_lines_brute_force(rows, min_documents):
    def normalize(line):
        return ascii_lower(line).strip(" \t\n\x0b\x0c\r")

    doc_freq = Counter(
        key
        for _, text in set(rows)
        for key in set(map(normalize, (text or "").split("\n")))
        if key
    )
    for _, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line for line in lines if doc_freq[normalize(line)] < min_documents
        ]
        yield "\n".join(retained_lines), len(lines), len(lines) - len(retained_lines)


def test_drops_common_lines_from_all_documents_and_preserves_line_order(spark):
    rows = [
        (1, "Menu\nfirst\n\nÉcole\ntwice"),
        (2, " MENU\r\nsecond\n \nécole\ntwice\ntwice"),
        (3, "menu"),
        (4, "école\n\u00a0menu\nthe same row twice\n"),
        (5, "\n".join(f"menu\nline {i}" for i in range(60_000))),
        *EDGE_CASE_DOCUMENTS,
    ]
    result = collect_in_input_order(
        drop_common_lines(documents(spark, rows), min_documents=3),
        "text",
        "n_lines",
        "n_dropped",
    )
    assert result[:3] == [
        ("first\n\nÉcole\ntwice", 5, 1),
        ("second\n \nécole\ntwice\ntwice", 6, 1),
        ("", 1, 1),
    ]
    assert result == list(drop_common_lines_brute_force(rows, 3))
