import random
import re
from itertools import pairwise

import pyarrow as pa

from hashmark.llm.passages import SpanRule, drop_repeated_passages
from hashmark.llm.words import split_words
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    collect_in_input_order,
    random_words,
    words_of,
)


def split_long_sentence(words, max_words):
    hashes = split_words(pa.array(words)).hashes()
    ends = {
        1 + min(range(start, start + max_words), key=hashes.__getitem__)
        for start in range(len(words) - max_words)
    }
    return [words[start:end] for start, end in pairwise([0, *sorted(ends), len(words)])]


def split_sentences(text, max_words):
    lines = re.sub(
        r"""([.!?]["')\]]?)(?=[\x20\x09-\x0D])""", "\\1\n", text or ""
    ).split("\n")
    return [
        chunk
        for words in map(words_of, lines)
        if words
        for chunk in split_long_sentence(words, max_words)
    ]


def remove_passages_brute_force(rows, rule):
    def meets_min_length(window):
        n_words = sum(map(len, window))
        return n_words >= rule.long_words or (
            len(window) >= rule.sentences and n_words >= rule.words
        )

    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        sentences, spans, removed_indices = (
            split_sentences(text, rule.longest_sentence),
            set(),
            set(),
        )
        for i in range(len(sentences)):
            spans.add(
                next(
                    (
                        (i, j)
                        for j in range(i + 1, len(sentences) + 1)
                        if meets_min_length(sentences[i:j])
                    ),
                    None,
                )
            )
            spans.add(
                next(
                    (
                        (j, i + 1)
                        for j in range(i, -1, -1)
                        if meets_min_length(sentences[j : i + 1])
                    ),
                    None,
                )
            )
        for start, stop in sorted(spans - {None}):
            span_words = tuple(
                word for sentence in sentences[start:stop] for word in sentence
            )
            removed_indices.update(range(start, stop) if span_words in seen else ())
            seen.add(span_words)
        retained_words = [
            word
            for idx, sentence in enumerate(sentences)
            if idx not in removed_indices
            for word in sentence
        ]
        results[doc_id, text] = retained_words, len(sentences), len(removed_indices)
    return [results[row] for row in rows]


def test_removes_later_occurrences_and_preserves_surrounding_whitespace(spark):
    rows = [
        (2, "Né here. A b. C d! Own end."),
        (1, 'a B.\nc  d! "Quoted." Rest'),
        (3, "Start. A b. C d!\nNext line."),
        (4, "A b. C d!"),
        (None, "Before. A b. C d!\n"),
        (5, "A b. Between. C d!"),
    ]
    deduplicated = drop_repeated_passages(documents(spark, rows), SpanRule(2, 4, 99))
    assert collect_in_input_order(
        deduplicated, "text", "n_sentences", "n_removed", "removed"
    ) == [
        ("Né here. Own end.", 4, 2, [(9, 19)]),
        (rows[1][1], 4, 0, []),
        ("Start.\nNext line.", 4, 2, [(6, 16)]),
        ("", 2, 2, [(0, 9)]),
        ("Before.\n", 3, 2, [(7, 17)]),
        (rows[5][1], 3, 0, []),
    ]


def test_removed_sentences_match_brute_force(spark):
    rng = random.Random(6)

    def random_passage(n_sentences):
        terminators = (
            rng.choice([". ", ".\n", "?) ", "\n\n", "é! "]) for _ in range(n_sentences)
        )
        return "".join(
            " ".join(random_words(rng, rng.choice([1, 3, 8, 12, 30]))) + end
            for end in terminators
        )

    shared = [random_passage(rng.randrange(1, 9)) for _ in range(12)]
    texts = [
        "".join(random_passage(rng.randrange(3)) + rng.choice(shared) for _ in range(3))
        for _ in range(40)
    ]
    rows = [
        *enumerate(
            [*texts, random_passage(8000) + shared[0], "Again and again. " * 50]
        ),
        (0, texts[0]),
        *EDGE_CASE_DOCUMENTS,
    ]
    result = collect_in_input_order(
        drop_repeated_passages(documents(spark, rows)),
        "text",
        "n_sentences",
        "n_removed",
        "removed",
    )
    assert [
        (words_of(text), *counts) for text, *counts, _ in result
    ] == remove_passages_brute_force(rows, SpanRule())
    for (_, original), (text, _, _, removed_spans) in zip(rows, result, strict=True):
        offsets = [0, *(offset for span in removed_spans for offset in span), None]
        assert text == "".join(
            (original or "")[start:end]
            for start, end in zip(offsets[::2], offsets[1::2])
        )


def test_detects_long_passages_mid_sentence_and_without_punctuation(spark):
    rng = random.Random(7)
    passages = [
        [word + "." * (rng.random() < rate) for word in random_words(rng, 60)]
        for rate in (0, 0.03, 0.1) * 20
    ]
    rows = list(
        enumerate(
            " ".join([*random_words(rng, 40), *passage, *random_words(rng, 40)])
            for passage in passages * 2
        )
    )
    counts = collect_in_input_order(
        drop_repeated_passages(documents(spark, rows)), "n_removed"
    )
    assert [count > 0 for (count,) in counts] == [False] * 60 + [True] * 60


def test_detects_all_repeated_passages_over_fifty_words(spark):
    rng = random.Random(8)
    passages = [
        [word + "." * (rng.random() < rate) for word in random_words(rng, 51)]
        for rate in (0, 0.03, 0.1) * 2000
    ]
    suffixes = (
        "",
        "\nnext",
        *(" " + " ".join(random_words(rng, 12)) for _ in range(30)),
    )
    rows = list(
        enumerate(
            " ".join([*random_words(rng, 20), *passage]) + rng.choice(suffixes)
            for passage in passages * 2
        )
    )
    counts = collect_in_input_order(
        drop_repeated_passages(documents(spark, rows)), "n_removed"
    )
    assert [
        row_no
        for row_no, (count,) in enumerate(counts)
        if (count > 0) != (row_no >= len(passages))
    ] == []
