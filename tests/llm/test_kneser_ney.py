import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow.fs
import pytest

from hashmark.llm import jobs
from hashmark.llm.hash_arrays import MappedTable, leading_bits, write_shard
from hashmark.llm.kneser_ney import (
    estimate_discounts,
    fit_ngram_model,
    load_ngram_model,
    with_ngram_scores,
)
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    collect_in_input_order,
    words_of,
)

START, END = " start", " end"


class ReferenceKneserNeyModel:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        self.words = Counter(ngram[-1] for text in texts for ngram in self.grams(text))
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for n in range(order, 0, -1):
            counts_of_counts = Counter(counts.values())
            self.discounts[n] = [
                0,
                *estimate_discounts([counts_of_counts[k] for k in (1, 2, 3, 4)]),
            ]
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)
        self.sums = {
            context: (
                sum(word_counts.values()),
                sum(
                    self.discounts[len(context) + 1][min(c, 3)]
                    for c in word_counts.values()
                ),
            )
            for context, word_counts in self.followers.items()
        }

    def grams(self, text):
        tokens = [START] * (self.order - 1) + words_of(text) + [END]
        return list(zip(*(tokens[shift:] for shift in range(self.order))))

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.words) + 1)
        if ngram[:-1] not in self.sums:
            return self.probability(ngram[1:])
        (total, discount_mass), count = self.sums[ngram[:-1]], self.followers[
            ngram[:-1]
        ].get(ngram[-1], 0)
        return (
            count
            - self.discounts[len(ngram)][min(count, 3)]
            + discount_mass * self.probability(ngram[1:])
        ) / total

    def scores(self, text):
        ngrams = self.grams(text)
        counts = [self.words[ngram[-1]] for ngram in ngrams]
        add_one_total = self.words.total() + len(self.words) + 1
        baseline = sum(math.log10((count + 1) / add_one_total) for count in counts)
        return (
            len(ngrams),
            sum(map(bool, counts)),
            baseline,
            sum(math.log10(self.probability(ngram)) for ngram in ngrams),
        )


def generate_zipf_texts(seed, lengths):
    rng = random.Random(seed)
    return [
        " ".join(f"W{int(rng.paretovariate(0.6))}" for _ in range(length))
        for length in lengths
    ]


TRAINING_DOCUMENTS = [
    *enumerate(generate_zipf_texts(1, range(100))),
    *EDGE_CASE_DOCUMENTS,
]


@pytest.mark.parametrize(
    ("order", "tokens_per_shard"), [(1, 10_000), (2, 15), (3, 10_000), (4, 10_000)]
)
def test_scores_match_reference_model(spark, tmp_path, order, tokens_per_shard):
    fitted = fit_ngram_model(
        documents(spark, TRAINING_DOCUMENTS),
        order,
        str(tmp_path / "a model"),
        tokens_per_shard,
    )
    model = load_ngram_model(spark, str(tmp_path / "a model"))
    reference = ReferenceKneserNeyModel([t for _, t in TRAINING_DOCUMENTS], order)
    assert model == fitted and (model.n_tokens, model.n_words) == (
        reference.words.total(),
        len(reference.words),
    )
    rows = [
        *TRAINING_DOCUMENTS,
        *enumerate(generate_zipf_texts(2, [5, 50, 600_000 if order == 3 else 500])),
    ]
    scored = collect_in_input_order(
        with_ngram_scores(documents(spark, rows), model),
        "n_tokens",
        "n_known",
        "base_score",
        "score",
    )
    np.testing.assert_allclose(
        scored, [reference.scores(text) for _, text in rows], rtol=1e-9
    )


def test_model_on_remote_filesystem_matches_local_scores(spark, tmp_path):
    docs = documents(spark, TRAINING_DOCUMENTS)
    local = fit_ngram_model(docs, model_dir=str(tmp_path / "model"))
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.models.link./all", tmp_path.as_uri()
    )
    remote = load_ngram_model(spark, "viewfs://models/all/model")
    assert remote.tables.startswith("viewfs:")
    assert collect_in_input_order(
        with_ngram_scores(docs, remote), "score"
    ) == collect_in_input_order(with_ngram_scores(docs, local), "score")


def test_reference_probabilities_sum_to_one_for_each_context():
    model = ReferenceKneserNeyModel([text for _, text in TRAINING_DOCUMENTS], 3)
    for context in [(START, START), ("w1", "w1"), ("unseen", "w2"), ("w1", "unseen")]:
        assert sum(
            model.probability((*context, word)) for word in [*model.words, "unseen"]
        ) == pytest.approx(1)


def test_estimates_discounts_from_counts_of_counts():
    assert estimate_discounts([100, 50, 20, 10]) == pytest.approx([0.5, 1.4, 2.0])
    assert (
        estimate_discounts([100, 50, 0, 10])
        == estimate_discounts([100, 1, 50, 10])
        == [0.5, 1.0, 1.5]
    )


@pytest.mark.parametrize("stored_bits", [32, 64])
@pytest.mark.parametrize("n_keys", [0, 3, 20_000])
def test_mapped_table_returns_stored_values_and_zero_for_missing_keys(
    tmp_path, n_keys, stored_bits
):
    rng = np.random.default_rng(5)
    keys, missing_keys = (
        np.sort(rng.integers(1 << 64, size=count, dtype=np.uint64))
        for count in (n_keys, 999)
    )
    values = rng.integers(1, 30, (2, n_keys), np.uint64)
    for shard in range(4):
        shard_mask = leading_bits(keys, 2) == shard
        path = f"{tmp_path}/t-{shard}.arrow"
        write_shard(
            pyarrow.fs.LocalFileSystem(),
            path,
            2,
            keys[shard_mask],
            values[:, shard_mask],
            stored_bits,
        )
    table = MappedTable(f"{tmp_path}/t", 2, 2)
    assert (
        np.array_equal(table.lookup(keys[::-1]), values[:, ::-1])
        and not table.lookup(missing_keys).any()
    )


def test_held_out_documents_are_excluded_from_training_and_score_above_baseline(
    spark, medium_dir
):
    scored = jobs.lm_scoring(spark, medium_dir).toPandas()
    held_out = scored[scored.held_out]
    training = scored[~scored.held_out]
    assert (
        set(scored.train_tokens)
        == {training.n_tokens.sum()}
        == {training.n_known.sum()}
    )
    assert held_out.n_known.sum() < held_out.n_tokens.sum()
    assert held_out.base_score.sum() < held_out.score.sum() < 0
