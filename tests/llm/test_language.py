import numpy as np
import pytest
from pyspark.sql import functions as F

from hashmark.llm import jobs, language
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, collect_in_input_order


@pytest.fixture(scope="module")
def corpus(spark, small_dir):
    return jobs.read_documents(spark, small_dir)


@pytest.fixture(scope="module")
def network(corpus):
    return language.fit_language_network(corpus)


def assert_same_network(left, right):
    assert left.languages == right.languages and all(
        map(np.array_equal, left.weights, right.weights)
    )


def test_identifies_language_of_held_out_documents(spark, medium_dir):
    predictions = (
        jobs.language_id(spark, medium_dir)
        .join(jobs.read_documents(spark, medium_dir), "doc_id")
        .toPandas()
    )
    held_out = predictions[predictions.held_out]
    assert (
        0.2 < len(held_out) / len(predictions) < 0.3
        and predictions.score.between(0, 1).all()
    )
    assert (held_out.lang_pred == held_out.lang).mean() > 0.97


def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(8)
    windows = rng.integers(97, 123, (language.WINDOW_BYTES, 6), np.uint8)
    labels = rng.integers(4, size=6)
    gradients = network.gradients(windows, labels)

    def loss(step):
        perturbed_weights = (
            weights + np.float32(step) * grad
            for weights, grad in zip(network.weights, gradients)
        )
        probabilities = language.LanguageNetwork(
            network.languages, *perturbed_weights
        ).probabilities(windows)
        return -np.log(probabilities[np.arange(6), labels]).mean()

    assert (loss(1e-4) - loss(-1e-4)) / 2e-4 == pytest.approx(
        sum((grad**2).sum() for grad in gradients), rel=0.02
    )


def test_prediction_uses_full_text_and_is_undetermined_without_letters(
    spark, corpus, network
):
    longest_by_lang = dict(
        corpus.groupBy("lang").agg(F.max_by("text", "n_chars")).collect()
    )
    docs = documents(
        spark,
        [
            (1, longest_by_lang["en"] + longest_by_lang["de"] * 200),
            (2, "12 + 3 = 15 😀"),
            *EDGE_CASE_DOCUMENTS,
        ],
    )
    result = collect_in_input_order(
        language.with_language(docs, network), "lang_pred", "score"
    )
    assert result[0][0] == "de" and result[1:5] == [("und", 0)] * 4
    assert result[5][0] in network.languages and result[8] == result[9]
    high_confidence_rows = [
        (row_no,) for row_no, (_, score) in enumerate(result) if score >= 0.8
    ]
    assert (
        collect_in_input_order(
            language.filter_by_language_score(docs, network, 0.8), "row_no"
        )
        == high_confidence_rows
    )


def test_training_depends_only_on_labelled_texts(corpus):
    unlabelled = corpus.withColumn("lang", F.lit(None)).withColumn(
        "text", F.reverse("text")
    )
    shuffled = (
        corpus.withColumn("doc_id", F.lit(None)).union(unlabelled).orderBy(F.rand(1))
    )
    assert_same_network(
        *(
            language.fit_language_network(df, max_texts=40, steps=20)
            for df in (corpus, shuffled)
        )
    )


def test_network_trained_without_labels_predicts_undetermined(spark):
    docs = documents(spark, EDGE_CASE_DOCUMENTS).withColumn("lang", F.lit(None))
    untrained_network = language.fit_language_network(docs)
    assert set(
        collect_in_input_order(
            language.with_language(docs, untrained_network), "lang_pred"
        )
    ) == {("und",)}
    assert (
        language.filter_by_language_score(docs, untrained_network).count()
        == len(EDGE_CASE_DOCUMENTS) - 4
    )


def test_network_save_and_load_round_trip(spark, network, tmp_path):
    language.save_language_network(spark, network, str(tmp_path / "network.json"))
    assert_same_network(
        language.load_language_network(spark, str(tmp_path / "network.json")), network
    )
