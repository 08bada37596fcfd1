"""Language identification with a small byte-level convolutional network.

Filters of several widths are convolved over a fixed-length window of lowercased UTF-8, followed by max pooling, ReLU
and a softmax over the languages. A text's probabilities are averaged over windows that cover the whole text.
"""

import json
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hashmark.llm.batches import (
    WorkerCache,
    lengths_to_offsets,
    byte_view,
    map_slices,
    concat_ranges,
    struct_array,
)
from hashmark.llm.documents import pack_rows, valid_utf8_text, with_struct_fields
from hashmark.operators.columns import create_local_dataframe
from hashmark.sources import filesystem

UNDETERMINED = "und"
WINDOW_BYTES = 64

_FILTER_WIDTHS = np.repeat([2, 3, 4], 16)
_MAX_FILTER_WIDTH = 4
# Windows overlap just enough for every filter to be applied at every position of the text.
_STRIDE = WINDOW_BYTES - _MAX_FILTER_WIDTH + 1
_WINDOWS_PER_BATCH = 512
_TRAINING_WINDOWS_PER_TEXT = 16
_TRAINING_BATCH_SIZE = 64
_LEARNING_RATE = 0.02


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return one column of bytes per window, zero-padded past the end of its text."""
    indices = np.arange(WINDOW_BYTES)[:, None] + starts
    return (
        np.where(indices < ends, data.take(indices, mode="clip"), 0)
        if len(data)
        else np.zeros_like(indices, np.uint8)
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass
class LanguageNetwork:
    """Byte-level CNN classifier. ``filters[k, byte]`` holds each filter's weight for ``byte`` at offset ``k``."""

    languages: list[str]
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @property
    def weights(self) -> list[np.ndarray]:
        """The trainable parameters."""
        return [self.filters, self.filter_bias, self.output, self.output_bias]

    @cached_property
    def _pair_responses(self) -> list[np.ndarray]:
        """Filter activations for every byte pair, precomputed to halve the lookups per convolution."""
        return [
            (self.filters[k][:, None] + self.filters[k + 1]).reshape(1 << 16, -1)
            for k in (0, 2)
        ]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of language probabilities per window."""
        first_pair_table, second_pair_table = self._pair_responses
        pairs = windows[:-1].astype(np.intp) << 8 | windows[1:]
        pooled = np.full((windows.shape[1], len(self.filter_bias)), -np.inf, np.float32)
        for position in range(_STRIDE):
            activations = first_pair_table.take(pairs[position], axis=0)
            activations += second_pair_table.take(pairs[position + 2], axis=0)
            np.maximum(pooled, activations, out=pooled)
        return _softmax(
            np.maximum(pooled + self.filter_bias, 0) @ self.output + self.output_bias
        )

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy loss with respect to each array in ``weights``."""
        activations = sum(
            self.filters[k].take(windows[k : k + _STRIDE], axis=0)
            for k in range(_MAX_FILTER_WIDTH)
        )
        hidden = np.maximum(activations.max(axis=0) + self.filter_bias, 0)
        logit_grad = _softmax(hidden @ self.output + self.output_bias)
        logit_grad[np.arange(len(labels)), labels] -= 1
        logit_grad /= len(labels)
        hidden_grad = logit_grad @ self.output.T * (hidden > 0)

        # Max pooling backpropagates only to the bytes at each filter's maximum activation.
        max_positions = activations.argmax(axis=0)
        filter_grad = np.zeros_like(self.filters)
        for k in range(_MAX_FILTER_WIDTH):
            input_bytes = windows[max_positions + k, np.arange(len(labels))[:, None]]
            np.add.at(
                filter_grad[k],
                (input_bytes, np.arange(len(_FILTER_WIDTHS))),
                hidden_grad * (k < _FILTER_WIDTHS),
            )
        return [
            filter_grad,
            hidden_grad.sum(axis=0),
            hidden.T @ logit_grad,
            logit_grad.sum(axis=0),
        ]

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return a (lang_pred, score) struct for each text."""
        data, offsets = byte_view(pc.utf8_lower(texts))
        n_windows = np.maximum(-(-np.diff(offsets) // _STRIDE), 1)
        starts = np.repeat(offsets[:-1], n_windows) + _STRIDE * concat_ranges(
            0, n_windows
        )
        ends = np.repeat(offsets[1:], n_windows)
        batches = (
            slice(first, first + _WINDOWS_PER_BATCH)
            for first in range(0, len(starts), _WINDOWS_PER_BATCH)
        )
        probs = np.vstack(
            [
                self.probabilities(_extract_windows(data, starts[batch], ends[batch]))
                for batch in batches
            ]
        )
        lang_scores = np.add.reduceat(
            probs * np.clip(ends - starts, 1, _STRIDE)[:, None],
            lengths_to_offsets(n_windows)[:-1],
        )

        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        predicted = np.where(
            has_letter,
            np.array(self.languages, object)[lang_scores.argmax(axis=1)],
            UNDETERMINED,
        )
        score = np.where(
            predicted == UNDETERMINED,
            0,
            lang_scores.max(axis=1) / lang_scores.sum(axis=1),
        )
        return struct_array(lang_pred=predicted, score=score)


def save_language_network(
    spark: SparkSession, network: LanguageNetwork, path: str
) -> None:
    """Write the network to a new JSON file."""
    filesystem.write_text(
        spark,
        path,
        json.dumps([network.languages, *(array.tolist() for array in network.weights)]),
    )


def load_language_network(spark: SparkSession, path: str) -> LanguageNetwork:
    """Load a network saved by ``save_language_network``."""
    content = filesystem.read_text(spark, path)
    if content is None:
        raise FileNotFoundError(path)
    languages, *weights = json.loads(content)
    return LanguageNetwork(
        languages, *(np.array(values, np.float32) for values in weights)
    )


def _init_network(languages: list[str], rng: np.random.Generator) -> LanguageNetwork:
    n_filters = len(_FILTER_WIDTHS)
    width_mask = np.arange(_MAX_FILTER_WIDTH)[:, None, None] < _FILTER_WIDTHS
    filters = rng.normal(0, 0.1, (_MAX_FILTER_WIDTH, 256, n_filters)) * width_mask
    weights = (
        filters,
        np.zeros(n_filters),
        rng.normal(0, 0.1, (n_filters, len(languages))),
        np.zeros(len(languages)),
    )
    return LanguageNetwork(languages, *(array.astype(np.float32) for array in weights))


def _train(
    windows: np.ndarray, window_langs: np.ndarray, steps: int, seed: int
) -> LanguageNetwork:
    """Train with Adam, linear learning rate decay and class-balanced sampling."""
    rng = np.random.default_rng(seed)
    if not len(window_langs):
        return _init_network([UNDETERMINED], rng)
    languages, labels, counts = np.unique(
        window_langs, return_inverse=True, return_counts=True
    )
    network = _init_network(languages.tolist(), rng)
    first_moments, second_moments = (
        [np.zeros_like(array) for array in network.weights] for _ in range(2)
    )
    batches = rng.choice(
        len(labels), (steps, _TRAINING_BATCH_SIZE), p=1 / (len(counts) * counts[labels])
    )
    for step, batch in enumerate(batches, 1):
        step_size = (
            _LEARNING_RATE
            * (1 - (step - 1) / steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        gradients = network.gradients(windows[batch].T, labels[batch])
        for weights, gradient, m, v in zip(
            network.weights, gradients, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            weights -= step_size * m / (np.sqrt(v) + 1e-8)
    return network


def _sample_training_windows(texts: pa.Array) -> list[bytes]:
    """Sample evenly spaced windows from each text and concatenate them into one byte string per text."""
    data, offsets = byte_view(pc.utf8_lower(texts))
    samples = []
    for start, end in zip(offsets[:-1], offsets[1:], strict=True):
        n_windows = min(_TRAINING_WINDOWS_PER_TEXT, -(-(end - start) // WINDOW_BYTES))
        starts = np.linspace(start, max(start, end - WINDOW_BYTES), n_windows).astype(
            np.int64
        )
        samples.append(_extract_windows(data, starts, end).T.tobytes())
    return samples


def fit_language_network(
    docs: DataFrame, max_texts: int = 8000, steps: int = 600, seed: int = 0
) -> LanguageNetwork:
    """Train a network to predict ``lang`` from ``text``, ignoring rows with no label or no letters.

    Up to ``max_texts`` distinct texts are sampled by hash, roughly balanced across languages, and at most 1 kB of
    windows is collected from each. With no training examples, the network predicts ``und`` for every text.
    """
    labelled = docs.select(
        valid_utf8_text().alias("text"), F.col("lang").cast("string")
    ).filter("lang IS NOT NULL")
    counts = labelled.groupBy("lang").count().take(max_texts + 1)
    if len(counts) > max_texts:
        raise ValueError("max_texts must allow at least one text per language.")
    lang_counts = F.broadcast(
        create_local_dataframe(docs.sparkSession, counts, "lang string, count long")
    )
    quota = max_texts / max(len(counts), 1)
    hash_fraction = F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1 << 53)) / (1 << 53)
    # ``place`` is a pseudo-random rank between 0 and the language's row count.
    ranked = labelled.join(lang_counts, "lang").withColumn(
        "place", hash_fraction * F.col("count")
    )
    candidates = ranked.filter((F.col("place") < quota) & F.col("text").rlike(r"\p{L}"))
    windowed = candidates.select(
        "place",
        "lang",
        map_slices(_sample_training_windows, "binary", "text").alias("windows"),
    )
    sample = windowed.distinct().orderBy("place", "lang").limit(max_texts).collect()

    windows = np.frombuffer(b"".join(row.windows for row in sample), np.uint8).reshape(
        -1, WINDOW_BYTES
    )
    window_langs = np.repeat(
        [row.lang for row in sample],
        [len(row.windows) // WINDOW_BYTES for row in sample],
    )
    return _train(windows, window_langs, steps, seed)


def _predict_language(spark: SparkSession, network: LanguageNetwork) -> Column:
    cache = WorkerCache(spark, LanguageNetwork, network.languages, *network.weights)
    return map_slices(
        lambda texts: cache.get().predict(texts),
        "lang_pred string, score double",
        valid_utf8_text(),
    )


def with_language(docs: DataFrame, network: LanguageNetwork) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, using only the text and without a shuffle.

    Null texts and texts with no letters get ``und`` and a score of 0. Ties go to the first language in sorted order.
    """
    return with_struct_fields(docs, _predict_language(docs.sparkSession, network))


def filter_by_language_score(
    docs: DataFrame, network: LanguageNetwork, min_score: float = 0.4
) -> DataFrame:
    """Keep rows classified as one of the network's languages with a score of at least ``min_score``.

    If the network was trained on no languages, only texts with no letters are dropped.
    """
    if network.languages == [UNDETERMINED]:
        return docs.filter(valid_utf8_text().rlike(r"\p{L}"))
    scored = pack_rows(
        docs, _predict_language(docs.sparkSession, network).alias("found")
    )
    return scored.filter(
        (F.col("found.lang_pred") != UNDETERMINED) & (F.col("found.score") >= min_score)
    ).select("row.*")
