"""A word-level interpolated modified Kneser-Ney language model for perplexity scoring.

Spark counts all highest-order n-grams. Each order then emits the continuation counts and context totals for the next
lower order, so the model is built without a join. Nothing is pruned. The tables are sorted hash arrays in a shared
directory; workers memory-map them, so all workers on a machine share the same pages.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.fs
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashmark.llm.batches import (
    SLICE_BYTES,
    WorkerCache,
    lengths_to_offsets,
    map_slices,
    iter_slices,
    struct_array,
)
from hashmark.llm.documents import text_or_empty, with_struct_fields, working_tables
from hashmark.llm.hash_arrays import MappedTable, write_shard
from hashmark.llm.tallies import (
    PACKET_DDL,
    NgramCounts,
    build_packets,
    reduce_shards,
    report,
    aggregate_ngrams,
)
from hashmark.llm.words import sequence_hashes, split_words
from hashmark.scratch import materialized, resolve_output_folder
from hashmark.session import shuffle_partitions
from hashmark.sources import filesystem

TOKENS_PER_SHARD = 1 << 20

_TOKENS_PER_STEP = 1 << 19
_END_HASH = 0
# Word id 0 is reserved for out-of-vocabulary words.
_START_ID, _FIRST_WORD_ID = 1, 2
# Stats per lower-order n-gram: count, context total, and number of successors seen once, twice and three or more times.
_N_STATS = 5
# Used when the corpus is too small or too repetitive to estimate discounts.
_FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]


@dataclass(frozen=True)
class NgramModel:
    """Model metadata: table location and summary statistics. ``discounts`` holds three values per order."""

    tables: str
    word_shard_bits: int
    shard_bits: int
    n_tokens: int
    n_words: int
    discounts: list[list[float]]
    empty_context: list[int]


def _distribute_tables(spark: SparkSession, tables: str) -> None:
    """Have Spark copy remote tables to each executor once, since only local files can be memory-mapped."""
    if not tables.startswith("file:"):
        spark.sparkContext.addFile(tables, recursive=True)


def _open_mapped_table(
    tables: str, name: str, shard_bits: int, n_values: int
) -> MappedTable:
    folder = (
        tables.removeprefix("file:")
        if tables.startswith("file:")
        else SparkFiles.get(tables.rpartition("/")[2])
    )
    return MappedTable(f"{folder}/{name}", shard_bits, n_values)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct token hashes, each token's index into them, and the token count of each text."""
    words = split_words(texts)
    tokens = pa.array(
        np.insert(words.hashes(), words.bounds[1:], _END_HASH)
    ).dictionary_encode()
    return (
        tokens.dictionary.to_numpy(),
        tokens.indices.to_numpy(),
        np.diff(words.bounds) + 1,
    )


def _pad_with_start_tokens(
    indices: np.ndarray, lengths: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Prepend ``order - 1`` start tokens (index -1) to each text; also return the original tokens' new positions."""
    padded = np.insert(
        indices, np.repeat(lengths_to_offsets(lengths)[:-1], order - 1), -1
    )
    return padded, np.flatnonzero(padded >= 0)


def _iter_text_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    return (
        batch["text"][part]
        for batch in batches
        for part in iter_slices(batch["text"], 2 * SLICE_BYTES)
    )


def _count_words(
    shard_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for texts in _iter_text_slices(batches):
        hashes, indices, _ = _tokens(texts)
        yield build_packets(
            aggregate_ngrams(
                hashes[None], np.bincount(indices).astype(np.uint64)[None]
            ),
            shard_bits,
        )


def _write_vocabulary_shard(
    store: pa.fs.FileSystem,
    folder: str,
    shard_bits: int,
    shard: int,
    words: NgramCounts,
) -> Iterator[pa.RecordBatch]:
    """Write (count, id) for each word. Frequent words get small ids, which pack more compactly."""
    (counts,) = words.figures
    ranks = np.argsort(np.argsort(~counts, kind="stable")).astype(np.uint64)
    ids = _FIRST_WORD_ID + (ranks << shard_bits | shard)
    write_shard(
        store,
        f"{folder}/words-{shard}.arrow",
        shard_bits,
        words.keys,
        np.array([counts, ids]),
        64,
    )
    yield report([counts.sum(), len(counts)])


def _count_ngrams(
    vocabulary: WorkerCache[MappedTable],
    order: int,
    shard_bits: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for texts in _iter_text_slices(batches):
        hashes, indices, lengths = _tokens(texts)
        _, ids = vocabulary.get().lookup(sequence_hashes([hashes]))
        tokens, positions = _pad_with_start_tokens(indices, lengths, order)
        word_ids = np.append(ids, np.uint64(_START_ID)).astype(
            np.min_scalar_type(ids.max())
        )[tokens]
        ngrams = word_ids[positions + np.arange(1 - order, 1)[:, None]]
        yield build_packets(
            aggregate_ngrams(ngrams, np.ones((1, len(positions)), np.uint8)), shard_bits
        )


def _write_ngram_shard(
    store: pa.fs.FileSystem,
    folder: str,
    shard_bits: int,
    shard: int,
    counted: NgramCounts,
) -> Iterator[pa.RecordBatch]:
    """Write a shard, then yield its total, its counts of counts (1, 2, 3, 4, 5+) and stats for the next lower order."""
    order = len(counted.grams)
    write_shard(
        store,
        f"{folder}/order{order}-{shard}.arrow",
        shard_bits,
        counted.keys,
        counted.figures,
        32,
    )
    # N-grams made up entirely of start tokens occur only as contexts.
    is_seen = counted.figures[0] > 0
    ngrams = counted.grams[:, is_seen]
    counts = counted.figures[0, is_seen]
    yield report(
        [
            counts.sum(),
            *np.bincount(np.minimum(counts, 5).astype(np.intp), minlength=6)[1:],
        ]
    )
    if order > 1:
        zeros = np.zeros(len(counts), bool)
        yield build_packets(
            aggregate_ngrams(ngrams[1:], [~zeros, zeros, zeros, zeros, zeros]),
            shard_bits,
        )
        yield build_packets(
            aggregate_ngrams(
                ngrams[:-1], [zeros, counts, counts == 1, counts == 2, counts > 2]
            ),
            shard_bits,
        )


def _sum_reports(packets: DataFrame, length: int) -> list[int]:
    return list(
        packets.agg(*(F.sum(F.col("report")[index]) for index in range(length))).first()
    )


def estimate_discounts(counts_of_counts: list[int]) -> list[float]:
    """Estimate Chen-Goodman discounts for counts of 1, 2 and 3+ from the number of n-grams with counts 1 to 4."""
    if not all(counts_of_counts):
        return _FALLBACK_DISCOUNTS
    scale = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
    discounts = [
        k - (k + 1) * scale * counts_of_counts[k] / counts_of_counts[k - 1]
        for k in (1, 2, 3)
    ]
    return discounts if min(discounts) > 0 else _FALLBACK_DISCOUNTS


def _prepare_model_dir(
    spark: SparkSession, folder: str
) -> tuple[pa.fs.FileSystem, str]:
    filesystem.make_folder(spark, folder)
    return filesystem.resolve_arrow_path(folder)


def fit_ngram_model(
    docs: DataFrame,
    order: int = 3,
    model_dir: str | None = None,
    tokens_per_shard: int = TOKENS_PER_SHARD,
) -> NgramModel:
    """Fit a model on the ``text`` of every row, including duplicates, and save it to the new directory ``model_dir``.

    Each text is tokenized into words followed by an end token; a null or empty text has only the end token. A model
    fitted on no rows assigns probability 1 to every text. ``tokens_per_shard`` bounds per-task memory.
    """
    if order < 1:
        raise ValueError("The order must be at least 1.")
    spark = docs.sparkSession
    texts = docs.select(text_or_empty().alias("text"))
    folder = filesystem.qualify_path(spark, resolve_output_folder(spark, model_dir))
    filesystem.require_empty_folder(spark, folder)
    tables = f"{folder}/{uuid.uuid4().hex}"

    with working_tables(spark), ExitStack() as stack:
        word_bits = (shuffle_partitions(spark) - 1).bit_length()
        shard_writer = partial(
            _write_vocabulary_shard,
            *_prepare_model_dir(spark, f"{tables}-words"),
            word_bits,
        )
        packets = texts.mapInArrow(partial(_count_words, word_bits), PACKET_DDL)
        n_tokens, n_words = _sum_reports(
            reduce_shards(packets, 1, 1, word_bits, shard_writer), 2
        )
        _distribute_tables(spark, f"{tables}-words")

        n_shards = max(
            -(-n_tokens // tokens_per_shard), spark.sparkContext.defaultParallelism
        )
        shard_bits = (n_shards - 1).bit_length()
        vocabulary = WorkerCache(
            spark, _open_mapped_table, f"{tables}-words", "words", word_bits, 2
        )
        shard_writer = partial(
            _write_ngram_shard,
            *_prepare_model_dir(spark, f"{tables}-grams"),
            shard_bits,
        )
        packets = texts.mapInArrow(
            partial(_count_ngrams, vocabulary, order, shard_bits), PACKET_DDL
        )
        discounts = []
        for n in range(order, 0, -1):
            with stack.pop_all():
                shards = reduce_shards(
                    packets, n, 1 if n == order else _N_STATS, shard_bits, shard_writer
                )
                packets = stack.enter_context(materialized(shards))
            total, n1, n2, *n3_plus = _sum_reports(packets, 6)
            discounts.insert(0, estimate_discounts([n1, n2, *n3_plus[:2]]))

    model = NgramModel(
        tables,
        word_bits,
        shard_bits,
        n_tokens,
        n_words,
        discounts,
        [total, n1, n2, sum(n3_plus)],
    )
    metadata = asdict(model) | {"tables": tables.rpartition("/")[2]}
    filesystem.write_text(spark, f"{folder}/model.json", json.dumps(metadata))
    return model


def load_ngram_model(spark: SparkSession, model_dir: str) -> NgramModel:
    """Load the model that ``fit_ngram_model`` saved to ``model_dir``."""
    content = filesystem.read_text(spark, f"{model_dir}/model.json")
    if content is None:
        raise FileNotFoundError(f"{model_dir} holds no finished model.")
    metadata = json.loads(content)
    return NgramModel(
        **metadata
        | {
            "tables": f"{filesystem.qualify_path(spark, model_dir)}/{metadata['tables']}"
        }
    )


class _Scorer:
    """Per-worker scorer backed by the model's memory-mapped tables."""

    def __init__(self, description: dict) -> None:
        self._model = model = NgramModel(**description)
        order = len(model.discounts)
        self._vocabulary = _open_mapped_table(
            f"{model.tables}-words", "words", model.word_shard_bits, 2
        )
        self._orders = [
            _open_mapped_table(
                f"{model.tables}-grams",
                f"order{n}",
                model.shard_bits,
                1 if n == order else _N_STATS,
            )
            for n in range(1, order + 1)
        ]

    def _probabilities(
        self, tokens: np.ndarray, ids: np.ndarray, unigram_stats: np.ndarray
    ) -> np.ndarray:
        """Return each token's probability given its context; the first ``order - 1`` tokens are context only.

        ``tokens`` holds indices into ``ids`` and the corresponding ``unigram_stats``.
        """
        probabilities = np.full(len(tokens) + 1, 1 / (self._model.n_words + 1))
        word_ids = ids[tokens]
        context = np.array(self._model.empty_context)[:, None]
        for n, (table, discounts) in enumerate(
            zip(self._orders, self._model.discounts, strict=True), 1
        ):
            ngrams = sliding_window_view(word_ids, n).T
            stats = (
                table.lookup(sequence_hashes(ngrams))
                if n > 1
                else unigram_stats.T.take(tokens, axis=0).T
            )
            counts, (total, *n_successors), p_lower = (
                stats[0].astype(np.intp),
                context,
                probabilities[1:],
            )
            discounted = counts - np.array([0, *discounts])[np.minimum(counts, 3)]
            backoff_mass = sum(
                discount * count
                for discount, count in zip(discounts, n_successors, strict=True)
            )
            probabilities = np.where(
                total > 0,
                (discounted + backoff_mass * p_lower) / np.maximum(total, 1),
                p_lower,
            )
            context = stats[1:, :-1]
        return probabilities

    def score(self, texts: pa.Array) -> pa.Array:
        hashes, indices, lengths = _tokens(texts)
        counts, ids = self._vocabulary.lookup(sequence_hashes([hashes]))
        ids, n_context, starts = (
            np.append(ids, np.uint64(_START_ID)),
            len(self._orders) - 1,
            lengths_to_offsets(lengths)[:-1],
        )
        unigram_stats = self._orders[0].lookup(sequence_hashes([ids]))
        tokens, positions = _pad_with_start_tokens(indices, lengths, n_context + 1)
        chunks = [
            self._probabilities(
                tokens[offset - n_context : offset + _TOKENS_PER_STEP],
                ids,
                unigram_stats,
            )
            for offset in range(n_context, len(tokens), _TOKENS_PER_STEP)
        ]
        scores = np.add.reduceat(
            np.log10(np.concatenate(chunks)[positions - n_context]), starts
        )
        add_one_log_probs = np.log10(
            (counts + 1) / (self._model.n_tokens + self._model.n_words + 1)
        )
        return struct_array(
            n_tokens=lengths,
            n_known=np.add.reduceat((counts > 0)[indices], starts, dtype=np.int64),
            base_score=np.add.reduceat(add_one_log_probs[indices], starts),
            score=scores,
            perplexity=10 ** (-scores / lengths),
        )


def with_ngram_scores(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Add ``score``, the model's log10 probability of the text, and ``perplexity``, without a shuffle.

    Also adds ``n_tokens``, ``n_known`` (tokens seen in training) and ``base_score``, the log10 probability under a
    unigram model with add-one smoothing. All out-of-vocabulary words are treated as one extra vocabulary entry.
    """
    for suffix in ("words", "grams"):
        _distribute_tables(docs.sparkSession, f"{model.tables}-{suffix}")
    scorer = WorkerCache(docs.sparkSession, _Scorer, asdict(model))
    schema = "n_tokens long, n_known long, base_score double, score double, perplexity double"
    return with_struct_fields(
        docs,
        map_slices(lambda texts: scorer.get().score(texts), schema, text_or_empty()),
    )
