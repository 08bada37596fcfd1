"""Pipeline that cleans raw documents and tokenizes them into a training corpus.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory. The first four stages only filter
rows, and the last one tokenizes. See ``hashmark.llm`` and the individual operators for how nulls, duplicate rows,
extra columns and empty tables are handled.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from hashmark.llm.bpe import with_round_trip
from hashmark.llm.contamination import drop_contaminated
from hashmark.llm.documents import text_or_empty
from hashmark.llm.exact import drop_exact_duplicates
from hashmark.llm.jaccard import drop_near_duplicates
from hashmark.llm.jobs import read_documents, read_table, read_vocabulary
from hashmark.llm.language import fit_language_network, filter_by_language_score
from hashmark.scratch import materialize, materialized


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a classifier on the labelled languages and drop documents that match none of them or contain no letters."""
    return filter_by_language_score(docs, fit_language_network(docs))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping one row with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and ``is_lossless`` (whether the ids decode to the text)."""
    encoded = with_round_trip(docs, read_vocabulary(spark))
    return encoded.withColumn(
        "is_lossless", encoded["decoded"] == text_or_empty().cast("binary")
    ).drop("text", "decoded")


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", remove_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on ``documents``, materializing each output as Parquet in the shared directory."""
    docs = read_documents(spark, sf_dir)
    *filter_stages, (_, last_stage) = STAGES
    with ExitStack() as cleanup_stack:
        for _, stage in filter_stages:
            with cleanup_stack.pop_all():
                docs = cleanup_stack.enter_context(
                    materialized(stage(spark, docs, sf_dir))
                )
        return materialize(last_stage(spark, docs, sf_dir))
