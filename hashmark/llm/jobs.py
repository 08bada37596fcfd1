"""Corpus jobs: functions of ``(spark, data_dir)`` that apply one operator to a whole table.

``data_dir`` contains ``documents.parquet`` (doc_id, text, lang, source) and, for the jobs that need them,
``benchmark.parquet`` (item_id, text), ``pages.parquet`` (page_id, url) and ``labels.parquet`` (doc_id, quality, toxic).
The jobs report counts and checksums for comparing runs; the underlying operators return the full text.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hashmark.llm import bpe, urls
from hashmark.llm.contamination import with_benchmark_matches
from hashmark.llm.credentials import BASE_SECRET_PATTERNS, with_secrets
from hashmark.llm.documents import text_or_empty
from hashmark.llm.exact import mark_exact_duplicates
from hashmark.llm.jaccard import JoinSettings, mark_near_duplicates
from hashmark.llm.kneser_ney import fit_ngram_model, with_ngram_scores
from hashmark.llm.language import fit_language_network, with_language
from hashmark.llm.lines import drop_common_lines
from hashmark.llm.passages import drop_repeated_passages
from hashmark.sources import filesystem

NEAR_DUPLICATE_SETTINGS = JoinSettings(width=4, similarity=0.85)
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
# Manually curated (host, path, verdict) rules, which take precedence over mined rules.
URL_LIST = (
    ("com", "/", urls.ALLOW),
    ("example.com", "/en/", urls.BLOCK),
    ("www.example.com", "/en/", urls.ALLOW),
    ("net", "/es/", urls.BLOCK),
    ("net", "/fr/", urls.BLOCK),
)

# Spark's minimum file split size. A table with fewer bytes than this per core leaves cores idle.
_MIN_SPLIT_BYTES = 4 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning only if it is too small to give each core an input split."""
    docs = read_table(spark, data_dir, "documents")
    n_cores = spark.sparkContext.defaultParallelism
    is_small = (
        filesystem.total_bytes(spark, f"{data_dir}/documents.parquet")
        < n_cores * _MIN_SPLIT_BYTES
    )
    return docs.repartition(n_cores, F.xxhash64("doc_id")) if is_small else docs


def read_vocabulary(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> dict[bytes, int]:
    """Read the 50,000-token vocabulary from ``tokenizer_dir``, which defaults to the local path ``$TOKENIZER_DIR``."""
    folder = tokenizer_dir or f"file:{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    return bpe.read_ranks(spark, f"{folder}/{VOCABULARY_FILE}")


def _is_held_out(n_folds: int) -> Column:
    """Flag documents in the one fold of ``n_folds`` that is excluded from training. Null ids are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(2)
        .alias("held_out")
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents; return line counts and a checksum of the remaining text."""
    deduped = drop_common_lines(read_documents(spark, data_dir), min_documents=10)
    return deduped.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingles have a Jaccard similarity of at least 0.85; count their links."""
    marked = mark_near_duplicates(
        read_documents(spark, data_dir), NEAR_DUPLICATE_SETTINGS, count_links=True
    )
    return marked.select("doc_id", "n_shingles", "component_id", "n_links")


def jaccard_link_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alias of ``jaccard_join``, which returns the number of near duplicates of each document."""
    return jaccard_join(spark, data_dir)


def lm_scoring(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Fit a trigram model on six sevenths of the documents, then score every document."""
    docs = read_documents(spark, data_dir)
    model = fit_ngram_model(docs.filter(~_is_held_out(7)), order=3, model_dir=model_dir)
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    return with_ngram_scores(docs, model).select(
        "doc_id",
        _is_held_out(7),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate sentence spans; return the remaining text and the offsets of the removed ranges."""
    deduped = drop_repeated_passages(read_documents(spark, data_dir))
    return deduped.select("doc_id", "n_sentences", "n_removed", "removed", "text")


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group identical texts and mark the document with the largest id in each group as kept."""
    hashed_docs = read_documents(spark, data_dir).withColumn(
        "text_sha256", F.sha2(text_or_empty(), 256)
    )
    return mark_exact_duplicates(hashed_docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every text; return checksums of the token ids and the decoded bytes."""
    return bpe.with_round_trip(
        read_documents(spark, data_dir), read_vocabulary(spark, tokenizer_dir)
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on three quarters of the documents, then predict every document's language."""
    docs = read_documents(spark, data_dir)
    network = fit_language_network(docs.filter(~_is_held_out(4)))
    return with_language(docs, network).select(
        "doc_id", _is_held_out(4), "lang_pred", "score"
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items contained in each document, allowing at most one edit per ten bytes."""
    marked = with_benchmark_matches(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return marked.select(
        "doc_id",
        "contaminated",
        F.size("matches").cast("long").alias("n_items"),
        "matches",
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list each document's secrets. ``source`` is the repository; its prefix before ``/`` is the owner."""

    def filter_secrets(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda secret: secret[field].isin(*values))

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    base_kinds = [pattern.name for pattern in BASE_SECRET_PATTERNS]
    scanned = with_secrets(
        read_documents(spark, data_dir),
        F.col("source"),
        F.substring_index("source", "/", 1),
    )
    return scanned.select(
        "doc_id",
        *(
            F.size(filter_secrets("kind", name)).cast("long").alias(f"n_{name}")
            for name in base_kinds
        ),
        F.sha2(format_spans(filter_secrets("kind", *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
        *(
            F.size(filter_secrets("verdict", name)).cast("long").alias(f"n_{name}")
            for name in ("live", "example")
        ),
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the curated rules, falling back to rules mined from the labelled pages.

    The last number in a page's URL path is its document id. For rule mining, a page is labelled as blocked if that
    document is labelled toxic or low quality.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    doc_id = F.regexp_extract(
        urls.url_path("url"), r"(?<![0-9])([0-9]++)[^0-9]*+\z", 1
    ).try_cast("long")
    is_blocked = (F.col("toxic") == 1) | (F.col("quality") == 0)
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", is_blocked.alias("blocked")
    )
    labelled = (
        pages.select("url", doc_id.alias("doc_id"))
        .distinct()
        .join(labels.distinct(), "doc_id")
    )
    entries = F.array(*(F.struct(*map(F.lit, entry)) for entry in URL_LIST))
    curated_rules = (
        spark.range(1).select(F.inline(entries)).toDF("host", "path", "verdict")
    )
    return urls.with_url_verdicts(
        pages, curated_rules, urls.mine_block_rules(labelled)
    ).drop("url")
