"""Helpers for building document keys and joining per-document results back to the input rows."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hashmark.scratch import materialized
from hashmark.session import default_setting

Materializer = Callable[[DataFrame], DataFrame]

# The Bloom filter in ``bloom_semi_join`` has one row per 64-bit word, so this caps the broadcast size.
_BLOOM_FILTER_WORDS = 1 << 19

_STEP_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def valid_utf8_text() -> Column:
    """Return ``text_or_empty`` with invalid UTF-8 bytes replaced by U+FFFD."""
    return F.make_valid_utf8(text_or_empty())


def document_key() -> Column:
    """Build the ``doc`` join key. It is derived from row content, so it is stable across scans and task retries."""
    return F.struct("doc_id", F.xxhash64(text_or_empty()).alias("text_hash")).alias(
        "doc"
    )


def seniority() -> Column:
    """Return a sort key that orders the ``doc`` column by id, with null ids last."""
    return F.struct(F.col("doc.doc_id").isNull().alias("is_anonymous"), "doc")


def pack_rows(docs: DataFrame, *columns: Column) -> DataFrame:
    """Nest each input row in a ``row`` struct so that ``columns`` can be added without name collisions."""
    return docs.select(F.struct("*").alias("row"), *columns)


def unpack_rows(rows: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """Flatten the ``row`` struct. Each column in ``results`` replaces the one with the same name or is appended."""
    columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in rows.schema["row"].dataType.names
    }
    return rows.select(
        *(
            columns | {name: column.alias(name) for name, column in results.items()}
        ).values()
    )


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` as a top-level column."""
    rows = pack_rows(docs, struct_col.alias("result"))
    return unpack_rows(
        rows,
        {name: F.col("result")[name] for name in rows.schema["result"].dataType.names},
    )


def join_document_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Pack the input rows and left-join ``results``, a materialized table with at most one row per ``doc``."""
    return pack_rows(docs, document_key()).join(results, "doc", "left")


def select_documents(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Return one row per ``doc`` in ``doc_keys``, keeping the duplicate whose non-text columns sort first as JSON."""
    tiebreaker = F.to_json(F.col("row").dropFields("text"))
    deduplicated = (
        pack_rows(docs, document_key())
        .groupBy("doc")
        .agg(F.min_by("row", tiebreaker).alias("row"))
    )
    return deduplicated.join(doc_keys, "doc", "left_semi").select("row.*")


def bloom_semi_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``left`` whose ``key`` occurs in the materialized table ``right``.

    A bounded-size Bloom filter drops most non-matching rows before the shuffle. Its false positive rate grows with
    the number of keys, but the subsequent semi join keeps the result exact.
    """
    key_hash = F.xxhash64(key)
    word_idx = F.pmod(F.shiftright(key_hash, 18), F.lit(_BLOOM_FILTER_WORDS))
    mask = F.lit(0).cast("long")
    for shift in (0, 6, 12):
        bit_idx = F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), bit_idx)
        )
    bloom = right.groupBy(word_idx.alias("filter_word")).agg(
        F.bit_or(mask).alias("filter_bits")
    )
    might_contain = (word_idx == F.col("filter_word")) & (
        F.col("filter_bits").bitwiseAND(mask) == mask
    )
    return left.join(F.broadcast(bloom), might_contain, "left_semi").join(
        right.select(key), key, "left_semi"
    )


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes a DataFrame in the shared scratch directory until the context exits.

    If an executor is lost, only the current step is recomputed. Each step's shuffle files are deleted once it is written.
    """
    with ExitStack() as stack:
        for setting, value in _STEP_SPARK_CONF.items():
            stack.enter_context(default_setting(spark, setting, value))
        yield lambda df: stack.enter_context(materialized(df))
