"""Line-level deduplication: remove boilerplate lines that appear in many documents."""

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.llm.batches import map_slices
from hashmark.llm.documents import (
    bloom_semi_join,
    join_document_results,
    document_key,
    unpack_rows,
    text_or_empty,
    working_tables,
)
from hashmark.scratch import materialize


def _hash_line_keys(texts: pa.Array) -> pa.Array:
    """Return a 128-bit hash of each normalized line, or null for blank lines."""
    lines = pc.split_pattern(pc.ascii_lower(texts), "\n")
    keys = (
        pc.ascii_trim_whitespace(lines.values)
        .cast(pa.binary())
        .to_numpy(zero_copy_only=False)
    )
    hashes = pa.array(
        [xxhash.xxh3_128_digest(key) if key else None for key in keys], pa.binary()
    )
    return pa.ListArray.from_arrays(lines.offsets, hashes)


def drop_common_lines(docs: DataFrame, min_documents: int = 10) -> DataFrame:
    """Remove from ``text`` every line whose key appears in at least ``min_documents`` documents.

    Text is split on line feeds. A line's key is the line with ASCII whitespace trimmed and A-Z lowercased. Blank
    lines are always kept, and a null or empty text counts as one blank line. A line repeated within a document or
    across duplicate rows counts once. Adds ``n_lines`` (before dropping) and ``n_dropped``.

    Only hashes and positions are aggregated and joined. The text is shuffled at most once, by document.
    """
    with working_tables(docs.sparkSession) as store:
        keys = map_slices(_hash_line_keys, "array<binary>", text_or_empty())
        hashed_docs = store(docs.select(document_key(), keys.alias("keys")))
        lines = hashed_docs.select(
            "doc", F.posexplode("keys").alias("position", "key")
        ).filter(F.col("key").isNotNull())
        doc_frequencies = lines.groupBy("key").agg(
            F.count_distinct("doc").alias("n_documents")
        )
        common_keys = store(
            doc_frequencies.filter(F.col("n_documents") >= min_documents)
        )
        dropped = materialize(
            bloom_semi_join(lines, common_keys, "key")
            .groupBy("doc")
            .agg(F.collect_set("position").alias("gone"))
        )

    joined = join_document_results(docs, dropped).select(
        "row",
        F.split(F.coalesce("row.text", F.lit("")), "\n").alias("lines"),
        F.coalesce("gone", F.array()).alias("gone"),
    )
    kept_positions = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    return unpack_rows(
        joined,
        {
            "text": F.array_join(
                F.transform(kept_positions, lambda position: F.col("lines")[position]),
                "\n",
            ),
            "n_lines": F.size("lines").cast("long"),
            "n_dropped": F.size("gone").cast("long"),
        },
    )
