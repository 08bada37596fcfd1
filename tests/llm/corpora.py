"""Small test corpora. All texts are synthetic."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashmark.operators.columns import create_local_dataframe

Document = tuple[int | None, str | None]

# Names that collide with the operators' internal columns, plus one that needs quoting.
CLASHING_COLUMNS = ("doc", "row", "key", "size", "result", "lines", "count", "odd.name")

EDGE_CASE_DOCUMENTS: list[Document] = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, "one"),
    (None, "a text without an id"),
    (None, None),
    (9005, "the same row twice"),
    (9005, "the same row twice"),
    (9006, "one id, first text"),
    (9006, "one id, second text"),
    (9007, "Ünï\u00a0cödé 😀 日本語 \x00 \u2028 end"),
]

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only, treating null as an empty string."""
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def words_of(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def random_words(
    rng: random.Random, n_words: int, vocabulary: int = 100_000
) -> list[str]:
    """Sample ``n_words`` words with replacement from ``vocabulary`` distinct words."""
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a three-partition DataFrame from ``rows``, adding a ``row_no`` index and ``CLASHING_COLUMNS``."""
    indexed_rows = [(row_no, *row) for row_no, row in enumerate(rows)]
    df = create_local_dataframe(
        spark, indexed_rows, f"row_no long, doc_id long, text string{extra_schema}"
    )
    return df.withColumns({name: F.lit(name) for name in CLASHING_COLUMNS}).repartition(
        3, "row_no"
    )


def collect_in_input_order(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` in input order, asserting that ``CLASHING_COLUMNS`` are unchanged and names are unique."""
    rows = sorted(df.collect(), key=lambda row: row["row_no"])
    assert all(row[name] == name for row in rows for name in CLASHING_COLUMNS)
    assert len(set(df.columns)) == len(df.columns)
    return [tuple(row[name] for name in columns) for row in rows]
