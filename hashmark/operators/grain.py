"""Data quality checks for a table's expected grain (unique key)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.functions.basic import all_not_null
from hashmark.operators.columns import quoted


def audit_grain(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row counting total rows, null-key rows, distinct keys, duplicate keys and keys with conflicting rows.

    Rows are compared by a 64-bit hash, so only the keys and three numbers are shuffled, regardless of table width.
    """
    # xxhash64 skips nulls, so also hash a null flag per column to distinguish (null, 1) from (1, null).
    hash_inputs = ", ".join(
        f"{quoted(name)}, {quoted(name)} IS NULL" for name in df.columns
    )
    hashed_df = df.select(
        *keys, F.expr(f"xxhash64({hash_inputs})").alias("_fingerprint")
    )
    key_stats_df = hashed_df.groupBy(*keys).agg(
        F.count("*").alias("_n"),
        (F.min("_fingerprint") < F.max("_fingerprint")).alias("_differs"),
    )
    row_count = F.col("_n")
    has_key = all_not_null(*keys)
    return key_stats_df.agg(
        F.zeroifnull(F.sum(row_count)).alias("n_rows"),
        F.zeroifnull(F.sum(F.when(~has_key, row_count))).alias("null_key_rows"),
        F.count_if(has_key).alias("n_keys"),
        F.count_if(has_key & (row_count > 1)).alias("repeated_keys"),
        F.count_if(has_key & F.col("_differs")).alias("conflicting_keys"),
    )
