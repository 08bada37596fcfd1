"""Approximate column profiling in a single scan, shuffling only fixed-size sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2^14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14

# Bounds the relative rank error of each quantile at 0.1%.
_QUANTILE_ACCURACY = 1000


def estimate_distinct(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact non-null count and approximate distinct count of each column."""
    # Hash the values because the sketch ignores empty strings. Hashing before the aggregation allows codegen.
    hashed_df = df.select(
        *(F.when(F.isnotnull(name), F.xxhash64(name)).alias(name) for name in columns)
    )

    def build_stats(name: str) -> Column:
        estimate = F.hll_sketch_estimate(F.hll_sketch_agg(name, _HLL_PRECISION))
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("non_null"),
            estimate.alias("n_unique"),
        )

    return hashed_df.agg(F.array(*map(build_stats, columns)).alias("columns")).select(
        F.inline("columns")
    )


def estimate_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    columns: Sequence[str],
    percentiles: Sequence[int] = (25, 50, 75),
) -> DataFrame:
    """Return one row per group, column and percentile. Each ``estimate`` is an observed value, not interpolated."""
    probabilities = F.lit([pct / 100 for pct in percentiles])

    def build_stats(name: str) -> Column:
        estimates = F.percentile_approx(
            F.col(name).cast("double"), probabilities, _QUANTILE_ACCURACY
        )
        pct_map = F.map_from_arrays(F.lit(list(percentiles)), estimates)
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("n_values"),
            pct_map.alias("values"),
        )

    return (
        df.groupBy(*group_cols)
        .agg(F.array(*map(build_stats, columns)).alias("columns"))
        .select(*group_cols, F.inline("columns"))
        .select(
            *group_cols,
            "column_name",
            "n_values",
            F.explode("values").alias("pct", "estimate")
        )
        .select(*group_cols, "column_name", "pct", "n_values", "estimate")
    )
