"""Running totals, ranks and row numbers computed without moving a whole table or group to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hashmark.operators.joins import lookup_join
from hashmark.operators.unions import union_all
from hashmark.scratch import materialize
from hashmark.session import shuffle_partitions

_BUCKETS_PER_PARTITION = 32
_LOG_OF_SMALLEST_DOUBLE = -745
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def _magnitude_bucket(value: Column, resolution: int) -> Column:
    """Return a log-scale bucket that is non-decreasing in ``value`` and has a relative width of ``1 / resolution``."""
    magnitude = F.rint(
        (F.log(F.abs(value.cast("double"))) - _LOG_OF_SMALLEST_DOUBLE) * resolution
    )
    return F.coalesce(F.signum(value) * magnitude, F.lit(0.0))


def running_totals(
    counts_df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    weight_cols: Sequence[str],
    descending: bool = False,
    bucket_by: Column | None = None,
) -> DataFrame:
    """Add ``<weight>_before``, the sum over a group's preceding values, and ``<weight>_total``, the group total.

    ``counts_df`` has one row per group and non-null numeric ``value_col``, so frequent values cause no skew. Each
    group is split into narrow range buckets, whose number scales with the shuffle partition count. Running sums are
    computed within each bucket, and bucket offsets come from a window over just one row per bucket.

    Buckets are narrowest near zero. For values clustered elsewhere, pass ``bucket_by``, a transformation that spreads
    them out. It must be monotonically non-decreasing.
    """
    n_partitions = shuffle_partitions(counts_df.sparkSession)
    bucket_input = F.col(value_col) if bucket_by is None else bucket_by
    bucketed_df = counts_df.withColumn(
        "_range", _magnitude_bucket(bucket_input, _BUCKETS_PER_PARTITION * n_partitions)
    )
    sort_order = "DESC NULLS FIRST" if descending else "ASC NULLS FIRST"
    partition_clause = f"PARTITION BY {', '.join(group_cols)}" if group_cols else ""
    bucket_window = (
        f"({partition_clause} ORDER BY _range {sort_order} {_PRECEDING_ROWS_FRAME})"
    )
    value_window = f"(PARTITION BY {', '.join(['_range', *group_cols])} ORDER BY {value_col} {sort_order} {_PRECEDING_ROWS_FRAME})"

    # Start each bucket with a null-valued sentinel row that carries its offset, which avoids a join.
    offsets_df = (
        bucketed_df.groupBy(*group_cols, "_range")
        .agg(*(F.sum(weight).alias(weight) for weight in weight_cols))
        .selectExpr(
            *group_cols,
            "_range",
            *(
                f"coalesce(sum({weight}) OVER {bucket_window}, 0) AS {weight}"
                for weight in weight_cols
            ),
            *(
                f"sum({weight}) OVER ({partition_clause}) AS {weight}_total"
                for weight in weight_cols
            ),
        )
    )
    totals_df = union_all([bucketed_df, offsets_df]).selectExpr(
        *counts_df.columns,
        *(
            f"sum({weight}) OVER {value_window} AS {weight}_before"
            for weight in weight_cols
        ),
        *(
            f"first({weight}_total) OVER {value_window} AS {weight}_total"
            for weight in weight_cols
        ),
    )
    return totals_df.filter(F.col(value_col).isNotNull())


def cumulative_value_counts(
    df: DataFrame, group_cols: Sequence[str], value_col: str, descending: bool = False
) -> DataFrame:
    """Count rows per group and non-null value (``n``), preceding rows (``n_before``) and group rows (``n_total``)."""
    counts_df = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(F.count("*").alias("n"))
    )
    return running_totals(counts_df, group_cols, value_col, ["n"], descending)


def with_average_rank(
    df: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add each row's descending rank in its group. Ties share their mean rank; null groups and values get null."""
    cumulative_df = cumulative_value_counts(df, group_cols, value_col, descending=True)
    ranks_df = cumulative_df.select(
        *group_cols,
        value_col,
        (F.col("n_before") + (F.col("n") + 1) / 2).alias(output_col),
    )
    return lookup_join(df, ranks_df, [*group_cols, value_col])


def with_quantile_bin(
    df: DataFrame, value_col: str, n_bins: int, output_col: str
) -> DataFrame:
    """Add a quantile bin from 1 to ``n_bins`` by the fraction of rows with a lower value. Equal values share a bin."""
    bins_df = cumulative_value_counts(df, [], value_col).selectExpr(
        value_col, f"CAST(1 + {n_bins} * n_before DIV n_total AS INT) {output_col}"
    )
    return lookup_join(df, bins_df, [value_col])


def kth_largest(
    df: DataFrame, group_cols: Sequence[str], value_col: str, k: Column
) -> DataFrame:
    """Return each group's ``k``-th largest value, counting duplicates. Groups with fewer values are omitted."""
    cumulative_df = cumulative_value_counts(df, group_cols, value_col, descending=True)
    return cumulative_df.filter((k - F.col("n_before")).between(1, F.col("n"))).select(
        *group_cols, value_col
    )


def greatest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    count_col: str | None = None,
) -> DataFrame:
    """Deduplicate by key, keeping the greatest row by ``order_cols``. Nulls sort lowest and other columns break ties.

    Uses an aggregate rather than a window, so hot keys are partially aggregated before the shuffle and streaming
    DataFrames are supported. If set, ``count_col`` names an extra column holding each key's row count.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_cols)]
    count_cols = [count_col] if count_col else []
    deduplicated_df = df.groupBy(*keys).agg(
        F.max(F.struct(*order_cols, *other_cols)).alias("_row"),
        *(F.count("*").alias(name) for name in count_cols),
    )
    return deduplicated_df.select(
        *(name if name in keys else f"_row.{name}" for name in df.columns), *count_cols
    )


def sort_balanced(df: DataFrame, *order_cols: Column | str) -> DataFrame:
    """Sort globally, distributing heavily duplicated sort keys across partitions to avoid skew.

    Ties are broken by source partition ID. The partition count is fixed because duplicate rows compress so well
    that adaptive query execution would otherwise coalesce their partitions.
    """
    tagged_df = df.withColumn("_origin", F.spark_partition_id())
    partitioned_df = tagged_df.repartitionByRange(
        shuffle_partitions(df.sparkSession), *order_cols, "_origin"
    )
    return partitioned_df.sortWithinPartitions(*order_cols).drop("_origin")


def with_row_number(sorted_df: DataFrame, output_col: str) -> DataFrame:
    """Add a global 1-based row number to the result of ``orderBy`` or ``sort_balanced``.

    Rows are numbered within each range partition, then offset by the sizes of the preceding partitions. Partition
    boundaries come from sampling, so the sorted rows are materialized before they are counted.
    """
    position_cols = {
        "_range": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    indexed_df = materialize(sorted_df.withColumns(position_cols))
    partition_stats = sorted(
        indexed_df.groupBy("_range").agg(F.min("_place"), F.count("*")).collect()
    )

    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    next_row_number = 1
    for partition_id, first_row_id, row_count in partition_stats:
        offsets[partition_id] = next_row_number - first_row_id
        next_row_number += row_count
    offset = F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]")
    return indexed_df.withColumn(output_col, F.col("_place") + offset).drop(
        *position_cols
    )


def head_tail(df: DataFrame, order_cols: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first and last ``n`` rows, labeled by ``which_end``, with an ascending ``place`` within each end."""
    head_df = df.orderBy(*order_cols).limit(n).withColumn("which_end", F.lit("head"))
    tail_df = (
        df.orderBy(*map(F.desc, order_cols))
        .limit(n)
        .withColumn("which_end", F.lit("tail"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("which_end").orderBy(*order_cols)
    )
    return head_df.unionByName(tail_df).select(
        "which_end", row_number.alias("place"), *df.columns
    )
