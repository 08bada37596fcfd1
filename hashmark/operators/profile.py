"""Column profiling with exact statistics.

Statistics are computed from counts per distinct value, so a frequent value takes only one row. Spark's ``percentile``
is avoided because it collects all of a column's distinct values in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, NumericType, StringType

from hashmark.functions.basic import flag
from hashmark.operators.columns import columns_of_type, quoted, create_local_dataframe
from hashmark.operators.ordering import with_row_number, running_totals

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
NUMERIC_STATS = ("mean", "std", "min_value", *QUARTILES, "max_value")


def _quantile(q: float) -> Column:
    position = (F.col("n_total") - 1) * q

    def get_value_at(index: Column) -> Column:
        return F.max(F.when(F.col("n_before") <= index, F.col("value")))

    low = get_value_at(F.floor(position))
    high = get_value_at(F.ceil(position))
    return F.when(low == high, low).otherwise(
        low + (high - low) * F.max(position - F.floor(position))
    )


def summarize_numeric(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and interpolated quartiles from ``n`` per group and ``value``."""
    n, value = F.col("n"), F.col("value")
    cumulative_df = running_totals(
        counts_df.withColumn("mass", n * value), group_cols, "value", ["n", "mass"]
    )
    mean = F.col("mass_total") / F.col("n_total")
    variance = F.try_divide(F.sum(n * (value - mean) ** 2), F.sum(n) - 1)
    return cumulative_df.groupBy(*group_cols).agg(
        F.sum(n).alias("non_null"),
        F.max(mean).alias("mean"),
        (F.sqrt(variance) * flag(F.count("*") > 1)).alias("std"),
        F.min(value).alias("min_value"),
        *(_quantile(q).alias(name) for name, q in QUARTILES.items()),
        F.max(value).alias("max_value"),
    )


def summarize_text(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute count, distinct count and mode (smallest value on ties) from ``n`` per group and ``value``."""
    return counts_df.groupBy(*group_cols).agg(
        F.sum("n").alias("non_null"),
        F.count("*").alias("n_unique"),
        F.min_by("value", F.struct(-F.col("n"), "value")).alias("top_value"),
        F.max("n").alias("top_freq"),
    )


def count_values_by_group(
    df: DataFrame,
    group_cols: Sequence[str],
    value: Column,
    weight_col: str | None = None,
) -> DataFrame:
    """Compute ``n``, the row count or the sum of ``weight_col``, per group and non-null ``value``."""
    n = F.sum(weight_col) if weight_col else F.count("*")
    return (
        df.filter(value.isNotNull())
        .groupBy(*group_cols, value.alias("value"))
        .agg(n.alias("n"))
    )


def _unpivot(df: DataFrame, column_names: Sequence[str], value_type: str) -> DataFrame:
    values = F.array(
        *(F.col(quoted(name)).cast(value_type) for name in column_names)
    ).cast(f"array<{value_type}>")
    return df.select("*", F.posexplode(values).alias("_column", "_cell"))


def _attach_column_names(stats_df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    names_df = create_local_dataframe(
        stats_df.sparkSession,
        enumerate(column_names),
        "_column int, column_name string",
    )
    count_cols = [name for name in ("non_null", "n_unique") if name in stats_df.columns]
    return (
        names_df.join(stats_df, "_column", "left").drop("_column").fillna(0, count_cols)
    )


def describe_numeric(
    df: DataFrame, columns: Sequence[str] | None = None, weight_col: str | None = None
) -> DataFrame:
    """Compute one row of summary statistics per numeric column in a single scan, ignoring nulls and NaN."""
    column_names = columns_of_type(df, NumericType) if columns is None else columns
    counts_df = count_values_by_group(
        _unpivot(df, column_names, "double").filter(~F.isnan("_cell")),
        ["_column"],
        F.col("_cell"),
        weight_col,
    )
    return _attach_column_names(summarize_numeric(counts_df, ["_column"]), column_names)


def describe_text(df: DataFrame) -> DataFrame:
    """Compute one row of summary statistics per string column in a single scan. Empty strings count as values."""
    column_names = columns_of_type(df, StringType)
    counts_df = count_values_by_group(
        _unpivot(df, column_names, "string"), ["_column"], F.col("_cell")
    )
    return _attach_column_names(summarize_text(counts_df, ["_column"]), column_names)


def describe_all(df: DataFrame) -> DataFrame:
    """Profile string and numeric columns in one DataFrame, with null for statistics that do not apply."""
    return describe_text(df).unionByName(describe_numeric(df), allowMissingColumns=True)


def _type_family(data_type: DataType) -> str:
    kinds = {NumericType: "number", StringType: "text", DateType: "date"}
    return next(
        (kind for base_type, kind in kinds.items() if isinstance(data_type, base_type)),
        data_type.simpleString(),
    )


def describe_table(df: DataFrame) -> DataFrame:
    """Return one row per column with its type (``kind``), the table's ``n_rows``, non-null count and numeric stats."""
    column_summaries = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(_type_family(field.dataType)).alias("kind"),
            F.count("*").alias("n_rows"),
            F.count(quoted(field.name)).alias("non_null"),
        )
        for field in df.schema
    ]
    summary_df = df.agg(F.array(*column_summaries).alias("columns")).select(
        F.inline("columns")
    )
    return summary_df.join(
        describe_numeric(df).select("column_name", *NUMERIC_STATS),
        "column_name",
        "left",
    )


def value_counts(df: DataFrame, column: str, count_col: str = "n") -> DataFrame:
    """Count rows per non-null value. ``place`` ranks values by descending frequency, then by ascending value."""
    counts_df = count_values_by_group(df, [], F.col(column)).toDF(column, count_col)
    return with_row_number(counts_df.orderBy(F.desc(count_col), column), "place")


def non_null_by_group(
    df: DataFrame, group_cols: Sequence[str], column: str, count_col: str = "n"
) -> DataFrame:
    """Count non-null values of ``column`` per group. Groups with only nulls are omitted."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(*group_cols)
        .agg(F.count("*").alias(count_col))
    )
