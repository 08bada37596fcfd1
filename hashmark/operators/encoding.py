"""Label encoding and one-hot encoding for categorical columns."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hashmark.functions.basic import flag
from hashmark.operators.joins import lookup_join
from hashmark.operators.ordering import with_row_number
from hashmark.scratch import materialize


def _distinct_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column and distinct non-null value. Values keep their column and type; the rest are null."""
    exploded_df = df.select(
        F.explode(F.lit([*range(len(columns))])).alias("column_no"), *columns
    )
    masked_cols = {
        name: F.when(F.col("column_no") == index, F.col(name))
        for index, name in enumerate(columns)
    }
    return (
        exploded_df.withColumns(masked_cols)
        .dropna(how="all", subset=list(columns))
        .distinct()
    )


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from the sorted classes of each categorical column to a 0-based ``code``.

    The mapping is stored as a DataFrame and applied with joins, so it supports columns of any cardinality. Strings
    sort by code point and numbers by value.
    """

    table: DataFrame
    sizes: dict[str, int]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Vocabulary":
        """Learn the classes of all ``columns`` in a single scan."""
        numbered_df = with_row_number(
            _distinct_categories(df, columns).orderBy("column_no", *columns), "code"
        )
        sizes = cls._count_classes(numbered_df, columns)
        offsets = [
            1 + sum(sizes[name] for name in columns[:index])
            for index in range(len(columns))
        ]
        code = F.col("code") - F.get(F.lit(offsets), "column_no")
        return cls(numbered_df.withColumn("code", code.cast("int")), sizes)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Vocabulary":
        """Read a saved vocabulary."""
        table = spark.read.parquet(path)
        return cls(
            table, cls._count_classes(table, table.drop("column_no", "code").columns)
        )

    @staticmethod
    def _count_classes(table: DataFrame, columns: Sequence[str]) -> dict[str, int]:
        counts = (F.count(name).alias(name) for name in columns)
        return table.agg(*counts).first().asDict()

    def save(self, path: str) -> None:
        """Write the vocabulary as Parquet to a new directory."""
        self.table.write.parquet(path)

    def classes(self, column: str, code_col: str = "code") -> DataFrame:
        """Return the classes of ``column`` and their codes."""
        return self.table.filter(F.col(column).isNotNull()).select(
            column, F.col("code").alias(code_col)
        )

    def encode(self, df: DataFrame, suffix: str = "code") -> DataFrame:
        """Add each column's code as ``<column>_<suffix>``. Null and unseen values are encoded as null."""
        for column in self.sizes:
            df = lookup_join(df, self.classes(column, f"{column}_{suffix}"), [column])
        return df

    def decode(self, df: DataFrame, suffix: str = "code") -> DataFrame:
        """Restore each column from ``<column>_<suffix>``."""
        for column in self.sizes:
            df = lookup_join(
                df, self.classes(column, f"{column}_{suffix}"), [f"{column}_{suffix}"]
            )
        return df

    def one_hot(self, df: DataFrame) -> DataFrame:
        """Add sparse one-hot vectors as a size, ``<column>_width``, and index, ``<column>_slot`` (null if all zero)."""
        widths = {f"{column}_width": F.lit(size) for column, size in self.sizes.items()}
        return self.encode(df, "slot").withColumns(widths)


def with_indicator_names(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add each row's active ``indicators``, named ``<column>_<value>``, and ``n_indicators``, the number possible.

    The first category of each string column is dropped to serve as the regression baseline.
    """
    *baselines, n_categories = (
        _distinct_categories(df, columns)
        .agg(*map(F.min, columns), F.count("*"))
        .first()
    )
    names = [
        F.when(F.col(column) != F.lit(baseline), F.concat(F.lit(f"{column}_"), column))
        for column, baseline in zip(columns, baselines, strict=True)
    ]
    n_indicators = n_categories - sum(baseline is not None for baseline in baselines)
    return df.withColumns(
        {
            "indicators": F.array_compact(F.array(*names)),
            "n_indicators": F.lit(n_indicators),
        }
    )


def with_indicator_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace string columns with one-hot columns named ``<column>_<value>``, dropping the first category of each.

    Spark column names are case-insensitive, so a name that differs from an earlier one only in case gets a suffix
    such as ``#2``. Categories become columns, so use ``with_indicator_names`` for high-cardinality data.
    """
    categories = _distinct_categories(df, columns).collect()
    indicators, name_counts = [], Counter()
    for column in columns:
        for value in sorted(
            row[column] for row in categories if row[column] is not None
        )[1:]:
            name = f"{column}_{value}"
            name_counts[name.lower()] += 1
            occurrence = name_counts[name.lower()]
            indicators.append(
                flag(F.col(column) == value).alias(
                    name if occurrence == 1 else f"{name}#{occurrence}"
                )
            )
    return df.select(*(name for name in df.columns if name not in columns), *indicators)


def describe_indicators(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, mean and sample stddev of each ``with_indicator_columns`` indicator from category counts."""
    counts_df = materialize(
        df.unpivot([], list(columns), "name", "category")
        .groupBy("name", "category")
        .count()
    )
    column_stats_df = counts_df.groupBy("name").agg(
        F.min("category").alias("baseline"), F.sum("count").alias("non_null")
    )
    occurrence = F.row_number().over(
        Window.partitionBy("name", F.lower("category")).orderBy("category")
    )
    mean = F.col("count") / F.col("non_null")
    indicators_df = lookup_join(counts_df, column_stats_df, ["name"], "inner").filter(
        F.col("category") > F.col("baseline")
    )
    return indicators_df.select(
        F.concat_ws(
            "#",
            F.concat_ws("_", "name", "category"),
            F.when(occurrence > 1, occurrence),
        ).alias("column_name"),
        "non_null",
        mean.alias("mean"),
        F.sqrt(F.col("count") * (1 - mean) / (F.col("non_null") - 1)).alias("std"),
    )
