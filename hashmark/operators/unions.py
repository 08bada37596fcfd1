"""DataFrame union helpers."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_tagged(dfs_by_name: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Union named DataFrames, prepending a ``tag_col`` column with each row's source name."""
    return union_all(
        df.select(F.lit(name).alias(tag_col), "*") for name, df in dfs_by_name.items()
    )
