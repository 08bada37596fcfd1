"""Type inference and casting for mixed-type columns ingested as strings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.functions.text import parse_date, parse_decimal

_PARSERS = {"date": parse_date, "double": parse_decimal}


def infer_column_types(
    df: DataFrame, columns: Sequence[str], candidate_types: Sequence[str]
) -> dict[str, str]:
    """Map each string column to the first candidate type that parses all its non-null values, in a single scan.

    Columns that match no candidate type or have no non-null values are omitted.
    """
    column_type_pairs = [
        (name, data_type) for name in columns for data_type in candidate_types
    ]
    if not column_type_pairs:
        return {}
    checks = (
        F.bool_and(
            F.when(
                F.col(name).isNotNull(), _PARSERS[data_type](F.col(name)).isNotNull()
            )
        )
        for name, data_type in column_type_pairs
    )
    inferred_types: dict[str, str] = {}
    for (name, data_type), all_parsed in zip(
        column_type_pairs, df.agg(*checks).first(), strict=True
    ):
        if all_parsed:
            inferred_types.setdefault(name, data_type)
    return inferred_types


def harmonize_types(
    df: DataFrame,
    columns: Sequence[str],
    candidate_types: Sequence[str] = ("date", "double"),
) -> DataFrame:
    """Cast each string column to its inferred type only if all its values parse, so no nulls are introduced."""
    inferred_types = infer_column_types(df, columns, candidate_types)
    return df.withColumns(
        {
            name: F.col(name).cast(data_type)
            for name, data_type in inferred_types.items()
        }
    )
