"""Validated column projections and DataFrame-wide cleaning helpers."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType, StructType


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def require_columns(available: Iterable[str], required: Iterable[str]) -> None:
    """Raise ``MissingColumnsError`` if any required columns are missing, listing all of them."""
    missing = sorted(set(required) - set(available))
    if missing:
        raise MissingColumnsError(f"Missing columns: {', '.join(missing)}")


def project(df: DataFrame, columns: Sequence[str] | Mapping[str, str]) -> DataFrame:
    """Select ``columns`` in order, renaming them if given a mapping. Raise if any column is missing."""
    require_columns(df.columns, columns)
    selected_df = df.select(*map(quoted, columns))
    return (
        selected_df.toDF(*columns.values())
        if isinstance(columns, Mapping)
        else selected_df
    )


def columns_of_type(df: DataFrame, *types: type[DataType]) -> list[str]:
    """Return the names of the columns whose data type is one of ``types``."""
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null. The source feeds use NaN for missing values, but Spark sorts it above every number."""
    float_cols = columns_of_type(df, FloatType, DoubleType)
    return df.withColumns(
        {
            name: F.expr(f"nanvl({quoted(name)}, CAST(NULL AS FLOAT))")
            for name in float_cols
        }
    )


def empty_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null."""
    string_cols = columns_of_type(df, StringType)
    return df.withColumns(
        {name: F.expr(f"nullif({quoted(name)}, '')") for name in string_cols}
    )


def cast_to_string(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast ``columns`` to string, preserving nulls."""
    return df.withColumns({name: F.col(name).cast("string") for name in columns})


def create_local_dataframe(
    spark: SparkSession, records: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame, such as one row per season, as a local relation that needs no Python task."""
    schema = StructType.fromDDL(ddl)
    record_dicts = [dict(zip(schema.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(record_dicts, to_arrow_schema(schema)), schema
    )
