"""Read datasets from a landing directory or a lake layer.

A dataset resolves to the first of these that exists: the file or directory ``<dataset>.parquet``, ``<dataset>.json``
(JSON Lines or JSON arrays) or ``<dataset>.csv``, or the lake table ``<dataset>``.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hashmark.functions.basic import all_not_null
from hashmark.operators.columns import nan_to_null, quoted, require_columns
from hashmark.sources import filesystem, foreign
from hashmark.sources.formats import read_table
from hashmark.sources.schemas import DECLARED_DATASETS, schema_of


def _open_dataset(
    spark: SparkSession, base_path: str
) -> tuple[StructType, Callable[[StructType], DataFrame]]:
    """Return the dataset's merged source schema and a function that reads it with a given schema."""
    if filesystem.exists(spark, path := f"{base_path}.parquet"):
        return spark.read.parquet(path, mergeSchema=True).schema, partial(
            spark.read.load, path, "parquet"
        )
    if filesystem.exists(spark, path := f"{base_path}.json"):
        in_arrays = foreign.contains_json_arrays(spark, path)
        source_schema = foreign.infer_json_schema(spark, path, in_arrays)
        return source_schema, partial(
            foreign.read_json, spark, path, in_arrays=in_arrays
        )
    if filesystem.exists(spark, path := f"{base_path}.csv"):
        return foreign.infer_csv_schema(spark, path), partial(
            foreign.read_indexed_csv, spark, path
        )
    df = read_table(spark, base_path)
    return df.schema, lambda schema: df.select(
        *(F.col(quoted(field.name)).cast(field.dataType) for field in schema)
    )


def _declared_schema(dataset: str) -> StructType:
    return schema_of(dataset) if dataset in DECLARED_DATASETS else StructType()


def _filter_seasons(df: DataFrame, seasons: Iterable[int] | None) -> DataFrame:
    return df if seasons is None else df.filter(F.col("season").isin(list(seasons)))


def read_dataset(
    spark: SparkSession,
    data_dir: str,
    dataset: str,
    seasons: Iterable[int] | None = None,
    having: Sequence[str] = (),
) -> DataFrame:
    """Read a dataset's declared columns, optionally filtered by season, and replace NaN with null.

    Columns missing from the source are omitted, so only jobs that need them fail, with an error naming the column.
    Rows with a null in any of the ``having`` columns are dropped.
    """
    source_schema, read = _open_dataset(spark, f"{data_dir}/{dataset}")
    df = _filter_seasons(
        read(
            StructType(
                [
                    field
                    for field in schema_of(dataset)
                    if field.name in source_schema.names
                ]
            )
        ),
        seasons,
    )
    if not having:
        return nan_to_null(df)
    # Predicate pushdown only applies to a filter placed before the NaN replacement.
    return nan_to_null(df.filter(all_not_null(*having))).filter(all_not_null(*having))


def read_delivery(
    spark: SparkSession,
    data_dir: str,
    dataset: str,
    seasons: Iterable[int] | None = None,
) -> DataFrame:
    """Read a dataset for ingestion. Unlike ``read_dataset``, require all declared columns and keep any extra ones.

    Also supports lookup tables with no declared schema, such as officials, draft picks and ID mappings.
    """
    (source_schema, read), declared_schema = _open_dataset(
        spark, f"{data_dir}/{dataset}"
    ), _declared_schema(dataset)
    require_columns(source_schema.names, declared_schema.names)
    extra_fields = [
        field for field in source_schema if field.name not in declared_schema.names
    ]
    return nan_to_null(
        _filter_seasons(read(StructType([*declared_schema, *extra_fields])), seasons)
    )
