"""Load play-by-play deliveries with different formats and schemas into one bronze table.

A delivery is a file, or a folder of files, whose name ends in ``.parquet``, ``.csv`` or ``.json``.
"""

import logging
from collections import defaultdict
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from hashmark.lake.bronze import LOADED, REJECTED, replace_seasons
from hashmark.lake.tables import Table
from hashmark.operators.columns import nan_to_null, quoted, create_local_dataframe
from hashmark.operators.unions import union_all
from hashmark.session import run_concurrently
from hashmark.sources import foreign
from hashmark.sources.schemas import PLAY_KEY, schema_of

logger = logging.getLogger(__name__)

REQUIRED_COLUMNS = (*PLAY_KEY, "season")


class DeliveryLayout(NamedTuple):
    """The format and schema of a delivery. Deliveries with the same layout are read in a single scan."""

    source_format: str | None
    columns: tuple[StructField, ...] = ()
    header: tuple[str, ...] = ()

    @property
    def missing(self) -> list[str]:
        """The required columns missing from this layout."""
        return sorted(set(REQUIRED_COLUMNS) - {field.name for field in self.columns})


def find_layout(spark: SparkSession, path: str) -> DeliveryLayout:
    """Detect a delivery's format and schema. An unknown format returns a layout with no columns."""
    if path.endswith(".parquet"):
        return DeliveryLayout(
            "parquet",
            tuple(
                spark.read.parquet(
                    path, mergeSchema=True, recursiveFileLookup=True
                ).schema
            ),
        )
    if path.endswith(".csv"):
        header = foreign.read_csv_header(spark, path)
        return DeliveryLayout(
            "csv",
            tuple(StructField(name, StringType()) for name in header if name),
            tuple(header),
        )
    if path.endswith(".json"):
        in_arrays = foreign.contains_json_arrays(spark, path)
        return DeliveryLayout(
            "json_array" if in_arrays else "json_lines",
            tuple(foreign.infer_json_schema(spark, path, in_arrays)),
        )
    return DeliveryLayout(None)


def _merge_schemas(
    table_schema: StructType, layouts: Sequence[DeliveryLayout]
) -> StructType:
    """Append new columns to the table schema. A new column with conflicting types falls back to string."""
    types = defaultdict(set)
    for layout in layouts:
        for field in layout.columns:
            types[field.name].add(field.dataType)
    types["source_format"] = {StringType()}
    resolved = (
        StructField(name, dtypes.pop() if len(dtypes) == 1 else StringType())
        for name, dtypes in types.items()
    )
    return StructType(
        [
            *table_schema,
            *(field for field in resolved if field.name not in table_schema.names),
        ]
    )


def _read_deliveries(
    spark: SparkSession, layout: DeliveryLayout, paths: list[str], schema: StructType
) -> DataFrame:
    """Read deliveries that share a layout, using the column types in ``schema``."""
    target_schema = StructType([schema[field.name] for field in layout.columns])
    if layout.source_format == "parquet":
        df = spark.read.load(
            paths, "parquet", StructType(list(layout.columns)), recursiveFileLookup=True
        )
        df = nan_to_null(df).select(
            *(F.col(quoted(field.name)).cast(field.dataType) for field in target_schema)
        )
    elif layout.source_format == "csv":
        df = foreign.read_indexed_csv(spark, paths, target_schema)
    else:
        df = foreign.read_json(
            spark, paths, target_schema, in_arrays=layout.source_format == "json_array"
        )
    return df.withColumn("source_format", F.lit(layout.source_format))


def load_deliveries(table: Table, paths: Sequence[str]) -> DataFrame:
    """Load the deliveries, overwriting the seasons they contain, and return the outcome of each.

    A delivery missing any of the ``REQUIRED_COLUMNS`` is rejected entirely, and the others still load. Any other
    missing column is filled with nulls. Each row is tagged with its ``source_format``.
    """
    spark = table.spark
    accepted = defaultdict(list)
    report = []
    layouts = run_concurrently(
        spark, (partial(find_layout, spark, path) for path in paths)
    )
    for path, layout in zip(paths, layouts, strict=True):
        report.append(
            (
                path,
                layout.source_format,
                REJECTED if layout.missing else LOADED,
                layout.missing,
            )
        )
        if layout.missing:
            logger.warning(
                "Rejected %s, which lacks %s.", path, ", ".join(layout.missing)
            )
        else:
            accepted[layout].append(path)

    table.finish_load()
    schema = _merge_schemas(
        table.read(if_absent=schema_of("pbp"), partitions=[]).schema, list(accepted)
    )
    dfs = run_concurrently(
        spark,
        (
            partial(_read_deliveries, spark, *group, schema)
            for group in accepted.items()
        ),
    )
    replace_seasons(
        union_all([create_local_dataframe(spark, [], schema.toDDL()), *dfs]), table
    )
    report_schema = "delivery string, source_format string, outcome string, missing_columns array<string>"
    return create_local_dataframe(spark, report, report_schema)
