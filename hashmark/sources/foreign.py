"""Readers for externally produced files: spreadsheet exports and legacy bronze layouts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from hashmark.functions.text import parse_decimal
from hashmark.operators.columns import (
    empty_to_null,
    nan_to_null,
    project,
    quoted,
    require_columns,
)
from hashmark.operators.ordering import with_row_number
from hashmark.sources.formats import CSV_DIALECT
from hashmark.sources.schemas import schema_of

Paths = str | list[str]

# Maps projection sheet headers to column names.
SHEET_HEADINGS = {
    "Line": "input_order",
    "Player": "player",
    "Position": "position",
    "Site Proj": "site_proj",
    "My Proj": "my_proj",
    "Projected Fantasy Points": "points",
}
REQUIRED_HEADINGS = ("Player", "Position", "Projected Fantasy Points")
SHEET_MISSING_CELL = "#N/A"

_MULTILINE_READ_OPTIONS = {
    "multiLine": True,
    "mode": "FAILFAST",
    "recursiveFileLookup": True,
}

# Wider types that parse integers formatted like 68.0 without losing precision.
_WIDER_TYPES = {IntegerType(): DoubleType(), LongType(): DecimalType(38, 9)}


def read_csv_by_header(
    spark: SparkSession, path: Paths, schema: StructType
) -> DataFrame:
    """Read the columns in ``schema`` by header name, ignoring any others.

    Fails if a column is missing or the files have different headers.
    """
    n_files = len(
        spark.read.load(path, "binaryFile", recursiveFileLookup=True).inputFiles()
    )

    def read_csv(read_schema: StructType | None) -> DataFrame:
        return spark.read.load(
            path,
            "csv",
            read_schema,
            **CSV_DIALECT,
            **_MULTILINE_READ_OPTIONS,
            enforceSchema=n_files == 1,
        )

    if n_files == 0:
        return read_csv(schema)
    header = read_csv(None).columns
    require_columns(header, schema.names)
    if n_files > 1:
        # Spark generates names for blank headers but validates against each file's raw header, so restore the blanks.
        header = [
            "" if name == f"_c{index}" else name for index, name in enumerate(header)
        ]
    fields = [
        schema[name] if name in schema.names else StructField(name, StringType())
        for name in header
    ]
    return project(read_csv(StructType(fields)), schema.names)


def read_projection_sheet(
    spark: SparkSession, path: str, headers: Sequence[str] = (*SHEET_HEADINGS,)
) -> DataFrame:
    """Read projections from a spreadsheet's CSV export. All ``headers`` are required.

    Empty and ``#N/A`` cells become null. ``my_proj`` is entered manually, so anything but a plain number is null too.
    Without a ``Line`` column, ``input_order`` is assigned by file name and row position.
    """
    raw_df = read_csv_by_header(
        spark,
        path,
        StructType([StructField(header, StringType()) for header in headers]),
    )
    sheet_df = empty_to_null(raw_df.withColumnsRenamed(SHEET_HEADINGS)).replace(
        SHEET_MISSING_CELL, None
    )
    if "input_order" not in sheet_df.columns:
        sort_columns = {
            "_file": F.input_file_name(),
            "_line": F.monotonically_increasing_id(),
        }
        sheet_df = with_row_number(
            sheet_df.withColumns(sort_columns).orderBy(*sort_columns), "input_order"
        ).drop(*sort_columns)
    schema = schema_of("projections")
    return sheet_df.withColumns(
        {
            name: (
                parse_decimal(F.trim(name))
                if name == "my_proj"
                else F.col(name).cast(schema[name].dataType)
            )
            for name in sheet_df.columns
        }
    )


def _widened(schema: StructType) -> StructType:
    return StructType(
        [
            StructField(field.name, _WIDER_TYPES.get(field.dataType, field.dataType))
            for field in schema
        ]
    )


def _downcast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    integer_columns = {}
    for field in schema:
        if field.dataType in _WIDER_TYPES:
            source_column = F.col(quoted(field.name))
            cast_column = source_column.try_cast(field.dataType)
            cast_error = F.raise_error(
                f"{field.name} holds a number that is no {field.dataType.simpleString()}"
            )
            integer_columns[field.name] = F.when(
                cast_column.eqNullSafe(source_column), cast_column
            ).otherwise(cast_error)
    return nan_to_null(df).withColumns(integer_columns)


def read_csv_header(spark: SparkSession, path: Paths) -> list[str]:
    """Return the column names in the CSV header, including blank ones."""
    header = spark.read.load(
        path, "csv", **CSV_DIALECT, **_MULTILINE_READ_OPTIONS
    ).columns
    return ["" if name == f"_c{index}" else name for index, name in enumerate(header)]


def infer_csv_schema(spark: SparkSession, path: Paths) -> StructType:
    """Build an all-string schema from the CSV header, skipping unnamed columns."""
    return StructType(
        [
            StructField(name, StringType())
            for name in read_csv_header(spark, path)
            if name
        ]
    )


def read_indexed_csv(spark: SparkSession, path: Paths, schema: StructType) -> DataFrame:
    """Read CSV files that may have a leading unnamed index column and integers formatted like ``68.0``."""
    return _downcast_to_schema(
        read_csv_by_header(spark, path, _widened(schema)), schema
    )


def contains_json_arrays(spark: SparkSession, path: str) -> bool:
    """Return whether the files contain top-level JSON arrays rather than JSON Lines."""
    lines_df = spark.read.text(path, lineSep="{", recursiveFileLookup=True).filter(
        "_metadata.file_block_start = 0"
    )
    return any("[" in line for (line,) in lines_df.take(1))


def infer_json_schema(spark: SparkSession, path: str, in_arrays: bool) -> StructType:
    """Infer the merged schema of all JSON records. This scans the files."""
    return (
        spark.read.options(**_MULTILINE_READ_OPTIONS | {"multiLine": in_arrays})
        .json(path)
        .schema
    )


def read_json(
    spark: SparkSession, path: Paths, schema: StructType, in_arrays: bool = True
) -> DataFrame:
    """Read JSON files that may contain integers formatted like ``68.0``."""
    return _downcast_to_schema(
        spark.read.options(**_MULTILINE_READ_OPTIONS | {"multiLine": in_arrays}).json(
            path, _widened(schema)
        ),
        schema,
    )
