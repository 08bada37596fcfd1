"""Read and write tables as CSV, JSON, Parquet or zipped CSV. Writers never overwrite an existing directory."""

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hashmark.operators.columns import create_local_dataframe
from hashmark.session import unsorted_partition_writes, wide_rows
from hashmark.sources import filesystem
from hashmark.sources.zip_csv import read_zip, write_zip

FILE_FORMATS = ("csv", "json", "parquet", "zip")
# Spark readers ignore files whose names start with an underscore.
METADATA_FILE = "_table.json"

_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Override Spark's defaults to match standard CSV: doubled quotes, no other escape character, whitespace preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

FAST_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

# Small pages limit memory use: each open Parquet file buffers a page per column, and partitioned writes open many.
_PARQUET_PAGE_OPTIONS = {
    "parquet.page.row.count.limit": 4000,
    "parquet.page.size": 256 << 10,
}

_WRITE_OPTIONS = {
    "csv": {**CSV_DIALECT, **_TIMESTAMP_OPTIONS, "lineSep": "\n", "emptyValue": ""},
    "json": {**_TIMESTAMP_OPTIONS, "ignoreNullFields": False},
    "parquet": {},
}
_READ_OPTIONS = {
    "csv": {**CSV_DIALECT, "lineSep": "\n", "multiLine": True, "mode": "FAILFAST"},
    "json": {"mode": "FAILFAST"},
    "parquet": {},
}


class UnsupportedFormatError(ValueError):
    """Raised when a file format is not in ``FILE_FORMATS``."""


def check_format(file_format: str) -> None:
    """Raise ``UnsupportedFormatError`` if ``file_format`` is not supported."""
    if file_format not in FILE_FORMATS:
        raise UnsupportedFormatError(
            f"Unsupported file format {file_format!r}; use one of {', '.join(FILE_FORMATS)}."
        )


def write_files(
    rows: DataFrame, path: str, file_format: str, *partition_by: str, gzip: bool = False
) -> None:
    """Write ``rows`` to a new directory, partitioned by the ``partition_by`` columns.

    JSON is written as JSON Lines with explicit nulls. CSV has a header and no index, and writes both nulls and
    empty strings as empty fields. ``gzip`` enables compression for these two formats.
    """
    check_format(file_format)
    options = _WRITE_OPTIONS.get(file_format, {})
    if file_format == "parquet" and partition_by:
        options = options | _PARQUET_PAGE_OPTIONS
    if file_format != "parquet" and gzip:
        options = options | FAST_GZIP
    with wide_rows(rows.sparkSession), unsorted_partition_writes(rows.sparkSession):
        if file_format == "zip":
            write_zip(rows, path, *partition_by)
        else:
            rows.write.save(
                path, file_format, partitionBy=list(partition_by), **options
            )


def read_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType,
    subdirs: Sequence[str] | None = None,
) -> DataFrame:
    """Read the output of ``write_files``, optionally limited to ``subdirs``. Fails on malformed records."""
    check_format(file_format)
    paths = [path] if subdirs is None else [f"{path}/{name}" for name in subdirs]
    if file_format == "zip":
        return read_zip(spark, paths, schema)
    df = spark.read.load(
        paths, file_format, schema, basePath=path, **_READ_OPTIONS[file_format]
    )
    return df.to(schema.toNullable())


class TableMetadata(NamedTuple):
    """A table's file format, schema (which CSV and JSON do not store) and last committed streaming batch."""

    file_format: str
    columns: str
    last_batch: str | None = None


def read_table_metadata(spark: SparkSession, path: str) -> TableMetadata | None:
    """Read the metadata file in a table directory, or return ``None`` if it does not exist."""
    text = filesystem.read_text(spark, f"{path}/{METADATA_FILE}")
    return None if text is None else TableMetadata(**json.loads(text))


def read_table(
    spark: SparkSession, path: str, subdirs: Sequence[str] | None = None
) -> DataFrame:
    """Read a table using the format and schema in its metadata, optionally limited to ``subdirs``."""
    metadata = read_table_metadata(spark, path)
    if metadata is None:
        raise FileNotFoundError(f"No table is stored at {path}")
    if subdirs == []:
        return create_local_dataframe(spark, [], metadata.columns)
    return read_files(
        spark, path, metadata.file_format, StructType.fromDDL(metadata.columns), subdirs
    )


def write_csv(rows: DataFrame, path: str) -> None:
    """Write a report as CSV files in a new directory."""
    write_files(rows, path, "csv")
