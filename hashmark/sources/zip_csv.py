"""Read and write zipped CSV, for which Spark has no built-in data source.

Each task streams its partition to its own archive, and archives are read in parallel, so neither a
table nor an archive is ever fully loaded into memory.
"""

import zipfile
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.csv
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hashmark.session import pickle_module_by_value
from hashmark.sources import filesystem
from hashmark.sources.filesystem import resolve_arrow_path

pickle_module_by_value(__name__)
pickle_module_by_value(filesystem.__name__)

_COMPRESSION_LEVEL = 3

# Arrow reads dozens of blocks ahead, so block size determines a task's memory use.
_READ_BLOCK_BYTES = 1 << 20


@contextmanager
def _archive_writer(
    store: pa.fs.FileSystem, folder: str, schema: pa.Schema
) -> Iterator[pa.csv.CSVWriter]:
    """Write to a hidden file and rename it to the part file on success, so task retries cannot duplicate rows."""
    task_context = TaskContext.get()
    part_name = f"part-{task_context.partitionId():05d}"
    temp_path = f"{folder}/_attempt-{task_context.taskAttemptId()}"
    store.create_dir(folder)
    with (
        store.open_output_stream(temp_path) as stream,
        zipfile.ZipFile(
            stream, "w", zipfile.ZIP_DEFLATED, compresslevel=_COMPRESSION_LEVEL
        ) as archive,
        archive.open(f"{part_name}.csv", "w", force_zip64=True) as member,
        pa.csv.CSVWriter(member, schema) as writer,
    ):
        yield writer
    store.move(temp_path, f"{folder}/{part_name}.zip")


def _split_by_partition(
    batch: pa.RecordBatch, columns: Sequence[str]
) -> Iterator[tuple[str, pa.RecordBatch]]:
    if not columns:
        yield "", batch
        return
    column, *remaining_columns = columns
    values = batch[column].unique()
    for index, value in enumerate(values):
        for subdir, sub_batch in _split_by_partition(
            batch.filter(pc.is_in(batch[column], values.slice(index, 1))),
            remaining_columns,
        ):
            yield f"/{column}={value}{subdir}", sub_batch


def write_zip(df: DataFrame, path: str, *partition_by: str) -> None:
    """Write ``df`` to a new directory as zip archives, each containing one CSV file with a header and all columns."""
    filesystem.require_empty_folder(df.sparkSession, path)
    filesystem.make_folder(df.sparkSession, path)
    qualified_path = filesystem.qualify_path(df.sparkSession, path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, output_dir = resolve_arrow_path(qualified_path)
        writers: dict[str, pa.csv.CSVWriter] = {}
        with ExitStack() as stack:
            for batch in batches:
                for subdir, sub_batch in _split_by_partition(batch, partition_by):
                    if subdir not in writers:
                        writer = _archive_writer(fs, output_dir + subdir, batch.schema)
                        writers[subdir] = stack.enter_context(writer)
                    writers[subdir].write(sub_batch)
        yield pa.record_batch({"archives": [len(writers)]})

    df.mapInArrow(write_partition, "archives bigint").write.format("noop").mode(
        "append"
    ).save()


def _read_member(
    archive: zipfile.ZipFile, name: str, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Stream a CSV member. If a row exceeds the block size, retry with larger blocks and skip rows already yielded."""
    parse_options = pa.csv.ParseOptions(
        newlines_in_values=True, ignore_empty_lines=len(schema) > 1
    )
    convert_options = pa.csv.ConvertOptions(
        column_types=schema,
        include_columns=schema.names,
        null_values=[""],
        strings_can_be_null=True,
    )
    block_bytes, n_yielded = _READ_BLOCK_BYTES, 0
    while True:
        read_options = pa.csv.ReadOptions(block_size=block_bytes, use_threads=False)
        n_read = 0
        try:
            with archive.open(name) as member:
                for batch in pa.csv.open_csv(
                    member, read_options, parse_options, convert_options
                ):
                    n_read += len(batch)
                    if n_read > n_yielded:
                        yield batch[n_yielded - n_read :]
                        n_yielded = n_read
            return
        except pa.ArrowInvalid as error:
            if "straddl" not in str(error):
                raise
            block_bytes *= 4


def read_zip(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read every CSV member of the archives under ``paths``. Columns are matched by name; empty fields are null."""
    arrow_schema = to_arrow_schema(schema.toNullable())

    def read_archive(path: str) -> Iterator[pa.RecordBatch]:
        fs, archive_path = resolve_arrow_path(path)
        with (
            fs.open_input_file(archive_path) as stream,
            zipfile.ZipFile(stream) as archive,
        ):
            for name in archive.namelist():
                if name.endswith(".csv"):
                    yield from _read_member(archive, name, arrow_schema)

    def read_partition(
        path_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for path_batch in path_batches:
            for path in path_batch["path"].to_pylist():
                yield from read_archive(path)

    archives_df = spark.read.load(
        list(paths), "binaryFile", pathGlobFilter="*.zip", recursiveFileLookup=True
    )
    return archives_df.select("path").mapInArrow(read_partition, schema.toNullable())
