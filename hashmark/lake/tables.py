"""Data lake table locations, reads and staged writes.

A table is a plain folder of files, optionally partitioned by ``season=``, that any reader can scan. New data is
staged next to the table and then renamed into place. Replaced data is archived there, subject to a retention policy:

    bronze/pbp/season=2021/part-...
    bronze/pbp/season=2022/part-...
    bronze/_pbp/loading/new/season=2022/part-...     a load in progress
    bronze/_pbp/<time>/old/season=2022/part-...      data replaced by an earlier load

A table supports one writer at a time. JSON repeats every column name in every row, so JSON files are gzipped.
"""

import json
from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hashmark.operators.columns import create_local_dataframe
from hashmark.scratch import create_scratch_folder
from hashmark.session import unsorted_partition_writes
from hashmark.sources import filesystem
from hashmark.sources.formats import (
    METADATA_FILE,
    TableMetadata,
    read_table_metadata,
    read_table,
    write_files,
)

_SEASON_PREFIX = "season="
_FILE_SINK_LOG = "_spark_metadata"


@dataclass(frozen=True)
class Table:
    """A file-based table in the data lake."""

    spark: SparkSession
    path: str

    @property
    def loading_folder(self) -> str:
        """The staging folder for a load in progress."""
        layer, _, name = self.path.rpartition("/")
        return f"{layer}/_{name}/loading"

    def exists(self) -> bool:
        """Return whether the table has any data files or partitions."""
        return any(not name.startswith("_") for name in self._names())

    def partitions(self) -> list[str]:
        """List the top-level partition folders, such as ``season=2022``."""
        return [name for name in self._names() if "=" in name]

    def seasons(self) -> set[int]:
        """Return the non-empty seasons of a table partitioned by season."""
        folders = (
            name
            for name in self._names()
            if name.startswith(_SEASON_PREFIX) and self._names(name)
        )
        return {int(name.removeprefix(_SEASON_PREFIX)) for name in folders}

    def has_batch(self, batch: str) -> bool:
        """Return whether ``batch`` was the last one committed, in which case a stream replaying it must skip it."""
        self.finish_load()
        metadata = read_table_metadata(self.spark, self.path)
        return metadata is not None and metadata.last_batch == batch

    def read(
        self,
        if_absent: StructType | None = None,
        partitions: Iterable[str] | None = None,
    ) -> DataFrame:
        """Read the table. If it is missing, raise, or return an empty DataFrame if ``if_absent`` provides a schema.

        With ``partitions``, such as ``["season=2022"]``, no other partition is read or even listed.
        """
        if if_absent is not None and not filesystem.exists(
            self.spark, f"{self.path}/{METADATA_FILE}"
        ):
            return create_local_dataframe(self.spark, [], if_absent.toDDL())
        return read_table(
            self.spark,
            self.path,
            None if partitions is None else self._existing(partitions),
        )

    def read_touched(
        self,
        batch: DataFrame,
        partition_column: str,
        if_absent: StructType | None = None,
    ) -> DataFrame:
        """Read only the partitions in which ``batch`` has rows."""
        values = batch.select(partition_column).distinct().collect()
        return self.read(
            if_absent, [f"{partition_column}={value}" for (value,) in values]
        )

    def declare(self, schema: StructType) -> None:
        """Ensure that the table exists as Parquet and includes the columns in ``schema``."""
        metadata = self._widened(schema, "parquet")
        if metadata != read_table_metadata(self.spark, self.path):
            self._swap_in(None, metadata, (), [])

    def append(self, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Append ``df`` to the table as Parquet."""
        self.declare(df.schema)
        with unsorted_partition_writes(df.sparkSession):
            df.write.parquet(self.path, mode="append", partitionBy=list(partition_by))

    def append_batch(
        self, df: DataFrame, batch: str, partition_by: Sequence[str] = ()
    ) -> None:
        """Append ``df`` and record ``batch`` as the last batch in one all-or-nothing commit."""
        self._swap_in(
            df,
            self._widened(df.schema, "parquet")._replace(last_batch=batch),
            partition_by,
            [],
        )

    def replace(
        self,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        batch: str | None = None,
    ) -> None:
        """Overwrite the whole table with ``df``, which may be derived from the table itself."""
        self._swap_in(
            df,
            TableMetadata(file_format, df.schema.toNullable().toDDL(), batch),
            partition_by,
            None,
        )

    def replace_partitions(
        self,
        df: DataFrame,
        partition_by: Sequence[str],
        partitions: Iterable[str],
        file_format: str = "parquet",
    ) -> None:
        """Overwrite ``partitions`` with ``df``, leaving the files of other partitions untouched."""
        if filesystem.exists(self.spark, f"{self.path}/{_FILE_SINK_LOG}"):
            raise ValueError(
                f"{self.path} is written by a stream, and Spark would not see files from anyone else."
            )
        self._swap_in(
            df, self._widened(df.schema, file_format), partition_by, partitions
        )

    def finish_load(self) -> None:
        """Commit a fully staged load, resuming after a crash if needed. Archive an incomplete load uncommitted."""
        spark, staging = self.spark, self.loading_folder
        if not filesystem.exists(spark, staging):
            return
        outgoing, incoming = json.loads(
            filesystem.read_text(spark, f"{staging}/renames.json") or "[[], []]"
        )
        renames = [
            (f"{self.path}/{name}", f"{staging}/old/{name}") for name in outgoing
        ]
        renames += [
            (f"{staging}/new/{name}", f"{self.path}/{name}") for name in incoming
        ]
        for source, target in renames:
            if not filesystem.exists(spark, target):
                filesystem.rename(spark, source, target)
        filesystem.rename(
            spark,
            staging,
            f"{staging.rpartition('/')[0]}/{datetime.now(UTC):%Y%m%dT%H%M%S.%fZ}",
        )

    def _swap_in(
        self,
        df: DataFrame | None,
        metadata: TableMetadata,
        partition_by: Sequence[str],
        to_replace: Iterable[str] | None,
    ) -> None:
        """Stage and commit a write, replacing the partitions in ``to_replace``, or the whole table if it is None."""
        self.finish_load()
        staged_path = f"{self.loading_folder}/new"
        if df is not None:
            write_files(
                df,
                staged_path,
                metadata.file_format,
                *partition_by,
                gzip=metadata.file_format == "json",
            )
        filesystem.write_text(
            self.spark, f"{staged_path}/{METADATA_FILE}", json.dumps(metadata._asdict())
        )
        outgoing = (
            self._names()
            if to_replace is None
            else self._existing([*to_replace, METADATA_FILE])
        )
        renames = json.dumps([outgoing, list(self._incoming("", set(outgoing)))])
        filesystem.write_text(
            self.spark, f"{self.loading_folder}/renames.json", renames
        )
        self.finish_load()

    def _incoming(self, folder: str, outgoing: Collection[str]) -> Iterator[str]:
        """Yield the staged paths to move: whole folders for new or replaced partitions, otherwise individual files."""
        for name in filesystem.list_names(
            self.spark, f"{self.loading_folder}/new/{folder}"
        ):
            if folder + name in outgoing or not self._existing([folder + name]):
                yield folder + name
            elif "=" in name:
                yield from self._incoming(f"{folder}{name}/", outgoing)

    def _widened(self, schema: StructType, file_format: str) -> TableMetadata:
        """Return the table metadata, with its schema evolved to include any new columns in ``schema``."""
        self.finish_load()
        metadata = read_table_metadata(self.spark, self.path)
        if metadata is None:
            return TableMetadata(file_format, schema.toNullable().toDDL())
        if metadata.file_format != file_format:
            raise ValueError(
                f"{self.path} is stored as {metadata.file_format} and cannot take {file_format} files."
            )
        table_schema = StructType.fromDDL(metadata.columns)
        if file_format in ("csv", "zip") and schema.names != table_schema.names:
            raise ValueError(
                f"The columns of {self.path} cannot change, as it is stored as {file_format}."
            )
        new_fields = [
            field
            for field in schema.toNullable()
            if field.name not in table_schema.names
        ]
        return metadata._replace(
            columns=StructType([*table_schema, *new_fields]).toDDL()
        )

    def _names(self, folder: str = "") -> list[str]:
        return filesystem.list_names(self.spark, f"{self.path}/{folder}")

    def _existing(self, names: Iterable[str]) -> list[str]:
        return [
            name
            for name in names
            if filesystem.exists(self.spark, f"{self.path}/{name}")
        ]


@dataclass(frozen=True)
class Lake:
    """A data lake whose layers share one root folder."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> "Lake":
        """Return the lake at ``root``, or an empty one in a scratch folder if no root is given."""
        return cls(spark, root or create_scratch_folder(spark))

    def bronze(self, dataset: str) -> Table:
        """Return the bronze table holding a dataset as ingested."""
        return Table(self.spark, f"{self.root}/bronze/{dataset}")

    def silver(self, name: str) -> Table:
        """Return a silver table, derived from bronze."""
        return Table(self.spark, f"{self.root}/silver/{name}")

    def warehouse(self, name: str) -> Table:
        """Return a fact or dimension table for end users."""
        return Table(self.spark, f"{self.root}/warehouse/{name}")

    def audit(self, name: str) -> Table:
        """Return an audit log table, stored separately from the data layers."""
        return Table(self.spark, f"{self.root}/audit/{name}")
