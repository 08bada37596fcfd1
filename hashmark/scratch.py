"""Scratch space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from hashmark.session import wide_rows
from hashmark.sources import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

PlannerContext = Callable[[SparkSession], AbstractContextManager[None]]


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, setting it as Spark's checkpoint directory if none is set.

    Falls back to a temporary folder only in local mode.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="hashmark-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty subfolder of the shared folder that exists until the application ends."""
    return filesystem.make_temporary_folder(spark, get_shared_folder(spark))


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if provided, otherwise a new scratch folder."""
    return output_dir or create_scratch_folder(spark)


def _write_and_reload(
    rows: DataFrame, folder: str, planner_context: PlannerContext = wide_rows
) -> DataFrame:
    with planner_context(rows.sparkSession):
        rows.write.parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


def materialize(
    rows: DataFrame, planner_context: PlannerContext = wide_rows
) -> DataFrame:
    """Write ``rows`` to scratch storage as Parquet under the ``planner_context`` settings and read it back.

    This truncates lineage. The result survives executor loss and has size statistics for the optimizer.
    """
    return _write_and_reload(
        rows, create_scratch_folder(rows.sparkSession), planner_context
    )


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files on exit. Jobs that run indefinitely must use this variant."""
    with filesystem.temporary_folder(
        rows.sparkSession, get_shared_folder(rows.sparkSession)
    ) as folder:
        yield _write_and_reload(rows, folder)
