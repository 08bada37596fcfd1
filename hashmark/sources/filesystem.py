"""Directory and small text file utilities for any file system that Spark supports.

Only "not found" errors are treated as a missing path. All other storage errors propagate, because a loader
that mistook an outage for a missing season would reload that season.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow.fs
from py4j.java_gateway import JavaObject, is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _is_not_found(spark: SparkSession, error: Py4JJavaError) -> bool:
    return is_instance_of(
        spark.sparkContext._gateway,
        error.java_exception,
        "java.io.FileNotFoundException",
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names directly under ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    try:
        return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))
    except Py4JJavaError as error:
        if _is_not_found(spark, error):
            return []
        raise


def require_empty_folder(spark: SparkSession, folder: str) -> None:
    """Raise ``FileExistsError`` if ``folder`` exists and is not empty."""
    if list_names(spark, folder):
        raise FileExistsError(f"{folder} is in use; choose a new folder.")


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small UTF-8 file, or ``None`` if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    try:
        stream = fs.open(hadoop_path)
    except Py4JJavaError as error:
        if _is_not_found(spark, error):
            return None
        raise
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    temp_path = hadoop_path.suffix(".pending")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"Could not create {path}")


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named directory under ``parent`` that is deleted when the application exits."""
    temp_dir = f"{parent}/hashmark-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return temp_dir


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named directory under ``parent`` and delete it when the context exits."""
    temp_dir = make_temporary_folder(spark, parent)
    try:
        yield temp_dir
    finally:
        fs, hadoop_path = _resolve_hadoop_path(spark, temp_dir)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` with its scheme and authority, so it resolves identically on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def resolve_arrow_path(qualified_path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve ``qualified_path`` to a PyArrow file system and path for use on executors."""
    scheme, _, rest = qualified_path.partition(":")
    return pyarrow.fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or directory to ``new_path``, which must not already exist."""
    (fs, source), (_, target) = _resolve_hadoop_path(spark, path), _resolve_hadoop_path(
        spark, new_path
    )
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"Could not rename {path} to {new_path}")


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
