"""Spark session setup, scoped configuration and parallelism helpers."""

import sys
import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 12
_MAX_CODEGEN_METHOD_BYTES = 2500
_MAX_COMPILED_METHOD_BYTES = 8000
_MAX_HASH_JOIN_PARTITION_SIZE = "64m"
_MAX_OPEN_FILES = 100

_defaults_lock = threading.Lock()
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` determines it."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.ui.enabled": "false",
    }
    builder = SparkSession.builder.appName("hashmark").config(
        map=defaults | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_setting(spark: SparkSession, key: str, value: str | int) -> Iterator[None]:
    """Temporarily set a Spark config value, unless the session already sets it explicitly.

    Contexts may overlap across threads. The setting is reference-counted and unset when the last context exits.
    """
    with _defaults_lock:
        is_managed = (
            _setting_ref_counts[spark, key] > 0 or spark.conf.get(key, None) is None
        )
        if is_managed:
            _setting_ref_counts[spark, key] += 1
            spark.conf.set(key, value)
    try:
        yield
    finally:
        if is_managed:
            with _defaults_lock:
                _setting_ref_counts[spark, key] -= 1
                if not _setting_ref_counts[spark, key]:
                    del _setting_ref_counts[spark, key]
                    spark.conf.unset(key)


def wide_rows(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark skips whole-stage codegen for stages with dozens of columns.

    Such a stage generates one large method that runs several times slower until it is JIT-compiled, and is
    barely faster afterwards.
    """
    return default_setting(
        spark, "spark.sql.codegen.hugeMethodLimit", _MAX_CODEGEN_METHOD_BYTES
    )


@contextmanager
def long_stages(spark: SparkSession) -> Iterator[None]:
    """Temporarily tune Spark for compute-heavy stages over very large inputs.

    Uses whole-stage codegen up to the JIT method size limit, and prefers a shuffled hash join to a sort-merge join
    when the lookup side's partitions are small at runtime.
    """
    with (
        default_setting(
            spark, "spark.sql.codegen.hugeMethodLimit", _MAX_COMPILED_METHOD_BYTES
        ),
        default_setting(
            spark,
            "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold",
            _MAX_HASH_JOIN_PARTITION_SIZE,
        ),
    ):
        yield


def unsorted_partition_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which tasks use concurrent output writers instead of sorting by the partition columns.

    That sort spills all rows of a large task to disk. Spark falls back to it when a task hits the open file limit.
    """
    return default_setting(
        spark, "spark.sql.maxConcurrentOutputFileWriters", _MAX_OPEN_FILES
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def use_all_cores(scan: DataFrame, *by: str) -> DataFrame:
    """Repartition a file scan before expensive per-row work, either evenly or on the ``by`` columns.

    A scan whose partition count already exceeds half the core count is returned unchanged, which avoids
    shuffling large inputs.
    """
    n_cores = scan.sparkSession.sparkContext.defaultParallelism
    if 2 * scan.rdd.getNumPartitions() > n_cores:
        return scan
    return scan.hint("rebalance", *by) if by else scan.repartition(n_cores)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def pickle_module_by_value(module_name: str) -> None:
    """Register a module for pickling by value, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
