"""Run NumPy and Arrow code over text in size-bounded batches within Spark tasks."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SLICE_BYTES = 2 << 20


def iter_slices(values: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of about ``slice_bytes`` over texts or lists. Values are not split, so one may overrun the limit."""
    is_list = pa.types.is_list(values.type)
    lengths = (
        (pc.list_value_length if is_list else pc.binary_length)(values)
        .fill_null(0)
        .to_numpy()
    )
    slice_ids = (
        np.cumsum(lengths.astype(np.int64) * (4 if is_list else 1) + 16) // slice_bytes
    )
    for start, end in pairwise([*find_run_starts(slice_ids), len(values)]):
        yield slice(start, end)


def map_slices(
    kernel: Callable[..., pa.Array | list], return_type: str, *columns: Column | str
) -> Column:
    """Apply ``kernel`` to slices of ``columns`` in an Arrow UDF, returning a column of DDL type ``return_type``.

    The first column determines the slice boundaries. The UDF is marked non-deterministic only so that Spark evaluates
    it once, rather than again for every filter on its result.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch.flatten()
            for row_slice in iter_slices(arrays[0]):
                result = kernel(*(array[row_slice] for array in arrays))
                yield (
                    result.cast(arrow_type)
                    if isinstance(result, pa.Array)
                    else pa.array(result, arrow_type)
                )
        # Release pooled memory, as Spark may reuse this worker for a step that allocates outside Arrow.
        pa.default_memory_pool().release_unused()

    return F.arrow_udf(apply, spark_type).asNondeterministic()(F.struct(*columns))


class WorkerCache[Value]:
    """A value built lazily from broadcast ``arguments``, once per Python worker, and cached across tasks."""

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Value], *arguments: object
    ) -> None:
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Value:
        """Return this worker's cached value, building it on first access."""
        cache = self._shared.value
        if "value" not in cache:
            cache["value"] = self._build(*cache["arguments"])
        return cache["value"]


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the ``len(texts) + 1`` offsets that delimit them."""
    binary = texts.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build a struct array from one array per field."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)
