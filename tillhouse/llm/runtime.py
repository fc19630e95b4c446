"""Utilities for running this package's batch functions as Arrow UDFs in Spark."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tillhouse.sources.shipping import ship_library

WORKER_SETTINGS = {
    # Processing a batch uses tens of times its size in memory, so keep batches far below Spark's default.
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    # A batch or block takes seconds. Kill a worker that is idle for this long so that its task is retried.
    "spark.sql.execution.pyspark.udf.idleTimeoutSeconds": "120",
    "spark.sql.execution.pyspark.udf.killOnIdleTimeout": "true",
}


def configure_session(spark: SparkSession) -> None:
    """Ship the library to the executors and apply any `WORKER_SETTINGS` not already set on the session."""
    for name, value in WORKER_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    ship_library(spark)


def batch_udf(
    spark: SparkSession,
    function: Callable[..., pa.Array],
    result_type: str | pa.DataType,
) -> Callable[..., Column]:
    """Create an Arrow UDF from a function that maps Arrow arrays to one array of the same length."""
    configure_session(spark)

    def on_batch(*arrays: pa.Array) -> pa.Array:
        # Arrow's default allocator retains freed memory, making it unavailable to NumPy.
        pa.set_memory_pool(pa.system_memory_pool())
        result = function(*arrays)
        pa.system_memory_pool().release_unused()
        return result

    return F.arrow_udf(
        on_batch,
        result_type if isinstance(result_type, str) else from_arrow_type(result_type),
    )


def iter_matching_texts(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    """Iterate over (index, text) pairs matching `pattern`. Filters in Arrow, so only matches become Python strings."""
    indices = np.flatnonzero(pc.match_substring_regex(texts, pattern))
    return zip(indices.tolist(), texts.take(indices).to_pylist())


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.record_batch(fields).to_struct_array()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split `values` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its run."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def to_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and element offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying the bytes. Inverse of `to_byte_buffers`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
