"""Helpers for running the package's NumPy code in Spark tasks, on Arrow batches of bounded size."""

import ctypes
import io
import sys
import threading
import zipfile
from collections.abc import Callable, Iterator
from functools import lru_cache, wraps
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.types import StructType

from lendmart.llm.steps import unused_column_name
from lendmart.storage import files
from lendmart.storage.scratch import new_scratch_path

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 1 << 20

_IDLE_SECONDS = 4
_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_SHIPPED_CONTEXTS: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Ship the library as a zip via the shared scratch directory, so executors can import it without installing it."""
    if spark.sparkContext in _SHIPPED_CONTEXTS:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    path = files.qualify_path(spark, new_scratch_path(spark, "library") + ".zip")
    files.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _SHIPPED_CONTEXTS.add(spark.sparkContext)


def prepare_text_workers(spark: SparkSession) -> None:
    """Ship the library, and limit Arrow batches to about ``BATCH_BYTES`` unless the session already sets a size.

    Spark's default batches hold up to 64 MB. Each is copied several times off-heap and again in the Python worker,
    and those buffers are retained for later tasks. A text larger than the limit still arrives intact.
    """
    ship_library(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def release_freed_memory() -> None:
    """Release unused allocator memory to the OS, since this process is reused by later steps."""
    pa.default_memory_pool().release_unused()
    # NumPy and the tokenizers allocate through libc, which releasing Arrow's memory pool doesn't affect.
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def kept_while_used[Value](build: Callable[..., Value]) -> Callable[..., Value]:
    """Cache a function's last result across tasks, and evict it after a few idle seconds.

    Workers are reused, so anything one step cached permanently would reduce the memory available to all later steps.
    """
    cached_build, eviction_timer = lru_cache(maxsize=1)(build), None

    def evict() -> None:
        cached_build.cache_clear()
        release_freed_memory()

    @wraps(build)
    def wrapper(*args: object) -> Value:
        nonlocal eviction_timer
        if eviction_timer:
            eviction_timer.cancel()
        value = cached_build(*args)
        eviction_timer = threading.Timer(_IDLE_SECONDS, evict)
        eviction_timer.daemon = True
        eviction_timer.start()
        return value

    return wrapper


def text_or_empty(column: str = "text") -> Column:
    """Return the column as valid UTF-8: nulls become empty strings, and invalid bytes replacement characters."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def with_computed_columns(
    df: DataFrame,
    input_column: Column,
    compute: Callable[[pa.Array], list[pa.Array]],
    schema: str,
    slice_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add or replace the columns in ``schema`` using an Arrow UDF. Only ``input_column`` is sent to Python.

    ``compute`` receives complete, non-null strings or binaries, about ``slice_bytes`` at a time, and returns one array
    per column. Its memory usage therefore depends on the longest value, not on Spark's batch size.
    """
    prepare_text_workers(df.sparkSession)
    result_type = StructType.fromDDL(schema)
    field_names = result_type.fieldNames()

    @arrow_udf(result_type)
    def computed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in slice_by_bytes(batch, slice_bytes):
                yield pa.StructArray.from_arrays(compute(batch_slice), field_names)
        release_freed_memory()

    # Mark the UDF non-deterministic, or predicate pushdown would evaluate it again for a filter on the result.
    temp_column = unused_column_name(df)
    result_df = df.withColumn(temp_column, computed.asNondeterministic()(input_column))
    return result_df.withColumns(
        {name: col(temp_column)[name] for name in field_names}
    ).drop(temp_column)


def slice_by_bytes(values: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Split an array into consecutive slices, each smaller than ``max_bytes`` excluding its last value."""
    sizes = pc.binary_length(values).to_numpy().astype(np.int64) + 1
    _, starts = np.unique((np.cumsum(sizes) - sizes) // max_bytes, return_index=True)
    return (
        values[start:stop] for start, stop in pairwise([*starts.tolist(), len(values)])
    )
