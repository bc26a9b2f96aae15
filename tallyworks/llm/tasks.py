"""Helpers for running Arrow and NumPy code in Spark tasks and materializing results in the shared directory."""

from __future__ import annotations

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from importlib import resources
from importlib.resources.abc import Traversable
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyworks.sources.files import write_bytes
from tallyworks.workspace import new_run_dir

# Bytes of text a task processes per batch. Intermediate arrays use a few dozen times as much memory.
BATCH_BYTES = 2 * 2**20

_MIN_BYTES_PER_CORE = 2**19
_MAX_BYTES_PER_CORE = 16 * 2**20
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_active_conf_overrides: weakref.WeakKeyDictionary[
    SparkSession, dict[str, list[str]]
] = weakref.WeakKeyDictionary()
_conf_overrides_lock = threading.Lock()


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def ship_library(spark: SparkSession) -> None:
    """Add this library to the executors' Python path, once per application, so it need not be installed there."""
    if spark.sparkContext in _shipped_contexts:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_source_files(
            resources.files("tallyworks"), "tallyworks"
        ):
            archive.writestr(name, source)
    path = f"{new_run_dir(spark, 'library')}.zip"
    write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _shipped_contexts.add(spark.sparkContext)


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def map_batches(
    df: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Ship this library to the executors and apply ``function`` with ``mapInArrow``."""
    ship_library(df.sparkSession)
    return df.mapInArrow(function, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Ship this library and apply ``function`` per group with ``applyInArrow``. The caller must bound group sizes."""

    def apply(group: pa.Table) -> pa.Table:
        return function(group).cast(output_schema)

    output_schema = arrow_schema(schema)
    ship_library(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(apply, schema)


def make_text_udf(
    spark: SparkSession, function: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF of ``return_type`` that passes texts to ``function`` in batches of similar byte size."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(texts[row_slice]) for row_slice in slice_by_bytes(texts)]
        )

    ship_library(spark)
    return F.arrow_udf(apply, return_type)


def slice_by_bytes(values: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of strings or binaries of at most ``max_bytes``; a larger value gets its own slice."""
    end_offsets = np.cumsum(
        pc.binary_length(values).fill_null(0).to_numpy(), dtype=np.int64
    )
    start = 0
    while start < len(end_offsets):
        start_offset = end_offsets[start - 1] if start else 0
        stop = max(
            start + 1,
            int(np.searchsorted(end_offsets, start_offset + max_bytes, "right")),
        )
        yield slice(start, stop)
        start = stop


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split Spark's batches, which are sized by row count, by the byte size of ``column``."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch[column], max_bytes):
            yield batch[row_slice]


def column_type_string(df: DataFrame, column: str) -> str:
    """Return a column's data type as a DDL string."""
    return df.select(column).dtypes[0][1]


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small input with few files across the cores, since each Parquet row group is read by one task.

    Other inputs are returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if not 0 < len(df.inputFiles()) < cores:
        return df
    size_bytes = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    n_partitions = min(cores, size_bytes // _MIN_BYTES_PER_CORE)
    return (
        df.repartition(n_partitions)
        if n_partitions > 1 and size_bytes <= cores * _MAX_BYTES_PER_CORE
        else df
    )


def hash_to_unit_interval(key: str) -> Column:
    """Hash ``key`` to a deterministic pseudorandom number between 0 and 1."""
    return F.xxhash64(key) / 2.0**64 + 0.5


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows with the smallest hash of ``key``, independent of partitioning.

    The table is prefiltered to about twice that size, so the final step does not receive ``max_rows`` from every task.
    """
    key_hash = hash_to_unit_interval(key)
    return (
        df.where(key_hash <= (2 * max_rows + 100) / max(df.count(), 1))
        .orderBy(key_hash, *df.columns)
        .limit(max_rows)
    )


@contextmanager
def _override_conf(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Override a Spark setting with ``value`` while any thread is in this context, then restore the original value."""
    with _conf_overrides_lock:
        previous_values = _active_conf_overrides.setdefault(spark, {}).setdefault(
            setting, []
        )
        previous_values.append(spark.conf.get(setting))
        spark.conf.set(setting, value)
    try:
        yield
    finally:
        with _conf_overrides_lock:
            spark.conf.set(setting, previous_values.pop())


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as a Parquet table in the shared directory and read it back.

    Unlike a checkpoint, the table supports column pruning and gives Spark accurate size statistics for planning
    broadcast joins. Shuffle file cleanup is enabled for the write, as the upstream shuffles are not needed again.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    with _override_conf(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
        df.write.option("parquet.block.size", 32 * 2**20).parquet(
            path, compression="zstd"
        )
    return spark.read.schema(df.schema).parquet(path)


def store_batched(df: DataFrame, label: str, batch_bytes: int) -> DataFrame:
    """Materialize ``df`` with ``store``, limiting Arrow batches for upstream Python UDFs to about ``batch_bytes``.

    With large rows, a batch is otherwise most of a task's input, held in both Python and JVM off-heap memory.
    """
    with _override_conf(df.sparkSession, _ARROW_BYTES_SETTING, str(batch_bytes)):
        return store(df, label)


def store_with_metric(
    df: DataFrame, label: str, metric: Column
) -> tuple[DataFrame, Any]:
    """Materialize ``df`` with ``store`` and evaluate the global aggregate ``metric`` in the same pass."""
    observation = Observation()
    stored = store(df.observe(observation, metric.alias("value")), label)
    return stored, observation.get["value"]


def store_with_count(df: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Materialize ``df`` with ``store`` and count its rows in the same pass."""
    return store_with_metric(df, label, F.count("*"))
