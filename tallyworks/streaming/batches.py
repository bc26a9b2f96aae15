"""Helpers for streaming a raw table and writing its micro-batches to an incremental table."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.tabulation import group_sum_numeric
from tallyworks.sources.results import ResultFolder
from tallyworks.sources.tables import SCHEMAS, get_table_path
from tallyworks.sources.updatable import UpdatableTable

FILES_PER_BATCH = 1000
# By default, Spark ignores new files modified more than a week before the latest file it has seen.
_MAX_FILE_AGE = "36500d"

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_query_start_lock = threading.Lock()


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, files_per_batch: int
) -> DataFrame:
    """Read a raw table as a file stream with its declared schema."""
    # The file source requires a directory or a glob; using a glob also matches single-file tables.
    path_glob = get_table_path(data_dir, "{" + table_name + "}")
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    )
    return reader.schema(SCHEMAS[table_name]).parquet(path_glob)


def deduplicate_stream(stream: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Emit each distinct combination of ``columns`` once, in the micro-batch where it first appears.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task, whereas partial aggregation
    combines them before the shuffle. A key is new if its minimum and maximum batch timestamps are equal.
    The batch timestamp is recorded in the offset log, so replays are deterministic.
    """
    timestamped = stream.withColumn("_batch_time", F.current_timestamp())
    flagged = timestamped.groupBy(*columns).agg(
        (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    )
    return flagged.filter("_is_new").drop("_is_new")


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply RocksDB defaults for unset session configs. A query retains the configs it started with."""
    unset_keys = [
        key for key in _ROCKSDB_STATE_CONF if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _ROCKSDB_STATE_CONF[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def process_available_batches(
    stream: DataFrame,
    checkpoint_location: str,
    process_batch: Callable[[DataFrame, int], object],
) -> None:
    """Call ``process_batch`` on each micro-batch available since the last checkpoint, with 1-based batch IDs."""
    writer = stream.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, batch_id: process_batch(batch_df, batch_id + 1)
    )
    with _query_start_lock, _use_rocksdb_state_store(stream.sparkSession):
        query = (
            writer.option("checkpointLocation", checkpoint_location)
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def accumulate_sums(
    stream: DataFrame,
    compute_increments: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    results: ResultFolder,
    table_name: str,
) -> DataFrame:
    """Add each available micro-batch's increments to the stored totals per ``keys`` and return the totals."""
    sum_by_key = partial(group_sum_numeric, keys=keys)
    totals = UpdatableTable(
        results.spark,
        results.claim(table_name),
        sum_by_key(compute_increments(stream)).schema,
        sum_by_key,
    )

    def add_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not totals.apply(compute_increments(batch_df), batch_id):
            # The batch is already committed, but it must still be evaluated to update the streaming state.
            batch_df.write.format("noop").mode("append").save()

    process_available_batches(
        stream, results.claim(f"{table_name}_progress"), add_batch
    )
    return totals.read()
