"""Shuffle small-integer columns as compressed messages; one Spark row per record would cost ten times as much.

A message holds the rows that one batch sends to one shard. Spark partitions and shuffles messages as ordinary rows.
At high shard counts a batch would have only a few rows per shard, so messages are instead addressed to spans (ranges
of shards) and routed through a multi-stage shuffle that merges the messages for each span and splits them further.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.arrays import Columns, run_offsets, sum_by_key
from tallyworks.llm.tasks import map_batches

MESSAGE_SCHEMA = "shard int, span int, kind tinyint, payload binary"
FAN_OUT = 1024

_ROWS_PER_CHUNK = 2**19
_MERGE_THRESHOLD_ROWS = 2**21


def pack_columns(columns: Columns) -> bytes:
    """Compress equal-length columns of 64-bit values. The first is delta-encoded, so it should be sorted ascending.

    Each byte plane of a column is compressed separately, and all-zero high-order planes are omitted.
    """
    columns = [np.diff(columns[0], prepend=0), *columns[1:]]
    unsigned_columns = [
        np.ascontiguousarray(column).view(np.uint64) for column in columns
    ]
    widths = [
        max(1, -(-int(values.max(initial=0)).bit_length() // 8))
        for values in unsigned_columns
    ]
    compressor = zstandard.ZstdCompressor(level=1).compressobj(
        sum(widths) * len(columns[0])
    )
    parts = [bytes([len(widths), *widths])]
    for values, width in zip(unsigned_columns, widths):
        for byte_index in range(width):
            parts.append(
                compressor.compress((values >> 8 * byte_index).astype(np.uint8))
            )
            parts.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*parts, compressor.flush()])


def unpack_columns(payload: bytes) -> list[np.ndarray]:
    """Decode a ``pack_columns`` payload into 64-bit integer columns."""
    widths = payload[1 : 1 + payload[0]]
    planes = iter(
        np.frombuffer(
            zstandard.decompress(payload[1 + len(widths) :]), np.uint8
        ).reshape(sum(widths), -1)
    )
    columns = []
    for width in widths:
        values = next(planes).astype(np.int64)
        for byte_index in range(1, width):
            values |= next(planes).astype(np.int64) << 8 * byte_index
        columns.append(values)
    return [np.cumsum(columns[0]), *columns[1:]]


def compute_shard_span(n_shards: int, fan_out: int) -> int:
    """Return the number of shards each message must cover so that a batch emits at most ``fan_out`` messages."""
    span = 1
    while span * fan_out < n_shards:
        span *= fan_out
    return span


def build_messages(
    shards: np.ndarray | int, kind: int, columns: Columns, span: int = 1
) -> pa.RecordBatch:
    """Build one message per destination range of ``span`` shards, preserving row order within each message."""
    shards = np.broadcast_to(shards, len(columns[0])).astype(np.int64)
    if span > 1:
        columns = [*columns, shards % span]
    sorted_keys = np.sort(shards // span * span << 32 | np.arange(len(shards)))
    shards = sorted_keys >> 32
    order = sorted_keys & 2**32 - 1
    bounds = run_offsets(shards)
    payloads = [
        pack_columns([column[order[start:end]] for column in columns])
        for start, end in zip(bounds, bounds[1:])
    ]
    return pa.record_batch(
        {
            "shard": shards[bounds[:-1]].astype(np.int32),
            "span": np.full(len(payloads), span, np.int32),
            "kind": np.full(len(payloads), kind, np.int8),
            "payload": pa.array(payloads, pa.binary()),
        }
    )


def shuffle_messages(messages: DataFrame, n_shards: int, fan_out: int) -> DataFrame:
    """Repartition messages by shard and sort each partition by shard and kind.

    Requires one shuffle for up to ``fan_out`` shards, plus one for each additional factor of ``fan_out``.
    """
    span = compute_shard_span(n_shards, fan_out)
    while span > 1:
        # Salt each span across as many tasks as it has shards. Salting by source partition keeps retries deterministic.
        salted = messages.withColumn(
            "relay", F.col("shard") + F.pmod(F.spark_partition_id(), "span")
        )
        ordered = salted.repartition("relay").sortWithinPartitions(
            "shard", "span", "kind"
        )
        messages = map_batches(
            ordered, partial(_forward_messages, fan_out), MESSAGE_SCHEMA
        )
        span = span // fan_out
    return messages.repartition("shard").sortWithinPartitions("shard", "kind")


def _drain_buffer(buffer: list[Columns]) -> list[np.ndarray]:
    """Concatenate the buffered rows into one set of columns, clearing ``buffer`` to avoid keeping two copies."""
    columns = list(map(np.concatenate, zip(*buffer)))
    buffer.clear()
    return columns


def _coalesce_messages(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, int, int, Columns]]:
    """Merge consecutive messages with the same header into size-bounded ``(shard, span, kind, columns)`` chunks."""
    rows = (row for batch in batches for row in zip(*batch.columns[:4]))
    for header, messages in groupby(
        rows, lambda row: [value.as_py() for value in row[:3]]
    ):
        buffer, n_rows = [], 0
        for *_, payload in messages:
            columns = unpack_columns(payload.as_py())
            if buffer and n_rows + len(columns[0]) > _ROWS_PER_CHUNK:
                yield *header, _drain_buffer(buffer)
                n_rows = 0
            buffer.append(columns)
            n_rows += len(columns[0])
        yield *header, _drain_buffer(buffer)


def _forward_messages(
    fan_out: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard, span, kind, columns in _coalesce_messages(batches):
        order = np.argsort(columns[0], kind="stable")
        columns = [column[order] for column in columns]
        shard_offsets = columns.pop() if span > 1 else 0
        yield build_messages(
            shard + shard_offsets, kind, columns, max(span // fan_out, 1)
        )


def read_shard_messages(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[tuple[int, Columns]]]]:
    """Yield each shard with an iterator over its ``(kind, columns)`` chunks, which are decoded lazily."""
    for shard, chunks in groupby(_coalesce_messages(batches), itemgetter(0)):
        yield shard, ((kind, columns) for _, _, kind, columns in chunks)


class SumByKeyAccumulator:
    """Incremental ``sum_by_key`` over ``(*keys, values)`` chunks, using memory proportional to the distinct keys.

    When ``n_accumulators`` instances are in use at once, the limit on unmerged rows is divided evenly among them.
    """

    def __init__(self, n_keys: int, n_accumulators: int = 1) -> None:
        self._held: list[Columns] = [[np.empty(0, np.int64)] * (n_keys + 1)]
        self._waiting = 0
        self._most_waiting = _MERGE_THRESHOLD_ROWS // n_accumulators

    def add(self, columns: Columns) -> None:
        """Buffer a chunk of rows, first merging the pending rows if they have reached the threshold."""
        if self._waiting >= max(self._most_waiting, len(self._held[0][0])):
            self._held, self._waiting = [self.finish()], 0
        self._held.append(columns)
        self._waiting += len(columns[0])

    def finish(self) -> tuple[np.ndarray, ...]:
        """Return the distinct keys and their sums, and clear the buffer."""
        return sum_by_key(*_drain_buffer(self._held))


def streaming_sum_by_key(
    chunks: Iterable[Columns], n_keys: int = 1
) -> tuple[np.ndarray, ...]:
    """Apply ``sum_by_key`` to a stream of ``(*keys, values)``, using memory proportional to the distinct keys."""
    accumulator = SumByKeyAccumulator(n_keys)
    for columns in chunks:
        accumulator.add(columns)
    return accumulator.finish()
