"""Build a globally ordered index of web captures with an external merge sort.

Each task sorts its captures into bounded runs, splits them at sampled range boundaries and writes them to shared
storage. One task per key range then merges that range's segments from all runs with a loser tree. The sort key ends
with the capture's archive and offset, so even a hot URL with a third of all captures is spread over many ranges.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.columns import ColumnOrName
from tallyworks.llm.arrays import run_offsets
from tallyworks.llm.tasks import (
    bounded_sample,
    map_batches,
    map_groups,
    store,
    store_with_count,
)
from tallyworks.operators.skew import null_safe_join
from tallyworks.session import get_rows_per_task, get_shuffle_partitions

Item = TypeVar("Item")

RUN_ROWS = 200_000

_SAMPLES_PER_RANGE = 32
_PAGE_ROWS = 1024
_URL_PATTERN = (
    r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?(?:www\d*\.)?"
    r"(?<host>[^/?#]*?)(?::80|:443|(?<port>:\d+))?(?:/(?<path>[^?#]*))?(?:\?(?<query>[^#]*))?(?:#.*)?\z"
)


def loser_tree_merge(runs: Sequence[Iterable[Item]]) -> Iterator[Item]:
    """Lazily merge sorted runs, using one comparison per tree level for each item (Knuth, section 5.4.1).

    Each internal node stores the run that lost the comparison at that node. After the winner is yielded, the next
    item from its run is compared only along the path from its leaf to the root.
    """
    iterators = list(map(iter, runs))
    heads = [next(iterator, None) for iterator in iterators]
    if not heads:
        return

    def has_smaller_head(run: int, other: int) -> bool:
        return heads[run] is not None and (
            heads[other] is None or heads[run] < heads[other]
        )

    n_runs = len(heads)
    losers = [0] * n_runs
    winners = [0] * n_runs + list(range(n_runs))
    for node in range(n_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (right, left) if has_smaller_head(right, left) else (left, right)
        )

    winner = winners[1]
    while heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = (winner + n_runs) // 2
        while node:
            if has_smaller_head(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2


def url_key(url: ColumnOrName) -> Column:
    """The sort-friendly form of a URL: ``https://www.Example.org/a?y=1&x=2#top`` gives ``org,example)/a?x=2&y=1``.

    Case, scheme, user, a leading ``www``, a default port, the order of parameters and the fragment make no
    difference. A null URL has the empty key.
    """
    host, port, path, query = (
        F.regexp_extract(F.lower(url), _URL_PATTERN, group) for group in range(1, 5)
    )
    reversed_host = F.array_join(F.reverse(F.split(host, r"\.")), ",")
    sorted_query = F.when(
        query != "", F.array_join(F.sort_array(F.split(query, "&")), "&")
    )
    return F.concat_ws(
        "?", F.concat(reversed_host, port, F.lit(")/"), path), sorted_query
    )


def _sort_key() -> Column:
    """Build a binary key that sorts by URL key, capture time, page id, archive and offset, with nulls first."""

    def to_sortable_hex(number: Column) -> Column:
        return F.lpad(F.hex(F.zeroifnull(number.bitwiseXOR(F.lit(-(2**63))))), 16, "0")

    key_parts = [
        "url_key",
        to_sortable_hex(F.unix_micros("captured_at")),
        to_sortable_hex(F.col("page_id")),
        "archive",
        to_sortable_hex(F.col("offset")),
    ]
    return F.concat_ws("\0", *key_parts).cast("binary")


def _build_sorted_runs(
    batches: Iterator[pa.RecordBatch], run_rows: int
) -> Iterator[pa.Table]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        for start in range(0, len(batch), run_rows):
            buffer.append(batch.slice(start, run_rows))
            if sum(map(len, buffer)) >= run_rows:
                yield pa.Table.from_batches(buffer).sort_by("sort_key")
                buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer).sort_by("sort_key")


def _serialise_segment(segment: pa.Table) -> bytes:
    """Serialise a segment as compressed Arrow pages, so the merge converts its keys to Python one page at a time."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, segment.schema, options=options) as writer:
        writer.write_table(segment, _PAGE_ROWS)
    return sink.getvalue().to_pybytes()


def _merge_segments(segments: pa.Table, first_capture_no: int) -> pa.Table:
    runs = [
        pa.ipc.open_stream(segment.as_buffer()).read_all()
        for segment in segments["segment"]
    ]
    offsets = accumulate(map(len, runs), initial=0)

    def iter_indexed_keys(run: pa.Table, offset: int) -> Iterator[tuple[bytes, int]]:
        keys = (key for page in run["sort_key"].chunks for key in page.to_pylist())
        return zip(keys, range(offset, offset + len(run)))

    order = np.fromiter(
        (
            index
            for _, index in loser_tree_merge(
                list(map(iter_indexed_keys, runs, offsets))
            )
        ),
        np.int64,
    )
    captures = pa.concat_tables(runs)["capture"].take(order)
    return pa.table(
        {"capture_no": first_capture_no + np.arange(len(order)), "capture": captures}
    )


def index_captures(records: DataFrame, run_rows: int = RUN_ROWS) -> DataFrame:
    """Add ``url_key`` and a zero-based ``capture_no``, ordered by URL key and time, to ``read_archives`` rows.

    Ties are broken by ``page_id``, ``archive`` and ``offset``, with nulls first; duplicate rows get consecutive
    numbers. The number of key ranges is capped at the larger of the shuffle partition and core counts, and only
    sampled keys and range sizes are collected to the driver. Empty input returns an empty index. Existing ``url_key``
    and ``capture_no`` columns are overwritten, and all other columns pass through.
    """
    spark = records.sparkSession
    keyed_records = records.drop("capture_no").withColumn("url_key", url_key("url"))
    captures = keyed_records.select(
        _sort_key().alias("sort_key"), F.struct("*").alias("capture")
    )
    captures, n_captures = store_with_count(captures, "captures")
    n_ranges = max(
        spark.sparkContext.defaultParallelism,
        min(get_shuffle_partitions(spark), n_captures // get_rows_per_task(spark)),
    )
    sample = bounded_sample(
        captures.select("sort_key"), "sort_key", n_ranges * _SAMPLES_PER_RANGE
    ).toArrow()
    sampled_keys = sorted(sample["sort_key"].to_pylist())
    range_bounds = spark.sparkContext.broadcast(
        sampled_keys[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]
    )

    def partition_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _build_sorted_runs(batches, run_rows):
            key_ranges = np.array(
                [
                    bisect_right(range_bounds.value, key)
                    for key in run["sort_key"].to_pylist()
                ]
            )
            offsets = run_offsets(key_ranges)
            payloads = [
                _serialise_segment(run[start:end])
                for start, end in zip(offsets, offsets[1:])
            ]
            yield pa.record_batch(
                {
                    "key_range": key_ranges[offsets[:-1]],
                    "n_rows": np.diff(offsets),
                    "segment": payloads,
                }
            )

    segments = store(
        map_batches(
            captures, partition_runs, "key_range bigint, n_rows bigint, segment binary"
        ),
        "capture-runs",
    )
    range_sizes = dict(sorted(segments.groupBy("key_range").sum("n_rows").collect()))
    range_offsets = dict(zip(range_sizes, accumulate(range_sizes.values(), initial=0)))

    def merge_range(group: pa.Table) -> pa.Table:
        return _merge_segments(group, range_offsets[group["key_range"][0].as_py()])

    schema = f"capture_no bigint, {captures.select('capture').schema.toDDL()}"
    return map_groups(segments, ["key_range"], merge_range, schema).select(
        "capture_no", "capture.*"
    )


def add_capture_versions(index: DataFrame) -> DataFrame:
    """Add each capture's one-based ``version_no`` and the total ``n_versions`` for its URL key.

    Captures with the same key are numbered consecutively, so subtracting the key's minimum ``capture_no`` avoids a
    window over all of them.
    """
    index = store(index.drop("version_no", "n_versions"), "capture-index")
    url_stats = index.groupBy("url_key").agg(
        F.min("capture_no").alias("version_no"), F.count("*").alias("n_versions")
    )
    return null_safe_join(index, url_stats, ["url_key"]).withColumn(
        "version_no", F.col("capture_no") - F.col("version_no") + 1
    )
