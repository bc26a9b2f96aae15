"""Detect and remove benchmark contamination in training documents using suffix arrays.

Each task builds a word-level suffix array for each shard of its documents in turn, and binary-searches it for every
suffix of every benchmark item. The benchmark is broadcast, so the corpus is never shuffled.

A word is a run of ASCII letters, ASCII digits and non-ASCII characters. Only A to Z are lowercased.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    run_offsets,
)
from tallyworks.llm.suffix_array import SuffixArray
from tallyworks.llm.tasks import (
    rebatch_by_bytes,
    map_batches,
    spread,
    store,
    make_text_udf,
    column_type_string,
)
from tallyworks.llm.words import NOT_ALPHANUMERIC, Words, split_words

WINDOW_WORDS = 10
BLOCK_BYTES = 4 * 2**20

BenchmarkBlock = tuple[pa.Array, Words]


class ShardMatcher:
    """Finds the longest exact match in one shard of texts for every suffix in a block of benchmark items."""

    def __init__(self, texts: pa.Array, items: Words) -> None:
        self.words = split_words(texts, NOT_ALPHANUMERIC)
        self.items = items
        # Terminate each text with a unique sentinel so that matches cannot cross text boundaries.
        sentinels = np.arange(len(texts))
        self.index = SuffixArray(
            np.insert(
                self.words.codes + len(sentinels), self.words.offsets[1:], sentinels
            )
        )
        self.text_starts = self.words.offsets[:-1] + sentinels

        symbols = (
            pc.add(pc.index_in(items.vocabulary, self.words.vocabulary), len(sentinels))
            .fill_null(-1)
            .to_numpy()
        )
        self.query = symbols[items.codes]
        self.item_of = lengths_to_row_indices(items.counts)
        starts = np.flatnonzero(self.query >= 0)
        self.matched = np.zeros(len(self.query), np.int64)
        suffix_lengths = items.offsets[self.item_of[starts] + 1] - starts
        self.matched[starts] = self.index.longest_matches(
            self.query, starts, suffix_lengths
        )

    def _locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each shard position to a text index and a word offset within that text."""
        text_idx = np.searchsorted(self.text_starts, positions, "right") - 1
        return text_idx, positions - self.text_starts[text_idx]

    def longest(self) -> tuple[np.ndarray, ...]:
        """Return each matched item's first longest match as (item, length, item offset, text, text offset) arrays."""
        order = np.lexsort((-self.matched, self.item_of))
        best = order[run_offsets(self.item_of)[:-1]]
        best = best[self.matched[best] > 0]
        suffix_ranges = zip(
            *self.index.occurrences(self.query, best, self.matched[best])
        )
        first_positions = np.array(
            [self.index.order[low:high].min() for low, high in suffix_ranges], np.int64
        )
        item_idx = self.item_of[best]
        return (
            item_idx,
            self.matched[best],
            best - self.items.offsets[item_idx],
            *self._locate(first_positions),
        )

    def hits(self, window: int, item_ids: pa.Array) -> pa.StructArray:
        """Return each text's word count, the word spans covered by matching windows, and the matched item ids."""
        min_lengths = np.minimum(self.items.counts, window)[self.item_of]
        starts = np.flatnonzero(self.matched >= min_lengths)
        low, high = self.index.occurrences(self.query, starts, min_lengths[starts])
        item_idx, lengths, low, high = np.unique(
            [self.item_of[starts], min_lengths[starts], low, high], axis=1
        )

        # An item's distinct windows occur at distinct positions, so looping over items bounds memory by the shard size.
        match_ends = np.zeros(len(self.index.symbols), np.int64)
        text_item_pairs = [np.empty((2, 0), np.int64)]
        bounds = run_offsets(item_idx)
        for start, end in zip(bounds, bounds[1:]):
            positions = self.index.order[
                concat_ranges(low[start:end], high[start:end] - low[start:end])
            ]
            match_ends[positions] = np.maximum(
                match_ends[positions], positions + lengths[start]
            )
            text_idx = np.unique(self._locate(positions)[0])
            text_item_pairs.append(
                np.stack([text_idx, np.full_like(text_idx, item_idx[start])])
            )
        hit_texts, hit_items = np.unique(np.hstack(text_item_pairs), axis=1)

        covered = np.maximum.accumulate(match_ends) > np.arange(len(match_ends))
        text_idx, span_bounds = self._locate(
            np.flatnonzero(np.diff(covered, prepend=False))
        )
        spans = pa.StructArray.from_arrays(
            [span_bounds[::2], span_bounds[1::2]], ["start", "end"]
        )
        columns = [
            self.words.counts,
            self._by_text(spans, text_idx[::2]),
            self._by_text(item_ids.take(hit_items), hit_texts),
        ]
        return pa.StructArray.from_arrays(columns, ["n_words", "spans", "item_ids"])

    def _by_text(self, values: pa.Array, text_idx: np.ndarray) -> pa.ListArray:
        return to_list_array(
            values,
            lengths_to_offsets(np.bincount(text_idx, minlength=len(self.text_starts))),
        )


def _broadcast_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[Broadcast[BenchmarkBlock]]:
    """Measure the benchmark, then lazily collect and broadcast it in one or more blocks of about ``block_bytes``."""
    items = benchmark.select("item_id", "text").distinct()
    total_bytes = (
        items.agg(F.sum(F.zeroifnull(F.octet_length("text")) + 8)).first()[0] or 1
    )
    n_blocks = -(-total_bytes // block_bytes)
    for block_idx in range(n_blocks):
        block = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), n_blocks) == block_idx
        ).toArrow()
        payload = block["item_id"].combine_chunks(), split_words(
            block["text"], NOT_ALPHANUMERIC
        )
        yield benchmark.sparkSession.sparkContext.broadcast(payload)


def longest_matches(
    docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return each item's longest exact match in any document, as a measure of benchmark leakage.

    The columns are ``item_id``, ``n_words``, ``item_start``, ``doc_id`` and ``doc_start``; starts are zero-based word
    offsets. Ties are broken by the earliest start in the item, then the smallest ``doc_id`` (nulls first), then the
    earliest start in the document. Items that share no word with the corpus are omitted.
    """

    def match_batches(
        block: Broadcast[BenchmarkBlock], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        item_ids, items = block.value
        for batch in rebatch_by_bytes(batches, "text"):
            shard = batch.sort_by("doc_id", null_placement="at_start")
            item_idx, lengths, item_start, text_idx, doc_start = ShardMatcher(
                shard["text"], items
            ).longest()
            columns = [
                item_ids.take(item_idx),
                lengths,
                item_start,
                shard["doc_id"].take(text_idx),
                doc_start,
            ]
            yield pa.record_batch(columns, column_names)

    column_names = ["item_id", "n_words", "item_start", "doc_id", "doc_start"]
    column_types = [
        column_type_string(benchmark, "item_id"),
        "bigint",
        "bigint",
        column_type_string(docs, "doc_id"),
        "bigint",
    ]
    schema = ", ".join(map(" ".join, zip(column_names, column_types)))

    def select_longest(matches: DataFrame) -> DataFrame:
        best = matches.groupBy("item_id").agg(
            F.min(F.struct(-F.col("n_words"), *column_names[1:])).alias("best")
        )
        return best.select("item_id", "best.*").select(*column_names)

    texts = spread(docs).select("doc_id", "text")
    block_matches = (
        map_batches(texts, partial(match_batches, block), schema)
        for block in _broadcast_benchmark_blocks(benchmark, block_bytes)
    )
    return select_longest(
        reduce(
            DataFrame.union,
            (store(select_longest(df), "longest-matches") for df in block_matches),
        )
    )


def _with_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window: int, block_bytes: int
) -> DataFrame:
    """Return each row as a ``doc`` struct with its ``n_words``, ordered match ``spans`` and sorted ``item_ids``."""

    def match_block(block: Broadcast[BenchmarkBlock]) -> Column:
        def match_texts(texts: pa.Array) -> pa.Array:
            item_ids, items = block.value
            return ShardMatcher(texts, items).hits(window, item_ids)

        array_fields = f"spans: array<struct<start: bigint, end: bigint>>, item_ids: array<{column_type_string(benchmark, 'item_id')}>"
        return make_text_udf(
            docs.sparkSession, match_texts, f"struct<n_words: bigint, {array_fields}>"
        )("text")

    docs, text_key = spread(docs), F.sha2("text", 256).alias("text_key")
    blocks = _broadcast_benchmark_blocks(benchmark, block_bytes)
    matches = docs.select(
        F.struct("*").alias("doc"), text_key, match_block(next(blocks)).alias("hits")
    )
    spans, item_ids = F.col("hits.spans"), F.col("hits.item_ids")

    # Each additional block requires another scan, from which only the matching texts are kept.
    block_matches = (
        docs.select(text_key, match_block(block).alias("more")).filter(
            F.size("more.spans") > 0
        )
        for block in blocks
    )
    if stored_matches := [
        store(df.distinct(), "benchmark-hits") for df in block_matches
    ]:
        extra_matches = (
            reduce(DataFrame.union, stored_matches)
            .groupBy("text_key")
            .agg(F.collect_list("more").alias("more"))
        )
        matches = matches.join(
            store(extra_matches, "benchmark-hits"), "text_key", "left"
        )
        spans = F.sort_array(
            F.concat(spans, F.ifnull(F.flatten("more.spans"), F.array()))
        )
        item_ids = F.concat(item_ids, F.ifnull(F.flatten("more.item_ids"), F.array()))
    item_ids = F.sort_array(F.array_distinct(F.array_compact(item_ids)))
    return matches.select(
        "doc", "hits.n_words", spans.alias("spans"), item_ids.alias("item_ids")
    )


def _count_covered_words(spans: Column) -> Column:
    def merge_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc[1], span["end"])
        return F.array(acc[0] + max_end - F.greatest(acc[1], span["start"]), max_end)

    return F.aggregate(spans, F.lit([0, 0]).cast("array<bigint>"), merge_span)[0]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit`` (contaminated word count), ``spans`` and ``item_ids`` per document.

    A word is contaminated if it is part of a match of ``window`` consecutive item words, or of a whole shorter item.
    Spans are zero-based, end-exclusive word offsets; they can overlap if the benchmark is split into several blocks.

    Null or empty documents and items have no words, and long ones are not truncated. Every document row produces one
    output row, even if its id is null or duplicated. Duplicate item ids are listed once; items with a null id still
    match but are not listed. An empty benchmark matches nothing. Other columns are ignored.
    """
    matches = _with_benchmark_matches(
        docs.select("doc_id", "text"), benchmark, window, block_bytes
    )
    return matches.select(
        "doc.doc_id",
        "n_words",
        _count_covered_words(F.col("spans")).alias("n_hit"),
        "spans",
        "item_ids",
    )


def remove_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows of ``docs`` in which ``find_contamination`` finds no match, preserving all columns."""
    return (
        _with_benchmark_matches(docs, benchmark, window, block_bytes)
        .filter(F.size("spans") == 0)
        .select("doc.*")
    )
