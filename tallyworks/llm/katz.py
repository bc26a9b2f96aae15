"""A trigram language model with Katz backoff, trained on a full corpus and stored in a partitioned table.

For scoring, trigrams are co-located with all bigrams they can back off to, so a single task computes a shard's backoff
weights and each token's backoff recursion, and each token is shuffled only once. The shard key is the token's
preceding word. To avoid skew, a frequent word is salted with the word before it, and a frequent word pair is
replicated across several shards.

Sorting and estimation need several times the memory of their input, so each task processes its shard in sections.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.arrays import (
    Columns,
    to_binary_array,
    find_sorted,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    composite_sort_keys,
    row_sums,
    run_offsets,
    splitmix64,
    sum_by_key,
)
from tallyworks.llm.backoff import (
    MAX_DISCOUNTED_COUNT,
    BackoffLevel,
    UnigramModel,
    apply_discounts,
    good_turing_discounts,
    pack_index_columns,
)
from tallyworks.llm.lexicon import (
    BEGIN_SYMBOL,
    MAX_SHORT_SYMBOLS,
    Lexicon,
    SymbolTable,
    TokenizedTexts,
    build_lexicon,
)
from tallyworks.llm.parcels import (
    FAN_OUT,
    MESSAGE_SCHEMA,
    SumByKeyAccumulator,
    shuffle_messages,
    build_messages,
    read_shard_messages,
    streaming_sum_by_key,
    compute_shard_span,
)
from tallyworks.llm.tasks import (
    BATCH_BYTES,
    rebatch_by_bytes,
    map_batches,
    spread,
    store_batched,
    column_type_string,
)

# Message kinds, ordered so that a shard's count tables sort before the tokens scored against them.
_BIGRAMS, _TRIGRAMS, _TRIGRAM_CONTEXTS, _TOKENS, _SCORES = range(5)
_HOT_PAIRS, _BIGRAM_FREQUENCIES, _TRIGRAM_FREQUENCIES = range(5, 8)
# Log probabilities are summed as fixed-point integers in this unit, so scores do not depend on summation order.
_LOG_UNIT = -(2.0**-32)
_ROUTED_BATCH_BYTES = 2 * BATCH_BYTES
# Just under two routed batches, so that splitting an Arrow batch leaves no small remainder.
_ARROW_BATCH_BYTES = 2 * _ROUTED_BATCH_BYTES - 2**18
_ROUTED_ROWS = 2**19
_ROUTING_CHUNK_ROWS = 4096
_SECTIONS_PER_SHARD = 16
_SYMBOL_DTYPE = np.dtype("<u4")
# Placeholder in an encoded text for the next entry in its list of rare words.
_RARE_SYMBOL = np.iinfo(_SYMBOL_DTYPE).max
_ENCODED_SCHEMA = (
    "n_tokens bigint, log_counts double, symbols binary, rare array<bigint>"
)

Discounts = dict[int, np.ndarray]


class KatzConfig(NamedTuple):
    """Training and scoring settings. Only ``min_trigram_count`` affects the model; the rest tune execution."""

    min_trigram_count: int = 1
    n_symbols: int = MAX_SHORT_SYMBOLS
    shard_tokens: int = 2**21
    fan_out: int = FAN_OUT
    scoring_passes: int = 3


class ShardLayout(NamedTuple):
    """Partitioning scheme over ``n_shards`` shards. ``hot_pairs`` has at most two entries per shard.

    When work is split into ``n_passes`` passes, each shard is processed in exactly one of them.
    """

    settings: KatzConfig
    symbols: Broadcast[SymbolTable]
    n_shards: int
    hot_pairs: np.ndarray = np.empty(0, np.int64)
    hot_pair_counts: np.ndarray = np.empty(0, np.int64)
    n_passes: int = 1
    this_pass: int = 0

    def send(self, shards: np.ndarray, kind: int, columns: Columns) -> pa.RecordBatch:
        """Pack rows into messages for their shards, skipping shards outside the current pass. Runs inside a task."""
        if self.n_passes > 1:
            shards, *columns = _rows(
                [shards, *columns],
                np.flatnonzero(shards % self.n_passes == self.this_pass),
            )
        return build_messages(
            shards,
            kind,
            columns,
            compute_shard_span(self.n_shards, self.settings.fan_out),
        )

    def at_shards(
        self,
        messages_df: DataFrame,
        func: Callable[..., Iterator[pa.RecordBatch]],
        schema: str = MESSAGE_SCHEMA,
    ) -> DataFrame:
        """Shuffle messages to their shards and call ``func`` with this layout and the shuffled batches."""
        return map_batches(
            shuffle_messages(messages_df, self.n_shards, self.settings.fan_out),
            partial(func, self),
            schema,
        )

    def shards_needed(self, counts: np.ndarray) -> np.ndarray:
        """Return the number of shards to distribute each key over, given its occurrence count."""
        return np.minimum(2 * counts // self.settings.shard_tokens + 1, self.n_shards)

    def word_copies(self, symbols: np.ndarray) -> np.ndarray:
        """Return the replication factor of the bigrams that start with each symbol."""
        return self.shards_needed(self.symbols.value.common_counts(symbols))

    def word_shards(self, symbols: np.ndarray, salt: np.ndarray) -> np.ndarray:
        """Return the shard of each symbol's replica selected by ``salt``, which can be any integer."""
        return (
            _hash_values(symbols) + salt % self.word_copies(symbols)
        ) % self.n_shards

    def pair_copies(self, pairs: Columns) -> np.ndarray:
        """Return the replication factor of the trigrams that start with each pair, capped at its second word's."""
        n_replicas = np.ones(len(pairs[0]), np.int64)
        if len(self.hot_pairs):
            hot_rows, positions = find_sorted(self.hot_pairs, _hash_pairs(pairs))
            n_replicas[hot_rows] = np.minimum(
                self.shards_needed(self.hot_pair_counts[positions]),
                self.word_copies(pairs[1][hot_rows]),
            )
        return n_replicas

    def pair_shards(self, pairs: Columns, salt: np.ndarray) -> np.ndarray:
        """Return the shard of each pair's replica selected by ``salt``, always one of its second word's shards."""
        return self.word_shards(
            pairs[1], _hash_pairs(pairs) + salt % self.pair_copies(pairs)
        )


class KatzModel(NamedTuple):
    """A trained model. ``table`` holds n-gram counts by shard and order, and is stored in the shared directory."""

    lexicon: Lexicon
    layout: ShardLayout
    discounts: Discounts
    table: DataFrame


def _hash_values(values: np.ndarray) -> np.ndarray:
    return (splitmix64(values) >> 33).view(np.int64)


def _hash_pairs(pairs: Columns) -> np.ndarray:
    """Hash symbol pairs. Collisions are acceptable because the hashes are only used for shard assignment."""
    return (splitmix64(pairs[0] * 0x2545F4914F6CDD1D + pairs[1]) >> 2).view(np.int64)


def _rows(columns: Columns, indexer: np.ndarray | slice) -> list[np.ndarray]:
    return [column[indexer] for column in columns]


def _split_into_sections(keys: np.ndarray) -> list[np.ndarray]:
    """Return the row indices of each shard section, in input order. Rows with equal ``keys`` share a section."""
    sections = keys.astype(np.uint8) % _SECTIONS_PER_SHARD
    return np.split(
        np.argsort(sections, kind="stable"),
        np.cumsum(np.bincount(sections, minlength=_SECTIONS_PER_SHARD))[:-1],
    )


def _extract_trigrams(symbols: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Return the trigram ending at each token as three columns, left-padding each text with ``BEGIN_SYMBOL``."""
    trigrams = [symbols]
    for _ in range(2):
        trigrams.insert(0, np.roll(trigrams[0], 1))
        trigrams[0][offsets[:-1]] = BEGIN_SYMBOL
    return trigrams


def _count_batch_trigrams(
    layout: ShardLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count trigrams per batch and partition them by their last two symbols, so each shard can also count bigrams.

    Trigrams ending in a rare word are partitioned by that word alone, so the shard can also count the word. The first
    word is emitted as the last key column, which keeps trigrams ending in the same bigram adjacent.
    """
    symbol_table = layout.symbols.value
    for batch in rebatch_by_bytes(batches, "text", _ROUTED_BATCH_BYTES):
        tokens = TokenizedTexts.of(batch["text"])
        first, middle, last = _extract_trigrams(
            symbol_table.lookup(tokens.words)[0][tokens.codes], tokens.offsets
        )
        middle, last, first, counts = sum_by_key(
            middle, last, first, np.ones(len(last), np.int8)
        )
        shards = (
            _hash_pairs(
                [np.where(symbol_table.are_rare(last), BEGIN_SYMBOL, middle), last]
            )
            % layout.n_shards
        )
        yield layout.send(shards, _TRIGRAMS, [middle, last, first, counts])


def _sum_rare_word_counts(
    words: np.ndarray, counts: np.ndarray, symbol_table: SymbolTable
) -> np.ndarray:
    """Return, for each row, the sum of ``counts`` for its word if that word is rare, and zero otherwise."""
    is_rare = symbol_table.are_rare(words)
    result = np.zeros(len(words), np.int64)
    distinct_words, totals = sum_by_key(words[is_rare], counts[is_rare])
    result[is_rare] = totals[np.searchsorted(distinct_words, words[is_rare])]
    return result


def _aggregate_shard_counts(
    layout: ShardLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute each shard's corpus-wide n-gram counts, counts-of-counts for low counts, and hot pairs."""
    symbol_table = layout.symbols.value

    def accumulate_by_section(chunks: Iterator[Columns]) -> list[SumByKeyAccumulator]:
        """Sum counts by section. As with shards, trigrams ending in the same bigram or rare word are co-located."""
        accumulators = [
            SumByKeyAccumulator(3, _SECTIONS_PER_SHARD)
            for _ in range(_SECTIONS_PER_SHARD)
        ]
        for columns in chunks:
            middle, last = columns[:2]
            for accumulator, rows in zip(
                accumulators,
                _split_into_sections(
                    np.where(symbol_table.are_rare(last), last, middle)
                ),
            ):
                accumulator.add(_rows(columns, rows))
        return accumulators

    def emit_section_counts(
        shard: int, accumulator: SumByKeyAccumulator
    ) -> Iterator[pa.RecordBatch]:
        *trigrams, counts = accumulator.finish()
        offsets = run_offsets(composite_sort_keys(trigrams[:2]))
        bigrams = _rows(trigrams[:2], offsets[:-1])
        bigram_counts = row_sums(counts, offsets)
        word_counts = _sum_rare_word_counts(bigrams[1], bigram_counts, symbol_table)
        # The first token of a text contributes a bigram but no trigram.
        counts = counts * (trigrams[0] != BEGIN_SYMBOL)
        meets_min_count = counts >= layout.settings.min_trigram_count
        is_hot = layout.shards_needed(bigram_counts) > 1
        yield build_messages(shard, _BIGRAMS, [*bigrams, bigram_counts, word_counts])
        yield build_messages(
            shard, _TRIGRAMS, _rows([*trigrams, counts], meets_min_count)
        )
        yield build_messages(
            shard,
            _HOT_PAIRS,
            [_hash_pairs(_rows(bigrams, is_hot)), bigram_counts[is_hot]],
        )
        for kind, values in (
            (_BIGRAM_FREQUENCIES, bigram_counts),
            (_TRIGRAM_FREQUENCIES, counts),
        ):
            frequencies = np.bincount(values[values <= MAX_DISCOUNTED_COUNT + 1])
            yield build_messages(
                shard, kind, [np.arange(len(frequencies)), frequencies]
            )

    for shard, messages in read_shard_messages(batches):
        section_batches = [
            list(emit_section_counts(shard, accumulator))
            for accumulator in accumulate_by_section(columns for _, columns in messages)
        ]
        # Store messages of the same kind contiguously so that they are read back in full-size chunks.
        yield from map(pa.concat_batches, zip(*section_batches))


def _collect_count_summaries(
    counts_df: DataFrame,
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Sum hot pair counts and bigram/trigram counts-of-counts across shards; return sorted keys and values by kind."""

    def unpack_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for kind, (keys, values) in (
            chunk for _, messages in read_shard_messages(batches) for chunk in messages
        ):
            yield pa.record_batch(
                {"kind": np.full(len(keys), kind), "key": keys, "value": values}
            )

    summary_kinds = [_HOT_PAIRS, _BIGRAM_FREQUENCIES, _TRIGRAM_FREQUENCIES]
    summaries_df = map_batches(
        counts_df.filter(F.col("kind").isin(summary_kinds)),
        unpack_messages,
        "kind bigint, key bigint, value bigint",
    )
    totals = summaries_df.groupBy("kind", "key").sum("value").toArrow().sort_by("key")
    kinds, keys, values = (column.to_numpy() for column in totals.columns)
    return {
        kind: (keys[kinds == kind], values[kinds == kind]) for kind in summary_kinds
    }


def _replicate_rows(
    n_replicas: np.ndarray, keys: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row index and replica ID of every replica, in bounded chunks sorted by ascending ``keys``."""
    sort_order = np.argsort(keys, kind="stable")
    offsets = run_offsets(
        lengths_to_offsets(n_replicas[sort_order])[:-1] // _ROUTED_ROWS
    )
    for rows in np.split(sort_order, offsets[1:-1]):
        yield np.repeat(rows, n_replicas[rows]), concat_ranges(0, n_replicas[rows])


def _route_counts(
    layout: ShardLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replicate counts to every shard that needs them. If trigrams are pruned, bigrams supply the context totals."""

    def route_by_pair(
        kind: int, pairs: Columns, columns: Columns
    ) -> Iterator[pa.RecordBatch]:
        for rows, replica_ids in _replicate_rows(layout.pair_copies(pairs), columns[0]):
            yield layout.send(
                layout.pair_shards(_rows(pairs, rows), replica_ids),
                kind,
                _rows(columns, rows),
            )

    min_count = layout.settings.min_trigram_count
    for kind, columns in (
        chunk for _, messages in read_shard_messages(batches) for chunk in messages
    ):
        if kind == _TRIGRAMS:
            yield from route_by_pair(kind, [columns[2], columns[0]], columns)
            continue
        for rows, replica_ids in _replicate_rows(
            layout.word_copies(columns[0]), columns[0]
        ):
            yield layout.send(
                layout.word_shards(columns[0][rows], replica_ids),
                kind,
                _rows(columns, rows),
            )
        if min_count > 1:
            contexts = _rows(columns[:3], columns[2] >= min_count)
            yield from route_by_pair(_TRIGRAM_CONTEXTS, contexts[:2], contexts)


def train_katz(docs_df: DataFrame, config: KatzConfig = KatzConfig()) -> KatzModel:
    """Train a Katz backoff model on all unigrams, bigrams and trigrams in the ``text`` column.

    Good-Turing discounting applies to counts up to five, and no n-grams are pruned by default. A trigram below
    ``min_trigram_count`` still contributes to the discounts and its context total, and its probability mass goes to
    the backoff.

    Null texts are treated as empty and contain only the end token. Duplicate rows are counted each time they occur.
    With empty input, every word is unknown and equally likely. Other columns are ignored.
    """
    texts_df = spread(docs_df).select("text")
    lexicon = build_lexicon(texts_df, config.n_symbols)
    n_shards = max(
        -(-lexicon.n_tokens // config.shard_tokens),
        docs_df.sparkSession.sparkContext.defaultParallelism,
    )
    layout = ShardLayout(config, lexicon.symbols, n_shards)

    partial_counts_df = map_batches(
        texts_df, partial(_count_batch_trigrams, layout), MESSAGE_SCHEMA
    )
    counts_df = store_batched(
        layout.at_shards(partial_counts_df, _aggregate_shard_counts),
        "ngram-counts",
        _ARROW_BATCH_BYTES,
    )
    summaries = _collect_count_summaries(counts_df)
    discounts = {1: lexicon.discounts} | {
        order: good_turing_discounts(dict(zip(*summaries[kind])))
        for order, kind in ((2, _BIGRAM_FREQUENCIES), (3, _TRIGRAM_FREQUENCIES))
    }
    layout = ShardLayout(config, lexicon.symbols, n_shards, *summaries[_HOT_PAIRS])
    return KatzModel(
        lexicon,
        layout,
        discounts,
        counts_df.filter(F.col("kind").isin(_BIGRAMS, _TRIGRAMS)),
    )


def _encode(
    symbols: Broadcast[SymbolTable], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode each text as short symbols and rare words, and compute the part of the base score that needs no join."""
    for batch in rebatch_by_bytes(batches, "text"):
        tokens = TokenizedTexts.of(batch["text"])
        symbol_table = symbols.value
        word_symbols, is_rare_word = symbol_table.lookup(tokens.words)
        log_counts = np.log10(symbol_table.common_counts(word_symbols) + 1)
        is_rare_token = is_rare_word[tokens.codes]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(tokens.offsets),
                "log_counts": row_sums(log_counts[tokens.codes], tokens.offsets),
                "symbols": to_binary_array(
                    np.where(is_rare_word, _RARE_SYMBOL, word_symbols).astype(
                        _SYMBOL_DTYPE
                    )[tokens.codes],
                    tokens.offsets,
                ),
                "rare": to_list_array(
                    tokens.words[tokens.codes[is_rare_token]],
                    lengths_to_offsets(row_sums(is_rare_token, tokens.offsets)),
                ),
            }
        )


def _route_tokens(
    layout: ShardLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, "symbols", _ROUTED_BATCH_BYTES):
        data, offsets = flatten_bytes(batch["symbols"])
        symbols, offsets = (
            data.view(_SYMBOL_DTYPE).astype(np.int64),
            offsets // _SYMBOL_DTYPE.itemsize,
        )
        symbols[symbols == _RARE_SYMBOL] = layout.symbols.value.lookup(
            batch["rare"].flatten().to_numpy()
        )[0]
        trigrams, row_ids = _extract_trigrams(symbols, offsets), batch["row"].to_numpy()
        row_ids, salt = (
            np.repeat(values, np.diff(offsets))
            for values in (row_ids, _hash_values(row_ids))
        )
        yield layout.send(
            layout.pair_shards(trigrams[:2], salt), _TOKENS, [row_ids, *trigrams]
        )


class _CompactColumn(NamedTuple):
    """A memory-efficient column. ``values`` is downcast, with -1 as a placeholder for each entry of ``hashes``."""

    values: np.ndarray
    hashes: np.ndarray = np.empty(0, np.int64)

    @classmethod
    def of_symbols(
        cls, symbols: np.ndarray, symbol_table: SymbolTable
    ) -> _CompactColumn:
        is_rare = symbol_table.are_rare(symbols)
        return cls(np.where(is_rare, -1, symbols.astype(np.int32)), symbols[is_rare])

    @classmethod
    def of_counts(cls, counts: np.ndarray) -> _CompactColumn:
        return cls(counts.astype(np.min_scalar_type(-1 - int(counts.max(initial=0)))))


def _build_shard_scorer(
    tables: dict[tuple[int, int], list[list[_CompactColumn]]],
    discounts: Discounts,
    total: int,
    symbol_table: SymbolTable,
) -> Callable[[Columns], np.ndarray]:
    """Estimate one shard's backoff levels and return a function that maps trigrams to probabilities.

    ``tables`` is keyed by (kind, section) and is consumed by this call. Trigrams are assigned to sections by context,
    and all bigrams are in section 0.

    A shard only has a rare word's unigram probability if it holds a bigram ending in that word. Results for rare
    words are therefore relative to that probability, and reduce to the backoff weights after a full backoff.
    """

    def decode_column(column: _CompactColumn) -> np.ndarray:
        column.values[column.values < 0] = to_local_ids(column.hashes)
        return column.values

    def pop_table(kind: int, section: int, n_columns: int) -> list[np.ndarray]:
        chunks = (
            map(decode_column, chunk) for chunk in tables.pop((kind, section), [])
        )
        return list(
            map(np.concatenate, zip([np.empty(0, np.int8)] * n_columns, *chunks))
        )

    def to_local_ids(symbols: np.ndarray) -> np.ndarray:
        """Map symbols to local IDs: short symbols unchanged, then the shard's rare words, then one ID for the rest."""
        local_ids = symbols.astype(np.int32)
        rare_indices = np.flatnonzero(symbol_table.are_rare(symbols))
        found, positions = find_sorted(hashes, symbols[rare_indices])
        local_ids[rare_indices] = len(symbol_table.counts) + len(hashes)
        local_ids[rare_indices[found]] = len(symbol_table.counts) + positions
        return local_ids

    def estimate_bigram_level() -> BackoffLevel:
        *ngrams, counts, word_counts = pop_table(_BIGRAMS, 0, 4)
        ends_in_rare_word = word_counts > 0
        unigram_probs[ngrams[1][ends_in_rare_word]] = (
            apply_discounts(word_counts[ends_in_rare_word], discounts[1]) / total
        )
        *ngrams, counts = _rows(
            [*ngrams, counts], np.argsort(composite_sort_keys(ngrams))
        )
        return BackoffLevel.estimate(
            UnigramModel(unigram_probs),
            discounts[2],
            ngrams,
            counts,
            row_sums(counts, run_offsets(ngrams[0])),
        )

    def estimate_trigram_level(
        bigram_level: BackoffLevel, section: int
    ) -> BackoffLevel:
        *ngrams, counts = pop_table(_TRIGRAMS, section, 4)
        ngrams = [ngrams[idx] for idx in (2, 0, 1)]
        *ngrams, counts = _rows(
            [*ngrams, counts], np.argsort(composite_sort_keys(ngrams))
        )
        if (_TRIGRAM_CONTEXTS, section) in tables:
            *pairs, pair_counts = pop_table(_TRIGRAM_CONTEXTS, section, 3)
            pairs, pair_counts = sum_by_key(pack_index_columns(pairs), pair_counts)
            context_totals = pair_counts[
                find_sorted(pack_index_columns(ngrams[:2]), pairs)[0]
            ]
        else:
            context_totals = row_sums(
                counts, run_offsets(pack_index_columns(ngrams[:2]))
            )
        return BackoffLevel.estimate(
            bigram_level, discounts[3], ngrams, counts, context_totals
        )

    def score_trigrams(trigrams: Columns) -> np.ndarray:
        result = np.empty(len(trigrams[0]))
        for level, rows in zip(
            trigram_levels, _split_into_sections(trigrams[0] + trigrams[1])
        ):
            result[rows] = level.probabilities(
                list(map(to_local_ids, _rows(trigrams, rows))), scale_factors
            )
        return result

    hashes = [
        column.hashes
        for chunks in tables.values()
        for chunk in chunks
        for column in chunk
    ]
    hashes = np.unique(np.concatenate([np.empty(0, np.int64), *hashes]))
    unigram_probs = np.append(symbol_table.probabilities, np.ones(len(hashes) + 1))
    trigram_levels = list(
        map(
            partial(estimate_trigram_level, estimate_bigram_level()),
            range(_SECTIONS_PER_SHARD),
        )
    )
    scale_factors = np.append(
        np.ones(len(symbol_table.counts)), unigram_probs[len(symbol_table.counts) :]
    )
    return score_trigrams


def _compact_by_section(
    kind: int, columns: Columns, symbol_table: SymbolTable
) -> Iterator[list[_CompactColumn]]:
    """Split a chunk of a count table into compact columns per section, as ``_build_shard_scorer`` expects."""
    order = 3 if kind == _TRIGRAMS else 2
    for rows in (
        [slice(None)]
        if kind == _BIGRAMS
        else _split_into_sections(columns[0] + columns[order - 1])
    ):
        symbol_columns = [
            _CompactColumn.of_symbols(symbols, symbol_table)
            for symbols in _rows(columns[:order], rows)
        ]
        yield [
            *symbol_columns,
            *map(_CompactColumn.of_counts, _rows(columns[order:], rows)),
        ]


def _score_tokens(
    discounts: Discounts,
    total: int,
    layout: ShardLayout,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Score streamed tokens against each shard's count tables, and route each text's partial sums by row ID."""
    symbol_table = layout.symbols.value
    single_pass_layout = layout._replace(n_passes=1, this_pass=0)
    for _, messages in read_shard_messages(batches):
        tables, scorer = defaultdict(list), None
        for kind, columns in messages:
            if kind != _TOKENS:
                for section, compact_columns in enumerate(
                    _compact_by_section(kind, columns, symbol_table)
                ):
                    tables[kind, section].append(compact_columns)
                continue
            scorer = scorer or _build_shard_scorer(
                tables, discounts, total, symbol_table
            )
            scaled_log_probs = np.rint(
                np.log10(scorer(columns[1:])) / _LOG_UNIT
            ).astype(np.int64)
            offsets = run_offsets(columns[0])
            row_ids, sums = streaming_sum_by_key(
                [(columns[0][offsets[:-1]], row_sums(scaled_log_probs, offsets))]
            )
            yield single_pass_layout.send(
                _hash_values(row_ids // _ROUTING_CHUNK_ROWS) % layout.n_shards,
                _SCORES,
                [row_ids, sums],
            )


def _sum_scores(
    layout: ShardLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, messages in read_shard_messages(batches):
        yield pa.record_batch(
            list(streaming_sum_by_key(columns for _, columns in messages)),
            ["row", "units"],
        )


def _aggregate_rare_word_stats(encoded_df: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Aggregate each text's rare words into an unknown-word count and sums of log counts and log probabilities."""

    def sum_log10(column: Column) -> Column:
        return F.sum(F.rint(F.log10(column) / _LOG_UNIT).cast("bigint")) * _LOG_UNIT

    rare_tokens_df = encoded_df.select("row", F.explode("rare").alias("word")).join(
        lexicon.rare_words, "word", "left"
    )
    return rare_tokens_df.groupBy("row").agg(
        F.count_if(F.isnull("count")).alias("n_unknown"),
        sum_log10(F.zeroifnull("count") + 1).alias("rare_log_counts"),
        sum_log10(F.ifnull("probability", F.lit(lexicon.unknown_probability))).alias(
            "log_rare"
        ),
    )


def score_texts(docs_df: DataFrame, model: KatzModel) -> DataFrame:
    """Score each document, returning ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    Tokenization splits on ASCII whitespace, lowercases A-Z and appends an end token. ``score`` is the model's log10
    probability of the full text. ``base_score`` is the log10 probability under an add-one smoothed unigram baseline,
    and ``n_known`` counts the tokens seen in training.

    A null or empty text contains only the end token. Each input row produces one output row, even if its ID is null
    or duplicated, and identical texts get identical scores. Empty input produces no rows. Other columns are ignored.
    """
    lexicon, layout = model.lexicon, model.layout
    schema = f"doc_id {column_type_string(docs_df, 'doc_id')}, {_ENCODED_SCHEMA}"
    encoded_df = map_batches(
        spread(docs_df).select("doc_id", "text"),
        partial(_encode, lexicon.symbols),
        schema,
    )
    encoded_df = encoded_df.withColumn("row", F.monotonically_increasing_id())
    encoded_df = store_batched(encoded_df, "encoded-texts", _ARROW_BATCH_BYTES)

    def run_scoring_pass(pass_layout: ShardLayout) -> DataFrame:
        counts_df = map_batches(
            model.table, partial(_route_counts, pass_layout), MESSAGE_SCHEMA
        )
        tokens_df = map_batches(
            encoded_df.select("row", "symbols", "rare"),
            partial(_route_tokens, pass_layout),
            MESSAGE_SCHEMA,
        )
        scores_df = pass_layout.at_shards(
            counts_df.union(tokens_df),
            partial(_score_tokens, model.discounts, lexicon.total),
        )
        return store_batched(scores_df, "partial-scores", _ARROW_BATCH_BYTES)

    # Each pass releases its shuffle data before the next starts. More passes than task waves would leave cores idle.
    n_waves = -(
        -layout.n_shards // docs_df.sparkSession.sparkContext.defaultParallelism
    )
    n_passes = min(layout.settings.scoring_passes, n_waves)
    partial_scores_df = reduce(
        DataFrame.union,
        (
            run_scoring_pass(layout._replace(n_passes=n_passes, this_pass=n))
            for n in range(n_passes)
        ),
    )
    totals_df = layout.at_shards(
        partial_scores_df, _sum_scores, "row bigint, units bigint"
    )

    stats_df = encoded_df.join(totals_df, "row").join(
        _aggregate_rare_word_stats(encoded_df, lexicon), "row", "left"
    )
    log_normalizer = F.col("n_tokens") * math.log10(
        lexicon.n_tokens + lexicon.n_words + 1
    )
    return stats_df.select(
        "doc_id",
        "n_tokens",
        (F.col("n_tokens") - F.zeroifnull("n_unknown")).alias("n_known"),
        (F.col("log_counts") + F.zeroifnull("rare_log_counts") - log_normalizer).alias(
            "base_score"
        ),
        (F.col("units") * _LOG_UNIT + F.zeroifnull("log_rare")).alias("score"),
    )
