"""Training corpus vocabulary: exact word counts, unigram probabilities and the symbols used in n-grams.

Words are identified by their 64-bit hash, and the end-of-text token is the empty word. All word counts are stored in
a table. In n-grams, the most frequent words are encoded as short symbols, which are broadcast and compress well.
Every other word uses its hash as its symbol, so each word keeps its own n-grams regardless of vocabulary size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.arrays import find_sorted
from tallyworks.llm.backoff import apply_discounts, good_turing_discounts
from tallyworks.llm.parcels import streaming_sum_by_key
from tallyworks.llm.tasks import rebatch_by_bytes, map_batches, store
from tallyworks.llm.words import split_words

BEGIN_SYMBOL = 0
END_WORD_HASH = xxhash.xxh3_64_intdigest(b"")
MAX_SHORT_SYMBOLS = 2**20
# Out-of-vocabulary words are modelled as a uniform distribution over this many words.
UNKNOWN_VOCAB_SIZE = 2**20

_BATCHES_PER_MERGE = 16


class TokenizedTexts(NamedTuple):
    """A tokenized batch. Text ``i``, including its end token, is ``words[codes[offsets[i]:offsets[i + 1]]]``."""

    words: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize texts on ASCII whitespace, lowercasing ASCII letters."""
        tokens = split_words(texts)
        word_hashes = np.append(tokens.hashes(), np.uint64(END_WORD_HASH)).view(
            np.int64
        )
        codes = np.insert(tokens.codes, tokens.offsets[1:], len(word_hashes) - 1)
        return cls(word_hashes, codes, tokens.offsets + np.arange(len(tokens.offsets)))


class SymbolTable(NamedTuple):
    """Broadcast lookup table of sorted common ``words``, their symbols and per-symbol statistics. At most 28 MiB."""

    words: np.ndarray
    of_word: np.ndarray
    counts: np.ndarray
    probabilities: np.ndarray

    def lookup(self, word_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's symbol and a mask of the rare words, which have no short symbol."""
        is_common, indices = find_sorted(self.words, word_hashes)
        # Invert hashes that fall in the short symbol range to avoid collisions.
        symbols = np.where(self.are_rare(word_hashes), word_hashes, ~word_hashes)
        symbols[is_common] = self.of_word[indices]
        return symbols, ~is_common

    def are_rare(self, symbols: np.ndarray) -> np.ndarray:
        """Return a mask of the symbols that are hashes rather than short symbols."""
        return symbols.view(np.uint64) >= len(self.counts)

    def common_counts(self, symbols: np.ndarray) -> np.ndarray:
        """Return the word count for each symbol, or zero for rare words."""
        return np.where(
            self.are_rare(symbols), 0, self.counts.take(symbols, mode="clip")
        )


class Lexicon(NamedTuple):
    """Unigram model. ``rare_words`` holds ``word``, ``count`` and ``probability`` for words with no short symbol.

    A word's probability is its count, adjusted by ``discounts``, divided by ``total``.
    """

    n_tokens: int
    n_words: int
    unknown_probability: float
    rare_words: DataFrame
    symbols: Broadcast[SymbolTable]
    discounts: np.ndarray
    total: int


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tokenized = (
        TokenizedTexts.of(batch["text"]) for batch in rebatch_by_bytes(batches, "text")
    )
    batch_counts = ((tokens.words, np.bincount(tokens.codes)) for tokens in tokenized)
    while len(
        (merged := streaming_sum_by_key(islice(batch_counts, _BATCHES_PER_MERGE)))[0]
    ):
        yield pa.record_batch(list(merged), ["word", "count"])


def build_lexicon(texts: DataFrame, n_symbols: int = MAX_SHORT_SYMBOLS) -> Lexicon:
    """Build a lexicon from the ``text`` column. Unknown words evenly share the mass left by Good-Turing discounting."""
    partial_counts = map_batches(texts, _count_words, "word bigint, count bigint")
    words = store(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "words"
    )
    # Safe to collect: N tokens yield fewer than sqrt(2N) distinct counts.
    count_of_counts = dict(
        sorted(words.groupBy("count").agg(F.count("*")).collect(), reverse=True)
    )
    counts, n_words = (
        np.array(list(values), np.int64)
        for values in (count_of_counts, count_of_counts.values())
    )
    n_tokens = int(counts @ n_words)
    discounts = good_turing_discounts(count_of_counts)
    leftover_mass = float((counts - apply_discounts(counts, discounts)) @ n_words)
    total = n_tokens + (leftover_mass == 0)
    unknown_probability = (leftover_mass or 1) / total / UNKNOWN_VOCAB_SIZE

    discount = F.lit(discounts.tolist())[F.least("count", F.lit(len(discounts) - 1))]
    words = words.withColumn("probability", F.col("count") * discount / total)
    min_common_count = min(
        (count for count, rank in zip(counts, accumulate(n_words)) if rank < n_symbols),
        default=n_tokens + 1,
    )
    is_common = F.col("count") >= int(min_common_count)
    common_words = (
        words.filter(is_common).select("word", "count").toArrow().sort_by("word")
    )

    # Assign the lowest symbols, which compress best, to the most frequent words.
    common_counts = common_words["count"].to_numpy()
    word_symbols = np.empty(len(common_words), np.int32)
    word_symbols[np.argsort(-common_counts, kind="stable")] = 1 + np.arange(
        len(common_words)
    )
    symbol_counts = np.zeros(1 + len(common_words), np.int64)
    symbol_counts[word_symbols] = common_counts
    probabilities = apply_discounts(symbol_counts, discounts) / total
    symbol_table = SymbolTable(
        common_words["word"].to_numpy(), word_symbols, symbol_counts, probabilities
    )
    # Each text has one begin token and one end token, so their counts are equal.
    symbol_counts[BEGIN_SYMBOL] = symbol_table.common_counts(
        symbol_table.lookup(np.array([END_WORD_HASH]))[0]
    )[0]
    broadcast_symbols = texts.sparkSession.sparkContext.broadcast(symbol_table)
    rare_words = words.filter(~is_common)
    return Lexicon(
        n_tokens,
        int(n_words.sum()),
        unknown_probability,
        rare_words,
        broadcast_symbols,
        discounts,
        total,
    )
