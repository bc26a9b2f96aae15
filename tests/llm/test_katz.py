"""Test the sharded Katz backoff model against a dictionary-based reference."""

from __future__ import annotations

import math
import tracemalloc
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest

from tallyworks.llm import katz
from tallyworks.llm.arrays import row_sums, run_offsets, sum_by_key
from tallyworks.llm.backoff import (
    BackoffLevel,
    UnigramModel,
    good_turing_discounts,
    pack_index_columns,
)
from tallyworks.llm.katz import KatzConfig, score_texts, train_katz
from tallyworks.llm.lexicon import UNKNOWN_VOCAB_SIZE, SymbolTable
from tallyworks.llm.parcels import (
    pack_columns,
    build_messages,
    read_shard_messages,
    unpack_columns,
)
from tests.llm.plain import build_katz_scorer
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose
from tests.support import assert_rows_equal, collect_rows

TRAINING_TEXTS = [
    *EDGE_CASE_TEXTS,
    *(prose(seed, 150) for seed in range(40)),
    *(f"click here {prose(seed, 1)} " * 25 for seed in range(40)),
]


def test_pack_columns_round_trip():
    columns = [
        np.array([5, 2**62, -7, 0]),
        np.zeros(4, np.int64),
        np.array([0.1, -2.5, 1e300, 0]).view(np.int64),
    ]
    assert all(map(np.array_equal, unpack_columns(pack_columns(columns)), columns))


def test_discounted_mass_equals_singleton_mass():
    frequencies = {1: 10_000, 2: 3000, 3: 1400, 4: 800, 5: 520, 6: 360, 7: 270}
    discounts = good_turing_discounts(frequencies)
    assert (
        discounts[2] == pytest.approx((3 * 1400 / (2 * 3000) - 0.216) / (1 - 0.216))
        and discounts[6] == 1
    )
    assert sum(
        count * frequencies[count] * (1 - discounts[count]) for count in range(1, 7)
    ) == pytest.approx(10_000)
    assert good_turing_discounts({1: 1, 2: 9, 3: 50}).tolist() == [
        1,
        0.5,
        1,
        1,
        1,
        1,
        1,
    ]


@pytest.mark.parametrize(
    "settings",
    [
        KatzConfig(),
        KatzConfig(shard_tokens=300, fan_out=5),
        KatzConfig(2, shard_tokens=300),
    ],
)
def test_scores_match_reference_regardless_of_hot_key_sharding_and_fan_out(
    spark, settings
):
    model = train_katz(
        documents(spark, enumerate(TRAINING_TEXTS)).repartition(3), settings
    )
    assert (len(model.layout.hot_pairs) > 0 and model.layout.n_shards > 25) == (
        settings.shard_tokens == 300
    )
    rows = [
        *enumerate(TRAINING_TEXTS),
        (None, "Never seen words"),
        (5, "click here"),
        (5, "click here"),
        (999, prose(99, 30_000)),
    ]
    reference_scorer = build_katz_scorer(TRAINING_TEXTS, settings.min_trigram_count)
    assert_rows_equal(
        score_texts(documents(spark, rows), model),
        [(doc_id, *reference_scorer(text)) for doc_id, text in rows],
    )


@pytest.mark.parametrize(
    ("n_symbols", "least", "fan_out"), [(2, 2, 1024), (64, 2, 3), (64, 1, 3)]
)
def test_preserves_ngrams_and_probability_mass_of_words_outside_symbol_table(
    spark, n_symbols, least, fan_out
):
    model = train_katz(
        documents(spark, enumerate(TRAINING_TEXTS)),
        KatzConfig(least, n_symbols, 1000, fan_out),
    )
    lexicon = model.lexicon
    rare_mass = math.fsum(row.probability for row in lexicon.rare_words.collect())
    other_mass = (
        lexicon.symbols.value.probabilities.sum()
        + lexicon.unknown_probability * UNKNOWN_VOCAB_SIZE
    )
    assert rare_mass > 0 and rare_mass + other_mass == pytest.approx(1, abs=1e-12)

    texts = [*TRAINING_TEXTS, prose(99, 500)]
    reference_scorer = build_katz_scorer(TRAINING_TEXTS, least)
    scored = score_texts(documents(spark, enumerate(texts)), model).toArrow()
    assert_rows_equal(
        scored, [(doc_id, *reference_scorer(text)) for doc_id, text in enumerate(texts)]
    )
    assert all(-math.inf < row[-1] < 0 for row in collect_rows(scored))


def test_default_model_keeps_singleton_trigrams(spark):
    model = train_katz(
        documents(spark, enumerate(["a b c", "d b e", "f b g", "h b i"]))
    )
    scores = dict(
        collect_rows(
            score_texts(documents(spark, [(1, "a b c"), (2, "a b e")]), model).select(
                "doc_id", "score"
            )
        )
    )
    # The seen trigram has P(c | a b) = 1/2; the unseen one backs off to P(e | a b) = (1/2) * (1/8) / (7/8).
    assert scores[1] - scores[2] == pytest.approx(math.log10(7))


def test_sum_by_key_handles_composite_keys_wider_than_int64():
    rows = np.random.default_rng(0).choice(
        [0, 1, 2**20, 2**21 + 1, 2**63 - 1, -(2**63), -1], (5000, 4)
    )
    *key_columns, counts = sum_by_key(*rows.T, np.ones(len(rows), np.int64))
    assert dict(zip(zip(*key_columns), counts)) == Counter(map(tuple, rows))


def test_empty_tables(spark):
    model = train_katz(documents(spark, []))
    assert_rows_equal(score_texts(documents(spark, []), model), [])
    assert_rows_equal(
        score_texts(documents(spark, [(1, "a")]), model),
        [(1, 2, 0, 0.0, -2 * math.log10(UNKNOWN_VOCAB_SIZE))],
    )


def test_probabilities_sum_to_one_for_every_context():
    rng = np.random.default_rng(0)
    level = UnigramModel(rng.dirichlet(np.ones(12)))
    for order in (2, 3):
        all_ngrams = np.indices([12] * order).reshape(order, -1)
        seen_ngrams = all_ngrams[:, rng.random(12**order) < 0.2]
        counts = rng.integers(1, 12, seen_ngrams.shape[1])
        context_totals = row_sums(
            counts, run_offsets(pack_index_columns(seen_ngrams[:-1]))
        )
        level = BackoffLevel.estimate(
            level,
            np.array([1, 0.4, 0.6, 0.7, 0.8, 0.9, 1]),
            seen_ngrams,
            counts,
            context_totals,
        )
        probabilities = level.probabilities(all_ngrams).reshape(-1, 12)
        assert (probabilities > 0).all() and probabilities.sum(axis=1) == pytest.approx(
            1, abs=1e-12
        )


def make_layout(word_counts, n_shards):
    symbols = np.arange(len(word_counts))
    symbol_table = SymbolTable(
        symbols, symbols, word_counts, word_counts / word_counts.sum()
    )
    return katz.ShardLayout(KatzConfig(), SimpleNamespace(value=symbol_table), n_shards)


def make_shuffle_blocks(kind, columns):
    return [
        build_messages(0, kind, chunk)
        for chunk in np.array_split(np.array(columns), 64, axis=1)
    ]


def sum_received_column(batches, kind, col_index):
    return sum(
        columns[col_index].sum()
        for _, messages in read_shard_messages(batches)
        for msg_kind, columns in messages
        if msg_kind == kind
    )


def collect_with_peak_mib(batches):
    tracemalloc.start()
    try:
        return list(batches), tracemalloc.get_traced_memory()[1] / 2**20
    finally:
        tracemalloc.stop()


@pytest.fixture(scope="module")
def full_shard():
    """Return enough trigrams to fill a shard, nearly all distinct and each with a count of one."""
    middle, last, first = np.random.default_rng(0).integers(
        1, 1000, (3, KatzConfig().shard_tokens)
    )
    return middle, last, first, np.ones(len(last), np.int64)


def test_aggregating_full_shard_uses_bounded_memory(full_shard):
    aggregated, peak_mib = collect_with_peak_mib(
        katz._aggregate_shard_counts(
            make_layout(np.full(1000, 9), 1),
            make_shuffle_blocks(katz._TRIGRAMS, full_shard),
        )
    )
    assert (
        sum_received_column(aggregated, katz._BIGRAMS, 2)
        == sum_received_column(aggregated, katz._TRIGRAMS, 3)
        == KatzConfig().shard_tokens
    )
    assert peak_mib < 150


def test_scoring_full_shard_uses_bounded_memory(full_shard):
    middle, last, first, ones = full_shard
    bigrams = sum_by_key(middle, last, ones)
    trigrams = sum_by_key(*full_shard)
    input_batches = [
        *make_shuffle_blocks(katz._BIGRAMS, [*bigrams, 0 * bigrams[2]]),
        *make_shuffle_blocks(katz._TRIGRAMS, trigrams),
        *make_shuffle_blocks(katz._TOKENS, [ones, first, middle, last]),
    ]
    discounts = dict.fromkeys((1, 2, 3), np.full(7, 0.5))
    scored, peak_mib = collect_with_peak_mib(
        katz._score_tokens(
            discounts, len(ones), make_layout(np.full(1000, 9), 1), input_batches
        )
    )
    counts = trigrams[3]
    context_totals = sum_by_key(first, middle, ones)[2]
    expected = counts @ np.log10(counts / 2) - context_totals @ np.log10(context_totals)
    assert sum_received_column(
        scored, katz._SCORES, 1
    ) * katz._LOG_UNIT == pytest.approx(expected, rel=1e-9)
    assert peak_mib < 150


def test_replicating_hot_word_bigrams_uses_bounded_memory():
    next_words = np.arange(1, 100_001)
    word_counts = np.append([1, 2**30], next_words)
    ones = np.ones(len(next_words), np.int64)
    input_batches = make_shuffle_blocks(
        katz._BIGRAMS, [ones, next_words, ones, 0 * ones]
    )
    routed, peak_mib = collect_with_peak_mib(
        katz._route_counts(make_layout(word_counts, 40), input_batches)
    )
    assert sum_received_column(routed, katz._BIGRAMS, 2) == 40 * len(next_words)
    assert peak_mib < 150
