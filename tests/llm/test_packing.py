"""Test that sequence packing is lossless and the genetic algorithm outperforms best-fit decreasing."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tokenizers

from tallyworks.llm.grouping_ga import UNASSIGNED, GeneticOperators
from tallyworks.llm.packing import (
    EvolutionConfig,
    assemble_sequences,
    pack_pieces,
    run_epoch,
    tokenize_into_pieces,
)
from tallyworks.llm.tokenizer import tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows

# Best fit performs worst on mid-sized items, which leave gaps too small for any other item.
HARD_TO_PACK_LENGTHS = np.random.default_rng(0).integers(30, 110, 900).astype(np.int32)


def decode_bins(genome):
    return {
        frozenset(np.flatnonzero(genome == bin_id))
        for bin_id in set(genome) - {UNASSIGNED}
    }


def assert_contiguous(packed_df, capacity):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_rows(packed_df.select("sequence_id", "offset", "length"))
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_packed_sequences_round_trip_every_document(spark):
    path = tokenizer_path("byte_bpe_50k.json")
    capacity = 64
    texts = [
        *EDGE_CASE_TEXTS,
        *(" the" * n for n in (62, 63, 64, 127, 128)),
        prose(1, 20_000),
    ]
    rows = [
        *enumerate(texts),
        (None, "no id"),
        (4, "one"),
        *((100 + n, prose(n, n)) for n in range(1, 40)),
    ]
    tokenizer = tokenizers.Tokenizer.from_file(path)
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        ends = list(range(len(ids), 0, -capacity))[::-1]
        expected += [
            (doc_id, n, start, ids[start:end])
            for n, (start, end) in enumerate(zip([0, *ends], ends))
        ]

    packed_df = pack_pieces(
        tokenize_into_pieces(documents(spark, rows), path, capacity, 0),
        capacity,
        EvolutionConfig(shard_pieces=20),
    )
    assert_contiguous(packed_df, capacity)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    actual = [
        (
            row.doc_id,
            row.piece,
            row.start,
            sequences[row.sequence_id][row.offset : row.offset + row.length].tolist(),
        )
        for row in packed_df.collect()
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_genetic_algorithm_uses_fewer_sequences_than_best_fit_decreasing(spark):
    operators = GeneticOperators(HARD_TO_PACK_LENGTHS, 256, np.random.default_rng(0))
    pieces_df = create_df(
        spark, [(int(length),) for length in HARD_TO_PACK_LENGTHS], "length bigint"
    )
    n_sequences = assert_contiguous(pack_pieces(pieces_df, 256), 256)
    assert n_sequences <= operators.fewest_bins + 1 and n_sequences < len(
        decode_bins(operators.founder(0))
    )


def test_crossover_preserves_bins_and_repair_assigns_every_item():
    operators = GeneticOperators(HARD_TO_PACK_LENGTHS, 256, np.random.default_rng(1))
    receiver = operators.founder(0)
    donor = operators.founder(0.7)
    for _ in range(10):
        child = operators.crossover(receiver, donor)
        injected_bins = decode_bins(child) - decode_bins(receiver)
        assert injected_bins and injected_bins <= decode_bins(donor)
        assert all(
            HARD_TO_PACK_LENGTHS[list(items)].sum() >= np.median(operators.loads(donor))
            for items in injected_bins
        )
        repaired = operators.repair(operators.mutate(child))
        assert (
            UNASSIGNED not in repaired
            and 0 < operators.loads(repaired).min()
            and operators.loads(repaired).max() <= 256
        )


def test_epoch_migrates_best_individual_and_is_deterministic_on_retry():
    initial_state = pa.table(
        {"shard": [0], "island": [3], "lengths": [HARD_TO_PACK_LENGTHS]}
    )
    first_epoch = run_epoch(
        0, 256, EvolutionConfig(offspring_per_epoch=3), initial_state
    )
    *individuals, migrant = first_epoch.to_pylist()
    assert migrant == min(individuals, key=lambda row: row["cost"]) | {"island": 0}
    population = first_epoch[:-1]
    assert run_epoch(1, 256, EvolutionConfig(), population) == run_epoch(
        1, 256, EvolutionConfig(), population[::-1]
    )


def test_packs_duplicate_rows_and_preserves_extra_columns(spark):
    pieces_df = (
        with_conflicting_columns(spark.range(300))
        .drop("id", "length")
        .selectExpr("*", "5 AS length")
    )
    packed_df = pack_pieces(pieces_df, 10, EvolutionConfig(shard_pieces=100))
    assert 150 <= assert_contiguous(packed_df, 10) <= 151
    assert_rows_equal(
        packed_df.select("item", "piece", "shard"), [("clash",) * 3] * 300
    )


def test_empty_table_produces_no_sequences(spark):
    assert (
        pack_pieces(
            tokenize_into_pieces(
                documents(spark, []), tokenizer_path("byte_bpe_50k.json"), 8, 0
            ),
            8,
        ).count()
        == 0
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 10"):
        pack_pieces(create_df(spark, [(3,), (length,)], "length bigint"), 10)
