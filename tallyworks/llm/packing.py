"""Pack documents into fixed-length training sequences, splitting only those that exceed the sequence length."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
)
from tallyworks.llm.grouping_ga import GeneticOperators
from tallyworks.llm.tasks import (
    rebatch_by_bytes,
    map_batches,
    map_groups,
    spread,
    store_with_metric,
    column_type_string,
)
from tallyworks.llm.tokenizer import encoder_for, read_vocabulary
from tallyworks.operators.groups import repartition_for_compute

_ISLAND_KEYS = ("shard", "island")
_INDIVIDUAL_SCHEMA = (
    "shard bigint, island int, lengths array<int>, genome array<int>, cost double"
)


class EvolutionConfig(NamedTuple):
    """Island-model genetic algorithm settings. Each shard of about ``shard_pieces`` pieces has its own island ring."""

    shard_pieces: int = 8192
    islands: int = 4
    population: int = 5
    epochs: int = 3
    offspring_per_epoch: int = 30
    seed: int = 0


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split the result into pieces of at most ``capacity`` tokens.

    When a document is split, the first piece holds the remainder and the rest are full. The output columns are
    ``doc_id``, ``piece`` (zero-based), ``start`` (token offset), ``length`` and ``ids`` (little-endian uint32).
    A null or empty text produces one piece containing only ``eos_id``. Rows with null or duplicate ids are processed
    normally, and other columns are ignored.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        read_vocabulary(tokenizer_file)
    )

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text"):
            ids, counts = encoder_for(vocabulary.value).ids(batch["text"])
            ids = np.insert(ids, np.cumsum(counts), eos_id)
            n_pieces = counts // capacity + 1
            doc_index = lengths_to_row_indices(n_pieces)
            piece_index = concat_ranges(0, n_pieces)
            end = counts[doc_index] % capacity + 1 + piece_index * capacity
            start = np.maximum(end - capacity, 0)
            columns = {
                "doc_id": batch["doc_id"].take(doc_index),
                "piece": piece_index.astype(np.int32),
                "start": start,
            }
            yield pa.record_batch(
                columns
                | {
                    "length": end - start,
                    "ids": to_binary_array(ids, lengths_to_offsets(end - start)),
                }
            )

    schema = f"doc_id {column_type_string(docs, 'doc_id')}, piece int, start bigint, length bigint, ids binary"
    return map_batches(
        spread(docs).select("doc_id", "text"), tokenize_and_split, schema
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, evolution: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Bin-pack ``pieces`` into sequences of ``capacity`` tokens, adding ``sequence_id`` and ``offset`` columns.

    Each full piece gets its own sequence. The rest are hash-partitioned into fixed-size shards, which avoids skew by
    source or length and gives each shard the same distribution; each shard adds about half a sequence of padding.
    Each island of a shard is a task that runs the grouping genetic algorithm to minimise the sequence count. Between
    epochs, a shuffle migrates its best packing to the next island. The search uses only piece lengths.

    Every row, including duplicates, is placed once; empty input produces no rows. Existing ``sequence_id`` and
    ``offset`` columns are replaced and others pass through. A ``length`` outside 1 to ``capacity`` raises ValueError.
    """
    indexed = pieces.drop("sequence_id", "offset").select(
        F.monotonically_increasing_id().alias("item"),
        F.col("length").cast("int"),
        F.struct("*").alias("piece"),
    )
    is_valid = F.ifnull(F.col("length").between(1, capacity), F.lit(False))
    metrics = F.struct(
        F.count_if(F.col("length") < capacity).alias("short"),
        F.count_if(~is_valid).alias("unfit"),
    )
    items, counts = store_with_metric(indexed, "pieces", metrics)
    if counts.unfit:
        raise ValueError(
            f"{counts.unfit} pieces have no length between 1 and {capacity}"
        )

    short_pieces = items.filter(F.col("length") < capacity)
    placements = _assign_placements(
        short_pieces,
        -(-counts.short // evolution.shard_pieces) or 1,
        capacity,
        evolution,
    )
    full_pieces = items.filter(F.col("length") == capacity).select(
        "piece.*", "item", F.lit(0).cast("bigint")
    )
    return (
        short_pieces.join(placements, "item")
        .select("piece.*", "sequence_id", "offset")
        .union(full_pieces)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed ``tokenize_into_pieces`` rows into ``sequence_id``, ``ids`` and piece start ``offsets``."""
    pieces = packed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces")
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return pieces.select(
        "sequence_id", ids.alias("ids"), F.col("pieces.offset").alias("offsets")
    )


def _assign_placements(
    items: DataFrame, n_shards: int, capacity: int, evolution: EvolutionConfig
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each ``item``. A sequence uses the id of its first item."""
    shards = items.groupBy(F.pmod(F.xxhash64("item"), n_shards).alias("shard")).agg(
        F.sort_array(F.collect_list(F.struct("length", "item"))).alias("items")
    )
    individuals = shards.select(
        "shard",
        F.explode(F.sequence(F.lit(0), F.lit(evolution.islands - 1))).alias("island"),
        F.col("items.length").alias("lengths"),
    )
    for epoch in range(evolution.epochs):
        evolve = partial(run_epoch, epoch, capacity, evolution)
        individuals = map_groups(
            repartition_for_compute(individuals, *_ISLAND_KEYS),
            _ISLAND_KEYS,
            evolve,
            _INDIVIDUAL_SCHEMA,
        )
    best_genomes = individuals.groupBy("shard").agg(
        F.min(F.struct("cost", "genome"))["genome"].alias("bin")
    )

    binned = shards.join(best_genomes, "shard").select(
        "shard", F.inline(F.arrays_zip("items", "bin"))
    )
    binned = binned.select("shard", "bin", "items.*")
    bin_window = Window.partitionBy("shard", "bin").orderBy("item")
    offset = F.sum("length").over(bin_window) - F.col("length")
    return binned.select(
        "item",
        F.first("item").over(bin_window).alias("sequence_id"),
        offset.alias("offset"),
    )


def run_epoch(
    epoch: int, capacity: int, evolution: EvolutionConfig, individuals: pa.Table
) -> pa.Table:
    """Evolve one island, initialising it in epoch 0. Return its population plus an elite migrant for the next island.

    The result is deterministic given the seed and individuals, regardless of row order, so task retries are safe.
    """
    shard, island, lengths = (
        individuals[name][0] for name in ("shard", "island", "lengths")
    )
    shard = shard.as_py()
    island = island.as_py()
    lengths = lengths.values.to_numpy()
    operators = GeneticOperators(
        lengths, capacity, np.random.default_rng([evolution.seed, shard, island, epoch])
    )
    if epoch == 0:
        genomes = [
            operators.founder(fraction)
            for fraction in np.linspace(0, 1, evolution.population)
        ]
    else:
        input_genomes = (
            genome.values.to_numpy().astype(np.int64)
            for genome in individuals["genome"]
        )
        genomes = sorted(input_genomes, key=np.ndarray.tobytes)
    population = operators.evolve(
        genomes, evolution.population, evolution.offspring_per_epoch
    )
    costs, genomes = zip(*population, population[0])
    return pa.table(
        {
            "shard": [shard] * len(costs),
            "island": pa.array(
                [island] * len(population) + [(island + 1) % evolution.islands],
                pa.int32(),
            ),
            "lengths": [lengths] * len(costs),
            "genome": [genome.astype(np.int32) for genome in genomes],
            "cost": list(costs),
        }
    )
