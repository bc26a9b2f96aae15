"""Find near-duplicate embeddings with an exact similarity join based on the pigeonhole principle over subspaces.

Unit vectors with cosine similarity of at least ``t`` lie within squared distance ``2 - 2t``. A random rotation spreads
that distance evenly over the coordinates, which are split into blocks with distance budgets proportional to their
widths. A similar pair must be within budget in at least one block, so per-block range joins have no false negatives.

Each block's range join is partitioned by the signs of some of its coordinates, and searches a k-d tree within a cell.
A pair is assigned to the cell of its midpoint in the first block where it is within budget. Exactly one task therefore
verifies it and can count it locally: pairs are never materialised as rows, regardless of cluster size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    merge_components,
    run_offsets,
)
from tallyworks.llm.components import connected_components
from tallyworks.llm.range_join import PairPredicate, pair_dot_products, range_join
from tallyworks.llm.tasks import (
    map_batches,
    map_groups,
    store,
    store_with_metric,
    column_type_string,
)
from tallyworks.operators.skew import null_safe_join

# Rotated coordinates are quantised to integer multiples of 1 / _QUANTISATION_SCALE. All arithmetic on them is then
# exact, even in single precision, so tasks on different machines agree on which task owns a pair.
_QUANTISATION_SCALE = 2**10
_EXACT_PRODUCT_SCALE = 2**24
_MAX_SIGN_BITS = 12
_TRIAL_SAMPLE_SIZE = 256
# A tile holds two parts, so its vectors take about 32 MiB in double precision regardless of dimensionality.
_VECTOR_COMPONENTS_PER_PART = 2**21
_BUNDLES_PER_PART = 32
_CELL_KEYS = ["dims", "block", "cell"]
_POINT_COLUMNS = ["point", "node", "copies"]


class CosineJoinConfig(NamedTuple):
    """The ``cosine`` similarity threshold, plus partitioning settings that do not affect the join's result."""

    cosine: float = 0.95
    blocks: int = 8
    tile_rows: int = 2**16
    seed: int = 0

    def part_rows(self, dims: int) -> int:
        """Return the number of vectors in each of a tile's two parts: ``tile_rows``, or fewer if ``dims`` is large."""
        return min(self.tile_rows, math.ceil(_VECTOR_COMPONENTS_PER_PART / dims))


class Subspaces:
    """The random rotation, coordinate blocks and squared-distance budgets for ``dims``-dimensional vectors."""

    def __init__(self, dims: int, settings: CosineJoinConfig) -> None:
        rotation, _ = np.linalg.qr(
            np.random.default_rng(settings.seed).standard_normal((dims, dims))
        )
        self.rotation = np.rint(rotation * _EXACT_PRODUCT_SCALE)
        self.blocks = np.array_split(np.arange(dims), min(settings.blocks, dims))
        # Allow for rounding error, which shifts a difference vector by at most just over one step per axis.
        radius = (
            math.sqrt(2 - 2 * settings.cosine) * _QUANTISATION_SCALE
            + math.sqrt(dims)
            + 1
        )
        self.budgets = [math.ceil(radius**2 * len(axes) / dims) for axes in self.blocks]

    def coordinates(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Normalise, rotate and quantise the vectors, returning one coordinate array per block."""
        normalised = np.rint(
            vectors / _l2_norms(vectors)[:, None] * _EXACT_PRODUCT_SCALE
        )
        rotated = np.rint(
            normalised @ self.rotation * (_QUANTISATION_SCALE / _EXACT_PRODUCT_SCALE**2)
        ).astype(np.float32)
        return [np.ascontiguousarray(rotated[:, axes]) for axes in self.blocks]


_get_subspaces = lru_cache(maxsize=4)(Subspaces)


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(vectors).sum(axis=1))


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Return the vectors in double precision, scaled by powers of two to avoid overflow or underflow when squared."""
    if vectors.dtype == np.float32:
        return vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _assign_cells(points: np.ndarray, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign each point to every cell (sign pattern) that could contain a midpoint within half the radius of it."""
    rows = np.arange(len(points))
    cells = np.zeros(len(points), np.int32)
    sq_dists = np.zeros(len(points))
    for axis in range(points.shape[1]):
        values = points[rows, axis]
        cells = cells | (values >= 0).astype(np.int32) << axis
        neighbour_sq_dists = sq_dists + values**2
        near_boundary = 4 * neighbour_sq_dists <= budget
        rows = np.append(rows, rows[near_boundary])
        sq_dists = np.append(sq_dists, neighbour_sq_dists[near_boundary])
        cells = np.append(cells, cells[near_boundary] ^ 1 << axis)
    return rows, cells


def choose_sign_bits(settings: CosineJoinConfig, n_points: int, dims: int) -> int:
    """Choose the number of sign bits per block that minimises replication for uniformly distributed vectors.

    Vectors near a split are replicated to both sides, and a cell larger than a tile replicates all of its vectors.
    Almost every high-dimensional vector is near any split, so their blocks are best left unpartitioned.
    """
    subspaces = _get_subspaces(dims, settings)
    max_bits = min(len(subspaces.blocks[0]), _MAX_SIGN_BITS)
    sample = np.random.default_rng(settings.seed).normal(
        0, _QUANTISATION_SCALE / math.sqrt(dims), (_TRIAL_SAMPLE_SIZE, max_bits)
    )

    def estimate_replication(n_signs: int) -> float:
        cells_per_point = len(
            _assign_cells(sample[:, :n_signs], subspaces.budgets[0])[0]
        ) / len(sample)
        n_parts = math.ceil(
            n_points * cells_per_point / 2**n_signs / settings.part_rows(dims)
        )
        return cells_per_point * max(n_parts - 1, 1)

    return min(range(max_bits + 1), key=estimate_replication)


def _group_by_cell(
    settings: CosineJoinConfig, n_signs: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[dict[str, int], pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield (cell key, points of that dimensionality, their vectors, row indices in the cell) per batch and cell."""
    for batch in batches:
        lengths = pc.list_value_length(batch["embedding"]).to_numpy()
        for dims in np.unique(lengths).tolist():
            same_dims_batch = batch.filter(lengths == dims)
            subspaces = _get_subspaces(dims, settings)
            vectors = (
                same_dims_batch["embedding"].flatten().to_numpy().reshape(-1, dims)
            )
            for block, points in enumerate(
                subspaces.coordinates(_rescale_vectors(vectors))
            ):
                rows, cells = _assign_cells(
                    points[:, :n_signs], subspaces.budgets[block]
                )
                order = np.argsort(cells, kind="stable")
                for group in np.split(order, run_offsets(cells[order])[1:-1]):
                    yield dict(
                        zip(_CELL_KEYS, (dims, block, int(cells[group[0]])))
                    ), same_dims_batch, vectors, rows[group]


def _measure_cell_sizes(
    settings: CosineJoinConfig, n_signs: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each cell's ``fill`` per batch: its point count divided by the part size."""
    for batch in batches:
        cells = _group_by_cell(settings, n_signs, iter([batch]))
        if cell_sizes := [
            cell | {"fill": len(rows) / settings.part_rows(cell["dims"])}
            for cell, *_, rows in cells
        ]:
            yield pa.RecordBatch.from_pylist(cell_sizes)


def _bundle_cell_points(
    settings: CosineJoinConfig, n_signs: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack each cell's points into bundles much smaller than a tile; a row per copy would cost more than the join."""
    for cell, points, vectors, rows in _group_by_cell(settings, n_signs, batches):
        bundle_rows = math.ceil(settings.part_rows(cell["dims"]) / _BUNDLES_PER_PART)
        offsets = np.append(np.arange(0, len(rows), bundle_rows), len(rows))
        yield pa.record_batch(
            {name: [value] * (len(offsets) - 1) for name, value in cell.items()}
            | {
                name: to_list_array(points[name].take(rows), offsets)
                for name in _POINT_COLUMNS
            }
            | {
                "vectors": to_binary_array(
                    vectors[rows].ravel(), offsets * cell["dims"]
                )
            }
        )


def _find_tile_links(
    settings: CosineJoinConfig, n_signs: int, tile: pa.Table
) -> pa.Table:
    """Return each linked point's count of linked rows and a reachable node, using only the pairs this tile owns."""
    dims, block, cell = (tile[name][0].as_py() for name in _CELL_KEYS)
    point_ids, node_ids, copies = (
        pc.list_flatten(tile[name]) for name in _POINT_COLUMNS
    )
    copies = copies.to_numpy()
    bundle_sizes = pc.list_value_length(tile["point"]).to_numpy()
    parts, owns_inner = (
        np.repeat(tile[name].to_numpy(), bundle_sizes)
        for name in ("part", "owns_inner")
    )
    data, _ = flatten_bytes(tile["vectors"])
    vectors = _rescale_vectors(
        data.view(f"f{len(data) // len(point_ids) // dims}").reshape(-1, dims)
    )
    subspaces = _get_subspaces(dims, settings)
    coordinates = subspaces.coordinates(vectors)
    norms = _l2_norms(vectors)

    def exceeds_budget(points: np.ndarray, budget: int) -> PairPredicate:
        sq_norms = np.square(points).sum(axis=1)
        return (
            lambda left, right: sq_norms[right]
            - 2 * pair_dot_products(points, left, right)
            > budget - sq_norms[left]
        )

    def midpoint_has_sign(values: np.ndarray, positive: bool) -> PairPredicate:
        return lambda left, right: (values[right] >= -values[left]) == positive

    predicates = [
        *map(exceeds_budget, coordinates[:block], subspaces.budgets),
        *(
            midpoint_has_sign(values, bool(cell >> axis & 1))
            for axis, values in enumerate(coordinates[block].T[:n_signs])
        ),
        # Every pair of parts shares a tile. Pairs within a part count only in the tile it shares with the next part.
        lambda left, right: (parts[left] != parts[right]) | owns_inner[left],
        lambda left, right: pair_dot_products(vectors, left, right)
        / (norms[left] * norms[right])
        >= settings.cosine,
    ]
    # Linking to the smallest reachable node produces star graphs, leaving little work for connected components.
    node_order = pc.sort_indices(node_ids).to_numpy()
    rank = np.argsort(node_order)
    n_links = np.zeros(len(point_ids), np.int64)
    labels = np.arange(len(point_ids))
    for candidates in range_join(coordinates[block], subspaces.budgets[block]):
        left, right, _ = candidates.passing(predicates)
        if len(left):
            np.add.at(n_links, np.append(left, right), copies[np.append(right, left)])
            labels = merge_components(labels, rank[left], rank[right])
    columns = {
        "point": point_ids,
        "n_links": n_links,
        "node": node_ids,
        "reaches": node_ids.take(node_order[labels[rank]]),
    }
    return pa.table(columns).filter(n_links > 0)


def _build_tiles(
    points: DataFrame, n_signs: int, settings: CosineJoinConfig
) -> DataFrame:
    """Assign bundles to tiles. Oversized cells are hash-partitioned into parts, with one tile per pair of parts."""
    key_fields = ", ".join(f"{name} bigint" for name in _CELL_KEYS)
    cell_sizes = map_batches(
        points.select("embedding"),
        partial(_measure_cell_sizes, settings, n_signs),
        f"{key_fields}, fill double",
    )
    oversized_cells = (
        cell_sizes.groupBy(*_CELL_KEYS)
        .agg(F.ceil(F.sum("fill")).alias("parts"))
        .filter("parts > 2")
    )
    array_fields = ", ".join(
        f"{name} array<{column_type_string(points, name)}>" for name in _POINT_COLUMNS
    )
    bundles = map_batches(
        points,
        partial(_bundle_cell_points, settings, n_signs),
        f"{key_fields}, {array_fields}, vectors binary",
    )
    bundles = bundles.join(
        store(oversized_cells, "crowded-cells"), _CELL_KEYS, "left"
    ).fillna({"parts": 1})

    part = F.col("part")
    n_parts = F.col("parts")
    other_part = F.col("other")
    other_parts = F.when(
        n_parts > 1, F.array_remove(F.sequence(F.lit(0), n_parts - 1), part)
    ).otherwise(F.array(part))
    partitioned = bundles.withColumn(
        "part", F.pmod(F.xxhash64(F.col("point")[0]), n_parts)
    )
    return partitioned.withColumn("other", F.explode(other_parts)).select(
        *_CELL_KEYS,
        (F.least(part, other_part) * n_parts + F.greatest(part, other_part)).alias(
            "tile"
        ),
        part,
        (other_part == (part + 1) % n_parts).alias("owns_inner"),
        *_POINT_COLUMNS,
        "vectors",
    )


def find_embedding_duplicates(
    vectors: DataFrame, settings: CosineJoinConfig = CosineJoinConfig()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (the smallest connected id) and a ``kept`` flag per vector.

    Two rows are linked if and only if the double-precision cosine similarity of their ``embedding`` is at least
    ``settings.cosine``. Identical vectors are always linked, and are deduplicated before the join.

    A row has no links if its id is null, or its vector is null, empty or zero or has a null or non-finite component.
    Vectors of different lengths are never linked. Every input row produces one output row; duplicate rows count as
    links to each other, and rows with the same id belong to the same component. Empty input produces no rows. Other
    columns are ignored.
    """
    embedding_type = (
        "array<float>"
        if column_type_string(vectors, "embedding") == "array<float>"
        else "array<double>"
    )
    rows = vectors.select(
        F.col("vec_id").alias("node"), F.col("embedding").cast(embedding_type)
    )
    is_finite = F.forall(
        "embedding", lambda value: F.ifnull(F.abs(value) < math.inf, F.lit(False))
    )
    is_valid = (
        F.isnotnull("node")
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    distinct = (
        rows.filter(is_valid)
        .groupBy("embedding")
        .agg(F.min("node").alias("node"), F.count("*").alias("copies"))
    )
    shape = F.struct(
        F.count("*").alias("rows"), F.ceil(F.avg(F.size("embedding"))).alias("dims")
    )
    points, shape = store_with_metric(
        distinct.withColumn("point", F.monotonically_increasing_id()), "points", shape
    )

    n_signs = choose_sign_bits(settings, shape.rows, shape.dims or 1)
    id_type = column_type_string(rows, "node")
    links = map_groups(
        _build_tiles(points, n_signs, settings),
        [*_CELL_KEYS, "tile"],
        partial(_find_tile_links, settings, n_signs),
        f"point bigint, n_links bigint, node {id_type}, reaches {id_type}",
    )
    links = store(links, "links")

    repeated_points = store(
        points.filter("copies > 1").withColumnRenamed("node", "reaches"),
        "repeated-points",
    )
    exact_duplicates = store(
        rows.filter(F.isnotnull("node"))
        .join(repeated_points, "embedding")
        .drop("embedding"),
        "twins",
    )
    components = connected_components(
        links.select("node", "reaches").union(
            exact_duplicates.select("node", "reaches")
        )
    )
    members = (
        points.filter("copies = 1")
        .select(*_POINT_COLUMNS)
        .union(exact_duplicates.select(*_POINT_COLUMNS))
    )
    link_counts = null_safe_join(
        members,
        links.groupBy("point").agg(F.sum("n_links").alias("n_links")),
        ["point"],
        "left",
    )
    link_counts = link_counts.select(
        "node", (F.zeroifnull("n_links") + F.col("copies") - 1).alias("n_links")
    )
    invalid_rows = rows.filter(~is_valid.eqNullSafe(True)).select("node", F.lit(0))
    return (
        link_counts.union(invalid_rows)
        .join(components, "node", "left")
        .select(
            F.col("node").alias("vec_id"),
            "n_links",
            F.coalesce("component", "node").alias("component_id"),
            F.isnull("component").alias("kept"),
        )
    )
