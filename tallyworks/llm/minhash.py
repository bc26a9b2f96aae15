"""Near-duplicate text detection with MinHash (Broder, 1997).

Texts with identical shingle sets are deduplicated first. The rest are bucketed by LSH band, grouped into candidate
clusters by full-signature agreement, and verified within each cluster against their full shingle sets.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    lengths_to_row_indices,
    splitmix64,
)
from tallyworks.llm.components import connected_components
from tallyworks.llm.set_links import BLOCK_SETS, block_count, cluster_within_groups
from tallyworks.llm.sieve import might_contain
from tallyworks.llm.tasks import spread, store, store_with_metric, make_text_udf
from tallyworks.llm.words import split_words
from tallyworks.operators.skew import null_safe_join

_MINHASH_DTYPE = np.dtype("<u4")
_SHINGLES_PER_STEP = 512
# False negative probability of signature verification for a pair exactly at the similarity threshold.
_VERIFICATION_ERROR_PROBABILITY = 1e-9


class MinHashConfig(NamedTuple):
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity ``s`` shares no band with probability ``(1 - s ** band_rows) ** bands``: by default 3 in a
    million at 0.8, and 7 in a billion at 0.85.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 5
    block_sets: int = BLOCK_SETS
    seed: int = 0

    @property
    def n_hashes(self) -> int:
        """The number of hash values in a signature."""
        return self.bands * self.band_rows

    @property
    def least_agreement(self) -> int:
        """The minimum number of matching signature positions, from the lower binomial tail at the threshold."""
        n, s = self.n_hashes, self.similarity
        cdf = accumulate(
            math.comb(n, k) * s**k * (1 - s) ** (n - k) for k in range(n + 1)
        )
        return max(
            self.band_rows,
            sum(probability <= _VERIFICATION_ERROR_PROBABILITY for probability in cdf),
        )


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes; fewer than ``width`` words form one shingle."""
    words = split_words(texts)
    # Zero-pad each text so that shingles do not cross text boundaries.
    padded = np.zeros(len(words.codes) + width * (len(texts) + 1), np.uint64)
    padded[
        np.arange(len(words.codes)) + width * lengths_to_row_indices(words.counts)
    ] = words.hashes()[words.codes]
    shingles = padded[:-width]
    for offset in range(1, width):
        shingles = splitmix64(shingles) + padded[offset : offset - width]
    starts = words.offsets[:-1] + width * np.arange(len(texts))
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    sorted_shingles = (
        np.sort(shingles[start : start + count]) for start, count in zip(starts, counts)
    )
    return [
        np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])
        for hashes in sorted_shingles
    ]


def signatures(sets: list[np.ndarray], settings: MinHashConfig) -> np.ndarray:
    """Compute each set's MinHash signature with random multiply-add-shift hashes (strongly universal on 32 bits)."""
    factors, terms = np.random.default_rng(settings.seed).integers(
        2**64, size=(2, settings.n_hashes), dtype=np.uint64
    )
    minhashes = np.full((len(sets), settings.n_hashes), 2**64 - 1, np.uint64)
    for signature, shingles in zip(minhashes, sets):
        for start in range(0, len(shingles), _SHINGLES_PER_STEP):
            hashed = (
                shingles[start : start + _SHINGLES_PER_STEP, None] >> 32
            ) * factors
            hashed += terms
            np.minimum(signature, hashed.min(axis=0), out=signature)
    return (minhashes >> 32).astype(_MINHASH_DTYPE)


def _compute_sketches(settings: MinHashConfig, texts: pa.Array) -> pa.StructArray:
    sets = shingle_sets(texts, settings.shingle_words)
    columns = {
        "n_shingles": pa.array(map(len, sets), pa.int64()),
        "fingerprint": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
        "signature": to_binary_array(
            signatures(sets, settings).ravel(),
            np.arange(len(sets) + 1) * settings.n_hashes,
        ),
    }
    return pa.StructArray.from_arrays(columns.values(), columns.keys())


def _encode_shingles(width: int, texts: pa.Array) -> pa.BinaryArray:
    sets = shingle_sets(texts, width)
    return to_binary_array(
        np.concatenate(sets), lengths_to_offsets(list(map(len, sets)))
    )


def _decode_shingles(
    encoded: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(encoded)
    return data.view(np.uint64), offsets // 8


def _decode_signatures(
    encoded: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Decode signatures into sets of (position, minhash) pairs, so that set intersection gives the matches."""
    data, offsets = flatten_bytes(encoded)
    hashes = data.view(_MINHASH_DTYPE).reshape(len(encoded), -1)
    return (
        np.arange(hashes.shape[1], dtype=np.uint64) << 32 | hashes
    ).ravel(), offsets // _MINHASH_DTYPE.itemsize


def _build_sketch_table(docs: DataFrame, settings: MinHashConfig) -> DataFrame:
    schema = "struct<n_shingles: bigint, fingerprint: binary, signature: binary>"
    sketch = make_text_udf(
        docs.sparkSession, partial(_compute_sketches, settings), schema
    )("text")
    sketches = spread(docs).select(
        F.col("doc_id").alias("node"), sketch.alias("sketch")
    )
    return store(sketches.select("node", "sketch.*"), "sketches")


def _build_lsh_buckets(signature_df: DataFrame, settings: MinHashConfig) -> DataFrame:
    """Return the members of LSH buckets with multiple documents, deduplicating buckets with identical members."""
    band_bytes = settings.band_rows * _MINHASH_DTYPE.itemsize
    band = F.explode(F.sequence(F.lit(0), F.lit(settings.bands - 1)))
    bucket_key = F.xxhash64(
        "band", F.substring("features", F.col("band") * band_bytes + 1, band_bytes)
    )
    bands = signature_df.withColumn("band", band).select(
        "node", "n_features", bucket_key.alias("bucket")
    )
    size, node_hash = F.count("*"), F.xxhash64("node")
    group_id = F.xxhash64(
        size, F.sum(F.shiftright(node_hash, 40)), F.bit_xor(node_hash)
    )
    buckets = bands.groupBy("bucket").agg(
        group_id.alias("group"), block_count(settings.block_sets), size.alias("size")
    )
    candidate_buckets = store(buckets.filter("size > 1"), "buckets")
    return (
        bands.join(candidate_buckets, "bucket")
        .select("group", "node", "blocks")
        .distinct()
    )


def _find_duplicate_components(
    docs: DataFrame, sketches: DataFrame, settings: MinHashConfig
) -> DataFrame:
    """Return ``node`` and ``component`` for every document whose component contains a smaller id."""
    valid = sketches.filter("n_shingles > 0 AND node IS NOT NULL")
    distinct = valid.groupBy("fingerprint").agg(
        F.min("node").alias("node"),
        F.first("signature").alias("features"),
        (F.count("*") > 1).alias("copied"),
    )
    distinct = store(distinct, "signatures")
    exact_matches = valid.join(
        distinct.filter("copied").selectExpr("fingerprint", "node AS component"),
        "fingerprint",
    )

    minhashes = distinct.select(
        "node", "features", F.lit(settings.n_hashes).alias("n_features")
    )
    min_jaccard = Fraction(
        settings.least_agreement, 2 * settings.n_hashes - settings.least_agreement
    )
    matches = cluster_within_groups(
        _build_lsh_buckets(minhashes, settings),
        minhashes,
        _decode_signatures,
        min_jaccard,
    )
    roots = matches.select("component", "component").distinct()
    clusters = store(matches.union(roots).toDF("node", "group"), "families")

    candidates = docs.filter(might_contain(F.col("doc_id"), clusters.select("node")))
    texts = (
        candidates.select(F.col("doc_id").alias("node"), "text")
        .join(clusters, "node")
        .distinct()
    )
    shingles = make_text_udf(
        docs.sparkSession, partial(_encode_shingles, settings.shingle_words), "binary"
    )("text")
    sets = texts.select("group", "node", shingles.alias("features"))
    sets = store(
        sets.selectExpr("*", "length(features) div 8 AS n_features"), "shingles"
    ).filter("n_features > 0")
    block_counts = sets.groupBy("group").agg(block_count(settings.block_sets))
    members = null_safe_join(sets.select("group", "node"), block_counts, ["group"])
    similarity_threshold = Fraction(settings.similarity).limit_denominator(10_000)
    verified_matches = cluster_within_groups(
        members, sets.drop("group"), _decode_shingles, similarity_threshold
    )
    return connected_components(
        verified_matches.union(exact_matches.select("node", "component"))
    )


def near_duplicates(
    docs: DataFrame, settings: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles``, ``component_id`` (its component's smallest id) and ``kept``.

    Texts are split on ASCII whitespace, with ASCII letters lowercased. Two documents match if the Jaccard similarity
    of their full-text shingle sets is at least ``settings.similarity``; every match is verified against those sets.

    Documents with no words, a null text or a null id match nothing and are kept. Each input row produces one output
    row, and rows with the same id share a component. Empty input produces no rows. Other columns are ignored.
    """
    sketches = _build_sketch_table(docs, settings)
    return sketches.join(
        _find_duplicate_components(docs, sketches, settings), "node", "left"
    ).select(
        F.col("node").alias("doc_id"),
        "n_shingles",
        F.coalesce("component", "node").alias("component_id"),
        F.isnull("component").alias("kept"),
    )


def remove_near_duplicates(
    docs: DataFrame, settings: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that ``near_duplicates`` keeps, preserving all columns.

    Rows with the same non-null id and text are deduplicated.
    """
    sketches = _build_sketch_table(docs, settings)
    dropped_ids = _find_duplicate_components(docs, sketches, settings).select("node")
    dup_ids = (
        sketches.groupBy("node")
        .count()
        .filter("count > 1 AND node IS NOT NULL")
        .select("node")
    )
    dup_ids, has_dup_ids = store_with_metric(
        dup_ids.join(dropped_ids, "node", "anti"), "repeated", F.count("*") > 0
    )

    rows = docs.select(F.col("doc_id").alias("node"), F.struct("*").alias("doc"))
    is_candidate = might_contain(F.col("node"), dropped_ids.union(dup_ids))
    deduped = rows.filter(~is_candidate).union(
        rows.filter(is_candidate).join(dropped_ids.union(dup_ids), "node", "anti")
    )
    if has_dup_ids:
        unique_rows = (
            rows.join(dup_ids, "node", "semi")
            .groupBy("node", "doc.text")
            .agg(F.first("doc").alias("doc"))
        )
        deduped = deduped.union(unique_rows.drop("text"))
    return deduped.select("doc.*")
