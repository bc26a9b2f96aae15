"""Joins that handle data skew, where a single join key may account for a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallyworks.functions.columns import all_of
from tallyworks.session import (
    get_broadcast_threshold,
    get_rows_per_task,
    get_shuffle_partitions,
)
from tallyworks.workspace import checkpoint_with_count, checkpoint_with_metrics

GROUP_SIZE_COLUMN = "_group_rows"

# Estimated size of a value in a broadcast table, including padding and hash slots but excluding string data.
_BYTES_PER_VALUE = 16
# A shuffle hash join avoids a sort but can't spill, so each task's build side must stay small.
_HASH_JOIN_BYTES_PER_TASK = 32 * 2**20
# Any group outside the 10,000 largest holds less than 1/10,000 of the rows.
_MAX_SALTED_GROUPS = 10_000
# Tiles are hash-partitioned, so the load is only balanced if each task gets several.
_TILES_PER_TASK = 16


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Lazily join ``left`` to ``right`` on ``keys`` using null-safe equality.

    Adaptive query execution (AQE) broadcasts the right side if it is small, and otherwise splits skewed
    partitions across tasks. Splitting requires that both sides come directly from a shuffle and that nothing
    downstream relies on the join's partitioning, which rules out a plain join to an aggregate on the
    same keys. Null-safe keys are hashed differently from grouping keys, so this join qualifies.
    """
    aliases = {key: f"_fact_key_{i}" for i, key in enumerate(keys)}
    join_condition = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def group_size_agg() -> Column:
    """Return the per-group row count aggregate required by ``skew_aware_join``."""
    return F.count("*").alias(GROUP_SIZE_COLUMN)


def size_stats_agg(df: DataFrame, condition: Column | bool = True) -> Column:
    """Return an aggregate of size statistics for ``skew_aware_join``: estimated ``bytes`` and ``largest_group``."""
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    string_cols += [
        F.to_json(name)
        for name, dtype in df.dtypes
        if dtype.startswith(("array", "struct"))
    ]
    num_elements = sum(
        F.zeroifnull(F.array_size(name))
        for name, dtype in df.dtypes
        if dtype.startswith("array")
    )
    row_bytes = (len(df.columns) + num_elements) * _BYTES_PER_VALUE + F.octet_length(
        F.concat_ws("", *string_cols)
    )
    return F.struct(
        F.zeroifnull(F.sum(F.when(F.lit(condition), row_bytes))).alias("bytes"),
        F.zeroifnull(F.max(F.when(F.lit(condition), F.col(GROUP_SIZE_COLUMN)))).alias(
            "largest_group"
        ),
    )


def skew_aware_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    size: Row | None = None,
    salt_by: str | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup`` with ``null_safe_join``, choosing the join strategy from size statistics.

    ``lookup`` must have one row per key and include the ``group_size_agg`` column. It is checkpointed and
    measured unless its ``size_stats_agg`` result is passed as ``size``. If it is within the session's broadcast
    threshold, ``df`` is not shuffled. Otherwise both sides are shuffled, and keys with too many rows for one
    task are salted. Using row counts also detects skew from identical rows, which compress too well for AQE
    to notice.

    The salt is derived from the partition ID so that it is stable across task retries. An upstream join can
    concentrate a key in a few partitions; in that case, pass a column as ``salt_by`` instead.
    """
    if size is None:
        lookup, metrics = checkpoint_with_metrics(lookup, size=size_stats_agg(lookup))
        size = metrics["size"]
    spark = df.sparkSession
    if size.bytes <= get_broadcast_threshold(spark):
        return null_safe_join(
            df, F.broadcast(lookup.drop(GROUP_SIZE_COLUMN)), keys, how
        )
    if size.largest_group > get_rows_per_task(spark):
        df, lookup = _add_salt(
            df,
            lookup,
            lookup,
            keys,
            F.col(salt_by) if salt_by else F.spark_partition_id(),
        )
        keys = [*keys, "_salt"]
    strategy = (
        "shuffle_hash"
        if size.bytes <= _HASH_JOIN_BYTES_PER_TASK * get_shuffle_partitions(spark)
        else "merge"
    )
    return null_safe_join(
        df, lookup.drop(GROUP_SIZE_COLUMN).hint(strategy), keys, how
    ).drop("_salt")


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that have a match in ``keys_df``, whose columns are the join keys."""
    return _filter_by_keys(df, keys_df, "left_semi")


def anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that have no match in ``keys_df``, whose columns are the join keys."""
    return _filter_by_keys(df, keys_df, "left_anti")


def _filter_by_keys(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join to ``keys_df``, broadcasting it if small and otherwise salting the hot keys of ``df``."""
    keys = keys_df.columns
    lookup = keys_df.withColumn(GROUP_SIZE_COLUMN, F.lit(0))
    lookup, metrics = checkpoint_with_metrics(lookup, size=size_stats_agg(lookup))
    if metrics["size"].bytes <= get_broadcast_threshold(df.sparkSession):
        return null_safe_join(df, F.broadcast(lookup), keys, how)
    df, lookup = _add_salt(
        df,
        lookup,
        df.groupBy(*keys).agg(group_size_agg()),
        keys,
        F.spark_partition_id(),
    )
    return null_safe_join(df, lookup, [*keys, "_salt"], how).drop("_salt")


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    key_counts: DataFrame,
    left_id: str,
    right_id: str | None = None,
) -> DataFrame:
    """Perform a many-to-many inner join, splitting hot keys by output row count rather than input size.

    ``key_counts`` has the join keys followed by ``left_rows`` and ``right_rows``. If a key's output is too large
    for one task, it is split into a grid of square tiles (fragment-and-replicate). Each side is hashed by its ID
    along one axis of the grid and replicated along the other. Without ``right_id``, the right side has one row
    per key, weighted as ``right_rows`` rows, and only the left side is split.
    """
    spark = left.sparkSession
    keys = key_counts.columns[:-2]
    output_rows = F.col("left_rows").cast("double") * F.col("right_rows")
    hot_keys = (
        key_counts.filter(output_rows > get_rows_per_task(spark))
        .orderBy(output_rows.desc(), *keys)
        .limit(_MAX_SALTED_GROUPS)
    )
    tile_side = F.sqrt(
        F.greatest(
            F.lit(get_rows_per_task(spark)), output_rows / get_shuffle_partitions(spark)
        )
        / _TILES_PER_TASK
    )
    grid_dims = {
        "_down": F.ceil(F.col("left_rows") / tile_side),
        "_across": F.ceil(F.col("right_rows") / tile_side),
    }
    if right_id is None:
        grid_dims = {
            "_down": F.least(F.ceil(output_rows / tile_side**2), "left_rows"),
            "_across": F.lit(1).cast("bigint"),
        }
    grids, num_hot_keys = checkpoint_with_count(
        hot_keys.withColumns(grid_dims).select(*keys, *grid_dims)
    )
    if not num_hot_keys:
        return null_safe_join(left, right, keys)
    # Use the same key type on both sides, including nullability, so the join reuses their partitioning.
    tile_key = F.struct(*grids.columns).cast(grids.schema.toNullable())

    def partition_by_tile(
        df: DataFrame, id_col: str, hash_axis: str, replica_axis: str
    ) -> DataFrame:
        with_grid = null_safe_join(df, F.broadcast(grids), keys, "left").fillna(
            1, list(grid_dims)
        )
        hashed = with_grid.withColumn(
            hash_axis, F.pmod(F.xxhash64(id_col), F.col(hash_axis))
        )
        replicated = hashed.withColumn(
            replica_axis, F.explode(F.sequence(F.lit(0), F.col(replica_axis) - 1))
        )
        # An explicit partition count stops AQE from coalescing partitions based on their small input size.
        return (
            replicated.withColumn("_tile", tile_key)
            .drop(*grid_dims)
            .repartition(get_shuffle_partitions(spark), "_tile")
        )

    left = partition_by_tile(left, left_id, "_down", "_across")
    right = partition_by_tile(right, right_id or keys[0], "_across", "_down")
    return left.join(right.drop(*keys), "_tile").drop("_tile")


def _add_salt(
    df: DataFrame,
    lookup: DataFrame,
    key_counts: DataFrame,
    keys: Sequence[str],
    salt_source: Column,
) -> tuple[DataFrame, DataFrame]:
    """Add ``_salt`` to both sides: each ``df`` row gets one salt, and hot ``lookup`` keys are replicated per salt."""
    tasks_needed = F.ceil(F.col(GROUP_SIZE_COLUMN) / get_rows_per_task(df.sparkSession))
    hot_keys = key_counts.select(*keys, tasks_needed.alias("_salts")).filter(
        "_salts > 1"
    )
    top_hot_keys = F.broadcast(
        hot_keys.orderBy(F.desc("_salts"), *keys).limit(_MAX_SALTED_GROUPS)
    )
    num_salts = F.coalesce("_salts", F.lit(1))

    def with_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        return (
            null_safe_join(side_df, top_hot_keys, keys, "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    return with_salt(df, F.pmod(F.hash(salt_source), num_salts)), with_salt(
        lookup, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
