"""Row numbering, ranking, running totals and top-k that avoid sorting a large table or group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyworks.functions.columns import ColumnOrName
from tallyworks.operators.skew import null_safe_join, group_size_agg, skew_aware_join
from tallyworks.session import get_rows_per_task
from tallyworks.workspace import checkpoint, checkpoint_with_count


def with_row_number(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    by: Sequence[str] = (),
    name: str = "row_no",
    size_name: str | None = None,
) -> DataFrame:
    """Add a 1-based row number, per group or globally, and the group size if ``size_name`` is set.

    The sort range-partitions the table, so a large group spans many partitions. A row's number is its position
    within its partition plus the group's row count in earlier partitions, so the window only processes one row
    per group and partition. The sorted data is checkpointed because range boundaries are sampled and must be
    stable across both reads. Rows that tie on ``by`` and ``order_by`` share a partition, so ``order_by`` should
    end with a unique column.
    """
    position_cols = {
        "_slice": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    sorted_df = checkpoint(df.orderBy(*by, *order_by).withColumns(position_cols))
    partition_stats = sorted_df.groupBy(*by, "_slice").agg(
        F.count("*").alias("_rows"), F.max("_serial").alias("_last")
    )
    group_window = Window.partitionBy(*by)
    offsets = partition_stats.select(
        *by,
        "_slice",
        (F.sum("_rows").over(group_window.orderBy("_slice")) - F.col("_last")).alias(
            "_shift"
        ),
        *([F.sum("_rows").over(group_window).alias(size_name)] if size_name else []),
    )
    # Without grouping keys there is one offset per shuffle partition, so broadcasting is safe at any table size.
    joined = null_safe_join(
        sorted_df, offsets if by else F.broadcast(offsets), [*by, "_slice"]
    )
    return joined.withColumn(name, F.col("_serial") + F.col("_shift")).drop(
        "_slice", "_serial", "_shift"
    )


def with_rank(
    df: DataFrame,
    order_col: str,
    descending: bool = True,
    name: str = "rank_no",
    by: Sequence[str] = (),
) -> DataFrame:
    """Add each row's 1-based rank by ``order_col`` within its group, treating null as the lowest value.

    Ties share a rank and leave gaps, as in SQL ``RANK``. If the row count fits in one task, the table is ranked
    in a single partition; otherwise ranks are derived from ``with_row_number``.
    """
    sort_order = (
        F.desc_nulls_last(order_col) if descending else F.asc_nulls_first(order_col)
    )
    checkpointed, row_count = checkpoint_with_count(df)
    if row_count <= get_rows_per_task(df.sparkSession):
        return checkpointed.coalesce(1).withColumn(
            name,
            F.rank().over(Window.partitionBy(*by).orderBy(sort_order)).cast("bigint"),
        )
    with_tiebreaker = checkpointed.withColumn("_tie", F.monotonically_increasing_id())
    numbered = with_row_number(with_tiebreaker, [sort_order, "_tie"], by, name="_place")
    ranks = numbered.groupBy(*by, order_col).agg(
        F.min("_place").alias(name), group_size_agg()
    )
    return skew_aware_join(checkpointed, ranks, [*by, order_col])


def top_k(
    df: DataFrame, order_by: Sequence[ColumnOrName], k: int, name: str = "rank_no"
) -> DataFrame:
    """Return the first ``k`` rows by ``order_by``, numbered from 1. Each task emits only its local top ``k``."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn(name, F.row_number().over(Window.orderBy(*order_by)).cast("long"))
    )


def top_k_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    name: str = "rank_no",
) -> DataFrame:
    """Return the first ``k`` rows of each group by ``order_by``, numbered from 1.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000) Spark also applies the limit before
    the shuffle, so each task shuffles at most ``k`` rows for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn(name, row_number).filter(F.col(name) <= k)


def select_every_nth_row(
    df: DataFrame, order_by: Sequence[ColumnOrName], start: int, step: int
) -> DataFrame:
    """Return every ``step``-th row in sort order, beginning at index ``start``, with its 0-based ``row_pos``."""
    if start < 0 or step < 1:
        raise ValueError("start must be at least 0 and step at least 1")
    row_pos = F.col("row_pos")
    indexed = with_row_number(df, order_by, name="row_pos").withColumn(
        "row_pos", row_pos - 1
    )
    return indexed.filter((row_pos >= start) & ((row_pos - start) % step == 0))


def cumulative_window(by: Sequence[str], order_col: str) -> WindowSpec:
    """Return a window from a group's first row to the current row. Assumes ``order_col`` is unique per group."""
    return (
        Window.partitionBy(*by)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def running_total(
    df: DataFrame, by: Sequence[str], order_col: str, amount: ColumnOrName, name: str
) -> DataFrame:
    """Return the inclusive cumulative sum of ``amount``, with one row per group and ``order_col`` value.

    The total is null until the first non-null amount and carries forward over later nulls. Rows are
    pre-aggregated, so the window holds one row per ``order_col`` value (e.g. per day) regardless of group size.
    """
    subtotals = df.groupBy(*by, order_col).agg(F.sum(amount).alias(name))
    return subtotals.withColumn(
        name, F.sum(name).over(cumulative_window(by, order_col))
    )


def reindex(df: DataFrame, key: str, labels: Sequence[str], name: str) -> DataFrame:
    """Return the rows matching ``labels``, with each label's 1-based position. Missing labels get a null-filled row."""
    labels_df = df.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(F.lit(list(labels)))
    )
    return labels_df.select(
        (F.col("pos") + 1).alias(name), F.col("col").alias(key)
    ).join(df, key, "left")
