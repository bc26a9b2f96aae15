"""Record linkage: group rows that are transitively connected through shared values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.columns import ColumnOrName
from tallyworks.operators.kernels import label_components
from tallyworks.operators.skew import (
    GROUP_SIZE_COLUMN,
    group_size_agg,
    skew_aware_join,
    size_stats_agg,
)
from tallyworks.session import get_rows_per_task
from tallyworks.workspace import (
    checkpoint,
    checkpoint_with_count,
    checkpoint_with_metrics,
)


def _distinct_edges(df: DataFrame, src: ColumnOrName, dst: ColumnOrName) -> DataFrame:
    return (
        df.select(F.least(src, dst).alias("a"), F.greatest(src, dst).alias("b"))
        .where("a != b")
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the bigint edge list ``(a, b)`` with its ``component``, ignoring self-loops.

    A component is identified by one of its nodes. Each iteration merges every node into the node with the
    lowest hash among itself and its neighbours. This shrinks any graph, including chains, by a constant
    factor on average, so the iteration count is logarithmic in graph size (randomised contraction; Bögeholz,
    Brand and Todor, 2020). Once the remaining edges fit in one task, they are labelled in a single partition.
    """
    contractions = []
    edges, num_edges = checkpoint_with_count(_distinct_edges(edges, "a", "b"))
    while num_edges > get_rows_per_task(edges.sparkSession):
        a, b = (
            F.struct(
                F.xxhash64(endpoint, F.lit(len(contractions))),
                F.col(endpoint).alias("node"),
            )
            for endpoint in "ab"
        )
        candidates = edges.select(
            F.explode(F.array("a", "b")).alias("node"), F.least(a, b).alias("offer")
        )
        mapping = candidates.groupBy("node").agg(
            F.min("offer")["node"].alias("component"), group_size_agg()
        )
        mapping, metrics = checkpoint_with_metrics(
            mapping, size=size_stats_agg(mapping)
        )
        contractions.append(mapping.drop(GROUP_SIZE_COLUMN))
        for endpoint, other_endpoint in (("a", "b"), ("b", "a")):
            renamed = mapping.toDF(endpoint, f"new_{endpoint}", GROUP_SIZE_COLUMN)
            edges = skew_aware_join(
                edges, renamed, [endpoint], size=metrics["size"], salt_by=other_endpoint
            )
        edges, num_edges = checkpoint_with_count(
            _distinct_edges(edges, "new_a", "new_b")
        )

    labels = edges.coalesce(1).mapInPandas(
        label_components, "node bigint, component bigint"
    )
    for mapping in reversed(contractions):
        sizes = mapping.groupBy("component").agg(group_size_agg())
        component_labels = sizes.join(
            labels.toDF("component", "later"), "component", "left"
        )
        propagated = skew_aware_join(
            mapping, component_labels, ["component"], salt_by="node"
        )
        labels = checkpoint(
            propagated.select(
                "node", F.coalesce("later", "component").alias("component")
            )
        )
    return labels


def group_linked_records(
    df: DataFrame, row_id: str, link_cols: Sequence[str]
) -> DataFrame:
    """Return each bigint ``row_id`` with its ``group_id`` (the lowest ID in the group) and ``group_size``.

    Rows are linked if they share a non-null value in any of ``link_cols``. Each value is represented by its
    lowest row ID, and the graph connects only those representatives, so a value shared by any number of
    rows becomes a single node.
    """
    rows = df.select(row_id, *link_cols)
    min_id_cols = [f"_first_of_{link_col}" for link_col in link_cols]
    for link_col, min_id_col in zip(link_cols, min_id_cols):
        min_id = F.when(F.col(link_col).isNotNull(), F.min(row_id)).alias(min_id_col)
        rows = skew_aware_join(
            rows,
            df.groupBy(link_col).agg(min_id, group_size_agg()),
            [link_col],
            salt_by=row_id,
        )
    rows = checkpoint(
        rows.select(row_id, *min_id_cols, F.least(row_id, *min_id_cols).alias("node"))
    )

    labels = connected_components(
        rows.select(
            F.col("node").alias("a"), F.explode(F.array(*min_id_cols)).alias("b")
        )
    )
    nodes = rows.groupBy("node").count().join(labels, "node", "left")
    nodes = checkpoint(nodes.withColumn("component", F.coalesce("component", "node")))
    aggregates = [F.min("node").alias("group_id"), F.sum("count").alias("group_size")]
    grouped = skew_aware_join(
        nodes,
        nodes.groupBy("component").agg(*aggregates, group_size_agg()),
        ["component"],
    )
    node_groups = grouped.withColumnRenamed("count", GROUP_SIZE_COLUMN).drop(
        "component"
    )
    return skew_aware_join(rows, node_groups, ["node"], salt_by=row_id).select(
        row_id, "group_id", "group_size"
    )
