"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.tasks import store_with_count, store_with_metric
from tallyworks.operators.skew import null_safe_join
from tallyworks.session import get_rows_per_task


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by its smallest node. These root nodes are omitted.

    ``raw_edges`` has two endpoint columns; direction, duplicates, self-loops and nulls are ignored. Adjacency lists
    are never materialised: each step computes minima with map-side aggregation and joins them back in a way that lets
    Spark split skewed partitions, so a single component can contain any fraction of the nodes.
    """
    endpoint_cols = raw_edges.columns
    edges = (
        raw_edges.select(
            F.greatest(*endpoint_cols).alias("high"),
            F.least(*endpoint_cols).alias("low"),
        )
        .filter("high != low")
        .distinct()
    )
    edges, n_edges = store_with_count(edges, "edges")
    while n_edges:
        # Neither step increases the edge count, so use it to choose the number of partitions and output files.
        n_partitions = -(-n_edges // get_rows_per_task(raw_edges.sparkSession))
        nodes, n_unconverged = store_with_metric(
            _summarise_neighbourhoods(edges).coalesce(n_partitions),
            "nodes",
            F.count_if("unsettled"),
        )
        if not n_unconverged:
            break
        edges, n_edges = store_with_count(
            _small_star(_large_star(edges, nodes)).coalesce(n_partitions), "edges"
        )
    return edges.toDF("node", "component")


def _summarise_neighbourhoods(edges: DataFrame) -> DataFrame:
    """Compute the minimum of each node and its neighbours, and flag nodes that are neither a star's root nor a leaf."""
    symmetric_edges = edges.selectExpr(
        "stack(2, high, low, low, high) AS (node, other)"
    )
    min_node = F.least("node", F.min("other"))
    is_unconverged = (min_node < F.col("node")) & (F.count("*") > 1)
    return symmetric_edges.groupBy("node").agg(
        min_node.alias("least"), is_unconverged.alias("unsettled")
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    neighbourhood_minima = nodes.select(F.col("node").alias("low"), "least")
    return edges.join(neighbourhood_minima, "low").select(
        "high", F.col("least").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    joined = null_safe_join(
        edges, edges.groupBy("high").agg(F.min("low").alias("least")), ["high"]
    )
    return joined.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()
