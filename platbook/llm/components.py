"""Connected components by alternating large-star and small-star.

From Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Neither step increases the edge count.
Each node's minimum neighbour comes from a partial aggregate and a salted join, so no neighbourhood is ever collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platbook.operators.skew import with_group_aggregates
from platbook.sources.scratch import materialize


def star_components(edges: DataFrame) -> DataFrame:
    """Map each node to the minimum node of its connected component, given undirected edges (node, parent).

    The minimum node has no row. Each step is written to shared storage to limit recomputation after executor loss.
    """
    endpoint_cols = ["node", "parent"]
    directed_edges = edges.select(
        F.greatest(*endpoint_cols).alias("node"),
        F.least(*endpoint_cols).alias("parent"),
    )
    edges = materialize(
        directed_edges.where(F.col("node") != F.col("parent")).distinct()
    )
    while not _has_converged(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood, including the node itself."""
    neighbours = with_group_aggregates(
        _symmetrize_edges(edges), ["centre"], "other", [F.min("other").alias("least")]
    )
    larger_neighbours = neighbours.where(F.col("other") > F.col("centre"))
    return larger_neighbours.select(
        F.col("other").alias("node"), F.least("least", "centre").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    neighbours = with_group_aggregates(
        edges, ["node"], "parent", [F.min("parent").alias("least")]
    )
    child_node = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    return neighbours.select(
        child_node.alias("node"), F.col("least").alias("parent")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("centre")
        .agg(F.min("other").alias("least"), F.count("*").alias("degree"))
    )
    return (
        nodes.where((F.col("least") < F.col("centre")) & (F.col("degree") > 1)).count()
        == 0
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, parent, parent, node) AS (centre, other)")
