"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is a min with partial aggregation and a join that Spark can split on skew, so there is no
limit on node degree. The number of steps is logarithmic in the component size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarescore.session import checkpoint


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edges ``(a, b)`` to its ``root``, the smallest node in its component.

    Root nodes have no row of their own in the result.
    """
    edges = input_edges.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS other"
    )
    edges = checkpoint(edges.distinct())
    while not _is_forest_of_stars(edges):
        edges = checkpoint(_small_star(checkpoint(_large_star(edges))))
    return edges.withColumnRenamed("other", "root")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    by_node = _symmetrize_edges(edges).groupBy("node")
    node_status = by_node.agg(F.expr("min(other) < node AND count(*) > 1 AS unsettled"))
    return node_status.filter("unsettled").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("node").alias("other")).agg(
        F.min("other").alias("least")
    )
    return edges.join(min_neighbours, "other", "left").selectExpr(
        "node", "coalesce(least, other) AS other"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("node").agg(F.min("other").alias("least"))
    joined = edges.join(min_neighbours, "node")
    return joined.selectExpr(
        "if(other = least, node, other) AS node", "least AS other"
    ).distinct()
