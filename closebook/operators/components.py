"""Connected components by alternating large-star and small-star contractions.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The algorithm needs
roughly O(log n) iterations even for long chains, and never increases the edge count.
"""

from pyspark.sql import DataFrame

from closebook.functions.sql import exprs
from closebook.operators.joins import join_large
from closebook.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component.

    ``edges`` must have two columns of the same type. Nodes that are their own root are omitted.
    """
    graph = edges.toDF("a", "b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    graph = _materialize_edges(graph)
    while not _is_star_forest(graph):
        graph = _materialize_edges(_small_star(_materialize_edges(_large_star(graph))))
    return graph


def _materialize_edges(edges: DataFrame) -> DataFrame:
    return materialize(edges.filter("node != root").distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_roots = edges.groupBy(*exprs("node AS root")).agg(*exprs("min(root) AS least"))
    joined = join_large(edges, min_roots, ["root"], "left")
    return joined.selectExpr("node", "coalesce(least, root) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_roots = edges.groupBy("node").agg(*exprs("min(root) AS least"))
    neighbours = join_large(edges, min_roots, ["node"]).select("root", "least")
    return min_roots.union(neighbours).toDF("node", "root")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node has one root and no root has a root of its own."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (member, is_leaf)"
    )
    nodes = endpoints.groupBy("member").agg(
        *exprs("bool_or(is_leaf) AND count(*) > 1 AS tangled")
    )
    return nodes.filter("tangled").isEmpty()
