"""Connected components of a graph.

This is the alternating large-star, small-star algorithm of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). Paths shrink geometrically and the number of edges never grows. A
node's neighbours are aggregated rather than collected, so high-degree nodes add no extra cost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.operators.joins import SaltingSpec, lookup
from starmill.scratch import materialize


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node in its connected component.

    The columns ``src`` and ``dst`` hold the endpoints of undirected edges. Roots and isolated
    nodes have no row in the result.
    """
    # From here on every edge points from its larger endpoint, "node", to its smaller one, "root".
    directed_edges = edges.where(f"{src} != {dst}").selectExpr(
        f"greatest({src}, {dst}) as node", f"least({src}, {dst}) as root"
    )
    graph = materialize(directed_edges.distinct())
    while not _is_star_forest(graph):
        graph = materialize(_small_star(_large_star(graph), like=graph))
    return graph


def _min_neighbours(graph: DataFrame, key_alias: str) -> DataFrame:
    return graph.groupBy(F.col("node").alias(key_alias)).agg(
        F.min("root").alias("least")
    )


def _large_star(graph: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup(
        graph,
        _min_neighbours(graph, "root"),
        ["root"],
        spread=SaltingSpec(graph, "node"),
    )
    return joined.selectExpr("node", "coalesce(least, root) as root").distinct()


def _small_star(graph: DataFrame, like: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour.

    ``like`` is a materialized graph with the same high-degree nodes, used to detect hot keys.
    """
    joined = lookup(
        graph,
        _min_neighbours(graph, "node"),
        ["node"],
        spread=SaltingSpec(like, "root"),
    )
    return joined.selectExpr(
        "if(root = least, node, root) as node", "least as root"
    ).distinct()


def _is_star_forest(graph: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has no other edge."""
    endpoints = graph.selectExpr("stack(2, node, true, root, false) as (id, points)")
    node_flags = endpoints.groupBy("id").agg(
        F.expr("bool_or(points) and count(*) > 1 as tangled")
    )
    return node_flags.where("tangled").isEmpty()
