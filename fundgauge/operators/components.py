"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame

from fundgauge.functions.sql import exprs
from fundgauge.operators.skew import skew_aware_join
from fundgauge.session import materialize


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``node, root`` for every non-root node in a two-column edge list.

    A component's root is its smallest node. Each iteration roughly halves the longest path and
    never increases the edge count, and no node's adjacency list is ever collected.
    """
    edges = materialize(_orient_edges(edge_list))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _orient_edges(edges: DataFrame) -> DataFrame:
    src, dst = edges.columns
    return (
        edges.filter(f"{src} != {dst}")
        .selectExpr(f"greatest({src}, {dst}) AS node", f"least({src}, {dst}) AS root")
        .distinct()
    )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(*exprs("min(root) AS smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    joined = skew_aware_join(edges, min_neighbours, ["root"], "left")
    return _orient_edges(
        joined.selectExpr("node", "coalesce(smallest, root) AS target")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = skew_aware_join(edges, _find_min_neighbours(edges), ["node"])
    return _orient_edges(
        joined.selectExpr("if(root = smallest, node, root) AS source", "smallest")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node pointing to a root has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (member, points)"
    )
    violation_flags = endpoints.groupBy("member").agg(
        *exprs("any(points) AND count(*) > 1 AS tangled")
    )
    return violation_flags.filter("tangled").isEmpty()
