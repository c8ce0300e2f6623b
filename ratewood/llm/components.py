"""Distributed connected components, implemented with DataFrame operations only."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewood.operators.joins import ROWS_PER_SLICE, salted_join
from ratewood.workspace import Stage


def connected_components(raw_edges: DataFrame, stage: Stage) -> DataFrame:
    """Label each node with the smallest node in its connected component.

    In each iteration, every node takes its smallest neighbour as its parent. An edge to a parent is
    redirected to the grandparent, and every other edge to the parents of its endpoints. Path
    lengths halve and the edge count never grows, until each component is a star centred on its
    smallest node.

    Args:
        raw_edges: Edge list with non-null columns ``a`` and ``b`` of any orderable type.

    Returns:
        ``node`` and ``root`` for every node that is not the root of its component.
    """
    while True:
        edges = stage(_normalize_edges(raw_edges))
        endpoints = edges.selectExpr("stack(2, high, low, low, NULL) AS (node, parent)")
        agg_exprs = (
            "min(parent) AS parent",
            "count(parent) AS n_lower",
            "count(*) AS degree",
        )
        children = stage(
            endpoints.groupBy("node").agg(*map(F.expr, agg_exprs)).filter("n_lower > 0")
        )
        n_edges, n_internal_nodes = children.agg(
            F.sum("n_lower"), F.expr("count_if(degree > 1)")
        ).first()
        if not n_internal_nodes:
            return children.selectExpr("node", "parent AS root")
        for join_key, other_endpoint in ("high", "low"), ("low", "high"):
            parents = children.selectExpr(
                f"node AS {join_key}", f"parent AS {join_key}_parent"
            )
            if n_edges > ROWS_PER_SLICE:
                edges = salted_join(edges, parents, join_key, [other_endpoint], "left")
            else:
                edges = edges.join(parents, join_key, "left")
        raw_edges = edges.selectExpr(
            "if(low = high_parent, high, high_parent) AS a",
            "coalesce(low_parent, low) AS b",
        )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    return edges.filter("a != b").select(*endpoints).distinct()
