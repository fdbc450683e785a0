"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.frames import store
from wakeline.operators.skew import lookup_join


def _min_parents(edges: DataFrame) -> DataFrame:
    return store(edges.groupBy("node").agg(F.min("parent").alias("least")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Repoint each edge to its parent's minimum parent, if there is one."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    joined = lookup_join(edges, grandparents, "parent", "left")
    return joined.selectExpr("node", "coalesce(least, parent) AS parent")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    joined = lookup_join(edges, _min_parents(edges), "node")
    return joined.selectExpr(
        "if(parent = least, node, parent) AS node", "least AS parent"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has no other edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, has_parent)"
    )
    nodes = endpoints.groupBy("node").agg(
        F.expr("bool_or(has_parent) AND count(*) > 1 AS inner")
    )
    return nodes.where(F.col("inner")).count() == 0


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return each ``node`` with its component's ``root``, given edges between ids ``a`` and ``b``.

    The root is the minimum node id in a component and has no row of its own. Neighbours are only
    aggregated, never collected into adjacency lists, and each iteration's edges are materialized
    in the shared directory.
    """
    directed_edges = pairs.where("a <> b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS parent"
    )
    edges = store(directed_edges.distinct())
    while not _is_star_forest(edges):
        edges = store(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("parent", "root")
