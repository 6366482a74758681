"""Root resolution and connected components in a logarithmic number of iterations.

Each iteration is materialized to shared storage, so losing an executor requires recomputing at
most the current iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count

from caretime.operators.joins import null_safe_join
from caretime.session import materialize


def resolve_roots(edges: DataFrame) -> DataFrame:
    """Return each node's ``root`` and ``depth``, given acyclic (``node``, ``target``) edges.

    A root is a target with no outgoing edge. Uses pointer jumping, which doubles the path length
    covered in each iteration.
    """
    paths = edges.selectExpr("node", "target AS root", "1 AS depth", "false AS arrived")
    while True:
        next_hops = paths.selectExpr(
            "node AS root",
            "root AS next_root",
            "depth AS next_depth",
            "arrived AS next_arrived",
        )
        extended = (
            paths.filter("NOT arrived")
            .join(next_hops, "root", "left")
            .selectExpr(
                "node",
                "coalesce(next_root, root) AS root",
                "depth + coalesce(next_depth, 0) AS depth",
                "coalesce(next_arrived, true) AS arrived",
            )
        )
        paths = materialize(extended.unionByName(paths.filter("arrived")))
        if paths.filter("NOT arrived").isEmpty():
            return paths.drop("arrived")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its connected component.

    Takes undirected (``a``, ``b``) edges. Roots have no output row. Large-star and small-star steps
    alternate until the graph is a star forest (Kiveris et al., "Connected Components in MapReduce
    and Beyond"). Neither step increases the edge count, and each is an aggregation plus a join, so
    no task has to hold all of a node's neighbours.
    """
    parent_edges = edges.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    while True:
        parent_edges = materialize(parent_edges.distinct())
        if _is_star_forest(parent_edges):
            return parent_edges
        large_star_edges = _with_min_neighbour(parent_edges, of="root").selectExpr(
            "node", "coalesce(least, root) AS root"
        )
        parent_edges = _with_min_neighbour(large_star_edges, of="node").selectExpr(
            "if(root = least, node, root) AS node", "least AS root"
        )


def _with_min_neighbour(edges: DataFrame, of: str) -> DataFrame:
    min_neighbours = edges.groupBy(col("node").alias(of)).agg(
        F.min("root").alias("least")
    )
    return null_safe_join(edges, min_neighbours, [of], "left")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one outgoing edge and no incoming edges."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (end, leaves)")
    per_node = endpoints.groupBy("end").agg(
        (bool_or("leaves") & (count("*") > 1)).alias("tangled")
    )
    return per_node.filter("tangled").count() == 0
