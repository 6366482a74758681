"""Pairwise comparison within arbitrarily large groups, using tiles of bounded size.

Members are rows with a ``group``, a ``node`` and a ``load``: the fraction of one task's block that
the row occupies, at most 1. Pairs are only evaluated inside a task, which emits at most one row per
member.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from caretime.llm.frames import stored
from caretime.operators.graph import connected_components
from caretime.operators.joins import null_safe_join, union_all, with_group_aggregates
from caretime.session import materialize, task_count_for

TILE_KEYS = ("group", "low_block", "high_block")

LinkPredicate = Callable[[int, np.ndarray], np.ndarray]
# Maps tiles to edges (``a``, ``b``) between their rows' ``root`` values. The edges must span each
# tile's connected components.
TileLinker = Callable[[DataFrame], DataFrame]


def replicate_to_tiles(members: DataFrame) -> DataFrame:
    """Assign each member a ``block`` and replicate it to the tiles (block pairs) of that block.

    Any two members of a group share the tile of their blocks, unless both are ``settled``. A
    group's cost is its size times its number of unsettled blocks, or zero if all are settled.
    """

    def count_blocks(condition: Column) -> Column:
        return ceil(F.sum(when(condition, col("load")).otherwise(0)))

    is_settled = col("settled")
    n_open = col("n_open")
    n_settled = col("n_settled")
    members_with_counts = with_group_aggregates(
        members,
        ["group"],
        n_open=count_blocks(~is_settled),
        n_settled=count_blocks(is_settled),
    )
    node_hash = xxhash64("node")
    block = when(is_settled, n_open + pmod(node_hash, n_settled)).otherwise(
        pmod(node_hash, n_open)
    )
    n_partners = when(is_settled, n_open).otherwise(n_open + n_settled)
    return (
        members_with_counts.filter(n_open > 0)
        .withColumns(
            {"block": block, "partner": explode(sequence(lit(0), n_partners - 1))}
        )
        .withColumn("low_block", least("block", "partner"))
        .withColumn("high_block", greatest("block", "partner"))
        .drop("n_open", "n_settled", "partner")
    )


def repartition_by_tile(tiles: DataFrame) -> DataFrame:
    """Repartition tiles across all tasks and sort so that each tile's rows are contiguous."""
    partitioned_df = tiles.repartition(task_count_for(tiles), *TILE_KEYS)
    return partitioned_df.sortWithinPartitions(*TILE_KEYS, "node")


def label_components(size: int, is_linked: LinkPredicate) -> np.ndarray:
    """Label each of ``size`` items with the lowest index in its connected component.

    ``is_linked(item, others)`` returns a mask of the others that are linked to the item. Visited
    items are never passed in ``others``, so a group of duplicates needs only one call.
    """
    roots = np.arange(size)
    unvisited = np.arange(size)
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            is_neighbour = is_linked(frontier.pop(), unvisited)
            roots[unvisited[is_neighbour]] = root
            frontier.extend(unvisited[is_neighbour])
            unvisited = unvisited[~is_neighbour]
    return roots


@stored
def components_within_groups(members: DataFrame, link: TileLinker) -> DataFrame:
    """Map each non-root ``node`` to its component's ``root``, using all links within groups.

    Only groups that span multiple blocks can have undiscovered links after the first pass.
    """
    members = materialize(with_group_aggregates(members, ["group"], size=F.sum("load")))
    roots = connect_within_blocks(members, link)
    large_groups = members.filter("size > 1").drop("size")
    if large_groups.isEmpty():
        return roots
    return connect_remaining(
        get_multi_root_groups(with_roots(large_groups, roots)), roots, link
    )


def connect_within_blocks(
    members: DataFrame, link: TileLinker, guests: DataFrame | None = None
) -> DataFrame:
    """Compute component roots from links within blocks. Members must have their group's ``size``.

    Multi-block groups are hashed into blocks twice with different salts, which connects near
    duplicates at linear cost. ``guests`` (``group``, ``node``) go to every block of their group.
    """
    assignments = members.withColumn(
        "low_block", expr("explode(sequence(0, int(size > 1)))")
    )
    block = pmod(xxhash64("low_block", "node"), ceil("size"))
    assignments = assignments.withColumn("high_block", block).select(*TILE_KEYS, "node")
    if guests is not None:
        assignments = assignments.unionByName(
            assignments.select(*TILE_KEYS).distinct().join(guests, "group")
        )
    return connected_components(link(assignments.withColumn("root", col("node"))))


def connect_remaining(
    multi_root_groups: DataFrame, roots: DataFrame, link: TileLinker
) -> DataFrame:
    """Update ``roots`` with the remaining links in the groups from ``get_multi_root_groups``.

    Single-block groups form one tile. Larger groups skip pairs within their largest component.
    """
    if multi_root_groups.isEmpty():
        return roots
    tiles = multi_root_groups.filter("size <= 1").withColumns(
        {"low_block": lit(0), "high_block": lit(0)}
    )
    large_groups = multi_root_groups.filter("size > 1")
    if not large_groups.isEmpty():
        tiles = union_all(
            [
                tiles,
                replicate_to_tiles(materialize(_flag_largest_component(large_groups))),
            ]
        )
    return connected_components(link(tiles).union(roots))


def with_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the ``root`` of each row's ``node``, defaulting to the node itself."""
    return rows.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))


def get_multi_root_groups(members: DataFrame) -> DataFrame:
    """Materialize the members of groups with more than one ``root``, adding the group ``size``."""
    group_stats = members.groupBy("group").agg(
        F.sum("load").alias("size"), expr("min(root) < max(root) AS is_divided")
    )
    multi_root_groups = group_stats.filter("is_divided").select("group", "size")
    return materialize(
        null_safe_join(members, multi_root_groups.hint("shuffle_hash"), ["group"])
    )


def _flag_largest_component(members: DataFrame) -> DataFrame:
    """Mark the members of each group's largest component as ``settled``."""
    component_sizes = members.groupBy("group", "root").agg(count("*").alias("n_nodes"))
    largest_components = component_sizes.groupBy("group").agg(
        expr("max(struct(n_nodes, root)).root AS main_root")
    )
    return null_safe_join(members, largest_components, ["group"]).selectExpr(
        *members.columns, "root = main_root AS settled"
    )
