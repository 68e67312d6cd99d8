"""Distributed connected components for graphs that are too large for one machine."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.operators.skew import salted_join
from fleetgauge.storage import materialize, materialize_with_count


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return each connected ``node`` with its ``component`` (the component's minimum node) and component ``size``.

    ``edge_list`` has two non-null node columns. Edges are treated as undirected; duplicates and self-loops are
    ignored.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020): each node merges into the node with the minimum
    hash among itself and its neighbours. The graph shrinks by a constant factor per iteration, even for a path graph.
    Each iteration is materialized, so losing an executor recomputes at most one.
    """
    both_directions = F.array(
        F.struct("node", "other"), F.expr("struct(other AS node, node AS other)")
    )
    edges = materialize(
        edge_list.toDF("node", "other")
        .filter("node != other")
        .select(F.inline(both_directions))
    )

    merge_maps, edges_remaining = [], True
    while edges_remaining:
        node_key, neighbour_key = (
            _random_order_key(name, seed=len(merge_maps)) for name in ("node", "other")
        )
        merge_map = materialize(
            edges.groupBy("node").agg(
                F.least(node_key, F.min(neighbour_key))["id"].alias("into")
            )
        )
        merge_maps.append(merge_map)
        relabelled = salted_join(edges, merge_map, ["node"], spread_by=["other"])
        relabelled = salted_join(
            relabelled,
            merge_map.toDF("other", "other_into"),
            ["other"],
            spread_by=["node"],
            census=edges,
        )
        contracted = (
            relabelled.filter("into != other_into")
            .select("into", "other_into")
            .distinct()
        )
        edges, edges_remaining = materialize_with_count(
            contracted.toDF("node", "other")
        )

    # Resolve roots by composing the merge maps in reverse, from the last (smallest) back to the original nodes.
    roots = merge_maps.pop().toDF("node", "root")
    for merge_map in reversed(merge_maps):
        with_root = salted_join(
            merge_map, roots.toDF("into", "root"), ["into"], "left", spread_by=["node"]
        )
        roots = with_root.select("node", F.coalesce("root", "into").alias("root"))
    roots = materialize(roots)
    components = roots.groupBy("root").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return salted_join(roots, components, ["root"], spread_by=["node"]).drop("root")


def _random_order_key(node_col: str, seed: int) -> Column:
    """Return a struct of a node's seeded hash and its ``id``, which sorts nodes in pseudo-random order."""
    return F.struct(
        F.xxhash64(F.lit(seed), node_col).alias("place"), F.col(node_col).alias("id")
    )
