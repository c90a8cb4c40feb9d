"""Bridge detection: find the edges whose removal disconnects their endpoints.

A bridge belongs to every spanning forest and is the only edge leaving the subtree below it. An
Euler tour maps each subtree to a contiguous range of positions (Tarjan and Vishkin, "An efficient
parallel biconnectivity algorithm", 1985). Each non-tree edge adds a random 64-bit value at one
endpoint and subtracts it at the other, so a range sums to 0 if no such edge leaves it, and is
otherwise nonzero with high probability (Pritchard and Thurimella, "Fast computation of small cuts
via cycle space sampling", 2011). All loops take a logarithmic number of passes, regardless of
component size or diameter.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coterie.operators.components import forest_roots
from coterie.operators.graph import simplify, tuned_for_graph_size, symmetrize
from coterie.operators.joins import (
    skew_safe_join,
    split_by_group_size,
    join_vertex_attributes,
)
from coterie.operators.ordering import (
    sort_into_slices,
    with_next,
    with_exclusive_cumsum,
)
from coterie.operators.partition import intra_community_edges
from coterie.scratch import materialize, snapshot, temporary_tables

_ENDPOINT_COLUMNS = ("a", "b")
_HOPS_PER_PASS = 3


def weak_links(edges: DataFrame, assignment: DataFrame) -> DataFrame:
    """Return ``(a, b, community, a_side, b_side)`` for the bridges within each community.

    Communities that fit in one task are shuffled once and searched locally. Larger ones use
    :func:`find_bridges`.
    """
    with tuned_for_graph_size(edges), temporary_tables() as persist_result:
        intra_edges = materialize(intra_community_edges(edges, assignment))
        small_groups, large_groups = split_by_group_size(intra_edges, "community")
        schema_template = intra_edges.selectExpr(
            "src a", "dst b", "community", "0L a_side", "0L b_side"
        )
        bridges = small_groups.repartition("community").mapInArrow(
            _find_bridges_dfs, schema_template.schema
        )
        if large_groups is not None:
            large_group_bridges = join_vertex_attributes(
                find_bridges(large_groups), assignment, ["a"]
            )
            bridges = bridges.union(
                large_group_bridges.select(
                    *_ENDPOINT_COLUMNS, "a_community", "a_side", "b_side"
                )
            )
        return persist_result(bridges)


def _find_bridges_dfs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find the bridges in a partition of complete communities with an iterative low-link DFS."""
    if not (batches := [batch for batch in batches if batch.num_rows]):
        return
    edges = pa.Table.from_batches(batches)
    num_edges = len(edges)
    endpoints = np.append(edges["src"].to_numpy(), edges["dst"].to_numpy())
    vertex_ids, arc_sources, degrees = np.unique(
        endpoints, return_inverse=True, return_counts=True
    )
    arc_order = np.argsort(arc_sources)
    end_offsets = np.cumsum(degrees)
    arc_targets = np.roll(arc_sources, num_edges)[arc_order].tolist()
    arc_to_edge = (arc_order % num_edges).tolist()
    next_arc = (end_offsets - degrees).tolist()
    end_offsets = end_offsets.tolist()

    preorder = [0] * len(vertex_ids)
    low_link = [0] * len(vertex_ids)
    bridges = []
    for root in range(len(vertex_ids)):
        if preorder[root]:
            continue
        preorder[root] = low_link[root] = component_size = 1
        stack, component_bridges = [(root, -1)], []
        while stack:
            vertex, parent_edge = stack[-1]
            for arc in range(next_arc[vertex], end_offsets[vertex]):
                if not preorder[neighbor := arc_targets[arc]]:
                    preorder[neighbor] = low_link[neighbor] = component_size = (
                        component_size + 1
                    )
                    next_arc[vertex] = arc + 1
                    stack.append((neighbor, arc_to_edge[arc]))
                    break
                if (
                    preorder[neighbor] < low_link[vertex]
                    and arc_to_edge[arc] != parent_edge
                ):
                    low_link[vertex] = preorder[neighbor]
            else:
                stack.pop()
                if stack:
                    parent = stack[-1][0]
                    low_link[parent] = min(low_link[parent], low_link[vertex])
                    if low_link[vertex] == preorder[vertex]:
                        component_bridges.append(
                            (
                                parent_edge,
                                parent,
                                vertex,
                                component_size - preorder[vertex] + 1,
                            )
                        )
        bridges += [(*bridge, component_size) for bridge in component_bridges]

    parent_edge, parent, child, subtree_size, component_size = (
        np.array(bridges, np.int64).reshape(-1, 5).T
    )
    a_side = np.where(child < parent, subtree_size, component_size - subtree_size)
    columns = {
        "a": vertex_ids[np.minimum(parent, child)],
        "b": vertex_ids[np.maximum(parent, child)],
        "community": edges["community"].take(parent_edge),
        "a_side": a_side,
        "b_side": component_size - a_side,
    }
    yield from pa.table(columns).to_batches()


def find_bridges(edges: DataFrame) -> DataFrame:
    """Return ``(a, b, a_side, b_side)``: each bridge, with ``a < b``, and each side's vertex count."""
    with temporary_tables() as persist_result:
        pairs = materialize(simplify(edges))
        forest, roots = spanning_forest(pairs)
        tour = _euler_tour(forest, roots)

        edge_hash = "CAST(xxhash64(a, b) AS DECIMAL(20, 0))"
        signed_hashes = pairs.join(
            forest, list(_ENDPOINT_COLUMNS), "left_anti"
        ).selectExpr(f"stack(2, a, {edge_hash}, b, -{edge_hash}) AS (src, mark)")
        # Attach each vertex's hash sum to a single outgoing arc so that it is counted only once.
        vertex_sums = signed_hashes.groupBy("src", F.lit(True).alias("first")).agg(
            F.sum("mark").alias("mark")
        )
        sorted_tour = sort_into_slices(
            skew_safe_join(tour, vertex_sums, ["src", "first"], "left"), "tree", "place"
        )
        prefix_sums = with_exclusive_cumsum(
            sorted_tour, "before", F.zeroifnull("mark"), ["tree"]
        )

        inclusive_sum = F.col("before") + F.zeroifnull("mark")
        edge_key = (
            F.least("src", "dst").alias("a"),
            F.greatest("src", "dst").alias("b"),
        )
        subtrees = prefix_sums.groupBy("tree", *edge_key).agg(
            (F.min(inclusive_sum) == F.max(inclusive_sum)).alias("closed"),
            F.expr("min_by(dst, place) AS child"),
            F.expr("(max(place) - min(place) + 1) DIV 2 AS below"),
        )
        bridges = subtrees.filter("closed").join(
            pairs.filter("multiplicity = 1"), list(_ENDPOINT_COLUMNS)
        )
        tree_sizes = tour.groupBy("tree").agg(F.expr("count(1) DIV 2 + 1 AS size"))
        side_exprs = (
            f"if(child = {endpoint}, below, size - below) AS {endpoint}_side"
            for endpoint in _ENDPOINT_COLUMNS
        )
        return persist_result(
            skew_safe_join(bridges, tree_sizes, "tree").selectExpr(
                *_ENDPOINT_COLUMNS, *side_exprs
            )
        )


def spanning_forest(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the edges ``(a, b)`` and root ``id`` values of a spanning forest of distinct ``pairs``.

    Uses Boruvka's algorithm: in each round, every tree merges along its lowest-hash outgoing edge.
    """
    forest_edges, non_root_ids = [], []
    cross_edges = snapshot(pairs.selectExpr(*_ENDPOINT_COLUMNS, "a AS src", "b AS dst"))
    while cross_edges.rows or not forest_edges:
        sort_key = F.struct(
            F.xxhash64(*_ENDPOINT_COLUMNS).alias("lot"),
            *_ENDPOINT_COLUMNS,
            F.expr("dst AS parent"),
        )
        min_edges = (
            symmetrize(cross_edges.frame)
            .groupBy("src")
            .agg(F.min(sort_key).alias("by"))
        )
        # If two trees select the same edge, keep one as the root to avoid a cycle.
        merges = min_edges.selectExpr("src AS id", "by.*").groupBy(*_ENDPOINT_COLUMNS)
        merges = materialize(
            merges.agg(F.expr("max(id) AS id"), F.expr("min(parent) AS parent"))
        )
        forest_edges.append(merges.select(*_ENDPOINT_COLUMNS))
        non_root_ids.append(merges.select("id"))
        contracted_edges = join_vertex_attributes(
            cross_edges.frame, forest_roots(merges), how="left"
        ).selectExpr(
            *_ENDPOINT_COLUMNS,
            "coalesce(src_root, src) AS src",
            "coalesce(dst_root, dst) AS dst",
        )
        cross_edges = snapshot(
            contracted_edges.filter("src <> dst"), replaces=cross_edges
        )
    vertex_ids = pairs.selectExpr("explode(array(a, b)) AS id").distinct()
    return reduce(DataFrame.union, forest_edges), vertex_ids.join(
        reduce(DataFrame.union, non_root_ids), "id", "anti"
    )


def _euler_tour(forest: DataFrame, roots: DataFrame) -> DataFrame:
    """Return ``(src, dst, first, tree, place)``: each arc and its position in its tree's Euler tour.

    ``first`` is true for exactly one outgoing arc per vertex.
    """
    arcs = sort_into_slices(symmetrize(forest, _ENDPOINT_COLUMNS), "src", "dst")
    min_neighbors = arcs.groupBy(F.expr("src AS id")).agg(F.min("dst").alias("lowest"))
    vertex_attrs = min_neighbors.join(
        roots.withColumn("root", F.lit(True)), "id", "left"
    )
    arcs_with_next = join_vertex_attributes(
        with_next(arcs, "next", F.col("dst"), ["src"]), vertex_attrs, ["src"]
    )
    # The tour exits each vertex via the neighbor after the one it arrived from, and ends at a root.
    next_neighbor = "coalesce(next, if(src_root, NULL, src_lowest))"
    pointers = arcs_with_next.selectExpr(
        "(dst AS src, src AS dst) AS arc",
        f"if({next_neighbor} IS NULL, NULL, (src, {next_neighbor} AS dst)) AS next",
        "src AS tree",
        "-1L AS place",
    )
    checkpoint = snapshot(pointers, open=F.count("next"))
    while checkpoint.metrics["open"]:
        pointers = checkpoint.frame
        for _ in range(_HOPS_PER_PASS):
            successors = checkpoint.frame.toDF("next", "further", "last", "rest")
            pointers = skew_safe_join(pointers, successors, "next", "left").selectExpr(
                "arc",
                "further AS next",
                "coalesce(last, tree) AS tree",
                "place + coalesce(rest, 0) AS place",
            )
        checkpoint = snapshot(pointers, replaces=checkpoint, open=F.count("next"))
    ranked_arcs = join_vertex_attributes(
        checkpoint.frame.select("arc.*", "tree", "place"), min_neighbors, ["src"]
    )
    return ranked_arcs.selectExpr(
        "src", "dst", "dst = src_lowest AS first", "tree", "place"
    )
