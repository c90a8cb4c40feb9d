"""Community cohesion metrics: triangle counts and k-cores. Parallel edges are counted once."""

import heapq
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coterie.functions.columns import total
from coterie.operators.graph import neighbor_counts, simplify, symmetrize
from coterie.operators.joins import (
    skew_safe_join,
    split_by_group_size,
    repartition_and_group,
    join_vertex_attributes,
)
from coterie.operators.partition import intra_community_edges
from coterie.scratch import materialize, snapshot


def find_triangles(edges: DataFrame) -> DataFrame:
    """Return one ``(x, y, z)`` row per triangle.

    Each edge is oriented toward its higher-degree endpoint, and triangles are found by intersecting
    the out-neighbors of both endpoints. Out-degree is at most ``sqrt(2m)`` and is very low for
    hubs, which avoids enumerating all pairs of a hub's neighbors.
    """
    pairs = materialize(simplify(edges).select("a", "b"))
    with_degrees = join_vertex_attributes(
        pairs, neighbor_counts(symmetrize(pairs, ("a", "b"))), ("a", "b")
    )
    is_forward = "a_neighbors <= b_neighbors"
    arcs = materialize(
        with_degrees.selectExpr(
            f"if({is_forward}, a, b) AS x", f"if({is_forward}, b, a) AS y"
        )
    )
    out_neighbors = arcs.groupBy(F.col("x").alias("id")).agg(
        F.collect_list("y").alias("above")
    )
    common_neighbor = F.explode(F.array_intersect("x_above", "y_above")).alias("z")
    return join_vertex_attributes(arcs, out_neighbors, ("x", "y")).select(
        "x", "y", common_neighbor
    )


def community_triangles(edges: DataFrame, assignment: DataFrame) -> DataFrame:
    """Count each community's inner triangles, border triangles and members of inner triangles."""
    triangles = join_vertex_attributes(
        find_triangles(edges), assignment.select("id", "community"), ("x", "y", "z")
    )
    # Count each triangle once per community, at its first vertex in that community.
    triangle_vertices = triangles.selectExpr(
        "x_community = y_community AND y_community = z_community AS inside",
        """stack(3, x, x_community, true,
                    y, y_community, y_community <> x_community,
                    z, z_community, z_community NOT IN (x_community, y_community)
           ) AS (id, community, credited)""",
    )
    member_stats = (
        triangle_vertices.unionByName(
            assignment.select("id", "community"), allowMissingColumns=True
        )
        .groupBy("community", "id")
        .agg(
            F.expr("count_if(credited AND inside) AS inner_triangles"),
            F.expr("count_if(credited AND NOT inside) AS border_triangles"),
            F.expr("bool_or(inside) AS in_triangle"),
        )
    )
    return member_stats.groupBy("community").agg(
        F.sum("inner_triangles").alias("inner_triangles"),
        F.sum("border_triangles").alias("border_triangles"),
        F.count_if("in_triangle").alias("members_in_triangles"),
    )


def community_cores(edges: DataFrame, assignment: DataFrame) -> DataFrame:
    """Return each community's k-core decomposition as ``(id, community, core_number, in_core)``.

    ``in_core`` is true for members with their community's maximum core number. Communities that fit
    in one task are peeled locally; larger ones are processed together by :func:`core_numbers`.
    """
    pairs = simplify(intra_community_edges(edges, assignment), ["community"]).drop(
        "multiplicity"
    )
    small_groups, large_groups = split_by_group_size(materialize(pairs), "community")
    cores = repartition_and_group(small_groups, "community").applyInArrow(
        _local_core_numbers, "id long, core_number long"
    )
    if large_groups is not None:
        cores = cores.unionByName(core_numbers(large_groups.select("a", "b")))
    members = materialize(
        assignment.join(cores, "id", "left").fillna({"core_number": 0})
    )
    max_cores = members.groupBy("community").agg(F.max("core_number").alias("deepest"))
    return skew_safe_join(members, max_cores, "community").selectExpr(
        "id", "community", "core_number", "core_number = deepest AS in_core"
    )


def core_numbers(pairs: DataFrame) -> DataFrame:
    """Return ``(id, core_number)`` for the simple graph ``pairs(a, b)``.

    Each vertex's estimate starts at its degree and is repeatedly updated to the largest ``k`` such
    that ``k`` neighbors have an estimate of at least ``k`` (Montresor, De Pellegrini and Miorandi,
    "Distributed k-core decomposition", 2013). Estimates never increase, so an unchanged sum
    indicates convergence.
    """
    arcs = symmetrize(materialize(pairs), ("a", "b"))
    checksum = total("core_number")
    current = snapshot(
        neighbor_counts(arcs).toDF("id", "core_number"), checksum=checksum
    )
    # The window runs over a histogram of distinct values: under 2 * sqrt(m) rows, even for a hub.
    cumulative_count = F.sum("count").over(
        Window.partitionBy("src").orderBy(F.desc("dst_core_number"))
    )
    while True:
        neighbor_estimates = join_vertex_attributes(arcs, current.frame, ["dst"])
        histogram = neighbor_estimates.groupBy("src", "dst_core_number").count()
        candidates = histogram.select(
            "src", F.least("dst_core_number", cumulative_count).alias("k")
        )
        new_estimates = candidates.groupBy("src").max("k").toDF("id", "core_number")
        previous = current
        current = snapshot(new_estimates, replaces=current, checksum=checksum)
        if current.metrics == previous.metrics:
            return current.frame


def _local_core_numbers(pairs: pa.Table) -> pa.Table:
    """Compute the core numbers of a small graph by repeatedly removing a minimum-degree vertex."""
    adjacency = defaultdict(set)
    for a, b in zip(pairs["a"].to_numpy().tolist(), pairs["b"].to_numpy().tolist()):
        adjacency[a].add(b)
        adjacency[b].add(a)
    heap = sorted((len(neighbors), vertex) for vertex, neighbors in adjacency.items())
    core_by_vertex, current_core = {}, 0
    while heap:
        degree, vertex = heapq.heappop(heap)
        if vertex in core_by_vertex:
            continue
        core_by_vertex[vertex] = current_core = max(current_core, degree)
        for neighbor in adjacency[vertex]:
            adjacency[neighbor].remove(vertex)
            heapq.heappush(heap, (len(adjacency[neighbor]), neighbor))
    return pa.table(
        {"id": list(core_by_vertex), "core_number": list(core_by_vertex.values())}
    )
