"""Clustering based on neighborhood overlap.

Parallel edges are deduplicated and self-loops are ignored. Both algorithms start from the graph's
triangles, which avoids enumerating all pairs of a hub's neighbors.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coterie.operators.cohesion import find_triangles
from coterie.operators.components import connected_components
from coterie.operators.graph import (
    neighbor_arcs,
    neighbor_counts,
    tuned_for_graph_size,
    symmetrize,
    vertices,
)
from coterie.operators.joins import skew_safe_join, join_vertex_attributes
from coterie.operators.partition import canonical_labels
from coterie.scratch import materialize, snapshot, temporary_tables
from coterie.session import limit_task_size, task_rows


def ego_circles(edges: DataFrame) -> DataFrame:
    """Return ``(id, circle, size, links)``: the connected components of each vertex's neighborhood.

    A circle is labeled with its minimum member id. Each triangle links two neighbors of each of its
    vertices. Neighborhoods guaranteed to fit in a task are shuffled once and processed locally.
    """
    spark = edges.sparkSession
    row_limit = task_rows(edges.sparkSession)
    with tuned_for_graph_size(edges), temporary_tables() as keep_result:
        arcs = snapshot(neighbor_arcs(edges).select("src", "dst"))
        triangles = snapshot(find_triangles(edges))
        hubs = neighbor_counts(arcs.frame).filter(
            F.col("neighbors") > math.isqrt(2 * row_limit)
        )
        hubs = snapshot(hubs.selectExpr("id AS ego"))
        hub_ids = F.broadcast(hubs.frame) if hubs.rows <= row_limit else hubs.frame
        members = arcs.frame.toDF("ego", "id")
        ego_edges = triangles.frame.selectExpr(
            "stack(3, x, y, z, y, z, x, z, x, y) AS (ego, a, b)"
        )

        non_hub_rows = skew_safe_join(
            ego_edges.union(members.select("ego", "id", "id")),
            hub_ids,
            "ego",
            "left_anti",
        )
        id_type = members.schema["id"].dataType.simpleString()
        schema = f"id {id_type}, circle {id_type}, size long, links long"
        with limit_task_size(spark, arcs.rows + 3 * triangles.rows):
            circles = keep_result(
                non_hub_rows.repartition("ego").mapInArrow(
                    _compute_circles_locally, schema
                )
            )
        if not hubs.rows:
            return circles
        hub_inputs = (
            skew_safe_join(df, hub_ids, "ego", "left_semi")
            for df in (members, ego_edges)
        )
        return circles.union(keep_result(_compute_hub_circles(*hub_inputs)))


def _compute_circles_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute circles from complete neighborhoods ``(ego, a, b)``; ``a = b`` marks a member row."""
    if not (batches := [batch for batch in batches if batch.num_rows]):
        return
    egos, a, b = (
        column.to_numpy() for column in pa.Table.from_batches(batches).columns
    )
    ego_ids = np.tile(egos, 2)
    endpoint_ids = np.append(a, b)

    def factorize(values: np.ndarray) -> np.ndarray:
        return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)

    src, dst = factorize(factorize(ego_ids) << 32 | factorize(endpoint_ids)).reshape(
        2, -1
    )
    is_member = a == b
    roots = np.arange(is_member.sum())
    src_roots, dst_roots = src, dst
    while (unmerged := src_roots != dst_roots).any():
        src_roots = src_roots[unmerged]
        dst_roots = dst_roots[unmerged]
        np.minimum.at(
            roots, np.maximum(src_roots, dst_roots), np.minimum(src_roots, dst_roots)
        )
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        src_roots = roots[src_roots]
        dst_roots = roots[dst_roots]

    indicators = {"size": is_member, "links": ~is_member}
    table = pa.table({"root": roots[src], "id": egos, "a": a, **indicators})
    aggregates = [("a", "min"), ("size", "sum"), ("links", "sum")]
    circles = table.group_by(["root", "id"], use_threads=False).aggregate(aggregates)
    counts = {
        name: circles[f"{name}_sum"].cast(pa.int64()) for name in ("size", "links")
    }
    yield from pa.table(
        {"id": circles["id"], "circle": circles["a_min"], **counts}
    ).to_batches()


def _compute_hub_circles(members: DataFrame, ego_edges: DataFrame) -> DataFrame:
    """Split neighborhoods of any size in one connected components run, using arcs as nodes."""
    arcs = materialize(members.withColumn("node", F.monotonically_increasing_id()))
    joined = join_vertex_attributes(ego_edges, arcs, ("a", "b"), by=["ego"])
    links = materialize(joined.selectExpr("a_node AS src", "b_node AS dst"))
    nodes = arcs.selectExpr("node AS id", "ego", "id AS member")
    link_counts = links.groupBy(F.expr("src AS id")).count()
    components = (
        connected_components(links, nodes)
        .join(nodes, "id")
        .join(link_counts, "id", "left")
    )
    circles = components.groupBy(F.expr("ego AS id"), "community").agg(
        F.expr("min(member) AS circle"),
        F.expr("count(1) AS size"),
        F.expr("coalesce(sum(count), 0) AS links"),
    )
    return circles.drop("community")


def structural_communities(
    edges: DataFrame, similarity: float = 0.5, core_neighbors: int = 3
) -> DataFrame:
    """Return ``(id, role, community)`` using SCAN (Xu, Yuruk, Feng and Schweiger, 2007).

    Two neighbors are similar if the cosine similarity of their closed neighborhoods is at least
    ``similarity``. A ``core`` has at least ``core_neighbors`` similar neighbors, and each connected
    component of similar cores forms a community. A ``border`` vertex joins the community of its
    similar core with the lowest id. Remaining vertices have no community: a ``bridge`` has
    neighbors in multiple communities, and any other vertex is an ``outlier``.
    """
    with temporary_tables() as keep_result:
        arcs = materialize(neighbor_arcs(edges).select("src", "dst"))
        similar_arcs = symmetrize(
            materialize(_similar_pairs(arcs, Fraction(str(similarity))))
        )
        cores = (
            neighbor_counts(similar_arcs)
            .filter(F.col("neighbors") >= core_neighbors)
            .select("id")
        )
        cores = materialize(cores)
        arcs_to_cores = join_vertex_attributes(
            similar_arcs, cores, ["dst"], "left_semi"
        )
        core_edges = join_vertex_attributes(
            arcs_to_cores.filter("src < dst"), cores, ["src"], "left_semi"
        )
        clusters = materialize(connected_components(materialize(core_edges), cores))

        border_arcs = join_vertex_attributes(arcs_to_cores, cores, ["src"], "left_anti")
        border_to_core = border_arcs.groupBy("src").agg(F.min("dst").alias("id"))
        borders = skew_safe_join(border_to_core, clusters, "id").selectExpr(
            "src", "community", "'border'"
        )
        members = clusters.selectExpr("id", "community", "'core' AS role").union(
            borders
        )
        members = materialize(canonical_labels(materialize(members)))

        labeled_arcs = join_vertex_attributes(
            arcs, members.select("id", "community"), ["dst"]
        )
        spans_communities = F.expr("min(dst_community) < max(dst_community) AS several")
        bridge_flags = labeled_arcs.groupBy(F.expr("src AS id")).agg(spans_communities)
        all_vertices = (
            vertices(edges).join(members, "id", "left").join(bridge_flags, "id", "left")
        )
        role = "coalesce(role, if(several, 'bridge', 'outlier')) AS role"
        return keep_result(all_vertices.selectExpr("id", role, "community"))


def _similar_pairs(arcs: DataFrame, threshold: Fraction) -> DataFrame:
    """Return similar pairs ``(src, dst)`` with ``src < dst``, using exact integer arithmetic."""
    pairs = arcs.filter("src < dst")
    triangle_edges = find_triangles(pairs).selectExpr(
        "stack(3, x, y, y, z, z, x) AS (a, b)"
    )
    occurrences = pairs.union(
        triangle_edges.selectExpr("least(a, b)", "greatest(a, b)")
    )
    shared_count = F.expr("CAST(count(1) + 1 AS DECIMAL(14, 0)) AS shared")
    overlaps = occurrences.groupBy("src", "dst").agg(shared_count)
    size_product = " * ".join(
        f"CAST({end}_neighbors + 1 AS DECIMAL(14, 0))" for end in ("src", "dst")
    )
    is_similar = f"shared * shared * {threshold.denominator**2} >= {size_product} * {threshold.numerator**2}"
    return (
        join_vertex_attributes(overlaps, neighbor_counts(arcs))
        .filter(is_similar)
        .select("src", "dst")
    )
