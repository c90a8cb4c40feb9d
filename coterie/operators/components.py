"""Reachability operators: connected components and forest root lookup."""

import itertools
from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coterie.operators.graph import vertices
from coterie.operators.joins import skew_safe_join
from coterie.operators.partition import (
    canonical_labels,
    contract_edges,
    intra_community_edges,
)
from coterie.scratch import materialize, snapshot, temporary_tables
from coterie.session import task_rows

_HOPS_PER_PASS = 3


def forest_roots(parents: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(id, root)`` for each row of ``parents(id, parent)``, in which roots have no row.

    Uses pointer jumping with several hops per pass, so the number of passes is logarithmic in the
    tree depth. Rows that have reached their root are only used for lookups in later passes.
    """
    active = parents.select(*by, "id", F.col("parent").alias("root"))
    resolved = []
    while True:
        pointers = reduce(DataFrame.unionByName, resolved, active)
        ancestor_lookup = pointers.selectExpr(*by, "id AS root", "root AS above")
        for _ in range(_HOPS_PER_PASS):
            active = skew_safe_join(
                active, ancestor_lookup, [*by, "root"], "left"
            ).selectExpr(
                *by,
                "id",
                "coalesce(above, root) AS root",
                "above IS NOT NULL AS climbing",
            )
        checkpoint = snapshot(active, climbing=F.count_if("climbing"))
        if not checkpoint.metrics["climbing"]:
            return reduce(
                DataFrame.unionByName, resolved, checkpoint.frame.drop("climbing")
            )
        resolved.append(checkpoint.frame.filter("NOT climbing").drop("climbing"))
        active = checkpoint.frame.filter("climbing").drop("climbing")


def connected_components(
    edges: DataFrame, vertex_ids: DataFrame | None = None
) -> DataFrame:
    """Label each vertex with the smallest id in its connected component.

    Pass ``vertex_ids(id)``, listing all vertices, to include isolated ones. It defaults to the edge
    endpoints.

    Uses randomized contraction: in each iteration, every vertex picks a random leader among itself
    and its neighbors, and vertices with the same leader are merged. This shrinks any graph,
    including a long path, by a constant factor (Boegeholz, Brand and Todor, "In-database connected
    component analysis", 2020). Once the remaining edges fit in one task, union-find resolves them.
    """
    with temporary_tables() as persist_result:
        labels = _component_labels(edges)
        labeled_vertices = (
            vertices(edges) if vertex_ids is None else vertex_ids.select("id")
        ).join(labels, "id", "left")
        return canonical_labels(persist_result(labeled_vertices))


def _component_labels(edges: DataFrame) -> DataFrame:
    max_task_rows = task_rows(edges.sparkSession)
    levels = []
    current_edges = edges.select("src", "dst").filter("src <> dst")
    checkpoint = None
    for iteration in itertools.count():
        levels.append(materialize(_random_leaders(current_edges, iteration)))
        contracted_edges = contract_edges(current_edges, levels[-1]).filter(
            "src <> dst"
        )
        pairs = contracted_edges.selectExpr(
            "least(src, dst) AS src", "greatest(src, dst) AS dst"
        ).distinct()
        checkpoint = snapshot(pairs, replaces=checkpoint)
        current_edges = checkpoint.frame
        if checkpoint.rows <= max_task_rows:
            break

    # A label missing from the next level is a complete component. Including the level in the label
    # avoids a collision with an unrelated vertex that has the same id at a later level.
    labels = current_edges.coalesce(1).mapInArrow(_union_find, "id long, root long")
    labels = labels.withColumn("level", F.lit(len(levels)))
    for level, leaders in reversed(list(enumerate(levels))):
        labels = skew_safe_join(
            leaders, labels.withColumnRenamed("id", "community"), "community", "left"
        )
        labels = labels.selectExpr(
            "id",
            "coalesce(root, community) AS root",
            f"coalesce(level, {level}) AS level",
        )
    return labels.selectExpr("id", "struct(level, root) AS community")


def _random_leaders(edges: DataFrame, seed: int) -> DataFrame:
    candidates = edges.selectExpr(
        "stack(4, src, src, src, dst, dst, src, dst, dst) AS (id, choice)"
    )
    leader = F.min_by("choice", F.xxhash64("choice", F.lit(seed)))
    return candidates.groupBy("id").agg(leader.alias("community"))


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parent: dict[int, int] = {}

    def find(vertex: int) -> int:
        while parent.setdefault(vertex, vertex) != vertex:
            parent[vertex] = parent[parent[vertex]]
            vertex = parent[vertex]
        return vertex

    for batch in batches:
        for src, dst in zip(
            batch["src"].to_numpy().tolist(), batch["dst"].to_numpy().tolist()
        ):
            parent[find(src)] = find(dst)
    columns = {"id": list(parent), "root": [find(vertex) for vertex in parent]}
    yield pa.record_batch(
        {name: pa.array(values, pa.int64()) for name, values in columns.items()}
    )


def split_disconnected(edges: DataFrame, assignment: DataFrame) -> DataFrame:
    """Return an assignment that splits each community into its connected components."""
    return connected_components(
        materialize(intra_community_edges(edges, assignment)), assignment
    )


def community_components(edges: DataFrame, assignment: DataFrame) -> DataFrame:
    """Return each community's connected components as ``(id, community, piece, piece_count)``."""
    components = split_disconnected(edges, assignment).withColumnRenamed(
        "community", "piece"
    )
    members = materialize(assignment.join(components, "id"))
    component_counts = members.groupBy("community").agg(
        F.expr("count_if(id = piece) AS piece_count")
    )
    return skew_safe_join(members, component_counts, "community").select(
        "id", "community", "piece", "piece_count"
    )
