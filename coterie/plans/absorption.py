"""Enforce a minimum community size by merging small communities into their neighbors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coterie.operators.components import forest_roots
from coterie.operators.graph import neighbor_arcs
from coterie.operators.joins import join_vertex_attributes
from coterie.operators.partition import (
    canonical_labels,
    community_sizes,
    contract_edges,
)
from coterie.plans.louvain import inherit
from coterie.scratch import materialize, snapshot, temporary_tables


def absorb_small(edges: DataFrame, assignment: DataFrame, min_size: int) -> DataFrame:
    """Return an assignment in which only isolated communities are smaller than ``min_size``.

    In both ``assignment`` and the result, each community is labeled with its smallest member id. In
    each round, every small community selects the neighbor it shares the most edges with, breaking
    ties by lowest id, and all merges are applied at once. Sizes at least double, so there are at
    most ``log2(min_size) + 1`` rounds, and only the first reads the edges.
    """
    with temporary_tables() as retain:
        sizes = materialize(
            community_sizes(assignment).withColumnRenamed("community", "id")
        )
        label_mapping = sizes.selectExpr("id", "id AS community")
        arcs = neighbor_arcs(contract_edges(edges, assignment))
        while True:
            small_ids = sizes.filter(F.col("size") < min_size).select("id")
            outgoing_arcs = snapshot(
                join_vertex_attributes(arcs, small_ids, ["src"], "left_semi")
            )
            if not outgoing_arcs.rows:
                return retain(inherit(assignment, label_mapping))
            merged = materialize(_resolve_merge_targets(sizes, outgoing_arcs.frame))
            label_mapping = materialize(inherit(label_mapping, merged))
            sizes = merged.groupBy(F.col("community").alias("id")).agg(
                F.sum("size").alias("size")
            )
            external_arcs = contract_edges(outgoing_arcs.frame, merged).filter(
                "src <> dst"
            )
            arcs = external_arcs.groupBy("src", "dst").agg(
                F.sum("multiplicity").alias("multiplicity")
            )


def _resolve_merge_targets(
    communities: DataFrame, outgoing_arcs: DataFrame
) -> DataFrame:
    """Add the post-merge ``community`` label to each row of ``communities(id, size)``."""
    best_neighbor = F.min_by("dst", F.struct(-F.col("multiplicity"), "dst")).alias(
        "parent"
    )
    targets = materialize(
        outgoing_arcs.groupBy(F.col("src").alias("id")).agg(best_neighbor)
    )
    # With this tie-break the only cycles are mutual selections; the lower id becomes the root.
    reversed_targets = targets.filter("parent < id").selectExpr(
        "parent AS id", "id AS parent"
    )
    roots = forest_roots(
        materialize(targets.join(reversed_targets, ["id", "parent"], "left_anti"))
    )
    with_roots = communities.join(roots, "id", "left")
    return canonical_labels(
        with_roots.selectExpr("id", "size", "coalesce(root, id) AS community")
    )
