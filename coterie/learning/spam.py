"""Detect spam vertices by how far their links deviate from the community structure."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coterie.learning.models import fit_log_odds, probability
from coterie.operators.cohesion import find_triangles
from coterie.operators.graph import neighbor_arcs
from coterie.operators.joins import join_vertex_attributes
from coterie.scratch import materialize

_FEATURES = (
    "outside / greatest(neighbors, 1)",
    "strongest / greatest(neighbors, 1)",
    "communities / greatest(neighbors, 1)",
    "log1p(neighbors)",
    "log1p(communities)",
    "log1p(triangles)",
    "sqrt(2 * triangles / greatest(neighbors * (neighbors - 1D), 1))",
)


def compute_link_features(edges: DataFrame, assignment: DataFrame) -> DataFrame:
    """Compute neighborhood counts for each vertex.

    * ``neighbors``: distinct neighbors.
    * ``outside``: neighbors in other communities.
    * ``communities``: distinct communities among the neighbors.
    * ``strongest``: the largest number of neighbors in any one community.
    * ``triangles``: pairs of neighbors that are linked to each other.
    """
    arcs = join_vertex_attributes(
        neighbor_arcs(edges), assignment.select("id", "community")
    )
    link_counts = arcs.groupBy(
        F.col("src").alias("id"), "src_community", "dst_community"
    ).count()
    neighbor_stats = link_counts.groupBy("id").agg(
        F.expr("sum(count) AS neighbors"),
        F.expr("sum(if(src_community = dst_community, 0, count)) AS outside"),
        F.expr("count(*) AS communities"),
        F.expr("max(count) AS strongest"),
    )
    triangle_vertices = find_triangles(edges).selectExpr(
        "explode(array(x, y, z)) AS id"
    )
    triangle_counts = triangle_vertices.groupBy("id").agg(
        F.count("*").alias("triangles")
    )
    return (
        assignment.select("id")
        .join(neighbor_stats, "id", "left")
        .join(triangle_counts, "id", "left")
        .fillna(0)
    )


def spam_scores(
    edges: DataFrame, assignment: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return ``(id, spam_score)`` per vertex, from a model trained on ``labels(id, is_spam)``."""
    link_features = materialize(compute_link_features(edges, assignment))
    examples = link_features.join(labels.filter("is_spam IS NOT NULL"), "id")
    log_odds = fit_log_odds(
        examples, [F.expr(expr) for expr in _FEATURES], F.col("is_spam")
    )
    return link_features.select("id", probability(log_odds).alias("spam_score"))
