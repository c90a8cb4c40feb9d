"""Approximate statistics for the main graph, and vertex similarity search."""

from pyspark.sql import DataFrame, SparkSession

from coterie.operators import estimates, similarity
from coterie.operators.joins import join_vertex_attributes
from coterie.queries.inputs import (
    ARCS_CTE,
    load_main_graph,
    load_partitioned_graph,
    load_stored_labels,
)


def approx_graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact edge and self-loop counts and approximate vertex and pair counts in one scan."""
    return estimates.approx_graph_summary(load_main_graph(spark, data_dir))


def approx_hubs(spark: SparkSession, data_dir: str, share: float = 0.001) -> DataFrame:
    """Find high-degree vertices that will skew detection, without computing every degree."""
    return estimates.approx_hubs(load_main_graph(spark, data_dir), share)


def approx_community_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of vertices within one and two hops of each community."""
    return estimates.approx_reach(*load_partitioned_graph(spark, data_dir))


def sampled_modularity(
    spark: SparkSession, data_dir: str, fraction: float = 0.1
) -> DataFrame:
    """Estimate the stored partition's modularity from a sample of the edges."""
    edges = load_main_graph(spark, data_dir)
    labels = load_stored_labels(spark, data_dir)
    return estimates.sampled_modularity(edges, labels, fraction)


def similar_vertices(
    spark: SparkSession, data_dir: str, min_jaccard: float = 0.7, min_neighbors: int = 3
) -> DataFrame:
    """Find vertex pairs with similar neighbor sets and flag those that share a stored label."""
    pairs = similarity.similar_vertices(
        load_main_graph(spark, data_dir), min_jaccard, min_neighbors
    )
    return join_vertex_attributes(
        pairs, load_stored_labels(spark, data_dir), ("a", "b"), "left"
    ).selectExpr(
        "a",
        "b",
        "jaccard",
        "coalesce(a_community = b_community, false) AS same_community",
    )


SIMILAR_VERTICES_SQL = f"""
WITH {ARCS_CTE},
sized AS (SELECT *, count(*) OVER (PARTITION BY src) AS n FROM neighbors QUALIFY n >= 3),
compared AS (
    SELECT x.src AS a, y.src AS b, count(*) AS common, x.n + y.n - count(*) AS either
    FROM sized x JOIN sized y ON x.dst = y.dst AND x.src < y.src
    GROUP BY x.src, y.src, x.n, y.n)
SELECT a, b, common / either AS jaccard,
       coalesce(x.community = y.community, false) AS same_community
FROM compared LEFT JOIN assignments x ON x.id = a LEFT JOIN assignments y ON y.id = b
WHERE 10 * common >= 7 * either
"""
