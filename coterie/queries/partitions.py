"""Queries that reshape and score the stored partition."""

from pyspark.sql import DataFrame, SparkSession

from coterie.operators import partition, quality
from coterie.queries.inputs import (
    ARCS_CTE,
    SCORING_CTE,
    STORED_PARTITION_CTE,
    load_copurchase_graph,
    load_main_graph,
    load_partitioned_graph,
    load_stored_labels,
)
from coterie.sources.tables import read_table


def singleton_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the initial partition for detection, with each vertex in its own community."""
    return partition.singleton_partition(load_main_graph(spark, data_dir))


SINGLETON_PARTITION_SQL = f"WITH {ARCS_CTE} SELECT id, id AS community FROM degrees"


def flatten_member_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode member lists into one row per vertex and community, and flag overlaps."""
    memberships = partition.flatten_communities(
        read_table(spark, data_dir, "member_lists")
    )
    return partition.flag_overlaps(memberships)


FLATTEN_MEMBER_LISTS_SQL = """
SELECT id, community, count(*) AS listings, count(*) OVER (PARTITION BY id) > 1 AS overlapping
FROM (SELECT unnest(members) AS id, community FROM member_lists)
WHERE id IS NOT NULL GROUP BY id, community
"""


def canonical_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored label with its canonical id, the smallest vertex id with that label."""
    labels = load_stored_labels(spark, data_dir).withColumnRenamed("community", "label")
    return partition.canonical_labels(labels, "label")


CANONICAL_LABELS_SQL = """
SELECT id, label, if(label IS NULL, id, min(id) OVER (PARTITION BY label)) AS community
FROM (SELECT id, community AS label FROM assignments)
"""


def community_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored community's size and sorted member list."""
    return partition.community_members(load_stored_labels(spark, data_dir))


COMMUNITY_MEMBERS_SQL = f"""
SELECT community, count(*) AS size, list(id ORDER BY id) AS members
FROM ({CANONICAL_LABELS_SQL}) GROUP BY community
"""


def vertex_community_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each vertex's links to every adjacent community, including its own."""
    return partition.vertex_community_links(*load_partitioned_graph(spark, data_dir))


VERTEX_COMMUNITY_LINKS_SQL = f"""
WITH {STORED_PARTITION_CTE}
SELECT id, community, degree, neighbor_community, count(*) AS links
FROM links JOIN degrees ON id = src GROUP BY ALL
"""


def community_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract the graph to link counts between communities."""
    return partition.community_graph(*load_partitioned_graph(spark, data_dir))


COMMUNITY_GRAPH_SQL = f"""
WITH {STORED_PARTITION_CTE}
SELECT community, neighbor_community, count(*) AS links FROM links GROUP BY ALL
"""


def community_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each community's size, degrees, density and modularity term in both degree modes."""
    return quality.community_stats(*load_partitioned_graph(spark, data_dir))


COMMUNITY_STATS_SQL = f"""
WITH {STORED_PARTITION_CTE}
SELECT community, size, internal_degree, total_degree - internal_degree AS external_degree, density,
       internal_degree / (2 * m) - (total_degree / (2 * m)) ** 2 AS modularity,
       internal_degree / (2 * m) - (internal_degree / m) ** 2 AS modularity_as_written
FROM sums JOIN scores USING (variant)
"""


def partition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored partition's quality scores, with one row per degree mode."""
    scores = quality.quality_by_degree_mode(*load_partitioned_graph(spark, data_dir))
    return scores.drop("vertex_count", "edge_count")


PARTITION_QUALITY_SQL = f"""
WITH {STORED_PARTITION_CTE}
SELECT degree_mode, coalesce(community_count, 0) AS community_count,
       if(degree_mode = 'standard', modularity, as_written) AS modularity,
       total_density, regularization,
       if(degree_mode = 'standard', q, as_written + regularization) AS q
FROM (VALUES ('standard'), ('as_written')) modes(degree_mode) LEFT JOIN scores ON true
"""


def copurchase_brand_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the grouping of parts by brand to measure how well brands explain co-purchases."""
    edges = load_copurchase_graph(spark, data_dir)
    brand_labels = read_table(spark, data_dir, "part").selectExpr(
        "p_partkey AS id", "p_brand AS community"
    )
    brand_assignment = partition.align_partition(edges, brand_labels)
    return quality.partition_quality(edges, brand_assignment).drop("total_density")


COPURCHASE_BRAND_QUALITY_SQL = f"""
WITH arcs AS (
    SELECT x.l_partkey AS src, y.l_partkey AS dst
    FROM lineitem x JOIN lineitem y USING (l_orderkey)
    WHERE x.l_partkey <> y.l_partkey GROUP BY ALL HAVING count(DISTINCT l_orderkey) > 1),
labels AS (
    SELECT DISTINCT 0 AS variant, src AS id, p_brand AS label
    FROM arcs LEFT JOIN part ON p_partkey = src),
{SCORING_CTE}
SELECT coalesce(vertex_count, 0) AS vertex_count, coalesce(m, 0) AS edge_count,
       coalesce(community_count, 0) AS community_count, modularity, regularization, q
FROM (SELECT 1) LEFT JOIN scores ON true
"""
