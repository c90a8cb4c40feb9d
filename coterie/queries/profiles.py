"""Queries that profile the internal structure and external connectivity of stored communities."""

from pyspark.sql import DataFrame, SparkSession

from coterie.operators import bridges, cohesion, components, profiles, sharding
from coterie.operators.partition import with_sizes
from coterie.plans.absorption import absorb_small
from coterie.queries.inputs import (
    STORED_PARTITION_CTE,
    resolve_output_folder,
    load_partitioned_graph,
    load_stored_labels,
)
from coterie.queries.partitions import COMMUNITY_GRAPH_SQL, VERTEX_COMMUNITY_LINKS_SQL
from coterie.sources.tables import read_table, write_table


def community_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each community's cut size, conductance and most strongly connected neighbor."""
    return profiles.community_cuts(*load_partitioned_graph(spark, data_dir))


COMMUNITY_CUTS_SQL = f"""
WITH contracted AS (SELECT *, community <> neighbor_community AS cut FROM ({COMMUNITY_GRAPH_SQL}))
SELECT community, coalesce(sum(links) FILTER (cut), 0)::BIGINT AS cut_edges,
       cut_edges / nullif(least(sum(links), sum(sum(links)) OVER () - sum(links)), 0)
           AS conductance,
       count(*) FILTER (cut) AS adjacent_count,
       first(neighbor_community ORDER BY links DESC, neighbor_community) FILTER (cut)
           AS closest_community
FROM contracted GROUP BY community
"""


def community_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate communities into size buckets to reveal very large and very small ones."""
    return profiles.size_distribution(*load_partitioned_graph(spark, data_dir))


COMMUNITY_SIZE_DISTRIBUTION_SQL = f"""
WITH {STORED_PARTITION_CTE}
SELECT (2 ** floor(log2(size)))::BIGINT AS size_from, count(*) AS community_count,
       sum(size)::BIGINT AS vertex_count, sum(internal_degree)::BIGINT // 2 AS inner_edges,
       avg(density) AS mean_density
FROM sums GROUP BY size_from
"""


def vertex_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's within-community degree z-score and participation coefficient."""
    return profiles.vertex_roles(*load_partitioned_graph(spark, data_dir))


VERTEX_ROLES_SQL = f"""
WITH per_vertex AS (
    SELECT id, community, degree, 1 - sum((links / degree) ** 2) AS participation,
           sum(if(community = neighbor_community, links, 0))::BIGINT AS inner_degree
    FROM ({VERTEX_COMMUNITY_LINKS_SQL}) GROUP BY id, community, degree)
SELECT id, community, degree, inner_degree,
       coalesce((inner_degree - avg(inner_degree) OVER peers)
                / nullif(stddev_pop(inner_degree) OVER peers, 0), 0) AS inner_z,
       participation
FROM per_vertex WINDOW peers AS (PARTITION BY community)
"""


def community_leaders(spark: SparkSession, data_dir: str, places: int = 3) -> DataFrame:
    """Return each community's top ``places`` members by intra-community neighbor count."""
    return profiles.community_leaders(*load_partitioned_graph(spark, data_dir), places)


COMMUNITY_LEADERS_SQL = f"""
WITH {STORED_PARTITION_CTE},
counted AS (
    SELECT community, src AS id,
           count(DISTINCT dst) FILTER (src <> dst AND community = neighbor_community) AS n
    FROM links GROUP BY ALL)
SELECT community, (row_number() OVER (PARTITION BY community ORDER BY n DESC, id))::INT AS place,
       id, n AS inner_neighbors
FROM counted QUALIFY place <= 3
"""


def community_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most common member topic for each stored label."""
    attributes = read_table(spark, data_dir, "vertex_profiles")
    return profiles.dominant_values(
        load_stored_labels(spark, data_dir), attributes, "topic"
    )


COMMUNITY_TOPICS_SQL = """
WITH members AS (
    SELECT community, nullif(lower(trim(topic, ' ')), '') AS topic
    FROM assignments LEFT JOIN vertex_profiles USING (id) WHERE community IS NOT NULL),
sizes AS (
    SELECT community, count(*) AS size, count(topic) AS known_count FROM members GROUP BY ALL),
tops AS (
    SELECT community, topic, count(*) AS n,
           sum(count(*)) OVER (PARTITION BY topic) / sum(count(*)) OVER () AS base_rate
    FROM members WHERE topic IS NOT NULL GROUP BY community, topic
    QUALIFY row_number() OVER (PARTITION BY community ORDER BY n DESC, topic) = 1)
SELECT community, size, known_count, topic AS top_topic, n / known_count AS purity,
       purity / base_rate AS lift
FROM sizes LEFT JOIN tops USING (community)
"""


def community_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each community's internal and boundary triangles as a measure of cohesion."""
    return cohesion.community_triangles(*load_partitioned_graph(spark, data_dir))


COMMUNITY_TRIANGLES_SQL = f"""
WITH {STORED_PARTITION_CTE},
upward AS (SELECT * FROM neighbors WHERE src < dst),
triangles AS (
    SELECT [p.src, p.dst, q.dst] AS corners
    FROM upward p JOIN upward q ON q.src = p.dst
    SEMI JOIN upward r ON r.src = p.src AND r.dst = q.dst),
touches AS (
    SELECT corners, id, community, count(*) OVER (PARTITION BY corners, community) = 3 AS inside
    FROM (SELECT corners, unnest(corners) AS id FROM triangles) JOIN members USING (id))
SELECT community, count(DISTINCT corners) FILTER (inside) AS inner_triangles,
       count(DISTINCT corners) FILTER (NOT inside) AS border_triangles,
       count(DISTINCT id) FILTER (inside) AS members_in_triangles
FROM sums LEFT JOIN touches USING (community) GROUP BY community
"""


def community_weak_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the bridges (cut edges) within each community and the members on either side."""
    return bridges.weak_links(*load_partitioned_graph(spark, data_dir))


def community_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's k-core number within its community, to separate core from periphery."""
    return cohesion.community_cores(*load_partitioned_graph(spark, data_dir))


def split_disconnected_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split communities into connected components. Moves and stale labels can disconnect them."""
    return components.community_components(*load_partitioned_graph(spark, data_dir))


def overlapping_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the stored partition so that a vertex spanning several communities belongs to each."""
    return profiles.overlapping_memberships(*load_partitioned_graph(spark, data_dir))


def shard_by_community(
    spark: SparkSession, data_dir: str, output: str | None = None, shards: int = 16
) -> DataFrame:
    """Assign whole communities to balanced shards and write ``placement`` and sharded ``edges``."""
    output = resolve_output_folder(spark, output)
    edges, assignment = load_partitioned_graph(spark, data_dir)
    placement = sharding.assign_shards(edges, assignment, shards)
    placement = write_table(placement, f"{output}/placement")
    sharding.write_shards(edges, assignment, placement, f"{output}/edges")
    return placement


def absorb_small_communities(
    spark: SparkSession, data_dir: str, min_size: int = 5
) -> DataFrame:
    """Merge small communities into their closest neighbors and return the old and new labels."""
    edges, assignment = load_partitioned_graph(spark, data_dir)
    new_assignment = with_sizes(absorb_small(edges, assignment, min_size))
    return assignment.withColumnRenamed("community", "previous_community").join(
        new_assignment, "id"
    )
