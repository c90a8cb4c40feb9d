"""Queries on the structure of the main graph."""

from pyspark.sql import DataFrame, SparkSession

from coterie.operators import components, graph, neighborhoods, parts
from coterie.operators.partition import with_sizes
from coterie.queries.inputs import ARCS_CTE, load_main_graph, resolve_output_folder
from coterie.sources.edge_files import write_edge_list
from coterie.sources.tables import write_table


def symmetric_arcs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each edge as one arc per direction, without deduplication."""
    return graph.symmetrize(load_main_graph(spark, data_dir))


SYMMETRIC_ARCS_SQL = f"WITH {ARCS_CTE} SELECT src, dst FROM arcs"


def adjacency_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's neighbors in ascending order, with one entry per edge."""
    return graph.adjacency_lists(load_main_graph(spark, data_dir))


ADJACENCY_LISTS_SQL = f"""
WITH {ARCS_CTE} SELECT src AS id, list(dst ORDER BY dst) AS neighbors FROM arcs GROUP BY src
"""


def adjacency_parts(
    spark: SparkSession, data_dir: str, part_size: int = 100
) -> DataFrame:
    """Return adjacency lists in numbered chunks to support vertices of any degree."""
    return parts.adjacency_parts(load_main_graph(spark, data_dir), part_size)


ADJACENCY_PARTS_SQL = f"""
WITH {ARCS_CTE},
placed AS (
    SELECT *, (row_number() OVER (PARTITION BY src ORDER BY dst) + 99) // 100 AS part,
           count(*) OVER (PARTITION BY src) AS degree
    FROM arcs)
SELECT src AS id, part, degree, list(dst ORDER BY dst) AS neighbors FROM placed GROUP BY ALL
"""


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's degree, distinct neighbor count and self-loop count."""
    return graph.degree_details(load_main_graph(spark, data_dir))


VERTEX_DEGREES_SQL = f"""
WITH {ARCS_CTE}
SELECT src AS id, count(*) AS degree, count(DISTINCT dst) FILTER (src <> dst) AS neighbor_count,
       count(*) FILTER (src = dst) // 2 AS loops
FROM arcs GROUP BY src
"""


def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vertex count, edge count and total degree that all scores depend on."""
    return graph.graph_summary(load_main_graph(spark, data_dir))


GRAPH_SUMMARY_SQL = f"""
WITH {ARCS_CTE}
SELECT count(DISTINCT src) AS vertex_count, count(*) // 2 AS edge_count, count(*) AS total_degree
FROM arcs
"""


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the degree distribution, used to check for skew before detection."""
    return graph.degree_distribution(load_main_graph(spark, data_dir))


DEGREE_DISTRIBUTION_SQL = f"""
WITH {ARCS_CTE}
SELECT degree, count(*) AS vertex_count,
       sum(count(*)) OVER (ORDER BY degree DESC) / sum(count(*)) OVER () AS vertex_share,
       sum(sum(degree)) OVER (ORDER BY degree DESC) / sum(sum(degree)) OVER () AS degree_share
FROM degrees GROUP BY degree
"""


def dense_vertex_ids(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign contiguous zero-based vertex ids, for tools that index arrays by vertex id.

    Writes the mapping to ``vertex_ids`` and the renumbered edges as text to ``edge_list``.
    """
    output = resolve_output_folder(spark, output)
    edges = load_main_graph(spark, data_dir)
    renumbered = graph.renumber(
        edges, write_table(graph.dense_ids(edges), f"{output}/vertex_ids")
    )
    dense_id_edges = renumbered.selectExpr("dense_src AS src", "dense_dst AS dst")
    write_edge_list(dense_id_edges, f"{output}/edge_list")
    return renumbered


DENSE_VERTEX_IDS_SQL = f"""
WITH {ARCS_CTE}, numbered AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS dense FROM degrees)
SELECT src, dst, s.dense AS dense_src, d.dense AS dense_dst
FROM graph_edges JOIN numbered s ON s.id = src JOIN numbered d ON d.id = dst
"""


def simplify_graph(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write ``simple_edges`` without parallel edges or self-loops, so densities never exceed 1."""
    simple_edges = graph.simplify(load_main_graph(spark, data_dir))
    return write_table(
        simple_edges, f"{resolve_output_folder(spark, output)}/simple_edges"
    )


SIMPLIFY_GRAPH_SQL = f"""
WITH {ARCS_CTE}
SELECT src AS a, dst AS b, count(*) AS multiplicity FROM arcs WHERE src < dst GROUP BY src, dst
"""


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's component and its size. Merges and moves never cross components."""
    component_labels = components.connected_components(load_main_graph(spark, data_dir))
    return with_sizes(component_labels).toDF("id", "component", "component_size")


def ego_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the separate groups in each vertex's ego network, which a single label cannot show."""
    return neighborhoods.ego_circles(load_main_graph(spark, data_dir))
