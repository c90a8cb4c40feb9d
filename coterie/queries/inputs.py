"""Input loaders shared across jobs, and the equivalent SQL CTEs."""

from pyspark.sql import DataFrame, SparkSession

from coterie.operators.partition import align_partition
from coterie.scratch import new_scratch_path
from coterie.settings import Settings
from coterie.sources.baskets import copurchase_edges
from coterie.sources.feeds import with_added_edges
from coterie.sources.lines import write_lines
from coterie.sources.tables import read_table


def load_main_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the edges of the main graph."""
    return read_table(spark, data_dir, "graph_edges")


def load_updated_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the main graph plus all edges added by the event feed."""
    events = read_table(spark, data_dir, "edge_events")
    return with_added_edges(load_main_graph(spark, data_dir), events)


def load_stored_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw stored labels, which may have nulls, missing vertices and ids not in the graph."""
    return read_table(spark, data_dir, "assignments")


def load_partitioned_graph(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the main graph's edges and the stored labels, aligned to cover exactly its vertices."""
    edges = load_main_graph(spark, data_dir)
    return edges, align_partition(edges, load_stored_labels(spark, data_dir))


def load_copurchase_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build edges between parts that appear together in at least two orders."""
    return copurchase_edges(
        read_table(spark, data_dir, "lineitem"), "l_orderkey", "l_partkey"
    )


def unpack_text_files(spark: SparkSession, data_dir: str, table: str) -> str:
    """Write a table of archived text lines as files in a new scratch folder and return its path."""
    folder = new_scratch_path(spark, table)
    write_lines(read_table(spark, data_dir, table), folder)
    return folder


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return the job's output folder, defaulting to a new scratch path."""
    return output or new_scratch_path(spark, "output")


def large_graph_settings(max_rounds: int | None = None) -> Settings:
    """Return settings whose minimum gain scales with graph size: 0.001 of one edge's modularity."""
    return Settings(min_gain=0.001, per_edge=True, max_rounds=max_rounds)


ARCS_CTE = """
arcs AS (SELECT src, dst FROM graph_edges UNION ALL SELECT dst, src FROM graph_edges),
neighbors AS (SELECT DISTINCT src, dst FROM arcs WHERE src <> dst),
degrees AS (SELECT src AS id, count(*) AS degree FROM arcs GROUP BY src)
"""

# Computes each variant's partition, per-community aggregates and scores.
# Requires `arcs` and `labels(variant, id, label)`.
SCORING_CTE = """
members AS (
    SELECT variant, id, label IS NULL AS unlabelled,
           if(label IS NULL, id, min(id) OVER (PARTITION BY variant, label)) AS community
    FROM labels),
from_members AS MATERIALIZED (
    SELECT variant, src, dst, community FROM arcs JOIN members ON id = src),
links AS (
    SELECT s.*, d.community AS neighbor_community
    FROM from_members s JOIN members d ON d.id = dst AND d.variant = s.variant),
sums AS (
    SELECT variant, community, count(DISTINCT src) AS size, count(*) AS total_degree,
           count(*) FILTER (community = neighbor_community) AS internal_degree,
           if(size = 1, 1, internal_degree / (size * (size - 1))) AS density
    FROM links GROUP BY variant, community),
scores AS (
    SELECT variant, sum(size)::BIGINT AS vertex_count, sum(total_degree)::BIGINT // 2 AS m,
           count(*) AS community_count, sum(density) AS total_density,
           sum(internal_degree) / (2 * m) - sum(total_degree ** 2) / (2 * m) ** 2 AS modularity,
           sum(internal_degree) / (2 * m) - sum(internal_degree ** 2) / m ** 2 AS as_written,
           (avg(density) - community_count / vertex_count) / 2 AS regularization,
           modularity + regularization AS q
    FROM sums GROUP BY variant)
"""

STORED_PARTITION_CTE = f"""{ARCS_CTE},
labels AS (
    SELECT 0 AS variant, id, community AS label FROM degrees LEFT JOIN assignments USING (id)),
{SCORING_CTE}
"""

EDGE_LINES_CTE = """
parsed_lines AS (
    SELECT *, list_transform(string_split(rtrim(line, ' '), ' '),
                             lambda token: try_cast(token AS BIGINT)) AS numbers,
           regexp_full_match(line, '[+-]?[0-9]+( [+-]?[0-9]+)+ *')
               AND list_count(numbers) = len(numbers) AS valid
    FROM edge_lines),
file_edges AS (SELECT file_name, numbers[1] AS src, numbers[2] AS dst FROM parsed_lines WHERE valid)
"""

USABLE_EVENTS_CTE = """
usable_events AS (
    SELECT DISTINCT *, make_timestamp(epoch_us(event_time))::DATE AS event_day
    FROM edge_events
    WHERE op IN ('add', 'remove')
      AND src IS NOT NULL AND dst IS NOT NULL AND event_time IS NOT NULL)
"""

LATEST_CHANGES_CTE = """
latest_changes AS (
    SELECT * FROM assignment_changes WHERE id IS NOT NULL AND changed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1)
"""
