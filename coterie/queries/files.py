"""Queries that load, validate and export edge-list and community text files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coterie.operators.parts import community_parts
from coterie.plans.jobs import score_files
from coterie.queries.inputs import (
    EDGE_LINES_CTE,
    SCORING_CTE,
    resolve_output_folder,
    load_stored_labels,
    unpack_text_files,
)
from coterie.queries.partitions import CANONICAL_LABELS_SQL, COMMUNITY_MEMBERS_SQL
from coterie.scratch import snapshot
from coterie.sources.community_files import (
    read_communities,
    read_part_lines,
    write_communities,
    write_part_lines,
)
from coterie.sources.edge_files import parse_edges, read_edge_list, validate_edge_lines
from coterie.sources.lines import read_lines, valid_rows
from coterie.sources.tables import read_table, write_table

logger = logging.getLogger(__name__)


def load_edge_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load edge-list files into the ``edges`` table and write invalid lines to ``quarantine``."""
    output = resolve_output_folder(spark, output)
    input_path = unpack_text_files(spark, data_dir, "edge_lines")
    return write_table(
        read_edge_list(spark, input_path, f"{output}/quarantine"), f"{output}/edges"
    )


LOAD_EDGE_FILES_SQL = f"WITH {EDGE_LINES_CTE} SELECT * FROM file_edges"


def validate_edge_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate edge-list files before a long run and return one result row per file.

    The ``edges`` table is written only if every line of every file is valid.
    """
    lines = read_table(spark, data_dir, "edge_lines")
    first_error = F.min(
        F.when(~F.col("accepted"), F.struct("file_name", "first_invalid_line"))
    )
    validation = snapshot(validate_edge_lines(lines), complaint=first_error)
    if validation.metrics["complaint"]:
        file_name, invalid_line = validation.metrics["complaint"]
        logger.warning(
            "no edges were loaded: invalid line in %s: '%s'", file_name, invalid_line
        )
    else:
        write_table(
            valid_rows(parse_edges(lines)),
            f"{resolve_output_folder(spark, output)}/edges",
        )
    return validation.frame


VALIDATE_EDGE_FILES_SQL = f"""
WITH {EDGE_LINES_CTE}
SELECT file_name, count(*) AS line_count, count(*) FILTER (NOT valid) AS invalid_count,
       min(line_no) FILTER (NOT valid) AS first_invalid_no,
       arg_min(line, line_no) FILTER (NOT valid) AS first_invalid_line, bool_and(valid) AS accepted
FROM parsed_lines GROUP BY file_name
"""


def export_community_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the stored partition as text to ``communities``, then read back and return its lines."""
    path = f"{resolve_output_folder(spark, output)}/communities"
    write_communities(load_stored_labels(spark, data_dir), path)
    return read_lines(spark, path).select("line")


EXPORT_COMMUNITY_FILES_SQL = f"""
SELECT array_to_string(members, ', ') AS line FROM ({COMMUNITY_MEMBERS_SQL})
"""


def export_community_parts(
    spark: SparkSession, data_dir: str, output: str | None = None, part_size: int = 100
) -> DataFrame:
    """Write the stored partition in numbered chunks to support communities of any size.

    Reads back the ``members`` table and the ``communities`` text folder and returns their join.
    """
    output = resolve_output_folder(spark, output)
    parts = community_parts(load_stored_labels(spark, data_dir), part_size)
    written_parts = write_table(parts, f"{output}/members")
    write_part_lines(written_parts, f"{output}/communities")
    return written_parts.join(
        read_part_lines(spark, f"{output}/communities"), ["community", "part"]
    )


EXPORT_COMMUNITY_PARTS_SQL = f"""
WITH placed AS (
    SELECT *, (row_number() OVER (PARTITION BY community ORDER BY id) + 99) // 100 AS part,
           count(*) OVER (PARTITION BY community) AS size
    FROM ({CANONICAL_LABELS_SQL}))
SELECT community, part, size, list(id ORDER BY id) AS members,
       string_agg(id, ', ' ORDER BY id) AS line
FROM placed GROUP BY community, part, size
"""


def import_community_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load community files into ``assignment`` and write invalid lines to ``quarantine``."""
    output = resolve_output_folder(spark, output)
    input_path = unpack_text_files(spark, data_dir, "community_lines")
    labels = read_communities(spark, input_path, f"{output}/quarantine")
    return write_table(labels, f"{output}/assignment")


IMPORT_COMMUNITY_FILES_SQL = """
WITH parsed AS (
    SELECT list_transform(string_split(line, ', '), lambda token: try_cast(token AS BIGINT)) AS ids
    FROM community_lines WHERE regexp_full_match(line, '-?[0-9]+(, -?[0-9]+)*')),
listed AS (
    SELECT unnest(list_distinct(ids)) AS id, list_min(ids) AS label
    FROM parsed WHERE list_count(ids) = len(ids))
SELECT id, min(label) AS community, count(*) AS line_count FROM listed GROUP BY id
"""


def score_community_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score saved community files against the graph in the edge-list files."""
    edges_path = unpack_text_files(spark, data_dir, "edge_lines")
    communities_path = unpack_text_files(spark, data_dir, "community_lines")
    return score_files(
        spark, edges_path, communities_path, resolve_output_folder(spark, output)
    )


SCORE_COMMUNITY_FILES_SQL = f"""
WITH {EDGE_LINES_CTE},
arcs AS (SELECT src, dst FROM file_edges UNION ALL SELECT dst, src FROM file_edges),
labels AS (
    SELECT DISTINCT 0 AS variant, src AS id, saved.community AS label
    FROM arcs LEFT JOIN ({IMPORT_COMMUNITY_FILES_SQL}) saved ON saved.id = src),
{SCORING_CTE}
SELECT coalesce(vertex_count, 0) AS vertex_count,
       (SELECT count(*) FROM members WHERE unlabelled) AS unlisted_count,
       coalesce(community_count, 0) AS community_count, modularity, regularization, q
FROM (SELECT 1) LEFT JOIN scores ON true
"""
