"""Queries that run each step of a move round on the stored partition."""

from pyspark.sql import DataFrame, SparkSession

from coterie.operators import moves
from coterie.plans import moving
from coterie.plans.jobs import report_detection
from coterie.queries.inputs import (
    LATEST_CHANGES_CTE,
    STORED_PARTITION_CTE,
    load_main_graph,
    resolve_output_folder,
    load_partitioned_graph,
    load_stored_labels,
)
from coterie.settings import Settings
from coterie.sources.feeds import latest_per_vertex, usable_changes
from coterie.sources.tables import read_table


def move_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's candidate moves, with link counts to the source and target community."""
    return moves.move_candidates(*load_partitioned_graph(spark, data_dir))


_CANDIDATES_CTE = f"""{STORED_PARTITION_CTE},
at_home AS (
    SELECT src AS id, count(*) AS degree, count(*) FILTER (src = dst) // 2 AS loops,
           count(*) FILTER (src <> dst AND community = neighbor_community) AS links_from
    FROM links GROUP BY src),
candidates AS (
    SELECT id, degree, loops, community AS from_community, neighbor_community AS to_community,
           links_from, count(*) AS links_to
    FROM links JOIN at_home ON id = src WHERE community <> neighbor_community GROUP BY ALL)
"""

MOVE_CANDIDATES_SQL = f"WITH {_CANDIDATES_CTE} SELECT * FROM candidates"


def move_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return moves that would individually increase Q, with the delta of each objective term."""
    return moves.move_gains(*load_partitioned_graph(spark, data_dir)).drop("priority")


MOVE_GAINS_SQL = f"""
WITH {_CANDIDATES_CTE},
scored AS (
    SELECT id, from_community, to_community,
           (links_to - links_from) / m
               - ((f.total_degree - degree) ** 2 + (t.total_degree + degree) ** 2
                  - f.total_degree ** 2 - t.total_degree ** 2) / (2 * m) ** 2 AS delta_modularity,
           if(f.size <= 2, f.size - 1,
              (f.internal_degree - 2 * (links_from + loops)) / ((f.size - 1) * (f.size - 2)))
               + (t.internal_degree + 2 * (links_to + loops)) / ((t.size + 1) * t.size)
               - f.density - t.density AS delta_density,
           community_count - if(f.size = 1, 1, 0) AS remaining,
           ((total_density + delta_density) / remaining - remaining / vertex_count) / 2
               - regularization AS delta_regularization,
           delta_modularity + delta_regularization AS delta_q
    FROM candidates JOIN sums f ON f.community = from_community
    JOIN sums t ON t.community = to_community JOIN scores ON scores.variant = f.variant)
SELECT * EXCLUDE (remaining) FROM scored WHERE delta_q > 1e-6
"""


def _best_move_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    gains = moves.move_gains(*load_partitioned_graph(spark, data_dir))
    return moves.best_moves(gains.select("id", *moves.MOVE_ENDS, "delta_q", "priority"))


def best_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-gain move for each vertex that has an improving move."""
    return _best_move_candidates(spark, data_dir).drop("priority")


def select_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the moves for one round. No community is a source or target more than once."""
    return moves.select_moves(_best_move_candidates(spark, data_dir)).drop("priority")


def apply_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each vertex's latest change to the stored partition and canonicalize the labels."""
    latest_changes = latest_per_vertex(
        usable_changes(read_table(spark, data_dir, "assignment_changes"))
    )
    requested_moves = latest_changes.withColumnRenamed("community", "to_community")
    return moves.apply_moves(load_stored_labels(spark, data_dir), requested_moves)


APPLY_MOVES_SQL = f"""
WITH {LATEST_CHANGES_CTE},
relabelled AS (
    SELECT id, a.community AS old_label, if(change_id IS NULL, a.community, c.community) AS label
    FROM assignments a LEFT JOIN latest_changes c USING (id))
SELECT id, if(label IS NULL, id, min(id) OVER (PARTITION BY label)) AS community,
       label IS DISTINCT FROM old_label AS moved
FROM relabelled
"""


def refine_communities(
    spark: SparkSession, data_dir: str, output: str | None = None, max_rounds: int = 10
) -> DataFrame:
    """Refine the stored partition with vertex moves and write per-round scores to ``history``."""
    edges = load_main_graph(spark, data_dir)
    labels = load_stored_labels(spark, data_dir)
    result = moving.refine_communities(edges, Settings(max_rounds=max_rounds), labels)
    report_detection(result, resolve_output_folder(spark, output))
    return result.assignment
