"""Queries that run each step of a merge round on the stored partition."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coterie.functions.objective import AS_WRITTEN, Gain
from coterie.operators import merges
from coterie.operators.matching import approximate_matching, priority_sort_key
from coterie.plans import merging
from coterie.plans.jobs import report_detection
from coterie.queries.inputs import (
    STORED_PARTITION_CTE,
    large_graph_settings,
    load_main_graph,
    resolve_output_folder,
    load_partitioned_graph,
    load_stored_labels,
)
from coterie.scratch import materialize
from coterie.settings import Settings
from coterie.sources.tables import read_table, write_table


def merge_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per pair of adjacent communities, with the edge count between them."""
    return merges.merge_candidates(*load_partitioned_graph(spark, data_dir))


_MERGES_CTE = f"""{STORED_PARTITION_CTE},
candidates AS (
    SELECT community AS a, neighbor_community AS b, count(*) AS k
    FROM links WHERE community < neighbor_community GROUP BY ALL),
merges AS (
    SELECT a, b, k, m, x.internal_degree AS a_inner, y.internal_degree AS b_inner,
           k / m - 2 * x.total_degree * y.total_degree / (2 * m) ** 2 AS delta_modularity,
           (a_inner + b_inner + 2 * k) / ((x.size + y.size) * (x.size + y.size - 1))
               - x.density - y.density AS delta_density,
           ((total_density + delta_density) / (community_count - 1)
               - (community_count - 1) / vertex_count) / 2 - regularization AS delta_regularization
    FROM candidates JOIN sums x ON x.community = a JOIN sums y ON y.community = b
    JOIN scores ON scores.variant = x.variant)
"""

MERGE_CANDIDATES_SQL = f"WITH {_MERGES_CTE} SELECT a, b, k AS links FROM candidates"


def merge_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return merges that would individually increase Q, with the delta of each objective term."""
    gains = merges.merge_gains(*load_partitioned_graph(spark, data_dir))
    return gains.select("a", "b", "links", *Gain._fields)


MERGE_GAINS_SQL = f"""
WITH {_MERGES_CTE}
SELECT a, b, k AS links, delta_modularity, delta_density, delta_regularization,
       delta_modularity + delta_regularization AS delta_q
FROM merges WHERE delta_q > 1e-6
"""


def merge_gains_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return merges the legacy formula favors, with their overestimated and rescored gains."""
    legacy_settings = Settings(degree_mode=AS_WRITTEN)
    gains = merges.merge_gains(
        *load_partitioned_graph(spark, data_dir), legacy_settings
    )
    return gains.selectExpr(
        "a", "b", "delta_q AS predicted_gain", "rescored_delta_q AS rescored_gain"
    )


MERGE_GAINS_AS_WRITTEN_SQL = f"""
WITH {_MERGES_CTE}
SELECT a, b, k / m - 2 * a_inner * b_inner / m ** 2 + delta_regularization AS predicted_gain,
       k / m - ((a_inner + b_inner + 2 * k) ** 2 - a_inner ** 2 - b_inner ** 2) / m ** 2
           + delta_regularization AS rescored_gain
FROM merges WHERE predicted_gain > 1e-6
"""


def select_merges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the disjoint merges for one round, greedily by gain."""
    gains = merges.merge_gains(*load_partitioned_graph(spark, data_dir))
    return merges.select_merges(gains.select("a", "b", "delta_q", "priority")).drop(
        "priority"
    )


def approx_merge_matching(
    spark: SparkSession, data_dir: str, share: float = 0.9
) -> DataFrame:
    """Select disjoint merges with at least ``share`` of the greedy total gain, in fewer passes."""
    gains = merges.merge_gains(
        *load_partitioned_graph(spark, data_dir), large_graph_settings()
    )
    candidates = gains.select("a", "b", "delta_q", "priority")
    sort_key = priority_sort_key(merges.SIDES, "id")
    return approximate_matching(
        candidates, merges.SIDES, sort_key, "delta_q", share
    ).drop("priority")


def merge_round(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each vertex's community before and after one merge round.

    Writes the scores of both partitions to ``history``.
    """
    result = merging.merge_round(
        load_main_graph(spark, data_dir), load_stored_labels(spark, data_dir)
    )
    report_detection(result, resolve_output_folder(spark, output))
    comparison = result.start.toDF("id", "previous_community").join(
        result.assignment, "id"
    )
    return comparison.withColumn("accepted", F.lit(result.kept_rounds == 1))


def apply_merge_proposals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the best non-conflicting merge proposals to the stored labels.

    Writes the new labels to ``assignment`` and invalid proposals to ``quarantine``.
    """
    output = resolve_output_folder(spark, output)
    labels = load_stored_labels(spark, data_dir)
    proposals = read_table(spark, data_dir, "merge_proposals")
    validated = materialize(merges.validate_proposals(labels, proposals))
    write_table(validated.filter("problem IS NOT NULL"), f"{output}/quarantine")
    selected = merges.select_proposals(validated.filter("problem IS NULL"))
    return write_table(merges.apply_merges(labels, selected), f"{output}/assignment")
