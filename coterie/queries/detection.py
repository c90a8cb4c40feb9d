"""End-to-end community detection jobs."""

from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coterie.functions.objective import AS_WRITTEN
from coterie.operators.graph import flag_hubs, remove_vertices
from coterie.operators.partition import flatten_communities
from coterie.operators.quality import SCORE_COLUMNS
from coterie.plans import jobs, many_graphs, significance
from coterie.plans.expansion import expand_seeds
from coterie.plans.louvain import louvain
from coterie.plans.merging import cut_hierarchy, detect_communities, detect_variants
from coterie.plans.moving import refine_communities
from coterie.plans.propagation import label_propagation
from coterie.queries.inputs import (
    load_copurchase_graph,
    load_updated_graph,
    large_graph_settings,
    load_main_graph,
    resolve_output_folder,
    load_stored_labels,
    unpack_text_files,
)
from coterie.scratch import materialize
from coterie.settings import Settings
from coterie.sources.edge_files import parse_edges
from coterie.sources.lines import valid_rows
from coterie.sources.tables import read_table


def detect_communities_from_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the main job: read edge-list files, merge until Q converges, write the communities."""
    files = unpack_text_files(spark, data_dir, "edge_lines")
    return jobs.detect_from_files(spark, files, resolve_output_folder(spark, output))


def detect_communities_by_moves(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the main job with the move strategy, which reassigns individual vertices."""
    files = unpack_text_files(spark, data_dir, "edge_lines")
    return jobs.detect_from_files(
        spark, files, resolve_output_folder(spark, output), jobs.MOVE
    )


def detect_communities_as_written(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    degree_mode: str = AS_WRITTEN,
) -> DataFrame:
    """Return the totals and final scores of the main job, using the legacy degree calculation."""
    files = unpack_text_files(spark, data_dir, "edge_lines")
    settings = Settings(degree_mode=degree_mode)
    return jobs.measure_from_files(
        spark, files, resolve_output_folder(spark, output), settings
    )


def detection_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main job's scores after each round, and whether the round was accepted."""
    edges = valid_rows(parse_edges(read_table(spark, data_dir, "edge_lines")))
    return detect_communities(materialize(edges)).history.select(
        "round", *SCORE_COLUMNS, "accepted"
    )


def detection_resume(
    spark: SparkSession, data_dir: str, output: str | None = None, stop_after: int = 3
) -> DataFrame:
    """Stop detection after ``stop_after`` rounds, then resume from those saved under ``state``."""
    output = resolve_output_folder(spark, output)
    edges = load_main_graph(spark, data_dir)
    state_folder = f"{output}/state"
    detect_communities(
        edges, Settings(max_rounds=stop_after), state_folder=state_folder
    )
    return jobs.save_detection(
        detect_communities(edges, state_folder=state_folder), output
    )


def move_detection_resume(
    spark: SparkSession, data_dir: str, output: str | None = None, stop_after: int = 3
) -> DataFrame:
    """Stop and resume detection with the move strategy. ``history`` covers both runs."""
    output = resolve_output_folder(spark, output)
    edges = load_main_graph(spark, data_dir)
    state_folder = f"{output}/state"
    refine_communities(
        edges, Settings(max_rounds=stop_after), state_folder=state_folder
    )
    return jobs.save_detection(
        refine_communities(edges, state_folder=state_folder), output
    )


def merge_then_move_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-round scores for a merge phase and then a move phase, each run to convergence."""
    history = jobs.run_strategy(
        load_main_graph(spark, data_dir), jobs.MERGE_THEN_MOVE
    ).history
    return history.filter("edge_count > 0").select(
        "round", "phase", "accepted", *SCORE_COLUMNS
    )


def detect_large_graph(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    min_gain_per_edge: float = 0.001,
    max_rounds: int = 20,
) -> DataFrame:
    """Detect and save communities with a round limit and a threshold relative to the edge count."""
    settings = Settings(
        min_gain=min_gain_per_edge, per_edge=True, max_rounds=max_rounds
    )
    detection = detect_communities(load_main_graph(spark, data_dir), settings)
    return jobs.save_detection(detection, resolve_output_folder(spark, output))


def merge_hierarchy(
    spark: SparkSession, data_dir: str, max_rounds: int = 10
) -> DataFrame:
    """Return the merges made in each round, so that the hierarchy can be cut at any level."""
    return detect_communities(
        load_main_graph(spark, data_dir), large_graph_settings(max_rounds)
    ).merges


def hierarchy_levels(
    spark: SparkSession, data_dir: str, cuts: tuple[int, ...] = (2, 5, 10)
) -> DataFrame:
    """Return nested assignments from one search: each vertex's community at each round in ``cuts``."""
    detection = detect_communities(
        load_main_graph(spark, data_dir), large_graph_settings(max(cuts))
    )
    merges = materialize(detection.merges)
    assignment = detection.start
    levels = {}
    # Build each level incrementally from the previous one, so that every merge is applied only once.
    for prev_cut, cut in pairwise([0, *sorted(set(cuts))]):
        new_merges = merges.filter(F.col("round").between(prev_cut + 1, cut))
        assignment = materialize(cut_hierarchy(assignment, new_merges))
        levels[cut] = assignment.select("id", F.lit(cut).alias("round"), "community")
    return reduce(DataFrame.union, map(levels.get, cuts))


def warm_start_detection(
    spark: SparkSession, data_dir: str, max_rounds: int = 10
) -> DataFrame:
    """Continue merging from the stored partition after adding the feed's new edges."""
    edges = materialize(load_updated_graph(spark, data_dir))
    settings = large_graph_settings(max_rounds)
    labels = load_stored_labels(spark, data_dir)
    return detect_communities(edges, settings, labels).assignment


def merge_then_refine(
    spark: SparkSession, data_dir: str, max_rounds: int = 10
) -> DataFrame:
    """Return each vertex's community after merging, and after refinement by vertex moves."""
    edges = load_main_graph(spark, data_dir)
    settings = large_graph_settings(max_rounds)
    merged = materialize(detect_communities(edges, settings).assignment)
    refined = refine_communities(edges, settings, merged).assignment
    return merged.withColumnRenamed("community", "merged_community").join(refined, "id")


def detect_without_hubs(
    spark: SparkSession, data_dir: str, hub_factor: int = 10, max_rounds: int = 10
) -> DataFrame:
    """Detect communities with hubs excluded, so that they do not connect unrelated communities.

    ``community`` is null for hubs and for vertices whose only neighbors are hubs.
    """
    edges = load_main_graph(spark, data_dir)
    hub_flags = materialize(flag_hubs(edges, hub_factor))
    non_hub_edges = remove_vertices(edges, hub_flags.filter("is_hub"))
    detection = detect_communities(non_hub_edges, large_graph_settings(max_rounds))
    return hub_flags.join(detection.assignment, "id", "left")


def threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    factors: tuple[int, ...] = (1, 4, 16),
    max_rounds: int = 10,
) -> DataFrame:
    """Return the scores for each ``factor / edges`` threshold, to help tune it for a large graph."""
    variants = [
        Settings(factor, per_edge=True, max_rounds=max_rounds) for factor in factors
    ]
    result_dfs = [
        detection.quality.filter("edge_count > 0").select(
            F.lit(factor).alias("factor"),
            F.lit(detection.kept_rounds).alias("kept_rounds"),
            *SCORE_COLUMNS,
        )
        for factor, detection in zip(
            factors, detect_variants(load_main_graph(spark, data_dir), variants)
        )
    ]
    return reduce(DataFrame.union, result_dfs)


def detect_many_graphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the merge search on each of many independent graphs."""
    return many_graphs.detect_per_graph(
        read_table(spark, data_dir, "small_graphs"), "graph_id"
    )


def subdivide_communities(
    spark: SparkSession, data_dir: str, max_size: int = 20
) -> DataFrame:
    """Split oversized stored communities by running detection within each of them."""
    edges = load_main_graph(spark, data_dir)
    labels = load_stored_labels(spark, data_dir)
    return many_graphs.subdivide(edges, labels, max_size)


def copurchase_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of parts that are repeatedly bought together."""
    detection = detect_communities(load_copurchase_graph(spark, data_dir))
    return detection.assignment.withColumnRenamed("id", "l_partkey")


def label_propagation_communities(
    spark: SparkSession, data_dir: str, rounds: int = 10
) -> DataFrame:
    """Detect communities by label propagation, a cheap baseline for the merge strategy."""
    return label_propagation(load_main_graph(spark, data_dir), rounds)


def modularity_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Optimize plain modularity with Louvain, as a baseline for the cost of regularization."""
    return louvain(load_main_graph(spark, data_dir))


def partition_significance(
    spark: SparkSession, data_dir: str, replicates: int = 19
) -> DataFrame:
    """Compare the detected partition's score against random graphs with the same degrees.

    Every search runs until Q stops increasing. With 19 replicates the minimum p-value is 0.05.
    """
    edges = load_main_graph(spark, data_dir)
    return significance.partition_significance(
        edges, large_graph_settings(), replicates
    )


def structural_communities(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster the vertices of edge-list files by shared neighbors, excluding bridges and outliers."""
    files = unpack_text_files(spark, data_dir, "edge_lines")
    return jobs.cluster_from_files(spark, files, resolve_output_folder(spark, output))


def expand_seed_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the local community around each seed group, with a score for every nearby vertex."""
    seeds = flatten_communities(read_table(spark, data_dir, "member_lists"))
    return expand_seeds(load_main_graph(spark, data_dir), seeds)


def planted_benchmark_graphs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write planted-partition graphs of increasing noise from stored communities of size >= 10."""
    labels = load_stored_labels(spark, data_dir)
    output = resolve_output_folder(spark, output)
    return jobs.write_benchmark(
        labels, output, mixing_pcts=(10, 30, 50), draws=8, min_size=10
    )
