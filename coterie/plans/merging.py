"""Agglomerative detection: merge disjoint pairs of adjacent communities while modularity (Q) rises.

The edges are read only at the start. Each round processes the active rows of the table of adjacent
community pairs (see :mod:`coterie.plans.merge_log`), and the totals are updated from the merged
pairs alone. A large table is partitioned into tiles instead (see :mod:`coterie.plans.pair_tiles`).
Vertices are labeled once, at the end, from the merge history.
"""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from coterie.functions.columns import alias_columns
from coterie.functions.objective import STANDARD, Horizon, Totals
from coterie.operators.components import forest_roots
from coterie.operators.graph import validate_edges
from coterie.operators.joins import skew_safe_join
from coterie.operators.merges import (
    Adjacency,
    adjacent_pairs,
    merge_delta_aggregates,
    build_pair_table,
    compute_adjacency_and_totals,
    compose_renames,
)
from coterie.operators.partition import align_partition
from coterie.operators.quality import (
    attach_totals,
    singleton_sums,
    totals_aggregates,
    materialize_with_totals,
)
from coterie.operators.tiles import get_rows_per_tile
from coterie.plans.merge_log import MergeLog
from coterie.plans.pair_tiles import PairTiles, TiledLinks
from coterie.plans.search import (
    EARLY_ROUNDS,
    Detection,
    SearchProgress,
    resolve_search_folder,
    warn_if_threshold_too_high,
)
from coterie.scratch import materialize, new_scratch_path
from coterie.session import job_description
from coterie.settings import DEFAULTS, Settings

_CONCURRENT_SEARCHES = 4


class _InitialState(NamedTuple):
    assignment: DataFrame
    adjacency: Adjacency
    totals: Totals
    tiled: TiledLinks | None = None


def detect_communities(
    edges: DataFrame,
    settings: Settings = DEFAULTS,
    initial: DataFrame | None = None,
    state_folder: str | None = None,
) -> Detection:
    """Merge adjacent communities in rounds until Q stops increasing.

    Each round scores every adjacent pair independently, greedily selects disjoint pairs by score,
    and then scores the whole new partition. The round is rolled back if Q did not increase.

    Args:
        edges: ``(src, dst)``, one row per undirected edge.
        settings: Thresholds, round limit, arithmetic and tie-breaking rule.
        initial: Initial labels ``(id, community)``; unlabeled vertices start as singletons.
        state_folder: Directory in which every round is checkpointed. A later call with the same
            input and settings resumes after the last saved round; only ``max_rounds`` may differ.
    """
    start = _prepare_initial_state(edges, initial, settings.degree_mode)
    checkpoint_dir = resolve_search_folder(
        "merging", edges, start.assignment, settings, state_folder
    )
    return _run_search(start, settings, checkpoint_dir)


def merge_round(
    edges: DataFrame, labels: DataFrame, settings: Settings = DEFAULTS
) -> Detection:
    """Run a single merge round on a partition, and accept it only if Q increases."""
    return detect_communities(edges, replace(settings, max_rounds=1), labels)


def detect_variants(edges: DataFrame, variants: Sequence[Settings]) -> list[Detection]:
    """Run community detection once for each of the settings in ``variants``.

    The searches share their initial tables and run concurrently, so that query planning for one
    overlaps with task execution for the others.
    """
    spark = edges.sparkSession
    start = _prepare_initial_state(edges, None, STANDARD)
    if not _needs_tiles(adjacency := start.adjacency):
        start = start._replace(
            adjacency=adjacency._replace(pairs=materialize(adjacency.pairs))
        )
    start_by_mode = {STANDARD: start}
    for mode in {settings.degree_mode for settings in variants} - {STANDARD}:
        totals = adjacency.sums.agg(*alias_columns(totals_aggregates(mode))).first()
        start_by_mode[mode] = start._replace(totals=Totals(**totals.asDict()))

    def run_variant(settings: Settings) -> Detection:
        return _run_search(
            start_by_mode[settings.degree_mode],
            settings,
            new_scratch_path(spark, "merging"),
        )

    return run_concurrently(spark, run_variant, variants)


def run_concurrently(spark: SparkSession, search: Callable, cases: Iterable) -> list:
    """Run ``search`` on each of the ``cases`` in a thread pool and return the results in order."""
    inherit_thread_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(_CONCURRENT_SEARCHES) as pool:
        futures = [
            pool.submit(inherit_thread_properties(search), case) for case in cases
        ]
    return [future.result() for future in futures]


def cut_hierarchy(
    start: DataFrame, merges: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Apply ``merges`` to the assignment ``start`` and return the resulting assignment.

    Pass only the merges up to a given round to get the partition as of that round.
    """
    roots = forest_roots(merges.selectExpr(*by, "b AS id", "a AS parent"), by)
    with_roots = skew_safe_join(
        start, roots.withColumnRenamed("id", "community"), [*by, "community"], "left"
    )
    return with_roots.selectExpr(*by, "id", "coalesce(root, community) AS community")


def _prepare_initial_state(
    edges: DataFrame, initial: DataFrame | None, degree_mode: str
) -> _InitialState:
    edges = validate_edges(edges)
    if initial is not None:
        assignment = align_partition(edges, initial)
        return _InitialState(
            assignment, *compute_adjacency_and_totals(edges, assignment, degree_mode)
        )
    links = edges.selectExpr(
        "least(src, dst) AS a", "greatest(src, dst) AS b", "1L AS links"
    )
    num_edges = edges.count()
    tiled_links = (
        TiledLinks(links, num_edges)
        if num_edges > get_rows_per_tile(edges.sparkSession)
        else None
    )
    vertex_sums = tiled_links.singleton_sums() if tiled_links else singleton_sums(edges)
    sums, totals = materialize_with_totals(vertex_sums, degree_mode)
    pairs = build_pair_table(adjacent_pairs(edges), sums)
    adjacency = Adjacency(pairs, links.filter("a <> b"), sums, num_edges)
    return _InitialState(
        sums.selectExpr("community AS id", "community"), adjacency, totals, tiled_links
    )


def _run_search(
    start: _InitialState, settings: Settings, checkpoint_dir: str
) -> Detection:
    warn_if_threshold_too_high(start.totals, settings)
    progress = SearchProgress(start.totals, settings)
    merges = run_merge_rounds(start.adjacency, progress, checkpoint_dir, start.tiled)
    label_vertices = partial(cut_hierarchy, start.assignment, merges)
    return Detection(start.assignment, progress, label_vertices, merges)


def run_merge_rounds(
    start: Adjacency,
    progress: SearchProgress,
    checkpoint_dir: str,
    tiled_links: TiledLinks | None = None,
) -> DataFrame:
    """Run the search from ``start`` and return all accepted merges ``(round, a, b, size)``.

    Every round is saved in ``checkpoint_dir``, and rounds already saved there are not recomputed.
    ``tiled_links`` holds the links of ``start`` if its communities are singletons whose links have
    already been shuffled into tiles.
    """
    log = MergeLog(checkpoint_dir, start.pairs, progress.settings)
    _replay_saved_rounds(log, progress)
    if progress.next_round and _needs_tiles(start):
        links = tiled_links or TiledLinks(start.links, start.rows)
        tiles = PairTiles(links, None if tiled_links else start.sums)
        _run_tiled_rounds(start.sums.sparkSession, tiles, log, progress)
    elif progress.next_round:
        _run_dataframe_rounds(start, log, progress)
    log.release()
    accepted_pairs = log.merged_pairs(progress.kept_rounds)
    merges = accepted_pairs.selectExpr("round", "a", "b", "a_size + b_size AS size")
    return materialize(merges) if progress.kept_rounds > EARLY_ROUNDS else merges


def _needs_tiles(start: Adjacency) -> bool:
    return start.rows > get_rows_per_tile(start.links.sparkSession)


def _replay_saved_rounds(log: MergeLog, progress: SearchProgress) -> None:
    """Replay the saved rounds that ``progress`` has not recorded yet."""
    if log.last_round >= (first_round := len(progress.rounds)):
        by_round = log.merged_pairs(log.last_round, first_round).groupBy("round")
        progress.replay(
            by_round.agg(*merge_delta_aggregates(progress.settings.degree_mode)),
            log.last_round,
        )


def _run_dataframe_rounds(
    start: Adjacency, log: MergeLog, progress: SearchProgress
) -> None:
    settings = progress.settings
    totals_at_compaction = progress.totals
    delta_aggregates = merge_delta_aggregates(settings.degree_mode)
    while round_number := progress.next_round:
        totals = progress.totals
        with_current_totals = partial(attach_totals, totals=totals)
        with job_description(start.pairs.sparkSession, f"merge round {round_number}"):
            if _try_finish_in_one_task(log.pairs, log, progress):
                continue
            in_horizon = log.is_compact and Horizon.ahead_of(
                totals_at_compaction
            ).covers(totals)
            if not in_horizon and settings.allows_round(round_number + 1):
                log.compact(with_current_totals)
                totals_at_compaction, in_horizon = totals, True
            progress.record(
                totals.shifted(
                    log.run_round(with_current_totals, in_horizon, delta_aggregates)
                )
            )


def _run_tiled_rounds(
    spark: SparkSession, tiles: PairTiles, log: MergeLog, progress: SearchProgress
) -> None:
    settings = progress.settings
    delta_aggregates = merge_delta_aggregates(progress.settings.degree_mode)
    try:
        if log.last_round:
            tiles.rename(compose_renames(log.merged_pairs(log.last_round)))
        while round_number := progress.next_round:
            with job_description(spark, f"merge round {round_number}"):
                if tiles.count() <= get_rows_per_tile(
                    spark
                ) and _try_finish_in_one_task(tiles.pairs, log, progress):
                    continue
                with tiles.merging(progress.totals, settings) as merges:
                    progress.record(
                        progress.totals.shifted(
                            log.save_round(merges, delta_aggregates)
                        )
                    )
    finally:
        tiles.release()


def _try_finish_in_one_task(
    get_pairs: Callable[[], DataFrame], log: MergeLog, progress: SearchProgress
) -> bool:
    """Finish the search in a single task if the early rounds are over.

    The pair table must fit in one tile. Returns whether any round ran.
    """
    if progress.next_round <= EARLY_ROUNDS:
        return False
    if ran_tail := log.run_tail(lambda: attach_totals(get_pairs(), progress.totals)):
        _replay_saved_rounds(log, progress)
    return ran_tail
