"""Tests that whole-graph steps bound shuffle volume and task size without changing results."""

import random
from fractions import Fraction
from itertools import combinations, count

import pytest
from coterie.operators import estimates, partition, profiles
from coterie.operators.bridges import weak_links
from coterie.operators.graph import symmetrize
from coterie.operators.neighborhoods import ego_circles
from coterie.operators.similarity import candidate_pairs, similar_vertices
from coterie.plans.propagation import label_propagation
from tests import brute_force
from tests.event_log import capture_metrics
from tests.helpers import (
    edge_frame,
    label_frame,
    collect_as_dict,
    planted_partition_graph,
    collect_sorted_rows,
)

CLIQUE_SIZE = 80
CLIQUE_EDGES = [
    (u, v)
    for u, v in combinations(range(2 * CLIQUE_SIZE), 2)
    if u // CLIQUE_SIZE == v // CLIQUE_SIZE
]
CLIQUE_LABELS = {v: v - v % CLIQUE_SIZE for v in range(2 * CLIQUE_SIZE)}


@pytest.fixture
def cost_of(spark, configure, tmp_path):
    """Return a function that runs a step and returns its result and metrics.

    Automatic broadcast joins are disabled to get the plan Spark would use for large tables.
    """
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    run_ids = count()

    def measure(step):
        with capture_metrics(
            spark, tmp_path / f"log-{next(run_ids)}"
        ) as metrics_by_group:
            result = step()
        return result, metrics_by_group[None]

    return measure


def test_ego_circles_shuffles_triangle_vertices_once(spark, cost_of):
    edges = edge_frame(spark, combinations(range(30), 2))
    actual, metrics = cost_of(lambda: collect_sorted_rows(ego_circles(edges)))
    assert actual == [(v, int(v == 0), 29, 406) for v in range(30)]
    assert metrics["shuffled"] < 1.5 * 30 * 406


def test_ego_circles_unchanged_when_vertices_are_treated_as_hubs(
    spark, limit_task_rows
):
    edges = edge_frame(
        spark, planted_partition_graph(8, 6, 0.5, 0.01) + [(-1, v) for v in range(48)]
    )
    expected = collect_sorted_rows(ego_circles(edges))
    limit_task_rows(50)
    assert collect_sorted_rows(ego_circles(edges)) == expected


@pytest.mark.parametrize("task_rows", [250_000, 100])
def test_label_propagation_does_not_reshuffle_arcs(
    spark, cost_of, limit_task_rows, task_rows
):
    limit_task_rows(task_rows)
    edges = edge_frame(spark, CLIQUE_EDGES + [(-1, v) for v in CLIQUE_LABELS])
    actual, metrics = cost_of(lambda: collect_as_dict(label_propagation(edges, 3)))
    assert actual == {-1: -1} | {
        v: -1 if label else 0 for v, label in CLIQUE_LABELS.items()
    }
    _, single_round_metrics = cost_of(
        lambda: collect_as_dict(label_propagation(edges, 1))
    )
    assert (
        metrics["shuffled"] - single_round_metrics["shuffled"] < len(CLIQUE_EDGES) / 2
    )


@pytest.mark.parametrize("task_rows", [250_000, 12])
def test_candidate_pairs_prunes_sets_with_large_hamming_distance(
    spark, limit_task_rows, task_rows
):
    limit_task_rows(task_rows)
    graph = planted_partition_graph(12, 20, 0.6, 0)
    neighbors = brute_force.neighbors(graph)
    edges = edge_frame(spark, graph)
    pairs = combinations(sorted(neighbors), 2)
    similar_pairs = [
        (a, b)
        for a, b in pairs
        if 10 * len(neighbors[a] & neighbors[b]) >= 7 * len(neighbors[a] | neighbors[b])
    ]
    assert (
        collect_sorted_rows(similar_vertices(edges, 0.7, 3), "a", "b") == similar_pairs
    )
    candidates = candidate_pairs(symmetrize(edges), Fraction(7, 10), 3).distinct()
    assert candidates.count() < 6 * len(similar_pairs)


@pytest.fixture
def largest_share(spark, cost_of, configure, monkeypatch):
    """Return a function that measures the rows read by a step's largest task.

    The step runs on a sparse graph, and the result is a fraction of that graph's arc count.
    """
    rng = random.Random(0)
    graph = [(v, rng.randrange(1_000)) for v in range(1_000) for _ in range(8)]
    edges = edge_frame(spark, graph)
    labels = label_frame(spark, {v: v // 5 for v in range(1_000)})
    monkeypatch.setattr("coterie.session._PARTITION_ROWS", 1_500, raising=False)
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")

    def measure(step):
        rows, metrics = cost_of(lambda: step(edges, labels).collect())
        assert rows
        return metrics["largest_task"] / (2 * len(graph))

    return measure


def test_approx_reach_has_bounded_task_size(largest_share):
    assert largest_share(estimates.approx_reach) < 0.4


def test_vertex_community_links_has_bounded_task_size(largest_share):
    assert largest_share(partition.vertex_community_links) < 0.4


def test_vertex_roles_has_bounded_task_size(largest_share):
    assert largest_share(profiles.vertex_roles) < 0.4


def test_overlapping_memberships_has_bounded_task_size(largest_share):
    assert largest_share(profiles.overlapping_memberships) < 0.4


def test_weak_links_shuffles_once_for_small_communities(spark, cost_of):
    edges = edge_frame(spark, [(v, v + 1) for v in range(399)])
    labels = label_frame(spark, {v: v - v % 50 for v in range(400)})
    actual, metrics = cost_of(lambda: collect_sorted_rows(weak_links(edges, labels)))
    assert actual == [
        (v - 1, v, v - v % 50, v % 50, 50 - v % 50) for v in range(400) if v % 50
    ]
    assert metrics["shuffled"] < 6 * 400


def test_weak_links_unchanged_when_community_exceeds_task_row_limit(
    spark, limit_task_rows
):
    graph = planted_partition_graph(5, 8, 0.3, 0) + [(3, 3)]
    edges = edge_frame(spark, graph + graph[::7])
    labels = label_frame(spark, {v: 0 if v < 32 else 32 for v in range(40)})
    expected = collect_sorted_rows(weak_links(edges, labels))
    limit_task_rows(25)
    assert collect_sorted_rows(weak_links(edges, labels)) == expected != []
