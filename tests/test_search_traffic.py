"""Tests that detection on multi-tile graphs stays within shuffle budgets without changing results."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from coterie.queries import detection
from tests.event_log import capture_metrics
from tests.helpers import collect_sorted_rows

NUM_EDGES = 40_000


@pytest.fixture
def bytes_per_edge(spark, configure, limit_task_rows, tmp_path):
    """Return a function that measures a job's shuffle bytes per edge under a large-graph plan.

    The function also asserts that the output matches that of the default plan.
    """
    rng = random.Random(0)
    ids = rng.sample(range(2**36), NUM_EDGES // 20)
    endpoints = [
        (v, v - v % 100 + rng.randrange(100))
        for v in rng.choices(range(len(ids)), k=NUM_EDGES)
    ]
    endpoints += [(0, v) for v in range(0, len(ids), 2)]
    edges = pa.Table.from_pylist([{"src": ids[u], "dst": ids[v]} for u, v in endpoints])
    pq.write_table(edges, tmp_path / "graph_edges.parquet")

    def measure(job, **options):
        expected = collect_sorted_rows(job(spark, str(tmp_path), **options))
        configure("spark.sql.autoBroadcastJoinThreshold", -1)
        limit_task_rows(NUM_EDGES // 5)
        with capture_metrics(spark, tmp_path / "log") as metrics_by_group:
            assert collect_sorted_rows(job(spark, str(tmp_path), **options)) == expected
        return (
            sum(metrics["bytes_shuffled"] for metrics in metrics_by_group.values())
            / NUM_EDGES
        )

    return measure


def test_merge_then_refine_within_shuffle_budget(bytes_per_edge):
    assert bytes_per_edge(detection.merge_then_refine, max_rounds=2) < 90


def test_threshold_sweep_within_shuffle_budget(bytes_per_edge):
    assert bytes_per_edge(detection.threshold_sweep, max_rounds=1) < 90


def test_detect_large_graph_within_shuffle_budget(bytes_per_edge):
    assert bytes_per_edge(detection.detect_large_graph, max_rounds=1) < 40


def test_merge_hierarchy_within_shuffle_budget(bytes_per_edge):
    assert bytes_per_edge(detection.merge_hierarchy, max_rounds=2) < 60


def test_detect_without_hubs_within_shuffle_budget(bytes_per_edge):
    assert bytes_per_edge(detection.detect_without_hubs, max_rounds=1) < 40


def test_hierarchy_levels_within_shuffle_budget(bytes_per_edge):
    assert bytes_per_edge(detection.hierarchy_levels, cuts=(1, 2)) < 60


def test_threshold_sweep_shuffles_edges_only_once(bytes_per_edge):
    # No merge meets these thresholds, so only the initialization cost is measured.
    assert bytes_per_edge(detection.threshold_sweep, factors=(7_000, 8_000, 9_000)) < 10


def test_merge_hierarchy_within_shuffle_budget_when_communities_span_many_tiles(
    spark, limit_task_rows, tmp_path
):
    rng, num_edges = np.random.default_rng(0), 400_000
    ids = rng.choice(2**36, num_edges // 8, replace=False)
    src = rng.integers(len(ids), size=num_edges)
    dst = src - src % 100 + rng.integers(100, size=num_edges)
    pq.write_table(
        pa.table({"src": ids[src], "dst": ids[dst]}), tmp_path / "graph_edges.parquet"
    )
    expected = collect_sorted_rows(
        detection.merge_hierarchy(spark, str(tmp_path), max_rounds=2)
    )
    limit_task_rows(num_edges // 40)
    with capture_metrics(spark, tmp_path / "log") as metrics_by_group:
        assert (
            collect_sorted_rows(
                detection.merge_hierarchy(spark, str(tmp_path), max_rounds=2)
            )
            == expected
        )
    assert (
        sum(metrics["bytes_shuffled"] for metrics in metrics_by_group.values())
        / num_edges
        < 38
    )
