"""Tests for data skew handling and the storage of intermediate tables."""

import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from coterie import adjacency_parts, canonical_labels, filesystem, scratch, symmetrize
from coterie.operators.cohesion import find_triangles
from coterie.operators.ordering import (
    sort_into_slices,
    with_next,
    with_previous,
    with_exclusive_cumsum,
)
from coterie.operators.partition import links_by_community
from coterie.operators.profiles import community_leaders
from coterie.operators.similarity import candidate_pairs, similar_vertices
from coterie.sources.baskets import copurchase_edges
from tests.helpers import GRAPHS, edge_frame, frame, label_frame, collect_sorted_rows

# A self-join on a group of this size would produce five billion pairs.
LARGE_GROUP_SIZE = 100_000


def executed_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out


@pytest.fixture
def small_partitions(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 32)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k")


def test_canonical_labels_uses_skew_join_for_large_community(
    spark, small_partitions, capsys
):
    labels = spark.range(60_000).selectExpr(
        "xxhash64(id) AS id", "if(id % 3 = 0, 0, id) AS community"
    )
    assert "skew=true" in executed_plan(
        canonical_labels(labels).groupBy("community").count(), capsys
    )


def test_links_by_community_uses_skew_join_for_hub(spark, small_partitions, capsys):
    edges = spark.range(60_000).selectExpr("0L AS src", "xxhash64(id) AS dst")
    labels = (
        edges.selectExpr("explode(array(src, dst)) AS id")
        .distinct()
        .withColumn("community", F.lit(1))
    )
    assert "skew=true" in executed_plan(links_by_community(edges, labels), capsys)


def test_community_leaders_applies_window_group_limit_before_shuffle(spark, capsys):
    edges = edge_frame(spark, GRAPHS["star"])
    labels = label_frame(spark, dict.fromkeys(range(6), 0))
    plan = executed_plan(community_leaders(edges, labels, 3), capsys)
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )


def test_ordered_scans_span_slices_of_skewed_key(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    values = {0: [None, 4], 1: [7] + [None] * 150 + [2, 3] + [None] * 150, 2: [None]}
    rows = [
        (key, step, value) for key in values for step, value in enumerate(values[key])
    ]
    sliced_df = sort_into_slices(
        frame(spark, rows[::-1], "key", "step", "value"), "key", "step"
    )
    assert sliced_df.filter("key = 1").select("_slice").distinct().count() > 5

    scans = {"sum": with_exclusive_cumsum, "previous": with_previous, "next": with_next}
    for name, scan in scans.items():
        sliced_df = scan(sliced_df, name, F.col("value"), ["key"])

    def lag_ignore_nulls(series):
        return list(accumulate([None, *series[:-1]], lambda acc, value: value or acc))

    expected = []
    for key, series in values.items():
        sums = accumulate((value or 0 for value in series), initial=0)
        scan_rows = zip(
            sums, lag_ignore_nulls(series), lag_ignore_nulls(series[::-1])[::-1]
        )
        expected += [(key, step, *row) for step, row in enumerate(scan_rows)]
    assert (
        collect_sorted_rows(sliced_df, "key", "step", "sum", "previous", "next")
        == expected
    )


def test_triangles_and_similarity_avoid_pair_explosion_on_hubs(spark):
    spokes = spark.range(10, LARGE_GROUP_SIZE).selectExpr(
        "explode(array(0L, 1L, -id)) AS src", "id AS dst"
    )
    edges = spokes.union(edge_frame(spark, [(10, 11)]))
    assert collect_sorted_rows(find_triangles(edges)) == [(10, 11, 0), (10, 11, 1)]
    assert collect_sorted_rows(similar_vertices(edges, 0.7, 3)) == [(0, 1, 1.0)]


def test_candidate_pairs_are_bounded_when_all_neighbors_are_hubs(spark):
    rng = random.Random(0)
    hub_sets = [
        tuple(sorted(rng.sample(range(-200, 0), 3))) for _ in range(LARGE_GROUP_SIZE)
    ]
    arcs = symmetrize(
        edge_frame(spark, [(v, hub) for v, hubs in enumerate(hub_sets) for hub in hubs])
    )
    num_identical_pairs = sum(
        count * (count - 1) // 2 for count in Counter(hub_sets).values()
    )
    assert (
        num_identical_pairs
        <= candidate_pairs(arcs, Fraction(7, 10), 3).filter("x >= 0").count()
        < 4 * num_identical_pairs
    )


def test_adjacency_parts_splits_hub_across_tasks_in_order(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    neighbors = sorted([*range(1, 20_000), *[5] * 750])
    parts = adjacency_parts(edge_frame(spark, [(0, v) for v in neighbors]), 100)
    all_rows = parts.withColumn("task", F.spark_partition_id()).collect()
    hub_rows = sorted(row for row in all_rows if row.id == 0)
    assert [v for row in hub_rows for v in row.neighbors] == neighbors
    assert {len(row.neighbors) for row in hub_rows[:-1]} == {100}
    assert len({row.task for row in hub_rows}) > 1


def test_temporary_tables_are_deleted_on_context_exit(spark):
    with scratch.temporary_tables() as keep:
        temp_df = scratch.materialize(spark.range(5))
        temp_files = temp_df.inputFiles()
        result = keep(temp_df.filter("id > 2"))
    assert not any(Path(uri.removeprefix("file://")).exists() for uri in temp_files)
    assert collect_sorted_rows(result) == [(3,), (4,)]


def test_copurchase_edges_avoids_pair_explosion_on_large_basket(spark):
    large_basket = spark.range(LARGE_GROUP_SIZE).selectExpr(
        "0L AS basket", "id AS item"
    )
    small_baskets = spark.range(1, LARGE_GROUP_SIZE).selectExpr(
        "id AS basket", "explode(array(id, -id)) AS item"
    )
    purchases = large_basket.union(small_baskets).union(
        frame(spark, [(5, 6)], "basket", "item")
    )
    assert collect_sorted_rows(copurchase_edges(purchases, "basket", "item")) == [
        (5, 6)
    ]


def test_snapshots_persist_in_checkpoint_dir_until_replaced(spark):
    def get_input_paths(snapshot):
        return [
            Path(uri.removeprefix("file://")) for uri in snapshot.frame.inputFiles()
        ]

    first = scratch.snapshot(spark.range(5), top=F.max("id"))
    assert (first.rows, first.metrics) == (5, {"top": 4})
    second = scratch.snapshot(first.frame, replaces=first)
    assert not any(path.exists() for path in get_input_paths(first))
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        path.exists() and path.is_relative_to(checkpoint_dir)
        for path in get_input_paths(second)
    )


def test_snapshot_metrics_do_not_double_count_retried_tasks(spark):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up task failure")

    flaky_df = spark.range(LARGE_GROUP_SIZE, numPartitions=2).mapInArrow(
        fail_on_first_attempt, "id long"
    )
    snapshot = scratch.snapshot(flaky_df, total=F.sum("id"))
    assert snapshot.rows == snapshot.frame.count() == LARGE_GROUP_SIZE
    assert snapshot.metrics == {"total": sum(range(LARGE_GROUP_SIZE))}


def test_remove_rejects_directory_not_created_by_library(spark, tmp_path):
    with pytest.raises(ValueError, match="refusing to delete"):
        filesystem.remove(spark, str(tmp_path))
    assert tmp_path.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2, 1, 1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(
            SimpleNamespace(conf={}, sparkContext=context), "table"
        )
