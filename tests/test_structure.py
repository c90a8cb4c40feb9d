"""Tests for connected components, k-cores, sharding, overlaps and label propagation."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.errors import SparkRuntimeException

from coterie import align_partition, connected_components, partition_quality
from coterie.operators.components import forest_roots
from coterie.operators.profiles import overlapping_memberships
from coterie.queries import changes, detection, graph, profiles
from tests import brute_force
from tests.helpers import (
    edge_frame,
    read_change_feed_edges,
    frame,
    label_frame,
    collect_as_dict,
    planted_partition_graph,
    read_rows,
    collect_sorted_rows,
    read_stored_graph,
)


def with_community_sizes(assignment):
    sizes = Counter(assignment.values())
    return sorted((v, c, sizes[c]) for v, c in assignment.items())


def test_align_partition_rejects_conflicting_labels(spark):
    labels = frame(spark, [(0, 5), (1, 5), (1, 6)], "id", "community")
    with pytest.raises(SparkRuntimeException, match="vertex 1 has several labels"):
        align_partition(edge_frame(spark, [(0, 1)]), labels)


def test_partition_quality_rejects_unlabeled_vertices(spark):
    with pytest.raises(SparkRuntimeException, match="vertex 1 has no label"):
        partition_quality(
            edge_frame(spark, [(0, 1)]), label_frame(spark, {0: 0})
        ).collect()


def test_connected_components(spark, data_dir):
    expected = brute_force.components(read_rows(data_dir, "graph_edges"))
    assert collect_sorted_rows(
        graph.connected_components(spark, data_dir)
    ) == with_community_sizes(expected)


def test_connected_components_with_multiple_contraction_rounds(spark, limit_task_rows):
    limit_task_rows(10)
    edges = (
        [(v, v + 1) for v in range(1000, 1120)]
        + planted_partition_graph(1, 300, 0.004, 0)
        + [(-1, -1)]
    )
    actual = connected_components(edge_frame(spark, edges))
    assert collect_as_dict(actual) == brute_force.components(edges)


def test_forest_roots_resolves_deep_trees(spark):
    parents = [(v, v - 1) for v in range(1, 100)] + [(201, 200)]
    roots = forest_roots(frame(spark, parents, "id", "parent"))
    assert collect_as_dict(roots, "root") == dict.fromkeys(range(1, 100), 0) | {
        201: 200
    }


def test_split_disconnected_communities(spark, data_dir):
    edges, stored_labels = read_stored_graph(data_dir)
    components = brute_force.components(
        brute_force.intra_community_edges(edges, stored_labels), stored_labels
    )
    component_counts = Counter(
        stored_labels[component] for component in set(components.values())
    )
    expected = [
        (v, c, components[v], component_counts[c])
        for v, c in sorted(stored_labels.items())
    ]
    assert (
        collect_sorted_rows(profiles.split_disconnected_communities(spark, data_dir))
        == expected
    )


@pytest.mark.parametrize("task_rows", [1000, 2])
def test_community_cores(spark, data_dir, limit_task_rows, task_rows):
    limit_task_rows(task_rows)
    edges, stored_labels = read_stored_graph(data_dir)
    core_numbers = Counter(
        brute_force.core_numbers(
            brute_force.intra_community_edges(edges, stored_labels)
        )
    )
    max_core = {
        members[0]: max(core_numbers[v] for v in members)
        for members in brute_force.groups(stored_labels)
    }
    expected = [
        (v, c, core_numbers[v], core_numbers[v] == max_core[c])
        for v, c in sorted(stored_labels.items())
    ]
    assert collect_sorted_rows(profiles.community_cores(spark, data_dir)) == expected


def test_shards_are_balanced_and_contain_all_edges(spark, data_dir, tmp_path):
    edges, stored_labels = read_stored_graph(data_dir)
    placement = collect_sorted_rows(
        profiles.shard_by_community(spark, data_dir, str(tmp_path))
    )

    assert {c: load for c, load, _ in placement} == Counter(
        stored_labels[v] for e in edges for v in e
    )
    for shard in {shard for *_, shard in placement}:
        loads = [
            load for _, load, assigned_shard in placement if assigned_shard == shard
        ]
        assert 0 <= shard < 16
        assert sum(loads) - min(loads) < 2 * len(edges) / 16
    shard_by_label = {c: str(shard) for c, _, shard in placement}
    edge_shards = [
        (u, v, {shard_by_label[stored_labels[u]], shard_by_label[stored_labels[v]]})
        for u, v in edges
    ]
    expected = [
        (u, v, min(shards) if len(shards) == 1 else "between")
        for u, v, shards in edge_shards
    ]
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "edges"))) == sorted(
        expected
    )


def test_overlapping_membership_requires_multiple_distinct_neighbors(spark):
    clique_edges = [
        pair
        for start in (0, 5, 10)
        for pair in combinations(range(start, start + 5), 2)
    ]
    edges = clique_edges + [(0, 5), (0, 6), (0, 7)] + [(1, 10)] * 9 + [(20, 20)]
    home_labels = {v: v - v % 5 for v in [*range(15), 20]}
    memberships = overlapping_memberships(
        edge_frame(spark, edges), label_frame(spark, home_labels)
    )
    assert collect_as_dict(memberships.filter("is_home")) == home_labels
    assert collect_sorted_rows(memberships.filter("belonging < 1")) == [
        (0, 0, True, 4, 5 / 8),
        (0, 5, False, 3, 3 / 8),
    ]


def test_overlapping_communities_extend_stored_partition(spark, sample_dir):
    memberships = profiles.overlapping_communities(spark, sample_dir)
    _, stored_labels = read_stored_graph(sample_dir)
    assert collect_as_dict(memberships.filter("is_home")) == stored_labels
    assert len(stored_labels) < memberships.count() < 2 * len(stored_labels)
    belonging_sums = collect_as_dict(
        memberships.groupBy("id").sum("belonging"), "sum(belonging)"
    )
    assert belonging_sums == pytest.approx(dict.fromkeys(stored_labels, 1))


def test_label_propagation(spark, data_dir):
    adjacency = brute_force.neighbors(read_rows(data_dir, "graph_edges"))
    labels = {v: v for v in adjacency}
    for _ in range(10):
        votes = {
            v: Counter(labels[u] for u in (v, *neighbors))
            for v, neighbors in adjacency.items()
        }
        labels = {
            v: max(zip(counts.values(), counts))[1] for v, counts in votes.items()
        }
    actual = detection.label_propagation_communities(spark, data_dir)
    assert collect_as_dict(actual) == brute_force.canonicalize_labels(labels)


def test_place_new_vertices(spark, data_dir):
    edges = read_rows(data_dir, "graph_edges") + read_change_feed_edges(data_dir, "add")
    labels = {v: c for v, c in read_rows(data_dir, "assignments") if c is not None}
    expected = {v: (v, None, None) for edge in edges for v in edge if v not in labels}
    for iteration in range(1, len(expected) + 1):
        votes = defaultdict(Counter)
        for u, v in edges + [edge[::-1] for edge in edges]:
            if u not in labels and v in labels:
                votes[u][labels[v]] += 1
        for v, counts in votes.items():
            labels[v] = max(sorted(counts), key=counts.get)
            expected[v] = (v, labels[v], iteration)
    assert collect_sorted_rows(changes.place_new_vertices(spark, data_dir)) == sorted(
        expected.values()
    )
