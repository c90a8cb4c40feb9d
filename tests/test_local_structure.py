"""Test bridges, ego circles, structural clusters, seed expansion and planted partition graphs."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from math import sqrt

import numpy as np
import pytest

from coterie import read_communities, read_edge_list
from coterie.operators.bridges import find_bridges
from coterie.queries import detection, graph, profiles
from coterie.sources.planted import planted_graphs
from tests import brute_force
from tests.helpers import (
    edge_frame,
    label_frame,
    collect_as_dict,
    read_rows,
    collect_sorted_rows,
    read_stored_graph,
)


def brute_force_bridges(edges):
    """Yield ``(a, b, a_side, b_side)`` for each bridge, found by removing one edge at a time."""
    for i, edge in enumerate(edges):
        components = brute_force.components(edges[:i] + edges[i + 1 :], edge)
        (a, b), sizes = sorted(edge), Counter(components.values())
        if components[a] != components[b]:
            yield a, b, sizes[components[a]], sizes[components[b]]


def test_weak_links_are_intra_community_bridges(spark, data_dir):
    edges, assignment = read_stored_graph(data_dir)
    internal_edges = defaultdict(list)
    for edge in brute_force.intra_community_edges(edges, assignment):
        internal_edges[assignment[edge[0]]].append(edge)
    expected = [
        (a, b, label, *sizes)
        for label in internal_edges
        for a, b, *sizes in brute_force_bridges(internal_edges[label])
    ]
    assert (
        collect_sorted_rows(profiles.community_weak_links(spark, data_dir))
        == sorted(expected)
        != []
    )


def test_finds_bridges_in_long_path_with_cycles_and_hub(spark):
    ids = random.Random(0).sample(range(-(2**62), 2**62, 2**40), 500)
    topology = [(v, v + 1) for v in range(400)] + [
        (20, 150),
        (140, 160),
        (201, 200),
        (300, 300),
    ]
    topology += [(350, leaf) for leaf in range(401, 490)] + [(401, 402), (495, 496)]
    edges = [(ids[u], ids[v]) for u, v in topology]
    assert collect_sorted_rows(find_bridges(edge_frame(spark, edges))) == sorted(
        brute_force_bridges(edges)
    )


def test_ego_circles_are_connected_components_of_each_neighborhood(spark, data_dir):
    adjacency = brute_force.neighbors(read_rows(data_dir, "graph_edges"))
    expected = []
    for ego, neighbors in adjacency.items():
        induced_edges = [
            (u, v) for u in neighbors for v in adjacency[u] & neighbors if u < v
        ]
        circles = brute_force.components(induced_edges, neighbors)
        edge_counts = Counter(circles[u] for u, _ in induced_edges)
        expected += [
            (ego, label, n, edge_counts[label])
            for label, n in Counter(circles.values()).items()
        ]
    assert collect_sorted_rows(graph.ego_circles(spark, data_dir)) == sorted(expected)


def test_seed_expansion_approximates_personalized_pagerank(spark, data_dir):
    edges = read_rows(data_dir, "graph_edges")
    vertex_index = {
        v: i for i, v in enumerate(sorted({v for edge in edges for v in edge}))
    }
    adjacency = np.zeros((len(vertex_index), len(vertex_index)), int)
    np.add.at(
        adjacency,
        tuple(zip(*((vertex_index[u], vertex_index[v]) for u, v in edges))),
        1,
    )
    adjacency += adjacency.T
    degrees = adjacency.sum(axis=1)
    src, dst = np.nonzero(adjacency)
    transition_probs = 0.85 * adjacency[src, dst] / degrees[src]
    seeds = defaultdict(set)
    actual = defaultdict(list)
    for label, members in read_rows(data_dir, "member_lists"):
        seeds[label].update(vertex_index[v] for v in members or () if v in vertex_index)
    for row in detection.expand_seed_groups(spark, data_dir).collect():
        actual[row.community].append((-row.score, vertex_index[row.id], row.is_member))

    assert actual.keys() == {label for label in seeds if seeds[label]}
    for label, rows in actual.items():
        residual = degrees * np.isin(range(len(vertex_index)), list(seeds[label]))
        affinity = 0
        for _ in range(100):
            affinity += 0.15 * residual / degrees
            residual = np.bincount(dst, residual[src] * transition_probs)
        negated_scores, ranked, members = map(np.array, zip(*sorted(rows)))
        assert set(np.flatnonzero(affinity >= 0.02)) <= set(ranked)
        assert (
            affinity[ranked].min() >= 0.01
            and abs(affinity[ranked] + negated_scores).max() <= 0.01
        )
        submatrix = adjacency[np.ix_(ranked, ranked)]
        volumes = degrees[ranked].cumsum().tolist()
        internal_degrees = submatrix.cumsum(axis=0).cumsum(axis=1).diagonal().tolist()
        prefixes = enumerate(zip(internal_degrees, volumes), 1)
        sweep_cuts = [
            (1 - Fraction(*stats), n) for n, stats in prefixes if stats[1] <= len(edges)
        ]
        assert members.tolist() == [
            n < min(sweep_cuts, default=(0, 0))[1] for n in range(len(rows))
        ]


def test_planted_graphs_match_expected_distribution(spark, sample_dir, tmp_path):
    labels = {
        v: label
        for v, label in read_rows(sample_dir, "assignments")
        if label is not None
    }
    label_counts = Counter(labels.values())
    ground_truth = brute_force.canonicalize_labels(
        {v: label for v, label in labels.items() if label_counts[label] >= 10}
    )
    sizes = Counter(ground_truth.values())
    rows_by_pct = defaultdict(list)
    for pct, *row in collect_sorted_rows(
        detection.planted_benchmark_graphs(spark, sample_dir, str(tmp_path))
    ):
        rows_by_pct[pct].append(row)

    def is_within_tolerance(count, expected):
        return abs(count - expected) <= 5 * sqrt(expected) + 2

    assert list(rows_by_pct) == [10, 30, 50]
    assert (
        collect_as_dict(read_communities(spark, f"{tmp_path}/communities"))
        == ground_truth
    )
    for pct, rows in rows_by_pct.items():
        assert [row[:2] for row in rows] == [
            [v, n] for v in sorted(ground_truth) for n in range(1, 9)
        ]
        assert all(
            u != v and [ground_truth[u], ground_truth[v]] == edge_labels
            for u, _, v, *edge_labels in rows
        )
        external_counts = Counter(
            source for *_, source, target in rows if source != target
        )
        assert all(
            is_within_tolerance(external_counts[label], 0.08 * pct * size)
            for label, size in sizes.items()
        )
        external_rates = {
            label: size / (len(ground_truth) - size) for label, size in sizes.items()
        }
        in_degrees = Counter(row[2] for row in rows)
        for v, label in ground_truth.items():
            inbound_rate = sum(external_rates.values()) - external_rates[label]
            assert is_within_tolerance(
                in_degrees[v], 0.08 * (100 - pct + pct * inbound_rate)
            )
        written_df = read_edge_list(spark, f"{tmp_path}/edges/mixing-{pct}")
        assert collect_sorted_rows(written_df, "src", "dst") == sorted(
            (row[0], row[2]) for row in rows
        )


def test_planted_graphs_are_deterministic_and_require_two_communities(spark):
    labels = {v: v % 3 for v in range(12)}
    orderings = labels, dict(reversed(labels.items()))
    first, second = (
        planted_graphs(label_frame(spark, ordering), [40], 3) for ordering in orderings
    )
    assert collect_sorted_rows(first) == collect_sorted_rows(second)
    assert (
        collect_sorted_rows(planted_graphs(label_frame(spark, {1: 1, 2: 1}), [40], 3))
        == []
    )
    with pytest.raises(ValueError, match="two members"):
        planted_graphs(label_frame(spark, labels | {20: 20}), [40], 3)
