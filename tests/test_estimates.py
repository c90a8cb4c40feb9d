from collections import Counter

import pytest

from coterie.queries import estimates
from tests import brute_force
from tests.helpers import (
    collect_as_dict,
    read_rows,
    collect_sorted_rows,
    read_stored_graph,
)


def test_approx_graph_summary(spark, medium_dir):
    edges = read_rows(medium_dir, "graph_edges")
    [row] = collect_sorted_rows(estimates.approx_graph_summary(spark, medium_dir))
    assert row[:2] == (len(edges), sum(u == v for u, v in edges))
    exact_counts = (len(brute_force.neighbors(edges)), len(set(map(frozenset, edges))))
    assert row[2:] == pytest.approx(exact_counts, rel=0.02)


def test_approx_hubs(spark, medium_dir):
    degrees = Counter(v for edge in read_rows(medium_dir, "graph_edges") for v in edge)
    expected = {
        v: degree for v, degree in degrees.items() if degree >= degrees.total() / 1000
    }
    assert (
        collect_as_dict(estimates.approx_hubs(spark, medium_dir), "degree_estimate")
        == expected
    )


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_approx_community_reach(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    edges, assignment = read_stored_graph(data_dir)
    adjacency = brute_force.neighbors(edges)
    expected = []
    for members in brute_force.groups(assignment):
        one_hop = set(members).union(*map(adjacency.get, members))
        two_hop = one_hop.union(*map(adjacency.get, one_hop))
        expected.append(
            (
                members[0],
                len(members),
                len(one_hop),
                pytest.approx(len(two_hop), rel=0.06),
            )
        )
    assert (
        collect_sorted_rows(estimates.approx_community_reach(spark, data_dir))
        == expected
    )


def test_sampled_modularity(spark, medium_dir):
    scores = brute_force.Scores(*read_stored_graph(medium_dir))
    [(edge_count, sample_size, estimate)] = collect_sorted_rows(
        estimates.sampled_modularity(spark, medium_dir)
    )
    assert edge_count == scores.m
    assert sample_size == pytest.approx(edge_count / 10, abs=1.5 * edge_count**0.5)
    assert estimate == pytest.approx(float(scores.modularity), abs=8 / edge_count**0.5)


def test_estimates_on_empty_graph(spark, empty_dir):
    assert collect_sorted_rows(estimates.approx_graph_summary(spark, empty_dir)) == [
        (0, 0, 0, 0)
    ]
    assert collect_sorted_rows(estimates.sampled_modularity(spark, empty_dir)) == [
        (0, 0, None)
    ]
    assert collect_sorted_rows(estimates.approx_hubs(spark, empty_dir)) == []
