"""Tests on small inputs with hand-computed expected results."""

import math

import pytest
from pytest import approx

from coterie import community_parts, merge_candidates
from coterie.operators import graph, history, partition, profiles
from coterie.operators.relabeling import carry_over_labels
from coterie.plans.absorption import absorb_small
from tests import brute_force
from tests.helpers import (
    GRAPHS,
    edge_frame,
    label_frame,
    collect_as_dict,
    collect_sorted_rows,
)
from tests.odd_tables import HIGHEST, timestamp_at

TWO_COMMUNITY_LABELS = {v: v - v % 3 for v in range(6)}


@pytest.fixture
def barbell(spark):
    return edge_frame(spark, GRAPHS["barbell"])


def trial_frame(spark, **trials):
    rows = [(name, *row) for name, pairs in trials.items() for row in pairs]
    return spark.createDataFrame(rows, "trial string, id long, community long")


def test_graph_views_with_parallel_edges_and_self_loop(spark):
    edges = edge_frame(spark, GRAPHS["multi"])
    expected_adjacency = {0: [1, 1], 1: [0, 0, 2], 2: [1, 2, 2, 3], 3: [2]}
    assert (
        collect_as_dict(graph.adjacency_lists(edges), "neighbors") == expected_adjacency
    )
    expected_degrees = [(0, 2, 1, 0), (1, 3, 2, 0), (2, 4, 2, 1), (3, 1, 1, 0)]
    assert collect_sorted_rows(graph.degree_details(edges)) == expected_degrees
    assert collect_sorted_rows(graph.graph_summary(edges)) == [(4, 5, 10)]


def test_community_links_with_parallel_edges_and_self_loop(spark):
    edges = edge_frame(spark, GRAPHS["multi"])
    labels = label_frame(spark, {0: 0, 1: 1, 2: 1, 3: 3})
    contracted_edges = [(0, 1, 2), (1, 0, 2), (1, 1, 4), (1, 3, 1), (3, 1, 1)]
    assert (
        collect_sorted_rows(partition.community_graph(edges, labels))
        == contracted_edges
    )
    assert collect_sorted_rows(merge_candidates(edges, labels)) == [
        (0, 1, 2),
        (1, 3, 1),
    ]
    assert collect_sorted_rows(partition.vertex_community_links(edges, labels)) == [
        (0, 0, 2, 1, 2),
        (1, 1, 3, 0, 2),
        (1, 1, 3, 1, 1),
        (2, 1, 4, 1, 3),
        (2, 1, 4, 3, 1),
        (3, 3, 1, 1, 1),
    ]


def test_nested_and_flattened_member_lists(spark):
    nested_df = partition.community_members(
        label_frame(spark, {10: 7, -2: 7, 9: 7, 7: None, 4: None})
    )
    assert collect_sorted_rows(nested_df) == [
        (-2, 3, [-2, 9, 10]),
        (4, 1, [4]),
        (7, 1, [7]),
    ]
    member_lists = [(1, [5, None, 6, 5]), (1, [5]), (2, [6]), (3, []), (4, None)]
    flattened_df = partition.flatten_communities(
        spark.createDataFrame(member_lists, ["community", "members"])
    )
    expected = [(5, 1, 3, False), (6, 1, 1, True), (6, 2, 1, True)]
    assert collect_sorted_rows(partition.flag_overlaps(flattened_df)) == expected


def test_roles_and_cuts_with_misassigned_vertex(spark, barbell):
    labels = label_frame(spark, {0: 0, 1: 0, 2: 0, 3: 0, 4: 4, 5: 4})
    roles = collect_sorted_rows(profiles.vertex_roles(barbell, labels))
    assert roles[2] == approx((2, 0, 3, 3, math.sqrt(2), 0))
    assert roles[3] == approx((3, 0, 3, 1, -math.sqrt(2), 4 / 9))
    assert roles[4] == approx((4, 4, 2, 1, 0, 1 / 2))
    cuts = collect_sorted_rows(profiles.community_cuts(barbell, labels))
    assert cuts == [(0, 2, 0.5, 1, 4), (4, 2, 0.5, 1, 0)]


def test_dominant_topics(spark):
    rows = [(0, " Chess"), (1, "chess"), (2, "go"), (3, "GO"), (4, " "), (9, "go")]
    topics = spark.createDataFrame(rows, "id long, topic string")
    actual = collect_sorted_rows(
        profiles.dominant_values(
            label_frame(spark, TWO_COMMUNITY_LABELS), topics, "topic"
        )
    )
    assert actual == [
        approx((0, 3, 3, "chess", 2 / 3, 4 / 3)),
        approx((3, 3, 1, "go", 1, 2)),
    ]


def test_community_parts_splits_members_into_chunks(spark):
    parts = community_parts(label_frame(spark, {5: 1, 3: 1, 9: 1, 7: None}), 2)
    assert collect_sorted_rows(parts) == [
        (3, 1, 3, [3, 5]),
        (3, 2, 3, [9]),
        (7, 1, 1, [7]),
    ]


def test_small_communities_are_absorbed_iteratively(spark):
    large_community_edges = [(10, 11), (11, 12), (12, 20), (20, 21), (21, 22)]
    chain_edges = [(1, 2), (2, 3), (2, 3), *[(3, 22)] * 3]
    tied_edges = [(30, 12), (30, 21)]
    mutual_edges = [(40, 41), (41, 40), (41, 10)]
    isolated_edges = [(50, 51), (60, 60)]
    edges = (
        large_community_edges + chain_edges + tied_edges + mutual_edges + isolated_edges
    )
    initial_labels = brute_force.align_labels(
        edges, {v: v // 10 for v in range(10, 23)}
    )
    actual = collect_as_dict(
        absorb_small(edge_frame(spark, edges), label_frame(spark, initial_labels), 3)
    )
    expected = [[1, 2, 3, 20, 21, 22], [10, 11, 12, 30, 40, 41], [50, 51], [60]]
    assert actual == {v: members[0] for members in expected for v in members}


def test_community_with_largest_overlap_inherits_stored_label(spark):
    stored_labels = {0: 2, 1: 2, 2: 2, 3: 2, 4: 2, 5: 0, 6: None, 8: HIGHEST}
    split_labels = {0: 9, 1: 9, 5: 9, 2: 8, 3: 8, 4: 8, 6: 7, 7: 6}
    trials = trial_frame(
        spark, split=split_labels.items(), tied=[(1, 5), (0, 6), (0, 7), (2, None)]
    )
    actual = carry_over_labels(trials, label_frame(spark, stored_labels))
    assert collect_sorted_rows(actual) == [
        *(("split", v, 0, 0, 0, True) for v in (0, 1)),
        *(("split", v, 2, 2, 2, False) for v in (2, 3, 4)),
        ("split", 5, 0, 0, 0, False),
        ("split", 6, 6, None, 1, True),
        ("split", 7, 7, None, 3, True),
        ("tied", 0, 0, 2, 2, False),
        ("tied", 1, 1, None, 1, True),
    ]
