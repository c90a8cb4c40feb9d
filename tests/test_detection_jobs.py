"""Test that the selection and detection jobs match the sequential reference algorithms."""

import json
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pytest

from coterie.queries import detection, merges, moves
from tests import brute_force
from tests.brute_force import Scores, search
from tests.helpers import (
    read_change_feed_edges,
    collect_as_dict,
    read_rows,
    collect_sorted_rows,
    read_stored_graph,
)


def read_file_edges(data_dir):
    lines = [line for (line,) in read_rows(data_dir, "edge_lines", "line")]
    valid_lines = [
        line for line in lines if re.fullmatch(r"[+-]?[0-9]+( [+-]?[0-9]+)+ *", line)
    ]
    parsed_rows = [list(map(int, line.split())) for line in valid_lines]
    return [
        tuple(row[:2])
        for row in parsed_rows
        if -(2**63) <= min(row) and max(row) < 2**63
    ]


def search_with_round_limit(edges, max_rounds, **options):
    return search(
        edges,
        threshold=Fraction(1, 1000 * len(edges)),
        max_rounds=max_rounds,
        **options
    )


def summarize_scores(scores):
    return (
        scores.count,
        float(scores.modularity),
        float(scores.regularization),
        float(scores.q),
    )


def read_output_lines(output_dir):
    return [
        line
        for part in output_dir.glob("part-*")
        for line in part.read_text().splitlines()
    ]


def test_select_merges(spark, data_dir):
    gains = brute_force.merge_gains(Scores(*read_stored_graph(data_dir)))
    expected = {
        pair: float(gains[pair])
        for pair in brute_force.greedy_match(brute_force.rank_by_gain(gains))
    }
    actual = {
        (a, b): gain
        for a, b, gain in collect_sorted_rows(merges.select_merges(spark, data_dir))
    }
    assert actual == pytest.approx(expected)


def test_approx_merge_matching(spark, sample_dir):
    scores = Scores(*read_stored_graph(sample_dir))
    gains = brute_force.merge_gains(scores)
    exact_matching = brute_force.greedy_match(
        brute_force.rank_by_gain(gains, Fraction(1, 1000 * scores.m))
    )
    approx_matching = collect_sorted_rows(
        merges.approx_merge_matching(spark, sample_dir)
    )
    assert {(a, b) for a, b, _ in approx_matching} <= set(exact_matching)
    assert sum(gain for *_, gain in approx_matching) >= 0.9 * sum(
        map(gains.get, exact_matching)
    )


def test_merge_round(spark, data_dir, tmp_path):
    edges, assignment = read_stored_graph(data_dir)
    reference = search(edges, labels=assignment, max_rounds=1)
    expected = [
        (v, assignment[v], reference.assignment[v], reference.kept_rounds == 1)
        for v in sorted(assignment)
    ]
    assert (
        collect_sorted_rows(merges.merge_round(spark, data_dir, str(tmp_path)))
        == expected
    )
    reported_q = [
        json.loads(line)["q"] for line in read_output_lines(tmp_path / "history")
    ]
    assert reported_q == pytest.approx(
        [float(scores.q) for scores in reference.history]
    )


def test_apply_merge_proposals(spark, data_dir, tmp_path):
    labels = dict(read_rows(data_dir, "assignments"))
    proposals = read_rows(data_dir, "merge_proposals")
    known_labels = set(labels.values()) - {None}
    valid_proposals = [
        (score, a, b)
        for a, b, score in proposals
        if len({a, b} & known_labels) == 2 and (score or 0) > 0
    ]
    scores = {(min(a, b), max(a, b)): score for score, a, b in sorted(valid_proposals)}
    merge_targets = {
        label: pair[0]
        for pair in brute_force.greedy_match(brute_force.rank_by_gain(scores, 0))
        for label in pair
    }

    result = merges.apply_merge_proposals(spark, data_dir, str(tmp_path))

    assert collect_sorted_rows(result) == sorted(
        (v, merge_targets.get(c, c), c in merge_targets) for v, c in labels.items()
    )
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == len(
        proposals
    ) - len(valid_proposals)


def test_best_and_selected_moves(spark, data_dir):
    edges, assignment = read_stored_graph(data_dir)
    gains = brute_force.move_gains(edges, assignment, Scores(edges, assignment))
    candidates = brute_force.best_moves(gains)
    selected = brute_force.select_moves(candidates, assignment)
    for job, expected_moves in (
        (moves.best_moves, candidates),
        (moves.select_moves, selected),
    ):
        expected = [
            (v, assignment[v], target, pytest.approx(float(gains[v, target])))
            for v, target in sorted(expected_moves)
        ]
        assert collect_sorted_rows(job(spark, data_dir)) == expected


def test_refine_communities(spark, data_dir):
    edges, assignment = read_stored_graph(data_dir)
    expected = search(edges, moves=True, labels=assignment, max_rounds=10)
    assert (
        collect_as_dict(moves.refine_communities(spark, data_dir))
        == expected.assignment
    )


@pytest.mark.parametrize(
    "job",
    [detection.detect_communities_from_files, detection.detect_communities_by_moves],
)
def test_detection_from_files(spark, data_dir, tmp_path, job):
    edges = read_file_edges(data_dir)
    reference = search(edges, moves=job is detection.detect_communities_by_moves)

    assert collect_as_dict(job(spark, data_dir, str(tmp_path))) == reference.assignment

    expected_lines = [
        ", ".join(map(str, members))
        for members in brute_force.groups(reference.assignment)
    ]
    assert sorted(read_output_lines(tmp_path / "communities")) == sorted(expected_lines)
    [report] = map(json.loads, read_output_lines(tmp_path / "report"))
    totals = (len(reference.assignment), len(edges), 2 * len(edges))
    assert list(report.values()) == pytest.approx(
        [*totals, *summarize_scores(reference.scores)]
    )
    quarantined_count = spark.read.parquet(str(tmp_path / "quarantine")).count()
    assert quarantined_count + len(edges) == len(read_rows(data_dir, "edge_lines"))


def test_detection_in_legacy_degree_mode(spark, sample_dir):
    edges = read_file_edges(sample_dir)
    scores = search(edges, as_written=True).scores
    expected = (scores.n, scores.m, 2 * scores.m, *summarize_scores(scores))
    [row] = collect_sorted_rows(
        detection.detect_communities_as_written(spark, sample_dir)
    )
    assert row == pytest.approx(expected)


def test_detection_history(spark, sample_dir):
    reference = search(read_file_edges(sample_dir))
    expected = [
        (round_num, *summarize_scores(scores), round_num <= reference.kept_rounds)
        for round_num, scores in enumerate(reference.history)
    ]
    history = detection.detection_history(spark, sample_dir)
    assert collect_sorted_rows(history) == list(map(pytest.approx, expected))


def test_detection_resume(spark, sample_dir):
    expected = search(read_rows(sample_dir, "graph_edges"))
    assert (
        collect_as_dict(detection.detection_resume(spark, sample_dir))
        == expected.assignment
    )


def test_move_detection_resume(spark, odd_dir, tmp_path):
    reference = search(read_rows(odd_dir, "graph_edges"), moves=True)
    result = detection.move_detection_resume(spark, odd_dir, str(tmp_path))
    assert collect_as_dict(result) == reference.assignment
    reported_q = [
        json.loads(line)["q"] for line in read_output_lines(tmp_path / "history")
    ]
    assert reported_q == pytest.approx(
        [float(scores.q) for scores in reference.history]
    )


def test_merge_then_move_history(spark, odd_dir):
    edges = read_rows(odd_dir, "graph_edges")
    merged = search(edges)
    phases = {
        "merge": merged,
        "move": search(edges, moves=True, labels=merged.assignment),
    }
    rounds = [("start", True, *summarize_scores(merged.history[0]))] + [
        (phase, phase_round <= reference.kept_rounds, *summarize_scores(scores))
        for phase, reference in phases.items()
        for phase_round, scores in enumerate(reference.history[1:], 1)
    ]
    expected = [
        pytest.approx((round_num, *row)) for round_num, row in enumerate(rounds)
    ]
    assert (
        collect_sorted_rows(detection.merge_then_move_history(spark, odd_dir))
        == expected
    )


def test_detect_large_graph(spark, odd_dir):
    expected = search_with_round_limit(read_rows(odd_dir, "graph_edges"), 20)
    assert (
        collect_as_dict(detection.detect_large_graph(spark, odd_dir))
        == expected.assignment
    )


def test_merge_hierarchy(spark, sample_dir):
    expected = search_with_round_limit(read_rows(sample_dir, "graph_edges"), 10)
    assert collect_sorted_rows(detection.merge_hierarchy(spark, sample_dir)) == sorted(
        expected.merges
    )


def test_hierarchy_levels(spark, odd_dir):
    edges = read_rows(odd_dir, "graph_edges")
    levels = {cut: search_with_round_limit(edges, cut).assignment for cut in (2, 5, 10)}
    expected = [(v, cut, c) for cut, level in levels.items() for v, c in level.items()]
    assert collect_sorted_rows(detection.hierarchy_levels(spark, odd_dir)) == sorted(
        expected
    )


def test_warm_start_detection(spark, odd_dir):
    edges = read_rows(odd_dir, "graph_edges") + read_change_feed_edges(odd_dir, "add")
    expected = search_with_round_limit(
        edges, 10, labels=dict(read_rows(odd_dir, "assignments"))
    )
    assert (
        collect_as_dict(detection.warm_start_detection(spark, odd_dir))
        == expected.assignment
    )


def test_merge_then_refine(spark, sample_dir):
    edges = read_rows(sample_dir, "graph_edges")
    merged = search_with_round_limit(edges, 10).assignment
    refined = search_with_round_limit(edges, 10, moves=True, labels=merged).assignment
    expected = [(v, merged[v], refined[v]) for v in sorted(merged)]
    assert (
        collect_sorted_rows(detection.merge_then_refine(spark, sample_dir)) == expected
    )


def test_detect_without_hubs(spark, sample_dir):
    edges = read_rows(sample_dir, "graph_edges")
    degrees = Counter(v for edge in edges for v in edge)
    hubs = {
        v
        for v, degree in degrees.items()
        if degree * len(degrees) > 10 * degrees.total()
    }
    assert hubs
    assignment = search_with_round_limit(
        [edge for edge in edges if hubs.isdisjoint(edge)], 10
    ).assignment
    expected = [(v, v in hubs, assignment.get(v)) for v in sorted(degrees)]
    assert (
        collect_sorted_rows(detection.detect_without_hubs(spark, sample_dir))
        == expected
    )


def test_threshold_sweep(spark, odd_dir):
    edges = read_rows(odd_dir, "graph_edges")
    runs = {
        f: search(edges, threshold=Fraction(f, len(edges)), max_rounds=10)
        for f in (1, 4, 16)
    }
    expected = [
        (factor, run.kept_rounds, *summarize_scores(run.scores))
        for factor, run in runs.items()
    ]
    assert collect_sorted_rows(detection.threshold_sweep(spark, odd_dir)) == list(
        map(pytest.approx, expected)
    )


def test_threshold_sweep_without_edges(spark, empty_dir):
    assert detection.threshold_sweep(spark, empty_dir).isEmpty()


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir", "empty_dir"])
def test_detect_many_graphs(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    graphs = defaultdict(list)
    for graph_id, *edge in read_rows(data_dir, "small_graphs"):
        graphs[graph_id].append(edge)
    expected = [
        (key, *row)
        for key, edges in graphs.items()
        for row in search(edges).assignment.items()
    ]
    assert collect_sorted_rows(detection.detect_many_graphs(spark, data_dir)) == sorted(
        expected
    )


def test_subdivide_communities(spark, medium_dir):
    edges = read_rows(medium_dir, "graph_edges")
    labels = dict(read_rows(medium_dir, "assignments"))
    expected = []
    for parent, size in Counter(labels.values()).items():
        if parent is not None and size > 20:
            internal_edges = [
                (u, v) for u, v in edges if labels.get(u) == labels.get(v) == parent
            ]
            sublabels = search(internal_edges).assignment if internal_edges else {}
            expected += [
                (v, parent, sublabels.get(v, v)) for v in labels if labels[v] == parent
            ]
    assert collect_sorted_rows(
        detection.subdivide_communities(spark, medium_dir)
    ) == sorted(expected)


def test_copurchase_communities(spark, odd_dir):
    baskets = defaultdict(set)
    for order, part in read_rows(odd_dir, "lineitem"):
        baskets[order] |= {part} - {None}
    pair_counts = Counter(
        pair for parts in baskets.values() for pair in combinations(sorted(parts), 2)
    )
    expected = search(
        [pair for pair, order_count in pair_counts.items() if order_count > 1]
    )
    result = detection.copurchase_communities(spark, odd_dir)
    assert collect_as_dict(result, key="l_partkey") == expected.assignment
