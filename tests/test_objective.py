from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st

from coterie import Settings, community_density, community_stats, partition_quality
from coterie.functions.objective import (
    AS_WRITTEN,
    STANDARD,
    Community,
    Totals,
    merge_gain,
    merge_overestimate,
    move_gain,
)
from tests.brute_force import Scores, align_labels
from tests.helpers import (
    GRAPHS,
    edge_frame,
    label_frame,
    multigraphs,
    collect_sorted_rows,
)

labelings = st.dictionaries(st.integers(-3, 14), st.integers(0, 3))


def totals_from_scores(scores):
    return Totals(
        *map(float, (scores.n, scores.m, scores.count, 0, 0, scores.total_density))
    )


def community_from_scores(scores, label):
    size, internal_edges, degree = scores.communities[label]
    return Community(float(size), 2.0 * internal_edges, float(degree))


@pytest.mark.parametrize(
    ("size", "internal_degree", "density"),
    [(0, 0, 0), (1, 0, 1), (1, 6, 1), (2, 0, 0), (3, 6, 1), (2, 8, 4)],
)
def test_density(size, internal_degree, density):
    assert community_density(size, internal_degree) == density


@given(multigraphs, labelings, st.sampled_from([STANDARD, AS_WRITTEN]))
def test_merge_gain_minus_overestimate_matches_recomputed_delta(edges, labels, mode):
    assignment = align_labels(edges, labels)
    before = Scores(edges, assignment, mode == AS_WRITTEN)
    for (a, b), edge_count in before.between.items():
        merged = {v: a if c == b else c for v, c in assignment.items()}
        merge_args = (
            community_from_scores(before, a),
            community_from_scores(before, b),
            edge_count,
        )
        gain = merge_gain(*merge_args, totals_from_scores(before), mode).delta_q
        overestimate = merge_overestimate(*merge_args, before.m, mode)
        assert (overestimate > 0) == (mode == AS_WRITTEN)
        expected_delta = Scores(edges, merged, mode == AS_WRITTEN).q - before.q
        assert gain - overestimate == pytest.approx(float(expected_delta), abs=1e-12)


@given(multigraphs, labelings)
def test_move_gain_matches_recomputed_delta(edges, labels):
    assignment = align_labels(edges, labels)
    before = Scores(edges, assignment)
    singleton_scores = Scores(edges, align_labels(edges))
    for vertex, neighbor in edges:
        source = assignment[vertex]
        target = assignment[neighbor]
        if source == target:
            continue
        neighbor_labels = [
            assignment[u + v - vertex] for u, v in edges if u != v and vertex in (u, v)
        ]
        gain = move_gain(
            community_from_scores(singleton_scores, vertex),
            community_from_scores(before, source),
            community_from_scores(before, target),
            neighbor_labels.count(source),
            neighbor_labels.count(target),
            totals_from_scores(before),
        )
        after = Scores(edges, assignment | {vertex: target})
        metric_names = ("modularity", "total_density", "regularization", "q")
        expected_deltas = [
            float(getattr(after, name) - getattr(before, name)) for name in metric_names
        ]
        assert list(map(float, gain)) == pytest.approx(expected_deltas, abs=1e-12)


@pytest.mark.parametrize(
    ("block", "mode", "expected"),
    [
        (1, STANDARD, "-17/98 6 0 -17/98"),
        (1, AS_WRITTEN, "0 6 0 0"),
        (3, STANDARD, "5/14 2 1/3 29/42"),
        (3, AS_WRITTEN, "-30/49 2 1/3 -41/147"),
        (6, STANDARD, "0 7/15 3/20 3/20"),
        (6, AS_WRITTEN, "-3 7/15 3/20 -57/20"),
    ],
)
def test_barbell_scores(spark, block, mode, expected):
    assignment = label_frame(spark, {v: v // block for v in range(6)})
    quality = partition_quality(edge_frame(spark, GRAPHS["barbell"]), assignment, mode)
    [scores] = collect_sorted_rows(
        quality, "modularity", "total_density", "regularization", "q"
    )
    assert scores == pytest.approx([float(Fraction(text)) for text in expected.split()])


@pytest.mark.parametrize(("mode", "external_degree"), [(STANDARD, 1), (AS_WRITTEN, 6)])
def test_barbell_statistics(spark, mode, external_degree):
    assignment = label_frame(spark, {v: v // 3 for v in range(6)})
    stats = community_stats(edge_frame(spark, GRAPHS["barbell"]), assignment, mode)
    columns = ("size", "internal_degree", "external_degree", "density")
    assert collect_sorted_rows(stats, *columns) == [(3, 6, external_degree, 1.0)] * 2


@pytest.mark.parametrize(
    "bad", [{"degree_mode": "x"}, {"tie_break": "x"}, {"max_rounds": -1}]
)
def test_rejects_invalid_settings(bad):
    with pytest.raises(ValueError, match=next(iter(bad))):
        Settings(**bad)
