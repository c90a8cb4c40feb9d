from fractions import Fraction

import pytest
from pyspark.errors import SparkRuntimeException

from coterie import (
    Settings,
    cut_hierarchy,
    detect_communities,
    merge_gains,
    singleton_partition,
)
from coterie.functions.objective import AS_WRITTEN, STANDARD
from coterie.queries.inputs import load_copurchase_graph
from tests import brute_force
from tests.helpers import (
    GRAPHS,
    edge_frame,
    frame,
    collect_as_dict,
    planted_partition_graph,
    collect_sorted_rows,
)

# Expected community label for each vertex, computed by hand.
EXPECTED = {
    STANDARD: {
        "edge": [0, 0],
        "triangle": [0, 0, 0],
        "two_triangles": [0, 0, 0, 3, 3, 3],
        "barbell": [0, 0, 0, 0, 4, 4],
        "path": [0, 0, 2, 2, 4, 4],
        "star": [0, 0, 0, 0, 0, 5],
        "clique_ring": [v - v % 4 for v in range(16)],
        "multi": [0, 0, 2, 2],
    },
    AS_WRITTEN: {
        "edge": [0, 1],
        "triangle": [0, 0, 2],
        "two_triangles": [0, 0, 2, 3, 3, 5],
        "barbell": [0, 0, 2, 2, 4, 4],
        "path": [0, 0, 2, 2, 4, 4],
        "star": [0, 0, 2, 3, 4, 5],
        "clique_ring": [v - v % 4 for v in range(16)],
        "multi": [0, 0, 2, 2],
    },
}

HUB_GRAPH_EDGES = (
    planted_partition_graph(4, 6, 0.8, 0.03)
    + [(0, leaf) for leaf in range(20, 32)]
    + [(3, 3), (1, 0)]
)


def test_initial_merge_gains_on_barbell_graph(spark):
    edges = edge_frame(spark, GRAPHS["barbell"])
    gains = {
        (row.a, row.b): row
        for row in merge_gains(edges, singleton_partition(edges)).collect()
    }
    assert len(gains) == 7
    assert gains[0, 1][3:7] == pytest.approx((5 / 49, -1, 1 / 12, 109 / 588))
    assert gains[2, 3][3:7] == pytest.approx((5 / 98, -1, 1 / 12, 79 / 588))


def test_rolls_back_round_that_lowers_q(spark):
    result = detect_communities(
        edge_frame(spark, GRAPHS["barbell"]), Settings(degree_mode=AS_WRITTEN)
    )
    assert collect_as_dict(result.assignment) == dict(
        enumerate(EXPECTED[AS_WRITTEN]["barbell"])
    )
    assert collect_as_dict(result.history, "accepted", "round") == {
        0: True,
        1: True,
        2: False,
    }
    assert collect_as_dict(result.history, "q", "round") == pytest.approx(
        {0: 0, 1: 85 / 196, 2: -83 / 196}
    )
    assert result.quality.first() == pytest.approx(
        (6, 7, 14, 3, 9 / 49, 1 / 4, 85 / 196)
    )


def test_accepts_round_and_stops_when_improvement_is_below_tolerance(spark):
    result = detect_communities(
        edge_frame(spark, GRAPHS["barbell"]), Settings(tolerance=5.0)
    )
    assert collect_sorted_rows(result.history, "round", "accepted") == [
        (0, True),
        (1, True),
    ]


def test_skips_merge_with_gain_equal_to_threshold(spark):
    ring = [(0, 1), (1, 2), (2, 3), (3, 0)]
    gains = brute_force.merge_gains(
        brute_force.Scores(ring, brute_force.align_labels(ring))
    )
    assert set(gains.values()) == {Fraction(1, 4)}
    assert (
        detect_communities(
            edge_frame(spark, ring), Settings(1, per_edge=True)
        ).kept_rounds
        == 0
    )


@pytest.mark.parametrize(("task_rows", "tie_break"), [(1000, "hash"), (12, "id")])
def test_search_matches_sequential_reference(
    spark, configure, limit_task_rows, task_rows, tie_break
):
    limit_task_rows(task_rows)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    edges = edge_frame(
        spark, [(v, u) for u, v in reversed(HUB_GRAPH_EDGES)]
    ).repartition(3)
    result = detect_communities(edges, Settings(tie_break=tie_break))

    hashed = tie_break == "hash"
    expected = brute_force.search(HUB_GRAPH_EDGES, hashed=hashed)
    assert collect_as_dict(result.assignment) == expected.assignment
    assert collect_sorted_rows(result.merges) == sorted(expected.merges)
    round_two_df = cut_hierarchy(
        singleton_partition(edges), result.merges.filter("round <= 2")
    )
    assert (
        collect_as_dict(round_two_df)
        == brute_force.search(HUB_GRAPH_EDGES, max_rounds=2, hashed=hashed).assignment
    )


@pytest.mark.parametrize(
    "edges", [[], [(4, 4)], [(0, 1)], [(v, v) for v in range(9)] + [(0, 1)]]
)
def test_degenerate_graphs(spark, edges):
    result = detect_communities(edge_frame(spark, edges))
    assert collect_as_dict(result.assignment) == (
        brute_force.search(edges).assignment if edges else {}
    )
    assert (result.quality.first().q is None) == (not edges)


def test_warns_when_threshold_blocks_all_merges(spark, caplog):
    detect_communities(
        edge_frame(spark, GRAPHS["barbell"]), Settings(min_gain=0.3, max_rounds=0)
    )
    assert "consider per_edge" in caplog.text


def test_copurchase_graph_quality_matches_baseline(spark, sample_dir):
    result = detect_communities(
        load_copurchase_graph(spark, sample_dir), Settings(tie_break="hash")
    )
    expected = (200, 2324, 4648, 11, 0.083906, 0.348840, 0.432746)
    assert result.quality.first() == pytest.approx(expected, abs=1e-6)


def test_rejects_null_endpoint(spark):
    with pytest.raises(SparkRuntimeException, match="an edge has a null dst"):
        detect_communities(edge_frame(spark, [(0, 1), (2, None)]))


def completed_round_dirs(state_dir):
    return {marker.parent for marker in state_dir.rglob("_SUCCESS")}


def test_search_resumes_from_last_checkpoint(spark, tmp_path, configure):
    edges = edge_frame(spark, HUB_GRAPH_EDGES)
    state_dir = str(tmp_path)
    expected = brute_force.search(HUB_GRAPH_EDGES)
    assert expected.kept_rounds > 4

    for max_rounds in (1, 4):
        partial_result = detect_communities(
            edges, Settings(max_rounds=max_rounds), state_folder=state_dir
        )
        assert partial_result.kept_rounds == max_rounds
        [latest_dir] = (
            path
            for path in completed_round_dirs(tmp_path)
            if path.parent.name == f"entry={max_rounds}"
        )
        # Simulate a partially written checkpoint for the next round.
        incomplete_dir = (
            latest_dir.parent.parent / f"entry={max_rounds + 1}" / "attempt=torn"
        )
        incomplete_dir.mkdir(parents=True)
        (incomplete_dir / "part-0.parquet").write_text("PAR1")
    existing_dirs = completed_round_dirs(tmp_path)
    # Simulate restarting on a cluster of a different size.
    configure("spark.sql.shuffle.partitions", 3)

    result = detect_communities(edges, state_folder=state_dir)

    assert collect_as_dict(result.assignment) == expected.assignment
    assert collect_sorted_rows(result.merges) == sorted(expected.merges)
    new_rounds = [
        int(path.parent.name.split("=")[1])
        for path in completed_round_dirs(tmp_path) - existing_dirs
    ]
    assert min(new_rounds) > 4
    capped_result = detect_communities(
        edges, Settings(max_rounds=4), state_folder=state_dir
    )
    assert (
        collect_as_dict(capped_result.assignment)
        == brute_force.search(HUB_GRAPH_EDGES, max_rounds=4).assignment
    )


def test_checkpoints_are_not_reused_for_different_graph(spark, tmp_path):
    settings = Settings(max_rounds=1)
    detect_communities(
        edge_frame(spark, [(0, 1), (2, 3)]), settings, state_folder=str(tmp_path)
    )
    result = detect_communities(
        edge_frame(spark, [(0, 2), (1, 3)]), settings, state_folder=str(tmp_path)
    )
    assert collect_sorted_rows(result.merges, "a", "b") == [(0, 2), (1, 3)]
