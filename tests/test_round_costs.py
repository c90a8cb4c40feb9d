"""Test that per-round shuffles and writes scale with the changed rows and results stay exact."""

from itertools import combinations

import pytest
from hypothesis import assume, given
from hypothesis import strategies as st

from coterie import Settings, detect_communities
from coterie.functions.objective import (
    DEGREE_MODES,
    Community,
    Horizon,
    Totals,
    merge_gain,
    merge_gain_upper_bound,
)
from coterie.scratch import materialize
from tests import brute_force
from tests.event_log import capture_metrics
from tests.helpers import (
    edge_frame,
    label_frame,
    planted_partition_graph,
    collect_sorted_rows,
)

# The ring of cliques converges in two rounds, while the separate star needs one round per leaf.
NUM_CLIQUES = 600
RING_EDGES = [
    (4 * i + u, 4 * i + v)
    for i in range(NUM_CLIQUES)
    for u, v in combinations(range(4), 2)
] * 2
RING_EDGES += [
    (4 * i, 4 * ((i + step) % NUM_CLIQUES) + step)
    for i in range(NUM_CLIQUES)
    for step in (1, 2)
]
STAR_EDGES = [(-1, leaf) for leaf in range(-12, -1)]


@pytest.fixture
def without_shortcuts(configure, monkeypatch):
    """Make Spark plan small tables like large ones: multiple tasks and no automatic broadcast joins."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr("coterie.scratch._LEAST_FILE_ROWS", 100)


def test_late_merge_rounds_shuffle_and_write_only_changed_rows(
    spark, without_shortcuts, tmp_path
):
    with capture_metrics(spark, tmp_path / "log") as metrics:
        result = detect_communities(
            edge_frame(spark, RING_EDGES + STAR_EDGES), Settings(max_rounds=7)
        )
    assert collect_sorted_rows(result.merges) == sorted(
        brute_force.search(RING_EDGES + STAR_EDGES, max_rounds=7).merges
    )
    assert metrics["merge round 1"]["written"] > 8 * NUM_CLIQUES
    for round_num in (5, 6, 7):
        round_metrics = metrics[f"merge round {round_num}"]
        assert 0 < round_metrics["written"] < 10 and 0 < round_metrics["shuffled"] < 30


def test_renames_are_compacted_before_exceeding_broadcast_limit(
    spark, without_shortcuts, monkeypatch, tmp_path
):
    monkeypatch.setattr("coterie.plans.merge_log.task_rows", lambda session: 3)
    edges = RING_EDGES + STAR_EDGES
    labels = {v: v // 4 for v in range(4 * NUM_CLIQUES)}
    with capture_metrics(spark, tmp_path / "log") as metrics:
        result = detect_communities(
            edge_frame(spark, edges), Settings(max_rounds=5), label_frame(spark, labels)
        )
    expected = brute_force.search(edges, labels=labels, max_rounds=5)
    assert collect_sorted_rows(result.merges) == sorted(expected.merges)
    later_rounds = [metrics[f"merge round {round_num}"] for round_num in range(2, 6)]
    assert (
        max(round_metrics["written"] for round_metrics in later_rounds)
        > 2 * NUM_CLIQUES
    )
    assert max(round_metrics["shuffled"] for round_metrics in later_rounds) < 60


def test_checkpoint_at_max_rounds_contains_only_merges(spark, tmp_path):
    graph = planted_partition_graph(4, 6, 0.8, 0.05)
    edges = edge_frame(spark, graph)
    state_dir = str(tmp_path / "state")
    first_run = detect_communities(
        edges, Settings(max_rounds=1), state_folder=state_dir
    )
    checkpoint_df = spark.read.option("recursiveFileLookup", True).parquet(state_dir)
    assert (
        collect_sorted_rows(checkpoint_df, "a", "b")
        == collect_sorted_rows(first_run.merges, "a", "b")
        != []
    )

    resumed_run = detect_communities(edges, state_folder=state_dir)
    assert collect_sorted_rows(resumed_run.merges) == sorted(
        brute_force.search(graph).merges
    )


@st.composite
def communities(draw):
    size, internal_edges, external_edges = (
        float(draw(st.integers(1, max_value))) for max_value in (40, 300, 300)
    )
    return Community(size, 2 * internal_edges, 2 * internal_edges + external_edges)


@given(
    communities(),
    communities(),
    st.integers(2, 500),
    st.floats(0.01, 5),
    st.floats(0.5, 1),
    st.floats(0, 1.1),
    st.sampled_from(DEGREE_MODES),
)
def test_merge_gain_upper_bound_holds_within_horizon(
    a, b, count, density, count_factor, density_factor, mode
):
    current_totals = Totals(1000.0, 5000.0, float(count), 0.0, 0.0, count * density)
    future_count = max(2.0, round(count * count_factor))
    future_totals = current_totals._replace(
        community_count=future_count,
        total_density=future_count * density * density_factor,
    )
    horizon = Horizon.ahead_of(current_totals)
    assert horizon.covers(current_totals)
    assume(horizon.covers(future_totals))
    upper_bound = merge_gain_upper_bound(
        merge_gain(a, b, 1.0, current_totals, mode),
        horizon,
        current_totals.vertex_count,
    )
    assert merge_gain(a, b, 1.0, future_totals, mode).delta_q <= upper_bound


def test_deferred_pair_merges_after_totals_change(spark):
    # Merging the two pairs linked by one edge only improves Q after other merges raise the mean density.
    graph = [(0, 1), (2, 3)] * 2 + [(1, 2)] + [(v, v + 1) for v in range(10, 18, 2)] * 6
    labels = {0: 0, 1: 0, 2: 2, 3: 2}
    result = detect_communities(
        edge_frame(spark, graph), initial=label_frame(spark, labels)
    )
    assert collect_sorted_rows(result.merges) == sorted(
        brute_force.search(graph, labels=labels).merges
    )
    assert collect_sorted_rows(result.merges)[-1] == (2, 0, 2, 4)
