"""Test that resolving a merge log into labels processes each merge only a few times."""

from coterie import cut_hierarchy
from coterie.queries import detection
from tests import brute_force
from tests.event_log import capture_metrics
from tests.helpers import (
    edge_frame,
    frame,
    label_frame,
    collect_as_dict,
    planted_partition_graph,
    collect_sorted_rows,
)


def test_deep_merge_chain_does_not_rewrite_unrelated_labels(spark, tmp_path):
    merges = [(v, v + 1) for v in range(70)] + [(100, v) for v in range(101, 2_000)]
    initial_df = label_frame(spark, {v: v for v in range(2_000)})
    with capture_metrics(spark, tmp_path / "log") as metrics:
        actual = collect_as_dict(
            cut_hierarchy(initial_df, frame(spark, merges, "a", "b"))
        )
    assert actual == {v: 0 if v <= 70 else min(v, 100) for v in range(2_000)}
    assert metrics[None]["written"] < 1.2 * len(merges)


def test_hierarchy_levels_apply_each_merge_once_for_unsorted_cuts(
    spark, monkeypatch, tmp_path
):
    graph = planted_partition_graph(3, 8, 0.8, 0.05)
    cuts = (3, 0, 1, 3)
    merge_counts = []
    edge_frame(spark, graph).write.parquet(str(tmp_path / "graph_edges.parquet"))

    def spy_cut_hierarchy(initial_df, merges_df):
        merge_counts.append(merges_df.count())
        return cut_hierarchy(initial_df, merges_df)

    monkeypatch.setattr(detection, "cut_hierarchy", spy_cut_hierarchy)
    actual = collect_sorted_rows(detection.hierarchy_levels(spark, str(tmp_path), cuts))
    references = {cut: brute_force.search(graph, max_rounds=cut) for cut in (1, 3)}
    levels = {cut: reference.assignment for cut, reference in references.items()}
    levels[0] = {v: v for v in levels[1]}
    assert actual == sorted(
        (v, cut, community) for cut in cuts for v, community in levels[cut].items()
    )
    assert sum(merge_counts) == len(references[3].merges)
