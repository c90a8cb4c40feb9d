from collections import defaultdict
from itertools import islice

import numpy as np
import pytest

from coterie.llm import queries
from coterie.llm.multi_index import Codebooks, l2_normalize
from coterie.llm.nearest_neighbors import (
    CellLayout,
    build_index,
    calibrate,
    measure_recall,
    nearest_neighbors,
    search,
)
from tests.helpers import read_rows
from tests.llm import brute_force


def vector_frame(spark, rows):
    return spark.createDataFrame(list(rows), "id long, vector array<double>")


def hits_by_query(result_df):
    hits = defaultdict(list)
    for query_id, rank, neighbor_id, score in sorted(result_df.collect()):
        hits[query_id].append((neighbor_id, score))
        assert rank == len(hits[query_id])
    return hits


def recall_at_k(hits, vectors, k):
    true_positives = 0
    for query_id, neighbors in hits.items():
        exact_neighbors = brute_force.nearest(vectors, query_id, len(vectors))
        assert [score for _, score in neighbors] == pytest.approx(
            [dict(exact_neighbors)[neighbor_id] for neighbor_id, _ in neighbors],
            abs=1e-12,
        )
        true_positives += len(dict(exact_neighbors[:k]).keys() & dict(neighbors).keys())
    return true_positives / (k * len(hits))


def test_cells_are_traversed_by_summed_distance():
    rng = np.random.default_rng(0)
    unit_vectors = l2_normalize(rng.normal(size=(200, 7)))
    codebooks = Codebooks.fit(unit_vectors, 6, rng)
    cells = list(codebooks.traverse(unit_vectors[0]))
    centroids = [
        np.r_[codebooks.first[cell // 6], codebooks.second[cell % 6]] for cell in cells
    ]
    assert (
        sorted(cells) == list(range(36))
        and cells[0] == codebooks.cells(unit_vectors[:1])[0]
    )
    assert (np.diff(((centroids - unit_vectors[0]) ** 2).sum(axis=1)) >= -1e-12).all()


def test_colocating_nearby_cells_reduces_shards_probed():
    rng = np.random.default_rng(5)
    unit_vectors = l2_normalize(rng.normal(size=(8_000, 6)))
    codebooks = Codebooks.fit(unit_vectors, 45, rng)
    cell_sizes = np.bincount(
        codebooks.cells(unit_vectors), minlength=codebooks.cell_count
    )
    probe_sequences = [
        np.array(list(islice(codebooks.traverse(vector), 30)))
        for vector in unit_vectors[:200]
    ]

    def count_probed_shards(cell_order):
        assert sorted(cell_order) == list(range(codebooks.cell_count))
        layout = CellLayout.in_order(cell_order, codebooks, cell_sizes, 500)
        return sum(
            len(layout.visits(cells[cell_sizes[cells] > 0])[0])
            for cells in probe_sequences
        )

    assert count_probed_shards(
        codebooks.near_cells_together()
    ) < 0.85 * count_probed_shards(np.arange(len(cell_sizes)))


def test_probed_cell_is_set_in_bitmap_of_every_shard_it_spans():
    layout = CellLayout.in_order(
        np.array([2, 3, 0, 1]), None, np.array([14, 2, 3, 0]), 8
    )
    shards, bitmaps = layout.visits(np.array([0, 1]))
    assert shards.tolist() == [0, 1, 2]
    assert bitmaps == [bytes([bits]) for bits in (0b00010000, 0b10000000, 0b11000000)]


def test_clustered_vectors_need_few_probes_for_high_recall(spark):
    rng = np.random.default_rng(1)
    points = np.repeat(rng.normal(size=(50, 12)), 60, axis=0) + 0.3 * rng.normal(
        size=(3_000, 12)
    )
    vectors = dict(enumerate(points.tolist()))
    vectors_df = vector_frame(spark, vectors.items())
    index = build_index(vectors_df, k=5, sample_rows=1_000, shard_rows=200)
    assert index.layout.sizes.sum() == 3_000
    assert index.probes < index.layout.codebooks.cell_count / 8
    result_df = search(
        index, vectors_df.filter("id % 50 = 0"), 5, skip_own_id=True, block_queries=4
    )
    hits = hits_by_query(result_df)
    assert len(hits) == 60 and recall_at_k(hits, vectors, 5) >= 0.9


def test_measured_recall_matches_brute_force(spark):
    vectors = dict(enumerate(np.random.default_rng(3).normal(size=(600, 8)).tolist()))
    vectors_df = vector_frame(spark, vectors.items())
    low_probe_index = build_index(vectors_df, k=5, shard_rows=100)._replace(probes=2)
    queries_df = vectors_df.filter("id % 20 = 0")
    expected = recall_at_k(
        hits_by_query(search(low_probe_index, queries_df, 5, skip_own_id=True)),
        vectors,
        5,
    )
    assert 0 < expected < 0.9
    assert measure_recall(
        low_probe_index, queries_df, 5, skip_own_id=True
    ) == pytest.approx(expected)
    assert measure_recall(low_probe_index, queries_df.filter("id < 0")) == 1


def test_skewed_cell_spans_shards_and_ties_break_by_smaller_id(spark):
    rng = np.random.default_rng(2)
    duplicate_vector = [0.3, -0.7, 0.1, 0.9]
    rows = [
        (n, duplicate_vector if n % 2 else rng.normal(size=4).tolist())
        for n in range(600)
    ]
    vectors_df = vector_frame(spark, rows)
    index = build_index(vectors_df, k=3, shard_rows=50)
    assert (
        max(row["count"] for row in index.entries.groupBy("shard").count().collect())
        < 100
    )
    hits = hits_by_query(
        search(index, vectors_df.filter("id IN (3, 599)"), 3, skip_own_id=True)
    )
    assert {
        query_id: list(dict(neighbors)) for query_id, neighbors in hits.items()
    } == {3: [1, 5, 7], 599: [1, 3, 5]}


def test_invalid_vectors_are_ignored(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [1e200, 1e200]),
        (2, [1e200, 1e200]),
        (3, [-1e-200, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    vectors_df = vector_frame(
        spark, [*valid_rows, (None, [1.0, 1.0]), *enumerate(invalid_vectors, 10)]
    )
    hits = hits_by_query(
        search(build_index(vectors_df), vectors_df, 5, skip_own_id=True)
    )
    assert hits.keys() == {1, 2, 3}
    assert hits[1] == [(2, pytest.approx(0.5**0.5)), (3, -1.0)]


def test_vectors_of_different_dimensions_are_searched_separately(spark):
    rows_3d = [(0, [1.0, 0.0, 0.0]), (1, [1.0, 1.0, 0.0])]
    vectors_df = vector_frame(
        spark, [*rows_3d, (2, [1.0, 0.0]), (3, [1.0, 2.0]), (4, [0.0, 1.0])]
    )
    hits = hits_by_query(
        nearest_neighbors(
            vectors_df, vectors_df.filter("id IN (0, 2)"), skip_own_id=True
        )
    )
    assert {
        query_id: list(dict(neighbors)) for query_id, neighbors in hits.items()
    } == {0: [1], 2: [3, 4]}
    with pytest.raises(ValueError, match="2 to 3 components"):
        build_index(vectors_df)


def test_fraction_of_rows_scanned_decreases_with_table_size(spark):
    points = np.random.default_rng(4).normal(size=(16_000, 16))
    scan_fractions = []
    for num_rows in (1_000, 4_000, 16_000):
        vectors_df = vector_frame(spark, enumerate(points[:num_rows].tolist()))
        queries_df, unit_vectors = vectors_df.filter("id % 25 = 0"), l2_normalize(
            points[:num_rows]
        )
        index = calibrate(
            build_index(vectors_df, k=5),
            queries_df,
            5,
            skip_own_id=True,
            sample_rows=300,
        )
        hits = hits_by_query(search(index, queries_df, 5, skip_own_id=True))
        ground_truth = {
            n: np.argsort(unit_vectors @ -unit_vectors[n])[1:6]
            for n in range(0, num_rows, 25)
        }
        assert (
            np.mean(
                [
                    neighbor_id in dict(hits[n])
                    for n in ground_truth
                    for neighbor_id in ground_truth[n]
                ]
            )
            >= 0.9
        )
        probe_sequences = (
            islice(index.layout.codebooks.traverse(unit_vectors[n]), index.probes)
            for n in ground_truth
        )
        scan_fractions.append(
            np.mean(
                [index.layout.sizes[list(cells)].sum() for cells in probe_sequences]
            )
            / num_rows
        )
    assert (
        scan_fractions[2] < 0.7 * scan_fractions[1]
        and scan_fractions[1] < 0.7 * scan_fractions[0]
    )


@pytest.mark.parametrize("rows", [[], [(0, [2.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    vectors_df = vector_frame(spark, rows).selectExpr(
        "*", "1 AS cell", "2 AS shard", "3 AS score"
    )
    assert search(build_index(vectors_df), vectors_df, skip_own_id=True).collect() == []


def test_recall_on_embeddings_table(spark, medium_dir):
    vectors = dict(read_rows(medium_dir, "embeddings", "vec_id", "embedding"))
    hits = hits_by_query(queries.nearest_embeddings(spark, medium_dir))
    assert hits.keys() == {vec_id for vec_id in vectors if vec_id % 50 == 0}
    assert recall_at_k(hits, vectors, 5) >= 0.9
