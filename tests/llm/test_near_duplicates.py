import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from coterie.llm import near_duplicates, queries
from coterie.llm.minhash import MinHash
from coterie.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from coterie.scratch import materialize
from tests.event_log import capture_metrics
from tests.helpers import read_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    document_frame,
    generate_text,
    generate_words,
)


def make_near_duplicate(words, num_edits, rng):
    edited_words = list(words)
    for position in rng.sample(range(len(words)), num_edits):
        edited_words[position] = f"edit{rng.randrange(3)}"
    return edited_words


def assert_duplicate_groups(result_df, texts, shingle_size, threshold_percent):
    actual = collect_by_doc_id(result_df)
    expected = brute_force.connected_components(texts, shingle_size, threshold_percent)
    assert {doc_id: row.component_id for doc_id, row in actual.items()} == expected
    for doc_id, row in actual.items():
        assert row.n_shingles == len(brute_force.shingles(texts[doc_id], shingle_size))
        assert row.kept == (expected[doc_id] == doc_id)


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_jaccard_estimates_are_corrected_for_hash_collisions(spark, bits):
    minhash = MinHash(bits=bits)
    rng = np.random.default_rng(0)
    for overlap in (0, 500, 900):
        estimates = []
        for _ in range(40):
            shingle_hashes = rng.integers(-(2**63), 2**63 - 1, 2_000 - overlap)
            left, right = minhash.pack(
                minhash.minima([shingle_hashes[:1_000], shingle_hashes[-1_000:]])
            )
            estimates.append(minhash.estimate(left, right[None])[0])
        assert np.mean(estimates) == pytest.approx(
            overlap / (2_000 - overlap), abs=0.03
        )
    estimate_col = minhash.estimate_column(F.lit(left.tolist()), F.lit(right.tolist()))
    assert spark.range(1).select(estimate_col).first()[0] == pytest.approx(
        estimates[-1]
    )


def test_pairs_at_threshold_become_candidates():
    minhash = MinHash(percent=80)
    rng = np.random.default_rng(1)
    for _ in range(2_000):
        shingle_hashes = rng.integers(-(2**63), 2**63 - 1, 50)
        signatures = minhash.minima([shingle_hashes[:45], shingle_hashes[5:]])
        left, right = minhash.pack(signatures)
        assert np.equal(*minhash.band_keys(signatures)).any()
        assert minhash.estimate(left, right[None])[0] >= minhash.least_estimate


def test_only_ascii_letters_are_lowercased():
    lowercase, ascii_upper, accented_upper = MinHash().shingle_sets(
        pa.array(["ab é", " AB\té\n", "ab É"])
    )
    assert lowercase.tolist() == ascii_upper.tolist() != accented_upper.tolist()


@pytest.mark.parametrize("block_shingles", [1_000_000, 20_000])
def test_clusters_and_chains_near_threshold_match_brute_force(spark, block_shingles):
    rng = random.Random(0)
    base_words = generate_words(100, 0)
    cluster = [
        make_near_duplicate(base_words, rng.randint(1, 4), rng) for _ in range(250)
    ]
    chain = [generate_words(100, 1)]
    for _ in range(30):
        chain.append(make_near_duplicate(chain[-1], 2, rng))
    at_threshold = generate_words(22, 2)
    below_threshold = generate_words(21, 3)
    boundary_cases = [
        at_threshold,
        at_threshold[:19],
        below_threshold,
        below_threshold[:18],
    ]
    texts = [
        *map(" ".join, cluster + chain + boundary_cases),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "one two",
    ]
    rng.shuffle(texts)
    texts = {7 * n - 300: text for n, text in enumerate(texts)}
    result_df = near_duplicate_groups(
        document_frame(spark, texts.items()), MinHash(3, 85), block_shingles
    )
    assert_duplicate_groups(result_df, texts, 3, 85)


def test_templated_pages_near_threshold_match_brute_force(spark):
    rng = random.Random(0)
    template = generate_words(170, 0)
    suffixes = [generate_words(rng.randint(0, 12), -n) for n in range(1, 25)]
    pages = [
        template[rng.choice([0, 0, 0, 3, 40]) :]
        + rng.choice(suffixes)
        + generate_words(rng.randint(13, 21), n)
        for n in range(1, 300)
    ]
    texts = dict(enumerate(map(" ".join, pages)))
    result_df = near_duplicate_groups(
        document_frame(spark, texts.items()), MinHash(3, 85), 6_000
    )
    assert 30 < result_df.filter("kept").count() < 270
    assert_duplicate_groups(result_df, texts, 3, 85)


def test_templated_pages_avoid_all_pairs_comparison(spark, monkeypatch):
    template = generate_text(150, 0)
    num_pages = 4_000
    tile_row_counts = []
    texts = {n: f"{template} {generate_text(25, n)}" for n in range(1, 1 + num_pages)}
    duplicated_ids = range(1, num_pages, 200)
    texts |= {
        num_pages + n: f"{texts[n]} {generate_text(28, -n - num_pages)}"
        for n in duplicated_ids
    }
    original_tile_links = near_duplicates._tile_links

    def tile_links_spy(tiles_df, *args):
        tile_row_counts.append(tiles_df.count())
        return original_tile_links(tiles_df, *args)

    monkeypatch.setattr(near_duplicates, "_tile_links", tile_links_spy)
    result_df = near_duplicate_groups(
        document_frame(spark, texts.items()), MinHash(3, 85), 10_000
    )
    dropped = {
        row.doc_id: row.component_id for row in result_df.filter("NOT kept").collect()
    }
    assert dropped == {num_pages + n: n for n in duplicated_ids}
    assert sum(tile_row_counts) < num_pages


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    text = generate_text(300, 0)
    other_text = generate_text(300, 1)
    unique_text = generate_text(300, 2)
    rows = [(None, text), (5, text + " more"), (5, text + " more"), (8, text.upper())]
    rows += [(5, other_text), (None, unique_text), (1, None), (2, None)]
    actual = (
        drop_near_duplicates(document_frame(spark, rows))
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (5, text + " more"),
        (5, other_text),
        (None, unique_text),
        (1, None),
        (2, None),
    ]
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


def test_deduplication_shuffles_only_duplicate_rows(spark, tmp_path):
    rows = [(n, generate_text(30, n)) for n in range(300)]
    docs_df = materialize(document_frame(spark, [*rows, *rows[:2], (900, rows[5][1])]))
    deduplicated_df = drop_near_duplicates(docs_df)
    with capture_metrics(spark, tmp_path / "log") as metrics:
        assert sorted(row[:2] for row in deduplicated_df.collect()) == rows
    assert deduplicated_df.columns == docs_df.columns and metrics[None]["shuffled"] <= 4


def test_unique_texts_are_not_shuffled_when_auto_broadcast_is_disabled(
    spark, configure, tmp_path
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    rows = [(n, generate_text(30, n)) for n in range(300)]
    deduplicated_df = drop_near_duplicates(
        materialize(document_frame(spark, [*rows, (900, rows[5][1])]))
    )
    with capture_metrics(spark, tmp_path / "log") as metrics:
        assert sorted(row[:2] for row in deduplicated_df.collect()) == rows
    assert metrics[None]["shuffled"] < 15


def test_duplicate_groups_on_documents_table_match_brute_force(spark, medium_dir):
    texts = dict(read_rows(medium_dir, "documents", "doc_id", "text"))
    assert_duplicate_groups(
        queries.near_duplicate_components(spark, medium_dir), texts, 3, 85
    )
