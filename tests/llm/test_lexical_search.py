import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F

from coterie.llm.index_store import IndexStore
from coterie.llm.lexical_search import Bm25, index_documents, rank_documents
from coterie.llm.posting_blocks import QueryBatch, Shard, TopKCollector
from tests.llm.corpus import EDGE_CASE_TEXTS, document_frame, generate_text, terms


def with_conflicting_columns(df):
    return df.withColumns(
        dict.fromkeys(["id", "terms", "score", "rank", "weight"], F.lit("old"))
    )


def reference_bm25_ranking(rows, query_rows, k, k1_tenths, b_percent):
    """Yield the top-k ``(query_id, rank, doc_id, score)`` rows using exhaustive BM25 scoring."""
    doc_term_freqs = [
        (doc_id, Counter(terms(text)))
        for doc_id, text in rows
        if terms(text) and doc_id is not None
    ]
    doc_freqs = Counter(term for _, tf in doc_term_freqs for term in tf)
    num_docs = len(doc_term_freqs)
    total_length = sum(tf.total() for _, tf in doc_term_freqs)
    terms_by_query = defaultdict(set)
    for query_id, text in query_rows:
        terms_by_query[query_id].update(terms(text))

    def score_term(term, tf):
        idf = math.floor(
            1000 * math.log((2 * num_docs + 2) / (2 * doc_freqs[term] + 1))
        )
        length_norm = (
            100 - b_percent + b_percent * tf.total() * num_docs // total_length
        )
        return idf * (10**9 * tf[term] // (1000 * tf[term] + k1_tenths * length_norm))

    for query_id, query_terms in terms_by_query.items():
        ranked = sorted(
            (-sum(score_term(t, tf) for t in query_terms & tf.keys()), doc_id)
            for doc_id, tf in doc_term_freqs
        )
        yield from (
            (query_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(ranked[:k], 1)
            if neg_score
        )


def query_frame(spark, query_rows):
    return with_conflicting_columns(
        document_frame(spark, query_rows)
    ).withColumnRenamed("doc_id", "query_id")


def build_shard(ids, impacts, weights):
    return Shard(ids, *np.nonzero(impacts), impacts[impacts > 0], weights)


@given(
    arrays(
        np.int64, (6, 30), elements=st.sampled_from([0, 0, 1, 2, 9]), fill=st.nothing()
    ),
    st.lists(st.sets(st.integers(0, 5), min_size=1), max_size=4),
    st.permutations(range(30)),
    st.integers(1, 8),
    st.integers(1, 5),
    st.just(1) | st.integers(1, 100),
)
def test_block_skipping_preserves_top_k_and_ties(
    impacts, query_terms, ids, k, block_size, min_score
):
    weights = np.array([9, 5, 5, 2, 1, 1])
    ids = np.array(ids)
    batch = QueryBatch(
        np.arange(6), weights, [np.array(sorted(q)) for q in (range(6), *query_terms)]
    )
    collector = TopKCollector(batch._replace(floors=min_score), k, block_size)
    for shard_slice in (slice(0, 1), slice(1, 18), slice(18, 30)):
        collector.search(
            build_shard(ids[shard_slice], impacts[:, shard_slice], weights)
        )
    for query, top_ids, scores in zip(batch.terms, collector.ids, collector.scores):
        full_ranking = sorted(zip(-(weights[query] @ impacts[query]), ids))
        assert list(zip(-scores, top_ids)) == [
            pair for pair in full_ranking[:k] if -pair[0] >= min_score
        ]


def test_skips_blocks_from_unrelated_topics():
    # Every document contains the query's rarest term, but its other terms occur in only one of
    # the ten topics.
    rng = np.random.default_rng(0)
    topics = np.arange(2_000) % 10
    topic_mask = np.arange(100)[:, None] // 10 == topics
    impacts = np.vstack([np.ones(2_000, int), topic_mask]) * rng.integers(
        80, 100, (101, 2_000)
    )
    weights = np.full(101, 10)
    shard = build_shard(np.arange(2_000), impacts, weights)
    shard.impacts = shard.impacts[:11]
    collector = TopKCollector(
        QueryBatch(np.arange(11), weights[:11], [np.arange(11)]), 5, 7
    )
    collector.search(shard)
    first_pass_count = collector.scored
    collector.search(shard)
    assert collector.scored - first_pass_count < 200


@pytest.mark.parametrize(
    ("scoring", "batch_terms"), [(Bm25(), 10_000), (Bm25(0, 100), 300)]
)
def test_rankings_match_exhaustive_scoring(spark, scoring, batch_terms):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((n, generate_text(n, n)) for n in range(10, 150)),
    ]
    rows += [(-n, "Copy, of: a page") for n in range(1, 30)]
    rows += [
        (500, generate_text(50_000, 0)),
        (501, "twice"),
        (501, "twice"),
        (None, "twice"),
    ]
    query_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((n, generate_text(12, n)) for n in range(10, 40)),
        (7, generate_text(900, 1)),
    ]
    query_rows += [
        (50, "COPY copy"),
        (51, "twice"),
        (51, "one twice"),
        (None, "page"),
        (52, "absent"),
    ]
    index = index_documents(with_conflicting_columns(document_frame(spark, rows)))
    actual = rank_documents(
        index, query_frame(spark, query_rows), 7, scoring, 3, batch_terms
    ).collect()
    expected = reference_bm25_ranking(
        rows, query_rows, 7, scoring.k1_tenths, scoring.b_percent
    )
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_pilot_sampling_preserves_top_k_and_ties(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((n, generate_text(20, n)) for n in range(10, 600)),
    ]
    rows += [(-n // 2, "a copied page") for n in range(1, 400)] + [(700, "unique")]
    query_rows = [
        *((n, generate_text(8, n)) for n in range(10, 30)),
        (None, "copied"),
        (1, "unique"),
    ]
    index = index_documents(document_frame(spark, rows))
    actual = rank_documents(
        index, query_frame(spark, query_rows), 3, pilot_documents=2
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        reference_bm25_ranking(rows, query_rows, 3, 12, 75)
    )


def test_score_threshold_from_larger_sample_prunes_most_candidates():
    rng = np.random.default_rng(0)
    weights = np.arange(20, 0, -1)
    impacts = rng.integers(50, 100, (20, 50_000)) * (rng.random((20, 50_000)) < 0.1)
    threshold = np.sort(weights @ impacts)[-10]
    scored_counts = []
    for min_score in (1, threshold):
        collector = TopKCollector(
            QueryBatch(np.arange(20), weights, [np.arange(20)], min_score), 10, 4
        )
        collector.search(build_shard(np.arange(500), impacts[:, :500], weights))
        scored_counts.append(collector.scored)
    assert scored_counts[1] < scored_counts[0] / 2


def test_stored_segments_match_single_index_after_crash_recovery(
    spark, tmp_path, monkeypatch
):
    first_batch = [
        *enumerate(EDGE_CASE_TEXTS),
        *((n, generate_text(n, n)) for n in range(10, 60)),
    ]
    second_batch = [*((n, generate_text(n, n)) for n in range(55, 120)), (None, "one")]
    query_rows = [(n, generate_text(12, n)) for n in range(40, 70)]

    def assert_matches_reference(index, rows):
        actual = rank_documents(index, query_frame(spark, query_rows), 7).collect()
        assert Counter(map(tuple, actual)) == Counter(
            reference_bm25_ranking(rows, query_rows, 7, 12, 75)
        )

    def simulate_crash(vectors):
        raise RuntimeError("made-up crash after a segment's vectors are written")

    assert_matches_reference(IndexStore(spark, str(tmp_path)).open(), [])
    IndexStore(spark, str(tmp_path)).add(1, document_frame(spark, first_batch))
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="made-up crash"
    ):
        patch.setattr("coterie.llm.index_store.document_frequencies", simulate_crash)
        IndexStore(spark, str(tmp_path)).add(
            2, with_conflicting_columns(document_frame(spark, second_batch))
        )
    store = IndexStore(spark, str(tmp_path))
    with pytest.raises(ValueError, match=r"segments \[2\]"):
        store.open([1, 2])

    for segment_id, rows in ((1, second_batch), (2, second_batch), (3, [])):
        store.add(segment_id, document_frame(spark, rows))
    assert store.segments == [1, 2, 3]
    assert_matches_reference(store.open(), first_batch + second_batch)
    assert_matches_reference(store.open([2]), second_batch)


@pytest.mark.parametrize(("rows", "asked"), [([], [(1, "a")]), ([(1, "a")], [])])
def test_empty_corpus_or_query_set_returns_no_results(spark, rows, asked):
    result = rank_documents(
        index_documents(document_frame(spark, rows)), query_frame(spark, asked)
    )
    assert result.collect() == [] and result.columns == [
        "query_id",
        "rank",
        "doc_id",
        "score",
    ]
