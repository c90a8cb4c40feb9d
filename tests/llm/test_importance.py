import hashlib
import math
import random
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from coterie.llm import queries
from coterie.llm.importance import (
    HashedNgramFeatures,
    fit_importance,
    resample,
    add_importance_weights,
)
from coterie.llm.radix_sort import radix_ranks
from coterie.llm.terms import split_terms
from tests.helpers import frame, collect_as_dict, read_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, document_frame, generate_text, terms

COLUMNS = ("doc_id", "n_features", "weight", "score", "rank")


def reference_resample(rows, targets, max_ngram_size, num_buckets, percent, seed):
    """Compute the expected ``COLUMNS`` for each ``(doc_id, text)`` row, one feature at a time."""

    def hash_ngrams(text):
        words = terms(text)
        spans = [
            (i, i + n)
            for n in range(1, max_ngram_size + 1)
            for i in range(len(words) - n + 1)
        ]
        return [
            zlib.crc32(" ".join(words[start:end]).encode()) % num_buckets
            for start, end in spans
        ]

    raw_counts = Counter(bucket for _, text in rows for bucket in hash_ngrams(text))
    target_counts = Counter(bucket for text in targets for bucket in hash_ngrams(text))
    raw_total = raw_counts.total() + num_buckets
    target_total = target_counts.total() + num_buckets
    scored, eligible = [], []
    for doc_id, text in rows:
        ratios = [
            (target_counts[b] + 1) * raw_total / ((raw_counts[b] + 1) * target_total)
            for b in hash_ngrams(text)
        ]
        weight = sum(math.floor(1000 * math.log(ratio)) for ratio in ratios) // max(
            len(ratios), 1
        )
        hash_key = f"{seed}" if doc_id is None else f"{seed}:{doc_id}"
        uniform_draw = (
            int(hashlib.sha256(hash_key.encode()).hexdigest()[:8], 16) + 0.5
        ) / 2**32
        score = weight + math.floor(-1000 * math.log(-math.log(uniform_draw)))
        scored.append([doc_id, len(ratios), weight, score, None])
        eligible += scored[-1:] * (len(terms(text)) >= 20)
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0] or 0))
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], 1):
        row[-1] = rank
    return Counter(map(tuple, scored))


@given(
    st.lists(st.none() | st.text("aZ9 .é_\0") | st.text(st.characters(codec="utf-8")))
)
def test_split_terms_matches_regex_tokenizer(texts):
    actual = split_terms(pa.array(["before", *texts], pa.string())[1:])
    assert actual.counts.tolist() == [len(terms(text)) for text in texts]
    assert actual.values.to_pylist() == [
        term.encode() for text in texts for term in terms(text)
    ]


@pytest.mark.parametrize(
    ("firsts", "seconds", "digit_bits"),
    [
        (range(-3, 4), range(1000, 1040), 4),
        ([5], [0], 3),
        ([0, 1], [-(2**63), -1, 7, 2**63 - 1], 16),
    ],
)
def test_radix_sort_is_stable(spark, firsts, seconds, digit_bits):
    rng = random.Random(0)
    rows = [(rng.choice(firsts), rng.choice(seconds), 3 * i) for i in range(500)]
    df = frame(spark, rows, "first", "second", "row").repartition(4)
    ranks = radix_ranks(
        df, "row", [F.col("first"), F.col("second")], digit_bits, block_rows=16
    )
    expected = {row_id: rank for rank, (*_, row_id) in enumerate(sorted(rows), 1)}
    assert collect_as_dict(ranks, "rank", "row") == expected


@pytest.mark.parametrize("targets", [[generate_text(200, 1), None, "Ünï ÜNÏ"], []])
def test_bigram_resampling_handles_edge_case_rows_and_ties(spark, targets):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((n, generate_text(n, n)) for n in range(18, 40)),
    ]
    rows += [(-7, generate_text(40_000, 1)), (None, generate_text(30, 2))] * 2
    raw_docs = document_frame(spark, rows)
    model = fit_importance(
        raw_docs, document_frame(spark, enumerate(targets)), HashedNgramFeatures(2, 97)
    )
    actual = (
        resample(add_importance_weights(raw_docs, model), percent=90, seed=5)
        .select(*COLUMNS)
        .collect()
    )
    assert Counter(map(tuple, actual)) == reference_resample(
        rows, targets, 2, 97, 90, 5
    )


def test_score_ties_are_broken_by_smallest_doc_id(spark):
    weighted_df = spark.range(-20, 20).selectExpr(
        "nullif(id, 0) doc_id", "20 n_words", "0 weight"
    )
    tied_df = resample(weighted_df, 0).withColumn("weight", -F.col("score"))
    ranks = collect_as_dict(resample(tied_df, 100), "doc_id", "rank")
    assert ranks == dict(enumerate([*range(-20, 0), *range(1, 20), None], 1))


def test_benchmark_like_sample_matches_reference(spark, medium_dir):
    rows = read_rows(medium_dir, "documents", "doc_id", "text")
    targets = [text for (text,) in read_rows(medium_dir, "benchmark", "text")]
    result = queries.benchmark_like_sample(spark, medium_dir)
    assert result.dtypes == [(name, "bigint") for name in COLUMNS]
    assert Counter(map(tuple, result.collect())) == reference_resample(
        rows, targets, 1, 10_000, 10, 2024
    )
