import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from coterie.llm import queries
from coterie.llm.mixing import mix_sources, plan_copies, repetition_rates, source_sizes
from tests.helpers import read_rows, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpus import collect_by_doc_id, document_frame, split

SOURCE_FIELDS = "source string, source_size long, weight double"


@pytest.mark.parametrize("budget", [0.25, 1, 2.5, 4])
def test_redistributes_excess_until_no_source_exceeds_max_rate(spark, budget):
    sizes = {"a": 1, "b": 40, "c": 90, "d": 869, "empty": 0, None: 3}
    weights = {"a": 5, "b": 2, "c": 3, "d": 1, "empty": 5, None: 1}
    rows = [(source, size, float(weights[source])) for source, size in sizes.items()]
    rates = repetition_rates(
        spark.createDataFrame(rows, SOURCE_FIELDS), budget
    ).collect()
    expected = brute_force.mixing_targets(sizes, weights, budget)
    for row in rates:
        assert row.target == pytest.approx(float(expected[row.source]))
        assert row.rate * row.source_size == pytest.approx(row.target) and row.rate <= 3


def test_sources_without_positive_weight_have_zero_rate(spark):
    rows = [("a", 10, 1.0), ("b", 5, 0.0), ("c", 3, None), ("d", 2, -1.0)]
    rates = repetition_rates(spark.createDataFrame(rows, SOURCE_FIELDS))
    assert collect_sorted_rows(rates, "source", "rate") == [
        ("a", 2),
        ("b", 0),
        ("c", 0),
        ("d", 0),
    ]


def test_copy_counts_use_seeded_stochastic_rounding(spark):
    columns = ("id AS doc_id", "'w' AS text", "if(id % 4 = 0, 'a', 'b') AS source")
    docs = spark.range(100_000).selectExpr(*columns)
    weight = F.when(F.col("source") == "a", 3).otherwise(2)
    rates = repetition_rates(source_sizes(docs).withColumn("weight", weight))
    plan = collect_sorted_rows(plan_copies(docs, rates), "doc_id", "source", "copies")
    counts = Counter((source, copies) for _, source, copies in plan)
    assert counts.keys() == {("a", 2), ("a", 3), ("b", 0), ("b", 1)}
    assert counts["a", 3] == pytest.approx(0.4 * 25_000, rel=0.05)
    assert counts["b", 1] == pytest.approx(40_000, rel=0.03)

    mixed_rows = collect_sorted_rows(
        mix_sources(docs.repartition(5), rates), "doc_id", "copy"
    )
    assert mixed_rows == [
        (doc_id, copy) for doc_id, _, copies in plan for copy in range(copies)
    ]
    assert (
        collect_sorted_rows(mix_sources(docs, rates, seed=1), "doc_id", "copy")
        != mixed_rows
    )


def test_default_weights_follow_code_point_order_with_nulls_last(spark):
    sources = ["Z", "a", "\uffff", "😀", None]
    rows = [(n, "w " * 15, source) for n, source in enumerate(sources)] + [
        (None, None, "a")
    ]
    docs = document_frame(spark, rows)
    actual = collect_by_doc_id(
        plan_copies(docs, queries.default_repetition_rates(docs))
    )
    assert [actual[n].target for n in range(5)] == pytest.approx([25, 10, 5, 25, 10])


def test_source_mix_on_documents_table(spark, medium_dir):
    documents = read_rows(medium_dir, "documents", "doc_id", "text", "source")
    actual = collect_by_doc_id(queries.source_mix(spark, medium_dir))
    sizes = Counter()
    for doc_id, text, source in documents:
        assert actual[doc_id].size == len(split(text))
        sizes[source] += actual[doc_id].size
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(sizes))}
    for source, target in brute_force.mixing_targets(sizes, weights).items():
        rows, rate = [
            row for row in actual.values() if row.source == source
        ], target / sizes[source]
        for row in rows:
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(float(target)),
            )
            assert row.taken in (
                math.floor(rate) * row.size,
                math.ceil(rate) * row.size,
            )
        assert abs(sum(row.taken for row in rows) - target) <= 0.15 * target
