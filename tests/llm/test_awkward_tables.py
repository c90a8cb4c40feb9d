"""Test document operators with nulls, duplicates, column name collisions and empty tables."""

import os
import subprocess
import sys
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import coterie
from coterie.llm.importance import (
    HashedNgramFeatures,
    fit_importance,
    resample,
    add_importance_weights,
)
from coterie.llm.languages import fit_language_model, identify_languages
from coterie.llm.licenses import scan_licenses
from coterie.llm.line_frequency import remove_frequent_lines
from coterie.llm.mixing import plan_copies
from coterie.llm.near_duplicates import near_duplicate_groups
from coterie.llm.quality_classifier import fit_quality_model, score_quality
from coterie.llm.queries import default_repetition_rates
from coterie.llm.repeated_passages import remove_repeated_passages
from coterie.llm.segmentation import decode, encode
from tests.llm.corpus import EDGE_CASE_TEXTS, document_frame, generate_text


def classify(docs):
    labels = docs.selectExpr("doc_id", "doc_id % 2 AS label", "0 AS size")
    return score_quality(docs, fit_quality_model(docs, labels, steps=3))


OPERATORS = {
    "classifier": (classify, ["score", "attention"]),
    "lines": (
        remove_frequent_lines,
        ["removed_lines", "n_removed_words", "depleted", "clean_text"],
    ),
    "duplicates": (near_duplicate_groups, ["n_shingles", "component_id", "kept"]),
    "passages": (remove_repeated_passages, ["spans", "n_removed", "clean_text"]),
    "mixing": (
        lambda docs: plan_copies(docs, default_repetition_rates(docs)),
        ["source_size", "target", "rate", "draw", "copies"],
    ),
    "pieces": (
        lambda docs: decode(encode(docs)),
        ["ids", "score", "alternatives", "round_trip", "decoded"],
    ),
    "licenses": (scan_licenses, ["n_words", "detections", "licenses", "score"]),
    "languages": (
        lambda docs: identify_languages(docs, fit_language_model(docs)),
        ["lang_pred", "score", "spans"],
    ),
    "resampling": (
        lambda docs: resample(
            add_importance_weights(
                docs, fit_importance(docs, docs, HashedNgramFeatures())
            ),
            50,
        ),
        ["n_words", "n_features", "weight", "score", "rank"],
    ),
}
PASSTHROUGH_COLUMNS = [
    "key",
    "id",
    "words",
    "label",
    "host",
    "line",
    "start",
    "weight",
    "count",
    "_",
    "a b",
]


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_input_rows_and_passthrough_columns(spark, name):
    operator, output_columns = OPERATORS[name]
    rows = [(n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)] * 2
    rows += [
        (None, generate_text(60, 0), "a"),
        (None, None, None),
        (3, generate_text(30_000, 1), "b"),
    ]
    docs = document_frame(spark, rows).withColumns(
        dict.fromkeys(PASSTHROUGH_COLUMNS + output_columns, F.lit("old"))
    )
    result = operator(docs)
    assert sorted(result.columns) == sorted(docs.columns)
    actual = result.collect()
    assert Counter((row.doc_id, row.text, row.source) for row in actual) == Counter(
        rows
    )
    assert all(
        row[column] == "old"
        for row in actual
        for column in {*PASSTHROUGH_COLUMNS} - {*output_columns}
    )
    assert all(row[column] != "old" for row in actual for column in output_columns)


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_result(spark, name):
    operator, output_columns = OPERATORS[name]
    assert operator(document_frame(spark, [])).select(*output_columns).collect() == []


def test_tasks_run_without_library_installed_on_workers(sample_dir, tmp_path):
    script = f"""if True:
        import sys
        sys.path.insert(0, {str(Path(coterie.__file__).parents[1])!r})
        from coterie import build_session
        from coterie.llm import queries

        spark = build_session("local[2]", {{"spark.checkpoint.dir": {str(tmp_path)!r}}})
        for job in ("language_predictions", "benchmark_like_sample", "document_token_counts"):
            assert getattr(queries, job)(spark, {sample_dir!r}).collect()
    """
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    subprocess.run(
        [sys.executable, "-c", script], cwd=tmp_path, env=environment, check=True
    )
