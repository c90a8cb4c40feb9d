from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from coterie.llm.segmentation import decode
from coterie.scratch import materialize
from coterie.sources.tables import read_table
from tests.helpers import frame, read_rows, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, document_frame, generate_text, split


def test_each_stage_processes_previous_stage_output(spark, medium_dir):
    docs = read_table(spark, medium_dir, "documents")
    outputs = []
    input_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, medium_dir))
        assert (
            docs.dtypes == input_dtypes
            and docs.filter("n_chars <> length(text)").isEmpty()
        )
        outputs.append(collect_sorted_rows(docs, "doc_id", "text"))
    filtered, deduplicated, trimmed = map(dict, outputs[:3])

    labels = read_rows(medium_dir, "labels", "doc_id", "quality")
    assert sum(
        (doc_id in filtered) == bool(quality) for doc_id, quality in labels
    ) > 0.95 * len(labels)
    assert deduplicated.keys() == set(
        brute_force.connected_components(filtered, 5, 80).values()
    )
    remaining_words = {
        doc_id: [
            word
            for i, word in enumerate(split(deduplicated[doc_id]))
            if i not in covered
        ]
        for doc_id, covered in zip(
            deduplicated,
            brute_force.duplicate_ngram_positions(deduplicated.values(), 35),
        )
    }
    expected = {doc_id: words for doc_id, words in remaining_words.items() if words}
    assert {doc_id: split(text) for doc_id, text in trimmed.items()} == expected
    copy_counts = Counter(outputs[3])
    assert copy_counts.keys() < trimmed.items() and set(copy_counts.values()) <= {
        1,
        2,
        3,
    }

    encoded = corpus_pipeline.run(spark, medium_dir)
    assert collect_sorted_rows(decode(encoded), "doc_id", "decoded") == outputs[3]


LONG_TEXT = generate_text(60_000, 2)
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, generate_text(80, 0)),
    *[(7, generate_text(80, 1))] * 2,
    (8, LONG_TEXT),
]
EDGE_CASE_ROWS += [(9, f"{LONG_TEXT} and more")]
# These rows are unlabeled and share one source, so quality filtering and mixing are no-ops.
EXPECTED_ROWS_BY_STAGE = {
    "near_dedup": EDGE_CASE_ROWS[:8] + [(8, LONG_TEXT)],
    "substring_dedup": EDGE_CASE_ROWS[:7] + [(9, "and more")],
}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, tmp_path, name, stage):
    frame(spark, [(-1, 0)], "doc_id", "quality").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    conflicting_names = [
        "score",
        "kept",
        "clean_text",
        "copy",
        "rate",
        "draw",
        "ids",
        "key",
    ]
    extra_columns = dict.fromkeys(conflicting_names, F.lit("x"))
    for rows, expected in (
        (EDGE_CASE_ROWS, EXPECTED_ROWS_BY_STAGE.get(name, EDGE_CASE_ROWS)),
        ([], []),
    ):
        docs = document_frame(spark, [(*row, None) for row in rows])
        result = stage(spark, docs.withColumns(extra_columns), str(tmp_path))
        if name == corpus_pipeline.STAGES[-1][0]:
            result = decode(result).withColumnRenamed("decoded", "text")
        else:
            assert result.columns == docs.columns
        assert Counter((row.doc_id, row.text) for row in result.collect()) == Counter(
            expected
        )
