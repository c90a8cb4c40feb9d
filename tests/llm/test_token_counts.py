import numpy as np
import pytest
from pyspark.errors import PySparkException

from coterie.llm.token_counts import count_tokens, list_token_files
from tests.helpers import collect_sorted_rows

SEPARATOR_TOKEN_ID = 513


def reference_document_spans(tokens):
    """Scan the tokens sequentially and return ``(number, start, n_tokens, terminated)`` per document."""
    spans, start = [], 0
    for position, token in enumerate(tokens):
        if token == SEPARATOR_TOKEN_ID:
            spans.append((len(spans), start, position - start, True))
            start = position + 1
    return spans + [(len(spans), start, len(tokens) - start, False)] * (
        start < len(tokens)
    )


@pytest.mark.parametrize(
    "dtype, block_tokens", [("<u2", 1), ("<u2", 7), (">i4", 64), ("<u4", 999)]
)
def test_counts_are_independent_of_block_size(spark, tmp_path, dtype, block_tokens):
    rng = np.random.default_rng(0)
    tokens_by_file = {
        # A read misaligned by one byte would mistake 256 followed by 2 for the separator.
        "mixed": rng.choice(
            [256, 2, 7, SEPARATOR_TOKEN_ID], 300, p=[0.3, 0.3, 0.3, 0.1]
        ).tolist(),
        "long 100% é": [1] * 200
        + [SEPARATOR_TOKEN_ID]
        + [1] * 6
        + [SEPARATOR_TOKEN_ID],
        "only_separators": [SEPARATOR_TOKEN_ID] * 15,
        "no_separator": [5] * 14,
        "empty": [],
    }
    for name, tokens in tokens_by_file.items():
        np.array(tokens, dtype).tofile(tmp_path / f"{name}.bin")
    (tmp_path / "notes.txt").write_text("not a token file")

    counts_df = count_tokens(
        list_token_files(spark, str(tmp_path)), SEPARATOR_TOKEN_ID, dtype, block_tokens
    )
    assert collect_sorted_rows(counts_df) == sorted(
        (f"file:{tmp_path}/{name}.bin", *row)
        for name in tokens_by_file
        for row in reference_document_spans(tokens_by_file[name])
    )


def test_ignores_null_and_duplicate_file_entries(spark, tmp_path):
    path = str(tmp_path / "a.bin")
    np.array([1, SEPARATOR_TOKEN_ID], "<u2").tofile(path)
    rows = [(path, 4, 0), (path, 4, 1), (None, 4, 2), (path, None, 3)]
    files_df = spark.createDataFrame(rows, "path string, length int, offset int")
    assert collect_sorted_rows(count_tokens(files_df, SEPARATOR_TOKEN_ID)) == [
        (f"file:{path}", 0, 0, 1, True)
    ]
    assert (
        collect_sorted_rows(count_tokens(files_df.limit(0), SEPARATOR_TOKEN_ID)) == []
    )


def test_reads_paths_that_require_hadoop_filesystem(spark, tmp_path):
    tokens = [
        1,
        2,
        SEPARATOR_TOKEN_ID,
        SEPARATOR_TOKEN_ID,
        *[3] * 20,
        SEPARATOR_TOKEN_ID,
        4,
    ]
    np.array(tokens, "<u2").tofile(tmp_path / "a.bin")
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.made-up.link./in", tmp_path.as_uri()
    )
    files_df = list_token_files(spark, "viewfs://made-up/in")
    counts_df = count_tokens(
        files_df.union(files_df), SEPARATOR_TOKEN_ID, block_tokens=4
    )
    assert collect_sorted_rows(counts_df) == [
        ("viewfs://made-up/in/a.bin", *row) for row in reference_document_spans(tokens)
    ]


def test_rejects_truncated_file_and_out_of_range_separator(spark, tmp_path):
    (tmp_path / "torn.bin").write_bytes(b"abc")
    files_df = list_token_files(spark, str(tmp_path))
    with pytest.raises(PySparkException, match="torn.bin ends within a token"):
        count_tokens(files_df, SEPARATOR_TOKEN_ID)
    with pytest.raises(ValueError, match="separator"):
        count_tokens(files_df, 2**16)
