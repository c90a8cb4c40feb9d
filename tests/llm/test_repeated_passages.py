import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from coterie.llm import queries
from coterie.llm.passage_automata import locate_repeats, find_repeated_passages
from coterie.llm.repeated_passages import remove_repeated_passages
from coterie.llm.text import split_words
from tests.helpers import read_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    document_frame,
    generate_text,
    split,
)


@given(
    st.lists(
        st.tuples(st.text("ab", max_size=20), st.integers(1, 2)), min_size=1, max_size=6
    )
)
def test_locate_repeats_matches_brute_force(shard):
    texts = [" ".join(text) for text, _ in shard]
    copy_counts = np.array([n for _, n in shard])
    duplicate_positions = [set() for _ in texts]
    for text_index, start, stop in zip(
        *locate_repeats(split_words(pa.array(texts)), copy_counts, 4)
    ):
        duplicate_positions[text_index].update(range(start, stop))
    duplicate_texts = [text for text, count in zip(texts, copy_counts) if count > 1]
    assert (
        duplicate_positions
        == brute_force.duplicate_ngram_positions(texts + duplicate_texts, 4)[
            : len(texts)
        ]
    )


def test_always_consecutive_ngrams_merge_into_one_passage():
    words = split_words(pa.array(["x a b c d e y", "z a b c d e"]))
    starts, lengths = find_repeated_passages(words, np.ones(2), 3)
    assert (starts.tolist(), lengths.tolist()) == ([1], [5])


def test_removal_preserves_whitespace_in_remaining_text(spark):
    rows = [
        (1, "keep\nthis: a b\tc d\nand  this"),
        (2, "a b c d"),
        (3, " a b  C d "),
        (4, None),
    ]
    results = collect_by_doc_id(
        remove_repeated_passages(document_frame(spark, rows), window_words=3)
    )
    clean_texts = [results[doc_id].clean_text for doc_id, _ in rows]
    assert clean_texts == ["keep\nthis: and  this", "", rows[2][1], None]
    assert [tuple(span) for span in results[1].spans] == [(2, 6)]


@pytest.mark.parametrize("width, shard_words", [(2, 250_000), (7, 150), (35, 600)])
def test_removal_matches_brute_force(spark, width, shard_words):
    rng = random.Random(width)
    boilerplate = generate_text(width + 5, 0)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(60))) for _ in range(40)]
    texts += [
        f"{generate_text(40, n)} {boilerplate} {generate_text(n, -n)}"
        for n in range(1, 40)
    ]
    texts += [
        f"{generate_text(40, n)} {generate_text(width - 1, 99)} {n}"
        for n in range(100, 120)
    ]
    texts += [
        "x " * width,
        "y " * (width + 1),
        "p q r " * 400,
        generate_text(300, 7) + " " + generate_text(300, 7),
    ]
    rows = [
        *enumerate(texts + EDGE_CASE_TEXTS),
        (None, generate_text(50, 200)),
        (None, boilerplate),
    ]
    rows += [
        (0, generate_text(60, 201)),
        (900, generate_text(45, 202)),
        (900, generate_text(45, 202)),
    ]
    results = remove_repeated_passages(
        document_frame(spark, rows), width, shard_words
    ).collect()

    assert len(results) == len(rows)
    for row, duplicate_positions in zip(
        results,
        brute_force.duplicate_ngram_positions([row.text for row in results], width),
    ):
        assert [
            position for start, stop in row.spans for position in range(start, stop)
        ] == sorted(duplicate_positions)
        assert all(
            left.stop < right.start for left, right in zip(row.spans, row.spans[1:])
        )
        assert row.n_removed == len(duplicate_positions)
        expected_words = [
            word
            for position, word in enumerate(split(row.text))
            if position not in duplicate_positions
        ]
        assert split(row.clean_text) == expected_words


def test_digests_on_documents_table_match_brute_force(spark, medium_dir):
    doc_ids, texts = zip(*read_rows(medium_dir, "documents", "doc_id", "text"))
    results = collect_by_doc_id(queries.repeated_passage_removal(spark, medium_dir))
    for doc_id, text, duplicate_positions in zip(
        doc_ids, texts, brute_force.duplicate_ngram_positions(texts, 35)
    ):
        expected_text = " ".join(
            word
            for position, word in enumerate(split(text))
            if position not in duplicate_positions
        )
        digest = hashlib.sha256(expected_text.encode()).hexdigest()
        assert tuple(results[doc_id]) == (
            doc_id,
            len(split(text)),
            len(duplicate_positions),
            digest,
        )
