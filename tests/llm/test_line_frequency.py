import random

from coterie.llm import queries
from coterie.llm.line_frequency import LineLimits, remove_frequent_lines
from coterie.llm.text_statistics import text_statistics
from tests.helpers import read_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    document_frame,
    generate_text,
)

MAX_TWO_DOCS_LIMITS = LineLimits(
    max_documents=2, max_share=1.0, min_words_left=3, min_share_left=0.5
)


def test_lines_are_counted_per_host_after_normalization(spark):
    rows = [
        (1, "Page 1 of 20\nfirst own line of text\n\nlast", "a"),
        (2, "second own line of text\n  PAGE 7\tof 9 \r", "a"),
        (3, "page 3 of 3\nshort\npage 4 of 4", "a"),
        (4, "Page 1 of 20\nother host", "b"),
    ]
    actual = collect_by_doc_id(
        remove_frequent_lines(document_frame(spark, rows), limits=MAX_TWO_DOCS_LIMITS)
    )
    removals = [
        (r.removed_lines, r.n_removed_words, r.depleted)
        for _, r in sorted(actual.items())
    ]
    assert removals == [
        ([0], 4, False),
        ([1], 4, False),
        ([0, 2], 8, True),
        ([], 0, False),
    ]
    assert actual[1].clean_text == "first own line of text\n\nlast"
    assert actual[3].clean_text == "short"
    assert actual[4].clean_text == rows[3][1]


def test_lines_are_counted_once_per_distinct_document(spark):
    rows = [(1, "echo\necho\necho\necho")] * 3 + [(2, "echo")]
    actual = remove_frequent_lines(
        document_frame(spark, rows), limits=MAX_TWO_DOCS_LIMITS
    ).collect()
    assert [row.removed_lines for row in actual] == [[]] * 4


def test_max_share_applies_to_small_hosts_including_null_host(spark):
    small_host_rows = [(n, f"menu\n{generate_text(30, n)}", None) for n in range(5)]
    large_host_rows = [
        (n, "menu\n" * (n < 105) + generate_text(30, n), "large")
        for n in range(100, 200)
    ]
    actual = collect_by_doc_id(
        remove_frequent_lines(
            document_frame(spark, [*small_host_rows, *large_host_rows, (9, None, None)])
        )
    )
    assert {n for n, row in actual.items() if row.removed_lines} == set(range(5))
    assert (actual[9].clean_text, actual[9].depleted) == (None, False)


def test_statistics_match_brute_force(spark):
    rng = random.Random(0)
    symbols = ["a", "a ", "b ", "\n", "#", "<é> ", "\r\n"]
    texts = ["".join(rng.choices(symbols, k=rng.randrange(150))) for _ in range(150)]
    texts += [" ".join(rng.choices("ab", k=count)) for count in range(60)]
    texts += [
        *EDGE_CASE_TEXTS,
        "x " * 8,
        "x " * 9,
        "x " * 50_000,
        generate_text(50_000, 1) + " " + generate_text(9, 1),
    ]
    actual = collect_by_doc_id(
        document_frame(spark, enumerate(texts)).withColumn("counts", text_statistics())
    )
    for n, text in enumerate(texts):
        assert tuple(actual[n].counts) == brute_force.text_statistics(text)


def test_quality_rules_on_documents_table_with_added_boilerplate(
    spark, medium_dir, tmp_path
):
    rows = read_rows(medium_dir, "documents", "doc_id", "text", "source")
    rows += [
        (-n, f"{generate_text(n, n)}\nPage {n}: {generate_text(60, 0)}", "forum")
        for n in range(1, 50)
    ]
    document_frame(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = collect_by_doc_id(queries.quality_rule_verdicts(spark, str(tmp_path)))
    depleted_ids = set(brute_force.depleted_document_ids(rows))
    for doc_id, text, _ in rows:
        row = actual[doc_id]
        counts = brute_force.text_statistics(text)
        assert tuple(row[1:6]) == counts
        assert row.base_failed == (counts[0] < 20 or 100 * counts[4] > 30 * counts[0])
        assert row.kept == (not row.base_failed and doc_id not in depleted_ids)
    assert [n for n in range(1, 50) if not actual[-n].kept] == list(range(1, 27))
