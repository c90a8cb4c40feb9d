import random
import re

import pytest

from coterie.llm import queries
from coterie.llm.license_signatures import NAME, SIGNATURES, parse_signature
from coterie.llm.licenses import scan_licenses
from tests.helpers import read_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    document_frame,
    generate_text,
)

# Synthetic license notices, mapped to the labels expected after suppression.
NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License,\nVersion 2.0": ["apache-2.0"],
    "under the GNU Lesser General Public License": ["lgpl"],
    "GNU Affero General Public License v3": ["agpl-3.0"],
    "GNU General Public License as published by the Free Software Foundation; either version 2": [
        "gpl-2.0"
    ],
    "Licensed under CC BY-NC-SA 4.0; the logo is CC BY.": ["cc-by", "cc-by-nc-sa"],
    "// SPDX-License-Identifier: MIT-0": ["mit-0"],
    "See https://creativecommons.org/publicdomain/zero/1.0/": ["cc0"],
    "© Someone. Tous droits réservés. ALL RIGHTS RESERVED": ["reserved"],
    "Wir gehen mit dem General zum Apache; a public license plate, soccer by night": [],
}


def detection_tuples(row):
    return [
        (hit.first_word, hit.last_word, hit.rule, hit.suppressed)
        for hit in row.detections
    ]


def test_assigns_most_specific_license_label(spark):
    texts = [
        *NOTICES,
        *EDGE_CASE_TEXTS,
        " ".join(NOTICES),
        f"{generate_text(40_000, 0)} CC0 1.0",
    ]
    actual = collect_by_doc_id(scan_licenses(document_frame(spark, enumerate(texts))))
    assert [actual[n].licenses for n in range(len(NOTICES))] == list(NOTICES.values())
    for n, text in enumerate(texts):
        assert detection_tuples(actual[n]) == brute_force.detect_licenses(
            text, SIGNATURES
        )
        assert actual[n].n_words == len(brute_force.tokenize_license_text(text))
        assert 0 <= actual[n].score <= 1 and bool(actual[n].score) == bool(
            actual[n].licenses
        )


def test_suppression_matches_brute_force(spark):
    rng = random.Random(0)
    phrases = [rng.choices("abc", k=rng.randint(1, 4)) for _ in range(30)]
    signatures = [
        parse_signature(f"label{n}", rng.randint(1, 3), " ".join([f"<{first}>", *rest]))
        for n, (first, *rest) in enumerate(phrases)
    ]
    rows = [(n % 50 or None, " ".join(rng.choices("abcd", k=25))) for n in range(60)]
    actual = scan_licenses(document_frame(spark, rows + rows[:5]), signatures).collect()
    assert len(actual) == 65
    for row in actual:
        assert detection_tuples(row) == brute_force.detect_licenses(
            row.text, signatures
        )


def test_keywords_are_whole_words_outside_regex_groups():
    assert len({signature.regex for signature in SIGNATURES}) == len(SIGNATURES) > 200
    for signature in SIGNATURES:
        without_groups = re.sub(
            r"\(\?:[^()]*(?:\([^()]*\)[^()]*)*\)[?*]?", " ", signature.regex
        )
        assert (
            signature.keyword in without_groups.split() and "|" not in without_groups
        ), signature


def test_plan_normalizes_text_once_before_rule_matching(spark, sample_dir, capsys):
    queries.license_findings(spark, sample_dir).explain()
    plan = capsys.readouterr().out
    assert plan.count("regexp_extract_all(") == plan.count("concat_ws( ,") == 1
    assert plan.index("Generate explode(keywords") < plan.index("concat_ws( ,")


def test_rejects_pattern_without_keyword():
    with pytest.raises(ValueError, match="keyword"):
        parse_signature("x", NAME, "no keyword here")


def test_license_findings_on_documents_table(spark, medium_dir):
    phrase_labels = {
        "cc by": "cc-by",
        "general public license": "gpl",
        "all rights reserved": "reserved",
    }
    actual = collect_by_doc_id(queries.license_findings(spark, medium_dir))
    for doc_id, text in read_rows(medium_dir, "documents", "doc_id", "text"):
        words, row = brute_force.tokenize_license_text(text), actual[doc_id]
        matches = {
            position: label
            for phrase, label in phrase_labels.items()
            for position, ngram in enumerate(
                brute_force.word_ngrams(words, len(phrase.split()))
            )
            if ngram == tuple(phrase.split())
        }
        bounds = min(matches, default=None), max(matches, default=None)
        assert row[1:6] == (
            len(words),
            len(matches),
            *bounds,
            ",".join(sorted({*matches.values()})),
        )
        assert {*matches.values()} <= {*row.labels.split(",")}
    assert any(row.labels != row.base_labels for row in actual.values())
