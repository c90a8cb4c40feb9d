"""Rule-based license detection with prioritized signatures. Uses built-in functions only.

Each text is prefiltered by keyword in a single pass, and only the signatures of the keywords found
are evaluated. Overlapping detections are resolved by priority and then by span, so "GNU Lesser
General Public License" is not reported as the GPL. Only detections and word counts are shuffled to
resolve overlaps.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coterie.llm.license_signatures import IDENTIFIER, MENTION, SIGNATURES, Signature
from coterie.llm.rows import left_join_by_key, document_key, literal_table
from coterie.llm.text import let, lower_ascii, words

LICENSE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_MAX_SIGNATURES = 50_000
_DETECTION_FIELDS = (
    "first_word",
    "last_word",
    "rule",
    "label",
    "priority",
    "suppressed",
)


def split_license_words(text: Column | str = "text") -> Column:
    """Tokenize text into runs of digits, letters and non-ASCII characters, lowercasing A-Z."""
    return words(lower_ascii(text), LICENSE_WORD_PATTERN)


def scan_licenses(
    documents: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """Detect licenses and add ``n_words``, ``detections``, ``licenses`` and ``score``.

    Each detection has zero-based ``first_word`` and ``last_word`` positions, the index of its
    ``rule`` in ``signatures``, that rule's ``label`` and ``priority``, and a ``suppressed`` flag.
    A detection is suppressed if it overlaps one of higher priority or is contained in one of equal
    priority; for identical spans, the earlier rule takes precedence. ``licenses`` holds the sorted
    labels of the unsuppressed detections, and ``score`` is their highest priority, scaled to [0, 1].

    Null and empty texts have no licenses and score 0. Duplicate rows get the same result. Texts are
    never truncated: each is tokenized once and searched in full by every rule whose keyword it
    contains. Existing columns with the same names are overwritten.
    """
    if len(signatures) > _MAX_SIGNATURES:
        raise ValueError(f"at most {_MAX_SIGNATURES} signatures can be broadcast")
    resolved = _mark_suppressed(_detect(documents, signatures))
    detection = F.when(F.isnotnull("rule"), F.struct(*_DETECTION_FIELDS))
    detections_by_key = resolved.groupBy("key").agg(
        F.max("n_words").alias("n_words"),
        F.sort_array(F.collect_list(detection)).alias("detections"),
    )
    scanned = left_join_by_key(documents, document_key(), detections_by_key)
    unsuppressed = F.filter("detections", lambda detection: ~detection["suppressed"])
    return scanned.withColumns(
        {
            "licenses": F.sort_array(F.array_distinct(unsuppressed["label"])),
            "score": F.coalesce(
                F.array_max(unsuppressed["priority"]) / IDENTIFIER, F.lit(0.0)
            ),
        }
    )


def _detect(documents: DataFrame, signatures: Sequence[Signature]) -> DataFrame:
    """Return the distinct detections, each with its text's ``n_words``.

    Every text gets at least one row, with null detection fields if nothing matches.
    """
    records = ({"rule": index, **sig._asdict()} for index, sig in enumerate(signatures))
    fields = "rule int, label string, priority int, keyword string, regex string"
    rules = literal_table(documents.sparkSession, records, fields)
    rules = rules.withColumn("regex", F.format_string("(?s) (?:%s)(?![^ ])", "regex"))
    keywords = F.split(
        F.lit(" ".join(sorted({sig.keyword for sig in signatures}))), " "
    )

    tokenized = documents.select(document_key(), split_license_words().alias("words"))
    tokenized = tokenized.withColumn("keywords", F.array_intersect("words", keywords))
    spaced = F.when(F.size("keywords") > 0, F.concat_ws(" ", F.lit(""), "words")).alias(
        "spaced"
    )
    texts = tokenized.select(
        "key", F.size("words").cast("long").alias("n_words"), "keywords", spaced
    )
    keyword_hits = texts.withColumn("keyword", F.explode_outer("keywords"))
    candidates = keyword_hits.join(F.broadcast(rules), "keyword", "left")
    matches = candidates.select(
        "*", F.inline_outer(_match_spans(F.col("spaced"), F.col("regex")))
    )
    fields = (
        F.when(F.isnotnull("first_word"), F.col(name)).alias(name)
        for name in _DETECTION_FIELDS[:-1]
    )
    return matches.select("key", "n_words", *fields).distinct()


def _match_spans(text: Column, regex: Column) -> Column:
    """Return the first and last word index of each match, by wrapping matches in angle brackets.

    Every word is preceded by a space and every match starts with one. The opening bracket therefore
    attaches to the previous token, which offsets the empty token at the start of the split.
    """

    def bracket_positions(tokens: Column, bracket: str) -> Column:
        positions = F.transform(
            tokens, lambda token, i: F.when(token.contains(bracket), i)
        )
        return F.array_compact(positions)

    def build_spans(tokens: Column) -> Column:
        return F.zip_with(
            bracket_positions(tokens, "<"),
            bracket_positions(tokens, ">"),
            lambda start, stop: F.struct(
                start.alias("first_word"), (stop - 1).alias("last_word")
            ),
        )

    def extract_spans(bracketed: Column) -> Column:
        return F.when(bracketed != text, let(F.split(bracketed, " "), build_spans))

    return let(F.regexp_replace(text, regex, F.lit("<$0>")), extract_spans)


def _mark_suppressed(detections: DataFrame) -> DataFrame:
    """Add the ``suppressed`` flag using two window passes per text, avoiding pairwise comparison."""
    first, last, priority, rule = map(
        F.col, ("first_word", "last_word", "priority", "rule")
    )
    preceding_rows = Window.partitionBy("key").rowsBetween(
        Window.unboundedPreceding, -1
    )
    forward_window = preceding_rows.orderBy(first, last.desc(), rule)
    backward_window = preceding_rows.orderBy(first.desc(), last, rule.desc())

    is_suppressed = F.lit(False)
    for level in range(MENTION, IDENTIFIER + 1):
        max_prev_end = F.max(F.when(priority == level, last)).over(forward_window)
        min_next_start = F.min(F.when(priority == level, first)).over(backward_window)
        is_suppressed |= (priority == level) & (max_prev_end >= last)
        is_suppressed |= (priority < level) & (
            (max_prev_end >= first) | (min_next_start <= last)
        )
    return detections.withColumn("suppressed", F.coalesce(is_suppressed, F.lit(False)))
