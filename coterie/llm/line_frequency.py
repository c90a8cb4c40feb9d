"""Boilerplate removal by per-host document frequency of lines. Uses built-in functions only.

Lines are shuffled as hashes. Counts are partially aggregated before the shuffle, so a very common
host or line does not cause skew. The cleaned text is only computed if that column is used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coterie.llm.rows import left_join_by_key
from coterie.llm.text import WHITESPACE_PATTERN, let, word_count
from coterie.operators.joins import skew_safe_join
from coterie.scratch import eager_shuffle_cleanup, snapshot


@dataclass(frozen=True)
class LineLimits:
    """Thresholds for classifying lines as boilerplate and documents as depleted.

    Attributes:
        max_documents: A line is removed if it occurs in more than this many documents of its host.
        max_share: A line is also removed if it occurs in more than this fraction of its host's
            documents, which catches boilerplate on small hosts.
        min_documents: Minimum number of documents containing a line for ``max_share`` to apply.
        min_words_left: A document with removed lines is depleted if fewer words than this remain.
        min_share_left: It is also depleted if less than this fraction of its words remains.
    """

    max_documents: int = 50
    max_share: float = 0.1
    min_documents: int = 5
    min_words_left: int = 10
    min_share_left: float = 0.3

    def is_frequent(self, documents: Column, host_documents: Column) -> Column:
        exceeds_share = (documents >= self.min_documents) & (
            documents > self.max_share * host_documents
        )
        return (documents > self.max_documents) | exceeds_share

    def is_depleted(self, total_words: Column, removed_words: Column) -> Column:
        required_words = F.greatest(
            F.lit(self.min_words_left), self.min_share_left * total_words
        )
        return total_words - removed_words < required_words


def normalize_line(line: Column) -> Column:
    """Lowercase the line, replace each run of digits with ``0``, and collapse and trim whitespace."""
    masked = F.regexp_replace(F.lower(line), "[0-9]+", "0")
    return F.trim(F.regexp_replace(masked, f"{WHITESPACE_PATTERN}+", " "))


def remove_frequent_lines(
    documents: DataFrame, host: str = "source", limits: LineLimits = LineLimits()
) -> DataFrame:
    """Remove lines that occur in too many distinct documents of the same ``host``.

    Adds ``removed_lines`` (zero-based line numbers), ``n_removed_words``, ``depleted`` and
    ``clean_text``, overwriting existing columns with those names. Blank lines are never removed.
    Null hosts count as one host and duplicate rows as one document. A null text stays null and is
    not depleted. Texts and lines are evaluated in full, regardless of length.
    """
    key = F.struct("doc_id", F.xxhash64(host, F.isnull(host), "text").alias("digest"))
    keyed_docs = documents.select(
        key.alias("key"), F.xxhash64(host).alias("host"), "text"
    )
    with eager_shuffle_cleanup(documents.sparkSession):
        lines = snapshot(_explode_lines(keyed_docs))
        frequent_lines = snapshot(_find_frequent_lines(keyed_docs, lines.frame, limits))
        removals = snapshot(
            _plan_line_removals(lines.frame, frequent_lines.frame, limits),
            replaces=lines,
        )
        frequent_lines.release()

    with_removals = left_join_by_key(documents, key, removals.frame)
    return with_removals.withColumns(
        {
            "removed_lines": F.coalesce("removed_lines", F.array().cast("array<int>")),
            "n_removed_words": F.zeroifnull("n_removed_words"),
            "depleted": F.coalesce("depleted", F.lit(False)),
            "clean_text": F.coalesce(_remove_lines(F.col("removed_lines")), "text"),
        }
    )


def _explode_lines(keyed_docs: DataFrame) -> DataFrame:
    with_totals = keyed_docs.withColumn("total_words", word_count("text"))
    exploded = with_totals.select(
        "*", F.posexplode(F.split("text", "\n")).alias("number", "raw")
    )
    lines = exploded.withColumn("line", normalize_line(F.col("raw")))
    n_spaces = F.octet_length("line") - F.octet_length(F.replace("line", F.lit(" ")))
    n_words = F.when(F.col("line") == "", 0).otherwise(n_spaces + 1)
    return lines.withColumns({"line": F.xxhash64("line"), "words": n_words}).drop(
        "text", "raw"
    )


def _find_frequent_lines(
    keyed_docs: DataFrame, lines: DataFrame, limits: LineLimits
) -> DataFrame:
    host_counts = keyed_docs.groupBy("host").agg(
        F.count_distinct("key").alias("host_documents")
    )
    by_line = lines.filter("words > 0").groupBy("host", "line")
    line_counts = by_line.agg(F.count_distinct("key").alias("documents"))
    candidates = line_counts.filter(
        F.col("documents") >= min(limits.min_documents, limits.max_documents)
    )
    is_frequent = limits.is_frequent(F.col("documents"), F.col("host_documents"))
    return (
        skew_safe_join(candidates, host_counts, "host")
        .filter(is_frequent)
        .select("host", "line")
    )


def _plan_line_removals(
    lines: DataFrame, frequent_lines: DataFrame, limits: LineLimits
) -> DataFrame:
    matched_lines = skew_safe_join(lines, frequent_lines, ["host", "line"], "left_semi")
    removed = F.sort_array(F.collect_set(F.struct("number", "words")))
    removals = matched_lines.groupBy("key", "total_words").agg(removed.alias("removed"))
    removed_words = F.aggregate(
        "removed.words", F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    return removals.select(
        "key",
        F.col("removed.number").alias("removed_lines"),
        removed_words.alias("n_removed_words"),
        limits.is_depleted(F.col("total_words"), removed_words).alias("depleted"),
    )


def _remove_lines(line_numbers: Column) -> Column:
    """Return the text without the given lines, or null if ``line_numbers`` is null."""

    def rebuild_text(lines: Column) -> Column:
        remaining = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(F.transform(remaining, lambda i: lines[i]), "\n")

    return F.when(line_numbers.isNotNull(), let(F.split("text", "\n"), rebuild_text))
