"""Per-document text quality signals as Spark expressions. All counts are 0 for null text."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from coterie.llm.text import WORD_PATTERN, let, null_to_empty, words

SYMBOL_PATTERN = "[#*$%&|<>]"

Combine = Callable[[Column, Column], Column]


def _zip_shifted(values: Column, shift: int, combine: Combine) -> Column:
    """Combine each element with the element ``shift`` positions after it."""
    num_pairs = F.greatest(F.size(values) - shift, F.lit(0))
    return F.zip_with(
        F.slice(values, 1, num_pairs), F.slice(values, 1 + shift, num_pairs), combine
    )


def _combine_windows(values: Column, window_size: int, combine: Combine) -> Column:
    """Reduce each sliding window to one value by doubling. Equal windows give equal values."""
    current_size = 1
    while current_size < window_size:
        shift = min(current_size, window_size - current_size)
        values = let(values, partial(_zip_shifted, shift=shift, combine=combine))
        current_size += shift
    return values


def _count_duplicates(values: Column) -> Column:
    """Count the elements that duplicate an earlier element."""
    return F.size(values) - F.size(F.array_distinct(values))


def count_repeated_words(word_array: Column, ngram_size: int) -> Column:
    """Count the words covered by an n-gram that occurs more than once in the text.

    A hash check skips the common case of texts with no repeats; the rest are compared exactly.
    """
    hashes = _combine_windows(
        word_array, ngram_size, lambda left, right: F.xxhash64(left, right)
    )
    ngrams = _combine_windows(
        word_array, ngram_size, lambda left, right: F.concat_ws(" ", left, right)
    )
    indexed_ngrams = F.transform(
        ngrams, lambda ngram, pos: F.struct(ngram.alias("text"), pos.alias("at"))
    )

    def positions_if_equal(left: Column, right: Column) -> Column:
        return F.when(left["text"] == right["text"], F.array(left["at"], right["at"]))

    def count_newly_covered(start: Column, next_start: Column) -> Column:
        return F.least(next_start - start, F.lit(ngram_size))

    duplicate_pairs = let(
        F.sort_array(indexed_ngrams),
        partial(_zip_shifted, shift=1, combine=positions_if_equal),
    )
    duplicate_starts = F.sort_array(F.flatten(F.array_compact(duplicate_pairs)))

    def count_covered(positions: Column) -> Column:
        initial_count = F.when(F.size(positions) > 0, ngram_size).otherwise(0)
        return F.aggregate(
            _zip_shifted(positions, 1, count_newly_covered),
            initial_count,
            lambda acc, x: acc + x,
        )

    return F.when(
        let(hashes, _count_duplicates) > 0, let(duplicate_starts, count_covered)
    ).otherwise(0)


def text_statistics(text: Column | str = "text", ngram_size: int = 8) -> Column:
    """Return a struct of five counts computed over the full text.

    * ``n_words``: words.
    * ``word_chars``: code points within words.
    * ``n_symbols``: characters matching ``SYMBOL_PATTERN``.
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    * ``n_repeat_words``: words in repeated n-grams; see :func:`count_repeated_words`.
    """
    text = null_to_empty(text)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_stats(word_array: Column) -> Column:
        columns = {
            "n_words": F.size(word_array),
            "word_chars": F.length(F.concat_ws("", word_array)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": let(lines, _count_duplicates),
            "n_repeat_words": count_repeated_words(word_array, ngram_size),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in columns.items())
        )

    return let(words(text), build_stats)
