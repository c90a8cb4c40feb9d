"""Removal of passages that occur more than once in a corpus, with sharded Aho-Corasick automata.

The repeated passages of a large corpus do not fit in a single automaton, and scanning every
document against every shard would take quadratic time, so text is partitioned by content. Each
window of words has an *anchor* (a minimizer): the minimum hash of its shorter n-grams, which is the
same for identical windows at any position. A *segment* is a run of windows with the same anchor.
All documents are streamed and split into segments, and each segment is routed to the one shard that
holds its anchor's passages. Segments whose anchor occurs only once cannot match and are filtered
out before routing; identical segments are deduplicated and routed once.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coterie.llm.arrays import (
    lengths_to_parent_indices,
    concat_ranges,
    run_start_mask,
    span_hashes,
)
from coterie.llm.passage_automata import locate_repeats
from coterie.llm.rows import left_join_by_key, document_key
from coterie.llm.text import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    chunk_batches,
    let,
    split_words,
    words,
)
from coterie.operators.joins import skew_safe_join, repartition_and_group
from coterie.scratch import eager_shuffle_cleanup, snapshot

SHARD_WORDS = 250_000

_SEGMENT_WINDOWS = 64
# Shards are hash-partitioned across tasks, so the load is balanced only with many shards per task.
_SHARDS_PER_TASK = 16
_SPANS_TYPE = "array<struct<start: int, stop: int>>"


def remove_repeated_passages(
    documents: DataFrame, window_words: int = 50, shard_words: int = SHARD_WORDS
) -> DataFrame:
    """Remove every word covered by a window of ``window_words`` words that occurs more than once.

    All occurrences are removed, including repeats within one document. Adds ``spans`` (the sorted
    ``[start, stop)`` word ranges removed), ``n_removed`` and ``clean_text``, in which each
    remaining word keeps its trailing whitespace. Texts without repeats, including null and short
    ones, are unchanged. Duplicate rows count as repeats. A task processes about ``shard_words``
    words at a time; this setting does not affect results.
    """
    if window_words < 2:
        raise ValueError(f"a window has at least two words, got {window_words}")
    texts = documents.select(document_key(), "text")
    with eager_shuffle_cleanup(documents.sparkSession):
        segment_index = snapshot(_index_segments(texts, window_words))
        candidates = snapshot(
            _find_candidate_segments(segment_index.frame), replaces=segment_index
        )
        segments = snapshot(
            _extract_segment_text(texts, candidates.frame), replaces=candidates
        )
        hot_anchors = snapshot(_find_hot_anchors(segments.frame, shard_words))
        routed = _assign_routing_keys(segments.frame, hot_anchors.frame, window_words)
        deduped = routed.groupBy("route", "length", "text").agg(
            F.count("*").alias("copies")
        )
        deduped = snapshot(deduped, words=F.sum("length"))
        n_shards = 1 + (deduped.metrics["words"] or 0) // shard_words
        matches = snapshot(
            _find_segment_matches(deduped.frame, n_shards, window_words),
            replaces=deduped,
        )
        spans = snapshot(_document_spans(routed, matches.frame), replaces=matches)
    segments.release()
    hot_anchors.release()

    return left_join_by_key(documents, document_key(), spans.frame).withColumns(
        {
            "spans": F.coalesce("spans", F.array().cast(_SPANS_TYPE)),
            "n_removed": F.zeroifnull("n_removed"),
            "clean_text": F.coalesce(_remove_spans(F.col("spans")), "text"),
        }
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        shift = min(covered, width - covered)
        values = np.minimum(values[:-shift], values[shift:])
        covered += shift
    return values


def _index_segments(texts: DataFrame, window_words: int) -> DataFrame:
    """Return each segment's position, anchor and count of new anchor occurrences (``uses``)."""
    ngram_words = (window_words + 2) // 3
    ngrams_per_window = window_words - ngram_words + 1

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches):
            tokens = split_words(batch["text"])
            counts = np.maximum(tokens.counts - window_words + 1, 0)
            windows = concat_ranges(tokens.offsets[:-1], counts)
            text_indices = lengths_to_parent_indices(counts)
            positions = windows - tokens.offsets[text_indices]
            ngram_starts = np.arange(len(tokens.hashes) - ngram_words + 1)
            ngram_hashes = span_hashes(tokens.hashes, ngram_starts, ngram_words).view(
                np.int64
            )
            anchors = _sliding_minimum(ngram_hashes, ngrams_per_window)[windows]

            is_start = run_start_mask(anchors) | (positions == 0)
            offset_in_run = (
                np.arange(len(is_start))
                - np.flatnonzero(is_start)[np.cumsum(is_start) - 1]
            )
            is_start = offset_in_run % _SEGMENT_WINDOWS == 0
            segment_starts = np.flatnonzero(is_start)
            is_new_occurrence = is_start | (
                ngram_hashes[windows + ngrams_per_window - 1] == anchors
            )
            columns = {
                "key": batch["key"].take(text_indices[segment_starts]),
                "start": positions[segment_starts].astype(np.int32),
                "length": (
                    np.diff(segment_starts, append=len(windows)) + window_words - 1
                ).astype(np.int32),
                "anchor": anchors[segment_starts],
                "uses": np.add.reduceat(
                    is_new_occurrence, segment_starts, dtype=np.int32
                ),
            }
            yield pa.record_batch(columns)

    fields = "start int, length int, anchor long, uses int"
    return texts.mapInArrow(
        index_batches, f"{texts.select('key').schema.toDDL()}, {fields}"
    )


def _find_candidate_segments(segment_index: DataFrame) -> DataFrame:
    """Collect each document's segments whose anchor occurs more than once in the corpus."""
    repeated_anchors = (
        segment_index.groupBy("anchor")
        .agg(F.sum("uses").alias("uses"))
        .filter("uses > 1")
    )
    candidates = skew_safe_join(
        segment_index, repeated_anchors.select("anchor"), "anchor", "left_semi"
    )
    locations = F.collect_set(F.struct("start", "length", "anchor"))
    return candidates.groupBy("key").agg(F.sort_array(locations).alias("places"))


def _join_word_slice(
    word_array: Column | str, start: Column, length: Column | int
) -> Column:
    return F.concat_ws(" ", F.slice(word_array, start + 1, length))


def _extract_segment_text(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    tokenized = skew_safe_join(texts, candidates, "key").select(
        "key", "places", words("text").alias("words")
    )
    exploded = tokenized.select("key", "words", F.inline("places"))
    text = _join_word_slice("words", F.col("start"), F.col("length"))
    return exploded.withColumn("text", text).drop("words")


def _find_hot_anchors(segments: DataFrame, shard_words: int) -> DataFrame:
    """Find anchors with too many distinct segments for one shard, such as common phrases."""
    deduped = segments.select("anchor", "length", F.xxhash64("text")).distinct()
    load = deduped.groupBy("anchor").agg(F.sum("length").alias("load"))
    return load.filter(F.col("load") > shard_words / 4)


def _assign_routing_keys(
    segments: DataFrame, hot_anchors: DataFrame, window_words: int
) -> DataFrame:
    """Add a ``route`` key: the anchor, or for hot anchors a hash of each individual window."""
    regular = skew_safe_join(
        segments, hot_anchors, "anchor", "left_anti"
    ).withColumnRenamed("anchor", "route")
    hot = skew_safe_join(segments, hot_anchors, "anchor", "left_semi").withColumn(
        "words", words("text")
    )
    exploded = hot.withColumn(
        "shift", F.explode(F.sequence(F.lit(0), F.col("length") - window_words))
    )
    windows = exploded.select(
        "key",
        (F.col("start") + F.col("shift")).alias("start"),
        F.lit(window_words).alias("length"),
        _join_word_slice("words", F.col("shift"), window_words).alias("text"),
    )
    return regular.unionByName(windows.withColumn("route", F.xxhash64("text")))


def _find_segment_matches(
    segments: DataFrame, n_shards: int, window_words: int
) -> DataFrame:
    """Find the repeated passages ``[first, stop)`` in each distinct segment ``(route, digest)``."""

    def search_shard(shard: pa.Table) -> pa.Table:
        tokens = split_words(shard["text"].combine_chunks())
        text_indices, start, stop = locate_repeats(
            tokens, shard["copies"].to_numpy(), window_words
        )
        text_indices, start, stop = _merge_ranges(
            text_indices, start, stop, 1 + int(tokens.counts.max())
        )
        matches = shard.select(["route", "digest"]).take(text_indices)
        matches = matches.append_column("first", pa.array(start, pa.int32()))
        return matches.append_column("stop", pa.array(stop, pa.int32()))

    n_partitions = int(segments.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shard = F.pmod(
        F.xxhash64("route"), F.lit(max(n_shards, _SHARDS_PER_TASK * n_partitions))
    )
    sharded = segments.withColumns({"digest": F.xxhash64("text"), "shard": shard})
    schema = "route long, digest long, first int, stop int"
    return repartition_and_group(sharded, "shard").applyInArrow(search_shard, schema)


def _merge_ranges(
    text_indices: np.ndarray, start: np.ndarray, stop: np.ndarray, stride: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges per text. Every ``stop`` must be below ``stride``."""
    starts = np.sort(text_indices * stride + start)
    stops = np.sort(text_indices * stride + stop)
    gaps = np.flatnonzero(starts[1:] > stops[:-1])
    starts = np.append(starts[:1], starts[gaps + 1])
    stops = np.append(stops[gaps], stops[-1:])
    return starts // stride, starts % stride, stops % stride


def _document_spans(routed: DataFrame, matches: DataFrame) -> DataFrame:
    locations = routed.select(
        "key", "start", "route", F.xxhash64("text").alias("digest")
    )
    ranges = skew_safe_join(locations, matches, ["route", "digest"]).selectExpr(
        "key", "start + first AS start", "start + stop AS stop"
    )
    # Deduplicate first so that a window partition never holds more than one text's ranges.
    window_spec = Window.partitionBy("key").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = ranges.distinct().withColumn("apart", F.col("start") > prev_max_stop)
    with_span_ids = flagged.withColumn("span", F.count_if("apart").over(window_spec))
    spans = with_span_ids.groupBy("key", "span").agg(
        F.min("start").alias("start"), F.max("stop").alias("stop")
    )
    return spans.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans"),
        F.sum(F.col("stop") - F.col("start")).alias("n_removed"),
    )


def _remove_spans(spans: Column) -> Column:
    """Return ``text`` without the words in ``spans``, or null if ``spans`` is null."""

    def rebuild_text(tokens: Column) -> Column:
        starts = F.array_prepend(spans["stop"], 0)
        stops = F.array_append(spans["start"], F.size(tokens))
        gaps = F.zip_with(
            starts, stops, lambda a, b: F.when(a < b, F.sequence(a, b - 1))
        )
        remaining = F.transform(
            F.flatten(F.array_compact(gaps)), lambda index: tokens[index]
        )
        return F.concat_ws("", remaining)

    return F.when(
        spans.isNotNull(),
        let(words("text", f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), rebuild_text),
    )
