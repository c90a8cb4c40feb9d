"""A multiple-instance quality classifier that learns passage weights from document labels.

Each text is a bag of passages. Tasks extract features for every passage; a gated-attention network
weights the passages and scores their weighted mean. Scoring is a single scan without a shuffle.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coterie.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    sorted_unique,
    span_hashes,
    string_bytes,
)
from coterie.llm.attention import GatedAttention, train
from coterie.llm.rows import bounded_sample, document_key, uniform, unused_column_name
from coterie.llm.text import null_to_empty, split_words, chunk_texts
from coterie.operators.joins import skew_safe_join
from coterie.scratch import snapshot

# Each ASCII byte has its own class; the remaining bytes share eight classes.
_BYTE_CLASS = np.concatenate([np.arange(128), 128 + np.arange(128) // 16])
_BYTE_CLASSES = 136
_WORD_BUCKETS = 128
_WORD_LENGTHS = 16
_NUM_FEATURES = _BYTE_CLASSES + _WORD_BUCKETS + _WORD_LENGTHS + 3
_HASH_BITS = np.uint64(36)


class QualityModel(NamedTuple):
    """A fitted classifier. It has a small, fixed size and is serialized with each task."""

    network: GatedAttention
    passage_words: int


def passage_features(
    texts: pa.Array, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one feature row per passage, and the number of passages in each text.

    Each text is split evenly into passages of at most ``passage_words`` words; a text without words
    is a single empty passage. The features are the relative frequencies of byte classes, hashed
    words and word lengths, the ratios of distinct words and trigrams, and the passage's length
    relative to ``passage_words``.
    """
    words = split_words(texts)
    passage_counts = np.maximum(1, -(-words.counts // passage_words))
    num_passages = int(passage_counts.sum())
    text_indices = lengths_to_parent_indices(words.counts)
    positions = np.arange(len(text_indices)) - words.offsets[text_indices]
    passage_ids = (
        lengths_to_offsets(passage_counts)[text_indices]
        + positions * passage_counts[text_indices] // words.counts[text_indices]
    )
    word_bytes, byte_offsets = string_bytes(words.strings)
    word_lengths = np.diff(byte_offsets)

    def compute_sqrt_frequencies(
        group_ids: np.ndarray, bins: np.ndarray, width: int
    ) -> np.ndarray:
        counts = np.bincount(
            group_ids * width + bins, minlength=num_passages * width
        ).reshape(num_passages, width)
        return np.sqrt(counts / np.maximum(1, counts.sum(axis=1, keepdims=True)))

    def compute_distinct_ratio(group_ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        packed_keys = (group_ids.astype(np.uint64) << _HASH_BITS) | (
            hashes >> (np.uint64(64) - _HASH_BITS)
        )
        distinct_counts = np.bincount(
            (sorted_unique(packed_keys) >> _HASH_BITS).astype(int),
            minlength=num_passages,
        )
        return (1 + distinct_counts) / (
            1 + np.bincount(group_ids, minlength=num_passages)
        )

    trigram_starts = np.flatnonzero(passage_ids[:-2] == passage_ids[2:])
    features = [
        compute_sqrt_frequencies(
            np.repeat(passage_ids, word_lengths), _BYTE_CLASS[word_bytes], _BYTE_CLASSES
        ),
        compute_sqrt_frequencies(
            passage_ids,
            (words.hashes % np.uint64(_WORD_BUCKETS)).astype(int),
            _WORD_BUCKETS,
        ),
        compute_sqrt_frequencies(
            passage_ids, np.minimum(word_lengths, _WORD_LENGTHS) - 1, _WORD_LENGTHS
        ),
        compute_distinct_ratio(passage_ids, words.hashes),
        compute_distinct_ratio(
            passage_ids[trigram_starts], span_hashes(words.hashes, trigram_starts, 3)
        ),
        np.sqrt(np.bincount(passage_ids, minlength=num_passages) / passage_words),
    ]
    return np.column_stack(features), passage_counts


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 6_000,
    max_bytes: int = 2**25,
    passage_words: int = 100,
    width: int = 24,
    steps: int = 800,
    seed: int = 0,
) -> QualityModel:
    """Fit a classifier on ``labels(doc_id, label)``, where 1 is good and 0 is bad, using text only.

    Training uses a hash-based sample of whole labeled texts: at most ``max_documents`` texts and
    ``max_bytes`` in total. Rows are deduplicated, conflicting labels are averaged, and null ids and
    labels are ignored. If there are no labeled texts, the model scores everything 0.5.
    """

    @F.arrow_udf("array<float>")
    def extract_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in chunk_texts(texts):
                features, passage_counts = passage_features(texts[chunk], passage_words)
                yield to_list_array(
                    lengths_to_offsets(passage_counts) * _NUM_FEATURES,
                    features.astype(np.float32).ravel(),
                )

    mean_labels = labels.groupBy("doc_id").agg(F.avg("label").alias("label")).dropna()
    size = F.octet_length(null_to_empty("text")).alias("size")
    document_sizes = documents.select("doc_id", document_key(), size)
    labeled = snapshot(
        skew_safe_join(document_sizes, mean_labels, "doc_id").drop("doc_id").distinct()
    )
    sampled_df = bounded_sample(labeled.frame, labeled.rows, max_documents, "key")
    cumulative_bytes = F.sum("size").over(Window.orderBy(uniform("key")))
    selected_df = sampled_df.filter(F.col("size") <= max_bytes).withColumn(
        "spent", cumulative_bytes
    )
    selected_df = F.broadcast(selected_df.filter(F.col("spent") <= max_bytes))
    texts = (
        documents.select(document_key(), "text")
        .join(selected_df, "key")
        .dropDuplicates(["key"])
    )
    bags = texts.select(
        uniform("key").alias("draw"),
        "label",
        extract_features("text").alias("features"),
    )
    sample = bags.toArrow().sort_by("draw")
    labeled.release()

    rng = np.random.default_rng(seed)
    network = GatedAttention.untrained(_NUM_FEATURES, width, rng)
    if len(sample):
        feature_lists = sample["features"].combine_chunks()
        features = feature_lists.flatten().to_numpy().reshape(-1, _NUM_FEATURES)
        passage_counts = feature_lists.value_lengths().to_numpy() // _NUM_FEATURES
        network = train(
            network, features, passage_counts, sample["label"].to_numpy(), steps, rng
        )
    return QualityModel(network, passage_words)


def predict_quality(model: QualityModel, text: Column | str = "text") -> Column:
    """Return ``struct(score, attention)``: the probability of label 1 and each passage's weight."""

    @F.arrow_udf("score double, attention array<double>")
    def apply_model(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in chunk_texts(texts):
                features, passage_counts = passage_features(
                    texts[chunk], model.passage_words
                )
                output = model.network.forward(features, passage_counts)
                columns = [
                    pa.array(output.score),
                    to_list_array(lengths_to_offsets(passage_counts), output.attention),
                ]
                yield pa.StructArray.from_arrays(columns, ["score", "attention"])

    # Mark as nondeterministic so Spark does not run the UDF for a filter and again for the output.
    return apply_model.asNondeterministic()(text)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, from 0 to 1, and ``attention``, the passage weights in document order.

    Every row is scored on its full text. Null and empty texts get the same score, as do duplicate
    rows. Existing ``score`` and ``attention`` columns are overwritten.
    """
    temp_column = unused_column_name(documents)
    fields = {field: F.col(temp_column)[field] for field in ("score", "attention")}
    return (
        documents.withColumn(temp_column, predict_quality(model))
        .withColumns(fields)
        .drop(temp_column)
    )
