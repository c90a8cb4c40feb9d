"""Importance resampling: select the documents most similar to a target corpus.

Both corpora are modelled as bags of hashed word n-grams (Xie, Santurkar, Ma and Liang, "Data
selection for language models via importance resampling", 2023). The log ratio of the two models is
one small array, so computing a document's weight is a lookup during a scan. Adding Gumbel noise to
the log weights and taking the top scores samples without replacement (the Gumbel top-k trick).

Weights and scores are integers in thousandths of a nat. For tokenization, see
:mod:`coterie.llm.terms`.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coterie.llm.arrays import lengths_to_offsets, concat_ranges
from coterie.llm.radix_sort import radix_ranks
from coterie.llm.rows import unused_column_name
from coterie.llm.terms import Terms, hash_distinct_values, split_terms
from coterie.llm.text import chunk_batches, chunk_texts
from coterie.scratch import snapshot

_MAX_BUCKETS = 2**22
_WEIGHT_COLUMNS = ("n_words", "n_features", "weight")


@dataclass(frozen=True)
class HashedNgramFeatures:
    """Space-joined n-grams of 1 to ``max_words`` words, hashed into ``buckets`` with CRC-32."""

    max_words: int = 2
    buckets: int = 10_000

    def __post_init__(self) -> None:
        if self.max_words < 1 or not 0 < self.buckets <= _MAX_BUCKETS:
            raise ValueError(
                f"{self} needs a positive max_words and 1 to {_MAX_BUCKETS} buckets"
            )

    def of(self, terms: Terms) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram size, yield the bucket of every n-gram and the n-gram count per text."""
        text_offsets = lengths_to_offsets(terms.counts)[:-1]
        for n in range(1, self.max_words + 1):
            ngrams = terms.values
            counts = np.maximum(terms.counts - (n - 1), 0)
            if n > 1:
                starts = concat_ranges(text_offsets, counts)
                words = (terms.values.take(starts + i) for i in range(n))
                ngrams = pc.binary_join_element_wise(*words, b" ")
            hashes, indices = hash_distinct_values(ngrams, zlib.crc32)
            yield (hashes % self.buckets)[indices], counts


class ImportanceModel(NamedTuple):
    """Per-bucket log-likelihood ratios (``gains``) of the target corpus to the raw corpus."""

    features: HashedNgramFeatures
    gains: np.ndarray


def bucket_counts(texts: DataFrame, features: HashedNgramFeatures) -> np.ndarray:
    """Count the features of the ``text`` column per bucket, pre-aggregating within each task."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(features.buckets, np.int64)
        for batch in chunk_batches(batches):
            for buckets, _ in features.of(split_terms(batch["text"])):
                counts += np.bincount(buckets, minlength=features.buckets)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "bucket long, n long"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(features.buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts


def fit_importance(
    raw: DataFrame, target: DataFrame, features: HashedNgramFeatures
) -> ImportanceModel:
    """Fit a model on the ``text`` of both corpora with add-one smoothing. Either may be empty."""
    raw_counts, target_counts = (
        bucket_counts(texts, features) + 1 for texts in (raw, target)
    )
    ratios = (target_counts * float(raw_counts.sum())) / (
        raw_counts * float(target_counts.sum())
    )
    return ImportanceModel(features, np.floor(1000 * np.log(ratios)).astype(np.int64))


def add_importance_weights(documents: DataFrame, model: ImportanceModel) -> DataFrame:
    """Add ``n_words``, ``n_features`` and ``weight``, the features' mean log ratio, rounded down.

    All three are 0 if the text is null or has no words. Existing columns with these names are
    overwritten. Texts are never truncated, so memory use is proportional to text length.
    """
    features, log_ratios = model

    @F.arrow_udf(", ".join(f"{name} long" for name in _WEIGHT_COLUMNS))
    def compute_weights(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in chunk_texts(texts):
                terms = split_terms(texts[chunk])
                total = 0
                n_features = 0
                for buckets, counts in features.of(terms):
                    total += np.diff(
                        lengths_to_offsets(log_ratios[buckets])[
                            lengths_to_offsets(counts)
                        ]
                    )
                    n_features += counts
                columns = [terms.counts, n_features, total // np.maximum(n_features, 1)]
                yield pa.StructArray.from_arrays(columns, _WEIGHT_COLUMNS)

    temp_col = unused_column_name(documents)
    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on the result.
    weighted_df = documents.withColumn(
        temp_col, compute_weights.asNondeterministic()("text")
    )
    return weighted_df.withColumns(
        {field: F.col(temp_col)[field] for field in _WEIGHT_COLUMNS}
    ).drop(temp_col)


def gumbel_noise(seed: int) -> Column:
    """Derive standard Gumbel noise from the first 32 bits of the SHA-256 of ``<seed>:<doc_id>``."""
    digest = F.sha2(
        F.concat_ws(":", F.lit(str(seed)), F.col("doc_id").cast("string")), 256
    )
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(
        2**32
    )
    return F.floor(-1000.0 * F.ln(-F.ln(uniform)))


def resample(
    weighted_df: DataFrame, percent: int, min_words: int = 20, seed: int = 0
) -> DataFrame:
    """Add or overwrite ``score`` and ``rank`` on the output of :func:`add_importance_weights`.

    Samples ``percent`` percent of the rows with at least ``min_words`` words, rounded down. Sampled
    rows are ranked from 1 by descending score, and all others get a null rank. Ties are broken by
    ascending id, nulls last. Duplicate rows have equal scores and get consecutive ranks. All
    columns are materialized once, so drop ``text`` first unless it is needed.
    """
    if not 0 <= percent <= 100:
        raise ValueError(f"percent must be from 0 to 100, got {percent}")
    row_id = unused_column_name(weighted_df)
    is_eligible = F.col("n_words") >= min_words
    score = F.zeroifnull("weight") + gumbel_noise(seed)
    indexed_df = weighted_df.withColumns(
        {"score": score, row_id: F.monotonically_increasing_id()}
    )
    scored = snapshot(indexed_df.drop("rank"), eligible=F.count_if(is_eligible))
    sort_keys = [-F.col("score"), F.isnull("doc_id"), F.zeroifnull("doc_id")]
    ranks = radix_ranks(scored.frame.filter(is_eligible), row_id, sort_keys)
    sampled_df = ranks.filter(
        F.col("rank") <= percent * scored.metrics["eligible"] // 100
    )
    return scored.frame.join(sampled_df, row_id, "left").drop(row_id)
