"""Ranked lexical search: BM25 in exact integer arithmetic.

The index is partitioned by document, so a common term never produces one long posting list and no
postings are shuffled. Queries run in batches of bounded size. Each task splits its documents into
shards, searches them with :mod:`coterie.llm.posting_blocks`, and emits its top ``k`` rows per
query. Terms come from :mod:`coterie.llm.terms` and are identified by their 64-bit hashes.

In isolation, a task could prune only against its local top ``k``, so a large index is first
searched on nested *pilot* samples. A sample's k-th best score is a lower bound on that of the full
index, and every task in the next search uses it as its initial threshold. Only about ``16 k``
documents reach that threshold regardless of corpus size, so more blocks are pruned as the corpus
grows and the number of emitted rows does not increase.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coterie.functions.columns import total
from coterie.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    chunk_slices,
)
from coterie.llm.posting_blocks import QueryBatch, Shard, TopKCollector
from coterie.llm.terms import hash_distinct_values, split_terms
from coterie.llm.text import chunk_batches
from coterie.operators.joins import skew_safe_join
from coterie.operators.ordering import sort_into_slices, with_exclusive_cumsum
from coterie.scratch import materialize, new_scratch_path, snapshot, temporary_tables
from coterie.sources.journal import Journal

VECTOR_SCHEMA = "id long, n_terms long, terms array<long>, counts array<int>"

_RESULT_SCHEMA = "query_id long, rank int, doc_id long, score long"
# Shard memory is measured in cells: one per (document, query term) pair, several per posting read.
_SHARD_CELLS = 2**25
_POSTING_CELLS = 4
_LEAST_DOCUMENT_CELLS = 2**12
_PILOT_SAMPLE_FACTOR = 16


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters, with ``k1`` in tenths and ``b`` in percent.

    Given ``N`` documents with ``L`` terms in total, a term with document frequency ``df`` has IDF
    weight ``floor(1000 ln((2N + 2) / (2 df + 1)))``. It adds its weight times
    ``10**9 tf div (1000 tf + k1_tenths m)`` to the score of a document of length ``n`` in which it
    occurs ``tf`` times, where ``m = 100 - b_percent + b_percent n N div L``.
    """

    k1_tenths: int = 12
    b_percent: int = 75

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(f"{self} is out of range")


class LexicalIndex(NamedTuple):
    """Materialized ``vectors(id, n_terms, terms, counts)``, ``weights(term, weight)`` and totals."""

    vectors: DataFrame
    weights: DataFrame
    document_count: int
    term_count: int


def index_documents(documents: DataFrame) -> LexicalIndex:
    """Build a query-independent index from the term counts of each ``text``, without truncation.

    Each row is one document, including duplicates. Rows with no terms or a null ``doc_id`` are
    skipped, and other columns are ignored.
    """
    vectors = snapshot(document_vectors(documents), terms=total("n_terms"))
    weights = term_weights(document_frequencies(vectors.frame), vectors.rows)
    return LexicalIndex(vectors.frame, weights, vectors.rows, vectors.metrics["terms"])


def document_vectors(documents: DataFrame) -> DataFrame:
    """Compute the term frequency ``vectors`` of a :class:`LexicalIndex`."""
    texts = documents.selectExpr("CAST(doc_id AS BIGINT) AS id", "text").where(
        "id IS NOT NULL"
    )
    return texts.mapInArrow(_term_vectors, VECTOR_SCHEMA)


def document_frequencies(vectors: DataFrame) -> DataFrame:
    """Return ``(term, count)`` with the number of documents that contain each term."""
    return vectors.select(F.explode("terms").alias("term")).groupBy("term").count()


def term_weights(frequencies: DataFrame, document_count: int) -> DataFrame:
    """The stored ``weights`` of a :class:`LexicalIndex`, from :func:`document_frequencies`."""
    weight = F.floor(
        1000.0 * F.ln((2.0 * document_count + 2) / (2 * F.col("count") + 1))
    )
    return materialize(frequencies.select("term", weight.alias("weight")))


def rank_documents(
    index: LexicalIndex,
    queries: DataFrame,
    k: int = 10,
    scoring: Bm25 = Bm25(),
    block_size: int = 8,
    batch_terms: int = 8_192,
    pilot_documents: int = 8_192,
) -> DataFrame:
    """Return the top ``k`` ``(query_id, rank, doc_id, score)`` rows per query.

    ``queries`` has columns ``(query_id, text)``. The result is exact. Ranks start at 1, ties are
    broken by ascending id, and only positive scores are returned, so a null or empty text matches
    nothing. Rows with the same integer id, including null, form one query with deduplicated terms.

    The index is scanned once per ``batch_terms`` query terms; a longer query is never split. Blocks
    have about ``block_size`` documents, and the smallest pilot sample has at least about
    ``pilot_documents``. These three parameters do not affect the result.
    """
    if min(k, block_size, batch_terms, pilot_documents) < 1:
        raise ValueError(
            "k, block_size, batch_terms and pilot_documents must be positive"
        )
    results = Journal(
        queries.sparkSession, new_scratch_path(queries.sparkSession, "ranking")
    )
    with temporary_tables():
        weighted_df = _weighted_queries(index, queries)
        offsets_df = with_exclusive_cumsum(
            sort_into_slices(weighted_df, "id"), "before", F.size("terms")
        )
        batched_df = offsets_df.selectExpr(
            "id", "terms", f"before DIV {batch_terms} AS batch"
        )
        batches = snapshot(batched_df, count=F.zeroifnull(F.max("batch") + 1))
        pilots = _build_pilot_indexes(index, pilot_documents) if batches.rows else []
        for batch_id in range(batches.metrics["count"]):
            if query_table := batches.frame.where(F.col("batch") == batch_id).toArrow():
                query_ids, terms = (
                    query_table[name].combine_chunks() for name in ("id", "terms")
                )
                batch = _build_query_batch(terms)
                for pilot in pilots:
                    pilot_hits = _search(
                        pilot, query_ids, batch, k, scoring, block_size
                    )
                    batch = _with_score_thresholds(
                        batch, query_ids, pilot_hits.where(F.col("rank") == k)
                    )
                results.write(
                    batch_id, _search(index, query_ids, batch, k, scoring, block_size)
                )
    schema = StructType.fromDDL(_RESULT_SCHEMA)
    return results.read(schema=schema).select(*schema.names)


def _term_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches):
        terms = split_terms(batch["text"])
        hashes, term_ids = hash_distinct_values(terms.values, xxhash.xxh3_64_intdigest)
        postings, counts = np.unique(
            lengths_to_parent_indices(terms.counts) << 32 | term_ids, return_counts=True
        )
        offsets = np.searchsorted(postings >> 32, np.arange(len(batch) + 1))
        columns = {
            "id": batch["id"],
            "n_terms": terms.counts,
            "terms": to_list_array(offsets, hashes[postings & 0xFFFFFFFF]),
            "counts": to_list_array(offsets, counts.astype(np.int32)),
        }
        yield pa.record_batch(columns).filter(terms.counts > 0)


def _weighted_queries(index: LexicalIndex, queries: DataFrame) -> DataFrame:
    """Return ``(id, terms)`` with each query's distinct ``(term, weight)`` pairs of weight > 0."""
    texts = queries.selectExpr("CAST(query_id AS BIGINT) AS id", "text")
    query_terms = texts.mapInArrow(_term_vectors, VECTOR_SCHEMA).selectExpr(
        "id", "explode(terms) AS term"
    )
    matched_terms = skew_safe_join(
        query_terms, index.weights.where("weight > 0"), "term"
    )
    return materialize(
        matched_terms.groupBy("id").agg(F.expr("collect_set((term, weight)) AS terms"))
    )


def _build_query_batch(terms: pa.ListArray) -> QueryBatch:
    hashes, weights = (field.to_numpy() for field in terms.flatten().flatten())
    vocabulary, term_ids = np.unique(
        np.stack([-weights, hashes], 1), axis=0, return_inverse=True
    )
    term_ids_by_query = np.split(
        term_ids.ravel(), lengths_to_offsets(terms.value_lengths().to_numpy())[1:-1]
    )
    return QueryBatch(
        vocabulary[:, 1], -vocabulary[:, 0], [np.sort(ids) for ids in term_ids_by_query]
    )


def _build_pilot_indexes(index: LexicalIndex, min_documents: int) -> list[LexicalIndex]:
    """Materialize nested samples, smallest first, that score documents as the full index does."""
    pilots = []
    vectors = index.vectors
    expected_size = index.document_count
    while (expected_size := expected_size // _PILOT_SAMPLE_FACTOR) >= min_documents:
        bucket = F.pmod(F.xxhash64("id", F.lit(len(pilots))), _PILOT_SAMPLE_FACTOR)
        vectors = materialize(vectors.where(bucket == 0))
        pilots.append(index._replace(vectors=vectors))
    return pilots[::-1]


def _with_score_thresholds(
    batch: QueryBatch, query_ids: pa.Array, kth_hits: DataFrame
) -> QueryBatch:
    """Raise the thresholds to the scores in ``kth_hits``, which has at most one row per query."""
    scores = dict(kth_hits.select("query_id", "score").collect())
    thresholds = [scores.get(query_id, 0) for query_id in query_ids.to_pylist()]
    return batch._replace(floors=np.maximum(batch.floors, thresholds))


def _search(
    index: LexicalIndex,
    query_ids: pa.Array,
    batch: QueryBatch,
    k: int,
    scoring: Bm25,
    block_size: int,
) -> DataFrame:
    def search_partition(vectors: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        collector = TopKCollector(batch, k, block_size)
        for shard in _build_shards(vectors, batch):
            collector.search(shard)
        columns = {
            "query_id": query_ids.take(
                lengths_to_parent_indices([len(ids) for ids in collector.ids])
            ),
            "doc_id": np.concatenate(collector.ids),
            "score": np.concatenate(collector.scores),
        }
        yield pa.record_batch(columns)

    scaled_length = (
        f"{scoring.b_percent * index.document_count}BD * n_terms DIV {index.term_count}"
    )
    damping = f"{scoring.k1_tenths} * ({100 - scoring.b_percent} + {scaled_length}) AS damping"
    vectors = index.vectors.selectExpr("id", "terms", "counts", damping)
    candidates = vectors.mapInArrow(
        search_partition, "query_id long, doc_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "doc_id", "score").where(
        F.col("rank") <= k
    )


def _build_shards(
    vectors: Iterator[pa.RecordBatch], batch: QueryBatch
) -> Iterator[Shard]:
    """Split documents into shards of bounded size, with impact scores for the batch's terms."""
    vocabulary = pd.Index(batch.hashes)
    document_cells = max(len(vocabulary), len(batch.terms), _LEAST_DOCUMENT_CELLS)
    for rows in vectors:
        lengths = rows["terms"].value_lengths().to_numpy()
        for chunk in chunk_slices(
            document_cells + _POSTING_CELLS * lengths, _SHARD_CELLS
        ):
            term_ids = vocabulary.get_indexer(rows["terms"][chunk].flatten().to_numpy())
            matched = np.flatnonzero(term_ids >= 0)
            doc_indices = lengths_to_parent_indices(lengths[chunk])[matched]
            counts = (
                rows["counts"][chunk].flatten().to_numpy()[matched].astype(np.int64)
            )
            impacts = (
                10**9
                * counts
                // (1000 * counts + rows["damping"][chunk].to_numpy()[doc_indices])
            )
            yield Shard(
                rows["id"][chunk].to_numpy(),
                term_ids[matched],
                doc_indices,
                impacts,
                batch.weights,
            )
