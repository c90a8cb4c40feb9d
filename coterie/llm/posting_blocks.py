"""Exact top-k search in one shard of documents, over geometrically blocked posting lists.

A posting list is clustered into blocks of similar documents, and each block is summarized by the
coordinate-wise maximum of their vectors (Bruch, Nardini, Rulli and Venturini, "Efficient inverted
indexes for approximate retrieval over learned sparse representations", 2024). Here neither lists
nor summaries are pruned, so the dot product of a query and a summary is a true upper bound, and a
block is skipped only if that bound is below the query's k-th best score.

Term ids are assigned rarest first, and lists are traversed in that order. A document is therefore
scored or ruled out in the list of its rarest query term, where the bound needs only the query's
remaining terms. A summary keeps every coordinate that this bound can use.
"""

from typing import NamedTuple

import numpy as np

from coterie.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    run_start_mask,
    sorted_unique,
)

_SKETCH_SIZE = 32


class QueryBatch(NamedTuple):
    """A batch of queries over a shared vocabulary.

    Attributes:
        hashes: The hash of each term, by descending weight. A term's index here is its id.
        weights: The weight of each term.
        terms: The term ids of each query, in ascending order.
        floors: The minimum score threshold, per query or for all queries. Must be positive.
    """

    hashes: np.ndarray
    weights: np.ndarray
    terms: list[np.ndarray]
    floors: np.ndarray | int = 1


class BlockedPostingList(NamedTuple):
    """A term's postings ordered by block, with one column of ``summaries`` per block."""

    postings: np.ndarray
    sizes: np.ndarray
    coordinates: np.ndarray
    summaries: np.ndarray

    def reaching(
        self, min_score: int, terms: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Return the postings of blocks whose upper bound for ``terms`` is at least ``min_score``."""
        upper_bounds = (
            weights @ self.summaries[np.searchsorted(self.coordinates, terms)]
        )
        return self.postings[np.repeat(upper_bounds >= min_score, self.sizes)]


class Shard:
    """Vectors for the documents ``ids``, built from one ``(term, document, impact)`` per posting."""

    def __init__(
        self,
        ids: np.ndarray,
        terms: np.ndarray,
        documents: np.ndarray,
        impacts: np.ndarray,
        weights: np.ndarray,
    ):
        self.ids = ids
        self.impacts = np.zeros((len(weights), len(ids)), np.int32)
        self.impacts[terms, documents] = impacts
        # Estimate document similarity from count sketches of the weighted vectors.
        signed_buckets = np.random.default_rng(0).integers(
            2 * _SKETCH_SIZE, size=len(weights)
        )
        signed_impacts = (
            np.where(signed_buckets % 2, weights, -weights)[terms] * impacts
        )
        flat_indices = documents * _SKETCH_SIZE + (signed_buckets // 2)[terms]
        sketches = np.bincount(
            flat_indices, signed_impacts, len(ids) * _SKETCH_SIZE
        ).reshape(len(ids), -1)
        norms = np.linalg.norm(sketches, axis=1, keepdims=True)
        self._sketches = (sketches / np.maximum(norms, 1)).astype(np.float32)

    def blocked_list(
        self, term: int, coordinates: np.ndarray, block_size: int
    ) -> BlockedPostingList:
        """Cluster a posting list around every ``block_size``-th document and summarize each block."""
        postings = np.flatnonzero(self.impacts[term])
        sketches = self._sketches[postings]
        blocks = (sketches @ sketches[::block_size].T).argmax(axis=1)
        order = np.argsort(blocks)
        postings = postings[order]
        block_starts = np.flatnonzero(run_start_mask(blocks[order]))
        vectors = self.impacts[coordinates[:, None], postings]
        summaries = np.maximum.reduceat(vectors, block_starts, axis=1)
        return BlockedPostingList(
            postings,
            np.diff(block_starts, append=len(postings)),
            coordinates,
            summaries,
        )


class TopKCollector:
    """Collects each query's top ``k`` documents across the shards searched so far.

    Attributes:
        ids, scores: One array per query, by descending score. Ties are broken by ascending id.
        scored: The number of query-document pairs scored.
    """

    def __init__(self, batch: QueryBatch, k: int, block_size: int):
        self._batch = batch
        self._k = k
        self._block_size = block_size
        self.ids = [np.zeros(0, np.int64)] * len(batch.terms)
        self.scores = list(self.ids)
        self.scored = 0
        self._floors = np.full(len(batch.terms), batch.floors, np.int64)

        self._used = np.concatenate(batch.terms)
        lengths = np.array([len(terms) for terms in batch.terms])
        self._users = lengths_to_parent_indices(lengths)
        self._ends = np.repeat(lengths_to_offsets(lengths)[1:], lengths)
        self._uses = np.split(
            np.argsort(self._used), np.cumsum(np.bincount(self._used))[:-1]
        )

    def search(self, shard: Shard) -> None:
        """Search a shard and merge its matches into the top-k results."""
        weights = self._batch.weights
        # Treat the whole shard as the coarsest block, and skip lists that its upper bound rules out.
        max_scores = weights * shard.impacts.max(axis=1)
        prefix_sums = lengths_to_offsets(max_scores[self._used])
        upper_bounds = prefix_sums[self._ends] - prefix_sums[:-1]
        unscored = np.ones((len(self.ids), len(shard.ids)), bool)
        for term in np.flatnonzero(max_scores).tolist():
            positions = self._uses[term]
            positions = positions[
                upper_bounds[positions] >= self._floors[self._users[positions]]
            ].tolist()
            if not positions:
                continue
            query_suffixes = [self._used[pos : self._ends[pos]] for pos in positions]
            posting_list = shard.blocked_list(
                term, sorted_unique(np.concatenate(query_suffixes)), self._block_size
            )
            for query, remaining_terms in zip(
                self._users[positions].tolist(), query_suffixes
            ):
                candidates = posting_list.reaching(
                    self._floors[query], remaining_terms, weights[remaining_terms]
                )
                if len(candidates := candidates[unscored[query, candidates]]):
                    unscored[query, candidates] = False
                    self._score(query, shard, candidates)

    def _score(self, query: int, shard: Shard, documents: np.ndarray) -> None:
        terms = self._batch.terms[query]
        scores = self._batch.weights[terms] @ shard.impacts[terms[:, None], documents]
        self.scored += len(documents)
        meets_threshold = scores >= self._floors[query]
        if not meets_threshold.any():
            return
        ids = np.concatenate([self.ids[query], shard.ids[documents[meets_threshold]]])
        scores = np.concatenate([self.scores[query], scores[meets_threshold]])
        top_k = np.lexsort((ids, -scores))[: self._k]
        self.ids[query], self.scores[query] = ids[top_k], scores[top_k]
        if len(top_k) == self._k:
            self._floors[query] = scores[top_k[-1]]
