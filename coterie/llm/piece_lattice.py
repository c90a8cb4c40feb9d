"""N-best search over piece lattices: a forward Viterbi pass followed by backward A* search.

A node's forward score is the exact best score of any path from the start to that node. With this
heuristic, A* completes paths in score order without expanding unnecessary nodes
(Nagata, "A stochastic Japanese morphological analyzer using a forward-DP backward-A* N-best
search algorithm", 1994).
"""

import heapq
from array import array
from collections.abc import Iterator, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from coterie.llm.arrays import to_list_array, lengths_to_offsets, concat_ranges
from coterie.llm.piece_vocabulary import Vocabulary

_UNICODE_LIMIT = 0x110000
_BLOCK_NODES = 2**18
# Nodes up to this depth in a word are numerous enough to vectorize. Deeper ones use a scalar loop.
_MAX_SHALLOW_DEPTH = 48


class _Sidetrack(NamedTuple):
    """An edge into ``end`` other than the best one, in the word at index ``place`` of a sequence."""

    place: int
    start: int
    end: int
    piece: int


class Lattices:
    """Segmentation lattices for one or more non-empty words, with a batched forward pass.

    A word has a node before each character and one at its end; pieces are the edges between them.
    Edges are materialized for one block of nodes at a time, so a word of any length takes about 40
    bytes per character.

    Attributes:
        best_ids: The piece ids of each word's best segmentation.
        best_scores: The score of each best segmentation.
        margins: The score gap to the second-best segmentation, or infinity if there is none.
    """

    def __init__(self, vocabulary: Vocabulary, words: Sequence[str]):
        self._vocabulary = vocabulary
        self._text = "\0".join([*words, ""])
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        self._firsts = lengths_to_offsets(lengths + 1)[:-1]
        self._lasts = self._firsts + lengths

        num_nodes = len(self._text)
        depths = concat_ranges(np.zeros_like(lengths), lengths + 1).astype(np.int32)
        self._forward = np.where(depths == 0, 0.0, -np.inf)
        # Each node's best incoming edge (backpointer), and the score gap to its second best.
        self._starts, self._pieces = np.zeros((2, num_nodes), np.int32)
        self._detours = np.full(num_nodes, np.inf)
        for block_start in range(0, num_nodes, _BLOCK_NODES):
            self._run_viterbi(
                *self._edges(
                    depths, block_start, min(block_start + _BLOCK_NODES, num_nodes)
                )
            )
        self.best_scores = self._forward[self._lasts]

        path = self._best_nodes(depths)
        offsets = np.searchsorted(path, np.append(self._firsts, num_nodes))
        self.best_ids = self._spell(self._pieces[path], path - 1, offsets)
        self.margins = np.minimum.reduceat(self._detours[path], offsets[:-1])

    def _edges(
        self, depths: np.ndarray, block_start: int, block_stop: int
    ) -> tuple[np.ndarray, ...]:
        """Return the start, end, piece and level of each edge into a block, sorted by level."""
        offset = max(block_start - self._vocabulary.longest, 0)
        code_points = np.frombuffer(
            self._text[offset:block_stop].encode("utf-32-le"), "<i4"
        ).copy()
        code_points[np.append(depths[offset + 1 : block_stop] == 0, True)] = (
            _UNICODE_LIMIT
        )
        nodes = np.flatnonzero(code_points != _UNICODE_LIMIT).astype(np.int32)
        matches = self._vocabulary.matches(code_points, nodes)
        by_length = [
            (offset + pos, offset + pos + length, pieces)
            for length, pos, pieces in matches
        ]
        starts, ends, pieces = map(np.concatenate, zip(*by_length))
        levels = np.minimum(depths[ends], _MAX_SHALLOW_DEPTH).astype(np.uint8)
        order = np.argsort(levels, kind="stable")
        order = order[ends[order] >= block_start]
        return starts[order], ends[order], pieces[order], levels[order]

    def _run_viterbi(
        self,
        starts: np.ndarray,
        ends: np.ndarray,
        pieces: np.ndarray,
        levels: np.ndarray,
    ) -> None:
        """Compute scores and backpointers for the edges' end nodes. Earlier nodes must be final."""
        forward = self._forward
        scores = self._vocabulary.scores[pieces]
        bounds = lengths_to_offsets(np.bincount(levels)[:_MAX_SHALLOW_DEPTH]).tolist()
        for level in map(slice, bounds, bounds[1:]):
            np.maximum.at(forward, ends[level], forward[starts[level]] + scores[level])
        deep_edges = bounds[-1] + np.argsort(ends[bounds[-1] :], kind="stable")
        forward_view = memoryview(forward)
        for start, end, score in zip(
            *(values[deep_edges].tolist() for values in (starts, ends, scores))
        ):
            if (path_score := forward_view[start] + score) > forward_view[end]:
                forward_view[end] = path_score

        # Break ties between edges into the same node in favor of the longest.
        slack = forward[ends] - (forward[starts] + scores)
        tight_edges = np.flatnonzero(slack == 0)
        self._starts[ends[tight_edges]] = ends[tight_edges]
        np.minimum.at(self._starts, ends[tight_edges], starts[tight_edges])
        best_edges = tight_edges[starts[tight_edges] == self._starts[ends[tight_edges]]]
        self._pieces[ends[best_edges]] = pieces[best_edges]
        slack[best_edges] = np.inf
        np.minimum.at(self._detours, ends, slack)

    def _best_nodes(self, depths: np.ndarray) -> np.ndarray:
        """Return the end nodes of the pieces on the best paths, in ascending order."""
        on_path = np.zeros(len(self._text), bool)
        nodes = self._lasts
        for _ in range(_MAX_SHALLOW_DEPTH):
            on_path[nodes] = True
            nodes = self._starts[nodes]
            nodes = nodes[depths[nodes] > 0]
        for node in nodes.tolist():
            on_path[self._trace(node - depths.item(node), node)] = True
        return np.flatnonzero(on_path)

    def _trace(self, first: int, last: int) -> np.ndarray:
        """Return the nodes after ``first`` on the best path to ``last``, in ascending order."""
        nodes = array("i")
        get_predecessor = self._starts.item
        while last > first:
            nodes.append(last)
            last = get_predecessor(last)
        return np.array(nodes[::-1], np.int32)

    def _spell(
        self, pieces: np.ndarray, last_positions: np.ndarray, offsets: np.ndarray
    ) -> pa.ListArray:
        """Build id lists for pieces ending at ``last_positions``, with byte fallback for unknowns."""
        unknown = np.flatnonzero(pieces == self._vocabulary.unknown_id)
        if not len(unknown) or self._vocabulary.byte_ids is None:
            return to_list_array(offsets, pieces)
        utf8_bytes = np.frombuffer(
            "".join(self._text[pos] for pos in last_positions[unknown]).encode(),
            np.uint8,
        )
        widths = np.ones(len(pieces), np.int64)
        widths[unknown] = np.diff(
            np.flatnonzero(utf8_bytes >> 6 != 0b10), append=len(utf8_bytes)
        )
        ids = np.repeat(pieces, widths)
        id_offsets = lengths_to_offsets(widths)
        ids[concat_ranges(id_offsets[unknown], widths[unknown])] = (
            self._vocabulary.byte_ids[utf8_bytes]
        )
        return to_list_array(id_offsets[offsets], ids)

    def _turns_into(
        self, position: int, word_start: int, end: int
    ) -> Iterator[tuple[float, _Sidetrack]]:
        """Yield each sidetrack into node ``end`` of the word at ``word_start``, with its score loss."""
        vocabulary = self._vocabulary
        forward = self._forward.item
        for start in range(max(word_start, end - vocabulary.longest), end):
            fallback_id = vocabulary.unknown_id if start + 1 == end else None
            piece = vocabulary.ids.get(self._text[start:end], fallback_id)
            if piece is not None and start != self._starts.item(end):
                loss = forward(end) - (forward(start) + vocabulary.scores.item(piece))
                yield loss, _Sidetrack(position, start, end, piece)

    def _ids_along(self, word: int, sidetracks: Sequence[_Sidetrack]) -> np.ndarray:
        """Return the ids on the path through a word that takes best edges except at ``sidetracks``."""
        segment_starts = [
            *(sidetrack.end - 1 for sidetrack in sidetracks),
            self._firsts.item(word),
        ]
        segment_ends = [
            self._lasts.item(word),
            *(sidetrack.start for sidetrack in sidetracks),
        ]
        nodes = np.concatenate(
            list(map(self._trace, segment_starts, segment_ends))[::-1]
        )
        pieces = self._pieces[nodes]
        for sidetrack in sidetracks:
            pieces[nodes.searchsorted(sidetrack.end)] = sidetrack.piece
        if self._vocabulary.unknown_id not in pieces:
            return pieces
        return (
            self._spell(pieces, nodes - 1, np.array([0, len(nodes)]))
            .flatten()
            .to_numpy()
        )

    def runners_up(
        self, words: Sequence[int], num_paths: int
    ) -> Iterator[tuple[float, dict[int, np.ndarray]]]:
        """Yield the next ``num_paths`` best paths through a sequence of words, using backward A*.

        Each result is the score loss relative to the best path, and the piece ids of the words that
        differ, keyed by position. A partial path's priority, its own score plus the forward score
        of its node, is also stored as a loss. Following best edges adds no loss, so the path at the
        head of the frontier is completed in one step. Only the ``num_paths`` cheapest sidetracks
        along it can ever reach the head of the frontier.
        """
        tiebreaker = count()
        frontier = []
        loss = 0.0
        sidetracks = ()
        spans = [(self._firsts.item(word), self._lasts.item(word)) for word in words]
        for remaining in range(num_paths, 0, -1):
            prefix_spans = spans
            if sidetracks:
                prefix_spans = [
                    *spans[: sidetracks[-1].place],
                    (spans[sidetracks[-1].place][0], sidetracks[-1].start),
                ]
            for position, (first, last) in enumerate(prefix_spans):
                nodes = self._trace(first, last)
                if len(nodes) > remaining:
                    nodes = nodes[
                        self._detours[nodes].argsort(kind="stable")[:remaining]
                    ]
                for node in nodes.tolist():
                    for extra_loss, sidetrack in self._turns_into(
                        position, first, node
                    ):
                        heapq.heappush(
                            frontier,
                            (
                                loss + extra_loss,
                                next(tiebreaker),
                                (*sidetracks, sidetrack),
                            ),
                        )
            if not frontier:
                return
            loss, _, sidetracks = heapq.heappop(frontier)
            by_position = {}
            for sidetrack in sidetracks:
                by_position.setdefault(sidetrack.place, []).append(sidetrack)
            yield loss, {
                pos: self._ids_along(words[pos], by_position[pos])
                for pos in sorted(by_position)
            }
