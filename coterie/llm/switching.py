"""Batched Viterbi decoding with a constant penalty for switching labels.

With a constant penalty, each step only needs each label's *score gap*: the difference between the
best overall path score and that of the best path ending in the label. Gaps are clipped at the
penalty, since beyond that it is better to switch from the top-scoring label. Scores are integers,
so the result is exact.
"""

from typing import NamedTuple

import numpy as np

from coterie.llm.arrays import lengths_to_offsets

_CHUNK_SIZE = 64
_EAGER_SWEEPS = 3


class LabelRuns(NamedTuple):
    """Run-length encoded labels, as sorted, contiguous ``[first, stop)`` ranges of steps."""

    firsts: np.ndarray
    stops: np.ndarray
    labels: np.ndarray


def viterbi_decode(scores: np.ndarray, lengths: np.ndarray, penalty: int) -> LabelRuns:
    """Return the labels that maximize the sum of ``scores[step, label]`` minus switch penalties.

    ``scores`` holds the concatenated sequences, whose sizes are given by ``lengths``. Ties are
    broken by the lowest label.
    """
    offsets = lengths_to_offsets(lengths[lengths > 0])
    gaps = _forward_pass(scores, offsets[:-1], penalty)
    # The best path to a label switches to it right after the last step where its gap was clipped.
    next_steps = np.arange(1, len(gaps) + 1, dtype=np.int32)[:, None]
    switch_points = np.maximum.accumulate(np.where(gaps == penalty, next_steps, 0))

    run_batches, (starts, stops) = [np.zeros((3, 0), np.int64)], (
        offsets[:-1],
        offsets[1:],
    )
    while len(stops):
        labels = gaps[stops - 1].argmin(axis=1)
        run_starts = np.maximum(switch_points[stops - 1, labels], starts)
        run_batches.append(np.stack([run_starts, stops, labels]))
        starts, stops = starts[run_starts > starts], run_starts[run_starts > starts]
    runs = np.concatenate(run_batches, axis=1)
    return LabelRuns(*runs[:, np.argsort(runs[0])])


def _forward_pass(scores: np.ndarray, starts: np.ndarray, penalty: int) -> np.ndarray:
    """Compute the score gaps for every step, resetting the state at each index in ``starts``.

    Steps are split into chunks, and the pass is vectorized across them. A chunk is recomputed until
    its initial gaps match the final gaps of the previous chunk. The effect of the initial state
    decays quickly, so two sweeps are usually enough regardless of sequence length.
    """
    num_steps, num_labels = scores.shape
    num_chunks = -(-num_steps // _CHUNK_SIZE)
    padded = np.pad(scores, ((0, num_chunks * _CHUNK_SIZE - num_steps), (0, 0)))
    scores_by_offset = np.ascontiguousarray(
        padded.reshape(num_chunks, _CHUNK_SIZE, num_labels).transpose(1, 2, 0)
    )
    carry_mask = np.ones((_CHUNK_SIZE, num_chunks), bool)
    carry_mask[starts % _CHUNK_SIZE, starts // _CHUNK_SIZE] = False

    gaps = np.zeros_like(scores_by_offset)
    initial_gaps = np.zeros((num_labels, num_chunks), scores.dtype)
    stale_chunks = np.arange(num_chunks)
    num_sweeps = 0
    while len(stale_chunks):
        gap = initial_gaps[:, stale_chunks]
        for offset in range(_CHUNK_SIZE):
            costs = gap * carry_mask[offset, stale_chunks] - scores_by_offset[
                offset
            ].take(stale_chunks, axis=1)
            gaps[offset][:, stale_chunks] = gap = np.minimum(
                costs - costs.min(axis=0), penalty
            )
        stale_chunks = 1 + np.flatnonzero(
            (initial_gaps[:, 1:] != gaps[-1, :, :-1]).any(axis=0)
        )
        num_sweeps += 1
        if num_sweeps >= _EAGER_SWEEPS:
            # Convergence is slow, so avoid wasted work by deferring chunks with a stale predecessor.
            stale_chunks = stale_chunks[np.diff(stale_chunks, prepend=-1) > 1]
        initial_gaps[:, stale_chunks] = gaps[-1][:, stale_chunks - 1]
    return gaps.transpose(2, 0, 1).reshape(-1, num_labels)[:num_steps]
