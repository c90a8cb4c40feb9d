"""Single-task NumPy merge search, for a small graph or a sufficiently contracted large one."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from coterie.functions.objective import (
    VARYING_TOTALS,
    Community,
    Gain,
    Totals,
    community_density,
    merge_gain,
    quantize_gain,
)
from coterie.operators.matching import match_free_pairs, tie_break_keys
from coterie.operators.merges import PAIR_COLUMNS, SIDE_FIELDS, SIDES
from coterie.plans.search import SearchProgress
from coterie.settings import Settings

# Callback that receives a round's merged pairs as ``PAIR_COLUMNS``, even if the round is rejected.
SaveRound = Callable[[pa.Table], None]
# Score changes in batches so that the intermediate arrays fit in the CPU cache.
_SCORING_BATCH_SIZE = 8192
_SCAN_BATCH_SIZE = 1024


def search_edges(edges: pa.Table, settings: Settings) -> tuple[np.ndarray, np.ndarray]:
    """Run the search on ``edges(src, dst)`` and return the vertex ids and their final communities."""
    src = edges["src"].to_numpy()
    dst = edges["dst"].to_numpy()
    ids, endpoints, degrees = np.unique(
        np.append(src, dst), return_inverse=True, return_counts=True
    )
    self_loop_degrees = np.bincount(
        endpoints[np.tile(src == dst, 2)], minlength=len(ids)
    )
    sums = np.array([np.ones_like(ids), self_loop_degrees, degrees], float)
    initial_totals = compute_totals_delta([], [Community(*sums)], settings.degree_mode)
    progress = SearchProgress(
        Totals(float(len(ids)), float(len(src)), **initial_totals), settings
    )
    return ids, _run_search(
        ids, sums, endpoints.reshape(2, -1), np.ones(len(src)), progress
    )


def search_pairs(
    pairs: pa.Table, settings: Settings, save_round: SaveRound | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Run the search on a pair table with totals attached; return initial and final community ids."""
    endpoint_ids, *sums = (
        np.concatenate([pairs[side + field].to_numpy() for side in SIDES])
        for field in SIDE_FIELDS
    )
    ids, first_indices, endpoints = np.unique(
        endpoint_ids, return_index=True, return_inverse=True
    )
    progress = SearchProgress(
        Totals(*(pairs[name][0].as_py() for name in Totals._fields)), settings
    )
    sums, links = (
        np.array([column[first_indices] for column in sums], float),
        pairs["links"].to_numpy(),
    )
    return ids, _run_search(
        ids, sums, endpoints.reshape(2, -1), links, progress, save_round
    )


def _run_search(
    ids: np.ndarray,
    sums: np.ndarray,
    endpoints: np.ndarray,
    links: np.ndarray,
    progress: SearchProgress,
    save_round: SaveRound | None = None,
) -> np.ndarray:
    """Run merge rounds, identifying communities by their index in ascending ``ids`` and ``sums``."""
    settings = progress.settings
    assignment = np.arange(len(ids))

    def get_sides(selection: slice | np.ndarray) -> list[Community]:
        return [Community(*sums.take(side[selection], axis=1)) for side in endpoints]

    def compute_gain(batch: slice) -> Gain:
        batch_links = links[batch].astype(float)
        return merge_gain(
            *get_sides(batch), batch_links, progress.totals, settings.degree_mode
        )

    while progress.next_round:
        endpoints, links = _aggregate_pairs(endpoints, links, len(ids))
        eligible, priority = select_indices_by_gain(
            compute_gain, len(links), progress.totals, settings
        )
        matched = eligible[
            _greedy_match_indices(
                endpoints.take(eligible, axis=1), priority, ids, settings.tie_break
            )
        ]
        (a, b), sides = endpoints[:, matched], get_sides(matched)
        if save_round:
            columns = (ids[a], *sides[0], ids[b], *sides[1], links[matched])
            save_round(
                pa.table(
                    [column.astype(np.int64) for column in columns], list(PAIR_COLUMNS)
                )
            )
        merged = sides[0].plus(sides[1], links[matched])
        delta = compute_totals_delta(sides, [merged], settings.degree_mode)
        if progress.record(progress.totals.shifted(delta)):
            index_mapping = np.arange(len(ids))
            index_mapping[b], sums[:, a] = a, merged
            endpoints, assignment = index_mapping[endpoints], index_mapping[assignment]
    return ids[assignment]


def _aggregate_pairs(
    endpoints: np.ndarray, links: np.ndarray, community_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct community pairs and their summed links, excluding self-loops."""
    bits = community_count.bit_length()
    pair_keys = np.minimum(*endpoints) << bits | np.maximum(*endpoints)
    non_loop_indices = np.flatnonzero(endpoints[0] != endpoints[1])
    # Stable sort is fast here because the previous round leaves the keys nearly sorted.
    order = non_loop_indices[np.argsort(pair_keys[non_loop_indices], kind="stable")]
    starts = np.flatnonzero(np.diff(pair_keys[order], prepend=-1))
    pair_keys = pair_keys[order[starts]]
    return np.array([pair_keys >> bits, pair_keys & (1 << bits) - 1]), np.add.reduceat(
        links[order], starts
    )


def select_indices_by_gain(
    gain_fn: Callable[[slice], Gain], count: int, totals: Totals, settings: Settings
) -> tuple[np.ndarray, np.ndarray]:
    """Score ``count`` changes; return the indices and priorities of those above the threshold."""
    m, priority = totals.edge_count, np.empty(count)
    for start in range(0, count, _SCORING_BATCH_SIZE):
        batch = slice(start, start + _SCORING_BATCH_SIZE)
        priority[batch] = quantize_gain(gain_fn(batch).delta_q, m)
    eligible = np.flatnonzero(priority > quantize_gain(settings.gain_threshold(m), m))
    return eligible, priority[eligible]


def _greedy_match_indices(
    endpoints: np.ndarray, priority: np.ndarray, ids: np.ndarray, tie_break: str
) -> np.ndarray:
    """Return the indices of the candidates selected by greedy matching. Input must be sorted by id.

    Candidates are scanned in batches that keep ties together. Those blocked by an earlier batch are
    filtered out in bulk and need no tie-breaking.
    """
    order = np.argsort(-priority, kind="stable")
    sort_keys = -priority[order]
    boundaries = np.unique(
        np.searchsorted(sort_keys, sort_keys[_SCAN_BATCH_SIZE::_SCAN_BATCH_SIZE])
    )
    is_free, matched = np.ones(len(ids), bool), []
    for batch in np.split(order, boundaries):
        batch = batch[is_free[endpoints[0][batch]] & is_free[endpoints[1][batch]]]
        if tie_keys := tie_break_keys(ids[endpoints[:, batch]], tie_break):
            batch = batch[np.lexsort([*tie_keys[::-1], -priority[batch]])]
        matched.append(
            batch[match_free_pairs(zip(*endpoints[:, batch].tolist()), set())]
        )
        is_free[endpoints[:, matched[-1]]] = False
    return np.concatenate(matched)


def compute_totals_delta(
    before: list[Community], after: list[Community], degree_mode: str
) -> dict[str, float]:
    """Return the ``Totals.shifted`` delta for replacing the ``before`` communities with ``after``."""

    def compute_contributions(community: Community) -> np.ndarray:
        degree = community.scored_degree(degree_mode)
        density = community_density(community.size, community.internal_degree)
        return np.stack(
            [community.size > 0, community.internal_degree, degree * degree, density]
        )

    terms = np.hstack(
        [
            *map(compute_contributions, after),
            *(-compute_contributions(community) for community in before),
        ]
    )
    return dict(zip(VARYING_TOTALS, map(math.fsum, terms)))
