"""Merge rounds on a pair table partitioned into tiles; see :mod:`coterie.operators.tiles`.

Pairs are scored and ranked within their tile. A pair is only shuffled again, to its new tile, when
an endpoint is renamed. Greedy matching runs in passes, each of which finds two kinds of candidates
(``offers``) that are guaranteed to be selected:

* those that rank first at both endpoints, for which a tile sends one candidate per endpoint;
* those matched within a prefix of the global ranking, which later candidates cannot affect.

Only a *band* at the top of the ranking is searched for the first kind. Its width scales with the
number of communities, so the data sent per community does not grow with the number of tiles.

The selected pairs produce *updates*, which tell the tiles which candidates are blocked and are then
used to contract the table. Updates are replicated to a whole row of tiles, so they hold no
redundant data: only the new id of an absorbed community, and the new sums of one that keeps its id.
"""

from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial, reduce

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame

from coterie.functions.objective import Community, Gain, Totals, merge_gain
from coterie.operators.matching import match_free_pairs, tie_break_keys
from coterie.operators.merges import NEW_COMMUNITY_COLUMNS, PAIR_COLUMNS, SIDES
from coterie.operators.tiles import (
    TileGrid,
    Inbox,
    Messages,
    payloads_to_dataframe,
    count_rows,
    pack,
    build_messages,
    find_indices,
    count_message_rows,
    run_starts,
    to_sortable_ints,
    sum_by_pair,
    get_rows_per_tile,
    deserialize_payloads,
)
from coterie.plans.small_graph import select_indices_by_gain
from coterie.scratch import Snapshot, snapshot
from coterie.session import task_rows
from coterie.settings import Settings

_TILE_COLUMNS = (
    *SIDES,
    "links",
    *(f"{side}_{name}" for side in SIDES for name in Community._fields),
)
# Indices of each side's id and sums in a tile array, in the order of ``NEW_COMMUNITY_COLUMNS``.
_A, _B = [0, 3, 4, 5], [1, 6, 7, 8]
_LINKS_INDEX = 2
_SUM_COLUMNS = ("community", *Community._fields)
_RENAME_COLUMNS = ("id", *NEW_COMMUNITY_COLUMNS)
# Cached tiles are recomputed from their lineage if an executor is lost. Snapshots truncate it.
_ROUNDS_PER_SNAPSHOT = 16
# Sets the initial band width. Most candidates outside the band are blocked before they are reached.
_COMMUNITIES_PER_CANDIDATE = 4
# Double the band if a pass leaves more than this fraction of the candidates, to limit the passes.
_SLOW_PASS_RATIO = 7 / 8


class TiledLinks:
    """A ``links(a, b, links)`` table, shuffled into tiles once and reused across searches.

    It has at most ``max_rows`` rows, each with ``a <= b``. Rows for the same pair are summed.
    """

    def __init__(self, links: DataFrame, max_rows: int):
        self.spark = links.sparkSession
        self.grid = grid = TileGrid(self.spark, max_rows)
        self.parcels = grid.sent(
            links.select(*SIDES, "links"), partial(_route_to_tiles, grid)
        )
        self._shares = grid.exchanged(
            [self.parcels], partial(_emit_partial_degrees, grid)
        )
        self.answers = grid.exchanged([self._shares], _emit_degree_responses)

    def singleton_sums(self) -> DataFrame:
        """Return the community sums with each id treated as a singleton community."""
        sums = self.grid.computed([self._shares], "sums", _singleton_sums)
        return payloads_to_dataframe(self.spark, sums, _SUM_COLUMNS)


class PairTiles:
    """A tiled table of community pairs, built from ``links`` and per-community ``sums``.

    If ``sums`` is ``None``, each id is treated as a singleton community.
    """

    def __init__(self, links: TiledLinks, sums: DataFrame | None):
        self._spark = links.spark
        self._grid = grid = links.grid
        self._tiles: RDD | None = None
        self._stored: Snapshot | None = None
        self._news: list[RDD] = []
        self._rows = self._age = 0
        sums_rdd = links.answers
        if sums is not None:
            sums_rdd = grid.sent(
                sums.select(*_SUM_COLUMNS), partial(grid.to_holders, "sums")
            )
        self._replace(
            grid.derived(
                [links.parcels, sums_rdd], "pairs", partial(_attach_sums, grid)
            )
        )

    def count(self) -> int:
        """Return the number of pairs."""
        self._contract()
        return self._rows

    def pairs(self) -> DataFrame:
        """Return the full pair table as a DataFrame."""
        self._contract()
        return payloads_to_dataframe(self._spark, self._tiles, _TILE_COLUMNS)

    def rename(self, renames: DataFrame) -> None:
        """Merge communities according to ``renames(id, *NEW_COMMUNITY_COLUMNS)``."""
        self._contract()
        grid = self._grid
        self._news = [
            grid.sent(
                renames.select(*_RENAME_COLUMNS), partial(_emit_rename_updates, grid)
            )
        ]

    @contextmanager
    def merging(self, totals: Totals, settings: Settings) -> Iterator[DataFrame]:
        """Run one merge round and yield the selected pairs, for use within the ``with`` block."""
        self._contract()
        grid, updates, selected = self._grid, [], []
        candidates = grid.derived(
            [self._tiles], "offers", partial(_rank_candidates, totals, settings)
        )
        head_size = 1 + task_rows(self._spark) // grid.tiles
        band_width = head_size + int(totals.community_count) // (
            _COMMUNITIES_PER_CANDIDATE * grid.tiles
        )
        try:
            remaining, cutoff = _count_and_cutoff(candidates, band_width)
            while True:
                is_last = remaining <= get_rows_per_tile(self._spark)
                emit_fn = partial(
                    _emit_top_candidates, grid, None if is_last else head_size, cutoff
                )
                votes = grid.exchanged(
                    [grid.exchanged([candidates], emit_fn)], partial(_emit_votes, grid)
                )
                selected.append(
                    grid.derived([votes, candidates], "pairs", _select_pairs_by_votes)
                )
                updates.append(
                    grid.exchanged(selected[-1:], partial(_emit_merge_updates, grid))
                )
                if is_last:
                    break
                prev_candidates, candidates = candidates, grid.derived(
                    [updates[-1], candidates], "offers", _drop_matched_candidates
                )
                prev_remaining, (remaining, cutoff) = remaining, _count_and_cutoff(
                    candidates, band_width
                )
                prev_candidates.unpersist()
                if remaining > _SLOW_PASS_RATIO * prev_remaining:
                    band_width = min(2 * band_width, remaining)
            yield payloads_to_dataframe(
                self._spark, reduce(RDD.union, selected), _TILE_COLUMNS
            ).select(*PAIR_COLUMNS)
            # Force the last shuffle now, while the selected pairs are still cached.
            updates[-1].count()
            self._news = updates
        finally:
            for cached_rdd in (candidates, *selected):
                cached_rdd.unpersist()

    def release(self) -> None:
        """Unpersist the tiles and release their snapshot, if any."""
        self._tiles.unpersist()
        if self._stored:
            self._stored.release()

    def _contract(self) -> None:
        """Apply pending updates. This is done lazily, so it is skipped after the final round."""
        if not self._news:
            return
        grid = self._grid
        sources = [*self._news, self._tiles]
        shuffled_pairs = grid.exchanged(sources, partial(_emit_relocated_pairs, grid))
        self._replace(
            grid.derived(
                [shuffled_pairs, *sources], "pairs", partial(_contract_tile, grid)
            )
        )
        self._news, self._age = [], self._age + 1
        if self._age == _ROUNDS_PER_SNAPSHOT:
            self._stored, self._age = snapshot(self.pairs(), replaces=self._stored), 0
            self._grid = grid = TileGrid(self._spark, self._rows)
            shuffled_pairs = grid.sent(
                self._stored.frame, partial(_route_to_tiles, grid)
            )
            self._replace(
                grid.derived([shuffled_pairs], "pairs", _aggregate_received_pairs)
            )

    def _replace(self, tiles: RDD) -> None:
        self._rows = count_rows(tiles)
        if self._tiles:
            self._tiles.unpersist()
        self._tiles = tiles


def _sort_rows(rows: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    return rows.take(np.lexsort(keys[::-1]), axis=1)


def _route_to_tiles(grid: TileGrid, pairs: np.ndarray) -> Messages:
    return grid.to_pairs("arrivals", sum_by_pair(pairs))


def _aggregate_received_pairs(tile: int, inbox: Inbox) -> np.ndarray:
    return sum_by_pair(deserialize_payloads(inbox["arrivals"], len(_TILE_COLUMNS)))


def _sum_by_id(rows: np.ndarray) -> np.ndarray:
    rows = rows.take(np.argsort(rows[0]), axis=1)
    starts = run_starts(rows[:1])
    return np.vstack([rows[0][starts], np.add.reduceat(rows[1:], starts, axis=1)])


def _emit_partial_degrees(grid: TileGrid, tile: int, inbox: Inbox) -> Messages:
    """Emit each id's partial internal and total degree in this tile, tagged with the tile index."""
    a, b, links = deserialize_payloads(inbox["arrivals"])
    side_degrees = [
        _sum_by_id(np.array([endpoint, links * (a == b), links])) for endpoint in (a, b)
    ]
    return grid.to_owners(
        "degrees", np.insert(_sum_by_id(np.hstack(side_degrees)), 3, tile, axis=0)
    )


def _singleton_sums(tile: int, inbox: Inbox) -> np.ndarray:
    return np.insert(
        _sum_by_id(deserialize_payloads(inbox["degrees"])[:3]), 1, 1, axis=0
    )


def _emit_degree_responses(owner: int, inbox: Inbox) -> Messages:
    """Send the aggregated degrees back to each tile, sorted by id so the ids can be omitted."""
    partial_degrees = deserialize_payloads(inbox["degrees"])
    partial_degrees = _sort_rows(partial_degrees, partial_degrees[0])
    degrees = _sum_by_id(partial_degrees[:3])
    responses = degrees[1:].take(
        np.searchsorted(degrees[0], partial_degrees[0]), axis=1
    )
    return build_messages(
        "answers", np.insert(responses, 0, owner, axis=0), partial_degrees[3]
    )


def _sums_from_responses(
    grid: TileGrid, ids: np.ndarray, responses: np.ndarray
) -> np.ndarray:
    """Build the sums for a tile's ascending ``ids`` from their owners' ``responses``."""
    ids = ids[np.argsort(grid.owner_of(ids), kind="stable")]
    return np.vstack([ids, np.ones_like(ids), _sort_rows(responses[1:], responses[0])])


def _attach_sums(grid: TileGrid, tile: int, inbox: Inbox) -> np.ndarray:
    links, sums = sum_by_pair(
        deserialize_payloads(inbox["arrivals"], 3)
    ), deserialize_payloads(inbox["sums"], len(_SUM_COLUMNS))
    if inbox["answers"]:
        sums = _sums_from_responses(
            grid, np.unique(links[:2]), deserialize_payloads(inbox["answers"])
        )
    indices = _endpoint_indices(sums[0], links)
    is_valid = (indices >= 0).all(axis=0) & (links[0] != links[1])
    return np.vstack(
        [
            links[:, is_valid],
            *(sums[1:].take(side[is_valid], axis=1) for side in indices),
        ]
    )


def _endpoint_indices(ids: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    return find_indices(ids, pairs[:2].ravel()).reshape(2, -1)


def _swap_sides(pairs: np.ndarray, mask: np.ndarray) -> None:
    """Swap the two sides of the pairs selected by ``mask``, in place."""
    indices = np.flatnonzero(mask)
    for a_col, b_col in zip(_A, _B):
        pairs[a_col][indices], pairs[b_col][indices] = (
            pairs[b_col][indices],
            pairs[a_col][indices],
        )


def _get_id_mapping(inbox: Inbox) -> np.ndarray:
    """Return the old and new id of each community in a tile's updates."""
    retained_ids = deserialize_payloads(inbox["sums"], len(_SUM_COLUMNS))[0]
    return np.hstack(
        [
            deserialize_payloads(inbox["renames"], 2),
            np.array([retained_ids, retained_ids]),
        ]
    )


def _apply_renames(inbox: Inbox) -> np.ndarray:
    """Return a tile's pairs with their new ids, including those that have become self-loops.

    The sums of merged endpoints are zeroed. The new sums are in the updates for the pair's new tile.
    """
    pairs, (old_ids, new_ids) = deserialize_payloads(
        inbox["pairs"], len(_TILE_COLUMNS)
    ), _get_id_mapping(inbox)
    for (id_col, *sum_cols), indices in zip(
        (_A, _B), _endpoint_indices(old_ids, pairs)
    ):
        affected = np.flatnonzero(indices >= 0)
        pairs[id_col][affected] = new_ids[indices[affected]]
        pairs[np.ix_(sum_cols, affected)] = 0
    _swap_sides(pairs, pairs[0] > pairs[1])
    return pairs


def _emit_relocated_pairs(grid: TileGrid, tile: int, inbox: Inbox) -> Messages:
    """Emit pairs that now map to another tile, with a merged endpoint first and its sums omitted."""
    pairs = _apply_renames(inbox)
    pairs = pairs.compress(
        (pairs[0] != pairs[1]) & (grid.tile_of(pairs) != tile), axis=1
    )
    _swap_sides(pairs, pairs[_A[1]] != 0)
    return _route_to_tiles(grid, np.delete(pairs, _A[1:], axis=0))


def _contract_tile(grid: TileGrid, tile: int, inbox: Inbox) -> np.ndarray:
    pairs = _apply_renames(inbox)
    sums = deserialize_payloads(inbox["sums"], len(_SUM_COLUMNS))
    pairs = pairs.compress(
        (pairs[0] != pairs[1]) & (grid.tile_of(pairs) == tile), axis=1
    )
    omitted_cols = [_A[1]] * len(Community._fields)
    incoming = np.insert(
        deserialize_payloads(inbox["arrivals"], len(_TILE_COLUMNS) - len(omitted_cols)),
        omitted_cols,
        0,
        0,
    )
    _swap_sides(incoming, incoming[0] > incoming[1])
    pairs = sum_by_pair(np.hstack([pairs, incoming]))
    for side, indices in zip((_A, _B), _endpoint_indices(sums[0], pairs)):
        affected = np.flatnonzero(indices >= 0)
        pairs[np.ix_(side[1:], affected)] = sums[1:].take(indices[affected], axis=1)
    return pairs


def _rank_candidates(
    totals: Totals, settings: Settings, tile: int, inbox: Inbox
) -> np.ndarray:
    """Return the pairs above the gain threshold, best first, with their non-id sort keys appended."""
    pairs = deserialize_payloads(inbox["pairs"])

    def compute_gain(batch: slice) -> Gain:
        a, b = (Community(*pairs[side[1:], batch].astype(float)) for side in (_A, _B))
        return merge_gain(
            a, b, pairs[_LINKS_INDEX][batch].astype(float), totals, settings.degree_mode
        )

    eligible, priority = select_indices_by_gain(
        compute_gain, pairs.shape[1], totals, settings
    )
    tie_keys = tie_break_keys(pairs[:2].take(eligible, axis=1), settings.tie_break)
    sort_keys = np.array([-to_sortable_ints(priority), *tie_keys])
    order = np.lexsort(sort_keys[::-1])
    pairs = pairs.take(eligible[order], axis=1)
    return np.vstack([pairs, sort_keys.take(order, axis=1)])


def _sort_key(offers: np.ndarray, place: int) -> list[int]:
    """Return the global sort key of the candidate at index ``place`` in a tile."""
    candidate = offers[:, place].tolist()
    return candidate[len(_TILE_COLUMNS) :] + candidate[:2]


def _count_and_cutoff(offers: RDD, band_width: int) -> tuple[int, list[int] | None]:
    """Return the candidate count and the sort key that caps the band at ``band_width`` per tile."""

    def summarize_tile(
        message: tuple[int, tuple[str, bytes]],
    ) -> tuple[int, list[int] | None]:
        row_count = count_message_rows(message)
        return row_count, (
            _sort_key(deserialize_payloads(message[1][1:]), band_width)
            if row_count > band_width
            else None
        )

    summaries = offers.map(summarize_tile).collect()
    return sum(row_count for row_count, _ in summaries), min(
        (key for _, key in summaries if key), default=None
    )


def _emit_top_candidates(
    grid: TileGrid, share: int | None, cutoff: list[int] | None, tile: int, inbox: Inbox
) -> Messages:
    """Emit the tile's top ``share`` candidates, and each endpoint's best one before ``cutoff``.

    If ``share`` is ``None``, emit all candidates instead.
    """
    candidates = deserialize_payloads(inbox["offers"])
    band_end = cutoff and bisect_left(
        range(candidates.shape[1]), cutoff, key=partial(_sort_key, candidates)
    )
    candidates = np.delete(candidates, slice(_LINKS_INDEX, len(_TILE_COLUMNS)), axis=0)
    yield 0, ("head", pack(candidates[:, :share]))
    if share is None:
        return
    yield 0, ("withheld", pack(candidates[:, share : share + 1]))
    endpoints, first_indices = np.unique(candidates[:2, :band_end].T, return_index=True)
    candidate_indices, side = np.divmod(first_indices, 2)
    best_candidates = np.vstack(
        [
            endpoints,
            candidates[1 - side, candidate_indices],
            candidates[2:].take(candidate_indices, axis=1),
        ]
    )
    yield from grid.to_owners("firsts", best_candidates)


def _emit_votes(grid: TileGrid, tile: int, inbox: Inbox) -> Messages:
    """Emit one vote for each endpoint's best candidate, and two per match in the ranking's prefix."""
    if inbox["firsts"]:
        best_candidates = deserialize_payloads(inbox["firsts"])
        best_candidates = _sort_rows(
            best_candidates[:2],
            best_candidates[0],
            *best_candidates[2:],
            best_candidates[1],
        )
        yield from grid.to_pairs(
            "votes", best_candidates.take(run_starts(best_candidates[:1]), axis=1)
        )
    if inbox["head"]:
        withheld = deserialize_payloads(inbox["withheld"])
        head = deserialize_payloads(inbox["withheld"] + inbox["head"])
        order = np.lexsort([head[1], head[0], *head[:1:-1]])
        # The global ranking is complete only up to the first candidate that any tile withheld.
        pairs = head[:2].take(
            order[np.logical_and.accumulate(order >= withheld.shape[1])], axis=1
        )
        matched = pairs[:, match_free_pairs(zip(*pairs.tolist()), set())]
        yield from grid.to_pairs(
            "votes", _sort_rows(matched, matched[0]).repeat(2, axis=1)
        )


def _select_pairs_by_votes(tile: int, inbox: Inbox) -> np.ndarray:
    """Return the pairs with at least two votes."""
    candidates = deserialize_payloads(inbox["offers"])
    votes = np.sort(deserialize_payloads(inbox["votes"], 2), axis=0)
    votes = _sort_rows(votes, *votes)
    a, b = np.delete(votes, run_starts(votes), axis=1)
    indices = find_indices(a, candidates[0])
    a_matches = np.flatnonzero(indices >= 0)
    return candidates[: len(_TILE_COLUMNS)].take(
        a_matches[b[indices[a_matches]] == candidates[1][a_matches]], axis=1
    )


def _news(grid: TileGrid, renames: np.ndarray, sums: np.ndarray) -> Messages:
    yield from grid.to_holders("renames", renames)
    yield from grid.to_holders("sums", sums)


def _emit_rename_updates(grid: TileGrid, renames: np.ndarray) -> Messages:
    keeps_id = renames[0] == renames[1]
    return _news(grid, renames[:2, ~keeps_id], renames[1:, keeps_id])


def _emit_merge_updates(grid: TileGrid, tile: int, inbox: Inbox) -> Messages:
    pairs = deserialize_payloads(inbox["pairs"])
    merged = Community(*pairs[_A[1:]]).plus(
        Community(*pairs[_B[1:]]), pairs[_LINKS_INDEX]
    )
    return _news(grid, pairs[[1, 0]], np.vstack([pairs[0], np.array(merged, np.int64)]))


def _drop_matched_candidates(tile: int, inbox: Inbox) -> np.ndarray:
    candidates = deserialize_payloads(inbox["offers"], 2)
    return candidates.compress(
        (_endpoint_indices(_get_id_mapping(inbox)[0], candidates) < 0).all(axis=0),
        axis=1,
    )
