"""The state of a search by merging: a stored pair table, and the merges made since.

Contraction is deferred. A round saves its merges and the renames that they add up to, but no pairs.
The next round lays the renames over the stored table as it scans it, and regroups and scores only
the *active* pairs: those with a renamed end, and those that were not parked when the table was
stored. The table is contracted and stored anew once the totals leave the ``Horizon`` for which its
pairs were parked, carrying the renames along has cost about as much as storing it would, or they
have used up half of what may be broadcast. While they can be broadcast, contraction too shuffles
only the pairs that they touch.

A community merges once per round, so a search ends in a long tail of rounds in which a few large
communities absorb a neighbor each. Once the table has shrunk to a task's size, the tail needs no
job per round: see :meth:`MergeLog.run_tail`.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import replace
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coterie.operators.merges import (
    NEW_COMMUNITY_COLUMNS,
    PAIR_COLUMNS,
    contract_active_pairs,
    contract_pairs,
    is_prunable,
    compose_renames,
    select_merges,
    with_renames,
    filter_pairs_by_gain,
)
from coterie.plans.small_graph import search_pairs
from coterie.scratch import Snapshot, snapshot, temporary_tables, tidy
from coterie.session import task_rows
from coterie.settings import Settings
from coterie.sources.journal import Journal

# Adds the current totals to the rows of a pair table. It may drop those of finished graphs.
AttachTotals = Callable[[DataFrame], DataFrame]
# About how many pairs a round has to regroup for each rename that it carries along.
_PAIRS_PER_RENAME = 4


class MergeLog:
    """The rounds of a search from the pair table ``start``, of one graph or of one per ``by``.

    If ``folder`` already holds finished rounds, the log continues from them. Their merges are all
    that it needs for that.
    """

    def __init__(
        self, folder: str, start: DataFrame, settings: Settings, by: Sequence[str] = ()
    ):
        self._journal = Journal(start.sparkSession, folder)
        self._start = start
        self._settings = settings
        self._by = by
        self._limit = task_rows(start.sparkSession)
        self._stored: Snapshot | None = None
        self._renames: DataFrame | None = None
        self._rename_count = self._upkeep = 0

    @property
    def last_round(self) -> int:
        return max(self._journal.last, 0)

    @property
    def is_compact(self) -> bool:
        """Whether a table is stored, and the renames since then are few enough to go on with."""
        has_room = 2 * self._rename_count <= self._limit
        return (
            self._stored is not None and has_room and self._upkeep <= self._stored.rows
        )

    def pairs(self) -> DataFrame:
        """The whole pair table after the last finished round."""
        if self._stored is None:
            if not self.last_round:
                return self._start
            renames = compose_renames(self.merged_pairs(self.last_round), self._by)
            return contract_pairs(self._start, renames, self._by)
        stored = self._stored.frame.drop("parked")
        if self._renames is None:
            return stored
        few = self._rename_count <= self._limit
        return contract_pairs(stored, self._renames, self._by, few)

    def merged_pairs(self, last: int, first: int = 1) -> DataFrame:
        """The pairs that merged from round ``first`` to ``last``, with their ``round``."""
        schema = StructType(list(self._start.schema)).add("entry", "integer")
        saved = self._journal.read(range(first, last + 1), schema)
        return saved.filter("a IS NOT NULL").withColumnRenamed("entry", "round")

    def compact(self, attach_totals: AttachTotals) -> None:
        """Store the current pair table, with its pairs parked for the horizon of these totals."""
        scored = attach_totals(self.pairs())
        table = scored.select(*self._by, *PAIR_COLUMNS, is_prunable(self._settings))
        if self._stored:
            table = tidy(table, self._stored.rows)
        self._stored = snapshot(table, replaces=self._stored)
        self._renames, self._rename_count, self._upkeep = None, 0, 0

    def run_round(
        self,
        attach_totals: AttachTotals,
        in_horizon: bool,
        aggregates: Iterable[Column] = (),
    ) -> dict[str, float]:
        """Choose and save the next round's merges, and return ``aggregates`` over them.

        Unless the log is compact and the totals are ``in_horizon`` of its last compaction, all
        pairs are contracted and scored on the fly. That suits a last round, as nothing is stored.
        """
        number = self.last_round + 1
        by = self._by
        observation = Observation()
        with temporary_tables():
            pairs = (
                self._active_pairs() if in_horizon and self.is_compact else self.pairs()
            )
            offers = filter_pairs_by_gain(attach_totals(pairs), self._settings, by)
            entry = select_merges(
                offers, self._settings, by, self._stored and self._stored.rows
            )
            if goes_on := self._settings.allows_round(number + 1):
                entry = with_renames(entry, self._renames, by)
            counted = F.expr("count(1) AS rows")
            self._journal.write(
                number, entry.observe(observation, counted, *aggregates)
            )
        outcome = observation.get
        if goes_on:
            saved = self._journal.read_entry(number, entry.schema)
            self._upkeep += _PAIRS_PER_RENAME * self._rename_count
            self._rename_count = outcome["rows"]
            self._renames = tidy(
                saved.selectExpr(*by, "id", *NEW_COMMUNITY_COLUMNS), self._rename_count
            )
        return outcome

    def save_round(
        self, selected: DataFrame, aggregates: Iterable[Column]
    ) -> dict[str, float]:
        """Save merges that were chosen elsewhere as the next round, and return ``aggregates``."""
        observation = Observation()
        self._journal.write(
            self.last_round + 1, selected.observe(observation, *aggregates)
        )
        self.release()
        return observation.get

    def run_tail(self, few_pairs: Callable[[], DataFrame]) -> bool:
        """Run all remaining rounds of one graph in a task, which saves each as it ends.

        ``few_pairs`` gives the current pair table with totals attached, whose size the caller has
        checked. Tells whether any round was run; none is if tasks cannot write to the folder.
        """
        done, settings, write = (
            self.last_round,
            self._settings,
            self._journal.task_writer(),
        )
        if write is None:
            return False
        if settings.max_rounds is not None:
            settings = replace(settings, max_rounds=settings.max_rounds - done)

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            numbers = count(done + 1)
            if held := [batch for batch in batches if batch.num_rows]:
                pairs = pa.Table.from_batches(held)
                search_pairs(
                    pairs, settings, lambda merged: write(next(numbers), merged)
                )
            yield from ()

        few_pairs().repartition(1).mapInArrow(search, "round int").collect()
        self._journal.refresh()
        self.release()
        return self.last_round > done

    def release(self) -> None:
        """Delete the stored table. The saved rounds stay."""
        if self._stored:
            self._stored.release()
        self._stored, self._renames = None, None

    def _active_pairs(self) -> DataFrame:
        stored = tidy(self._stored.frame, self._stored.rows)
        if self._renames is None:
            return stored.filter("NOT parked")
        return contract_active_pairs(stored, self._renames, self._by)
