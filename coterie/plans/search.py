"""Stop rule, progress tracking and result type shared by the merge and move strategies."""

import logging
from collections.abc import Callable
from copy import copy
from dataclasses import replace
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coterie.functions.objective import Totals, Value, quantize_gain
from coterie.operators.quality import SCORE_COLUMNS, score_columns
from coterie.scratch import new_scratch_path
from coterie.settings import Settings

logger = logging.getLogger(__name__)

# Included in the state folder name, so that rounds saved in another format are not misread.
_STATE_LAYOUT = "v2"
# Most changes happen in these rounds. The many later ones are dominated by job startup overhead.
EARLY_ROUNDS = 10


def evaluate_stop_rule(
    before: Totals, after: Totals, settings: Settings
) -> tuple[Value, Value]:
    """Return whether to accept a round (any increase in Q) and whether to run another."""
    m = before.edge_count
    delta_q = quantize_gain(after.q - before.q, m)
    return delta_q > 0, (delta_q > 0) & (
        delta_q >= quantize_gain(settings.rise_threshold(m), m)
    )


def warn_if_threshold_too_high(totals: Totals, settings: Settings) -> None:
    """Warn if an absolute threshold is too high for two vertices joined by one edge to merge."""
    if settings.per_edge or not totals.edge_count:
        return
    if 1 / totals.edge_count + 1 / (2 * totals.vertex_count) <= settings.min_gain:
        logger.warning(
            "min_gain=%g blocks nearly every change in a graph of %d edges; consider per_edge=True",
            settings.min_gain,
            totals.edge_count,
        )


def resolve_search_folder(
    strategy: str,
    edges: DataFrame,
    start: DataFrame,
    settings: Settings,
    state_folder: str | None,
) -> str:
    """Return the folder where a search saves its rounds.

    Without ``state_folder``, this is a new scratch folder. Otherwise it is a subfolder named with a
    hash of the input and settings, so that saved rounds are never applied to a different input.
    """
    if state_folder is None:
        return new_scratch_path(edges.sparkSession, strategy)
    settings_repr = F.lit(repr(replace(settings, max_rounds=None)))
    rows = edges.selectExpr(
        "least(src, dst) AS a", "greatest(src, dst) AS b", "true AS is_edge"
    )
    rows = rows.union(start.selectExpr("id", "community", "false"))
    checksum = F.sum(F.xxhash64(*rows.columns).cast("decimal(38, 0)"))
    digest = rows.agg(
        F.md5(F.concat_ws(" ", settings_repr, checksum.cast("string")))
    ).first()[0]
    return f"{state_folder}/{strategy}-{_STATE_LAYOUT}-{digest}"


class SearchProgress:
    """Per-round totals of a search. Round 0 is the initial state; only the last can be rejected."""

    def __init__(self, start: Totals, settings: Settings):
        self.settings = settings
        self.rounds = [start]
        self.kept_rounds = 0
        self._converged = False

    @property
    def totals(self) -> Totals:
        """The totals of the best partition so far."""
        return self.rounds[self.kept_rounds]

    @property
    def next_round(self) -> int | None:
        """The number of the next round to run, or ``None`` if the search has finished."""
        round_number = len(self.rounds)
        return (
            round_number
            if not self._converged and self.settings.allows_round(round_number)
            else None
        )

    def record(self, after: Totals) -> bool:
        """Record the totals after a round and return whether the round is accepted."""
        accepted, should_continue = False, False
        if after.edge_count:
            accepted, should_continue = evaluate_stop_rule(
                self.totals, after, self.settings
            )
            logger.info(
                "round %d %s: %d communities, modularity %.6f, regularization %.6f, Q %.6f",
                len(self.rounds),
                "kept" if accepted else "undone",
                *(getattr(after, name) for name in SCORE_COLUMNS),
            )
        self.rounds.append(after)
        self.kept_rounds += bool(accepted)
        self._converged = not should_continue
        return bool(accepted)

    def replay(self, deltas: DataFrame, last_round: int) -> None:
        """Replay saved rounds from ``deltas``, which has one row per ``round`` that made changes."""
        deltas_by_round = {row["round"]: row for row in deltas.collect()}
        while self.next_round and self.next_round <= last_round:
            delta = deltas_by_round.get(self.next_round)
            self.record(self.totals.shifted(delta) if delta else self.totals)

    def history(self, spark: SparkSession) -> DataFrame:
        """Return one row per round: ``round``, the resulting counts and scores, and ``accepted``."""
        rows = [
            {
                "round": round_number,
                "accepted": round_number <= self.kept_rounds,
                **totals._asdict(),
            }
            for round_number, totals in enumerate(self.rounds)
        ]
        totals_df = spark.createDataFrame(pa.Table.from_pylist(rows))
        scores = score_columns(Totals.from_columns())
        return totals_df.select(totals_df["round"].cast("int"), *scores, "accepted")


class Detection:
    """The result of a search.

    Attributes:
        start: The initial assignment.
        history: See :meth:`SearchProgress.history`.
        kept_rounds: The number of rounds whose changes are included in the assignment.
        merges: ``(round, a, b, size)`` for every accepted merge, or ``None`` for the move strategy.
    """

    def __init__(
        self,
        start: DataFrame,
        progress: SearchProgress,
        label_vertices: Callable[[], DataFrame],
        merges: DataFrame | None = None,
    ):
        self.start = start
        self.history = progress.history(start.sparkSession)
        self._final = self.history.filter(f"round = {progress.kept_rounds}")
        self._last_round = len(progress.rounds) - 1
        self.kept_rounds = progress.kept_rounds
        self.merges = merges
        self._label_vertices = label_vertices

    @cached_property
    def assignment(self) -> DataFrame:
        """``(id, community)``, with each community labelled by its smallest id. Computed lazily."""
        return self._label_vertices()

    @property
    def quality(self) -> DataFrame:
        """One row with the graph's totals and the assignment's scores."""
        graph_columns = ("vertex_count", "edge_count", "2 * edge_count AS total_degree")
        return self._final.selectExpr(*graph_columns, *SCORE_COLUMNS)

    def after_merging(self, merge_result: "Detection") -> "Detection":
        """Combine this move search with the ``merge_result`` it started from.

        The combined history numbers rounds consecutively across both and adds a ``phase`` column.
        """
        merge_history = merge_result.history.withColumn(
            "phase", F.expr("if(round = 0, 'start', 'merge')")
        )
        move_columns = {
            "round": F.col("round") + merge_result._last_round,
            "phase": F.lit("move"),
        }
        combined = copy(self)
        combined.history = merge_history.union(
            self.history.filter("round > 0").withColumns(move_columns)
        )
        combined.start, combined.kept_rounds = (
            merge_result.start,
            merge_result.kept_rounds + self.kept_rounds,
        )
        return combined
