"""Options shared by the merge and move strategies."""

from dataclasses import dataclass

from coterie.functions.objective import DEGREE_MODES, STANDARD, Value, safe_divide

TIE_BREAKS = ("id", "hash")


@dataclass(frozen=True)
class Settings:
    """Scoring, ranking and stopping criteria for a search.

    Attributes:
        min_gain: A merge or move is a candidate only if its individual gain in Q exceeds this.
        tolerance: Stop after a round that improves Q by less than this. Defaults to ``min_gain``.
        per_edge: Divide both thresholds by the graph's edge count. Gains shrink as graphs grow,
            and above roughly a million vertices the absolute default rejects nearly every merge.
        max_rounds: Maximum number of rounds; unlimited if ``None``.
        degree_mode: ``"standard"`` or ``"as_written"``; see :mod:`coterie.functions.objective`.
        tie_break: ``"id"`` ranks equal gains by the lowest ids. ``"hash"`` ranks them by a hash
            of the ids, which needs far fewer matching passes when neighbors have consecutive ids.
    """

    min_gain: float = 1e-6
    tolerance: float | None = None
    per_edge: bool = False
    max_rounds: int | None = None
    degree_mode: str = STANDARD
    tie_break: str = "id"

    def __post_init__(self) -> None:
        if self.degree_mode not in DEGREE_MODES:
            raise ValueError(
                f"degree_mode must be one of {DEGREE_MODES}, got {self.degree_mode!r}"
            )
        if self.tie_break not in TIE_BREAKS:
            raise ValueError(
                f"tie_break must be one of {TIE_BREAKS}, got {self.tie_break!r}"
            )
        if self.max_rounds is not None and self.max_rounds < 0:
            raise ValueError(f"max_rounds must not be negative, got {self.max_rounds}")

    def gain_threshold(self, edge_count: Value) -> Value:
        """Return the effective ``min_gain`` for a graph with ``edge_count`` edges."""
        return (
            safe_divide(self.min_gain, edge_count) if self.per_edge else self.min_gain
        )

    def rise_threshold(self, edge_count: Value) -> Value:
        """Return the effective ``tolerance`` for a graph with ``edge_count`` edges."""
        tolerance = self.min_gain if self.tolerance is None else self.tolerance
        return safe_divide(tolerance, edge_count) if self.per_edge else tolerance

    def allows_round(self, round_number: int) -> bool:
        """Return whether the 1-based ``round_number`` is within ``max_rounds``."""
        return self.max_rounds is None or round_number <= self.max_rounds


DEFAULTS = Settings()
