"""The objective ``Q = modularity + regularization``, and how one merge or move changes it.

With ``m`` edges, ``V`` vertices and ``K`` communities::

    modularity     = sum(internal_degree / 2m - (total_degree / 2m) ** 2)
    regularization = (mean density - K / V) / 2

In degree mode ``"as_written"`` a community's external degree is assumed to equal its internal
degree. This is not standard modularity; it exists to reproduce legacy scores.

Every formula accepts Spark columns, NumPy arrays and scalars, so one definition is shared wherever
it is evaluated. Counts must be passed as floats. The constants are floats too, because Spark's
analyzer needs an extra pass for each nesting level at which it inserts a cast.
"""

from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Value = Column | np.ndarray | float

STANDARD = "standard"
AS_WRITTEN = "as_written"
DEGREE_MODES = (STANDARD, AS_WRITTEN)

# Modularity changes in steps of 1 / (2m^2). Gains are quantized to this many ticks per step.
_TICKS_PER_STEP = 2.0**20
# Relative width of a Horizon. A wider one stays valid for more rounds but prunes fewer merges.
_FEWER_COMMUNITIES = 1 / 2
_HIGHER_DENSITY = 1 / 16
# Relative tolerance for density changes, well above any floating-point rounding error.
_DENSITY_TOLERANCE = 1e-12


def _if_else(condition: Value, then: Value, otherwise: Value) -> Value:
    if isinstance(condition, Column):
        return F.when(condition, then).otherwise(otherwise)
    return np.where(condition, then, otherwise)


def safe_divide(dividend: Value, divisor: Value) -> Value:
    """Divide, returning null instead of failing if a Column divisor is 0, as in an empty graph."""
    if isinstance(divisor, Column):
        return F.try_divide(F.lit(dividend), divisor)
    return dividend / divisor


class Community(NamedTuple):
    """Community statistics used by the objective. Internal edges count twice in both degrees."""

    size: Value
    internal_degree: Value
    total_degree: Value

    @classmethod
    def from_columns(cls, prefix: str = "", kind: str = "double") -> "Community":
        """Build a community from the ``<prefix><field>`` columns, cast to the type ``kind``."""
        return cls(*(F.expr(f"CAST({prefix}{name} AS {kind})") for name in cls._fields))

    def scored_degree(self, degree_mode: str) -> Value:
        """Return the total degree used in the modularity formula for ``degree_mode``."""
        if degree_mode not in DEGREE_MODES:
            raise ValueError(
                f"degree_mode must be one of {DEGREE_MODES}, got {degree_mode!r}"
            )
        return (
            self.total_degree if degree_mode == STANDARD else 2 * self.internal_degree
        )

    def plus(self, other: "Community", links: Value) -> "Community":
        """Return the union with ``other``, given ``links`` edges between the two."""
        return Community(
            self.size + other.size,
            self.internal_degree + other.internal_degree + 2.0 * links,
            self.total_degree + other.total_degree,
        )

    def minus(self, subset: "Community", links: Value) -> "Community":
        """Return the community without ``subset``, which has ``links`` edges to the remainder."""
        return Community(
            self.size - subset.size,
            self.internal_degree - subset.internal_degree - 2.0 * links,
            self.total_degree - subset.total_degree,
        )


class Totals(NamedTuple):
    """Aggregates over a partition's communities that determine its scores."""

    vertex_count: Value
    edge_count: Value
    community_count: Value
    internal_sum: Value
    square_sum: Value
    total_density: Value

    @classmethod
    def from_columns(cls) -> "Totals":
        """Build totals from the columns named after the fields."""
        return cls(*map(F.col, cls._fields))

    @property
    def modularity(self) -> Value:
        arc_count = 2 * self.edge_count
        return safe_divide(
            self.internal_sum * arc_count - self.square_sum, arc_count * arc_count
        )

    @property
    def mean_density(self) -> Value:
        return safe_divide(self.total_density, self.community_count)

    @property
    def regularization(self) -> Value:
        return (
            self.mean_density - safe_divide(self.community_count, self.vertex_count)
        ) / 2

    @property
    def q(self) -> Value:
        return self.modularity + self.regularization

    def shifted(self, shift) -> "Totals":
        """Return the totals plus ``shift``, which has one delta per name in ``VARYING_TOTALS``."""
        return self._replace(
            **{name: getattr(self, name) + shift[name] for name in VARYING_TOTALS}
        )


# The totals that depend on the partition, and not only on the graph.
VARYING_TOTALS = ("community_count", "internal_sum", "square_sum", "total_density")


class Horizon(NamedTuple):
    """Bounds on the totals that are expected to hold for several rounds of merging."""

    fewest_communities: Value
    most_communities: Value
    highest_mean_density: Value

    @classmethod
    def ahead_of(cls, totals: Totals) -> "Horizon":
        """Return the bounds for the upcoming rounds, starting from ``totals``."""
        count = totals.community_count
        min_count = count - (count - 1) * _FEWER_COMMUNITIES
        return cls(min_count, count, totals.mean_density * (1 + _HIGHER_DENSITY))

    def covers(self, totals: Totals) -> Value:
        """Return whether ``totals`` are within the bounds."""
        count = totals.community_count
        count_in_range = (self.fewest_communities <= count) & (
            count <= self.most_communities
        )
        return count_in_range & (totals.mean_density <= self.highest_mean_density)


class Gain(NamedTuple):
    """Score deltas (after minus before) for a single merge or move applied in isolation."""

    delta_modularity: Value
    delta_density: Value
    delta_regularization: Value
    delta_q: Value


def _density_fraction(size: Value, internal_degree: Value) -> tuple[Value, Value]:
    pairs = size * (size - 1.0)
    denominator = (
        F.greatest(pairs, F.lit(1.0))
        if isinstance(pairs, Column)
        else np.fmax(pairs, 1)
    )
    return _if_else(size > 1.0, internal_degree, size), denominator


def community_density(size: Value, internal_degree: Value) -> Value:
    """Return internal edges per pair of members: 1 for a singleton, 0 if empty, never clamped."""
    numerator, denominator = _density_fraction(1.0 * size, internal_degree)
    return numerator / denominator


def community_modularity(
    total_degree: Value, internal_degree: Value, graph_degree: Value
) -> Value:
    """Return one community's modularity term; ``graph_degree`` is twice the edge count."""
    degree_fraction = total_degree / graph_degree
    return internal_degree / graph_degree - degree_fraction * degree_fraction


def _density_change(before: list[Community], after: list[Community]) -> Value:
    """Return the change in total density.

    Densities are summed as fractions and divided once, so equal changes give identical doubles.
    """

    def add_fractions(left, right):
        return left[0] * right[1] + right[0] * left[1], left[1] * right[1]

    old, new = (
        reduce(
            add_fractions,
            (_density_fraction(c.size, c.internal_degree) for c in communities),
        )
        for communities in (before, after)
    )
    return (new[0] * old[1] - old[0] * new[1]) / (new[1] * old[1])


def _regularization_from_surplus(
    surplus: Value, community_count: Value, vertex_count: Value, gone: Value
) -> Value:
    """Return the change in regularization when the community count drops by ``gone``.

    ``surplus`` is the total density of the remaining communities in excess of the previous mean.
    """
    return (
        safe_divide(surplus, community_count - gone) + safe_divide(gone, vertex_count)
    ) / 2.0


def _regularization_change(density_change: Value, totals: Totals, gone: Value) -> Value:
    surplus = gone * totals.mean_density + density_change
    return _regularization_from_surplus(
        surplus, totals.community_count, totals.vertex_count, gone
    )


def merge_gain(
    a: Community,
    b: Community,
    links: Value,
    totals: Totals,
    degree_mode: str = STANDARD,
) -> Gain:
    """Return the predicted gain from merging two communities connected by ``links`` edges."""
    m = totals.edge_count
    degree_product = a.scored_degree(degree_mode) * b.scored_degree(degree_mode)
    modularity = (2.0 * m * links - degree_product) / (2.0 * m * m)
    density = _density_change([a, b], [a.plus(b, links)])
    regularization = _regularization_change(density, totals, gone=1.0)
    return Gain(modularity, density, regularization, modularity + regularization)


def merge_gain_upper_bound(gain: Gain, horizon: Horizon, vertex_count: Value) -> Value:
    """Return an upper bound on a merge's ``delta_q`` for any totals within ``horizon``.

    The modularity and density deltas are constant while both communities are unchanged. The rest
    of the gain increases with the mean density and is monotonic in the community count, so its
    maximum is at a corner of the range. The bound also holds under floating-point rounding, because
    the corner is evaluated with exactly the same operations.
    """
    surplus = horizon.highest_mean_density + gain.delta_density
    count = _if_else(
        surplus > 0.0, horizon.fewest_communities, horizon.most_communities
    )
    return gain.delta_modularity + _regularization_from_surplus(
        surplus, count, vertex_count, gone=1.0
    )


def merge_overestimate(
    a: Community, b: Community, links: Value, edge_count: Value, degree_mode: str
) -> Value:
    """Return how much :func:`merge_gain` exceeds the re-scored change; 0 in standard mode."""
    assumed = a.scored_degree(degree_mode) + b.scored_degree(degree_mode)
    actual = a.plus(b, links).scored_degree(degree_mode)
    return (actual - assumed) * (actual + assumed) / (4 * edge_count * edge_count)


def move_gain(
    vertex: Community,
    source: Community,
    target: Community,
    links_from: Value,
    links_to: Value,
    totals: Totals,
) -> Gain:
    """Return the gain from moving ``vertex`` and its self-loops from ``source`` to ``target``."""
    m, degree = totals.edge_count, vertex.total_degree
    degree_term = degree * (source.total_degree - target.total_degree - degree)
    modularity = (2.0 * m * (links_to - links_from) + degree_term) / (2.0 * m * m)
    after = [source.minus(vertex, links_from), target.plus(vertex, links_to)]
    density = _density_change([source, target], after)
    regularization = _regularization_change(
        density, totals, _if_else(source.size > 1.0, 0.0, 1.0)
    )
    return Gain(modularity, density, regularization, modularity + regularization)


class MoveTerms(NamedTuple):
    """A community's contributions to the gain of moving a vertex out of it or into it.

    The gain increases with each term, so their maxima over several states of a community give an
    upper bound for all of those states. ``left`` and ``entered`` are the density changes when a
    vertex with no links leaves or enters.
    """

    degree: Value
    negated_degree: Value
    dissolves: Value
    left: Value
    left_per_link: Value
    entered: Value
    entered_per_link: Value

    @classmethod
    def of(cls, community: Community) -> "MoveTerms":
        """Compute the terms for one community state, padded upward to absorb rounding error."""
        size, internal_degree, total_degree = community
        density = community_density(size, internal_degree)
        density_lower_bound = density - _DENSITY_TOLERANCE * (1.0 + density)
        return cls(
            total_degree,
            -total_degree,
            _if_else(size > 1.0, 0.0, 1.0),
            community_density(size - 1.0, internal_degree) - density_lower_bound,
            _if_else(size > 2.0, -community_density(size - 1.0, 2.0), 0.0),
            community_density(size + 1.0, internal_degree) - density_lower_bound,
            community_density(size + 1.0, 2.0) * (1.0 + _DENSITY_TOLERANCE),
        )


def move_gain_upper_bound(
    vertex: Community,
    source: MoveTerms,
    target: MoveTerms,
    min_links_from: Value,
    max_links_to: Value,
    totals: Totals,
    horizon: Horizon,
) -> Gain:
    """Return an upper bound on :func:`move_gain` for these terms and totals within ``horizon``."""
    m = totals.edge_count
    degree = vertex.total_degree
    self_loops = vertex.internal_degree / 2.0
    degree_term = degree * (source.degree + target.negated_degree - degree)
    modularity = (2.0 * m * (max_links_to - min_links_from) + degree_term) / (
        2.0 * m * m
    )
    target_delta = target.entered + target.entered_per_link * (
        max_links_to + self_loops
    )
    density = (
        target_delta
        + source.left
        + source.left_per_link * (min_links_from + self_loops)
    )

    def regularization_bound(surplus: Value, gone: float) -> Value:
        count = _if_else(
            surplus > 0.0, horizon.fewest_communities, horizon.most_communities
        )
        return _regularization_from_surplus(
            surplus, _if_else(count > 2.0, count, 2.0), totals.vertex_count, gone
        )

    if_retained = regularization_bound(density, gone=0.0)
    if_dissolved = regularization_bound(
        horizon.highest_mean_density - 1.0 + target_delta, gone=1.0
    )
    regularization = _if_else(
        (source.dissolves > 0.0) & (if_dissolved > if_retained),
        if_dissolved,
        if_retained,
    )
    return Gain(modularity, density, regularization, modularity + regularization)


def quantize_gain(delta_q: Value, edge_count: Value) -> Value:
    """Quantize a change in Q to a whole number of ticks for comparison.

    A tick is much smaller than any real difference but larger than floating-point noise, so
    mathematically equal gains compare as equal and are resolved by the tie-break rule.
    """
    scaled = delta_q * (2 * _TICKS_PER_STEP * edge_count * edge_count)
    return F.rint(scaled) if isinstance(scaled, Column) else np.rint(scaled)
