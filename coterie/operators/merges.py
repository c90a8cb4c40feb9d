"""The steps of a merge round: find adjacent communities, then score, select and merge pairs."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coterie.functions.columns import alias_columns, cache_expressions
from coterie.functions.objective import (
    Community,
    Gain,
    Horizon,
    Totals,
    merge_gain,
    merge_gain_upper_bound,
    merge_overestimate,
    quantize_gain,
)
from coterie.operators.components import forest_roots
from coterie.operators.graph import edge_multiplicities, simplify
from coterie.operators.joins import skew_safe_join, join_vertex_attributes
from coterie.operators.matching import priority_sort_key, greedy_matching
from coterie.operators.partition import contract_edges
from coterie.operators.quality import (
    attach_totals,
    contracted_sums,
    totals_delta_aggregates,
    materialize_with_totals,
    filter_by_gain,
)
from coterie.scratch import snapshot
from coterie.settings import DEFAULTS, Settings

SIDES = ("a", "b")
# The pair table is denormalized with both communities' sums, so scoring needs no join.
SIDE_FIELDS = ("", *(f"_{name}" for name in Community._fields))
PAIR_COLUMNS = (*(f"{side}{field}" for side in SIDES for field in SIDE_FIELDS), "links")
# A rename table maps each merged ``id`` to its new community and that community's sums.
NEW_COMMUNITY_COLUMNS = tuple(f"new{field}" for field in SIDE_FIELDS)

_MERGED_COMMUNITY_EXPRS = (
    "a",
    "a_size + b_size",
    "a_internal_degree + b_internal_degree + 2 * links",
    "a_total_degree + b_total_degree",
)
_IS_RENAMED_EXPR = "(a_new IS NOT NULL OR b_new IS NOT NULL)"


def adjacent_pairs(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(a, b, links)`` with ``a < b``, for a graph whose vertices represent communities."""
    return simplify(edges, by).withColumnRenamed("multiplicity", "links")


def merge_candidates(edges: DataFrame, assignment: DataFrame) -> DataFrame:
    """Return ``(a, b, links)``: one row per pair of adjacent communities, with its edge count."""
    return adjacent_pairs(contract_edges(edges, assignment))


def build_pair_table(
    candidates: DataFrame, sums: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join community sums to both sides of each merge candidate, returning ``PAIR_COLUMNS``."""
    joined = join_vertex_attributes(
        candidates, sums.withColumnRenamed("community", "id"), SIDES, by=by
    )
    return joined.select(*by, *PAIR_COLUMNS)


class Adjacency(NamedTuple):
    """The adjacent communities that are candidates for merging.

    Attributes:
        pairs: The pair table, not yet materialized.
        links: ``(a, b, links)`` with ``a < b``. Multiple rows for the same pair must be summed.
        sums: Each community's sums.
        rows: An upper bound on the row count of ``links``.
    """

    pairs: DataFrame
    links: DataFrame
    sums: DataFrame
    rows: int


def compute_adjacency_and_totals(
    edges: DataFrame, assignment: DataFrame, degree_mode: str
) -> tuple[Adjacency, Totals]:
    """Compute the adjacent communities and the totals of a partition in one pass over the edges."""
    contracted = snapshot(edge_multiplicities(contract_edges(edges, assignment)))
    sums, totals = materialize_with_totals(
        contracted_sums(contracted.frame, assignment), degree_mode
    )
    links = contracted.frame.filter("a <> b").toDF(*SIDES, "links")
    return (
        Adjacency(build_pair_table(links, sums), links, sums, contracted.rows),
        totals,
    )


def compute_pairs_and_totals(
    edges: DataFrame, assignment: DataFrame, degree_mode: str
) -> tuple[DataFrame, Totals]:
    """Compute the pair table and the totals of a partition."""
    adjacency, totals = compute_adjacency_and_totals(edges, assignment, degree_mode)
    return adjacency.pairs, totals


def _pair_columns() -> tuple[Community, Community, Column]:
    return (
        Community.from_columns("a_"),
        Community.from_columns("b_"),
        F.col("links").cast("double"),
    )


@cache_expressions
def _merge_gain_from_columns(degree_mode: str) -> Gain:
    return merge_gain(*_pair_columns(), Totals.from_columns(), degree_mode)


def filter_pairs_by_gain(
    pairs: DataFrame, settings: Settings, by: Sequence[str] = ()
) -> DataFrame:
    """Keep the pairs above the gain threshold and add ``priority``. Totals must be attached."""
    return filter_by_gain(
        pairs,
        _merge_gain_from_columns(settings.degree_mode).delta_q,
        settings,
        [*by, *PAIR_COLUMNS],
    )


@cache_expressions
def is_prunable(settings: Settings) -> Column:
    """Flag the pairs that cannot pass the threshold within the ``Horizon`` of the attached totals.

    The flag stays valid until either community merges.
    """
    totals = Totals.from_columns()
    m = totals.edge_count
    horizon = Horizon.ahead_of(totals)
    upper_bound = merge_gain_upper_bound(
        _merge_gain_from_columns(settings.degree_mode), horizon, totals.vertex_count
    )
    return (
        quantize_gain(upper_bound, m) <= quantize_gain(settings.gain_threshold(m), m)
    ).alias("parked")


def merge_gains(
    edges: DataFrame, assignment: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score each merge independently, and keep those above the gain threshold.

    Returns ``a``, ``b``, ``links``, the fields of ``Gain``, ``priority`` for ranking, and
    ``rescored_delta_q``, which differs from ``delta_q`` only in the legacy degree mode.
    """
    pairs = attach_totals(
        *compute_pairs_and_totals(edges, assignment, settings.degree_mode)
    )
    gain = _merge_gain_from_columns(settings.degree_mode)
    overestimate = merge_overestimate(
        *_pair_columns(), F.col("edge_count"), settings.degree_mode
    )
    gain_columns = alias_columns(
        {**gain._asdict(), "rescored_delta_q": gain.delta_q - overestimate}
    )
    return filter_by_gain(
        pairs, gain.delta_q, settings, [*SIDES, "links", *gain_columns]
    )


def select_merges(
    gains: DataFrame,
    settings: Settings = DEFAULTS,
    by: Sequence[str] = (),
    max_rows: int | None = None,
) -> DataFrame:
    """Select merges by descending gain, skipping any with an already matched community."""
    return greedy_matching(
        gains, SIDES, priority_sort_key(SIDES, settings.tie_break), by, max_rows
    )


def apply_merges(assignment: DataFrame, selected: DataFrame) -> DataFrame:
    """Merge each disjoint pair in ``selected(a, b)`` into ``a``; ``merged`` flags its members."""
    targets = selected.selectExpr("explode(array(a, b)) AS community", "a AS _target")
    relabelled = skew_safe_join(assignment, targets, "community", "left").withColumns(
        {
            "community": F.coalesce("_target", "community"),
            "merged": F.isnotnull("_target"),
        }
    )
    return relabelled.select(*assignment.columns, "merged")


def validate_proposals(labels: DataFrame, proposals: DataFrame) -> DataFrame:
    """Add a ``problem`` column to proposed merges ``(a, b, score)``; it is null for valid rows."""
    known_labels = (
        labels.selectExpr("community AS id", "true AS known").dropna().distinct()
    )
    rejection_reason = (
        F.when(F.isnull("a") | F.isnull("b"), "null_label")
        .when(F.col("a") == F.col("b"), "same_label")
        .when(F.isnull("a_known") | F.isnull("b_known"), "unknown_label")
        .when(F.isnull("score") | F.isnan("score") | (F.col("score") <= 0), "bad_score")
    )
    joined = join_vertex_attributes(proposals, known_labels, SIDES, "left")
    return joined.select(*proposals.columns, rejection_reason.alias("problem"))


def select_proposals(valid_proposals: DataFrame) -> DataFrame:
    """Select proposed merges by descending score. Duplicate pairs keep their highest score."""
    pair_key = [F.least(*SIDES).alias("a"), F.greatest(*SIDES).alias("b")]
    return select_merges(
        valid_proposals.groupBy(*pair_key).agg(F.max("score").alias("priority"))
    )


def with_renames(
    selected: DataFrame, previous_renames: DataFrame | None, by: Sequence[str] = ()
) -> DataFrame:
    """Return the renames ``(id, *NEW_COMMUNITY_COLUMNS)`` after merging disjoint pairs.

    The merges are applied on top of ``previous_renames``, which must be small if given.
    Each ``selected`` pair's columns are populated on one row and null on the others, so a single
    write records both this round's merges and the next round's starting state.
    """
    pair_expr = f"struct({', '.join(PAIR_COLUMNS)}) AS pair"
    renames = selected.selectExpr(
        *by, pair_expr, "inline(array(struct(a id, a new), struct(b id, b new)))"
    )
    value_exprs = _MERGED_COMMUNITY_EXPRS
    if previous_renames is not None:
        # Propagate each merged pair to all previous renames into its two communities. Those include
        # the community's own id, which makes the pair's row redundant.
        community_window = f"OVER (PARTITION BY {', '.join((*by, 'new'))})"
        renames = renames.unionByName(
            previous_renames, allowMissingColumns=True
        ).selectExpr(
            "* EXCEPT (pair)",
            f"first(pair, true) {community_window} AS pair",
            f"count(1) {community_window} AS n",
        )
        renames = renames.filter("n = 1 OR new_size IS NOT NULL")
        value_exprs = [
            f"coalesce({merged}, {previous})"
            for merged, previous in zip(_MERGED_COMMUNITY_EXPRS, NEW_COMMUNITY_COLUMNS)
        ]
    return renames.selectExpr("*", "pair.*").selectExpr(
        *by,
        "id",
        *(
            f"{expr} AS {column}"
            for expr, column in zip(value_exprs, NEW_COMMUNITY_COLUMNS)
        ),
        *(f"if(id = b, {column}, NULL) AS {column}" for column in PAIR_COLUMNS),
    )


def compose_renames(merged_pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the cumulative renames from the pairs that merged in each ``round``."""
    merged_exprs = (
        f"{expr} AS {column}"
        for expr, column in zip(_MERGED_COMMUNITY_EXPRS, NEW_COMMUNITY_COLUMNS)
    )
    aggregates = (
        F.max_by(column, "round").alias(column) for column in NEW_COMMUNITY_COLUMNS[1:]
    )
    latest_sums = (
        merged_pairs.selectExpr(*by, "round", *merged_exprs)
        .groupBy(*by, "new")
        .agg(*aggregates)
    )
    roots = forest_roots(merged_pairs.selectExpr(*by, "b AS id", "a AS parent"), by)
    id_mapping = roots.union(
        roots.select(*by, "root").distinct().select(*by, "root", "root")
    )
    return skew_safe_join(
        id_mapping.withColumnRenamed("root", "new"), latest_sums, [*by, "new"]
    )


def contract_pairs(
    pairs: DataFrame,
    renames: DataFrame,
    by: Sequence[str] = (),
    broadcast: bool = False,
) -> DataFrame:
    """Apply ``renames`` to the pair table without rescanning the edges.

    With ``broadcast``, the renames are broadcast and only the affected pairs are shuffled. The
    caller must check that they are small enough.
    """
    relabelled = join_vertex_attributes(
        pairs, F.broadcast(renames) if broadcast else renames, SIDES, "left", by
    )
    if not broadcast:
        return _reaggregate_pairs(relabelled, by)
    unchanged = relabelled.filter(f"NOT {_IS_RENAMED_EXPR}").select(*by, *PAIR_COLUMNS)
    return _reaggregate_pairs(relabelled.filter(_IS_RENAMED_EXPR), by).union(unchanged)


def contract_active_pairs(
    pairs: DataFrame, renames: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`contract_pairs`, but drop pruned (``parked``) pairs that no rename affects.

    ``renames`` must be small enough to broadcast.
    """
    for side in SIDES:
        prefixed_columns = (
            f"{column} AS {side}_{column}" for column in NEW_COMMUNITY_COLUMNS
        )
        side_renames = F.broadcast(
            renames.selectExpr(*by, f"id AS {side}", *prefixed_columns)
        )
        pairs = pairs.join(side_renames, [*by, side], "left")
    return _reaggregate_pairs(pairs.filter(f"NOT parked OR {_IS_RENAMED_EXPR}"), by)


def _reaggregate_pairs(relabelled: DataFrame, by: Sequence[str]) -> DataFrame:
    a, b = (f"coalesce({side}_new, {side})" for side in SIDES)
    columns = [
        f"""if({a} < {b}, coalesce({side}_new{field}, {side}{field}),
                          coalesce({other}_new{field}, {other}{field})) AS {side}{field}"""
        for side, other in (SIDES, SIDES[::-1])
        for field in SIDE_FIELDS
    ]
    inter_community_pairs = relabelled.filter(f"{a} <> {b}").selectExpr(
        *by, *columns, "links"
    )
    return inter_community_pairs.groupBy(*_pair_key(*by)).agg(
        F.expr("sum(links) AS links")
    )


@cache_expressions
def _pair_key(*by: str) -> list[Column]:
    return [F.col(name) for name in (*by, *PAIR_COLUMNS[:-1])]


@cache_expressions
def merge_delta_aggregates(degree_mode: str) -> list[Column]:
    """Return aggregates for the change in totals from merging disjoint pairs. Nulls count as 0.

    Gains are not additive, because each assumes that it alone changes the community count.
    """
    a, b, links = _pair_columns()
    return alias_columns(
        totals_delta_aggregates([a, b], [a.plus(b, links)], degree_mode)
    )
