"""Quality metrics for individual communities and whole partitions."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coterie.functions.columns import (
    alias_columns,
    cache_expressions,
    total,
    with_constants,
)
from coterie.functions.objective import (
    AS_WRITTEN,
    DEGREE_MODES,
    VARYING_TOTALS,
    STANDARD,
    Community,
    Totals,
    community_density,
    community_modularity,
    quantize_gain,
)
from coterie.operators.graph import degrees, simplify
from coterie.operators.joins import skew_safe_join
from coterie.operators.partition import contract_edges
from coterie.scratch import snapshot
from coterie.settings import Settings

SCORE_COLUMNS = ("community_count", "modularity", "regularization", "q")


def community_sums(edges: DataFrame, assignment: DataFrame) -> DataFrame:
    """Return ``(community, size, internal_degree, total_degree)``, the inputs to every score."""
    pairs = contract_edges(edges, assignment).selectExpr(
        "src AS a", "dst AS b", "1L AS multiplicity"
    )
    return contracted_sums(pairs, assignment)


def contracted_sums(pairs: DataFrame, assignment: DataFrame) -> DataFrame:
    """Compute :func:`community_sums` from the contracted graph's edges ``(a, b, multiplicity)``."""
    endpoint_rows = pairs.selectExpr(
        "explode(array(a, b)) AS community",
        "0L AS size",
        "if(a = b, multiplicity, 0) AS internal_degree",
        "multiplicity AS total_degree",
    )
    return combine_partial_sums(
        endpoint_rows.union(assignment.selectExpr("community", "1L", "0L", "0L"))
    )


def combine_partial_sums(partial_sums: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate partial sums into one row per community."""
    sums = (F.sum(name).alias(name) for name in Community._fields)
    return partial_sums.groupBy(*by, "community").agg(*sums)


def singleton_sums(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute :func:`community_sums` for the singleton partition, which requires no join."""
    return degrees(edges, by).selectExpr(
        *by,
        "id AS community",
        "1L AS size",
        "2 * loops AS internal_degree",
        "degree AS total_degree",
    )


def _contribution(community: Community, degree_mode: str) -> dict[str, Column]:
    """Return a community's contribution to the totals, in types with order-independent sums."""
    degree = community.scored_degree(degree_mode).cast("decimal(17, 0)")
    density = community_density(community.size, community.internal_degree)
    return {
        "community_count": (community.size > 0).cast("long"),
        "internal_sum": community.internal_degree.cast("long"),
        "square_sum": degree * degree,
        "total_density": density.cast("decimal(34, 18)"),
    }


@cache_expressions
def totals_aggregates(degree_mode: str = STANDARD) -> Mapping[str, Column]:
    """Return an aggregate expression over :func:`community_sums` for each field of ``Totals``."""
    terms = _contribution(Community.from_columns(), degree_mode)
    sums = {
        "vertex_count": total("size"),
        "edge_count": total("total_degree") / 2,
        **{name: total(term) for name, term in terms.items()},
    }
    return {name: value.cast("double") for name, value in sums.items()}


def totals_delta_aggregates(
    before: Sequence[Community], after: Sequence[Community], degree_mode: str
) -> dict[str, Column]:
    """Return deltas for ``Totals.shifted``, where each row replaces ``before`` with ``after``."""
    old, new = (
        [_contribution(community, degree_mode) for community in side]
        for side in (before, after)
    )

    def compute_delta(name: str) -> Column:
        added, removed = (
            reduce(add, (terms[name] for terms in side)) for side in (new, old)
        )
        return added - removed

    return {name: total(compute_delta(name)).cast("double") for name in VARYING_TOTALS}


def materialize_with_totals(
    sums: DataFrame, degree_mode: str = STANDARD
) -> tuple[DataFrame, Totals]:
    """Materialize ``sums`` and return the result with the partition's totals."""
    sums_snapshot = snapshot(sums, **totals_aggregates(degree_mode))
    return sums_snapshot.frame, Totals(**sums_snapshot.metrics)


def attach_totals(frame: DataFrame, totals: Totals) -> DataFrame:
    """Add the totals as constant columns, for expressions built on ``Totals.from_columns``."""
    return with_constants(
        frame, {name: float(value) for name, value in totals._asdict().items()}
    )


def filter_by_gain(
    changes: DataFrame,
    delta_q: Column,
    settings: Settings,
    columns: Sequence[Column | str],
) -> DataFrame:
    """Return ``columns`` and ``priority`` for the changes whose gain exceeds the threshold.

    ``changes`` must have totals attached. ``priority`` is the gain, quantized so ties are exact.
    """
    m = F.col("edge_count")
    scored = changes.select(*columns, quantize_gain(delta_q, m).alias("priority"), m)
    return scored.withColumn("priority", _priority_if_over_threshold(settings)).drop(
        "edge_count"
    )


@cache_expressions
def _priority_if_over_threshold(settings: Settings) -> Column:
    # Predicate pushdown would copy the whole scoring expression into a filter, making the generated
    # method too large for the JVM to compile. Use explode instead, which is not pushed down.
    m = F.col("edge_count")
    exceeds_threshold = F.col("priority") > quantize_gain(settings.gain_threshold(m), m)
    return F.explode(F.when(exceeds_threshold, F.array("priority")))


def score_columns(totals: Totals) -> list[Column]:
    """Build a partition's count and score columns from column-valued totals."""
    return alias_columns(
        {
            "vertex_count": totals.vertex_count.cast("long"),
            "edge_count": totals.edge_count.cast("long"),
            "community_count": totals.community_count.cast("long"),
            "modularity": totals.modularity,
            "total_density": F.when(totals.community_count > 0, totals.total_density),
            "regularization": totals.regularization,
            "q": totals.q,
        }
    )


def partition_quality(
    edges: DataFrame, assignment: DataFrame, degree_mode: str = STANDARD
) -> DataFrame:
    """Return one row of :func:`score_columns`. Without edges, counts are 0 and scores are null."""
    totals = Totals(**totals_aggregates(degree_mode))
    return community_sums(edges, assignment).agg(*score_columns(totals))


def quality_by_degree_mode(edges: DataFrame, assignment: DataFrame) -> DataFrame:
    """Compute :func:`partition_quality` with one row per ``degree_mode``, in a single pass."""

    def build_score_struct(mode: str) -> Column:
        totals = Totals(**totals_aggregates(mode))
        return F.struct(F.lit(mode).alias("degree_mode"), *score_columns(totals))

    mode_scores = F.array(*map(build_score_struct, DEGREE_MODES)).alias("modes")
    return community_sums(edges, assignment).agg(mode_scores).select(F.inline("modes"))


def quality_per_trial(
    edges: DataFrame, labels: DataFrame, trials: DataFrame
) -> DataFrame:
    """Return :func:`score_columns` and ``unlabelled_count`` for each row of ``trials(trial)``.

    ``labels(trial, id, community)`` must be unique on trial and id, with no nulls. Unlabeled
    vertices are singletons and are never enumerated per trial: each trial starts from the singleton
    partition's totals, subtracts its labeled vertices' contributions and adds their communities'.
    """
    singletons, base_totals = materialize_with_totals(singleton_sums(edges))
    members = labels.join(singletons.withColumnRenamed("community", "id"), "id")
    labeled_edges = skew_safe_join(
        simplify(edges), labels.withColumnRenamed("id", "a"), "a"
    )
    intra_edges = skew_safe_join(
        labeled_edges, labels.withColumnRenamed("id", "b"), ["b", "trial", "community"]
    )
    internal_degrees = intra_edges.selectExpr(
        "trial", "community", "2 * multiplicity AS internal_degree"
    )
    communities = combine_partial_sums(
        members.unionByName(internal_degrees, allowMissingColumns=True), ["trial"]
    )

    totals = F.struct(*alias_columns(totals_aggregates()))
    for name, df in {"alone": members, "grouped": communities}.items():
        trials = trials.join(
            df.groupBy("trial").agg(totals.alias(name)), "trial", "left"
        )
    deltas = {
        name: F.expr(f"coalesce(grouped.{name} - alone.{name}, 0)")
        for name in VARYING_TOTALS
    }
    unlabeled_count = base_totals.vertex_count - F.expr(
        "coalesce(alone.vertex_count, 0)"
    )
    scores = score_columns(Totals(*map(F.lit, base_totals)).shifted(deltas))
    return trials.select(
        "trial", unlabeled_count.cast("long").alias("unlabelled_count"), *scores
    )


def community_stats(
    edges: DataFrame, assignment: DataFrame, degree_mode: str = STANDARD
) -> DataFrame:
    """Return each community's size, internal and external degree, density and modularity term.

    ``modularity_as_written`` always uses the legacy formula, regardless of ``degree_mode``.
    """
    community = Community.from_columns(kind="long")
    graph_degree = edges.agg(2 * F.count("*")).scalar()

    def modularity(mode: str) -> Column:
        degree = community.scored_degree(mode)
        return community_modularity(degree, community.internal_degree, graph_degree)

    external_degree = community.scored_degree(degree_mode) - community.internal_degree
    return community_sums(edges, assignment).select(
        "community",
        "size",
        "internal_degree",
        external_degree.alias("external_degree"),
        community_density(community.size, community.internal_degree).alias("density"),
        modularity(degree_mode).alias("modularity"),
        modularity(AS_WRITTEN).alias("modularity_as_written"),
    )
