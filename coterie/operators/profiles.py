"""Descriptive statistics for communities and the roles of their members."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coterie.functions.columns import sum_where
from coterie.functions.objective import community_density
from coterie.functions.text import normalize_category
from coterie.operators.graph import (
    endpoints,
    neighbor_arcs,
    simplify,
    tuned_for_graph_size,
)
from coterie.operators.joins import skew_safe_join, join_vertex_attributes
from coterie.operators.partition import (
    community_graph,
    intra_community_edges,
    links_by_community,
)
from coterie.operators.quality import community_sums
from coterie.scratch import materialize


def community_cuts(edges: DataFrame, assignment: DataFrame) -> DataFrame:
    """Return each community's cut size, conductance and most strongly connected neighbor."""
    is_external = F.col("neighbor_community") != F.col("community")
    sort_key = F.when(is_external, F.struct(-F.col("links"), "neighbor_community"))
    cuts = (
        community_graph(edges, assignment)
        .groupBy("community")
        .agg(
            sum_where(is_external, "links").alias("cut_edges"),
            F.sum("links").alias("degree_sum"),
            F.count_if(is_external).alias("adjacent_count"),
            F.min_by("neighbor_community", sort_key).alias("closest_community"),
        )
    )
    complement_volume = edges.agg(2 * F.count("*")).scalar() - F.col("degree_sum")
    conductance = F.try_divide(
        "cut_edges", F.least("degree_sum", complement_volume)
    ).alias("conductance")
    return cuts.select(
        "community", "cut_edges", conductance, "adjacent_count", "closest_community"
    )


def size_distribution(edges: DataFrame, assignment: DataFrame) -> DataFrame:
    """Aggregate communities into power-of-two size buckets; ``size_from`` is the lower bound."""
    size_from = F.expr("shiftleft(1L, length(bin(size)) - 1) AS size_from")
    density = community_density(F.col("size"), F.col("internal_degree"))
    return (
        community_sums(edges, assignment)
        .groupBy(size_from)
        .agg(
            F.count("*").alias("community_count"),
            F.sum("size").alias("vertex_count"),
            F.expr("sum(internal_degree) DIV 2 AS inner_edges"),
            F.avg(density).alias("mean_density"),
        )
    )


def vertex_roles(edges: DataFrame, assignment: DataFrame) -> DataFrame:
    """Return each vertex's intra-community degree, its z-score and the participation coefficient.

    A high ``inner_z`` indicates a core member and a high ``participation`` a bridge (Guimera and
    Amaral, "Functional cartography of complex metabolic networks", 2005).
    """
    is_internal = F.col("neighbor_community") == F.col("community")
    sum_of_squares = F.sum(F.pow("links", 2))
    with tuned_for_graph_size(edges):
        members = materialize(
            skew_safe_join(links_by_community(edges, assignment), assignment, "id")
            .groupBy("id", "community")
            .agg(
                F.sum("links").alias("degree"),
                sum_where(is_internal, "links").alias("inner_degree"),
                (1 - sum_of_squares / F.pow(F.sum("links"), 2)).alias("participation"),
            )
        )
    has_variance = F.min("inner_degree") < F.max("inner_degree")
    degree_stats = members.groupBy("community").agg(
        F.avg("inner_degree").alias("mean"),
        F.when(has_variance, F.stddev_pop("inner_degree")).alias("deviation"),
    )
    inner_z = "coalesce((inner_degree - mean) / deviation, 0) AS inner_z"
    return skew_safe_join(members, degree_stats, "community").selectExpr(
        "id", "community", "degree", "inner_degree", inner_z, "participation"
    )


def community_leaders(edges: DataFrame, assignment: DataFrame, top_n: int) -> DataFrame:
    """Return each community's ``top_n`` members by number of distinct intra-community neighbors."""
    by = ["community"]
    pairs = simplify(intra_community_edges(edges, assignment), by).withColumnsRenamed(
        {"a": "src", "b": "dst"}
    )
    # Add one row per member so that those without intra-community neighbors are ranked too.
    occurrences = endpoints(pairs, by).unionByName(assignment.select("community", "id"))
    counts = occurrences.groupBy("community", "id").agg(
        (F.count("*") - 1).alias("inner_neighbors")
    )
    # Spark also applies the rank limit before the shuffle, so a giant community causes no skew.
    rank = F.row_number().over(
        Window.partitionBy(*by).orderBy(F.desc("inner_neighbors"), "id")
    )
    ranked = counts.select("community", rank.alias("place"), "id", "inner_neighbors")
    return ranked.filter(F.col("place") <= top_n)


def dominant_values(
    labels: DataFrame, profiles: DataFrame, attribute: str
) -> DataFrame:
    """Return the most common ``attribute`` value per label, with its purity and lift.

    ``purity`` is the value's share among members with a non-null value. ``lift`` is the ratio of
    that share to the value's share across all communities.
    """
    values = profiles.select("id", normalize_category(attribute).alias("value"))
    members = labels.filter("community IS NOT NULL").join(values, "id", "left")
    counts = materialize(
        members.groupBy("community", "value").agg(F.count("*").alias("members"))
    )
    has_value = F.isnotnull("value")
    sort_key = F.when(has_value, F.struct(-F.col("members"), "value"))
    top_values = counts.groupBy("community").agg(
        F.sum("members").alias("size"),
        sum_where(has_value, "members").alias("known_count"),
        F.min_by("value", sort_key).alias("value"),
        F.min_by("members", sort_key).alias("top_count"),
    )
    global_counts = (
        counts.filter(has_value)
        .groupBy("value")
        .agg(F.sum("members").alias("everywhere"))
    )
    base_rate = (
        F.col("everywhere") / counts.filter(has_value).agg(F.sum("members")).scalar()
    )
    purity = F.try_divide("top_count", "known_count")
    return skew_safe_join(top_values, global_counts, "value", "left").select(
        "community",
        "size",
        "known_count",
        F.col("value").alias(f"top_{attribute}"),
        purity.alias("purity"),
        (purity / base_rate).alias("lift"),
    )


def overlapping_memberships(
    edges: DataFrame,
    assignment: DataFrame,
    min_neighbors: int = 2,
    min_strength: float = 0.5,
) -> DataFrame:
    """Extend a partition by adding each vertex to other communities it is well connected to.

    A vertex joins another community if it has at least ``min_neighbors`` distinct neighbors there,
    at least ``min_strength`` times as many as in its best-connected one, and more than expected for
    a random vertex of its degree. The last check stops giant communities absorbing every vertex.

    Returns ``(id, community, is_home, neighbors, belonging)``. ``belonging`` sums to 1 per vertex.
    """
    arcs = join_vertex_attributes(
        neighbor_arcs(edges), assignment.select("id", "community"), ["dst"]
    )
    occurrences = arcs.selectExpr(
        "src AS id", "dst_community AS community", "false AS is_home"
    )
    occurrences = occurrences.union(assignment.selectExpr("id", "community", "true"))
    aggregates = (
        F.max("is_home").alias("is_home"),
        F.count_if(~F.col("is_home")).alias("neighbors"),
    )
    with tuned_for_graph_size(edges):
        candidates = materialize(
            occurrences.groupBy("id", "community").agg(*aggregates)
        )
    vertex_stats = candidates.groupBy("id").agg(
        F.sum("neighbors").alias("degree"), F.max("neighbors").alias("strongest")
    )
    volumes = candidates.groupBy("community").agg(F.sum("neighbors").alias("volume"))
    expected = F.col("degree") * F.try_divide(
        "volume", candidates.agg(F.sum("neighbors")).scalar()
    )
    threshold = F.greatest(F.lit(min_neighbors), min_strength * F.col("strongest"))
    is_well_connected = (F.col("neighbors") >= threshold) & (
        F.col("neighbors") > expected
    )
    enriched = skew_safe_join(
        skew_safe_join(candidates, vertex_stats, "id"), volumes, "community"
    )
    with tuned_for_graph_size(edges):
        memberships = materialize(
            enriched.filter(F.col("is_home") | is_well_connected).select(
                *candidates.columns
            )
        )

    # Count the vertex itself so its home community has a nonzero weight even without neighbors.
    weight = F.col("neighbors") + F.col("is_home").cast("long")
    total_weights = memberships.groupBy("id").agg(F.sum(weight).alias("weight"))
    belonging = (weight / F.col("weight")).alias("belonging")
    return skew_safe_join(memberships, total_weights, "id").select(
        *memberships.columns, belonging
    )
