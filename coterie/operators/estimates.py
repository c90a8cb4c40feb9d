"""Cheap estimates from sketches and samples, for profiling a graph before a long run."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coterie.operators.graph import endpoints, tuned_for_graph_size, symmetrize
from coterie.operators.joins import skew_safe_join, join_vertex_attributes
from coterie.operators.partition import align_partition
from coterie.operators.quality import partition_quality
from coterie.scratch import materialize

# A HyperLogLog sketch with 2 ** bits registers has a standard error of about 1 / sqrt(2 ** bits).
_GRAPH_SKETCH_BITS = 15
_VERTEX_SKETCH_BITS = 12


def approx_graph_summary(edges: DataFrame) -> DataFrame:
    """Return one row of exact edge and loop counts and approximate distinct vertex and pair counts.

    The edges are scanned once, and only the sketches are shuffled.
    """

    def build_sketch(column: Column | str) -> Column:
        return F.hll_sketch_agg(column, _GRAPH_SKETCH_BITS)

    pair_hash = F.xxhash64(F.least("src", "dst"), F.greatest("src", "dst"))
    return edges.agg(
        F.count("*").alias("edge_count"),
        F.count_if(F.col("src") == F.col("dst")).alias("loop_count"),
        F.hll_sketch_estimate(
            F.hll_union(build_sketch("src"), build_sketch("dst"))
        ).alias("vertex_estimate"),
        F.hll_sketch_estimate(build_sketch(pair_hash)).alias("pair_estimate"),
    )


def approx_hubs(edges: DataFrame, min_share: float) -> DataFrame:
    """Return ``(id, degree_estimate)`` for vertices with at least ``min_share`` of total degree.

    A frequent-items sketch yields at most ``2 / min_share`` candidates, including every such
    vertex. Only the candidates are counted. ``min_share`` must be at least 0.0002.
    """
    endpoint_ids = endpoints(edges)
    candidates = endpoint_ids.stat.freqItems(["id"], min_share / 2).select(
        F.explode("id_freqItems").alias("id")
    )
    counts = (
        endpoint_ids.join(F.broadcast(candidates), "id", "left_semi")
        .groupBy("id")
        .count()
    )
    hubs = counts.filter(
        F.col("count") / edges.agg(2 * F.count("*")).scalar() >= min_share
    )
    return hubs.withColumnRenamed("count", "degree_estimate")


def approx_reach(edges: DataFrame, assignment: DataFrame) -> DataFrame:
    """Count the vertices within one and two hops of any member of each community.

    Returns ``(community, size, reach_1, reach_2)``. ``reach_1`` is exact. For ``reach_2``, each
    vertex's neighbors are aggregated into a HyperLogLog sketch of bounded size, and the sketches
    within one hop of a community are unioned. Paths through a hub therefore cost one sketch per
    community instead of one row per path.
    """
    arcs = symmetrize(edges.select("src", "dst"))
    sketches = (
        arcs.union(assignment.select("id", "id"))
        .groupBy(F.col("src").alias("id"))
        .agg(F.hll_sketch_agg("dst", _VERTEX_SKETCH_BITS).alias("sketch"))
    )
    labelled_arcs = join_vertex_attributes(
        arcs, assignment.select("id", "community"), ["src"]
    )
    one_hop_vertices = (
        assignment.selectExpr("community", "id", "true AS is_member")
        .union(labelled_arcs.selectExpr("src_community", "dst", "false"))
        .groupBy("community", "id")
        .agg(F.max("is_member").alias("is_member"))
    )
    two_hop_estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    reach = (
        skew_safe_join(one_hop_vertices, sketches, "id")
        .groupBy("community")
        .agg(
            F.count_if("is_member").alias("size"),
            F.count("*").alias("reach_1"),
            F.greatest(F.count("*"), two_hop_estimate).alias("reach_2"),
        )
    )
    with tuned_for_graph_size(edges):
        return materialize(reach)


def sampled_modularity(
    edges: DataFrame, labels: DataFrame, fraction: float, seed: int = 0
) -> DataFrame:
    """Return one row ``(edge_count, sample_count, modularity_estimate)`` from an edge sample.

    Modularity is computed from edge proportions, which a uniform sample preserves.
    """
    sample = materialize(edges.sample(fraction, seed=seed))
    quality = partition_quality(sample, align_partition(sample, labels))
    estimate = quality.selectExpr(
        "edge_count AS sample_count", "modularity AS modularity_estimate"
    )
    return estimate.select(edges.agg(F.count("*")).scalar().alias("edge_count"), "*")
