"""Planted-partition random graphs for evaluating community detection against ground truth."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coterie.functions.columns import total
from coterie.operators.joins import skew_safe_join
from coterie.operators.ordering import with_rank
from coterie.scratch import materialize, snapshot


def planted_graphs(
    assignment: DataFrame,
    mixing_pcts: Sequence[int],
    edges_per_vertex: int,
    seed: int = 0,
) -> DataFrame:
    """Generate ``(mixing_pct, src, draw, dst, src_community, dst_community)``, one graph per pct.

    Each vertex samples ``edges_per_vertex`` edges. An edge targets a random vertex in another
    community with probability ``mixing_pct`` percent, and otherwise another member of its own.
    Every community needs at least two members, and fewer than two communities yield no rows.
    Vertices are indexed contiguously by community, so each target is an index hashed from the
    vertex and the seed, which a single join resolves to an id.
    """
    sort_cols = ["community", "id"]
    indexed_vertices = materialize(
        with_rank(assignment.select(sort_cols), "seat", sort_cols)
    )
    range_aggs = (F.min("seat").alias("first"), F.count("*").alias("size"))
    index_ranges = indexed_vertices.groupBy("community").agg(*range_aggs)
    index_ranges = snapshot(
        index_ranges, vertices=total("size"), alone=F.count_if(F.col("size") < 2)
    )
    if index_ranges.metrics["alone"]:
        raise ValueError("every planted community needs at least two members")

    sources = skew_safe_join(indexed_vertices, index_ranges.frame, "community").filter(
        F.lit(index_ranges.rows > 1)
    )
    sources = sources.withColumn("mixing_pct", F.explode(F.lit(list(mixing_pcts))))
    sources = sources.withColumn(
        "draw", F.explode(F.sequence(F.lit(1), F.lit(edges_per_vertex)))
    )

    def hash_mod_expr(salt: int, modulus: str) -> str:
        return f"pmod(xxhash64(id, mixing_pct, draw, {seed:d}, {salt}), {modulus})"

    vertex_count = index_ranges.metrics["vertices"]
    external_index = f"(first + size + {hash_mod_expr(1, f'{vertex_count} - size')}) % {vertex_count}"
    internal_index = (
        f"first + (seat - first + 1 + {hash_mod_expr(2, 'size - 1')}) % size"
    )
    sampled_edges = sources.selectExpr(
        *("mixing_pct", "id AS src", "draw", "community AS src_community"),
        f"if({hash_mod_expr(0, '100')} < mixing_pct, {external_index}, {internal_index}) AS seat",
    )
    return skew_safe_join(sampled_edges, indexed_vertices, "seat").selectExpr(
        "mixing_pct",
        "src",
        "draw",
        "id AS dst",
        "src_community",
        "community AS dst_community",
    )
