"""Jaccard similarity self-join on vertex neighbor sets."""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coterie.functions.columns import alias_columns, hash_bitmap_agg
from coterie.operators.graph import neighbor_arcs, neighbor_counts, tuned_for_graph_size
from coterie.operators.joins import Sieve, skew_safe_join, join_vertex_attributes
from coterie.operators.ordering import with_rank
from coterie.scratch import materialize, snapshot, temporary_tables
from coterie.session import task_rows

# Extend a signature if self-joining on it would produce over this many times as many rows.
_FREQUENT_SIGNATURE_THRESHOLD = 2


def similar_vertices(
    edges: DataFrame, min_jaccard: float, min_neighbors: int
) -> DataFrame:
    """Return ``(a, b, jaccard)`` for each pair ``a < b`` whose neighbor sets meet ``min_jaccard``.

    The result is exact: all :func:`candidate_pairs` are verified against their full neighbor sets.
    """
    if not 0 < min_jaccard <= 1:
        raise ValueError(
            f"min_jaccard must be above 0 and at most 1, got {min_jaccard}"
        )
    threshold = Fraction(min_jaccard).limit_denominator(10**6)
    with tuned_for_graph_size(edges), temporary_tables() as retain:
        arcs = materialize(neighbor_arcs(edges).select("src", "dst"))
        candidates = snapshot(
            candidate_pairs(arcs, threshold, min_neighbors).distinct()
        )
        x_arcs, y_arcs = (
            Sieve.of(candidates.frame, key, candidates.rows).passed(
                arcs.toDF(key, "dst"), key
            )
            for key in "xy"
        )
        common_neighbors = skew_safe_join(
            skew_safe_join(candidates.frame, y_arcs, "y"),
            x_arcs,
            ["x", "dst"],
            "left_semi",
        )
        overlap_counts = retain(
            common_neighbors.groupBy(*candidates.frame.columns).count()
        )
    return overlap_counts.filter(
        _jaccard_threshold_expr(threshold, "count", "x_size", "y_size")
    ).selectExpr(
        "least(x, y) AS a",
        "greatest(x, y) AS b",
        "count / (x_size + y_size - count) AS jaccard",
    )


def candidate_pairs(
    arcs: DataFrame, threshold: Fraction, min_neighbors: int
) -> DataFrame:
    """Return ``(x, y, x_size, y_size)`` at least once per similar pair; ``y`` is the smaller set.

    Prefix filter: with each vertex's neighbors sorted by ascending frequency, two similar sets must
    share a neighbor in their prefixes, and hubs sort last (Xiao, Wang, Lin and Yu, "Efficient
    similarity joins for near duplicate detection", 2008). If a prefix neighbor is still frequent,
    the *signature* (the join key) is extended with the next shared neighbor, up to the minimum
    overlap of any similar pair.

    Bitmap filter: each set is also hashed into the 64-bit ``bits`` column. Each differing bit
    implies a neighbor that is in only one of the two sets, which prunes most pairs before the
    shuffle (Sandes, Teodoro and Melo, "Bitmap filter: speeding up exact set similarity joins with
    bitwise operations", 2020).
    """
    p, q = threshold.as_integer_ratio()
    candidate_dfs = []
    max_length = max(1, math.ceil(threshold * min_neighbors))
    eligible = _rank_neighbors_by_frequency(arcs).filter(F.col("size") >= min_neighbors)
    # At most `spare` of a set's neighbors are missing from a similar set, which bounds `skipped`.
    ranked = eligible.selectExpr("*", f"({q - p} * size) DIV {q} AS spare")
    ranked = materialize(ranked.filter(f"rarer < spare + {max_length}"))
    signatures = ranked.selectExpr(
        "dst AS signature", "src", "size", "spare", "bits", "rarer AS skipped"
    ).filter("skipped <= spare")

    for length in range(1, max_length + 1):
        if length == max_length:
            candidate_dfs.append(_join_on_signature(materialize(signatures), threshold))
            break
        flagged = snapshot(
            _flag_frequent_signatures(signatures, threshold),
            crowded=F.count_if("crowded"),
        )
        candidate_dfs.append(
            _join_on_signature(flagged.frame.filter("NOT crowded"), threshold)
        )
        if not flagged.metrics["crowded"]:
            break
        next_ranks = F.explode(
            F.expr(f"sequence({length} + skipped, {length} + spare)")
        )
        extensions = flagged.frame.filter("crowded").withColumn("rarer", next_ranks)
        src_filter = Sieve.of(
            flagged.frame.filter("crowded"), "src", flagged.metrics["crowded"]
        )
        next_neighbors = src_filter.passed(ranked.select("src", "rarer", "dst"), "src")
        signatures = extensions.join(next_neighbors, ["src", "rarer"]).selectExpr(
            "xxhash64(signature, dst) AS signature",
            *("src", "size", "spare", "bits"),
            f"rarer - {length} AS skipped",
        )
    return reduce(DataFrame.union, candidate_dfs)


def _rank_neighbors_by_frequency(arcs: DataFrame) -> DataFrame:
    """Return ``(src, dst, rarer, size, bits)`` for each arc.

    ``rarer`` is the zero-based frequency rank of ``dst`` in the neighbor set of ``src``; ``size``
    and ``bits`` are that set's size and bitmap.
    """
    max_task_rows = task_rows(arcs.sparkSession)
    counts = materialize(neighbor_counts(arcs))
    hub_snapshot = snapshot(
        counts.filter(F.col("neighbors") > max_task_rows).selectExpr("id AS src")
    )
    hubs = (
        F.broadcast(hub_snapshot.frame)
        if hub_snapshot.rows <= max_task_rows
        else hub_snapshot.frame
    )
    non_hub_arcs, hub_arcs = (
        skew_safe_join(arcs, hubs, "src", how) for how in ("left_anti", "left_semi")
    )
    set_aggregates = {"size": F.count("*"), "bits": hash_bitmap_agg("dst")}
    sort_columns = ["dst_neighbors", "dst"]
    src_window = Window.partitionBy("src")
    ranked = join_vertex_attributes(non_hub_arcs, counts, ["dst"]).select(
        *("src", "dst"),
        (F.row_number().over(src_window.orderBy(*sort_columns)) - 1)
        .cast("long")
        .alias("rarer"),
        *(
            aggregate.over(src_window).alias(name)
            for name, aggregate in set_aggregates.items()
        ),
    )
    if not hub_snapshot.rows:
        return ranked
    ranked_hub_arcs = with_rank(
        join_vertex_attributes(hub_arcs, counts, ["dst"]),
        "rarer",
        sort_columns,
        by=["src"],
    )
    hub_stats = hub_arcs.groupBy("src").agg(*alias_columns(set_aggregates))
    return ranked.union(
        skew_safe_join(ranked_hub_arcs, hub_stats, "src").select(*ranked.columns)
    )


def _jaccard_threshold_expr(
    threshold: Fraction, overlap: str, size_x: str, size_y: str
) -> str:
    p, q = threshold.as_integer_ratio()
    return f"{p + q} * ({overlap}) >= {p} * ({size_x} + {size_y})"


def _indexing_prefix_expr(threshold: Fraction) -> str:
    return _jaccard_threshold_expr(threshold, "size - skipped", "size", "size")


def _flag_frequent_signatures(signatures: DataFrame, threshold: Fraction) -> DataFrame:
    pair_count = f"double(count(*) - 1) * count_if({_indexing_prefix_expr(threshold)})"
    is_frequent = F.expr(
        f"{pair_count} > {_FREQUENT_SIGNATURE_THRESHOLD} * sum(spare - skipped + 1) AS crowded"
    )
    return skew_safe_join(
        signatures, signatures.groupBy("signature").agg(is_frequent), "signature"
    )


def _join_on_signature(signatures: DataFrame, threshold: Fraction) -> DataFrame:
    """Self-join on signature and return the pairs that could still meet the threshold.

    The overlap bound assumes that the signature consists of the pair's rarest shared neighbors.
    """

    def select_side(df: DataFrame, side: str) -> DataFrame:
        columns = (
            f"src AS {side}",
            f"size AS {side}_size",
            f"size - skipped AS {side}_left",
        )
        return df.selectExpr("signature", *columns, f"bits AS {side}_bits")

    max_overlap = "(x_size + y_size - bit_count(x_bits ^ y_bits)) DIV 2"
    return (
        skew_safe_join(
            select_side(signatures, "x"),
            select_side(signatures.filter(_indexing_prefix_expr(threshold)), "y"),
            "signature",
        )
        .filter("y_size < x_size OR (y_size = x_size AND y < x)")
        .filter(
            _jaccard_threshold_expr(
                threshold, "least(x_left, y_left)", "x_size", "y_size"
            )
        )
        .filter(_jaccard_threshold_expr(threshold, max_overlap, "x_size", "y_size"))
        .select("x", "y", "x_size", "y_size")
    )
