"""Transformations and summary statistics for an undirected multigraph."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coterie.functions.columns import total, sum_where
from coterie.operators.joins import validate_group_sizes, join_vertex_attributes
from coterie.operators.ordering import with_rank
from coterie.scratch import eager_shuffle_cleanup, snapshot
from coterie.session import limit_task_size, task_rows


@contextmanager
def tuned_for_graph_size(edges: DataFrame, rows_per_edge: int = 2) -> Iterator[None]:
    """Limit task size for the enclosed queries, and clean up their shuffle files as they finish."""
    spark = edges.sparkSession
    with eager_shuffle_cleanup(spark), limit_task_size(
        spark, rows_per_edge * edges.count()
    ):
        yield


def validate_edges(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Cast the endpoints to ``BIGINT``. A null endpoint fails the job when it is read."""
    endpoint_exprs = [
        f"coalesce(CAST({endpoint} AS BIGINT), raise_error('an edge has a null {endpoint}')) AS {endpoint}"
        for endpoint in ("src", "dst")
    ]
    return edges.selectExpr(*by, *endpoint_exprs)


def symmetrize(edges: DataFrame, ends: Sequence[str] = ("src", "dst")) -> DataFrame:
    """Expand each edge into two arcs ``(src, dst)``, one per direction, keeping other columns."""
    a, b = ends
    other_columns = [name for name in edges.columns if name not in ends]
    arcs_expr = (
        f"inline(array(struct({a} AS src, {b} AS dst), struct({b} AS src, {a} AS dst)))"
    )
    return edges.select(F.expr(arcs_expr), *other_columns)


def endpoints(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row ``(id)`` per edge endpoint, so a vertex's row count equals its degree."""
    return edges.select(*by, F.expr("explode(array(src, dst)) AS id"))


def vertices(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the distinct endpoints as ``(id)``."""
    return endpoints(edges, by).distinct()


def degrees(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(id, degree, loops)``: each vertex's degree and self-loop count."""
    endpoint_rows = edges.select(
        *by, F.expr("stack(2, src, src = dst, dst, false) AS (id, is_loop)")
    )
    return endpoint_rows.groupBy(*by, "id").agg(
        F.count("*").alias("degree"), F.count_if("is_loop").alias("loops")
    )


def edge_multiplicities(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the edges per unordered pair, as ``(a, b, multiplicity)`` with ``a <= b``."""
    pair_key = [F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")]
    return edges.groupBy(*by, *pair_key).agg(F.count("*").alias("multiplicity"))


def simplify(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Drop self-loops and collapse parallel edges into ``(a, b, multiplicity)`` with ``a < b``."""
    return edge_multiplicities(edges.filter("src <> dst"), by)


def neighbor_arcs(edges: DataFrame) -> DataFrame:
    """Return ``(src, dst, multiplicity)`` per vertex and distinct neighbor, without self-loops."""
    return symmetrize(simplify(edges), ("a", "b"))


def neighbor_counts(arcs: DataFrame) -> DataFrame:
    """Return ``(id, neighbors)`` from :func:`neighbor_arcs`, omitting vertices with no neighbor."""
    return arcs.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("neighbors"))


def adjacency_lists(edges: DataFrame) -> DataFrame:
    """Return ``(id, neighbors)``, listing the opposite endpoint of each edge in ascending order.

    This is an export format, in which a hub necessarily becomes one large array. No algorithm in
    the library reads it; they all use one row per arc. Lists are never truncated: degrees are
    checked first, and a hub that exceeds the limit raises ``GroupTooLargeError``.
    """
    validate_group_sizes(endpoints(edges), "id", "vertex", "adjacency_parts")
    neighbors = F.sort_array(F.collect_list("dst")).alias("neighbors")
    return symmetrize(edges).groupBy(F.col("src").alias("id")).agg(neighbors)


def degree_details(edges: DataFrame) -> DataFrame:
    """Return ``(id, degree, neighbor_count, loops)``. Neighbors are distinct other vertices."""
    arcs = symmetrize(edge_multiplicities(edges), ("a", "b"))
    is_loop = F.col("src") == F.col("dst")
    return arcs.groupBy(F.col("src").alias("id")).agg(
        F.sum("multiplicity").alias("degree"),
        F.count_if(~is_loop).alias("neighbor_count"),
        (sum_where(is_loop, "multiplicity") / 2).cast("long").alias("loops"),
    )


def graph_summary(edges: DataFrame) -> DataFrame:
    """Return one row ``(vertex_count, edge_count, total_degree)``."""
    totals = degrees(edges).agg(
        F.count("*").alias("vertex_count"), total("degree").alias("total_degree")
    )
    return totals.selectExpr(
        "vertex_count", "total_degree DIV 2 AS edge_count", "total_degree"
    )


def degree_distribution(edges: DataFrame) -> DataFrame:
    """Count vertices per degree, with the share of vertices and of total degree at or above it."""
    counts = degrees(edges).groupBy("degree").agg(F.count("*").alias("vertex_count"))
    # Distinct degrees sum to at most 2m, so these unpartitioned windows process fewer than
    # 2 * sqrt(m) rows.
    cumulative_window = Window.orderBy(F.desc("degree"))
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = {
        "vertex_share": F.sum("vertex_count"),
        "degree_share": F.sum(F.col("degree") * F.col("vertex_count")),
    }
    return counts.withColumns(
        {
            name: agg.over(cumulative_window) / agg.over(total_window)
            for name, agg in sums.items()
        }
    )


def dense_ids(edges: DataFrame) -> DataFrame:
    """Return ``(id, dense_id)``, numbering the vertices consecutively from 0 in id order."""
    return with_rank(vertices(edges), "dense_id", ["id"])


def renumber(edges: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Return each edge with ``dense_src`` and ``dense_dst`` from a :func:`dense_ids` table."""
    return join_vertex_attributes(edges, id_mapping).selectExpr(
        "src", "dst", "src_dense_id AS dense_src", "dst_dense_id AS dense_dst"
    )


def flag_hubs(edges: DataFrame, factor: int) -> DataFrame:
    """Return ``(id, is_hub)``, where a hub's degree exceeds ``factor`` times the mean degree."""
    vertex_degrees = degrees(edges)
    # Degrees are integers, so rounding the threshold down keeps the comparison exact.
    threshold = vertex_degrees.agg(
        F.expr(f"{factor:d} * sum(degree) DIV nullif(count(*), 0)")
    ).scalar()
    return vertex_degrees.select("id", (F.col("degree") > threshold).alias("is_hub"))


def remove_vertices(edges: DataFrame, removed_vertices: DataFrame) -> DataFrame:
    """Drop the edges incident to any vertex in ``removed_vertices(id)``.

    If there are few enough ids, they are broadcast to avoid shuffling the edges.
    """
    ids_snapshot = snapshot(removed_vertices.select("id"))
    can_broadcast = ids_snapshot.rows <= task_rows(edges.sparkSession)
    ids = F.broadcast(ids_snapshot.frame) if can_broadcast else ids_snapshot.frame
    return join_vertex_attributes(edges, ids, how="left_anti").select(*edges.columns)
