"""Build, reshape and relabel community assignments, and join them to a graph's edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coterie.operators.graph import (
    endpoints,
    tuned_for_graph_size,
    symmetrize,
    vertices,
)
from coterie.operators.joins import (
    skew_safe_join,
    validate_group_sizes,
    join_vertex_attributes,
)
from coterie.scratch import materialize, snapshot

_ENDPOINT_LABEL_COLUMNS = {"src_community": "src", "dst_community": "dst"}


def singleton_partition(edges: DataFrame) -> DataFrame:
    """Assign every vertex to its own community."""
    return vertices(edges).withColumn("community", F.col("id"))


def canonical_labels(df: DataFrame, label_col: str = "community") -> DataFrame:
    """Set ``community`` to the minimum id per ``label_col``; null labels become singletons.

    Labels may be of any type. Equivalent partitions produce identical tables.
    """
    labeled = df.filter(F.col(label_col).isNotNull())
    min_ids = labeled.groupBy(label_col).agg(F.min("id").alias("_name"))
    other_columns = [name for name in df.columns if name != "community"]
    joined = skew_safe_join(df, min_ids, label_col, "left")
    return joined.select(*other_columns, F.coalesce("_name", "id").alias("community"))


def align_labels_to_vertices(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``(id, community)`` for exactly the graph's vertices, with null for missing labels.

    The job fails if a vertex has conflicting labels.
    """
    rows = endpoints(edges).withColumn("is_vertex", F.lit(True))
    rows = rows.unionByName(labels.select("id", "community"), allowMissingColumns=True)
    merged = rows.groupBy("id").agg(
        F.min("community").alias("lowest"),
        F.max("community").alias("highest"),
        F.max("is_vertex").alias("is_vertex"),
    )
    conflict_error = "raise_error(concat('vertex ', id, ' has several labels'))"
    label_expr = f"if(lowest < highest, {conflict_error}, lowest) AS community"
    return merged.filter("is_vertex").selectExpr("id", label_expr)


def align_partition(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Convert stored ``labels(id, community)`` into a complete, canonical assignment of the graph.

    Ids without edges are dropped, and vertices with a missing or null label become singletons. The
    result is materialized eagerly, since nearly every caller joins it to both edge endpoints.
    """
    with tuned_for_graph_size(edges):
        return materialize(canonical_labels(align_labels_to_vertices(edges, labels)))


def community_sizes(assignment: DataFrame, label_col: str = "community") -> DataFrame:
    """Return ``(label_col, size)``: the number of rows per label."""
    return assignment.groupBy(label_col).agg(F.count("*").alias("size"))


def with_sizes(assignment: DataFrame, label_col: str = "community") -> DataFrame:
    """Add ``size``, the number of rows with the same label."""
    joined = skew_safe_join(
        assignment, community_sizes(assignment, label_col), label_col
    )
    return joined.select(*assignment.columns, "size")


def community_members(assignment: DataFrame) -> DataFrame:
    """Return ``(community, size, members)``, labeled by minimum id; null labels become singletons.

    This is an export format that stores each community in a single array. No algorithm in the
    library reads it. Arrays are never truncated: sizes are validated first, and an oversized
    community raises ``GroupTooLargeError``.
    """
    validate_group_sizes(assignment, "community", "label", "community_parts")
    return member_lists(assignment)


def member_lists(assignment: DataFrame) -> DataFrame:
    """Like :func:`community_members`, but the caller must have validated the community sizes."""
    singleton_key = F.when(F.col("community").isNull(), F.col("id")).alias("alone")
    groups = assignment.groupBy(F.col("community").alias("label"), singleton_key).agg(
        F.min("id").alias("community"),
        F.count("*").alias("size"),
        F.sort_array(F.collect_list("id")).alias("members"),
    )
    return groups.drop("label", "alone")


def flatten_communities(members: DataFrame) -> DataFrame:
    """Explode ``(community, members)`` to ``(id, community, listings)``, skipping null members."""
    exploded = members.select(F.explode("members").alias("id"), "community").filter(
        "id IS NOT NULL"
    )
    return exploded.groupBy("id", "community").agg(F.count("*").alias("listings"))


def flag_overlaps(memberships: DataFrame) -> DataFrame:
    """Add ``overlapping``: whether the row's id also belongs to another community."""
    is_overlapping = (F.min("community") < F.max("community")).alias("overlapping")
    return skew_safe_join(
        memberships, memberships.groupBy("id").agg(is_overlapping), "id"
    )


def label_endpoints(
    edges: DataFrame, assignment: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``src_community`` and ``dst_community`` to each edge."""
    return join_vertex_attributes(edges, assignment.select("id", "community"), how=how)


def label_endpoints_strict(edges: DataFrame, assignment: DataFrame) -> DataFrame:
    """Like :func:`label_endpoints`, but fail on a missing label: dropped edges distort scores."""
    missing_error = "raise_error(concat('vertex ', if(src_community IS NULL, src, dst), ' has no label'))"
    required_labels = {
        name: F.coalesce(name, F.expr(missing_error))
        for name in _ENDPOINT_LABEL_COLUMNS
    }
    return label_endpoints(edges, assignment, "left").withColumns(required_labels)


def contract_edges(edges: DataFrame, assignment: DataFrame) -> DataFrame:
    """Replace each endpoint with its community; intra-community edges become self-loops."""
    return (
        label_endpoints_strict(edges, assignment)
        .drop("src", "dst")
        .withColumnsRenamed(_ENDPOINT_LABEL_COLUMNS)
    )


def intra_community_edges(edges: DataFrame, assignment: DataFrame) -> DataFrame:
    """Return ``(community, src, dst)`` for edges with both endpoints in the same community."""
    intra_edges = label_endpoints(edges, assignment).filter(
        "src_community = dst_community"
    )
    return intra_edges.selectExpr("src_community AS community", "src", "dst")


def community_graph(edges: DataFrame, assignment: DataFrame) -> DataFrame:
    """Return ``(community, neighbor_community, links)``: the arc count per ordered community pair.

    The diagonal is each community's internal degree, twice its intra-community edge count.
    """
    arcs = symmetrize(contract_edges(edges, assignment))
    return (
        arcs.groupBy("src", "dst")
        .count()
        .toDF("community", "neighbor_community", "links")
    )


def links_by_community(edges: DataFrame, assignment: DataFrame) -> DataFrame:
    """Return ``(id, neighbor_community, links)``: each vertex's arc count into each community."""
    arcs = join_vertex_attributes(
        symmetrize(edges), assignment.select("id", "community"), ["dst"]
    )
    return (
        arcs.groupBy("src", "dst_community")
        .count()
        .toDF("id", "neighbor_community", "links")
    )


def vertex_community_links(edges: DataFrame, assignment: DataFrame) -> DataFrame:
    """Return :func:`links_by_community` with each vertex's own ``community`` and ``degree``."""
    with tuned_for_graph_size(edges):
        links = snapshot(links_by_community(edges, assignment))
        vertex_degrees = links.frame.groupBy("id").agg(F.sum("links").alias("degree"))
        enriched = skew_safe_join(
            links.frame, assignment.join(vertex_degrees, "id"), "id"
        )
        columns = ("id", "community", "degree", "neighbor_community", "links")
        return snapshot(enriched.select(*columns), replaces=links).frame
