"""Split long sorted lists into numbered chunks, so no hub or community has to fit in one array."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coterie.operators.graph import symmetrize
from coterie.operators.joins import skew_safe_join
from coterie.operators.ordering import sort_into_slices, with_exclusive_cumsum
from coterie.operators.partition import canonical_labels


def collect_in_chunks(
    df: DataFrame, key_col: str, item_col: str, part_size: int
) -> DataFrame:
    """Return ``(key_col, part, size, items)``: each key's items, ascending, in chunks.

    Chunks are numbered from 1. ``size`` is the key's total item count, including duplicates.
    Sorting a hot key is distributed across many tasks.
    """
    if part_size < 1:
        raise ValueError(f"part_size must be positive, got {part_size}")
    runs = sort_into_slices(df.groupBy(key_col, item_col).count(), key_col, item_col)
    run_offsets = with_exclusive_cumsum(runs, "place", F.col("count"), [key_col])
    # Split each run of duplicate items across its chunks before expanding it into an array.
    chunk_indices = (
        f"sequence(place DIV {part_size}, (place + count - 1) DIV {part_size})"
    )
    repeat_count = f"least(place + count, (at + 1) * {part_size}) - greatest(place, at * {part_size})"
    split_runs = run_offsets.selectExpr("*", f"explode({chunk_indices}) AS at")
    items = F.sort_array(
        F.flatten(
            F.collect_list(F.expr(f"array_repeat({item_col}, int({repeat_count}))"))
        )
    )
    chunks = split_runs.groupBy(key_col, F.expr("at + 1 AS part")).agg(
        items.alias("items")
    )
    sizes = runs.groupBy(key_col).agg(F.sum("count").alias("size"))
    return skew_safe_join(chunks, sizes, key_col).select(
        key_col, "part", "size", "items"
    )


def adjacency_parts(edges: DataFrame, part_size: int) -> DataFrame:
    """Return ``(id, part, degree, neighbors)``: chunked adjacency lists, including duplicates."""
    chunks = collect_in_chunks(symmetrize(edges), "src", "dst", part_size)
    return chunks.toDF("id", "part", "degree", "neighbors")


def community_parts(assignment: DataFrame, part_size: int) -> DataFrame:
    """Return ``(community, part, size, members)``: chunked member lists.

    Communities are labeled with their minimum member id, and null labels become singletons.
    """
    chunks = collect_in_chunks(
        canonical_labels(assignment), "community", "id", part_size
    )
    return chunks.withColumnRenamed("items", "members")
