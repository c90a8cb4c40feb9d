"""Split a graph into balanced shards without splitting any community."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coterie.operators.graph import degrees
from coterie.operators.joins import skew_safe_join, join_vertex_attributes
from coterie.operators.ordering import sort_into_slices, with_exclusive_cumsum

CROSS_SHARD_PARTITION = "between"


def assign_shards(
    edges: DataFrame, assignment: DataFrame, num_shards: int
) -> DataFrame:
    """Return ``(community, degree_sum, shard)``, with shards numbered from 0.

    Communities are sorted by descending degree sum and bucketed by their cumulative start offset.
    A shard therefore exceeds an even share by less than the smallest degree sum it contains.
    """
    members = degrees(edges).join(assignment, "id")
    loads = members.groupBy("community").agg(F.sum("degree").alias("degree_sum"))
    sorted_loads = sort_into_slices(loads, F.desc("degree_sum"), "community")
    offsets = with_exclusive_cumsum(sorted_loads, "start", F.col("degree_sum"))
    return offsets.withColumn(
        "length", sorted_loads.agg(F.sum("degree_sum")).scalar()
    ).selectExpr(
        "community",
        "degree_sum",
        f"CAST(start * {num_shards:d} DIV length AS INT) AS shard",
    )


def write_shards(
    edges: DataFrame, assignment: DataFrame, community_shards: DataFrame, path: str
) -> None:
    """Write edges to ``shard=<number>`` under ``path``; cross-shard ones go to ``shard=between``."""
    vertex_shards = skew_safe_join(assignment, community_shards, "community").select(
        "id", "shard"
    )
    is_same_shard = F.col("src_shard") == F.col("dst_shard")
    partition_value = F.when(
        is_same_shard, F.col("src_shard").cast("string")
    ).otherwise(CROSS_SHARD_PARTITION)
    sharded_edges = join_vertex_attributes(edges, vertex_shards).select(
        *edges.columns, partition_value.alias("shard")
    )
    sharded_edges.write.partitionBy("shard").parquet(path)
