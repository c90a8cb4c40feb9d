"""Streaming aggregations of the edge feed. Late events count toward their event-time day."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coterie.functions.time import utc_date
from coterie.operators.graph import vertices
from coterie.operators.partition import label_endpoints
from coterie.sources.feeds import ADD, REMOVE, additions, usable_events
from coterie.sources.keyed_table import KeyedTable
from coterie.streaming.job import StreamJob


def _op_counts() -> list[Column]:
    return [F.count_if(F.col("op") == op).alias(f"{op}_count") for op in (ADD, REMOVE)]


class DailySummary(StreamJob):
    """Count additions, removals, active vertices and first-seen vertices per UTC day."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        value_schema = "add_count long, remove_count long, active_vertices long, first_seen_vertices long"
        self.days = KeyedTable(spark, f"{folder}/days", "event_day date", value_schema)
        self.activity = KeyedTable(
            spark,
            f"{folder}/activity",
            "event_day date, id long",
            "batch long",
            bucket_by=["id"],
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return usable_events(stream).select(
            utc_date("event_time").alias("event_day"), "src", "dst", "op"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        prior_activity = self.activity.read(before=batch_id, only=vertices(batch_df))
        new_activity = vertices(batch_df, ["event_day"]).join(
            prior_activity, self.activity.keys, "left_anti"
        )
        self.activity.upsert(
            batch_id, new_activity.withColumn("batch", F.lit(batch_id))
        )
        new_activity = self.activity.changes(batch_id).select(*prior_activity.columns)

        # A late event can make a vertex's first-seen day earlier, so retract the old day's count.
        first_seen_days = (
            new_activity.unionByName(prior_activity)
            .groupBy("id")
            .agg(
                F.min("event_day").alias("now"),
                F.min(F.when(F.col("batch") < batch_id, F.col("event_day"))).alias(
                    "before"
                ),
            )
        )
        first_seen_deltas = first_seen_days.filter("NOT now <=> before").selectExpr(
            "stack(2, now, 1, before, -1) AS (event_day, first_seen_vertices)"
        )
        deltas = batch_df.groupBy("event_day").agg(*_op_counts())
        for vertex_deltas in (
            new_activity.selectExpr("event_day", "1 AS active_vertices"),
            first_seen_deltas.dropna(),
        ):
            deltas = deltas.unionByName(vertex_deltas, allowMissingColumns=True)
        self.days.add(batch_id, deltas.fillna(0))

    def result(self) -> DataFrame:
        return self.days.read()


class CommunityLinks(StreamJob):
    """Count edges added and removed per community pair. Both endpoints must have a label."""

    def __init__(self, spark: SparkSession, folder: str, labels: DataFrame):
        super().__init__(spark, folder)
        self.labels = labels.filter("community IS NOT NULL")
        value_schema = "add_count long, remove_count long"
        self.links = KeyedTable(
            spark, f"{folder}/links", "a long, b long", value_schema
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return usable_events(stream).select("src", "dst", "op")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        community_cols = ("src_community", "dst_community")
        pair_key = [
            F.least(*community_cols).alias("a"),
            F.greatest(*community_cols).alias("b"),
        ]
        self.links.add(
            batch_id,
            label_endpoints(batch_df, self.labels)
            .groupBy(*pair_key)
            .agg(*_op_counts()),
        )

    def result(self) -> DataFrame:
        return self.links.read().selectExpr(
            "*", "add_count - remove_count AS net_links"
        )


class PartitionDrift(StreamJob):
    """Track the modularity and intra-community edge share of ``labels`` on each UTC day's new edges.

    Declining values indicate a stale partition. Unlabelled vertices are treated as singletons.
    """

    def __init__(self, spark: SparkSession, folder: str, labels: DataFrame):
        super().__init__(spark, folder)
        self.labels = labels
        key_schema = "event_day date, community long, alone boolean"
        self.sums = KeyedTable(
            spark,
            f"{folder}/sums",
            key_schema,
            "internal_degree long, total_degree long",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return additions(stream).select(
            utc_date("event_time").alias("event_day"), "src", "dst"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        endpoints = label_endpoints(batch_df, self.labels, "left").selectExpr(
            "event_day",
            "stack(2, src, src_community, dst, dst_community) AS (id, label)",
            "if(src = dst OR src_community = dst_community, 1, 0) AS internal_degree",
            "1 AS total_degree",
        )
        deltas = endpoints.selectExpr(
            "*", "coalesce(label, id) AS community", "label IS NULL AS alone"
        )
        self.sums.add(batch_id, deltas)

    def result(self) -> DataFrame:
        degree_sum = F.sum("total_degree")
        internal_share = F.sum("internal_degree") / degree_sum
        expected_share = F.sum(F.pow("total_degree", 2)) / F.pow(degree_sum, 2)
        return (
            self.sums.read()
            .groupBy("event_day")
            .agg(
                (degree_sum / 2).cast("long").alias("edge_count"),
                internal_share.alias("inner_share"),
                (internal_share - expected_share).alias("modularity"),
            )
        )
