"""Predict a categorical vertex attribute from neighbors and communities."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coterie.functions.columns import total
from coterie.learning.models import fit_log_odds
from coterie.operators.graph import neighbor_arcs
from coterie.operators.joins import skew_safe_join
from coterie.scratch import materialize


def predict_attribute(
    edges: DataFrame, assignment: DataFrame, labels: DataFrame
) -> DataFrame:
    """Predict ``(id, value)`` for each vertex without a row in ``labels(id, value)``.

    A logistic regression scores each candidate value from its votes among the vertex's neighbors
    and in its community. It is trained on the labeled vertices, excluding each one's own vote. A
    vertex with no votes gets the most common value, or null if there are no labels.
    """
    members = materialize(
        assignment.join(labels.selectExpr("id", "value AS truth"), "id", "left")
    )
    labeled = members.filter("truth IS NOT NULL").selectExpr(
        "id AS dst", "community", "truth AS value"
    )
    votes = materialize(
        _neighbor_votes(edges, labeled)
        .unionByName(_top_community_values(members, labeled), allowMissingColumns=True)
        .groupBy("id", "value")
        .agg(total("near").alias("near"))
    )
    candidates = materialize(_with_vote_features(votes, members, labeled))
    features = [
        F.expr("near / (near_total + 1)"),
        F.expr("log1p(near)"),
        F.expr("peers / (peer_total + 1)"),
    ]
    score = fit_log_odds(
        candidates.filter("truth IS NOT NULL"), features, F.expr("value = truth")
    )
    best_value = F.min_by("value", F.struct(-score, -F.col("near"), "value")).alias(
        "value"
    )
    predictions = candidates.filter("truth IS NULL").groupBy("id").agg(best_value)

    value_counts = labeled.groupBy("value").count()
    most_common = value_counts.agg(
        F.min_by("value", F.struct(-F.col("count"), "value"))
    ).scalar()
    unlabeled = members.filter("truth IS NULL").join(predictions, "id", "left")
    return unlabeled.select("id", F.coalesce("value", most_common).alias("value"))


def _neighbor_votes(edges: DataFrame, labeled: DataFrame) -> DataFrame:
    labeled_arcs = skew_safe_join(neighbor_arcs(edges), labeled, "dst")
    return labeled_arcs.selectExpr("src AS id", "value", "1L AS near")


def _top_community_values(members: DataFrame, labeled: DataFrame) -> DataFrame:
    """Pair each vertex with the most common value in its community.

    Values with no neighbor votes differ only in their community votes, so only the most common one
    needs to be a candidate.
    """
    window = Window.partitionBy("community").orderBy(F.desc("count"), "value")
    value_counts = labeled.groupBy("community", "value").count()
    ranked = value_counts.withColumn("place", F.row_number().over(window))
    return skew_safe_join(members, ranked.filter("place = 1"), "community").select(
        "id", "value"
    )


def _with_vote_features(
    votes: DataFrame, members: DataFrame, labeled: DataFrame
) -> DataFrame:
    neighbor_totals = votes.groupBy("id").agg(F.sum("near").alias("near_total"))
    community_votes = labeled.groupBy("community", "value").agg(
        F.count("*").alias("peers")
    )
    community_totals = labeled.groupBy("community").agg(
        F.count("*").alias("peer_total")
    )
    joined = skew_safe_join(votes, members.join(neighbor_totals, "id"), "id")
    joined = skew_safe_join(joined, community_votes, ["community", "value"], "left")
    joined = skew_safe_join(joined, community_totals, "community", "left")
    return joined.selectExpr(
        "id",
        "truth",
        "value",
        "near",
        "near_total",
        "coalesce(peers, 0) - int(value <=> truth) AS peers",
        "coalesce(peer_total, 0) - int(truth IS NOT NULL) AS peer_total",
    ).filter("near + peers > 0")
