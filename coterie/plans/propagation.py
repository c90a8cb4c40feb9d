"""Label propagation by majority vote."""

import itertools
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coterie.operators.graph import (
    neighbor_arcs,
    tuned_for_graph_size,
    symmetrize,
    vertices,
)
from coterie.operators.joins import skew_safe_join, join_vertex_attributes
from coterie.operators.messages import Neighbors, highest, tally
from coterie.operators.partition import canonical_labels
from coterie.scratch import materialize, snapshot, temporary_tables

_WAVES_PER_TABLE = 16


def label_propagation(edges: DataFrame, rounds: int) -> DataFrame:
    """Return the assignment after ``rounds`` rounds of synchronous label propagation.

    Every vertex starts with its id as its label. In each round it takes the most frequent label
    among itself and its distinct neighbors. Ties go to the highest label.
    """
    with tuned_for_graph_size(edges), temporary_tables() as keep_result:
        ids = materialize(vertices(edges))
        labels = ids.dropna().selectExpr("bigint(id) AS id", "bigint(id) AS community")
        arcs = neighbor_arcs(edges).select("src", "dst").union(labels)
        weighted_arcs, labels_snapshot = (
            materialize(arcs.selectExpr("*", "1L AS multiplicity")),
            None,
        )
        vote_args = (_vote_in_block, _vote_for_hubs, "id long, community long")
        with Neighbors.of(weighted_arcs).cached() as neighbors:
            for _ in range(rounds):
                labels_snapshot = snapshot(
                    neighbors.gather(labels, ["community"], *vote_args),
                    replaces=labels_snapshot,
                )
                labels = labels_snapshot.frame
        labels = labels.union(ids.filter("id IS NULL").select("id", "id"))
        cast_columns = (
            F.col(name).cast(ids.schema["id"].dataType) for name in labels.columns
        )
        return keep_result(canonical_labels(labels.select(*cast_columns)))


def _vote_in_block(voters: pa.Table, messages: pa.Table) -> pa.Table:
    candidates, votes = tally(messages, "community")
    labels = candidates["community"].to_numpy()
    winners = highest(candidates["receiver"].to_numpy(), votes, labels)
    return pa.table({"id": voters["id"], "community": labels[winners]})


def _vote_for_hubs(messages: DataFrame) -> DataFrame:
    votes = messages.groupBy("id", "community").count()
    winner = F.max_by("community", F.struct("count", "community"))
    return votes.groupBy("id").agg(winner.alias("community"))


def propagate_to_unlabelled(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Propagate labels breadth-first and return ``(id, community, wave)`` for unlabelled vertices.

    In each iteration (``wave``), a vertex with a labelled neighbor takes the label it has the most
    edges to. Ties go to the lowest label. ``community`` and ``wave`` are null for a vertex that is
    unreachable from any labelled one.

    Only the previous wave's vertices can have unlabelled neighbors, so only they vote. Arcs from
    newly labelled vertices are dropped after each wave.
    """
    frontier = labels.select("id", "community").filter("community IS NOT NULL")
    arcs = join_vertex_attributes(
        symmetrize(edges.select("src", "dst")),
        frontier.select("id"),
        ["src"],
        "left_anti",
    )
    pending_arcs = snapshot(arcs.groupBy("src", "dst").agg(F.count("*").alias("links")))
    wave_results = []
    for wave in itertools.count(1):
        candidates = skew_safe_join(
            pending_arcs.frame, frontier.selectExpr("id AS dst", "community"), "dst"
        )
        votes = candidates.groupBy(F.expr("src AS id"), "community").agg(
            F.expr("sum(links) AS links")
        )
        winner = F.min_by("community", F.struct(-F.col("links"), "community")).alias(
            "community"
        )
        newly_labelled = snapshot(votes.groupBy("id").agg(winner))
        frontier = newly_labelled.frame
        wave_results.append(frontier.withColumn("wave", F.lit(wave)))
        if not newly_labelled.rows:
            break
        if len(wave_results) == _WAVES_PER_TABLE:
            wave_results = [materialize(reduce(DataFrame.union, wave_results))]
        remaining_arcs = join_vertex_attributes(
            pending_arcs.frame, frontier.select("id"), ["src"], "left_anti"
        )
        pending_arcs = snapshot(remaining_arcs, replaces=pending_arcs)
    unreachable = pending_arcs.frame.selectExpr("src AS id").distinct()
    return reduce(DataFrame.union, wave_results).unionByName(
        unreachable, allowMissingColumns=True
    )
