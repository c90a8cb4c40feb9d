"""Community membership history, built from initial labels and their change feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coterie.functions.time import utc_date
from coterie.operators.ordering import (
    sort_into_slices,
    with_next,
    with_previous,
    with_exclusive_cumsum,
)
from coterie.scratch import materialize
from coterie.sources.feeds import usable_changes


def label_timeline(labels: DataFrame, changes: DataFrame) -> DataFrame:
    """Return ``(id, since, community)``: the label assigned at each timestamp, or null for none.

    Initial labels have a null ``since``. Changes to a vertex with the same timestamp are
    deduplicated by keeping the highest ``change_id``.
    """
    grouped_changes = usable_changes(changes).groupBy(
        "id", F.col("changed_at").alias("since")
    )
    latest_changes = grouped_changes.agg(
        F.max_by("community", "change_id").alias("community")
    )
    return latest_changes.unionByName(
        labels.select("id", "community"), allowMissingColumns=True
    )


def membership_periods(labels: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one row per contiguous period in which a vertex had the same label (SCD Type 2).

    ``valid_from`` is inclusive, and null for an initial label. ``valid_to`` is exclusive, and null
    for a current label.
    """
    timeline = sort_into_slices(label_timeline(labels, changes), "id", "since")
    # Wrap the label in a struct so that a null label is forward-filled like any other value.
    lagged = with_previous(timeline, "before", F.struct("community"), ["id"])
    transitions = materialize(
        lagged.filter("NOT community <=> before.community").drop("before")
    )
    intervals = with_next(transitions, "valid_to", F.col("since"), ["id"])
    periods = materialize(intervals.filter("community IS NOT NULL"))
    return with_exclusive_cumsum(periods, "earlier", F.lit(1), ["id"]).selectExpr(
        "id", "earlier + 1 AS period_no", "community", "since AS valid_from", "valid_to"
    )


def labels_as_of(events: DataFrame, timeline: DataFrame, time_column: str) -> DataFrame:
    """Add to each row of ``events`` the ``community`` of its ``id`` as of ``time_column``.

    This as-of join sorts events and changes together and forward-fills the labels, which avoids
    a cross product of events and changes for a high-activity vertex.
    """
    event_rows = events.withColumn("_asked", F.lit(True))
    label_rows = timeline.select(
        "id", F.col("since").alias(time_column), F.struct("community").alias("_set")
    )
    # Nulls sort first, so initial labels precede all other rows, and a change precedes events with
    # the same timestamp.
    combined = event_rows.unionByName(label_rows, allowMissingColumns=True)
    sorted_rows = sort_into_slices(combined, "id", time_column, "_asked")
    labelled_events = with_previous(sorted_rows, "_held", F.col("_set"), ["id"]).filter(
        "_asked"
    )
    return labelled_events.select(*events.columns, "_held.community")


def daily_traffic(
    additions: DataFrame, labels: DataFrame, changes: DataFrame
) -> DataFrame:
    """Count new internal and external edges per UTC day and community, as of event time."""
    endpoint_rows = additions.selectExpr(
        "event_id", "event_time", "explode(array(src, dst)) AS id"
    )
    labelled = labels_as_of(
        endpoint_rows, label_timeline(labels, changes), "event_time"
    )
    day = utc_date("event_time").alias("event_day")
    endpoint_counts = (
        labelled.filter("community IS NOT NULL")
        .groupBy(day, "community", "event_id")
        .count()
    )
    return endpoint_counts.groupBy("event_day", "community").agg(
        F.expr("count_if(count = 2) AS inner_adds"),
        F.expr("count_if(count = 1) AS outer_adds"),
    )
