"""Batch queries over the change feeds."""

from pyspark.sql import DataFrame, SparkSession

from coterie.operators import history
from coterie.plans.propagation import propagate_to_unlabelled
from coterie.queries.inputs import (
    USABLE_EVENTS_CTE,
    load_updated_graph,
    load_stored_labels,
)
from coterie.sources.feeds import additions
from coterie.sources.tables import read_table

_TIMELINE_CTE = """
timeline AS (
    SELECT id, changed_at AS since, community FROM assignment_changes
    WHERE id IS NOT NULL AND changed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, changed_at ORDER BY change_id DESC) = 1
    UNION ALL SELECT id, NULL, community FROM assignments)
"""


def membership_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity periods of each vertex's community memberships (SCD Type 2)."""
    changes = read_table(spark, data_dir, "assignment_changes")
    return history.membership_periods(load_stored_labels(spark, data_dir), changes)


MEMBERSHIP_HISTORY_SQL = f"""
WITH {_TIMELINE_CTE},
switches AS (
    SELECT * FROM timeline
    QUALIFY community IS DISTINCT FROM
        lag(community) OVER (PARTITION BY id ORDER BY since NULLS FIRST)),
periods AS (
    SELECT *, lead(since) OVER (PARTITION BY id ORDER BY since NULLS FIRST) AS valid_to
    FROM switches)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY since NULLS FIRST) AS period_no,
       community, since AS valid_from, valid_to
FROM periods WHERE community IS NOT NULL
"""


def community_traffic_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count added edges per day and community, using the memberships as of each event's time."""
    add_events = additions(read_table(spark, data_dir, "edge_events"))
    changes = read_table(spark, data_dir, "assignment_changes")
    return history.daily_traffic(
        add_events, load_stored_labels(spark, data_dir), changes
    )


COMMUNITY_TRAFFIC_AS_OF_SQL = f"""
WITH {_TIMELINE_CTE}, {USABLE_EVENTS_CTE},
ends AS (
    SELECT event_id, event_day, event_time, unnest([src, dst]) AS id, unnest([1, 2]) AS side
    FROM usable_events WHERE op = 'add'),
labelled AS (
    SELECT event_id, event_day, community FROM ends JOIN timeline USING (id)
    WHERE since IS NULL OR since <= event_time
    QUALIFY row_number() OVER (PARTITION BY event_id, side ORDER BY since DESC NULLS LAST) = 1)
SELECT event_day, community, count(*) FILTER (n = 2) AS inner_adds,
       count(*) FILTER (n = 1) AS outer_adds
FROM (SELECT *, count(*) AS n FROM labelled WHERE community IS NOT NULL GROUP BY ALL) GROUP BY ALL
"""


def place_new_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign communities to new and unassigned vertices without rerunning detection."""
    return propagate_to_unlabelled(
        load_updated_graph(spark, data_dir), load_stored_labels(spark, data_dir)
    )
