"""Map new partitions to existing labels so that published labels stay stable."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coterie.operators.comparison import clean_trials
from coterie.operators.joins import skew_safe_join
from coterie.operators.matching import greedy_matching
from coterie.operators.ordering import with_rank
from coterie.scratch import materialize, snapshot

_GROUP_KEYS = ["trial", "community"]


def carry_over_labels(trials: DataFrame, labels: DataFrame) -> DataFrame:
    """Assign stored labels to the matching groups in ``trials(trial, id, community)``.

    Within a trial, groups are greedily matched to ``labels(id, community)`` by descending count of
    shared ids, breaking ties by lowest group, then label. Unmatched groups get unused labels.
    Returns ``trial``, ``id``, ``community`` (the group's minimum member id), ``inherited_label``,
    ``label`` and ``changed`` (whether ``label`` differs from the id's stored label).
    """
    cleaned = clean_trials(trials)
    min_ids = cleaned.groupBy(*_GROUP_KEYS).agg(F.min("id").alias("name"))
    canonical = skew_safe_join(cleaned, min_ids, _GROUP_KEYS).selectExpr(
        "trial", "id", "name AS community"
    )
    members = materialize(
        canonical.join(labels.selectExpr("id", "community AS stored"), "id", "left")
    )

    overlaps = (
        members.filter("stored IS NOT NULL").groupBy(*_GROUP_KEYS, "stored").count()
    )
    # Prefix the keys: a group and a label may share a number but are distinct matching endpoints.
    match_keys = {
        "group_end": "concat('group ', community)",
        "label_end": "concat('label ', stored)",
    }
    candidates = overlaps.withColumns(
        {name: F.expr(sql) for name, sql in match_keys.items()}
    )
    order = [-F.col("count"), F.col("community"), F.col("stored")]
    matches = greedy_matching(candidates, list(match_keys), order, by=["trial"])
    inherited = matches.selectExpr(
        *_GROUP_KEYS, "stored AS inherited_label", "stored AS label"
    )

    unmatched = (
        members.filter("id = community")
        .select(*_GROUP_KEYS)
        .join(inherited, _GROUP_KEYS, "left_anti")
    )
    ranked = snapshot(with_rank(unmatched, "place", ["community"], by=["trial"]))
    new_labels = ranked.frame.join(_unused_labels(labels, ranked.rows), "place").drop(
        "place"
    )
    relabeled = skew_safe_join(
        members,
        inherited.unionByName(new_labels, allowMissingColumns=True),
        _GROUP_KEYS,
    )
    return relabeled.selectExpr(
        "trial",
        "id",
        "community",
        "inherited_label",
        "label",
        "NOT label <=> stored AS changed",
    )


def _unused_labels(labels: DataFrame, count: int) -> DataFrame:
    """Return at least ``count`` of the lowest unused non-negative labels, ranked in ``place``."""
    used = snapshot(labels.selectExpr("community AS label").distinct())
    candidates = labels.sparkSession.range(count + used.rows).toDF("label")
    return with_rank(
        candidates.join(used.frame, "label", "left_anti"), "place", ["label"]
    )
