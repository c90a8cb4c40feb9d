"""Greedy matching: scan candidates in order, and select each one whose endpoints are unmatched.

The result equals that of the sequential algorithm, regardless of partitioning (Blelloch, Fineman
and Shun, "Greedy sequential maximal independent set and matching are parallel on average", 2012).
The candidates are ranked once. Each pass then finds some guaranteed matches and drops the
candidates that conflict with them:

* A candidate that ranks first at both endpoints is locally dominant and always selected. These
  are found by aggregation, and usually eliminate about half of the rest.
* A candidate that conflicts with exactly one earlier candidate is selected if and only if that one
  is not. Such chains are fully resolved by pointer jumping, in a logarithmic number of steps.
* When candidates have several dependencies, the sorted rows are split into blocks of bounded size.
  Each block is scanned independently to resolve the candidates that earlier blocks cannot affect.
* When dependencies also cross blocks, a prefix of the sorted rows is solved recursively, since
  later rows cannot affect it. Its many passes then process only a fraction of the rows.
"""

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coterie.functions.columns import total
from coterie.operators.components import forest_roots
from coterie.operators.joins import join_vertex_attributes
from coterie.operators.ordering import write_sorted_snapshot, with_exclusive_cumsum
from coterie.scratch import to_single_partition, materialize, snapshot, temporary_tables
from coterie.session import task_rows

# A pass that leaves more than this fraction of the candidates has stalled on dependency chains.
_STALL_RATIO = 0.8
_PREFIX_FRACTION = 1 / 8


def priority_sort_key(tie_key: Sequence[str], tie_break: str) -> list[Column]:
    """Return an ascending sort key: highest ``priority`` first, with ties broken on ``tie_key``."""
    hash_exprs = (
        [f"md5(concat_ws(':', {', '.join(tie_key)}))"] if tie_break == "hash" else []
    )
    return [F.expr(term) for term in ("-priority", *hash_exprs, *tie_key)]


def tie_break_keys(pairs: np.ndarray, tie_break: str) -> list[np.ndarray]:
    """Return the hash term of :func:`priority_sort_key` as integer keys, for a 2 x n id array."""
    if tie_break != "hash":
        return []
    encoded_pairs = (b"%d:%d" % pair for pair in zip(*pairs.tolist()))
    digests = b"".join(
        hashlib.md5(encoded, usedforsecurity=False).digest()
        for encoded in encoded_pairs
    )
    # Flip the sign bit so that the signed 64-bit halves sort like the unsigned digest.
    halves = np.frombuffer(digests, ">i8").astype(np.int64) ^ np.iinfo(np.int64).min
    return list(halves.reshape(-1, 2).T)


def greedy_matching(
    candidates: DataFrame,
    ends: Sequence[str],
    order: Sequence[Column],
    by: Sequence[str] = (),
    max_rows: int | None = None,
) -> DataFrame:
    """Return the candidate rows selected by greedy matching.

    Args:
        candidates: One row per candidate. Several may share the same two endpoints.
        ends: The two endpoint columns. Their values must differ within each row.
        order: An ascending sort key without ties.
        by: Grouping columns. Each group is matched independently.
        max_rows: A guaranteed upper bound on the number of candidates, which can avoid a count.
    """
    limit = task_rows(candidates.sparkSession)
    if max_rows is not None and max_rows <= limit:
        return _match_sequentially(
            to_single_partition(candidates, max_rows), ends, order, by
        )
    input_snapshot = snapshot(candidates)
    if input_snapshot.rows <= limit:
        return snapshot(
            _match_sequentially(input_snapshot.frame, ends, order, by),
            replaces=input_snapshot,
        ).frame
    sorted_snapshot = write_sorted_snapshot(input_snapshot.frame, *by, *order)
    input_snapshot.release()
    ranked = sorted_snapshot.frame.withColumnRenamed("_position", "_rank")
    matches = _select_matches(
        ranked.select(*by, *ends, "_rank"), sorted_snapshot.rows, ends, by
    )
    selected = ranked.join(matches.select("_rank"), "_rank", "left_semi").select(
        *candidates.columns
    )
    return snapshot(selected, replaces=sorted_snapshot).frame


def approximate_matching(
    candidates: DataFrame,
    ends: Sequence[str],
    order: Sequence[Column],
    weight: str,
    min_share: float,
) -> DataFrame:
    """Return a subset of :func:`greedy_matching` with at least ``min_share`` of its ``weight``.

    Weights must be positive. No sort is needed: each pass selects the candidates that rank first
    at both endpoints. Iteration stops once the share is guaranteed, skipping the many late passes
    that add little. Any matching of the remaining candidates weighs at most half the sum of each
    endpoint's maximum weight.
    """
    remaining = snapshot(candidates.withColumn("_rank", F.struct(*order)))
    match_dfs, matched_weight = [], 0.0
    while True:
        by_endpoint = _explode_endpoints(remaining.frame, ends).groupBy("id")
        endpoint_stats = by_endpoint.agg(
            F.min("_rank").alias("first"), F.max(weight).alias("heaviest")
        )
        endpoint_stats = snapshot(endpoint_stats, still_open=total("heaviest") / 2)
        if match_dfs and matched_weight >= min_share * (
            matched_weight + endpoint_stats.metrics["still_open"]
        ):
            break
        is_first = [F.col("_rank") == F.col(f"{endpoint}_first") for endpoint in ends]
        dominant = join_vertex_attributes(
            remaining.frame, endpoint_stats.frame, ends
        ).filter(is_first[0] & is_first[1])
        matches = snapshot(
            dominant.select(*candidates.columns), endpoint_stats, gained=total(weight)
        )
        match_dfs.append(matches.frame)
        matched_weight += matches.metrics["gained"]
        matched_ids = _explode_endpoints(matches.frame, ends).select("id")
        remaining = snapshot(
            join_vertex_attributes(remaining.frame, matched_ids, ends, "left_anti"),
            remaining,
        )
    endpoint_stats.release()
    remaining.release()
    return reduce(DataFrame.union, match_dfs)


def _select_matches(
    remaining: DataFrame, row_count: int, ends: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return the greedy matching of ``row_count`` candidates that have a ``_rank`` column."""
    strategies = (_match_locally_dominant, _match_chains, _match_blocks, _match_prefix)
    match_dfs = []
    checkpoint = None
    strategy_index = 0
    while row_count > task_rows(remaining.sparkSession):
        match_dfs.append(strategies[strategy_index](remaining, ends, by))
        matched_ids = _explode_endpoints(match_dfs[-1], ends).select(*by, "id")
        checkpoint = snapshot(
            join_vertex_attributes(remaining, matched_ids, ends, "left_anti", by),
            replaces=checkpoint,
        )
        strategy_index = (
            min(strategy_index + 1, len(strategies) - 1)
            if checkpoint.rows > _STALL_RATIO * row_count
            else 0
        )
        remaining = checkpoint.frame
        row_count = checkpoint.rows
    match_dfs.append(
        snapshot(
            _match_sequentially(remaining, ends, [F.col("_rank")], by),
            replaces=checkpoint,
        ).frame
    )
    return reduce(
        DataFrame.union, (matches.select(*by, *ends, "_rank") for matches in match_dfs)
    )


def match_free_pairs(pairs: Iterable[Sequence], matched_ids: set) -> list[int]:
    """Return the indices of pairs with unmatched endpoints, updating ``matched_ids`` in place."""
    selected_indices = []
    for index, pair in enumerate(pairs):
        if matched_ids.isdisjoint(pair):
            matched_ids.update(pair)
            selected_indices.append(index)
    return selected_indices


def _explode_endpoints(candidates: DataFrame, ends: Sequence[str]) -> DataFrame:
    return candidates.withColumn("id", F.explode(F.array(*ends)))


def _endpoint_keys(
    batch: pa.RecordBatch | pa.Table, endpoint: str, by: Sequence[str]
) -> Iterable:
    """Return an endpoint column's values, as composite keys if there are grouping columns."""
    columns = [
        batch[name].to_numpy(zero_copy_only=False).tolist() for name in (endpoint, *by)
    ]
    return zip(*columns) if by else columns[0]


def _match_sequentially(
    candidates: DataFrame,
    ends: Sequence[str],
    order: Sequence[Column],
    by: Sequence[str],
) -> DataFrame:
    """Run the sequential algorithm on candidates that are known to fit in one partition."""

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matched_ids = set()
        for batch in batches:
            if selected_indices := match_free_pairs(
                zip(*(_endpoint_keys(batch, endpoint, by) for endpoint in ends)),
                matched_ids,
            ):
                yield batch.take(selected_indices)

    sorted_candidates = candidates.coalesce(1).sortWithinPartitions(*order)
    return sorted_candidates.mapInArrow(match_batches, candidates.schema)


def _match_locally_dominant(
    candidates: DataFrame, ends: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return the candidates that rank first at both endpoints."""
    min_ranks = (
        _explode_endpoints(candidates, ends)
        .groupBy(*by, "id")
        .agg(F.min("_rank").alias("_rank"))
    )
    top_ranked = min_ranks.groupBy(*by, "_rank").agg(F.min("id"), F.max("id"))
    return materialize(
        top_ranked.toDF(*by, "_rank", *ends).filter(F.col(ends[0]) != F.col(ends[1]))
    )


def _match_chains(
    candidates: DataFrame, ends: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return alternate candidates of each single-conflict chain with a locally dominant root."""
    endpoint_window = Window.partitionBy(*by, "id").orderBy("_rank")
    # Spark also applies the rank limit before the shuffle, so a hub does not cause partition skew.
    ranked = _explode_endpoints(candidates, ends).withColumn(
        "place", F.row_number().over(endpoint_window)
    )
    top_two = ranked.filter("place <= 2").withColumn(
        "rival", F.lag("_rank").over(endpoint_window)
    )
    conflicts = top_two.groupBy(F.expr("_rank AS id")).agg(
        F.expr("count(1) = 2 AND count(rival) <= 1 AS chained"),
        F.expr("max(rival) AS rival"),
    )
    with temporary_tables() as materialize_result:
        chain_nodes = materialize(conflicts.filter("chained").drop("chained"))
        # A candidate has the same outcome as the one two steps earlier in its chain.
        chain_edges = chain_nodes.filter("rival IS NOT NULL")
        roots = forest_roots(
            chain_edges.join(chain_edges.toDF("rival", "parent"), "rival")
        )
        dominant_roots = chain_nodes.filter("rival IS NULL").selectExpr("id AS root")
        selected_ranks = (
            roots.join(dominant_roots, "root", "left_semi")
            .select("id")
            .union(dominant_roots)
        )
        return materialize_result(
            candidates.join(selected_ranks.toDF("_rank"), "_rank", "left_semi")
        )


def _match_blocks(
    candidates: DataFrame, ends: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return the candidates that are selected regardless of the outcome of earlier blocks."""
    sorted_snapshot = write_sorted_snapshot(candidates, "_rank")
    indexed = with_exclusive_cumsum(sorted_snapshot.frame, "_place", F.lit(1))
    block_expr = f"_place DIV {task_rows(candidates.sparkSession)} AS _block"
    blocks = snapshot(
        indexed.selectExpr(*by, *ends, "_rank", block_expr), replaces=sorted_snapshot
    )
    first_blocks = (
        _explode_endpoints(blocks.frame, ends)
        .groupBy(*by, "id")
        .agg(F.min("_block").alias("_debut"))
    )

    def match_block(block: pa.Table, new_endpoints: pa.Table) -> pa.Table:
        block = block.sort_by("_rank")
        # An endpoint in neither set may or may not already be matched.
        unmatched_ids = set(_endpoint_keys(new_endpoints, "id", by))
        matched_ids = set()
        selected_indices = []
        for index, pair in enumerate(
            zip(*(_endpoint_keys(block, endpoint, by) for endpoint in ends))
        ):
            if matched_ids.isdisjoint(pair):
                if unmatched_ids.issuperset(pair):
                    matched_ids.update(pair)
                    selected_indices.append(index)
                unmatched_ids.difference_update(pair)
        return block.take(pa.array(selected_indices, pa.int64()))

    cogrouped = blocks.frame.groupBy("_block").cogroup(first_blocks.groupBy("_debut"))
    return snapshot(
        cogrouped.applyInArrow(match_block, blocks.frame.schema), replaces=blocks
    ).frame


def _match_prefix(
    candidates: DataFrame, ends: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return all matches within a prefix of the ranked candidates."""
    [cutoff] = candidates.approxQuantile("_rank", [_PREFIX_FRACTION], 0.01)
    prefix = snapshot(candidates.filter(F.col("_rank") <= int(cutoff)))
    return snapshot(
        _select_matches(prefix.frame, prefix.rows, ends, by), replaces=prefix
    ).frame
