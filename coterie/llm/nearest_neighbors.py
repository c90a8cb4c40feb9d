"""Approximate nearest neighbor search by cosine similarity, using an inverted multi-index.

Cells are ordered so that nearby cells are adjacent, then split into shards of roughly equal size.
Small cells therefore share a shard, and a large cell spans several. Each query probes cells nearest
first and is routed to the shards that contain them, with a bitmap of its probed cells per shard.
Within a shard, queries are processed in blocks, and only the entries of the probed cells are
reranked by exact cosine similarity.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coterie.llm.arrays import list_array_to_matrix, lengths_to_offsets, concat_ranges
from coterie.llm.multi_index import Codebooks, l2_normalize
from coterie.llm.rows import bounded_sample
from coterie.operators.joins import skew_safe_join
from coterie.scratch import materialize, snapshot, temporary_tables

# Matrix products round differently per row, so they only select candidates, within this tolerance.
_ROUNDING_TOLERANCE = 1e-12


class CellLayout(NamedTuple):
    """Index metadata serialized with each task: the centroids and each cell's offset and size."""

    codebooks: Codebooks
    starts: np.ndarray
    sizes: np.ndarray
    shard_rows: int

    @classmethod
    def in_order(
        cls, order: np.ndarray, codebooks: Codebooks, sizes: np.ndarray, shard_rows: int
    ) -> "CellLayout":
        """Build a contiguous layout of cells in the given order, with row counts ``sizes``."""
        starts = np.zeros_like(sizes)
        starts[order] = lengths_to_offsets(sizes[order])[:-1]
        return cls(codebooks, starts, sizes, shard_rows)

    def slots(self, cells: np.ndarray, shards: np.ndarray) -> np.ndarray:
        """Return each non-empty cell's slot: its unique start offset within a shard it overlaps."""
        return np.maximum(self.starts[cells] - shards * self.shard_rows, 0)

    def visits(self, cells: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
        """Return the shards containing the non-empty ``cells``, with a slot bitmap per shard."""
        first_shards = self.starts[cells] // self.shard_rows
        shard_counts = (
            (self.starts[cells] + self.sizes[cells] - 1) // self.shard_rows
            - first_shards
            + 1
        )
        cell_shards = concat_ranges(first_shards, shard_counts)
        shards, shard_indices = np.unique(cell_shards, return_inverse=True)
        byte_indices, bit_indices = np.divmod(
            self.slots(np.repeat(cells, shard_counts), cell_shards), 8
        )
        bitmaps = np.zeros((len(shards), math.ceil(self.shard_rows / 8)), np.uint8)
        np.bitwise_or.at(
            bitmaps,
            (shard_indices, byte_indices),
            (0x80 >> bit_indices).astype(np.uint8),
        )
        return shards, [row.tobytes() for row in bitmaps]


class MultiIndex(NamedTuple):
    """The indexed ``entries(id, vector, cell, shard)`` and the number of cells probed per query."""

    entries: DataFrame
    layout: CellLayout
    probes: int


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return distinct ``(id, vector)`` rows with a non-null id and a finite, nonzero vector."""
    is_finite = F.forall("vector", lambda component: F.abs(component) < math.inf)
    is_nonzero = F.exists("vector", lambda component: component != 0)
    return (
        vectors.filter(F.isnotnull("id") & is_finite & is_nonzero)
        .select("id", "vector")
        .distinct()
    )


def build_index(
    vectors: DataFrame,
    k: int = 10,
    recall: float = 0.98,
    sample_rows: int = 20_000,
    cell_rows: int = 4,
    max_centroids: int = 1_024,
    shard_rows: int = 4_096,
    seed: int = 0,
) -> MultiIndex:
    """Index the valid rows of ``vectors(id long, vector)``. Mixed dimensions raise ``ValueError``.

    The codebooks are fitted on a hash-based sample of at most ``sample_rows`` rows, with enough
    centroids per subspace (up to ``max_centroids``) for about ``cell_rows`` rows per cell. The same
    sample is used to estimate the number of probes needed to reach ``recall`` at ``k``. This
    overestimates what the full table needs; see :func:`calibrate`.
    """
    dimension = F.size("vector")
    valid = snapshot(
        filter_valid_vectors(vectors),
        shortest=F.min(dimension),
        longest=F.max(dimension),
    )
    valid_df, row_count = valid.frame, valid.rows
    if valid.metrics["shortest"] != valid.metrics["longest"]:
        valid.release()
        dimension_range = "{shortest} to {longest}".format(**valid.metrics)
        raise ValueError(
            f"vectors have {dimension_range} components; use nearest_neighbors"
        )

    codebooks, probes = Codebooks(np.zeros((1, 0)), np.zeros((1, 0))), 1
    if row_count:
        sample = bounded_sample(
            valid_df, row_count, sample_rows, "id", "vector"
        ).toArrow()
        unit_vectors = np.unique(
            l2_normalize(list_array_to_matrix(sample["vector"])), axis=0
        )
        num_centroids = min(
            math.ceil(math.sqrt(row_count / cell_rows)),
            max_centroids,
            len(unit_vectors),
        )
        rng = np.random.default_rng(seed)
        codebooks = Codebooks.fit(unit_vectors, num_centroids, rng)
        probes = codebooks.probes_for(unit_vectors, k, recall, rng)

    @F.arrow_udf("long")
    def assign_cell(column: pa.Array) -> pa.Array:
        return pa.array(codebooks.cells(l2_normalize(list_array_to_matrix(column))))

    entries = snapshot(
        valid_df.withColumn("cell", assign_cell("vector")), replaces=valid
    ).frame
    counts = entries.groupBy("cell").count().toArrow()
    sizes = np.zeros(codebooks.cell_count, np.int64)
    sizes[counts["cell"].to_numpy()] = counts["count"].to_numpy()
    layout = CellLayout.in_order(
        codebooks.near_cells_together(), codebooks, sizes, shard_rows
    )

    @F.arrow_udf("long")
    def assign_shard(cells: pa.Array, hashes: pa.Array) -> pa.Array:
        cells = cells.to_numpy()
        return pa.array(
            (layout.starts[cells] + hashes.to_numpy() % sizes[cells]) // shard_rows
        )

    entries = entries.withColumn(
        "shard", assign_shard("cell", F.xxhash64("id", "vector"))
    )
    return MultiIndex(entries, layout, probes)


def calibrate(
    index: MultiIndex,
    queries: DataFrame,
    k: int = 10,
    recall: float = 0.94,
    skip_own_id: bool = False,
    sample_rows: int = 500,
) -> MultiIndex:
    """Return the index with the fewest probes that reach ``recall`` at ``k`` for these queries.

    One full scan of the index finds the exact neighbors of at most ``sample_rows`` queries.
    Neighbors are closer in larger tables, so the fraction a search reads falls as the table grows.
    """
    codebooks = index.layout.codebooks
    valid_queries = filter_valid_vectors(queries).filter(
        F.size("vector") == codebooks.dimension
    )
    sample = bounded_sample(
        valid_queries, valid_queries.count(), sample_rows, "id", "vector"
    ).toArrow()
    if not sample:
        return index
    query_ids = sample["id"].to_numpy()
    query_vectors = l2_normalize(list_array_to_matrix(sample["vector"]))

    def find_batch_top_k(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cosines = (
                query_vectors @ l2_normalize(list_array_to_matrix(batch["vector"])).T
            )
            if skip_own_id:
                cosines[query_ids[:, None] == batch["id"].to_numpy()] = -np.inf
            limit = min(k, len(batch))
            rows = np.argpartition(cosines, -limit, axis=1)[:, -limit:].ravel()
            query_indices = np.repeat(np.arange(len(query_vectors)), limit)
            scores = cosines[query_indices, rows]
            columns = {
                "trial": query_indices,
                "cell": batch["cell"].take(rows),
                "score": scores,
            }
            yield pa.record_batch(columns).filter(scores > -np.inf)

    entries = index.entries.select("id", "vector", "cell")
    candidates = entries.mapInArrow(
        find_batch_top_k, "trial long, cell long, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("trial").orderBy(F.desc("score"), "cell")
    )
    ground_truth = (
        candidates.withColumn("rank", rank).filter(F.col("rank") <= k).toArrow()
    )
    query_indices = ground_truth["trial"].to_numpy()
    cells = ground_truth["cell"].to_numpy()
    target_cells = (cells[query_indices == i] for i in range(len(query_vectors)))
    return index._replace(
        probes=codebooks.probes_to_reach(query_vectors, target_cells, recall)
    )


def nearest_neighbors(
    vectors: DataFrame, queries: DataFrame, k: int = 10, skip_own_id: bool = False
) -> DataFrame:
    """Build an index, :func:`calibrate` and :func:`search` once per distinct query dimension.

    Cosine similarity is undefined for vectors of different dimensions, so they are never neighbors.
    """
    dimensions = (
        filter_valid_vectors(queries).agg(F.collect_set(F.size("vector"))).first()[0]
    )

    def search_dimension(dimension: int) -> DataFrame:
        with temporary_tables() as keep:
            index = build_index(vectors.filter(F.size("vector") == dimension), k)
            index = calibrate(index, queries, k, skip_own_id=skip_own_id)
            return keep(search(index, queries, k, skip_own_id))

    return reduce(DataFrame.union, map(search_dimension, sorted(dimensions) or [0]))


def search(
    index: MultiIndex,
    queries: DataFrame,
    k: int = 10,
    skip_own_id: bool = False,
    block_queries: int = 1_024,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbors of each row of ``queries(id, vector)``.

    Returns ``(query_id, rank, id, score)``, where ``score`` is the exact cosine similarity. Ranks
    start at 1, and ties are broken by ascending id. A query returns fewer than ``k`` rows only if
    the index has no more; an invalid query or one of a different dimension returns none. An id with
    several vectors takes its highest score. Each task ranks about ``block_queries`` queries against
    one shard at a time.
    """
    layout, probes = index.layout, index.probes
    valid_queries = filter_valid_vectors(queries).filter(
        F.size("vector") == layout.codebooks.dimension
    )
    num_partitions = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, query_vector in enumerate(
                l2_normalize(list_array_to_matrix(batch["vector"]))
            ):
                shards, bitmaps = layout.visits(
                    _select_probe_cells(query_vector, layout, probes, k + 1)
                )
                repeated = batch.take(np.full(len(shards), row))
                routed = repeated.append_column("shard", pa.array(shards))
                yield routed.append_column("marks", pa.array(bitmaps, pa.binary()))

    def rerank(shard_queries: pa.Table, entries: pa.Table) -> pa.Table:
        return _rerank(shard_queries, entries, layout, k, skip_own_id)

    schema = f"{valid_queries.schema.toDDL()}, shard long, marks binary"
    routed_queries = materialize(
        valid_queries.repartition(num_partitions, "id").mapInArrow(
            route_queries, schema
        )
    )
    block_counts = routed_queries.groupBy("shard").agg(
        F.ceil(F.count("*") / block_queries).alias("blocks")
    )
    hashed_block = F.pmod(F.xxhash64("id", "vector"), "blocks")
    all_blocks = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    query_groups, entry_groups = (
        skew_safe_join(df, block_counts, "shard")
        .withColumn("block", block)
        .drop("blocks")
        .repartition(num_partitions, "shard", "block")
        .groupBy("shard", "block")
        for df, block in ((routed_queries, hashed_block), (index.entries, all_blocks))
    )
    candidates = query_groups.cogroup(entry_groups).applyInArrow(
        rerank, "query_id long, id long, score double"
    )
    best_scores = candidates.groupBy("query_id", "id").agg(
        F.max("score").alias("score")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return best_scores.select("query_id", rank.alias("rank"), "id", "score").filter(
        F.col("rank") <= k
    )


def measure_recall(
    index: MultiIndex, queries: DataFrame, k: int = 10, skip_own_id: bool = False
) -> float:
    """Return the recall at ``k`` of :func:`search`, or 1 if there are no true neighbors.

    The probe count is estimated from a sample; this measures how well it works on the full index.
    The ground truth comes from an exhaustive search that uses the same bounded blocks.
    """
    exhaustive_index = index._replace(probes=index.layout.codebooks.cell_count)
    with temporary_tables():
        results, ground_truth = (
            search(idx, queries, k, skip_own_id) for idx in (index, exhaustive_index)
        )
        join_keys = ["query_id", "id"]
        hits = ground_truth.join(
            results.selectExpr(*join_keys, "1 AS hit"), join_keys, "left"
        )
        return hits.agg(F.coalesce(F.avg(F.zeroifnull("hit")), F.lit(1.0))).first()[0]


def _select_probe_cells(
    query_vector: np.ndarray, layout: CellLayout, probes: int, min_rows: int
) -> np.ndarray:
    """Return the non-empty cells among the ``probes`` nearest, adding more to reach ``min_rows``."""
    if probes >= layout.codebooks.cell_count:
        return np.flatnonzero(layout.sizes)
    nearest_cells = layout.codebooks.traverse(query_vector)
    cells = list(islice(nearest_cells, probes))
    row_count = layout.sizes[cells].sum()
    while row_count < min_rows and (cell := next(nearest_cells, None)) is not None:
        cells.append(cell)
        row_count += layout.sizes[cell]
    probed_cells = np.sort(cells)
    return probed_cells[layout.sizes[probed_cells] > 0]


def _rerank(
    queries: pa.Table, entries: pa.Table, layout: CellLayout, k: int, skip_own_id: bool
) -> pa.Table:
    """Return each query's top ``k`` ids among the entries of its probed cells."""
    results = []
    if len(queries) and len(entries):
        entries = entries.sort_by("cell")
        ids = entries["id"].to_numpy()
        query_ids = queries["id"].to_numpy()
        entry_vectors, query_vectors = (
            l2_normalize(list_array_to_matrix(t["vector"])) for t in (entries, queries)
        )
        slots = layout.slots(entries["cell"].to_numpy(), entries["shard"].to_numpy())
        approx_cosines = _cell_cosines(
            query_vectors, queries["marks"].to_pylist(), entry_vectors, slots
        )
        if skip_own_id:
            approx_cosines[query_ids[:, None] == ids] = -np.inf
        limit = min(len(ids), k + len(ids) - len(np.unique(ids)))
        for query_id, query_vector, cosines in zip(
            query_ids.tolist(), query_vectors, approx_cosines
        ):
            candidates = np.flatnonzero(
                cosines > np.partition(cosines, -limit)[-limit] - _ROUNDING_TOLERANCE
            )
            scores = (entry_vectors[candidates] * query_vector).sum(axis=1)
            top = np.lexsort((ids[candidates], -scores))[:limit]
            results += [
                (query_id, *hit) for hit in zip(ids[candidates[top]], scores[top])
            ]
    columns = np.array(
        results, [("query_id", np.int64), ("id", np.int64), ("score", float)]
    )
    return pa.table({name: columns[name] for name in columns.dtype.names})


def _cell_cosines(
    query_vectors: np.ndarray,
    bitmaps: list[bytes],
    entry_vectors: np.ndarray,
    slots: np.ndarray,
) -> np.ndarray:
    """Return the query-by-entry cosine matrix, with ``-inf`` for slots a query does not probe.

    Entries in the same slot must be contiguous.
    """
    packed_bits = np.frombuffer(b"".join(bitmaps), np.uint8).reshape(len(bitmaps), -1)
    probe_mask = np.unpackbits(packed_bits, axis=1).T.copy()
    cosines = np.full((len(query_vectors), len(entry_vectors)), -np.inf)
    for slot, start, size in zip(
        *np.unique(slots, return_index=True, return_counts=True)
    ):
        query_rows = np.flatnonzero(probe_mask[slot])
        entry_rows = slice(start, start + size)
        cosines[query_rows, entry_rows] = (
            query_vectors[query_rows] @ entry_vectors[entry_rows].T
        )
    return cosines
