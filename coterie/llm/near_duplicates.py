"""Near-duplicate document clustering with b-bit MinHash and locality-sensitive hashing (LSH).

Documents with identical shingle sets are collapsed into one node. Nodes that share an LSH bucket
are candidates. Packed signatures estimate their similarity, and every link is verified against the
full shingle sets.

Only connected components are needed, so a bucket is never expanded into all of its pairs. First,
each node is verified against the most similar pivot among its buckets, which merges even very large
clusters in linear time. Buckets that still span several components are then resolved exactly, in
bounded-size tiles that only compare nodes from different components. An oversized bucket of
unlinked nodes, such as pages generated from one template, is first split by the nodes' rarest
shingles (prefix filtering).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coterie.llm.arrays import (
    list_array_to_matrix,
    to_list_array,
    lengths_to_offsets,
    matrix_to_list_array,
)
from coterie.llm.minhash import MinHash
from coterie.llm.rows import left_join_by_key, document_key, unused_column_name
from coterie.llm.text import chunk_batches, chunk_texts
from coterie.operators.components import connected_components
from coterie.operators.joins import (
    Sieve,
    skew_safe_join,
    repartition_and_group,
    join_vertex_attributes,
)
from coterie.scratch import (
    eager_shuffle_cleanup,
    materialize,
    snapshot,
    temporary_tables,
)

BLOCK_SHINGLES = 1_000_000

# Fixed overhead added to each node's shingle count, which also bounds the nodes per block.
_NODE_WEIGHT = 1_000
# Tiling replicates a bucket once per outer block. Above this many, splitting it is cheaper.
_OVERSIZED_BUCKET_BLOCKS = 8


def near_duplicate_groups(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Cluster near duplicates and add ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest document id in the connected component, and ``kept`` flags the
    document with that id. A text without words matches nothing and is kept. Null ids sort last,
    and duplicate rows get the same result. Each task compares two blocks of about
    ``block_shingles`` shingles at a time; this setting does not affect the results.
    """
    decisions = _compute_dedup_decisions(documents, minhash, block_shingles)
    return left_join_by_key(documents, document_key(), decisions.drop("rows"))


def drop_near_duplicates(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return the rows that :func:`near_duplicate_groups` keeps, unchanged and deduplicated.

    Only rows with duplicate keys go through ``dropDuplicates``, and only rows that pass a Bloom
    filter are joined against the keys to remove. The texts of all other rows are not shuffled.
    """
    key_col = unused_column_name(documents)
    with temporary_tables() as persist_result:
        decisions = _compute_dedup_decisions(documents, minhash, block_shingles).filter(
            "NOT kept OR rows > 1"
        )
        duplicate_keys = persist_result(
            decisions.select(F.col("key").alias(key_col), "kept")
        )
    keyed_docs = documents.withColumn(key_col, document_key())
    keys_to_dedup = duplicate_keys.filter("kept")
    bloom_filter = Sieve.of(duplicate_keys, key_col, duplicate_keys.count())
    candidates = bloom_filter.passed(keyed_docs, key_col)
    deduped = skew_safe_join(
        candidates, duplicate_keys, key_col, "left_anti"
    ).unionByName(bloom_filter.rejected(keyed_docs, key_col))
    if not keys_to_dedup.isEmpty():
        deduped = deduped.union(
            skew_safe_join(
                candidates, keys_to_dedup, key_col, "left_semi"
            ).dropDuplicates([key_col])
        )
    return deduped.drop(key_col)


def _compute_dedup_decisions(
    documents: DataFrame, minhash: MinHash, block_shingles: int
) -> DataFrame:
    """Return ``(key, n_shingles, component_id, kept)`` per distinct row, with its count in ``rows``."""
    texts = documents.select(document_key(), "text")
    with eager_shuffle_cleanup(
        documents.sparkSession
    ), temporary_tables() as persist_result:
        full_sketches = snapshot(_sketches(texts, minhash))
        distinct_sets = snapshot(_distinct_shingle_sets(full_sketches.frame))
        # Bands and signatures dominate the size of both tables, so drop them right after use.
        sketches = snapshot(
            full_sketches.frame.drop("bands", "signature"), replaces=full_sketches
        ).frame
        memberships = materialize(_shared_lsh_buckets(distinct_sets.frame))
        candidates = materialize(
            _candidate_nodes(distinct_sets.frame, memberships, texts, minhash)
        )
        nodes = snapshot(
            distinct_sets.frame.drop("bands", "signature"), replaces=distinct_sets
        ).frame
        links = materialize(_pivot_links(memberships, candidates, minhash))
        initial_components = materialize(connected_components(links, candidates))
        members = memberships.join(initial_components, "id")
        tiles = materialize(_plan_tiles(members, candidates, minhash, block_shingles))
        component_links = initial_components.selectExpr(
            "id AS src", "community AS dst"
        ).filter("src <> dst")
        links = materialize(
            component_links.union(_tile_links(tiles, candidates, minhash))
        )
        return persist_result(
            _assign_component_ids(sketches, nodes, connected_components(links))
        )


def _sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches):
            shingle_sets = minhash.shingle_sets(batch["text"])
            minima = minhash.minima(shingle_sets)
            columns = {
                "key": batch["key"],
                "content": pa.array(
                    map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
                ),
                "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                "bands": matrix_to_list_array(minhash.band_keys(minima)),
                "signature": matrix_to_list_array(minhash.pack(minima)),
            }
            yield pa.record_batch(columns)

    sketch_schema = (
        "content binary, n_shingles long, bands array<long>, signature array<long>"
    )
    return texts.mapInArrow(
        sketch_batches, f"{texts.select('key').schema.toDDL()}, {sketch_schema}"
    )


def _min_key(key: str):
    """Aggregate to the smallest key in a group, sorting null ids last."""
    return F.min(F.struct(F.isnull(f"{key}.doc_id"), F.col(key).alias("key")))["key"]


def _distinct_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return one node per distinct non-empty shingle set. ``id`` is stable only once materialized."""
    sketch_cols = [
        F.first(name).alias(name) for name in ("n_shingles", "bands", "signature")
    ]
    by_content = sketches.filter("n_shingles > 0").groupBy("content")
    nodes = by_content.agg(_min_key("key").alias("key"), *sketch_cols)
    return nodes.withColumn("id", F.monotonically_increasing_id())


def _shared_lsh_buckets(nodes: DataFrame) -> DataFrame:
    """Return one row per node and LSH bucket, for buckets with at least two nodes."""
    weight = (F.col("n_shingles") + _NODE_WEIGHT).alias("weight")
    memberships = nodes.select(
        "id", weight, F.posexplode("bands").alias("band", "bucket")
    )
    bucket_sizes = snapshot(
        memberships.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    prefiltered = Sieve.of(bucket_sizes.frame, "bucket", bucket_sizes.rows).passed(
        memberships, "bucket"
    )
    return skew_safe_join(prefiltered, bucket_sizes.frame, "bucket")


def _candidate_nodes(
    nodes: DataFrame, memberships: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the nodes that share a bucket, with their full shingle sets and ``centrality``.

    A node's ``centrality`` is the total size of its shared buckets.
    """

    @F.arrow_udf("array<long>")
    def compute_shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in chunk_texts(batch):
                shingle_sets = minhash.shingle_sets(batch[chunk])
                yield to_list_array(
                    lengths_to_offsets([len(s) for s in shingle_sets]),
                    np.concatenate(shingle_sets),
                )

    centrality = memberships.groupBy("id").agg(F.sum("size").alias("centrality"))
    candidates = snapshot(nodes.drop("content").join(centrality, "id"))
    prefiltered = Sieve.of(candidates.frame, "key", candidates.rows).passed(
        texts, "key"
    )
    with_text = skew_safe_join(prefiltered, candidates.frame, "key").dropDuplicates(
        ["id"]
    )
    return with_text.withColumn("shingles", compute_shingles("text")).drop(
        "key", "text"
    )


def _pivot_links(
    memberships: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return at most one verified link per node, to a pivot (a bucket's most central node)."""
    members = memberships.join(candidates.select("id", "centrality", "signature"), "id")
    pivot = F.max(F.struct("centrality", "id", "signature")).alias("pivot")
    pairs = skew_safe_join(
        members, members.groupBy("bucket").agg(pivot), "bucket"
    ).filter("id <> pivot.id")
    estimate = minhash.estimate_column(F.col("signature"), F.col("pivot.signature"))
    similar_pairs = pairs.filter(estimate >= minhash.least_estimate).withColumn(
        "estimate", estimate
    )
    best_pairs = similar_pairs.groupBy(F.col("id").alias("src")).agg(
        F.max_by("pivot.id", F.struct("estimate", "pivot.id")).alias("dst")
    )
    with_shingles = join_vertex_attributes(
        best_pairs, candidates.select("id", "n_shingles", "shingles")
    )
    overlap = F.size(F.array_intersect("src_shingles", "dst_shingles")).cast("long")
    is_match = minhash.links(overlap, F.col("src_n_shingles"), F.col("dst_n_shingles"))
    return with_shingles.filter(is_match).select("src", "dst")


def _plan_tiles(
    members: DataFrame, candidates: DataFrame, minhash: MinHash, block_shingles: int
) -> DataFrame:
    """Plan the tiles needed to resolve all buckets, splitting oversized buckets first.

    ``members`` holds the bucket memberships joined with each node's component.
    """
    is_oversized = F.col("outer") > _OVERSIZED_BUCKET_BLOCKS
    layout = snapshot(
        _plan_bucket_blocks(members, block_shingles), crowded=F.count_if(is_oversized)
    )
    tiles = _tiles(members, layout.frame.filter(~is_oversized))
    if not layout.metrics["crowded"]:
        return tiles
    oversized_members = skew_safe_join(
        members, layout.frame.filter(is_oversized), "bucket", "left_semi"
    )
    rare_shingles = _rare_shingles(
        candidates.join(oversized_members, "id", "left_semi"), minhash
    )
    sub_buckets = materialize(
        oversized_members.join(rare_shingles, "id").withColumn(
            "bucket", F.xxhash64("bucket", "rare")
        )
    )
    return tiles.union(
        _tiles(sub_buckets, _plan_bucket_blocks(sub_buckets, block_shingles))
    )


def _rare_shingles(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Return ``(id, rare)`` for each shingle that could be the rarest one a matching pair shares.

    This is prefix filtering: such a pair shares at most that shingle and the more frequent ones,
    which bounds each node's size relative to the other (Xiao, Wang, Lin and Yu, "Efficient
    similarity joins for near duplicate detection", 2008). Template shingles are therefore pruned
    without losing any links.
    """
    postings = nodes.select("id", "n_shingles", F.explode("shingles").alias("rare"))
    shared_shingles = (
        postings.groupBy("rare")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    frequency_window = Window.partitionBy("id").orderBy(F.desc("holders"), "rare")
    rank = F.row_number().over(frequency_window).cast("long")
    ranked = skew_safe_join(postings, shared_shingles, "rare").withColumn(
        "overlap", rank
    )

    size = F.col("n_shingles")
    overlap = F.col("overlap")
    prefixes = ranked.filter(minhash.links(overlap, size, overlap))
    prefixes = materialize(
        prefixes.withColumn("reach", minhash.largest_partner(overlap, size))
    )
    bounds = prefixes.groupBy("rare").agg(
        F.min(size).alias("least_size"), F.max("reach").alias("most_reach")
    )
    within_bounds = (F.col("reach") >= F.col("least_size")) & (
        F.col("most_reach") >= size
    )
    return (
        skew_safe_join(prefixes, bounds, "rare")
        .filter(within_bounds)
        .select("id", "rare")
    )


def _plan_bucket_blocks(members: DataFrame, block_shingles: int) -> DataFrame:
    """Return the block layout of each bucket that still spans several components.

    ``outer`` and ``inner`` count the blocks outside and inside the bucket's ``largest`` component.
    """
    component_stats = members.groupBy("bucket", "band", "community").agg(
        F.sum("weight").alias("weight"), F.bit_xor(F.xxhash64("id")).alias("roster")
    )
    buckets = component_stats.groupBy("bucket", "band").agg(
        F.max_by("community", F.struct("weight", "community")).alias("largest"),
        F.ceil((F.sum("weight") - F.max("weight")) / block_shingles).alias("outer"),
        F.ceil(F.max("weight") / block_shingles).alias("inner"),
        F.bit_xor("roster").alias("roster"),
    )
    # Deduplicate buckets with identical node sets, keeping the one from the earliest band.
    first_bucket = F.min(F.struct("band", "bucket", "outer", "inner")).alias("first")
    unresolved = (
        buckets.filter("outer > 0").groupBy("largest", "roster").agg(first_bucket)
    )
    return unresolved.select("largest", "first.bucket", "first.outer", "first.inner")


def _tiles(members: DataFrame, layout: DataFrame) -> DataFrame:
    """Assign each node of the buckets in ``layout`` to its tiles.

    Nodes outside the bucket's largest component are hashed into the first (outer) blocks, and nodes
    inside it into the remaining (inner) blocks. A tile pairs an outer block with any later block,
    so inner blocks are never compared with each other.
    """
    outer = F.col("outer")
    inner = F.col("inner")
    id_hash = F.xxhash64("id")
    is_inner = F.col("community") == F.col("largest")
    block = F.when(is_inner, outer + F.pmod(id_hash, inner)).otherwise(
        F.pmod(id_hash, outer)
    )
    partner_blocks = F.sequence(
        F.lit(0), F.when(is_inner, outer).otherwise(outer + inner) - 1
    )
    with_block = skew_safe_join(members, layout, "bucket").withColumn("block", block)
    block_pairs = with_block.withColumn("partner", F.explode(partner_blocks)).filter(
        "partner <> block"
    )
    low = F.least("block", "partner")
    high = F.greatest("block", "partner")
    return block_pairs.select(
        F.struct("bucket", low.alias("low"), high.alias("high")).alias("tile"),
        "band",
        "id",
        "community",
        (F.col("block") == low).alias("is_low"),
        (high == low + 1).alias("within"),
    )


def _tile_links(tiles: DataFrame, candidates: DataFrame, minhash: MinHash) -> DataFrame:
    min_estimate = minhash.least_estimate

    def find_links(tile: pa.Table) -> pa.Table:
        pairs = np.array(list(_spanning_links(tile, minhash, min_estimate)), np.int64)
        src, dst = pairs.reshape(-1, 2).T
        return pa.table({"src": src, "dst": dst})

    members = skew_safe_join(tiles, candidates.drop("centrality"), "id")
    return repartition_and_group(members, "tile").applyInArrow(
        find_links, "src long, dst long"
    )


def _spanning_links(
    tile: pa.Table, minhash: MinHash, min_estimate: float
) -> Iterator[tuple[int, int]]:
    """Yield a spanning forest of the links between the components in a tile.

    The low block is compared with the high block, and with itself if the tile's ``within`` flag is
    set. A pair is verified exactly only in the first band that it shares.
    """
    is_low = tile["is_low"].to_numpy()
    sizes = tile["n_shingles"].to_numpy()
    component = tile["community"].to_numpy().copy()
    signatures = list_array_to_matrix(tile["signature"])
    shingle_sets = tile["shingles"].combine_chunks()
    earlier_bands = list_array_to_matrix(tile["bands"])[:, : tile["band"][0].as_py()]
    is_pending = ~is_low | tile["within"][0].as_py()
    for node in np.flatnonzero(is_low):
        is_pending[node] = False
        is_size_compatible = minhash.links(
            np.minimum(sizes, sizes[node]), sizes, sizes[node]
        )
        others = np.flatnonzero(
            is_pending & is_size_compatible & (component != component[node])
        )
        others = others[
            minhash.estimate(signatures[node], signatures[others]) >= min_estimate
        ]
        others = others[(earlier_bands[others] != earlier_bands[node]).all(axis=1)]
        if not len(others):
            continue
        is_shared = pc.is_in(
            shingle_sets.take(others).flatten(), shingle_sets[node].values
        ).to_numpy(False)
        overlaps = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes[others])[:-1], dtype=np.int64
        )
        linked_components = np.unique(
            component[others[minhash.links(overlaps, sizes[others], sizes[node])]]
        )
        yield from ((component[node], other) for other in linked_components)
        component[np.isin(component, linked_components)] = component[node]


def _assign_component_ids(
    sketches: DataFrame, nodes: DataFrame, components: DataFrame
) -> DataFrame:
    labeled_nodes = nodes.select("id", "content", "key").join(components, "id", "left")
    labeled_nodes = labeled_nodes.withColumn("community", F.coalesce("community", "id"))
    canonical_keys = labeled_nodes.groupBy("community").agg(
        _min_key("key").alias("leader")
    )
    canonical_by_content = skew_safe_join(
        labeled_nodes, canonical_keys, "community"
    ).select("content", "leader")
    row_counts = sketches.groupBy("key", "content", "n_shingles").agg(
        F.count("*").alias("rows")
    )
    canonical_key = F.coalesce("leader", "key")
    return skew_safe_join(row_counts, canonical_by_content, "content", "left").select(
        "key",
        "n_shingles",
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key == F.col("key")).alias("kept"),
        "rows",
    )
