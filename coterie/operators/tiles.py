"""Pair tables partitioned into executor-resident *tiles*, and message passing between tiles.

Ids are hashed into blocks, and a tile holds the pairs between two blocks (2D partitioning). A hub's
pairs are therefore spread over a whole row of tiles, and an update to an id only has to reach that
row. Tasks process rows as a column-major int64 array of shape ``(columns, rows)``. Rows are
shuffled as compressed *payloads*, one per destination tile, in RDDs of ``(tile, (kind, payload))``.
Unlike DataFrames, RDDs preserve their partitioning through Python code, so a tile stays co-located
with its incoming messages without being shuffled itself.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession

from coterie.session import task_rows

Messages = Iterator[tuple[int, tuple[str, bytes]]]
# One tile's payloads, grouped by kind.
Inbox = dict[str, list[bytes]]

# Numeric arrays use a fraction of the memory of rows that are sorted or broadcast.
_PAIRS_PER_TASK_ROW = 4
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def get_rows_per_tile(spark: SparkSession) -> int:
    """Return the target number of pairs per tile."""
    return _PAIRS_PER_TASK_ROW * task_rows(spark)


def pack(rows: np.ndarray) -> bytes:
    """Serialize rows whose first two columns are ids into a Parquet payload.

    Compression is best when the rows are sorted by the first id.
    """
    column_names = [str(i) for i in range(len(rows))]
    sink = pa.BufferOutputStream()
    pq.write_table(
        pa.table(list(rows), column_names),
        sink,
        compression="zstd",
        column_encoding=dict.fromkeys(column_names[:2], "DELTA_BINARY_PACKED"),
        use_dictionary=column_names[2:],
        write_statistics=False,
        store_schema=False,
    )
    return sink.getvalue().to_pybytes()


def deserialize_payloads(payloads: Iterable[bytes], num_columns: int = 0) -> np.ndarray:
    """Return the rows of all ``payloads``, or ``num_columns`` empty columns if there are none."""
    tables = [_open_payload(payload).read(use_threads=False) for payload in payloads]
    return (
        table_to_array(pa.concat_tables(tables))
        if tables
        else np.empty((num_columns, 0), np.int64)
    )


def _open_payload(payload: bytes) -> pq.ParquetFile:
    return pq.ParquetFile(pa.BufferReader(payload))


def table_to_array(table: pa.Table) -> np.ndarray:
    """Convert an Arrow table of integers to an array of shape ``(columns, rows)``."""
    rows = np.empty(table.shape[::-1], np.int64)
    for target, column in zip(rows, table.columns):
        target[:] = column.to_numpy()
    return rows


def find_indices(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index in ``keys`` of each of the ``values``, or -1 if it is missing."""
    return pc.index_in(pa.array(values), pa.array(keys)).fill_null(-1).to_numpy()


def run_starts(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows in the sorted ``keys``."""
    is_start = np.ones(keys.shape[1], bool)
    is_start[1:] = (keys[:, 1:] != keys[:, :-1]).any(axis=0)
    return np.flatnonzero(is_start)


def sum_by_pair(rows: np.ndarray) -> np.ndarray:
    """Group by the two leading id columns and sum the third. The result is sorted by the ids."""
    order = np.lexsort(rows[1::-1])
    starts = run_starts(rows[:2].take(order, axis=1))
    aggregated = rows.take(order[starts], axis=1)
    aggregated[2] = np.add.reduceat(rows[2][order], starts)
    return aggregated


def to_sortable_ints(doubles: np.ndarray) -> np.ndarray:
    """Encode doubles as order-preserving integers by flipping the non-sign bits of negatives."""
    bits = (doubles + 0.0).view(np.int64)
    return bits ^ (bits >> 63 & np.iinfo(np.int64).max)


def hash_bucket(ids: np.ndarray, num_buckets: int) -> np.ndarray:
    """Hash each id to a bucket in ``[0, num_buckets)``."""
    mixed = ids.astype(np.uint64) * _HASH_MULTIPLIER
    shift = np.uint64(32)
    return ((mixed ^ mixed >> shift) * _HASH_MULTIPLIER >> shift).astype(
        np.int64
    ) % num_buckets


def build_messages(kind: str, rows: np.ndarray, destinations: np.ndarray) -> Messages:
    """Yield one message per destination, preserving row order within each payload."""
    order = np.argsort(destinations, kind="stable")
    for indices in np.split(order, run_starts(destinations[None, order]))[1:]:
        yield int(destinations[indices[0]]), (kind, pack(rows.take(indices, axis=1)))


class TileRouter:
    """Routes payloads to ``num_tiles`` tiles, with one partition per tile."""

    def __init__(self, num_tiles: int):
        self.tiles = self._owners = num_tiles

    def owner_of(self, ids: np.ndarray) -> np.ndarray:
        """Return each id's owner: the single tile that collects the messages about that id."""
        return hash_bucket(ids, self._owners)

    def to_owners(self, kind: str, rows: np.ndarray) -> Messages:
        """Route each row to the tile that owns its first id."""
        return build_messages(kind, rows, self.owner_of(rows[0]))

    def sent(self, df: DataFrame, route: Callable[[np.ndarray], Messages]) -> RDD:
        """Shuffle a DataFrame of integers to tiles, calling ``route`` on bounded-size chunks."""
        chunk_size = get_rows_per_tile(df.sparkSession)

        def serialize_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in _chunk_batches(batches, chunk_size):
                for tile, (kind, payload) in route(table_to_array(chunk)):
                    yield pa.record_batch(
                        {"tile": [tile], "kind": [kind], "parcel": [payload]}
                    )

        payloads = df.mapInArrow(
            serialize_batches, "tile long, kind string, parcel binary"
        ).rdd
        messages = payloads.map(lambda row: (row.tile, (row.kind, bytes(row.parcel))))
        return messages.partitionBy(self.tiles)

    def exchanged(
        self, sources: Sequence[RDD], route: Callable[[int, Inbox], Messages]
    ) -> RDD:
        """Call ``route`` on each tile's payloads in ``sources`` and shuffle the messages."""
        return (
            self.inboxes(sources)
            .flatMap(lambda item: route(*item))
            .partitionBy(self.tiles)
        )

    def kept(
        self, sources: Sequence[RDD], transform: Callable[[int, Inbox], Iterable[tuple]]
    ) -> RDD:
        """Cache the ``(kind, value)`` items that each tile computes locally from ``sources``."""

        def transform_tile(item: tuple[int, Inbox]) -> Iterator[tuple[int, tuple]]:
            return ((item[0], output) for output in transform(*item))

        outputs = self.inboxes(sources).flatMap(
            transform_tile, preservesPartitioning=True
        )
        return outputs.persist(StorageLevel.MEMORY_AND_DISK)

    def derived(
        self,
        sources: Sequence[RDD],
        kind: str,
        compute_rows: Callable[[int, Inbox], np.ndarray],
    ) -> RDD:
        """Like :meth:`kept`, for one array of rows per tile. Empty results produce no payload."""

        def compute_payloads(tile: int, inbox: Inbox) -> list[tuple[str, bytes]]:
            return (
                [(kind, pack(rows))] if (rows := compute_rows(tile, inbox)).size else []
            )

        return self.kept(sources, compute_payloads)

    def computed(
        self,
        sources: Sequence[RDD],
        kind: str,
        compute_rows: Callable[[int, Inbox], np.ndarray],
    ) -> RDD:
        """Like :meth:`derived`, but uncached, for rows that are read only once."""
        return self.inboxes(sources).map(
            lambda item: (item[0], (kind, pack(compute_rows(*item))))
        )

    def inboxes(self, sources: Sequence[RDD]) -> RDD:
        """Return ``(tile, inbox)`` for each tile that has messages in ``sources``."""
        messages = reduce(RDD.union, sources).partitionBy(self.tiles)
        return messages.mapPartitions(_group_into_inboxes, preservesPartitioning=True)


class TileGrid(TileRouter):
    """A grid with one tile per unordered pair of id blocks, sized for up to ``pairs`` rows."""

    def __init__(self, spark: SparkSession, pairs: int):
        self.blocks = max(2, math.ceil(math.sqrt(2 * pairs / get_rows_per_tile(spark))))
        super().__init__(self.blocks * (self.blocks + 1) // 2)
        # A multiple of the block count maps each tile's ids to few owners, keeping payloads large.
        self._owners -= self.tiles % self.blocks

    def tile_of(self, rows: np.ndarray) -> np.ndarray:
        """Return the tile for each row's two leading ids, regardless of their order."""
        return _tile_index(*hash_bucket(rows[:2], self.blocks))

    def to_pairs(self, kind: str, rows: np.ndarray) -> Messages:
        """Route each row to the tile that holds its pair."""
        return build_messages(kind, rows, self.tile_of(rows))

    def to_holders(self, kind: str, rows: np.ndarray) -> Messages:
        """Replicate each row to every tile that can hold a pair with its first id."""
        rows = rows.take(np.argsort(rows[0]), axis=1)
        for block, message in build_messages(
            kind, rows, hash_bucket(rows[0], self.blocks)
        ):
            for tile in _tile_index(block, np.arange(self.blocks)).tolist():
                yield tile, message


def _tile_index(block: np.ndarray, other_block: np.ndarray) -> np.ndarray:
    max_block = np.maximum(block, other_block)
    return max_block * (max_block + 1) // 2 + np.minimum(block, other_block)


def _group_into_inboxes(mail: Messages) -> Iterable[tuple[int, Inbox]]:
    inboxes = defaultdict(lambda: defaultdict(list))
    for tile, (kind, payload) in mail:
        inboxes[tile][kind].append(payload)
    return inboxes.items()


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        if (num_rows := num_rows + batch.num_rows) >= chunk_size:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffer)


def count_message_rows(item: tuple[int, tuple[str, bytes]]) -> int:
    """Return the number of rows in a message's payload."""
    return _open_payload(item[1][1]).metadata.num_rows


def count_rows(messages: RDD) -> int:
    """Evaluate ``messages`` and return the total number of rows in their payloads."""
    return messages.map(count_message_rows).sum()


def payloads_to_dataframe(
    spark: SparkSession, messages: RDD, column_names: Sequence[str]
) -> DataFrame:
    """Deserialize the payloads of ``messages`` into a DataFrame with the given column names."""

    def deserialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for payload in batch["parcel"].to_pylist():
                yield pa.record_batch(
                    list(deserialize_payloads([payload])), list(column_names)
                )

    payload_df = spark.createDataFrame(
        messages.map(lambda item: item[1][1:]), "parcel binary"
    )
    return payload_df.mapInArrow(
        deserialize_batches, ", ".join(f"{name} long" for name in column_names)
    )
