"""Small test graphs and helpers for converting between Python values and DataFrames."""

import random
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import strategies as st

from tests import brute_force

TRIANGLES = [(0, 1), (0, 2), (1, 2), (3, 4), (3, 5), (4, 5)]
CLIQUES = [
    pair
    for first in range(0, 16, 4)
    for pair in combinations(range(first, first + 4), 2)
]
GRAPHS = {
    "edge": [(0, 1)],
    "triangle": TRIANGLES[:3],
    "two_triangles": TRIANGLES,
    "barbell": [*TRIANGLES, (2, 3)],
    "path": [(v, v + 1) for v in range(5)],
    "star": [(0, leaf) for leaf in range(1, 6)],
    "clique_ring": [*CLIQUES, (3, 4), (7, 8), (11, 12), (15, 0)],
    "multi": [(0, 1), (1, 0), (1, 2), (2, 2), (2, 3)],
}

multigraphs = st.lists(
    st.tuples(st.integers(-3, 14), st.integers(-3, 14)), min_size=1, max_size=50
)


def frame(spark, rows, *columns):
    """Create a DataFrame with 64-bit integer columns."""
    rows = list(rows)
    data = {
        name: pa.array([row[i] for row in rows], pa.int64())
        for i, name in enumerate(columns)
    }
    return spark.createDataFrame(pa.table(data))


def edge_frame(spark, edges):
    return frame(spark, edges, "src", "dst")


def label_frame(spark, labels):
    return frame(spark, labels.items(), "id", "community")


def collect_sorted_rows(df, *columns):
    return sorted(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def collect_as_dict(df, value="community", key="id"):
    rows = df.select(key, value).collect()
    assert len(dict(rows)) == len(rows)
    return dict(rows)


def read_rows(data_dir, table, *columns):
    data = pq.read_table(f"{data_dir}/{table}.parquet")
    return list(zip(*(data[name].to_pylist() for name in columns or data.column_names)))


def read_stored_graph(data_dir):
    """Return the main graph's edges and a complete assignment derived from the stored labels."""
    edges = read_rows(data_dir, "graph_edges")
    return edges, brute_force.align_labels(
        edges, dict(read_rows(data_dir, "assignments"))
    )


def read_change_feed_edges(data_dir, op):
    events = set(
        read_rows(data_dir, "edge_events", "src", "dst", "op", "event_time", "event_id")
    )
    return [event[:2] for event in events if event[2] == op and None not in event]


def planted_partition_graph(num_blocks, block_size, p_in, p_out, seed=0):
    """Generate random edges with probability ``p_in`` within blocks and ``p_out`` between them.

    Each block consists of ``block_size`` consecutive vertex IDs.
    """
    rng = random.Random(seed)
    return [
        (u, v)
        for u, v in combinations(range(num_blocks * block_size), 2)
        if rng.random() < (p_in if u // block_size == v // block_size else p_out)
    ]
