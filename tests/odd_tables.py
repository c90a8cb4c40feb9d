"""Small test tables of edge-case rows. All data is synthetic."""

from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

LOWEST, HIGHEST = -(2**63), 2**63 - 1
INT = pa.int64()
TEXT = pa.string()
TIME = pa.timestamp("us", tz="UTC")


def timestamp_at(hours, micros=0):
    return datetime(2025, 3, 3, tzinfo=timezone.utc) + timedelta(
        hours=hours, microseconds=micros
    )


def numbered_line_rows(lines_by_file):
    return [
        (name, line_no, line)
        for name, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, 1)
    ]


LINE_COLUMNS = {"file_name": TEXT, "line_no": INT, "line": TEXT}

TABLES = {
    "graph_edges": (
        {"src": INT, "dst": INT},
        [
            (1, 2),
            (2, 1),
            (1, 2),
            (1, 3),
            (2, 3),
            (3, 3),
            (3, 3),
            (3, 4),
            (4, 5),
            (4, 6),
            (5, 6),
        ]
        + [
            (7, 7),
            (LOWEST, HIGHEST),
            (HIGHEST, HIGHEST - 4),
            (20, 21),
            (21, 22),
            (22, 23),
        ]
        + [(hub, leaf) for hub in (0, -8) for leaf in (1, 5, 10, 11, 12)],
    ),
    "assignments": (
        {"id": INT, "community": INT},
        [
            (1, 7),
            (2, 7),
            (3, 7),
            (12, 7),
            (4, 1),
            (5, 1),
            (-99, 1),
            (6, None),
            (7, None),
        ]
        + [(0, HIGHEST), (10, HIGHEST), (LOWEST, 6), (20, 2), (98, 50)],
    ),
    "edge_lines": (
        LINE_COLUMNS,
        numbered_line_rows(
            {
                "007": [
                    "1 2",
                    "+1 02 ",
                    "2 3 9",
                    "3 1",
                    "3 3",
                    "3 4",
                    "4 5",
                    "5 6",
                    "4 6",
                ],
                "a b/ü+%.gz": [
                    "",
                    "1",
                    "1  2",
                    "1 2\r",
                    f"{LOWEST} {HIGHEST}",
                    "1\t2",
                    "1 2\n",
                ],
                "_hidden": [
                    "\ufeff7 8",
                    f"1 2 {HIGHEST + 1}",
                    "8 9" + " 5" * 20_000,
                    "-0 8",
                ],
                "": ["# note", "8 9"],
            }
        ),
    ),
    "community_lines": (
        LINE_COLUMNS,
        numbered_line_rows(
            {
                "one": [
                    "3, 1, 2, 2",
                    "",
                    "4,5",
                    "5, 6, -70",
                    "3, 1, 2, 2",
                    "+8",
                    "8, 9 ",
                ],
                "two": ["4, 3", f"9, {HIGHEST + 1}", f"{LOWEST}", "1, "],
            }
        ),
    ),
    "member_lists": (
        {"community": INT, "members": pa.list_(INT)},
        [
            (1, [1, 2, 2, None]),
            (1, [4, 1]),
            (2, None),
            (3, []),
            (4, [None]),
            (5, [6, 555]),
        ]
        + [(6, [20, 98]), (6, [20, 98]), (7, [2, 0])],
    ),
    "trial_partitions": (
        {"trial": TEXT, "id": INT, "community": INT},
        [("a", v, v // 4) for v in (1, 2, 3, 4, 5, 6, 77)]
        + [("A", v, 9 - v // 4) for v in (1, 2, 3, 4, 5, 6)]
        + [
            ("é", 1, 5),
            ("é", 1, 3),
            ("é", 2, 3),
            ("é", 2, 3),
            ("é", 4, 3),
            ("é", None, 1),
        ]
        + [("nulls", 1, None), ("nulls", None, None), ("foreign", 77, 1)],
    ),
    "vertex_profiles": (
        {
            "id": INT,
            "site": TEXT,
            "topic": TEXT,
            "channel": TEXT,
            "is_spam": pa.bool_(),
        },
        [(1, "Ünter", " Théâtre ", None, True), (2, " ÜNTER", "theatre", " ", False)]
        + [(3, "unter", "", "", None), (4, None, "THÉÂTRE", None, False)]
        + [(5, "\tünter", "折り紙", None, True), (98, "x", None, "web", None)],
    ),
    "edge_events": (
        dict(
            event_id=INT, src=INT, dst=INT, op=TEXT, event_time=TIME, received_at=TIME
        ),
        [
            (1, 30, 31, "remove", timestamp_at(50), timestamp_at(50)),
            (2, 1, 2, "add", timestamp_at(24), timestamp_at(25)),
            (3, 7, 7, "remove", timestamp_at(24, -1), timestamp_at(25)),
            (4, None, 1, "ping", None, timestamp_at(26)),
            (5, 1, 4, "ADD", timestamp_at(1), timestamp_at(27)),
            (6, 20, 21, "remove", timestamp_at(30), timestamp_at(30)),
            (7, 6, 6, "add", timestamp_at(30), timestamp_at(29)),
            (8, 40, 12, "add", timestamp_at(60), timestamp_at(60)),
            (9, 1, 4, None, None, timestamp_at(61)),
            (10, 1, 4, "add", None, timestamp_at(62)),
            (11, 41, 40, "add", timestamp_at(49), timestamp_at(63)),
            (2, 1, 2, "add", timestamp_at(24), timestamp_at(25)),
            (12, 31, 30, "add", timestamp_at(2), timestamp_at(900)),
            (13, 21, 20, "remove", timestamp_at(31), timestamp_at(901)),
            (14, 1, 4, "add", timestamp_at(48), timestamp_at(902)),
            (15, 6, LOWEST, "add", timestamp_at(30), timestamp_at(903)),
            (16, 2, 2, "add", timestamp_at(-500_000), timestamp_at(904)),
        ],
    ),
    "assignment_changes": (
        {"change_id": INT, "id": INT, "community": INT, "changed_at": TIME},
        [
            (5, 1, 1, timestamp_at(48)),
            (9, 2, None, timestamp_at(24)),
            (10, 60, 7, timestamp_at(3)),
            (11, None, 7, timestamp_at(3)),
        ]
        + [
            (4, 1, 2, timestamp_at(48)),
            (12, 4, 1, timestamp_at(5)),
            (13, 5, 3, None),
            (14, 6, None, timestamp_at(1)),
        ]
        + [
            (20, 2, 1, timestamp_at(2)),
            (5, 1, 1, timestamp_at(48)),
            (21, 3, None, timestamp_at(4)),
            (22, 3, 7, timestamp_at(6)),
        ],
    ),
    "merge_proposals": (
        {"a": INT, "b": INT, "score": pa.float64()},
        [
            (7, 1, 0.2),
            (1, 7, 0.5),
            (2, 1, 0.5),
            (7, 50, float("nan")),
            (6, 6, 1.0),
            (7, 404, 0.9),
        ]
        + [(None, 1, 0.9), (6, 50, 0.0), (6, 50, None), (HIGHEST, 7, 0.1)],
    ),
    "small_graphs": (
        {"graph_id": INT, "src": INT, "dst": INT},
        [(1, 0, 0), (LOWEST, 0, 1), (2, 0, 1), (3, LOWEST, HIGHEST)]
        + [(2, 1, 0), (2, 1, 2), (2, 2, 2)],
    ),
    "lineitem": (
        {"l_orderkey": INT, "l_partkey": INT},
        [(1, part) for part in range(12)]
        + [
            (2, 1),
            (2, 2),
            (2, 2),
            (2, 3),
            (2, None),
            (3, 3),
            (3, 4),
            (3, None),
            (3, 20),
        ]
        + [(4, 20), (4, 21), (4, 21), (5, 5), (5, 6)],
    ),
    "part": (
        {"p_partkey": INT, "p_brand": TEXT},
        [(1, "Acme"), (2, "Acme"), (3, "acme"), (4, None), (5, None), (9, "Acme")],
    ),
}


def write(output_dir, empty=False):
    for table_name, (columns, rows) in TABLES.items():
        records = [] if empty else [dict(zip(columns, row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(columns)),
            output_dir / f"{table_name}.parquet",
        )
    return str(output_dir)
