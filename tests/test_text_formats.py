import json

import pytest
from pyspark.errors import AnalysisException

from coterie import (
    InvalidLineError,
    cli,
    read_communities,
    read_edge_list,
    write_communities,
)
from coterie.queries import files, graph
from coterie.sources.edge_files import parse_edges
from coterie.sources.lines import read_lines, read_numbered_lines, write_lines
from tests.helpers import GRAPHS, label_frame, collect_as_dict, collect_sorted_rows

# Synthetic input lines mapped to the expected edge, or None if intentionally malformed.
EDGE_LINES = {
    "0 1": (0, 1),
    "0 1  ": (0, 1),
    "+0 -0001 7": (0, -1),
    "2 2": (2, 2),
    "0" * 30 + "5 3000000000": (5, 3_000_000_000),
    "-9223372036854775808 9223372036854775807": (-(2**63), 2**63 - 1),
    **dict.fromkeys(
        ["", " ", "0", "0 ", "# note", "a b", "0 1 0.5", "0 1.0", "0 1e3", "0 -"]
    ),
    **dict.fromkeys([" 0 1", "0  1", "0\t1", "0 1\t", "0 1\n", "0,1"]),
    **dict.fromkeys(
        ["0\N{NO-BREAK SPACE}1", "\N{MINUS SIGN}1 2", "\N{ARABIC-INDIC DIGIT ONE} 2"]
    ),
    **dict.fromkeys(["0 9223372036854775808", "0 1 -9223372036854775809"]),
}


def test_edge_line_grammar(spark):
    lines = spark.createDataFrame(
        [(line, line) for line in EDGE_LINES], ["file_name", "line"]
    )
    parsed = {row.file_name: row[1:] for row in parse_edges(lines).collect()}
    assert parsed == {
        line: (*edge, None) if edge else (None, None, line)
        for line, edge in EDGE_LINES.items()
    }


@pytest.fixture
def edge_folder(tmp_path):
    folder = tmp_path / "edges in"
    folder.mkdir()
    (folder / "good.graph").write_text(
        "".join(f"{u} {v}\r\n" for u, v in GRAPHS["two_triangles"])
    )
    (folder / "a+b 100%.graph").write_text("2 3\nsrc dst\n")
    return str(folder)


def test_strict_load_error_includes_file_name_and_line(spark, edge_folder):
    with pytest.raises(InvalidLineError, match=r"a\+b 100%.graph: 'src dst'"):
        read_edge_list(spark, edge_folder)


def test_lenient_load_quarantines_invalid_lines(spark, edge_folder, tmp_path):
    quarantine_path = str(tmp_path / "quarantine")
    edges = read_edge_list(spark, edge_folder, quarantine_path)
    assert collect_sorted_rows(edges, "src", "dst") == sorted(GRAPHS["barbell"])
    assert collect_sorted_rows(spark.read.parquet(quarantine_path)) == [
        ("a+b 100%.graph", "src dst")
    ]


def test_failed_validation_writes_no_output(spark, odd_dir, tmp_path, caplog):
    files.validate_edge_files(spark, odd_dir, str(tmp_path))
    assert "invalid line in" in caplog.text
    assert not list(tmp_path.iterdir())


def test_lines_round_trip_with_unusual_file_names(spark, tmp_path):
    rows = [
        ("漢" * 85, "0 1"),
        ("007", "1 2"),
        ("a+b 100%=.txt", "2 3"),
        ("_hidden", "3 4"),
    ]
    write_lines(
        spark.createDataFrame(rows, ["file_name", "line"]), str(tmp_path / "files")
    )
    assert collect_sorted_rows(read_lines(spark, str(tmp_path / "files"))) == sorted(
        rows
    )


def test_lines_are_numbered_across_splits(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", 1000)
    for name in "ab":
        (tmp_path / name).write_text(
            "".join(f"{number}\n" for number in range(1, 1001))
        )
    expected = [
        (name, number, str(number)) for name in "ab" for number in range(1, 1001)
    ]
    assert collect_sorted_rows(read_numbered_lines(spark, str(tmp_path))) == expected


def test_write_communities_round_trips_and_rejects_overwrite(spark, tmp_path):
    path = str(tmp_path / "communities")
    labels = label_frame(spark, {10: 1, 9: 1, -(2**63): 1, 1: None, 2: None, 3: 10})
    write_communities(labels, path)
    with pytest.raises(AnalysisException, match="already exists"):
        write_communities(labels, path)
    expected = {**dict.fromkeys([10, 9, -(2**63)], -(2**63)), 1: 1, 2: 2, 3: 3}
    assert collect_as_dict(read_communities(spark, path)) == expected


def test_renumbered_edges_round_trip(spark, odd_dir, tmp_path):
    renumbered_edges = graph.dense_vertex_ids(spark, odd_dir, str(tmp_path))
    written_edges = read_edge_list(spark, str(tmp_path / "edge_list"))
    assert collect_sorted_rows(written_edges, "src", "dst") == collect_sorted_rows(
        renumbered_edges, "dense_src", "dense_dst"
    )


def run_cli(spark, *args):
    return cli.run(spark, cli.build_parser().parse_args(list(map(str, args))))


def test_cli_detects_and_scores_communities(spark, edge_folder, tmp_path):
    detect_dir = tmp_path / "found"
    score_dir = tmp_path / "scored"
    assert (
        run_cli(
            spark, "detect", edge_folder, detect_dir, "--strategy", "merge-then-move"
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.text(str(detect_dir / "communities"))) == [
        ("0, 1, 2",),
        ("3, 4, 5",),
    ]
    assert (
        run_cli(spark, "score", edge_folder, detect_dir / "communities", score_dir) == 0
    )
    for output_dir in (detect_dir, score_dir):
        [part_file] = (output_dir / "report").glob("part-*")
        assert json.loads(part_file.read_text())["q"] == pytest.approx(29 / 42)


def test_cli_fails_on_invalid_lines(spark, edge_folder, tmp_path, caplog):
    assert run_cli(spark, "detect", edge_folder, tmp_path / "found", "--strict") == 1
    assert not (tmp_path / "found").exists()
    assert run_cli(spark, "validate", edge_folder, tmp_path / "all") == 1
    assert "a+b 100%.graph:2: 'src dst'" in caplog.text
    assert (
        run_cli(spark, "validate", f"{edge_folder}/good.graph", tmp_path / "one") == 0
    )
