"""Test adjacency lists, member lists and community files with hubs and very large communities."""

import pytest
from pyspark import TaskContext

from coterie import (
    GroupTooLargeError,
    adjacency_lists,
    cli,
    community_members,
    filesystem,
    read_communities,
    write_communities,
)
from coterie.session import LIST_ITEMS_SETTING
from coterie.sources import concatenation
from coterie.sources.community_files import split_off_long_lines
from tests.event_log import capture_metrics
from tests.helpers import GRAPHS, edge_frame, label_frame, collect_sorted_rows


def read_sorted_lines(output_dir):
    files = [path for path in output_dir.iterdir() if path.suffix == ".txt"]
    return sorted(
        line for path in files for line in path.read_text().splitlines(keepends=True)
    )


def test_adjacency_lists_fails_fast_on_oversized_hub(spark, configure):
    configure(LIST_ITEMS_SETTING, 5)
    assert collect_sorted_rows(adjacency_lists(edge_frame(spark, GRAPHS["star"])))[
        0
    ] == (0, [1, 2, 3, 4, 5])
    with pytest.raises(
        GroupTooLargeError, match="vertex 0 has 7 entries.*adjacency_parts"
    ):
        adjacency_lists(edge_frame(spark, [*GRAPHS["star"], (0, 0)]))


def test_community_members_fails_fast_on_oversized_community(spark, configure):
    configure(LIST_ITEMS_SETTING, 2)
    labels = {1: 9, 2: 9, 3: None, 4: None, 5: None}
    members_df = community_members(label_frame(spark, labels))
    assert collect_sorted_rows(members_df)[:2] == [(1, 2, [1, 2]), (3, 1, [3])]
    with pytest.raises(
        GroupTooLargeError, match="label 9 has 3 entries.*community_parts"
    ):
        community_members(label_frame(spark, labels | {6: 9}))


@pytest.mark.parametrize("scheme", ["file", "relinking"])
def test_long_lines_are_concatenated_from_part_files(
    spark, configure, limit_task_rows, tmp_path, scheme
):
    limit_task_rows(1000)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    groups = {
        7: range(-20_000, 20_000, 2),
        8: range(-3_001, 1, 2),
        9: range(1, 2_000, 2),
    }
    labels = {member: label for label, members in groups.items() for member in members}
    singletons = range(10**6, 10**6 + 1500)
    assignment = label_frame(spark, labels | dict.fromkeys(singletons)).repartition(5)

    hadoop_conf = spark._jsc.hadoopConfiguration()
    if scheme == "relinking":
        # Like HDFS, RawLocalFileSystem supports native file concatenation.
        hadoop_conf.set("fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem")
        hadoop_conf.set("fs.file.impl.disable.cache", "true")
    try:
        write_communities(assignment, str(tmp_path / "out"))
    finally:
        hadoop_conf.unset("fs.file.impl")
        hadoop_conf.unset("fs.file.impl.disable.cache")

    expected = [*groups.values(), *([member] for member in singletons)]
    assert read_sorted_lines(tmp_path / "out") == sorted(
        ", ".join(map(str, ids)) + "\n" for ids in expected
    )
    file_names = {
        path.name for path in (tmp_path / "out").iterdir() if path.name[0] not in ".p"
    }
    assert file_names == {"_SUCCESS", "community_-20000.txt", "community_-3001.txt"}


LARGE_GROUP_LABELS = {member: member % 3 for member in range(60)}
LARGE_GROUP_LINES = [
    ", ".join(map(str, range(first, 60, 3))) + "\n" for first in range(3)
]


def test_executor_concatenation_recovers_from_task_failure(
    spark, limit_task_rows, monkeypatch, tmp_path
):
    concat_on_executor = concatenation._join_by_arrow

    def fail_first_attempt(parts):
        if TaskContext.get().attemptNumber() == 0:
            concat_on_executor(parts[:1])
            raise OSError("made-up failure in the middle of a line")
        return concat_on_executor(parts)

    driver_parts = []
    concat_on_driver = filesystem.join_files

    def spy_join_files(session, parts, target):
        driver_parts.extend(parts)
        concat_on_driver(session, parts, target)

    limit_task_rows(5)
    monkeypatch.setattr(concatenation, "_join_by_arrow", fail_first_attempt)
    monkeypatch.setattr(filesystem, "join_files", spy_join_files)
    write_communities(label_frame(spark, LARGE_GROUP_LABELS), str(tmp_path / "out"))
    assert (
        read_sorted_lines(tmp_path / "out") == LARGE_GROUP_LINES and driver_parts == []
    )
    assert not any(path.is_dir() for path in (tmp_path / "out").iterdir())


def test_writes_long_lines_to_hadoop_only_filesystem(spark, limit_task_rows, tmp_path):
    limit_task_rows(5)
    hadoop_conf = spark._jsc.hadoopConfiguration()
    mount_key = "fs.viewfs.mounttable.lines.link./mounted"
    hadoop_conf.set(mount_key, tmp_path.as_uri())
    try:
        write_communities(
            label_frame(spark, LARGE_GROUP_LABELS), "viewfs://lines/mounted/out"
        )
    finally:
        hadoop_conf.unset(mount_key)
    assert read_sorted_lines(tmp_path / "out") == LARGE_GROUP_LINES


def test_writes_long_lines_to_path_with_glob_characters(
    spark, limit_task_rows, tmp_path
):
    limit_task_rows(5)
    output_dir = tmp_path / "run[1] {a,b}"
    write_communities(label_frame(spark, LARGE_GROUP_LABELS), str(output_dir))
    assert read_sorted_lines(output_dir) == LARGE_GROUP_LINES


def test_reads_long_line_across_input_splits(
    spark, configure, limit_task_rows, tmp_path
):
    limit_task_rows(100)
    labels = dict.fromkeys(range(-700, 700), -700) | {900: 900, 901: 900, 950: 950}
    path = str(tmp_path / "a+b 100%")
    write_communities(label_frame(spark, labels), path)

    # This size puts split boundaries inside IDs, and before, inside and after separators.
    configure("spark.sql.files.maxPartitionBytes", 499)
    assert collect_sorted_rows(read_communities(spark, path)) == [
        (*item, 1) for item in labels.items()
    ]
    short_lines_df, _ = split_off_long_lines(spark, path)
    with capture_metrics(spark, tmp_path / "log") as metrics:
        assert collect_sorted_rows(short_lines_df, "line") == [("900, 901",), ("950",)]
    assert metrics[None]["read"] == 2


def test_parsing_is_independent_of_file_name(spark, tmp_path):
    # Synthetic file contents, most of them deliberately malformed.
    contents = [
        "3, 1, 3, 02\n",
        "3, 1, 3, 02\n",
        "4, 2\n",
        "5, 6\n7, 8\n",
        "9\n, 10",
        "11, 12\n, ",
    ]
    contents += [
        "13, x, 14\n",
        "15, , 16\n",
        "17, 18",
        "19, 20\r\n",
        "21,22\n",
        "\n",
        "",
        " 23\n",
    ]
    contents += [f"24, {2**63}\n", "25, 26\n\n", "27, +28\n"]
    results = {}
    for prefix in ("community", "other"):
        (tmp_path / prefix).mkdir()
        for i, text in enumerate(contents):
            (tmp_path / prefix / f"{prefix}_{i}.txt").write_bytes(text.encode())
        quarantine_path = str(tmp_path / f"invalid-{prefix}")
        valid_rows = collect_sorted_rows(
            read_communities(spark, str(tmp_path / prefix), quarantine_path)
        )
        results[prefix] = valid_rows, collect_sorted_rows(
            spark.read.parquet(quarantine_path), "line"
        )
    assert results["community"] == results["other"]
    assert results["community"][0][:5] == [
        (1, 1, 2),
        (2, 1, 3),
        (3, 1, 2),
        (4, 2, 1),
        (5, 5, 1),
    ]


def test_cli_writes_communities_exceeding_task_row_limit(
    spark, configure, limit_task_rows, tmp_path
):
    limit_task_rows(2)
    configure(LIST_ITEMS_SETTING, 2)
    edges = [*GRAPHS["two_triangles"], (6, 7)]
    (tmp_path / "graph").write_text("".join(f"{u} {v}\n" for u, v in edges))
    argv = ["detect", str(tmp_path / "graph"), str(tmp_path / "out")]
    assert cli.run(spark, cli.build_parser().parse_args(argv)) == 0
    assert read_sorted_lines(tmp_path / "out" / "communities") == [
        "0, 1, 2\n",
        "3, 4, 5\n",
        "6, 7\n",
    ]
