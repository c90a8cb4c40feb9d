"""Community text format: one community per line, with member ids separated by ``", "``."""

import re
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coterie import filesystem
from coterie.functions.text import MEMBER_SEPARATOR, parse_community_line, parse_member
from coterie.operators.joins import skew_safe_join, split_by_group_size
from coterie.operators.partition import member_lists
from coterie.scratch import materialize, temporary_tables
from coterie.sources.concatenation import concatenate
from coterie.sources.lines import with_file_name, validate_and_quarantine

# Matches the files written for oversized communities, each containing a single long line.
_LONG_LINE_FILE_PATTERN = r"/community_-?[0-9]+\.txt$"


def write_communities(assignment: DataFrame, path: str) -> None:
    """Write an assignment to a new directory of community files, with members in ascending order.

    Lines are never split or truncated. A community that exceeds the per-task row limit gets its own
    file, concatenated from part files that are sorted and written in parallel, so the line is never
    held in memory. The ``_SUCCESS`` marker is written only after all lines are complete.
    """
    spark = assignment.sparkSession
    with temporary_tables():
        regular, oversized = split_by_group_size(assignment, "community")
        line = F.array_join(F.col("members").cast("array<string>"), MEMBER_SEPARATOR)
        writer = member_lists(regular).select(line).write
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", not oversized
        ).text(path)
        if oversized:
            _write_long_lines(oversized, path)
            filesystem.join_files(spark, [], f"{path}/_SUCCESS")


def _write_long_lines(assignment: DataFrame, path: str) -> None:
    """Write one file per community under ``path``, named after its smallest member id."""
    spark = assignment.sparkSession
    staging_dir = f"{path}/_{filesystem.unique_name()}"
    id_bounds = assignment.groupBy("community").agg(
        F.min("id").alias("name"), F.max("id").alias("last")
    )
    members = materialize(
        skew_safe_join(assignment, id_bounds, "community").select("name", "id", "last")
    )
    # Write one row per member, using lineSep to emit the delimiter or the final newline.
    sections = {"body": ("id < last", MEMBER_SEPARATOR), "end": ("id = last", "\n")}
    parts_by_file = defaultdict(list)
    try:
        for section, (condition, separator) in sections.items():
            partitioned = members.filter(condition).repartitionByRange("name", "id")
            sorted_members = partitioned.sortWithinPartitions("name", "id").selectExpr(
                "name", "string(id)"
            )
            writer = sorted_members.write.partitionBy("name").option(
                "maxRecordsPerFile", 0
            )
            writer.text(
                f"{staging_dir}/{section}", compression="none", lineSep=separator
            )
            part_files = filesystem.glob(
                spark, f"{staging_dir}/{section}", "name=*/part-*"
            )
            for part in sorted(part_files, key=_parse_task_number):
                name = part.split("/")[-2].removeprefix("name=")
                parts_by_file[f"{path}/community_{name}.txt"].append(part)
        concatenate(spark, parts_by_file)
    finally:
        filesystem.remove(spark, staging_dir)


def _parse_task_number(part: str) -> int:
    return int(part.rsplit("/", 1)[1].split("-")[1])


def write_part_lines(parts: DataFrame, path: str) -> None:
    """Write ``parts(community, part, members)`` to a new text directory, one line per part.

    Each line contains the community, part number and members, separated by tabs.
    """
    members = F.array_join(F.col("members").cast("array<string>"), MEMBER_SEPARATOR)
    parts.select(F.concat_ws("\t", "community", "part", members)).write.text(path)


def read_part_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read :func:`write_part_lines` output as ``(community, part, line)``, failing if malformed."""
    return spark.read.csv(
        path, "community long, part long, line string", sep="\t", mode="FAILFAST"
    )


def read_communities(
    spark: SparkSession, path: str, quarantine_path: str | None = None
) -> DataFrame:
    """Read a community file or directory as ``(id, community, line_count)``.

    Each line is labelled with its smallest id, and an id on several lines gets the lowest label.
    Invalid lines are written to ``quarantine_path`` if given, or else raise ``InvalidLineError``.
    Any output of :func:`write_communities` can be read, regardless of line length.
    """
    lines, long_line_members = split_off_long_lines(spark, path)
    parsed = lines.withColumn(
        "members", parse_community_line(F.col("line"))
    ).selectExpr(
        "file_name", "members", "if(members IS NULL, line, NULL) AS invalid_line"
    )
    labelled = validate_and_quarantine(parsed, quarantine_path).withColumn(
        "label", F.array_min("members")
    )
    memberships = labelled.select(
        "label", F.explode(F.array_distinct("members")).alias("id")
    )
    if long_line_members:
        memberships = memberships.union(long_line_members)
    return memberships.groupBy("id").agg(
        F.min("label").alias("community"), F.count("*").alias("line_count")
    )


def split_off_long_lines(
    spark: SparkSession, path: str
) -> tuple[DataFrame, DataFrame | None]:
    """Return ``(file_name, line)`` for regular lines and ``(label, id)`` for long lines, if any.

    Files named ``community_<id>.txt`` are read with the member separator as ``lineSep``, so the
    line is split across tasks and never loaded whole. A file that is not exactly one valid line
    falls back to the regular reader, so file names affect the query plan but never the result.
    """
    text_df = spark.read.text(path)
    file_path = F.col("_metadata.file_path")
    if not any(
        re.search(_LONG_LINE_FILE_PATTERN, name) for name in text_df.inputFiles()
    ):
        return with_file_name(text_df, path), None
    tokens = spark.read.text(path, lineSep=MEMBER_SEPARATOR).filter(
        file_path.rlike(_LONG_LINE_FILE_PATTERN)
    )
    tokens = tokens.select(
        "_metadata.*", "value", parse_member(F.col("value")).alias("id")
    )
    single_line_files = materialize(_reassemble_single_line_files(tokens))
    members = skew_safe_join(
        tokens.select("file_path", "id"), single_line_files, "file_path"
    ).drop("file_path")
    # Safe to collect: one row per file already listed on the driver. The scan prunes these files.
    long_line_paths = [
        name for (name,) in single_line_files.select("file_path").collect()
    ]
    return with_file_name(
        text_df.filter(~file_path.isin(long_line_paths)), path
    ), members.distinct().select("label", "id")


def _reassemble_single_line_files(tokens: DataFrame) -> DataFrame:
    """Return ``(file_path, label, line)`` for files whose tokens form exactly one valid line."""
    separator_length = len(MEMBER_SEPARATOR)
    ends_line = F.col("value").endswith("\n")
    indexed_tokens = tokens.withColumn("place", F.monotonically_increasing_id())
    split_stats = indexed_tokens.groupBy(
        "file_path", "file_size", "file_block_start"
    ).agg(
        F.min("id").alias("label"),
        F.sum(
            F.when(F.isnotnull("id"), F.octet_length("value") + separator_length)
        ).alias("valid_bytes"),
        F.count_if(ends_line).alias("line_ends"),
        F.max_by(ends_line, "place").alias("ends_line"),
    )
    file_stats = split_stats.groupBy("file_path", "file_size").agg(
        F.expr("min(label) AS label"),
        F.expr(f"sum(valid_bytes) - {separator_length} = file_size AS all_valid"),
        F.expr(
            "sum(line_ends) = 1 AND max_by(ends_line, file_block_start) AS one_line"
        ),
    )
    single_line_files = file_stats.filter("all_valid AND one_line")
    return single_line_files.select(
        "file_path", "label", F.monotonically_increasing_id().alias("line")
    )
