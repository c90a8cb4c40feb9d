"""Edge-list text format: one undirected edge per line, as two space-separated integers.

Additional integers on a line are validated but ignored; they are not weights. Trailing spaces,
signs and leading zeros are allowed. Anything else, including empty lines and comments, is invalid.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coterie.functions.text import EDGE_SEPARATOR, parse_edge_line
from coterie.sources.lines import read_lines, validate_and_quarantine


def parse_edges(lines: DataFrame) -> DataFrame:
    """Parse lines into ``(file_name, src, dst, invalid_line)``, keeping raw text if invalid."""
    return lines.withColumn("integers", parse_edge_line(F.col("line"))).selectExpr(
        "file_name",
        "integers[0] AS src",
        "integers[1] AS dst",
        "if(integers IS NULL, line, NULL) AS invalid_line",
    )


def read_edge_list(
    spark: SparkSession, path: str, quarantine_path: str | None = None
) -> DataFrame:
    """Read an edge-list file or directory as ``(file_name, src, dst)``.

    Invalid lines are written to ``quarantine_path`` if given, or else raise ``InvalidLineError``.
    """
    return validate_and_quarantine(
        parse_edges(read_lines(spark, path)), quarantine_path
    )


def write_edge_list(edges: DataFrame, path: str) -> None:
    """Write ``edges(src, dst)`` to a new directory of edge-list files."""
    edges.select(F.concat_ws(EDGE_SEPARATOR, "src", "dst")).write.text(path)


def validate_edge_lines(lines: DataFrame) -> DataFrame:
    """Validate ``(file_name, line_no, line)`` rows and return one summary row per file.

    The summary has the line counts, the first invalid line and whether the file is accepted.
    """
    invalid_line_no = F.when(parse_edge_line(F.col("line")).isNull(), F.col("line_no"))
    flagged = lines.withColumn("invalid_no", invalid_line_no)
    return flagged.groupBy("file_name").agg(
        F.count("*").alias("line_count"),
        F.count("invalid_no").alias("invalid_count"),
        F.min("invalid_no").alias("first_invalid_no"),
        F.min_by("line", "invalid_no").alias("first_invalid_line"),
        (F.count("invalid_no") == 0).alias("accepted"),
    )
