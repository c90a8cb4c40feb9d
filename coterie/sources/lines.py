"""Read and write text files as ``(file_name, line)`` rows, and quarantine invalid lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coterie.operators.joins import skew_safe_join
from coterie.operators.ordering import with_rank
from coterie.scratch import snapshot

# A large file may be stored in parts, as ``file=<hash of its name>.parts/part-*``, with the original
# names in the ``_names`` lookup table. The suffix stops Spark from inferring a hash as a number.
NAMES_FOLDER = "_names"
_PARTS_COLUMN = "file"
_PARTS_SUFFIX = ".parts"

# Line breaks and the byte order mark do not round-trip inside a line, so use visible placeholders.
_UNSUPPORTED_CHARS = "\r\n\N{BYTE ORDER MARK}"
_REPLACEMENT_CHARS = (
    "\N{SYMBOL FOR CARRIAGE RETURN}\N{SYMBOL FOR LINE FEED}\N{REPLACEMENT CHARACTER}"
)


class InvalidLineError(ValueError):
    """Raised when a strict load encounters a malformed line."""


def write_lines(
    lines: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> None:
    """Write ``(file_name, line)`` rows as text to a new directory. Line order is not preserved."""
    file_key = F.concat(F.md5("file_name"), F.lit(_PARTS_SUFFIX)).alias(_PARTS_COLUMN)
    sanitized = lines.select(
        *partition_by,
        file_key,
        F.translate("line", _UNSUPPORTED_CHARS, _REPLACEMENT_CHARS),
    )
    sanitized.write.partitionBy(*partition_by, _PARTS_COLUMN).text(folder)
    name_lookup = lines.select("file_name").distinct().select(file_key, "file_name")
    name_lookup.write.parquet(f"{folder}/{NAMES_FOLDER}/table")


def with_file_name(text_df: DataFrame, folder: str, *extra_cols: Column) -> DataFrame:
    """Return ``(file_name, line)`` from a batch or streaming ``text`` read of ``folder``."""
    line = F.col("value").alias("line")
    if _PARTS_COLUMN not in text_df.columns:
        file_name = F.url_decode(
            F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
        )
        return text_df.select(file_name.alias("file_name"), line, *extra_cols)
    reader = text_df.sparkSession.read.schema(
        f"{_PARTS_COLUMN} string, file_name string"
    )
    lines = text_df.select(_PARTS_COLUMN, line, *extra_cols)
    joined = skew_safe_join(
        lines, reader.parquet(f"{folder}/{NAMES_FOLDER}/table"), _PARTS_COLUMN, "left"
    )
    return joined.select("file_name", *lines.columns[1:])


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or directory as ``(file_name, line)``."""
    return with_file_name(spark.read.text(path), path)


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(file_name, line_no, line)``, numbering each file from 1 across its input splits."""
    position = F.struct("_metadata.file_block_start", F.monotonically_increasing_id())
    lines = with_file_name(spark.read.text(path), path, position.alias("position"))
    ranked = with_rank(lines, "earlier", ["position"], by=["file_name"])
    return ranked.selectExpr("file_name", "earlier + 1 AS line_no", "line")


def invalid_line_message() -> Column:
    """Return a column with the error message for a parsed row, or null if the row is valid."""
    return F.concat(
        F.lit("invalid line in "), "file_name", F.lit(": '"), "invalid_line", F.lit("'")
    )


def invalid_lines(parsed: DataFrame) -> DataFrame:
    """Return ``(file_name, line)`` for the parsed rows with a non-null ``invalid_line``."""
    return parsed.filter("invalid_line IS NOT NULL").selectExpr(
        "file_name", "invalid_line AS line"
    )


def valid_rows(parsed: DataFrame) -> DataFrame:
    """Return the parsed rows with a null ``invalid_line``, dropping that column."""
    return parsed.filter("invalid_line IS NULL").drop("invalid_line")


def validate_and_quarantine(
    parsed: DataFrame, quarantine_path: str | None
) -> DataFrame:
    """Materialize the parsed input in a single scan and return its valid rows.

    Invalid lines are written to a new table at ``quarantine_path``. If it is ``None``, the load is
    strict and any invalid line raises :class:`InvalidLineError`.
    """
    parsed_snapshot = snapshot(parsed, complaint=F.min(invalid_line_message()))
    if quarantine_path is not None:
        invalid_lines(parsed_snapshot.frame).write.parquet(quarantine_path)
    elif parsed_snapshot.metrics["complaint"]:
        parsed_snapshot.release()
        raise InvalidLineError(parsed_snapshot.metrics["complaint"])
    return valid_rows(parsed_snapshot.frame)
