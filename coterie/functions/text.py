"""Parsers for the edge-list and community formats, and normalization of free-text categories."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# An edge line is integers separated by single spaces; a community line is member ids separated by
# a comma and a space. The possessive quantifiers match lines of any length without recursion.
EDGE_SEPARATOR = " "
MEMBER_SEPARATOR = ", "
EDGE_LINE_PATTERN = r"\A[+-]?[0-9]++(?: [+-]?[0-9]++)++ *+\z"
COMMUNITY_LINE_PATTERN = r"\A-?[0-9]++(?:, -?[0-9]++)*+\z"
MEMBER_PATTERN = r"\A(-?[0-9]++)\n?\z"


def _parse_integers(line: Column, pattern: str, separator: str) -> Column:
    values = F.split(F.rtrim(line), separator).try_cast("array<bigint>")
    # A token that overflows 64 bits is cast to null, and nulls sort first.
    in_range = F.get(F.sort_array(values), 0).isNotNull()
    return F.when(line.rlike(pattern) & in_range, values)


def parse_edge_line(line: Column) -> Column:
    """Parse an edge-list line into two or more integers, or null if the line is invalid."""
    return _parse_integers(line, EDGE_LINE_PATTERN, EDGE_SEPARATOR)


def parse_community_line(line: Column) -> Column:
    """Parse a community line into its member ids, or null if the line is invalid."""
    return _parse_integers(line, COMMUNITY_LINE_PATTERN, MEMBER_SEPARATOR)


def parse_member(token: Column) -> Column:
    """Parse one member id of a community line, allowing a trailing newline; null if invalid."""
    return F.regexp_extract(token, MEMBER_PATTERN, 1).try_cast("bigint")


def normalize_category(value: Column | str) -> Column:
    """Trim and lowercase a self-reported category, returning null if the result is empty."""
    return F.nullif(F.lower(F.trim(value)), F.lit(""))
