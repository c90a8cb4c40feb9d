"""Helpers for building column expressions."""

from collections.abc import Callable, Mapping
from functools import lru_cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_where(condition: Column, col_name: str) -> Column:
    """Sum a column over the rows that match ``condition``, returning 0 if there are none."""
    return total(F.when(condition, F.col(col_name)))


def hash_bitmap_agg(col_name: str) -> Column:
    """Aggregate a column into a 64-bit bitmap, setting one bit per value based on its hash."""
    return F.expr(f"bit_or(shiftleft(1L, int(xxhash64({col_name}) & 63)))")


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column in the mapping to its key."""
    return [column.alias(name) for name, column in columns.items()]


def with_constants(df: DataFrame, constants: Mapping[str, int | float]) -> DataFrame:
    """Add constants that change between loop iterations as long or double columns.

    Plain literals would be inlined into the generated code, forcing a recompile on every iteration.
    """
    fields = [
        f"{value!r}{'L' if isinstance(value, int) else 'D'} AS {name}"
        for name, value in constants.items()
    ]
    return df.selectExpr("*", f"inline(array(struct({', '.join(fields)})))")


def cache_expressions(build: Callable) -> Callable:
    """Memoize the expressions returned by ``build`` for the lifetime of the Spark context.

    Every operator in an expression is a call into the JVM, which adds up inside a loop.
    """
    cached_build = lru_cache(lambda context, *args: build(*args))

    @wraps(build)
    def wrapper(*args):
        return cached_build(SparkContext.getOrCreate(), *args)

    return wrapper
