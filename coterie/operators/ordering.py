"""Skew-safe ordered scans over groups of any size.

A regular window function processes a whole group in one task. Here rows are range-partitioned by
the sort order, so a hot key spans many partitions (slices). Each slice is scanned independently,
then adjusted using aggregates of the group's other slices, at most one per partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coterie.scratch import Snapshot, snapshot

SLICE_COLUMNS = ("_slice", "_position")


def write_sorted_snapshot(df: DataFrame, *order: Column | str) -> Snapshot:
    """Write ``df`` sorted, adding ``SLICE_COLUMNS``. Both are monotonic but not consecutive."""
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    slice_columns = {
        "_slice": F.spark_partition_id(),
        "_position": F.monotonically_increasing_id(),
    }
    return snapshot(sorted_df.withColumns(slice_columns))


def sort_into_slices(df: DataFrame, *order: Column | str) -> DataFrame:
    """Range-partition and sort for the scans below. ``order`` must start with their ``by`` keys."""
    return write_sorted_snapshot(df, *order).frame


def _preceding_window(keys: Sequence[str], order: Column | str):
    return (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _with_carry(
    df: DataFrame, summaries: DataFrame, carry: Column, keys: list[str]
) -> DataFrame:
    # Only a slice's first group can start in an earlier slice, so the broadcast has at most one
    # row per partition.
    carry_df = summaries.select(*keys, carry.alias("_carry")).filter(
        "_carry IS NOT NULL"
    )
    return df.join(F.broadcast(carry_df), keys, "left")


def with_exclusive_cumsum(
    sliced: DataFrame, name: str, value: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Add the sum of ``value`` over the group's preceding rows, or 0 for its first row."""
    keys = [*by, "_slice"]
    summaries = sliced.groupBy(*keys).agg(F.sum(value).alias("_sum"))
    df = _with_carry(
        sliced, summaries, F.sum("_sum").over(_preceding_window(by, "_slice")), keys
    )
    local_sum = F.sum(value).over(_preceding_window(keys, "_position"))
    return df.withColumn(name, F.zeroifnull(local_sum) + F.zeroifnull("_carry")).drop(
        "_carry"
    )


def with_rank(
    df: DataFrame, name: str, order: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Add a zero-based row number within each group, in the given order."""
    sliced = sort_into_slices(df, *by, *order)
    return with_exclusive_cumsum(sliced, name, F.lit(1), by).drop(*SLICE_COLUMNS)


def _with_nearest_non_null(
    sliced: DataFrame, name: str, value: Column, by: Sequence[str], direction: int
) -> DataFrame:
    keys = [*by, "_slice"]
    position = direction * F.col("_position")
    last_non_null = F.max_by(value, F.when(value.isNotNull(), position))
    summaries = sliced.groupBy(*keys).agg(last_non_null.alias("_final"))
    carry = F.last("_final", ignorenulls=True).over(
        _preceding_window(by, direction * F.col("_slice"))
    )
    local_value = F.last(value, ignorenulls=True).over(
        _preceding_window(keys, position)
    )
    df = _with_carry(sliced, summaries, carry, keys)
    return df.withColumn(name, F.coalesce(local_value, "_carry")).drop("_carry")


def with_previous(
    sliced: DataFrame, name: str, value: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Add the last non-null ``value`` among the group's preceding rows."""
    return _with_nearest_non_null(sliced, name, value, by, 1)


def with_next(
    sliced: DataFrame, name: str, value: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Add the first non-null ``value`` among the group's following rows."""
    return _with_nearest_non_null(sliced, name, value, by, -1)
