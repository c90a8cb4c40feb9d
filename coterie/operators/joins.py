"""Join and grouping helpers that keep partitions balanced when keys are skewed."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from coterie.scratch import snapshot
from coterie.session import LIST_ITEMS_SETTING, get_max_list_items, task_rows

_UNLIMITED_PARTITIONS = 2**31 - 1
_KEYS_PER_WORD = 4


class GroupTooLargeError(ValueError):
    """Raised when a result would collect more ids into one value than a task can hold."""


def erase_partitioning(df: DataFrame) -> DataFrame:
    """Hide the hash partitioning of ``df`` from the planner without changing its partitions.

    Adaptive query execution splits a skewed join only if both inputs come directly from a shuffle
    and no downstream operator relies on the join's distribution. Hiding the distribution of an
    input, or of the result, meets those conditions, and adds no cost to a broadcast join.
    """
    return df.coalesce(_UNLIMITED_PARTITIONS)


def skew_safe_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how="inner"
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a ``lookup_df`` with few rows per key."""
    join_keys = [on] if isinstance(on, str) else list(on)
    return erase_partitioning(df.join(erase_partitioning(lookup_df), join_keys, how))


def join_vertex_attributes(
    pairs: DataFrame,
    vertices: DataFrame,
    ends: Sequence[str] = ("src", "dst"),
    how: str = "inner",
    by: Sequence[str] = (),
) -> DataFrame:
    """Join the columns of ``vertices(id, ...)`` to each endpoint, as ``<endpoint>_<column>``."""
    attributes = [name for name in vertices.columns if name not in (*by, "id")]
    vertices = erase_partitioning(vertices)
    for endpoint in ends:
        column_mapping = {
            "id": endpoint,
            **{name: f"{endpoint}_{name}" for name in attributes},
        }
        pairs = pairs.join(
            vertices.withColumnsRenamed(column_mapping), [*by, endpoint], how
        )
    return erase_partitioning(pairs)


class Sieve(NamedTuple):
    """A Bloom filter that drops most unmatched rows before a join's shuffle.

    Its size is capped so that it can always be broadcast; excess keys only raise the false
    positive rate.
    """

    words: DataFrame
    width: int

    @classmethod
    def of(cls, keys: DataFrame, key: str, expected_count: int) -> "Sieve":
        """Build a filter on the column ``key``, sized for about ``expected_count`` values."""
        width = min(task_rows(keys.sparkSession), 1 + expected_count // _KEYS_PER_WORD)
        word_index, bitmask = _bloom_filter_position(key, width)
        words = keys.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bitmask).alias("_bits")
        )
        return cls(snapshot(words).frame, width)

    def passed(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose ``key`` is in the filter, including false positives.

        ``key`` must have the same type as the column the filter was built on.
        """
        return self._join(df, key, "left_semi")

    def rejected(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows that :meth:`passed` filters out."""
        return self._join(df, key, "left_anti")

    def _join(self, df: DataFrame, key: str, how: str) -> DataFrame:
        (word_index, bitmask), words = _bloom_filter_position(
            key, self.width
        ), F.broadcast(self.words)
        might_contain = (words["_word"] == word_index) & (
            words["_bits"].bitwiseAND(bitmask) == bitmask
        )
        return df.join(words, might_contain, how)


def _bloom_filter_position(key: str, width: int) -> tuple[Column, Column]:
    """Return a key's word index and three-bit mask. Shift distances are taken modulo 64."""
    bit_exprs = (
        f"shiftleft(1L, int(shiftright(xxhash64(`{key}`), {offset})))"
        for offset in (46, 52, 58)
    )
    return F.pmod(F.xxhash64(key), F.lit(width)), F.expr(" | ".join(bit_exprs))


def _find_oversized_groups(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Return ``(key, count)`` for the non-null keys with more than ``limit`` rows."""
    return (
        df.filter(F.isnotnull(key)).groupBy(key).count().filter(F.col("count") > limit)
    )


def validate_group_sizes(
    df: DataFrame, key: str, entity_name: str, alternative: str
) -> None:
    """Eagerly count rows per ``key``, and fail fast if a group is too large to collect."""
    limit = get_max_list_items(df.sparkSession)
    if (
        largest := _find_oversized_groups(df, key, limit)
        .orderBy(F.desc("count"), key)
        .first()
    ):
        raise GroupTooLargeError(
            f"{entity_name} {largest[key]} has {largest['count']:,} entries, and one value may list "
            f"{limit:,}; use {alternative}, or raise {LIST_ITEMS_SETTING} if tasks have the memory"
        )


def split_by_group_size(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into groups that fit in a task and oversized groups (``None`` if absent)."""
    limit = task_rows(df.sparkSession)
    oversized = snapshot(_find_oversized_groups(df, key, limit).select(key))
    if not oversized.rows:
        return df, None
    hot_keys = (
        F.broadcast(oversized.frame) if oversized.rows <= limit else oversized.frame
    )
    return skew_safe_join(df, hot_keys, key, "left_anti"), skew_safe_join(
        df, hot_keys, key, "left_semi"
    )


def repartition_and_group(df: DataFrame, key: str) -> GroupedData:
    """Group across all shuffle partitions, for work that is expensive relative to its data size."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, key).groupBy(key)
