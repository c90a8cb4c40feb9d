"""Key, sampling and join helpers that handle nulls, duplicates and name collisions consistently."""

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coterie.operators.joins import skew_safe_join


def document_key() -> Column:
    """Return a non-null ``key`` column that is equal for rows with the same id and text."""
    return F.struct("doc_id", F.xxhash64("text").alias("digest")).alias("key")


def unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not collide with any column of ``df``."""
    return "_" * (1 + max(map(len, df.columns)))


def left_join_by_key(df: DataFrame, key: Column, lookup: DataFrame) -> DataFrame:
    """Left join ``df`` to ``lookup(key, ...)``, which must have at most one row per key.

    Unmatched rows get nulls. The join tolerates skewed keys.
    """
    key_col = unused_column_name(df)
    keyed = df.withColumn(key_col, key).drop(*lookup.drop("key").columns)
    return skew_safe_join(
        keyed, lookup.withColumnRenamed("key", key_col), key_col, "left"
    ).drop(key_col)


def uniform(*seeds: Column | str) -> Column:
    """Return a deterministic pseudorandom number in [0, 1) by hashing ``seeds``."""
    return F.shiftrightunsigned(F.xxhash64(*seeds), 11) / float(2**53)


def bounded_sample(df: DataFrame, row_count: int, limit: int, *seeds: str) -> DataFrame:
    """Sample at most ``limit`` of ``row_count`` rows, selected and ordered by a hash of ``seeds``.

    The pre-filter prevents every task from sending its own ``limit`` rows to the final top-k.
    """
    random_value = uniform(*seeds)
    return (
        df.filter(random_value * row_count < 2 * limit + 100)
        .orderBy(random_value)
        .limit(limit)
    )


def literal_table(
    spark: SparkSession, records: Iterable[dict], schema: str
) -> DataFrame:
    """Build a table of settings, such as rules, that tasks can read without a Python worker."""
    parsed = F.from_json(F.lit(json.dumps(list(records))), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(parsed))
