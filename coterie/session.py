"""Session settings. The library works in any session; ``build_session`` is a convenience."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

TASK_ROWS_SETTING = "spark.coterie.taskRows"
DEFAULT_TASK_ROWS = 250_000
LIST_ITEMS_SETTING = "spark.coterie.listItems"
DEFAULT_LIST_ITEMS = 10_000_000
STATE_BUCKETS_SETTING = "spark.coterie.stateBuckets"
DEFAULT_STATE_BUCKETS = 8

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
_PARTITION_SIZE_SETTINGS = (
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "spark.sql.files.maxPartitionBytes",
)
_SKEW_THRESHOLD_SETTING = "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"
_PARTITION_ROWS = 500_000
# Approximate size of a row with a few id columns, on disk or in a shuffle.
_ROW_BYTES = 16

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Iterative jobs plan hundreds of queries; these two settings cut per-query diagnostic overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    # Size the codegen cache to hold a full iteration, so later iterations avoid recompiling.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming state holds every event id, which the default state store would keep on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings, overridden by ``settings``.

    In local mode, the number of shuffle partitions defaults to the number of cores.
    """
    builder = SparkSession.builder.appName("coterie")
    if master:
        builder = builder.master(master)
    spark = builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
    context = spark.sparkContext
    if context.master.startswith("local") and not context.getConf().contains(
        _SHUFFLE_PARTITIONS_SETTING
    ):
        spark.conf.set(_SHUFFLE_PARTITIONS_SETTING, context.defaultParallelism)
    return spark


@contextmanager
def job_description(spark: SparkSession, description: str) -> Iterator[None]:
    """Set the event log description of the jobs this thread starts within the block."""
    context = spark.sparkContext
    previous_description = context.getLocalProperty("spark.job.description")
    context.setJobDescription(description)
    try:
        yield
    finally:
        context.setJobDescription(previous_description)


@contextmanager
def limit_task_size(spark: SparkSession, rows: int) -> Iterator[None]:
    """Temporarily cap partition sizes for queries that process about ``rows`` narrow rows.

    Spark sizes tasks by compressed bytes, but sorting or grouping rows of a few ids takes over ten
    times as much memory. Settings that already yield smaller tasks are left unchanged. They are
    session-scoped, so if threads share a session, enter the block once from the parent thread.
    """
    partition_bytes = _PARTITION_ROWS * _ROW_BYTES
    limits = {
        **dict.fromkeys(_PARTITION_SIZE_SETTINGS, partition_bytes),
        _SKEW_THRESHOLD_SETTING: 4 * partition_bytes,
    }
    overrides = {
        name: limit
        for name, limit in limits.items()
        if _parse_bytes(spark.conf.get(name)) > limit
    }
    if (num_partitions := 1 + rows // _PARTITION_ROWS) > get_shuffle_partitions(spark):
        overrides[_INITIAL_PARTITIONS_SETTING] = num_partitions
    original = {name: spark.conf.get(name, None) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before adaptive coalescing."""
    return int(
        spark.conf.get(_INITIAL_PARTITIONS_SETTING, None)
        or spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)
    )


def _parse_bytes(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def task_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows a step may broadcast or process in a single task.

    Every such step counts its input first and falls back to a distributed implementation above the
    limit, so the setting affects performance but never results.
    """
    return _get_positive_setting(spark, TASK_ROWS_SETTING, DEFAULT_TASK_ROWS)


def get_max_list_items(spark: SparkSession) -> int:
    """Return the maximum number of ids per list. Building one takes about 80 heap bytes per id."""
    return _get_positive_setting(spark, LIST_ITEMS_SETTING, DEFAULT_LIST_ITEMS)


def get_min_state_buckets(spark: SparkSession) -> int:
    """Return the minimum number of hash buckets for a new streaming state table."""
    return _get_positive_setting(spark, STATE_BUCKETS_SETTING, DEFAULT_STATE_BUCKETS)


def _get_positive_setting(spark: SparkSession, setting: str, default: int) -> int:
    value = int(spark.conf.get(setting, str(default)))
    if value < 1:
        raise ValueError(f"{setting} must be positive, got {value}")
    return value
