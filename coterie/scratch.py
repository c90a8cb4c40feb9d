"""Manage intermediate tables in the cluster's shared checkpoint folder.

Iterative jobs truncate their lineage by writing Parquet there. These tables survive executor loss
and give the optimizer accurate size statistics for choosing join strategies, whereas the size
estimate that ``DataFrame.checkpoint`` inherits would grow with every iteration.
"""

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from coterie import filesystem

_RUN_FOLDER = f"coterie-{filesystem.RUN_TOKEN}"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_LEAST_FILE_ROWS = 50_000

_temporary_folders: ContextVar[list[tuple[SparkSession, str]]] = ContextVar(
    "temporary_folders"
)


def _get_checkpoint_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.gettempdir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared checkpoint folder."""
    folder = f"{_get_checkpoint_folder(spark)}/{_RUN_FOLDER}/{prefix}-{filesystem.unique_name()}"
    _temporary_folders.get([]).append((spark, folder))
    return folder


def clear(spark: SparkSession) -> None:
    """Delete this process's intermediate tables. Results not yet written become unreadable."""
    filesystem.remove(spark, f"{_get_checkpoint_folder(spark)}/{_RUN_FOLDER}")


@dataclass(frozen=True)
class Snapshot:
    """A materialized intermediate table, with the row count and metrics observed on write."""

    frame: DataFrame
    rows: int
    metrics: dict[str, Any]
    _folder: str

    def release(self) -> None:
        """Delete the table. Call this only when nothing will read it again."""
        filesystem.remove(self.frame.sparkSession, self._folder)


def snapshot(
    frame: DataFrame,
    replaces: Snapshot | None = None,
    reader: SparkSession | None = None,
    **metrics: Column,
) -> Snapshot:
    """Eagerly write ``frame`` to Parquet and compute the ``metrics`` aggregates in the same pass.

    The ``replaces`` snapshot, if given, is released after the write. The table is read back in
    the ``reader`` session, which defaults to the DataFrame's own session.
    """
    spark = reader or frame.sparkSession
    folder = new_scratch_path(spark, "table")
    observation = Observation()
    aggregates = [metric.alias(name) for name, metric in metrics.items()]
    observed_df = frame.observe(observation, F.expr("count(1) AS _rows"), *aggregates)
    observed_df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(folder)
    if replaces:
        replaces.release()
    metric_values = dict(observation.get)
    materialized_df = spark.read.schema(frame.schema).parquet(folder)
    return Snapshot(materialized_df, metric_values.pop("_rows"), metric_values, folder)


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to a scratch table so a plan can reuse it without recomputation."""
    return snapshot(frame).frame


def tidy(frame: DataFrame, row_count: int) -> DataFrame:
    """Coalesce a table of about ``row_count`` rows so repeated rewrites don't create small files."""
    return frame.coalesce(1 + row_count // _LEAST_FILE_ROWS)


def to_single_partition(frame: DataFrame, max_rows: int) -> DataFrame:
    """Move a result of at most ``max_rows`` rows into a single partition.

    Skips the shuffle if the result is small enough that :func:`tidy` would leave one partition.
    """
    return frame.coalesce(1) if max_rows < _LEAST_FILE_ROWS else frame.repartition(1)


@contextmanager
def temporary_tables() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Track the intermediate tables this thread writes within the block and delete them on exit.

    Yields a variant of :func:`materialize` for results that must outlive the block.
    """
    outer_context, folders = copy_context(), []
    token = _temporary_folders.set(folders)
    try:
        yield lambda frame: outer_context.run(materialize, frame)
    finally:
        _temporary_folders.reset(token)
        for spark, folder in folders:
            filesystem.remove(spark, folder)


@contextmanager
def eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete each query's shuffle files as soon as the query ends, within the block.

    Otherwise they remain until the next garbage collection, so a sequence of large steps would
    need disk space for all of its shuffles at once.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)
