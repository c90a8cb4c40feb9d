"""Read and write Parquet tables, and write the small JSON reports that accompany job output."""

import logging

from pyspark.sql import DataFrame, SparkSession

logger = logging.getLogger(__name__)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``<folder>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and return a DataFrame backed by it. Fails if ``path`` exists."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_report(report: DataFrame, path: str) -> None:
    """Write a small metrics DataFrame as a single JSON Lines file. Fails if ``path`` exists."""
    report.coalesce(1).write.json(path, ignoreNullFields=False)
    logger.info("wrote a report to %s", path)
