"""File and directory operations on any file system that Spark can read."""

import itertools
import re
import uuid
from collections.abc import Sequence
from contextlib import closing
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

# Every directory name generated by this process contains this token. Paths without it are never
# deleted.
RUN_TOKEN = f"run{uuid.uuid4().hex}"
_name_counter = itertools.count(1)
BUFFER_BYTES = 2**20

# Hadoop URI schemes that Arrow supports, mapped to their Arrow equivalents.
ARROW_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "s3": "s3",
    "s3a": "s3",
    "s3n": "s3",
    "gs": "gs",
    "abfs": "abfs",
    "abfss": "abfss",
}


def unique_name() -> str:
    """Return a directory name that is unique across calls and processes."""
    return f"{RUN_TOKEN}-{next(_name_counter)}"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with the scheme and authority resolved by this session."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def resolve_arrow_path(path: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and the path within it, for use in executor tasks.

    ``path`` must be fully qualified; see :func:`qualify_path`.
    """
    scheme, _, rest = path.partition(":")
    if scheme not in ARROW_SCHEMES:
        raise ValueError(
            f"tasks cannot open {path}; they can open {', '.join(ARROW_SCHEMES)}"
        )
    return FileSystem.from_uri(f"{ARROW_SCHEMES[scheme]}:{quote(rest, safe=':/@')}")


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match ``pattern``.

    Glob characters in ``folder`` are escaped.
    """
    escaped_folder = re.sub(r"[][{}*?\\]", r"\\\g<0>", folder)
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{escaped_folder}/{pattern}")
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_directory(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory."""
    fs, source_path = _resolve_hadoop_path(spark, source)
    if not fs.rename(source_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def supports_concat(spark: SparkSession, path: str) -> bool:
    """Return whether the file system can concatenate files without copying data, as HDFS can."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.hasPathCapability(hadoop_path, "fs.capability.paths.concat")


def join_files(spark: SparkSession, parts: Sequence[str], target: str) -> None:
    """Concatenate ``parts`` into the new file ``target``.

    The parts must be in the same directory as ``target`` and may be deleted in the process. Without
    native concat (see :func:`supports_concat`), the driver copies them through a small buffer.
    """
    fs, target_path = _resolve_hadoop_path(spark, target)
    part_paths = [_resolve_hadoop_path(spark, part)[1] for part in parts]
    hadoop = spark._jvm.org.apache.hadoop
    use_concat = part_paths and supports_concat(spark, target)
    with closing(fs.create(target_path, False)) as output_stream:
        for part_path in [] if use_concat else part_paths:
            with closing(fs.open(part_path)) as input_stream:
                hadoop.io.IOUtils.copyBytes(input_stream, output_stream, BUFFER_BYTES)
    if use_concat:
        java_paths = spark.sparkContext._gateway.new_array(
            hadoop.fs.Path, len(part_paths)
        )
        java_paths[0 : len(part_paths)] = part_paths
        fs.concat(target_path, java_paths)


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory created by this process."""
    if RUN_TOKEN not in path:
        raise ValueError(f"refusing to delete {path}, which this process did not make")
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)
