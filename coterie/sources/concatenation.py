"""Concatenate part files written by many tasks into single files.

File systems with native concat support relink the parts' blocks. Otherwise the executors copy the
parts, processing output files in parallel with a small buffer each. In both cases the driver
handles only paths. It copies data itself only when the parts are accessible solely through Hadoop.
"""

import logging
import posixpath
import shutil
import uuid
from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pyarrow as pa
from pyspark.sql import SparkSession

from coterie import filesystem
from coterie.filesystem import BUFFER_BYTES, resolve_arrow_path

logger = logging.getLogger(__name__)

_CONCURRENT_CALLS = 16


def concatenate(spark: SparkSession, files: Mapping[str, Sequence[str]]) -> None:
    """Atomically create each file in ``files`` by concatenating its one or more parts.

    Part paths must be fully qualified, and the parts may be moved or deleted. The directory of a
    file's first part is used for staging, and failed attempts may leave temporary files there.
    """
    if not files:
        return
    part_lists = list(files.values())
    sample_path = part_lists[0][0]
    with ThreadPoolExecutor(_CONCURRENT_CALLS) as pool:
        if filesystem.supports_concat(
            spark, sample_path
        ) or not _is_executor_accessible(sample_path):
            staged_paths = pool.map(partial(_concat_with_hadoop, spark), part_lists)
        else:
            staged_paths = _concat_on_executors(spark, part_lists)
        list(pool.map(partial(filesystem.move, spark), staged_paths, files))


def _is_executor_accessible(path: str) -> bool:
    """Return whether Arrow can open ``path``.

    Tasks lack Hadoop's mount tables and credentials, so a supported URI scheme is not enough.
    """
    try:
        fs, fs_path = resolve_arrow_path(path)
        fs.open_input_file(fs_path).close()
    except (OSError, ValueError, NotImplementedError) as error:
        logger.warning("joining files in the driver: %s", error)
        return False
    return True


def _new_sibling_path(part: str) -> str:
    return posixpath.join(posixpath.dirname(part), uuid.uuid4().hex)


def _concat_with_hadoop(spark: SparkSession, parts: Sequence[str]) -> str:
    staged_parts = list(parts)
    output_path = _new_sibling_path(parts[0])
    for index, part in enumerate(parts):
        if posixpath.dirname(part) != posixpath.dirname(output_path):
            staged_parts[index] = _new_sibling_path(output_path)
            filesystem.move(spark, part, staged_parts[index])
    filesystem.join_files(spark, staged_parts, output_path)
    return output_path


def _join_by_arrow(parts: Sequence[str]) -> str:
    output_path = _new_sibling_path(parts[0])
    fs, fs_path = resolve_arrow_path(output_path)
    with fs.open_output_stream(fs_path, compression=None) as target:
        for part in parts:
            with fs.open_input_stream(
                resolve_arrow_path(part)[1], compression=None
            ) as source:
                shutil.copyfileobj(source, target, BUFFER_BYTES)
    return output_path


def _concat_on_executors(
    spark: SparkSession, part_lists: Sequence[Sequence[str]]
) -> list[str]:
    """Concatenate each list of parts on the executors and return the output paths in order.

    Every task attempt writes to unique paths, and only those of successful attempts are returned.
    """

    def concat_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            output_paths = pa.array(
                map(_join_by_arrow, batch["parts"].to_pylist()), pa.string()
            )
            yield pa.record_batch({"number": batch["number"], "joined": output_paths})

    num_tasks = min(
        len(part_lists), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    parts_df = spark.createDataFrame(
        pa.table({"number": range(len(part_lists)), "parts": part_lists})
    )
    results_df = parts_df.repartitionByRange(num_tasks, "number").mapInArrow(
        concat_batches, "number long, joined string"
    )
    return [output_path for _, output_path in sorted(results_df.collect())]
