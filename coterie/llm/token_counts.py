"""Compute document lengths from flat token files, which have separators but no index.

Files are split into fixed-size blocks, so even a single large file is processed in parallel. Tasks
scan their blocks for the separator. A prefix scan over per-block summaries then gives each block
the number of preceding documents and the start offset of the document that extends into it.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coterie import filesystem
from coterie.filesystem import ARROW_SCHEMES, resolve_arrow_path
from coterie.scratch import materialize, temporary_tables

_SCAN_SCHEMA = "path string, size long, offset long, ends array<long>"


def list_token_files(
    spark: SparkSession, directory: str, pattern: str = "*.bin"
) -> DataFrame:
    """List the files in ``directory`` as ``(path, length, content)``. Content is read only if used."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .load(directory)
    )
    return files.select("path", "length", "content")


def count_tokens(
    files: DataFrame, separator: int, dtype: str = "<u2", block_tokens: int = 2**23
) -> DataFrame:
    """Return ``(path, number, start, n_tokens, terminated)`` per document in ``files(path, length)``.

    Each file is a flat array of NumPy type ``dtype``, with ``separator`` after every document.
    ``number`` is the document's zero-based index in its file, ``start`` is its token offset, and
    ``n_tokens`` excludes the separator. Consecutive separators produce an empty document. Tokens
    after the last separator form a document with ``terminated`` set to false. Empty files and rows
    with nulls are skipped, duplicate files are read once, and a file truncated mid-token raises an
    error. There is no limit on document length.

    Tasks read blocks directly from local, HDFS and cloud paths; paths without a scheme resolve to
    the session's default file system. Other paths require the ``content`` column from
    :func:`list_token_files`, in which case Spark reads each file (up to 2 GB) in a single task.
    """
    bytes_per_token = np.dtype(dtype).itemsize
    dtype_info = np.iinfo(dtype)
    if (
        not dtype_info.min <= separator <= dtype_info.max
        or not 0 < block_tokens < 2**31
    ):
        raise ValueError(
            f"separator {separator} or block_tokens {block_tokens} is out of range"
        )

    def scan_block(
        path: str, size: int, offset: int, file: pa.NativeFile
    ) -> pa.RecordBatch:
        num_tokens = min(block_tokens, size - offset)
        tokens = np.frombuffer(
            file.read_at(num_tokens * bytes_per_token, offset * bytes_per_token),
            dtype,
            num_tokens,
        )
        doc_ends = np.flatnonzero(tokens == separator)
        if offset + num_tokens == size and tokens[-1] != separator:
            doc_ends = np.append(doc_ends, num_tokens)
        return pa.RecordBatch.from_pylist(
            [{"path": path, "size": size, "offset": offset, "ends": doc_ends + offset}]
        )

    def scan_from_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in batch.to_pylist()):
            fs, path = resolve_arrow_path(block["path"])
            with fs.open_input_file(path) as file:
                yield scan_block(**block, file=file)

    def scan_from_content(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for path, size, content in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            for offset in range(0, size.as_py(), block_tokens):
                yield scan_block(
                    path.as_py(),
                    size.as_py(),
                    offset,
                    pa.BufferReader(content.as_buffer()),
                )

    sized_files = _with_token_sizes(files, bytes_per_token)
    block_scans = _split_into_blocks(sized_files, block_tokens).mapInArrow(
        scan_from_paths, _SCAN_SCHEMA
    )
    non_arrow_files = sized_files.filter(
        ~F.substring_index("path", ":", 1).isin(list(ARROW_SCHEMES))
    )
    if "content" in files.columns and not non_arrow_files.select("path").isEmpty():
        content_scans = sized_files.select("path", "size", "content").mapInArrow(
            scan_from_content, _SCAN_SCHEMA
        )
        block_scans = content_scans.dropDuplicates(["path", "offset"])
    with temporary_tables() as persist_result:
        return persist_result(_merge_block_scans(materialize(block_scans)))


def _with_token_sizes(files: DataFrame, bytes_per_token: int) -> DataFrame:
    """Return the non-empty files with a fully qualified ``path`` and their ``size`` in tokens."""
    length = F.col("length").cast("long")
    truncation_error = F.raise_error(F.format_string("%s ends within a token", "path"))
    size = F.when(
        length % bytes_per_token == 0,
        F.call_function("div", length, F.lit(bytes_per_token)),
    ).otherwise(truncation_error)
    fs_root = filesystem.qualify_path(files.sparkSession, "/").removesuffix("/")
    path = F.concat(
        F.when(F.col("path").startswith("/"), fs_root).otherwise(""), "path"
    )
    return files.filter(F.isnotnull("path") & (length > 0)).withColumns(
        {"path": path, "size": size}
    )


def _split_into_blocks(files: DataFrame, block_tokens: int) -> DataFrame:
    """Return ``(path, size, offset)`` per block, in tokens, spread evenly across partitions."""
    offsets = F.sequence(F.lit(0), F.col("size") - 1, F.lit(block_tokens))
    blocks = (
        files.select("path", "size").distinct().withColumn("offset", F.explode(offsets))
    )
    num_partitions = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return blocks.repartition(num_partitions, "path", "offset")


def _merge_block_scans(block_scans: DataFrame) -> DataFrame:
    summaries = block_scans.select(
        "path",
        "offset",
        F.size("ends").alias("count"),
        F.array_max("ends").alias("last"),
    )
    file_window = Window.partitionBy("path").orderBy("offset")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    prefix_stats = summaries.select(
        "path",
        "offset",
        F.coalesce(F.sum("count").over(preceding_window), F.lit(0)).alias(
            "documents_before"
        ),
        F.coalesce(F.max("last").over(preceding_window), F.lit(-1)).alias("end_before"),
    )
    blocks = block_scans.join(prefix_stats, ["path", "offset"])
    doc_ends = blocks.select("*", F.posexplode("ends").alias("at", "end"))
    doc_start = 1 + F.coalesce(F.get("ends", F.col("at") - 1), "end_before")
    return doc_ends.select(
        "path",
        (F.col("documents_before") + F.col("at")).alias("number"),
        doc_start.alias("start"),
        (F.col("end") - doc_start).alias("n_tokens"),
        (F.col("end") < F.col("size")).alias("terminated"),
    )
