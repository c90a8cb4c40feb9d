"""A journal of numbered, immutable Parquet tables.

Jobs that must survive a restart checkpoint their progress in a journal. Each write attempt uses a
new directory and is committed by its ``_SUCCESS`` marker, so interrupted writes are ignored and
nothing is overwritten. A journal supports only one writer at a time.
"""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileType
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from coterie import filesystem

_LISTING_THRESHOLD_SETTING = "spark.sql.sources.parallelPartitionDiscovery.threshold"


class Journal:
    """A journal stored under ``folder``, laid out as ``entry=<number>/attempt=<token>``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.entries: dict[int, str] = {}
        self._written_here: set[int] = set()
        self.refresh()

    def refresh(self) -> None:
        """Discover committed entries that were not written by this instance."""
        for marker in filesystem.glob(
            self.spark, self.folder, "entry=*/attempt=*/_SUCCESS"
        ):
            entry, attempt, _ = marker.split("/")[-3:]
            self.entries[int(entry.removeprefix("entry="))] = (
                f"{self.folder}/{entry}/{attempt}"
            )

    @property
    def last(self) -> int:
        """The highest committed entry number, or -1 if the journal is empty."""
        return max(self.entries, default=-1)

    def write(
        self,
        entry_id: int,
        df: DataFrame,
        partition_by: Iterable[str] = (),
        options: Mapping[str, object] | None = None,
    ) -> None:
        """Write ``df`` as entry ``entry_id``, unless that entry is already committed."""
        if entry_id in self.entries:
            return
        path = f"{self.folder}/entry={entry_id}/attempt={filesystem.unique_name()}"
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.options(**options or {}).parquet(
            path, partitionBy=list(partition_by) or None
        )
        self.entries[entry_id] = path
        self._written_here.add(entry_id)

    def write_table(self, entry_id: int, table: pa.Table) -> None:
        """Like :meth:`write`, for a small Arrow table on the driver. Avoids a job if possible."""
        if entry_id in self.entries:
            return
        if folder := self._arrow_folder():
            attempt = f"entry={entry_id}/attempt={filesystem.unique_name()}"
            _write_attempt(f"{folder}/{attempt}", table)
            self.entries[entry_id] = f"{self.folder}/{attempt}"
        else:
            self.write(entry_id, self.spark.createDataFrame(table).coalesce(1))

    def task_writer(self) -> Callable[[int, pa.Table], None] | None:
        """Return an executor-side :meth:`write`, or ``None`` if Arrow cannot access the journal."""
        folder = self._arrow_folder()
        token = filesystem.unique_name()

        def write(entry_id: int, table: pa.Table) -> None:
            attempt = f"{token}-{TaskContext.get().taskAttemptId()}"
            _write_attempt(f"{folder}/entry={entry_id}/attempt={attempt}", table)

        return write if folder else None

    def _arrow_folder(self) -> str | None:
        folder = filesystem.qualify_path(self.spark, self.folder)
        try:
            fs, root = filesystem.resolve_arrow_path(folder)
            return folder if fs.get_file_info(root).type == FileType.Directory else None
        except (OSError, ValueError):
            return None

    def discard(self, entry_id: int, partition: str | None = None) -> None:
        """Delete a superseded entry, or one of its partitions.

        Entries written by an earlier run are never deleted.
        """
        if entry_id in self._written_here:
            path = (
                f"{self.entries[entry_id]}/{partition}"
                if partition
                else self.entries.pop(entry_id)
            )
            filesystem.remove(self.spark, path)

    def read_entry(self, entry_id: int, schema: StructType) -> DataFrame:
        """Read a single entry."""
        return self.spark.read.schema(schema).parquet(self.entries[entry_id])

    def read(
        self, entry_ids: Iterable[int] | None = None, schema: StructType | None = None
    ) -> DataFrame:
        """Read the given entries (all by default), with the entry number in column ``entry``."""
        paths = [
            self.entries[entry_id]
            for entry_id in (self.entries if entry_ids is None else entry_ids)
        ]
        if not paths and schema:
            return self.spark.createDataFrame([], schema).limit(0)
        if not paths:
            raise FileNotFoundError(f"nothing has been written to {self.folder}")
        # Read in chunks: above this threshold, Spark starts a task per directory just to list files.
        chunk_size = max(1, int(self.spark.conf.get(_LISTING_THRESHOLD_SETTING)))
        dfs = []
        for start in range(0, len(paths), chunk_size):
            reader = self.spark.read.option("basePath", self.folder)
            reader = reader.schema(schema) if schema else reader
            dfs.append(
                reader.parquet(*paths[start : start + chunk_size]).drop("attempt")
            )
            schema = schema or dfs[0].schema
        return reduce(DataFrame.union, dfs)


def _write_attempt(folder: str, table: pa.Table) -> None:
    fs, path = filesystem.resolve_arrow_path(folder)
    fs.create_dir(path)
    pq.write_table(table, f"{path}/part-0.parquet", filesystem=fs)
    fs.open_output_stream(f"{path}/_SUCCESS").close()
