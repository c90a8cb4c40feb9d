"""Export a corpus as flat token files that training jobs can memory-map.

Each file is a flat array of token ids with a separator after every document. The export is a single
scan with no shuffle. :mod:`coterie.llm.token_counts` reads this format, including files written by
other tools.
"""

import base64
import os
import uuid
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from coterie import filesystem
from coterie.filesystem import resolve_arrow_path
from coterie.llm.text import chunk_batches
from coterie.sources.tables import write_table

_DEFAULT_RANKS = "byte_bpe_multi_50k.tiktoken"
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class ByteBpe(NamedTuple):
    """A byte-level BPE tokenizer, defined by its token ranks and pre-tokenization regex."""

    ranks: dict[bytes, int]
    pattern: str

    @classmethod
    def read(cls, path: str | None = None, pattern: str = _SPLIT_PATTERN) -> "ByteBpe":
        """Load a tokenizer from a rank file, defaulting to the one in ``$TOKENIZER_DIR``."""
        data = Path(
            path or Path(os.environ["TOKENIZER_DIR"], _DEFAULT_RANKS)
        ).read_bytes()
        entries = map(bytes.split, data.splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    @property
    def separator(self) -> int:
        """The end-of-document token id, which is never produced by encoding text."""
        return max(self.ranks.values()) + 1

    @property
    def dtype(self) -> str:
        """The NumPy dtype used to store token ids on disk."""
        return "<u2" if self.separator < 2**16 else "<u4"

    def encoding(self) -> tiktoken.Encoding:
        options = {
            "pat_str": self.pattern,
            "mergeable_ranks": self.ranks,
            "special_tokens": {},
        }
        return tiktoken.Encoding("byte-bpe", **options)


def write_token_files(
    documents: DataFrame, output_dir: str, tokenizer: ByteBpe
) -> DataFrame:
    """Tokenize each full ``text``, write one ``.bin`` file per task, and return ``_manifest``.

    The manifest table has one ``(doc_id, path, number, length)`` row per input row, including nulls
    and duplicates, giving the document's file, its index in that file and the file size in bytes.
    Null text is written as an empty document. Each task attempt writes a separate file, and the
    manifest only references files from successful attempts.
    """
    spark = documents.sparkSession
    output_dir = filesystem.qualify_path(spark, output_dir)
    filesystem.make_directory(spark, output_dir)
    separator = tokenizer.separator
    dtype = tokenizer.dtype

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer.encoding().encode_ordinary
        path = f"{output_dir}/{uuid.uuid4().hex}.bin"
        doc_ids = []
        fs, fs_path = resolve_arrow_path(path)
        with fs.open_output_stream(fs_path) as file:
            for batch in chunk_batches(batches):
                for text in batch["text"].to_pylist():
                    file.write(
                        np.array([*encode(text or ""), separator], dtype).tobytes()
                    )
                doc_ids += batch["doc_id"].to_pylist()
            file_size = file.tell()
        num_docs = len(doc_ids)
        columns = {
            "doc_id": pa.array(doc_ids, pa.int64()),
            "path": pa.repeat(path, num_docs),
            "number": np.arange(num_docs),
            "length": np.full(num_docs, file_size),
        }
        yield pa.record_batch(columns)

    schema = "doc_id long, path string, number long, length long"
    manifest = documents.select("doc_id", "text").mapInArrow(write_partition, schema)
    return write_table(manifest, f"{output_dir}/_manifest/table")
