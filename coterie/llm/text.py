"""Word tokenization helpers for Spark columns and for Arrow arrays within a task."""

import string
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from coterie.llm.arrays import lengths_to_offsets, chunk_slices

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"

_CHUNK_BYTES = 2**20
_ROW_BYTES = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return F.coalesce(text, F.lit(""))


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Extract the words in ``text`` as an array."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(pattern), 0)


def word_count(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Count the words in ``text``."""
    return F.size(words(text, pattern)).cast("long")


class Words(NamedTuple):
    """The flattened words of a batch of texts. Text ``i`` spans ``offsets[i]:offsets[i + 1]``."""

    strings: pa.StringArray
    offsets: np.ndarray
    numbers: np.ndarray
    """Dictionary indices, which uniquely identify words within this batch only."""
    hashes: np.ndarray
    """64-bit word hashes, which are stable across tasks."""

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


def split_words(texts: pa.Array) -> Words:
    """Split a chunk of texts on ASCII whitespace and hash each word."""
    tokens = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
    is_nonempty = pc.binary_length(tokens.flatten()).to_numpy() > 0
    strings = tokens.flatten().filter(is_nonempty)
    encoded = strings.dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    word_ids = encoded.indices.to_numpy()
    return Words(
        strings,
        lengths_to_offsets(is_nonempty)[tokens.offsets.to_numpy()],
        word_ids,
        hashes[word_ids],
    )


def chunk_texts(texts: pa.Array, target_bytes: int = _CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts, about ``target_bytes`` per slice, to bound task memory usage."""
    return chunk_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES, target_bytes
    )


def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into smaller ones based on the byte size of the ``text`` column."""
    return (batch[chunk] for batch in batches for chunk in chunk_texts(batch["text"]))
