"""Tokenization into terms: runs of ASCII letters, ASCII digits and non-ASCII characters.

The only normalization is ASCII lowercasing, so tokenization can run directly on UTF-8 bytes.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from coterie.llm.arrays import string_bytes

_CASE_FOLD_TABLE = np.array(
    [
        byte if byte > 0x7F or chr(byte).isalnum() else 0
        for byte in bytes(range(256)).lower()
    ],
    np.uint8,
)


class Terms(NamedTuple):
    """The flattened UTF-8 terms of a batch of texts, and the number of terms in each text."""

    values: pa.BinaryArray
    counts: np.ndarray


def split_terms(texts: pa.Array) -> Terms:
    """Split a chunk of texts into terms. Null texts produce no terms."""
    data, text_offsets = string_bytes(texts.cast(pa.string()).fill_null(""))
    case_folded = _CASE_FOLD_TABLE[data]
    is_term_byte = case_folded != 0
    follows_term_byte = np.concatenate([[False], is_term_byte])
    follows_term_byte[text_offsets] = False
    is_term_start = is_term_byte & ~follows_term_byte[:-1]
    term_bytes = case_folded[is_term_byte]
    term_offsets = np.append(
        np.flatnonzero(is_term_start[is_term_byte]), len(term_bytes)
    ).astype(np.int32)
    buffers = [None, pa.py_buffer(term_offsets), pa.py_buffer(term_bytes)]
    values = pa.Array.from_buffers(pa.binary(), len(term_offsets) - 1, buffers)
    return Terms(
        values, np.diff(np.searchsorted(np.flatnonzero(is_term_start), text_offsets))
    )


def hash_distinct_values(
    values: pa.BinaryArray, hash_fn: Callable[[bytes], int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the distinct values, and each input value's index into those hashes."""
    encoded = values.dictionary_encode()
    distinct_values = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(hash_fn, distinct_values), np.uint64, len(distinct_values))
    return hashes.view(np.int64), encoded.indices.to_numpy()
