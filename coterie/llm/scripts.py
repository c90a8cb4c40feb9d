"""Unicode script detection by code point range, and tokenization into single-script words."""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from coterie.llm.arrays import lengths_to_offsets, concat_ranges, run_start_mask

# The Unicode blocks of each script, as inclusive code point ranges. Only letters in them count.
SCRIPT_RANGES = {
    "Latin": [(0x41, 0x2FF), (0x1E00, 0x1EFF), (0xA720, 0xA7FF), (0xFF21, 0xFF5A)],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F), (0xA640, 0xA69F)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF), (0xFB1D, 0xFB4F)],
    "Arabic": [
        (0x600, 0x6FF),
        (0x750, 0x77F),
        (0x8A0, 0x8FF),
        (0xFB50, 0xFDFF),
        (0xFE70, 0xFEFF),
    ],
    "Devanagari": [(0x900, 0x97F)],
    "Bengali": [(0x980, 0x9FF)],
    "Gurmukhi": [(0xA00, 0xA7F)],
    "Gujarati": [(0xA80, 0xAFF)],
    "Oriya": [(0xB00, 0xB7F)],
    "Tamil": [(0xB80, 0xBFF)],
    "Telugu": [(0xC00, 0xC7F)],
    "Kannada": [(0xC80, 0xCFF)],
    "Malayalam": [(0xD00, 0xD7F)],
    "Sinhala": [(0xD80, 0xDFF)],
    "Thai": [(0xE00, 0xE7F)],
    "Lao": [(0xE80, 0xEFF)],
    "Tibetan": [(0xF00, 0xFFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF), (0x1C90, 0x1CBF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0x31F0, 0x31FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3005, 0x3006), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFD)],
}
SCRIPTS = ("no letter", "other", *SCRIPT_RANGES)

# Scripts written without spaces produce long runs, which are split into words of this length.
MAX_WORD_LENGTH = 32

_COMBINING = len(SCRIPTS)
_LETTER_PLANES_END = 0x40000


class ScriptWords(NamedTuple):
    """The words of a batch of texts, flattened and dictionary-encoded.

    Attributes:
        counts: Number of words in each text.
        starts, lengths: Offset and length of each word within its text, in code points.
        numbers: Each word's index into the distinct words, which the fields below describe.
        scripts: Each distinct word's index into ``SCRIPTS``.
        sizes: Length of each distinct word.
        letters: Concatenated lowercase code points of all distinct words.
    """

    counts: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    numbers: np.ndarray
    scripts: np.ndarray
    sizes: np.ndarray
    letters: np.ndarray


class Alphabet(NamedTuple):
    """Script and lowercase lookup tables by code point, precomputed for tasks (about 1 MB)."""

    script_of: np.ndarray
    lower_case: np.ndarray


def unicode_alphabet() -> Alphabet:
    """Build the lookup tables from this interpreter's version of the Unicode database."""
    characters = list(map(chr, range(_LETTER_PLANES_END)))
    categories = np.array(list(map(unicodedata.category, characters)), "U1")
    scripts = np.full(len(characters), SCRIPTS.index("other"), np.uint8)
    for name, blocks in SCRIPT_RANGES.items():
        for first, last in blocks:
            scripts[first : last + 1] = SCRIPTS.index(name)
    scripts[categories != "L"] = 0
    scripts[categories == "M"] = _COMBINING
    return Alphabet(
        scripts, np.array([ord(char.lower()[0]) for char in characters], np.uint32)
    )


def split_script_words(texts: pa.Array, alphabet: Alphabet) -> ScriptWords:
    """Split a batch of texts into words. Combining marks inherit their base character's script."""
    script_of, lower_case = alphabet
    texts = texts.fill_null("").to_pylist()
    code_points = np.frombuffer(" ".join(["", *texts, ""]).encode("utf-32-le"), "<u4")
    text_starts = 1 + lengths_to_offsets([len(text) + 1 for text in texts])
    scripts = script_of.take(code_points, mode="clip")
    marks = np.flatnonzero(scripts == _COMBINING)
    follows_base = run_start_mask(marks - np.arange(len(marks)))
    scripts[marks] = scripts[
        np.maximum.accumulate(np.where(follows_base, marks - 1, 0))
    ]

    run_bounds = np.flatnonzero(run_start_mask(scripts))
    letter_runs = np.flatnonzero(scripts[run_bounds])
    run_starts = run_bounds[letter_runs]
    run_stops = run_bounds[letter_runs + 1]
    n_words = -((run_starts - run_stops) // MAX_WORD_LENGTH)
    starts = np.repeat(run_starts, n_words) + MAX_WORD_LENGTH * concat_ranges(
        np.zeros_like(n_words), n_words
    )
    lengths = np.minimum(np.repeat(run_stops, n_words) - starts, MAX_WORD_LENGTH)

    # Pack the script into each letter's top byte so that every distinct word has a single script.
    is_letter = scripts > 0
    tagged = (
        lower_case[code_points[is_letter]] | scripts[is_letter].astype(np.uint32) << 24
    )
    buffers = [
        None,
        pa.py_buffer(tagged.itemsize * lengths_to_offsets(lengths)),
        pa.py_buffer(tagged),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(lengths), buffers
    ).dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    representatives = np.zeros(len(encoded.dictionary), np.int64)
    representatives[word_ids] = np.arange(len(word_ids))

    counts = np.diff(np.searchsorted(starts, text_starts))
    return ScriptWords(
        counts,
        starts - np.repeat(text_starts[:-1], counts),
        lengths,
        word_ids,
        scripts[starts[representatives]],
        lengths[representatives],
        lower_case[
            code_points[
                concat_ranges(starts[representatives], lengths[representatives])
            ]
        ],
    )
