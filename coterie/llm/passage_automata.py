"""Per-shard repeated-passage search: find passages, build Aho-Corasick automata and scan texts."""

from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np

from coterie.llm.arrays import chunk_slices, concat_ranges, span_hashes
from coterie.llm.text import Words

_MAX_AUTOMATON_WORDS = 500_000

# Each word is encoded as two symbols from disjoint alphabets. This aligns matches to word
# boundaries and limits the fan-out of the automaton's root, whose children are searched linearly.
_FIRST_SYMBOLS = 128


def _spell(word_ids: np.ndarray) -> str:
    high, low = np.divmod(word_ids, _FIRST_SYMBOLS)
    symbols = np.column_stack([1 + low, 1 + _FIRST_SYMBOLS + high]).astype("<u4")
    return symbols.tobytes().decode("utf-32-le", "surrogatepass")


def find_repeated_passages(
    words: Words, copy_counts: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length, in ``words``, of one occurrence of each repeated passage.

    Text ``i`` represents ``copy_counts[i]`` identical texts. Repeated windows that always occur
    consecutively are merged into one passage, so each window belongs to exactly one passage.
    """
    window_counts = np.maximum(words.counts - window_size + 1, 0)
    starts = concat_ranges(words.offsets[:-1], window_counts)
    hashes = span_hashes(words.hashes, starts, window_size)
    _, first_indices, inverse = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    canonical_starts = starts[first_indices][inverse]
    size = len(words.hashes) + 1

    is_repeated = (
        np.bincount(canonical_starts, np.repeat(copy_counts, window_counts), size) > 1
    )
    occurrences = np.bincount(canonical_starts, minlength=size)
    text_indices = np.repeat(np.arange(len(window_counts)), window_counts)
    is_consecutive = (np.diff(canonical_starts) == 1) & (np.diff(text_indices) == 0)
    successor_counts = np.bincount(
        canonical_starts[:-1][is_consecutive], minlength=size
    )
    merges_with_next = (
        is_repeated
        & (successor_counts == occurrences)
        & (successor_counts == np.roll(occurrences, -1))
    )
    passage_starts = np.flatnonzero(is_repeated & ~np.roll(merges_with_next, 1))
    return (
        passage_starts,
        np.flatnonzero(is_repeated & ~merges_with_next) - passage_starts + window_size,
    )


def _scan_matches(
    encoded: str, starts: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Yield ``(last symbol index, passage id)`` for every match, using automata of bounded size."""
    for chunk in chunk_slices(lengths, _MAX_AUTOMATON_WORDS):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for passage_id in range(chunk.start, chunk.stop):
            start = starts[passage_id]
            automaton.add_word(
                encoded[2 * start : 2 * (start + lengths[passage_id])], passage_id
            )
        automaton.make_automaton()
        yield from automaton.iter(encoded)


def locate_repeats(
    words: Words, copy_counts: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index and start/stop word offsets of every repeated-passage occurrence.

    The automata match words rather than hashes, and a passage counts only if it occurs at least
    twice, so a hash collision cannot cause text to be removed.
    """
    starts, lengths = find_repeated_passages(words, copy_counts, window_size)
    matches = chain.from_iterable(_scan_matches(_spell(words.numbers), starts, lengths))
    last_symbol, passage_ids = np.fromiter(matches, np.int64).reshape(-1, 2).T
    stop = last_symbol // 2 + 1
    start = stop - lengths[passage_ids]
    text_indices = np.searchsorted(words.offsets, start, "right") - 1
    within_text = stop <= words.offsets[text_indices + 1]
    is_repeat = within_text & (
        np.bincount(passage_ids, copy_counts[text_indices] * within_text, len(starts))[
            passage_ids
        ]
        > 1
    )
    text_indices, text_offsets = (
        text_indices[is_repeat],
        words.offsets[text_indices[is_repeat]],
    )
    return text_indices, start[is_repeat] - text_offsets, stop[is_repeat] - text_offsets
