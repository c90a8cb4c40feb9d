"""The pieces and scores of a SentencePiece model, indexed for lattice search and decoding."""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from coterie.llm.arrays import to_list_array, lengths_to_offsets

WORD_BOUNDARY_MARKER = "▁"

_DEFAULT_MODEL = "piece_bpe_32k.model"
_CODE_POINTS = 0x110001
_UNKNOWN_PENALTY = 10.0
_BYTE_PIECES = [f"<0x{byte:02X}>" for byte in range(256)]


def read_model(path: str | None = None) -> bytes:
    """Read the model file at ``path``, or the default model in ``$TOKENIZER_DIR``."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], _DEFAULT_MODEL)).read_bytes()


class Vocabulary:
    """A model's pieces and their log probabilities.

    A unigram model stores log probabilities directly. A BPE model stores ranks, which cannot be
    summed along a path, so its pieces are assigned Zipf probabilities by vocabulary position.
    The best path is then the most likely segmentation, which often differs from the one produced
    by the model's merges.
    """

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        all_ids = list(range(len(processor)))
        pieces = processor.id_to_piece(all_ids)
        is_byte = processor.is_byte(all_ids)
        is_control = processor.is_control(all_ids)
        is_unknown = processor.is_unknown(all_ids)
        is_unused = processor.is_unused(all_ids)
        normal_ids = np.flatnonzero(
            ~np.any([is_byte, is_control, is_unknown, is_unused], axis=0)
        )

        self.normalize = processor.normalize
        self.unknown_id = processor.unk_id()
        self.ids = {pieces[piece_id]: piece_id for piece_id in normal_ids.tolist()}
        self.longest = max(map(len, self.ids))
        self.spans_words = any(
            WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)
            for piece in self.ids
        )
        self.byte_ids = None
        if any(is_byte):
            self.byte_ids = np.array(processor.piece_to_id(_BYTE_PIECES), np.int32)

        piece_scores = np.array(processor.get_score(normal_ids.tolist()))
        if np.array_equal(piece_scores, piece_scores.round()):
            frequencies = 1 / np.arange(1, len(piece_scores) + 1)
            piece_scores = np.log(frequencies / frequencies.sum())
        self.scores = np.full(len(pieces), piece_scores.min() - _UNKNOWN_PENALTY)
        self.scores[normal_ids] = piece_scores

        surfaces = [
            piece.replace(WORD_BOUNDARY_MARKER, " ").encode() for piece in pieces
        ]
        surfaces[self.unknown_id] = processor.decode([self.unknown_id]).encode()
        for piece_id in np.flatnonzero(np.logical_or(is_byte, is_control)):
            surfaces[piece_id] = (
                bytes.fromhex(pieces[piece_id][3:5]) if is_byte[piece_id] else b""
            )
        self._surfaces = pa.array(surfaces, pa.binary())
        self._prefix = (
            b" " if processor.normalize("a").startswith(WORD_BOUNDARY_MARKER) else b""
        )
        self._build_trie()

    def _build_trie(self) -> None:
        """Assign a state to every piece prefix, indexed by parent state and last character."""
        prefixes = sorted(
            {piece[: i + 1] for piece in self.ids for i in range(len(piece))}
        )
        states = {"": -1} | {prefix: state for state, prefix in enumerate(prefixes)}
        transitions = [
            states[prefix[:-1]] * _CODE_POINTS + ord(prefix[-1]) for prefix in prefixes
        ]
        self._steps = pd.Index(transitions, np.int64)
        self._piece_at = np.array(
            [self.ids.get(prefix, -1) for prefix in prefixes], np.int32
        )

    def matches(
        self, code_points: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each length, the ``starts`` where a piece of that length matches, and the piece ids.

        ``code_points`` must end with a sentinel outside the Unicode range. A character that is not
        itself a piece matches the unknown piece.
        """
        states = np.full(len(starts), -1)
        for length in range(1, self.longest + 1):
            transitions = states * _CODE_POINTS + code_points[starts + length - 1]
            states = self._steps.get_indexer(transitions)
            is_active = states >= 0
            pieces = np.where(is_active, self._piece_at[states], -1)
            if length == 1:
                pieces[pieces < 0] = self.unknown_id
            yield length, starts[pieces >= 0], pieces[pieces >= 0]
            starts = starts[is_active]
            states = states[is_active]

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        """Decode ids to text. Null or out-of-range ids become unknown, and invalid UTF-8 U+FFFD."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self.unknown_id)
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        joined = pc.binary_join(
            to_list_array(offsets, self._surfaces.take(ids)), b""
        ).to_pylist()
        texts = [
            data.removeprefix(self._prefix).decode(errors="replace") for data in joined
        ]
        return pa.array(texts, pa.string(), mask=id_lists.is_null().to_numpy(False))
