"""SentencePiece N-best encoding of whole texts, and decoding.

The alternatives differ from the best segmentation in only a few words, so they are stored as edits
to it: N segmentations take little more space than one. Neither encoding nor decoding needs a
shuffle. The model is broadcast, so its file only needs to exist on the driver.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from coterie.llm.arrays import (
    to_list_array,
    lengths_to_parent_indices,
    chunk_slices,
    sorted_unique,
    string_bytes,
)
from coterie.llm.piece_lattice import Lattices
from coterie.llm.piece_vocabulary import WORD_BOUNDARY_MARKER, Vocabulary, read_model
from coterie.llm.rows import unused_column_name
from coterie.llm.text import chunk_texts

_EDIT_TYPE = pa.struct(
    {"start": pa.int32(), "length": pa.int32(), "ids": pa.list_(pa.int32())}
)
_ALTERNATIVES_TYPE = pa.list_(
    pa.struct({"score": pa.float64(), "edits": pa.list_(_EDIT_TYPE)})
)
_ENCODING_TYPE = pa.struct(
    {
        "ids": pa.list_(pa.int32()),
        "score": pa.float64(),
        "alternatives": _ALTERNATIVES_TYPE,
        "round_trip": pa.bool_(),
    }
)
_IDS_PER_BATCH = 2**19


def encode(
    documents: DataFrame, n_best: int = 4, model_path: str | None = None
) -> DataFrame:
    """Add the best segmentation of each ``text`` and up to ``n_best - 1`` alternatives.

    ``ids`` and ``score``, a log probability, describe the best segmentation. ``alternatives`` lists
    the others by descending ``score``; see :func:`apply_edits`. Ties are ordered deterministically
    for a given text. ``round_trip`` is true if decoding ``ids`` reproduces the text exactly. An
    empty text has no ids and score 0, and a null text gets nulls.

    The four columns overwrite existing columns of the same name, and duplicate rows get identical
    results. A text of any length, even without spaces, is encoded whole in linear time and memory.
    """
    if n_best < 1:
        raise ValueError(f"n_best must be positive, got {n_best}")
    model = documents.sparkSession.sparkContext.broadcast(read_model(model_path))

    @F.arrow_udf(from_arrow_type(_ENCODING_TYPE))
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = Vocabulary(model.value)
        for texts in batches:
            for chunk in chunk_texts(texts):
                yield segment_texts(vocabulary, texts[chunk], n_best)

    temp_col = unused_column_name(documents)
    fields = {field.name: F.col(temp_col)[field.name] for field in _ENCODING_TYPE}
    # Mark the UDF nondeterministic so that Spark does not rerun it for a filter on the result.
    encoded = documents.withColumn(
        temp_col, encode_batches.asNondeterministic()("text")
    )
    return encoded.withColumns(fields).drop(temp_col)


def decode(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column, which is null where ``ids`` is null.

    Every segmentation decodes to its text as normalized by the model. As is standard in
    SentencePiece, a literal word boundary marker (U+2581) in the input decodes to a space.
    """
    model = encoded.sparkSession.sparkContext.broadcast(read_model(model_path))

    @F.arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = Vocabulary(model.value)
        for ids in batches:
            for chunk in chunk_slices(
                ids.value_lengths().fill_null(0).to_numpy(), _IDS_PER_BATCH
            ):
                yield vocabulary.decode(ids[chunk])

    return encoded.withColumn("decoded", decode_batches("ids"))


def apply_edits(ids: Column, edits: Column) -> Column:
    """Reconstruct an alternative's ids: each edit's ``ids`` replace ``length`` ids at ``start``."""

    def apply_edit(acc: Column, edit: Column) -> Column:
        stop = edit["start"] + edit["length"]
        suffix = F.slice(acc, stop + 1, F.size(acc) - stop)
        return F.concat(F.slice(acc, 1, edit["start"]), edit["ids"], suffix)

    return F.aggregate(F.reverse(edits), ids, apply_edit)


def segment_texts(
    vocabulary: Vocabulary, texts: pa.Array, n_best: int
) -> pa.StructArray:
    """Encode a batch of texts, building each distinct word's lattice only once."""
    normalized = [vocabulary.normalize(text or "") for text in texts.to_pylist()]
    words, text_offsets = _split_at_word_boundaries(
        pa.array(normalized, pa.string()), vocabulary
    )
    dict_encoded = words.dictionary_encode()
    word_ids = dict_encoded.indices.to_numpy()
    lattices = Lattices(
        vocabulary,
        dict_encoded.dictionary.to_numpy(False).tolist() or [WORD_BOUNDARY_MARKER],
    )

    best_ids = lattices.best_ids.take(word_ids)
    token_offsets = best_ids.offsets.to_numpy()
    scores = np.bincount(
        lengths_to_parent_indices(np.diff(text_offsets)),
        lattices.best_scores[word_ids],
        len(texts),
    )
    ids = best_ids.flatten().to_numpy()
    alternatives = [
        _nbest_alternatives(
            lattices, word_ids[start:stop], token_offsets[start:], score, n_best - 1
        )
        for start, stop, score in zip(text_offsets, text_offsets[1:], scores.tolist())
    ]
    id_lists = to_list_array(token_offsets[text_offsets], ids)
    columns = [
        id_lists,
        pa.array(scores, pa.float64()),
        pa.array(alternatives, _ALTERNATIVES_TYPE),
        pc.equal(vocabulary.decode(id_lists), texts),
    ]
    return pa.StructArray.from_arrays(
        columns, fields=list(_ENCODING_TYPE), mask=texts.is_null()
    )


def _split_at_word_boundaries(
    texts: pa.StringArray, vocabulary: Vocabulary
) -> tuple[pa.StringArray, np.ndarray]:
    """Split before each run of boundary markers and return the words and each text's word offset.

    Texts are left whole if any vocabulary piece spans a word boundary.
    """
    data, offsets = string_bytes(texts)
    markers = np.zeros(0, np.int64)
    if not vocabulary.spans_words:
        first, second, third = WORD_BOUNDARY_MARKER.encode()
        markers = np.flatnonzero(data == first)
        markers = markers[(data[markers + 1] == second) & (data[markers + 2] == third)]
        markers = markers[np.diff(markers, prepend=-4) != 3]
    split_points = sorted_unique(np.concatenate([markers, offsets])).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(split_points) - 1, pa.py_buffer(split_points), pa.py_buffer(data)
    )
    return words, np.searchsorted(split_points, offsets)


def _nbest_alternatives(
    lattices: Lattices,
    word_ids: np.ndarray,
    token_offsets: np.ndarray,
    best_score: float,
    k: int,
) -> list[dict]:
    """Return a text's top ``k`` alternatives. Word ``i``'s best ids start at ``token_offsets[i]``.

    They can differ from the best path only in the ``k`` words with the smallest margins, because
    changing any one of those alone gives a path at least as good as any change elsewhere.
    """
    if not k or not len(word_ids):
        return []
    margins = lattices.margins[word_ids]
    candidates = np.sort(np.argsort(margins, kind="stable")[:k])
    starts = (token_offsets[candidates] - token_offsets[0]).tolist()
    lengths = (token_offsets[candidates + 1] - token_offsets[candidates]).tolist()
    return [
        {
            "score": best_score - penalty,
            "edits": [(starts[i], lengths[i], ids) for i, ids in replacements.items()],
        }
        for penalty, replacements in lattices.runners_up(
            word_ids[candidates].tolist(), k
        )
    ]
