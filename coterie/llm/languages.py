"""Span-level language identification for mixed-language text.

A word's script restricts its candidates to the languages written in that script. Each candidate is
scored on the word's hashed character n-grams of length one to four. The Viterbi algorithm then
finds each text's best label sequence, with a penalty for every language switch. Training is one
scan that shuffles only counts, and inference is one scan. Scores are integers in hundredths of a
nat.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from coterie.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    chunk_slices,
    concat_ranges,
)
from coterie.llm.rows import unused_column_name
from coterie.llm.scripts import (
    SCRIPTS,
    Alphabet,
    ScriptWords,
    split_script_words,
    unicode_alphabet,
)
from coterie.llm.switching import viterbi_decode
from coterie.llm.text import chunk_texts
from coterie.scratch import materialize, temporary_tables

UNDETERMINED = "und"
MAX_LANGUAGES = 512
BUCKET_BITS, LONGEST_RUN = 16, 4
HASH_FACTOR = 0x9E3779B1
# Cap each word's loss per candidate so that an isolated name cannot force a language switch.
MAX_WORD_LOSS = 600
EXCLUDED_SCORE = -(2**24)

_NUM_BUCKETS = 2**BUCKET_BITS
# Feature vector layout: n-gram bucket counts, followed by word counts per script.
_NUM_FEATURES = _NUM_BUCKETS + len(SCRIPTS)
_SMOOTHING = 0.01
_LANGUAGES_PER_BATCH = 64
_CELLS_PER_BATCH = 2**22

_SPAN_TYPE = pa.struct({"start": pa.int32(), "stop": pa.int32(), "lang": pa.string()})
_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "spans": pa.list_(_SPAN_TYPE)}
)


class LanguageModel(NamedTuple):
    """Per-bucket log probabilities and a script usage mask, each with one column per language."""

    languages: list[str]
    log_shares: np.ndarray
    written_in: np.ndarray
    alphabet: Alphabet


def fit_language_model(
    documents: DataFrame, min_script_share: float = 0.05
) -> LanguageModel:
    """Train on the full ``text`` of every row with a non-null ``lang``, including duplicates.

    A language is a candidate for each script that covers at least ``min_script_share`` of its
    words. More than ``MAX_LANGUAGES`` languages raise ``ValueError``, capping the model at 64 MB.
    """
    labelled_df = documents.selectExpr("string(lang)", "text").where("lang IS NOT NULL")
    alphabet = unicode_alphabet()
    count_partition = partial(_count_features, alphabet=alphabet)
    partial_counts = labelled_df.mapInArrow(
        count_partition, "lang string, feature long, n long"
    )
    with temporary_tables():
        totals = materialize(
            partial_counts.groupBy("lang", "feature").agg(F.sum("n").alias("n"))
        )
        if (num_languages := totals.select("lang").distinct().count()) > MAX_LANGUAGES:
            raise ValueError(
                f"there are {num_languages} languages, and a model holds {MAX_LANGUAGES}"
            )
        table = (
            totals.groupBy("lang")
            .agg(F.expr("collect_list((feature, n)) AS counts"))
            .toArrow()
        )

    table = table.sort_by("lang")
    counts = np.zeros((_NUM_FEATURES, len(table)), np.float32)
    for lang_index, sparse_counts in enumerate(table["counts"]):
        features, feature_counts = (
            field.to_numpy() for field in sparse_counts.values.flatten()
        )
        counts[features, lang_index] = feature_counts
    ngram_probs, script_shares = (
        part / np.fmax(part.sum(0, float), 1)
        for part in np.split(counts, [_NUM_BUCKETS])
    )
    # Each letter appears in n-grams of every size, so scale down to avoid overcounting evidence.
    log_probs = (
        100
        / LONGEST_RUN
        * np.log((1 - _SMOOTHING) * ngram_probs + _SMOOTHING / _NUM_BUCKETS)
    )
    script_mask = (script_shares > 0) & (script_shares >= min_script_share)
    languages = table["lang"].to_pylist()
    return LanguageModel(
        languages, log_probs.round().astype(np.int16), script_mask, alphabet
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, switch_penalty: float = 12.0
) -> DataFrame:
    """Add or overwrite ``spans``, ``lang_pred`` and ``score``, using only the ``text`` column.

    ``spans`` lists each code point range ``[start, stop)`` with its ``lang``. A language switch
    costs ``switch_penalty`` nats. ``lang_pred`` is the language with the most letters, with ties
    broken by name. ``score`` is its share of the letters times the probability that the words
    assigned to it are in that language.

    A text that is null or has no letters gets no spans, ``UNDETERMINED`` and 0, as does every text
    if the model has no languages. Words in a script that no language uses score equally for all
    languages. Texts are never truncated, so memory use is proportional to text length.
    """
    penalty = round(100 * switch_penalty)
    if not 0 < penalty < -EXCLUDED_SCORE // 4:
        raise ValueError(f"switch_penalty {switch_penalty} is out of range")
    chunk_bytes = _CELLS_PER_BATCH // max(len(model.languages), 4)

    @F.arrow_udf(from_arrow_type(_PREDICTION_TYPE))
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in chunk_texts(texts, chunk_bytes):
                yield label_texts(model, texts[chunk], penalty)

    temp_col = unused_column_name(documents)
    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on the result.
    labelled_df = documents.withColumn(temp_col, predict.asNondeterministic()("text"))
    return labelled_df.withColumns(
        {field.name: F.col(temp_col)[field.name] for field in _PREDICTION_TYPE}
    ).drop(temp_col)


def label_texts(model: LanguageModel, texts: pa.Array, penalty: int) -> pa.StructArray:
    """Return the predicted language, score and spans for each text in a chunk."""
    if not model.languages:
        return pa.array([(UNDETERMINED, 0.0, [])] * len(texts), _PREDICTION_TYPE)
    words = split_script_words(texts, model.alphabet)
    scores = word_scores(model, words)[words.numbers]
    starts, stops, labels = viterbi_decode(scores, words.counts, penalty)
    span_offsets = np.searchsorted(starts, lengths_to_offsets(words.counts))
    text_indices = lengths_to_parent_indices(np.diff(span_offsets))

    letter_counts, log_likelihoods = np.zeros((2, len(texts), len(model.languages)))
    np.add.at(
        letter_counts, (text_indices, labels), np.add.reduceat(words.lengths, starts)
    )
    dominant_lang = letter_counts.argmax(axis=1)
    is_dominant = labels == dominant_lang[text_indices]
    np.add.at(
        log_likelihoods,
        text_indices[is_dominant],
        np.add.reduceat(scores, starts, dtype=np.int64)[is_dominant],
    )
    odds = np.exp((log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)) / 100)
    confidence = odds[np.arange(len(texts)), dominant_lang] / odds.sum(axis=1)

    lang_names = pa.array([*model.languages, UNDETERMINED], pa.string())
    span_bounds = (
        words.starts[starts],
        words.starts[stops - 1] + words.lengths[stops - 1],
    )
    fields = [
        *(pa.array(bound, pa.int32()) for bound in span_bounds),
        lang_names.take(labels),
    ]
    columns = [
        lang_names.take(
            np.where(words.counts > 0, dominant_lang, len(model.languages))
        ),
        confidence
        * letter_counts.max(axis=1)
        / np.maximum(letter_counts.sum(axis=1), 1),
        to_list_array(
            span_offsets, pa.StructArray.from_arrays(fields, fields=list(_SPAN_TYPE))
        ),
    ]
    return pa.StructArray.from_arrays(columns, fields=list(_PREDICTION_TYPE))


def word_scores(model: LanguageModel, words: ScriptWords) -> np.ndarray:
    """Return each distinct word's log-likelihood per language, relative to its best language."""
    scores = np.zeros((len(words.sizes), len(model.languages)), np.int32)
    word_offsets = lengths_to_offsets(words.sizes)
    for script in np.unique(words.scripts):
        word_indices = np.flatnonzero(words.scripts == script)
        candidates = np.flatnonzero(model.written_in[script])
        if len(candidates):
            scores[word_indices] = np.where(model.written_in[script], 0, EXCLUDED_SCORE)
        if len(candidates) < 2:
            continue
        log_probs = model.log_shares.take(candidates, axis=1)
        for chunk in chunk_slices(
            words.sizes[word_indices] * len(candidates), _CELLS_PER_BATCH
        ):
            chunk_indices, sums = word_indices[chunk], 0
            sizes = words.sizes[chunk_indices]
            for buckets, counts in _char_ngram_buckets(
                words.letters[concat_ranges(word_offsets[chunk_indices], sizes)], sizes
            ):
                ngram_log_probs = log_probs.take(buckets, axis=0)
                sums += np.add.reduceat(
                    ngram_log_probs, lengths_to_offsets(counts)[:-1], dtype=np.int32
                )
            losses = np.minimum(sums.max(axis=1, keepdims=True) - sums, MAX_WORD_LOSS)
            scores[chunk_indices[:, None], candidates] = -losses
    return scores


def _char_ngram_buckets(
    letters: np.ndarray, sizes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size, yield the bucket of every n-gram and the n-gram count per word.

    Words are zero-padded. One n-gram ends at each letter, and one more just past the last letter.
    """
    starts = lengths_to_offsets(sizes + LONGEST_RUN)[:-1] + LONGEST_RUN - 1
    padded = np.zeros(sizes.sum() + LONGEST_RUN * len(sizes), np.uint32)
    padded[concat_ranges(starts, sizes)] = letters
    ends = concat_ranges(starts, sizes + 1)
    hashes = np.uint32(1)
    for lag in range(LONGEST_RUN):
        hashes = (hashes + padded[ends - lag]) * np.uint32(HASH_FACTOR)
        yield hashes >> np.uint32(32 - BUCKET_BITS), sizes + 1


def _count_features(
    batches: Iterator[pa.RecordBatch], alphabet: Alphabet
) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(lambda: np.zeros(_NUM_FEATURES))

    def flush() -> Iterator[pa.RecordBatch]:
        while totals:
            lang, counts = totals.popitem()
            # Always emit feature 0 so that a language with no letters still appears in the model.
            features = np.union1d([0], np.flatnonzero(counts))
            columns = [
                pa.repeat(lang, len(features)),
                features,
                counts[features].astype(np.int64),
            ]
            yield pa.record_batch(columns, ["lang", "feature", "n"])

    for batch in batches:
        for lang in batch["lang"].unique().to_pylist():
            if len(totals) == _LANGUAGES_PER_BATCH and lang not in totals:
                yield from flush()
            ngram_counts, script_counts = np.split(totals[lang], [_NUM_BUCKETS])
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for chunk in chunk_texts(texts):
                words = split_script_words(texts[chunk], alphabet)
                word_freqs = np.bincount(words.numbers).astype(float)
                script_counts += np.bincount(words.scripts, word_freqs, len(SCRIPTS))
                for buckets, counts in _char_ngram_buckets(words.letters, words.sizes):
                    ngram_counts += np.bincount(
                        buckets, np.repeat(word_freqs, counts), _NUM_BUCKETS
                    )
    yield from flush()
