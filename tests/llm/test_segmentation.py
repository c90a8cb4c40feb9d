import random
import struct
import subprocess
import sys
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from coterie.llm import queries
from coterie.llm.piece_vocabulary import Vocabulary, read_model
from coterie.llm.segmentation import apply_edits, decode, encode, segment_texts
from tests.helpers import read_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    document_frame,
    generate_text,
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(read_model())


@pytest.fixture(scope="module")
def processor():
    return SentencePieceProcessor(model_proto=read_model())


def build_unigram_model(scores):
    """Serialize synthetic pieces and their scores as a SentencePiece model protobuf."""

    def serialize_piece(piece, score, piece_type):
        piece_bytes = piece.encode()
        payload = (
            bytes([10, len(piece_bytes)])
            + piece_bytes
            + struct.pack("<BfBB", 21, score, 24, piece_type)
        )
        return bytes([10, len(payload)]) + payload

    return serialize_piece("<unk>", 0, 2) + b"".join(
        serialize_piece(*pair, 1) for pair in scores.items()
    )


def build_bpe_model(pieces):
    """Serialize a BPE model that merges synthetic pieces in the given order, without byte fallback."""
    bpe_trainer_spec = bytes([18, 2, 24, 2])
    return (
        build_unigram_model({piece: -rank for rank, piece in enumerate(pieces)})
        + bpe_trainer_spec
    )


def expand_segmentations(encoding):
    """Return ``(score, ids)`` for the best segmentation and each alternative."""
    segmentations = [(encoding["score"], tuple(encoding["ids"]))]
    for alternative in encoding["alternatives"]:
        ids = list(encoding["ids"])
        for edit in reversed(alternative["edits"]):
            ids[edit["start"] : edit["start"] + edit["length"]] = edit["ids"]
        segmentations.append((alternative["score"], tuple(ids)))
    return segmentations


def n_best_segmentations(vocabulary, texts, n_best):
    return list(
        map(
            expand_segmentations,
            segment_texts(vocabulary, pa.array(texts), n_best).to_pylist(),
        )
    )


@given(
    st.lists(st.text("the rain.", max_size=11), min_size=1, max_size=4),
    st.integers(1, 12),
)
def test_n_best_segmentations_match_brute_force(vocabulary, texts, n_best):
    for text, segmentations in zip(
        texts, n_best_segmentations(vocabulary, texts, n_best)
    ):
        text = vocabulary.normalize(text)
        candidate_pieces = {
            text[start:end] for end in range(len(text) + 1) for start in range(end)
        } & vocabulary.ids.keys()
        piece_scores = {
            piece: vocabulary.scores[vocabulary.ids[piece]]
            for piece in candidate_pieces
        }
        expected_scores = {
            tuple(map(vocabulary.ids.get, pieces)): score
            for score, pieces in brute_force.enumerate_segmentations(text, piece_scores)
        }
        assert [s for s, _ in segmentations] == pytest.approx(
            sorted(expected_scores.values(), reverse=True)[:n_best]
        )
        assert [s for s, _ in segmentations] == pytest.approx(
            [expected_scores.pop(ids) for _, ids in segmentations]
        )


def test_best_score_overrides_bpe_merge_order_across_unknown_characters():
    model = build_bpe_model(["bc", "ab", "cd", "▁ab", *"▁abcd"])
    [[(_, best_ids)]] = n_best_segmentations(Vocabulary(model), ["abcd??abcd"], 1)
    id_to_piece = SentencePieceProcessor(model_proto=model).id_to_piece
    assert id_to_piece(list(best_ids)) == "▁ab cd <unk> <unk> ab cd".split()


@pytest.mark.parametrize("block_nodes", [1, 7, 100, 10**6])
def test_long_word_segmentation_is_exact_for_any_block_size(
    vocabulary, monkeypatch, block_nodes
):
    monkeypatch.setattr("coterie.llm.piece_lattice._BLOCK_NODES", block_nodes)
    texts = [generate_text(90, seed).replace(" ", "", 80) for seed in range(3)] + [
        "a" * 300
    ]
    for text, segmentations in zip(texts, n_best_segmentations(vocabulary, texts, 6)):
        normalized, best_scores = vocabulary.normalize(text), [[0.0]]
        for end in range(1, len(normalized) + 1):
            pieces = [
                (start, vocabulary.ids.get(normalized[start:end]))
                for start in range(end)
            ]
            candidate_scores = [
                s + vocabulary.scores[p]
                for start, p in pieces
                if p
                for s in best_scores[start]
            ]
            best_scores.append(sorted(candidate_scores, reverse=True)[:6])
        assert [score for score, _ in segmentations] == pytest.approx(
            best_scores[-1], abs=1e-8
        )
        recomputed_scores = [
            vocabulary.scores[list(ids)].sum() for _, ids in segmentations
        ]
        assert recomputed_scores == pytest.approx(best_scores[-1], abs=1e-8)
        id_lists = pa.array({ids for _, ids in segmentations}, pa.list_(pa.int32()))
        assert vocabulary.decode(id_lists).to_pylist() == [text] * 6


def test_peak_memory_is_under_1gb_for_four_million_character_word():
    script = """if True:
        import random, string
        import pyarrow as pa
        from coterie.llm.piece_vocabulary import Vocabulary, read_model
        from coterie.llm.segmentation import segment_texts

        word = "".join(random.Random(0).choices(string.ascii_lowercase, k=4_000_000))
        [encoded] = segment_texts(Vocabulary(read_model()), pa.array([word]), 4)
        assert encoded["round_trip"].as_py() and len(encoded["alternatives"]) == 3
        print(open("/proc/self/status").read().split("VmHWM:")[1].split()[0])
    """
    peak_rss_kb = int(subprocess.check_output([sys.executable, "-c", script]))
    assert peak_rss_kb < 10**6


@pytest.mark.parametrize("alphabet", ["ab", "ab▁"])
def test_unigram_scores_match_sentencepiece(alphabet):
    rng = random.Random(0)
    pieces = ["▁", "▁a", "▁ab"]
    pieces += [
        "".join(letters) for n in (1, 2, 3) for letters in product(alphabet, repeat=n)
    ]
    model = build_unigram_model({piece: -rng.uniform(1, 9) for piece in pieces})
    processor = SentencePieceProcessor(model_proto=model)
    texts = ["".join(rng.choices("aabb ", k=60)) for _ in range(20)]
    for text, segmentations in zip(
        texts, n_best_segmentations(Vocabulary(model), texts, 8)
    ):
        expected = [
            sum(processor.get_score(ids))
            for ids in processor.nbest_encode_as_ids(text, 8)
        ]
        assert [score for score, _ in segmentations] == pytest.approx(
            expected, abs=1e-3
        )


@given(
    st.lists(st.text(st.characters(codec="utf-8", exclude_characters="▁")), min_size=1)
)
def test_every_segmentation_decodes_to_original_text(vocabulary, processor, texts):
    for text, segmentations in zip(texts, n_best_segmentations(vocabulary, texts, 3)):
        id_lists = [list(ids) for _, ids in segmentations]
        decoded = vocabulary.decode(pa.array(id_lists, pa.list_(pa.int32())))
        assert set(decoded.to_pylist()) == {text}
        assert {processor.decode(ids) for ids in id_lists} == {text}


def test_edge_case_texts_and_tied_segmentations_round_trip(spark, processor):
    texts = [
        *EDGE_CASE_TEXTS,
        "the " * 3_000,
        "a" * 20_000,
        " " * 500,
        generate_text(60_000, 0),
    ]
    encoded_df = encode(document_frame(spark, enumerate(texts)), n_best=5)
    results = collect_by_doc_id(decode(encoded_df))
    assert [results[doc_id].decoded for doc_id in range(len(texts))] == texts
    assert [
        processor.decode(results[doc_id].ids) for doc_id in range(1, len(texts))
    ] == texts[1:]
    assert (results[0].ids, results[0].score, results[1].ids, results[1].score) == (
        None,
        None,
        [],
        0,
    )

    alternatives_df = encoded_df.withColumn("edits", F.explode("alternatives.edits"))
    rows = decode(
        alternatives_df.withColumn("ids", apply_edits(F.col("ids"), F.col("edits")))
    ).collect()
    assert all(
        row.decoded == row.text and row.ids != results[row.doc_id].ids for row in rows
    )
    assert (
        len({tuple(row.ids) for row in rows if row.doc_id >= len(EDGE_CASE_TEXTS)})
        == 4 * 4
    )


def test_unknown_ids_and_invalid_utf8_decode_to_placeholders(spark, processor):
    word_id = processor.piece_to_id("▁the")
    lead_byte_id = processor.piece_to_id("<0xE2>")
    encoded_df = spark.createDataFrame(
        [([1, word_id, None, 10**6, lead_byte_id, 2],)], "ids array<int>"
    )
    assert decode(encoded_df).first().decoded == "the \u2047  \u2047 \ufffd"


def test_encodings_on_documents_table(spark, medium_dir, processor, vocabulary):
    results = collect_by_doc_id(queries.piece_encodings(spark, medium_dir))
    for doc_id, text in read_rows(medium_dir, "documents", "doc_id", "text"):
        row = results[doc_id]
        assert (
            row.round_trip
            and processor.decode(row.ids) == text
            and row.n_tokens == len(row.ids)
        )
        assert row.score == pytest.approx(vocabulary.scores[row.ids].sum())
        assert row.score >= vocabulary.scores[processor.encode(text)].sum() - 1e-6
