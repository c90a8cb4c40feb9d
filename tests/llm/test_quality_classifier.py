import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from coterie.llm import queries
from coterie.llm.attention import GatedAttention
from coterie.llm.quality_classifier import (
    fit_quality_model,
    passage_features,
    score_quality,
)
from tests.helpers import frame, read_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    document_frame,
    generate_text,
    generate_words,
    split,
)


def generate_corrupted_text(num_passages, corrupted_index, seed):
    """Generate synthetic text in which one 20-word passage is deliberately corrupted."""
    words = generate_words(20 * num_passages, seed)
    corrupted_span = slice(20 * corrupted_index, 20 * corrupted_index + 20)
    words[corrupted_span] = [f"{word.upper()}$$" for word in words[corrupted_span]]
    return " ".join(words)


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (
            n,
            (
                generate_text(160, n)
                if n % 2
                else generate_corrupted_text(8, n // 2 % 8, n)
            ),
        )
        for n in range(160)
    ]
    labels = [(n, n % 2) for n in range(160)] + [(None, 1), (3, None), (999, 0), (5, 1)]
    return document_frame(spark, rows), frame(spark, labels, "doc_id", "label")


@pytest.fixture(scope="module")
def model(training):
    return fit_quality_model(*training, passage_words=20)


def reference_features(words, passage_words):
    def sqrt_histogram(bin_indices, num_bins):
        counts = Counter(bin_indices)
        return [
            math.sqrt(counts[bin_index] / max(1, counts.total()))
            for bin_index in range(num_bins)
        ]

    encoded_words = [word.encode() for word in words]
    trigrams = list(zip(words, words[1:], words[2:]))
    return [
        *sqrt_histogram(
            (
                byte if byte < 128 else 120 + byte // 16
                for byte in b"".join(encoded_words)
            ),
            136,
        ),
        *sqrt_histogram(
            (xxhash.xxh3_64_intdigest(word) % 128 for word in encoded_words), 128
        ),
        *sqrt_histogram((min(len(word), 16) - 1 for word in encoded_words), 16),
        *((1 + len(set(ngrams))) / (1 + len(ngrams)) for ngrams in (words, trigrams)),
        math.sqrt(len(words) / passage_words),
    ]


def reference_score_and_attention(model, text):
    """Compute the score and attention weights of one text with plain Python loops."""

    def dot(values, weights):
        return sum(
            value * weight for value, weight in zip(values, weights, strict=True)
        )

    def sigmoid(value):
        return 1 / (1 + math.exp(-value))

    network, words = model.network, split(text)
    passages = [[] for _ in range(max(1, math.ceil(len(words) / model.passage_words)))]
    for position, word in enumerate(words):
        passages[position * len(passages) // len(words)].append(word)
    passage_logits, unnormalized_attention = [], []
    for passage in passages:
        features = reference_features(passage, model.passage_words)
        embedding = [
            math.tanh(dot(features, w) + b)
            for w, b in zip(network.encoder.T, network.encoder_bias)
        ]
        weight_pairs = zip(network.content.T, network.gate.T)
        gated = [
            math.tanh(dot(embedding, content)) * sigmoid(dot(embedding, gate))
            for content, gate in weight_pairs
        ]
        unnormalized_attention.append(math.exp(dot(gated, network.attention)))
        passage_logits.append(dot(embedding, network.output))
    attention = [
        weight / sum(unnormalized_attention) for weight in unnormalized_attention
    ]
    return sigmoid(dot(passage_logits, attention) + network.output_bias[0]), attention


def test_scores_and_attention_match_reference_implementation(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c " * 15,
        generate_text(20, 0),
        generate_text(21, 0),
        generate_corrupted_text(9, 4, 1),
        generate_text(999, 2),
    ]
    for row in score_quality(document_frame(spark, enumerate(texts)), model).collect():
        score, attention = reference_score_and_attention(model, row.text)
        assert (row.score, row.attention) == (
            pytest.approx(score),
            pytest.approx(attention),
        )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    shapes = [weights.shape for weights in GatedAttention.untrained(5, 3, rng)]
    network = GatedAttention(*(rng.normal(size=shape) for shape in shapes))
    features = rng.normal(size=(7, 5))
    passage_counts = np.array([1, 4, 2])
    labels = np.array([1, 0, 1])

    def compute_loss():
        score = network.forward(features, passage_counts).score
        return -np.log(np.where(labels, score, 1 - score)).mean()

    for weights, gradients in zip(
        network, network.gradient(features, passage_counts, labels)
    ):
        for index in np.ndindex(weights.shape):
            baseline_loss = compute_loss()
            weights[index] += 1e-7
            assert (compute_loss() - baseline_loss) / 1e-7 == pytest.approx(
                gradients[index], abs=1e-5
            )
            weights[index] -= 1e-7


def test_attention_locates_corrupted_passage_even_at_end_of_long_text(spark, model):
    rows = [
        (0, generate_corrupted_text(8, 2, 500)),
        (1, generate_corrupted_text(40, 39, 501)),
        (2, generate_text(800, 502)),
    ]
    results = collect_by_doc_id(score_quality(document_frame(spark, rows), model))
    assert results[0].score < 0.3 and results[1].score < 0.3 and results[2].score > 0.7
    assert [np.argmax(results[doc_id].attention) for doc_id in (0, 1)] == [2, 39]
    assert sum(results[1].attention) == pytest.approx(1)


def test_edge_case_texts_get_valid_scores(spark, model):
    results = collect_by_doc_id(
        score_quality(document_frame(spark, enumerate(EDGE_CASE_TEXTS)), model)
    )
    assert all(0 <= row.score <= 1 and row.attention == [1] for row in results.values())
    assert results[0].score == pytest.approx(results[1].score)


def test_features_do_not_depend_on_other_texts_in_batch():
    texts = [generate_text(250, 0), *EDGE_CASE_TEXTS, generate_text(7, 1)]
    batch_features, passage_counts = passage_features(pa.array(texts), 100)
    per_text_features = [
        passage_features(pa.array([text], pa.string()), 100)[0] for text in texts
    ]
    assert passage_counts.tolist() == [3] + [1] * 7
    assert np.array_equal(batch_features, np.vstack(per_text_features))


def test_training_on_bounded_sample_is_independent_of_partitioning(training):
    docs_df, labels_df = training
    limits = {"max_documents": 50, "max_bytes": 30_000, "steps": 20}
    baseline_model = fit_quality_model(docs_df, labels_df, **limits)
    repartitioned_model = fit_quality_model(
        docs_df.union(docs_df).repartition(7), labels_df, **limits
    )
    assert all(map(np.array_equal, baseline_model.network, repartitioned_model.network))


def test_model_trained_without_labels_always_scores_one_half(spark, training):
    model = fit_quality_model(training[0], frame(spark, [], "doc_id", "label"))
    assert {row.score for row in score_quality(training[0], model).collect()} == {0.5}


def test_held_out_accuracy(spark, medium_dir):
    results = collect_by_doc_id(queries.quality_scores(spark, medium_dir))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in results.items()
    )
    labels = read_rows(medium_dir, "labels", "doc_id", "quality")
    for label in (0, 1):
        labeled_ids = [doc_id for doc_id, quality in labels if quality == label]
        assert (
            np.mean(
                [
                    results[doc_id].predicted == label
                    for doc_id in labeled_ids
                    if results[doc_id].held_out
                ]
            )
            >= 0.8
        )
