"""Tests for the quality classifier: published FTRL update rules, held-out labels and edge cases."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from spendtrail.llm.quality import FtrlConfig, hash_ngrams, train_quality_model
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    table,
    with_conflicting_columns,
)
from tests.support import values

LABELS_SCHEMA = "doc_id long, label int"
# Synthetic corruptions used to generate low-quality examples.
TEXT_CORRUPTIONS = [
    lambda words: " | ".join(words),
    lambda words: " ".join(f"{word.upper()}!!" for word in words),
    lambda words: " ".join(word for word in words[:3] for _ in range(20)),
]


def _generate_labelled_texts(seed, count):
    rng = random.Random(seed)
    texts = [generate_prose(rng, rng.randint(10, 120)) for _ in range(count)]
    return [
        (t, 1) if n % 4 else (rng.choice(TEXT_CORRUPTIONS)(t.split()), 0)
        for n, t in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = zip(*_generate_labelled_texts(1, 200))
    edge_case_labels = [(None, 1), (1, None), (2, 7), (3, 1), (200, 1), (9999, 0)]
    docs = with_conflicting_columns(
        documents(spark, [*texts, None]), "label turn shard"
    )
    all_labels = table(spark, LABELS_SCHEMA, [*enumerate(labels), *edge_case_labels])
    return train_quality_model(docs.union(docs), all_labels, max_examples=150)


def test_ftrl_updates_match_scalar_reference():
    ftrl = FtrlConfig(bits=2, alpha=0.5, beta=1, l1=0.2, l2=0.1, epochs=2)
    examples = [([0, 4], [0.5, 1], 1), ([1, 2, 4], [2, 0.1, 1], 0), ([0, 1], [1, 1], 1)]
    z, n = [0.0] * 5, [0.0] * 5

    def compute_weight(i):
        thresholded = 0 if abs(z[i]) <= 0.2 else z[i] - math.copysign(0.2, z[i])
        return -thresholded / ((1 + math.sqrt(n[i])) / 0.5 + 0.1)

    for indices, xs, label in examples * 2:
        probability = 1 / (
            1 + math.exp(-sum(compute_weight(i) * x for i, x in zip(indices, xs)))
        )
        for i, g in zip(indices, ((probability - label) * x for x in xs)):
            z[i] += g - (
                math.sqrt(n[i] + g * g) - math.sqrt(n[i])
            ) / 0.5 * compute_weight(i)
            n[i] += g * g
    fitted_weights = ftrl.weights(
        *ftrl.follow([(np.array(idx), np.array(x), y) for idx, x, y in examples])
    )
    assert fitted_weights == pytest.approx([compute_weight(i) for i in range(5)])
    assert fitted_weights[2] == 0


def test_features_are_independent_of_other_texts_in_batch():
    batch_hashes, offsets = hash_ngrams(pa.array(EDGE_CASE_TEXTS), 18)
    for text, start, end in zip(EDGE_CASE_TEXTS, offsets, offsets[1:]):
        text_hashes, _ = hash_ngrams(pa.array([text], pa.string()), 18)
        assert np.array_equal(batch_hashes[start:end], text_hashes)


def test_classifies_held_out_texts_correctly(spark, model):
    texts, labels = zip(*_generate_labelled_texts(2, 200))
    scores = values(model.score(documents(spark, texts)).sort("doc_id"), "score")
    assert [int(score >= 0.5) for score in scores] == list(labels)


def test_score_uses_full_text(model):
    clean_text = generate_prose(random.Random(3), 2_000)
    corrupted_text = f"{clean_text} {TEXT_CORRUPTIONS[1](clean_text.split() * 20)}"
    clean_score, corrupted_score = model.probabilities(
        pa.array([clean_text, corrupted_text])
    )
    assert clean_score > 0.5 > corrupted_score


def test_scores_edge_case_and_duplicate_rows(spark, model):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS), "score")
    scores = values(model.score(docs.union(docs)).sort("doc_id"), "score")
    assert len(scores) == 2 * len(EDGE_CASE_TEXTS) and all(
        0 <= score <= 1 for score in scores
    )
    assert scores[:6] == pytest.approx([1 / (1 + math.exp(-model.weights[-1]))] * 6)
    accepted_docs = model.accepted(docs)
    assert accepted_docs.columns == docs.columns and set(
        values(accepted_docs, "score")
    ) == {"theirs"}


def test_score_is_one_half_without_training_examples(spark):
    model = train_quality_model(
        documents(spark, []), table(spark, LABELS_SCHEMA, [(1, 0)])
    )
    assert values(model.score(documents(spark, ["any text"])), "score") == [0.5]
    assert model.accepted(documents(spark, ["a tie stays"])).count() == 1
    assert model.score(documents(spark, [])).isEmpty()
