"""Tests for language identification. The languages built here are synthetic."""

import zlib

import numpy as np
import pytest

from ratewood.llm import queries
from ratewood.llm.byte_gru import PADDING, ByteGru
from ratewood.llm.language_id import fit_language_model
from tests.llm.support import collect_by_id, documents, generate_text


@pytest.fixture
def network():
    untrained = ByteGru.untrained(3, 2, np.random.default_rng(0))
    return ByteGru(*(weights.astype(np.float64) for weights in untrained))


def test_gradients_match_finite_differences(network):
    data = np.array([[1, 2, 3, 1, 0], [3, 3, 2, PADDING, PADDING]], np.uint8).T
    labels = np.array([1, 0])

    def loss():
        return -np.log(network.probabilities(data)[:, labels, [0, 1]])[
            data != PADDING
        ].mean()

    for weights, gradient in zip(network, network.gradients(data, labels)):
        for index in filter(lambda index: max(index) < 4, np.ndindex(weights.shape)):
            weights[index] += 1e-6
            loss_plus = loss()
            weights[index] -= 2e-6
            assert gradient[index] == pytest.approx(
                (loss_plus - loss()) / 2e-6, abs=1e-7
            )
            weights[index] += 1e-6


def test_prediction_is_bidirectional_and_ignores_padding(network):
    def middle_prob(*data):
        return network.probabilities(np.array(data, np.uint8)[:, None])[1, 0, 0]

    assert (
        middle_prob(9, 2, 3)
        != middle_prob(1, 2, 3)
        == middle_prob(1, 2, 3, PADDING)
        != middle_prob(1, 2, 9)
    )


def test_distinguishes_languages_by_letter_order(spark):
    def make_text(seed, n_words=30):
        return generate_text(seed, n_words, ["abc"] if seed % 2 else ["cba"])

    train_df = documents(
        spark, [*map(make_text, range(60))], lang=["down", "up"] * 29 + [None] * 2
    )
    model = fit_language_model(train_df, max_snippets=100, n_updates=40, batch_size=16)
    mostly_up = f"{make_text(100, 1000)} {make_text(101, 30_000)}"
    texts = [make_text(100), make_text(101).upper(), mostly_up, None, "", "12 + 3!"]
    predictions = collect_by_id(model.predict(documents(spark, texts, lang=["up"] * 6)))
    assert [predictions[i].lang_pred for i in range(6)] == [
        "down",
        "up",
        "up",
        "und",
        "und",
        "und",
    ]
    assert all(
        0.8 < predictions[i].score <= 1 and predictions[i + 3].score == 0
        for i in range(3)
    )


def test_query_is_accurate_on_held_out_documents(spark, corpus, corpus_rows):
    predictions = collect_by_id(queries.languages(spark, corpus))
    held_out = {
        doc_id for doc_id in corpus_rows if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    assert predictions.keys() == corpus_rows.keys()
    assert {doc_id for doc_id, row in predictions.items() if row.held_out} == held_out
    n_correct = sum(
        predictions[doc_id].lang_pred == corpus_rows[doc_id]["lang"]
        for doc_id in held_out
    )
    assert n_correct >= 0.98 * len(held_out)
