"""Tests for the quality classifier. The low-quality text is synthetic."""

import pytest

from ratewood.llm import queries
from ratewood.llm.quality_classifier import co_train
from ratewood.workspace import create_local_df
from tests.llm.support import LABEL_SCHEMA, collect_by_id, documents, generate_text


def test_text_view_learns_unlabelled_noise_from_metadata_view(spark):
    def make_text(seed, kind):
        return generate_text(seed, 60).replace(
            " ", {"good": " ", "bars": "|| ", "stars": "** "}[kind]
        )

    kinds = ["good", "bars"] * 150 + ["good", "stars"] * 150
    sources = ["library" if kind == "good" else "farm" for kind in kinds]
    docs = documents(spark, list(map(make_text, range(600), kinds)), source=sources)
    labels = create_local_df(spark, [(i, 1 - i % 2) for i in range(300)], LABEL_SCHEMA)
    unseen_texts = [
        make_text(seed, kind) for seed, kind in enumerate(["good", "stars"] * 20, 1000)
    ]

    def count_rejected_star_docs(n_rounds):
        model, _ = co_train(docs, labels, n_rounds)
        assert all(
            bool(classifier.n_pseudo_labels) == bool(n_rounds)
            for classifier in model.classifiers
        )
        scores = collect_by_id(model.score(documents(spark, unseen_texts)))
        assert all(scores[i].content_score > 0.5 for i in range(0, 40, 2))
        return sum(scores[i].content_score < 0.1 for i in range(1, 40, 2))

    assert count_rejected_star_docs(0) < 10 and count_rejected_star_docs(2) == 20


def test_held_out_scores_are_accurate_and_calibrated(spark, corpus, corpus_labels):
    docs, labels = (
        queries.read(spark, corpus, name) for name in ("documents", "labels")
    )
    _, scores = co_train(docs, labels.filter("doc_id < 500"), max_labelled=180)
    scores = collect_by_id(scores)
    held_out = [
        (scores[doc_id], label)
        for doc_id, label in corpus_labels.items()
        if doc_id >= 500
    ]
    assert sum(row.kept == label for row, label in held_out) >= 0.96 * len(held_out)
    assert sum((row.score - label) ** 2 for row, label in held_out) <= 0.03 * len(
        held_out
    )


@pytest.mark.parametrize(
    ("labels", "kept"),
    [([], True), ([(0, 1), (0, 0), (None, 0), (1, None)], True), ([(0, 0)], False)],
)
def test_handles_missing_conflicting_and_single_class_labels(spark, labels, kept):
    docs = documents(spark, ["a b", None, ""], source=[None, "x", None])
    _, scores = co_train(docs, create_local_df(spark, labels, LABEL_SCHEMA), n_rounds=1)
    assert [(row.score == 0.5, row.kept) for row in scores.collect()] == [
        (kept, kept)
    ] * 3


def test_query_scores_every_document(spark, corpus, corpus_rows, corpus_labels):
    scores = collect_by_id(queries.quality_scores(spark, corpus))
    assert scores.keys() == corpus_rows.keys()
    n_correct = sum(
        scores[doc_id].kept == label for doc_id, label in corpus_labels.items()
    )
    assert n_correct >= 0.99 * len(corpus_labels)
