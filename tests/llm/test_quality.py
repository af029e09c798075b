"""Tests for the quality classifier on held-out rows and with sparse or empty training data."""

import pytest

from tallyhouse.llm.quality import TrainingSettings, score_documents, train_classifier
from tallyhouse.sources.tables import create_local_df
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
)
from tests.support import collect_sorted_rows

# Synthetic corruptions that produce low-quality text.
TEXT_CORRUPTIONS = [
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " | "),
    lambda text: " ".join(word for word in text.split()[:5] for _ in range(20)),
    lambda text: f"buy cheap pills now {text} click here to win",
]


def create_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id long, label int")


def test_model_trained_on_capped_sample_classifies_held_out_documents(spark):
    texts = [generate_text(seed, 40 + seed % 200) for seed in range(600)]
    texts = [
        TEXT_CORRUPTIONS[i % 4](text) if i % 5 == 0 else text
        for i, text in enumerate(texts)
    ]
    docs_df = create_documents_df(spark, enumerate(texts))
    labels_df = create_labels_df(spark, [(i, int(i % 5 > 0)) for i in range(400)])
    model = train_classifier(docs_df, labels_df, TrainingSettings(max_examples=300))
    scores = collect_sorted_rows(
        score_documents(docs_df.filter("doc_id >= 400"), model)
    )
    assert sum((score >= 0.7) == (doc_id % 5 > 0) for doc_id, score in scores) >= 196

    suffix_docs_df = create_documents_df(
        spark, enumerate([LONG_TEXT, f"{LONG_TEXT} {texts[0]}"])
    )
    (_, clean_score), (_, corrupt_suffix_score) = collect_sorted_rows(
        score_documents(suffix_docs_df, model)
    )
    assert corrupt_suffix_score < clean_score


def test_scores_every_row_with_edge_case_documents_and_labels(spark):
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS)
    labels = [
        (-1, 0),
        (0, 0),
        (2, 0),
        (2, 1),
        (3, 1),
        (5, 1),
        (4, None),
        (1, 7),
        (None, 1),
        (9, 0),
    ]
    scores = collect_sorted_rows(
        score_documents(
            docs_df, train_classifier(docs_df, create_labels_df(spark, labels))
        )
    )
    assert len(scores) == len(EDGE_CASE_ROWS)
    assert all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[-1] == dict(scores)[0] == dict(scores)[1]
    assert dict(scores)[-(2**63)] == dict(scores)[2**63 - 1]


@pytest.mark.parametrize(("known", "expected"), [([], 0.5), ([(2, 1), (5, 1)], 0.75)])
def test_scores_are_constant_when_a_class_is_missing(spark, known, expected):
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS)
    scores = collect_sorted_rows(
        score_documents(
            docs_df, train_classifier(docs_df, create_labels_df(spark, known))
        ),
        "score",
    )
    assert scores == [(pytest.approx(expected),)] * len(EDGE_CASE_ROWS)


def test_empty_input_returns_no_rows(spark):
    docs_df = create_documents_df(spark, [])
    assert (
        collect_sorted_rows(
            score_documents(
                docs_df, train_classifier(docs_df, create_labels_df(spark, [(1, 1)]))
            )
        )
        == []
    )
