"""Tests for the quality classifier. The low-quality documents are synthetic."""

from collections import Counter

import numpy as np
import pytest

from quayside.llm.quality import train_quality_model
from quayside.llm.sparse import LogisticModel, SparseRows, sigmoid
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_doc,
    make_docs_df,
    collect_dicts,
    generate_text,
)


def is_high_quality(doc_id: int) -> bool:
    return doc_id % 3 > 0


def make_text(n: int) -> str:
    """Generate the text of document `n`, separating words with symbols if it is low quality.

    All labelled low-quality documents use "|", so those using "#" can only be detected by their layout.
    """
    return (
        generate_text(n)
        if is_high_quality(n)
        else generate_text(n).replace(" ", " | " if n < 150 else " # ")
    )


ROWS = [
    *(make_doc(n, make_text(n), source=f"site{n % 4}") for n in range(450)),
    *EDGE_CASE_ROWS,
]


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, quality int")


def train_model(spark, rounds: int):
    labels = make_labels_df(
        spark,
        [*((n, int(is_high_quality(n))) for n in range(150)), (200, None), (None, 0)],
    )
    return train_quality_model(
        make_docs_df(spark, ROWS),
        labels,
        max_labelled=140,
        rounds=rounds,
        per_round=90,
        confidence=0.8,
    )


@pytest.fixture(scope="module")
def model(distributed):
    return train_model(distributed, rounds=2)


def test_logistic_regression_recovers_true_coefficients():
    x, y = np.random.default_rng(0).standard_normal((2, 500))
    fitted = LogisticModel.fit(
        SparseRows.of_columns(x, y), sigmoid(2 * x - y + 0.5), width=2, penalty=0
    )
    assert [*fitted.weights, fitted.bias] == pytest.approx([2, -1, 0.5], abs=0.05)


def test_unlabelled_documents_are_classified_correctly(model, distributed):
    scores = {
        row["doc_id"]: row["score"]
        for row in collect_dicts(model.score(make_docs_df(distributed, ROWS)))
    }
    assert [
        n for n in range(150, 450) if (scores[n] >= 0.5) != is_high_quality(n)
    ] == []


def test_co_training_lets_content_view_detect_unlabelled_low_quality_pattern(
    model, session
):
    unseen_docs = make_docs_df(
        session, [make_doc(n, make_text(n)) for n in range(600, 630, 3)]
    )
    baseline_scores, co_trained_scores = (
        [row.content_score for row in classifier.score(unseen_docs).collect()]
        for classifier in (train_model(session, 0), model)
    )
    assert max(co_trained_scores) < 0.2 < min(baseline_scores)
    assert model.pseudo_labels["content"] == 180 and model.pseudo_labels["page"] > 0


def test_scores_all_edge_case_rows_and_drops_blank_documents(model, session):
    docs = make_docs_df(session, EDGE_CASE_ROWS)
    scored_rows = collect_dicts(model.score(docs))
    filtered_df = model.keep(docs)
    assert Counter(row["doc_id"] for row in scored_rows) == Counter(
        row["doc_id"] for row in EDGE_CASE_ROWS
    )
    assert {row["doc_id"] for row in scored_rows if row["score"] == 0} == {
        9001,
        9002,
        9003,
    }
    assert filtered_df.columns == docs.columns
    assert collect_dicts(filtered_df) == [
        row
        for row, scored_row in zip(collect_dicts(docs), scored_rows)
        if scored_row["score"] >= 0.5
    ]


@pytest.mark.parametrize(
    ("known", "low", "high"),
    [([], 0.5, 0.5), ([(1, 1), (2, 1)], 0.6, 1), ([(0, 0)], 0, 0.4)],
)
def test_handles_single_class_or_empty_labels(session, known, low, high):
    docs = make_docs_df(session, ROWS[:9])
    model = train_quality_model(docs, make_labels_df(session, known), rounds=0)
    assert all(low <= row.score <= high for row in model.score(docs).collect())
