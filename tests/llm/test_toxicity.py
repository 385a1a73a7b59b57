"""Tests for toxicity scoring. The insults in the test documents are synthetic."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from quayside.llm.block_max import BlockMaxIndex
from quayside.llm.sparse import SparseRows
from quayside.llm.toxicity import score_toxicity, count_terms, tf_idf
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_doc,
    make_docs_df,
    collect_dicts,
    generate_text,
)

INSULTS = ("blorg", "grunt", "pfuiek")
BURIED, INFLECTED = 9100, 9101


def is_toxic(doc_id: int) -> bool:
    return doc_id % 5 == 0


def make_text(n: int) -> str:
    return generate_text(n) + (
        f" {INSULTS[n % 3]}!" * (1 + n % 4) + f" {INSULTS[n % 7 % 3]}"
        if is_toxic(n)
        else ""
    )


ROWS = [
    *(make_doc(n, make_text(n)) for n in range(600)),
    *EDGE_CASE_ROWS,
    make_doc(BURIED, generate_text(BURIED, 50_000) + " BLORG, grunt"),
    make_doc(INFLECTED, "Such pfuiekish grunting."),
]


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def scored(distributed) -> list[dict]:
    labels = [
        *((n, int(is_toxic(n))) for n in range(400)),
        (0, 0),
        (9002, 0),
        (9003, None),
        (None, 1),
        (77777, 1),
    ]
    return collect_dicts(
        score_toxicity(
            make_docs_df(distributed, ROWS),
            make_labels_df(distributed, labels),
            max_examples=350,
        )
    )


def test_block_max_search_matches_brute_force():
    rng = np.random.default_rng(1)

    def generate_vectors(count: int) -> tuple[SparseRows, np.ndarray]:
        terms = np.minimum(rng.zipf(1.4, 3 * count), 40) - 1
        sparse = tf_idf(
            SparseRows.counting(rng.integers(count, size=3 * count), terms, count),
            np.arange(1.0, 41),
        )
        dense = np.zeros((count, 40))
        dense[sparse.rows, sparse.features] = sparse.amounts
        return sparse, dense

    (examples, dense_examples), (queries, dense_queries) = generate_vectors(
        700
    ), generate_vectors(300)
    nearest, similarities = BlockMaxIndex(examples, 40).nearest(queries, 7)
    cosines = sum(
        np.outer(dense_queries[:, term], dense_examples[:, term]) for term in range(40)
    )
    expected = np.argsort(-cosines, axis=1, kind="stable")[:, :7]
    assert np.array_equal(similarities, np.take_along_axis(cosines, expected, 1))
    assert np.array_equal(nearest, np.where(similarities > 0, expected, -1))


def test_count_terms_includes_words_and_stems():
    vocabulary, counts = count_terms(pa.array(["", "“Über-übermut”, ÜBER"]))
    actual = dict(zip(vocabulary.take(counts.features).to_pylist(), counts.amounts))
    assert actual == {
        "über": 2,
        "übermut": 1,
        "übe-": 3,
        "über-": 2,
        "überm-": 1,
    } and list(counts.sizes) == [0, 5]


def test_unlabelled_documents_are_classified_correctly(scored):
    scores = {row["doc_id"]: row["score"] for row in scored}
    assert [n for n in range(400, 600) if (scores[n] >= 0.7) != is_toxic(n)] == []
    assert scores[BURIED] >= 0.7 and scores[INFLECTED] >= 0.7


def test_evidence_cosine_similarity_uses_corpus_wide_tf_idf(scored):
    vocabulary = sorted({term for row in scored for term in row["terms"]})
    doc_freqs = Counter(term for row in scored for term in row["terms"])

    def vectorize(doc_id: int) -> np.ndarray:
        _, counts = count_terms(pa.array([make_text(doc_id)]), pa.array(vocabulary))
        weights = np.zeros(len(vocabulary))
        for term, term_freq in zip(counts.features, counts.amounts):
            weights[term] = (1 + math.log(term_freq)) * (
                1 + math.log((1 + len(ROWS)) / (1 + doc_freqs[vocabulary[term]]))
            )
        return weights / np.linalg.norm(weights)

    for row in (row for row in scored if row["doc_id"] in (400, 405, 410)):
        cosines = [
            vectorize(row["doc_id"]) @ vectorize(example["doc_id"])
            for example in row["evidence"]
        ]
        assert [example["similarity"] for example in row["evidence"]] == pytest.approx(
            sorted(cosines, reverse=True)
        )
        assert len(cosines) == 10 and all(
            example["toxic"] and example["doc_id"] < 400 for example in row["evidence"]
        )


def test_edge_case_rows_are_scored_as_non_toxic(scored):
    assert Counter(row["doc_id"] for row in scored) == Counter(
        row["doc_id"] for row in ROWS
    )
    edge_case_ids = {row["doc_id"] for row in EDGE_CASE_ROWS}
    assert all(
        0 <= row["score"] < 0.1 and row["evidence"] == []
        for row in scored
        if row["doc_id"] in edge_case_ids
    )


def test_empty_labels_or_documents(session):
    assert [
        row.score
        for row in score_toxicity(
            make_docs_df(session, ROWS[:2]), make_labels_df(session, [])
        ).collect()
    ] == [0.5, 0.5]
    assert (
        score_toxicity(
            make_docs_df(session, []), make_labels_df(session, [(1, 1)])
        ).collect()
        == []
    )
