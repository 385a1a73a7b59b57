import math

import numpy as np
import pyarrow as pa
import pytest

from quayside.llm import dimension_scan
from quayside.llm.dimension_scan import Rotation, Segment
from quayside.llm.neighbours import VectorIndex


def table(spark, rows):
    ids, embeddings = zip(*rows) if rows else ((), ())
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(embeddings, pa.list_(pa.float32())),
    }
    conflicting_columns = (
        f"'x' AS {name}"
        for name in ("list", "segment", "floor", "score", "rank", "query_id")
    )
    return (
        spark.createDataFrame(pa.table(columns))
        .coalesce(3)
        .selectExpr("*", *conflicting_columns)
    )


def test_scan_prunes_most_candidates_and_keeps_nearest_neighbours(monkeypatch):
    rng = np.random.default_rng(0)
    rotation = Rotation(96, 0)
    original_survivors = dimension_scan._survivors
    counts = []
    vectors = rng.standard_normal((4000, 96))
    queries = rng.standard_normal((50, 96))

    def survivors_spy(*args):
        counts.append(len((pairs := original_survivors(*args))[0]))
        return pairs

    monkeypatch.setattr(dimension_scan, "_survivors", survivors_spy)
    segment = Segment.of(np.arange(4000), vectors, rotation)
    actual = segment.scan(
        np.full(50, -1), queries, np.full(50, -np.inf), 10, rotation, deviations=2.5
    )
    ground_truth = np.argsort(-queries @ vectors.T)[:, :10]
    assert (
        np.mean(
            [
                vec_id in ground_truth[query]
                for query, vec_id in zip(actual.queries, actual.vec_ids)
            ]
        )
        > 0.97
    )
    assert len(actual.queries) == 500 and sum(counts) < 0.05 * 50 * 4000


def test_recall_with_varying_norms_and_duplicate_vectors(distributed):
    rng = np.random.default_rng(1)
    vectors = (rng.standard_normal((1500, 24)) * rng.uniform(0.5, 2, (1500, 1))).astype(
        np.float32
    )
    vectors[::3] = vectors[0] * 3
    embeddings = table(distributed, list(enumerate(vectors)))
    index = VectorIndex(embeddings, max_sample=600, tile=40)
    queries = embeddings.where("vec_id % 10 = 0")
    result = index.search(queries, 8, trial_queries=100)
    actual = result.toPandas().sort_values(["query_id", "rank"])

    exact_scores = np.array(
        [
            (vectors[query].astype(float) * vectors).sum(1)
            for query in range(0, 1500, 10)
        ]
    )
    exact_scores[np.arange(150), np.arange(0, 1500, 10)] = -np.inf
    ground_truth = np.argsort(-exact_scores, axis=1, kind="stable")[:, :8]
    ids = actual["vec_id"].to_numpy().reshape(150, 8)
    assert list(actual["rank"]) == list(range(1, 9)) * 150
    assert actual["score"].to_numpy().reshape(150, 8) == pytest.approx(
        np.take_along_axis(exact_scores, ids, 1), rel=1e-12
    )
    recall = np.mean(
        [
            np.isin(retrieved_ids, true_ids)
            for retrieved_ids, true_ids in zip(ids, ground_truth)
        ]
    )
    assert recall >= 0.9 and index.measured_recall(queries, result, 8) == pytest.approx(
        recall, abs=0.01
    )
    assert list(ids[0]) == list(range(3, 27, 3))


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(session):
    invalid_rows = [
        (4, None),
        (5, []),
        (6, [0, -0.0]),
        (7, [1, None]),
        (8, [1, math.nan]),
        (9, [-math.inf, 1]),
    ]
    embeddings = table(
        session,
        [
            (1, [1, 2]),
            (2, [-1, 0]),
            (2, [-1, -5]),
            (3, [-1]),
            (3, [-1]),
            (None, [9]),
            *invalid_rows,
        ],
    )
    actual = sorted(map(tuple, VectorIndex(embeddings).search(embeddings, 5).collect()))
    assert actual == [
        (1, 1, 2, -1),
        (1, 2, 3, -1),
        (2, 1, 3, 1),
        (2, 2, 1, -1),
        (3, 1, 2, 1),
        (3, 2, 1, -1),
    ]


def test_empty_table(session):
    empty_df = table(session, [])
    assert VectorIndex(empty_df).search(empty_df, 3).collect() == []
