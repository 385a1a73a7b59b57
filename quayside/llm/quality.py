"""A document quality classifier trained by co-training.

One logistic regression uses a document's content and another uses its page metadata. In each round, both score all
unlabelled documents, and each model's confident predictions become pseudo-labels for the other. Their calibrated
predictions are then combined into a single probability.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.sql import quote_identifier, literal
from quayside.llm.documents import VALID_TEXT, bounded_sample, sample_labels
from quayside.llm.quality_views import NUM_FEATURES, extract_view_features
from quayside.llm.sparse import SPARSE_TYPE, LogisticModel, SparseRows
from quayside.llm.tasks import Batches, map_batches, prepare_tasks, rebatch_by_size
from quayside.session import ScratchFolder, run_concurrently

# Maps each view to the view that supplies its pseudo-labels.
_TEACHER_VIEWS = {"content": "page", "page": "content"}
_REGULARIZATION = {"content": 0.1, "page": 1.0}
_FEATURE_SCHEMA = f"key bigint, calibrates boolean, label int, content {SPARSE_TYPE}, page {SPARSE_TYPE}"
_PREDICTION_SCHEMA = "key bigint, content double, page double"


@dataclass
class QualityModel:
    """Calibrated per-view classifiers, the model that combines them, and the pseudo-label count for each view."""

    metadata: Sequence[str]
    classifiers: dict[str, LogisticModel]
    combination: LogisticModel
    pseudo_labels: dict[str, int]

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `score` (the probability of good quality), `content_score` and `page_score` for each row.

        Scores do not depend on ids, so duplicates and rows with a null id are scored like any other. Null metadata
        is treated as a separate category. Empty or whitespace-only text gets a `score` of 0.
        """
        return docs.select("doc_id", self._scores(docs).alias("scores")).select(
            "doc_id", "scores.*"
        )

    def keep(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Return the rows that score at least `min_score`, unchanged and without a shuffle."""
        return docs.filter(self._scores(docs)["score"] >= min_score)

    def _scores(self, docs: DataFrame) -> Column:
        def score_texts(texts: pa.Array, metadata_hashes: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    *map(
                        self._score_slab,
                        rebatch_by_size(
                            [pa.record_batch({"text": texts, "tags": metadata_hashes})]
                        ),
                    )
                ]
            )

        prepare_tasks(docs.sparkSession)
        score_udf = F.arrow_udf(
            score_texts, "score double, content_score double, page_score double"
        )
        return score_udf(F.expr(VALID_TEXT), F.expr(_hash_metadata(self.metadata)))

    def _score_slab(self, batch: pa.RecordBatch) -> pa.Array:
        features = extract_view_features(batch["text"], batch["tags"])
        logits = [
            classifier.log_odds(features[view])
            for view, classifier in self.classifiers.items()
        ]
        combined = self.combination.probability(SparseRows.of_columns(*logits)) * (
            features["content"].sizes > 0
        )
        view_scores = {
            f"{view}_score": classifier.probability(features[view])
            for view, classifier in self.classifiers.items()
        }
        return pa.record_batch({"score": combined} | view_scores).to_struct_array()


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    metadata: Sequence[str] = ("source", "lang"),
    max_labelled: int = 8_000,
    rounds: int = 2,
    per_round: int = 1_000,
    confidence: float = 0.95,
) -> QualityModel:
    """Co-train on `docs` (`doc_id`, `text` and the `metadata` columns) and `labels` (`doc_id`, `quality`).

    Training starts from a sample of at most `max_labelled` labelled documents, a quarter of which is held out for
    calibration. In each of the `rounds`, a view receives up to `per_round` pseudo-labelled documents that the other
    view predicts with a probability of at least `confidence`, stratified to match the labelled class balance. Only
    these rows are collected to the driver.

    Null labels are ignored. If the labels contain one class, all texts are predicted as that class. With no labels,
    all texts score 0.5.
    """
    texts = docs.selectExpr(
        "doc_id", f"{VALID_TEXT} AS text", f"{_hash_metadata(metadata)} AS tags"
    )
    texts = texts.join(
        F.broadcast(sample_labels(labels, "quality", max_labelled)), "doc_id", "left"
    ).selectExpr(
        "xxhash64(doc_id, text, tags) AS key",
        "pmod(xxhash64(text), 4) = 0 AS calibrates",
        "label",
        "text",
        "tags",
    )
    with ScratchFolder(docs.sparkSession) as scratch:
        features = scratch.table(map_batches(texts, _FEATURE_SCHEMA, _featurize))
        labelled = (
            bounded_sample(features.filter("label IS NOT NULL"), max_labelled, "key")
            .toArrow()
            .sort_by("key")
        )
        seed_set, held_out = _train_calibration_split(labelled)
        positive_quota = round(per_round * (pc.mean(seed_set["label"]).as_py() or 0))
        train_sets = {
            view: seed_set.select(["key", "label", view]) for view in _TEACHER_VIEWS
        }
        classifiers = _fit_classifiers(train_sets, held_out)
        for _ in range(rounds):
            unlabelled = features.filter("label IS NULL").select("key", *_TEACHER_VIEWS)
            predictions = scratch.table(
                map_batches(
                    unlabelled, _PREDICTION_SCHEMA, _predict, classifiers
                ).distinct()
            )
            pseudo_labels = _select_pseudo_labels(
                predictions,
                train_sets,
                {1: positive_quota, 0: per_round - positive_quota},
                confidence,
            )
            pseudo_labelled = (
                features.drop("label")
                .join(F.broadcast(pseudo_labels), "key")
                .dropDuplicates(["key", "pupil"])
                .toArrow()
            )
            for view, train_set in train_sets.items():
                new_rows = (
                    pseudo_labelled.filter(pc.field("pupil") == view)
                    .select(train_set.column_names)
                    .sort_by("key")
                )
                train_sets[view] = pa.concat_tables(
                    [train_set, new_rows.cast(train_set.schema)]
                )
            classifiers = _fit_classifiers(train_sets, held_out)
    logits = [
        classifier.log_odds(SparseRows.from_arrow(held_out[view]))
        for view, classifier in classifiers.items()
    ]
    combination = LogisticModel.calibration(held_out["label"].to_numpy(), *logits)
    return QualityModel(
        metadata,
        classifiers,
        combination,
        {view: len(train_sets[view]) - len(seed_set) for view in train_sets},
    )


def _hash_metadata(metadata: Sequence[str]) -> str:
    hashes = ", ".join(
        f"xxhash64({literal(name)}, {quote_identifier(name)})" for name in metadata
    )
    return f"CAST(array({hashes}) AS ARRAY<BIGINT>)"


def _train_calibration_split(labelled: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Split rows into training and calibration sets. If either set would lack a class, use all rows for both."""
    splits = labelled.filter(~pc.field("calibrates")), labelled.filter(
        pc.field("calibrates")
    )
    return (
        splits
        if all(len(split["label"].unique()) == 2 for split in splits)
        else (labelled, labelled)
    )


def _fit_classifiers(
    train_sets: dict[str, pa.Table], held_out: pa.Table
) -> dict[str, LogisticModel]:
    classifiers = {}
    for view, rows in train_sets.items():
        model = LogisticModel.fit(
            SparseRows.from_arrow(rows[view]),
            rows["label"].to_numpy(),
            NUM_FEATURES,
            _REGULARIZATION[view],
        )
        classifiers[view] = model.calibrated(
            SparseRows.from_arrow(held_out[view]), held_out["label"].to_numpy()
        )
    return classifiers


def _select_pseudo_labels(
    predictions: DataFrame,
    train_sets: dict[str, pa.Table],
    quotas: dict[int, int],
    confidence: float,
) -> DataFrame:
    """Select the next pseudo-labels for each view, as `key`, `pupil` (the student view) and `label`.

    Samples uniformly from the teacher's confident predictions, because the most confident are the least informative.
    """
    sampling_jobs = []
    for student, teacher in _TEACHER_VIEWS.items():
        train_keys = predictions.sparkSession.createDataFrame(
            train_sets[student].select(["key"]), "key bigint"
        )
        unseen = predictions.join(F.broadcast(train_keys), "key", "left_anti")
        for label, quota in quotas.items():
            confident = unseen.filter(f"abs({teacher} - {label}) <= {1 - confidence}D")
            candidates = confident.selectExpr(
                "key", f"{literal(student)} AS pupil", f"{label} AS label"
            )
            sampling_jobs.append(partial(bounded_sample, candidates, quota, "key"))
    return reduce(
        DataFrame.union, run_concurrently(predictions.sparkSession, sampling_jobs)
    )


def _featurize(batches: Batches) -> Batches:
    for batch in rebatch_by_size(batches):
        features = {
            view: rows.to_arrow()
            for view, rows in extract_view_features(
                batch["text"], batch["tags"]
            ).items()
        }
        yield pa.record_batch(
            {name: batch[name] for name in ("key", "calibrates", "label")} | features
        )


def _predict(batches: Batches, classifiers: dict[str, LogisticModel]) -> Batches:
    for batch in batches:
        predictions = {
            view: model.probability(SparseRows.from_arrow(batch[view]))
            for view, model in classifiers.items()
        }
        yield pa.record_batch({"key": batch["key"]} | predictions)
