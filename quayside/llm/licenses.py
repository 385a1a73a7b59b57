"""Paragraph-level licence detection in Spark SQL.

A multinomial logistic regression on unigrams and bigrams classifies each paragraph as a licence family or `unknown`.
If the probability of `unknown` is below 0.5, the paragraph is matched against the predicted family's templates to
confirm the finding and identify the licence. The vocabulary comes from the templates, so the model has a fixed size,
and only the few corpus words that occur in a template are ever shuffled.
"""

from __future__ import annotations

import json
import random
import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.frames import aggregate, with_columns, filter_without_pushdown
from quayside.functions.sql import let, is_in
from quayside.llm.documents import bounded_sample, deduplicate_by_id
from quayside.llm.license_templates import (
    STOP_WORDS,
    GRANTS,
    Template,
    build_standard_templates,
)
from quayside.session import ScratchFolder

UNKNOWN = "unknown"

_EXAMPLES_PER_FAMILY = 250
_NUM_HARD_NEGATIVES = 2000
# Calibration search grid: softmax temperatures and shifts of the unknown class's logit.
_TEMPERATURES = [2 ** (step / 2) for step in range(-3, 4)]
_UNKNOWN_BIAS_SHIFTS = [step / 2 for step in range(-3, 4)]


@dataclass
class LicenseModel:
    """A licence classifier and its templates. `weights` is indexed by n-gram, then family; family 0 is `unknown`."""

    templates: Sequence[Template]
    families: list[str]
    weights: list[list[float]]
    intercepts: list[float]

    def scan(self, docs: DataFrame, min_template_match: float = 0.7) -> DataFrame:
        """Detect each document's licence from all of its paragraphs (lines).

        Returns `doc_id`, the `findings` in text order, and the `family`, `license` and `probability` of the best
        confirmed finding. Each finding has a zero-based `paragraph`, `family`, `probability`, the closest `license`,
        `template_match` (the fraction of that template's n-grams present), and `confirmed` (whether that fraction is
        at least `min_template_match`). The best finding is the closest match, with ties going to the earliest. If none
        is confirmed, as for an empty text, `family` is `unknown` and `license` and `probability` are null.

        Rows with a null id are dropped, and duplicate ids are resolved by keeping the longest text.
        """
        docs = deduplicate_by_id(docs.select("doc_id", "text"))
        vocabulary = _NgramVocabulary(self.templates)
        scored = self.with_probabilities(
            vocabulary.of_paragraphs(_explode_paragraphs(docs), "doc_id", "paragraph")
        )
        candidates = with_columns(
            filter_without_pushdown(scored, "probabilities[0] < 0.5"),
            named="slice(probabilities, 2, size(logits))",
        )
        candidates = with_columns(
            candidates,
            probability="array_max(named)",
            label="array_position(named, array_max(named))",
        )
        families = [
            {"family": family, "templates": vocabulary.described(family)}
            for family in self.families
        ]
        family_lookup = _typed_literal(
            families,
            f"array<struct<family: string, templates: {_NgramVocabulary.DESCRIBED}>>",
        )
        matches = candidates.select(
            "*", F.inline(F.array(family_lookup[F.col("label").cast("int")]))
        )
        finding_expr = (
            "struct(paragraph, family, probability, nearest.license AS license, nearest.share AS template_match, "
            f"nearest.share >= {min_template_match} AS confirmed)"
        )
        matches = with_columns(matches, nearest=_NgramVocabulary.NEAREST)
        findings = aggregate(
            matches, ["doc_id"], findings=f"sort_array(collect_list({finding_expr}))"
        )
        ranking_expr = "transform(filter(findings, f -> f.confirmed), f -> struct(f.template_match, -f.paragraph, f AS f))"
        return with_columns(
            docs.select("doc_id").join(findings, "doc_id", "left"),
            best=f"array_max({ranking_expr}).f",
        ).selectExpr(
            "doc_id",
            f"coalesce(best.family, '{UNKNOWN}') AS family",
            "best.license AS license",
            "best.probability AS probability",
            "coalesce(findings, array()) AS findings",
        )

    def with_probabilities(self, df: DataFrame) -> DataFrame:
        """Add per-family `logits` and `probabilities`, computed from the `features` column."""
        weights = _typed_literal(self.weights, "array<array<double>>")
        logits = F.aggregate(
            "features",
            _typed_literal(self.intercepts, "array<double>"),
            lambda acc, feature: F.zip_with(
                acc, weights[feature], lambda left, right: left + right
            ),
        )
        return with_columns(
            df.withColumn("logits", logits), probabilities=_softmax("logits")
        )


def train_license_model(
    docs: DataFrame,
    templates: Sequence[Template] | None = None,
    *,
    max_paragraphs: int = 4_000,
    seed: int = 0,
) -> LicenseModel:
    """Train the classifier on noisy copies of `templates`, which default to the standard templates.

    The unknown class is trained on hard negatives built from licence vocabulary, and on a sample of up to
    `max_paragraphs` paragraphs from `docs` that resemble no template. A quarter of all examples is held out to
    calibrate the temperature and the bias of the unknown class.
    """
    spark, templates = docs.sparkSession, templates or build_standard_templates()
    vocabulary = _NgramVocabulary(templates)
    families = [UNKNOWN, *sorted({template.family for template in templates})]
    synthetic = _table(
        spark,
        _generate_synthetic_examples(templates, families, seed),
        "example: bigint, label: int, text: string",
    )
    sampled_ids = bounded_sample(docs.select("doc_id"), max_paragraphs // 4, "doc_id")
    sampled = _explode_paragraphs(
        docs.join(F.broadcast(sampled_ids), "doc_id", "left_semi")
    )
    sampled = sampled.selectExpr(
        "xxhash64(text) AS example", "0 AS label", "text"
    ).distinct()
    sampled = sampled.orderBy("example").limit(max_paragraphs)
    with ScratchFolder(spark) as scratch:
        texts = scratch.table(
            with_columns(synthetic, sampled="false").unionByName(
                with_columns(sampled, sampled="true")
            )
        )
        examples = texts.join(
            vocabulary.of_paragraphs(texts, "example"), "example", "left"
        )
        examples = with_columns(
            examples,
            features="coalesce(features, array())",
            held_out="pmod(hash(example), 4) = 0",
        )
        examples = examples.withColumn(
            "templates",
            _typed_literal(vocabulary.described(), _NgramVocabulary.DESCRIBED),
        )
        examples = examples.filter(
            f"NOT sampled OR size(features) < 2 OR {_NgramVocabulary.NEAREST}.share < 0.5"
        )
        # The example set is bounded, so write it to one sorted file to keep the summation order deterministic.
        examples = (
            examples.coalesce(1)
            .sortWithinPartitions("example")
            .select("label", "features", "held_out")
        )
        examples = scratch.table(examples)

        feature_ids = [str(index) for index in range(len(vocabulary.numbers))]
        vectorizer = CountVectorizerModel.from_vocabulary(
            feature_ids, "numbers", "vector"
        )
        training = vectorizer.transform(
            with_columns(
                examples.filter("NOT held_out"),
                numbers="CAST(features AS ARRAY<STRING>)",
            )
        )
        lr_model = LogisticRegression(
            featuresCol="vector",
            family="multinomial",
            regParam=1e-4,
            standardization=False,
            maxIter=40,
        ).fit(training)
        weights = lr_model.coefficientMatrix.toArray().T.tolist()
        intercepts = lr_model.interceptVector.toArray().tolist()
        return _calibrate(
            LicenseModel(templates, families, weights, intercepts),
            examples.filter("held_out"),
        )


class _NgramVocabulary:
    """Feature indices for the templates' unigrams and bigrams, excluding those made up only of stop words."""

    DESCRIBED = "array<struct<license: string, features: array<int>>>"
    # Selects the entry of `templates` with the highest fraction of its n-grams in `features`; ties go to the longest.
    NEAREST = """array_max(transform(templates, t -> struct(
        size(array_intersect(t.features, features)) / size(t.features) AS share,
        size(t.features) AS size,
        t.license AS license)))"""

    def __init__(self, templates: Sequence[Template]):
        self._of_template = {
            template: self._of(template.text) for template in templates
        }
        self.numbers = {
            ngram: index
            for index, ngram in enumerate(
                sorted(set().union(*self._of_template.values()))
            )
        }

    def described(self, family: str | None = None) -> list[dict]:
        """Return the licence and feature indices of each template, optionally filtered by `family`."""
        return [
            {
                "license": template.license,
                "features": sorted(map(self.numbers.get, ngrams)),
            }
            for template, ngrams in self._of_template.items()
            if family in (None, template.family)
        ]

    def of_paragraphs(self, paragraphs: DataFrame, *keys: str) -> DataFrame:
        """Extract the sorted `features` of each `text`, omitting rows that have none."""
        rows = [
            {"gram": ngram, "feature": index} for ngram, index in self.numbers.items()
        ]
        feature_lookup = _table(
            paragraphs.sparkSession, rows, "gram: string, feature: int"
        )
        tokenized = paragraphs.selectExpr(
            *keys, r"split(lower(text), '[^\\p{L}\\p{N}]+') AS words"
        )
        # posexplode_outer stops the optimizer from adding a non-empty filter that would split the text a second time.
        words = tokenized.selectExpr(
            *keys, "words", "posexplode_outer(words) AS (place, word)"
        )
        known_words = words.filter(
            is_in("word", (ngram for ngram in self.numbers if " " not in ngram))
        )
        ngram_exprs = "word, concat(get(words, place - 1), ' ', word), concat(word, ' ', get(words, place + 1))"
        matches = known_words.selectExpr(
            *keys, f"explode(array({ngram_exprs})) AS gram"
        ).join(F.broadcast(feature_lookup), "gram")
        return aggregate(matches, keys, features="sort_array(collect_set(feature))")

    @staticmethod
    def _of(text: str) -> set[str]:
        words = _tokenize(text)
        return {
            " ".join(ngram)
            for ngram in (*zip(words), *pairwise(words))
            if not STOP_WORDS.issuperset(ngram)
        }


def _tokenize(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def _explode_paragraphs(docs: DataFrame) -> DataFrame:
    return docs.selectExpr(
        "doc_id", r"posexplode(split(text, '\n')) AS (paragraph, text)"
    )


def _generate_synthetic_examples(
    templates: Sequence[Template], families: list[str], seed: int
) -> list[dict]:
    """Generate positive and hard negative training examples.

    Positives are templates with random words dropped and noise words prepended. Hard negatives are noise words,
    sometimes followed by a grant statement that names no real licence.
    """
    rng = random.Random(seed)
    vocabulary = sorted(
        {word for template in templates for word in _tokenize(template.text)}
    )

    def sample_noise(max_words: int) -> list[str]:
        return [
            f"{word} other"
            for word in rng.choices(vocabulary, k=rng.randint(0, max_words))
        ]

    examples = []
    for label, family in enumerate(families[1:], 1):
        texts = [template.text for template in templates if template.family == family]
        for i in range(_EXAMPLES_PER_FAMILY):
            tokens = [
                word for word in _tokenize(texts[i % len(texts)]) if rng.random() > 0.07
            ]
            examples.append((label, [*sample_noise(4), *tokens]))
    for i in range(_NUM_HARD_NEGATIVES):
        grant = rng.choice(GRANTS).format(rng.choice(["other", "the other license"]))
        examples.append((0, [*sample_noise(12), *([grant] if i % 4 == 0 else [])]))
    return [
        {"example": n, "label": label, "text": " ".join(words)}
        for n, (label, words) in enumerate(examples)
    ]


def _calibrate(model: LicenseModel, held_out: DataFrame) -> LicenseModel:
    """Return the model with the temperature and unknown-class bias that minimize log loss on `held_out`."""
    grid = [
        {"temperature": temperature, "shift": shift}
        for temperature in _TEMPERATURES
        for shift in _UNKNOWN_BIAS_SHIFTS
    ]
    scored = model.with_probabilities(
        aggregate(held_out.coalesce(1), ["label", "features"], times="count(*)")
    )
    trials = scored.select(
        "*",
        F.inline(
            _typed_literal(grid, "array<struct<temperature: double, shift: double>>")
        ),
    )
    adjusted_logits = "transform(logits, (logit, place) -> logit / temperature + if(place = 0, shift, 0))"
    loss_expr = f"-sum(times * ln(1e-12 + {let('_adjusted', adjusted_logits, _softmax('_adjusted'))}[label]))"
    losses = aggregate(trials, ["temperature", "shift"], loss=loss_expr)
    _, temperature, shift = min(losses.select("loss", "temperature", "shift").collect())
    weights = [
        [round(weight / temperature, 4) for weight in row] for row in model.weights
    ]
    intercepts = [intercept / temperature for intercept in model.intercepts]
    return replace(
        model, weights=weights, intercepts=[intercepts[0] + shift, *intercepts[1:]]
    )


def _softmax(logits: str) -> str:
    exp_logits = let(
        "_top",
        f"array_max({logits})",
        f"transform({logits}, _logit -> exp(_logit - _top))",
    )
    probabilities = "aggregate(_odds, 0D, (_sum, _odd) -> _sum + _odd, _sum -> transform(_odds, _odd -> _odd / _sum))"
    return let("_odds", exp_logits, probabilities)


def _typed_literal(value: list, data_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), data_type)


def _table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    return spark.range(1, numPartitions=1).select(
        F.inline(_typed_literal(rows, f"array<struct<{schema}>>"))
    )
