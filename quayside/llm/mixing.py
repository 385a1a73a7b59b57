"""Weighted source mixing using hash-based sampling.

Every document has a deterministic sampling hash (`draw`). A source is repeated in full as many times as fit within
its target, plus one more copy of the documents whose hash is below a threshold. The exact threshold is found from
histograms of word count by hash, refining only the bucket in which the target is crossed. No documents are sorted,
and the sample for a larger budget is a superset of the sample for a smaller one.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from quayside.frames import aggregate, with_columns
from quayside.operators.ranking import Ranking
from quayside.operators.sizing import coalesce_by_size
from quayside.operators.skew import skew_join
from quayside.session import ScratchFolder, materialize

_WORD_COUNT = r"CAST(coalesce(regexp_count(text, '[^\\x20\\x09-\\x0D]+'), 0) AS BIGINT)"
# Null-safe join key for the source. Sorts by code point, with the null source last.
_SOURCE_KEY = "coalesce(concat('+', source), '~')"
_SAMPLE_HASH_BITS = 60
_BUCKET_BITS = 10


class SourceMixer:
    """Plans any number of mixes of the documents (`doc_id`, `text`, `source`), computing their sizes only once.

    Sizes are word counts, split on ASCII whitespace; a null text has size 0. Null is treated as its own source. The
    sampling hash is derived from `seed` and `doc_id`, so results are reproducible. Duplicate rows are all counted, and
    are included or excluded together. Rows with a null id are hashed by their text.
    """

    def __init__(self, docs: DataFrame, seed: int = 0):
        self._docs = docs
        hash_expr = f"if(doc_id IS NULL, xxhash64({seed}, text), xxhash64({seed}, CAST(doc_id AS BIGINT)))"
        self._placing = (
            f"{_SOURCE_KEY} AS source_key",
            f"shiftrightunsigned({hash_expr}, {64 - _SAMPLE_HASH_BITS}) AS draw",
        )
        self._sizes = materialize(
            docs.selectExpr(
                "doc_id", "source", f"{_WORD_COUNT} AS size", *self._placing
            )
        )
        sources = aggregate(
            self._sizes, ["source_key", "source"], source_size="sum(size)"
        )
        self._sources = materialize(coalesce_by_size(sources, like=self._sizes))

    def cycling_weights(self, cycle: Sequence[float]) -> DataFrame:
        """Assign each `source` a `weight` from `cycle` round-robin, ordering sources by code point with null last."""
        weights_expr = f"array({', '.join(f'{weight}D' for weight in cycle)})"
        ranked = Ranking(self._sources, "source_key", carry=["source"]).values()
        return ranked.selectExpr(
            "source", f"{weights_expr}[CAST(before % {len(cycle)} AS INT)] AS weight"
        )

    def plan(
        self, weights: DataFrame, budgets: Sequence[float], max_repeats: int
    ) -> dict[float, DataFrame]:
        """Build a sampling plan for each of `budgets`, given as multiples of the total word count (1.5 means 150%).

        A budget is split in proportion to `weights` (`source`, `weight`); sources without a positive weight contribute
        nothing. Each target is capped at `max_repeats` times the source size, and the excess is redistributed. A plan
        lists per `source` its `source_size`, `target`, number of full passes (`whole`), and the hash `threshold` of
        the final partial pass.
        """
        source_weights = aggregate(
            weights.filter("weight > 0"),
            [f"{_SOURCE_KEY} AS source_key"],
            weight="double(sum(weight))",
        )
        with ScratchFolder(self._docs.sparkSession) as scratch:
            sources = with_columns(
                self._sources.join(source_weights, "source_key", "left"),
                weight="coalesce(weight, 0D)",
            )
            sources = scratch.table(
                coalesce_by_size(
                    with_columns(sources, most=f"{max_repeats}D * source_size"),
                    like=self._sources,
                )
            )
            rate_literals = ", ".join(
                f"{_words_per_weight(sources, budget)!r}D" for budget in budgets
            )
            targets = sources.selectExpr(
                "*", f"posexplode(array({rate_literals})) AS (budget, level)"
            )
            targets = with_columns(targets, target="least(most, level * weight)")
            targets = with_columns(
                targets, wanted="coalesce(try_mod(target, source_size), 0D)"
            )
            plans = targets.join(
                self._thresholds(targets, scratch), ["source_key", "budget"], "left"
            ).selectExpr(
                *("budget", "source_key", "source", "source_size", "target"),
                "CAST(round(coalesce(try_divide(target - wanted, source_size), 0)) AS INT) AS whole",
                "coalesce(threshold, 0L) AS threshold",
            )
            plans = materialize(coalesce_by_size(plans, like=self._sources))
        return {
            budget: plans.filter(f"budget = {index}").drop("budget")
            for index, budget in enumerate(budgets)
        }

    def takes(self, plan: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `source`, `size`, its source's `source_size` and `target`, and `copies` in the mix.

        Documents are never split, so a source misses its target by at most half a document.
        """
        with_copies = _with_copy_counts(self._sizes, plan)
        return with_copies.select(
            "doc_id", "source", "size", "source_size", "target", "copies"
        )

    def mix(self, plan: DataFrame) -> DataFrame:
        """Return the documents unchanged, each repeated as many times as `plan` specifies."""
        with_copies = _with_copy_counts(
            self._docs.selectExpr("struct(*) AS doc", *self._placing), plan
        )
        return with_copies.selectExpr("inline(array_repeat(doc, copies))")

    def _thresholds(self, targets: DataFrame, scratch: ScratchFolder) -> DataFrame:
        """Find, per source and budget, the hash threshold that brings the sampled word count closest to `wanted`."""
        searches = targets.selectExpr("source_key", "0L AS bucket", "budget", "wanted")
        bucket_keys = ["source_key", "bucket"]
        resolved = []
        for shift in range(_SAMPLE_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
            searches_by_bucket = aggregate(
                searches, bucket_keys, searches="collect_list(struct(budget, wanted))"
            )
            bucketed = with_columns(
                self._sizes.filter("size > 0"),
                bucket=f"shiftright(draw, {shift + _BUCKET_BITS})",
            )
            candidates = (
                skew_join(
                    bucketed, searches.select(*bucket_keys), bucket_keys, "left_semi"
                )
                if resolved
                else bucketed
            )
            sub_bucket_keys = [*bucket_keys, f"shiftright(draw, {shift}) AS finer"]
            histogram = aggregate(
                candidates,
                sub_bucket_keys,
                words="sum(size)",
                low="min(draw)",
                high="max(draw)",
            )
            histogram = with_columns(
                histogram,
                upto="sum(words) OVER (PARTITION BY source_key, bucket ORDER BY finer)",
            )
            target_buckets = histogram.join(searches_by_bucket, bucket_keys).selectExpr(
                "*", "inline(searches)"
            )
            target_buckets = target_buckets.filter(
                "upto - words <= wanted AND wanted < upto"
            )
            target_buckets = with_columns(
                target_buckets, bucket="finer", wanted="wanted - (upto - words)"
            ).drop("searches")
            target_buckets = scratch.table(
                coalesce_by_size(target_buckets, like=self._sizes)
            )
            threshold_expr = "low + if(2 * wanted >= words, 1, 0) AS threshold"
            resolved.append(
                target_buckets.filter("low = high").selectExpr(
                    "source_key", "budget", threshold_expr
                )
            )
            searches = target_buckets.filter("low < high")
            if searches.isEmpty():
                break
        return reduce(DataFrame.union, resolved)


def _words_per_weight(sources: DataFrame, budget: float) -> float:
    """Return the words allocated per unit of weight after redistributing the excess from capped sources."""
    rate = 0.0
    while True:
        is_capped = f"most <= {rate!r}D * weight"
        remaining_budget = (
            f"{budget}D * sum(source_size) - sum(if({is_capped}, most, 0))"
        )
        next_rate = sources.selectExpr(
            f"try_divide({remaining_budget}, sum(if({is_capped}, 0, weight)))"
        ).first()[0]
        if next_rate is None or next_rate <= rate:
            return rate
        rate = next_rate


def _with_copy_counts(df: DataFrame, plan: DataFrame) -> DataFrame:
    return with_columns(
        skew_join(df, plan.drop("source"), ["source_key"]),
        copies="whole + if(draw < threshold, 1, 0)",
    )
