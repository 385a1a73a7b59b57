"""Compute exact global ranks without a global sort.

Sampled bounds partition a column into ranges of similar size. One aggregation sums the weight of each range to find
its starting rank; each range is then ranked independently. Duplicate values are aggregated before the shuffle, so
even a skewed value that makes up a third of the table is reduced to one row.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Sequence
from functools import cached_property
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, TimestampType

from quayside.frames import aggregate
from quayside.functions.sql import quote_identifier, literal, is_in
from quayside.operators.sizing import is_broadcastable, get_shuffle_partitions

# Using many ranges lets a lookup of a few ranks skip most rows; the cap keeps the bounds small enough for a query plan.
_RANGES_PER_PARTITION = 16
_MAX_RANGES = 2**15


def to_lossless_string(value: str, data_type: DataType) -> str:
    """Return SQL that converts a value to a string that casts back losslessly. Bounds are held and stored in this form."""
    if isinstance(data_type, TimestampType):
        return f"date_format({value}, 'yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX')"
    return f"CAST({value} AS STRING)"


def range_index_expr(
    value: str, upper_bounds: Sequence[str], data_type: DataType
) -> str:
    """Return SQL that counts the ascending `upper_bounds` below `value` by binary search. Null values yield 0."""
    bounds = f"CAST(array({', '.join(map(literal, upper_bounds))}) AS ARRAY<{data_type.simpleString()}>)"
    steps = ", ".join(
        str(2**power)
        for power in reversed(range(max(len(upper_bounds).bit_length(), 1)))
    )
    step_expr = (
        f"if(get({bounds}, _below + _step - 1) < {value}, _below + _step, _below)"
    )
    return f"aggregate(array({steps}), 0, (_below, _step) -> {step_expr})"


def compute_range_bounds(rows: DataFrame, column: str) -> list[str]:
    """Return ascending bounds, as strings, that partition `column` into ranges which each fit one task."""
    if is_broadcastable(rows):
        return []
    values_df = rows.selectExpr(f"{quote_identifier(column)} AS value").filter(
        "value IS NOT NULL"
    )
    num_ranges = min(_RANGES_PER_PARTITION * get_shuffle_partitions(rows), _MAX_RANGES)
    sample_df = values_df.sample(
        fraction=num_ranges / max(values_df.count(), num_ranges), seed=1
    )
    bound_expr = to_lossless_string("cut", rows.schema[column].dataType)
    return sample_df.selectExpr(
        f"transform(array_sort(collect_set(value)), cut -> {bound_expr})"
    ).first()[0]


class Ranking:
    """Ranks one column in ascending order, nulls last. Ranks start at 1, and each row occupies `weight` ranks.

    `carry` lists passthrough columns, which must have a single value for each value of `column`.
    """

    def __init__(
        self,
        rows: DataFrame,
        column: str,
        weight: str = "1L",
        carry: Sequence[str] = (),
    ):
        self._type = rows.schema[column].dataType
        self._carry = list(carry)
        bounds = compute_range_bounds(rows, column)
        self._null_range = len(bounds) + 1
        self._ranged = rows.selectExpr(
            f"{quote_identifier(column)} AS value", f"{weight} AS weight", *carry
        ).selectExpr(
            "*",
            f"if(value IS NULL, {self._null_range}, {range_index_expr('value', bounds, self._type)}) AS value_range",
        )

    @cached_property
    def _starts(self) -> list[int]:
        """The cumulative weight before each range, followed by the total weight."""
        weights = dict(
            aggregate(self._ranged, ["value_range"], weight="sum(weight)").collect()
        )
        return list(
            accumulate(
                (weights.get(index, 0) for index in range(self._null_range + 1)),
                initial=0,
            )
        )

    @property
    def total(self) -> int:
        return self._starts[-1]

    @property
    def non_null(self) -> int:
        return self._starts[-2]

    def values(self, ranks: Iterable[int] | None = None) -> DataFrame:
        """Return one row per distinct `value`, with its `weight` and the cumulative weight `before` it.

        If `ranks` is given, only the ranges containing those ranks are shuffled and returned.
        """
        ranged_df = self._ranged
        if ranks is not None:
            range_indexes = sorted(
                {bisect_left(self._starts, rank) - 1 for rank in ranks}
            )
            ranged_df = ranged_df.filter(is_in("value_range", range_indexes))
        starts = ", ".join(f"{start}L" for start in self._starts)
        offset_expr = "sum(weight) OVER (PARTITION BY value_range ORDER BY value ROWS UNBOUNDED PRECEDING) - weight"
        weights_df = aggregate(
            ranged_df, ["value_range", "value", *self._carry], weight="sum(weight)"
        )
        return weights_df.selectExpr(
            "value",
            "weight",
            *self._carry,
            f"array({starts})[value_range] + {offset_expr} AS before",
        )

    def values_at(self, ranks: Sequence[int]) -> list[str]:
        """Return the distinct values at `ranks` as strings, in ascending order."""
        if not ranks:
            return []
        rank_literals = ", ".join(f"{rank}L" for rank in ranks)
        matched_df = self.values(ranks).filter(
            f"exists(array({rank_literals}), r -> r > before AND r <= before + weight)"
        )
        return [
            text
            for _, text in sorted(
                matched_df.selectExpr(
                    "before", to_lossless_string("value", self._type)
                ).collect()
            )
        ]
