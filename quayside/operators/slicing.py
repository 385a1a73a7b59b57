"""Exact and approximate range partitioning of a table on one column, without gaps or overlaps."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from quayside.frames import aggregate, with_columns
from quayside.functions.sql import all_of, quote_identifier, literal
from quayside.operators.ranking import Ranking, to_lossless_string, range_index_expr
from quayside.operators.sizing import coalesce_for_sketching

# The quantile sketch has a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2_000

_SKETCHABLE_TYPES = (NumericType, DateType, TimestampType, TimestampNTZType)


@dataclass(frozen=True)
class SlicePlan:
    """Range slices of a column. Each covers (previous bound, upper bound]; nulls go in the last slice."""

    column: str
    data_type: DataType
    upper_bounds: tuple[str, ...]
    has_nulls: bool

    @property
    def conditions(self) -> list[str]:
        """One SQL predicate per slice. Every row matches exactly one, including rows that arrive after planning."""
        column = quote_identifier(self.column)
        split_points = [
            f"CAST({literal(bound)} AS {self.data_type.simpleString()})"
            for bound in self.upper_bounds[:-1]
        ]
        ranges = []
        for low, high in pairwise([None, *split_points, None]):
            comparisons = [
                f"{column} {op} {bound}"
                for op, bound in ((">", low), ("<=", high))
                if bound
            ]
            ranges.append(" AND ".join(comparisons) or f"{column} IS NOT NULL")
        if self.has_nulls and self.upper_bounds:
            return [*ranges, f"{column} IS NULL"]
        return [*ranges[:-1], f"{ranges[-1]} OR {column} IS NULL"]

    @property
    def slice_number(self) -> str:
        """A SQL expression that finds a row's slice index by binary search."""
        column = quote_identifier(self.column)
        index_expr = range_index_expr(column, self.upper_bounds[:-1], self.data_type)
        return f"if({column} IS NULL, {len(self.conditions) - 1}, {index_expr})"

    def measure(self, rows: DataFrame) -> DataFrame:
        """Return the min, max, row count and predicate of each non-empty slice."""
        stats_df = aggregate(
            rows.selectExpr(
                f"{quote_identifier(self.column)} AS value",
                f"{self.slice_number} AS slice_id",
            ),
            ["slice_id"],
            min_value="min(value)",
            max_value="max(value)",
            row_count="count(*)",
            is_null_slice="count(value) = 0",
        )
        return with_columns(
            stats_df,
            condition=f"get(array({', '.join(map(literal, self.conditions))}), slice_id)",
        )


SliceMethod = Callable[[DataFrame, str, int], SlicePlan]


def slice_by_equal_count(rows: DataFrame, column: str, slices: int) -> SlicePlan:
    """Plan exact slices with row counts as equal as ties allow. Tied values stay together in the earlier slice."""
    ranking = Ranking(rows, column)
    return _build_plan_from_ranks(
        rows, column, ranking, _get_bucket_end_ranks(ranking.non_null, slices)
    )


def slice_by_rank(rows: DataFrame, column: str, slices: int) -> SlicePlan:
    """Plan exact slices, assigning each value by the fraction of rows ranked below it."""
    ranking = Ranking(rows, column)
    end_ranks = [-(-i * ranking.non_null // slices) for i in range(1, slices + 1)]
    return _build_plan_from_ranks(
        rows, column, ranking, end_ranks if ranking.non_null else []
    )


def slice_by_sketch(rows: DataFrame, column: str, slices: int) -> SlicePlan:
    """Plan nearly equal slices from approximate quantiles, in one pass without shuffling rows.

    Types that the sketch does not support, such as strings, fall back to exact ranking.
    """
    data_type = rows.schema[column].dataType
    if not isinstance(data_type, _SKETCHABLE_TYPES):
        return slice_by_equal_count(rows, column, slices)
    bounds, has_nulls = _compute_approx_bounds(rows, column, slices)
    return SlicePlan(column, data_type, tuple(dict.fromkeys(bounds)), has_nulls)


def slice_by_equal_width(rows: DataFrame, column: str, slices: int) -> SlicePlan:
    """Plan equal-width slices between the min and max of a numeric or temporal column.

    A database can compute both without transferring rows.
    """
    data_type = rows.schema[column].dataType
    if not isinstance(data_type, _SKETCHABLE_TYPES):
        return slice_by_equal_count(rows, column, slices)
    low, high = rows.selectExpr(
        f"min({quote_identifier(column)})", f"max({quote_identifier(column)})"
    ).collect()[0]
    bounds = (
        []
        if low is None
        else [low + (high - low) * i // slices for i in range(1, slices + 1)]
    )
    return SlicePlan(
        column, data_type, tuple(dict.fromkeys(map(str, bounds))), has_nulls=False
    )


def _build_plan_from_ranks(
    rows: DataFrame, column: str, ranking: Ranking, ranks: list[int]
) -> SlicePlan:
    has_nulls = ranking.total > ranking.non_null
    return SlicePlan(
        column, rows.schema[column].dataType, tuple(ranking.values_at(ranks)), has_nulls
    )


def _get_bucket_end_ranks(rows: int, buckets: int) -> list[int]:
    """Return the last rank of each non-empty bucket. Sizes differ by at most one, with larger buckets first."""
    base_size, remainder = divmod(rows, buckets)
    return [i * base_size + min(i, remainder) for i in range(1, min(buckets, rows) + 1)]


def _compute_approx_bounds(
    rows: DataFrame, column: str, slices: int
) -> tuple[list[str], bool]:
    quoted_column = quote_identifier(column)
    percentiles = ", ".join(f"{i / slices}D" for i in range(1, slices + 1))
    sketch_expr = (
        f"percentile_approx({quoted_column}, array({percentiles}), {SKETCH_ACCURACY})"
    )
    bounds_expr = f"transform({sketch_expr}, bound -> {to_lossless_string('bound', rows.schema[column].dataType)})"
    bounds, has_nulls = (
        coalesce_for_sketching(rows)
        .selectExpr(bounds_expr, f"count({quoted_column}) < count(*)")
        .collect()[0]
    )
    return bounds or [], has_nulls


def compute_equal_count_buckets(
    rows: DataFrame, column: str, buckets: int
) -> DataFrame:
    """Return the row count and bounds of each `ntile` bucket, with nulls last. Tied values may span buckets."""
    ranking = Ranking(rows, column)
    spans = list(pairwise([0, *_get_bucket_end_ranks(ranking.total, buckets)]))
    boundary_ranks = [
        rank for prev_end, end in spans for rank in (prev_end + 1, end)
    ] + [max(ranking.non_null, 1)]
    span_structs = ", ".join(
        f"struct({bucket}, {prev_end}L, {end}L)"
        for bucket, (prev_end, end) in enumerate(spans, 1)
    )
    spans_expr = f"CAST(array({span_structs}) AS ARRAY<STRUCT<bucket: INT, after: BIGINT, last: BIGINT>>)"
    overlapping_spans_expr = f"inline(filter({spans_expr}, span -> span.after < before + weight AND before < span.last))"
    return aggregate(
        ranking.values(boundary_ranks).selectExpr("value", overlapping_spans_expr),
        ["bucket", "last - after AS row_count"],
        min_value="min(value)",
        max_value="max(value)",
    )


def compute_rank_buckets(rows: DataFrame, column: str, buckets: int) -> DataFrame:
    """Return the bounds and row count of each rank bucket. Bucket numbers are skipped after a very frequent value."""
    ranking = Ranking(rows, column)
    return aggregate(
        ranking.values(),
        [f"CAST(before * {buckets} DIV {max(ranking.total, 1)} AS INT) AS bucket"],
        min_value="min(value)",
        max_value="max(value)",
        row_count="sum(weight)",
    )


def compute_approx_slices(rows: DataFrame, column: str, slices: int) -> DataFrame:
    """Split the non-null values into exactly `slices` nearly equal slices, with exact row counts.

    A repeated bound produces an empty slice.
    """
    bounds, _ = _compute_approx_bounds(rows, column, slices)
    values_df = rows.selectExpr(f"{quote_identifier(column)} AS value").filter(
        "value IS NOT NULL"
    )
    assigned_df = with_columns(
        values_df,
        place=range_index_expr("value", bounds[:-1], rows.schema[column].dataType),
    )
    stats_df = aggregate(assigned_df, ["place"], size="count(*)", top="max(value)")
    summary_df = aggregate(
        stats_df,
        [],
        filled="collect_list(struct(place, size, top))",
        total_rows="sum(size)",
    )
    # The sketch uses floating point, so replace each bound with the largest actual value that it covers.
    return (
        summary_df.filter("total_rows > 0")
        .selectExpr("*", f"explode(sequence(0, {slices - 1})) AS slice_id")
        .selectExpr(
            "slice_id",
            "array_max(filter(filled, one -> one.place <= slice_id).top) AS upper_bound",
            "coalesce(get(filter(filled, one -> one.place = slice_id).size, 0), 0) AS row_count",
            "total_rows",
        )
    )


def coverage_counts_expr(
    source_filter: str | None, conditions: Sequence[str | None]
) -> str:
    """Build an aggregate expression that checks slice `conditions` against `source_filter`.

    It counts the selected rows, and the rows that the slices miss, duplicate or include from outside the filter.
    """
    match_count = " + ".join(
        ["0", *(f"if({all_of(condition)}, 1, 0)" for condition in conditions)]
    )
    is_selected = f"({all_of(source_filter)} IS TRUE)"
    return f"""struct(
        count_if({is_selected}) AS selected_rows,
        count_if({is_selected} AND {match_count} = 0) AS missed_rows,
        count_if({match_count} > 1) AS repeated_rows,
        count_if(NOT {is_selected} AND {match_count} > 0) AS stray_rows)"""


def compute_coverage(
    rows: DataFrame, source_filter: str | None, conditions: Sequence[str | None]
) -> DataFrame:
    """Evaluate `coverage_counts_expr` over a table and return the counts as a single row."""
    return aggregate(
        rows, [], counts=coverage_counts_expr(source_filter, conditions)
    ).select("counts.*")
