"""Profile columns from the data, to choose split columns when catalog statistics are unreliable."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from quayside.functions.sql import quote_identifier, literal
from quayside.operators.sizing import coalesce_for_sketching

# 2 ** 14 HyperLogLog registers give a standard error of about 0.8 percent.
_SKETCH_BITS = 14


def rank_split_columns(df: DataFrame) -> DataFrame:
    """Compute exact null and distinct counts. Columns without nulls get a `split_rank`, highest cardinality first."""
    rank_expr = "row_number() OVER (PARTITION BY null_count = 0 ORDER BY num_distinct DESC, position)"
    return _profile_columns(df, lambda column: f"count(DISTINCT {column})").selectExpr(
        "column_name",
        "null_count",
        "num_distinct AS distinct_count",
        "num_distinct = row_count AS is_key_like",
        f"if(null_count = 0, {rank_expr}, NULL) AS split_rank",
    )


def estimate_distinct_counts(df: DataFrame) -> DataFrame:
    """Compute exact row and null counts and an approximate distinct count per column. Only sketches are shuffled."""

    def approx_distinct_expr(column: str) -> str:
        sketch = (
            f"hll_sketch_agg(nvl2({column}, xxhash64({column}), NULL), {_SKETCH_BITS})"
        )
        return f"least(hll_sketch_estimate({sketch}), count({column}))"

    return _profile_columns(coalesce_for_sketching(df), approx_distinct_expr).drop(
        "position"
    )


def choose_best_split_column(df: DataFrame) -> str | None:
    """Choose the split column, preferring no nulls, then the highest estimated cardinality, then schema order."""
    if not df.columns:
        return None
    profiles = estimate_distinct_counts(df).collect()
    return max(
        profiles, key=lambda profile: (profile.null_count == 0, profile.num_distinct)
    ).column_name


def _profile_columns(df: DataFrame, count_distinct: Callable[[str], str]) -> DataFrame:
    """Return one row of statistics per column, computed in a single table scan."""
    profiles = (
        f"""struct({literal(name)} AS column_name, {position} AS position, count(*) AS row_count,
            count(*) - count({quote_identifier(name)}) AS null_count, {count_distinct(quote_identifier(name))} AS num_distinct)"""
        for position, name in enumerate(df.columns)
    )
    return df.selectExpr(f"array({', '.join(profiles)}) AS profiles").selectExpr(
        "inline(profiles)"
    )
