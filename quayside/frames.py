"""Helpers for building DataFrames from Spark SQL expression strings."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def with_columns(df: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns. All expressions are evaluated against the original input columns."""
    return df.withColumns({name: F.expr(sql) for name, sql in columns.items()})


def aggregate(df: DataFrame, keys: Iterable[str], /, **columns: str) -> DataFrame:
    """Group by `keys`, which may be aliased expressions, and compute the named aggregates."""
    grouped = df.groupBy(*(F.expr(key) for key in keys))
    return grouped.agg(*(F.expr(f"{sql} AS {name}") for name, sql in columns.items()))


def filter_without_pushdown(df: DataFrame, condition: str) -> DataFrame:
    """Filter on expensive derived columns without computing them twice.

    Catalyst pushes a regular filter below the projections it depends on by inlining their expressions.
    A generator blocks this predicate pushdown.
    """
    return (
        df.selectExpr("*", f"explode(array({condition})) AS _keep")
        .where("_keep")
        .drop("_keep")
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame of control rows. Missing fields are null; Arrow avoids starting Python workers."""
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct)), struct
    ).coalesce(1)
