"""High watermarks that track how far an incremental load has read, by timestamp or by id."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from enum import StrEnum
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DateType,
    IntegralType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from quayside.frames import aggregate, with_columns, create_local_df
from quayside.functions.sql import quote_identifier, is_blank, literal, is_in, case_when
from quayside.functions.times import truncate_to_seconds
from quayside.operators.job_control import IS_EXTRACT
from quayside.operators.skew import skew_join

Watermark = datetime | int


class ExtractType(StrEnum):
    ALL_DATA = "ALL_DATA"
    DATE = "DATE"
    ID = "ID"


_WATERMARK_KEY = ["source_table_name", "incremental_column"]
_WATERMARKS_SCHEMA = "source_table_name string, incremental_column string, mark_type string, mark_dtm timestamp_ntz, mark_id bigint"


def get_watermark_types(schema: StructType) -> dict[str, ExtractType]:
    """Map each column that can serve as a watermark to its extract type."""
    type_map = {
        ExtractType.DATE: (DateType, TimestampType, TimestampNTZType),
        ExtractType.ID: IntegralType,
    }
    return {
        f.name: extract_type
        for f in schema
        for extract_type, types in type_map.items()
        if isinstance(f.dataType, types)
    }


def high_watermark_expr(column: str, extract_type: ExtractType) -> str:
    """Return SQL for a column's high watermark. Timestamps truncate to seconds, so rows may be reread but not skipped."""
    max_expr = f"max({quote_identifier(column)})"
    return (
        truncate_to_seconds(max_expr)
        if extract_type == ExtractType.DATE
        else f"CAST({max_expr} AS BIGINT)"
    )


def above_watermark_predicate(
    schema: StructType, column: str, watermark: Watermark
) -> str:
    """Return the predicate for rows above `watermark`. The column is not cast, to allow predicate pushdown."""
    if isinstance(watermark, int):
        return f"{quote_identifier(column)} > {watermark}L"
    return f"{quote_identifier(column)} > CAST({literal(watermark)} AS {schema[column].dataType.simpleString()})"


def get_incremental_columns(control: DataFrame, db_name: str) -> DataFrame:
    """Return the distinct (table, incremental column) pairs configured for a database's extract jobs."""
    predicate = f"{IS_EXTRACT} AND source_db_name = {literal(db_name)} AND NOT {is_blank('incremental_column')}"
    return control.filter(predicate).selectExpr(*_WATERMARK_KEY).distinct()


def compute_watermarks(
    columns_df: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute a watermark per row of `get_incremental_columns`, with one scan per table. Unusable columns get INVALID."""
    types = {name: get_watermark_types(table.schema) for name, table in tables.items()}
    is_valid = case_when(
        "source_table_name",
        {name: is_in("incremental_column", types[name]) for name in types},
        "false",
    )
    valid_df = aggregate(
        columns_df.filter(is_valid),
        ["source_table_name"],
        columns="collect_set(incremental_column)",
    )

    def watermark_struct_expr(table: str, column: str) -> str:
        extract_type = types[table][column]
        time_expr = (
            high_watermark_expr(column, extract_type)
            if extract_type == ExtractType.DATE
            else "CAST(NULL AS TIMESTAMP_NTZ)"
        )
        id_expr = (
            high_watermark_expr(column, extract_type)
            if extract_type == ExtractType.ID
            else "CAST(NULL AS BIGINT)"
        )
        return f"struct({literal(table)}, {literal(column)}, '{extract_type}', {time_expr}, {id_expr})"

    watermark_dfs = (
        tables[table].selectExpr(
            f"inline(array({', '.join(watermark_struct_expr(table, column) for column in columns)}))"
        )
        for table, columns in valid_df.collect()
    )
    watermarks = reduce(
        DataFrame.union,
        watermark_dfs,
        create_local_df(columns_df.sparkSession, [], _WATERMARKS_SCHEMA),
    )
    return with_columns(
        columns_df.join(watermarks, _WATERMARK_KEY, "left"),
        mark_type="coalesce(mark_type, 'INVALID')",
    )


def advance_watermarks(
    control: DataFrame, watermarks: Mapping[str, Watermark]
) -> DataFrame:
    """Advance the extract window of each job in `watermarks`, saving its current window as the previous one.

    A job's initial load sets an empty window at the watermark and switches the job to incremental loads.
    """
    is_initial_load = "to_extract_dtm IS NULL AND to_extract_id IS NULL"
    updates = {"extract_type": "extract_type"}
    for extract_type, suffix, value_type in (
        (ExtractType.DATE, "dtm", datetime),
        (ExtractType.ID, "id", int),
    ):
        literals = {
            job_id: literal(watermark)
            for job_id, watermark in watermarks.items()
            if isinstance(watermark, value_type)
        }
        should_advance = f"{IS_EXTRACT} AND {is_in('job_stream_id', literals)}"
        watermark = case_when("job_stream_id", literals, "NULL")
        start = f"from_extract_{suffix}"
        end = f"to_extract_{suffix}"
        updates |= {
            "extract_type": f"if({should_advance}, '{extract_type}', {updates['extract_type']})",
            f"previous_{start}": f"if({should_advance} AND NOT ({is_initial_load}), {start}, previous_{start})",
            f"previous_{end}": f"if({should_advance} AND NOT ({is_initial_load}), {end}, previous_{end})",
            start: f"if({should_advance}, if({is_initial_load}, {watermark}, {end}), {start})",
            end: f"if({should_advance}, {watermark}, {end})",
        }
    return with_columns(control, **updates)


def simulate_daily_loads(
    df: DataFrame, incremental_column: str, commit_column: str
) -> DataFrame:
    """Simulate one incremental load per commit day, counting the rows extracted, reread and missed due to late commits.

    This takes two scans regardless of the number of days. The window functions run on one row per calendar day.
    """
    changes = df.selectExpr(
        f"CAST({quote_identifier(commit_column)} AS DATE) AS run_date",
        f"{quote_identifier(incremental_column)} AS changed",
    )
    date_window = "OVER (ORDER BY run_date)"
    daily_max_df = aggregate(
        changes, ["run_date"], top=high_watermark_expr("changed", ExtractType.DATE)
    )
    watermarks = daily_max_df.selectExpr(
        "run_date",
        "max(top) OVER (ORDER BY run_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS from_mark",
        f"max(top) {date_window} AS to_mark",
    )
    loads = aggregate(
        skew_join(changes, watermarks, ["run_date"], "inner"),
        ["run_date", "from_mark", "to_mark"],
        committed="count(*)",
        taken="count_if(from_mark IS NULL OR changed > from_mark)",
        beyond_mark="count_if(to_mark IS NULL OR changed > to_mark)",
    )
    # Rows above their own day's watermark are reread by every subsequent load until the watermark advances.
    cumulative_df = with_columns(
        loads,
        lingering="sum(beyond_mark) OVER (PARTITION BY to_mark ORDER BY run_date)",
    )
    return with_columns(
        cumulative_df, reread_rows=f"lag(lingering, 1, 0) {date_window}"
    ).selectExpr(
        "run_date",
        "from_mark",
        "to_mark",
        "taken + reread_rows AS extracted_rows",
        "reread_rows",
        "committed - taken AS missed_rows",
    )
