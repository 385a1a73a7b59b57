"""Read-only planning step of a bulk load: determine the source filter, row count, high watermark and slices."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from quayside.functions.sql import all_of, quote_identifier
from quayside.model import Run
from quayside.operators.marks import (
    ExtractType,
    Watermark,
    above_watermark_predicate,
    high_watermark_expr,
    get_watermark_types,
)
from quayside.operators.profiling import choose_best_split_column
from quayside.operators.slicing import (
    SliceMethod,
    slice_by_equal_count,
    slice_by_equal_width,
    slice_by_rank,
    slice_by_sketch,
)
from quayside.plans.loads import (
    Load,
    LoadJob,
    LoadStatus,
    Slice,
    SlicingOptions,
    UnusableJobError,
)
from quayside.session import run_concurrently
from quayside.sources.databases import SLICE_POSITION, Database

_SLICEABLE_TYPES = (NumericType, StringType, DateType, TimestampType, TimestampNTZType)


def plan_load(
    load: Load, database: Database, slicing: SlicingOptions, run: Run
) -> None:
    """Populate the load's watermark, exact source row count and slices."""
    job = load.job
    if slicing.catalog_only and not job.is_present:
        raise UnusableJobError(
            f"the catalog has no typed column of {job.source_table_name}",
            LoadStatus.NO_METADATA,
        )
    table = database.table(job.source_schema, job.source_table_name)
    if not table.columns:
        raise UnusableJobError(f"no columns are known for {job.source_table_name}")
    if slicing.column and slicing.column not in table.columns:
        raise UnusableJobError(
            f"{job.source_table_name} has no split column {slicing.column}"
        )
    source_predicates = _build_source_predicates(job, table)
    filtered_df = table.filter(all_of(*source_predicates))

    # Read the watermark before extraction, so a row that arrives in between is read twice rather than missed.
    queries = [
        partial(_read_watermark, table, job.incremental_column),
        filtered_df.count,
    ]
    load.mark, load.source_rows = run_concurrently(table.sparkSession, queries)

    # Statistics describe the whole table, so they cannot estimate the size of a filtered load.
    if job.estimated_rows is not None and all_of(*source_predicates) == all_of():
        load.sized_by, load.estimated_rows = "statistics", job.estimated_rows
    else:
        load.sized_by, load.estimated_rows = "count", load.source_rows

    slice_predicates: list[str | None] = [None]
    num_slices = slicing.count or (
        slicing.rule or slicing.family_rule(job.is_teradata)
    ).slices(load.estimated_rows)
    if num_slices > 1 or slicing.count:
        load.split_column = slicing.column or _choose_split_column(
            job, filtered_df, database, slicing
        )
    if load.split_column:
        plan = (slicing.method or _choose_slice_method(job, database, slicing))(
            filtered_df, load.split_column, num_slices
        )
        slice_predicates = plan.conditions
        if not database.is_remote:
            load.all_slices = filtered_df.selectExpr(
                "*", f"{plan.slice_number} AS {SLICE_POSITION}"
            )
    load.slices = [
        Slice(
            f"{load.id}_{run.stamp}_{index}",
            index,
            all_of(*source_predicates, predicate),
        )
        for index, predicate in enumerate(slice_predicates)
    ]


def _build_source_predicates(job: LoadJob, table: DataFrame) -> list[str | None]:
    """Return the job's WHERE clause and, for an incremental job, a predicate on its stored watermark."""
    if job.where_clause and job.where_clause.strip():
        # Resolve the filter on its own to reject SQL that would only be valid once wrapped in parentheses.
        table.filter(job.where_clause)
    if job.load_type == ExtractType.ALL_DATA:
        return [job.where_clause]
    watermarks = {
        ExtractType.DATE: job.to_extract_dtm,
        ExtractType.ID: job.to_extract_id,
    }
    if job.load_type not in watermarks:
        raise UnusableJobError(f"unknown extract type {job.load_type}")
    if get_watermark_types(table.schema).get(job.incremental_column) != job.load_type:
        raise UnusableJobError(
            f"{job.incremental_column} is no {job.load_type} column of {job.source_table_name}"
        )
    if watermarks[job.load_type] is None:
        raise UnusableJobError(f"the {job.load_type} job has no stored mark")
    return [
        job.where_clause,
        above_watermark_predicate(
            table.schema, job.incremental_column, watermarks[job.load_type]
        ),
    ]


def _read_watermark(table: DataFrame, column: str | None) -> Watermark | None:
    watermark_type = get_watermark_types(table.schema).get(column)
    return (
        table.selectExpr(high_watermark_expr(column, watermark_type)).collect()[0][0]
        if watermark_type
        else None
    )


def _choose_slice_method(
    job: LoadJob, database: Database, slicing: SlicingOptions
) -> SliceMethod:
    if slicing.catalog_only:
        return slice_by_rank if job.is_teradata else slice_by_equal_count
    return slice_by_equal_width if database.is_remote else slice_by_sketch


def _choose_split_column(
    job: LoadJob, df: DataFrame, database: Database, slicing: SlicingOptions
) -> str | None:
    """Return the catalog's split column, falling back to an integer or temporal column.

    Without a split column, the load has a single slice, which is still read in parallel.
    """
    if job.split_column in df.columns and isinstance(
        df.schema[job.split_column].dataType, _SLICEABLE_TYPES
    ):
        return job.split_column
    if slicing.catalog_only:
        raise UnusableJobError(
            f"the catalog has no split column for {job.source_table_name}",
            LoadStatus.NO_SPLIT_COLUMN,
        )
    candidates = list(get_watermark_types(df.schema))
    if job.incremental_column in candidates:
        return job.incremental_column
    if database.is_remote:
        return next(iter(candidates), None)
    return choose_best_split_column(df.selectExpr(*map(quote_identifier, candidates)))
