"""End-to-end bulk loads from the local database."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType, StructType

from quayside.functions.sql import literal, is_in
from quayside.operators.catalog import TERADATA_RULE, SourceCatalog
from quayside.operators.job_control import IS_EXTRACT, JOB_ID_PREFIX
from quayside.operators.marks import ExtractType
from quayside.operators.slicing import slice_by_equal_count, slice_by_rank
from quayside.plans import load_requests
from quayside.plans.bulk_load import BulkLoader
from quayside.plans.load_requests import UnknownJobError
from quayside.plans.loads import (
    PROMOTION_LOG,
    REQUEST_LOG,
    SLICE_AUDIT,
    SLICE_NUMBER,
    Load,
    LoadJob,
    LoadStatus,
    SlicingOptions,
    target_table_path,
)
from quayside.plans.second_layer import SecondLayer
from quayside.queries.common import LOCAL, LOCAL_SCHEMA, RUN, create_loader, read_tables
from quayside.sources.tables import empty_table, read_table

log = logging.getLogger(__name__)

POSTINGS_TABLE = f"{LOCAL}.{LOCAL_SCHEMA}.source_postings"
ALL_POSTINGS_JOB = LoadJob(
    f"{JOB_ID_PREFIX}{LOCAL}_source_postings",
    *POSTINGS_TABLE.split("."),
    "stg_postings",
)


def _load_sliced_target(
    spark: SparkSession, data_dir: str, job: LoadJob, slicing: SlicingOptions
) -> DataFrame:
    loader = create_loader(spark, data_dir, registered_jobs=False)
    (load,) = loader.load([job], slicing)
    if load.status != LoadStatus.LOADED:
        raise RuntimeError(f"{load.id} ended as {load.status}: {load.message}")
    return loader.store.read(
        target_table_path(job.target_table_name)
    ).withColumnRenamed(SLICE_NUMBER, "slice_id")


def bulk_load_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all postings in equal-count slices by posting ID and return the target rows with their slice IDs."""
    return _load_sliced_target(
        spark,
        data_dir,
        ALL_POSTINGS_JOB,
        SlicingOptions("posting_id", method=slice_by_equal_count),
    )


def bulk_load_rank_sliced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all postings using the Teradata rules: few slices, split by rank so that equal dates share a slice."""
    return _load_sliced_target(
        spark,
        data_dir,
        ALL_POSTINGS_JOB,
        SlicingOptions("posting_date", method=slice_by_rank, rule=TERADATA_RULE),
    )


def bulk_load_with_overrides(
    spark: SparkSession,
    data_dir: str,
    column: str = "amount",
    num_slices: int = 12,
    where_clause: str = "amount is null or amount <> 0",
    updated_after: datetime = datetime(2024, 3, 10),
) -> DataFrame:
    """Load postings with a custom split column and slice count. Filter, watermark and slice predicates all apply."""
    watermark_options = {
        "extract_type": ExtractType.DATE,
        "incremental_column": "updated_at",
        "to_extract_dtm": updated_after,
    }
    job = replace(ALL_POSTINGS_JOB, where_clause=where_clause, **watermark_options)
    return _load_sliced_target(
        spark, data_dir, job, SlicingOptions(column, num_slices, slice_by_equal_count)
    )


def _load_requested_postings(
    spark: SparkSession, data_dir: str, run_request: Callable[[BulkLoader], Load | None]
) -> DataFrame:
    """Run a load request and return its target, or an empty DataFrame if the job is unknown, complete or unusable."""
    loader = create_loader(
        spark, data_dir, registered_jobs=True, tables=["source_postings"]
    )
    try:
        load = run_request(loader)
    except UnknownJobError as exc:
        log.error("%s", exc)
        load = None
    if load is None or load.status != LoadStatus.LOADED:
        return read_table(spark, data_dir, "source_postings").filter("false")
    return loader.store.read(target_table_path(load.job.target_table_name)).drop(
        SLICE_NUMBER
    )


def bulk_load_by_table(
    spark: SparkSession, data_dir: str, table: str = POSTINGS_TABLE
) -> DataFrame:
    """Run a source table's registered job and return its target: the rows past the stored watermark."""
    return _load_requested_postings(
        spark, data_dir, lambda loader: load_requests.load_by_table(loader, table)
    )


def bulk_load_by_job(
    spark: SparkSession,
    data_dir: str,
    job_id: str = f"{JOB_ID_PREFIX}{LOCAL}_POSTINGS_BY_ID",
) -> DataFrame:
    """Run a registered job by ID and return its target: the rows past the stored watermark."""
    return _load_requested_postings(
        spark, data_dir, lambda loader: load_requests.load_by_job(loader, job_id)
    )


def bulk_load_registered_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all pending jobs, full or incremental, and return each job's logged status and row counts."""
    loader = create_loader(spark, data_dir, registered_jobs=True)
    load_requests.load_pending(loader)
    return loader.store.read(REQUEST_LOG).select(
        "job_stream_id", "load_type", "status", "source_rows", "target_rows"
    )


def watermark_advance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all pending jobs and return their stored watermarks. Watermarks advance only after a successful load."""
    loader = create_loader(spark, data_dir, registered_jobs=True)
    load_requests.load_pending(loader)
    jobs_df = loader.control.filter(IS_EXTRACT).join(
        loader.store.read(REQUEST_LOG), "job_stream_id", "left_semi"
    )
    return jobs_df.select(
        "job_stream_id",
        "extract_type",
        *(column for column in jobs_df.columns if "_extract_" in column),
    )


def bulk_load_job_list(
    spark: SparkSession, data_dir: str, parameter_file: str = "params/nightly.txt"
) -> DataFrame:
    """Load every table listed in a parameter file, skipping invalid lines, and return a per-line report."""
    lines_df, view_schemas_df, columns_df = read_tables(
        spark, data_dir, "job_lines", "view_schemas", "catalog_columns"
    )
    catalog = SourceCatalog(
        view_schemas_df, columns_df, empty_table(spark, "table_stats"), RUN.time
    )
    loader = create_loader(spark, data_dir, registered_jobs=False, catalog=catalog)
    report_df, _ = load_requests.load_job_list(
        loader, lines_df.filter(lines_df.file_path == parameter_file)
    )
    return report_df.drop("request_id", "file_path")


def bulk_load_from_catalog(
    spark: SparkSession,
    data_dir: str,
    schema: str = f"{LOCAL}.{LOCAL_SCHEMA}",
    max_age_days: int = 10,
    split_threshold: int = 500,
    large_threshold: int = 500_000,
) -> DataFrame:
    """Load an entire source schema using catalog metadata and report how each table was sized and sliced.

    Returns one row per non-empty slice, including its bounds if they are integers, and one row with slice ID -1 for
    each table that requires a split column but has none.
    """
    metadata_dfs = empty_table(spark, "view_schemas"), *read_tables(
        spark, data_dir, "catalog_columns", "table_stats"
    )
    catalog = SourceCatalog(*metadata_dfs, RUN.time, max_age_days)
    loader = create_loader(spark, data_dir, registered_jobs=False, catalog=catalog)
    load_requests.load_schema(
        loader,
        schema,
        SlicingOptions(
            split_threshold=split_threshold, large_threshold=large_threshold
        ),
    )

    integer_columns = [
        f"{name}.{column.name}"
        for name, table in loader.store.tables.items()
        if name.startswith(target_table_path(schema))
        for column in StructType.fromDDL(table.schema)
        if isinstance(column.dataType, IntegralType)
    ]
    is_integer_split = is_in(
        f"concat({literal(target_table_path(''))}, target_table_name, '.', split_column)",
        integer_columns,
    )
    slices_df = loader.store.read(SLICE_AUDIT).filter("row_count > 0").drop("status")
    report_filter = f"status = '{LoadStatus.LOADED}' AND row_count > 0 OR status = '{LoadStatus.NO_SPLIT_COLUMN}'"
    return (
        loader.store.read(REQUEST_LOG)
        .join(slices_df, "job_stream_id", "left")
        .filter(report_filter)
        .selectExpr(
            f"substr(target_table_name, {len(schema) + 2}) AS table_name",
            "coalesce(seq_num, -1) AS slice_id",
            *(
                "status",
                "sized_by AS method",
                "estimated_rows",
                "split_column",
                "row_count",
            ),
            *(
                f"if({is_integer_split}, CAST({bound}_value AS BIGINT), NULL) AS {bound}_id"
                for bound in ("min", "max")
            ),
        )
    )


def slice_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows that each stopped load's stored slice predicates would miss, duplicate or wrongly include."""
    return load_requests.check_coverage(
        create_loader(spark, data_dir, registered_jobs=True)
    )


def second_layer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pending postings jobs, merge each target into its second-layer tables, and return the promotion log.

    `layer_tables` defines the second-layer tables and their merge keys; `layer_postings` holds their existing rows.
    """
    layer = SecondLayer.read(read_table(spark, data_dir, "layer_tables"))
    loader = create_loader(spark, data_dir, registered_jobs=True, second_layer=layer)
    layer.start_from(loader.store, read_table(spark, data_dir, "layer_postings"))
    load_requests.load_pending(loader, among="source_table_name = 'source_postings'")
    return loader.store.read(PROMOTION_LOG).drop("logged_at")
