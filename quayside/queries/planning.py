"""Bulk load planning queries: job control, catalog metadata, statistics, slice bounds and watermarks."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from quayside.functions.sql import literal, is_in
from quayside.operators import catalog, job_control, marks, profiling, slicing
from quayside.plans.load_requests import check_job_list
from quayside.queries.common import (
    LOCAL,
    RUN,
    create_local_database,
    create_store,
    read_tables,
)
from quayside.session import run_concurrently
from quayside.sources.tables import read_table


def job_list_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and validate the entries of all parameter files. Invalid lines are also stored as rejected."""
    return check_job_list(create_store(spark), read_table(spark, data_dir, "job_lines"))


def job_lookup_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registered load job for each source table."""
    job_columns = (
        "job_stream_id",
        "job_group_id",
        "target_table_name",
        "incremental_column",
        "where_clause",
    )
    jobs_df = job_control.get_main_jobs(
        read_table(spark, data_dir, "job_streams"), job_columns
    )
    return jobs_df.fillna("", ["incremental_column", "where_clause"])


def job_start_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether a new request would resume, start, skip or re-register each job."""
    return job_control.get_start_decisions(read_table(spark, data_dir, "job_streams"))


def pending_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the work to rerun on restart: unfinished slices of waiting jobs, plus interrupted jobs."""
    return job_control.get_pending_work(read_table(spark, data_dir, "job_streams"))


def schema_presence_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the catalog has typed columns for each source table, resolving view schemas."""
    return catalog.check_presence(
        *read_tables(spark, data_dir, "job_streams", "view_schemas", "catalog_columns")
    )


def latest_table_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's latest row count, the age of that statistic and the table size."""
    return catalog.get_latest_statistics(
        read_table(spark, data_dir, "table_stats"), RUN.time
    )


def row_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate row counts from statistics. Only accessible tables without usable statistics get an exact count."""
    estimates_df = catalog.estimate_rows(
        *read_tables(spark, data_dir, "catalog_columns", "table_stats"), RUN.time
    )
    database = create_local_database(spark, data_dir)
    needs_count = f"method = 'count_needed' AND db_name = {literal(LOCAL)} AND {is_in('table_name', database.names)}"
    table_name_rows = (
        estimates_df.filter(needs_count).select("table_name").distinct().collect()
    )
    tables = database.tables(row.table_name for row in table_name_rows)
    row_counts = run_concurrently(spark, [df.count for df in tables.values()])
    return catalog.with_exact_counts(estimates_df, LOCAL, dict(zip(tables, row_counts)))


def slice_count_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each table's slice count under the Oracle and Teradata rules."""
    return catalog.compute_slice_counts(read_table(spark, data_dir, "table_stats"))


def split_column_unique_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose each Oracle table's split column from its narrowest unique index, or else by highest cardinality."""
    return catalog.choose_oracle_split_column(
        read_table(spark, data_dir, "catalog_columns")
    )


def split_column_primary_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose each Teradata table's split column from its primary index, preferring numeric and temporal types to text."""
    return catalog.choose_teradata_split_column(
        read_table(spark, data_dir, "catalog_columns")
    )


def ingestion_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan each pending load from metadata alone: size, slice count and split column, or the reason it is blocked."""
    metadata_dfs = read_tables(
        spark, data_dir, "job_streams", "view_schemas", "catalog_columns", "table_stats"
    )
    return catalog.plan_pending_loads(*metadata_dfs, RUN.time)


def _read_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "source_postings")


def split_column_from_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the postings columns as split candidates by exact distinct count."""
    return profiling.rank_split_columns(_read_postings(spark, data_dir))


def approx_column_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute column statistics for the postings, with approximate distinct counts (about 1% error)."""
    return profiling.estimate_distinct_counts(_read_postings(spark, data_dir))


def equal_count_bounds(
    spark: SparkSession, data_dir: str, num_buckets: int = 20
) -> DataFrame:
    """Compute exact equal-count bucket bounds for a numeric, a timestamp and a string column of the postings."""
    postings_df = _read_postings(spark, data_dir)

    def compute_bounds(column: str, suffix: str) -> DataFrame:
        return slicing.compute_equal_count_buckets(
            postings_df, column, num_buckets
        ).selectExpr(
            f"'{column}' AS split_column",
            "bucket",
            "row_count",
            f"min_value AS min_{suffix}",
            f"max_value AS max_{suffix}",
        )

    type_suffixes = {
        "account_id": "number",
        "updated_at": "time",
        "document_no": "text",
    }
    bounds_dfs = run_concurrently(
        spark,
        [
            partial(compute_bounds, column, suffix)
            for column, suffix in type_suffixes.items()
        ],
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        bounds_dfs,
    )


def rank_bucket_bounds(
    spark: SparkSession, data_dir: str, num_buckets: int = 10
) -> DataFrame:
    """Bucket posting dates by rank, so that a date never spans two buckets."""
    return slicing.compute_rank_buckets(
        _read_postings(spark, data_dir), "posting_date", num_buckets
    )


def slice_plan(spark: SparkSession, data_dir: str, num_slices: int = 30) -> DataFrame:
    """Slice the postings by the skewed, nullable `account_id` and store each slice's predicate, bounds and row count."""
    postings_df = _read_postings(spark, data_dir)
    slice_stats_df = slicing.slice_by_equal_count(
        postings_df, "account_id", num_slices
    ).measure(postings_df)
    return create_store(spark).append("slice_plans", slice_stats_df).drop("condition")


def approx_slice_bounds(
    spark: SparkSession, data_dir: str, num_slices: int = 20
) -> DataFrame:
    """Slice the postings by approximate quantiles of `updated_at` and return the slices with exact row counts."""
    return slicing.compute_approx_slices(
        _read_postings(spark, data_dir), "updated_at", num_slices
    )


def high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current watermark of each incremental column in the local database, classified as time or ID."""
    incremental_columns = marks.get_incremental_columns(
        read_table(spark, data_dir, "job_streams"), LOCAL
    )
    return marks.compute_watermarks(
        incremental_columns, create_local_database(spark, data_dir).tables()
    )


def incremental_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a daily incremental load and report the postings extracted, read twice and missed per commit date."""
    return marks.simulate_daily_loads(
        _read_postings(spark, data_dir), "updated_at", "committed_at"
    )
