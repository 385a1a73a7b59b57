"""End-to-end staging runs, simulated failures and restarts, and backlog processing jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from quayside.frames import aggregate
from quayside.functions.sql import literal
from quayside.model import Status
from quayside.objects import CHANGE_FEED_OBJECT, FAMILY_FEED
from quayside.operators.change_feed import feed_rows
from quayside.operators.skew import skew_join
from quayside.plans.backlog import backfill_by_day, drain_fifo
from quayside.plans.staging import MergeFailed, StagingJob
from quayside.plans.staging_tables import (
    CHANGE_FEED,
    ERROR_LEDGER,
    EXECUTION_LOG,
    LOADED_FILES,
    PRESTAGE,
    RUN_SUMMARY,
)
from quayside.queries.common import (
    KEY_COLUMNS,
    RUN,
    read_published_stage,
    read_objects,
    create_staging_store,
)
from quayside.sources.store import Store
from quayside.sources.tables import read_table

log = logging.getLogger(__name__)

_IS_NEW = f"loaded_by <=> {literal(RUN.id)}"


def _run_staging(spark: SparkSession, data_dir: str, *object_names: str) -> Store:
    """Run staging on the landing lines of the given objects (all by default) and return the store."""
    objects = read_objects(spark, data_dir, replacements=True)
    job = StagingJob(
        create_staging_store(spark, data_dir), objects, RUN, object_names or None
    )
    job.execute(read_table(spark, data_dir, "landing_lines"))
    return job.store


def staging_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, classify and merge the changes of all objects, write the ledgers, and return the published stage."""
    return read_published_stage(_run_staging(spark, data_dir))


def staging_run_one_object(
    spark: SparkSession, data_dir: str, object_name: str = "CUSTOMER"
) -> DataFrame:
    """Run staging for one object and return the final status of its existing and newly loaded records."""
    records_df = (
        _run_staging(spark, data_dir, object_name)
        .read(PRESTAGE)
        .filter(f"object_name = {literal(object_name.upper())}")
    )
    lineage_columns = (
        "record_sequence_id",
        f"{_IS_NEW} AS is_new",
        "file_name",
        "line_number",
    )
    return records_df.selectExpr(
        *lineage_columns, *KEY_COLUMNS, "source_ts", "status", "execution_id", "txn_id"
    )


def staging_run_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run staging for orders and return the rows appended to their change feed."""
    store = _run_staging(spark, data_dir, CHANGE_FEED_OBJECT)
    if CHANGE_FEED not in store.tables:
        return feed_rows(store.read(PRESTAGE).filter("false"), literal(RUN.time)).drop(
            "execution_id"
        )
    return store.read(CHANGE_FEED).drop("execution_id")


def staging_run_family_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stage after a product family run, which first clears the family's tables if it has pending records."""
    return read_published_stage(_run_staging(spark, data_dir, FAMILY_FEED))


def staging_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run staging for all objects and return the stored file, line and status counts per object."""
    return (
        _run_staging(spark, data_dir).read(RUN_SUMMARY).drop("started_at", "ended_at")
    )


def staging_execution_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run staging for all objects and return the stored execution log with one row per loaded file."""
    store = _run_staging(spark, data_dir)
    files_df = store.read(LOADED_FILES).withColumnRenamed("txn_id", "execution_id")
    log_entries_df = skew_join(
        files_df, store.read(EXECUTION_LOG), ["execution_id", "object_name"], "inner"
    )
    return log_entries_df.select(
        "execution_id", "object_name", "file_path", "merged_rows", "status"
    )


def staging_redrive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify and merge pending pre-stage records without reading landing files, and return the published stage."""
    job = StagingJob(
        create_staging_store(spark, data_dir), read_objects(spark, data_dir), RUN
    )
    job.execute(lines=None)
    return read_published_stage(job.store)


class FailingMergeJob(StagingJob):
    """A staging job whose merge always raises, used to check the stored state after a failure."""

    def merged_stage(self, stage_df: DataFrame, records_df: DataFrame) -> DataFrame:
        raise RuntimeError("failure drill")


def staging_run_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redrive with a failing merge and return the stored statuses. Accepted records are marked as Error."""
    job = FailingMergeJob(
        create_staging_store(spark, data_dir), read_objects(spark, data_dir), RUN
    )
    try:
        job.execute(lines=None)
    except MergeFailed as exc:
        log.warning("%s", exc)
    return job.store.read(PRESTAGE).selectExpr(
        "record_sequence_id", "status", "execution_id", "txn_id"
    )


def staging_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart a run after its load and again after its merge, then return the final stored row counts per file."""
    store_dir = create_staging_store(spark, data_dir).folder
    objects = read_objects(spark, data_dir, replacements=True)
    lines_df = read_table(spark, data_dir, "landing_lines")

    def start_job() -> StagingJob:
        job = StagingJob(Store(store_dir), objects, RUN)
        job.load(lines_df)
        return job

    start_job()
    start_job().merge()
    start_job().execute(lines_df)

    store = Store(store_dir)
    is_accepted_expr = (
        f"status = '{Status.COMPLETED}' AND txn_id = {literal(RUN.id)} AS is_accepted"
    )
    records_df = (
        store.read(PRESTAGE)
        .filter(_IS_NEW)
        .selectExpr("file_path", "true AS is_record", is_accepted_expr)
    )
    errors_df = store.read(ERROR_LEDGER).selectExpr(
        "file_path", "false AS is_record", "false AS is_accepted"
    )
    return aggregate(
        records_df.union(errors_df),
        ["file_path"],
        prestage_rows="count_if(is_record)",
        completed_rows="count_if(is_accepted)",
        error_rows="count_if(NOT is_record)",
    )


def fifo_drain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all pending changes in load order and return each record's final status and the redrive that set it."""
    return drain_fifo(create_staging_store(spark, data_dir), RUN).selectExpr(
        "record_sequence_id", "status", "round_number"
    )


def daily_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the backlog with one latest-wins run per load date and return the stored daily summaries."""
    return backfill_by_day(create_staging_store(spark, data_dir), RUN).drop("txn_id")
