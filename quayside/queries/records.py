"""Queries on the pre-stage and stage tables: classification rules, the merge, ledgers and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import audits, classify, ledgers
from quayside.operators.merge import with_merge_guard
from quayside.plans import staging_steps
from quayside.plans.staging_tables import CHANGE_FEED, RECORD_COUNTS, RECORD_LIST
from quayside.queries.common import (
    KEY_COLUMNS,
    RUN,
    STAGE_KEY_COLUMNS,
    create_store,
    read_published_stage,
    create_staging_store,
)
from quayside.sources.tables import read_table

_VERDICT_COLUMNS = ("record_sequence_id", "status")


def _read_prestage(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prestage_records")


def _read_pending_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify.get_waiting_records(_read_prestage(spark, data_dir))


def _read_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stage_records")


def claim_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim the pending records for a run and return the stored status and IDs of every record."""
    claimed_df = staging_steps.claim_pending_records(
        create_staging_store(spark, data_dir), RUN
    )
    return claimed_df.selectExpr(*_VERDICT_COLUMNS, "execution_id", "txn_id", "is_new")


def batch_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicates within the pending batch, each with the ID of the last occurrence, which is retained."""
    return classify.find_resent_records(
        _read_pending_records(spark, data_dir)
    ).selectExpr("record_sequence_id", "kept_sequence_id")


def stage_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pending records that duplicate an existing stage row."""
    duplicates_df = classify.find_staged_records(
        _read_pending_records(spark, data_dir), _read_stage(spark, data_dir)
    )
    return duplicates_df.selectExpr("record_sequence_id", *KEY_COLUMNS)


def latest_change_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pending records, marking each as Passed if its key has a change with a later source timestamp."""
    return classify.mark_latest(_read_pending_records(spark, data_dir)).selectExpr(
        *_VERDICT_COLUMNS
    )


def oldest_change_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pending records, marking each as Deferred unless it was the first loaded for its key."""
    return classify.mark_oldest(_read_pending_records(spark, data_dir)).selectExpr(
        *_VERDICT_COLUMNS
    )


def stale_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pending records that are no newer than the latest stage row for their key."""
    stale_df = classify.find_stale_records(
        _read_pending_records(spark, data_dir), _read_stage(spark, data_dir)
    )
    return stale_df.selectExpr("record_sequence_id", "source_ts", "stage_source_ts")


def deleted_key_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pending records that would be skipped by the optional rule for keys soft-deleted in the stage."""
    skipped_df = classify.find_records_with_deleted_keys(
        _read_pending_records(spark, data_dir), _read_stage(spark, data_dir)
    )
    return skipped_df.selectExpr("record_sequence_id", *KEY_COLUMNS, "status")


def busy_key_deferral(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pending records deferred because the consumer has not finished processing their key's stage row."""
    deferred_df = classify.find_records_with_busy_keys(
        _read_pending_records(spark, data_dir), _read_stage(spark, data_dir)
    )
    return deferred_df.selectExpr("record_sequence_id", *KEY_COLUMNS, "status")


def classify_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify pending records as duplicate, stale, deferred or accepted, keeping the latest change per key."""
    return classify.classify(
        _read_pending_records(spark, data_dir), _read_stage(spark, data_dir)
    ).selectExpr(*_VERDICT_COLUMNS)


def classify_fifo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify pending records as duplicate, stale, deferred or accepted, in load order (FIFO) per key."""
    return classify.classify(
        _read_pending_records(spark, data_dir),
        _read_stage(spark, data_dir),
        fifo="true",
    ).selectExpr(*_VERDICT_COLUMNS)


def classify_deleted_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify records as in `classify_latest`, enabling the optional rule that skips changes to deleted keys."""
    classified_df = classify.classify(
        _read_pending_records(spark, data_dir),
        _read_stage(spark, data_dir),
        pass_deleted_keys=True,
    )
    return classified_df.selectExpr(*_VERDICT_COLUMNS)


def merge_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pending records that would overwrite a newer stage row that is soft-deleted or not fully processed."""
    guarded_df = with_merge_guard(
        _read_pending_records(spark, data_dir), _read_stage(spark, data_dir)
    )
    return guarded_df.filter("is_held_back").selectExpr(
        "record_sequence_id", "source_ts", "guard_source_ts"
    )


def stage_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all pending records allowed by the merge guard and return the published stage."""
    store = create_staging_store(spark, data_dir)
    staging_steps.merge_pending_records(store, RUN)
    return read_published_stage(store)


def change_feed_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append unpublished records to the change feed, update their CDC status, and return the stored feed."""
    store = create_staging_store(spark, data_dir)
    staging_steps.append_to_change_feed(store, RUN)
    return store.read(CHANGE_FEED)


def get_run_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pre-stage records by status for each past run."""
    return ledgers.summarize_run_outcomes(_read_prestage(spark, data_dir))


def get_run_record_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the lineage ledger that maps each business object and table key to its run and file."""
    return create_store(spark).append(
        RECORD_LIST, ledgers.build_record_list(_read_prestage(spark, data_dir))
    )


def get_record_count_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the ledger of record counts per run, business object and file."""
    return create_store(spark).append(
        RECORD_COUNTS, ledgers.build_record_counts(_read_prestage(spark, data_dir))
    )


def get_source_time_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last line number per run, business object, table, source timestamp (to the second) and file."""
    return ledgers.get_last_lines_by_source_time(_read_prestage(spark, data_dir))


def get_deferred_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each key's deferred record count, earliest load time, and whether a stage row still blocks it."""
    backlog_df = audits.summarize_deferred_keys(
        _read_prestage(spark, data_dir), _read_stage(spark, data_dir)
    )
    return backlog_df.selectExpr(
        *KEY_COLUMNS,
        "deferred_records",
        "next_sequence_id",
        "waiting_since",
        "is_blocked",
    )


def audit_stage_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keys whose stage row is missing, duplicated, stale or inconsistent with their latest completed change."""
    findings_df = audits.find_unapplied_changes(
        _read_prestage(spark, data_dir), _read_stage(spark, data_dir)
    )
    return findings_df.selectExpr(
        *STAGE_KEY_COLUMNS, "record_sequence_id", "stage_rows", "finding"
    )
