"""Ingestion queries for landing lines and manifests: parsing, repair, validation and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.model import RECORD_FIELDS
from quayside.objects import ObjectConfig, read_replacements
from quayside.operators import intake, ledgers
from quayside.operators.audits import reconcile_files
from quayside.operators.intake import LINE_KEY
from quayside.operators.sizing import repartition_small_input
from quayside.plans.intake import load_lines, load_manifests, validate_lines
from quayside.plans.staging_tables import ERROR_LEDGER, FILE_LOG
from quayside.queries.common import (
    RUN,
    create_store,
    read_objects,
    read_tables,
    create_staging_store,
)
from quayside.sources.tables import read_table


def _read_feed_lines(
    spark: SparkSession, data_dir: str, object_config: ObjectConfig | None = None
) -> DataFrame:
    lines_df = repartition_small_input(
        read_table(spark, data_dir, "landing_lines"), *LINE_KEY
    )
    return intake.filter_feed_lines(
        lines_df, object_config or read_objects(spark, data_dir)
    )


def line_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each line into prefix, cleaned payload and suffix, even if the payload contains delimiters or braces."""
    split_df = intake.split_lines(_read_feed_lines(spark, data_dir))
    return split_df.selectExpr(
        *LINE_KEY, "string_prefix", "string_payload AS payload_json", "string_suffix"
    )


def payload_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's payload after first-pass repairs, and whether the result is a valid JSON object."""
    repaired_df = intake.repair_payloads(_read_feed_lines(spark, data_dir))
    return repaired_df.selectExpr(
        *LINE_KEY, "repaired_payload AS payload_json", "is_repaired AS is_valid"
    )


def first_pass_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse lines by field position and return the records with a valid timestamp and a repairable payload."""
    return intake.parse_first_pass(_read_feed_lines(spark, data_dir))


def second_pass_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid records skipped by the first pass, mostly those whose payload is already JSON."""
    return intake.parse_second_pass(_read_feed_lines(spark, data_dir))


def string_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-deleted records with timestamp and payload as strings, for inspection before type conversion."""
    return intake.parse_text_records(_read_feed_lines(spark, data_dir))


def malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines missing a payload or trailing status. This quick check is much cheaper than a dry run."""
    return intake.find_malformed_lines(_read_feed_lines(spark, data_dir))


def payload_text_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each object's text replacements to its pre-stage payloads and flag those that changed."""
    records_df, rules_df = read_tables(
        spark, data_dir, "prestage_records", "text_replacements"
    )
    replaced_df = intake.apply_text_replacements(
        records_df, ObjectConfig((), read_replacements(rules_df)), "object_name"
    )
    return replaced_df.selectExpr("record_sequence_id", "payload_json", "changed")


def two_pass_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all feeds into the pre-stage, quarantine rejected lines, and return the new records as stored."""
    store = create_staging_store(spark, data_dir)
    object_config = read_objects(spark, data_dir, replacements=True)
    loaded_df = load_lines(
        store, read_table(spark, data_dir, "landing_lines"), object_config, RUN
    ).records
    return loaded_df.selectExpr(
        *LINE_KEY, "record_sequence_id", "load_pass", "file_name", *RECORD_FIELDS
    )


def validate_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a load and return the stored report of the lines it would reject, with reasons."""
    lines_df = read_table(spark, data_dir, "landing_lines")
    return validate_lines(
        create_store(spark), lines_df, read_objects(spark, data_dir), RUN
    ).drop("txn_id", "logged_at")


def file_table_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the file log: counts of lines received and records loaded per file and source table."""
    audited_df = ledgers.with_line_audit(
        intake.parse_lines(_read_feed_lines(spark, data_dir))
    )
    return (
        create_store(spark)
        .append(FILE_LOG, ledgers.build_file_log(audited_df, RUN))
        .drop("txn_id")
    )


def unloaded_line_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the error ledger: each line excluded from the run's batch, with its key if parseable."""
    audited_df = ledgers.with_line_audit(
        intake.parse_lines(_read_feed_lines(spark, data_dir))
    )
    return (
        create_store(spark)
        .append(ERROR_LEDGER, ledgers.error_ledger(audited_df, RUN))
        .drop("reason", "logged_at")
    )


def line_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each feed's line count against the number of records loaded by each pass."""
    object_config = read_objects(spark, data_dir)
    return ledgers.reconcile_lines(
        intake.parse_lines(_read_feed_lines(spark, data_dir, object_config)),
        object_config,
    )


def manifest_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive manifests and return the stored archive contents table."""
    return load_manifests(
        create_store(spark), read_table(spark, data_dir, "manifest_lines")
    )


def manifest_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per file name, whether it is listed in a manifest and whether it landed or was loaded."""
    manifests_df, lines_df, records_df = read_tables(
        spark, data_dir, "manifest_lines", "landing_lines", "prestage_records"
    )
    return reconcile_files(intake.parse_manifests(manifests_df), lines_df, records_df)
