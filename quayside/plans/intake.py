"""Ingestion jobs: load landing lines into the pre-stage, validate them in a dry run, and load manifests."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from quayside.frames import aggregate, with_columns
from quayside.functions.sql import literal
from quayside.model import Run
from quayside.objects import CHANGE_FEED_OBJECT, ObjectConfig
from quayside.operators import intake, ledgers
from quayside.operators.sizing import repartition_small_input
from quayside.operators.skew import skew_join
from quayside.plans.staging_tables import (
    ERROR_LEDGER,
    FILE_LOG,
    LOADED_FILES,
    PRESTAGE,
    PRESTAGE_COLUMNS,
    PRESTAGE_SCHEMA,
)
from quayside.session import run_concurrently
from quayside.sources.store import DEFAULT_PARTITION, Store, Table, Transaction

LOAD_ERRORS = "load_errors"
MANIFEST_CONTENTS = "manifest_contents"

_LAST_SEQUENCE_ID = "last_sequence_id"


@dataclass(frozen=True)
class DeliveryStats:
    """The number of files and lines received for one object."""

    files: int = 0
    lines: int = 0


@dataclass(frozen=True)
class IntakeResult:
    """The records stored by a load, and its delivery stats keyed by object name."""

    records: DataFrame
    deliveries: dict[str, DeliveryStats]


def load_lines(
    store: Store, lines_df: DataFrame, object_config: ObjectConfig, run: Run
) -> IntakeResult:
    """Run `add_lines` in its own transaction."""
    with store.transaction() as txn:
        return add_lines(store, txn, lines_df, object_config, run)


def add_lines(
    store: Store,
    txn: Transaction,
    lines_df: DataFrame,
    object_config: ObjectConfig,
    run: Run,
    *,
    reload: bool = False,
) -> IntakeResult:
    """Append valid records to the pre-stage and rejected lines to the error ledger, and log the files.

    Lines outside the folders in `object_config` are ignored. Previously loaded files are also skipped unless
    `reload` is set, which makes reruns idempotent.
    """
    incoming_files_df = with_columns(
        intake.list_files(lines_df, object_config), txn_id=literal(run.id)
    )
    if LOADED_FILES in store.tables and not reload:
        incoming_files_df = incoming_files_df.join(
            store.read(LOADED_FILES), "file_path", "left_anti"
        )
    files_df, last_id = run_concurrently(
        store.spark,
        [
            partial(txn.append, LOADED_FILES, incoming_files_df, run.id),
            partial(_get_last_sequence_id, store),
        ],
    )
    object_totals_df = aggregate(
        files_df, ["object_name"], files="count(*)", lines="sum(lines)"
    )
    totals, sequence = run_concurrently(
        store.spark, [object_totals_df.collect, partial(intake.LineSequence, files_df)]
    )
    txn.notes[_LAST_SEQUENCE_ID] = last_id + sequence.length
    if not totals and ERROR_LEDGER in store.tables:
        return IntakeResult(store.read(Table(PRESTAGE_SCHEMA)), {})

    numbered_df = sequence.number(
        intake.filter_feed_lines(intake.repartition_lines(lines_df), object_config),
        last_id,
    )
    parsed_df = intake.apply_text_replacements(
        intake.parse_lines(numbered_df), object_config, "feed_object"
    )
    audited_df = with_columns(
        ledgers.with_line_audit(parsed_df),
        execution_id="''",
        txn_id="CAST(NULL AS STRING)",
        created_ts=literal(run.time),
        last_updated=literal(run.time),
        cdc_status=f"if(object_name = {literal(CHANGE_FEED_OBJECT)}, 'UNPROCESSED', NULL)",
        cdc_exec_id="CAST(NULL AS STRING)",
        loaded_by=literal(run.id),
    ).selectExpr(*PRESTAGE_COLUMNS, "feed_object", "line_table", "error")

    # Parse and write the lines only once. The pre-stage reuses the files of the "loaded" partition without
    # rewriting them, and the ledgers read only the columns they need.
    written_table = txn.write(
        audited_df, ["loaded", "rejected"], "if(load_pass IS NULL, 1, 0)"
    )
    loaded_table = Table(
        PRESTAGE_SCHEMA, {DEFAULT_PARTITION: written_table.partitions["loaded"]}
    )
    txn.add(PRESTAGE, loaded_table)
    stored_df = store.read(written_table)
    run_concurrently(
        store.spark,
        [
            lambda: txn.append(ERROR_LEDGER, ledgers.error_ledger(stored_df, run)),
            lambda: txn.append(
                FILE_LOG, ledgers.build_file_log(stored_df, run), run.id
            ),
        ],
    )
    return IntakeResult(
        store.read(loaded_table),
        {row.object_name: DeliveryStats(row.files, row.lines) for row in totals},
    )


def _get_last_sequence_id(store: Store) -> int:
    """Return the highest sequence ID assigned so far. Only the first load has to scan the pre-stage for it."""
    if _LAST_SEQUENCE_ID in store.notes:
        return store.notes[_LAST_SEQUENCE_ID]
    return (
        store.read(PRESTAGE)
        .selectExpr("greatest(max(record_sequence_id), 0)")
        .first()[0]
    )


def validate_lines(
    store: Store, lines_df: DataFrame, object_config: ObjectConfig, run: Run
) -> DataFrame:
    """Dry-run a load: append the lines it would reject to the load error report and return them, loading no records."""
    parsed_df = intake.parse_lines(
        intake.with_feed_metadata(
            repartition_small_input(lines_df, *intake.LINE_KEY), object_config
        )
    )
    report_df = with_columns(
        intake.get_rejected_lines(parsed_df),
        txn_id=literal(run.id),
        logged_at=literal(run.time),
    )
    return store.append(LOAD_ERRORS, report_df)


def load_manifests(store: Store, lines_df: DataFrame) -> DataFrame:
    """Append the manifests that are not yet in the contents table, and return the new rows."""
    if MANIFEST_CONTENTS in store.tables:
        lines_df = skew_join(
            lines_df,
            store.read(MANIFEST_CONTENTS).select("file_path").distinct(),
            ["file_path"],
            "left_anti",
        )
    return store.append(MANIFEST_CONTENTS, intake.parse_manifests(lines_df))
