"""Assign a status to each waiting change record.

`classify` applies all rules in order with a single shuffle. The functions after it apply one rule each, so that a
backlog can be inspected against that rule in isolation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quayside.frames import aggregate, with_columns
from quayside.functions.sql import literal, all_not_null
from quayside.functions.statuses import IS_BUSY, IS_NEW, IS_WAITING
from quayside.model import RECORD_KEY, Run, Status
from quayside.operators.compare import (
    compare,
    union_with_stage,
    with_duplicate_aggregates,
)
from quayside.operators.skew import skew_join, with_key_aggregates


def get_waiting_records(records: DataFrame) -> DataFrame:
    """Return the records that the next run will process."""
    return records.filter(IS_WAITING)


def claim_records(records: DataFrame, run: Run, condition: str = "true") -> DataFrame:
    """Set the run id on new and waiting records that match `condition`, and mark the waiting ones InProgress."""
    is_claimed = f"{condition} AND ({IS_WAITING} OR {IS_NEW})"
    return with_columns(
        records,
        status=f"if({condition} AND {IS_WAITING}, '{Status.IN_PROGRESS}', status)",
        execution_id=f"if({is_claimed}, {literal(run.id)}, execution_id)",
        txn_id=f"if({is_claimed}, {literal(run.id)}, txn_id)",
    )


def finalize_records(
    classified: DataFrame, run: Run, accepted_status: Status = Status.COMPLETED
) -> DataFrame:
    """Set the final status and run id on accepted records, and release the rest by clearing `execution_id`."""
    is_accepted = f"status = '{Status.IN_PROGRESS}'"
    return with_columns(
        classified,
        status=f"if({is_accepted}, '{accepted_status}', status)",
        execution_id=f"if({is_accepted}, {literal(run.id)}, '')",
        txn_id=literal(run.id),
    )


def classify(
    records: DataFrame,
    stage: DataFrame,
    *,
    key: Sequence[str] = RECORD_KEY,
    fifo: str = "false",
    pass_deleted_keys: bool = False,
) -> DataFrame:
    """Set the status of every record; InProgress means accepted. Other columns are unchanged.

    `fifo` is a SQL predicate on the key. For matching keys, the first loaded change proceeds and the rest are deferred;
    for other keys, the latest by source timestamp wins. `pass_deleted_keys` also skips changes to deleted keys.
    """
    classified = with_columns(
        compare(records, stage, key),
        status=build_status_expr(key, fifo, pass_deleted_keys),
    )
    return classified.selectExpr(*records.columns)


def build_status_expr(
    key: Sequence[str] = RECORD_KEY,
    fifo: str = "false",
    pass_deleted_keys: bool = False,
) -> str:
    """Build the CASE expression that applies the rules, in priority order, to the output of `compare`."""
    return f"""CASE
        WHEN NOT {all_not_null(key)} THEN '{Status.IN_PROGRESS}'
        WHEN is_resent THEN '{Status.BATCH_DUPLICATE}'
        WHEN is_staged THEN '{Status.STAGE_DUPLICATE}'
        WHEN {fifo} AND record_sequence_id > first_id THEN '{Status.DEFERRED}'
        WHEN NOT {fifo} AND source_ts < latest_ts THEN '{Status.PASSED}'
        WHEN source_ts <= stage_ts THEN '{Status.PASSED}'
        WHEN {pass_deleted_keys} AND stage_deleted THEN '{Status.PASSED}'
        WHEN stage_busy THEN '{Status.DEFERRED}'
        ELSE '{Status.IN_PROGRESS}'
    END"""


def find_resent_records(records: DataFrame) -> DataFrame:
    """Return the records that have a later duplicate, with the last duplicate's id as `kept_sequence_id`."""
    compared = with_duplicate_aggregates(
        records, kept_sequence_id="max(record_sequence_id)"
    )
    return compared.filter("record_sequence_id < kept_sequence_id")


def find_staged_records(records: DataFrame, stage: DataFrame) -> DataFrame:
    """Return the records that have the same key and content as a stage row."""
    compared = with_duplicate_aggregates(
        union_with_stage(records, stage), is_staged="max(in_stage)"
    )
    return compared.filter("is_staged AND NOT in_stage").selectExpr(*records.columns)


def mark_latest(records: DataFrame) -> DataFrame:
    """Mark a record Passed if its key has one with a later source timestamp, and InProgress otherwise."""
    compared = with_key_aggregates(records, RECORD_KEY, _latest="max(source_ts)")
    status_expr = f"if(source_ts < _latest, '{Status.PASSED}', '{Status.IN_PROGRESS}')"
    return with_columns(compared, status=status_expr).drop("_latest")


def mark_oldest(records: DataFrame) -> DataFrame:
    """Mark a record Deferred if its key has one that was loaded earlier, and InProgress otherwise."""
    compared = with_key_aggregates(
        records, RECORD_KEY, _first="min(record_sequence_id)"
    )
    status_expr = (
        f"if(record_sequence_id > _first, '{Status.DEFERRED}', '{Status.IN_PROGRESS}')"
    )
    return with_columns(compared, status=status_expr).drop("_first")


def find_stale_records(records: DataFrame, stage: DataFrame) -> DataFrame:
    """Return the records that are no newer than their key's `stage_source_ts`."""
    latest_staged = aggregate(stage, RECORD_KEY, stage_source_ts="max(source_ts)")
    return skew_join(records, latest_staged, RECORD_KEY, "inner").filter(
        "source_ts <= stage_source_ts"
    )


def find_records_with_deleted_keys(records: DataFrame, stage: DataFrame) -> DataFrame:
    """Return the records whose key is soft-deleted in the stage, marked Passed."""
    return with_columns(
        _semi_join_on_key(records, stage.filter("deleted = 'Y'")),
        status=literal(Status.PASSED),
    )


def find_records_with_busy_keys(records: DataFrame, stage: DataFrame) -> DataFrame:
    """Return the records whose key has a stage row the consumer has not finished processing, marked Deferred."""
    return with_columns(
        _semi_join_on_key(records, stage.filter(IS_BUSY)),
        status=literal(Status.DEFERRED),
    )


def _semi_join_on_key(records: DataFrame, stage: DataFrame) -> DataFrame:
    return skew_join(
        records, stage.selectExpr(*RECORD_KEY).distinct(), RECORD_KEY, "left_semi"
    )
