"""Individual staging steps as standalone jobs, each published in a single commit."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quayside.frames import with_columns
from quayside.functions.sql import literal
from quayside.functions.statuses import IS_CDC_PENDING, IS_NEW
from quayside.model import Run
from quayside.operators.change_feed import feed_rows, mark_fed
from quayside.operators.classify import claim_records, get_waiting_records
from quayside.operators.merge import mark_consumed, upsert, with_merge_guard
from quayside.plans.staging_tables import CHANGE_FEED, PRESTAGE, STAGE, PartitionRewrite
from quayside.session import run_concurrently
from quayside.sources.store import Store


def claim_pending_records(store: Store, run: Run) -> DataFrame:
    """Claim all pending records for `run`, so that a staging job with the same run can process them.

    Returns the rewritten records. `is_new` distinguishes new records from those carried over from earlier runs.
    """
    prestage = PartitionRewrite(store, PRESTAGE)
    with store.transaction() as txn:
        return store.read(
            prestage.replace(
                txn, claim_records(with_columns(prestage.rows, is_new=IS_NEW), run)
            )
        )


def merge_pending_records(store: Store, run: Run) -> None:
    """Upsert pending records into the stage without classifying them, skipping those blocked by the merge guard."""
    stage = PartitionRewrite(store, STAGE)
    changes_df = with_merge_guard(
        get_waiting_records(PartitionRewrite(store, PRESTAGE).rows), stage.rows
    ).filter("NOT is_held_back")
    with store.transaction() as txn:
        stage.replace(txn, upsert(stage.rows, changes_df, run))


def append_to_change_feed(store: Store, run: Run) -> None:
    """Atomically append CDC-pending records to the change feed and mark them as published."""
    prestage = PartitionRewrite(store, PRESTAGE)
    with store.transaction() as txn:
        run_concurrently(
            store.spark,
            [
                lambda: txn.append(
                    CHANGE_FEED,
                    feed_rows(prestage.rows.filter(IS_CDC_PENDING), literal(run.time)),
                ),
                lambda: prestage.replace(txn, mark_fed(prestage.rows, run)),
            ],
        )


def acknowledge_stage(store: Store, condition: str = "true") -> None:
    """Mark the stage rows matching `condition` as consumed, which unblocks their deferred changes."""
    stage = PartitionRewrite(store, STAGE)
    with store.transaction() as txn:
        stage.replace(txn, mark_consumed(stage.rows, condition))
