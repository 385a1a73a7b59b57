"""Streaming queries over change records.

Results are independent of arrival order and micro-batch size, and late data is never dropped.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quayside.frames import aggregate
from quayside.functions.sql import literal, all_not_null
from quayside.functions.statuses import IS_CDC_PENDING
from quayside.model import RECORD_KEY, STAGE_KEY, Run, utc_now
from quayside.operators.change_feed import feed_rows
from quayside.operators.classify import get_waiting_records
from quayside.operators.compare import with_duplicate_group
from quayside.operators.merge import IS_LATER, upsert
from quayside.plans.staging_tables import CHANGE_FEED, PartitionRewrite
from quayside.sources.store import Store, Transaction
from quayside.streaming.batches import commit_batches

DUPLICATE_COUNTS = "copy_counts"

_DUPLICATE_GROUP_KEY = ("copy_group", *RECORD_KEY, "deleted")


def start_stage_upsert(
    records: DataFrame,
    store: Store,
    *,
    clock: Callable[[], datetime] = utc_now,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts waiting change records into the stage table.

    The stage table serves as the query's state, as it stores the timestamp and ID of each row's current version.
    Each micro-batch rewrites only the stage files that contain one of its keys.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = txn.work_table(batch_df)
        stage_rewrite = PartitionRewrite.for_changes(store, batch_df)
        stage_rewrite.replace(
            txn,
            upsert(
                stage_rewrite.rows,
                batch_df,
                Run(f"upsert-{batch_id}", clock()),
                update_if=IS_LATER,
            ),
        )

    changes_df = get_waiting_records(records).filter(
        all_not_null([*STAGE_KEY, "source_ts"])
    )
    projected_df = changes_df.selectExpr(
        "record_sequence_id",
        *STAGE_KEY,
        "object_id",
        "source_ts",
        "payload_json",
        "deleted",
    )
    return commit_batches(projected_df, store, "upsert", process_batch, every)


def start_change_feed_append(
    records: DataFrame,
    store: Store,
    *,
    clock: Callable[[], datetime] = utc_now,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that appends CDC-pending records to the change feed."""

    def process_batch(txn: Transaction, batch_df: DataFrame, batch_id: int) -> None:
        txn.append(CHANGE_FEED, feed_rows(batch_df, literal(clock())))

    return commit_batches(
        records.filter(IS_CDC_PENDING), store, "feed", process_batch, every
    )


def count_duplicates(
    records: DataFrame, store: Store, *, every: str | None = None
) -> StreamingQuery:
    """Count duplicate changes, however far apart they arrive. Read the result with `read_deduplicated_changes`.

    The state stores a digest per change instead of its payload, and each micro-batch writes only the updated groups.
    """

    def process_batch(txn: Transaction, updates_df: DataFrame, batch_id: int) -> None:
        txn.append(DUPLICATE_COUNTS, updates_df)

    changes_df = with_duplicate_group(get_waiting_records(records))
    counts_df = aggregate(
        changes_df,
        _DUPLICATE_GROUP_KEY,
        record_sequence_id="max(record_sequence_id)",
        copies="count(*)",
    )
    return commit_batches(counts_df, store, "copies", process_batch, every)


def read_deduplicated_changes(store: Store) -> DataFrame:
    """Return one row per duplicate group with its highest sequence ID and record count.

    Neither value ever decreases, so the maximum of each is the latest.
    """
    latest_df = aggregate(
        store.read(DUPLICATE_COUNTS),
        _DUPLICATE_GROUP_KEY,
        record_sequence_id="max(record_sequence_id)",
        copies="max(copies)",
    )
    return latest_df.drop("copy_group")
