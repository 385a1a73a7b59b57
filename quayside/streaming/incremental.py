"""Streaming incremental load of newly committed source rows.

A batch load filters on an advancing high-water mark, so it misses rows committed after the mark has passed their
update time. Here the streaming source tracks which rows are new, and only the initial mark is used as a filter.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quayside.operators.marks import (
    ExtractType,
    above_watermark_predicate,
    high_watermark_expr,
)
from quayside.plans.loads import target_table_path
from quayside.sources.store import Store, Transaction
from quayside.streaming.batches import commit_batches


def copy_new_rows(
    rows: DataFrame,
    store: Store,
    target: str,
    column: str,
    starting_mark: datetime,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Append rows whose timestamp `column` is after `starting_mark` to `target`, advancing its high-water mark."""

    def process_batch(txn: Transaction, batch_df: DataFrame, batch_id: int) -> None:
        selected_count = batch_df.count()
        written_df = txn.append(target_table_path(target), batch_df)
        written_count, batch_watermark = written_df.selectExpr(
            "count(*)", high_watermark_expr(column, ExtractType.DATE)
        ).collect()[0]
        if written_count != selected_count:
            raise RuntimeError(
                f"batch {batch_id} selected {selected_count} rows but wrote {written_count}"
            )
        current_watermark = get_high_water_mark(store, target) or starting_mark.replace(
            microsecond=0
        )
        txn.notes[_high_water_mark_key(target)] = max(
            current_watermark, batch_watermark or current_watermark
        ).isoformat()

    return commit_batches(
        rows.filter(above_watermark_predicate(rows.schema, column, starting_mark)),
        store,
        f"copy-{target}",
        process_batch,
        every,
    )


def get_high_water_mark(store: Store, target: str) -> datetime | None:
    """Return the high-water mark of `target` in whole seconds, or None if none is stored."""
    watermark = store.notes.get(_high_water_mark_key(target))
    return datetime.fromisoformat(watermark) if watermark else None


def _high_water_mark_key(target: str) -> str:
    return f"mark/{target}"
