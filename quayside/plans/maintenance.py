"""Store maintenance: compact the small files that accumulate over many runs."""

from __future__ import annotations

from quayside.plans.loads import slices_table_path
from quayside.plans.staging import OPEN_RUN
from quayside.plans.staging_tables import HISTORY_PARTITION_PREFIX, PRESTAGE, STAGE
from quayside.sources.store import DEFAULT_PARTITION, Store


def compact(store: Store, table_name: str) -> None:
    """Compact a ledger's small appends, or the pre-stage history, into one folder of full-sized files."""
    if OPEN_RUN in store.notes:
        raise RuntimeError(
            "finish the open staging run first; it still looks up its own partitions"
        )
    if (
        table_name not in store.tables
        or table_name == STAGE
        or table_name.startswith(slices_table_path(""))
    ):
        raise ValueError(f"there is no append-only table {table_name}")
    table = store.tables[table_name]
    target_partition = (
        HISTORY_PARTITION_PREFIX if table_name == PRESTAGE else DEFAULT_PARTITION
    )
    to_compact = table.only(
        partition
        for partition in table.partitions
        if partition.startswith(target_partition)
    )
    if len(to_compact.folders) > 1:
        with store.transaction() as txn:
            compacted = txn.write(
                store.read(to_compact).hint("rebalance"), [target_partition]
            )
            txn.tables[table_name] = table.without(to_compact.partitions).plus(
                compacted
            )
