"""Promote loads to the second layer, where incremental loads are merged into complete tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from quayside.frames import with_columns, create_local_df
from quayside.functions.sql import quote_identifier, is_in, case_when
from quayside.model import Run, utc_now
from quayside.operators.marks import ExtractType
from quayside.operators.skew import skew_join
from quayside.plans.loads import (
    LOG_SCHEMAS,
    PROMOTION_LOG,
    SLICE_NUMBER,
    Load,
    LoadStatus,
    PromotionStatus,
)
from quayside.session import summarize_error
from quayside.sources.store import DEFAULT_PARTITION, Store, Table, Transaction

log = logging.getLogger(__name__)

# Maps each second-layer table name to its key columns.
KeyColumnsByTable = Mapping[str, Sequence[str]]


@dataclass(frozen=True)
class SecondLayer:
    """Routes each load to its job's tables in `routes`, defaulting to `<name>/<target name>` keyed by `key`.

    A full load overwrites the table. An incremental load is upserted if the table has a key (null keys never match)
    and appended otherwise. Only upserts rewrite data.
    """

    name: str | None = None
    key: Sequence[str] = ()
    routes: Mapping[str, KeyColumnsByTable] = field(default_factory=dict)

    @classmethod
    def read(cls, layer_tables: DataFrame) -> SecondLayer:
        """Read the routes from a control table of `layer_table`, its source `job_stream_id` and its `key_columns`."""
        routes: dict[str, dict[str, Sequence[str]]] = {}
        for row in layer_tables.collect():
            routes.setdefault(row.job_stream_id, {})[row.layer_table] = (
                row.key_columns or ()
            )
        return cls(routes=routes)

    def start_from(self, store: Store, seed_df: DataFrame) -> None:
        """Create the routed tables from `seed_df`, whose `layer_table` column names each row's destination."""
        table_names = sorted(
            name for keys_by_table in self.routes.values() for name in keys_by_table
        )
        partition_expr = case_when(
            "layer_table",
            {name: str(index) for index, name in enumerate(table_names)},
            "0",
        )
        with store.transaction() as txn:
            routed_df = with_columns(
                seed_df.filter(is_in("layer_table", table_names)),
                layer_table=partition_expr,
            )
            written = txn.write(routed_df, table_names, "layer_table")
            txn.tables |= {
                name: Table(
                    written.schema, {DEFAULT_PARTITION: written.partitions[name]}
                )
                for name in table_names
            }

    def promote(
        self, store: Store, txn: Transaction, loads: Sequence[Load], run: Run
    ) -> None:
        """Promote successful loads and log the outcome per table. A failure on one table does not affect the others."""
        log_entries = []
        for load in loads:
            default_route = (
                {f"{self.name}/{load.job.target_table_name}": self.key}
                if self.name
                else {}
            )
            common_fields = {
                "request_id": run.id,
                "job_stream_id": load.id,
                "staged_rows": load.target_rows,
            }
            for table_name, key_columns in self.routes.get(
                load.id, default_route
            ).items():
                outcome = _promote_load(store, txn, load, table_name, key_columns)
                log_entries.append(
                    common_fields
                    | outcome
                    | {"table_name": table_name, "logged_at": utc_now()}
                )
                if load.promotion != PromotionStatus.FAILED:
                    load.promotion = outcome["status"]
        txn.append(
            PROMOTION_LOG,
            create_local_df(store.spark, log_entries, LOG_SCHEMAS[PROMOTION_LOG]),
        )


def _promote_load(
    store: Store,
    txn: Transaction,
    load: Load,
    table_name: str,
    key_columns: Sequence[str],
) -> dict:
    if load.status != LoadStatus.LOADED:
        return {"status": PromotionStatus.SKIPPED}
    try:
        updated_table = _upsert_increment(
            store, txn, txn.tables.get(table_name), load, key_columns
        )
        row_count = store.read(updated_table).count()
    except Exception as error:
        log.error(
            "%s did not reach %s: %s", load.id, table_name, summarize_error(error)
        )
        return {"status": PromotionStatus.FAILED, "message": summarize_error(error)}
    txn.tables[table_name] = updated_table
    return {"status": PromotionStatus.PROMOTED, "table_rows": row_count}


def _upsert_increment(
    store: Store,
    txn: Transaction,
    table: Table | None,
    load: Load,
    key_columns: Sequence[str],
) -> Table:
    staged_df = store.read(load.recombined).drop(SLICE_NUMBER)
    if missing_columns := [
        column for column in key_columns if column not in staged_df.columns
    ]:
        raise ValueError(f"the load has no key columns {missing_columns}")
    increment = Table(
        staged_df.schema.toDDL(), {DEFAULT_PARTITION: load.recombined.folders}
    )
    if table is None or load.job.load_type == ExtractType.ALL_DATA:
        return increment
    existing_df = store.read(table)
    if dict(existing_df.dtypes) != dict(staged_df.dtypes):
        raise ValueError(
            "the columns of the load differ from those of the second-layer table"
        )
    if not key_columns:
        return table.plus(increment)
    changed_keys = staged_df.selectExpr(*map(quote_identifier, key_columns)).distinct()
    return txn.write(
        skew_join(existing_df, changed_keys, key_columns, "left_anti")
    ).plus(increment)
