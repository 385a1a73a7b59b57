"""Staging table definitions and their partition layout.

Stage and pre-stage are partitioned by object, so a run rewrites only its own objects. Finalized pre-stage records
move to a history partition for the run that finalized them, which later runs neither read nor rewrite. Newly loaded
rows and rows imported from existing data stay in the default partition until a run repartitions them.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.frames import aggregate
from quayside.functions.sql import is_in, case_when
from quayside.functions.statuses import IS_CDC_PENDING, IS_FINAL
from quayside.model import STAGE_KEY, Run
from quayside.operators.skew import skew_join
from quayside.sources.store import DEFAULT_PARTITION, Store, Table, Transaction
from quayside.sources.tables import SCHEMAS

PRESTAGE = "prestage"
STAGE = "stage"
CHANGE_FEED = "change_feed"
LOADED_FILES = "loaded_files"
FILE_LOG = "file_log"
ERROR_LEDGER = "error_ledger"
RUN_SUMMARY = "run_summary"
EXECUTION_LOG = "execution_log"
RECORD_COUNTS = "record_counts"
RECORD_LIST = "record_list"

# The stored tables add lineage columns, which are null for rows imported from existing data.
PRESTAGE_SCHEMA = (
    SCHEMAS["prestage_records"] + ", file_path string, load_pass int, loaded_by string"
)
STAGE_SCHEMA = SCHEMAS["stage_records"] + ", record_sequence_id bigint"

PRESTAGE_COLUMNS = tuple(column.split()[0] for column in PRESTAGE_SCHEMA.split(", "))

_OBJECT_PARTITION_PREFIX = "object/"
HISTORY_PARTITION_PREFIX = "history/"

# Without a control table, object names come from the data. Objects beyond this limit share the default partition.
_MAX_DISCOVERED_OBJECTS = 64


def create_staging_tables(
    store: Store, prestage_path: str | None = None, stage_path: str | None = None
) -> None:
    """Create pre-stage and stage, empty or from existing Parquet data, which is read in place and never modified."""
    if PRESTAGE in store.tables:
        raise ValueError(f"{store.folder.location} has staging tables already")
    with store.transaction() as txn:
        txn.tables[PRESTAGE] = Table(
            PRESTAGE_SCHEMA,
            {DEFAULT_PARTITION: [prestage_path] if prestage_path else []},
        )
        txn.tables[STAGE] = Table(
            STAGE_SCHEMA, {DEFAULT_PARTITION: [stage_path] if stage_path else []}
        )


def read_run_partitions(
    store: Store, run: Run, object_names: Collection[str]
) -> DataFrame:
    """Read the pre-stage partitions containing the latest run's records for the given objects."""
    partitions = [
        HISTORY_PARTITION_PREFIX + run.id,
        *(_OBJECT_PARTITION_PREFIX + name for name in object_names),
    ]
    return store.read(store.tables[PRESTAGE].only(partitions)).filter(
        is_in("object_name", object_names)
    )


def _list_partitioned_objects(store: Store, table: str) -> list[str]:
    return [
        name.removeprefix(_OBJECT_PARTITION_PREFIX)
        for name in store.tables[table].partitions
        if name.startswith(_OBJECT_PARTITION_PREFIX)
    ]


class PartitionRewrite:
    """Reads the mutable partitions of the stage or pre-stage as `rows` and overwrites them with new rows.

    `object_names` selects the objects to rewrite (default: all). Rows of other objects may still be read and must be
    passed through. Objects in `known_objects` get their own partition if they do not have one yet.
    """

    def __init__(
        self,
        store: Store,
        table: str,
        object_names: Sequence[str] | None = None,
        known_objects: Iterable[str] = (),
    ):
        existing_objects = _list_partitioned_objects(store, table)
        self._table = table
        self._objects = sorted({*existing_objects, *known_objects})
        self._replaced = [
            DEFAULT_PARTITION,
            *(
                _OBJECT_PARTITION_PREFIX + name
                for name in (existing_objects if object_names is None else object_names)
            ),
        ]
        self._untouched = Table(store.tables[table].schema)
        self.rows = store.read(store.tables[table].only(self._replaced))

    @classmethod
    def for_changes(cls, store: Store, changes_df: DataFrame) -> PartitionRewrite:
        """Create a rewrite of only the stage files containing a key in `changes_df`. Pruning reads only key columns.

        The most frequently changed objects get their own partitions, so later changes to other objects can skip them.
        """
        existing_objects = _list_partitioned_objects(store, STAGE)
        counts_df = aggregate(changes_df, ["object_name"], changes="count(*)")
        ranked_df = counts_df.orderBy(
            F.expr(is_in("object_name", existing_objects)).desc(),
            F.desc("changes"),
            "object_name",
        )
        changed_objects = [
            row.object_name
            for row in ranked_df.take(
                max(len(existing_objects), _MAX_DISCOVERED_OBJECTS)
            )
        ]
        new_objects = [
            name for name in changed_objects if name not in existing_objects
        ][: max(_MAX_DISCOVERED_OBJECTS - len(existing_objects), 0)]
        rewrite = cls(store, STAGE, changed_objects, new_objects)

        file_keys_df = rewrite.rows.selectExpr(
            *STAGE_KEY, "_metadata.file_path AS file"
        )
        matched_df = skew_join(
            file_keys_df,
            changes_df.selectExpr(*STAGE_KEY).distinct(),
            STAGE_KEY,
            "left_semi",
        )
        touched_files = {
            urlsplit(row.file).path: unquote(row.file)
            for row in matched_df.select("file").distinct().collect()
        }
        scanned_table = store.tables[STAGE].only(rewrite._replaced)
        for name, entries in scanned_table.partitions.items():
            files = store.read(scanned_table.only([name])).inputFiles()
            untouched_files = [
                unquote(file)
                for file in files
                if urlsplit(file).path not in touched_files
            ]
            rewrite._untouched.partitions[name] = (
                entries if len(untouched_files) == len(files) else untouched_files
            )
        rewrite.rows = store.read(
            Table(
                scanned_table.schema,
                {DEFAULT_PARTITION: sorted(touched_files.values())},
            )
        )
        return rewrite

    def replace(
        self, change: Transaction, rows: DataFrame, finalized_by: Run | None = None
    ) -> Table:
        """Overwrite the rows read with `rows`. With `finalized_by`, finalized records move to that run's history.

        The table schema is unchanged; extra columns in `rows` can be read from the returned files.
        """
        partitions = [
            DEFAULT_PARTITION,
            *(_OBJECT_PARTITION_PREFIX + name for name in self._objects),
        ]
        partition_expr = case_when(
            "object_name",
            {name: str(index) for index, name in enumerate(self._objects, 1)},
            "0",
        )
        if finalized_by:
            partition_expr = f"if({IS_FINAL} AND NOT {IS_CDC_PENDING}, {len(partitions)}, {partition_expr})"
            partitions.append(HISTORY_PARTITION_PREFIX + finalized_by.id)
        written_table = change.write(
            rows, partitions, partition_expr if len(partitions) > 1 else None
        )
        retained_table = (
            change.tables[self._table].without(self._replaced).plus(self._untouched)
        )
        change.tables[self._table] = retained_table.plus(
            Table(retained_table.schema, written_table.partitions)
        )
        return written_table
