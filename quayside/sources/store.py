"""Atomic commits across multiple Parquet tables.

Plain Parquet supports neither updates nor transactions, but a run must update the stage, the pre-stage and its
ledgers together. Spark therefore writes each result to a new directory under `data/`, and a small manifest in
`commits/` lists the directories that make up each table. Readers never see a partial commit, and committed files
are immutable.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame

from quayside.session import enable_concurrent_writers
from quayside.sources.folder import OwnedFolder, Folder

# Partition name used when no partition is specified.
DEFAULT_PARTITION = ""

# The commit file already marks a directory as complete, so no _SUCCESS marker is needed.
_WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
# Keep row groups small: each open writer buffers one in memory, and scans can only split at row group boundaries.
_PARTITIONED_WRITE_OPTIONS = _WRITE_OPTIONS | {
    "parquet.block.size": str(16 * 1024 * 1024)
}


class ConcurrentCommitError(RuntimeError):
    """Raised when another writer commits first. None of this transaction's changes are committed."""


@dataclass(frozen=True)
class Table:
    """Table metadata: the schema and the Parquet directories or files of each partition."""

    schema: str
    partitions: dict[str, list[str]] = field(default_factory=dict)

    @property
    def folders(self) -> list[str]:
        return [path for paths in self.partitions.values() for path in paths]

    def only(self, names: Iterable[str]) -> Table:
        return Table(
            self.schema,
            {name: self.partitions[name] for name in names if name in self.partitions},
        )

    def without(self, names: Iterable[str]) -> Table:
        excluded = set(names)
        return self.only(name for name in self.partitions if name not in excluded)

    def plus(self, other: Table) -> Table:
        names = self.partitions | other.partitions
        return Table(
            other.schema,
            {
                n: self.partitions.get(n, []) + other.partitions.get(n, [])
                for n in names
            },
        )


def _commit_file_name(version: int) -> str:
    return f"{version:012d}.json"


class Store:
    """A snapshot of a directory's tables at the latest commit, with job progress metadata in `notes`."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self.spark = folder.spark
        self._commits = folder.child("commits")
        self.version = 0
        self.tables: dict[str, Table] = {}
        self.notes: dict[str, Any] = {}
        if latest_commit := self._commits.last_name("[0-9]*.json"):
            self._open(latest_commit)

    def refresh(self) -> None:
        """Load commits made by other jobs. Versions are consecutive, so no directory listing is needed."""
        latest_version = self.version
        while self._commits.child(_commit_file_name(latest_version + 1)).exists():
            latest_version += 1
        if latest_version > self.version:
            self._open(_commit_file_name(latest_version))

    def _open(self, commit_file: str) -> None:
        manifest = json.loads(self._commits.read_text(commit_file))
        self.version, self.notes = manifest["version"], manifest["notes"]
        self.tables = {
            name: Table(**table) for name, table in manifest["tables"].items()
        }

    def read(self, table: str | Table) -> DataFrame:
        resolved_table = self.tables[table] if isinstance(table, str) else table
        return self.spark.read.schema(resolved_table.schema).parquet(
            *resolved_table.folders
        )

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append rows to a table in a separate commit and return them as read back from storage."""
        with self.transaction() as txn:
            return txn.append(name, rows)

    def superseded_folders(self) -> list[str]:
        """List the data directories that the latest commit does not reference.

        Call this only while no job is writing, or the result will include that job's uncommitted directories.
        """
        data_dir = self.folder.child("data")
        paths = (path for table in self.tables.values() for path in table.folders)
        referenced_dirs = {
            path.removeprefix(f"{data_dir.location}/").partition("/")[0]
            for path in paths
        }
        return (
            sorted(
                data_dir.child(name).location
                for name in data_dir.names()
                if name not in referenced_dirs
            )
            if data_dir.exists()
            else []
        )

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit all changes made in the `with` block atomically, or roll them back if it raises."""
        version, txn = self.version + 1, Transaction(self)
        try:
            yield txn
        except BaseException:
            txn.discard_unused({})
            raise
        tables = {name: asdict(table) for name, table in txn.tables.items()}
        manifest = {"version": version, "tables": tables, "notes": txn.notes}
        try:
            self._commits.create_text(_commit_file_name(version), json.dumps(manifest))
        except FileExistsError as error:
            txn.discard_unused({})
            raise ConcurrentCommitError(
                f"{error} was written by another job"
            ) from error
        self.version, self.tables, self.notes = version, txn.tables, txn.notes
        txn.discard_unused(self.tables)


class Transaction:
    """The uncommitted state of a store.

    `tables` and `notes` can be modified directly. Threads may update different tables concurrently.
    """

    def __init__(self, store: Store):
        self.tables = dict(store.tables)
        self.notes = dict(store.notes)
        self._store = store
        self._data = store.folder.child("data")
        self._drafts: list[OwnedFolder] = []

    def write(
        self,
        rows: DataFrame,
        partitions: Sequence[str] = (DEFAULT_PARTITION,),
        partition_expr: str | None = None,
    ) -> Table:
        """Write rows without committing them. They are deleted when the transaction ends unless added to `tables`.

        `partition_expr` is a SQL expression for each row's zero-based index into `partitions`. If it names a column
        of `rows`, that column is not written. If `partitions` is empty, the index is used as the partition name.
        """
        output_dir = self._data.draft()
        self._drafts.append(output_dir)
        location = output_dir.folder.location
        if not partition_expr:
            rows.write.options(**_WRITE_OPTIONS).parquet(location)
            return Table(rows.schema.toDDL(), {partitions[0]: [location]})
        output_df = rows.selectExpr("*", f"{partition_expr} AS _part").drop(
            partition_expr
        )
        enable_concurrent_writers(rows.sparkSession)
        output_df.write.options(**_PARTITIONED_WRITE_OPTIONS).partitionBy(
            "_part"
        ).parquet(location)
        partition_paths: dict[str, list[str]] = {name: [] for name in partitions}
        for subdir in output_dir.folder.names():
            if subdir.startswith("_part="):
                output_dir.parts.append(output_dir.folder.child(subdir))
                index = subdir.removeprefix("_part=")
                partition_paths[partitions[int(index)] if partitions else index] = [
                    output_dir.parts[-1].location
                ]
        return Table(output_df.drop("_part").schema.toDDL(), partition_paths)

    def work_table(self, rows: DataFrame) -> DataFrame:
        """Materialize rows so they survive executor loss. The result is readable until the transaction ends."""
        return self._store.read(self.write(rows))

    def add(self, name: str, table: Table) -> None:
        """Append previously written data to the named table."""
        self.tables[name] = (
            self.tables[name].plus(table) if name in self.tables else table
        )

    def append(
        self, name: str, rows: DataFrame, partition: str = DEFAULT_PARTITION
    ) -> DataFrame:
        """Append rows to a table and return them as read back from storage."""
        written_table = self.write(rows, [partition])
        self.add(name, written_table)
        return self._store.read(written_table)

    def replace(self, name: str, rows: DataFrame) -> None:
        self.tables[name] = self.write(rows)

    def discard_unused(self, committed_tables: dict[str, Table]) -> None:
        """Delete data written by this transaction that `committed_tables` does not reference."""
        referenced_paths = {
            path for table in committed_tables.values() for path in table.folders
        }
        for output_dir in self._drafts:
            output_dir.discard_except(referenced_paths)
