"""Ingest files from the landing folders: extract, load or stage, then archive them.

Senders reuse file names, so a file is identified by its path and content digest. A file that matches an earlier one
on both is archived without being reloaded. Only orders are always reloaded, limited to lines the first pass can parse.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from quayside.frames import aggregate, with_columns
from quayside.functions.paths import dir_name
from quayside.functions.sql import literal
from quayside.model import RECORD_FIELDS, Run
from quayside.objects import RELOADED_OBJECT, ObjectConfig
from quayside.operators.intake import (
    LINE_KEY,
    repartition_lines,
    filter_feed_lines,
    filter_first_pass_lines,
)
from quayside.operators.ledgers import UNCLAIMABLE
from quayside.operators.sizing import get_shuffle_partitions
from quayside.operators.skew import skew_join
from quayside.plans.intake import add_lines
from quayside.plans.staging import StagingJob, Step
from quayside.plans.staging_tables import ERROR_LEDGER, PRESTAGE
from quayside.session import ScratchFolder, materialize
from quayside.sources import archives
from quayside.sources.folder import Folder
from quayside.sources.store import Store, Transaction
from quayside.sources.text_files import MeasuredFiles, list_files

ARCHIVE_CONTENTS = "archive_contents"
# Every file a run picked up from a landing folder, with its `outcome`: loaded, skipped, or null if only archived.
ARCHIVED_FILES = "archived_files"

_LINES_PER_BLOCK = 65_536


class LandingBatch:
    """The pending `files` in the folders of `objects` and the `lines` to load, valid until `scratch` is cleaned up.

    A member's path includes its archive's path, so same-named members of different archives are distinct files.
    """

    def __init__(
        self,
        store: Store,
        root: Folder,
        objects: ObjectConfig,
        run: Run,
        scratch: ScratchFolder,
    ):
        self._store, self._run = store, run
        measured_files = MeasuredFiles(
            root, list_pending_files(root, objects), scratch.table
        )
        self.files = scratch.table(
            _with_outcomes(
                store, _build_archive_list(measured_files, root, objects, run)
            )
        )
        files_to_load = self.files.filter(
            f"outcome = 'loaded' OR upper(object_name) = {literal(RELOADED_OBJECT)}"
        )
        has_archives, has_duplicates = files_to_load.selectExpr(
            f"any({archives.IS_ARCHIVE})", "any(outcome = 'skipped')"
        ).first()

        lines = with_columns(
            measured_files.lines(files_to_load.filter(f"NOT {archives.IS_ARCHIVE}")),
            delivered_as="file_path",
        )
        self._contents = None
        if has_archives:
            lines = lines.unionByName(self._member_lines(files_to_load, root, scratch))
        self.lines = with_columns(lines, folder=dir_name("delivered_as"))
        if has_duplicates:
            file_outcomes = files_to_load.selectExpr(
                "file_path AS delivered_as", "outcome"
            )
            new_lines, duplicate_lines = (
                skew_join(
                    self.lines,
                    file_outcomes.filter(f"outcome = '{outcome}'"),
                    ["delivered_as"],
                    "left_semi",
                )
                for outcome in ("loaded", "skipped")
            )
            lines_to_reload = filter_first_pass_lines(
                filter_feed_lines(repartition_lines(duplicate_lines), objects)
            )
            columns = self.lines.columns
            self.lines = scratch.table(
                new_lines.select(*columns).union(lines_to_reload.select(*columns))
            )

    def record(self, change: Transaction) -> None:
        """Record the files as processed. Use the transaction that loads them, or an interruption could lose them."""
        change.append(ARCHIVED_FILES, self.files, self._run.id)
        if self._contents is not None:
            _append_archive_contents(self._store, change, self._contents)

    def _member_lines(
        self, wanted: DataFrame, root: Folder, scratch: ScratchFolder
    ) -> DataFrame:
        extract_folder = scratch.folder()
        self._contents = archives.extract_archives(
            wanted, root, extract_folder, scratch.table
        )
        member_lines = archives.read_members(
            self._contents, extract_folder, scratch.table
        )
        line_counts = aggregate(
            member_lines, ["archive_name AS file_path"], member_lines="count(*)"
        )
        files_with_counts = with_columns(
            self.files.join(line_counts, "file_path", "left"),
            lines="coalesce(member_lines, lines)",
        )
        self.files = files_with_counts.select(*self.files.columns)
        return member_lines.selectExpr(
            "concat_ws('/', archive_name, member_number, member_name) AS file_path",
            "line_number",
            "full_string",
            "packed_at AS landed_at",
            "archive_name AS delivered_as",
        )


def list_pending_files(root: Folder, objects: ObjectConfig) -> DataFrame:
    """List the files in the folders of `objects`, excluding subfolders."""
    listing = list_files(root, [feed.folder for feed in objects.feeds])
    return filter_feed_lines(listing, objects).select(*listing.columns)


def load_files(store: Store, root: Folder, objects: ObjectConfig, run: Run) -> None:
    """Load the text files and archives in the folders of `objects` into the pre-stage, then archive them.

    A run that finds no files is a no-op. Retrying a run that was interrupted after its commit only archives the files.
    """
    if (
        ARCHIVED_FILES not in store.tables
        or run.id not in store.tables[ARCHIVED_FILES].partitions
    ):
        if (
            ARCHIVED_FILES in store.tables
            and list_pending_files(root, objects).isEmpty()
        ):
            return
        with ScratchFolder(store.spark) as scratch, store.transaction() as txn:
            batch = LandingBatch(store, root, objects, run, scratch)
            add_lines(store, txn, batch.lines, objects, run, reload=True)
            batch.record(txn)
    archives.move(_read_archive_list(store, run), root)


def stage_files(job: StagingJob, root: Folder) -> None:
    """Run a staging job on the text files and archives in its folders under `root`, then archive them.

    Only files read by this run are archived, so a file that arrives mid-run is left for the next run.
    """
    if job.step == Step.NEW:
        with ScratchFolder(job.store.spark) as scratch:
            batch = LandingBatch(job.store, root, job.objects, job.run, scratch)
            job.load(batch.lines, reload=True, receipt=batch.record)
    job.merge()
    job.report()
    archives.move(_read_archive_list(job.store, job.run), root)


def get_line_outcomes(store: Store) -> DataFrame:
    """Return the outcome of every delivered line, keyed by `txn_id`, `file_path` and `line_number`.

    `outcome` is loaded (with the record's fields), quarantined, or skipped (for lines of a duplicate text file).
    """
    key_columns = ["txn_id", *LINE_KEY]
    records = with_columns(
        store.read(PRESTAGE).filter("loaded_by IS NOT NULL"), txn_id="loaded_by"
    )
    rejected = store.read(ERROR_LEDGER).filter(f"reason <> '{UNCLAIMABLE}'")
    duplicate_files = store.read(ARCHIVED_FILES).filter(
        f"outcome = 'skipped' AND lines > 0 AND NOT {archives.IS_ARCHIVE}"
    )
    blocks = duplicate_files.selectExpr(
        "*", f"explode(sequence(1L, lines, {_LINES_PER_BLOCK})) AS first"
    )
    blocks = blocks.repartition(get_shuffle_partitions(blocks), "file_path", "first")
    line_number_expr = f"explode(sequence(first, least(first + {_LINES_PER_BLOCK - 1}, lines))) AS line_number"
    skipped = blocks.selectExpr("txn_id", "file_path", line_number_expr).join(
        records, key_columns, "left_anti"
    )
    not_loaded = rejected.selectExpr(*key_columns, "'quarantined' AS outcome").union(
        skipped.selectExpr(*key_columns, "'skipped'")
    )
    loaded = records.selectExpr(*key_columns, "'loaded' AS outcome", *RECORD_FIELDS)
    return loaded.unionByName(not_loaded, allowMissingColumns=True)


def unpack_deliveries(
    store: Store, root: Folder, folders: Iterable[str] | None = None
) -> DataFrame:
    """Extract the archives under `root`, record the contents of new ones, and return the lines of all members."""
    with ScratchFolder(store.spark) as scratch, store.transaction() as txn:
        extract_folder = scratch.folder()
        contents = archives.extract_archives(
            list_files(root, folders), root, extract_folder, materialize
        )
        _append_archive_contents(store, txn, contents)
        return archives.read_members(contents, extract_folder, materialize)


def archive_files(
    store: Store, root: Folder, objects: ObjectConfig, run: Run
) -> DataFrame:
    """Move the files in the folders of `objects` to their archive folders, and return the stored file list.

    The list is committed before any file is moved, so an interrupted move can be resumed.
    """
    with ScratchFolder(store.spark) as scratch, store.transaction() as txn:
        files = _build_archive_list(
            MeasuredFiles(root, list_pending_files(root, objects), scratch.table),
            root,
            objects,
            run,
        )
        if ARCHIVED_FILES in store.tables:
            files = files.join(_read_archive_list(store, run), "file_path", "left_anti")
        txn.append(
            ARCHIVED_FILES, with_columns(files, outcome="CAST(NULL AS STRING)"), run.id
        )
    archives.move(_read_archive_list(store, run), root)
    return _read_archive_list(store, run).select(
        "file_path", "object_name", "archive_path", "lines", "txn_id"
    )


def _build_archive_list(
    measured_files: MeasuredFiles, root: Folder, objects: ObjectConfig, run: Run
) -> DataFrame:
    files = filter_feed_lines(measured_files.summary(), objects).selectExpr(
        *("file_path", "digest", "size", "modified_ns", "feed_name AS object_name"),
        f"if({archives.IS_ARCHIVE}, NULL, lines) AS lines",
        f"{literal(run.id)} AS txn_id",
    )
    return archives.with_archive_paths(files, root, run)


def _with_outcomes(store: Store, files: DataFrame) -> DataFrame:
    if ARCHIVED_FILES not in store.tables:
        return with_columns(files, outcome="'loaded'")
    loaded_files = (
        store.read(ARCHIVED_FILES)
        .filter("outcome = 'loaded'")
        .select("file_path", "digest", "outcome")
    )
    return with_columns(
        files.join(loaded_files, ["file_path", "digest"], "left"),
        outcome="nvl2(outcome, 'skipped', 'loaded')",
    )


def _append_archive_contents(
    store: Store, change: Transaction, contents: DataFrame
) -> None:
    listing = contents.drop("unpacked_path")
    if ARCHIVE_CONTENTS in store.tables:
        listing = listing.join(
            store.read(ARCHIVE_CONTENTS), listing.columns, "left_anti"
        )
    change.append(ARCHIVE_CONTENTS, listing)


def _read_archive_list(store: Store, run: Run) -> DataFrame:
    return store.read(store.tables[ARCHIVED_FILES].only([run.id]))
