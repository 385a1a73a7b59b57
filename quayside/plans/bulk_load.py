"""Bulk load: copy source tables to targets in restartable range slices.

    plan      read the new watermark, count the selected rows, split them into slices
    register  commit the job and one row per slice to job control
    extract   write the pending slices in one scan, and commit them as complete
    publish   reconcile the slices and row counts; commit target, backup, watermarks and logs atomically

Rows are written once and never shuffled: the target is assembled by referencing the slice directories. The jobs in a
batch run each step concurrently and share its commit. A failed job is logged and does not stop the others.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from quayside.frames import aggregate, with_columns, create_local_df
from quayside.functions.sql import all_of, quote_identifier, is_in
from quayside.model import Run, utc_now
from quayside.operators import job_control
from quayside.operators.catalog import SourceCatalog
from quayside.operators.job_control import JobStatus, deactivate_slices, set_statuses
from quayside.operators.marks import advance_watermarks
from quayside.operators.sizing import size_for_partitioned_write
from quayside.plans.job_batches import JobBatches
from quayside.plans.load_planning import plan_load
from quayside.plans.loads import (
    JOB_CONTROL,
    LOG_SCHEMAS,
    SLICE_NUMBER,
    UNRECONCILED_STATUSES,
    Load,
    LoadJob,
    LoadStatus,
    PromotionStatus,
    Slice,
    SliceAction,
    SlicingOptions,
    UnusableJobError,
    plan_note_key,
    replace_with_backup,
    slices_table_path,
    target_table_path,
    unreconciled_note_key,
)
from quayside.plans.second_layer import SecondLayer
from quayside.session import run_concurrently, summarize_error
from quayside.sources.databases import SLICE_POSITION, Database
from quayside.sources.store import Store, Table
from quayside.sources.tables import SCHEMAS

log = logging.getLogger(__name__)

SLICES_PER_COMMIT = 20

_STATUS_AFTER_PROMOTION = {
    PromotionStatus.PROMOTED: JobStatus.COMPLETE,
    PromotionStatus.FAILED: JobStatus.PENDING,
}


class BulkLoader:
    """Runs the loads for one request, from the named `databases` into a store with a job control table.

    `slices_per_commit` limits the work lost to an interruption or error, at the cost of one scan per commit.
    If `second_layer` is set, each target is promoted to it in the same commit that publishes the target.
    If `catalog` is set, requests look up each table's family, size and split column in it.
    """

    def __init__(
        self,
        store: Store,
        databases: Mapping[str, Database],
        run: Run,
        slices_per_commit: int = SLICES_PER_COMMIT,
        second_layer: SecondLayer | None = None,
        catalog: SourceCatalog | None = None,
    ):
        if slices_per_commit < 1:
            raise ValueError("a commit needs at least one slice")
        self.store = store
        self.databases = databases
        self.run = run
        self.catalog = catalog
        self.batches = JobBatches(store)
        self._slices_per_commit = slices_per_commit
        self._second_layer = second_layer

    @property
    def control(self) -> DataFrame:
        return self.store.read(JOB_CONTROL)

    def source(self, load: Load) -> DataFrame:
        return self._database(load).table(
            load.job.source_schema, load.job.source_table_name
        )

    def is_interrupted(self, job: LoadJob) -> bool:
        """Return whether the job has a load in this store that was registered but not published."""
        return not job.is_new and plan_note_key(job.job_stream_id) in self.store.notes

    @property
    def interrupted_ids(self) -> list[str]:
        return [
            key.removeprefix(plan_note_key(""))
            for key in self.store.notes
            if key.startswith(plan_note_key(""))
        ]

    def is_done(self, job: LoadJob) -> bool:
        """Return whether the job is complete and its last load was published and passed reconciliation."""
        needs_recovery = (
            self.is_interrupted(job)
            or unreconciled_note_key(job.job_stream_id) in self.store.notes
        )
        return job.run_status == JobStatus.COMPLETE and not needs_recovery

    def load(
        self, jobs: Sequence[LoadJob], slicing: SlicingOptions = SlicingOptions()
    ) -> list[Load]:
        """Run a batch of load jobs concurrently, resuming any that were interrupted."""
        resumed_loads = {
            load.id: load
            for load in self.stored_loads(
                [job for job in jobs if self.is_interrupted(job)]
            )
        }
        loads = [resumed_loads.get(job.job_stream_id) or Load(job) for job in jobs]
        new_loads = [load for load in loads if load.id not in resumed_loads]
        self._step(
            "plan",
            new_loads,
            lambda load: plan_load(load, self._database(load), slicing, self.run),
        )
        self._register(_filter_running_loads(new_loads), [load.id for load in loads])
        self.extract(loads)
        self.publish(loads)
        return loads

    def stored_loads(self, jobs: list[LoadJob]) -> list[Load]:
        """Restore the load state of stopped jobs, including their stored slice predicates and outputs."""
        loads = {job.job_stream_id: Load(job) for job in jobs}
        if not loads:
            return []
        is_active_slice = f"{job_control.IS_ACTIVE_EXTRACT} AND {job_control.IS_SLICE}"
        columns = (
            job_control.JOB_ID,
            "job_stream_id",
            "seq_num",
            "where_clause",
            "run_status",
        )
        for job_id, *values in sorted(
            self.batches.rows(loads)
            .filter(is_active_slice)
            .selectExpr(*columns)
            .collect()
        ):
            loads[job_id].slices.append(Slice(*values))
        for load in loads.values():
            load.output = self.store.tables.get(slices_table_path(load.id))
            for slice_ in load.stored_slices:
                slice_.action = SliceAction.KEPT
            if saved_plan := self.store.notes.get(plan_note_key(load.id)):
                load.source_rows, load.split_column, watermark = saved_plan
                load.mark = (
                    datetime.fromisoformat(watermark)
                    if isinstance(watermark, str)
                    else watermark
                )
        return list(loads.values())

    def extract(self, loads: list[Load]) -> None:
        """Write the slices that are pending or missing their output. A job is complete once none remain."""
        queues = {
            load.id: self._due_slices(load) for load in _filter_running_loads(loads)
        }

        def write_next_slices(txn: Transaction, load: Load) -> None:
            next_slices = queues[load.id][: self._slices_per_commit]
            del queues[load.id][: len(next_slices)]
            self._write_with_retry(txn.write, load, next_slices)
            failed = [
                slice_ for slice_ in load.slices if slice_.action == SliceAction.FAILED
            ]
            if failed and not queues[load.id]:
                raise RuntimeError(
                    f"gave up on slices {[slice_.number for slice_ in failed]}: {failed[0].error}"
                )

        active_loads = _filter_running_loads(loads)
        while active_loads:
            with self.store.transaction() as txn:
                self._step("extract", active_loads, partial(write_next_slices, txn))
                txn.tables |= {
                    slices_table_path(load.id): load.output
                    for load in active_loads
                    if load.output
                }
                completed_ids = [
                    slice_.stream_id
                    for load in active_loads
                    for slice_ in load.stored_slices
                ]
                completed_ids += [
                    load.id
                    for load in _filter_running_loads(active_loads)
                    if not queues[load.id]
                ]
                update_control = partial(
                    set_statuses,
                    statuses=dict.fromkeys(completed_ids, JobStatus.COMPLETE),
                )
                self.batches.edit(txn, [load.id for load in loads], update_control)
            active_loads = [
                load for load in _filter_running_loads(active_loads) if queues[load.id]
            ]

    def publish(self, loads: list[Load]) -> None:
        """Reconcile the loads, publish their targets and log them all. Only reconciled loads advance their watermark."""
        self._step(
            "measure", [load for load in loads if load.stored_slices], self._measure
        )
        self._step("reconcile", _filter_running_loads(loads), self._reconcile)
        reconciled = [load for load in loads if load.status == LoadStatus.LOADED]

        def update_control(control_df: DataFrame) -> DataFrame:
            control_df = set_statuses(
                control_df, {load.id: JobStatus.COMPLETE for load in reconciled}
            )
            control_df = deactivate_slices(control_df, [load.id for load in reconciled])
            control_df = advance_watermarks(
                control_df,
                {load.id: load.mark for load in reconciled if load.mark is not None},
            )
            statuses = {
                load.id: _STATUS_AFTER_PROMOTION[load.promotion]
                for load in reconciled
                if load.promotion
            }
            return (
                set_statuses(control_df, statuses, job_control.SECOND_LAYER_WORKFLOW)
                if statuses
                else control_df
            )

        with self.store.transaction() as txn:
            for load in loads:
                if load.status in (LoadStatus.LOADED, LoadStatus.MISMATCH):
                    replace_with_backup(
                        txn,
                        target_table_path(load.job.target_table_name),
                        load.recombined,
                        self.run,
                    )
                    txn.notes.pop(plan_note_key(load.id), None)
                if load.status == LoadStatus.LOADED:
                    del txn.tables[slices_table_path(load.id)]
                    txn.notes.pop(unreconciled_note_key(load.id), None)
                elif load.status in UNRECONCILED_STATUSES or load.slices:
                    txn.notes[unreconciled_note_key(load.id)] = load.status
            if self._second_layer:
                self._second_layer.promote(self.store, txn, loads, self.run)
            log_appends = [
                partial(txn.append, name, log_df) for name, log_df in self._logs(loads)
            ]
            job_ids = [load.id for load in loads]
            run_concurrently(
                self.store.spark,
                [
                    partial(self.batches.edit, txn, job_ids, update_control),
                    *log_appends,
                ],
            )

    def _step(
        self, name: str, loads: list[Load], step_fn: Callable[[Load], None]
    ) -> None:
        """Run one step for all loads concurrently, recording timings and isolating failures per load."""

        def run_step(load: Load) -> None:
            started_at = utc_now()
            try:
                step_fn(load)
            except Exception as error:
                load.status = (
                    error.status
                    if isinstance(error, UnusableJobError)
                    else LoadStatus.FAILED
                )
                load.message = summarize_error(error)
                log.error("%s failed in step %s: %s", load.id, name, load.message)
            load.steps.append((name, started_at, utc_now()))

        run_concurrently(self.store.spark, [partial(run_step, load) for load in loads])

    def _database(self, load: Load) -> Database:
        if load.job.source_db_name not in self.databases:
            raise UnusableJobError(
                f"database {load.job.source_db_name} cannot be reached"
            )
        return self.databases[load.job.source_db_name]

    def _register(self, loads: list[Load], batch_job_ids: list[str]) -> None:
        if not loads:
            return
        started_at, rows = utc_now(), []
        for load in loads:
            job_row = asdict(load.job) | {
                "workflow_type": job_control.EXTRACT_WORKFLOW,
                "active_ind": "Y",
                "seq_num": 1,
            }
            rows += [job_row] if load.job.is_new else []
            for slice_ in load.slices:
                slice_fields = {
                    "job_stream_id": slice_.stream_id,
                    "seq_num": slice_.number,
                    "where_clause": slice_.condition,
                }
                target_name = f"{load.job.target_table_name}_{slice_.number}"
                rows.append(
                    job_row
                    | slice_fields
                    | {"run_status": slice_.status, "target_table_name": target_name}
                )
        is_replaced = f"{job_control.IS_EXTRACT} AND {is_in('job_stream_id', [row['job_stream_id'] for row in rows])}"
        job_ids = [load.id for load in loads]

        def update_control(control_df: DataFrame) -> DataFrame:
            control_df = deactivate_slices(
                control_df.filter(f"NOT ({is_replaced})"), job_ids
            )
            control_df = control_df.unionByName(
                create_local_df(self.store.spark, rows, SCHEMAS["job_streams"])
            )
            return set_statuses(
                control_df, dict.fromkeys(job_ids, JobStatus.AWAITING_SLICES)
            )

        with self.store.transaction() as txn:
            self.batches.edit(txn, batch_job_ids, update_control)
            for load in loads:
                watermark = (
                    load.mark.isoformat()
                    if isinstance(load.mark, datetime)
                    else load.mark
                )
                txn.notes[plan_note_key(load.id)] = [
                    load.source_rows,
                    load.split_column,
                    watermark,
                ]
                txn.tables.pop(slices_table_path(load.id), None)
                load.steps.append(("register", started_at, utc_now()))

    @staticmethod
    def _due_slices(load: Load) -> list[Slice]:
        stored_ids = {slice_.stream_id for slice_ in load.stored_slices}
        eligible_statuses = (*job_control.OPEN_STATUSES, JobStatus.COMPLETE)
        return [
            slice_
            for slice_ in load.slices
            if slice_.status in eligible_statuses and slice_.stream_id not in stored_ids
        ]

    def _write_with_retry(
        self, write_fn: Callable[..., Table], load: Load, slices: list[Slice]
    ) -> None:
        """Write a group of slices in one scan. On failure, retry each slice once on its own and keep those that succeed."""
        if not slices:
            return
        if load.output:
            load.output = load.output.without(slice_.stream_id for slice_ in slices)
        for slice_ in slices:
            slice_.action = SliceAction.EXTRACTED
        try:
            self._write(write_fn, load, slices)
            return
        except Exception as error:
            log.warning(
                "%s: retrying %d slices one by one after: %s",
                load.id,
                len(slices),
                summarize_error(error),
            )
        for slice_ in slices:
            try:
                self._write(write_fn, load, [slice_])
            except Exception as error:
                slice_.action, slice_.error = SliceAction.FAILED, summarize_error(error)

    def _write(
        self, write_fn: Callable[..., Table], load: Load, slices: list[Slice]
    ) -> None:
        database = self._database(load)
        if load.all_slices is not None and len(slices) == len(load.slices):
            df = load.all_slices
        else:
            df = database.read_slices(
                self.source(load), [slice_.condition for slice_ in slices]
            )
        if len(slices) > 1 and not database.is_remote:
            df = size_for_partitioned_write(df, SLICE_POSITION, len(slices))
        slice_numbers = ", ".join(str(slice_.number) for slice_ in slices)
        numbered_df = with_columns(
            df, **{SLICE_NUMBER: f"array({slice_numbers})[{SLICE_POSITION}]"}
        )
        written_table = write_fn(
            numbered_df, [slice_.stream_id for slice_ in slices], SLICE_POSITION
        )
        load.output = load.output.plus(written_table) if load.output else written_table
        for slice_ in slices:
            slice_.status = JobStatus.COMPLETE

    def _reconcile(self, load: Load) -> None:
        if load.source_rows is None:
            load.source_rows = (
                self.source(load).filter(all_of(load.job.where_clause)).count()
            )
        stored_slices = load.stored_slices
        if not len(stored_slices) == len(load.slices) == load.planned_slices:
            load.status = LoadStatus.INCOMPLETE
            load.message = f"found {len(stored_slices)} slices where {load.planned_slices} were planned"
        else:
            load.target_rows = sum(slice_.row_count for slice_ in stored_slices)
            load.status = (
                LoadStatus.LOADED
                if load.target_rows >= load.source_rows
                else LoadStatus.MISMATCH
            )
            load.message = f"the source had {load.source_rows} rows and the target has {load.target_rows}"
        log.log(
            logging.INFO if load.status == LoadStatus.LOADED else logging.WARNING,
            "%s: %s",
            load.id,
            load.message,
        )

    def _measure(self, load: Load) -> None:
        """Compute each slice's row count and bounds from its output files, so they reflect what was actually written."""
        output_table = load.recombined
        column = quote_identifier(load.split_column) if load.split_column else "NULL"
        stats_df = aggregate(
            self.store.read(output_table),
            [
                "substring_index(substring_index(_metadata.file_path, '/', -3), '/', 2) AS folder"
            ],
            row_count="count(*)",
            min_value=f"CAST(min({column}) AS STRING)",
            max_value=f"CAST(max({column}) AS STRING)",
        )
        slice_by_folder = {
            "/".join(folder.split("/")[-2:]): slice_
            for slice_ in load.stored_slices
            for folder in output_table.partitions[slice_.stream_id]
        }
        for row in stats_df.collect():
            slice_ = slice_by_folder[row.folder]
            slice_.row_count, slice_.min_value, slice_.max_value = (
                row.row_count,
                row.min_value,
                row.max_value,
            )

    def _logs(self, loads: list[Load]) -> Iterator[tuple[str, DataFrame]]:
        entries = [load.log_rows(self.run) for load in loads]
        for name in entries[0]:
            rows = (row for entry in entries for row in entry[name])
            yield name, create_local_df(self.store.spark, rows, LOG_SCHEMAS[name])


def _filter_running_loads(loads: list[Load]) -> list[Load]:
    return [load for load in loads if load.status == LoadStatus.RUNNING]
