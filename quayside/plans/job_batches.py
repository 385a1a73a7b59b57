"""Batch the jobs of a request so that each batch rewrites only its own job control rows."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Collection, Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, Row

from quayside.frames import with_columns
from quayside.functions.sql import is_in
from quayside.operators.job_control import JOB_ID
from quayside.operators.skew import skew_join
from quayside.plans.loads import JOB_CONTROL
from quayside.session import ScratchFolder
from quayside.sources.store import DEFAULT_PARTITION, Store, Transaction

JOBS_PER_BATCH = 32


class JobBatches:
    """Batched access to job control that isolates the current jobs and their slices in a dedicated partition."""

    def __init__(self, store: Store):
        self._store = store
        self._partition: str | None = None
        self._job_ids: set[str] = set()

    def of(self, jobs: DataFrame) -> Iterator[list[Row]]:
        """Yield `jobs` in batches of about `JOBS_PER_BATCH` rows. Rows with the same `job_stream_id` share a batch."""
        first_rows = jobs.take(JOBS_PER_BATCH + 1)
        if len(first_rows) <= JOBS_PER_BATCH:
            yield from filter(None, [first_rows])
            return
        with ScratchFolder(jobs.sparkSession) as scratch:
            partitions = [
                uuid.uuid4().hex
                for _ in range(math.ceil(jobs.count() / JOBS_PER_BATCH))
            ]
            batched_jobs = scratch.table(
                with_columns(
                    jobs, batch=f"pmod(xxhash64(job_stream_id), {len(partitions)})"
                )
            )
            batch_lookup = batched_jobs.selectExpr(
                "job_stream_id AS job_id", "batch"
            ).distinct()
            control_df = skew_join(
                with_columns(self._store.read(JOB_CONTROL), job_id=JOB_ID),
                batch_lookup,
                ["job_id"],
            ).drop("job_id")
            control_df = with_columns(
                control_df, batch=f"coalesce(batch, {len(partitions)})"
            ).hint("rebalance", "batch")
            with self._store.transaction() as txn:
                txn.tables[JOB_CONTROL] = txn.write(
                    control_df, [*partitions, DEFAULT_PARTITION], "batch"
                )
            for batch_index, rows in groupby(
                batched_jobs.orderBy("batch").toLocalIterator(), itemgetter("batch")
            ):
                batch = list(rows)
                self._partition, self._job_ids = partitions[batch_index], {
                    row.job_stream_id for row in batch
                }
                yield batch

    def rows(self, job_ids: Collection[str]) -> DataFrame:
        """Return the job control rows for the given jobs and their slices."""
        table = self._store.tables[JOB_CONTROL]
        pruned_table = (
            table.only([self._partition]) if self._are_apart(job_ids) else table
        )
        return self._store.read(pruned_table).filter(_job_ids_predicate(job_ids))

    def edit(
        self,
        change: Transaction,
        job_ids: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Apply `transform`, which must affect only these jobs, and move them to a dedicated partition if needed."""
        table = change.tables[JOB_CONTROL]
        if self._are_apart(job_ids):
            batch_partitions = [self._partition]
            written = change.write(
                transform(self._store.read(table.only(batch_partitions))).coalesce(1),
                batch_partitions,
            )
            change.tables[JOB_CONTROL] = table.without(batch_partitions).plus(written)
        else:
            self._partition, self._job_ids = uuid.uuid4().hex, set(job_ids)
            updated_df = transform(self._store.read(table))
            partition_expr = f"if({_job_ids_predicate(job_ids)}, 0, 1)"
            change.tables[JOB_CONTROL] = change.write(
                updated_df, [self._partition, DEFAULT_PARTITION], partition_expr
            )

    def _are_apart(self, job_ids: Collection[str]) -> bool:
        return self._partition in self._store.tables[
            JOB_CONTROL
        ].partitions and self._job_ids.issuperset(job_ids)


def _job_ids_predicate(job_ids: Collection[str]) -> str:
    return f"({is_in('job_stream_id', job_ids)} OR {is_in(JOB_ID, job_ids)})"
