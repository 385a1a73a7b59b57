"""Entry points for bulk loads: by job, table, schema or parameter file, or for all pending or interrupted jobs.

A multi-job request holds one batch in memory at a time and returns counts by outcome. Details are in the log tables.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Collection, Iterable, Iterator
from dataclasses import replace
from functools import reduce
from itertools import batched, groupby
from operator import itemgetter

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row

from quayside.frames import with_columns, create_local_df
from quayside.functions.sql import literal, is_in
from quayside.operators.job_control import (
    IS_ACTIVE_EXTRACT,
    IS_SLICE,
    JOB_ID_PREFIX,
    SOURCE_TABLE,
    JobStatus,
    get_main_jobs,
    parse_job_lines,
    set_statuses,
)
from quayside.operators.skew import skew_join
from quayside.operators.slicing import compute_coverage, coverage_counts_expr
from quayside.plans.bulk_load import BulkLoader
from quayside.plans.loads import (
    JOB_CONTROL,
    REQUEST_LOG,
    Load,
    LoadJob,
    LoadStatus,
    PromotionStatus,
    SlicingOptions,
    plan_note_key,
)
from quayside.session import ScratchFolder, summarize_error
from quayside.sources.store import Store

log = logging.getLogger(__name__)

REJECTED_JOB_LINES = "rejected_job_lines"
JOB_LIST_REPORT = "job_list_report"

# Outcome of a load that was published but failed promotion to the second layer.
NOT_PROMOTED = "not_promoted"

_IS_ACTIVE_JOB = f"{IS_ACTIVE_EXTRACT} AND NOT {IS_SLICE}"
# Beyond this many aggregates, the larger query plan costs more than an extra scan.
_AUDITS_PER_SCAN = 500
_COVERAGE_SCHEMA = "job_stream_id string, selected_rows bigint, missed_rows bigint, repeated_rows bigint, stray_rows bigint"
_LOADED_LINE_SCHEMA = (
    "job_stream_id string, loaded_line bigint, source_rows bigint, target_rows bigint, mark_dtm timestamp_ntz, "
    "mark_id bigint"
)


class UnknownJobError(LookupError):
    """Raised when job control has no active job matching the request."""


def count_load_outcomes(loads: Iterable[Load]) -> Counter[str]:
    """Count loads by outcome."""
    return Counter(
        NOT_PROMOTED if load.promotion == PromotionStatus.FAILED else load.status
        for load in loads
    )


def load_by_job(
    loader: BulkLoader, job_id: str, slicing: SlicingOptions = SlicingOptions()
) -> Load | None:
    """Run one registered job. If it is already complete, skip it and return None."""
    matched_jobs = loader.control.filter(
        f"{IS_ACTIVE_EXTRACT} AND job_stream_id = {literal(job_id)}"
    )
    return _load_matched_job(
        loader, matched_jobs, slicing, f"job {job_id} is unknown or inactive"
    )


def load_by_table(
    loader: BulkLoader, table: str, slicing: SlicingOptions = SlicingOptions()
) -> Load | None:
    """Run the job of the source `database.schema.table`. Returns None, having done nothing, if it is complete."""
    table_predicate = " AND ".join(
        f"{column} = {literal(part)}"
        for column, part in _parse_source_table(table).items()
    )
    return _load_matched_job(
        loader,
        get_main_jobs(loader.control.filter(table_predicate)),
        slicing,
        f"no active job loads {table}",
    )


def _parse_source_table(name: str) -> dict[str, str]:
    parts = name.split(".")
    if len(parts) != len(SOURCE_TABLE) or not all(parts):
        raise ValueError(f"expected database.schema.table, not {name!r}")
    return dict(zip(SOURCE_TABLE, parts))


def _load_matched_job(
    loader: BulkLoader,
    matched_jobs: DataFrame,
    slicing: SlicingOptions,
    error_message: str,
) -> Load | None:
    rows = _with_catalog_metadata(loader, matched_jobs).collect()
    if not rows:
        raise UnknownJobError(error_message)
    job = LoadJob.of(rows[0])
    if loader.is_done(job):
        log.info("%s is complete; reopen it to load it again", job.job_stream_id)
        return None
    return loader.load([job], slicing)[0]


def load_pending(
    loader: BulkLoader, slicing: SlicingOptions = SlicingOptions(), among: str = "true"
) -> Counter[str]:
    """Run the pending jobs on the loader's databases. `among` is a SQL predicate that filters the jobs."""
    return _load_all(
        loader,
        _get_reachable_jobs(
            loader, f"run_status = '{JobStatus.PENDING}' AND ({among})"
        ),
        slicing,
    )


def load_tables(
    loader: BulkLoader,
    targets: dict[str, str],
    slicing: SlicingOptions = SlicingOptions(),
) -> Counter[str]:
    """Register and fully load source tables, each `database.schema.table` to its target, as the catalog plans them.

    A table without metadata, or without the split column that its size calls for, is logged and left out.
    """
    if loader.catalog is None:
        raise ValueError("loading tables as the catalog plans them needs a catalog")
    rows = (
        _parse_source_table(source) | {"target_table_name": target}
        for source, target in targets.items()
    )
    schema = ", ".join(
        f"{column} string" for column in (*SOURCE_TABLE, "target_table_name")
    )
    job_id_expr = f"concat('{JOB_ID_PREFIX}', source_db_name, '_', source_table_name)"
    jobs = with_columns(
        create_local_df(loader.store.spark, rows, schema), job_stream_id=job_id_expr
    )
    jobs = with_columns(
        jobs, is_new=f"NOT {is_in('job_stream_id', loader.interrupted_ids)}"
    )
    return _load_all(loader, jobs, replace(slicing, catalog_only=True))


def load_schema(
    loader: BulkLoader, schema: str, slicing: SlicingOptions = SlicingOptions()
) -> Counter[str]:
    """Run `load_tables` on every table in `database.schema`, using its fully qualified name as the target name."""
    database, _, schema_name = schema.partition(".")
    if database not in loader.databases or not schema_name:
        raise ValueError(
            f"expected database.schema on one of {sorted(loader.databases)}, not {schema!r}"
        )
    tables = (
        f"{schema}.{table}"
        for table in loader.databases[database].table_names(schema_name)
    )
    return load_tables(loader, {table: table for table in tables}, slicing)


def _load_all(
    loader: BulkLoader, jobs: DataFrame, slicing: SlicingOptions
) -> Counter[str]:
    batches = loader.batches.of(_with_catalog_metadata(loader, jobs))
    return count_load_outcomes(
        load
        for rows in batches
        for load in loader.load([*map(LoadJob.of, rows)], slicing)
    )


def _with_catalog_metadata(loader: BulkLoader, jobs: DataFrame) -> DataFrame:
    return loader.catalog.describe(jobs) if loader.catalog else jobs


def _get_reachable_jobs(loader: BulkLoader, predicate: str) -> DataFrame:
    return loader.control.filter(
        f"{_IS_ACTIVE_JOB} AND {is_in('source_db_name', loader.databases)} AND {predicate}"
    )


def _get_interrupted_jobs(loader: BulkLoader, among: str = "true") -> DataFrame:
    is_interrupted = f"run_status = '{JobStatus.AWAITING_SLICES}' OR {is_in('job_stream_id', loader.interrupted_ids)}"
    return _get_reachable_jobs(loader, f"({is_interrupted}) AND ({among})")


def iter_interrupted_loads(
    loader: BulkLoader, among: str = "true"
) -> Iterator[list[Load]]:
    """Yield batches of loads that are awaiting slices or unpublished. `among` is a SQL predicate on their jobs."""
    for rows in loader.batches.of(_get_interrupted_jobs(loader, among)):
        yield loader.stored_loads([*map(LoadJob.of, rows)])


def resume_interrupted_loads(loader: BulkLoader, among: str = "true") -> Counter[str]:
    """Extract unfinished slices of interrupted loads using their stored predicates, then publish the complete loads."""
    outcomes = Counter()
    for loads in iter_interrupted_loads(loader, among):
        loader.extract(loads)
        loader.publish(loads)
        outcomes += count_load_outcomes(loads)
    return outcomes


def recombine_interrupted_loads(
    loader: BulkLoader, among: str = "true"
) -> Counter[str]:
    """Publish the interrupted loads whose slices are all stored, without extracting anything."""
    outcomes = Counter()
    for loads in iter_interrupted_loads(loader, among):
        loader.publish(loads)
        outcomes += count_load_outcomes(loads)
    return outcomes


def check_coverage(loader: BulkLoader) -> DataFrame:
    """Count the rows that resuming each interrupted load would miss, duplicate or wrongly include.

    See `compute_coverage`. Jobs on the same table share a scan. The counts are null for a job whose table or
    predicates cannot be resolved.
    """
    coverage_dfs, unresolved_jobs = [], []
    for _, jobs in groupby(
        _get_interrupted_jobs(loader).orderBy(*SOURCE_TABLE).toLocalIterator(),
        itemgetter(*SOURCE_TABLE),
    ):
        for rows in batched(jobs, _AUDITS_PER_SCAN):
            loads = loader.stored_loads([*map(LoadJob.of, rows)])
            audit_exprs = []
            for load in loads:
                predicates = load.job.where_clause, [
                    slice_.condition for slice_ in load.slices
                ]
                try:
                    compute_coverage(loader.source(load), *predicates)
                    audit_exprs.append(
                        f"struct({literal(load.id)} AS job, {coverage_counts_expr(*predicates)} AS counts)"
                    )
                except (PySparkException, LookupError) as error:
                    log.warning(
                        "%s cannot be checked: %s", load.id, summarize_error(error)
                    )
                    unresolved_jobs.append({"job_stream_id": load.id})
            if audit_exprs:
                coverage_df = loader.source(loads[0]).selectExpr(
                    f"inline(array({', '.join(audit_exprs)}))"
                )
                coverage_dfs.append(coverage_df.select("job", "counts.*"))
    return reduce(
        DataFrame.union,
        coverage_dfs,
        create_local_df(loader.store.spark, unresolved_jobs, _COVERAGE_SCHEMA),
    )


def reopen_jobs(store: Store, job_ids: Collection[str]) -> None:
    """Reset jobs to pending so that their next load is replanned from their stored watermarks."""
    with store.transaction() as txn:
        for job_id in job_ids:
            txn.notes.pop(plan_note_key(job_id), None)
        txn.replace(
            JOB_CONTROL,
            set_statuses(
                store.read(JOB_CONTROL), dict.fromkeys(job_ids, JobStatus.PENDING)
            ),
        )


def check_job_list(store: Store, lines: DataFrame) -> DataFrame:
    """Parse parameter files and append each invalid line's file path and line number to the rejected lines table."""
    parsed = parse_job_lines(lines)
    store.append(
        REJECTED_JOB_LINES,
        parsed.filter("NOT is_valid").select("file_path", "line_number"),
    )
    return parsed


def load_job_list(
    loader: BulkLoader, lines: DataFrame, slicing: SlicingOptions = SlicingOptions()
) -> tuple[DataFrame, Counter[str]]:
    """Load the tables listed in one parameter file's `lines`. Return the stored per-entry report and outcome counts.

    Targets are named `database.schema.table`. If a job has several lines, the first to load successfully is used and
    later ones are skipped, as are all lines of an already completed job. The loader must have a catalog.
    """
    if loader.catalog is None:
        raise ValueError("loading a parameter file needs a catalog")
    spark, outcomes = loader.store.spark, Counter()
    jobs = with_columns(
        parse_job_lines(lines),
        source_db_name="source_db",
        source_table_name="source_table",
        target_table_name="concat(target_db, '.', target_schema, '.', target_table)",
        job_group_id="job_group",
        is_new="true",
    )
    with ScratchFolder(spark) as scratch:
        entries = scratch.table(loader.catalog.describe(jobs))
        loaded_lines_path = scratch.folder().location
        runnable = entries.filter(
            f"is_valid AND is_present AND {is_in('source_db_name', loader.databases)}"
        )
        create_local_df(spark, [], _LOADED_LINE_SCHEMA).write.parquet(loaded_lines_path)
        for batch in loader.batches.of(runnable):
            loaded_lines = _load_with_fallback(loader, batch, slicing, outcomes)
            create_local_df(spark, loaded_lines, _LOADED_LINE_SCHEMA).write.parquet(
                loaded_lines_path, mode="append"
            )

        status_expr = """CASE WHEN NOT is_valid THEN 'rejected'
                         WHEN loaded_line < line_number THEN 'skipped'
                         WHEN NOT is_present THEN 'no_metadata'
                         WHEN loaded_line = line_number THEN 'loaded'
                         ELSE 'failed' END"""
        result_columns = ("source_rows", "target_rows", "mark_dtm", "mark_id")
        report = skew_join(
            entries, spark.read.parquet(loaded_lines_path), ["job_stream_id"]
        ).selectExpr(
            f"{literal(loader.run.id)} AS request_id",
            "file_path",
            "line_number",
            "job_stream_id",
            f"{status_expr} AS status",
            *(
                f"if(loaded_line = line_number, {column}, NULL) AS {column}"
                for column in result_columns
            ),
        )
        return loader.store.append(JOB_LIST_REPORT, report), outcomes


def _load_with_fallback(
    loader: BulkLoader,
    lines: list[Row],
    slicing: SlicingOptions,
    outcomes: Counter[str],
) -> list[dict]:
    """Load the first line of every job together, then retry each failed job with its next line until none remain.

    Count every attempt in `outcomes`. Return each loaded job's `loaded_line`, row counts and watermark.
    """
    queues: dict[str, list[Row]] = {}
    for line in sorted(lines, key=itemgetter("line_number")):
        queues.setdefault(line.job_stream_id, []).append(line)
    active_jobs = loader.batches.rows(queues).filter(_IS_ACTIVE_JOB)
    registered_jobs = {
        row.job_stream_id: LoadJob.of(row)
        for row in _with_catalog_metadata(loader, active_jobs).collect()
    }
    completed_ids = [
        job_id for job_id, job in registered_jobs.items() if loader.is_done(job)
    ]
    # Treat a completed job as loaded just before its first line, so all its lines are reported as skipped.
    loaded_lines = [
        {"job_stream_id": job_id, "loaded_line": queues.pop(job_id)[0].line_number - 1}
        for job_id in completed_ids
    ]
    while queues:
        current_lines = [queue.pop(0) for queue in queues.values()]
        loads = loader.load(
            [
                registered_jobs.get(line.job_stream_id) or LoadJob.of(line)
                for line in current_lines
            ],
            slicing,
        )
        outcomes.update(count_load_outcomes(loads))
        for line, load in zip(current_lines, loads):
            if load.status == LoadStatus.LOADED:
                loaded_lines.append(
                    load.log_rows(loader.run)[REQUEST_LOG][0]
                    | {"loaded_line": line.line_number}
                )
            if load.status == LoadStatus.LOADED or not queues[load.id]:
                del queues[load.id]
    return loaded_lines
