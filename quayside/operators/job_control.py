"""Read and update the job control table, which has one row per table load (a job) and one per slice of a load."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from enum import StrEnum

from pyspark.sql import DataFrame

from quayside.frames import aggregate, with_columns
from quayside.functions.sql import literal, matches, is_in
from quayside.operators.skew import skew_join


class JobStatus(StrEnum):
    PENDING = "P"
    RUNNING = "R"
    AWAITING_SLICES = "A"
    COMPLETE = "C"


# The two workflows: source to first layer, and first layer to second layer.
EXTRACT_WORKFLOW = "SRC2STG"
SECOND_LAYER_WORKFLOW = "STG2BR"

SOURCE_TABLE = ("source_db_name", "source_schema", "source_table_name")
OPEN_STATUSES = (JobStatus.PENDING, JobStatus.RUNNING)

# A slice id is the job id followed by the timestamp of the run that planned it and the slice number.
_SLICE_SUFFIX = r"_\d{14}_\d+\z"
IS_SLICE = matches("job_stream_id", _SLICE_SUFFIX)
JOB_ID = f"regexp_replace(job_stream_id, {literal(_SLICE_SUFFIX)}, '')"
IS_EXTRACT = f"workflow_type = '{EXTRACT_WORKFLOW}'"
IS_ACTIVE_EXTRACT = f"{IS_EXTRACT} AND active_ind = 'Y'"
_IS_OPEN = is_in("run_status", OPEN_STATUSES)

JOB_ID_PREFIX = f"JOB_{EXTRACT_WORKFLOW}_"

# The fields of a parameter file line, in order. The last two may be empty.
JOB_LINE_FIELDS = (
    "environment",
    "job_group",
    "db_type",
    "source_db",
    "source_schema",
    "source_table",
    "target_db",
    "target_schema",
    "target_table",
    "connection_name",
    "incremental_column",
    "where_clause",
)


def parse_job_lines(lines: DataFrame) -> DataFrame:
    """Parse parameter files, skipping comments and blank lines. Invalid lines are kept, with null fields."""
    trim_regex = literal(r"^[ \t]+|[ \t]+\z")
    job_lines = lines.filter(matches("full_string", r"^[ \t]*+[^#]"))
    split_df = with_columns(
        job_lines,
        fields=f"transform(split(full_string, '~'), field -> regexp_replace(field, {trim_regex}, ''))",
    )
    num_fields = len(JOB_LINE_FIELDS)
    has_missing_field = f"array_contains(slice(fields, 1, {num_fields - 2}), '')"
    validated_df = with_columns(
        split_df, is_valid=f"size(fields) = {num_fields} AND NOT {has_missing_field}"
    )
    parsed_df = with_columns(
        validated_df,
        **{
            name: f"if(is_valid, nullif(fields[{i}], ''), NULL)"
            for i, name in enumerate(JOB_LINE_FIELDS)
        },
    )
    job_id = f"concat('{JOB_ID_PREFIX}', source_db, '_', source_table) AS job_stream_id"
    return parsed_df.selectExpr(
        "file_path", "line_number", "is_valid", job_id, *JOB_LINE_FIELDS
    )


def get_main_jobs(
    control: DataFrame, keep_columns: Iterable[str] | None = None
) -> DataFrame:
    """Return each source table's main job: the active row with the shortest id, since slices and variants add a suffix.

    `keep_columns` lists the job columns to return, by default all.
    """
    job_columns = ", ".join(
        column
        for column in keep_columns or control.columns
        if column not in SOURCE_TABLE
    )
    main_job_expr = (
        f"min_by(struct({job_columns}), struct(length(job_stream_id), job_stream_id))"
    )
    return aggregate(
        control.filter(IS_ACTIVE_EXTRACT), SOURCE_TABLE, job=main_job_expr
    ).selectExpr(*SOURCE_TABLE, "job.*")


def get_start_decisions(
    control: DataFrame, keep_columns: Iterable[str] = ()
) -> DataFrame:
    """Decide whether a new request resumes, starts, skips or registers each job, passing through its `keep_columns`."""
    extracts = with_columns(
        control.filter(IS_EXTRACT), is_slice=IS_SLICE, job_stream_id=JOB_ID
    )
    job_agg_exprs = {
        column: f"max(if(is_slice, NULL, {column}))"
        for column in ("run_status", "active_ind", *keep_columns)
    }
    jobs = aggregate(
        extracts.filter("NOT is_slice OR active_ind = 'Y'"),
        ["job_stream_id"],
        is_job="max(NOT is_slice)",
        open_slices=f"count_if(is_slice AND {_IS_OPEN})",
        slice_total="coalesce(max(if(is_slice, seq_num, NULL)), 0) + 1",
        **job_agg_exprs,
    )
    decision = f"""CASE
        WHEN run_status IN ('{JobStatus.RUNNING}', '{JobStatus.AWAITING_SLICES}') OR open_slices > 0 THEN 'resume'
        WHEN run_status = '{JobStatus.PENDING}' AND active_ind = 'Y' THEN 'start'
        WHEN run_status = '{JobStatus.COMPLETE}' THEN 'skip'
        ELSE 'register'
    END AS decision"""
    return jobs.filter("is_job").selectExpr(
        "job_stream_id", decision, "open_slices", "slice_total", *keep_columns
    )


def get_pending_work(control: DataFrame) -> DataFrame:
    """Return the work to resume on restart: interrupted jobs, and the open slices of jobs awaiting slices."""
    extracts = with_columns(
        control.filter(IS_ACTIVE_EXTRACT),
        work_id="job_stream_id",
        is_slice=IS_SLICE,
        job_stream_id=JOB_ID,
    )
    jobs = aggregate(
        extracts,
        ["job_stream_id"],
        awaits_slices=f"max(NOT is_slice AND run_status = '{JobStatus.AWAITING_SLICES}')",
        has_open_slice=f"max(is_slice AND {_IS_OPEN})",
    )
    should_resume = f"if(is_slice, awaits_slices, run_status = '{JobStatus.RUNNING}' OR has_open_slice)"
    pending_df = skew_join(
        extracts.filter(_IS_OPEN), jobs, ["job_stream_id"], "inner"
    ).filter(should_resume)
    return pending_df.selectExpr(
        "work_id", "job_stream_id", "seq_num", "target_table_name", "where_clause"
    )


def set_statuses(
    control: DataFrame,
    statuses: Mapping[str, JobStatus],
    workflow: str = EXTRACT_WORKFLOW,
) -> DataFrame:
    """Set the run status of the rows of one workflow, by id."""
    when_clauses = " ".join(
        f"WHEN {is_in('job_stream_id', (row_id for row_id in statuses if statuses[row_id] == status))} THEN '{status}'"
        for status in JobStatus
    )
    status = f"CASE WHEN workflow_type <> '{workflow}' THEN run_status {when_clauses} ELSE run_status END"
    return with_columns(control, run_status=status)


def deactivate_slices(control: DataFrame, job_ids: Iterable[str]) -> DataFrame:
    """Deactivate all slices of the given jobs, so that no later run picks them up."""
    should_deactivate = f"{IS_EXTRACT} AND {IS_SLICE} AND {is_in(JOB_ID, job_ids)}"
    return with_columns(control, active_ind=f"if({should_deactivate}, 'N', active_ind)")
