"""Data model for bulk loads, and definitions of their control, output and log tables."""

from __future__ import annotations

from dataclasses import asdict, dataclass, field, fields
from datetime import datetime
from enum import StrEnum
from itertools import count

from pyspark.sql import DataFrame, Row

from quayside.model import Run
from quayside.operators.catalog import LARGE_THRESHOLD, SPLIT_THRESHOLD, SliceRule
from quayside.operators.job_control import JobStatus
from quayside.operators.marks import ExtractType, Watermark
from quayside.operators.slicing import SliceMethod
from quayside.sources.store import DEFAULT_PARTITION, Store, Table, Transaction
from quayside.sources.tables import SCHEMAS

JOB_CONTROL = "job_control"
REQUEST_LOG = "request_log"
STEP_LOG = "step_log"
SLICE_AUDIT = "slice_audit"
PROMOTION_LOG = "promotion_log"

LOG_SCHEMAS = {
    REQUEST_LOG: (
        "request_id string, job_stream_id string, target_table_name string, load_type string, status string, "
        "planned_slices int, found_slices int, source_rows bigint, target_rows bigint, mark_dtm timestamp_ntz, "
        "mark_id bigint, sized_by string, estimated_rows bigint, message string, started_at timestamp_ntz, "
        "ended_at timestamp_ntz"
    ),
    STEP_LOG: "request_id string, job_stream_id string, step string, started_at timestamp_ntz, ended_at timestamp_ntz",
    SLICE_AUDIT: (
        "request_id string, job_stream_id string, slice_stream_id string, seq_num int, split_column string, "
        "condition string, action string, status string, min_value string, max_value string, row_count bigint"
    ),
    PROMOTION_LOG: (
        "request_id string, job_stream_id string, table_name string, status string, staged_rows bigint, "
        "table_rows bigint, message string, logged_at timestamp_ntz"
    ),
}

# Extra column on target tables that records which slice extracted each row.
SLICE_NUMBER = "_slice_id"


class LoadStatus(StrEnum):
    RUNNING = "running"
    LOADED = "loaded"
    FAILED = "failed"
    INCOMPLETE = "incomplete"
    MISMATCH = "mismatch"
    NO_METADATA = "no_metadata"
    NO_SPLIT_COLUMN = "no_split_column"


UNRECONCILED_STATUSES = (LoadStatus.INCOMPLETE, LoadStatus.MISMATCH)


class PromotionStatus(StrEnum):
    PROMOTED = "promoted"
    FAILED = "failed"
    SKIPPED = "skipped"


class SliceAction(StrEnum):
    KEPT = "kept"
    EXTRACTED = "extracted"
    FAILED = "failed"
    IGNORED = "ignored"


class UnusableJobError(ValueError):
    """Raised when a job's source, extract type, column or watermark prevents loading. The load ends with `status`."""

    def __init__(self, message: str, status: LoadStatus = LoadStatus.FAILED):
        super().__init__(message)
        self.status = status


@dataclass(frozen=True)
class LoadJob:
    """A load job definition, with fields named after the job control columns. Jobs with `is_new` set are registered.

    The last four fields hold table metadata from a `SourceCatalog`, if one was queried.
    """

    job_stream_id: str
    source_db_name: str
    source_schema: str
    source_table_name: str
    target_table_name: str
    job_group_id: str = "ADHOC"
    where_clause: str | None = None
    extract_type: str | None = None
    incremental_column: str | None = None
    to_extract_dtm: datetime | None = None
    to_extract_id: int | None = None
    run_status: str | None = JobStatus.PENDING
    is_new: bool = True
    is_present: bool | None = None
    is_teradata: bool | None = None
    split_column: str | None = None
    estimated_rows: int | None = None

    @classmethod
    def of(cls, row: Row) -> LoadJob:
        """Build a job from a row with job control columns. `is_new` is False unless the row sets it."""
        return cls(
            **{"is_new": False}
            | {f.name: row[f.name] for f in fields(cls) if f.name in row}
        )

    @property
    def load_type(self) -> str:
        return self.extract_type or ExtractType.ALL_DATA


@dataclass(frozen=True)
class SlicingOptions:
    """Options for slicing a load. Unset options are derived from the catalog, falling back to the table itself.

    `rule` derives the slice count from the row count. It defaults to the source database family's rule, configured
    with the two thresholds. `catalog_only` rejects tables that cannot be planned from the catalog and uses the
    database family's exact slicing method.
    """

    column: str | None = None
    count: int | None = None
    method: SliceMethod | None = None
    rule: SliceRule | None = None
    split_threshold: int = SPLIT_THRESHOLD
    large_threshold: int = LARGE_THRESHOLD
    catalog_only: bool = False

    def __post_init__(self) -> None:
        if self.count is not None and (type(self.count) is not int or self.count < 1):
            raise ValueError(
                f"the number of slices must be a whole number from 1, not {self.count!r}"
            )

    def family_rule(self, is_teradata: bool | None) -> SliceRule:
        if is_teradata:
            return SliceRule.teradata(self.split_threshold)
        return SliceRule.oracle(self.split_threshold, self.large_threshold)


@dataclass
class Slice:
    """An independently retryable part of a load, with the action taken and statistics collected by this request."""

    stream_id: str
    number: int
    condition: str | None
    status: str | None = JobStatus.PENDING
    action: SliceAction = SliceAction.IGNORED
    row_count: int = 0
    min_value: str | None = None
    max_value: str | None = None
    error: str | None = None


@dataclass
class Load:
    """The state of one job within a request. `all_slices` holds a newly planned load's rows with their slice index."""

    job: LoadJob
    status: LoadStatus = LoadStatus.RUNNING
    message: str | None = None
    promotion: PromotionStatus | None = None
    split_column: str | None = None
    sized_by: str | None = None
    estimated_rows: int | None = None
    source_rows: int | None = None
    target_rows: int | None = None
    mark: Watermark | None = None
    slices: list[Slice] = field(default_factory=list)
    all_slices: DataFrame | None = None
    output: Table | None = None
    steps: list[tuple[str, datetime, datetime]] = field(default_factory=list)

    @property
    def id(self) -> str:
        return self.job.job_stream_id

    @property
    def planned_slices(self) -> int:
        return max((slice_.number for slice_ in self.slices), default=0) + 1

    @property
    def stored_slices(self) -> list[Slice]:
        """The completed slices whose output partition exists."""
        partitions = self.output.partitions if self.output else {}
        return [
            slice_
            for slice_ in self.slices
            if slice_.status == JobStatus.COMPLETE and slice_.stream_id in partitions
        ]

    @property
    def recombined(self) -> Table:
        """The outputs of the stored slices as one table."""
        return self.output.only(slice_.stream_id for slice_ in self.stored_slices)

    def log_rows(self, run: Run) -> dict[str, list[dict]]:
        """Build this load's rows for the request log, step log and slice audit tables."""
        common_fields = {"request_id": run.id, "job_stream_id": self.id}
        summary = {
            "target_table_name": self.job.target_table_name,
            "load_type": self.job.load_type,
            "status": self.status,
            "planned_slices": self.planned_slices,
            "found_slices": len(self.stored_slices),
            "message": self.message,
            "started_at": self.steps[0][1],
            "ended_at": self.steps[-1][2],
        }
        if self.status in (LoadStatus.LOADED, *UNRECONCILED_STATUSES):
            summary |= {
                "source_rows": self.source_rows,
                "target_rows": self.target_rows,
            }
            summary |= {
                "sized_by": self.sized_by,
                "estimated_rows": self.estimated_rows,
            }
        if self.status == LoadStatus.LOADED:
            summary["mark_dtm" if isinstance(self.mark, datetime) else "mark_id"] = (
                self.mark
            )
        steps = (
            {"step": step, "started_at": start, "ended_at": end}
            for step, start, end in self.steps
        )
        audits = (
            asdict(slice_)
            | {"slice_stream_id": slice_.stream_id, "seq_num": slice_.number}
            for slice_ in self.slices
        )
        return {
            REQUEST_LOG: [common_fields | summary],
            STEP_LOG: [common_fields | step for step in steps],
            SLICE_AUDIT: [
                common_fields | audit | {"split_column": self.split_column}
                for audit in audits
            ],
        }


def create_job_control(store: Store, path: str | None = None) -> None:
    """Create the job control and log tables.

    Job control starts empty or is seeded from the Parquet data at `path`, which is read in place and never modified.
    """
    if JOB_CONTROL in store.tables:
        raise ValueError(f"{store.folder.location} has job control already")
    with store.transaction() as txn:
        txn.tables[JOB_CONTROL] = Table(
            SCHEMAS["job_streams"], {DEFAULT_PARTITION: [path] if path else []}
        )
        txn.tables |= {name: Table(schema) for name, schema in LOG_SCHEMAS.items()}


def target_table_path(name: str) -> str:
    return f"target/{name}"


def slices_table_path(job_id: str) -> str:
    """Return the path of the table that holds a job's slice outputs, one partition each, until they are recombined."""
    return f"slices/{job_id}"


def plan_note_key(job_id: str) -> str:
    """Return the key of the note that stores a load's planning results until it is published."""
    return f"load/{job_id}"


def unreconciled_note_key(job_id: str) -> str:
    """Return the key of the note that flags a job's last load as unreconciled, even if job control shows it complete."""
    return f"unreconciled/{job_id}"


def replace_with_backup(txn: Transaction, name: str, table: Table, run: Run) -> None:
    """Register `table` as `name`, keeping any existing table as `<name>.bak.<run time>`. No data is copied."""
    if name in txn.tables:
        backup_names = (
            f"{name}.bak.{run.stamp}" + (f".{suffix}" if suffix else "")
            for suffix in count()
        )
        txn.tables[
            next(
                backup_name
                for backup_name in backup_names
                if backup_name not in txn.tables
            )
        ] = txn.tables[name]
    txn.tables[name] = table
