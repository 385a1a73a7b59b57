"""Data model shared by all jobs: runs, record keys and record statuses."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime
from enum import StrEnum

# Conflicting changes are resolved per RECORD_KEY; the stage has one row per STAGE_KEY.
# The highest-cardinality column comes first because Spark resolves most sort comparisons on a prefix of the first.
RECORD_KEY = ("table_key", "table_name", "source")
STAGE_KEY = (*RECORD_KEY, "object_name")

# The fields of a change record, in the order they appear in a landing file.
RECORD_FIELDS = (
    "object_name",
    "object_id",
    "source",
    "table_name",
    "table_key",
    "source_ts",
    "payload_json",
    "deleted",
    "status",
)


class Status(StrEnum):
    """Stored status values for pre-stage records and stage rows."""

    UNPROCESSED = "UnProcessed"
    DEFERRED = "Deferred"
    REPROCESS = "Reprocess"
    IN_PROGRESS = "InProgress"
    COMPLETED = "Completed"
    PASSED = "Passed"
    BATCH_DUPLICATE = "Passed_Dup_PreStg"
    STAGE_DUPLICATE = "Passed_Dup_Stg"
    ERROR = "Error"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching all stored timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass(frozen=True)
class Run:
    """One execution of a job. Its id and time are written to the data, so a rerun writes the same values."""

    id: str
    time: datetime

    @property
    def stamp(self) -> str:
        """The run time as the 14-digit timestamp used in slice ids and backup names."""
        return f"{self.time:%Y%m%d%H%M%S}"
