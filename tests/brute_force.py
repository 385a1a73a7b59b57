"""Brute-force reference implementation of classification and merge, used to verify the Spark results."""

import json
from datetime import datetime

from quayside.model import RECORD_KEY, STAGE_KEY

PENDING_STATUSES = ("UnProcessed", "Unprocessed", "Deferred")
STAGE_CONTENT_COLUMNS = (
    *STAGE_KEY,
    "object_id",
    "source_ts",
    "payload_json",
    "deleted",
    "status",
)


def _columns_equal(left: dict, right: dict, columns) -> bool:
    return all(
        left[column] is not None and left[column] == right[column] for column in columns
    )


def _content_equal(left: dict, right: dict) -> bool:
    try:
        return _columns_equal(left, right, ["deleted"]) and json.loads(
            left["payload_json"]
        ) == json.loads(right["payload_json"])
    except (TypeError, ValueError):
        return False


def _compare_source_ts(left: dict, right: dict, comparator) -> bool:
    return None not in (left["source_ts"], right["source_ts"]) and comparator(
        left["source_ts"], right["source_ts"]
    )


def classify(
    records: list[dict], stage: list[dict], fifo: bool, pass_deleted_keys: bool = False
) -> dict[int, str]:
    """Return the status of each record, keyed by `record_sequence_id`."""

    def loaded_later(other: dict, record: dict) -> bool:
        return other["record_sequence_id"] > record["record_sequence_id"]

    rules = [
        (
            "Passed_Dup_PreStg",
            None,
            lambda o, r: loaded_later(o, r) and _content_equal(o, r),
        ),
        ("Passed_Dup_Stg", stage, _content_equal),
        ("Deferred", None, lambda o, r: fifo and loaded_later(r, o)),
        (
            "Passed",
            None,
            lambda o, r: not fifo and _compare_source_ts(o, r, datetime.__gt__),
        ),
        ("Passed", stage, lambda o, r: _compare_source_ts(o, r, datetime.__ge__)),
        ("Passed", stage, lambda o, r: pass_deleted_keys and o["deleted"] == "Y"),
        ("Deferred", stage, lambda o, r: o["status"] not in (None, "Completed")),
    ]
    statuses = {record["record_sequence_id"]: "InProgress" for record in records}
    for status, rows, predicate in rules:
        unclassified = [
            record
            for record in records
            if statuses[record["record_sequence_id"]] == "InProgress"
        ]
        for record in unclassified:
            if any(
                _columns_equal(o, record, RECORD_KEY) and predicate(o, record)
                for o in (unclassified if rows is None else rows)
            ):
                statuses[record["record_sequence_id"]] = status
    return statuses


def run_once(records: list[dict], stage: list[dict], fifo: bool) -> dict[int, str]:
    """Mark the staged rows as consumed, classify the records, and upsert the accepted ones into `stage` in place."""
    for row in stage:
        row["status"] = "Completed"
    statuses = classify(records, stage, fifo)
    accepted = [
        record
        for record in records
        if statuses[record["record_sequence_id"]] == "InProgress"
    ]
    accepted.sort(
        key=lambda record: (
            record["source_ts"] or datetime.min,
            record["record_sequence_id"],
        )
    )
    for index, change in enumerate(accepted):
        if any(
            _columns_equal(change, newer, STAGE_KEY) for newer in accepted[index + 1 :]
        ):
            continue
        matches = [row for row in stage if _columns_equal(row, change, STAGE_KEY)]
        for row in matches:
            row.update(
                {
                    column: change[column]
                    for column in ("source_ts", "payload_json", "deleted")
                }
            )
            row["status"] = "UnProcessed"
        stage += [] if matches else [change | {"status": "UnProcessed"}]
    return {
        sequence_id: "Completed" if status == "InProgress" else status
        for sequence_id, status in statuses.items()
    }
