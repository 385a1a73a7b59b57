"""Reconciliation checks across deliveries, pre-stage and stage. Each side is aggregated by key before comparison."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from quayside.frames import aggregate, with_columns, filter_without_pushdown
from quayside.functions.json_values import json_equals
from quayside.functions.paths import normalize_file_name
from quayside.functions.sql import all_not_null
from quayside.functions.statuses import IS_BUSY
from quayside.model import RECORD_KEY, STAGE_KEY, Status


def summarize_deferred_keys(records: DataFrame, stage: DataFrame) -> DataFrame:
    """Summarize deferred changes per key: count, next id, oldest creation time and whether the stage blocks them."""
    backlog = aggregate(
        records.filter(f"status = '{Status.DEFERRED}'"),
        RECORD_KEY,
        deferred_records="count(*)",
        next_sequence_id="min(record_sequence_id)",
        waiting_since="min(created_ts)",
    )
    busy_keys = (
        stage.filter(IS_BUSY).selectExpr(*RECORD_KEY, "true AS is_blocked").distinct()
    )
    return with_columns(
        backlog.join(busy_keys, list(RECORD_KEY), "left"),
        is_blocked="is_blocked IS TRUE",
    )


def find_unapplied_changes(records: DataFrame, stage: DataFrame) -> DataFrame:
    """Return the keys whose latest completed change does not match the stage, with the reason in `finding`."""
    completed = records.filter(
        f"status = '{Status.COMPLETED}' AND {all_not_null([*STAGE_KEY, 'source_ts'])}"
    )
    latest_changes = aggregate(
        completed,
        STAGE_KEY,
        change="max(struct(source_ts, record_sequence_id, payload_json, deleted))",
    )
    latest_staged = aggregate(
        stage,
        STAGE_KEY,
        stage_rows="count(*)",
        held="max(struct(source_ts, payload_json, deleted))",
    )
    same_content = f"held.deleted <=> change.deleted AND {json_equals('held.payload_json', 'change.payload_json')}"
    finding_expr = f"""CASE
        WHEN stage_rows IS NULL THEN 'missing'
        WHEN stage_rows > 1 THEN 'repeated'
        WHEN held.source_ts IS NULL OR held.source_ts < change.source_ts THEN 'behind'
        WHEN held.source_ts = change.source_ts AND NOT ({same_content}) THEN 'different'
    END"""
    audited = latest_changes.join(latest_staged, list(STAGE_KEY), "left").selectExpr(
        *STAGE_KEY,
        "change.record_sequence_id",
        "coalesce(stage_rows, 0) AS stage_rows",
        f"{finding_expr} AS finding",
    )
    return filter_without_pushdown(audited, "finding IS NOT NULL")


def reconcile_files(
    archive_contents: DataFrame, landing_lines: DataFrame, records: DataFrame
) -> DataFrame:
    """Reconcile the files listed in archives against landed and loaded files, ignoring folder and case."""
    paths_by_metric = {
        "times_listed": archive_contents.filter("member_name IS NOT NULL").selectExpr(
            "member_name AS path"
        ),
        "landed_lines": landing_lines.selectExpr("file_path AS path"),
        "loaded_records": records.selectExpr("file_name AS path"),
    }
    path_counts = (
        aggregate(paths, ["path"], **{metric: "count(*)"})
        for metric, paths in paths_by_metric.items()
    )
    all_counts = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        path_counts,
    )
    total_exprs = {metric: f"coalesce(sum({metric}), 0)" for metric in paths_by_metric}
    return with_columns(
        aggregate(
            all_counts,
            [f"upper({normalize_file_name('path')}) AS file_name"],
            **total_exprs,
        ),
        finding="""CASE WHEN times_listed = 0 THEN 'unlisted'
                        WHEN landed_lines + loaded_records = 0 THEN 'missing' ELSE 'ok' END""",
    )
