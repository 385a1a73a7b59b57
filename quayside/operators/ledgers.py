"""Audit ledgers that account for every line and record of a run. All are filters or map-side aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quayside.frames import (
    aggregate,
    with_columns,
    create_local_df,
    filter_without_pushdown,
)
from quayside.functions.paths import base_name
from quayside.functions.sql import literal
from quayside.functions.statuses import IS_BATCH_ELIGIBLE
from quayside.functions.times import time_of_day
from quayside.model import Run, Status
from quayside.objects import ObjectConfig
from quayside.operators.intake import LINE_KEY, WELL_FORMED, prefix_field

# Error ledger reason for a line that was loaded, but whose status makes it ineligible for any run.
UNCLAIMABLE = "unclaimable_status"

OUTCOME_COUNTS = {
    "deferred": f"count_if(status = '{Status.DEFERRED}')",
    "passed": f"count_if(status = '{Status.PASSED}')",
    "passed_dup_prestg": f"count_if(status = '{Status.BATCH_DUPLICATE}')",
    "passed_dup_stg": f"count_if(status = '{Status.STAGE_DUPLICATE}')",
    "completed": f"count_if(status = '{Status.COMPLETED}')",
}

_WAS_CLAIMED = "txn_id <> ''"


def summarize_run_outcomes(records: DataFrame) -> DataFrame:
    """Count files and record outcomes per run, attributing each record to the last run that claimed it."""
    return aggregate(
        records.filter(_WAS_CLAIMED),
        ["txn_id"],
        files="count(DISTINCT file_name)",
        in_batch="count(*)",
        **OUTCOME_COUNTS,
        errored=f"count_if(status = '{Status.ERROR}')",
    )


def build_record_list(records: DataFrame) -> DataFrame:
    """Return one lineage row per claimed record, linking its business object and key to the run and file."""
    columns = (
        "txn_id",
        "object_name",
        "object_id",
        "table_name",
        "table_key",
        "file_name",
        "created_ts",
    )
    return records.filter(_WAS_CLAIMED).selectExpr(*columns)


def build_record_counts(records: DataFrame) -> DataFrame:
    """Count records per run, business object and file. Same-named files in different folders are counted separately."""
    keys = ["txn_id", "object_name", "object_id", "file_name"]
    return with_columns(
        aggregate(records.filter(_WAS_CLAIMED), keys, records="count(*)"),
        file_name=base_name("file_name"),
    )


def get_last_lines_by_source_time(records: DataFrame) -> DataFrame:
    """Return the last line number per run, business object, table, source timestamp (to the second) and file."""
    time_keys = [
        "CAST(source_ts AS DATE) AS source_date",
        f"{time_of_day('source_ts')} AS source_time",
    ]
    keys = ["txn_id", "object_name", "object_id", "table_name", *time_keys, "file_name"]
    return aggregate(records.filter(_WAS_CLAIMED), keys, last_line="max(line_number)")


def with_line_audit(parsed_df: DataFrame) -> DataFrame:
    """Add `line_table` for `build_file_log` and, on lines excluded from the batch, `error` for `error_ledger`."""
    object_matches = f"{prefix_field(1)} = feed_object"
    key_positions = {"source": 3, "table_name": 4, "table_key": 5}
    keys = ", ".join(
        f"if({object_matches}, {prefix_field(position)}, '') AS {name}"
        for name, position in key_positions.items()
    )
    details = f"struct({keys}, full_string, coalesce(reject_reason, '{UNCLAIMABLE}') AS reason)"
    return with_columns(
        parsed_df,
        line_table=prefix_field(4),
        error=f"CASE WHEN load_pass IS NULL OR NOT {IS_BATCH_ELIGIBLE} THEN {details} END",
    )


def build_file_log(audit_df: DataFrame, run: Run) -> DataFrame:
    """Count received and loaded lines per file and source table. `loaded` is null if no line was loaded."""
    keys = [
        "file_path",
        "line_table AS table_name",
        "feed_object AS object_name",
        "file_name",
    ]
    counts_df = aggregate(
        audit_df, keys, lines="count(*)", loaded="nullif(count(load_pass), 0)"
    )
    return with_columns(counts_df, txn_id=literal(run.id))


def error_ledger(audit_df: DataFrame, run: Run) -> DataFrame:
    """Return the lines excluded from the run's batch, with their raw text, error reason and key, if it can be parsed."""
    return filter_without_pushdown(audit_df, "error IS NOT NULL").selectExpr(
        *LINE_KEY,
        "feed_object AS object_name",
        f"{literal(run.id)} AS txn_id",
        "error.*",
        f"{literal(run.time)} AS logged_at",
    )


def count_received_lines(split_df: DataFrame) -> DataFrame:
    """Count received and well-formed lines from `split_lines` per file and source table. Also supports streaming."""
    keys = ["file_path", f"{prefix_field(4)} AS table_name"]
    return aggregate(
        split_df,
        keys,
        lines="count(*)",
        well_formed=f"count_if({WELL_FORMED})",
        last_line="max(line_number)",
    )


def reconcile_lines(parsed_df: DataFrame, object_config: ObjectConfig) -> DataFrame:
    """Reconcile lines read against records loaded by each pass, per feed. Feeds without files get zero counts."""
    count_exprs = {
        "lines": "count(*)",
        "well_formed": f"count_if({WELL_FORMED})",
        "first_pass": "count_if(load_pass = 1)",
        "pass_gap": "count_if(NOT load_pass <=> 1)",
        "second_pass": "count_if(load_pass = 2)",
        "unloaded": "count_if(load_pass IS NULL)",
    }
    file_counts = aggregate(parsed_df, ["feed_name", "file_path"], **count_exprs)
    all_feeds = create_local_df(
        parsed_df.sparkSession,
        ({"feed_name": f.name} for f in object_config.feeds),
        "feed_name string",
    )
    return aggregate(
        file_counts.unionByName(all_feeds, allowMissingColumns=True),
        ["feed_name AS object_name"],
        files="count(file_path)",
        **{name: f"coalesce(sum({name}), 0)" for name in count_exprs},
    )
