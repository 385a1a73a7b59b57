"""Jobs that process an entire backlog as if the downstream consumer had caught up between runs.

Each job commits once. In the resulting stage, only rows merged by the last simulated run are UnProcessed.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from quayside.frames import aggregate, with_columns, create_local_df
from quayside.functions.sql import literal, all_not_null
from quayside.functions.statuses import IS_WAITING
from quayside.model import STAGE_KEY, Run, Status
from quayside.operators import drain
from quayside.operators.classify import finalize_records, get_waiting_records
from quayside.operators.ledgers import OUTCOME_COUNTS
from quayside.operators.merge import mark_consumed, upsert
from quayside.operators.replay import replay_runs
from quayside.plans.staging_tables import PRESTAGE, STAGE, PartitionRewrite
from quayside.session import run_concurrently
from quayside.sources.store import Store

BACKFILL_SUMMARY = "backfill_summary"

_SUMMARY_SCHEMA = (
    "txn_id string, run_date date, records bigint, passed_dup_prestg bigint, passed_dup_stg bigint, passed bigint, "
    "completed bigint, stage_rows bigint"
)
_LOAD_DAY = "CAST(created_ts AS DATE)"
_IS_ACCEPTED = f"status = '{Status.COMPLETED}'"


def drain_fifo(store: Store, run: Run) -> DataFrame:
    """Apply all waiting changes that have a source timestamp, in load order per key, and commit the result.

    Returns those records with the `round_number` of the re-drive that would have finalized them.
    """
    prestage = PartitionRewrite(store, PRESTAGE)
    stage = PartitionRewrite(store, STAGE)
    is_drainable = f"({IS_WAITING} AND source_ts IS NOT NULL)"
    backlog_df = prestage.rows.filter(is_drainable)
    with store.transaction() as txn:
        finalized_df = finalize_records(
            drain.classify_backlog(backlog_df, stage.rows, txn.work_table), run
        )
        new_prestage_df = finalized_df.unionByName(
            prestage.rows.filter(f"{is_drainable} IS NOT TRUE"),
            allowMissingColumns=True,
        )
        stored_df = store.read(prestage.replace(txn, new_prestage_df, run)).filter(
            "round_number IS NOT NULL"
        )
        last_turn = stored_df.selectExpr("coalesce(max(round_number), 1)").first()[0]
        accepted_df = with_columns(stored_df.filter(_IS_ACCEPTED), turn="round_number")
        stage.replace(
            txn,
            upsert(mark_consumed(stage.rows), accepted_df, run, last_turn=last_turn),
        )
    return stored_df


def backfill_by_day(store: Store, run: Run) -> DataFrame:
    """Replay latest-wins staging for each load date of the waiting records, against the previous day's stage.

    Returns the appended summary rows, one per day.
    """
    prestage = PartitionRewrite(store, PRESTAGE)
    stage = PartitionRewrite(store, STAGE)
    load_dates = sorted(
        row[0]
        for row in get_waiting_records(prestage.rows)
        .selectExpr(_LOAD_DAY)
        .distinct()
        .collect()
    )
    if not load_dates:
        return create_local_df(store.spark, [], _SUMMARY_SCHEMA)
    turn_expr = (
        f"array_position(array({', '.join(map(literal, load_dates))}), {_LOAD_DAY})"
    )
    backlog_df = with_columns(get_waiting_records(prestage.rows), turn=turn_expr)
    with store.transaction() as txn:
        statuses_df = replay_runs(
            backlog_df, stage.rows, len(load_dates), txn.work_table
        )
        finalized_df = finalize_records(
            backlog_df.drop("status").join(statuses_df, "record_sequence_id"), run
        )
        new_prestage_df = finalized_df.unionByName(
            prestage.rows.filter(f"{IS_WAITING} IS NOT TRUE"), allowMissingColumns=True
        )
        stored_df = store.read(prestage.replace(txn, new_prestage_df, run)).filter(
            "turn IS NOT NULL"
        )

        def append_summary() -> DataFrame:
            rows = _build_daily_summaries(stored_df, stage.rows, load_dates, run)
            return txn.append(
                BACKFILL_SUMMARY, create_local_df(store.spark, rows, _SUMMARY_SCHEMA)
            )

        def upsert_stage() -> None:
            stage.replace(
                txn,
                upsert(
                    mark_consumed(stage.rows),
                    stored_df.filter(_IS_ACCEPTED),
                    run,
                    last_turn=len(load_dates),
                ),
            )

        return run_concurrently(store.spark, [append_summary, upsert_stage])[0]


def _build_daily_summaries(
    finalized_df: DataFrame, stage_df: DataFrame, load_dates: list[date], run: Run
) -> list[dict]:
    """Return each day's outcome counts and cumulative stage row count.

    The stage gains one row on the day a new key is first accepted, and one per accepted record with a null key.
    """
    existing_df = stage_df.selectExpr(*STAGE_KEY, "NULL AS alone", "0L AS turn")
    null_key_id_expr = (
        f"if({all_not_null(STAGE_KEY)}, NULL, record_sequence_id) AS alone"
    )
    all_keys_df = existing_df.union(
        finalized_df.filter(_IS_ACCEPTED).selectExpr(
            *STAGE_KEY, null_key_id_expr, "turn"
        )
    )
    inserts_df = aggregate(
        all_keys_df,
        [*STAGE_KEY, "alone"],
        turn="min(turn)",
        added="greatest(count_if(turn = 0), 1)",
    )
    combined_df = finalized_df.select("turn", "status").unionByName(
        inserts_df.select("turn", "added"), allowMissingColumns=True
    )
    daily_counts_df = aggregate(
        combined_df,
        ["turn"],
        records="count(status)",
        added="coalesce(sum(added), 0)",
        **OUTCOME_COUNTS,
    )
    summaries, stage_row_count = [], 0
    for row in sorted(daily_counts_df.collect()):
        stage_row_count += row.added
        if row.turn:
            load_date = load_dates[row.turn - 1]
            summaries.append(
                row.asDict()
                | {
                    "txn_id": run.id,
                    "run_date": load_date,
                    "stage_rows": stage_row_count,
                }
            )
    return summaries
