"""Replay consecutive latest-wins runs, each against the consumed stage produced by the previous run.

Keys are independent, so the runs need not execute sequentially over the whole table. After one shuffle, a single
task replays all runs for each non-skewed key. Only hot keys, which would overload a single task, are classified
run by run, using content hashes that are computed once.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame

from quayside.frames import aggregate, with_columns
from quayside.functions.sql import literal, all_not_null
from quayside.model import RECORD_KEY, STAGE_KEY, Status
from quayside.operators import replay_task
from quayside.operators.classify import build_status_expr
from quayside.operators.compare import (
    CONTENT_HASH,
    compare_hot_keys,
    key_window,
    union_with_stage,
    with_content_hash,
)
from quayside.operators.merge import mark_consumed
from quayside.operators.skew import HotKeys, skew_join

_STATUS_BY_VERDICT = {
    replay_task.RESENT: Status.BATCH_DUPLICATE,
    replay_task.STAGED: Status.STAGE_DUPLICATE,
    replay_task.PASSED: Status.PASSED,
    replay_task.ACCEPTED: Status.IN_PROGRESS,
}


def replay_runs(
    records: DataFrame,
    stage: DataFrame,
    num_runs: int,
    materialize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """The `record_sequence_id` and `status` of every record, InProgress meaning accepted.

    A record's `turn`, from 1 to `turns`, says which run takes it. `work_table` stores an intermediate result.
    """
    has_key = all_not_null(RECORD_KEY)
    null_key_df = records.filter(f"NOT {has_key}").selectExpr(
        "record_sequence_id", f"'{Status.IN_PROGRESS}' AS status"
    )
    combined_df = with_columns(
        union_with_stage(records.filter(has_key), mark_consumed(stage)),
        turn="coalesce(turn, 0)",
    )
    hot_keys = HotKeys(combined_df, RECORD_KEY)
    status_df = null_key_df.union(_replay_in_partitions(hot_keys.ordinary(combined_df)))
    return (
        status_df.union(
            _replay_sequentially(hot_keys.hot(combined_df), num_runs, materialize)
        )
        if hot_keys
        else status_df
    )


def _replay_in_partitions(df: DataFrame) -> DataFrame:
    changes = with_content_hash(df.repartition(*RECORD_KEY)).selectExpr(
        f"min(record_sequence_id) {key_window(RECORD_KEY)} AS key",
        "turn",
        "record_sequence_id AS id",
        "object_name",
        "source_ts AS time",
        "content",
    )
    sorted_df = changes.filter("key IS NOT NULL").sortWithinPartitions("key")
    statuses = ", ".join(
        literal(_STATUS_BY_VERDICT[verdict]) for verdict in replay_task.VERDICTS
    )
    verdicts = sorted_df.mapInArrow(
        replay_task.replay_partition, replay_task.VERDICT_SCHEMA
    )
    return verdicts.selectExpr(
        "record_sequence_id", f"array({statuses})[verdict] AS status"
    )


def _replay_sequentially(
    df: DataFrame, num_runs: int, materialize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    columns = (
        "record_sequence_id",
        *STAGE_KEY,
        "source_ts",
        "deleted",
        "status",
        "in_stage",
        "turn",
        "content",
    )
    hashed_df = materialize(
        with_columns(df, content=CONTENT_HASH)
        .selectExpr(*columns)
        .sortWithinPartitions("turn")
    )
    stage = hashed_df.filter("turn = 0")
    run_results: list[DataFrame] = []
    for run_number in range(1, num_runs + 1):
        compared_df = compare_hot_keys(
            hashed_df.filter(f"turn = {run_number}").unionByName(
                stage, allowMissingColumns=True
            )
        )
        run_results.append(
            materialize(
                with_columns(compared_df, status=build_status_expr()).selectExpr(
                    *columns
                )
            )
        )
        if run_number < num_runs:
            stage = materialize(
                _apply_accepted_changes(
                    stage, run_results[-1].filter(f"status = '{Status.IN_PROGRESS}'")
                )
            )
    return reduce(DataFrame.union, run_results).select("record_sequence_id", "status")


def _apply_accepted_changes(stage: DataFrame, accepted_df: DataFrame) -> DataFrame:
    """Upsert one run's latest accepted change per key and object into `stage`, keeping unmatched stage rows."""
    row_key = [*STAGE_KEY, "if(object_name IS NULL, record_sequence_id, NULL)"]
    latest_df = aggregate(
        accepted_df, row_key, last="max(struct(source_ts, record_sequence_id, content))"
    )
    unmatched_df = skew_join(
        stage, accepted_df.selectExpr(*STAGE_KEY).distinct(), STAGE_KEY, "left_anti"
    )
    unchanged_df = unmatched_df.selectExpr(*STAGE_KEY, "source_ts", "content")
    return with_columns(
        unchanged_df.union(
            latest_df.selectExpr(*STAGE_KEY, "last.source_ts", "last.content")
        ),
        in_stage="true",
    )
