"""Compute, without iterating, the result of rerunning FIFO staging until no records are deferred.

Each rerun resolves one change per key, so a key with a million changes would need a million runs. The result is
predictable, though: the first run removes duplicates, a key's other changes are processed in load order, and a change
is accepted if and only if it is newer than everything before it. This reduces to a running count and a running maximum.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from quayside.frames import aggregate, with_columns
from quayside.functions.sql import all_not_null, partition_by
from quayside.model import RECORD_KEY, Status
from quayside.operators.compare import compare_with_skew_split
from quayside.operators.ranking import compute_range_bounds, range_index_expr

# Duplicates and records with a null key get a status immediately. The rest are pending and have a null status.
_IMMEDIATE_STATUS = f"""CASE
    WHEN NOT {all_not_null(RECORD_KEY)} THEN '{Status.IN_PROGRESS}'
    WHEN is_resent THEN '{Status.BATCH_DUPLICATE}'
    WHEN is_staged THEN '{Status.STAGE_DUPLICATE}'
END"""
_PRECEDING_ROWS = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_PENDING_COUNT = "count_if(status IS NULL)"
_LATEST_PENDING_TS = "max(if(status IS NULL, source_ts, NULL))"


def classify_backlog(
    records: DataFrame, stage: DataFrame, work_table: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Assign each record its final status (InProgress means accepted) and the `round_number` that would set it.

    Every record must have a source timestamp. `work_table` materializes an intermediate result.
    """
    non_skewed, skewed = compare_with_skew_split(records, stage)

    def with_immediate_status(compared: DataFrame) -> DataFrame:
        return with_columns(compared, status=_IMMEDIATE_STATUS).selectExpr(
            *records.columns, "stage_ts"
        )

    ranked = _with_running_aggregates(with_immediate_status(non_skewed), RECORD_KEY)
    if skewed is not None:
        ranked = ranked.unionByName(
            _with_running_aggregates_by_block(work_table(with_immediate_status(skewed)))
        )
    is_stale = "source_ts <= greatest(stage_ts, _latest)"
    return with_columns(
        ranked,
        round_number="if(status IS NULL, _turns + 1, 1)",
        status=f"coalesce(status, if({is_stale}, '{Status.PASSED}', '{Status.IN_PROGRESS}'))",
    ).drop("stage_ts", "_turns", "_latest")


def _with_running_aggregates(
    backlog: DataFrame, partition_columns: Sequence[str]
) -> DataFrame:
    window = f"OVER ({partition_by(partition_columns)} ORDER BY record_sequence_id {_PRECEDING_ROWS})"
    return with_columns(
        backlog,
        _turns=f"{_PENDING_COUNT} {window}",
        _latest=f"{_LATEST_PENDING_TS} {window}",
    )


def _with_running_aggregates_by_block(backlog: DataFrame) -> DataFrame:
    """Split hot keys into id-range blocks and combine each block's running aggregates with those of earlier blocks."""
    id_type = backlog.schema["record_sequence_id"].dataType
    with_blocks = with_columns(
        backlog,
        _block=range_index_expr(
            "record_sequence_id",
            compute_range_bounds(backlog, "record_sequence_id"),
            id_type,
        ),
    )
    block_key = [*RECORD_KEY, "_block"]
    window = f"OVER ({partition_by(RECORD_KEY)} ORDER BY _block {_PRECEDING_ROWS})"
    prefix_aggregates = aggregate(
        with_blocks, block_key, turns=_PENDING_COUNT, latest=_LATEST_PENDING_TS
    ).selectExpr(
        *block_key,
        f"sum(turns) {window} AS _turns_before",
        f"max(latest) {window} AS _latest_before",
    )
    joined = _with_running_aggregates(with_blocks, block_key).join(
        prefix_aggregates, block_key, "left"
    )
    combined = with_columns(
        joined,
        _turns="_turns + coalesce(_turns_before, 0)",
        _latest="greatest(_latest, _latest_before)",
    )
    return combined.drop("_block", "_turns_before", "_latest_before")
