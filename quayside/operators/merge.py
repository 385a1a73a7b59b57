"""Upsert change records into the stage table by key. Deletes are always soft deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.frames import aggregate, with_columns
from quayside.functions.sql import literal, all_not_null
from quayside.functions.statuses import IS_KEY_PROTECTED
from quayside.model import RECORD_KEY, STAGE_KEY, Run, Status
from quayside.operators.sizing import is_broadcastable
from quayside.operators.skew import HotKeys, skew_join

# Columns copied from a change to its stage row, ordered so that `max` over the struct selects the latest change.
_CHANGE_COLUMNS = ("source_ts", "record_sequence_id", "payload_json", "deleted")
_CHANGE_STRUCT = f"struct({', '.join(_CHANGE_COLUMNS)}, object_id)"

# Update condition for `upsert`: the change is newer than the stage row, with ties broken by sequence id.
IS_LATER = """(source_ts IS NULL OR source_ts < change.source_ts
    OR source_ts = change.source_ts AND record_sequence_id < change.record_sequence_id)"""


def with_merge_guard(changes: DataFrame, stage: DataFrame) -> DataFrame:
    """Flag as `is_held_back` the changes that would overwrite a newer row which is deleted or being processed."""
    protected_keys = aggregate(
        stage.filter(IS_KEY_PROTECTED), RECORD_KEY, guard_source_ts="max(source_ts)"
    )
    return with_columns(
        skew_join(changes, protected_keys, RECORD_KEY),
        is_held_back="(guard_source_ts > source_ts) IS TRUE",
    )


def upsert(
    stage: DataFrame,
    changes: DataFrame,
    run: Run,
    *,
    update_if: str = "true",
    last_turn: int | None = None,
) -> DataFrame:
    """Merge `changes` into `stage` and return the result.

    The latest change per key is selected by source timestamp, then sequence id. A change with a null in its key is
    always inserted. `update_if` restricts updates; it can reference the stage columns and the latest change as `change`.
    With `last_turn`, the result is equivalent to one merge per value of the changes' `turn` column, in ascending order,
    with the merged rows consumed between merges.
    """
    has_key = all_not_null(STAGE_KEY)
    null_key_df = changes.filter(f"NOT {has_key}")
    if last_turn is None:
        latest_df = aggregate(
            changes.filter(has_key), STAGE_KEY, change=f"max({_CHANGE_STRUCT})"
        )
        status = literal(Status.UNPROCESSED)
    else:
        latest_df = _get_latest_changes_across_runs(changes.filter(has_key))
        status = f"if(turn = {last_turn}, '{Status.UNPROCESSED}', '{Status.COMPLETED}')"
    joined_df = _full_outer_join(with_columns(stage, _staged="true"), latest_df)
    joined_df = joined_df.unionByName(
        with_columns(null_key_df, change=_CHANGE_STRUCT).select(*latest_df.columns),
        allowMissingColumns=True,
    )

    merge_values = {column: f"change.{column}" for column in _CHANGE_COLUMNS}
    merge_values |= {
        "status": status,
        "txn_id": literal(run.id),
        "last_updated": literal(run.time),
    }
    insert_values = {"object_id": "change.object_id", "created_ts": literal(run.time)}
    return with_columns(
        with_columns(
            joined_df, _merge=f"change IS NOT NULL AND (_staged IS NULL OR {update_if})"
        ),
        **{
            column: f"if(_merge, {value}, {column})"
            for column, value in merge_values.items()
        },
        **{
            column: f"if(_staged, {column}, {value})"
            for column, value in insert_values.items()
        },
    ).select(*stage.columns)


def _full_outer_join(stage: DataFrame, latest_df: DataFrame) -> DataFrame:
    """Full outer join the stage to the latest changes. Stage rows are not shuffled for small batches or hot keys."""
    if is_broadcastable(latest_df):
        return _broadcast_full_outer_join(stage, latest_df)
    hot_keys = HotKeys(stage, STAGE_KEY)
    joined_df = hot_keys.ordinary(stage).join(
        hot_keys.ordinary(latest_df), list(STAGE_KEY), "full"
    )
    return (
        joined_df.unionByName(
            _broadcast_full_outer_join(hot_keys.hot(stage), hot_keys.hot(latest_df))
        )
        if hot_keys
        else joined_df
    )


def _broadcast_full_outer_join(stage: DataFrame, latest_df: DataFrame) -> DataFrame:
    joined_df = stage.join(F.broadcast(latest_df), list(STAGE_KEY), "left")
    # Catalyst would push an anti join below the aggregation, which would compute the latest changes twice.
    matched_keys = (
        joined_df.filter("change IS NOT NULL").select(*STAGE_KEY, "_staged").distinct()
    )
    unmatched_df = latest_df.join(matched_keys, list(STAGE_KEY), "left").filter(
        "_staged IS NULL"
    )
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True)


def _get_latest_changes_across_runs(changes: DataFrame) -> DataFrame:
    # A row's content comes from the last run, but its object id comes from the first run, which inserted it.
    last, first = (
        f"max(struct({order}, {_CHANGE_STRUCT} AS change)).change"
        for order in ("turn", "-turn")
    )
    content = ", ".join(f"{last}.{column} AS {column}" for column in _CHANGE_COLUMNS)
    return aggregate(
        changes,
        STAGE_KEY,
        change=f"struct({content}, {first}.object_id AS object_id)",
        turn="max(turn)",
    )


def mark_consumed(stage: DataFrame, condition: str = "true") -> DataFrame:
    """Mark the stage rows matching `condition` as completed by the downstream consumer."""
    return with_columns(stage, status=f"if({condition}, '{Status.COMPLETED}', status)")
