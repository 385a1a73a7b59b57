"""Compare change records with each other and with the stage to derive the columns used for classification.

Non-skewed keys use window functions within a single shuffle. Hot keys get the same columns from map-side aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.frames import aggregate, with_columns
from quayside.functions.json_values import canonical_json, json_signature
from quayside.functions.sql import quote_identifier, all_not_null
from quayside.functions.statuses import IS_BUSY
from quayside.model import RECORD_KEY
from quayside.operators.sizing import (
    repartition_for_sorting,
    is_broadcastable,
    get_shuffle_partitions,
)
from quayside.operators.skew import HotKeys, with_key_aggregates

# 32-byte hash of a change's deleted flag and canonical JSON payload. A null hash never matches another row.
CONTENT_HASH = f"unhex(sha2(concat(length(deleted), ':', deleted, {canonical_json('payload_json')}), 256))"

_PAYLOAD_SIGNATURE = json_signature("payload_json")
_COMPARISON_COLUMNS = (
    "record_sequence_id",
    "source_ts",
    "payload_json",
    "deleted",
    "status",
    "in_stage",
)
_IS_CANDIDATE = "NOT (in_stage OR is_resent OR is_staged)"
_KEY_AGGREGATES = {
    "latest_ts": f"max(if({_IS_CANDIDATE}, source_ts, NULL))",
    "first_id": f"min(if({_IS_CANDIDATE}, record_sequence_id, NULL))",
    "stage_ts": "max(if(in_stage, source_ts, NULL))",
    "stage_busy": f"max(in_stage AND {IS_BUSY})",
    "stage_deleted": "max(in_stage AND deleted = 'Y')",
}


def compare(
    records: DataFrame, stage: DataFrame, key: Sequence[str] = RECORD_KEY
) -> DataFrame:
    """Add the duplicate flags and per-key aggregates used for classification. Undefined if a key column is null.

    `is_resent`: a later record has the same content. `is_staged`: a stage row has the same content.
    `latest_ts` and `first_id` aggregate the key's records with neither flag set; `stage_ts`, `stage_busy` and
    `stage_deleted` aggregate its stage rows.
    """
    non_skewed, skewed = compare_with_skew_split(records, stage, key)
    return non_skewed if skewed is None else non_skewed.unionByName(skewed)


def compare_with_skew_split(
    records: DataFrame, stage: DataFrame, key: Sequence[str] = RECORD_KEY
) -> tuple[DataFrame, DataFrame | None]:
    """Return the `compare` output for non-skewed keys (still partitioned by key) and for hot keys (or None)."""
    rows = union_with_stage(records, stage, key)
    hot_keys = HotKeys(rows, key)
    non_skewed = _compare_by_window(hot_keys.ordinary(rows), key)
    return non_skewed, (
        compare_hot_keys(with_columns(hot_keys.hot(rows), content=CONTENT_HASH), key)
        if hot_keys
        else None
    )


def union_with_stage(
    records: DataFrame, stage: DataFrame, key: Sequence[str] = RECORD_KEY
) -> DataFrame:
    """Union the records with the stage rows, flagging the latter with `in_stage`.

    For a small batch and a large stage, a broadcast semi join ensures only matching stage rows are shuffled.
    """
    stage_rows = stage.filter(all_not_null(key))
    if not is_broadcastable(stage) and is_broadcastable(records):
        stage_rows = stage_rows.join(
            F.broadcast(records.selectExpr(*key)), list(key), "left_semi"
        )
    columns = dict.fromkeys(
        [*key, "object_name", "source_ts", "payload_json", "deleted", "status"]
    )
    flagged_stage = stage_rows.selectExpr(*columns, "true AS in_stage")
    return with_columns(records, in_stage="false").unionByName(
        flagged_stage, allowMissingColumns=True
    )


def with_content_hash(rows: DataFrame, key: Sequence[str] = RECORD_KEY) -> DataFrame:
    """Add the payload signature (`outline`), and the `content` hash for rows that share a key and signature.

    Parsing payloads dominates the cost, and this skips it for most rows.
    """
    with_signatures = with_columns(
        rows, outline=_PAYLOAD_SIGNATURE, key_hash=f"xxhash64({', '.join(key)})"
    )
    with_counts = with_columns(
        with_signatures, _alike=f"count(*) {key_window(key, 'outline')}"
    )
    return with_columns(
        with_counts, content=f"CASE WHEN _alike > 1 THEN {CONTENT_HASH} END"
    ).drop("_alike")


def key_window(key: Sequence[str], *extra_columns: str) -> str:
    """Build an OVER clause for `with_content_hash` output. Leading with `key_hash` makes sorts fast and reusable."""
    return f"OVER (PARTITION BY {', '.join(['key_hash', *key, *extra_columns])})"


def _aggregate_over_duplicates(
    rows: DataFrame, key: Sequence[str], **aggregates: str
) -> DataFrame:
    """Add aggregates over rows with the same key and content. They are null for rows known to be unique."""
    window = key_window(key, "outline", "content")
    window_exprs = {
        name: f"CASE WHEN content IS NOT NULL THEN {sql} {window} END"
        for name, sql in aggregates.items()
    }
    return with_columns(with_content_hash(rows, key), **window_exprs).drop("outline")


def _compare_by_window(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    # Every sort and window copies rows field by field, so pack the pass-through columns into a single struct.
    comparison_columns = [
        name for name in rows.columns if name in (*key, *_COMPARISON_COLUMNS)
    ]
    passthrough_columns = ", ".join(
        quote_identifier(name)
        for name in rows.columns
        if name not in comparison_columns
    )
    packed = repartition_for_sorting(rows, *key).selectExpr(
        *comparison_columns, f"struct({passthrough_columns}) AS _passing"
    )
    aggregated = _aggregate_over_duplicates(
        packed, key, _last_copy="max(record_sequence_id)", is_staged="max(in_stage)"
    )
    flagged = with_columns(
        aggregated,
        is_resent="(record_sequence_id < _last_copy) IS TRUE",
        is_staged="is_staged IS TRUE",
    )
    compared = with_columns(
        flagged,
        **{name: f"{sql} {key_window(key)}" for name, sql in _KEY_AGGREGATES.items()},
    )
    return (
        compared.filter("NOT in_stage")
        .selectExpr("*", "_passing.*")
        .drop("_passing", "_last_copy", "key_hash")
    )


def compare_hot_keys(rows: DataFrame, key: Sequence[str] = RECORD_KEY) -> DataFrame:
    """Compute the `compare` columns for a few hot keys, given `union_with_stage` rows with a `content` hash.

    Duplicates are aggregated map-side and the results joined back by record id, so no task processes an entire key.
    """
    # A single struct stops column pruning from differing between the two uses, so Spark computes the aggregates once.
    duplicate_groups = aggregate(
        rows.filter(all_not_null(key)),
        [*key, "content", "if(content IS NULL, record_sequence_id, NULL) AS _alone"],
        _kept="""struct(max(record_sequence_id) AS record_sequence_id, max(in_stage) AS is_staged,
            max_by(source_ts, record_sequence_id) AS source_ts)""",
    ).filter("_kept.record_sequence_id IS NOT NULL")
    deduplicated = duplicate_groups.selectExpr(
        *key, "_kept.*", "false AS in_stage", "false AS is_resent"
    )
    key_aggregates = aggregate(
        deduplicated.unionByName(rows.filter("in_stage"), allowMissingColumns=True),
        key,
        **_KEY_AGGREGATES,
    )
    latest_per_group = duplicate_groups.selectExpr("_kept.record_sequence_id", "_kept")
    # Pin the partition count: rows of one key compress so well that AQE would coalesce too many partitions.
    latest_by_id = latest_per_group.repartition(
        get_shuffle_partitions(rows), "record_sequence_id"
    )
    joined = rows.filter("NOT in_stage").join(
        latest_by_id, "record_sequence_id", "left"
    )
    flagged = with_columns(
        joined, is_resent="_kept IS NULL", is_staged="_kept.is_staged"
    ).drop("_kept")
    return flagged.join(F.broadcast(key_aggregates), list(key), "left")


def with_duplicate_aggregates(rows: DataFrame, **aggregates: str) -> DataFrame:
    """Drop rows with a null key column and add aggregates over each row's duplicates (may be null if it has none).

    Partitioning by payload signature spreads out hot keys, so skew handling is only needed when many rows share one.
    """
    valid_rows = rows.filter(all_not_null(RECORD_KEY))
    hot_keys = HotKeys(valid_rows, [*RECORD_KEY, _PAYLOAD_SIGNATURE])
    aggregated = _aggregate_over_duplicates(
        hot_keys.ordinary(valid_rows), RECORD_KEY, **aggregates
    ).drop("key_hash")
    if hot_keys:
        skewed = with_columns(hot_keys.hot(valid_rows), content=CONTENT_HASH)
        aggregated = aggregated.unionByName(
            with_key_aggregates(skewed, [*RECORD_KEY, "content"], **aggregates)
        )
    return aggregated.drop("content")


def with_duplicate_group(records: DataFrame) -> DataFrame:
    """Add a `copy_group` id that records share if and only if they are duplicates. Unique records get their own."""
    key_expr = ", ".join(f"length({column}), ':', {column}" for column in RECORD_KEY)
    group_hash = (
        f"unhex(sha2(concat(CAST(concat({key_expr}) AS BINARY), {CONTENT_HASH}), 256))"
    )
    return with_columns(
        records,
        copy_group=f"coalesce({group_hash}, CAST(CAST(record_sequence_id AS STRING) AS BINARY))",
    )
