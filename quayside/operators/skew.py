"""Skew-aware joins and window aggregates that stay parallel when one key holds a large share of the rows.

Hot keys are detected by sampling. The sample affects only the execution strategy, never the result.
Rows with non-hot keys are shuffled by key as usual. Rows with hot keys are not shuffled: the per-key values they
need are aggregated map-side and broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from quayside.frames import aggregate, with_columns
from quayside.functions.sql import all_not_null, is_in, partition_by
from quayside.operators.sizing import is_broadcastable, get_shuffle_partitions

# Minimum number of occurrences in the sample for a key to count as hot.
_HOT_KEY_SAMPLE_COUNT = 50


class HotKeys:
    """The keys in `rows` that would each fill at least half a shuffle partition.

    There are at most about twice as many hot keys as partitions, which bounds the size of their broadcasts.
    `keys` may be SQL expressions; hot key detection evaluates them only on the sample.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self._hash = f"xxhash64({', '.join(keys)})"
        self._hashes: list[int] = []
        if not is_broadcastable(rows):
            sample_size = 2 * get_shuffle_partitions(rows) * _HOT_KEY_SAMPLE_COUNT
            sample_df = rows.sample(
                fraction=sample_size / max(rows.count(), sample_size), seed=1
            )
            key_counts_df = aggregate(
                sample_df, [f"{self._hash} AS hash"], times="count(*)"
            )
            self._hashes = [
                row.hash
                for row in key_counts_df.filter(
                    f"times >= {_HOT_KEY_SAMPLE_COUNT}"
                ).collect()
            ]

    def __bool__(self) -> bool:
        return bool(self._hashes)

    def hot(self, df: DataFrame) -> DataFrame:
        return df.filter(is_in(self._hash, self._hashes))

    def ordinary(self, df: DataFrame) -> DataFrame:
        return df.filter(f"NOT {is_in(self._hash, self._hashes)}") if self else df


def skew_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Join possibly skewed `rows` to `lookup_df`, which must have at most one row per join key.

    `how` is left, inner, left_semi or left_anti. Pass `hot_keys` if they have already been computed for `rows`.
    """
    join_keys = list(join_keys)
    if is_broadcastable(lookup_df):
        return rows.join(F.broadcast(lookup_df), join_keys, how)
    hot_keys = HotKeys(rows, join_keys) if hot_keys is None else hot_keys
    joined_df = hot_keys.ordinary(rows).join(lookup_df, join_keys, how)
    if not hot_keys:
        return joined_df
    return joined_df.unionByName(
        hot_keys.hot(rows).join(F.broadcast(hot_keys.hot(lookup_df)), join_keys, how)
    )


def with_key_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    hot_keys: HotKeys | None = None,
    /,
    **agg_exprs: str,
) -> DataFrame:
    """Add the named per-key aggregates to every row. They are null where any key column is null."""
    hot_keys = HotKeys(rows, keys) if hot_keys is None else hot_keys
    is_single_integer_key = len(keys) == 1 and isinstance(
        rows.schema[keys[0]].dataType, IntegralType
    )
    window = (
        f"OVER (PARTITION BY {keys[0]})"
        if is_single_integer_key
        else f"OVER ({partition_by(keys)})"
    )
    window_exprs = {
        name: f"CASE WHEN {all_not_null(keys)} THEN {sql} {window} END"
        for name, sql in agg_exprs.items()
    }
    result_df = with_columns(hot_keys.ordinary(rows), **window_exprs)
    if not hot_keys:
        return result_df
    hot_df = hot_keys.hot(rows)
    return result_df.unionByName(
        hot_df.join(
            F.broadcast(aggregate(hot_df, keys, **agg_exprs)), list(keys), "left"
        )
    )
