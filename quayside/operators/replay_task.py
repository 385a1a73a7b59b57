"""Vectorized replay of the latest-wins rules inside a Spark task, day by day for all keys in a batch.

Each day's verdicts depend on the stage state left by earlier days, which a window function cannot express.
The module is pickled by value with the tasks, so executors need only numpy and pyarrow.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

VERDICTS = RESENT, STAGED, PASSED, ACCEPTED = range(4)
VERDICT_SCHEMA = "record_sequence_id bigint, verdict bigint"

_NULL_TIMESTAMP = np.iinfo(np.int64).min


def replay_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the verdicts for a partition, buffering rows so that a key is never split across batches.

    Input rows (key, turn, id, object_name, time, content) must be sorted by key. Turn 0 holds the existing stage rows.
    """
    buffered = []
    for batch in filter(len, batches):
        keys = batch["key"].to_numpy()
        if last_key_start := np.searchsorted(keys, keys[-1]):
            yield _replay_batch(pa.concat_batches([*buffered, batch[:last_key_start]]))
            buffered = []
        buffered.append(batch[last_key_start:])
    if buffered:
        yield _replay_batch(pa.concat_batches(buffered))


def _replay_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    batch = batch.sort_by([("turn", "ascending"), ("id", "descending")])
    keys = _dictionary_encode(batch["key"])
    turns = batch["turn"].to_numpy()
    times = batch["time"].cast(pa.int64()).fill_null(_NULL_TIMESTAMP).to_numpy()
    contents = _dictionary_encode_per_key(keys, batch["content"])
    stage_keys = _dictionary_encode_per_key(keys, batch["object_name"])

    def max_time_by_key(indices: np.ndarray) -> np.ndarray:
        max_times = np.full(keys.max() + 1, _NULL_TIMESTAMP)
        np.maximum.at(max_times, keys[indices], times[indices])
        return max_times

    verdicts = np.zeros(len(batch), np.int64)
    stage_idx, *daily_indices = np.split(
        np.arange(len(batch)), np.flatnonzero(np.diff(turns, prepend=0))
    )
    for idx in daily_indices:
        is_resent = ~_is_first_occurrence(contents[idx])
        is_staged = np.isin(contents[idx], contents[stage_idx])
        is_latest = (
            times[idx] == max_time_by_key(idx[~is_resent & ~is_staged])[keys[idx]]
        ) & (times[idx] > max_time_by_key(stage_idx)[keys[idx]])
        is_superseded = ~is_latest & (times[idx] != _NULL_TIMESTAMP)
        verdicts[idx] = np.select(
            [is_resent, is_staged, is_superseded], [RESENT, STAGED, PASSED], ACCEPTED
        )

        accepted_idx = idx[verdicts[idx] == ACCEPTED]
        latest_first_idx = accepted_idx[np.argsort(~times[accepted_idx], kind="stable")]
        upsert_idx = latest_first_idx[
            _is_first_occurrence(stage_keys[latest_first_idx])
        ]
        stage_idx = np.concatenate(
            [
                stage_idx[~np.isin(stage_keys[stage_idx], stage_keys[upsert_idx])],
                upsert_idx,
            ]
        )
    return pa.record_batch(
        {"record_sequence_id": batch["id"], "verdict": verdicts}
    ).filter(turns > 0)


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return (
        pc.dictionary_encode(values).indices.fill_null(-1).to_numpy().astype(np.int64)
    )


def _dictionary_encode_per_key(keys: np.ndarray, values: pa.Array) -> np.ndarray:
    """Encode each (key, value) pair as an integer. Each null gets a unique code, so nulls never match."""
    codes = _dictionary_encode(values)
    return np.where(codes < 0, -1 - np.arange(len(keys)), keys << 32 | codes)


def _is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    mask = np.zeros(len(codes), bool)
    mask[np.unique(codes, return_index=True)[1]] = True
    return mask


cloudpickle.register_pickle_by_value(sys.modules[__name__])
