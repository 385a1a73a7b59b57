"""Passes of a depth-limited radix sort of suffixes. A *window* is a suffix truncated to the depth limit."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from quayside.llm.tasks import random_table, find_run_starts

_WINDOWS_PER_BATCH = 2**15


class WindowRuns(NamedTuple):
    """Runs of consecutive windows within a text that share a leading digit."""

    rows: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    digits: np.ndarray
    # Whether the anchor recurs within the run. If not, all windows in the run are distinct.
    periodic: np.ndarray


def compute_leading_digits(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor: int, seed: int
) -> Iterator[WindowRuns]:
    """Yield runs of windows that share a leading digit, for the texts delimited by `offsets`.

    The leading digit is the window's minimizer: the smallest hash of its `anchor`-byte substrings. As with a prefix,
    equal windows get equal digits, but adjacent windows usually share a minimizer too and can be shuffled as one span.
    """
    table = random_table(f"anchors {seed}", 320)
    position_mask = np.uint64(2 ** (_WINDOWS_PER_BATCH + window).bit_length() - 1)
    boundaries = np.concatenate(
        [offsets, np.maximum(offsets[1:] - window + 1, offsets[:-1])]
    )
    for batch_start in range(0, len(data) - window + 1, _WINDOWS_PER_BATCH):
        multipliers = iter(table[256:] | 1)
        byte_hashes = table.take(
            data[batch_start : batch_start + _WINDOWS_PER_BATCH + window - 1]
        )
        hashes = _rolling_reduce(
            byte_hashes, anchor, lambda left, right: left * next(multipliers) + right
        )
        packed_hashes = hashes & ~position_mask | np.arange(
            len(hashes), dtype=np.uint64
        )
        minimizers = _rolling_reduce(packed_hashes, window - anchor + 1, np.minimum)

        is_start = np.concatenate([[True], minimizers[1:] != minimizers[:-1]])
        is_start[
            boundaries[
                (boundaries >= batch_start)
                & (boundaries < batch_start + len(minimizers))
            ]
            - batch_start
        ] = True
        starts = np.flatnonzero(is_start)
        counts = np.diff(starts, append=len(minimizers))
        digits = hashes[minimizers[starts] & position_mask].view(np.int64)
        rows = np.searchsorted(offsets, starts + batch_start, "right") - 1
        in_bounds = starts + batch_start + window <= offsets[rows + 1]
        rows = rows[in_bounds]
        starts = starts[in_bounds] + batch_start
        counts = counts[in_bounds]
        digits = digits[in_bounds]
        run_starts = find_run_starts(rows, digits)
        is_periodic = np.diff(run_starts, append=len(rows)) > 1
        yield WindowRuns(
            rows[run_starts],
            (starts - offsets[rows])[run_starts],
            np.add.reduceat(counts, run_starts),
            digits[run_starts],
            is_periodic,
        )


def find_repeated_windows(
    data: np.ndarray, suffixes: np.ndarray, buckets: np.ndarray, window: int
) -> np.ndarray:
    """Return the `suffixes` (ascending offsets into `data`) whose window duplicates an earlier one in the same bucket.

    Each pass sorts every group by its next few bytes, splits it where they differ and drops singletons. The groups
    remaining at depth `window` are the repeated windows. The sort is stable, so each group starts with its first
    occurrence. `buckets` must be numbered consecutively from 0.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight_byte_prefixes = np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(
        np.uint64
    )
    groups, depth = buckets.astype(np.uint64), 0
    is_group_start = np.ones(len(suffixes), bool)
    while depth < window and len(suffixes):
        digit_bytes = min(window - depth, (63 - int(groups.max()).bit_length()) // 8)
        keys = (groups << 8 * digit_bytes) | (
            eight_byte_prefixes[depth:].take(suffixes) >> 64 - 8 * digit_bytes
        )
        if (keys[1:] < keys[:-1]).any():
            order = np.argsort(keys, kind="stable")
            keys, suffixes = keys[order], suffixes[order]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        has_duplicate = ~(is_boundary[:-1] & is_boundary[1:])
        suffixes = suffixes[has_duplicate]
        is_group_start = is_boundary[:-1][has_duplicate]
        groups = np.cumsum(is_group_start, dtype=np.uint64)
        depth = depth + digit_bytes
    return suffixes[~is_group_start]


def _rolling_reduce(values: np.ndarray, span: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of `span` values with `combine`, doubling the covered width at each step."""
    width = 1
    while width < span:
        step = min(width, span - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values
