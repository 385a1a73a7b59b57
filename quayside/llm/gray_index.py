"""A hierarchical index for finding pairs of 64-bit codes within a small Hamming distance."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from quayside.llm.tasks import concat_ranges

_FAN_OUT = 4
_VISITS_PER_BATCH = 2**16


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return each code's position in the reflected Gray code sequence, where adjacent codes differ by one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> shift)
    return codes


class GrayIndex:
    """A tree over codes that are sorted by Gray rank, so that adjacent codes have many bits in common.

    Each node stores a mask and pattern for the bits shared by all codes in its subtree, excluding those its ancestors
    cover. A root-to-leaf path compares every bit exactly once, so the mismatches sum to the Hamming distance, and a
    subtree is pruned as soon as the partial distance exceeds the limit.
    """

    def __init__(self, codes: np.ndarray):
        self._codes = codes
        self._patterns, self._masks = [], []
        and_bits = or_bits = codes
        while True:
            self._patterns.append(and_bits)
            self._masks.append(~(and_bits ^ or_bits))
            if len(and_bits) <= 1:
                break
            group_starts = np.arange(0, len(and_bits), _FAN_OUT)
            and_bits = np.bitwise_and.reduceat(and_bits, group_starts)
            or_bits = np.bitwise_or.reduceat(or_bits, group_starts)
            self._masks[-1] &= np.repeat(and_bits ^ or_bits, _FAN_OUT)[
                : len(self._masks[-1])
            ]

    def near_pairs(
        self, ends: np.ndarray, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all index pairs i < j < `ends[i]` within Hamming distance `max_distance`, in batches of bounded size."""
        query_idx = np.flatnonzero(np.arange(len(ends)) + 1 < ends)
        stack = [
            (
                len(self._masks) - 1,
                query_idx,
                np.zeros_like(query_idx),
                np.zeros(len(query_idx), np.uint8),
            )
        ]
        while stack:
            level, *visits = stack.pop()
            if len(visits[0]) > _VISITS_PER_BATCH:
                stack.append(
                    (level, *(column[_VISITS_PER_BATCH:] for column in visits))
                )
            query_idx, nodes, distances = (
                column[:_VISITS_PER_BATCH] for column in visits
            )
            diff_bits = (
                self._codes[query_idx] ^ self._patterns[level][nodes]
            ) & self._masks[level][nodes]
            distances = distances + np.bitwise_count(diff_bits)
            within_limit = distances <= max_distance
            query_idx = query_idx[within_limit]
            nodes = nodes[within_limit]
            distances = distances[within_limit]
            if level == 0:
                yield query_idx, nodes
            elif len(query_idx):
                codes_per_child = _FAN_OUT ** (level - 1)
                first_child = np.maximum(
                    nodes * _FAN_OUT, (query_idx + 1) // codes_per_child
                )
                last_child = np.minimum(
                    (nodes + 1) * _FAN_OUT - 1, (ends[query_idx] - 1) // codes_per_child
                )
                counts = last_child - first_child + 1
                children = (
                    np.repeat(query_idx, counts),
                    concat_ranges(first_child, counts),
                    np.repeat(distances, counts),
                )
                stack.append((level - 1, *children))
