"""Top-k search over one stored segment of vectors, pruning candidates after as few dimensions as possible.

Inner products are reduced to distances on the unit sphere: vectors are divided by the largest norm in the segment
and augmented with one dimension that gives them unit norm. After a random rotation, the leading dimensions account
for a predictable fraction of any distance, so a large partial distance suggests that the full distance is too large.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from quayside.llm.tasks import concat_ranges, find_run_starts

_BLOCK_DIMENSIONS = 16
_FIRST_STRIDE = 64
_VALUES_PER_BATCH = 2**22
# Allows for rounding error in single-precision distances.
_TOLERANCE = 1e-5


class Matches(NamedTuple):
    """Pairs of query index and vector id, with their inner product."""

    queries: np.ndarray
    vec_ids: np.ndarray
    scores: np.ndarray

    @classmethod
    def none(cls) -> Matches:
        return cls(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))

    def best_with(self, other: Matches, k: int) -> Matches:
        """Merge with `other` and keep the top k per query, ordered by query, descending score, then ascending id."""
        queries, vec_ids, scores = map(np.concatenate, zip(self, other))
        order = np.lexsort((vec_ids, -scores, queries))
        order = order[
            concat_ranges(
                0, np.diff(find_run_starts(queries[order]), append=len(order))
            )
            < k
        ]
        return Matches(queries[order], vec_ids[order], scores[order])


class Rotation:
    """A random rotation for vectors of size `dimensions` + 1, with the output split into column blocks."""

    def __init__(self, dimensions: int, seed: int):
        self.blocks = math.ceil(dimensions / _BLOCK_DIMENSIONS)
        self._width = self.blocks * math.ceil((dimensions + 1) / self.blocks)
        gaussian = np.random.default_rng(seed).standard_normal(
            (self._width, self._width)
        )
        self._matrix = np.linalg.qr(gaussian).Q[: dimensions + 1]

    def column_blocks(self, vectors: np.ndarray) -> np.ndarray:
        """Augment vectors of norm at most 1 to unit norm and rotate them. Output axes are (block, vector, dimension)."""
        extra_dim = np.sqrt(np.maximum(1 - (vectors**2).sum(1), 0))
        rotated = (np.column_stack([vectors, extra_dim]) @ self._matrix).astype(
            np.float32
        )
        return np.ascontiguousarray(
            rotated.reshape(len(vectors), self.blocks, -1).transpose(1, 0, 2)
        )

    def limits(self, deviations: float) -> np.ndarray:
        """Return a probabilistic upper bound on the fraction of a squared distance accumulated through each block.

        Under a random rotation the fraction is beta-distributed; the bound is its mean plus `deviations` standard
        deviations.
        """
        mean = np.arange(1, self.blocks + 1) / self.blocks
        return np.minimum(
            mean + deviations * np.sqrt(2 * mean * (1 - mean) / (self._width + 2)), 1
        )


@dataclass
class Segment:
    """A segment of one inverted list: the original `vectors`, and `columns` with them divided by `scale` and rotated."""

    vec_ids: np.ndarray
    vectors: np.ndarray
    scale: float
    columns: np.ndarray

    @classmethod
    def of(
        cls, vec_ids: np.ndarray, vectors: np.ndarray, rotation: Rotation
    ) -> Segment:
        scale = np.linalg.norm(vectors, axis=1).max()
        return cls(vec_ids, vectors, scale, rotation.column_blocks(vectors / scale))

    def scan(
        self,
        ids: np.ndarray,
        queries: np.ndarray,
        min_scores: np.ndarray,
        k: int,
        rotation: Rotation,
        deviations: float,
    ) -> Matches:
        """Return each query's top k vectors that meet its minimum score, excluding self-matches.

        Vectors are scanned in batches of increasing size. After each batch, a query's minimum score is raised to its
        k-th best score so far.
        """
        norms = np.linalg.norm(queries, axis=1)
        norms[norms == 0] = 1
        query_blocks = rotation.column_blocks(queries / norms[:, None])
        limits = rotation.limits(deviations)
        top_k = Matches.none()
        min_scores = min_scores.copy()
        start = 0
        while start < len(self.vec_ids):
            end = start + min(
                max(start, _FIRST_STRIDE), max(_VALUES_PER_BATCH // queries.size, 1)
            )
            max_sq_dist = 2 - 2 * min_scores / (norms * self.scale)
            query_idx, candidate_idx = _survivors(
                query_blocks,
                self.columns[:, start:end],
                np.outer(limits, max_sq_dist) + _TOLERANCE,
            )
            vec_ids = self.vec_ids[start + candidate_idx]
            scores = (queries[query_idx] * self.vectors[start + candidate_idx]).sum(1)
            is_match = (scores >= min_scores[query_idx]) & (vec_ids != ids[query_idx])
            top_k = top_k.best_with(
                Matches(query_idx[is_match], vec_ids[is_match], scores[is_match]), k
            )
            run_starts = find_run_starts(top_k.queries)
            kth_idx = (
                run_starts[np.diff(run_starts, append=len(top_k.queries)) == k] + k - 1
            )
            min_scores[top_k.queries[kth_idx]] = top_k.scores[kth_idx]
            start = end
        return top_k


def _survivors(
    queries: np.ndarray, candidates: np.ndarray, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs whose cumulative squared distance is at most `allowed[block][query]` after every block."""
    first_block_dist = (
        (queries[0] ** 2).sum(1)[:, None]
        + (candidates[0] ** 2).sum(1)
        - 2 * queries[0] @ candidates[0].T
    )
    query_idx, candidate_idx = np.nonzero(
        within_limit := first_block_dist <= allowed[0][:, None]
    )
    distances = first_block_dist[within_limit]
    for block in range(1, len(queries)):
        diffs = queries[block].take(query_idx, axis=0) - candidates[block].take(
            candidate_idx, axis=0
        )
        distances += np.einsum("ij,ij->i", diffs, diffs)
        within_limit = np.flatnonzero(distances <= allowed[block][query_idx])
        query_idx = query_idx[within_limit]
        candidate_idx = candidate_idx[within_limit]
        distances = distances[within_limit]
    return query_idx, candidate_idx
