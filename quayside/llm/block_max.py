"""A block-max inverted index for exact top-k cosine similarity search over a bounded set of examples."""

from __future__ import annotations

import numpy as np

from quayside.llm.sparse import SparseRows
from quayside.llm.tasks import counts_to_offsets, concat_ranges, find_run_starts

_BLOCK_SIZE = 64
_ENTRIES_PER_BATCH = 8192


class BlockMaxIndex:
    """Posting lists split into blocks of consecutive examples, with each term's maximum weight per block.

    The maxima give an upper bound on a query's similarity to any example in a block. Blocks are scanned in descending
    bound order until one cannot beat the k-th best score, so results match an exhaustive search.
    """

    def __init__(self, examples: SparseRows, terms: int):
        self._blocks = len(examples) // _BLOCK_SIZE + 1
        term_block_ids = (
            examples.features.astype(np.int64) * self._blocks
            + examples.rows // _BLOCK_SIZE
        )
        order = np.argsort(term_block_ids, kind="stable")
        self._starts = counts_to_offsets(
            np.bincount(term_block_ids, minlength=terms * self._blocks)
        )
        self._slots = (examples.rows[order] % _BLOCK_SIZE).astype(np.uint8)
        self._weights = examples.amounts[order]
        self._maxima = np.zeros((terms, self._blocks))
        np.maximum.at(self._maxima.reshape(-1), term_block_ids, examples.amounts)

    def nearest(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top-k example indices and similarities per query, best first, breaking ties by lowest index.

        If fewer than k examples share a term with the query, results are padded with index -1 and similarity 0.
        """
        indices = np.full((len(queries), k), -1)
        similarities = np.zeros((len(queries), k))
        nonempty_rows = np.flatnonzero(queries.sizes)
        for batch in np.split(
            nonempty_rows,
            find_run_starts(queries.offsets[nonempty_rows] // _ENTRIES_PER_BATCH)[1:],
        ):
            indices[batch], similarities[batch] = self._search(queries.take(batch), k)
        return indices, similarities

    def _search(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        indices = np.full((len(queries), k), -1)
        similarities = np.zeros((len(queries), k))
        upper_bounds = queries.sums(
            self._maxima[queries.features] * queries.amounts[:, None]
        )
        active_rows = np.arange(len(queries))
        for blocks in np.argsort(-upper_bounds, axis=1, kind="stable").T:
            upper_bound = upper_bounds[active_rows, blocks[active_rows]]
            active_rows = active_rows[
                (upper_bound > 0)
                & (upper_bound + 1e-9 >= similarities[active_rows, -1])
            ]
            if not len(active_rows):
                break
            active_blocks = blocks[active_rows]
            candidates = np.hstack(
                [
                    indices[active_rows],
                    active_blocks[:, None] * _BLOCK_SIZE + np.arange(_BLOCK_SIZE),
                ]
            )
            scores = np.hstack(
                [
                    similarities[active_rows],
                    self._similarities(queries.take(active_rows), active_blocks),
                ]
            )
            top_k = np.lexsort((candidates, -scores))[:, :k]
            indices[active_rows] = np.take_along_axis(candidates, top_k, 1)
            similarities[active_rows] = np.take_along_axis(scores, top_k, 1)
        return indices, similarities

    def _similarities(self, queries: SparseRows, blocks: np.ndarray) -> np.ndarray:
        """Score each query against all examples in its corresponding block in `blocks`."""
        term_block_ids = (
            queries.features.astype(np.int64) * self._blocks + blocks[queries.rows]
        )
        counts = self._starts[term_block_ids + 1] - self._starts[term_block_ids]
        postings = concat_ranges(self._starts[term_block_ids], counts)
        output_indices = (
            np.repeat(queries.rows * _BLOCK_SIZE, counts) + self._slots[postings]
        )
        products = np.repeat(queries.amounts, counts) * self._weights[postings]
        return np.bincount(
            output_indices, products, len(queries) * _BLOCK_SIZE
        ).reshape(-1, _BLOCK_SIZE)
