"""Near-duplicate detection using SimHash fingerprints.

Fingerprints are deduplicated before comparison, then bucketed into cells of bounded size so that every near-duplicate
pair shares at least one cell. Each task searches its cells with a Gray-order index and emits only the edges needed
to connect the matches.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from quayside.frames import aggregate, with_columns
from quayside.llm.components import connected_components
from quayside.llm.documents import deduplicate_by_id
from quayside.llm.gray_index import GrayIndex, gray_rank
from quayside.llm.tasks import (
    Batches,
    flatten_bytes,
    map_batches,
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
    rebatch_by_size,
    rebatch_by_key,
)
from quayside.operators.skew import skew_join
from quayside.session import ScratchFolder, materialize

_SEED = 42
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_cell: int = 2**20,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (a signed 64-bit integer) and `component_id` for each document.

    Documents are linked if their fingerprints are within Hamming distance `max_distance`; `component_id` is the
    smallest id in the connected component. Text is split on ASCII whitespace and only A-Z are lowercased. A text
    shorter than a shingle counts as one shingle. Texts with no words have fingerprint 0 and are linked as usual.

    Rows with a null id are dropped, and duplicate ids keep the longest text. `max_cell` limits the number of
    fingerprints searched together in one cell; it does not affect the result.
    """
    return _assign_groups(
        deduplicate_by_id(docs.select("doc_id", "text")),
        shingle_words,
        max_distance,
        max_cell,
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_cell: int = 2**20,
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each group found by `find_near_duplicate_groups`."""
    docs = deduplicate_by_id(docs)
    groups = _assign_groups(docs, shingle_words, max_distance, max_cell)
    duplicates = materialize(groups.filter("doc_id <> component_id").select("doc_id"))
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti")


def compute_simhashes(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash: the bits set in more than half of its shingles' XXH64 hashes."""
    words = pc.ascii_split_whitespace(
        pc.ascii_lower(texts.fill_null("").cast(pa.string()))
    )
    is_nonempty = pc.not_equal(words.flatten(), "")
    word_counts = np.bincount(
        words.value_parent_indices().filter(is_nonempty).to_numpy(),
        minlength=len(texts),
    )
    normalized, word_starts = flatten_bytes(
        pc.binary_join_element_wise(words.flatten().filter(is_nonempty), "", " ")
    )

    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    rows = counts_to_segment_ids(shingle_counts)
    first_words = concat_ranges(counts_to_offsets(word_counts)[:-1], shingle_counts)
    ends = word_starts[first_words + np.minimum(word_counts, shingle_words)[rows]] - 1
    normalized, bounds = normalized.tobytes(), zip(
        memoryview(word_starts[first_words]), memoryview(ends)
    )
    hashes = np.fromiter(
        (xxh64_intdigest(normalized[start:end], _SEED) for start, end in bounds),
        "<u8",
        len(rows),
    )

    hash_bytes = hashes.view(np.uint8).reshape(-1, 8).T
    histograms = (
        np.bincount(rows * 256 + values, minlength=256 * len(texts)).reshape(-1, 256)
        for values in hash_bytes
    )
    bit_counts = np.hstack([histogram @ _BITS_OF_BYTE for histogram in histograms])
    return (
        np.packbits(2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, max_cell: int, scratch: ScratchFolder
) -> DataFrame:
    """Cluster distinct `fingerprints` (`node`, `fingerprint`) into (`node`, `component_id`), omitting singletons."""
    if not 0 <= max_distance < 64 or max_cell < 2**max_distance:
        raise ValueError(
            "max_distance must be from 0 to 63, and max_cell at least 2 to that power"
        )
    cells = (
        _assign_cells(fingerprints, max_distance + 1, max_cell, scratch)
        .repartition("cell")
        .sortWithinPartitions("cell")
    )
    return connected_components(
        map_batches(cells, "a bigint, b bigint", _link_near_duplicates, max_distance),
        scratch,
    )


def _assign_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, max_cell: int
) -> DataFrame:
    texts = docs.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "text")
    hashed = materialize(
        map_batches(
            texts,
            "doc_id bigint, fingerprint bigint",
            _fingerprint_batches,
            shingle_words,
        )
    )
    with ScratchFolder(docs.sparkSession) as scratch:
        fingerprints = scratch.table(
            aggregate(hashed, ["fingerprint"], node="min(doc_id)")
        )
        components = fingerprints.join(
            cluster_fingerprints(fingerprints, max_distance, max_cell, scratch),
            "node",
            "left",
        )
        components = materialize(
            components.selectExpr(
                "fingerprint", "coalesce(component_id, node) AS component_id"
            )
        )
    return skew_join(hashed, components, ["fingerprint"], "inner").select(
        "doc_id", "fingerprint", "component_id"
    )


def _assign_cells(
    fingerprints: DataFrame, num_bands: int, max_cell: int, scratch: ScratchFolder
) -> DataFrame:
    """Assign each fingerprint to several cells so that any pair differing in fewer than `num_bands` bits shares one.

    By the pigeonhole principle, such a pair matches on at least one of `num_bands` disjoint bit masks, so cells are
    keyed by mask and masked value. Oversized cells are split recursively on the bits that still vary within them.
    """
    masks_sql = f"""transform(sequence(0, {num_bands - 1}), part -> aggregate(
        filter(filter(sequence(0, 63), bit -> getbit(varying, bit) = 1), (bit, place) -> place % {num_bands} = part),
        0L, (mask, bit) -> mask | shiftleft(1L, bit)))"""
    initial_masks = fingerprints.sparkSession.sql(
        f"SELECT {masks_sql} FROM VALUES (-1L) AS bits(varying)"
    ).first()[0]
    pending = with_columns(
        fingerprints,
        cell="0L",
        masks=f"array({', '.join(f'{mask}L' for mask in initial_masks)})",
    )
    finalized = []
    while True:
        assigned = pending.selectExpr(
            "node", "fingerprint", "cell", "explode(masks) AS mask"
        )
        assigned = assigned.selectExpr(
            "xxhash64(cell, mask, fingerprint & mask) AS cell", "node", "fingerprint"
        )
        cell_stats = aggregate(
            assigned,
            ["cell"],
            size="count(*)",
            varying="bit_or(fingerprint) ^ bit_and(fingerprint)",
        )
        oversized_cells = scratch.table(
            cell_stats.filter(f"size > {max_cell}").selectExpr(
                "cell", f"{masks_sql} AS masks"
            )
        )
        if oversized_cells.isEmpty():
            return reduce(DataFrame.unionByName, finalized, assigned)
        finalized.append(skew_join(assigned, oversized_cells, ["cell"], "left_anti"))
        pending = scratch.table(skew_join(assigned, oversized_cells, ["cell"], "inner"))


def _fingerprint_batches(batches: Batches, shingle_words: int) -> Batches:
    for batch in rebatch_by_size(batches):
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "fingerprint": compute_simhashes(batch["text"], shingle_words),
            }
        )


def _link_near_duplicates(batches: Batches, max_distance: int) -> Batches:
    """Yield at most one edge per row, linking it to the root of its connected component within the cell."""
    for batch in rebatch_by_key(batches, "cell"):
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
        cells = batch["cell"].to_numpy()
        order = np.lexsort((gray_rank(fingerprints), cells))
        nodes = batch["node"].to_numpy()[order]
        roots = np.arange(len(batch))
        for left, right in GrayIndex(fingerprints[order]).near_pairs(
            np.searchsorted(cells, cells, "right"), max_distance
        ):
            roots = _union_groups(roots, left, right)
        is_child = nodes != nodes[roots]
        yield pa.record_batch({"a": nodes[is_child], "b": nodes[roots[is_child]]})


def _union_groups(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge each pair's sets (union-find). On entry and exit, `roots` maps each element to its set's lowest index."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots
