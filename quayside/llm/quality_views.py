"""Feature extraction for the quality classifier's two views: text content, and page structure and metadata."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quayside.llm.sparse import SparseRows
from quayside.llm.tasks import (
    flatten_bytes,
    counts_to_segment_ids,
    random_table,
    find_run_starts,
)

# Size of the hashed feature space for each view.
NUM_FEATURES = 2**14

_BLANK, _MARK, _DIGIT, _CAPITAL, _LETTER = range(5)
_STEPS = 16
_PAIR_HASHES = (random_table("token byte pairs", 2**16) % NUM_FEATURES).astype(
    np.uint16
)


def _build_byte_classes() -> np.ndarray:
    byte_classes = np.full(256, _MARK, np.uint8)
    byte_classes[128:] = _LETTER
    chars_by_class = {
        _BLANK: string.whitespace,
        _DIGIT: string.digits,
        _CAPITAL: string.ascii_uppercase,
    }
    for byte_class, characters in (
        chars_by_class | {_LETTER: string.ascii_lowercase}
    ).items():
        byte_classes[list(characters.encode())] = byte_class
    return byte_classes


_BYTE_CLASSES = _build_byte_classes()


def extract_view_features(
    texts: pa.Array, metadata_hashes: pa.Array
) -> dict[str, SparseRows]:
    """Extract `content` and `page` features for each text. `metadata_hashes` holds one hash per metadata field.

    The content view is a case-sensitive bag of words and punctuation runs. The page view is independent of
    vocabulary: it contains the metadata plus size, layout and repetition statistics, each encoded as both a
    continuous value and a one-hot bin.
    """
    data, offsets = flatten_bytes(texts)
    sizes = np.diff(offsets)
    byte_classes = _BYTE_CLASSES.take(data)
    byte_rows = counts_to_segment_ids(sizes)
    starts = find_run_starts(np.minimum(byte_classes, _DIGIT), byte_rows)
    prev_bytes = np.roll(data, 1).astype(np.uint16)
    prev_bytes[starts] = 0
    hashes = (
        np.add.reduceat(
            _PAIR_HASHES.take(prev_bytes << 8 | data), starts, dtype=np.uint16
        )
        % NUM_FEATURES
    )
    is_token = byte_classes[starts] != _BLANK
    token_rows = byte_rows[starts[is_token]]
    hashes = hashes[is_token]
    term_freqs = SparseRows.counting(token_rows, hashes, len(texts))
    token_counts = np.maximum(term_freqs.sums(term_freqs.amounts), 1)
    token_run_counts = np.bincount(
        token_rows[find_run_starts(token_rows, hashes)], minlength=len(texts)
    )

    class_counts = np.bincount(
        byte_rows * 5 + byte_classes, minlength=5 * len(texts)
    ).reshape(-1, 5)
    word_counts = np.bincount(
        byte_rows[starts[byte_classes[starts] >= _DIGIT]], minlength=len(texts)
    )
    mean_word_length = class_counts[:, _DIGIT:].sum(1) / np.maximum(word_counts, 1)
    total_lines, distinct_lines, punctuated_lines = _count_lines(texts)
    stats = np.column_stack(
        [
            np.sqrt(class_counts / np.maximum(sizes, 1)[:, None]),
            np.log2(1 + sizes) / 24,
            np.log2(1 + sizes / total_lines) / 16,
            np.log2(1 + mean_word_length) / 6,
            term_freqs.sizes / token_counts,
            token_run_counts / token_counts,
            distinct_lines / total_lines,
            punctuated_lines / total_lines,
        ]
    ).clip(0, 1)
    return {
        "content": term_freqs.at_unit_length(np.sqrt(term_freqs.amounts)),
        "page": _build_page_features(stats, metadata_hashes),
    }


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count the total lines, distinct lines and lines ending in terminal punctuation in each text."""
    split = pc.split_pattern(texts, "\n")
    lines = split.flatten()
    line_rows = split.value_parent_indices().to_numpy()
    distinct_counts = SparseRows.counting(
        line_rows, pc.dictionary_encode(lines).indices.to_numpy(), len(texts)
    ).sizes
    ends_sentence = pc.is_in(
        pc.utf8_slice_codeunits(lines, -1), pa.array([".", "?", "!"])
    ).to_numpy(zero_copy_only=False)
    return (
        split.value_lengths().to_numpy(),
        distinct_counts,
        np.bincount(line_rows[ends_sentence], minlength=len(texts)),
    )


def _build_page_features(stats: np.ndarray, metadata_hashes: pa.Array) -> SparseRows:
    num_rows, num_stats = stats.shape
    stat_indices = np.broadcast_to(np.arange(num_stats) * (_STEPS + 2), stats.shape)
    num_reserved = num_stats * (_STEPS + 2)
    metadata_indices = num_reserved + metadata_hashes.flatten().to_numpy().reshape(
        num_rows, -1
    ) % (NUM_FEATURES - num_reserved)
    indices = np.hstack(
        [
            stat_indices,
            stat_indices + 1 + (stats * _STEPS).astype(int),
            metadata_indices,
        ]
    )
    values = np.ones(indices.shape)
    values[:, :num_stats] = stats
    return SparseRows(
        np.full(num_rows, indices.shape[1]), indices.ravel(), values.ravel()
    )
