"""Pack tokenized documents into training sequences using first-fit decreasing within hash-partitioned groups."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.frames import aggregate, with_columns
from quayside.llm.documents import VALID_TEXT
from quayside.llm.tasks import (
    Batches,
    unflatten_bytes,
    map_batches,
    counts_to_segment_ids,
    concat_ranges,
    rebatch_by_size,
)
from quayside.llm.tokens import ID_TYPE, WordTokenizer

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
_TEXT_BYTES_PER_BATCH = 2**21


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    sequence_length: int = 1024,
    end_id: int = 0,
    group_pieces: int = 8192,
    seed: int = 0,
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and pack the result into sequences of at most `sequence_length` tokens.

    Documents are split into pieces only at multiples of `sequence_length`. Returns one row per piece: `doc_id`,
    `start` (token offset in the document), `length`, `doc_tokens`, `ids` (little-endian uint32), `sequence_id`
    (unique but not consecutive) and `offset` in that sequence. Pieces are hash-partitioned into groups with an
    expected size of at most `group_pieces`. Each group is packed independently, so the token ids are shuffled once
    and a long document is spread over many tasks.

    Every row is packed, including duplicates and rows with a null id. A null or empty text yields only `end_id`.
    Input partitioning affects only the placement of duplicates. Pieces of equal length are placed in hash order.
    """
    num_rows, total_bytes = docs.selectExpr(
        "count(*)", "coalesce(sum(octet_length(text)), 0)"
    ).first()
    # Each token covers at least one byte, which gives an upper bound on the piece count without tokenizing.
    num_groups = max(
        math.ceil((num_rows + total_bytes / sequence_length) / group_pieces), 1
    )
    tokenizer = docs.sparkSession.sparkContext.broadcast(
        WordTokenizer(Path(tokenizer_file).read_text("utf-8"))
    )
    texts = docs.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", f"{VALID_TEXT} AS text")
    texts = with_columns(texts, identity=f"xxhash64({seed}, doc_id, text)")
    pieces = map_batches(
        texts,
        f"{_PIECE_SCHEMA}, identity bigint, copy bigint",
        _tokenize_and_split,
        tokenizer,
        sequence_length,
        end_id,
    )
    pieces = with_columns(pieces, draw="xxhash64(identity, copy, start)").drop(
        "identity", "copy"
    )

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("draw", "ascending")])
        bins, offsets = first_fit(group["length"].to_numpy().tolist(), sequence_length)
        sequence_ids = group["group"].to_numpy() << 32 | np.array(bins)
        packed = group.append_column(
            "sequence_id", pa.array(sequence_ids)
        ).append_column("offset", pa.array(offsets))
        return packed.drop_columns(["group", "draw"])

    grouped = with_columns(pieces, group=f"pmod(draw, {num_groups})").groupBy("group")
    return grouped.applyInArrow(
        pack_group, f"{_PIECE_SCHEMA}, sequence_id bigint, offset bigint"
    )


def assemble_sequences(
    pieces: DataFrame, *, sequence_length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed `pieces` into one row per sequence: padded `ids`, unpadded `length` and piece `offsets`."""
    sorted_pieces = "sort_array(collect_list(struct(offset, ids)))"
    sequences = aggregate(
        pieces, ["sequence_id"], length="sum(length)", pieces=sorted_pieces
    )
    token_bytes = F.expr(
        "aggregate(pieces, X'', (joined, piece) -> concat(joined, piece.ids))"
    )
    padded = F.rpad(
        token_bytes,
        sequence_length * ID_TYPE.itemsize,
        F.lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        padded.alias("ids"),
        "length",
        F.col("pieces.offset").alias("offsets"),
    )


def first_fit(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item to the first bin with enough free space, and return the bin indices and offsets within them.

    The bins are the leaves of a tournament tree in which each node stores the maximum free space in its subtree, so
    finding a bin takes one pass down the tree and updating it takes one pass up.
    """
    num_leaves = 1 << len(lengths).bit_length()
    free_space = [capacity] * (2 * num_leaves)
    bins, offsets = [], []
    for length in lengths:
        node = 1
        while node < num_leaves:
            node = 2 * node + (free_space[2 * node] < length)
        bins.append(node - num_leaves)
        offsets.append(capacity - free_space[node])
        free_space[node] -= length
        while node > 1 and free_space[node // 2] != (
            max_free := max(free_space[node], free_space[node ^ 1])
        ):
            node //= 2
            free_space[node] = max_free
    return bins, offsets


def _tokenize_and_split(
    batches: Batches, tokenizer: Broadcast, sequence_length: int, end_id: int
) -> Batches:
    """Tokenize each row and split it into pieces.

    The `copy` column is a salt that spreads duplicate rows across groups, regardless of row order.
    """
    occurrences = Counter()
    partition_id = TaskContext.get().partitionId()
    for batch in rebatch_by_size(batches, size=_TEXT_BYTES_PER_BATCH):
        salts = []
        for row_hash in batch["identity"].to_numpy().tolist():
            salts.append(
                occurrences[row_hash] and partition_id << 32 | occurrences[row_hash]
            )
            occurrences[row_hash] += 1

        token_ids, offsets = tokenizer.value.encode(batch["text"])
        token_ids = np.insert(token_ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        doc_tokens = np.diff(offsets)
        piece_counts = (doc_tokens + sequence_length - 1) // sequence_length
        row_indices = counts_to_segment_ids(piece_counts)
        starts = concat_ranges(0, piece_counts) * sequence_length
        piece_offsets = np.append(offsets[row_indices] + starts, len(token_ids))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "start": starts,
                "length": np.diff(piece_offsets),
                "doc_tokens": doc_tokens[row_indices],
                "ids": unflatten_bytes(token_ids, piece_offsets * ID_TYPE.itemsize),
                "identity": batch["identity"].take(row_indices),
                "copy": np.array(salts, np.int64)[row_indices],
            }
        )
