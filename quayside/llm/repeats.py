"""Exact substring deduplication using a suffix sort whose depth is limited to the minimum match length.

The sort is a most-significant-digit (MSD) radix sort whose first pass is a shuffle. That pass shuffles only positions
and drops singleton buckets. The remaining suffixes are joined with their text, and tasks run the remaining passes on
the raw bytes, so hash collisions cannot cause false positives.

A bucket that is too large for one task is split into sub-buckets. Matches within a sub-bucket are final; unmatched
windows are sorted again with a more selective leading digit.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.frames import aggregate, with_columns
from quayside.llm.documents import deduplicate_by_id
from quayside.llm.suffix_sort import (
    WindowRuns,
    compute_leading_digits,
    find_repeated_windows,
)
from quayside.llm.tasks import (
    Batches,
    unflatten_bytes,
    flatten_bytes,
    map_batches,
    counts_to_offsets,
    prepare_tasks,
    concat_ranges,
    rebatch_by_size,
    rebatch_by_key,
)
from quayside.operators.skew import with_key_aggregates
from quayside.session import ScratchFolder, materialize

_RUN_SCHEMA = (
    "doc_id bigint, base int, start int, size int, digit bigint, periodic boolean"
)
_RUN_BYTES_SCHEMA = (
    "doc_id bigint, start int, bucket bigint, partial boolean, bytes binary"
)
# Rows with null `bytes` are confirmed repeats. Other rows have only been compared within their sub-bucket.
_MATCH_SCHEMA = "doc_id bigint, start int, size int, bytes binary"
_RUNS_PER_BATCH = 4096


def remove_repeats(
    docs: DataFrame, *, window: int = 100, bucket_bytes: int = 2**19
) -> DataFrame:
    """Remove every byte covered by a `window`-byte substring that also occurs earlier in the corpus.

    Occurrences are ordered by document id, then by start offset. Substrings never cross document boundaries and are
    matched against the original input. Returns `doc_id`, `n_bytes` (the UTF-8 length of the text), the removed `spans`
    (`start` and exclusive `end`; merged and sorted) and the `kept` bytes.

    Texts shorter than the window are unchanged. Rows with a null id are dropped, and duplicate ids keep the longest
    text. `bucket_bytes` is the target amount of text per sort bucket; it does not affect the result.
    """
    stripped = _remove_repeated_spans(
        deduplicate_by_id(docs.select("doc_id", "text")),
        window,
        bucket_bytes,
        whole_characters=False,
    )
    return stripped.selectExpr(
        "doc_id",
        "CAST(coalesce(octet_length(doc.text), 0) AS BIGINT) AS n_bytes",
        "spans",
        "kept",
    )


def strip_repeats(
    docs: DataFrame, *, window: int = 100, bucket_bytes: int = 2**19
) -> DataFrame:
    """Return the documents with the spans found by `remove_repeats` removed from `text`.

    Partially covered characters are kept, so the text stays valid UTF-8. Documents that lose all text are dropped.
    """
    stripped = _remove_repeated_spans(
        deduplicate_by_id(docs), window, bucket_bytes, whole_characters=True
    )
    text = F.expr("if(size(spans) = 0, doc.text, CAST(kept AS STRING))")
    keep_flag = F.expr("CAST(size(spans) = 0 OR length(kept) > 0 AS INT)")
    return stripped.select(
        F.inline(F.array_repeat(F.col("doc").withField("text", text), keep_flag))
    )


def _remove_repeated_spans(
    docs: DataFrame, window: int, bucket_bytes: int, whole_characters: bool
) -> DataFrame:
    """Return `doc_id`, the original row as a `doc` struct, its repeated `spans` and the `kept` bytes."""

    def strip_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        batches = rebatch_by_size([pa.record_batch({"text": texts, "spans": spans})])
        return pa.concat_arrays(
            [
                _remove_spans(batch["text"], batch["spans"], whole_characters)
                for batch in batches
            ]
        )

    prepare_tasks(docs.sparkSession)
    df = docs.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "struct(*) AS doc")
    df = df.join(_find_repeated_spans(docs, window, bucket_bytes), "doc_id", "left")
    text_bytes = F.expr("CAST(coalesce(doc.text, '') AS BINARY)")
    has_spans = F.col("spans").isNotNull()
    stripped_bytes = F.arrow_udf(strip_spans, "binary")(
        F.when(has_spans, text_bytes), "spans"
    )
    kept_bytes = F.when(has_spans, stripped_bytes).otherwise(text_bytes)
    return df.select(
        "doc_id",
        "doc",
        F.expr("coalesce(spans, array()) AS spans"),
        kept_bytes.alias("kept"),
    )


def _find_repeated_spans(docs: DataFrame, window: int, bucket_bytes: int) -> DataFrame:
    """Return `doc_id` and `spans` for each document that contains a repeated span."""
    if window < 1 or bucket_bytes < 4 * window:
        raise ValueError(
            "the window must be positive, and a bucket must hold at least four windows"
        )
    texts = docs.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id", "0 AS base", "CAST(text AS BINARY) AS bytes"
    )
    anchor_sizes = iter([max(window // 3, 1), max(window * 4 // 5, 1)])
    repeats = []
    with ScratchFolder(docs.sparkSession) as scratch:
        for level in count():
            runs = _find_candidate_runs(
                texts, window, next(anchor_sizes, window), level, bucket_bytes, scratch
            )
            runs_with_bytes = map_batches(
                texts.join(runs, ["doc_id", "base"]),
                _RUN_BYTES_SCHEMA,
                _attach_run_bytes,
            )
            buckets = runs_with_bytes.repartition("bucket").sortWithinPartitions(
                "bucket"
            )
            matches = scratch.table(
                map_batches(buckets, _MATCH_SCHEMA, _sort_buckets, window)
            )
            repeats.append(
                matches.filter("bytes IS NULL").selectExpr(
                    "doc_id", "start", "start + size AS end"
                )
            )
            texts = matches.filter("bytes IS NOT NULL").selectExpr(
                "doc_id", "start AS base", "bytes"
            )
            if texts.isEmpty():
                return materialize(_merge_spans(reduce(DataFrame.union, repeats)))


def _find_candidate_runs(
    texts: DataFrame,
    window: int,
    anchor: int,
    level: int,
    bucket_bytes: int,
    scratch: ScratchFolder,
) -> DataFrame:
    """Run the first radix pass: collect each text's `runs` of candidate duplicate windows and assign their buckets."""
    with ScratchFolder(texts.sparkSession) as pass_scratch:
        runs = pass_scratch.table(
            map_batches(texts, _RUN_SCHEMA, _find_runs, window, anchor, level)
        )
        candidates = with_key_aggregates(runs, ["digit"], load="sum(size)").filter(
            "load > size OR periodic"
        )
        salt = f"pmod(xxhash64(doc_id, base + start, {level}), ceil(load / {bucket_bytes}))"
        bucketed = with_columns(
            candidates,
            bucket=f"xxhash64(digit, {salt})",
            partial=f"load > {bucket_bytes}",
        )
        runs_by_text = aggregate(
            bucketed,
            ["doc_id", "base"],
            runs="collect_list(struct(start, size, bucket, partial))",
        )
        return scratch.table(runs_by_text)


def _merge_spans(repeats: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    window_prefix = (
        "PARTITION BY doc_id ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    flagged = with_columns(
        repeats,
        opens=f"start > coalesce(max(end) OVER ({window_prefix} 1 PRECEDING), -1)",
    )
    numbered = with_columns(
        flagged, span=f"count_if(opens) OVER ({window_prefix} CURRENT ROW)"
    )
    spans = aggregate(numbered, ["doc_id", "span"], start="min(start)", end="max(end)")
    return aggregate(
        spans, ["doc_id"], spans="sort_array(collect_list(struct(start, end)))"
    )


def _find_runs(batches: Batches, window: int, anchor: int, level: int) -> Batches:
    for batch in rebatch_by_size(batches, "bytes"):
        if run_chunks := list(
            compute_leading_digits(
                *flatten_bytes(batch["bytes"]), window, anchor, level
            )
        ):
            runs = WindowRuns(*map(np.concatenate, zip(*run_chunks)))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(runs.rows),
                    "base": batch["base"].take(runs.rows),
                    "start": runs.starts.astype(np.int32),
                    "size": (runs.windows + window - 1).astype(np.int32),
                    "digit": runs.digits,
                    "periodic": runs.periodic,
                }
            )


def _attach_run_bytes(batches: Batches) -> Batches:
    """Explode `runs` into one row per run, with the bytes it covers."""
    for batch in batches:
        data, offsets = flatten_bytes(batch["bytes"])
        all_runs = batch["runs"].flatten()
        all_rows = batch["runs"].value_parent_indices().to_numpy()
        for batch_start in range(0, len(all_runs), _RUNS_PER_BATCH):
            runs = all_runs[batch_start : batch_start + _RUNS_PER_BATCH]
            rows = all_rows[batch_start : batch_start + _RUNS_PER_BATCH]
            starts = runs.field("start").to_numpy()
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "start": batch["base"].to_numpy()[rows] + starts,
                    "bucket": runs.field("bucket"),
                    "partial": runs.field("partial"),
                    "bytes": _extract_slices(
                        data, offsets[rows] + starts, runs.field("size").to_numpy()
                    ),
                }
            )


def _sort_buckets(batches: Batches, window: int) -> Batches:
    for batch in rebatch_by_key(rebatch_by_size(batches, "bytes"), "bucket"):
        batch = batch.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        # Deduplicate identical runs: only the first occurrence needs sorting, as the rest are complete repeats.
        is_first = np.zeros(len(batch), bool)
        is_first[
            np.unique(
                pc.dictionary_encode(batch["bytes"]).indices.to_numpy(),
                return_index=True,
            )[1]
        ] = True
        duplicates = batch.filter(~is_first)
        batch = batch.filter(is_first)
        yield _build_match_batch(
            duplicates["doc_id"],
            duplicates["start"],
            pc.binary_length(duplicates["bytes"]),
        )

        data, offsets = flatten_bytes(batch["bytes"])
        window_counts = np.diff(offsets) - window + 1
        suffixes = concat_ranges(offsets[:-1], window_counts)
        buckets = np.unique(batch["bucket"].to_numpy(), return_inverse=True)[1]
        is_repeated, is_unresolved = np.zeros((2, len(data)), bool)
        is_repeated[
            find_repeated_windows(
                data, suffixes, np.repeat(buckets, window_counts), window
            )
        ] = True
        is_unresolved[suffixes] = np.repeat(
            batch["partial"].to_numpy(zero_copy_only=False), window_counts
        )
        for mask, with_bytes in (
            (is_repeated, False),
            (is_unresolved & ~is_repeated, True),
        ):
            rows, starts, sizes = _marked_windows_to_spans(mask, offsets, window)
            doc_offsets = batch["start"].to_numpy()[rows] + starts - offsets[rows]
            content = _extract_slices(data, starts, sizes) if with_bytes else None
            yield _build_match_batch(
                batch["doc_id"].take(rows),
                pa.array(doc_offsets),
                pa.array(sizes),
                content,
            )


def _marked_windows_to_spans(
    mask: np.ndarray, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return the row index, buffer offset and byte length of each run of consecutive windows set in `mask`."""
    continues_run = np.concatenate([[False], mask[1:] & mask[:-1], [False]])
    continues_run[offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    last_starts = np.flatnonzero(mask & ~continues_run[1:])
    return (
        np.searchsorted(offsets, starts, "right") - 1,
        starts,
        last_starts - starts + window,
    )


def _build_match_batch(
    doc_ids: pa.Array,
    starts: pa.Array,
    sizes: pa.Array,
    content: pa.Array | None = None,
) -> pa.RecordBatch:
    content = pa.nulls(len(doc_ids), pa.binary()) if content is None else content
    columns = [doc_ids, starts.cast(pa.int32()), sizes.cast(pa.int32()), content]
    return pa.record_batch(columns, ["doc_id", "start", "size", "bytes"])


def _extract_slices(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    """Return the given slices of `data` as a binary array. Slices may overlap."""
    view = memoryview(data)
    joined = b"".join(
        [
            view[start:end]
            for start, end in zip(starts.tolist(), (starts + sizes).tolist())
        ]
    )
    return unflatten_bytes(joined, counts_to_offsets(sizes))


def _remove_spans(texts: pa.Array, spans: pa.Array, whole_characters: bool) -> pa.Array:
    data, offsets = flatten_bytes(texts)
    rows = spans.value_parent_indices().to_numpy()
    flat_spans = spans.flatten()
    starts, ends = (
        offsets[rows] + flat_spans.field(name).to_numpy() for name in ("start", "end")
    )
    if whole_characters:
        is_continuation_byte = np.append(data & 0xC0 == 0x80, False)
        for _ in range(3):
            starts += is_continuation_byte[starts] & (starts < ends)
            ends -= is_continuation_byte[ends] & (starts < ends)
    lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
    removed_counts = np.bincount(rows, ends - starts, len(texts)).astype(np.int64)
    return unflatten_bytes(
        data[keep_mask], counts_to_offsets(np.diff(offsets) - removed_counts)
    )
