"""Helpers for running NumPy on Arrow batches in Spark tasks: shipping code to executors and bounding memory use."""

from __future__ import annotations

import hashlib
import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from quayside.session import create_work_folder

Batches = Iterator[pa.RecordBatch]

_TARGET_BATCH_BYTES = 2**20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE = Path(__file__).resolve().parent.parent
_contexts_with_package = weakref.WeakSet()


def prepare_tasks(spark: SparkSession) -> None:
    """Configure a session to run this library's code on executors.

    Sets an Arrow batch size limit suited to documents unless one is already configured, because executors and their
    Python workers retain buffers several times the size of the largest batch.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 4 * _TARGET_BATCH_BYTES)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors. If it was submitted as an archive, they already have it."""
    context = spark.sparkContext
    if context in _contexts_with_package or not _PACKAGE.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for path in _PACKAGE.rglob("*.py"):
            archive.writestr(
                path.relative_to(_PACKAGE.parent).as_posix(), path.read_bytes()
            )
    folder = create_work_folder(spark)
    name = f"{_PACKAGE.name}-{uuid.uuid4().hex}.zip"
    folder.create_file(name, buffer.getvalue())
    context.addPyFile(folder.child(name).location)
    _contexts_with_package.add(context)


def map_batches(
    df: DataFrame, schema: str, func: Callable[..., Batches], *args
) -> DataFrame:
    """Apply `func(batches, *args)` to each partition using `mapInArrow`."""

    def process_partition(batches: Batches) -> Batches:
        yield from func(batches, *args)
        # The Python worker outlives the task, and its memory counts towards the executor's limit.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    prepare_tasks(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    size: int = _TARGET_BATCH_BYTES,
) -> Batches:
    """Split batches so that each holds about `size` bytes of `column`, exceeding that by at most one value."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        starts = find_run_starts((np.cumsum(lengths) - lengths) // size)
        for start, num_rows in zip(starts, np.diff(starts, append=len(batch))):
            yield batch.slice(start, num_rows)


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Batches:
    """Rebatch input sorted by `key` so that all rows with the same key are in one batch."""
    buffered = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = find_run_starts(keys)[-1]
        if last_group_start or buffered and buffered[-1][key][0].as_py() != keys[0]:
            yield pa.concat_batches([*buffered, batch.slice(0, last_group_start)])
            buffered = []
        buffered.append(batch.slice(last_group_start))
    if buffered:
        yield pa.concat_batches(buffered)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `texts` and their start offsets; the last offset is the total length."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Split `data` at `offsets` into a binary array. This is the inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(starts[i], starts[i] + counts[i])` for every i."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def counts_to_segment_ids(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to the segment index of each element."""
    return np.repeat(np.arange(len(counts)), counts)


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive elements that are equal in all `keys`."""
    changed = np.zeros(len(keys[0]), bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(changed)


def random_table(seed: str, size: int) -> np.ndarray:
    """Return `size` pseudorandom 64-bit integers, deterministic across machines for a given `seed`."""
    return np.frombuffer(hashlib.shake_128(seed.encode()).digest(8 * size), "<u8")
