"""Read text files as numbered lines, preserving each line's exact bytes.

Spark's text reader does not number lines, skips files whose names start with '_' or '.', and strips the byte-order
mark. Instead, tasks list the files directly and read them in splits. A first pass counts the lines in each split to
compute its line offset, which avoids both reading a large file in a single task and sorting the lines.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame

from quayside.frames import aggregate, with_columns, create_local_df
from quayside.functions.sql import matches
from quayside.functions.times import to_utc
from quayside.operators.sizing import get_shuffle_partitions
from quayside.session import materialize
from quayside.sources import task_files
from quayside.sources.folder import Folder

ARCHIVE_NAME_PATTERN = r"(?i)\.(tar|tar\.gz|tar\.bz2|tgz|zip)\z"

# File digests are derived from split digests, so changing the split size invalidates stored digests.
PIECE_BYTES = 32 * 1024 * 1024

_COMPRESSED_NAME_PATTERN = r"\.(gz|bz2|zst)\z"

Materializer = Callable[[DataFrame], DataFrame]


def list_files(root: Folder, subdirs: Iterable[str] | None = None) -> DataFrame:
    """List the relative `file_path`, `size` and `modified_ns` of files under `root`, optionally only in `subdirs`."""
    path_rows = [{"place": subdir} for subdir in ([""] if subdirs is None else subdirs)]
    paths_df = create_local_df(root.spark, path_rows, "place string").repartition(
        max(len(path_rows), 1)
    )
    files_df = paths_df.mapInArrow(
        partial(task_files.list_files, root.location), task_files.LISTING_SCHEMA
    )
    return files_df.dropDuplicates(["file_path"])


class MeasuredFiles:
    """A file listing with line counts and content digests, computed in a single pass over each file.

    `work_table` materializes intermediate results. Compressed files are not splittable, so each is a single split.
    """

    def __init__(self, root: Folder, files_df: DataFrame, work_table: Materializer):
        self._root = root
        self._work_table = work_table
        is_unsplittable = f"{matches('file_path', _COMPRESSED_NAME_PATTERN)} AND NOT {matches('file_path', ARCHIVE_NAME_PATTERN)} AND size > 0"
        max_offset = f"if({is_unsplittable}, 0, greatest(size - 1, 0))"
        # Materialize the listing so that a task retry cannot pick up a new file and read only some of its splits.
        splits_df = work_table(files_df).selectExpr(
            "*", f"explode(sequence(0L, {max_offset}, {PIECE_BYTES})) AS start"
        )
        splits_df = _repartition_splits(
            with_columns(
                splits_df, end=f"if({is_unsplittable}, NULL, start + {PIECE_BYTES})"
            )
        )
        schema = f"{splits_df.schema.toDDL()}, lines bigint, digest string"
        self._pieces = work_table(
            splits_df.mapInArrow(
                partial(task_files.measure_splits, root.location), schema
            )
        )

    def summary(self) -> DataFrame:
        """Return the file listing with each file's line count (`lines`) and `digest`."""
        digest_expr = "sha2(array_join(sort_array(collect_list(struct(start, digest))).digest, ''), 256)"
        return aggregate(
            self._pieces,
            ["file_path", "size", "modified_ns"],
            lines="sum(lines)",
            digest=digest_expr,
        )

    def lines(self, wanted: DataFrame | None = None) -> DataFrame:
        """Read the lines of all files, or only of those listed in `wanted`.

        The result has the columns `file_path`, `line_number` (1-based), `full_string` and `landed_at`.
        """
        splits_df = (
            self._pieces
            if wanted is None
            else self._pieces.join(wanted, "file_path", "left_semi")
        )
        splits_df = _repartition_splits(
            with_columns(
                splits_df,
                before="sum(lines) OVER (PARTITION BY file_path ORDER BY start) - lines",
            )
        )
        schema = (
            "file_path string, modified_ns bigint, before bigint, lines array<binary>"
        )
        blocks_df = splits_df.mapInArrow(
            partial(task_files.read_splits, self._root.location), schema
        )
        lines_df = blocks_df.selectExpr(
            "*", "posexplode(lines) AS (place, line)"
        ).selectExpr(
            "file_path",
            "before + place + 1 AS line_number",
            "CAST(line AS STRING) AS full_string",
            f"{to_utc('timestamp_micros(modified_ns DIV 1000)')} AS landed_at",
        )
        # Materialize for accurate size statistics. The optimizer would otherwise use the size of the file listing.
        return self._work_table(lines_df)


def read_lines(
    root: Folder,
    subdirs: Iterable[str] | None = None,
    work_table: Materializer = materialize,
) -> DataFrame:
    """Read the numbered lines of files under `root`, optionally only in `subdirs`. See `MeasuredFiles.lines`."""
    return MeasuredFiles(root, list_files(root, subdirs), work_table).lines()


def _repartition_splits(pieces: DataFrame) -> DataFrame:
    """Repartition splits to a fixed partition count, as AQE would coalesce them based on their small metadata size."""
    return pieces.repartition(get_shuffle_partitions(pieces), "file_path", "start")
