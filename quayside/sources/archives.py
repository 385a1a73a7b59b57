"""Extraction of incoming tar and zip archives, and archiving of processed files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from quayside.frames import with_columns
from quayside.functions.paths import archive_path
from quayside.functions.sql import literal, matches
from quayside.model import Run
from quayside.operators.sizing import get_shuffle_partitions
from quayside.operators.skew import skew_join
from quayside.sources import task_files
from quayside.sources.folder import Folder
from quayside.sources.text_files import ARCHIVE_NAME_PATTERN, Materializer, read_lines

IS_ARCHIVE = matches("file_path", ARCHIVE_NAME_PATTERN)


def extract_archives(
    files_df: DataFrame,
    root: Folder,
    processing_dir: Folder,
    materializer: Materializer,
) -> DataFrame:
    """Eagerly extract the archives in `files_df` into `processing_dir` and return one row per member.

    Compressed archives are not splittable, so each is streamed by a single task. The extracted members are
    regular files that can be read in parallel.
    """
    archives_df = (
        files_df.filter(IS_ARCHIVE)
        .selectExpr("file_path AS archive_name")
        .repartition(get_shuffle_partitions(files_df))
    )
    extract_members = partial(
        task_files.extract_archive_members, root.location, processing_dir.location
    )
    return materializer(
        archives_df.mapInArrow(extract_members, task_files.CONTENTS_SCHEMA)
    )


def read_members(
    members_df: DataFrame, processing_dir: Folder, materializer: Materializer
) -> DataFrame:
    """Read extracted members as numbered lines, joined with their metadata in `members_df`."""
    lines_df = read_lines(processing_dir, None, materializer).withColumnRenamed(
        "file_path", "unpacked_path"
    )
    return skew_join(lines_df, members_df, ["unpacked_path"], "inner").drop(
        "unpacked_path", "landed_at"
    )


def with_archive_paths(files_df: DataFrame, root: Folder, run: Run) -> DataFrame:
    """Assign each file a unique `archive_path`, adding a run-specific suffix if the default path collides."""
    paths_df = with_columns(
        files_df, archive_path=archive_path("file_path")
    ).repartition(get_shuffle_partitions(files_df), "archive_path")
    paths_df = with_columns(
        paths_df,
        claim="row_number() OVER (PARTITION BY archive_path ORDER BY file_path)",
    )
    flag_collisions = partial(task_files.flag_archive_path_collisions, root.location)
    flagged_df = paths_df.mapInArrow(
        flag_collisions, f"{paths_df.schema.toDDL()}, is_taken boolean"
    )
    suffixed_path = f"concat(archive_path, '.{run.stamp}-', lower(hex(xxhash64({literal(run.id)}, file_path))))"
    is_available = "archive_path = file_path OR claim = 1 AND NOT is_taken"
    return with_columns(
        flagged_df, archive_path=f"if({is_available}, archive_path, {suffixed_path})"
    ).drop("claim", "is_taken")


def move(files_df: DataFrame, root: Folder) -> None:
    """Eagerly move the listed files under `root` to their `archive_path` in parallel, without overwriting."""
    moves_df = files_df.select("file_path", "archive_path", "size", "modified_ns")
    moves_df = moves_df.repartition(get_shuffle_partitions(files_df), "file_path")
    moved_df = moves_df.mapInArrow(
        partial(task_files.move_files, root.location), moves_df.schema
    )
    moved_df.write.format("noop").mode("append").save()
