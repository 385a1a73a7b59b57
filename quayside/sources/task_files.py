"""File operations that run inside Spark tasks: listing, reading, extracting and moving files.

All operations are safe to repeat on task retry. The module is pickled by value, so executors only need pyarrow.
"""

from __future__ import annotations

import hashlib
import io
import posixpath
import shutil
import sys
import tarfile
import uuid
import zipfile
from collections.abc import Iterator
from datetime import datetime, timedelta
from typing import IO
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle

LISTING_SCHEMA = "file_path string, size bigint, modified_ns bigint"
CONTENTS_SCHEMA = "archive_name string, member_number bigint, member_name string, packed_at timestamp_ntz, unpacked_path string"

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_GZIP_MAGIC = b"\x1f\x8b"
_EPOCH = datetime(1970, 1, 1)
_BLOCK_BYTES = 2**22


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path."""
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )


def list_files(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Recursively list files, including hidden ones, at each `place` path under `root`. Missing paths are skipped."""
    fs, root_path = resolve_filesystem(root)
    for batch in batches:
        for relative_path in batch["place"].to_pylist():
            file_infos = [fs.get_file_info(f"{root_path}/{relative_path}".rstrip("/"))]
            if file_infos[0].type == FileType.Directory:
                file_infos = fs.get_file_info(
                    FileSelector(file_infos[0].path, recursive=True)
                )
            entries = [
                {
                    "file_path": info.path[len(root_path) + 1 :],
                    "size": info.size,
                    "modified_ns": info.mtime_ns,
                }
                for info in file_infos
                if info.type == FileType.File
            ]
            if entries:
                yield pa.RecordBatch.from_pylist(entries)


def measure_splits(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add the line count (`lines`) and SHA-256 checksum (`digest`) of each file split."""
    for batch in batches:
        line_counts, digests = [0] * len(batch), [
            hashlib.sha256() for _ in range(len(batch))
        ]
        for index, split in enumerate(batch.to_pylist()):
            for block in _blocks(root, split):
                line_counts[index] += _normalize_line_endings(block).count(b"\n")
                digests[index].update(block)
        batch_with_counts = batch.append_column(
            "lines", pa.array(line_counts, pa.int64())
        )
        yield batch_with_counts.append_column(
            "digest", pa.array((digest.hexdigest() for digest in digests), pa.string())
        )


def read_splits(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block of each split, with its `lines` as bytes and its line offset in the file (`before`)."""
    for batch in batches:
        for index, split in enumerate(batch.to_pylist()):
            line_offset = split["before"]
            for block in _blocks(root, split):
                lines = pc.split_pattern(
                    pa.array([_normalize_line_endings(block)[:-1]]), "\n"
                )
                file_metadata = batch.select(["file_path", "modified_ns"]).slice(
                    index, 1
                )
                yield file_metadata.append_column(
                    "before", pa.array([line_offset])
                ).append_column("lines", lines)
                line_offset += len(lines[0])


def _blocks(root: str, split: dict) -> Iterator[bytes]:
    """Yield blocks of the complete lines that begin in the split's byte range [`start`, `end`).

    If `end` is None, read to the end of the file.
    """
    fs, path = resolve_filesystem(f"{root}/{split['file_path']}")
    offset = split["start"]
    end = split["end"] or sys.maxsize
    with io.BufferedReader(
        fs.open_input_file(path) if split["end"] else fs.open_input_stream(path)
    ) as stream:
        if offset:
            stream.seek(offset - 1)
            offset += len(stream.readline(end - offset + 1)) - 1
        while offset < end and (block := stream.read(min(_BLOCK_BYTES, end - offset))):
            block += b"" if block.endswith(b"\n") else stream.readline()
            offset += len(block)
            yield block


def _normalize_line_endings(block: bytes) -> bytes:
    """Convert CRLF and CR line endings to LF and ensure the block ends with one."""
    if b"\r" in block:
        block = block.replace(b"\r\n", b"\n").replace(b"\r", b"\n")
    return block if block.endswith(b"\n") else block + b"\n"


def extract_archive_members(
    root: str, processing: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract each `archive_name` under `root` into the `processing` directory and yield one row per member.

    Members are streamed to paths derived from a hash of the archive path and the member number. Member names are
    never used as paths, which prevents path traversal and collisions between duplicate names.
    """
    source_fs, root_path = resolve_filesystem(root)
    target_fs, processing_path = resolve_filesystem(processing)
    for batch in batches:
        for archive_name in batch["archive_name"].to_pylist():
            subdir = hashlib.sha256(archive_name.encode()).hexdigest()[:32]
            target_fs.create_dir(f"{processing_path}/{subdir}")
            with source_fs.open_input_file(f"{root_path}/{archive_name}") as stream:
                members = (
                    _iter_zip_members(stream)
                    if archive_name.lower().endswith(".zip")
                    else _iter_tar_members(stream)
                )
                for member_number, (name, modified_at, content) in enumerate(
                    members, 1
                ):
                    # The reader detects compression from the file extension.
                    extracted_path = f"{subdir}/{member_number}{'.gz' if content.peek(2).startswith(_GZIP_MAGIC) else ''}"
                    _write_atomically(
                        target_fs, f"{processing_path}/{extracted_path}", content
                    )
                    entry = {
                        "archive_name": archive_name,
                        "member_number": member_number,
                        "member_name": name,
                    }
                    yield pa.RecordBatch.from_pylist(
                        [
                            entry
                            | {
                                "packed_at": modified_at,
                                "unpacked_path": extracted_path,
                            }
                        ]
                    )


def _iter_tar_members(stream: IO[bytes]) -> Iterator[tuple[str, datetime, IO[bytes]]]:
    with tarfile.open(fileobj=stream, mode="r|*", encoding="utf-8") as archive:
        for member in archive:
            if member.isfile():
                yield member.name, _EPOCH + timedelta(
                    seconds=member.mtime
                ), archive.extractfile(member)


def _iter_zip_members(stream: IO[bytes]) -> Iterator[tuple[str, datetime, IO[bytes]]]:
    with zipfile.ZipFile(stream) as archive:
        for member in archive.infolist():
            if not member.is_dir():
                with archive.open(member) as content:
                    yield member.filename, datetime(*member.date_time), content


def _write_atomically(fs: FileSystem, path: str, content: IO[bytes]) -> None:
    temp_path = f"{posixpath.dirname(path)}/.draft-{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path, compression=None) as output:
        shutil.copyfileobj(content, output)
    fs.move(temp_path, path)


def flag_archive_path_collisions(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add an `is_taken` column indicating whether each `archive_path` already exists under `root`."""
    fs, root_path = resolve_filesystem(root)
    for batch in batches:
        file_infos = fs.get_file_info(
            [f"{root_path}/{path}" for path in batch["archive_path"].to_pylist()]
        )
        yield batch.append_column(
            "is_taken",
            pa.array(
                (info.type != FileType.NotFound for info in file_infos), pa.bool_()
            ),
        )


def move_files(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Move each `file_path` under `root` to its `archive_path`, unless the target already exists.

    A file whose size or modification time changed since it was listed is a new delivery and is left in place.
    """
    fs, root_path = resolve_filesystem(root)
    for batch in batches:
        for row in batch.to_pylist():
            source, target = fs.get_file_info(
                [
                    f"{root_path}/{row[column]}"
                    for column in ("file_path", "archive_path")
                ]
            )
            if target.type == FileType.NotFound and (source.size, source.mtime_ns) == (
                row["size"],
                row["modified_ns"],
            ):
                fs.create_dir(posixpath.dirname(target.path))
                fs.move(source.path, target.path)
        yield batch


cloudpickle.register_pickle_by_value(sys.modules[__name__])
