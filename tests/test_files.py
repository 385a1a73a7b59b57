"""Tests for text file and archive ingestion. The file contents are synthetic."""

import gzip
import io
import tarfile
import zipfile
from pathlib import Path
from unittest.mock import Mock

import pytest

from quayside.model import Run
from quayside.objects import Feed, ObjectConfig
from quayside.plans import landing
from quayside.plans.landing import (
    ARCHIVE_CONTENTS,
    ARCHIVED_FILES,
    archive_files,
    unpack_deliveries,
)
from quayside.plans.staging_tables import create_staging_tables
from quayside.queries.common import RUN
from quayside.sources import text_files
from quayside.sources.folder import Folder
from quayside.sources.text_files import read_lines

OBJECTS = ObjectConfig((Feed("C", "c/Current", "|"), Feed("Order", "o/Current", "|")))


def write_file(root: Path, name: str, content: bytes) -> Path:
    path = root / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    return path


def make_tar(members: dict[str, bytes]) -> bytes:
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode="w:gz") as archive:
        for name, content in members.items():
            header = tarfile.TarInfo(name)
            header.size = len(content)
            archive.addfile(header, io.BytesIO(content))
    return buffer.getvalue()


def test_line_numbers_are_independent_of_file_splits(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(text_files, "PIECE_BYTES", 700)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    texts = ["\ufeffmarked", "", "same", "same", "\x00é\u2028\x0b", "x" * 2000]
    texts += [*(f"line {number}" for number in range(400)), ""]
    content = "".join(f"{text}\n" for text in texts).encode()
    root = tmp_path / "the root"
    files = {".dot": content, "_hidden/_crlf": content.replace(b"\n", b"\r\n")}
    files |= {"a b/c+d%20é.txt": content, "packed.gz": gzip.compress(content)}
    for name, file_bytes in files.items():
        write_file(root, name, file_bytes)
    lines_df = read_lines(Folder(session, str(root))).drop("landed_at")
    assert sorted(map(tuple, lines_df.collect())) == [
        (name, *line) for name in files for line in enumerate(texts, 1)
    ]


def test_archive_members_are_extracted_inside_processing_folder_and_recorded_once(
    spark, store, tmp_path
):
    root = tmp_path / "landing"
    write_file(
        root,
        "x/one.tar.gz",
        make_tar({"a.txt": b"1\n\n", "../../escape": b"2", "_empty": b""}),
    )
    with zipfile.ZipFile(write_file(root, "x/two.ZIP", b""), "w") as archive:
        archive.writestr("a.txt", "3\n")
    write_file(root, "x/plain.txt", b"4\n")

    unpack_deliveries(store, Folder(spark, str(root)))
    lines_df = unpack_deliveries(store, Folder(spark, str(root)))
    assert sorted(
        map(
            tuple,
            lines_df.select(
                "archive_name", "member_name", "line_number", "full_string"
            ).collect(),
        )
    ) == [
        ("x/one.tar.gz", "../../escape", 1, "2"),
        ("x/one.tar.gz", "a.txt", 1, "1"),
        ("x/one.tar.gz", "a.txt", 2, ""),
        ("x/two.ZIP", "a.txt", 1, "3"),
    ]
    assert store.read(ARCHIVE_CONTENTS).count() == 4


def test_archiving_preserves_content_and_never_overwrites(spark, store, tmp_path):
    root = tmp_path / "landing"
    content = b"\xff\xfe\n\n"
    feed_file, *ignored = (
        write_file(root, name, content)
        for name in ("c/Current/aCurrent", "c/Current/sub/b", "d/Current/c")
    )
    folder = Folder(spark, str(root))
    archived_df = archive_files(
        store,
        folder,
        ObjectConfig((Feed("C", "c/Current", "|"), Feed("E", "e/Current", "|"))),
        RUN,
    )
    assert [tuple(row) for row in archived_df.collect()] == [
        ("c/Current/aCurrent", "C", "c/Archive/aArchive", 2, RUN.id)
    ]
    assert not feed_file.exists() and all(path.exists() for path in ignored)

    feed_file.write_bytes(b"delivered again")
    archive_files(store, folder, OBJECTS, RUN)
    assert feed_file.exists()
    (redelivered,) = archive_files(
        store, folder, OBJECTS, Run("next", RUN.time)
    ).collect()
    assert (
        root / redelivered.archive_path
    ).read_bytes() == b"delivered again" and not feed_file.exists()
    assert (root / "c/Archive/aArchive").read_bytes() == content


def record(object_name: str, key: int, payload: str = '{N: "x"}') -> bytes:
    return (
        f"{object_name}|o|S|T|{key}|20240301000000|{payload}|N|UnProcessed\n".encode()
    )


def test_reused_file_name_loads_new_content_and_skips_duplicates(
    spark, store, tmp_path
):
    root = tmp_path / "landing"
    checkpoint_dir = tmp_path / "shared"
    store.spark = spark.newSession()
    store.spark.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    store.spark.conf.set("spark.checkpoint.dir", str(checkpoint_dir))
    create_staging_tables(store)
    orders = record("ORDER", 7) + record("ORDER", 8, '{"N": "second pass"}') + b"bad"
    deliveries = [
        {
            "c/Current/_x": record("C", 1),
            "c/Current/.y": record("C", 2),
            "c/Current/empty": b"",
            "o/Current/z": orders,
        },
        {
            "c/Current/_x": record("C", 3),
            "c/Current/.y": record("C", 2),
            "o/Current/z": orders,
        },
        {},
    ]
    for run_number, files in enumerate(deliveries):
        for name, content in files.items():
            write_file(root, name, content)
        landing.load_files(
            store,
            Folder(store.spark, str(root)),
            OBJECTS,
            Run(str(run_number), RUN.time),
        )
        assert list(root.glob("*/Current/*")) == list(checkpoint_dir.iterdir()) == []

    outcomes = (
        landing.get_line_outcomes(store)
        .orderBy("txn_id", "file_path", "line_number")
        .collect()
    )
    assert [row.table_key or row.outcome for row in outcomes] == [
        *("2", "1", "7", "8", "quarantined"),
        *("skipped", "3", "7", "skipped", "skipped"),
    ]
    archived = store.read(ARCHIVED_FILES).collect()
    assert all(
        (root / row.archive_path).read_bytes()
        == deliveries[int(row.txn_id)][row.file_path]
        for row in archived
    )
    assert len(archived) == 7 and store.version == 3


def test_file_is_not_marked_loaded_if_run_is_interrupted_before_commit(
    spark, store, tmp_path, monkeypatch
):
    create_staging_tables(store)
    write_file(tmp_path, "c/Current/a", record("C", 1))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(landing, "add_lines", Mock(side_effect=KeyboardInterrupt))
        landing.load_files(store, Folder(spark, str(tmp_path)), OBJECTS, RUN)
    landing.load_files(
        store, Folder(spark, str(tmp_path)), OBJECTS, Run("next", RUN.time)
    )
    assert [row.outcome for row in landing.get_line_outcomes(store).collect()] == [
        "loaded"
    ]
