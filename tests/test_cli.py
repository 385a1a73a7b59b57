"""End-to-end CLI tests, from files on disk to published tables. The input lines are synthetic."""

from pathlib import Path

import pytest

from quayside.cli import main
from quayside.sources.store import Store
from tests.test_files import write_file, make_tar


@pytest.fixture
def quayside(spark, store):
    def run_command(command: str, *args: object) -> int:
        exit_code = main(
            [command, "--store", store.folder.location, *map(str, args)], spark
        )
        store.refresh()
        return exit_code

    return run_command


def values(store: Store, table: str, column: str) -> list:
    return sorted(row[0] for row in store.read(table).select(column).collect())


def test_stage_loads_and_archives_plain_and_compressed_files(
    quayside, store, odd_dir, tmp_path
):
    root = tmp_path / "files"
    write_file(
        root,
        "landing/customer/Current/a.txt",
        b'CUSTOMER|c|S|T|1|20240301000000|{N: "Str."}|N|UnProcessed\r\nbad\r\n',
    )
    member = b'CUSTOMER|c|S|T|2|20240301000000|{"N": "x|y"}|N|UnProcessed\n'
    write_file(
        root, "landing/customer/Current/b.tgz", make_tar({"export/a.txt": member})
    )
    write_file(
        root,
        "landing/customer/Current/c.tgz",
        make_tar({"export/a.txt": member.replace(b"|2|", b"|3|")}),
    )

    assert quayside("stage", "--inputs", odd_dir, "--landing", root) == 1
    assert quayside("init") == 0
    assert (
        quayside("stage", "--inputs", odd_dir, "--landing", root, "--object", "nobody")
        == 1
    )
    assert (
        quayside(
            "stage", "--inputs", odd_dir, "--landing", root, "--object", "customer"
        )
        == 0
    )
    assert values(store, "stage", "payload_json") == [
        '{"N": "St, "}',
        '{"N": "x|y"}',
        '{"N": "x|y"}',
    ]
    assert values(store, "prestage", "record_sequence_id") == [1, 3, 4]
    assert set(values(store, "prestage", "file_name")) == {"a.txt"}
    assert values(store, "error_ledger", "full_string") == ["bad"]
    remaining_files = sorted(str(path.relative_to(root)) for path in root.rglob("*.*"))
    assert remaining_files == [
        f"landing/customer/Archive/{name}" for name in ("a.txt", "b.tgz", "c.tgz")
    ]


def test_watch_stages_new_files_and_is_otherwise_a_noop(
    quayside, store, odd_dir, tmp_path
):
    root = tmp_path / "files"
    input_file = write_file(
        root,
        "landing/product/Current/a.txt",
        b'PRODUCT^p^S^T^1^20240301000000^{N: "1"}^N^UnProcessed\n',
    )
    assert (
        quayside("init")
        == quayside("watch", "--inputs", odd_dir, "--landing", root)
        == 0
    )
    assert values(store, "stage", "txn_id") == ["files-0"] and not input_file.exists()
    version = store.version
    assert (
        quayside("watch", "--inputs", odd_dir, "--landing", root) == 0
        and store.version == version
    )

    input_file.write_bytes(b'PRODUCT^p^S^T^2^20240301000000^{N: "2"}^N^UnProcessed\n')
    assert quayside("watch", "--inputs", odd_dir, "--landing", root) == 0
    assert (
        values(store, "stage", "table_key") == ["1", "2"]
        and len(list(root.glob("landing/product/Archive/*"))) == 2
    )


def test_parameter_file_is_loaded_once(quayside, store, odd_dir, tmp_path, capsys):
    entries = (
        b"# tables\nP~G~ORACLE~LOCAL~MAIN~orders~L~S~ORDERS~C~o_orderkey~\nshort~line\n"
    )
    job_list_path = write_file(tmp_path, "nightly.txt", entries)
    args = (
        "--database",
        f"LOCAL={odd_dir}",
        "--list",
        job_list_path,
        "--inputs",
        odd_dir,
    )
    assert (
        quayside("init")
        == quayside("load", *args, "--second-layer", "BR")
        == quayside("load", *args)
        == 0
    )
    assert values(store, "job_list_report", "status") == [
        "loaded",
        "rejected",
        "rejected",
        "skipped",
    ]
    assert quayside("load", "--database", f"LOCAL={odd_dir}", "--job", "UNKNOWN") == 1
    assert quayside("show") == 0 and "BR/L.S.ORDERS" in capsys.readouterr().out.split()


@pytest.mark.parametrize(("threshold", "is_sliced"), [(100, True), (10**9, False)])
def test_thresholds_control_schema_load_slicing(
    quayside, store, data_dir, tmp_path, threshold, is_sliced
):
    write_file(
        tmp_path, "source/orders.parquet", Path(data_dir, "orders.parquet").read_bytes()
    )
    args = (
        "--database",
        f"LOCAL={tmp_path}/source",
        "--schema",
        "LOCAL.MAIN",
        "--inputs",
        data_dir,
    )
    threshold_args = (
        "--split-threshold",
        threshold,
        "--large-threshold",
        1000 * threshold,
        "--max-statistics-age",
        3,
    )
    assert quayside("init") == quayside("load", *args, *threshold_args) == 0
    assert (
        "target/LOCAL.MAIN.orders" in store.tables
        and (store.read("slice_audit").count() > 1) == is_sliced
    )
