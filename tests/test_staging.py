"""Tests for the output of a staging run and its behavior on reruns, interruptions and failures."""

from datetime import datetime

import pytest

from quayside.frames import create_local_df
from quayside.model import Run
from quayside.objects import Feed, ObjectConfig
from quayside.plans import staging_tables as tables
from quayside.plans.intake import MANIFEST_CONTENTS, load_manifests, validate_lines
from quayside.plans.staging_steps import (
    acknowledge_stage,
    claim_pending_records,
    append_to_change_feed,
)
from quayside.queries.common import RUN, create_staging_store
from quayside.sources.store import Store
from quayside.sources.tables import SCHEMAS

OBJECTS = ObjectConfig(
    (
        Feed("Customer", "c/Current", "|"),
        Feed("ORDER", "o/Current", "|", fifo=True),
        Feed("IDLE", "i/Current", "|"),
    )
)
NEXT_RUN = Run("900002", datetime(2024, 4, 2))

# Synthetic landing files; the last two customer lines are intentionally invalid.
FILES = {
    "c/Current/a.txt": [
        'CUSTOMER|c1|ERP|T|1|20240301000000|{N: "old"}|N|UnProcessed',
        'CUSTOMER|c1|ERP|T|1|20240302000000|{"N": "new"}|N|UnProcessed',
        'CUSTOMER|c2|ERP|T|2|20240302000000|{N: "x"}|N|Done',
        "garbage",
    ],
    "o/Current/b.txt": [
        'ORDER|o1|ERP|T|1|20240301000000|{N: "first"}|N|UnProcessed',
        'ORDER|o1|ERP|T|1|20240302000000|{N: "second"}|Y|UnProcessed',
    ],
}


def lines(spark, files=FILES):
    rows = (
        {"file_path": path, "line_number": line_number, "full_string": line}
        for path, file_lines in files.items()
        for line_number, line in enumerate(file_lines, 1)
    )
    return create_local_df(spark, rows, SCHEMAS["landing_lines"])


def collect_table(store: Store, table: str, *columns: str) -> list[tuple]:
    return sorted(map(tuple, store.read(table).selectExpr(*columns).collect()), key=str)


def snapshot_tables(store: Store) -> dict[str, list]:
    dfs_without_run_times = {
        name: store.read(name).drop("started_at", "ended_at") for name in store.tables
    }
    return {
        name: sorted(df.collect(), key=str)
        for name, df in dfs_without_run_times.items()
    }


@pytest.fixture
def empty(store) -> Store:
    tables.create_staging_tables(store)
    return store


def test_reads_large_control_tables_in_full(spark):
    feed_exprs = (
        "string(id) AS object_name",
        "string(id) AS current_path",
        "'|' AS separator",
        "'' AS operating_mode",
    )
    rules_df = spark.range(100_001).selectExpr(
        "id AS rule_id", "'1' AS object_name", "'a' AS src", "'b' AS tgt"
    )
    config = ObjectConfig.read(spark.range(10_001).selectExpr(*feed_exprs), rules_df)
    assert (len(config.feeds), len(config.replacements["1"])) == (10_001, 100_001)


def test_dry_run_writes_only_load_errors(spark, empty):
    tables_before = dict(empty.tables)
    assert [
        row.category
        for row in validate_lines(empty, lines(spark), OBJECTS, RUN).collect()
    ] == ["no_payload"]
    assert {
        name: table for name, table in empty.tables.items() if name != "load_errors"
    } == tables_before


def test_manifests_are_loaded_once(spark, store):
    initial_files = {"logs/1.log": ["a.tgz|a.txt|20240301000000"]}
    load_manifests(store, lines(spark, initial_files))
    load_manifests(
        store, lines(spark, initial_files | {"logs/2.log": ["b.tgz|b.txt|"]})
    )
    assert collect_table(store, MANIFEST_CONTENTS, "member_name") == [
        ("a.txt",),
        ("b.txt",),
    ]


def test_change_feed_append_is_idempotent(spark, odd_dir):
    store = create_staging_store(spark, odd_dir)
    pending_count = (
        store.read(tables.PRESTAGE).filter("cdc_status = 'UNPROCESSED'").count()
    )
    for _ in range(2):
        append_to_change_feed(store, RUN)
    processed_df = store.read(tables.PRESTAGE).filter(
        f"cdc_status = 'PROCESSED' AND cdc_exec_id = '{RUN.id}'"
    )
    assert (
        store.read(tables.CHANGE_FEED).count()
        == processed_df.count()
        == pending_count
        > 0
    )
