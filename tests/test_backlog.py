"""Tests that bulk backlog processing produces the same results as sequential runs."""

from collections import Counter
from datetime import timedelta
from itertools import count

import pytest

from quayside.operators.classify import classify, get_waiting_records
from quayside.plans.backlog import backfill_by_day, drain_fifo
from quayside.plans.staging_tables import PRESTAGE, STAGE, create_staging_tables
from quayside.queries.common import RUN, read_tables, create_staging_store
from tests import brute_force
from tests.brute_force import STAGE_CONTENT_COLUMNS, PENDING_STATUSES
from tests.support import to_multiset, table_rows, write_table


def read_backlog(data_dir: str) -> tuple[list[dict], list[dict], dict[int, str]]:
    records = table_rows(data_dir, "prestage_records")
    statuses = {record["record_sequence_id"]: record["status"] for record in records}
    return (
        [r for r in records if r["status"] in PENDING_STATUSES],
        table_rows(data_dir, "stage_records"),
        statuses,
    )


def assert_published(store, statuses: dict[int, str], stage_rows: list[dict]) -> None:
    assert to_multiset(
        store.read(PRESTAGE), ["record_sequence_id", "status"]
    ) == Counter(statuses.items())
    assert to_multiset(store.read(STAGE), STAGE_CONTENT_COLUMNS) == to_multiset(
        stage_rows, STAGE_CONTENT_COLUMNS
    )


def test_classify_with_pass_deleted_keys_matches_brute_force(at_scale, odd_dir):
    prestage_df, stage_df = read_tables(
        at_scale, odd_dir, "prestage_records", "stage_records"
    )
    actual_df = classify(
        get_waiting_records(prestage_df), stage_df, pass_deleted_keys=True
    ).select("record_sequence_id", "status")
    expected = brute_force.classify(
        *read_backlog(odd_dir)[:2], fifo=False, pass_deleted_keys=True
    )
    assert (
        dict(actual_df.collect())
        == expected
        != brute_force.classify(*read_backlog(odd_dir)[:2], fifo=False)
    )


def test_drain_fifo_matches_rerunning_until_no_records_are_deferred(at_scale, odd_dir):
    records, stage_rows, statuses = read_backlog(odd_dir)
    remaining, final_round_by_id = [
        record for record in records if record["source_ts"]
    ], {}
    for round_number in count(1):
        new_statuses = brute_force.run_once(remaining, stage_rows, fifo=True)
        statuses |= new_statuses
        final_round_by_id |= dict.fromkeys(new_statuses, round_number)
        remaining = [
            record
            for record in remaining
            if new_statuses[record["record_sequence_id"]] == "Deferred"
        ]
        if not remaining:
            break

    store = create_staging_store(at_scale, odd_dir)
    assert (
        dict(
            drain_fifo(store, RUN)
            .select("record_sequence_id", "round_number")
            .collect()
        )
        == final_round_by_id
    )
    assert_published(store, statuses, stage_rows)


@pytest.fixture
def month_dir(odd_dir, tmp_path) -> str:
    """Spread the edge-case records over 30 load dates, with source timestamps that mostly increase by day."""
    records = table_rows(odd_dir, "prestage_records")
    for i, record in enumerate(records):
        record["created_ts"] = record["last_updated"] + timedelta(days=i % 30)
        record["source_ts"] = record["source_ts"] and record["source_ts"] + timedelta(
            minutes=15 * (i % 30)
        )
    write_table(tmp_path, "prestage_records", records)
    write_table(tmp_path, "stage_records", table_rows(odd_dir, "stage_records"))
    return str(tmp_path)


@pytest.fixture
def short_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "17")
    return session


@pytest.mark.parametrize(
    ("session", "tables"),
    [
        ("spark", "odd_dir"),
        ("at_scale", "odd_dir"),
        ("short_batches", "month_dir"),
        ("at_scale", "month_dir"),
    ],
)
def test_backfill_matches_sequential_daily_runs(request, session, tables):
    records, stage_rows, statuses = read_backlog(request.getfixturevalue(tables))
    expected = []
    for day in sorted({record["created_ts"].date() for record in records}):
        new_statuses = brute_force.run_once(
            [r for r in records if r["created_ts"].date() == day],
            stage_rows,
            fifo=False,
        )
        statuses |= new_statuses
        status_counts = Counter(new_statuses.values())
        counts = [
            status_counts[status]
            for status in ("Passed_Dup_PreStg", "Passed_Dup_Stg", "Passed", "Completed")
        ]
        expected.append((day, len(new_statuses), *counts, len(stage_rows)))

    store = create_staging_store(*map(request.getfixturevalue, (session, tables)))
    assert (
        sorted(map(tuple, backfill_by_day(store, RUN).drop("txn_id").collect()))
        == expected
    )
    assert_published(store, statuses, stage_rows)
    assert store.superseded_folders() == []


def test_empty_backlog(store):
    create_staging_tables(store)
    assert backfill_by_day(store, RUN).isEmpty() and drain_fifo(store, RUN).isEmpty()
