from pathlib import Path

import pytest

from quayside.plans.maintenance import compact
from quayside.session import create_work_folder
from quayside.sources.folder import Folder
from quayside.sources.store import ConcurrentCommitError, Store


def ids(store: Store, table_name: str) -> list[int]:
    return sorted(row.id for row in Store(store.folder).read(table_name).collect())


def list_data_folders(store: Store) -> set[str]:
    return set(store.folder.child("data").names())


def test_transaction_commits_tables_and_notes_atomically(spark, store):
    with store.transaction() as txn:
        txn.append("a", spark.range(2))
        txn.replace("b", spark.range(3))
        txn.notes["step"] = 1
        assert Store(store.folder).tables == {}
    assert (ids(store, "a"), ids(store, "b"), Store(store.folder).notes) == (
        [0, 1],
        [0, 1, 2],
        {"step": 1},
    )


def test_failed_transaction_rolls_back_and_leaves_no_files(spark, store):
    store.append("a", spark.range(2))
    folders_before = list_data_folders(store)
    with pytest.raises(Exception, match="lost"), store.transaction() as txn:
        txn.replace("a", spark.range(9))
        txn.append(
            "b", spark.range(1).selectExpr("CAST(raise_error('lost') AS INT) AS id")
        )
    assert (ids(store, "a"), list(store.tables), list_data_folders(store)) == (
        [0, 1],
        ["a"],
        folders_before,
    )


def test_concurrent_writer_is_rejected(spark, store):
    stale_store = Store(store.folder)
    store.append("a", spark.range(1))
    with pytest.raises(ConcurrentCommitError):
        stale_store.append("a", spark.range(5))
    assert ids(store, "a") == [0]


def test_stale_transaction_on_same_store_is_rejected(spark, store):
    with pytest.raises(ConcurrentCommitError), store.transaction() as stale_txn:
        store.append("a", spark.range(1))
        stale_txn.notes["late"] = True
    assert (ids(store, "a"), store.notes) == ([0], {})


def test_work_tables_are_deleted_but_superseded_versions_stay_readable(spark, store):
    previous_df = store.append("a", spark.range(2))
    with store.transaction() as txn:
        txn.replace("a", txn.work_table(spark.range(4)))
    assert (
        previous_df.count(),
        len(list_data_folders(store)),
        len(store.superseded_folders()),
    ) == (2, 2, 1)


def test_partitions_can_be_read_individually_and_may_be_empty(spark, store):
    with store.transaction() as txn:
        txn.add("a", txn.write(spark.range(5), ["even", "odd", "none"], "id % 2"))
    counts = [
        store.read(store.tables["a"].only([name])).count()
        for name in ("even", "odd", "none")
    ]
    assert (counts, store.read("a").columns) == ([3, 2, 0], ["id"])


def test_unpublished_partitions_are_removed(spark, store):
    with store.transaction() as txn:
        written_table = txn.write(spark.range(4), ["kept", "work"], "id % 2")
        txn.add("a", written_table.only(["kept"]))
    assert [
        Path(folder.removeprefix("file:")).exists() for folder in written_table.folders
    ] == [True, False]


def test_compaction_preserves_rows(spark, store):
    for _ in range(2):
        store.append("a", spark.range(2))
    compact(store, "a")
    assert (ids(store, "a"), len(store.tables["a"].folders)) == ([0, 0, 1, 1], 1)


def test_work_folders_are_unique_and_created_under_shared_dir(spark):
    first, second = (
        Path(create_work_folder(spark).location.removeprefix("file:")) for _ in range(2)
    )
    shared_dir = spark.conf.get("spark.checkpoint.dir", str(first.parent))
    assert (
        first != second
        and first.is_dir()
        and first.parent == Path(shared_dir.removeprefix("file:"))
    )


@pytest.mark.parametrize(("own_limit", "sorts"), [(None, False), ("0", True)])
def test_partitioned_write_sorts_only_when_session_config_requires_it(
    spark, tmp_path, own_limit, sorts
):
    session = spark.newSession()
    if own_limit:
        session.conf.set("spark.sql.maxConcurrentOutputFileWriters", own_limit)
    store = Store(Folder(session, str(tmp_path)))
    with store.transaction() as txn:
        txn.add("a", txn.write(session.range(9), ["even", "odd"], "id % 2"))
    session.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    plan = (
        session._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )
    assert "WriteFiles" in plan and ("Sort" in plan) == sorts
    assert ids(store, "a") == list(range(9))
