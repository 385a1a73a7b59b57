"""Tests that streaming results are independent of input order, batch boundaries, restarts and replays."""

from contextlib import contextmanager
from datetime import datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from quayside.model import STAGE_KEY
from quayside.plans.staging_tables import (
    CHANGE_FEED,
    PRESTAGE,
    STAGE,
    create_staging_tables,
)
from quayside.queries import streams_sql
from quayside.queries.common import run_time, create_staging_store
from quayside.sources.folder import Folder
from quayside.sources.store import Store
from quayside.sources.tables import SCHEMAS, stream_table
from quayside.streaming import incremental, records
from tests.support import assert_matches_sql, connect_duckdb, table_rows, write_table


class CrashAfterCommitStore(Store):
    """Store that raises after the given number of commits, simulating a crash before Spark checkpoints the batch."""

    def __init__(self, folder: Folder, commits: int):
        super().__init__(folder)
        self._last_version = self.version + commits

    @contextmanager
    def transaction(self):
        with super().transaction() as txn:
            yield txn
        if self.version == self._last_version:
            raise RuntimeError("died")


@pytest.fixture
def replayed(spark, odd_dir, tmp_path):
    """Return a function that streams a table in two interleaved batches, replaying the first after a restart."""

    def run_with_replay(table: str, start_stream) -> Store:
        folder = create_staging_store(spark, odd_dir).folder
        arrow_table = pq.read_table(f"{odd_dir}/{table}.parquet")
        (tmp_path / f"{table}.parquet").mkdir()

        def stream_batch(offset: int, store: Store) -> None:
            batch = arrow_table.take(list(range(offset, len(arrow_table), 2)))
            pq.write_table(batch, tmp_path / f"{table}.parquet" / f"{offset}.parquet")
            start_stream(
                stream_table(spark, str(tmp_path), table, files_per_batch=1), store
            ).awaitTermination()

        with pytest.raises(Exception, match="died"):
            stream_batch(1, CrashAfterCommitStore(folder, commits=1))
        stream_batch(0, Store(folder))
        assert (
            len(
                list(
                    Path(folder.location.removeprefix("file:")).glob(
                        "streams/*/commits/[0-9]"
                    )
                )
            )
            == 2
        )
        return Store(folder)

    return run_with_replay


def test_stage_upsert(replayed, odd_dir):
    stage_df = replayed("prestage_records", records.start_stage_upsert).read(STAGE)
    columns = (*STAGE_KEY, "source_ts", "payload_json", "deleted", "status")
    assert_matches_sql(
        stage_df.select(*columns), odd_dir, streams_sql.STREAM_STAGE_UPSERT
    )


def test_stage_upsert_rewrites_only_files_containing_batch_keys(spark, store, tmp_path):
    create_staging_tables(store)
    (folder := tmp_path / "prestage_records.parquet").mkdir()

    def upsert_and_list_files(day: int, *keys: tuple[str, str]) -> set[str]:
        base_row = {
            "source": "S",
            "table_name": "T",
            "status": "UnProcessed",
            "source_ts": datetime(2024, 3, day),
        }
        rows = [
            base_row
            | {"record_sequence_id": day, "object_name": name, "table_key": key}
            for name, key in keys
        ]
        write_table(folder, str(day), rows, SCHEMAS["prestage_records"])
        records.start_stage_upsert(
            stream_table(spark, str(tmp_path), "prestage_records"), store
        ).awaitTermination()
        return set(store.read(STAGE).inputFiles())

    day1_files = upsert_and_list_files(1, ("A", "1"), ("B", "1"))
    day2_files = upsert_and_list_files(2, ("A", "2"))
    day3_files = upsert_and_list_files(3, ("A", "2"))
    assert (
        len(day1_files) == 2
        and day1_files < day2_files
        and day2_files & day3_files == day1_files
    )
    assert sorted(row.source_ts.day for row in store.read(STAGE).collect()) == [1, 1, 3]
    assert {"object/A", "object/B"} <= set(store.tables[STAGE].partitions)


def test_duplicate_suppression(replayed, odd_dir):
    deduplicated_df = records.read_deduplicated_changes(
        replayed("prestage_records", records.count_duplicates)
    )
    assert_matches_sql(
        deduplicated_df, odd_dir, streams_sql.STREAM_DUPLICATE_SUPPRESSION
    )


def test_change_feed(replayed, odd_dir):
    store = replayed(
        "prestage_records",
        lambda df, store: records.start_change_feed_append(df, store, clock=run_time),
    )
    assert_matches_sql(
        store.read(CHANGE_FEED).drop("execution_id"),
        odd_dir,
        streams_sql.STREAM_CHANGE_FEED,
    )


def test_incremental_copy_includes_late_rows_below_high_water_mark(replayed, odd_dir):
    start_ts = datetime(2024, 3, 12)
    start_copy = partial(
        incremental.copy_new_rows,
        target="T",
        column="updated_at",
        starting_mark=start_ts,
    )
    store = replayed("source_postings", start_copy)
    assert_matches_sql(
        store.read("target/T"),
        odd_dir,
        f"FROM source_postings WHERE updated_at > '{start_ts}'",
    )
    latest_ts = max(
        row["updated_at"] or start_ts for row in table_rows(odd_dir, "source_postings")
    )
    assert incremental.get_high_water_mark(store, "T") == latest_ts.replace(
        microsecond=0
    )
