"""Tests for bulk loads: results checked against DuckDB, and state after interruptions or row count mismatches."""

from dataclasses import asdict, replace
from datetime import datetime
from unittest.mock import Mock

import duckdb
import pytest

from quayside.frames import create_local_df
from quayside.model import Run
from quayside.operators.catalog import SourceCatalog
from quayside.operators.slicing import slice_by_equal_count, compute_coverage
from quayside.plans import job_batches, load_requests
from quayside.plans.bulk_load import SLICES_PER_COMMIT, BulkLoader
from quayside.plans.loads import (
    JOB_CONTROL,
    PROMOTION_LOG,
    REQUEST_LOG,
    SLICE_AUDIT,
    STEP_LOG,
    LoadJob,
    LoadStatus,
    SlicingOptions,
    create_job_control,
)
from quayside.plans.second_layer import SecondLayer
from quayside.queries import loads, planning_sql
from quayside.queries.common import LOCAL_TABLES, RUN
from quayside.queries.planning_sql import HIGH_WATER_MARKS, JOBS_AND_SLICES_CTES
from quayside.sources.databases import ParquetDatabase
from quayside.sources.store import Store
from quayside.sources.tables import SCHEMAS, empty_table
from tests.support import (
    assert_matches_sql,
    to_multiset,
    connect_duckdb,
    table_rows,
    write_table,
)

JOB = LoadJob("J", "DB", "MAIN", "items", "ITEMS", incremental_column="id")
THREE_EQUAL_SLICES = SlicingOptions("id", 3, slice_by_equal_count)
ITEM_KEYED_LAYER = SecondLayer("BR", key=["item"])
NEXT_RUN = Run("900002", datetime(2024, 4, 2))


def get_pending_jobs(data_dir: str) -> list[dict]:
    """Return pending local jobs with their watermark (`mark`) and extract query (`sql`, None if not loadable)."""
    conn = connect_duckdb(data_dir)
    watermarks = {
        tuple(row[:2]): row[2:] for row in conn.execute(HIGH_WATER_MARKS).fetchall()
    }
    is_pending = "(active_ind, run_status, source_db_name) = ('Y', 'P', 'LOCAL')"
    cursor = conn.execute(f"{JOBS_AND_SLICES_CTES} FROM jobs WHERE {is_pending}")
    jobs = [
        dict(zip((column[0] for column in cursor.description), row))
        for row in cursor.fetchall()
    ]
    for job in jobs:
        kind, max_ts, max_id = watermarks.get(
            (job["source_table_name"], job["incremental_column"]), (None, None, None)
        )
        last_watermark = job["to_extract_dtm" if kind == "DATE" else "to_extract_id"]
        job |= {
            "load_type": job["extract_type"] or "ALL_DATA",
            "kind": kind,
            "mark": max_ts or max_id,
        }
        sql = f"FROM {job['source_table_name']} WHERE {(job['where_clause'] or '').strip() or 'true'}\n"
        try:
            conn.execute(sql).fetchall()
            if job["load_type"] != "ALL_DATA":
                is_usable = last_watermark and kind == job["load_type"]
                sql = (
                    f"FROM ({sql}) WHERE {job['incremental_column']} > '{last_watermark}'"
                    if is_usable
                    else None
                )
        except duckdb.Error:
            sql = None
        job |= {"sql": sql, "rows": sql and len(conn.execute(sql).fetchall())}
    return jobs


def test_registered_jobs_succeed_or_fail_independently(spark, odd_dir):
    expected = [
        (
            job["job_stream_id"],
            job["load_type"],
            "loaded" if job["sql"] else "failed",
            job["rows"],
            job["rows"],
        )
        for job in get_pending_jobs(odd_dir)
    ]
    assert sorted(
        map(tuple, loads.bulk_load_registered_jobs(spark, odd_dir).collect())
    ) == sorted(expected)
    assert sum(status == "failed" for _, _, status, _, _ in expected) == 7


def test_only_successful_loads_advance_watermarks(at_scale, odd_dir):
    jobs = get_pending_jobs(odd_dir)
    for job in (job for job in jobs if job["sql"] and job["mark"]):
        start, end = (
            f"{prefix}_extract_{'dtm' if job['kind'] == 'DATE' else 'id'}"
            for prefix in ("from", "to")
        )
        if job["to_extract_dtm"] is None and job["to_extract_id"] is None:
            job[start] = job["mark"]
        else:
            job |= {
                f"previous_{start}": job[start],
                f"previous_{end}": job[end],
                start: job[end],
            }
        job |= {end: job["mark"], "extract_type": job["kind"]}
    actual_df = loads.watermark_advance(at_scale, odd_dir)
    assert to_multiset(actual_df, actual_df.columns) == to_multiset(
        jobs, actual_df.columns
    )


@pytest.mark.parametrize(
    ("query", "job_id"),
    [
        (loads.bulk_load_by_table, "P"),
        (loads.bulk_load_by_job, "JOB_SRC2STG_LOCAL_POSTINGS_BY_ID"),
    ],
)
def test_requested_job_loads_rows_after_watermark(spark, odd_dir, query, job_id):
    (job,) = (
        job for job in get_pending_jobs(odd_dir) if job["job_stream_id"] == job_id
    )
    assert job["rows"] > 0
    assert_matches_sql(query(spark, odd_dir), odd_dir, job["sql"])


def test_job_list_continues_after_invalid_lines(spark, odd_dir):
    postings = table_rows(odd_dir, "source_postings")
    void_count = sum(row["state"] == "VOID" for row in postings)
    watermark = max(row["updated_at"] or datetime.min for row in postings).replace(
        microsecond=0
    )
    report = sorted(loads.bulk_load_job_list(spark, odd_dir).collect())
    statuses = [
        "failed",
        "loaded",
        "skipped",
        "failed",
        "no_metadata",
        "rejected",
        "rejected",
        "loaded",
    ]
    assert [(row.line_number, row.status) for row in report] == list(
        enumerate(statuses, 4)
    )
    assert [row[3:] for row in report if any(row[3:])] == [
        (void_count, void_count, watermark, None),
        (2, 2, None, 1),
    ]


@pytest.fixture
def loader_of(spark, store, tmp_path):
    """Return a factory for loaders that share one store, each reading a source with the given ids."""
    create_job_control(store)

    def make_loader(ids, run: Run = RUN, **options) -> BulkLoader:
        folder = tmp_path / f"source-{Store(store.folder).version}"
        folder.mkdir(exist_ok=True)
        write_table(
            folder,
            "items",
            [{"id": row_id, "item": row_id % 8} for row_id in ids],
            "id bigint, item int",
        )
        return BulkLoader(
            Store(store.folder),
            {"DB": ParquetDatabase(spark, str(folder), ["items"])},
            run,
            **options,
        )

    return make_loader


def column(store: Store, table: str, expression: str) -> list:
    return sorted(row[0] for row in store.read(table).selectExpr(expression).collect())


def get_job_state(store: Store) -> tuple:
    return tuple(
        store.read(JOB_CONTROL)
        .filter("job_stream_id = 'J'")
        .select("run_status", "to_extract_id")
        .first()
    )


def test_full_load_then_incremental_load_with_backup_and_second_layer(loader_of):
    first = loader_of(range(7), second_layer=ITEM_KEYED_LAYER)
    first.load([JOB], THREE_EQUAL_SLICES)
    assert column(
        first.store, SLICE_AUDIT, "(seq_num, min_value, max_value, row_count)"
    ) == [
        (0, "0", "2", 3),
        (1, "3", "4", 2),
        (2, "5", "6", 2),
    ]
    assert column(first.store, STEP_LOG, "step") == [
        "extract",
        "measure",
        "plan",
        "reconcile",
        "register",
    ]
    assert (
        get_job_state(first.store) == ("C", 6) and "slices/J" not in first.store.tables
    )
    assert load_requests.load_by_job(first, "J") is None

    load_requests.reopen_jobs(first.store, ["J"])
    second = loader_of(range(10), NEXT_RUN, second_layer=ITEM_KEYED_LAYER)
    load_requests.load_by_table(second, "DB.MAIN.items")
    assert column(second.store, "target/ITEMS", "id") == [7, 8, 9] and get_job_state(
        second.store
    ) == ("C", 9)
    assert column(second.store, "target/ITEMS.bak.20240402000000", "id") == list(
        range(7)
    )
    assert column(second.store, "BR/ITEMS", "id") == list(range(2, 10))

    load_requests.reopen_jobs(second.store, ["J"])
    third = loader_of(
        range(11), NEXT_RUN, second_layer=SecondLayer("BR", key=["no_such_column"])
    )
    assert load_requests.load_by_job(third, "J").status == LoadStatus.LOADED
    assert third.store.tables["BR/ITEMS"] == second.store.tables["BR/ITEMS"]
    assert column(third.store, PROMOTION_LOG, "(status, staged_rows, table_rows)") == [
        ("failed", 1, None),
        ("promoted", 3, 8),
        ("promoted", 7, 7),
    ]


def test_failed_slice_is_retried_once_and_resume_skips_completed_slices(
    loader_of, monkeypatch
):
    original_write, attempts = BulkLoader._write, []

    def fail_on_middle_slice(self, change, load, slices):
        attempts.append([slice_.number for slice_ in slices])
        if 1 in attempts[-1] and self.run == RUN:
            raise OSError("connection lost")
        original_write(self, change, load, slices)

    monkeypatch.setattr(BulkLoader, "_write", fail_on_middle_slice)
    failed = loader_of(range(7))
    assert failed.load([JOB], THREE_EQUAL_SLICES)[0].status == LoadStatus.FAILED
    assert "connection lost" in column(failed.store, REQUEST_LOG, "message")[0]
    assert (
        get_job_state(failed.store) == ("A", None)
        and "target/ITEMS" not in failed.store.tables
    )

    resumed = loader_of(range(9), NEXT_RUN)
    assert load_requests.resume_interrupted_loads(resumed) == {LoadStatus.LOADED: 1}
    assert attempts == [[0, 1, 2], [0], [1], [2], [1]]
    assert set(failed.store.tables["slices/J"].folders) < set(
        resumed.store.tables["target/ITEMS"].folders
    )
    assert column(resumed.store, "target/ITEMS", "id") == list(
        range(7)
    ) and get_job_state(resumed.store) == ("C", 6)


def test_row_count_mismatch_preserves_slices_and_watermark(loader_of, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(BulkLoader, "extract", Mock(side_effect=KeyboardInterrupt))
        loader_of(range(7)).load([JOB], THREE_EQUAL_SLICES)
    loader = loader_of([0, 6], NEXT_RUN, slices_per_commit=2)
    load = load_requests.load_by_job(loader, "J")
    assert (load.status, load.source_rows, load.target_rows) == (
        LoadStatus.MISMATCH,
        7,
        2,
    )
    assert (
        get_job_state(loader.store) == ("C", None) and "slices/J" in loader.store.tables
    )
    assert load_requests.load_by_job(loader, "J").status == LoadStatus.LOADED
    assert (
        get_job_state(loader.store) == ("C", 6)
        and load_requests.load_by_job(loader, "J") is None
    )


def test_interruption_loses_only_uncommitted_slices(loader_of, monkeypatch):
    original_write = BulkLoader._write

    def interrupt_second_batch(self, change, load, slices):
        if slices[0].number:
            raise KeyboardInterrupt
        original_write(self, change, load, slices)

    monkeypatch.setattr(BulkLoader, "_write", interrupt_second_batch)
    with pytest.raises(KeyboardInterrupt):
        (loader := loader_of(range(60))).load(
            [JOB], SlicingOptions("id", SLICES_PER_COMMIT + 2, slice_by_equal_count)
        )
    assert len(loader.store.tables["slices/J"].partitions) == SLICES_PER_COMMIT


def test_batches_rewrite_only_their_own_job_control_rows(loader_of, store, monkeypatch):
    monkeypatch.setattr(job_batches, "JOBS_PER_BATCH", 2)
    base_job = asdict(JOB) | {"workflow_type": "SRC2STG", "active_ind": "Y"}
    jobs = [
        base_job | {"job_stream_id": name, "target_table_name": name} for name in "ABCD"
    ]
    store.append(
        JOB_CONTROL,
        create_local_df(
            store.spark, [*jobs, base_job | {"run_status": "C"}], SCHEMAS["job_streams"]
        ),
    )
    original_publish = BulkLoader.publish
    snapshots = []

    def publish_and_snapshot_unrelated_rows(self, loads):
        original_publish(self, loads)
        snapshots.append(self.store.tables[JOB_CONTROL].only([""]))

    monkeypatch.setattr(BulkLoader, "publish", publish_and_snapshot_unrelated_rows)
    assert load_requests.load_pending(loader := loader_of(range(3))) == {
        LoadStatus.LOADED: 4
    }
    assert len(snapshots) == 2 and snapshots[0] == snapshots[1]
    assert column(store, snapshots[0], "job_stream_id") == ["J"]
    assert column(loader.store, JOB_CONTROL, "run_status") == ["C"] * 9


def make_catalog(
    spark,
    db_type: str,
    split_column: str,
    data_type: str,
    row_count: int,
    databases=("DB",),
) -> SourceCatalog:
    tables = [
        {"db_name": name, "schema_name": "MAIN", "table_name": "source_postings"}
        for name in databases
    ]
    column_metadata = {
        "db_type": db_type,
        "column_name": split_column,
        "data_type": data_type,
        "nullable": "N",
    }
    columns = [
        table | column_metadata | {"indexes": [{"index_type": "P"}]} for table in tables
    ]
    stats_df = create_local_df(
        spark,
        [table | {"row_count": row_count} for table in tables],
        SCHEMAS["table_stats"],
    )
    empty_views_df = empty_table(spark, "view_schemas")
    return SourceCatalog(
        empty_views_df,
        create_local_df(spark, columns, SCHEMAS["catalog_columns"]),
        stats_df,
        RUN.time,
    )


@pytest.mark.parametrize(
    ("family", "split_column", "data_type", "slices"),
    [("ORACLE", "document_no", "VARCHAR2", 3), ("TERADATA", "amount", "D", 2 + 1)],
)
def test_job_list_loads_same_named_tables_into_separate_targets_using_catalog(
    spark, store, odd_dir, family, split_column, data_type, slices
):
    create_job_control(store)
    databases = {
        name: ParquetDatabase(spark, odd_dir, ["source_postings"])
        for name in ("SALES", "CRM")
    }
    catalog = make_catalog(spark, family, split_column, data_type, 7000, databases)
    loader = BulkLoader(store, databases, RUN, catalog=catalog)
    entries = (
        f"P~G~{family}~{name}~MAIN~source_postings~DW~{name}~t~C~~"
        for name in databases
    )
    lines = (
        {"file_path": "f", "line_number": number, "full_string": text}
        for number, text in enumerate(entries)
    )
    assert load_requests.load_job_list(
        loader, create_local_df(spark, lines, SCHEMAS["job_lines"])
    )[1] == {"loaded": 2}
    assert sorted(name for name in store.tables if "/" in name) == [
        "target/DW.CRM.t",
        "target/DW.SALES.t",
    ]
    assert column(store, SLICE_AUDIT, "split_column") == [split_column] * 2 * slices
    assert (
        column(store, REQUEST_LOG, "(estimated_rows, source_rows, target_rows)")
        == [(7000, 1200, 1200)] * 2
    )


def test_tables_without_metadata_or_split_column_are_reported(spark, store, odd_dir):
    create_job_control(store)
    databases = {"DB": ParquetDatabase(spark, odd_dir, ["source_postings", "orders"])}
    loader = BulkLoader(
        store,
        databases,
        RUN,
        catalog=make_catalog(spark, "ORACLE", "memo", "CLOB", 7000),
    )
    assert load_requests.load_schema(loader, "DB.MAIN") == {
        "no_metadata": 1,
        "no_split_column": 1,
    }
    assert store.read(JOB_CONTROL).isEmpty()


def expected_catalog_slices(data_dir: str) -> list[tuple]:
    """Return the expected load report for the local schema. Row counts are doubled to emulate halved thresholds."""
    conn, expected = connect_duckdb(data_dir), []
    for table in LOCAL_TABLES:
        table_filter = (
            f"(db_name, schema_name, table_name) = ('LOCAL', 'MAIN', '{table}')"
        )
        (
            num_typed_cols,
            stats_rows,
            actual_rows,
            is_teradata,
            primary_col,
            unique_col,
        ) = conn.execute(
            f"""SELECT
            (SELECT count(data_type) FROM catalog_columns WHERE {table_filter}),
            (SELECT row_count FROM ({planning_sql.LATEST_TABLE_STATISTICS})
             WHERE {table_filter} AND coalesce(age_days, 0) <= 10),
            (SELECT count(*) FROM {table}),
            (SELECT max(db_type = 'TERADATA') FROM catalog_columns WHERE {table_filter}),
            (SELECT split_column FROM ({planning_sql.SPLIT_COLUMN_PRIMARY_INDEX}) WHERE {table_filter}),
            (SELECT split_column FROM ({planning_sql.SPLIT_COLUMN_UNIQUE_INDEX}) WHERE {table_filter})"""
        ).fetchone()
        sizing = (
            ("count", actual_rows) if stats_rows is None else ("statistics", stats_rows)
        )
        slice_count_sql = (
            planning_sql.teradata_slice_count_sql
            if is_teradata
            else planning_sql.oracle_slice_count_sql
        )
        split_col = primary_col if is_teradata else unique_col
        (num_slices,) = conn.execute(
            f"SELECT {slice_count_sql(str(2 * sizing[1]))}"
        ).fetchone()
        if num_typed_cols and num_slices == 1 and actual_rows:
            expected.append(
                (table, 0, "loaded", *sizing, None, actual_rows, None, None)
            )
        elif num_typed_cols and num_slices > 1 and not split_col:
            expected.append((table, -1, "no_split_column", *[None] * 6))
        elif num_typed_cols and num_slices > 1:
            bucket = f"(rank() OVER (ORDER BY {split_col} NULLS LAST) - 1) * {num_slices} // count({split_col}) OVER ()"
            bucketed_sql = f"(SELECT *, {bucket} AS bucket FROM {table})"
            ranked_sql = f"(SELECT *, dense_rank() OVER (ORDER BY bucket) - 1 AS slice_id FROM {bucketed_sql})"
            sliced_sql = (
                ranked_sql
                if is_teradata
                else planning_sql.with_slice_id_sql(table, split_col, num_slices)
            )
            summary_sql = f"SELECT slice_id, count(*), min({split_col}), max({split_col}) FROM {sliced_sql} GROUP BY 1"
            for slice_id, row_count, *bounds in conn.execute(summary_sql).fetchall():
                id_bounds = [
                    bound if isinstance(bound, int) else None for bound in bounds
                ]
                expected.append(
                    (
                        table,
                        slice_id,
                        "loaded",
                        *sizing,
                        split_col,
                        row_count,
                        *id_bounds,
                    )
                )
    return sorted(expected)


def test_schema_load_sizes_and_slices_tables_from_catalog(spark, data_dir):
    expected = expected_catalog_slices(data_dir)
    assert (
        sorted(map(tuple, loads.bulk_load_from_catalog(spark, data_dir).collect()))
        == expected
    )
    assert {row[0] for row in expected} == set(LOCAL_TABLES) and {
        row[3] for row in expected
    } >= {"statistics", "count"}


def test_empty_source_creates_empty_target(loader_of):
    loader = loader_of([])
    assert loader.load([JOB], THREE_EQUAL_SLICES)[0].status == LoadStatus.LOADED
    assert column(loader.store, "target/ITEMS", "id") == [] and get_job_state(
        loader.store
    ) == ("C", None)


def test_invalid_requests_are_reported(loader_of):
    loader = loader_of([1], second_layer=ITEM_KEYED_LAYER)
    for count in (0, 2.5, "3", True):
        with pytest.raises(ValueError, match="whole number"):
            SlicingOptions(count=count)
    with pytest.raises(load_requests.UnknownJobError):
        load_requests.load_by_job(loader, "J")
    with pytest.raises(ValueError, match="database.schema.table"):
        load_requests.load_by_table(loader, "items")
    failed = loader.load(
        [JOB, replace(JOB, job_stream_id="K", source_db_name="FAR")],
        SlicingOptions("no_such_column"),
    )
    assert [load.message for load in failed] == [
        "items has no split column no_such_column",
        "database FAR cannot be reached",
    ]
    assert column(loader.store, PROMOTION_LOG, "status") == ["skipped", "skipped"]


def test_source_without_columns_aborts_load_before_job_registration(spark, store):
    create_job_control(store)
    mock_database = Mock(table=Mock(return_value=spark.range(3).drop("id")))
    (load,) = BulkLoader(store, {"DB": mock_database}, RUN).load([JOB])
    assert (
        load.message == "no columns are known for items"
        and store.read(JOB_CONTROL).isEmpty()
    )


def test_second_layer_tables_are_upserted_by_key(spark, data_dir):
    conn = connect_duckdb(data_dir)
    jobs = {job["job_stream_id"]: job for job in get_pending_jobs(data_dir)}
    expected = []
    for table in (
        table
        for table in table_rows(data_dir, "layer_tables")
        if table["job_stream_id"] in jobs
    ):
        job, name = jobs[table["job_stream_id"]], table["layer_table"]
        join_condition = (
            " AND ".join(f"o.{key} = n.{key}" for key in table["key_columns"] or [])
            or "false"
        )
        retained_sql = f"FROM layer_postings o WHERE layer_table = ? AND NOT EXISTS (FROM ({job['sql']}) n WHERE {join_condition})"
        try:
            retained_count = len(conn.execute(retained_sql, [name]).fetchall()) * (
                job["load_type"] != "ALL_DATA"
            )
            expected.append(
                (name, "promoted", job["rows"], retained_count + job["rows"])
            )
        except duckdb.BinderException:
            expected.append((name, "failed", job["rows"], None))
    log_df = loads.second_layer_load(spark, data_dir).select(
        "table_name", "status", "staged_rows", "table_rows"
    )
    assert sorted(map(tuple, log_df.collect())) == sorted(expected)
    assert any(
        table_rows and table_rows > staged_rows
        for _, _, staged_rows, table_rows in expected
    )


def test_coverage_counts_missing_duplicate_and_unexpected_rows(spark):
    df = spark.range(10).selectExpr("nullif(id, 0) AS n")
    counts_df = compute_coverage(
        df, "n IS NULL OR n < 8", ["n <= 3", "n BETWEEN 3 AND 5", "n > 6"]
    )
    assert counts_df.first().asDict() == {
        "selected_rows": 8,
        "missed_rows": 2,
        "repeated_rows": 1,
        "stray_rows": 2,
    }


def test_coverage_audit_detects_gaps_between_stored_slices(spark, data_dir):
    conn, expected = connect_duckdb(data_dir), []
    interrupted_jobs_sql = f"""{JOBS_AND_SLICES_CTES}
        SELECT job_id, coalesce(j.where_clause, 'true'), string_agg('(' || s.where_clause || ')', ' OR ')
        FROM jobs j JOIN slices s USING (job_id) WHERE j.run_status = 'A' AND j.source_db_name = 'LOCAL' GROUP BY ALL"""
    for job_id, job_filter, in_any_slice in conn.execute(
        interrupted_jobs_sql
    ).fetchall():
        sql = f"SELECT count(*), count(*) FILTER (({in_any_slice}) IS NOT TRUE) FROM source_postings WHERE {job_filter}"
        expected.append((job_id, *conn.execute(sql).fetchall()[0], 0, 0))
    assert sorted(
        map(tuple, loads.slice_coverage_audit(spark, data_dir).collect())
    ) == sorted(expected)
    assert any(missed_rows for _, _, missed_rows, _, _ in expected)
