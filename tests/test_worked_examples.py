"""Query tests on small synthetic datasets with hand-calculated expected results."""

from datetime import date, datetime

import pytest

from quayside.queries import planning, records, staging
from tests.support import to_multiset, write_table


@pytest.fixture
def rows_of(spark, tmp_path):
    def run_query(query, columns: str, **tables: list[dict]) -> list[tuple]:
        for name, rows in tables.items():
            write_table(tmp_path, name, rows)
        return sorted(
            to_multiset(query(spark, str(tmp_path)), columns.split()).elements()
        )

    return run_query


def march_timestamp(day: int, hour: int = 0, microsecond: int = 0) -> datetime:
    return datetime(2024, 3, day, hour, 0, 0, microsecond)


def job(job_id: str, status: str, table: str = "T", **fields) -> dict:
    source = {"source_db_name": "D", "source_schema": "S", "source_table_name": table}
    defaults = {"workflow_type": "SRC2STG", "seq_num": 1, "active_ind": "Y"}
    return source | defaults | {"job_stream_id": job_id, "run_status": status} | fields


def make_job_part(job_id: str, seq_num: int, status: str, **fields) -> dict:
    return job(f"{job_id}_20240301000000_{seq_num}", status, seq_num=seq_num, **fields)


def column(
    table: str,
    name: str,
    data_type: str | None,
    ndv: int | None = None,
    *indexes: dict,
    **fields,
) -> dict:
    location = {
        "db_name": "D",
        "schema_name": "S",
        "table_name": table,
        "column_position": ord(name),
    }
    metadata = {
        "column_name": name,
        "data_type": data_type,
        "num_distinct": ndv,
        "indexes": list(indexes),
    }
    return location | {"db_type": "ORACLE", "nullable": "N"} | metadata | fields


def make_table_stats(
    table: str,
    collected_at: datetime | None,
    row_count: int | None,
    sizes: list | None = None,
) -> dict:
    location = {"db_name": "D", "schema_name": "S", "table_name": table}
    return location | {
        "collected_at": collected_at,
        "row_count": row_count,
        "segment_bytes": sizes,
    }


def make_change(
    seq_id: int, key: str, payload: str, status: str = "UnProcessed", **fields
) -> dict:
    base_row = {
        "source": "S",
        "object_name": "PRODUCT",
        "table_name": "T",
        "table_key": key,
        "deleted": "N",
    }
    change = {
        "record_sequence_id": seq_id,
        "payload_json": payload,
        "status": status,
        "source_ts": march_timestamp(1, seq_id),
    }
    return base_row | change | fields


JOBS = [
    *(
        job("NEW", "P"),
        job("NEWER", "P", "U", source_schema="S_VWDB"),
        job("OFF", "P", "V", active_ind="N"),
    ),
    *(
        job("DONE", "C", "W"),
        make_job_part("DONE", 7, "P", active_ind="N"),
        job("BROKE", "R"),
    ),
    *(
        job("WAITS", "A"),
        make_job_part("WAITS", 0, "C"),
        make_job_part("WAITS", 1, "R"),
        make_job_part("WAITS", 2, "P"),
    ),
]
WIDE, NARROW = (
    {"index_name": name, "uniqueness": "UNIQUE"} for name in ("A_WIDE", "B_NARROW")
)
FIRST, SECOND = ({"index_type": "P", "index_position": position} for position in (1, 2))
COLUMNS = [
    *(
        column("T", "a", "NUMBER", 90, WIDE),
        column("T", "b", "DATE", 50, WIDE),
        column("T", "c", "NUMBER", 5, NARROW),
    ),
    *(
        column("U", "a", "CV", 9, FIRST, db_type="TERADATA"),
        column("U", "b", "I ", 1, SECOND, db_type="TERADATA"),
    ),
    *(
        column("V", "a", "NUMBER", 99, nullable="Y"),
        column("V", "b", "DATE"),
        column("V", "c", "VARCHAR2", 3),
    ),
    column("W", "a", None),
]
STATS = [
    *(
        make_table_stats("T", march_timestamp(20), 1),
        make_table_stats("T", march_timestamp(24, 1), 5_001, [1024, None, 512]),
    ),
    *(
        make_table_stats("U", march_timestamp(31), 7),
        make_table_stats("U", march_timestamp(31), 100_001),
        make_table_stats("V", march_timestamp(24), 5_000),
    ),
]
VIEWS = [{"view_schema_name": "S_VWDB", "db_schema_name": "S"}]


def test_job_control_decisions(rows_of):
    assert rows_of(
        planning.job_start_decision,
        "job_stream_id decision open_slices slice_total",
        job_streams=JOBS,
    ) == [
        ("BROKE", "resume", 0, 1),
        ("DONE", "skip", 0, 1),
        ("NEW", "start", 0, 1),
        ("NEWER", "start", 0, 1),
        ("OFF", "register", 0, 1),
        ("WAITS", "resume", 2, 3),
    ]
    assert rows_of(planning.pending_slices, "job_stream_id seq_num") == [
        ("BROKE", 1),
        ("WAITS", 1),
        ("WAITS", 2),
    ]
    jobs_by_table = rows_of(
        planning.job_lookup_by_table, "source_table_name job_stream_id"
    )
    assert jobs_by_table == [("T", "NEW"), ("U", "NEWER"), ("W", "DONE")]


def test_statistics(rows_of):
    latest_stats = rows_of(
        planning.latest_table_statistics,
        "table_name row_count age_days size_kb",
        table_stats=STATS,
    )
    assert latest_stats == [
        ("T", 5_001, 7, 1.5),
        ("U", 100_001, 1, None),
        ("V", 5_000, 8, None),
    ]
    slice_counts = rows_of(
        planning.slice_count_rules, "table_name oracle_slices teradata_slices"
    )
    assert slice_counts == [("T", 3, 2), ("U", 10, 3), ("V", 10, 2)]
    assert rows_of(
        planning.row_estimate,
        "table_name method estimated_rows",
        catalog_columns=COLUMNS,
    ) == [
        ("T", "statistics", 5_001),
        ("U", "statistics", 100_001),
        ("V", "count_needed", None),
        ("W", "count_needed", None),
    ]


def test_split_columns(rows_of):
    split_cols = rows_of(
        planning.split_column_unique_index,
        "table_name split_column basis",
        catalog_columns=COLUMNS,
    )
    assert split_cols == [
        ("T", "c", "unique_index"),
        ("V", "c", "most_distinct"),
        ("W", None, "none"),
    ]
    assert rows_of(
        planning.split_column_primary_index, "table_name split_column data_type"
    ) == [("U", "b", "I")]


def test_plans_resolve_view_schemas_to_base_schemas(rows_of):
    tables = {
        "job_streams": JOBS,
        "view_schemas": VIEWS,
        "catalog_columns": COLUMNS,
        "table_stats": STATS,
    }
    presence_rows = rows_of(
        planning.schema_presence_check,
        "source_table_name base_schema typed_columns",
        **tables,
    )
    assert presence_rows == [("T", "S", 3), ("U", "S", 2), ("V", "S", 3), ("W", "S", 0)]
    plans = rows_of(
        planning.ingestion_plan,
        "job_stream_id outcome estimated_rows slices split_column",
    )
    assert plans == [
        ("NEW", "ready", 5_001, 3, "c"),
        ("NEWER", "ready", 100_001, 3, "b"),
    ]


def test_catch_up_rereads_subsecond_timestamp_and_misses_late_commit(rows_of):
    times = [
        (march_timestamp(1, 5), 1),
        (march_timestamp(1, 9, 500), 1),
        (march_timestamp(1, 7), 2),
        (march_timestamp(2, 3), 2),
        (None, 3),
        (march_timestamp(3, 1), 3),
    ]
    postings = [
        {"updated_at": updated_at, "committed_at": march_timestamp(day, 12)}
        for updated_at, day in times
    ]
    columns = "run_date to_mark extracted_rows reread_rows missed_rows"
    assert rows_of(
        planning.incremental_catch_up, columns, source_postings=postings
    ) == [
        (date(2024, 3, 1), march_timestamp(1, 9), 2, 0, 0),
        (date(2024, 3, 2), march_timestamp(2, 3), 2, 1, 1),
        (date(2024, 3, 3), march_timestamp(3, 1), 1, 0, 1),
    ]


def test_completion_audit_compares_latest_completed_change(rows_of):
    changes = [
        make_change(1, "same", "[0]"),
        make_change(2, "same", "[1]"),
        make_change(3, "other", "[2]"),
        make_change(4, "lost", "[3]"),
    ]
    stage_rows = [make_change(2, "same", "[ 1.0 ]"), make_change(3, "other", "[9]")]
    tables = {
        "prestage_records": [row | {"status": "Completed"} for row in changes],
        "stage_records": stage_rows,
    }
    assert rows_of(records.audit_stage_completion, "table_key", **tables) == [
        ("lost",),
        ("other",),
    ]


@pytest.mark.parametrize(
    ("status", "keys"),
    [("Reprocess", ["kept", "new"]), ("Passed", ["kept", "new", "old"])],
)
def test_family_tables_are_cleared_only_when_records_are_pending(rows_of, status, keys):
    line = 'PRODUCT|p|S|MAST|new|20240302000000|{N: "1"}|N|UnProcessed'
    tables = {
        "object_params": [
            {
                "object_name": "PRODUCT_BC",
                "current_path": "f",
                "separator": "|",
                "operating_mode": "",
            }
        ],
        "text_replacements": [],
        "landing_lines": [{"file_path": "f/a", "line_number": 1, "full_string": line}],
        "prestage_records": [make_change(1, "other", "{}", status, table_name="STPO")],
        "stage_records": [
            make_change(1, "old", "{}", "Completed", table_name="MAST"),
            make_change(1, "kept", "{}", "Completed"),
        ],
    }
    assert rows_of(staging.staging_run_family_refresh, "table_key", **tables) == [
        (key,) for key in keys
    ]
