"""Small input tables covering edge cases. All data, including the malformed lines, is synthetic."""

from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

from tests.support import write_table

# This timestamp falls in the daylight saving time gap of the `at_scale` session's time zone.
START_TIME = datetime(2024, 3, 10, 2, 0)

FEEDS = [
    ("CUSTOMER", "landing/customer/Current", "|", "LIFO"),
    ("Order", "landing/order/Current", "\t", "fifo"),
    ("PRODUCT", "landing/product/Current", "^", "LIFO"),
    ("PRODUCT_BC", "landing/product_bc/Current", "~", "FIFO"),
    ("CONTRACT", "landing/contract/Current", "|", "LIFO"),
]

# Each group holds equivalent serializations of one JSON value, except the last, which holds invalid JSON.
PAYLOADS = [
    *('{"a": 1, "b": "x"}', '{"b":"x","a":1.0}', '{"a": 10e-1, "b": "\\u0078"}'),
    *('{"a": 2, "b": "x"}', '{ "a" : 2 , "b" : "x" }'),
    *('{"a": "1", "b": "x"}', '{"b": "1", "a": "x"}'),
    *(
        '{"n": {"p": [1, null], "q": "é\\""}}',
        '{"n":{"q":"\\u00e9\\u0022","p":[1.00,null]}}',
    ),
    *('{"a": 1, "b": "x"} trailing', '{"a": 1, "b": "x",}', "", None),
]

LINE_PAYLOADS = [
    *(
        [
            '{ID: "7", NOTE: "Str. N/A"}',
            '{"ID": "7", "NOTE": "Str. N/A"}',
            '{ID: "8", NOTE: "$0 ${x} it\'s"}',
        ]
        * 6
    ),
    *(
        '{ID: "a\\\\", N: "b"}',
        '{ID: "a" , "b"}',
        '{ID: "a","b"}',
        '{ID: "\\"x"}',
        '{ID: "é\x07"}',
        ' {"a":1} ',
    ),
    *(
        '{"a": "x@y", "b": {"c": "}@{"}}',
        '{"a": "\\\\\\\\n\\n"}',
        '{"a":1,"a":2}',
        '{"a":1},{"b":2}',
        '{"a":1}]}',
    ),
    *('{"a":NaN}', '{"a":1,}', '{":1}', "{}", "{ }", "{\x01}", "{", "none", ""),
]

TIMESTAMP_STRINGS = [
    *(
        [
            "20240310023000",
            "20240310023000123",
            "20240310024500123456789",
            "20240311010101",
        ]
        * 5
    ),
    *(
        "20240230000000",
        "20240310023060",
        "20240310240000",
        "2024031002300",
        "２0240310023000",
        " 20240310023000",
        "",
    ),
]


def write_edge_case_tables(folder: Path, seed: int = 7) -> None:
    rng = Random(seed)
    _write_control_tables(folder)
    write_table(
        folder, "prestage_records", [_generate_record(rng, i) for i in range(600)]
    )
    write_table(folder, "stage_records", [_generate_stage_row(rng) for _ in range(90)])
    write_table(folder, "landing_lines", _generate_landing_lines(rng))
    write_table(
        folder, "source_postings", [_generate_posting(rng, i) for i in range(1200)]
    )
    _write_catalog(folder, rng)
    _write_jobs(folder, rng)


def _maybe_null(rng: Random, value, null_rate: float = 0.05):
    return None if rng.random() < null_rate else value


def _generate_change(rng: Random) -> dict:
    """Generate a change record. About a third share one hot key, and low-cardinality timestamps produce ties."""
    is_hot_key = rng.random() < 0.35
    object_names = ["CUSTOMER"] * (12 if is_hot_key else 2) + [
        "ORDER",
        "PRODUCT",
        "CONTRACT",
        "OLD",
        None,
    ]
    return {
        "source": _maybe_null(rng, "ERP", 0.02),
        "object_name": rng.choice(object_names),
        "table_name": (
            "T" if is_hot_key else rng.choice(["T", "MAST", "MAST", "T", "t", None])
        ),
        "table_key": "1" if is_hot_key else _maybe_null(rng, str(rng.randrange(2, 25))),
        "object_id": _maybe_null(rng, f"id{rng.randrange(5)}"),
        "source_ts": _maybe_null(
            rng, START_TIME + timedelta(minutes=15 * rng.randrange(8)), 0.1
        ),
        "payload_json": rng.choice([*PAYLOADS, *[f'{{"a": {rng.randrange(50)}}}'] * 5]),
        "deleted": rng.choice(["N"] * 8 + ["Y", "y", None]),
        "last_updated": START_TIME,
    }


def _generate_record(rng: Random, index: int) -> dict:
    other_statuses = [
        "Unprocessed",
        "Deferred",
        "UNPROCESSED",
        "UnProcessed ",
        "Completed",
        "InProgress",
        "Reprocess",
        None,
    ]
    return _generate_change(rng) | {
        "record_sequence_id": (index * 7919) % 100_003 - 50,
        "status": rng.choice(["UnProcessed"] * 10 + other_statuses),
        "execution_id": rng.choice(["", "41", None]),
        "txn_id": rng.choice(["", "41", "42", None]),
        "file_name": rng.choice(["a.txt", "old/a.txt", "B.TXT"]),
        "line_number": index,
        "created_ts": START_TIME + timedelta(days=rng.randrange(3)),
        "cdc_status": rng.choice(["UNPROCESSED", "PROCESSING", "PROCESSED", "", None]),
    }


def _generate_stage_row(rng: Random) -> dict:
    status = rng.choice(
        ["Completed"] * 12 + ["COMPLETED", "UnProcessed", "InProgress", None]
    )
    row = _generate_change(rng) | {
        "status": status,
        "txn_id": "40",
        "created_ts": START_TIME,
    }
    return row | {
        "source_ts": row["source_ts"] and row["source_ts"] - timedelta(minutes=60)
    }


def _generate_landing_lines(rng: Random) -> list[dict]:
    lines = []
    for feed_name, folder, separator, _ in [
        *FEEDS[:4],
        ("CUSTOMER", "landing/customer/Current/deeper", "|", ""),
    ]:
        object_name = feed_name.upper().removesuffix("_BC")
        for day, file_name in enumerate(["é 1+%20Current.txt", "a.txt"]):
            for i in range(1, 70):
                fields = [
                    rng.choice(
                        [object_name] * 12
                        + [object_name + "S", "ORDER", object_name.lower()]
                    ),
                    *(
                        "id",
                        "ERP",
                        rng.choice(["T", "MAST"]),
                        str(rng.choice([1, rng.randrange(30)])),
                    ),
                    *(
                        rng.choice(TIMESTAMP_STRINGS),
                        rng.choice(LINE_PAYLOADS).replace("@", separator),
                    ),
                    rng.choice(["N"] * 9 + ["Y", "No", "n", ""]),
                    rng.choice(
                        ["UnProcessed"] * 12
                        + ["UNPROCESSED", "Deferred", "Done", "UnProcessed ", "}"]
                    ),
                ]
                line = separator.join(fields)
                malformed_lines = [
                    None,
                    "",
                    "  ",
                    line[:40],
                    line + line,
                    *map(separator.join, (fields[3:], fields[:7])),
                ]
                lines.append(
                    {
                        "file_path": f"{folder}/{file_name}",
                        "line_number": i * (day + 1),
                        "full_string": rng.choice([line] * 40 + malformed_lines),
                        "landed_at": START_TIME + timedelta(days=day),
                    }
                )
    rng.shuffle(lines)
    return lines


def _write_control_tables(folder: Path) -> None:
    columns = ("object_name", "current_path", "separator", "operating_mode")
    write_table(folder, "object_params", [dict(zip(columns, feed)) for feed in FEEDS])
    rules = [
        *(
            (3, "CUSTOMER", "Street", "St, "),
            (1, "CUSTOMER", "Str.", "Street"),
            (2, "CUSTOMER", "N/A", None),
        ),
        *(
            (4, "ORDER", "${x}", "\\'"),
            (5, "ORDER", "$0", "$1"),
            (6, "Order", "7", "9"),
            (7, "PRODUCT", "", "?"),
        ),
        *(
            (8, "PRODUCT", "x", "xx"),
            (9, "PRODUCT", "x", "xx"),
            (10, None, "a", "b"),
            (11, "ORDER", None, "b"),
        ),
    ]
    write_table(
        folder,
        "text_replacements",
        [dict(zip(("rule_id", "object_name", "src", "tgt"), r)) for r in rules],
    )
    manifest = [
        "a.tgz|a.txt|20240310023000",
        "a.tgz|x/A.TXT|20240230000000|more",
        "|gone.txt",
    ]
    manifest += ["a.tgz||202403100230001", "only", " ", "", None]
    write_table(folder, "manifest_lines", _number_lines("logs/contents.log", manifest))


def _number_lines(path: str, lines: list) -> list[dict]:
    return [
        {"file_path": path, "line_number": i, "full_string": line}
        for i, line in enumerate(lines, 1)
    ]


def _generate_posting(rng: Random, index: int) -> dict:
    """Generate a posting. `updated_at` is null on the first day, and its watermark stops advancing in the last days."""
    committed_at = START_TIME + timedelta(minutes=10 * index)
    updated_at = START_TIME + timedelta(
        minutes=10 * min(index, 800) - rng.choice([0, 0, 3000]), microseconds=index % 3
    )
    return {
        "posting_id": 2**60 + index * 3,
        "account_id": rng.choice(
            [5, 5, None, rng.randrange(-50, 50), rng.randrange(200), 2**62]
        ),
        "document_no": rng.choice(
            ["", " a", "Z'", "\\", "\U0001f600", "\uffe5", f"D{rng.randrange(400)}"]
        ),
        "posting_date": START_TIME.date()
        + timedelta(days=rng.choice([3, rng.randrange(12)])),
        "amount": rng.choice(
            [
                None,
                Decimal(0),
                Decimal("49.90"),
                Decimal(rng.randrange(-(10**17), 10**17)) / 100,
            ]
        ),
        "currency": rng.choice(["EUR", "eur", "USD", None]),
        "state": rng.choice(["POSTED", "VOID", None]),
        "updated_at": None if index < 140 else _maybe_null(rng, updated_at),
        "committed_at": committed_at,
    }


def _write_catalog(folder: Path, rng: Random) -> None:
    columns, stats = [], []
    tables = [("FAR", rng.choice(["S", "BASE"]), f"T{i}") for i in range(60)]
    for table in tables + [
        ("LOCAL", "MAIN", name) for name in ("source_postings", "orders", "gone")
    ]:
        table_identifier = dict(zip(("db_name", "schema_name", "table_name"), table))
        db_type = rng.choice(["ORACLE", "TERADATA"])
        data_types = (
            ["NUMBER", "DATE", "VARCHAR2", "CLOB"]
            if db_type == "ORACLE"
            else ["I ", "CV", "DA", "BO"]
        )
        for position in range(rng.randrange(1, 7)):
            indexes = [
                {
                    "index_name": rng.choice(["A", "B", "C", None]),
                    "index_type": rng.choice("PQS"),
                    "uniqueness": rng.choice(["UNIQUE", "UNIQUE", "NONUNIQUE"]),
                    "index_position": rng.choice([1, 2, None]),
                }
                for _ in range(rng.randrange(4))
            ]
            column_metadata = {
                "db_type": rng.choice([db_type] * 15 + ["TERADATA"]),
                "column_name": f"C{9 - position}",
                "column_position": position // 2,
                "data_type": _maybe_null(
                    rng, rng.choice(data_types), 0.2 if table[0] == "FAR" else 0
                ),
                "nullable": rng.choice(["N", "N", "Y", None]),
                "num_distinct": rng.choice([None, 0, 5, 5, 90]),
                "indexes": _maybe_null(
                    rng, [_maybe_null(rng, index) for index in indexes], 0.2
                ),
            }
            columns.append(table_identifier | column_metadata)
        for _ in range(rng.randrange(4)):
            age = rng.choice(
                [
                    timedelta(hours=-5),
                    timedelta(0),
                    timedelta(days=8, seconds=-1),
                    timedelta(days=8),
                ]
            )
            boundary_count = rng.choice(
                [1, 5, 10, 50, 100, 500, 1000, 2000, 3000, 5000]
            ) * 1000 + rng.choice([-1, 0, 1])
            table_stats = {
                "collected_at": _maybe_null(rng, datetime(2024, 4, 1) - age, 0.2),
                "row_count": _maybe_null(rng, boundary_count, 0.1),
                "segment_bytes": rng.choice(
                    [None, [], [None], [512, None, 1024], [4096]]
                ),
            }
            stats.append(table_identifier | table_stats)
    write_table(folder, "catalog_columns", columns)
    write_table(folder, "table_stats", stats)
    views = [
        ("X_vwdb", "S"),
        ("X_vwdb", "BASE"),
        ("X_vwdb", None),
        ("Y_VWDB", None),
        ("S", "BASE"),
    ]
    write_table(
        folder,
        "view_schemas",
        [{"view_schema_name": view, "db_schema_name": base} for view, base in views],
    )


def _write_jobs(folder: Path, rng: Random) -> None:
    def make_job(job_id: str, database: str, table: str, **overrides) -> dict:
        defaults = {
            "workflow_type": "SRC2STG",
            "job_group_id": "G",
            "seq_num": 1,
            "active_ind": "Y",
            "run_status": "P",
        }
        source = {
            "source_db_name": database,
            "source_schema": "MAIN",
            "source_table_name": table,
        }
        return (
            defaults
            | source
            | {"job_stream_id": job_id, "target_table_name": f"STG_{job_id}"}
            | overrides
        )

    rows = []
    for i in range(120):
        job_id, table = (
            f"JOB{i}",
            f"T{rng.choice([0, rng.randrange(65), rng.randrange(65)])}",
        )
        slice_suffixes = [
            f"_20240301000000_{j}"
            for j in range(60 if i == 0 else rng.choice([0, 0, 0, 3]))
        ]
        for seq_num, suffix in enumerate(["", *slice_suffixes][rng.random() < 0.05 :]):
            job_fields = {
                "seq_num": seq_num,
                "source_schema": rng.choice(
                    ["S", "BASE", "X_vwdb", "X_vwdb", "Y_VWDB"]
                ),
                "workflow_type": rng.choice(["SRC2STG"] * 9 + ["STG2BR"]),
                "active_ind": rng.choice(["Y"] * 8 + ["N", None]),
                "run_status": rng.choice(["P"] * 6 + ["R", "A", "A", "C", "p", None]),
                "where_clause": rng.choice([None] * 5 + [" ", "x > 1"]),
                "extract_type": rng.choice([None, "", "ALL_DATA", "ALL_DATA", "DATE"]),
            }
            rows.append(make_job(job_id + suffix, "FAR", table, **job_fields))

    watermark = START_TIME + timedelta(days=3, minutes=30)
    one_day = timedelta(days=1)
    date_extract = {
        "extract_type": "DATE",
        "incremental_column": "updated_at",
        "to_extract_dtm": watermark,
    }
    id_extract = {
        "extract_type": "ID",
        "incremental_column": "posting_id",
        "to_extract_id": 2**60 + 300,
    }
    local_jobs = {
        "P": date_extract
        | {
            "where_clause": "currency = 'USD' or currency = 'EUR' -- both",
            "from_extract_dtm": watermark - one_day,
        },
        "JOB_SRC2STG_LOCAL_POSTINGS_BY_ID": id_extract
        | {"where_clause": "state <> 'VOID'", "to_extract_dtm": watermark},
        "BY_DAY": date_extract | {"incremental_column": "posting_date"},
        "FIRST": {
            "incremental_column": "committed_at",
            "where_clause": " ",
            "previous_to_extract_dtm": watermark,
        },
        "NOTHING": {
            "where_clause": "false",
            "extract_type": "",
            "incremental_column": "memo",
        },
        "NO_MARK": date_extract | {"to_extract_dtm": None},
        "WRONG_KIND": id_extract | {"incremental_column": "updated_at"},
        "WRONG_CASE": date_extract | {"incremental_column": "UPDATED_AT"},
        "WRONG_TYPE": {"extract_type": "HOURLY"},
        "UNBALANCED": date_extract | {"where_clause": "true) or (true"},
        "BREAKS_LATE": {
            "where_clause": "CAST(document_no AS INT) > 0",
            "incremental_column": "posting_id",
        },
    }
    rows += [
        make_job(job_id, "LOCAL", "source_postings", **overrides)
        for job_id, overrides in local_jobs.items()
    ]
    rows += [
        make_job("P", "LOCAL", "source_postings", workflow_type="STG2BR"),
        make_job("GONE", "LOCAL", "gone"),
    ]
    write_table(folder, "job_streams", rows)

    def make_line(
        database: str, schema: str, table: str, trailing_fields: str = "~"
    ) -> str:
        return f"PRD~G~ORACLE~{database}~{schema}~{table}~LAKE~STG~NEW_{table.strip()}~CONN~{trailing_fields}"

    nightly_lines = [
        *(
            "  # comment",
            " \t",
            None,
            make_line("LOCAL", "MAIN", "source_postings", "~no_such_column > 1"),
        ),
        make_line("LOCAL", "MAIN", "\tsource_postings ", "updated_at~ state = 'VOID'"),
        make_line("LOCAL", "X", "source_postings"),
        *(
            make_line("LOCAL", "MAIN", "gone"),
            make_line("LOCAL", "MAIN", "events"),
            make_line("LOCAL", " ", "orders"),
        ),
        *(
            make_line("LOCAL", "MAIN", "orders", "~~"),
            make_line("LOCAL", "MAIN", "orders", "o_orderkey~"),
        ),
    ]
    write_table(folder, "job_lines", _number_lines("params/nightly.txt", nightly_lines))

    orders = [{"o_orderkey": 1}, {"o_orderkey": 1}]
    write_table(
        folder,
        "orders",
        orders,
        "o_orderkey bigint, o_custkey bigint, o_orderdate timestamp_ntz",
    )
    key_schema = (
        "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int"
    )
    write_table(folder, "lineitem", [], f"{key_schema}, l_shipdate timestamp_ntz")
    write_table(folder, "customer", [], "c_custkey bigint, c_nationkey int")
    write_table(
        folder, "events", [], "event_id bigint, user_id bigint, ts timestamp_ntz"
    )
