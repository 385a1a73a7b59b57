"""Helpers for building tables and comparing results."""

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from quayside.sources.tables import SCHEMAS

_INDEX_TYPE = pa.struct(
    {
        "index_name": pa.string(),
        "index_type": pa.string(),
        "uniqueness": pa.string(),
        "index_position": pa.int32(),
    }
)
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "array<bigint>": pa.list_(pa.int64()),
    "array": pa.list_(_INDEX_TYPE),
}


def write_table(
    folder: Path, name: str, rows: Iterable[dict], schema: str | None = None
) -> None:
    """Write rows to Parquet as the input table `name`, filling missing columns with null."""
    columns = (
        column.split()
        for column in (schema or SCHEMAS[name]).partition("<struct")[0].split(", ")
    )
    table = pa.Table.from_pylist(
        list(rows),
        pa.schema((column, _ARROW_TYPES[dtype]) for column, dtype in columns),
    )
    pq.write_table(table, folder / f"{name}.parquet")


def table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def to_multiset(rows: DataFrame | Iterable[dict], columns: Iterable[str]) -> Counter:
    """Count rows by the given columns for an order-independent comparison that preserves duplicates."""
    columns = list(columns)
    records = rows.toArrow().to_pylist() if isinstance(rows, DataFrame) else rows
    return Counter(tuple(row[column] for column in columns) for row in records)


def assert_matches_sql(
    result: DataFrame | pa.Table, database: duckdb.DuckDBPyConnection | str, sql: str
) -> None:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    cursor = (
        connect_duckdb(database) if isinstance(database, str) else database
    ).execute(sql)
    columns = [column[0] for column in cursor.description]
    assert sorted(table.column_names) == sorted(columns)
    actual = to_multiset(table.to_pylist(), columns)
    expected = Counter(cursor.fetchall())
    assert (
        actual == expected
    ), f"extra: {list(actual - expected)[:3]}\nmissing: {list(expected - actual)[:3]}"


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
