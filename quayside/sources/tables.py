"""Input tables and their predefined schemas. Each is a Parquet file or directory at `<data_dir>/<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.frames import create_local_df

SCHEMAS = {
    "landing_lines": "file_path string, line_number bigint, full_string string, landed_at timestamp_ntz",
    "manifest_lines": "file_path string, line_number bigint, full_string string",
    "object_params": "object_name string, current_path string, separator string, operating_mode string",
    "text_replacements": "rule_id bigint, object_name string, src string, tgt string",
    "prestage_records": (
        "record_sequence_id bigint, object_name string, object_id string, source string, table_name string, "
        "table_key string, source_ts timestamp_ntz, payload_json string, deleted string, status string, "
        "execution_id string, txn_id string, file_name string, line_number bigint, created_ts timestamp_ntz, "
        "last_updated timestamp_ntz, cdc_status string, cdc_exec_id string"
    ),
    "stage_records": (
        "source string, object_name string, table_name string, table_key string, object_id string, "
        "source_ts timestamp_ntz, payload_json string, deleted string, status string, txn_id string, "
        "created_ts timestamp_ntz, last_updated timestamp_ntz"
    ),
    "source_postings": (
        "posting_id bigint, account_id bigint, document_no string, posting_date date, amount decimal(18,2), "
        "currency string, state string, memo string, updated_at timestamp_ntz, committed_at timestamp_ntz"
    ),
    "job_streams": (
        "job_stream_id string, workflow_type string, job_group_id string, seq_num int, active_ind string, "
        "run_status string, source_db_name string, source_schema string, source_table_name string, "
        "target_table_name string, where_clause string, extract_type string, incremental_column string, "
        "from_extract_dtm timestamp_ntz, to_extract_dtm timestamp_ntz, previous_from_extract_dtm timestamp_ntz, "
        "previous_to_extract_dtm timestamp_ntz, from_extract_id bigint, to_extract_id bigint, "
        "previous_from_extract_id bigint, previous_to_extract_id bigint"
    ),
    "job_lines": "file_path string, line_number bigint, full_string string",
    "catalog_columns": (
        "db_name string, schema_name string, table_name string, db_type string, column_name string, "
        "column_position int, data_type string, nullable string, num_distinct bigint, "
        "indexes array<struct<index_name: string, index_type: string, uniqueness: string, index_position: int>>"
    ),
    "table_stats": (
        "db_name string, schema_name string, table_name string, collected_at timestamp_ntz, row_count bigint, "
        "segment_bytes array<bigint>"
    ),
    "view_schemas": "view_schema_name string, db_schema_name string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its predefined schema, or infer the schema if none is defined."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream of its existing files followed by newly added ones."""
    reader = spark.readStream.schema(
        SCHEMAS.get(name) or read_table(spark, data_dir, name).schema
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source requires a directory or a glob. Use a glob so that single-file tables also match.
    return reader.parquet(table_path(data_dir, "{" + name + "}"))


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """Return an empty DataFrame with the table's predefined schema, for jobs that run without that table."""
    return create_local_df(spark, [], SCHEMAS[name])
