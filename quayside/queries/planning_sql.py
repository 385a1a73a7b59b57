"""DuckDB SQL equivalents of the planning queries, using global sorts where the Spark versions avoid them."""

_TABLE_KEY = "db_name, schema_name, table_name"
_SOURCE_TABLE_KEY = "source_db_name, source_schema, source_table_name"

_POSTING_COLUMNS = "posting_id account_id document_no posting_date amount currency state memo updated_at committed_at".split()

# Watermark candidates for each local table: (date/timestamp columns, integer columns).
_WATERMARK_COLUMNS = {
    "source_postings": (
        ["posting_date", "updated_at", "committed_at"],
        ["posting_id", "account_id"],
    ),
    "orders": (["o_orderdate"], ["o_orderkey", "o_custkey"]),
    "lineitem": (
        ["l_shipdate"],
        ["l_orderkey", "l_partkey", "l_suppkey", "l_linenumber"],
    ),
    "customer": ([], ["c_custkey", "c_nationkey"]),
    "events": (["ts"], ["event_id", "user_id"]),
}


def oracle_slice_count_sql(n: str) -> str:
    return f"""CASE WHEN {n} < 1000 THEN 1 WHEN {n} < 5000 THEN 2 WHEN {n} BETWEEN 5001 AND 9999 THEN 3
        WHEN {n} BETWEEN 10001 AND 49999 THEN 5 WHEN {n} < 1000000 THEN 10 WHEN {n} < 2000000 THEN 20
        WHEN {n} < 3000000 THEN 30 WHEN {n} < 5000000 THEN 50 WHEN {n} >= 5000000 THEN 100 END"""


def teradata_slice_count_sql(n: str) -> str:
    return f"""CASE WHEN {n} BETWEEN 1000 AND 99999 THEN 2 WHEN {n} BETWEEN 100001 AND 499999 THEN 3
        WHEN {n} > 500000 THEN 5 WHEN {n} IS NOT NULL THEN 1 END"""


def with_slice_id_sql(relation: str, column: str, num_slices: int) -> str:
    """Build SQL that adds an equal-count `slice_id` to `relation`. Equal values share a slice and nulls come last."""
    return f"""(
WITH bounds AS (
    SELECT DISTINCT max({column}) AS bound
    FROM (SELECT {column}, ntile({num_slices}) OVER (ORDER BY {column}) AS bucket FROM {relation} WHERE {column} IS NOT NULL)
    GROUP BY bucket)
SELECT *, (SELECT count(*) FROM bounds WHERE r.{column} IS NULL OR bound < r.{column})::INT AS slice_id
       FROM {relation} r)"""


JOB_LIST_PARSE = """
WITH split AS (
    SELECT file_path, line_number, [trim(field, ' ' || chr(9)) FOR field IN string_split(full_string, '~')] AS fields
    FROM job_lines WHERE left(trim(full_string, ' ' || chr(9)), 1) NOT IN ('', '#')),
checked AS (
    SELECT *, len(fields) = 12 AND NOT list_contains(fields[1:10], '') AS is_valid, if(is_valid, fields, NULL) AS f
           FROM split)
SELECT file_path, line_number, is_valid, 'JOB_SRC2STG_' || f[4] || '_' || f[6] AS job_stream_id, f[1] AS environment,
       f[2] AS job_group, f[3] AS db_type, f[4] AS source_db, f[5] AS source_schema, f[6] AS source_table,
       f[7] AS target_db, f[8] AS target_schema, f[9] AS target_table, f[10] AS connection_name,
       nullif(f[11], '') AS incremental_column, nullif(f[12], '') AS where_clause
FROM checked"""

JOB_LOOKUP_BY_TABLE = f"""
SELECT {_SOURCE_TABLE_KEY}, job_stream_id, job_group_id, target_table_name,
       coalesce(incremental_column, '') AS incremental_column,
       coalesce(where_clause, '') AS where_clause
FROM job_streams WHERE workflow_type = 'SRC2STG' AND active_ind = 'Y'
QUALIFY row_number() OVER (PARTITION BY {_SOURCE_TABLE_KEY} ORDER BY length(job_stream_id), job_stream_id) = 1"""

JOBS_AND_SLICES_CTES = """
WITH streams AS (
    SELECT *, regexp_matches(job_stream_id, '_[0-9]{14}_[0-9]+$') AS is_slice,
           regexp_replace(job_stream_id, '_[0-9]{14}_[0-9]+$', '') AS job_id
    FROM job_streams WHERE workflow_type = 'SRC2STG'),
jobs AS (FROM streams WHERE NOT is_slice),
slices AS (FROM streams WHERE is_slice AND active_ind = 'Y'),
open AS (FROM slices WHERE run_status IN ('P', 'R'))"""

JOB_START_DECISION = f"""{JOBS_AND_SLICES_CTES}
SELECT job_stream_id,
       CASE WHEN run_status IN ('R', 'A') OR job_id IN (SELECT job_id FROM open) THEN 'resume'
            WHEN run_status = 'P' AND active_ind = 'Y' THEN 'start' WHEN run_status = 'C' THEN 'skip'
            ELSE 'register' END AS decision,
       (SELECT count(*) FROM open WHERE open.job_id = jobs.job_id) AS open_slices,
       coalesce((SELECT max(seq_num) + 1 FROM slices WHERE slices.job_id = jobs.job_id), 1) AS slice_total
FROM jobs"""

PENDING_SLICES = f"""{JOBS_AND_SLICES_CTES}
SELECT job_stream_id AS work_id, job_id AS job_stream_id, seq_num, target_table_name, where_clause
FROM (FROM open WHERE job_id IN (SELECT job_id FROM jobs WHERE active_ind = 'Y' AND run_status = 'A')
      UNION ALL
      FROM jobs WHERE active_ind = 'Y'
          AND (run_status = 'R' OR run_status = 'P' AND job_id IN (SELECT job_id FROM open)))"""

SCHEMA_PRESENCE_CHECK = f"""
WITH based AS (
    SELECT *, coalesce((SELECT min(db_schema_name) FROM view_schemas
                        WHERE view_schema_name = source_schema AND source_schema ILIKE '%VWDB%'), source_schema)
                            AS base_schema
    FROM (SELECT DISTINCT {_SOURCE_TABLE_KEY} FROM job_streams WHERE workflow_type = 'SRC2STG'))
SELECT {_SOURCE_TABLE_KEY}, base_schema, count(data_type) AS typed_columns, count(data_type) > 0 AS is_present
FROM based LEFT JOIN catalog_columns
     ON db_name = source_db_name AND schema_name = base_schema AND table_name = source_table_name
GROUP BY 1, 2, 3, 4"""

LATEST_TABLE_STATISTICS = f"""
SELECT {_TABLE_KEY}, collected_at, row_count,
       floor((epoch_us(TIMESTAMP '2024-04-01') - epoch_us(collected_at)) / 86400e6)::INT AS age_days,
       list_sum(segment_bytes) / 1024 AS size_kb
FROM table_stats
QUALIFY row_number() OVER (
    PARTITION BY {_TABLE_KEY} ORDER BY collected_at DESC NULLS LAST, row_count DESC NULLS LAST,
    size_kb DESC NULLS LAST) = 1"""

ROW_ESTIMATE = f"""
WITH usable AS (FROM ({LATEST_TABLE_STATISTICS}) WHERE row_count IS NOT NULL AND (age_days IS NULL OR age_days <= 7)),
counted (db_name, table_name, exact) AS (
    {" UNION ALL ".join(f"SELECT 'LOCAL', '{table}', count(*) FROM {table}" for table in _WATERMARK_COLUMNS)})
SELECT {_TABLE_KEY},
       CASE WHEN row_count IS NOT NULL THEN 'statistics' WHEN exact IS NOT NULL THEN 'count'
           ELSE 'count_needed' END AS method,
       coalesce(row_count, exact) AS estimated_rows
FROM (SELECT DISTINCT {_TABLE_KEY} FROM catalog_columns) LEFT JOIN usable USING ({_TABLE_KEY})
LEFT JOIN counted USING (db_name, table_name)"""

SLICE_COUNT_RULES = f"""
SELECT {_TABLE_KEY}, row_count, {oracle_slice_count_sql("row_count")} AS oracle_slices,
       {teradata_slice_count_sql("row_count")} AS teradata_slices
FROM ({LATEST_TABLE_STATISTICS})"""

SPLIT_COLUMN_UNIQUE_INDEX = f"""
WITH own AS (FROM catalog_columns WHERE db_type = 'ORACLE'),
typed AS (FROM own WHERE data_type IN ('DATE', 'NUMBER', 'VARCHAR2')),
members AS (
    SELECT DISTINCT {_TABLE_KEY}, column_name, entry.index_name FROM (SELECT *, unnest(indexes) AS entry FROM typed)
    WHERE entry.uniqueness = 'UNIQUE' AND entry.index_name IS NOT NULL),
narrowest AS (
    SELECT {_TABLE_KEY}, index_name FROM members GROUP BY 1, 2, 3, 4
    QUALIFY row_number() OVER (PARTITION BY {_TABLE_KEY} ORDER BY count(*), index_name) = 1),
chosen AS (
    SELECT {_TABLE_KEY}, column_name, data_type, if(index_name IS NULL, 'most_distinct', 'unique_index') AS basis
    FROM typed LEFT JOIN (FROM members JOIN narrowest USING ({_TABLE_KEY}, index_name)) USING ({_TABLE_KEY}, column_name)
    WHERE nullable = 'N'
    QUALIFY row_number() OVER (
        PARTITION BY {_TABLE_KEY} ORDER BY index_name IS NULL, num_distinct DESC NULLS LAST, column_position,
        column_name) = 1)
SELECT {_TABLE_KEY}, column_name AS split_column, data_type, coalesce(basis, 'none') AS basis
FROM (SELECT DISTINCT {_TABLE_KEY} FROM own) LEFT JOIN chosen USING ({_TABLE_KEY})"""

SPLIT_COLUMN_PRIMARY_INDEX = f"""
WITH own AS (SELECT * REPLACE (trim(data_type, ' ') AS data_type) FROM catalog_columns WHERE db_type = 'TERADATA'),
chosen AS (
    FROM (SELECT *, unnest(indexes) AS entry FROM own)
    WHERE nullable = 'N' AND entry.index_type IN ('P', 'Q')
        AND data_type IN ('DA', 'I', 'I1', 'I2', 'I8', 'TS', 'TZ', 'D', 'CV')
    QUALIFY row_number() OVER (
        PARTITION BY {_TABLE_KEY} ORDER BY data_type = 'CV', entry.index_position NULLS LAST, column_position,
        column_name) = 1)
SELECT {_TABLE_KEY}, column_name AS split_column, data_type
FROM (SELECT DISTINCT {_TABLE_KEY} FROM own) LEFT JOIN chosen USING ({_TABLE_KEY})"""

INGESTION_PLAN = f"""
WITH starting AS (
    SELECT j.*, source_db_name AS db_name, base_schema AS schema_name, source_table_name AS table_name, is_present
    FROM job_streams j JOIN ({JOB_START_DECISION}) USING (job_stream_id)
    JOIN ({SCHEMA_PRESENCE_CHECK}) USING ({_SOURCE_TABLE_KEY})
    WHERE workflow_type = 'SRC2STG' AND decision = 'start'),
known AS (
    SELECT job_stream_id, s.row_count, if(t.table_name IS NULL, oracle_slices, teradata_slices) AS wanted,
           if(t.table_name IS NULL, u.split_column, t.split_column) AS found,
           CASE WHEN NOT is_present THEN 'no_metadata'
                WHEN regexp_matches(where_clause, '\\S') OR extract_type NOT IN ('', 'ALL_DATA') OR s.row_count IS NULL
                     OR age_days > 7 THEN 'count_needed' END AS blocked
    FROM starting LEFT JOIN ({LATEST_TABLE_STATISTICS}) s USING ({_TABLE_KEY})
    LEFT JOIN ({SLICE_COUNT_RULES}) USING ({_TABLE_KEY})
    LEFT JOIN ({SPLIT_COLUMN_UNIQUE_INDEX}) u USING ({_TABLE_KEY})
    LEFT JOIN ({SPLIT_COLUMN_PRIMARY_INDEX}) t USING ({_TABLE_KEY}))
SELECT job_stream_id, coalesce(blocked, if(wanted > 1 AND found IS NULL, 'no_split_column', 'ready')) AS outcome,
       if(blocked IS NULL, row_count, NULL) AS estimated_rows, if(blocked IS NULL, wanted, NULL) AS slices,
       if(blocked IS NULL AND wanted > 1, found, NULL) AS split_column
FROM known"""

_COLUMN_COUNTS = " UNION ALL ".join(
    f"SELECT '{column}', {position}, count(*), count(*) - count({column}), count(DISTINCT {column}) FROM source_postings"
    for position, column in enumerate(_POSTING_COLUMNS)
)

SPLIT_COLUMN_FROM_DATA = f"""
WITH counts (column_name, place, row_count, null_count, distinct_count) AS ({_COLUMN_COUNTS})
SELECT column_name, null_count, distinct_count, distinct_count = row_count AS is_key_like,
       if(null_count = 0, row_number() OVER (ORDER BY null_count > 0, distinct_count DESC, place), NULL)::INT
           AS split_rank
FROM counts"""

EQUAL_COUNT_BOUNDS = " UNION ALL BY NAME ".join(
    f"""SELECT '{column}' AS split_column, bucket, count(*) AS row_count, min(v) AS min_{value_type}, max(v) AS max_{value_type}
    FROM (SELECT {column} AS v, (ntile(20) OVER (ORDER BY {column} NULLS LAST))::INT AS bucket FROM source_postings)
    GROUP BY bucket"""
    for column, value_type in (
        ("account_id", "number"),
        ("updated_at", "time"),
        ("document_no", "text"),
    )
)

RANK_BUCKET_BOUNDS = """
SELECT bucket, min(posting_date) AS min_value, max(posting_date) AS max_value, count(*) AS row_count
FROM (SELECT posting_date, ((rank() OVER (ORDER BY posting_date) - 1) * 10 // count(*) OVER ())::INT AS bucket
      FROM source_postings)
GROUP BY 1"""

SLICE_PLAN = f"""
SELECT slice_id, min(account_id) AS min_value, max(account_id) AS max_value, count(*) AS row_count,
       max(account_id) IS NULL AS is_null_slice
FROM {with_slice_id_sql("source_postings", "account_id", 30)} GROUP BY 1"""

_WATERMARK_TEMPLATES = (
    "'DATE', date_trunc('second', max({})::TIMESTAMP), NULL",
    "'ID', NULL, max({})",
)
_ALL_WATERMARKS = " UNION ALL ".join(
    f"SELECT '{table}', '{column}', {template.format(column)} FROM {table}"
    for table, columns_by_type in _WATERMARK_COLUMNS.items()
    for template, columns in zip(_WATERMARK_TEMPLATES, columns_by_type)
    for column in columns
)

HIGH_WATER_MARKS = f"""
WITH marks (source_table_name, incremental_column, mark_type, mark_dtm, mark_id) AS ({_ALL_WATERMARKS})
SELECT DISTINCT source_table_name, incremental_column, coalesce(mark_type, 'INVALID') AS mark_type, mark_dtm, mark_id
FROM job_streams LEFT JOIN marks USING (source_table_name, incremental_column)
WHERE workflow_type = 'SRC2STG' AND source_db_name = 'LOCAL' AND regexp_matches(incremental_column, '\\S')"""

INCREMENTAL_CATCH_UP = """
WITH marks AS (
    SELECT run_date, (SELECT date_trunc('second', max(updated_at)) FROM source_postings
                      WHERE committed_at::DATE <= run_date) AS to_mark
    FROM (SELECT DISTINCT committed_at::DATE AS run_date FROM source_postings)),
seen AS (
    SELECT *, coalesce(from_mark IS NULL OR updated_at > from_mark, false) AS taken,
           committed_at::DATE = run_date AS is_new
    FROM (SELECT *, lag(to_mark) OVER (ORDER BY run_date) AS from_mark FROM marks)
    JOIN source_postings ON committed_at::DATE <= run_date)
SELECT run_date, from_mark, to_mark, count(*) FILTER (taken) AS extracted_rows,
       count(*) FILTER (taken AND NOT is_new) AS reread_rows, count(*) FILTER (is_new AND NOT taken) AS missed_rows
FROM seen GROUP BY 1, 2, 3"""
