"""DuckDB SQL equivalents of the record queries, with a separate subquery for each rule."""

from quayside.queries.intake_sql import strict_json_predicate

RUN_TIME = "TIMESTAMP '2024-04-01 00:00:00'"
PENDING_RECORDS = (
    "(FROM prestage_records WHERE status IN ('UnProcessed', 'Unprocessed', 'Deferred'))"
)
RECORD_KEY = ("source", "table_name", "table_key")
STAGE_KEY = ("source", "object_name", "table_name", "table_key")

_CLAIMED_RECORDS = "(FROM prestage_records WHERE txn_id <> '')"
_WHOLE_NUMBER_PATTERN = r'("(?:[^"\\]|\\.)*")|(\d)\.0\b'


def canonical_json_sql(json_expr: str) -> str:
    """Build a SQL expression that normalizes JSON to a canonical string, or null if the JSON is invalid."""
    normalized_expr = rf"regexp_replace(json_normalize({json_expr}), '{_WHOLE_NUMBER_PATTERN}', '\1\2', 'g')"
    return f"CASE WHEN {strict_json_predicate(json_expr)} THEN {normalized_expr} END"


def join_condition_sql(columns: tuple[str, ...]) -> str:
    """Build an equi-join condition on `columns` between the table aliases `r` and `o`."""
    return " AND ".join(f"o.{column} = r.{column}" for column in columns)


def _with_canonical_payload_sql(relation: str) -> str:
    return f"(SELECT *, {canonical_json_sql('payload_json')} AS value FROM {relation})"


def classify_sql(
    records: str,
    stage: str,
    fifo: str = "false",
    key_columns: tuple[str, ...] = RECORD_KEY,
) -> str:
    """Build SQL that assigns a new status to `records`. Each rule applies only to records not yet classified."""
    duplicate_condition = join_condition_sql((*key_columns, "deleted", "value"))
    return f"""(
WITH batch AS {_with_canonical_payload_sql(records)}, held AS {_with_canonical_payload_sql(stage)},
copies AS (
    SELECT *, CASE
        WHEN record_sequence_id < (SELECT max(record_sequence_id) FROM batch o WHERE {duplicate_condition}) THEN 'Passed_Dup_PreStg'
        WHEN EXISTS (FROM held o WHERE {duplicate_condition}) THEN 'Passed_Dup_Stg' END AS copy
    FROM batch r),
undecided AS (FROM copies WHERE copy IS NULL)
SELECT * EXCLUDE (value, copy) REPLACE (CASE
    WHEN copy IS NOT NULL THEN copy
    WHEN {fifo} AND record_sequence_id > (SELECT min(record_sequence_id) FROM undecided o WHERE {join_condition_sql(key_columns)})
        THEN 'Deferred'
    WHEN NOT {fifo} AND source_ts < (SELECT max(source_ts) FROM undecided o WHERE {join_condition_sql(key_columns)}) THEN 'Passed'
    WHEN source_ts <= (SELECT max(source_ts) FROM held o WHERE {join_condition_sql(key_columns)}) THEN 'Passed'
    WHEN EXISTS (FROM held o WHERE {join_condition_sql(key_columns)} AND o.status <> 'Completed') THEN 'Deferred'
    ELSE 'InProgress' END AS status)
FROM copies r)"""


def _guard_timestamp_sql(stage: str, key_columns: tuple[str, ...] = RECORD_KEY) -> str:
    return f"""(SELECT max(o.source_ts) FROM {stage} o WHERE {join_condition_sql(key_columns)}
        AND (o.deleted = 'Y' OR o.status IN ('InProgress', 'UnProcessed', 'Reprocess')))"""


def merge_sql(changes: str, stage: str, guard_key: tuple[str, ...] = STAGE_KEY) -> str:
    """Build SQL that returns `stage` after a guarded upsert of `changes`. Staging runs apply the guard per object."""
    key_columns_sql = ", ".join(STAGE_KEY)
    is_matched = "r.record_sequence_id IS NOT NULL"
    return f"""(
WITH winners AS (
    SELECT * FROM {changes} r WHERE ({_guard_timestamp_sql(stage, guard_key)} > source_ts) IS NOT TRUE
    QUALIFY {" OR ".join(f"{column} IS NULL" for column in STAGE_KEY)}
        OR row_number() OVER (PARTITION BY {key_columns_sql} ORDER BY source_ts DESC NULLS LAST, record_sequence_id DESC) = 1)
SELECT o.source, o.object_name, o.table_name, o.table_key, o.object_id,
       if({is_matched}, r.source_ts, o.source_ts) AS source_ts,
       if({is_matched}, r.payload_json, o.payload_json) AS payload_json, if({is_matched}, r.deleted, o.deleted) AS deleted,
       if({is_matched}, 'UnProcessed', o.status) AS status, if({is_matched}, '900001', o.txn_id) AS txn_id, o.created_ts,
       if({is_matched}, {RUN_TIME}, o.last_updated) AS last_updated
FROM {stage} o LEFT JOIN winners r ON {join_condition_sql(STAGE_KEY)}
UNION ALL
SELECT {key_columns_sql}, object_id, source_ts, payload_json, deleted, 'UnProcessed', '900001', {RUN_TIME}, {RUN_TIME}
FROM winners r WHERE NOT EXISTS (FROM {stage} o WHERE {join_condition_sql(STAGE_KEY)}))"""


CLAIM_BATCH = """
SELECT record_sequence_id, if(waits, 'InProgress', status) AS status,
       if(waits OR is_new, '900001', execution_id) AS execution_id, if(waits OR is_new, '900001', txn_id) AS txn_id,
       is_new
FROM (SELECT *, status IN ('UnProcessed', 'Unprocessed', 'Deferred') AS waits,
             coalesce(lower(status) = 'unprocessed', false) AS is_new FROM prestage_records)"""

BATCH_DUPLICATES = f"""
WITH batch AS {_with_canonical_payload_sql(PENDING_RECORDS)}
FROM (SELECT record_sequence_id,
             (SELECT max(record_sequence_id) FROM batch o WHERE {join_condition_sql((*RECORD_KEY, "deleted", "value"))}) AS kept_sequence_id
      FROM batch r)
WHERE kept_sequence_id > record_sequence_id"""

STAGE_DUPLICATES = f"""
SELECT record_sequence_id, source, table_name, table_key FROM {_with_canonical_payload_sql(PENDING_RECORDS)} r
WHERE EXISTS (FROM {_with_canonical_payload_sql("stage_records")} o WHERE {join_condition_sql((*RECORD_KEY, "deleted", "value"))})"""

LATEST_CHANGE_WINS = f"""
SELECT record_sequence_id,
       if(source_ts < (SELECT max(source_ts) FROM {PENDING_RECORDS} o WHERE {join_condition_sql(RECORD_KEY)}), 'Passed', 'InProgress') AS status
FROM {PENDING_RECORDS} r"""

OLDEST_CHANGE_FIRST = f"""
SELECT record_sequence_id,
       if(record_sequence_id > (SELECT min(record_sequence_id) FROM {PENDING_RECORDS} o WHERE {join_condition_sql(RECORD_KEY)}),
          'Deferred', 'InProgress') AS status
FROM {PENDING_RECORDS} r"""

STALE_CHANGES = f"""
FROM (SELECT record_sequence_id, source_ts,
(SELECT max(source_ts) FROM stage_records o WHERE {join_condition_sql(RECORD_KEY)}) AS stage_source_ts
      FROM {PENDING_RECORDS} r)
WHERE source_ts <= stage_source_ts"""

DELETED_KEY_GUARD = f"""
SELECT record_sequence_id, source, table_name, table_key, 'Passed' AS status FROM {PENDING_RECORDS} r
WHERE EXISTS (FROM stage_records o WHERE {join_condition_sql(RECORD_KEY)} AND o.deleted = 'Y')"""

BUSY_KEY_DEFERRAL = f"""
SELECT record_sequence_id, source, table_name, table_key, 'Deferred' AS status FROM {PENDING_RECORDS} r
WHERE EXISTS (FROM stage_records o WHERE {join_condition_sql(RECORD_KEY)} AND o.status <> 'Completed')"""

CLASSIFY_LATEST = f"SELECT record_sequence_id, status FROM {classify_sql(PENDING_RECORDS, 'stage_records')}"

CLASSIFY_FIFO = f"SELECT record_sequence_id, status FROM {classify_sql(PENDING_RECORDS, 'stage_records', fifo='true')}"

CLASSIFY_DELETED_GUARD = f"""
SELECT record_sequence_id,
       if(c.status IN ('InProgress', 'Deferred'), coalesce(d.status, c.status), c.status) AS status
FROM ({CLASSIFY_LATEST}) c LEFT JOIN ({DELETED_KEY_GUARD}) d USING (record_sequence_id)"""

MERGE_GUARD = f"""
FROM (SELECT record_sequence_id, source_ts, {_guard_timestamp_sql("stage_records")} AS guard_source_ts FROM {PENDING_RECORDS} r)
WHERE guard_source_ts > source_ts"""

STAGE_UPSERT = (
    f"FROM {merge_sql(PENDING_RECORDS, 'stage_records', guard_key=RECORD_KEY)}"
)

CHANGE_FEED_APPEND = f"""
SELECT record_sequence_id, object_name, object_id, source, table_name, table_key, source_ts, payload_json, deleted,
       status, execution_id, file_name, cdc_status, created_ts, {RUN_TIME} AS last_updated
FROM prestage_records WHERE cdc_status = 'UNPROCESSED'"""

RUN_STATUS_SUMMARY = f"""
SELECT txn_id, count(DISTINCT file_name) AS files, count(*) AS in_batch,
       count(*) FILTER (status = 'Deferred') AS deferred,
       count(*) FILTER (status = 'Passed') AS passed,
       count(*) FILTER (status = 'Passed_Dup_PreStg') AS passed_dup_prestg,
       count(*) FILTER (status = 'Passed_Dup_Stg') AS passed_dup_stg,
       count(*) FILTER (status = 'Completed') AS completed,
       count(*) FILTER (status = 'Error') AS errored
FROM {_CLAIMED_RECORDS} GROUP BY 1"""

RUN_RECORD_LIST = f"SELECT txn_id, object_name, object_id, table_name, table_key, file_name, created_ts FROM {_CLAIMED_RECORDS}"

RECORD_COUNT_SUMMARY = f"""
SELECT * REPLACE (string_split(file_name, '/')[-1] AS file_name)
FROM (SELECT txn_id, object_name, object_id, file_name, count(*) AS records FROM {_CLAIMED_RECORDS} GROUP BY ALL)"""

SOURCE_TIME_SUMMARY = f"""
SELECT txn_id, object_name, object_id, table_name, source_ts::DATE AS source_date,
       strftime(source_ts, '%H:%M:%S') AS source_time, file_name, max(line_number) AS last_line
FROM {_CLAIMED_RECORDS} GROUP BY ALL"""

DEFERRED_BACKLOG = f"""
SELECT *, EXISTS (FROM stage_records o WHERE {join_condition_sql(RECORD_KEY)} AND o.status <> 'Completed') AS is_blocked
FROM (SELECT source, table_name, table_key, count(*) AS deferred_records, min(record_sequence_id) AS next_sequence_id,
             min(created_ts) AS waiting_since
      FROM prestage_records WHERE status = 'Deferred' GROUP BY ALL) r"""

STAGE_COMPLETION_AUDIT = f"""
WITH last_changes AS (
    SELECT *, coalesce('value ' || value, 'text ' || payload_json) AS content FROM {_with_canonical_payload_sql("prestage_records")}
    WHERE status = 'Completed' AND {" AND ".join(f"{column} IS NOT NULL" for column in (*STAGE_KEY, "source_ts"))}
    QUALIFY row_number() OVER (PARTITION BY {", ".join(STAGE_KEY)} ORDER BY source_ts DESC,
    record_sequence_id DESC) = 1),
held AS (SELECT *, coalesce('value ' || value, 'text ' || payload_json) AS content FROM {_with_canonical_payload_sql("stage_records")})
SELECT r.source, r.object_name, r.table_name, r.table_key, r.record_sequence_id, count(o.created_ts) AS stage_rows,
       CASE WHEN stage_rows = 0 THEN 'missing' WHEN stage_rows > 1 THEN 'repeated'
            WHEN bool_or(o.source_ts IS NULL OR o.source_ts < r.source_ts) THEN 'behind'
            WHEN bool_or(o.source_ts = r.source_ts
                         AND (o.deleted IS DISTINCT FROM r.deleted OR o.content IS DISTINCT FROM r.content))
                             THEN 'different'
       END AS finding
FROM last_changes r LEFT JOIN held o ON {join_condition_sql(STAGE_KEY)}
GROUP BY 1, 2, 3, 4, 5 HAVING finding IS NOT NULL"""
