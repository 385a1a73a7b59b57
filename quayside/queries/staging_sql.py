"""DuckDB SQL equivalents of end-to-end staging runs, composed from the SQL for each step."""

from quayside.queries.intake_sql import build_intake_ctes
from quayside.queries.records_sql import (
    RECORD_KEY,
    RUN_TIME,
    STAGE_KEY,
    PENDING_RECORDS,
    classify_sql,
    merge_sql,
    join_condition_sql,
)

_ALL_FEEDS_FILTER = "upper(object_name) <> 'PRODUCT_BC'"
_PRODUCT_FAMILY_FILTER = "table_name IN ('PRODUCT_CLASSIFICATION_V', 'MAST', 'STPO')"


def run(
    feed_filter: str = _ALL_FEEDS_FILTER,
    *,
    lines: str = "landing_lines",
    redrive: bool = False,
    accepted: str = "Completed",
) -> str:
    """Build the CTEs for a run filtered by `feed_filter`, including `accepted` and `after` (the updated pre-stage)."""
    batch_sql = "(FROM claimed WHERE is_ours AND status IN ('UnProcessed', 'Unprocessed', 'Deferred'))"
    return f"""WITH
chosen AS (
    SELECT *, CASE WHEN upper(object_name) = 'PRODUCT_BC' THEN 'PRODUCT' ELSE upper(object_name) END AS carried
    FROM object_params WHERE {feed_filter}),
chosen_lines AS (
    FROM {lines} WHERE NOT {redrive} AND regexp_extract(file_path, '^(.*)/', 1) IN (SELECT current_path FROM chosen)),
{build_intake_ctes("chosen_lines")},
active AS (FROM chosen WHERE {redrive} OR object_name IN (SELECT feed FROM fed)),
appended AS (
    SELECT *, false AS is_new FROM prestage_records
    UNION ALL BY NAME
    SELECT *, true AS is_new, '' AS execution_id, {RUN_TIME} AS created_ts, {RUN_TIME} AS last_updated,
           'UNPROCESSED' AS cdc_status
    FROM loaded),
claimed AS (
    SELECT p.*, carried IS NOT NULL AS is_ours, upper(operating_mode) = 'FIFO' AS is_fifo,
           coalesce(is_ours AND (status = 'Deferred' OR lower(status) = 'unprocessed'), false) AS in_batch
    FROM appended p LEFT JOIN active ON carried = p.object_name),
verdicts AS {classify_sql(batch_sql, "stage_records", "is_fifo", STAGE_KEY)},
accepted AS (FROM verdicts WHERE status = 'InProgress'),
after AS (
    SELECT c.* REPLACE (
        CASE WHEN v.status = 'InProgress' THEN '{accepted}' ELSE coalesce(v.status, c.status) END AS status,
        CASE WHEN v.status <> 'InProgress' THEN '' WHEN c.in_batch THEN '900001'
            ELSE c.execution_id END AS execution_id,
        if(c.in_batch, '900001', c.txn_id) AS txn_id)
    FROM claimed c LEFT JOIN verdicts v USING (record_sequence_id))"""


STAGING_RUN = f"{run()} FROM {merge_sql('accepted', 'stage_records')}"

STAGING_REDRIVE = f"{run(redrive=True)} FROM {merge_sql('accepted', 'stage_records')}"

STAGING_RUN_FAILURE = f"""{run(redrive=True, accepted="Error")}
SELECT record_sequence_id, status, execution_id, txn_id FROM after"""

STAGING_RUN_ONE_OBJECT = f"""{run("upper(object_name) = 'CUSTOMER'")}
SELECT record_sequence_id, is_new, file_name, line_number, source, table_name, table_key, source_ts, status,
       execution_id, txn_id
FROM after WHERE object_name = 'CUSTOMER'"""

STAGING_RUN_ORDERS = f"""{run("upper(object_name) = 'ORDER'")}
SELECT record_sequence_id, object_name, object_id, source, table_name, table_key, source_ts, payload_json, deleted,
       status, file_name, cdc_status, created_ts, {RUN_TIME} AS last_updated
FROM after WHERE is_ours AND cdc_status = 'UNPROCESSED'"""

STAGING_RUN_FAMILY_REFRESH = f"""{run("upper(object_name) = 'PRODUCT_BC'")},
cleared AS (
    FROM stage_records WHERE ({_PRODUCT_FAMILY_FILTER}) IS NOT TRUE
    OR NOT EXISTS (FROM after WHERE is_ours AND {_PRODUCT_FAMILY_FILTER} AND status IN ('UnProcessed', 'Reprocess', 'Deferred')))
FROM {merge_sql("accepted", "cleared")}"""

STAGING_RUN_SUMMARY = f"""{run()}
SELECT carried AS object_name, '900001' AS txn_id,
       (SELECT count(DISTINCT file_path) FROM fed WHERE folder_object = carried) AS files,
       (SELECT count(*) FROM fed WHERE folder_object = carried) AS lines,
       (SELECT count(*) FROM loaded WHERE folder_object = carried) AS new_records,
       count(record_sequence_id) AS in_batch, count(*) FILTER (status = 'Deferred') AS deferred,
       count(*) FILTER (status = 'Passed') AS passed,
       count(*) FILTER (status = 'Passed_Dup_PreStg') AS passed_dup_prestg,
       count(*) FILTER (status = 'Passed_Dup_Stg') AS passed_dup_stg,
       count(*) FILTER (status = 'Completed') AS completed
FROM chosen LEFT JOIN after ON after.object_name = carried AND after.in_batch GROUP BY carried"""

STAGING_EXECUTION_LOG = f"""{run()}
SELECT DISTINCT '900001' AS execution_id, folder_object AS object_name, file_path,
       (SELECT count(*) FROM accepted a WHERE a.object_name = fed.folder_object) AS merged_rows, 'SUCCESS' AS status
FROM fed"""

STAGING_RUN_RESTART = f"""{run()}
SELECT file_path, (SELECT count(*) FROM after o WHERE o.file_path = r.file_path) AS prestage_rows,
       (SELECT count(*) FROM accepted o WHERE o.file_path = r.file_path) AS completed_rows,
       (SELECT count(*) FROM unloaded o WHERE o.file_path = r.file_path) AS error_rows
FROM (SELECT DISTINCT file_path FROM fed) r"""

FIFO_DRAIN = f"""
WITH first_verdicts AS {classify_sql(f"(FROM {PENDING_RECORDS} WHERE source_ts IS NOT NULL)", "stage_records", fifo="true")},
flagged AS (
    SELECT *, NOT starts_with(status, 'Passed_Dup')
           AND {" AND ".join(f"{column} IS NOT NULL" for column in RECORD_KEY)} AS queues
    FROM first_verdicts),
queued AS (
    SELECT record_sequence_id, source_ts, row_number() OVER turns AS turn,
           max(source_ts) OVER (turns ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_ts,
           (SELECT max(source_ts) FROM stage_records o WHERE {join_condition_sql(RECORD_KEY)}) AS stage_ts
    FROM flagged r WHERE queues WINDOW turns AS (PARTITION BY {", ".join(RECORD_KEY)} ORDER BY record_sequence_id))
SELECT record_sequence_id, if(source_ts <= earlier_ts OR source_ts <= stage_ts, 'Passed', 'Completed') AS status,
       turn AS round_number
FROM queued
UNION ALL
SELECT record_sequence_id, if(status = 'InProgress', 'Completed', status), 1 FROM flagged WHERE NOT queues"""
