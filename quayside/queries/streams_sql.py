"""DuckDB SQL that reproduces the final results of the streaming queries."""

from quayside.queries.intake_sql import INTAKE_CTES, WELL_FORMED
from quayside.queries.records_sql import (
    BATCH_DUPLICATES,
    CHANGE_FEED_APPEND,
    STAGE_KEY,
    PENDING_RECORDS,
    join_condition_sql,
)

STREAM_FILE_INTAKE = f"""{INTAKE_CTES}
SELECT file_path, line_number, if(load_pass IS NULL, 'quarantined', 'loaded') AS outcome, object_name, object_id,
       source, table_name, table_key, source_ts, payload_json, deleted, status
FROM fed LEFT JOIN loaded USING (file_path, line_number)"""

STREAM_FILE_LOG = f"""{INTAKE_CTES}
SELECT file_path, line_table AS table_name, count(*) AS lines, count(*) FILTER ({WELL_FORMED}) AS well_formed,
       max(line_number) AS last_line
FROM pieces GROUP BY 1, 2"""

STREAM_STAGE_UPSERT = f"""
WITH winners AS (
    FROM {PENDING_RECORDS} WHERE {" AND ".join(f"{column} IS NOT NULL" for column in (*STAGE_KEY, "source_ts"))}
    QUALIFY row_number() OVER (PARTITION BY {", ".join(STAGE_KEY)} ORDER BY source_ts DESC,
    record_sequence_id DESC) = 1)
SELECT o.source, o.object_name, o.table_name, o.table_key, coalesce(r.source_ts, o.source_ts) AS source_ts,
       if(r.source_ts IS NULL, o.payload_json, r.payload_json) AS payload_json,
       if(r.source_ts IS NULL, o.deleted, r.deleted) AS deleted,
       if(r.source_ts IS NULL, o.status, 'UnProcessed') AS status
FROM stage_records o LEFT JOIN winners r ON {join_condition_sql(STAGE_KEY)} AND coalesce(o.source_ts, '-infinity') < r.source_ts
UNION ALL
SELECT {", ".join(STAGE_KEY)}, source_ts, payload_json, deleted, 'UnProcessed'
FROM winners r WHERE NOT EXISTS (FROM stage_records o WHERE {join_condition_sql(STAGE_KEY)})"""

STREAM_DUPLICATE_SUPPRESSION = f"""
SELECT coalesce(kept_sequence_id, w.record_sequence_id) AS record_sequence_id, source, table_name, table_key, deleted,
       count(*) AS copies
FROM {PENDING_RECORDS} w LEFT JOIN ({BATCH_DUPLICATES}) USING (record_sequence_id) GROUP BY 1, 2, 3, 4, 5"""

STREAM_CHANGE_FEED = f"SELECT * EXCLUDE (execution_id) FROM ({CHANGE_FEED_APPEND})"

STREAM_INCREMENTAL_LOAD = """
SELECT *, date_trunc('second', max(updated_at) OVER ()) AS final_mark
FROM source_postings WHERE updated_at > TIMESTAMP '2024-03-18'"""
