"""DuckDB SQL equivalents of the intake queries, with each parsing pass expressed separately."""

_JSON_STRING_PATTERN = r'"(?:[^"\\]|\\.)*"'


def strict_json_predicate(expr: str) -> str:
    """Build a strict JSON check that rejects the trailing commas, NaN and duplicate keys that DuckDB accepts."""
    outside_strings = f"regexp_replace({expr}, '{_JSON_STRING_PATTERN}', '\"\"', 'g')"
    return rf"""CASE WHEN json_valid({expr}) THEN
        NOT regexp_matches({outside_strings}, '(?i),\s*[}}\]]|nan|inf')
        AND len(list_filter(list_append(json_extract({expr}, '$.**'), {expr}::JSON),
                            lambda node: len(json_keys(node)) <> len(list_distinct(json_keys(node))))) = 0
        ELSE false END"""


def _parse_timestamp_sql(expr: str) -> str:
    return f"""CASE WHEN regexp_full_match(left({expr}, 20), '[0-9]{{14,20}}') AND NOT starts_with({expr}, '0000')
        THEN try_strptime(rpad(left({expr}, 20), 20, '0'), '%Y%m%d%H%M%S%f') END"""


def _replaced(payload: str) -> str:
    apply_rule = "lambda text, rule: [replace(text[1], rule[1], rule[2])]"
    return f"CASE WHEN rules IS NULL THEN {payload} ELSE list_reduce(rules, {apply_rule}, [{payload}])[1] END"


_RULES_CTE = """
rule_lists AS (
    SELECT object_name AS rule_object, list([src, coalesce(tgt, '')] ORDER BY rule_id) AS rules
    FROM text_replacements WHERE src <> '' GROUP BY 1)"""

_RECORD_COLUMNS = (
    "file_path, line_number, file_name, object_name, object_id, source, table_name, table_key, source_ts, "
    "payload_json, deleted, status"
)

WELL_FORMED = """(starts_with(prefix, folder_object) AND payload IS NOT NULL AND left(suffix, 1) IN ('N', 'Y')
    AND ends_with(lower(suffix), 'unprocessed'))"""


def build_intake_ctes(
    lines_table: str = "landing_lines", prestage_table: str = "prestage_records"
) -> str:
    """Build the intake CTEs, from feed lines (`fed`) through to loaded records (`loaded`)."""
    return rf"""
fed AS (
    SELECT l.*, p.object_name AS feed, separator AS s,
           CASE WHEN upper(p.object_name) = 'PRODUCT_BC' THEN 'PRODUCT' ELSE upper(p.object_name) END AS folder_object,
           replace(string_split(file_path, '/')[-1], 'Current', '') AS file_name,
           string_split(full_string, separator) AS f
    FROM {lines_table} l JOIN object_params p ON current_path = regexp_extract(file_path, '^(.*)/', 1)),
repairs AS (
    SELECT *, regexp_replace(regexp_replace(f[7], '[^ -~]', '', 'g'), '^\{{', '{{"')
        .replace('", ', '", "').replace(': "', '": "').replace('\\"', '\\\\"').replace('" , "', '\\" \\, \\"')
        .replace('","', '\\"\\,\\"').replace('"\"', '\\"\\\"').replace('"\\"', '\\"\\\\"') AS repaired
    FROM fed),
checked AS (SELECT *, coalesce(starts_with(trim(repaired), '{{') AND {strict_json_predicate("repaired")}, false) AS is_valid
    FROM repairs),
first_pass AS (
    SELECT file_path, line_number, file_name, feed, folder_object, f[1] AS object_name, f[2] AS object_id,
           f[3] AS source, f[4] AS table_name, f[5] AS table_key, {_parse_timestamp_sql("f[6]")} AS source_ts,
           repaired AS payload_json, f[8] AS deleted, f[9] AS status, 1 AS load_pass
    FROM checked WHERE is_valid AND source_ts IS NOT NULL),
pieces AS (
    SELECT *, nullif(regexp_extract(full_string, '^(.*?\Q' || s || '\E)\{{', 1), '') AS prefix,
           nullif(regexp_extract(full_string, '\Q' || s || '\E(\{{.*\}})\Q' || s || '\E', 1), '')
               .regexp_replace('[^ -~]', '', 'g').replace('\\', '') AS payload,
           CASE WHEN contains(full_string, '}}') THEN regexp_extract(full_string, '^.*\}}.?(.*)$', 1) END AS suffix,
           CASE WHEN prefix IS NOT NULL THEN split_part(prefix, s, 4) END AS line_table
    FROM fed),
tested AS (
    SELECT *, CASE WHEN coalesce(replace(full_string, ' ', ''), '') = '' THEN 'blank'
                   WHEN payload IS NULL THEN 'no_payload'
                   WHEN NOT starts_with(prefix, folder_object) THEN 'wrong_object'
                   WHEN payload = '{{}}' THEN 'empty_payload'
                   WHEN NOT {strict_json_predicate("payload")} THEN 'bad_json'
                   WHEN left(suffix, 1) NOT IN ('N', 'Y') THEN 'bad_flag'
                   WHEN NOT ends_with(lower(suffix), 'unprocessed') THEN 'bad_status'
                   WHEN {_parse_timestamp_sql("split_part(prefix, s, 6)")} IS NULL THEN 'bad_time' END AS category
    FROM pieces ANTI JOIN first_pass USING (file_path, line_number)),
second_pass AS (
    SELECT file_path, line_number, file_name, feed, folder_object, split_part(prefix, s, 1) AS object_name,
           split_part(prefix, s, 2) AS object_id, split_part(prefix, s, 3) AS source,
           split_part(prefix, s, 4) AS table_name, split_part(prefix, s, 5) AS table_key,
           {_parse_timestamp_sql("split_part(prefix, s, 6)")} AS source_ts, payload AS payload_json,
           split_part(suffix, s, 1) AS deleted, split_part(suffix, s, 2) AS status, 2 AS load_pass
    FROM tested WHERE category IS NULL),
both_passes AS (FROM first_pass UNION ALL FROM second_pass),
{_RULES_CTE},
blocks AS (
    SELECT file_path, sum(max(line_number) - min(line_number) + 1) OVER (ORDER BY file_path) - max(line_number) AS shift
    FROM fed GROUP BY 1),
loaded AS (
    SELECT b.* REPLACE ({_replaced("payload_json")} AS payload_json),
           ((SELECT greatest(max(record_sequence_id), 0) FROM {prestage_table}) + shift + line_number)::BIGINT
               AS record_sequence_id
    FROM both_passes b JOIN blocks USING (file_path) LEFT JOIN rule_lists ON rule_object = folder_object),
unloaded AS (
    FROM pieces ANTI JOIN (FROM both_passes WHERE status = 'Deferred' OR lower(status) = 'unprocessed')
    USING (file_path, line_number))"""


INTAKE_CTES = "WITH " + build_intake_ctes()

LINE_SPLIT = f"""{INTAKE_CTES}
SELECT file_path, line_number, prefix AS string_prefix, payload AS payload_json, suffix AS string_suffix FROM pieces"""

PAYLOAD_REPAIR = f"{INTAKE_CTES} SELECT file_path, line_number, repaired AS payload_json, is_valid FROM checked"

FIRST_PASS_LOAD = f"{INTAKE_CTES} SELECT {_RECORD_COLUMNS} FROM first_pass"

SECOND_PASS_LOAD = f"{INTAKE_CTES} SELECT {_RECORD_COLUMNS} FROM second_pass"

TWO_PASS_INTAKE = (
    f"{INTAKE_CTES} SELECT {_RECORD_COLUMNS}, record_sequence_id, load_pass FROM loaded"
)

STRING_INTAKE = f"""{INTAKE_CTES}
SELECT file_path, line_number, file_name, split_part(prefix, s, 1) AS object_name,
       split_part(prefix, s, 2) AS object_id,
       split_part(prefix, s, 3) AS source, split_part(prefix, s, 4) AS table_name,
       split_part(prefix, s, 5) AS table_key,
       split_part(prefix, s, 6) AS source_ts_text, payload AS payload_text, split_part(suffix, s, 1) AS deleted,
       split_part(suffix, s, 2) AS status
FROM pieces WHERE {WELL_FORMED} AND payload <> '{{}}' AND starts_with(suffix, 'N')"""

MALFORMED_LINES = f"""{INTAKE_CTES}
SELECT file_path, line_number, file_name, full_string
FROM pieces WHERE payload IS NULL OR NOT ends_with(lower(suffix), 'unprocessed')"""

PAYLOAD_TEXT_REPLACE = f"""WITH {_RULES_CTE},
replaced AS (
    SELECT *, {_replaced("payload_json")} AS result FROM prestage_records
           LEFT JOIN rule_lists ON rule_object = object_name)
SELECT record_sequence_id, result AS payload_json, result IS DISTINCT FROM replaced.payload_json AS changed
       FROM replaced"""

VALIDATE_ONLY = f"""{INTAKE_CTES}
SELECT file_path, line_number, category, full_string AS rejected_record FROM tested WHERE category IS NOT NULL
UNION ALL
SELECT file_path, line_number, 'unknown_folder', full_string FROM landing_lines ANTI JOIN fed USING (file_path)"""

FILE_TABLE_LOG = f"""{INTAKE_CTES}
SELECT file_path, line_table AS table_name, p.folder_object AS object_name, p.file_name, count(*) AS lines,
       nullif(count(load_pass), 0) AS loaded
FROM pieces p LEFT JOIN both_passes USING (file_path, line_number) GROUP BY 1, 2, 3, 4"""

UNLOADED_LINE_LEDGER = f"""{INTAKE_CTES},
readable AS (SELECT *, CASE WHEN split_part(prefix, s, 1) = folder_object THEN prefix ELSE '' END AS own FROM unloaded)
SELECT file_path, line_number, folder_object AS object_name, '900001' AS txn_id, split_part(own, s, 3) AS source,
       split_part(own, s, 4) AS table_name, split_part(own, s, 5) AS table_key, full_string
FROM readable"""

LINE_RECONCILIATION = f"""{INTAKE_CTES}
SELECT o.object_name, count(DISTINCT p.file_path) AS files, count(p.line_number) AS lines,
       count(*) FILTER ({WELL_FORMED}) AS well_formed, count(*) FILTER (load_pass = 1) AS first_pass,
       lines - first_pass AS pass_gap, count(*) FILTER (load_pass = 2) AS second_pass,
       pass_gap - second_pass AS unloaded
FROM object_params o LEFT JOIN pieces p ON feed = o.object_name
LEFT JOIN (SELECT file_path, line_number, load_pass FROM both_passes) USING (file_path, line_number)
GROUP BY 1"""

MANIFEST_LOAD = f"""
SELECT file_path, line_number, CASE WHEN length(f[3]) = 14 THEN {_parse_timestamp_sql("f[3]")} END AS packed_at,
       nullif(f[1], '') AS archive_name, nullif(f[2], '') AS member_name
FROM (SELECT *, string_split(full_string, '|') AS f FROM manifest_lines WHERE full_string <> '')"""

MANIFEST_RECONCILE = f"""
WITH names AS (
    SELECT member_name AS name, 'listed' AS place FROM ({MANIFEST_LOAD}) WHERE member_name IS NOT NULL
    UNION ALL SELECT file_path, 'landed' FROM landing_lines
    UNION ALL SELECT file_name, 'loaded' FROM prestage_records)
SELECT upper(replace(string_split(name, '/')[-1], 'Current', '')) AS file_name,
       count(*) FILTER (place = 'listed') AS times_listed, count(*) FILTER (place = 'landed') AS landed_lines,
       count(*) FILTER (place = 'loaded') AS loaded_records,
       CASE WHEN times_listed = 0 THEN 'unlisted' WHEN landed_lines = 0 AND loaded_records = 0 THEN 'missing'
            ELSE 'ok' END AS finding
FROM names GROUP BY 1"""
