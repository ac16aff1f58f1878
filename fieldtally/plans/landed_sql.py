"""DuckDB SQL equivalents of the landed file queries that do not require CSV decoding."""

SCAN_CRM_PAGES = """
WITH pages AS (
    SELECT file_id, try(json_extract(decode(payload), '$.records[*]')) AS records
    FROM landed_files WHERE kind = 'crm_page')
SELECT file_id, position, (r ->> 'report_id')::BIGINT AS report_id,
       (r ->> 'modified_at')::TIMESTAMPTZ AT TIME ZONE 'UTC' AS modified_at,
       (r ->> 'work_date')::DATE AS work_date, (r ->> 'filed_date')::DATE AS filed_date,
       r ->> 'status' AS status, (r ->> 'day_duration')::DOUBLE AS day_duration,
       (r ->> 'doctors_planned')::BIGINT AS doctors_planned,
       (r ->> 'doctor_calls')::BIGINT AS doctor_calls,
       r ->> '$.user.alias' AS user_alias, r ->> '$.user.name' AS user_name,
       r ->> '$.user.company' AS user_company, r ->> '$.user.division' AS user_division,
       r ->> '$.user.target.territory' AS user_target_territory,
       r ->> '$.activity1.name' AS activity1_name, r ->> '$.activity2.name' AS activity2_name
FROM (SELECT file_id, generate_subscripts(records, 1)::INT AS position, unnest(records) AS r
      FROM pages)
"""

WORKBOOK_SHEETS = r"""
SELECT folder, bool_or(file_name = 'ABM.csv') AS found,
       max(file_id) FILTER (file_name = 'ABM.csv') AS file_id,
       list_sort(list(DISTINCT regexp_replace(file_name, '\.csv$', ''))) AS sheets
FROM landed_files
WHERE kind = 'sheet_csv'
GROUP BY folder
"""
