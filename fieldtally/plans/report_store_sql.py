"""DuckDB SQL for the daily reports after all landed pages have been merged."""

from fieldtally.plans.landed_sql import SCAN_CRM_PAGES

CURRENT_REPORTS = f"""
SELECT * EXCLUDE position
FROM (
    SELECT report_id, company_code, division, territory, employee_code, full_name, work_date,
           filed_date, modified_at AT TIME ZONE 'UTC' AS modified_at, day_duration, activity1,
           activity2, doctors_planned, doctor_calls, status, NULL AS file_id, NULL AS position
    FROM daily_work
    UNION ALL
    SELECT report_id, user_company, user_division, user_target_territory, user_alias, user_name,
           work_date, filed_date, modified_at, day_duration, activity1_name, activity2_name,
           doctors_planned, doctor_calls, status, file_id, position
    FROM ({SCAN_CRM_PAGES})
    WHERE report_id IS NOT NULL AND modified_at IS NOT NULL)
QUALIFY row_number() OVER (
    PARTITION BY report_id ORDER BY modified_at DESC, file_id DESC NULLS LAST, position DESC) = 1
"""

UPSERT_DAILY_WORK = f"""
SELECT * EXCLUDE file_id,
       CASE WHEN file_id IS NULL THEN 'kept'
            WHEN report_id IN (SELECT report_id FROM daily_work) THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM ({CURRENT_REPORTS})
"""
