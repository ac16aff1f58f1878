"""DuckDB SQL for the expected output of the day report streams once all input is processed."""

from fieldtally.plans.report_store_sql import CURRENT_REPORTS

REPORT_UPSERTS = CURRENT_REPORTS

MONTHLY_CALL_TOTALS = """
SELECT employee_code, date_trunc('month', work_date)::DATE AS month_start, count(*) AS reports,
       sum(if(activity1 = 'Field Work', if(activity2 IS NULL, 1, 0.5), 0)
           + if(activity2 = 'Field Work' AND (activity1 IS NOT NULL OR day_duration = 0.5), 0.5, 0)
       )::DOUBLE AS call_days,
       coalesce(sum(doctors_planned), 0)::BIGINT AS planned_calls,
       coalesce(sum(doctor_calls), 0)::BIGINT AS actual_calls
FROM daily_work
WHERE employee_code IS NOT NULL AND work_date IS NOT NULL AND status IS DISTINCT FROM 'Saved'
GROUP BY ALL
"""
