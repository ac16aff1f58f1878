"""DuckDB SQL for the daily report checks, using the default settings."""

from fieldtally.plans.extracts_sql import ACTIVE_ROSTER, TERRITORY_STATES
from fieldtally.plans.leave_sql import IS_GRANTED, IS_WORKING_DAY

MISSING_REPORTS = f"""
SELECT employee_code, day AS work_date, division
FROM (
    SELECT *, DATE '2025-11-01' + unnest(range(30))::INT AS day
    FROM (SELECT DISTINCT ON (employee_code) * FROM ({ACTIVE_ROSTER}) ORDER BY roster_id DESC)
    LEFT JOIN (SELECT employee_code, min(state_name) AS state_name FROM ({TERRITORY_STATES})
               GROUP BY employee_code) USING (employee_code)) d
WHERE employee_code IS NOT NULL AND day >= joined_on AND {IS_WORKING_DAY}
  AND NOT EXISTS (SELECT 1 FROM daily_work w WHERE w.employee_code = d.employee_code
                  AND w.work_date = d.day AND w.status IS DISTINCT FROM 'Saved')
  AND NOT EXISTS (SELECT 1 FROM leave_requests l WHERE l.employee_code = d.employee_code
                  AND d.day BETWEEN from_date AND to_date AND {IS_GRANTED})
"""

FILING_DELAYS = """
SELECT division, date_trunc('month', work_date)::DATE AS month_start, count(*) AS reports,
       count(*) - count(filed_date) AS undated,
       count(*) FILTER (filed_date > last_day(work_date)) AS after_month_end,
       avg(filed_date - work_date) AS mean_delay,
       quantile_disc(filed_date - work_date, 0.95)::INT AS p95_delay,
       max(filed_date - work_date)::INT AS max_delay
FROM daily_work
WHERE status = 'Submitted' AND division IS NOT NULL AND work_date IS NOT NULL
GROUP BY ALL
"""

CALL_RECONCILIATION = """
SELECT report_id, employee_code, work_date, doctor_calls AS stated_calls,
       coalesce(calls, 0) AS recorded_calls,
       CASE WHEN w.report_id IS NULL THEN 'no_report'
            WHEN doctor_calls IS NULL THEN 'not_stated'
            WHEN doctor_calls > coalesce(calls, 0) THEN 'overstated'
            ELSE 'understated' END AS issue
FROM daily_work w
FULL JOIN (SELECT report_id, count(DISTINCT visit_id) AS calls FROM visits GROUP BY report_id)
    USING (report_id)
WHERE doctor_calls IS DISTINCT FROM coalesce(calls, 0)
"""

LEAVE_CONFLICTS = f"""
SELECT report_id, employee_code, work_date, activity1, doctor_calls, count(*) AS requests,
       min(request_id) AS first_request_id
FROM daily_work w JOIN (SELECT * FROM leave_requests WHERE {IS_GRANTED}) USING (employee_code)
WHERE w.status IS DISTINCT FROM 'Saved' AND work_date BETWEEN from_date AND to_date
GROUP BY ALL
"""
