"""DuckDB SQL equivalents of the effort queries (days and calls), using the default settings."""

from fieldtally.plans.extracts_sql import (
    ACTIVE_ROSTER,
    APPROVED_PLAN,
    DAILY_WORK_EXTRACT,
    IN_MONTH,
)
from fieldtally.plans.leave_sql import LEAVE_TOTALS

_REPORTS = f"""
SELECT * FROM ({DAILY_WORK_EXTRACT})
WHERE employee_code IS NOT NULL AND status IS DISTINCT FROM 'Saved'
"""

CALL_TOTALS = f"""
SELECT employee_code, coalesce(sum(doctor_calls), 0)::BIGINT AS actual_calls,
       sum(doctors_planned)::BIGINT AS planned_calls
FROM ({_REPORTS})
GROUP BY employee_code
"""

CALLS_WITH_PLAN = f"""
SELECT employee_code, coalesce(listed, 0) AS plan_rows,
       coalesce(listed, t.planned_calls) AS planned_calls,
       coalesce(t.actual_calls, 0) AS actual_calls
FROM ({CALL_TOTALS.replace("'1757'", "'1758'")}) t
FULL JOIN (
    SELECT employee_code, count(*) AS listed FROM ({APPROVED_PLAN})
    WHERE employee_code IS NOT NULL GROUP BY employee_code
) USING (employee_code)
"""

SPLIT_ACTIVITIES = f"""
SELECT report_id, 1 AS slot, employee_code, work_date, activity1 AS activity,
       if(activity2 IS NULL, 1, 0.5)::DOUBLE AS days
FROM ({_REPORTS}) WHERE activity1 IS NOT NULL
UNION ALL
SELECT report_id, 2, employee_code, work_date, activity2, 0.5
FROM ({_REPORTS}) WHERE activity2 IS NOT NULL AND (activity1 IS NOT NULL OR day_duration = 0.5)
"""

ACTIVITY_NAMES = f"""
SELECT coalesce(list_sort(list(DISTINCT entry_name)), []) FROM masters
WHERE kind = 'activity' AND entry_name IS NOT NULL
  AND (active = 'True' OR active = 'False' AND expires_on {IN_MONTH})
"""

ACTIVITY_DAYS = f"""
SELECT employee_code, listed AS activity, sum(if(spread.activity = listed, days, 0)) AS days
FROM (SELECT *, unnest(({ACTIVITY_NAMES})) AS listed FROM ({SPLIT_ACTIVITIES})) spread
GROUP BY employee_code, listed
"""

TOTAL_DAYS = f"""
SELECT employee_code, coalesce(worked, 0) AS worked_days, coalesce(l.leaves, 0) AS leaves,
       coalesce(worked, 0) + coalesce(l.leaves, 0) AS accounted_days,
       coalesce(coalesce(worked, 0) + l.leaves, 0) AS total_days
FROM (SELECT DISTINCT employee_code FROM ({ACTIVE_ROSTER}) WHERE employee_code IS NOT NULL)
LEFT JOIN (SELECT employee_code, sum(days) AS worked FROM ({ACTIVITY_DAYS}) GROUP BY 1)
    USING (employee_code)
LEFT JOIN ({LEAVE_TOTALS}) l USING (employee_code)
"""
