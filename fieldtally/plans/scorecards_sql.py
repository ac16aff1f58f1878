"""DuckDB SQL for the scorecards and their reports, using the default settings."""

from fieldtally.plans.coverage_sql import COVERAGE_SCORECARD, ratio_sql
from fieldtally.plans.effort_sql import (
    ACTIVITY_NAMES,
    CALL_TOTALS,
    SPLIT_ACTIVITIES,
    TOTAL_DAYS,
)
from fieldtally.plans.extracts_sql import ACTIVE_ROSTER
from fieldtally.plans.leave_sql import LEAVE_DAYS, LEAVE_DAYS_COMPAT, LEAVE_SUMMARY

_IDENTITY_COLUMNS = """
roster_id, employee_code, division, full_name, headquarter, designation, joined_on, territory,
last_submitted
"""

_EFFORT = f"""
SELECT employee_code, call_days, planned_calls, actual_calls,
       {ratio_sql("actual_calls", "call_days")} AS call_average
FROM ({CALL_TOTALS})
LEFT JOIN (
    SELECT employee_code, sum(days) AS call_days FROM ({SPLIT_ACTIVITIES})
    WHERE activity = 'Field Work' GROUP BY employee_code
) USING (employee_code)
"""

_DAYS = f"SELECT * EXCLUDE worked_days FROM ({TOTAL_DAYS})"

REP_SCORECARD = f"""
SELECT {_IDENTITY_COLUMNS}, 'Active' AS status, coalesce(COLUMNS(* EXCLUDE ({_IDENTITY_COLUMNS})), 0)
FROM (SELECT {_IDENTITY_COLUMNS} FROM ({ACTIVE_ROSTER}) WHERE designation = 'TBM')
LEFT JOIN ({_EFFORT}) USING (employee_code)
LEFT JOIN ({COVERAGE_SCORECARD}) USING (employee_code)
LEFT JOIN ({_DAYS}) USING (employee_code)
"""

REP_SCORECARD_COMPAT = REP_SCORECARD.replace(LEAVE_DAYS, LEAVE_DAYS_COMPAT)

MANAGER_SCORECARD = f"""
SELECT {_IDENTITY_COLUMNS}, 'Active' AS status, coalesce(COLUMNS(* EXCLUDE ({_IDENTITY_COLUMNS})), 0)
FROM (SELECT {_IDENTITY_COLUMNS} FROM ({ACTIVE_ROSTER}) WHERE designation IN ('ABM', 'ZBM'))
LEFT JOIN ({_EFFORT}) USING (employee_code)
LEFT JOIN ({_DAYS}) USING (employee_code)
"""

ALL_SCORECARDS = f"({REP_SCORECARD}) UNION ALL BY NAME ({MANAGER_SCORECARD})"

DIVISION_REPORTS = f"""
WITH lines AS ({ALL_SCORECARDS}),
reports AS (
    SELECT 'all' AS scope, NULL::VARCHAR AS division
    UNION
    SELECT 'division', division FROM lines WHERE designation = 'TBM' AND division IS NOT NULL),
sheets AS (SELECT *, unnest(['TBM', 'ABM', 'ZBM']) AS role FROM reports)
SELECT scope, s.division, 'final_KPI_' || role AS sheet, count(roster_id) AS row_count,
       coalesce(sum(actual_calls), 0)::BIGINT AS actual_calls,
       coalesce(sum(call_days), 0) AS call_days
FROM sheets s
LEFT JOIN lines l ON l.designation = role AND (scope = 'all' OR l.division = s.division)
GROUP BY scope, s.division, role
"""

SCORECARD_LAYOUT = f"""
WITH layouts AS (
    SELECT designation,
        ['Employee Code', 'Division', 'Full Name', 'Territory Headquarter', 'Designation', 'DOJ',
         'Territory', 'Last Submitted DCR Date', 'Status', 'Call Days', 'Plan DR Calls',
         'Actual DR Calls', 'Doctor Call Avg']
        || if(designation = 'TBM',
              flatten([[n || 'PC DR Total', n || 'PC Freq Met', n || 'PC Freq Cov %']
                       || if(n = 2, ['2PC Cov', '2PC Cov %'], []) FOR n IN [1, 2, 3, 4]])
              || ['Total DR Total', 'Total DR Visited', 'Total DR Missed', 'Total DR Cov %'],
              [])
        || ['Leaves']
        || ({ACTIVITY_NAMES})
        || (SELECT coalesce(list_sort(list(DISTINCT leave_type)), []) FROM ({LEAVE_SUMMARY}))
        || ['Total Days'] AS labels
    FROM (SELECT unnest(['TBM', 'ABM', 'ZBM']) AS designation))
SELECT designation, generate_subscripts(labels, 1)::INT AS position, unnest(labels) AS label
FROM layouts
"""
