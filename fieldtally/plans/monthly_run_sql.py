"""DuckDB SQL for the monthly run results, using the default settings."""

from fieldtally.plans import extracts_sql, scorecards_sql
from fieldtally.plans.effort_sql import CALLS_WITH_PLAN
from fieldtally.plans.leadership_sql import LEADERSHIP_SUMMARY
from fieldtally.plans.leave_sql import LEAVE_DAYS
from fieldtally.plans.visits_sql import FOCUS_CALLS

DATASETS = {
    "daily_work_extract": extracts_sql.DAILY_WORK_EXTRACT,
    "holiday_extract": extracts_sql.HOLIDAY_EXTRACT,
    "active_roster": extracts_sql.ACTIVE_ROSTER,
    "submitted_visits": extracts_sql.SUBMITTED_VISITS,
    "leave_extract": extracts_sql.LEAVE_EXTRACT,
    "assignments_as_of": extracts_sql.ASSIGNMENTS_AS_OF,
    "leave_days": LEAVE_DAYS,
    "rep_scorecard": scorecards_sql.REP_SCORECARD,
    "manager_scorecard": scorecards_sql.MANAGER_SCORECARD,
    "focus_calls": FOCUS_CALLS,
    "leadership_summary": LEADERSHIP_SUMMARY,
}

MONTHLY_KPI_RUN = "UNION ALL".join(f"""
    SELECT '{name}' AS dataset, 'Nov 2025' AS period, count(*) AS row_count,
           count(DISTINCT employee_code) AS employees
    FROM ({query})
    """ for name, query in DATASETS.items())

PLAN_COMPANY_SCORECARD = f"""
SELECT roster_id, employee_code, division, designation, territory, call_days,
       coalesce(p.planned_calls, 0) AS planned_calls, s.actual_calls, call_average, coverage_pct,
       leaves, accounted_days, total_days
FROM ({scorecards_sql.ALL_SCORECARDS.replace("'1757'", "'1758'")}) s
LEFT JOIN ({CALLS_WITH_PLAN}) p USING (employee_code)
"""
