"""DuckDB SQL equivalents of the extract queries, using the default settings."""

IN_MONTH = "BETWEEN DATE '2025-11-01' AND DATE '2025-11-30'"
MONTH_END = "DATE '2025-11-30'"

DAILY_WORK_EXTRACT = f"""
SELECT report_id, division, full_name, territory, employee_code, work_date, filed_date,
       activity_selection, plan_day, day_duration, activity1, activity2,
       coalesce(doctors_planned, 0) AS doctors_planned, doctor_calls, status
FROM daily_work
WHERE company_code = '1757' AND work_date {IN_MONTH}
"""

HOLIDAY_EXTRACT = """
SELECT entry_id, entry_name, entry_type, company_code, holiday_date, division, state_name,
       holiday_year, employee_code
FROM masters
WHERE kind = 'holiday' AND company_code = '1757' AND holiday_year = 2025
"""

ACTIVE_ROSTER = f"""
SELECT roster_id, territory, full_name, employee_code, headquarter, designation, job_title,
       division_name, division, expense_designation, joined_on, active,
       strftime(last_submitted_on, '%d %B %Y') AS last_submitted
FROM roster
WHERE company_code = '1757' AND designation IN ('TBM', 'ABM', 'ZBM') AND active
  AND joined_on <= {MONTH_END}
"""

SUBMITTED_VISITS = f"""
SELECT visit_id, division, employee_code, work_date, status, filed_date, account_id, tier,
       specialty, brand, call_days
FROM visits
WHERE company_code = '1757' AND work_date {IN_MONTH} AND status = 'Submitted' AND brand IS NOT NULL
"""

TERRITORY_STATES = """
SELECT DISTINCT employee_code, state.state_name
FROM (SELECT employee_code, unnest(states) AS state FROM roster WHERE company_code = '1757')
WHERE employee_code IS NOT NULL
"""

LEAVE_EXTRACT = f"""
SELECT request_id, employee_code, division, division_name, full_name, active, joined_on,
       company_code, balance_year, applied_on, leave_type, from_date, to_date, status,
       try_cast(trunc(stated_days) AS BIGINT) AS stated_days, state_name
FROM leave_requests LEFT JOIN ({TERRITORY_STATES}) USING (employee_code)
WHERE company_code = '1757' AND active AND 2025 IN (year(from_date), year(to_date))
"""

APPROVED_PLAN = f"""
SELECT plan_id, employee_code, plan_date, planned_calls
FROM tour_plan
WHERE company_code = '1758' AND plan_date {IN_MONTH} AND status = 'Approved'
  AND designation IN ('TBM', 'ABM', 'ZBM') AND customer_type = 'Doctor'
"""

APPROVED_PLAN_DAYS = f"""
SELECT * FROM ({APPROVED_PLAN})
QUALIFY plan_id = max(plan_id) OVER (PARTITION BY employee_code, plan_date)
"""

ASSIGNMENTS_AS_OF = f"""
SELECT assignment_id, assignment_name, territory, employee_code, division, company_code, account_id,
       brand, effective_on, deactivated_on, tier, status, today_status, specialty
FROM assignments
WHERE company_code = '1757' AND customer_type = 'Doctor' AND effective_on <= {MONTH_END}
  AND (deactivated_on IS NULL OR deactivated_on >= {MONTH_END})
"""

ACTIVE_TERRITORIES = """
SELECT roster_id, division, territory, parent_territory, employee_code, full_name, state.state_name
FROM (SELECT *, unnest(states) AS state FROM roster)
WHERE active AND division_name IS DISTINCT FROM 'Overseas'
"""
