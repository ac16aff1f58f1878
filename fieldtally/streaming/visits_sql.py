"""DuckDB reference queries for the final state of the visit feeds once all input is processed."""

from fieldtally.plans.visits_sql import SPECIALTY_MAP

_CALLS = """
SELECT * FROM visits WHERE status = 'Submitted' AND brand IS NOT NULL AND work_date IS NOT NULL
"""

DAILY_VISITS = f"""
SELECT division, work_date, coalesce(standard_specialty, 'UNMAPPED') AS specialty_group,
       count(DISTINCT visit_id) AS calls,
       count(DISTINCT visit_id) FILTER (filed_date > work_date) AS late_calls
FROM ({_CALLS}) LEFT JOIN ({SPECIALTY_MAP}) USING (specialty)
WHERE division IS NOT NULL
GROUP BY ALL
"""

MONTHLY_ATTAINMENT = f"""
SELECT employee_code, month_start, tier, count(*) AS seen, count(*) FILTER (days >= tier) AS met
FROM (
    SELECT employee_code, date_trunc('month', work_date)::DATE AS month_start, tier, account_id,
           count(DISTINCT work_date) AS days
    FROM ({_CALLS})
    WHERE tier BETWEEN 1 AND 4 AND employee_code IS NOT NULL AND account_id IS NOT NULL
    GROUP BY ALL)
GROUP BY ALL
"""

PLAN_MATCHES = f"""
SELECT plan_id, employee_code, account_id, plan_date, first_visit_id IS NOT NULL AS kept,
       first_visit_id
FROM tour_plan
LEFT JOIN (SELECT employee_code, account_id, work_date AS plan_date, min(visit_id) AS first_visit_id
           FROM ({_CALLS}) GROUP BY ALL) USING (employee_code, account_id, plan_date)
WHERE status = 'Approved' AND customer_type = 'Doctor' AND employee_code IS NOT NULL
  AND account_id IS NOT NULL AND plan_date IS NOT NULL
"""
