"""DuckDB SQL for the visit-level queries, using the default settings."""

from fieldtally.plans.extracts_sql import ACTIVE_ROSTER, SUBMITTED_VISITS
from fieldtally.plans.manager_cards_sql import normalize_text_sql

SPECIALTY_MAP = """
SELECT DISTINCT ON (entry_name) entry_name AS specialty, standard_specialty
FROM masters
WHERE kind = 'specialty' AND entry_name IS NOT NULL
ORDER BY entry_id DESC
"""

MANAGER_VISITS = f"""
SELECT visit_id, employee_code, full_name, designation, territory,
       v.division, work_date, account_id,
       specialty, standard_specialty
FROM ({SUBMITTED_VISITS}) v
JOIN (SELECT DISTINCT ON (employee_code) * FROM ({ACTIVE_ROSTER})
      WHERE designation IN ('ABM', 'ZBM') AND territory IS NOT NULL ORDER BY roster_id DESC)
    USING (employee_code)
LEFT JOIN ({SPECIALTY_MAP}) USING (specialty)
"""

FOCUS_CALLS = f"""
SELECT division, employee_code, full_name, count(account_id) AS hcp_count
FROM ({MANAGER_VISITS})
WHERE full_name IS NOT NULL
  AND (division = '27' AND standard_specialty = 'ORTHOPAEDICIAN'
       OR division = '33' AND standard_specialty IN ('NEURO SURGEON', 'NEUROLOGIST', 'ENT'))
GROUP BY ALL
"""

UNMAPPED_SPECIALTIES = f"""
WITH known AS (SELECT * FROM ({SPECIALTY_MAP}) WHERE standard_specialty IS NOT NULL),
unmapped AS (
    SELECT specialty, count(DISTINCT visit_id) AS calls, count(DISTINCT account_id) AS accounts
    FROM visits ANTI JOIN known USING (specialty)
    WHERE specialty IS NOT NULL
    GROUP BY specialty)
SELECT *, (SELECT min(standard_specialty) FROM known k
           WHERE {normalize_text_sql("u.specialty")}
                 IN ({normalize_text_sql("k.specialty")}, {normalize_text_sql("standard_specialty")})) AS suggestion
FROM unmapped u
"""

OFF_LIST_VISITS = """
SELECT DISTINCT visit_id, employee_code, account_id, work_date,
       if(EXISTS (SELECT 1 FROM assignments a
                  WHERE a.employee_code = v.employee_code AND a.account_id = v.account_id),
          'not_in_force', 'never_assigned') AS reason
FROM visits v
WHERE status = 'Submitted' AND employee_code IS NOT NULL AND account_id IS NOT NULL
  AND work_date IS NOT NULL
  AND NOT EXISTS (
      SELECT 1 FROM assignments a
      WHERE a.employee_code = v.employee_code AND a.account_id = v.account_id
        AND work_date BETWEEN effective_on AND coalesce(deactivated_on, work_date))
"""

SHARED_DOCTORS = """
SELECT account_id, date_trunc('month', work_date)::DATE AS month_start,
       list_sort(list(DISTINCT division)) AS divisions, count(DISTINCT employee_code) AS employees,
       count(DISTINCT visit_id) AS calls, count(DISTINCT work_date) FILTER (clash) AS clash_days
FROM (
    SELECT *, count(DISTINCT division) OVER (PARTITION BY account_id, work_date) > 1 AS clash
    FROM visits
    WHERE status = 'Submitted' AND account_id IS NOT NULL AND division IS NOT NULL
      AND work_date IS NOT NULL)
GROUP BY account_id, month_start
HAVING count(DISTINCT division) > 1
"""

PLAN_ADHERENCE = """
WITH calls AS (
    SELECT employee_code, account_id, day, date_trunc('month', day)::DATE AS month_start,
           bool_or(is_plan) AS due, bool_or(NOT is_plan) AS made
    FROM (SELECT employee_code, account_id, plan_date AS day, true AS is_plan FROM tour_plan
          WHERE status = 'Approved' AND customer_type = 'Doctor'
          UNION ALL
          SELECT employee_code, account_id, work_date, false FROM visits
          WHERE status = 'Submitted' AND brand IS NOT NULL)
    WHERE employee_code IS NOT NULL AND account_id IS NOT NULL AND day IS NOT NULL
    GROUP BY ALL)
SELECT employee_code, month_start, count(*) FILTER (due) AS planned,
       count(*) FILTER (due AND made) AS kept, count(*) FILTER (NOT made AND seen) AS moved,
       count(*) FILTER (NOT seen) AS dropped, count(*) FILTER (NOT due) AS unplanned
FROM (SELECT *, bool_or(made) OVER (PARTITION BY employee_code, account_id, month_start) AS seen
      FROM calls)
GROUP BY employee_code, month_start
HAVING planned > 0
"""

VISIT_GAPS = """
SELECT division, tier, count(*) AS gaps, quantile_disc(gap, 0.5) AS median_gap,
       quantile_disc(gap, 0.9) AS p90_gap, max(gap) AS max_gap
FROM (
    SELECT division, tier, (work_date - lag(work_date) OVER (
        PARTITION BY division, tier, employee_code, account_id ORDER BY work_date))::INT AS gap
    FROM visits
    WHERE status = 'Submitted' AND tier BETWEEN 1 AND 4 AND brand IS NOT NULL
      AND division IS NOT NULL AND employee_code IS NOT NULL AND account_id IS NOT NULL)
WHERE gap > 0
GROUP BY division, tier
"""

# Exact distinct counts used to validate the doctor reach estimates.
EXACT_DOCTOR_REACH = """
SELECT ['brand_month', 'brand', 'division'][1 + grouping(brand) + grouping(month_start)] AS scope,
       division, brand, month_start, count(*) AS visit_rows, count(DISTINCT account_id) AS doctors
FROM (SELECT *, date_trunc('month', work_date)::DATE AS month_start FROM visits)
WHERE status = 'Submitted' AND division IS NOT NULL AND brand IS NOT NULL AND account_id IS NOT NULL
  AND work_date IS NOT NULL
GROUP BY division, ROLLUP (brand, month_start)
"""
