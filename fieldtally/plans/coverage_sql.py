"""DuckDB SQL equivalents of the coverage queries, using the default settings."""

from fieldtally.plans.extracts_sql import ASSIGNMENTS_AS_OF, SUBMITTED_VISITS


def ratio_sql(numerator: str, denominator: str, scale: int = 1) -> str:
    """Build SQL for a scaled ratio rounded half-even to two decimals; null on division by zero."""
    return f"round_even(({numerator})::DOUBLE / nullif({denominator}, 0) * {scale} * 100, 0) / 100"


VISIT_DAYS = f"""
SELECT employee_code, account_id, tier, count(DISTINCT work_date) AS days
FROM ({SUBMITTED_VISITS})
WHERE employee_code IS NOT NULL AND account_id IS NOT NULL AND tier IS NOT NULL
GROUP BY ALL
"""

ACCOUNTS_VISITED = f"""
SELECT employee_code, count(DISTINCT (account_id, tier)) FILTER (tier IS NOT NULL) AS account_tiers,
       count(DISTINCT account_id) AS accounts
FROM ({SUBMITTED_VISITS})
WHERE employee_code IS NOT NULL AND account_id IS NOT NULL
GROUP BY employee_code
"""

FREQUENCY_ATTAINMENT = f"""
SELECT employee_code,
       count(*) FILTER (tier = 1 AND days >= 1) AS tier1_met,
       count(*) FILTER (tier = 2 AND days >= 2) AS tier2_met,
       count(*) FILTER (tier = 2) AS tier2_seen,
       count(*) FILTER (tier = 3 AND days >= 3) AS tier3_met,
       count(*) FILTER (tier = 4 AND days >= 4) AS tier4_met
FROM ({VISIT_DAYS})
GROUP BY employee_code
"""

ASSIGNMENT_TIERS = f"""
SELECT employee_code,
       count(*) FILTER (tier = 1) AS tier1_assigned,
       count(*) FILTER (tier = 2) AS tier2_assigned,
       count(*) FILTER (tier = 3) AS tier3_assigned,
       count(*) FILTER (tier = 4) AS tier4_assigned,
       count(*) FILTER (tier BETWEEN 1 AND 4) AS assigned
FROM ({ASSIGNMENTS_AS_OF})
WHERE employee_code IS NOT NULL AND tier IS NOT NULL
GROUP BY employee_code
"""


def _capped_attainment_sql(achieved: str, assigned: str) -> str:
    capped = f"least(n.{achieved}, n.{assigned})"
    return f"{capped} AS {achieved}, coalesce({ratio_sql(capped, assigned, 100)}, 0) AS {achieved}_pct"


COVERAGE_SCORECARD = f"""
SELECT employee_code,
       tier1_assigned, {_capped_attainment_sql("tier1_met", "tier1_assigned")},
       tier2_assigned, {_capped_attainment_sql("tier2_met", "tier2_assigned")},
       {_capped_attainment_sql("tier2_seen", "tier2_assigned")},
       tier3_assigned, {_capped_attainment_sql("tier3_met", "tier3_assigned")},
       tier4_assigned, {_capped_attainment_sql("tier4_met", "tier4_assigned")},
       assigned, least(pairs, assigned) AS visited, greatest(assigned - pairs, 0) AS missed,
       coalesce({ratio_sql("least(pairs, assigned)", "assigned", 100)}, 0) AS coverage_pct
FROM (
    SELECT employee_code, coalesce(COLUMNS(* EXCLUDE employee_code), 0)
    FROM ({ASSIGNMENT_TIERS})
    FULL JOIN ({FREQUENCY_ATTAINMENT}) USING (employee_code)
    FULL JOIN (SELECT employee_code, count(*) AS pairs FROM ({VISIT_DAYS}) GROUP BY 1)
        USING (employee_code)
) n
"""

COVERAGE_BY_MONTH = """
WITH reached AS (
    SELECT company_code, employee_code, date_trunc('month', work_date)::DATE AS month_start,
           count(DISTINCT (account_id, tier)) AS pairs
    FROM visits
    WHERE status = 'Submitted' AND brand IS NOT NULL AND account_id IS NOT NULL AND tier IS NOT NULL
      AND work_date IS NOT NULL AND company_code IS NOT NULL AND employee_code IS NOT NULL
    GROUP BY ALL),
listed AS (
    SELECT company_code, employee_code, month_start, count(*) FILTER (tier BETWEEN 1 AND 4) AS size
    FROM assignments
    JOIN (SELECT DISTINCT month_start FROM reached)
      ON last_day(month_start) BETWEEN effective_on AND coalesce(deactivated_on, DATE '9999-12-31')
    WHERE customer_type = 'Doctor' AND tier IS NOT NULL AND company_code IS NOT NULL
      AND employee_code IS NOT NULL
    GROUP BY ALL),
scored AS (
    SELECT company_code, employee_code, month_start, coalesce(size, 0) AS assigned,
           least(coalesce(pairs, 0), coalesce(size, 0)) AS visited
    FROM reached FULL JOIN listed USING (company_code, employee_code, month_start))
SELECT s.*, coalesce(100 * s.visited / nullif(s.assigned, 0), 0) AS coverage_pct,
       s.visited - p.visited AS visited_change
FROM scored s
LEFT JOIN scored p ON p.company_code = s.company_code AND p.employee_code = s.employee_code
                  AND p.month_start = s.month_start - INTERVAL 1 MONTH
"""

MISSED_DOCTORS = f"""
WITH listed AS (
    SELECT employee_code, account_id, max(tier) AS due FROM ({ASSIGNMENTS_AS_OF})
    WHERE tier BETWEEN 1 AND 4 AND employee_code IS NOT NULL AND account_id IS NOT NULL
    GROUP BY ALL)
SELECT employee_code, account_id, due AS tier, count(DISTINCT work_date) AS days,
       due - count(DISTINCT work_date) AS shortfall
FROM listed LEFT JOIN ({SUBMITTED_VISITS}) USING (employee_code, account_id)
GROUP BY employee_code, account_id, due
HAVING shortfall > 0
"""
