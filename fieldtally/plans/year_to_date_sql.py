"""The year-to-date sheet under the default settings, in DuckDB SQL."""

from fieldtally.plans.consolidation_sql import build_summary_sql
from fieldtally.plans.coverage_sql import ratio_sql
from fieldtally.plans.manager_cards_sql import normalize_text_sql
from fieldtally.plans.organization_sql import RESOLVE_PARENTS

YEAR_TO_DATE_SHEET = f"""
WITH reports AS (
    SELECT *, date_trunc('month', work_date)::DATE AS month_start FROM daily_work
    WHERE company_code = '1757' AND work_date BETWEEN DATE '2025-01-01' AND DATE '2025-11-30'),
months AS (SELECT DISTINCT month_start FROM reports),
effort AS (
    SELECT employee_code, month_start, sum(doctor_calls)::BIGINT AS calls,
           sum(if(activity1 = 'Field Work', if(activity2 IS NULL, 1, 0.5), 0)
               + if(activity2 = 'Field Work' AND (activity1 IS NOT NULL OR day_duration = 0.5),
                    0.5, 0)
           )::DOUBLE AS days
    FROM reports WHERE status IS DISTINCT FROM 'Saved' GROUP BY ALL),
lists AS (
    SELECT employee_code, month_start, count(*) FILTER (tier = 2) AS tier2,
           count(*) FILTER (tier BETWEEN 1 AND 4) AS assigned
    FROM assignments JOIN months
      ON last_day(month_start) BETWEEN effective_on AND coalesce(deactivated_on, DATE '9999-12-31')
    WHERE company_code = '1757' AND customer_type = 'Doctor' GROUP BY ALL),
reached AS (
    SELECT employee_code, month_start, count(*) AS visited,
           count(*) FILTER (tier = 2 AND dates >= 2) AS met
    FROM (SELECT employee_code, date_trunc('month', work_date)::DATE AS month_start,
                 account_id, tier,
                 count(DISTINCT work_date) AS dates
          FROM visits
          WHERE company_code = '1757' AND status = 'Submitted' AND brand IS NOT NULL
            AND account_id IS NOT NULL AND tier IS NOT NULL
          GROUP BY ALL)
    GROUP BY ALL)
SELECT month_start, roster_id, employee_code, division,
       (SELECT parent_name FROM ({RESOLVE_PARENTS}) WHERE node_code = territory) AS abm_name,
       coalesce(days, 0) AS call_days, coalesce(calls, 0) AS actual_calls,
       coalesce({ratio_sql("calls", "days")}, 0) AS call_average,
       coalesce({ratio_sql("least(coalesce(met, 0), tier2)", "tier2", 100)}, 0) AS tier2_met_pct,
       coalesce({ratio_sql("least(coalesce(visited, 0), assigned)", "assigned", 100)}, 0)
           AS coverage_pct
FROM roster JOIN months ON joined_on <= last_day(month_start)
LEFT JOIN effort USING (employee_code, month_start)
LEFT JOIN lists USING (employee_code, month_start)
LEFT JOIN reached USING (employee_code, month_start)
WHERE company_code = '1757' AND designation = 'TBM' AND active
"""

CONSOLIDATE_YEAR_TO_DATE = build_summary_sql(f"""
SELECT abm_name, call_days, actual_calls::DOUBLE AS actual_dr_calls,
       call_average AS doctor_call_avg,
       tier2_met_pct AS tier2_freq_pct, coverage_pct AS total_cov_pct
FROM ({YEAR_TO_DATE_SHEET})
WHERE {normalize_text_sql("abm_name")} <> ''
""")
