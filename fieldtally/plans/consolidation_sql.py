"""DuckDB reference SQL for consolidating the stored manager sheet."""

from fieldtally.plans.manager_cards_sql import TYPED_SHEET, mean


def build_summary_sql(sheet_sql: str) -> str:
    """Build the per-manager summary SQL over a query with non-blank names and numeric metrics."""
    return f"""
    SELECT abm_name, row_number() OVER (ORDER BY abm_name) AS position,
           coalesce(sum(call_days), 0) AS call_days,
           coalesce(sum(actual_dr_calls), 0) AS actual_dr_calls,
           {mean("doctor_call_avg")}, {mean("tier2_freq_pct")}, {mean("total_cov_pct")}
    FROM ({sheet_sql})
    GROUP BY abm_name
    """


CONSOLIDATE_MANAGERS = build_summary_sql(TYPED_SHEET)

CONSOLIDATION_TOTALS = f"""
SELECT (SELECT count(*) FROM manager_sheet) AS sheet_rows,
       (SELECT count(*) FROM manager_sheet ANTI JOIN ({TYPED_SHEET}) USING (row_id)) AS blank_rows,
       count(*) AS managers,
       coalesce(sum(call_days), 0) AS call_days,
       coalesce(sum(actual_dr_calls), 0) AS actual_dr_calls,
       avg(doctor_call_avg) AS doctor_call_avg, avg(tier2_freq_pct) AS tier2_freq_pct,
       avg(total_cov_pct) AS total_cov_pct
FROM ({CONSOLIDATE_MANAGERS})
"""
