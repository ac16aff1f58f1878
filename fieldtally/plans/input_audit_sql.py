"""DuckDB SQL equivalent of the monthly input audit, built on the extract queries it explains."""

from fieldtally.plans.extracts_sql import (
    ACTIVE_ROSTER,
    ASSIGNMENTS_AS_OF,
    IN_MONTH,
    MONTH_END,
    SUBMITTED_VISITS,
)
from fieldtally.plans.leave_sql import LEAVE_DAYS


def _reasons(
    source: str, key: str, in_period: str, eligible: str, complete: str, role: str
) -> str:
    return f"""
SELECT '{source}' AS source, {key} AS record_id, division, employee_code,
       CASE WHEN company_code IS DISTINCT FROM '1757' THEN 'other_company'
            WHEN ({in_period}) IS NOT TRUE THEN 'outside_period'
            WHEN {key} NOT IN (SELECT {key} FROM ({eligible})) THEN 'not_eligible'
            WHEN employee_code IS NULL OR ({complete}) IS NOT TRUE THEN 'incomplete'
            WHEN employee_code IN (SELECT employee_code FROM ({ACTIVE_ROSTER}) WHERE {role})
            THEN 'counted' ELSE 'no_scorecard' END AS reason
FROM {source}
"""


RECORD_REASONS = "UNION ALL".join(
    [
        _reasons(
            "daily_work",
            "report_id",
            in_period=f"work_date {IN_MONTH}",
            eligible="FROM daily_work WHERE status IS DISTINCT FROM 'Saved'",
            complete="true",
            role="true",
        ),
        _reasons(
            "visits",
            "visit_id",
            in_period=f"work_date {IN_MONTH}",
            eligible=SUBMITTED_VISITS,
            complete="account_id IS NOT NULL AND tier IS NOT NULL",
            role="designation = 'TBM'",
        ),
        _reasons(
            "assignments",
            "assignment_id",
            in_period=f"{MONTH_END} BETWEEN effective_on AND coalesce(deactivated_on, {MONTH_END})",
            eligible=ASSIGNMENTS_AS_OF,
            complete="tier BETWEEN 1 AND 4",
            role="designation = 'TBM'",
        ),
        _reasons(
            "leave_requests",
            "request_id",
            in_period="2025 IN (year(from_date), year(to_date))",
            eligible=LEAVE_DAYS,
            complete="leave_type IS NOT NULL",
            role="true",
        ),
    ]
)

SCORECARD_INPUT_AUDIT = f"""
SELECT source, division, reason, count(*) AS row_count, count(DISTINCT employee_code) AS employees
FROM ({RECORD_REASONS})
GROUP BY ALL
"""
