"""Scorecards: the roster joined with each employee's metrics, and the published column layout."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.functions.numbers import coalesce_zero, ratio, sum_columns
from fieldtally.operators.breakdown import PivotColumns
from fieldtally.operators.coverage import COVERAGE_COLUMNS
from fieldtally.operators.effort import BY_EMPLOYEE
from fieldtally.operators.extracts import filter_by_role
from fieldtally.operators.joins import lookup_join
from fieldtally.settings import REP, TIERS

# Mappings from column name to published header.
_IDENTITY_LABELS = {
    "employee_code": "Employee Code",
    "division": "Division",
    "full_name": "Full Name",
    "headquarter": "Territory Headquarter",
    "designation": "Designation",
    "joined_on": "DOJ",
    "territory": "Territory",
    "last_submitted": "Last Submitted DCR Date",
    "status": "Status",
}
_EFFORT_LABELS = {
    "call_days": "Call Days",
    "planned_calls": "Plan DR Calls",
    "actual_calls": "Actual DR Calls",
    "call_average": "Doctor Call Avg",
}
_COVERAGE_LABELS = {
    **{f"tier{n}_assigned": f"{n}PC DR Total" for n in TIERS},
    **{f"tier{n}_met": f"{n}PC Freq Met" for n in TIERS},
    **{f"tier{n}_met_pct": f"{n}PC Freq Cov %" for n in TIERS},
    "tier2_seen": "2PC Cov",
    "tier2_seen_pct": "2PC Cov %",
    "assigned": "Total DR Total",
    "visited": "Total DR Visited",
    "missed": "Total DR Missed",
    "coverage_pct": "Total DR Cov %",
}


def role_spine(roster: DataFrame, roles: Sequence[str]) -> DataFrame:
    """Build the scorecard spine: one row per active roster territory for the given roles."""
    employees = filter_by_role(roster, *roles).withColumn("status", F.lit("Active"))
    return employees.select("roster_id", *_IDENTITY_LABELS)


def attach_metrics(
    spine: DataFrame, metrics: DataFrame, keys: Sequence[str] = BY_EMPLOYEE
) -> DataFrame:
    """Left join ``metrics`` onto ``spine``, filling missing metrics with 0."""
    metric_cols = [name for name in metrics.columns if name not in keys]
    return lookup_join(spine, metrics, keys).fillna(0, metric_cols)


def with_call_average(metrics: DataFrame) -> DataFrame:
    """Add the average calls per field day, or 0 for employees with no field days."""
    return metrics.withColumn(
        "call_average", coalesce_zero(ratio("actual_calls", "call_days"))
    )


def with_total_days(metrics: DataFrame) -> DataFrame:
    """Add the month's day totals: ``worked_days`` on catalogue activities, plus ``leaves``.

    ``accounted_days`` is that sum. ``total_days`` is the published metric. By a long-standing
    business rule, it is 0 for employees with no eligible leave request all year (null ``leaves``).
    """
    return metrics.withColumns(
        {
            "accounted_days": sum_columns("worked_days", "leaves"),
            "total_days": coalesce_zero(coalesce_zero("worked_days") + F.col("leaves")),
        }
    )


def scorecard_columns(role: str) -> list[str]:
    """Return the columns of a role's scorecard that do not depend on the data."""
    return ["roster_id", *_fixed_column_labels(role), "accounted_days", "total_days"]


def scorecard_labels(
    role: str, activities: PivotColumns, leave_types: PivotColumns
) -> dict[str, str]:
    """Map the published columns of a role's scorecard to their headers, in output order."""
    pivot_labels = activities.labels | leave_types.labels
    return _fixed_column_labels(role) | pivot_labels | {"total_days": "Total Days"}


def _fixed_column_labels(role: str) -> dict[str, str]:
    coverage_labels = (
        {name: _COVERAGE_LABELS[name] for name in COVERAGE_COLUMNS}
        if role == REP
        else {}
    )
    return _IDENTITY_LABELS | _EFFORT_LABELS | coverage_labels | {"leaves": "Leaves"}
