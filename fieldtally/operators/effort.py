"""Days worked and call counts aggregated from daily work reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.functions.numbers import coalesce_zero, total
from fieldtally.functions.predicates import all_not_null
from fieldtally.operators.breakdown import PivotColumns
from fieldtally.operators.extracts import exclude_drafts
from fieldtally.operators.joins import lookup_join
from fieldtally.operators.relational import merge_metrics
from fieldtally.settings import FIELD_WORK

BY_EMPLOYEE = ("employee_code",)


def filter_eligible_reports(daily_work: DataFrame) -> DataFrame:
    """Return non-draft reports with an employee code. Same-day reports are not deduplicated."""
    return exclude_drafts(daily_work).filter(all_not_null("employee_code"))


def allocate_activity_days(reports: DataFrame) -> DataFrame:
    """Add ``days1`` and ``days2``, the fraction of the day allocated to each activity.

    The first activity gets a full day if it is the only one; two activities get half a day each.
    A second activity without a first counts only if the report is recorded as a half day.
    """
    days1_sql = "CASE WHEN activity1 IS NULL THEN 0D WHEN activity2 IS NULL THEN 1D ELSE 0.5D END"
    days2_sql = "if(activity2 IS NOT NULL AND (activity1 IS NOT NULL OR day_duration = 0.5), 0.5D, 0D)"
    return reports.withColumns({"days1": F.expr(days1_sql), "days2": F.expr(days2_sql)})


def split_activities(reports: DataFrame) -> DataFrame:
    """Unpivot each report into one row per activity with allocated days."""
    stack_sql = (
        "stack(2, 1, activity1, days1, 2, activity2, days2) AS (slot, activity, days)"
    )
    unpivoted = allocate_activity_days(reports).selectExpr(
        "report_id", "employee_code", "work_date", stack_sql
    )
    return unpivoted.filter("days > 0").select(
        "report_id", "slot", "employee_code", "work_date", "activity", "days"
    )


def effort_totals(
    reports: DataFrame,
    keys: Sequence[str] = BY_EMPLOYEE,
    activities: PivotColumns | None = None,
) -> DataFrame:
    """Aggregate report count, call days, planned and actual calls, and activity days by key.

    Days and calls are computed in one pass without unpivoting, so calls on a day with two
    activities are not double-counted. Also supports streaming DataFrames.
    """
    allocated = allocate_activity_days(reports)
    agg_exprs = [
        F.count("*").alias("reports"),
        F.expr(_activity_days_sql("activity", f"'{FIELD_WORK}'")).alias("call_days"),
        total("doctors_planned").alias("planned_calls"),
        total("doctor_calls").alias("actual_calls"),
    ]
    if activities:
        activity_numbers = {
            f"number{slot}": activities.number_of(f"activity{slot}") for slot in (1, 2)
        }
        allocated = allocated.withColumns(activity_numbers)
        agg_exprs += activities.columns(_activity_days_sql("number", "{n}"))
    return allocated.groupBy(*keys).agg(*agg_exprs)


def worked_days(reports: DataFrame, catalog: DataFrame) -> DataFrame:
    """Sum ``worked_days`` per employee over the activities in a catalog of any size."""
    by_activity = split_activities(reports).groupBy("employee_code", "activity")
    activity_days = by_activity.agg(F.sum("days").alias("days"))
    matched = lookup_join(
        activity_days, catalog, ["activity"], "left_semi", costly=True
    )
    return matched.groupBy("employee_code").agg(F.sum("days").alias("worked_days"))


def planned_calls(plan: DataFrame) -> DataFrame:
    """Count the calls on each employee's tour plan as ``plan_rows``."""
    by_employee = plan.filter(all_not_null("employee_code")).groupBy("employee_code")
    return by_employee.agg(F.count("*").alias("plan_rows"))


def calls_with_plan(totals: DataFrame, plan_counts: DataFrame) -> DataFrame:
    """Set ``planned_calls`` from the tour plan, falling back to the reported value."""
    return merge_metrics(BY_EMPLOYEE, totals, plan_counts).withColumns(
        {
            "planned_calls": F.coalesce("plan_rows", "planned_calls"),
            "plan_rows": coalesce_zero("plan_rows"),
            "actual_calls": coalesce_zero("actual_calls"),
        }
    )


def _activity_days_sql(prefix: str, value_sql: str) -> str:
    """Build SQL summing activity days where ``<prefix>1`` or ``<prefix>2`` equals ``value_sql``."""
    return f"sum(if({prefix}1 = {value_sql}, days1, 0) + if({prefix}2 = {value_sql}, days2, 0))"
