"""Holiday and leave queries."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from fieldtally.operators import leave
from fieldtally.operators.breakdown import PivotColumns
from fieldtally.operators.effort import BY_EMPLOYEE
from fieldtally.operators.relational import merge_metrics, unpivot_metrics
from fieldtally.plans.month import Month
from fieldtally.settings import DEFAULTS, Settings
from fieldtally.sinks.datasets import CsvDataset, write_period_csv
from fieldtally.workspace import materialize, resolve_output_folder

DETAIL_LABELS = {
    "employee_code": "Employee Code",
    "division": "Division",
    "state_name": "State",
    "leave_type": "Leave Type",
    "from_date": "From Date",
    "to_date": "To Date",
    "days": "Total No. of Days",
}


def publish_leave_detail(month: Month, output_dir: str) -> CsvDataset:
    """Write each eligible request with its day count, both in total and pivoted by leave type."""
    leave_types = PivotColumns.of(month.eligible_leave, "leave_type")
    raw_labels = {name: name for name in month.leave_days.columns}
    labels = (
        DETAIL_LABELS if month.settings.business_labels else raw_labels
    ) | leave_types.labels
    detail_df = leave.leave_detail(month.leave_days, leave_types)
    return write_period_csv(
        detail_df, output_dir, "KPI Leave Details", month.period, labels
    )


def holiday_calendar(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the year's holidays by division and state, as used to count leave days."""
    return Month.load(spark, data_dir, settings).calendar


def leave_days(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish and return each eligible request's working-day count within the period."""
    month = Month.load(spark, data_dir, settings)
    month.leave_days = materialize(month.leave_days)
    publish_leave_detail(month, resolve_output_folder(spark, output_dir))
    return month.leave_days


def leave_days_compat(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return leave days per request and state under the legacy rules."""
    legacy_df = Month.load(
        spark, data_dir, replace(settings, legacy_leave=True)
    ).leave_days
    return legacy_df.select(
        "request_id", "state_name", "employee_code", "leave_type", "days"
    )


def leave_rule_differences(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find employees whose current and legacy leave totals differ, to explain scorecard changes."""
    current, legacy = (
        leave.leave_summary(
            Month.load(
                spark, data_dir, replace(settings, legacy_leave=use_legacy)
            ).leave_days
        )
        for use_legacy in (False, True)
    )
    merged_df = merge_metrics(
        BY_EMPLOYEE, current, legacy.withColumnRenamed("leaves", "legacy_leaves")
    )
    return merged_df.filter("leaves != legacy_leaves")


def leave_summary(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Summarize each employee's leave days for the period, by type and in total.

    The published CSV has one column per leave type; the returned DataFrame has one row per type.
    """
    month = Month.load(spark, data_dir, settings)
    leave_types = month.leave_types
    wide_df = materialize(leave.leave_summary(month.leave_days, leave_types))
    labels = {
        "employee_code": "Employee Code",
        **leave_types.labels,
        "leaves": "Leaves",
    }
    write_period_csv(
        wide_df,
        resolve_output_folder(spark, output_dir),
        "Leave Summary",
        month.period,
        labels,
    )
    long_df = unpivot_metrics(
        wide_df, ["employee_code", "leaves"], leave_types.labels, "leave_type", "days"
    )
    return long_df.selectExpr(
        "employee_code", "leave_type", "bigint(days) AS days", "leaves"
    )


def leave_by_month(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the year's leave by month. Requests overlap if ``days`` exceeds ``distinct_days``."""
    month = Month.load(spark, data_dir, settings)
    requests_df = leave.with_state(month.eligible_leave, month.home_states)
    return leave.leave_by_month(
        requests_df, month.calendar, month.period.year, settings.weekly_off
    )
