"""Queries on days worked and calls made."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.functions.predicates import all_not_null
from fieldtally.operators import effort
from fieldtally.operators.extracts import activity_catalog
from fieldtally.operators.leave import leave_summary
from fieldtally.operators.relational import merge_metrics, unpivot_metrics
from fieldtally.operators.scorecards import with_total_days
from fieldtally.plans.month import Month
from fieldtally.settings import DEFAULTS, Settings
from fieldtally.sinks.datasets import write_period_csv
from fieldtally.workspace import materialize, resolve_output_folder


def call_totals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the actual and planned call totals each employee reported for the period."""
    totals = effort.effort_totals(Month.load(spark, data_dir, settings).reports)
    return totals.select("employee_code", "actual_calls", "planned_calls")


def calls_with_plan(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return call totals for the plan company, taking planned calls from the approved tour plan."""
    totals = Month.load(spark, data_dir, settings.for_plan_company()).effort()
    return totals.select("employee_code", "plan_rows", "planned_calls", "actual_calls")


def split_activities(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split the period's reports into one row per activity, each allocated a full or half day."""
    return effort.split_activities(Month.load(spark, data_dir, settings).reports)


def activity_days(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Aggregate days by catalogue activity for each employee who worked.

    Publishes wide format (one column per activity) and returns long format (one row per activity).
    """
    month = Month.load(spark, data_dir, settings)
    allocated_reports = effort.allocate_activity_days(month.reports).filter(
        "days1 + days2 > 0"
    )
    labels = {"employee_code": "Employee Code", **month.activities.labels}
    wide_df = materialize(
        effort.effort_totals(allocated_reports, activities=month.activities).select(
            *labels
        )
    )
    write_period_csv(
        wide_df,
        resolve_output_folder(spark, output_dir),
        "Activity Days",
        month.period,
        labels,
    )
    long_df = unpivot_metrics(
        wide_df, ["employee_code"], month.activities.labels, "activity", "days"
    )
    return long_df.withColumn("days", F.col("days").cast("double"))


def total_days(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the month's worked, leave and total days for each employee on the roster."""
    month = Month.load(spark, data_dir, settings)
    employees = (
        month.roster.filter(all_not_null("employee_code"))
        .select("employee_code")
        .distinct()
    )
    catalog = activity_catalog(month.tables["masters"], month.period)
    worked_days = effort.worked_days(month.reports, catalog)
    leave_totals = leave_summary(month.leave_days)
    metrics = with_total_days(
        merge_metrics(effort.BY_EMPLOYEE, worked_days, leave_totals)
    )
    return employees.join(metrics, "employee_code", "left").fillna(
        0, metrics.columns[1:]
    )
