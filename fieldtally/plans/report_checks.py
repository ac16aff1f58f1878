"""Completeness and consistency checks for the daily reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldtally.functions.predicates import all_not_null
from fieldtally.operators import report_checks
from fieldtally.operators.extracts import filter_submitted, exclude_drafts
from fieldtally.operators.leave import granted_leave, with_holidays, with_state
from fieldtally.operators.relational import keep_latest_by_key
from fieldtally.plans.month import Month
from fieldtally.settings import DEFAULTS, Settings
from fieldtally.sources.tables import Tables, read_table


def missing_reports(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the working days for which each employee's report is missing.

    Days with a report or granted leave are excluded, regardless of company or type.
    """
    month = Month.load(spark, data_dir, settings)
    roster = month.roster.select("roster_id", "employee_code", "division", "joined_on")
    employees = keep_latest_by_key(
        roster.filter(all_not_null("employee_code")), ["employee_code"], "roster_id"
    )
    return report_checks.missing_reports(
        with_holidays(with_state(employees, month.home_states), month.calendar),
        exclude_drafts(month.tables["daily_work"]),
        granted_leave(month.tables["leave_requests"], settings.granted_leave_statuses),
        settings.period,
        settings.weekly_off,
    )


def filing_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize submission delays per division, to show how soon a month can be closed."""
    return report_checks.filing_delays(
        filter_submitted(read_table(spark, data_dir, "daily_work"))
    )


def call_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reports whose call count, which scorecards use, differs from the recorded visits."""
    tables = Tables(spark, data_dir)
    return report_checks.call_reconciliation(tables["daily_work"], tables["visits"])


def leave_conflicts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return reports that overlap granted leave. These days count as both work and leave."""
    tables = Tables(spark, data_dir)
    return report_checks.leave_conflicts(
        exclude_drafts(tables["daily_work"]),
        granted_leave(tables["leave_requests"], settings.granted_leave_statuses),
    )
