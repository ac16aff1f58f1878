"""Doctor coverage queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldtally.operators import coverage
from fieldtally.operators.extracts import filter_doctor_assignments, filter_scored_calls
from fieldtally.plans.month import Month
from fieldtally.settings import DEFAULTS, Settings
from fieldtally.sources.tables import Tables


def visit_days(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count distinct visit days per employee and doctor; calls on the same day count once."""
    return coverage.visit_days(Month.load(spark, data_dir, settings).visits)


def accounts_visited(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count distinct doctors and (doctor, tier) pairs visited per employee.

    Scorecards use the pair count.
    """
    return coverage.accounts_visited(Month.load(spark, data_dir, settings).visits)


def frequency_attainment(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count doctors visited at the required frequency per employee and tier, before capping."""
    return coverage.frequency_attainment(visit_days(spark, data_dir, settings)).drop(
        "visited"
    )


def assignment_tiers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count assigned doctors per employee and tier as of the period end."""
    return coverage.assignment_tiers(Month.load(spark, data_dir, settings).assignments)


def coverage_scorecard(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return scorecard coverage metrics for every employee with a doctor assignment or a visit."""
    return Month.load(spark, data_dir, settings).coverage


def coverage_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's coverage trend across all companies and months with visits."""
    tables = Tables(spark, data_dir)
    return coverage.coverage_by_month(
        filter_scored_calls(tables["visits"]),
        filter_doctor_assignments(tables["assignments"]),
    )


def missed_doctors(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each employee's doctors below the period's visit target, with the shortfall."""
    month = Month.load(spark, data_dir, settings)
    return coverage.missed_doctors(month.visits, month.assignments)
