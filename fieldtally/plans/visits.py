"""Visit-level queries: manager calls, doctor reach, and adherence to plans and assignments."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.operators import specialties, visit_patterns
from fieldtally.operators.extracts import (
    filter_approved_doctor_calls,
    filter_scored_calls,
    filter_submitted,
)
from fieldtally.plans.month import Month
from fieldtally.settings import DEFAULTS, Settings
from fieldtally.sinks.datasets import CsvDataset, write_period_csv
from fieldtally.sources.tables import Tables, read_table
from fieldtally.workspace import materialize, resolve_output_folder, run_concurrently

FOCUS_LABELS = {
    "employee_code": "Employee Code",
    "full_name": "Full Name",
    "hcp_count": "HCP Count",
}


def count_focus_calls(month: Month) -> DataFrame:
    """Count the month's focus calls per division and manager, materialized for later writes."""
    counts = specialties.focus_calls(
        month.visits,
        specialties.field_managers(month.roster),
        specialties.specialty_map(month.tables["masters"]),
        month.settings.focus_specialties,
    )
    return materialize(counts)


def publish_focus_calls(
    month: Month, counts: DataFrame, output_dir: str
) -> list[CsvDataset]:
    """Write the counts for each division that has focus specialties, even if it has no calls."""

    def publish_division(division: str) -> CsvDataset:
        division_counts = counts.filter(F.col("division") == division)
        title = f"ABM_ZBM_focused_calls {division}"
        return write_period_csv(
            division_counts, output_dir, title, month.period, FOCUS_LABELS
        )

    divisions = sorted({division for division, _ in month.settings.focus_specialties})
    return run_concurrently(
        counts.sparkSession, *(partial(publish_division, code) for code in divisions)
    )


def focus_calls(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish and return each manager's call count for their division's focus specialties."""
    month = Month.load(spark, data_dir, settings)
    counts = count_focus_calls(month)
    publish_focus_calls(month, counts, resolve_output_folder(spark, output_dir))
    return counts


def manager_visits(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return area and zone managers' own calls, enriched with the standard specialty."""
    month = Month.load(spark, data_dir, settings)
    visit_columns = ["division", "work_date", "account_id", "specialty"]
    calls = specialties.manager_visits(
        month.visits.select("visit_id", "employee_code", *visit_columns),
        specialties.field_managers(month.roster),
        specialties.specialty_map(month.tables["masters"]),
    )
    manager_columns = ["employee_code", "full_name", "designation", "territory"]
    return calls.select(
        "visit_id", *manager_columns, *visit_columns, "standard_specialty"
    )


def unmapped_specialties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return values missing from the specialty map, whose calls cannot count as focus calls."""
    tables = Tables(spark, data_dir)
    return specialties.unmapped_specialties(
        tables["visits"], specialties.specialty_map(tables["masters"])
    )


def off_list_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return submitted calls on accounts not assigned to the employee on the visit date."""
    tables = Tables(spark, data_dir)
    return visit_patterns.off_list_visits(
        filter_submitted(tables["visits"]), tables["assignments"]
    )


def shared_doctors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts visited by two or more divisions in the same month."""
    return visit_patterns.shared_doctors(
        filter_submitted(read_table(spark, data_dir, "visits"))
    )


def plan_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count planned calls (kept, moved or dropped) and unplanned calls per employee and month."""
    tables = Tables(spark, data_dir)
    return visit_patterns.plan_adherence(
        filter_approved_doctor_calls(tables["tour_plan"]),
        filter_scored_calls(tables["visits"]),
    )


def approx_doctor_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct doctor count per division and brand, monthly and overall."""
    return visit_patterns.doctor_reach(
        filter_submitted(read_table(spark, data_dir, "visits"))
    )


def approx_visit_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median, 90th percentile and maximum number of days between calls on a doctor."""
    return visit_patterns.visit_gaps(
        filter_scored_calls(read_table(spark, data_dir, "visits"))
    )
