"""Extracts of the source records for the monthly metrics, published for verification."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.operators import extracts
from fieldtally.operators.leave import with_state
from fieldtally.operators.relational import keep_latest_by_key, union_tables
from fieldtally.plans.month import Month
from fieldtally.settings import DEFAULTS, Settings
from fieldtally.sinks.datasets import CsvDataset, write_period_csv
from fieldtally.sources.tables import read_table
from fieldtally.workspace import resolve_output_folder, run_concurrently


@dataclass(frozen=True)
class Extract:
    """An extract definition: its published title, source and columns.

    ``labels`` maps each column, in output order, to its business label (None for an internal id).
    """

    title: str
    source: Callable[[Month], DataFrame]
    labels: Mapping[str, str | None]

    def rows(self, month: Month) -> DataFrame:
        return self.source(month).selectExpr(*self.labels)

    def publish(
        self, month: Month, output_dir: str, rows: DataFrame | None = None
    ) -> CsvDataset:
        rows = self.rows(month) if rows is None else rows
        business_labels = {name: label for name, label in self.labels.items() if label}
        labels = business_labels if month.settings.business_labels else None
        return write_period_csv(rows, output_dir, self.title, month.period, labels)


def _leave_by_state(month: Month) -> DataFrame:
    requests = month.leave_requests.withColumn(
        "stated_days", F.col("stated_days").try_cast("long")
    )
    return with_state(requests, month.territory_states)


def _plan_days(month: Month) -> DataFrame:
    calls = month.plan.select("plan_id", "employee_code", "plan_date", "planned_calls")
    return keep_latest_by_key(calls, ["employee_code", "plan_date"], "plan_id")


DAILY_WORK = Extract(
    "Daily Work Summary Report",
    lambda month: month.daily_work,
    {
        "report_id": None,
        "division": "Division",
        "full_name": "User",
        "territory": "Territory Code",
        "employee_code": "DCR: Owner Alias",
        "work_date": "Date",
        "filed_date": "Filed Date",
        "activity_selection": "Activity Selection",
        "plan_day": "Day",
        "day_duration": "Day Duration",
        "activity1": "Activity1",
        "activity2": "Activity2",
        "doctors_planned": "Doctors Planned",
        "doctor_calls": "Doctor Calls",
        "status": "Status",
    },
)
HOLIDAYS = Extract(
    "Holiday Master",
    lambda month: month.holidays,
    {
        "entry_id": None,
        "entry_name": "Name",
        "entry_type": "RecordType.Name",
        "company_code": "Company Code",
        "holiday_date": "Date",
        "division": "Division",
        "state_name": "State_Name",
        "holiday_year": "Year",
        "employee_code": "User__r.Alias",
    },
)
ROSTER = Extract(
    "User Details",
    lambda month: month.roster,
    {
        "roster_id": None,
        "territory": "Territory",
        "full_name": "Full Name",
        "employee_code": "Employee Code",
        "headquarter": "Territory Headquarter",
        "designation": "Designation",
        "job_title": "Job Title",
        "division_name": "Division Name",
        "division": "Division",
        "expense_designation": "Expense Designation",
        "joined_on": "DOJ",
        "active": "Active",
        "last_submitted": "Last Submitted DCR Date",
    },
)
VISITS = Extract(
    "DCR Junction",
    lambda month: month.visits,
    {
        "visit_id": None,
        "division": "Division",
        "employee_code": "Employee Code",
        "work_date": "Date",
        "status": "DCR Status",
        "filed_date": "DCR Filed Date",
        "account_id": "Account",
        "tier": "Assignment Frequency",
        "specialty": "Specialty By Practice",
        "brand": "Brand 1",
        "call_days": "Call Days",
    },
)
LEAVE = Extract(
    "Leave Details",
    _leave_by_state,
    {
        "request_id": None,
        "employee_code": "Employee Code",
        "division": "Division",
        "division_name": "Division Name",
        "full_name": "Full Name",
        "active": "Active",
        "joined_on": "Joining Date",
        "company_code": "Company Name",
        "balance_year": "Year",
        "applied_on": "Applied Date",
        "leave_type": "Leave Type",
        "from_date": "From Date",
        "to_date": "To Date",
        "status": "Status",
        "stated_days": "Total No. of Days",
        "state_name": "State",
    },
)
PLAN_DAYS = Extract(
    "MTP Details",
    _plan_days,
    {
        "plan_id": None,
        "employee_code": "Employee Code",
        "plan_date": "Date",
        "planned_calls": "Planned Calls",
    },
)
ASSIGNMENTS = Extract(
    "Assignment Status",
    lambda month: month.assignments,
    {
        "assignment_id": "Id",
        "assignment_name": "Name",
        "territory": "Territory Code",
        "employee_code": "Employee Code",
        "division": "Division",
        "company_code": "Company Code",
        "account_id": "Account",
        "brand": "Brand 1",
        "effective_on": "Effective Date",
        "deactivated_on": "Deactivation Date",
        "tier": "Frequency",
        "status": "Status",
        "today_status": "Todays status",
        "specialty": "Specialty By Practice",
    },
)

# Extracts published every month, keyed by query name.
MONTHLY_EXTRACTS = {
    "daily_work_extract": DAILY_WORK,
    "holiday_extract": HOLIDAYS,
    "active_roster": ROSTER,
    "submitted_visits": VISITS,
    "leave_extract": LEAVE,
    "assignments_as_of": ASSIGNMENTS,
}


def daily_work_extract(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish and return the period's daily reports, including drafts."""
    return _publish(DAILY_WORK, spark, data_dir, settings, output_dir)


def holiday_extract(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish and return the holiday entries for the period's year."""
    return _publish(HOLIDAYS, spark, data_dir, settings, output_dir)


def active_roster(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish and return the territory records of employees eligible for a scorecard."""
    return _publish(ROSTER, spark, data_dir, settings, output_dir)


def submitted_visits(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish and return the calls that count toward the period's coverage."""
    return _publish(VISITS, spark, data_dir, settings, output_dir)


def leave_extract(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish and return the year's leave requests, once for each state the employee works in."""
    return _publish(LEAVE, spark, data_dir, settings, output_dir)


def approved_plan_days(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish and return the call count from the latest approved plan row per employee and day."""
    return _publish(PLAN_DAYS, spark, data_dir, settings, output_dir)


def assignments_as_of(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish and return the doctor assignments as of the period end."""
    return _publish(ASSIGNMENTS, spark, data_dir, settings, output_dir)


def labelled_extracts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the monthly extracts with business labels and count populated values per column."""
    month = Month.load(spark, data_dir, replace(settings, business_labels=True))
    month.check_inputs()
    folder = resolve_output_folder(spark, output_dir)

    def publish_and_profile(name: str) -> DataFrame:
        dataset = MONTHLY_EXTRACTS[name].publish(month, folder)
        return dataset.column_profile().select(F.lit(name).alias("dataset"), "*")

    jobs = (partial(publish_and_profile, name) for name in MONTHLY_EXTRACTS)
    return union_tables(*run_concurrently(spark, *jobs))


def active_territories(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return CRM territory and state records, the fallback for gaps in the organisation sheets."""
    roster = read_table(spark, data_dir, "roster")
    return extracts.active_territories(roster, settings.foreign_division_names).select(
        "roster_id",
        "division",
        "territory",
        "parent_territory",
        "employee_code",
        "full_name",
        "state_name",
    )


def territory_states(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the states each employee works in, which determine the applicable holidays."""
    return Month.load(spark, data_dir, settings).territory_states


def _publish(
    extract: Extract,
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    output_dir: str | None,
) -> DataFrame:
    month = Month.load(spark, data_dir, settings)
    df = extract.rows(month)
    extract.publish(month, resolve_output_folder(spark, output_dir), df)
    return df
