"""Filtered extracts of the CRM tables used to compute a period's metrics.

Spark pushes these filters down to the scan. They retain all columns, leaving projection to the
caller.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.functions.dates import LONG_DATE_FORMAT
from fieldtally.functions.predicates import null_safe_not_in, all_not_null
from fieldtally.settings import APPROVED, DOCTOR, DRAFT, SCORED_ROLES, SUBMITTED, Period


def filter_by_company(df: DataFrame, companies: Sequence[str]) -> DataFrame:
    """Return rows for the given companies."""
    return df.filter(F.col("company_code").isin(*companies))


def in_period(df: DataFrame, date_col: str, period: Period) -> DataFrame:
    """Return rows where ``date_col`` falls within the period."""
    return df.filter(F.col(date_col).between(period.start, period.end))


def filter_by_role(df: DataFrame, *roles: str) -> DataFrame:
    """Return rows whose designation is one of the given roles."""
    return df.filter(F.col("designation").isin(*roles))


def filter_submitted(df: DataFrame) -> DataFrame:
    """Return submitted daily reports, or the visits that belong to them."""
    return df.filter(F.col("status") == SUBMITTED)


def exclude_drafts(daily_work: DataFrame) -> DataFrame:
    """Drop draft daily reports, keeping those with a null status."""
    return daily_work.filter(null_safe_not_in("status", [DRAFT]))


def filter_scored_calls(visits: DataFrame) -> DataFrame:
    """Return visits that count toward coverage: submitted, with a non-null brand."""
    return filter_submitted(visits).filter(all_not_null("brand"))


def filter_doctor_assignments(assignments: DataFrame) -> DataFrame:
    """Return doctor assignments, excluding chemists and stockists."""
    return assignments.filter(F.col("customer_type") == DOCTOR)


def filter_approved_doctor_calls(tour_plan: DataFrame) -> DataFrame:
    """Return planned doctor calls from approved daily plans."""
    return tour_plan.filter(
        (F.col("status") == APPROVED) & (F.col("customer_type") == DOCTOR)
    )


def is_effective_on(as_of_date: Column | date) -> Column:
    """Check whether an assignment is effective on a date. Ignores statuses, which often lag."""
    end_date = F.col("deactivated_on")
    return (F.col("effective_on") <= as_of_date) & (
        end_date.isNull() | (end_date >= as_of_date)
    )


def master_entries(masters: DataFrame, kind: str) -> DataFrame:
    """Return master table entries of one kind: holidays, activities or specialties."""
    return masters.filter(F.col("kind") == kind)


def daily_work_extract(
    daily_work: DataFrame, period: Period, companies: Sequence[str]
) -> DataFrame:
    """Return daily reports for work in the period, regardless of status or filing date."""
    reports = in_period(filter_by_company(daily_work, companies), "work_date", period)
    return reports.fillna(0, ["doctors_planned"])


def holiday_extract(
    masters: DataFrame, year: int, companies: Sequence[str]
) -> DataFrame:
    """Return holidays with the given ``holiday_year``, regardless of their actual dates."""
    holidays = filter_by_company(master_entries(masters, "holiday"), companies)
    return holidays.filter(F.col("holiday_year") == year)


def active_roster(
    roster: DataFrame,
    as_of_date: date,
    companies: Sequence[str],
    roles: Sequence[str] = SCORED_ROLES,
) -> DataFrame:
    """Return territories of active employees in the given roles who joined by ``as_of_date``."""
    employees = filter_by_role(filter_by_company(roster, companies), *roles)
    return employees.filter(
        F.col("active") & (F.col("joined_on") <= as_of_date)
    ).withColumn("last_submitted", F.date_format("last_submitted_on", LONG_DATE_FORMAT))


def submitted_visits(
    visits: DataFrame, period: Period, companies: Sequence[str]
) -> DataFrame:
    """Return the scored calls in the period."""
    return filter_scored_calls(
        in_period(filter_by_company(visits, companies), "work_date", period)
    )


def leave_in_year(
    requests: DataFrame, year: int, companies: Sequence[str]
) -> DataFrame:
    """Return active employees' leave requests that start or end in the year."""
    year_bounds = date(year, 1, 1), date(year, 12, 31)
    starts_or_ends_in_year = F.col("from_date").between(*year_bounds) | F.col(
        "to_date"
    ).between(*year_bounds)
    return filter_by_company(requests, companies).filter(
        F.col("active") & starts_or_ends_in_year
    )


def territory_states(roster: DataFrame, companies: Sequence[str]) -> DataFrame:
    """Return the distinct states of each employee's past and current territories."""
    territories = filter_by_company(roster, companies).filter(
        all_not_null("employee_code")
    )
    state = F.explode("states.state_name").alias("state_name")
    return territories.select("employee_code", state).distinct()


def home_states(roster: DataFrame, companies: Sequence[str]) -> DataFrame:
    """Return each employee's alphabetically first state, which determines their holidays."""
    territories = filter_by_company(roster, companies).filter(
        all_not_null("employee_code")
    )
    first_state = F.min(F.array_min("states.state_name")).alias("state_name")
    return territories.groupBy("employee_code").agg(first_state)


def approved_plan(tour_plan: DataFrame, period: Period, company: str) -> DataFrame:
    """Return approved doctor calls planned for the period by employees in scored roles."""
    plans = in_period(filter_by_company(tour_plan, [company]), "plan_date", period)
    return filter_approved_doctor_calls(filter_by_role(plans, *SCORED_ROLES))


def assignments_as_of(
    assignments: DataFrame, as_of_date: date, companies: Sequence[str]
) -> DataFrame:
    """Return the doctor assignments effective on ``as_of_date``."""
    return filter_doctor_assignments(filter_by_company(assignments, companies)).filter(
        is_effective_on(as_of_date)
    )


def activity_catalog(masters: DataFrame, period: Period) -> DataFrame:
    """Return activities available in the period: those still active or that expired during it."""
    active_flag = F.col("active")
    expired_in_period = (active_flag == "False") & F.col("expires_on").between(
        period.start, period.end
    )
    available = master_entries(masters, "activity").filter(
        (active_flag == "True") | expired_in_period
    )
    return available.select(F.col("entry_name").alias("activity"))


def is_active_territory(foreign_division_names: Sequence[str]) -> Column:
    """Check whether a territory is domestic and has an active employee and a state record."""
    is_domestic = null_safe_not_in("division_name", foreign_division_names)
    return F.col("active") & is_domestic & (F.size("states.state_name") > 0)


def active_territories(
    roster: DataFrame, foreign_division_names: Sequence[str]
) -> DataFrame:
    """Explode the active territories of all companies into one row per state record."""
    territories = roster.filter(is_active_territory(foreign_division_names))
    return territories.withColumn("state_name", F.explode("states.state_name"))
