"""Working days taken as leave."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.functions.bitmasks import count_days, agg_days_mask
from fieldtally.functions.dates import (
    clip,
    count_working_days,
    truncate_to_month,
    working_dates,
)
from fieldtally.functions.predicates import null_safe_not_in, all_not_null
from fieldtally.operators.breakdown import PivotColumns
from fieldtally.operators.joins import lookup_join
from fieldtally.settings import Period

# The legacy rules excluded out-of-period days only if they fell within this date range.
LEGACY_CALENDAR_RANGE = (date(2018, 1, 1), date(2025, 12, 31))


def granted_leave(requests: DataFrame, statuses: Sequence[str]) -> DataFrame:
    """Return granted leave requests of any type, as identified by ``statuses``."""
    return requests.filter(F.col("status").isin(*statuses))


def eligible_leave(
    requests: DataFrame, statuses: Sequence[str], excluded_types: Sequence[str]
) -> DataFrame:
    """Return granted requests whose leave type counts toward scorecards or is null."""
    return granted_leave(requests, statuses).filter(
        null_safe_not_in("leave_type", excluded_types)
    )


def attributable_leave(requests: DataFrame) -> DataFrame:
    """Return requests with a non-null employee code and leave type."""
    return requests.filter(all_not_null("employee_code", "leave_type"))


def holiday_calendar(holidays: DataFrame) -> DataFrame:
    """Collect the sorted, distinct ``holidays`` for each division and state."""
    valid_holidays = holidays.filter(
        all_not_null("division", "state_name", "holiday_date")
    )
    holiday_dates = F.sort_array(F.collect_set("holiday_date")).alias("holidays")
    return valid_holidays.groupBy("division", "state_name").agg(holiday_dates)


def with_state(df: DataFrame, states: DataFrame) -> DataFrame:
    """Add the employee's ``state_name``, producing one row per match in ``states``."""
    return lookup_join(df, states, ["employee_code"])


def with_holidays(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add the ``holidays`` for each row's division and state, defaulting to an empty array."""
    joined = lookup_join(df, calendar, ["division", "state_name"])
    return joined.withColumn("holidays", F.coalesce("holidays", F.array()))


def leave_days(
    requests: DataFrame, calendar: DataFrame, period: Period, weekly_off: int
) -> DataFrame:
    """Add ``days``, the number of working days each request covers within the period.

    Each date counts as a full day, regardless of the duration stated on the request.
    """
    start_date, end_date = clip(
        F.col("from_date"), F.col("to_date"), period.start, period.end
    )
    days = count_working_days(start_date, end_date, "holidays", weekly_off)
    return with_holidays(requests, calendar).withColumn("days", days)


def legacy_leave_days(
    requests: DataFrame, calendar: DataFrame, period: Period, weekly_off: int
) -> DataFrame:
    """Add ``days`` using the legacy scorecard rules.

    These differ from ``leave_days`` in three ways: requests are skipped by month number, ignoring
    the year; a reversed interval runs forward from ``from_date``; and days outside
    ``LEGACY_CALENDAR_RANGE`` count as if they were in the period.
    """
    from_date = F.col("from_date")
    to_date = F.col("to_date")
    effective_end = F.date_add(from_date, F.abs(F.datediff(to_date, from_date)))

    def count_days_within(start: date, end: date) -> Column:
        return count_working_days(
            *clip(from_date, effective_end, start, end), "holidays", weekly_off
        )

    calendar_start, calendar_end = LEGACY_CALENDAR_RANGE
    total_days = count_working_days(from_date, effective_end, "holidays", weekly_off)
    days_outside_calendar = total_days - count_days_within(calendar_start, calendar_end)
    days_in_period = count_days_within(
        max(period.start, calendar_start), min(period.end, calendar_end)
    )
    month = period.start.month
    is_outside_month = (F.month(from_date) - month) * (F.month(to_date) - month) > 0
    days = F.when(is_outside_month, 0).otherwise(days_in_period + days_outside_calendar)
    return with_holidays(requests, calendar).withColumn("days", days)


def leave_detail(request_days: DataFrame, leave_types: PivotColumns) -> DataFrame:
    """Add one column per leave type, set to the request's days if its type matches, else 0."""
    numbered = request_days.withColumn("number", leave_types.number_of("leave_type"))
    return numbered.select("*", *leave_types.columns("if(number = {n}, days, 0)")).drop(
        "number"
    )


def leave_summary(
    request_days: DataFrame, leave_types: PivotColumns | None = None
) -> DataFrame:
    """Sum days by type and total ``leaves`` per employee, including zero-day requests."""
    type_cols = list(leave_types.labels) if leave_types else []
    requests = attributable_leave(
        leave_detail(request_days, leave_types) if leave_types else request_days
    )
    totals = requests.groupBy("employee_code").sum(*type_cols, "days")
    return totals.toDF("employee_code", *type_cols, "leaves")


def leave_by_month(
    requests: DataFrame, calendar: DataFrame, year: int, weekly_off: int
) -> DataFrame:
    """Count total and distinct leave days per employee and month of the given year."""
    start_date, end_date = clip(
        F.col("from_date"), F.col("to_date"), date(year, 1, 1), date(year, 12, 31)
    )
    day = F.explode(working_dates(start_date, end_date, "holidays", weekly_off)).alias(
        "day"
    )
    leave_dates = with_holidays(attributable_leave(requests), calendar).select(
        "employee_code", day
    )
    return leave_dates.groupBy(
        "employee_code", truncate_to_month("day").alias("month_start")
    ).agg(
        F.count("*").alias("days"),
        count_days(agg_days_mask("day")).alias("distinct_days"),
    )
