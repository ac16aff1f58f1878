"""Date parsing, display formats and working-day arithmetic."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Display formats: "05 January 2025" and "Jan'25".
LONG_DATE_FORMAT = "dd MMMM yyyy"
SHORT_MONTH_FORMAT = "MMM''yy"

_SPREADSHEET_EPOCH = date(1899, 12, 30)


def truncate_to_month(day: Column | str) -> Column:
    """Return the first day of the date's month."""
    return F.trunc(day, "month")


def parse_sheet_date(cell: Column) -> Column:
    """Parse ``yyyy-mm-dd`` or a five-digit spreadsheet serial date; return null otherwise."""
    serial_date = F.date_add(F.lit(_SPREADSHEET_EPOCH), cell.try_cast("int"))
    is_iso_date = cell.rlike(r"\A\d{4}-\d{2}-\d{2}\z")
    is_serial_date = cell.rlike(r"\A\d{5}\z")
    return F.when(is_iso_date, cell.try_cast("date")).when(is_serial_date, serial_date)


def parse_log_date(cell: Column) -> Column:
    """Parse a ``d-m-yy`` date, mapping years 69 to 99 to the 1900s; return null if invalid."""
    day = F.substring_index(cell, "-", 1)
    year = F.substring_index(cell, "-", -1)
    month = F.substring_index(F.substring_index(cell, "-", 2), "-", -1)
    full_year = F.concat(F.when(year >= "69", "19").otherwise("20"), year)
    parsed = F.concat_ws("-", full_year, month, day).try_cast("date")
    return F.when(cell.rlike(r"\A\d{1,2}-\d{1,2}-\d{2}\z"), parsed)


def clip(
    start: Column, end: Column, min_date: date, max_date: date
) -> tuple[Column, Column]:
    """Clip a date range to the bounds ``min_date`` and ``max_date``.

    The result is reversed if there is no overlap, and has a null start if the input was reversed
    or had a null bound. The functions below treat both cases as an empty range.
    """
    return F.when(start <= end, F.greatest(start, F.lit(min_date))), F.least(
        end, F.lit(max_date)
    )


def working_dates(
    start: Column, end: Column, holidays: Column | str, weekly_off: int
) -> Column:
    """Return the dates in a range, excluding the weekly day off and ``holidays``."""
    workdays = F.filter(
        F.sequence(start, end), lambda day: F.weekday(day) != weekly_off
    )
    return F.when(start <= end, F.array_except(workdays, holidays)).otherwise(F.array())


def count_working_days(
    start: Column, end: Column, holidays: Column | str, weekly_off: int
) -> Column:
    """Count the ``working_dates`` in a range, at a cost independent of the range's length.

    ``holidays`` must not contain duplicates.
    """
    days = F.datediff(end, start) + 1
    days_until_off = F.pmod(weekly_off - F.weekday(start), F.lit(7))
    days_off = F.ceil((days - days_until_off) / 7)
    workday_holidays = F.filter(
        holidays, lambda day: day.between(start, end) & (F.weekday(day) != weekly_off)
    )
    return F.when(start <= end, days - days_off - F.size(workday_holidays)).otherwise(0)
