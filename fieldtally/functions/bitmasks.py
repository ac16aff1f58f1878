"""Integer bitmasks for small sets: the days of a month, or a block of 64 ids.

Masks are merged with ``bit_or``, so duplicates are removed during map-side partial aggregation, and
each group's state is eight bytes regardless of its row count. Distinct counts are exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_bit(day: Column | str) -> Column:
    """Return a mask with only this date's bit set. Bit n represents day n of the month."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.dayofmonth(day))


def date_range_mask(start: Column, end: Column) -> Column:
    """The mask of an inclusive interval within one month; 0 if it is reversed or incomplete."""
    return F.when(start <= end, day_bit(end) * 2 - day_bit(start)).otherwise(0)


def first_n_days_mask(num_days: int) -> int:
    """Return the mask of days 1 to ``num_days``."""
    return (2 << num_days) - 2


def agg_days_mask(day: Column | str) -> Column:
    """Aggregate a group's dates into a mask. All dates must be in the same month."""
    return F.bit_or(day_bit(day))


def count_days(mask: Column | str) -> Column:
    """Count the days set in a mask."""
    return F.bit_count(mask).cast("long")


def id_block(id_col: str) -> Column:
    """Return the index of the block of 64 consecutive ids that contains the id."""
    return F.shiftright(id_col, 6)


def id_bit(id_col: str) -> Column:
    """Return a mask with only this id's bit set within its block."""
    return F.expr(f"shiftleft(1L, int({id_col} & 63))")
