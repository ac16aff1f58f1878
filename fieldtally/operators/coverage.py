"""Coverage metrics: how many assigned doctors were visited, and at their tier's target frequency.

Visits are pre-aggregated by employee *and account*, which avoids skew even for shared logins. Only
a few partial counts per task are then shuffled for the per-employee aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldtally.functions.bitmasks import day_bit, count_days, agg_days_mask
from fieldtally.functions.dates import truncate_to_month
from fieldtally.functions.numbers import cap, coalesce_zero, percent
from fieldtally.functions.predicates import all_not_null
from fieldtally.operators.effort import BY_EMPLOYEE
from fieldtally.operators.extracts import is_effective_on
from fieldtally.operators.relational import distinct_months, merge_metrics, union_tables
from fieldtally.settings import TIERS
from fieldtally.workspace import materialize

COVERAGE_COLUMNS = """
    tier1_assigned tier1_met tier1_met_pct
    tier2_assigned tier2_met tier2_met_pct tier2_seen tier2_seen_pct
    tier3_assigned tier3_met tier3_met_pct
    tier4_assigned tier4_met tier4_met_pct
    assigned visited missed coverage_pct
""".split()

# Maps each percentage to its numerator (achieved) and denominator (assigned) columns.
_PCT_OPERANDS = {
    **{f"tier{n}_met_pct": (f"tier{n}_met", f"tier{n}_assigned") for n in TIERS},
    "tier2_seen_pct": ("tier2_seen", "tier2_assigned"),
    "coverage_pct": ("visited", "assigned"),
}


def visit_days(visits: DataFrame, keys: Sequence[str] = BY_EMPLOYEE) -> DataFrame:
    """Count the distinct visit ``days`` per key, account and tier.

    Each key's visits must fall within one month; add the month to ``keys`` to cover several.
    """
    valid_visits = visits.filter(all_not_null(*keys, "account_id", "tier"))
    days = count_days(agg_days_mask("work_date")).alias("days")
    return valid_visits.groupBy(*keys, "account_id", "tier").agg(days)


def accounts_visited(visits: DataFrame, keys: Sequence[str] = BY_EMPLOYEE) -> DataFrame:
    """Count the distinct (account, tier) pairs and distinct accounts visited per key."""
    calls = visits.filter(all_not_null(*keys, "account_id"))
    accounts = calls.groupBy(*keys, "account_id").agg(
        F.count_distinct("tier").alias("tiers")
    )
    return accounts.groupBy(*keys).agg(
        F.sum("tiers").alias("account_tiers"), F.count("*").alias("accounts")
    )


def frequency_attainment(
    day_counts: DataFrame, keys: Sequence[str] = BY_EMPLOYEE
) -> DataFrame:
    """Count the doctors whose visit target was met in each tier, and all doctors ``visited``.

    Takes the output of ``visit_days``. The counts are not capped.
    """
    counts = []
    for tier in TIERS:
        counts.append(
            F.expr(f"count_if(tier = {tier} AND days >= tier) AS tier{tier}_met")
        )
        if tier == 2:
            counts.append(F.expr("count_if(tier = 2) AS tier2_seen"))
    return day_counts.groupBy(*keys).agg(*counts, F.count("*").alias("visited"))


def assignment_tiers(
    assignments: DataFrame, keys: Sequence[str] = BY_EMPLOYEE
) -> DataFrame:
    """Count assignments per key by tier, with the total over the scored tiers as ``assigned``."""
    by_tier = [
        F.expr(f"count_if(tier = {tier}) AS tier{tier}_assigned") for tier in TIERS
    ]
    overall = F.count_if(F.col("tier").isin(*TIERS)).alias("assigned")
    return (
        assignments.filter(all_not_null(*keys, "tier"))
        .groupBy(*keys)
        .agg(*by_tier, overall)
    )


def coverage_scorecard(
    visits: DataFrame,
    assignments: DataFrame,
    keys: Sequence[str] = BY_EMPLOYEE,
    count_doctors_once: bool = False,
) -> DataFrame:
    """Compute assigned counts, achieved counts and percentages, per tier and overall.

    Visits are not joined to assignments by account, so a call on a doctor who is no longer assigned
    still counts. Each count is capped at the assigned count so that percentages never exceed 100.
    """
    counts = [
        assignment_tiers(assignments, keys),
        frequency_attainment(visit_days(visits, keys), keys),
    ]
    if count_doctors_once:
        counts.append(accounts_visited(visits, keys))

    merged = merge_metrics(keys, *counts).fillna(0)
    if count_doctors_once:
        merged = merged.withColumn("visited", F.col("accounts"))
    capped = merged.withColumns(
        {count: F.least(count, total) for count, total in _PCT_OPERANDS.values()}
    )
    pct_cols = {
        name: coalesce_zero(percent(count, total))
        for name, (count, total) in _PCT_OPERANDS.items()
    }
    scored = capped.withColumns({**pct_cols, "missed": F.expr("assigned - visited")})
    return scored.selectExpr(*keys, *COVERAGE_COLUMNS)


def coverage_by_month(visits: DataFrame, assignments: DataFrame) -> DataFrame:
    """Compute coverage per company, employee and month, and the monthly change in doctors visited.

    Each month with a visit is scored against the assignments in effect at month end.
    """
    employee_keys = ["company_code", "employee_code"]
    keys = [*employee_keys, "month_start"]
    day_counts = visit_days(
        visits.withColumn("month_start", truncate_to_month("work_date")), keys
    )
    visited_counts = materialize(
        day_counts.groupBy(*keys).agg(F.count("*").alias("visited"))
    )

    months = distinct_months(visited_counts, F.col("month_start"))
    active_month = F.explode(
        F.filter("months", lambda month: is_effective_on(F.last_day(month)))
    )
    snapshots = assignments.withColumn("months", months).withColumn(
        "month_start", active_month
    )
    scored = merge_metrics(
        keys, assignment_tiers(snapshots, keys), visited_counts
    ).select(
        *keys,
        coalesce_zero("assigned").alias("assigned"),
        cap("visited", "assigned").alias("visited"),
    )

    window = Window.partitionBy(*employee_keys).orderBy("month_start")
    is_consecutive = F.lag("month_start").over(window) == F.add_months(
        "month_start", -1
    )
    change = F.col("visited") - F.lag("visited").over(window)
    return scored.withColumns(
        {
            "coverage_pct": coalesce_zero(
                F.try_divide(F.col("visited") * 100, "assigned")
            ),
            "visited_change": F.when(is_consecutive, change),
        }
    )


def listed_doctor_days(visits: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return the highest ``tier`` and monthly ``called`` day mask per employee and assigned doctor.

    Uses a union and one aggregation instead of a join, so duplicates on both sides cannot fan out.
    """
    keys = ["employee_code", "account_id"]
    assigned = assignments.filter(F.col("tier").isin(*TIERS)).select(*keys, "tier")
    calls = visits.select(*keys, day_bit("work_date").alias("called"))
    grouped = union_tables(assigned, calls).filter(all_not_null(*keys)).groupBy(*keys)
    doctors = grouped.agg(
        F.max("tier").alias("tier"), coalesce_zero(F.bit_or("called")).alias("called")
    )
    return doctors.filter(all_not_null("tier"))


def missed_doctors(visits: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return doctors visited by their assigned employee on fewer days than their tier requires."""
    doctors = listed_doctor_days(visits, assignments).withColumn(
        "days", count_days("called")
    )
    return doctors.filter("days < tier").selectExpr(
        "employee_code", "account_id", "tier", "days", "tier - days AS shortfall"
    )
