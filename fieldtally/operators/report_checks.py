"""Data quality checks on daily reports that show whether a month is ready to close."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.functions.bitmasks import day_bit, id_bit, id_block, date_range_mask
from fieldtally.functions.dates import clip, truncate_to_month, working_dates
from fieldtally.functions.numbers import coalesce_zero, total
from fieldtally.functions.predicates import all_not_null
from fieldtally.operators.extracts import in_period
from fieldtally.operators.joins import lookup_join
from fieldtally.operators.ordering import with_cumulative_counts, quantile
from fieldtally.operators.relational import distinct_months, union_tables
from fieldtally.settings import Period


def missing_reports(
    staff: DataFrame,
    reports: DataFrame,
    leave: DataFrame,
    period: Period,
    weekly_off: int,
) -> DataFrame:
    """Return the working days since joining on which an employee has neither a report nor leave.

    ``staff`` has one row per employee, with ``division``, ``joined_on`` and ``holidays``.
    """
    leave_range = clip(F.col("from_date"), F.col("to_date"), period.start, period.end)
    day_masks = union_tables(
        in_period(reports, "work_date", period).select(
            "employee_code", day_bit("work_date").alias("days")
        ),
        leave.select("employee_code", date_range_mask(*leave_range).alias("days")),
    )
    covered_days = day_masks.groupBy("employee_code").agg(
        F.bit_or("days").alias("excused")
    )

    start_date, end_date = clip(
        F.col("joined_on"), F.lit(period.end), period.start, period.end
    )
    expected_days = staff.join(covered_days, "employee_code", "left").withColumn(
        "work_date",
        F.explode(working_dates(start_date, end_date, "holidays", weekly_off)),
    )
    missing = expected_days.filter(
        coalesce_zero("excused").bitwiseAND(day_bit("work_date")) == 0
    )
    return missing.select("employee_code", "work_date", "division")


def filing_delays(reports: DataFrame) -> DataFrame:
    """Summarize the delay in days from work date to filing date, per division and month."""
    keys = ["division", "month_start"]
    after_month_end = F.col("filed_date") > F.last_day("work_date")
    histogram = (
        reports.filter(all_not_null("division", "work_date"))
        .withColumn("month_start", truncate_to_month("work_date"))
        .groupBy(*keys, F.datediff("filed_date", "work_date").alias("delay"))
        .agg(
            F.count("*").alias("count"),
            F.count_if(after_month_end).alias("after_month_end"),
        )
    )
    grouped = with_cumulative_counts(histogram, keys, "delay").groupBy(*keys)
    return grouped.agg(
        F.sum("count").alias("reports"),
        total(F.when(F.isnull("delay"), F.col("count"))).alias("undated"),
        F.sum("after_month_end").alias("after_month_end"),
        (F.sum(F.col("delay") * F.col("count")) / F.max("in_group")).alias(
            "mean_delay"
        ),
        quantile("delay", 95).alias("p95_delay"),
        F.max("delay").alias("max_delay"),
    )


def call_reconciliation(daily_work: DataFrame, visits: DataFrame) -> DataFrame:
    """Find reports whose stated calls differ from their visit count, and visits with no report."""
    # A report's visits tend to have adjacent ids, so they are shuffled as a single bitmask.
    visits_by_block = visits.groupBy("report_id", id_block("visit_id"))
    recorded_calls = (
        visits_by_block.agg(F.bit_or(id_bit("visit_id")).alias("ids"))
        .groupBy("report_id")
        .agg(F.sum(F.bit_count("ids")).alias("recorded_calls"))
    )
    stated_calls = daily_work.selectExpr(
        "report_id",
        "employee_code",
        "work_date",
        "doctor_calls AS stated_calls",
        "true AS filed",
    )
    issue = F.expr("""
        CASE WHEN filed IS NULL THEN 'no_report'
             WHEN stated_calls IS NULL THEN 'not_stated'
             WHEN stated_calls > recorded_calls THEN 'overstated'
             WHEN stated_calls < recorded_calls THEN 'understated'
        END
    """)
    joined = stated_calls.join(recorded_calls, "report_id", "full").fillna(
        0, ["recorded_calls"]
    )
    return joined.withColumn("issue", issue).filter(all_not_null("issue")).drop("filed")


def leave_conflicts(reports: DataFrame, leave: DataFrame) -> DataFrame:
    """Find reports for leave days, with the count and lowest id of the overlapping requests.

    Requests are exploded into days and aggregated before the join, which avoids a many-to-many join
    of an employee's reports and requests. Only months with reports are exploded, so a mistyped end
    date cannot cause a row explosion.
    """
    keys = ["employee_code", "work_date"]
    valid_reports = reports.filter(all_not_null(*keys)).select(
        "report_id", *keys, "activity1", "doctor_calls"
    )
    valid_requests = leave.filter(
        all_not_null("employee_code") & (F.col("from_date") <= F.col("to_date"))
    )
    leave_months = F.filter(
        "months", lambda m: m.between(truncate_to_month("from_date"), F.col("to_date"))
    )
    leave_dates = F.sequence(
        F.greatest("from_date", "month"), F.least("to_date", F.last_day("month"))
    )
    daily_leave = (
        valid_requests.withColumn(
            "months", distinct_months(valid_reports, truncate_to_month("work_date"))
        )
        .withColumn("month", F.explode(leave_months))
        .withColumn("work_date", F.explode(leave_dates))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("requests"),
            F.min("request_id").alias("first_request_id"),
        )
    )
    conflicts = lookup_join(valid_reports, daily_leave, keys, "inner")
    return conflicts.select(*valid_reports.columns, "requests", "first_request_id")
