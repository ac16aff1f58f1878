"""Mid-month forecast of each employee's total calls for the month.

The remaining workdays are projected with a weighted average of two daily call rates: month-to-date
and last month's. The recency weight is fitted on the previous time step, using the two halves of
last month to predict the first half of this month.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.functions.numbers import coalesce_zero, sum_columns
from fieldtally.functions.predicates import all_not_null
from fieldtally.models.evaluation import MID_MONTH, publish_evaluation
from fieldtally.operators.effort import filter_eligible_reports
from fieldtally.settings import DEFAULTS, Period, Settings
from fieldtally.sources.tables import read_table
from fieldtally.workspace import materialize_with_metrics, resolve_output_folder


def forecast_calls(daily_work: DataFrame, period: Period, weekly_off: int) -> DataFrame:
    """Return forecast, actual and last month's calls per employee with a report by mid-month."""
    month = Period.of_month(period.year, period.start.month)
    spans = (*_split_month(month.previous_month()), *_split_month(month))
    halves = dict(zip(("older", "newer", "so_far", "rest"), spans))
    workdays = {
        name: _count_workdays(half, weekly_off) for name, half in halves.items()
    }

    def sum_calls(half: Period) -> Column:
        in_half = F.col("work_date").between(half.start, half.end)
        return F.sum(F.when(in_half, coalesce_zero("doctor_calls")))

    in_date_range = F.col("work_date").between(spans[0].start, month.end)
    reports = filter_eligible_reports(daily_work).filter(in_date_range)
    totals = reports.groupBy("employee_code").agg(
        *(sum_calls(h).alias(n) for n, h in halves.items())
    )

    # Weighted least squares: scale errors by each employee's call rate so no one login dominates.
    older, newer, current = (
        F.col(name) / workdays[name] for name in ("older", "newer", "so_far")
    )
    weight = F.when(
        all_not_null("older", "newer", "so_far"), (1 + F.abs(older + newer)) ** -2
    )
    totals, fit = materialize_with_metrics(
        totals,
        recency=F.try_divide(
            F.sum(weight * (newer - older) * (current - older)),
            F.sum(weight * (newer - older) ** 2),
        ),
    )
    recency = (
        0.5 if fit["recency"] is None else round(min(max(fit["recency"], 0.0), 1.0), 4)
    )

    baseline_rate = F.coalesce((older + newer) / 2, newer, older, current)
    remaining_calls = (current * recency + baseline_rate * (1 - recency)) * workdays[
        "rest"
    ]
    return totals.filter(all_not_null("so_far")).select(
        "employee_code",
        F.col("so_far").alias("calls_so_far"),
        sum_columns("so_far", "rest").alias("actual_calls"),
        (F.col("so_far") + F.greatest(remaining_calls, F.lit(0.0))).alias(
            "forecast_calls"
        ),
        sum_columns("older", "newer").alias("last_month_calls"),
    )


def forecast_month_calls(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Forecast the period's calls to give early warning of employees likely to underperform.

    Publishes the median absolute error of the model and of a naive baseline (last month's calls).
    """
    reports = read_table(spark, data_dir, "daily_work")
    forecasts = forecast_calls(reports, settings.period, settings.weekly_off)

    def median_abs_error(column: str) -> Column:
        return F.percentile_approx(
            F.abs(F.col(column) - F.col("actual_calls")), 0.5
        ).cast("double")

    errors = forecasts.agg(
        F.count("*").alias("employees"),
        median_abs_error("forecast_calls").alias("model_error"),
        median_abs_error("last_month_calls").alias("baseline_error"),
    )
    name = f"Call forecast error - {settings.period.label}"
    publish_evaluation(errors, resolve_output_folder(spark, output_dir), name)
    return forecasts.drop("last_month_calls")


def _split_month(month: Period) -> tuple[Period, Period]:
    cutoff = month.start.replace(day=MID_MONTH)
    return Period(month.start, cutoff), Period(cutoff + timedelta(days=1), month.end)


def _count_workdays(period: Period, weekly_off: int) -> int:
    days = (
        period.start.replace(day=day)
        for day in range(period.start.day, period.end.day + 1)
    )
    return sum(day.weekday() != weekly_off for day in days)
