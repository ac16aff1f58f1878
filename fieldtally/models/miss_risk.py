"""Mid-month estimate of the risk that an assigned doctor's monthly visit target is missed.

The features are the doctor's tier, the visits still required, and the employee's pace through their
whole doctor list. The risk is last month's miss rate for that feature combination. Rare
combinations are smoothed towards the rate for their tier and remaining visits, which is in turn
smoothed towards the overall rate. Training is a single aggregation, and the model has at most 154
rows regardless of data size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldtally.functions.bitmasks import count_days, first_n_days_mask
from fieldtally.models.evaluation import MID_MONTH, publish_evaluation
from fieldtally.operators.coverage import listed_doctor_days
from fieldtally.operators.extracts import (
    filter_doctor_assignments,
    is_effective_on,
    in_period,
    filter_scored_calls,
)
from fieldtally.operators.joins import lookup_join
from fieldtally.settings import DEFAULTS, Period, Settings
from fieldtally.sources.tables import Tables
from fieldtally.workspace import (
    materialize_with_metrics,
    resolve_output_folder,
    run_concurrently,
)

_COARSE_FEATURES = ["tier", "owed"]
_FINE_FEATURES = [*_COARSE_FEATURES, "pace"]

# Smoothing strength: the pseudo-count given to the coarser rate when estimating a finer one.
_PRIOR_CASES = 20


def build_month_cases(
    visits: DataFrame, assignments: DataFrame, period: Period
) -> tuple[DataFrame, float | None]:
    """Return each assigned doctor's mid-month features and outcome, and the overall miss rate."""
    doctors = listed_doctor_days(
        in_period(filter_scored_calls(visits), "work_date", period),
        filter_doctor_assignments(assignments).filter(is_effective_on(period.end)),
    )
    days_so_far = count_days(F.col("called").bitwiseAND(first_n_days_mask(MID_MONTH)))
    case_columns = {
        "days_so_far": days_so_far,
        "owed": F.greatest(F.col("tier") - days_so_far, F.lit(0)),
        "missed": count_days("called") < F.col("tier"),
    }
    cases, metrics = materialize_with_metrics(
        doctors.withColumns(case_columns).drop("called"),
        missed=F.avg(F.col("missed").cast("int")),
    )
    pace_bucket = F.expr("10 * sum(tier - owed) div sum(tier) AS pace")
    employee_pace = cases.groupBy("employee_code").agg(pace_bucket)
    return lookup_join(cases, employee_pace, ["employee_code"]), metrics["missed"]


def score_cases(history: DataFrame, base_rate: float, cases: DataFrame) -> DataFrame:
    """Add a ``risk`` column to ``cases``, fitted only on the outcomes in ``history``."""

    def smooth_rate(misses: Column, count: Column, prior: Column) -> Column:
        return (misses + prior * _PRIOR_CASES) / (count + _PRIOR_CASES)

    counts = history.groupBy(*_FINE_FEATURES).agg(
        F.count_if("missed").alias("misses"), F.count("*").alias("cases")
    )
    window = Window.partitionBy(*_COARSE_FEATURES)
    coarse_misses = F.sum("misses").over(window)
    coarse_cases = F.sum("cases").over(window)
    coarse_rate = smooth_rate(coarse_misses, coarse_cases, F.lit(base_rate))
    rates = counts.withColumn("coarse", coarse_rate).withColumn(
        "fine", smooth_rate(F.col("misses"), F.col("cases"), F.col("coarse"))
    )
    model = rates.groupBy(*_COARSE_FEATURES, "coarse").agg(
        F.map_from_entries(F.collect_list(F.struct("pace", "fine"))).alias("by_pace")
    )
    estimate = F.coalesce(
        F.try_element_at("by_pace", "pace"), "coarse", F.lit(base_rate)
    )
    risk = F.when(F.col("owed") == 0, 0.0).otherwise(estimate)
    return cases.join(F.broadcast(model), _COARSE_FEATURES, "left").select(
        *cases.columns, risk.alias("risk")
    )


def predict_frequency_miss(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Score the period's assigned doctors so that the remaining visits can be prioritised by risk.

    Publishes the mean squared error of the model and of a constant baseline (last month's miss
    rate).
    """
    tables = Tables(spark, data_dir)
    visits = tables["visits"]
    assignments = tables["assignments"]
    period = settings.period
    (history, miss_rate), (cases, _) = run_concurrently(
        spark,
        lambda: build_month_cases(visits, assignments, period.previous_month()),
        lambda: build_month_cases(visits, assignments, period),
    )
    base_rate = 0.5 if miss_rate is None else miss_rate
    scored = score_cases(history, base_rate, cases)

    outcome = F.col("missed").cast("double")
    errors = scored.agg(
        F.count("*").alias("cases"),
        F.avg((F.col("risk") - outcome) ** 2).alias("model_error"),
        F.avg((base_rate - outcome) ** 2).alias("baseline_error"),
    )
    name = f"Miss risk error - {period.label}"
    publish_evaluation(errors, resolve_output_folder(spark, output_dir), name)
    return scored.select(
        "employee_code", "account_id", "tier", "days_so_far", "missed", "risk"
    )
