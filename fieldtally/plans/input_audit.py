"""Audit monthly scorecard inputs: whether each record was counted, or which rule excluded it."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.functions.predicates import null_safe_not_in, all_not_null
from fieldtally.operators.extracts import is_effective_on
from fieldtally.operators.joins import lookup_join
from fieldtally.operators.relational import union_tables
from fieldtally.plans.month import Month
from fieldtally.settings import DEFAULTS, DOCTOR, DRAFT, REP, SUBMITTED, TIERS, Settings
from fieldtally.sinks.datasets import write_period_csv
from fieldtally.sources.crm_exports import id_column
from fieldtally.workspace import materialize, resolve_output_folder, run_concurrently

REVIEW_DATASET = "Records for review"

# Reasons that indicate a data quality issue. The others are expected business rule outcomes.
REVIEW_REASONS = ("incomplete", "no_scorecard")


class AuditRules(NamedTuple):
    """Checks for a scored company's records, and whether only representatives' records count."""

    in_period: Column
    eligible: Column
    complete: Column
    reps_only: bool = False


def _report_rules(settings: Settings) -> AuditRules:
    return AuditRules(
        F.col("work_date").between(settings.period.start, settings.period.end),
        null_safe_not_in("status", [DRAFT]),
        all_not_null("employee_code"),
    )


def _visit_rules(settings: Settings) -> AuditRules:
    return AuditRules(
        F.col("work_date").between(settings.period.start, settings.period.end),
        (F.col("status") == SUBMITTED) & all_not_null("brand"),
        all_not_null("employee_code", "account_id", "tier"),
        reps_only=True,
    )


def _assignment_rules(settings: Settings) -> AuditRules:
    return AuditRules(
        is_effective_on(settings.period.end),
        F.col("customer_type") == DOCTOR,
        all_not_null("employee_code") & F.col("tier").isin(*TIERS),
        reps_only=True,
    )


def _leave_rules(settings: Settings) -> AuditRules:
    year = settings.leave_year or settings.period.year
    is_granted = F.col("active") & F.col("status").isin(
        *settings.granted_leave_statuses
    )
    return AuditRules(
        (F.year("from_date") == year) | (F.year("to_date") == year),
        is_granted & null_safe_not_in("leave_type", settings.unscored_leave_types),
        all_not_null("employee_code", "leave_type"),
    )


RULES_BY_SOURCE: dict[str, Callable[[Settings], AuditRules]] = {
    "daily_work": _report_rules,
    "visits": _visit_rules,
    "assignments": _assignment_rules,
    "leave_requests": _leave_rules,
}


def audit_inputs(month: Month, output_dir: str) -> DataFrame:
    """Count records by source, division and first ``reason``, and write out those needing review.

    Counts are aggregated per employee before the roster join, so a shared login joins as one row.
    """
    records = union_tables(
        *(_classify_records(month, source) for source in RULES_BY_SOURCE)
    )
    is_rep = F.bool_or(F.col("designation") == REP).alias("is_rep")
    scored_employees = materialize(month.roster.groupBy("employee_code").agg(is_rep))

    candidates = _flag_missing_scorecards(
        records.filter("reason IN ('incomplete', 'counted')"), scored_employees
    )
    review_df = candidates.filter(F.col("reason").isin(*REVIEW_REASONS))
    review_df = review_df.select(
        "source", "record_id", "reason", "division", "employee_code"
    )
    counts_by_employee = records.groupBy(*records.drop("record_id").columns).count()
    counts_by_employee, _ = run_concurrently(
        month.spark,
        partial(materialize, counts_by_employee),
        partial(write_period_csv, review_df, output_dir, REVIEW_DATASET, month.period),
    )
    grouped = _flag_missing_scorecards(counts_by_employee, scored_employees).groupBy(
        "source", "division", "reason"
    )
    return grouped.agg(
        F.sum("count").alias("row_count"), F.count("employee_code").alias("employees")
    )


def scorecard_input_audit(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Count included and excluded records to explain why a scorecard shows less than was filed."""
    return audit_inputs(
        Month.load(spark, data_dir, settings), resolve_output_folder(spark, output_dir)
    )


def _classify_records(month: Month, source: str) -> DataFrame:
    """Label each record with the first row-level check it fails. A null result is a failure."""
    rules = RULES_BY_SOURCE[source](month.settings)
    checks = {
        "other_company": F.col("company_code").isin(*month.companies),
        "outside_period": rules.in_period,
        "not_eligible": rules.eligible,
        "incomplete": rules.complete,
    }
    failures = (
        F.when(~check.eqNullSafe(True), reason) for reason, check in checks.items()
    )
    return month.tables[source].select(
        F.lit(source).alias("source"),
        F.col(id_column(source)).alias("record_id"),
        "division",
        "employee_code",
        F.coalesce(*failures, F.lit("counted")).alias("reason"),
        F.lit(rules.reps_only).alias("reps_only"),
    )


def _flag_missing_scorecards(df: DataFrame, scored_employees: DataFrame) -> DataFrame:
    """Relabel ``counted`` records as ``no_scorecard`` when no scorecard would include them."""
    missing_scorecard = (
        "reason = 'counted' AND (is_rep IS NULL OR reps_only AND NOT is_rep)"
    )
    joined = lookup_join(df, scored_employees, ["employee_code"])
    return joined.withColumn(
        "reason", F.expr(f"if({missing_scorecard}, 'no_scorecard', reason)")
    )
