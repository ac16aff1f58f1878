"""Queries for zone and national managers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldtally.operators import leadership
from fieldtally.plans.month import Month
from fieldtally.settings import DEFAULTS, Settings
from fieldtally.sinks.datasets import CsvDataset, period_path
from fieldtally.sinks.partitioned import write_partitioned
from fieldtally.workspace import materialize, resolve_output_folder, run_concurrently

SUMMARY_LABELS = {
    "division": "Division",
    "node_code": "Hierarchy Code",
    "employee_code": "Emp Code",
    "manager_name": "Emp Name",
    "designation": "Desgn",
    "metric": "Metric",
    "value": "Value",
}


def summarize_leaders(month: Month, metrics: DataFrame) -> DataFrame:
    """Build the monthly leadership summary from scorecard metrics, which may contain duplicates."""
    team, distinct_metrics = run_concurrently(
        month.spark,
        lambda: month.stored_team,
        lambda: materialize(
            metrics.select("employee_code", *leadership.TEAM_METRICS).distinct()
        ),
    )
    rollups = leadership.team_rollups(team, distinct_metrics)
    effort = leadership.leader_effort(month.roster, month.nodes, distinct_metrics)
    return materialize(
        leadership.leadership_summary(team, month.nodes, rollups, effort)
    )


def publish_leadership_summary(
    month: Month, summary: DataFrame, output_dir: str
) -> CsvDataset:
    """Write the summary partitioned by division and sorted in display order."""
    path = period_path(output_dir, "NSM_ZBM_summary", month.period)
    return write_partitioned(
        summary, path, "division", SUMMARY_LABELS, leadership.summary_order()
    )


def leadership_summary(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish and return four team ratios and two effort metrics per zone and national manager."""
    month = Month.load(spark, data_dir, settings)
    summary = summarize_leaders(month, month.field_figures())
    publish_leadership_summary(month, summary, resolve_output_folder(spark, output_dir))
    return summary


def team_managers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the managers in each division's summary. A null code marks a broken reporting line."""
    return leadership.team_managers(Month.load(spark, data_dir, settings).team)


def team_rollups(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up representatives' coverage, call average and tier-2 ratios to each leadership node."""
    month = Month.load(spark, data_dir, settings)
    return leadership.team_rollups(month.team, month.field_figures())


def leader_effort(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return zone managers' own field effort, per manager and aggregated per national node."""
    month = Month.load(spark, data_dir, settings)
    return leadership.leader_effort(month.roster, month.nodes, month.effort())


def zone_rep_ranking(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank representatives within their zone."""
    month = Month.load(spark, data_dir, settings)
    return leadership.zone_rep_ranking(month.team, month.field_figures())
