"""Restate a month after CRM corrections and record the changed metrics in a ledger."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from fieldtally.operators.extracts import filter_by_role
from fieldtally.operators.leadership import TEAM_METRICS, team_rollups
from fieldtally.operators.ledger import diff_metric_snapshots, to_metric_snapshot
from fieldtally.operators.relational import union_tables
from fieldtally.operators.scorecards import scorecard_columns
from fieldtally.plans.crm_exports import merge_tables
from fieldtally.plans.month import Month
from fieldtally.plans.monthly_run import MonthlyRun
from fieldtally.plans.scorecards import Scorecards
from fieldtally.plans.visits import count_focus_calls
from fieldtally.settings import DEFAULTS, MANAGER_ROLES, REP, Settings
from fieldtally.sinks.datasets import write_period_csv
from fieldtally.sources.tables import Tables
from fieldtally.workspace import materialize, resolve_output_folder, run_concurrently

LEDGER = "Restatement Ledger"


def restate_month(
    tables: Mapping[str, DataFrame],
    pages: DataFrame,
    output_dir: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Merge the pages into a copy of the tables, republish the period, and write its ledger.

    Baseline metrics are recomputed from ``tables``, which are never modified, rather than read from
    published output. A rerun or restart at any point produces the same tables, outputs and ledger.
    """
    baseline = Month(tables, settings)
    baseline.check_inputs("tour_plan", "org_nodes")

    def republish() -> DataFrame:
        merged = merge_tables(tables, pages, output_dir) | {
            "org_nodes": tables["org_nodes"]
        }
        run = MonthlyRun(merged, output_dir, settings)
        run.publish()
        return compute_audited_metrics(
            run.scorecards, run.focus_calls, run.month.stored_team
        )

    def compute_baseline() -> DataFrame:
        return compute_audited_metrics(
            Scorecards(baseline), count_focus_calls(baseline), baseline.team
        )

    ledger = materialize(
        diff_metric_snapshots(
            *run_concurrently(baseline.spark, compute_baseline, republish)
        )
    )
    sorted_ledger = ledger.orderBy("dataset", "subject", "figure")
    write_period_csv(sorted_ledger, output_dir, LEDGER, settings.period)
    return ledger


def compute_audited_metrics(
    scorecards: Scorecards, focus_calls: DataFrame, team: DataFrame
) -> DataFrame:
    """Return a snapshot of performance metrics, from representatives up to national teams."""

    def select_scorecard(*roles: str) -> DataFrame:
        return filter_by_role(scorecards.rows, *roles).select(
            *scorecard_columns(roles[0])
        )

    employee_metrics = scorecards.rows.select("employee_code", *TEAM_METRICS).distinct()
    rollups = team_rollups(team, employee_metrics)
    return union_tables(
        to_metric_snapshot(select_scorecard(REP), "rep_scorecard", ["roster_id"]),
        to_metric_snapshot(
            select_scorecard(*MANAGER_ROLES), "manager_scorecard", ["roster_id"]
        ),
        to_metric_snapshot(focus_calls, "focus_calls", ["division", "employee_code"]),
        to_metric_snapshot(rollups, "team_rollups", ["designation", "node_code"]),
    )


def merge_exports_and_restate(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Restate the period using the paginated exports in ``data_dir``, and return the ledger."""
    tables = Tables(spark, data_dir)
    return restate_month(
        tables,
        tables["crm_exports"],
        resolve_output_folder(spark, output_dir),
        settings,
    )
