"""The monthly pipeline that builds and publishes a period's outputs from the CRM tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from enum import Flag, auto
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.functions.numbers import total
from fieldtally.operators.relational import union_tables
from fieldtally.plans import extracts
from fieldtally.plans.leadership import publish_leadership_summary, summarize_leaders
from fieldtally.plans.leave import publish_leave_detail
from fieldtally.plans.month import Month
from fieldtally.plans.scorecards import Scorecards
from fieldtally.plans.visits import count_focus_calls, publish_focus_calls
from fieldtally.settings import DEFAULTS, MANAGER_ROLES, REP, Settings
from fieldtally.sinks.datasets import CsvDataset
from fieldtally.sources.tables import Tables
from fieldtally.workspace import materialize, resolve_output_folder, run_concurrently

WrittenDatasets = dict[str, list[CsvDataset]]


class Outputs(Flag):
    """Flags that select which outputs to publish. Combine them with ``|``."""

    EXTRACTS = auto()
    SCORECARDS = auto()
    REPORTS = auto()
    FOCUS_CALLS = auto()
    LEADERSHIP = auto()
    ALL = EXTRACTS | SCORECARDS | REPORTS | FOCUS_CALLS | LEADERSHIP


_SCORECARD_DEPENDENT_OUTPUTS = Outputs.SCORECARDS | Outputs.REPORTS | Outputs.LEADERSHIP


class MonthlyRun:
    """Publishes one period's outputs for the companies in ``settings``.

    Each output fully overwrites its own path, which ends in the period label. Runs are idempotent:
    a rerun, including after a failure, replaces only that period's outputs.
    """

    def __init__(
        self,
        tables: Mapping[str, DataFrame],
        output_dir: str,
        settings: Settings = DEFAULTS,
    ) -> None:
        self.month = Month(tables, settings)
        self.output_dir = output_dir

    @cached_property
    def scorecards(self) -> Scorecards:
        return Scorecards(self.month)

    @cached_property
    def focus_calls(self) -> DataFrame:
        return count_focus_calls(self.month)

    def publish(self, outputs: Outputs = Outputs.ALL) -> WrittenDatasets:
        """Validate the inputs, write the outputs concurrently and return the datasets by name."""
        plan_tables = ["tour_plan"] if self.month.settings.uses_tour_plan else []
        org_tables = ["org_nodes"] if Outputs.LEADERSHIP in outputs else []
        self.month.check_inputs(*plan_tables, *org_tables)
        if Outputs.EXTRACTS in outputs and outputs & _SCORECARD_DEPENDENT_OUTPUTS:
            # Materialize once so the leave detail and scorecards don't each recompute leave days.
            self.month.leave_days = materialize(self.month.leave_days)
        jobs = {
            _SCORECARD_DEPENDENT_OUTPUTS: partial(self._score, outputs),
            Outputs.FOCUS_CALLS: self._focus_calls,
            Outputs.EXTRACTS: self._extracts,
        }
        return self._together(jobs, outputs)

    def _extracts(self) -> WrittenDatasets:
        writers = {
            name: extract.publish for name, extract in extracts.MONTHLY_EXTRACTS.items()
        }
        writers["leave_days"] = publish_leave_detail
        if self.month.settings.uses_tour_plan:
            writers["approved_plan_days"] = extracts.PLAN_DAYS.publish
        jobs = (
            partial(writer, self.month, self.output_dir) for writer in writers.values()
        )
        return {
            name: [dataset]
            for name, dataset in zip(writers, run_concurrently(self.month.spark, *jobs))
        }

    def _focus_calls(self) -> WrittenDatasets:
        return {
            "focus_calls": publish_focus_calls(
                self.month, self.focus_calls, self.output_dir
            )
        }

    def _score(self, outputs: Outputs) -> WrittenDatasets:
        """Compute the scorecards once, then write the requested outputs that depend on them."""
        scorecards = self.scorecards
        folder = self.output_dir

        def write_scorecards() -> WrittenDatasets:
            datasets_by_role = scorecards.publish(folder)
            manager_datasets = [datasets_by_role[role] for role in MANAGER_ROLES]
            return {
                "rep_scorecard": [datasets_by_role[REP]],
                "manager_scorecard": manager_datasets,
            }

        def write_reports() -> WrittenDatasets:
            # Reports duplicate the scorecard rows, so they are not listed as separate datasets.
            scorecards.publish_reports(folder)
            return {}

        def write_leadership_summary() -> WrittenDatasets:
            summary = summarize_leaders(self.month, scorecards.rows)
            return {
                "leadership_summary": [
                    publish_leadership_summary(self.month, summary, folder)
                ]
            }

        jobs = {
            Outputs.LEADERSHIP: write_leadership_summary,
            Outputs.REPORTS: write_reports,
            Outputs.SCORECARDS: write_scorecards,
        }
        return self._together(jobs, outputs)

    def _together(
        self, jobs: Mapping[Outputs, Callable[[], WrittenDatasets]], requested: Outputs
    ) -> WrittenDatasets:
        selected_jobs = [job for outputs, job in jobs.items() if outputs & requested]
        results = run_concurrently(self.month.spark, *selected_jobs)
        return {name: parts for datasets in results for name, parts in datasets.items()}


def build_manifest(
    spark: SparkSession,
    datasets: WrittenDatasets,
    period: str,
    metric_columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Count rows and distinct employees per dataset by reading back the written files.

    If ``metric_columns`` maps a dataset to a column, also return that column's sum as ``total``.
    """
    columns_to_sum = metric_columns or {}
    part_dfs = [
        part.read().selectExpr(
            f"'{name}' AS dataset",
            "employee_code",
            "1 AS rows",
            f"double({columns_to_sum.get(name, 'NULL')}) AS figure",
        )
        for name, parts in datasets.items()
        for part in parts
    ]
    dataset_names_df = spark.range(1).select(
        F.explode(F.lit(list(datasets))).alias("dataset")
    )
    by_employee = union_tables(*part_dfs, dataset_names_df).groupBy(
        "dataset", "employee_code"
    )
    subtotals_df = by_employee.agg(
        F.sum("rows").alias("rows"), F.sum("figure").alias("figure")
    )
    manifest_df = subtotals_df.groupBy("dataset").agg(
        F.lit(period).alias("period"),
        total("rows").alias("row_count"),
        F.count("employee_code").alias("employees"),
        F.when(F.col("dataset").isin(list(columns_to_sum)), total("figure")).alias(
            "total"
        ),
    )
    return manifest_df if metric_columns else manifest_df.drop("total")


def monthly_kpi_run(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Validate the inputs, publish all outputs for the period and return their manifest."""
    run = MonthlyRun(
        Tables(spark, data_dir), resolve_output_folder(spark, output_dir), settings
    )
    return build_manifest(spark, run.publish(), settings.period.label)


def plan_company_scorecard(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the plan company's extracts and scorecards, and return key metrics for all roles."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    run = MonthlyRun(tables, folder, settings.for_plan_company())
    run.publish(Outputs.EXTRACTS | Outputs.SCORECARDS)
    id_columns = ["roster_id", "employee_code", "division", "designation", "territory"]
    effort_columns = ["call_days", "planned_calls", "actual_calls", "call_average"]
    rep_coverage = F.when(F.col("designation") == REP, F.col("coverage_pct")).alias(
        "coverage_pct"
    )
    return run.scorecards.rows.select(
        *id_columns,
        *effort_columns,
        rep_coverage,
        "leaves",
        "accounted_days",
        "total_days",
    )
