"""The monthly scorecards and the reports that bundle them."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldtally.functions.numbers import total
from fieldtally.operators.extracts import filter_by_role
from fieldtally.operators.leadership import reporting_divisions
from fieldtally.operators.relational import union_tables
from fieldtally.operators.scorecards import scorecard_columns
from fieldtally.plans.month import Month
from fieldtally.settings import DEFAULTS, MANAGER_ROLES, REP, SCORED_ROLES, Settings
from fieldtally.sinks.datasets import (
    CsvDataset,
    period_path,
    write_csv,
    write_period_csv,
)
from fieldtally.sinks.editions import VersionedTable
from fieldtally.sinks.partitioned import write_partitioned_reports
from fieldtally.workspace import materialize, resolve_output_folder, run_concurrently

# Output names for each role's CSV scorecard and report sheet.
SCORECARD_TITLES = {"TBM": "final_KPI", "ABM": "final_KPI_ABM", "ZBM": "final_KPI_ZBM"}
SHEET_NAMES = {role: f"final_KPI_{role}" for role in SCORED_ROLES}

Sheets = dict[str, CsvDataset]

# The metrics that late-arriving reports can change.
_RERUN_METRICS = ("call_days", "actual_calls", "visited")


class Scorecards:
    """Scorecards for the given roles, materialized once and reused across all outputs."""

    def __init__(self, month: Month, roles: Sequence[str] = SCORED_ROLES) -> None:
        self.month = month
        self.roles = roles
        self.rows = materialize(month.scorecards(roles))

    def publish(self, output_dir: str) -> dict[str, CsvDataset]:
        """Write one CSV per role, and snapshot the representatives' metrics for ``rerun_month``."""

        def write_scorecard(role: str) -> CsvDataset:
            df, labels = self._sheet(role)
            title = SCORECARD_TITLES[role]
            return write_period_csv(df, output_dir, title, self.month.period, labels)

        datasets = run_concurrently(
            self.month.spark, *(partial(write_scorecard, role) for role in self.roles)
        )
        if REP in self.roles:
            rep_metrics = filter_by_role(self.rows, REP).select(*scorecard_columns(REP))
            get_published_metrics(self.month, output_dir).add(rep_metrics)
        return dict(zip(self.roles, datasets))

    def publish_reports(self, output_dir: str) -> tuple[Sheets, Sheets]:
        """Write a report with a sheet per role: overall, and per division with representatives."""
        sheets = {SHEET_NAMES[role]: self._sheet(role) for role in self.roles}
        overall_path = period_path(output_dir, "KPI", self.month.period)
        division_path = period_path(output_dir, "KPI by division", self.month.period)
        divisions = materialize(reporting_divisions(self.rows))
        division_sheets, *overall_datasets = run_concurrently(
            self.month.spark,
            partial(
                write_partitioned_reports,
                sheets,
                divisions,
                division_path,
                ["roster_id"],
            ),
            *(
                partial(write_csv, df, f"{overall_path}/{name}", labels)
                for name, (df, labels) in sheets.items()
            ),
        )
        return dict(zip(sheets, overall_datasets)), division_sheets

    def _sheet(self, role: str) -> tuple[DataFrame, dict[str, str]]:
        return filter_by_role(self.rows, role), self.month.scorecard_labels(role)


def get_published_metrics(month: Month, output_dir: str) -> VersionedTable:
    """Return the versioned table of published rep metrics for this period and set of companies."""
    companies = "+".join(re.sub(r"\W", "_", code) for code in sorted(month.companies))
    folder = period_path(output_dir, "Published figures", month.period)
    return VersionedTable(month.spark, f"{folder}/companies {companies}")


def rerun_month(month: Month, output_dir: str, baseline: int = 1) -> DataFrame:
    """Overwrite a month's published representative scorecard, and flag rows whose metrics changed.

    The new metrics are read back from the rewritten scorecard and compared with published version
    ``baseline``. That version is never overwritten, so restarting an interrupted rerun gives the
    same result.
    """
    baseline_columns = [f"first_{name}" for name in _RERUN_METRICS]
    baseline_metrics = get_published_metrics(month, output_dir).read(baseline)
    baseline_metrics = baseline_metrics.select("roster_id", *_RERUN_METRICS).toDF(
        "roster_id", *baseline_columns
    )
    scorecards = Scorecards(month, [REP])
    published = _with_roster_ids(
        scorecards.publish(output_dir)[REP].read(), scorecards.rows
    )
    joined = published.join(baseline_metrics, "roster_id", "left").fillna(
        0, baseline_columns
    )
    has_changed = F.array(*baseline_columns) != F.array(*_RERUN_METRICS)
    return joined.select(
        "roster_id",
        "employee_code",
        *baseline_columns,
        *_RERUN_METRICS,
        has_changed.alias("changed"),
    )


def rep_scorecard(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish and return each representative's monthly field days, calls, coverage and leave."""
    scorecards = Scorecards(Month.load(spark, data_dir, settings), [REP])
    scorecards.publish(resolve_output_folder(spark, output_dir))
    return scorecards.rows.select(*scorecard_columns(REP))


def rep_scorecard_compat(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Run ``rep_scorecard`` with the legacy leave rules, to reproduce historical scorecards."""
    return rep_scorecard(
        spark, data_dir, replace(settings, legacy_leave=True), output_dir
    )


def manager_scorecard(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish and return the area and zone managers' own field days, calls and leave."""
    scorecards = Scorecards(Month.load(spark, data_dir, settings), MANAGER_ROLES)
    scorecards.publish(resolve_output_folder(spark, output_dir))
    return scorecards.rows.select(*scorecard_columns(MANAGER_ROLES[0]))


def scorecard_layout(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the three scorecards, and return the headers read back from the files."""
    scorecards = Scorecards(Month.load(spark, data_dir, settings))
    datasets = scorecards.publish(resolve_output_folder(spark, output_dir))
    return union_tables(
        *(
            dataset.written_headers().select(F.lit(role).alias("designation"), "*")
            for role, dataset in datasets.items()
        )
    )


def division_reports(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the overall and division reports, and return control totals for every sheet."""
    scorecards = Scorecards(Month.load(spark, data_dir, settings))
    overall_sheets, division_sheets = scorecards.publish_reports(
        resolve_output_folder(spark, output_dir)
    )
    sheet_names = F.explode(F.lit(list(SHEET_NAMES.values()))).alias("sheet")
    divisions = division_sheets[SHEET_NAMES[REP]].read().select("division").distinct()
    sheet_rows = union_tables(
        _read_sheet_rows(overall_sheets).drop("division"),
        _read_sheet_rows(division_sheets),
        # Placeholder rows keep empty sheets in the result without affecting the totals.
        spark.range(1).select(sheet_names),
        divisions.select("division", sheet_names),
    )
    scope = F.when(F.isnull("division"), "all").otherwise("division").alias("scope")
    return sheet_rows.groupBy(scope, "division", "sheet").agg(
        F.count("designation").alias("row_count"),
        total("actual_calls").alias("actual_calls"),
        total("call_days").alias("call_days"),
    )


def _read_sheet_rows(sheets: Sheets) -> DataFrame:
    columns = ["division", "designation", "actual_calls", "call_days"]
    return union_tables(
        *(
            dataset.read().select(F.lit(name).alias("sheet"), *columns)
            for name, dataset in sheets.items()
        )
    )


def _with_roster_ids(published: DataFrame, computed: DataFrame) -> DataFrame:
    """Join back the ``roster_id`` that a published scorecard omits. Unmatched rows get null.

    Rows with the same employee and territory have identical metrics, so they can match in any order.
    """
    key_columns = ["employee_code", "territory"]
    row_number = F.row_number().over(
        Window.partitionBy(key_columns).orderBy(key_columns)
    )
    join_key = F.struct(*key_columns, row_number.alias("repeat")).alias("line")
    return published.select("*", join_key).join(
        computed.select("roster_id", join_key), "line", "left"
    )
