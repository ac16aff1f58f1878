"""The year-to-date sheet: every month's representative figures, tagged with the area manager."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fieldtally.functions.dates import truncate_to_month
from fieldtally.operators import extracts
from fieldtally.operators.coverage import coverage_scorecard
from fieldtally.operators.effort import filter_eligible_reports, effort_totals
from fieldtally.operators.hierarchy import resolve_parents
from fieldtally.operators.joins import lookup_join
from fieldtally.operators.relational import merge_metrics
from fieldtally.operators.scorecards import attach_metrics, with_call_average
from fieldtally.paths import escape_glob
from fieldtally.plans.consolidation import publish_summary
from fieldtally.settings import DEFAULTS, REP, Settings
from fieldtally.sinks.overwrite import create_overwrite_writer
from fieldtally.sources.tables import Tables
from fieldtally.workspace import resolve_output_folder

_KEYS = ("employee_code", "month_start")
_METRICS = (
    "call_days",
    "actual_calls",
    "call_average",
    "tier2_met_pct",
    "coverage_pct",
)


def get_reported_months(daily_work: DataFrame, settings: Settings) -> list[date]:
    """Return the months from January to the period in which the companies have daily reports."""
    period = settings.period
    reports = extracts.filter_by_company(daily_work, settings.companies)
    ytd_reports = reports.filter(
        F.col("work_date").between(date(period.year, 1, 1), period.end)
    )
    months = ytd_reports.select(truncate_to_month("work_date")).distinct()
    return sorted(month for (month,) in months.collect())


def compute_monthly_metrics(
    tables: Mapping[str, DataFrame], months: Sequence[date], settings: Settings
) -> DataFrame:
    """Compute the sheet's rows for the given month start dates, in one pass over each table.

    Each month is scored against the roster and doctor assignments as of month end.
    """
    companies = settings.companies
    end = settings.period.end
    if any(month.day != 1 or month.year != end.year or month > end for month in months):
        raise ValueError(
            f"Months must be given by their first day, from January up to {end}"
        )
    exploded_months = F.explode(F.lit(sorted(set(months))).cast("array<date>"))
    month_end = F.least(F.last_day("month_start"), F.lit(end))

    def load_fact_table(table_name: str) -> DataFrame:
        df = extracts.filter_by_company(tables[table_name], companies)
        df = df.filter(F.col("work_date").between(min(months, default=end), end))
        return df.withColumn("month_start", truncate_to_month("work_date"))

    assignments = extracts.filter_doctor_assignments(
        extracts.filter_by_company(tables["assignments"], companies)
    )
    assignments = assignments.withColumn("month_start", exploded_months).filter(
        extracts.is_effective_on(month_end)
    )
    visits = extracts.filter_scored_calls(load_fact_table("visits"))
    metrics = merge_metrics(
        _KEYS,
        with_call_average(
            effort_totals(filter_eligible_reports(load_fact_table("daily_work")), _KEYS)
        ),
        coverage_scorecard(visits, assignments, _KEYS, settings.count_doctors_once),
    )

    id_cols = ["roster_id", "employee_code", "division"]
    nodes = resolve_parents(
        tables["org_nodes"], tables["roster"], settings.foreign_division_names
    )
    reps = extracts.active_roster(tables["roster"], end, companies, [REP])
    reps = reps.select(*id_cols, "territory", "joined_on")
    managers = nodes.selectExpr("node_code AS territory", "parent_name AS abm_name")
    reps = lookup_join(reps, managers, ["territory"])
    spine = reps.withColumn("month_start", exploded_months).filter(
        F.col("joined_on") <= month_end
    )
    sheet = attach_metrics(spine, metrics.select(*_KEYS, *_METRICS), _KEYS)
    return sheet.select("month_start", *id_cols, "abm_name", *_METRICS)


def backfill(
    tables: Mapping[str, DataFrame],
    months: Sequence[date],
    output_dir: str,
    settings: Settings,
) -> DataFrame:
    """Overwrite only the given months' partitions and return the full stored sheet."""
    df = compute_monthly_metrics(tables, months, settings)
    spark = df.sparkSession
    path = f"{output_dir}/Year to date - {settings.period.year}"
    observation = Observation()
    writer = df.observe(
        observation, F.collect_set(F.month("month_start")).alias("months")
    ).write
    writer.option("partitionOverwriteMode", "dynamic").parquet(
        path, "overwrite", "month_start"
    )
    # Dynamic partition overwrite skips months with no new rows, so clear their stale data here.
    for month in months:
        if month.month not in observation.get["months"]:
            partition_path = f"{path}/month_start={month}"
            create_overwrite_writer(
                df.drop("month_start").limit(0), partition_path
            ).parquet(partition_path)
    return spark.read.schema(df.schema).parquet(escape_glob(path)).select(*df.columns)


def as_manager_sheet(sheet: DataFrame) -> DataFrame:
    """Rename the sheet's columns to match the schema the card and consolidation jobs expect."""
    return sheet.withColumnsRenamed(
        {
            "actual_calls": "actual_dr_calls",
            "call_average": "doctor_call_avg",
            "tier2_met_pct": "tier2_freq_pct",
            "coverage_pct": "total_cov_pct",
        }
    )


def year_to_date_sheet(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write and return the sheet for all reported months of the year up to the period."""
    tables = Tables(spark, data_dir)
    months = get_reported_months(tables["daily_work"], settings)
    return backfill(tables, months, resolve_output_folder(spark, output_dir), settings)


def consolidate_year_to_date(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish and return the area manager summary from CRM metrics instead of a manual sheet."""
    folder = resolve_output_folder(spark, output_dir)
    sheet = as_manager_sheet(year_to_date_sheet(spark, data_dir, settings, folder))
    return publish_summary(
        sheet, f"{folder}/Consolidated - {settings.period.year}"
    ).summary
