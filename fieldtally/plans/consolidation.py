"""The consolidation job: a year-to-date summary line for every area manager."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fieldtally.functions.text import has_text
from fieldtally.operators import consolidation
from fieldtally.operators.ordering import with_global_row_number
from fieldtally.operators.relational import preview
from fieldtally.plans.landed import report_workbook_problems
from fieldtally.sinks.datasets import apply_report_layout
from fieldtally.sinks.partitioned import read_parquet_by_key, write_parquet_by_key
from fieldtally.sinks.reports import Report, replace_sheet
from fieldtally.sources.headers import (
    NAME,
    DEFAULT_HEADER_RULES,
    HeaderRules,
    conform_sheet,
)
from fieldtally.sources.tables import read_table
from fieldtally.sources.workbooks import parse_sheet_rows
from fieldtally.workspace import materialize, resolve_output_folder, run_concurrently

logger = logging.getLogger(__name__)

SUMMARY_SHEET = "ABM Summary"
WORKBOOK_SUMMARIES = "ABM Summary by workbook"
PREVIEW_ROWS = 5

SUMMARY_LABELS = {
    "abm_name": "ABM Name",
    "call_days": "Call Days",
    "actual_dr_calls": "Actual DR Calls",
    "doctor_call_avg": "Doctor Call Avg",
    "tier2_freq_pct": "2PC Freq Cov %",
    "total_cov_pct": "Total DR Cov %",
}


@dataclass(frozen=True)
class PublishedSummary:
    """The summary with each row's ``position``, the count of blank names dropped, and a preview."""

    summary: DataFrame
    blank_rows: int
    first_rows: DataFrame


def summarize(sheet: DataFrame) -> DataFrame:
    """Summarize a sheet with standard column names, numbering the rows in manager name order."""
    summary = with_global_row_number(
        consolidation.consolidate(sheet), [NAME], "position"
    )
    return summary.select(
        NAME, "position", *consolidation.SUM_COLUMNS, *consolidation.AVG_COLUMNS
    )


def write_summary(
    summary: DataFrame, report: Report, template: Report | None = None
) -> None:
    """Write the summary sheet to the report, along with the other sheets of a template if given."""
    formatted = apply_report_layout(summary.orderBy("position"), SUMMARY_LABELS)
    replace_sheet(report, SUMMARY_SHEET, formatted, template)


def publish_summary(
    sheet: DataFrame,
    output_dir: str,
    template_dir: str | None = None,
    rules: HeaderRules = DEFAULT_HEADER_RULES,
) -> PublishedSummary:
    """Run the full job: consolidate a manager sheet and write the report to ``output_dir``."""
    spark = sheet.sparkSession
    sheet = conform_sheet(sheet, rules)
    summary = summarize(sheet)
    template = Report(spark, template_dir) if template_dir else None
    first_rows = preview(summary, ["position"], PREVIEW_ROWS)
    _, blank_row_count = run_concurrently(
        spark,
        lambda: write_summary(summary, Report(spark, output_dir), template),
        sheet.filter(~has_text(NAME)).count,
    )
    if blank_row_count:
        logger.warning("Dropped %d rows that name no manager", blank_row_count)
    return PublishedSummary(summary, blank_row_count, first_rows)


def consolidate_managers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and return the summary of the stored manager sheet, and show its first rows."""
    sheet = read_table(spark, data_dir, "manager_sheet")
    published = publish_summary(sheet, resolve_output_folder(spark, output_dir))
    published.first_rows.show(truncate=False)
    return published.summary


def consolidation_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return control totals for reconciling the manager summary with the source sheet."""
    sheet = conform_sheet(read_table(spark, data_dir, "manager_sheet"))
    return consolidation.consolidation_totals(sheet, consolidation.consolidate(sheet))


def consolidate_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: HeaderRules = DEFAULT_HEADER_RULES,
) -> DataFrame:
    """Publish and return a summary of each landed workbook, and report validation failures."""
    landed_files = read_table(spark, data_dir, "landed_files")
    output_path = resolve_output_folder(spark, output_dir)

    def publish_summaries() -> DataFrame:
        parsed_rows = parse_sheet_rows(landed_files, rules=rules)
        summaries = materialize(
            consolidation.consolidate(parsed_rows, within=["folder"])
        )
        write_parquet_by_key(
            summaries, f"{output_path}/{WORKBOOK_SUMMARIES}", "folder", [NAME]
        )
        return summaries

    summaries, _ = run_concurrently(
        spark,
        publish_summaries,
        lambda: report_workbook_problems(landed_files, output_path, rules=rules),
    )
    return summaries


def read_workbook_summary(
    spark: SparkSession, output_dir: str, workbook: str
) -> DataFrame:
    """Read the published summary of one workbook, sorted by manager name."""
    return read_parquet_by_key(
        spark, f"{output_dir}/{WORKBOOK_SUMMARIES}", "folder", workbook
    ).orderBy(NAME)
