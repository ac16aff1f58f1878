"""Queries that ingest landed files. Invalid files are quarantined and do not block the rest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fieldtally.sinks.datasets import quarantine_records
from fieldtally.sources import crm_pages, file_audit, logs, workbooks
from fieldtally.sources.headers import (
    NAME,
    SHEET_FIELDS,
    DEFAULT_HEADER_RULES,
    HeaderRules,
)
from fieldtally.sources.tables import read_table
from fieldtally.workspace import materialize, resolve_output_folder


def load_pages(landed: DataFrame, quarantine_path: str) -> DataFrame:
    """Parse the CRM pages once, quarantine unreadable pages and return records from the rest."""
    pages = materialize(crm_pages.parse_pages(landed))
    quarantine_records(
        crm_pages.get_invalid_pages(pages), quarantine_path, "Unreadable CRM pages"
    )
    return crm_pages.scan_records(pages)


def report_rejected_logs(landed: DataFrame, output_dir: str) -> int:
    """Report logs missing a required column and return their count."""
    path = f"{output_dir}/Rejected logs"
    return quarantine_records(
        logs.get_rejected_logs(landed), path, "Logs without a required column"
    )


def report_workbook_problems(
    landed: DataFrame,
    output_dir: str,
    required: Sequence[str] = (NAME,),
    rules: HeaderRules = DEFAULT_HEADER_RULES,
) -> int:
    """Report workbooks missing the manager sheet or some of its fields and return their count."""
    problems = workbooks.find_workbook_problems(landed, required, rules)
    path = f"{output_dir}/Workbook problems"
    return quarantine_records(
        problems, path, "Workbooks without the manager sheet or some of its fields"
    )


def scan_crm_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read daily reports from the landed CRM pages, flattening nested lookups into columns."""
    landed = read_table(spark, data_dir, "landed_files")
    return load_pages(landed, f"{resolve_output_folder(spark, output_dir)}/Bad pages")


def scan_log_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read entries from the landed joint-work logs, decoding each file with its own encoding."""
    landed = read_table(spark, data_dir, "landed_files")
    report_rejected_logs(landed, resolve_output_folder(spark, output_dir))
    return logs.parse_log_rows(landed)


def scan_name_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all landed name lists into a single list of representatives."""
    return logs.parse_name_lists(read_table(spark, data_dir, "landed_files"))


def workbook_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each landed workbook's sheets and flag whether the manager sheet is present."""
    return workbooks.workbook_sheets(read_table(spark, data_dir, "landed_files"))


def resolve_sheet_headers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map each standard field to its source header for every landed manager sheet."""
    headers = materialize(
        workbooks.sheet_headers(read_table(spark, data_dir, "landed_files"))
    )
    unmatched_fields = headers.filter("header IS NULL").select("file_id", "field")
    path = f"{resolve_output_folder(spark, output_dir)}/Fields not found"
    quarantine_records(unmatched_fields, path, "Fields without a matching header")
    return headers


def scan_manager_sheets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read all landed manager sheets with standard column names, leaving values as strings."""
    landed = read_table(spark, data_dir, "landed_files")
    report_workbook_problems(landed, resolve_output_folder(spark, output_dir))
    return workbooks.parse_sheet_rows(landed).select(
        "file_id", "position", "folder", *SHEET_FIELDS
    )


def landed_file_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the audit result for every landed file and copy failed files to quarantine."""
    audit = file_audit.audit_files(read_table(spark, data_dir, "landed_files"))
    path = f"{resolve_output_folder(spark, output_dir)}/Quarantine"
    quarantine_records(audit.failed, path, "Files that failed the audit")
    return audit.files
