"""Command-line interface with one subcommand per scheduled job."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial
from pathlib import Path
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from fieldtally.operators.cards import DEFAULT_LAYOUT, CardLayout
from fieldtally.operators.relational import MissingColumnsError
from fieldtally.plans import (
    consolidation,
    crm_exports,
    input_audit,
    landed,
    manager_cards,
    monthly_run,
    report_store,
    restatement,
    sheet_intake,
    workbook_reports,
)
from fieldtally.plans.month import Month
from fieldtally.plans.scorecards import rerun_month
from fieldtally.plans.year_to_date import year_to_date_sheet
from fieldtally.session import build_session
from fieldtally.settings import DEFAULTS, Period, Settings
from fieldtally.sinks.reports import Report
from fieldtally.sources.csv_files import scan_csv_strict, scan_first_column
from fieldtally.sources.footers import validate_file_schemas
from fieldtally.sources.headers import DEFAULT_HEADER_RULES, HeaderRules
from fieldtally.sources.logs import LOG_HEADERS
from fieldtally.sources.workbooks import MANAGER_SHEET, MissingSheetError
from fieldtally.streaming import joint_work, reports, visits
from fieldtally.streaming.crm_exports import stream_crm_exports
from fieldtally.workspace import UnsharedStorageError

_USER_ERRORS = (
    MissingColumnsError,
    MissingSheetError,
    UnsharedStorageError,
    FileNotFoundError,
    FileExistsError,
)

_STREAMS = {
    "reports": reports.stream_report_upserts,
    "call-totals": reports.stream_call_totals,
    "daily-visits": visits.stream_daily_visits,
    "attainment": visits.stream_frequency_attainment,
    "plan-matches": visits.stream_plan_matches,
    "joint-work": joint_work.stream_joint_work,
    "crm-exports": stream_crm_exports,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and print the first rows of its result."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    spark = SparkSession.getActiveSession() or build_session()
    try:
        args.job(spark, args).show(truncate=False)
    except _USER_ERRORS as error:
        raise SystemExit(f"fieldtally: {error}") from error
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        path = error.getMessageParameters()["path"]
        raise SystemExit(f"fieldtally: no input at {path}") from error


def _run_monthly(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish a month's extracts, scorecards, reports and summaries."""
    settings = replace(_build_settings(args), business_labels=args.labels)
    if args.from_pages:
        return crm_exports.monthly_run_from_pages(
            spark, args.data, settings, args.output
        )
    return monthly_run.monthly_kpi_run(spark, args.data, settings, args.output)


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the paginated CRM exports into tables and report incomplete exports."""
    crm_exports.load_crm_exports(spark, args.data, args.output)
    return crm_exports.export_completeness(spark, args.data).filter("NOT complete")


def _run_workbooks(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Generate joint-work counts and a summary for each landed workbook."""
    workbook_reports.workbook_joint_work(spark, args.data, args.output)
    return workbook_reports.consolidate_into_templates(spark, args.data, args.output)


def _run_rerun(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Republish a representative scorecard and report the rows that changed."""
    month = Month.load(spark, args.data, _build_settings(args))
    return rerun_month(month, args.output, args.baseline).filter("changed")


def _run_restate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge the exports into the tables, republish a month, and count the restated metrics."""
    restate = restatement.merge_exports_and_restate
    settings = _build_settings(args)
    changes_df = restate(spark, args.data, settings, args.output)
    return changes_df.groupBy("dataset", "change").count().orderBy("dataset", "change")


def _run_explain(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Audit which records a month's scorecards include and list those that need correction."""
    settings = _build_settings(args)
    audit_df = input_audit.scorecard_input_audit(
        spark, args.data, settings, args.output
    )
    by_source = audit_df.groupBy("reason").pivot(
        "source", list(input_audit.RULES_BY_SOURCE)
    )
    return by_source.sum("row_count").fillna(0).orderBy("reason")


def _run_sheets(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the landed manager sheets and retry the quarantined ones."""
    replay = sheet_intake.replay_rejected_sheets
    files_df = replay(spark, args.data, args.output, args.headers)
    return files_df.groupBy("outcome").count().orderBy("outcome")


def _run_year_to_date(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the representatives' metrics for each month of the year to date."""
    sheet_df = year_to_date_sheet(spark, args.data, _build_settings(args), args.output)
    return sheet_df.groupBy("month_start").count().orderBy("month_start")


def _run_audit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Validate the landed files and quarantine those that cannot be loaded."""
    audit_df = landed.landed_file_audit(spark, args.data, args.output)
    return audit_df.groupBy("kind", "verdict").count().orderBy("kind", "verdict")


def _run_merge(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Upsert the landed CRM pages into the stored daily reports."""
    reports = report_store.upsert_daily_work(spark, args.data, args.output)
    return reports.groupBy("outcome").count()


def _run_follow(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Incrementally update a streaming table with the data received since the last run."""
    return _STREAMS[args.feed](spark, args.data, args.output)


def _run_cards(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish a year-to-date card for every area manager, or fill months into the stored ones."""
    log_columns = [*LOG_HEADERS, *LOG_HEADERS.values()]
    log_df = _read(spark, args.log, partial(scan_csv_strict, needed=log_columns))
    names_df = _read(spark, args.names, partial(scan_first_column, name="tbm_name"))
    job_args = _sheet(spark, args), log_df, names_df, args.output
    if not args.months:
        return manager_cards.publish_cards(*job_args, args.layout, args.headers).cards
    months = [period.start for period in args.months]
    return manager_cards.fill_cards(
        *job_args, months, args.layout, args.headers
    ).cells()


def _run_consolidate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish a year-to-date summary line for every area manager."""
    rules = replace(args.headers, loose=args.loose_headers or args.headers.loose)
    published = consolidation.publish_summary(
        _sheet(spark, args), args.output, args.template, rules
    )
    return published.first_rows


def _build_parser() -> argparse.ArgumentParser:
    output = argparse.ArgumentParser(add_help=False)
    output.add_argument("--output", required=True, help="folder to publish to")

    tables = argparse.ArgumentParser(add_help=False, parents=[output])
    tables.add_argument(
        "--data", required=True, help="folder that holds <table>.parquet"
    )

    month = argparse.ArgumentParser(add_help=False, parents=[tables])
    month.add_argument("--month", required=True, type=_parse_period, metavar="YYYY-MM")
    month.add_argument(
        "--companies", nargs="+", default=DEFAULTS.companies, metavar="CODE"
    )
    month.add_argument(
        "--legacy-leave", action="store_true", help="count leave by the older rules"
    )

    monthly = argparse.ArgumentParser(add_help=False, parents=[month])
    monthly.add_argument(
        "--from-pages", action="store_true", help="start from the paged exports"
    )
    monthly.add_argument(
        "--labels", action="store_true", help="give extracts business labels"
    )

    rerun = argparse.ArgumentParser(add_help=False, parents=[month])
    rerun.add_argument(
        "--baseline", type=int, default=1, help="which publication to compare with"
    )

    feed = argparse.ArgumentParser(add_help=False, parents=[tables])
    feed.add_argument("--feed", required=True, choices=_STREAMS)

    headers = argparse.ArgumentParser(add_help=False)
    headers.add_argument(
        "--headers",
        type=partial(_load_json_config, HeaderRules),
        default=DEFAULT_HEADER_RULES,
        help="JSON file with exact headers and aliases for the sheet's fields",
    )
    intake = argparse.ArgumentParser(add_help=False, parents=[tables, headers])

    sheet = argparse.ArgumentParser(add_help=False, parents=[output, headers])
    source = sheet.add_mutually_exclusive_group(required=True)
    source.add_argument("--sheet", help="the manager sheet, as *.csv or Parquet")
    source.add_argument(
        "--workbook", help=f"a folder of sheets, one of them {MANAGER_SHEET}"
    )

    cards = argparse.ArgumentParser(add_help=False, parents=[sheet])
    cards.add_argument(
        "--log", required=True, help="the joint-work log, as *.csv or Parquet"
    )
    cards.add_argument(
        "--names", required=True, help="the representatives, as *.csv or Parquet"
    )
    cards.add_argument("--months", nargs="+", type=_parse_period, metavar="YYYY-MM")
    cards.add_argument(
        "--layout",
        type=partial(_load_json_config, _build_card_layout),
        default=DEFAULT_LAYOUT,
        help="JSON file with the places of the card's title, rows and columns",
    )

    summary = argparse.ArgumentParser(add_help=False, parents=[sheet])
    summary.add_argument(
        "--template", help="a report whose other sheets are copied to the output"
    )
    summary.add_argument(
        "--loose-headers", action="store_true", help="use the older header rule"
    )

    parser = argparse.ArgumentParser(prog="fieldtally")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job, parent_parser in [
        ("monthly", _run_monthly, monthly),
        ("rerun", _run_rerun, rerun),
        ("restate", _run_restate, month),
        ("explain", _run_explain, month),
        ("year-to-date", _run_year_to_date, month),
        ("cards", _run_cards, cards),
        ("consolidate", _run_consolidate, summary),
        ("workbooks", _run_workbooks, tables),
        ("sheets", _run_sheets, intake),
        ("load", _load, tables),
        ("audit", _run_audit, tables),
        ("merge", _run_merge, tables),
        ("follow", _run_follow, feed),
    ]:
        subparsers.add_parser(
            name, help=job.__doc__, parents=[parent_parser]
        ).set_defaults(job=job)
    return parser


def _parse_period(text: str) -> Period:
    try:
        month_start = datetime.strptime(text, "%Y-%m")
    except ValueError:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a month like 2025-11"
        ) from None
    return Period.of_month(month_start.year, month_start.month)


def _load_json_config(factory: Callable[..., Any], path: str) -> Any:
    try:
        return factory(**json.loads(Path(path).read_text(encoding="utf-8")))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"{path}: {error}") from None


def _build_card_layout(**places: Any) -> CardLayout:
    months = places.pop("months", DEFAULT_LAYOUT.months)
    return CardLayout(
        months={int(month): column for month, column in months.items()}, **places
    )


def _build_settings(args: argparse.Namespace) -> Settings:
    companies = tuple(args.companies)
    return Settings(args.month, companies, legacy_leave=args.legacy_leave)


def _sheet(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.workbook:
        return Report(spark, args.workbook).read(MANAGER_SHEET)
    return _read(spark, args.sheet, scan_csv_strict)


def _read(
    spark: SparkSession, path: str, csv_reader: Callable[[SparkSession, str], DataFrame]
) -> DataFrame:
    if path.lower().endswith((".csv", ".csv.gz", ".csv.bz2")):
        return csv_reader(spark, path)
    return validate_file_schemas(spark.read.parquet(path), path, "The input")
