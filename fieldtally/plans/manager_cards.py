"""The manager card job and queries on its inputs: the manager sheet and the joint-work log."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fieldtally.operators import cards, joint_work
from fieldtally.operators.cards import DEFAULT_LAYOUT, CardLayout
from fieldtally.operators.joint_days import verify_joint_days
from fieldtally.operators.relational import get_original_headers, require_columns
from fieldtally.plans.landed import report_rejected_logs, report_workbook_problems
from fieldtally.settings import DEFAULTS, Settings
from fieldtally.sinks.card_store import CardStore
from fieldtally.sinks.datasets import write_csv
from fieldtally.sinks.partitioned import (
    read_all_partitions,
    read_parquet_by_key,
    write_parquet_by_key,
)
from fieldtally.sources.headers import (
    MONTH,
    NAME,
    DEFAULT_HEADER_RULES,
    HeaderRules,
    conform_sheet,
)
from fieldtally.sources.logs import conform_log, parse_log_rows, parse_name_lists
from fieldtally.sources.tables import Tables, read_table
from fieldtally.sources.workbooks import parse_sheet_rows
from fieldtally.workspace import materialize, resolve_output_folder, run_concurrently

JOINT_SHEET = "ABM Joint Work"
CARDS = "ABM Cards"
YEAR_CARDS = "ABM Cards by month"

# Output headers for the published sheet. Unmapped columns keep their original headers.
JOINT_SHEET_LABELS = {
    "manager": "ABM Name",
    "month_start": "Month Start",
    "month_label": "Month Start Formatted",
    "call_days": "No. of Days",
    "actual_dr_calls": "No. of Calls",
    "tier2_freq_pct": "2 PC %Coverage",
    "total_cov_pct": "%Total Coverage",
    "reps_worked": "No. of TBMs Worked",
}

_CLEAN_COLUMNS = (
    "row_id",
    "manager",
    "month_start",
    "month_label",
    *cards.SHEET_METRICS,
)


@dataclass(frozen=True)
class PublishedCards:
    """Card metrics (one row per manager) and the output path, partitioned by manager."""

    cards: DataFrame
    path: str

    @property
    def cells(self) -> DataFrame:
        """The cells of all cards, read back from the output path."""
        schema = cards.card_cells(self.cards).schema
        return read_all_partitions(self.cards.sparkSession, self.path, schema)


def build_joint_sheet(
    sheet: DataFrame,
    log: DataFrame,
    rep_names: DataFrame,
    rules: HeaderRules = DEFAULT_HEADER_RULES,
) -> DataFrame:
    """Clean the sheet and add joint-work counts. Raise if an input lacks a required column."""
    sheet = require_columns(conform_sheet(sheet, rules), [MONTH], "The manager sheet")
    companions = joint_work.monthly_companions(
        conform_log(log), joint_work.listed_names(rep_names)
    )
    counts = joint_work.joint_work_counts(companions)
    return materialize(cards.attach_joint_work(cards.clean_sheet(sheet), counts))


def publish_joint_sheet(rows: DataFrame, output_dir: str) -> None:
    """Write all columns of the ``build_joint_sheet`` result to CSV using their output headers."""
    labelled_df = rows.toDF(
        *map(JOINT_SHEET_LABELS.get, rows.columns, get_original_headers(rows))
    )
    write_csv(labelled_df, f"{output_dir}/{JOINT_SHEET}")


def publish_cards(
    sheet: DataFrame,
    log: DataFrame,
    rep_names: DataFrame,
    output_dir: str,
    layout: CardLayout = DEFAULT_LAYOUT,
    rules: HeaderRules = DEFAULT_HEADER_RULES,
) -> PublishedCards:
    """Run the full card job, overwriting the joint-work sheet and every manager's card."""
    joint_sheet_df = build_joint_sheet(sheet, log, rep_names, rules)

    def write_cards() -> PublishedCards:
        metrics_df = materialize(cards.manager_cards(joint_sheet_df))
        path = f"{output_dir}/{CARDS}"
        write_parquet_by_key(
            cards.card_cells(metrics_df, layout), path, "manager", ["row_no"]
        )
        return PublishedCards(metrics_df, path)

    published, _ = run_concurrently(
        joint_sheet_df.sparkSession,
        write_cards,
        partial(publish_joint_sheet, joint_sheet_df, output_dir),
    )
    return published


def fill_cards(
    sheet: DataFrame,
    log: DataFrame,
    rep_names: DataFrame,
    output_dir: str,
    months: Sequence[date],
    layout: CardLayout = DEFAULT_LAYOUT,
    rules: HeaderRules = DEFAULT_HEADER_RULES,
) -> CardStore:
    """Put each month's year-to-date figures into its column of the cards kept in ``output_dir``.

    The cards' other cells stay, so months can be filled singly, together or again.
    """
    month_columns = list(layout.columns_of(months).values())
    cells_df = cards.month_cells(
        build_joint_sheet(sheet, log, rep_names, rules), months, layout
    )
    store = CardStore(sheet.sparkSession, f"{output_dir}/{YEAR_CARDS}")
    store.put(cells_df, clear_columns=month_columns)
    return store


def read_card(spark: SparkSession, output_dir: str, manager: str) -> DataFrame:
    """Read the cells of one published card, keyed by the manager's normalized name."""
    return read_parquet_by_key(spark, f"{output_dir}/{CARDS}", "manager", manager)


def manager_cards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the card job on the stored tables, and return each manager's year-to-date figures."""
    return publish_cards(
        *_load_inputs(spark, data_dir), resolve_output_folder(spark, output_dir)
    ).cards


def card_cells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the card job on the stored tables and return the written cells of all cards."""
    return publish_cards(
        *_load_inputs(spark, data_dir), resolve_output_folder(spark, output_dir)
    ).cells


def fill_card_months(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    layout: CardLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Backfill manager cards from January through the reporting month and return all cells."""
    end_month = settings.period.month_start
    months = [
        end_month.replace(month=month_num)
        for month_num in range(1, end_month.month + 1)
    ]
    folder = resolve_output_folder(spark, output_dir)
    return fill_cards(*_load_inputs(spark, data_dir), folder, months, layout).cells()


def manager_cards_from_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the card job on all valid landed files. Invalid files are reported and skipped."""
    landed_df = read_table(spark, data_dir, "landed_files")
    folder = resolve_output_folder(spark, output_dir)
    required_fields = (NAME, MONTH)

    def publish() -> PublishedCards:
        sheet = parse_sheet_rows(landed_df, required_fields).drop("missing_fields")
        return publish_cards(
            sheet, parse_log_rows(landed_df), parse_name_lists(landed_df), folder
        )

    published, *_ = run_concurrently(
        spark,
        publish,
        partial(report_workbook_problems, landed_df, folder, required_fields),
        partial(report_rejected_logs, landed_df, folder),
    )
    return published.cards


def manager_joint_work(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and return the sheet with the number of representatives accompanied each month."""
    joint_sheet_df = build_joint_sheet(*_load_inputs(spark, data_dir))
    publish_joint_sheet(joint_sheet_df, resolve_output_folder(spark, output_dir))
    return joint_sheet_df.select(*_CLEAN_COLUMNS, "reps_worked")


def clean_manager_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize names and parse months and numeric metrics in the manually maintained sheet."""
    sheet = conform_sheet(read_table(spark, data_dir, "manager_sheet"))
    return cards.clean_sheet(sheet).select(*_CLEAN_COLUMNS)


def joint_work_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct listed representatives each manager accompanied per month."""
    companions = joint_work.monthly_companions(
        *_load_log_and_rep_names(spark, data_dir)
    )
    return joint_work.joint_work_counts(companions)


def joint_work_companions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return joint-work frequency and recency per manager and rep, to identify overdue reps."""
    return joint_work.joint_work_companions(*_load_log_and_rep_names(spark, data_dir))


def joint_work_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each logged joint-work day that counts toward a card against CRM records."""
    tables = Tables(spark, data_dir)
    crm_tables = tables["roster"], tables["daily_work"], tables["visits"]
    return verify_joint_days(*_load_log_and_rep_names(spark, data_dir), *crm_tables)


def unlisted_companions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return uncredited logged names missing from the rep list, with suggested typo corrections."""
    return joint_work.unlisted_companions(*_load_log_and_rep_names(spark, data_dir))


def _load_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    tables = Tables(spark, data_dir)
    return tables["manager_sheet"], tables["joint_work"], tables["rep_names"]


def _load_log_and_rep_names(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    tables = Tables(spark, data_dir)
    return conform_log(tables["joint_work"]), joint_work.listed_names(
        tables["rep_names"]
    )
