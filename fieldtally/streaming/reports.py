"""Streaming upserts and aggregations of day reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldtally.functions.dates import truncate_to_month
from fieldtally.functions.predicates import all_not_null
from fieldtally.operators.effort import filter_eligible_reports, effort_totals
from fieldtally.plans.report_store import REPORT_COLUMNS, ReportStore
from fieldtally.sinks.stored_table import StoredTable, partition_by_month
from fieldtally.sources.landed import CRM_PAGE, filter_by_kind
from fieldtally.sources.tables import read_table, stream_table
from fieldtally.streaming.feed import Feed
from fieldtally.workspace import resolve_output_folder


def report_upserts_feed(daily_work: DataFrame, landed: DataFrame, folder: str) -> Feed:
    """Seed a table from ``daily_work`` and build a feed that merges landed CRM pages into it."""
    store = ReportStore(landed.sparkSession, f"{folder}/streamed_reports")
    store.start_from(daily_work)

    def process_batch(pages: DataFrame, batch_id: int) -> None:
        store.merge(pages, batch_id + 1)

    return Feed(filter_by_kind(landed, CRM_PAGE), process_batch, store.table)


def call_totals_feed(daily_work: DataFrame, folder: str) -> Feed:
    """Build a feed that aggregates report counts, field days and calls per employee and month."""
    keys = ["employee_code", "month_start"]
    reports = filter_eligible_reports(daily_work).filter(all_not_null("work_date"))
    totals = effort_totals(
        reports.withColumn("month_start", truncate_to_month("work_date")), keys
    )
    schema = totals.schema.toDDL()
    table = StoredTable(
        totals.sparkSession, f"{folder}/call_totals", schema, keys, partition_by_month()
    )
    return Feed(totals, table.upsert, table)


def stream_report_upserts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert records from newly landed pages and return all stored day reports."""
    feed = report_upserts_feed(
        read_table(spark, data_dir, "daily_work"),
        stream_table(spark, data_dir, "landed_files"),
        resolve_output_folder(spark, output_dir),
    )
    return feed.catch_up().select(*REPORT_COLUMNS, "file_id")


def stream_call_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process newly filed reports and return the updated month-to-date totals."""
    reports = stream_table(spark, data_dir, "daily_work")
    return call_totals_feed(
        reports, resolve_output_folder(spark, output_dir)
    ).catch_up()
