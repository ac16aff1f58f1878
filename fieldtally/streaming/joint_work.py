"""Streaming ingestion of joint-work logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldtally.operators.joint_work import (
    joint_work_counts,
    listed_names,
    monthly_companions,
)
from fieldtally.operators.relational import union_tables
from fieldtally.sinks.datasets import quarantine_records
from fieldtally.sinks.stored_table import StoredTable, partition_by_month
from fieldtally.sources.landed import LOG_FILE, filter_by_kind
from fieldtally.sources.logs import parse_log_rows, get_rejected_logs
from fieldtally.sources.tables import read_table, stream_table
from fieldtally.streaming.feed import Feed
from fieldtally.workspace import resolve_output_folder


def joint_work_feed(landed: DataFrame, rep_names: DataFrame, folder: str) -> Feed:
    """Build a feed that counts representatives accompanied per manager and month from landed logs.

    A second table tracks the names already seen, to deduplicate representatives across files.
    """
    spark = landed.sparkSession
    group_keys = ["manager", "month_start"]
    key_schema = "manager string, month_start date"
    companions = StoredTable(
        spark,
        f"{folder}/companions",
        f"{key_schema}, rep_name string, is_listed boolean",
        [*group_keys, "rep_name"],
        partition_by_month(),
    )
    counts = StoredTable(
        spark,
        f"{folder}/joint_work",
        f"{key_schema}, reps_worked bigint",
        group_keys,
        partition_by_month(),
    )

    def process_batch(logs: DataFrame, batch_id: int) -> None:
        path = f"{folder}/rejected_logs/batch={batch_id}"
        quarantine_records(
            get_rejected_logs(logs), path, "Logs without a required column"
        )
        incoming = monthly_companions(parse_log_rows(logs), listed_names(rep_names))
        upserted = companions.upsert(incoming, batch_id)
        merged = union_tables(
            upserted, companions.matching(upserted, group_keys, before=batch_id)
        ).distinct()
        counts.upsert(joint_work_counts(merged), batch_id)

    return Feed(filter_by_kind(landed, LOG_FILE), process_batch, counts)


def stream_joint_work(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process newly landed logs and return the updated joint-work counts."""
    landed = stream_table(spark, data_dir, "landed_files")
    rep_names = read_table(spark, data_dir, "rep_names")
    return joint_work_feed(
        landed, rep_names, resolve_output_folder(spark, output_dir)
    ).catch_up()
