"""Parse CSV exports of joint-work logs and representative name lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.functions.payloads import detect_encoding
from fieldtally.functions.text import normalize_name
from fieldtally.operators.relational import require_columns
from fieldtally.sources.landed import (
    LOG_FILE,
    NAME_LIST,
    parse_csv_rows,
    filter_by_kind,
    place_of,
    with_header,
)

# Maps each log column to the exact header required in an export.
LOG_HEADERS = {
    "user_full_name": "User: Full Name",
    "work_with": "Work With",
    "log_date": "Date",
}


def conform_log(log: DataFrame) -> DataFrame:
    """Select the three log columns, renaming export headers to the standard names if needed."""
    rename_map = {
        header: name for name, header in LOG_HEADERS.items() if name not in log.columns
    }
    # If a header is duplicated, rename only its first occurrence.
    renamed = log.toDF(*(rename_map.pop(column, column) for column in log.columns))
    return require_columns(renamed, list(LOG_HEADERS), "The joint-work log").select(
        *LOG_HEADERS
    )


def missing_log_headers() -> Column:
    """Return the required headers missing from a file's ``header``."""
    return F.array_except(F.lit(list(LOG_HEADERS.values())), "header")


def get_rejected_logs(landed: DataFrame) -> DataFrame:
    """Return landed logs that lack required headers, along with their ``missing_columns``."""
    logs = with_header(filter_by_kind(landed, LOG_FILE)).select(
        "file_id", "folder", "file_name", missing_log_headers().alias("missing_columns")
    )
    return logs.filter(F.size("missing_columns") > 0)


def parse_log_rows(landed: DataFrame) -> DataFrame:
    """Parse the raw records of all valid landed logs, regardless of column order."""
    logs = with_header(filter_by_kind(landed, LOG_FILE)).filter(
        F.size(missing_log_headers()) == 0
    )
    positions = {name: place_of(header) for name, header in LOG_HEADERS.items()}
    with_encoding = logs.withColumn("encoding", detect_encoding(F.col("payload")))
    rows = parse_csv_rows(with_encoding, positions, ["file_id", "encoding"])
    return rows.select("file_id", "position", "encoding", *LOG_HEADERS)


def parse_name_lists(landed: DataFrame) -> DataFrame:
    """Count entries and files per normalized name in the first column of the landed name lists."""
    cells = parse_csv_rows(
        filter_by_kind(landed, NAME_LIST), {"name": F.lit(1)}, ["file_id"]
    )
    names = cells.withColumn("rep_name", normalize_name("name")).filter(
        "rep_name != ''"
    )
    return names.groupBy("rep_name").agg(
        F.count("*").alias("entries"), F.count_distinct("file_id").alias("files")
    )
