"""Read landed exports as raw bytes, one row per file, and parse the records of CSV files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.functions.evaluation import evaluate_once
from fieldtally.functions.payloads import (
    parse_csv_record,
    split_csv_fields,
    parse_csv_header,
    split_csv_records,
    split_csv_data_records,
    unquote,
)
from fieldtally.operators.joins import lookup_join
from fieldtally.operators.ordering import with_global_row_number
from fieldtally.paths import escape_glob, find_paths

CRM_PAGE = "crm_page"
LOG_FILE = "log_csv"
NAME_LIST = "name_csv"
SHEET_FILE = "sheet_csv"


def read_landing_folder(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """Read all files under ``root`` into a DataFrame with the ``landed_files`` schema.

    ``file_id`` is assigned in order of landing time, then path. ``folder`` is the full directory
    path relative to ``root``, so workbooks with the same name do not collide.
    """
    files = spark.read.format("binaryFile").load(
        escape_glob(root), recursiveFileLookup=True
    )
    listing = files.select("modificationTime", "path")
    ids = with_global_row_number(listing, listing.columns, "file_id").select(
        "path", "file_id"
    )
    (qualified_root,) = find_paths(spark, escape_glob(root))
    relative_path = F.substr("path", F.lit(len(qualified_root.rstrip("/")) + 2))
    return lookup_join(files, ids, ["path"]).select(
        "file_id",
        F.lit(kind).alias("kind"),
        F.regexp_extract(relative_path, "(?s)(.*)/", 1).alias("folder"),
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("modificationTime").alias("landed_at"),
        F.col("content").alias("payload"),
    )


def filter_by_kind(landed: DataFrame, kind: str) -> DataFrame:
    return landed.filter(F.col("kind") == kind)


def with_header(files: DataFrame) -> DataFrame:
    """Add ``header``, the column names of each CSV file."""
    header = F.when(F.col("kind") != CRM_PAGE, parse_csv_header(F.col("payload")))
    return files.withColumn("header", evaluate_once(header))


def place_of(name: str) -> Column:
    """Return the 1-based position of the first exact match for ``name`` in ``header``, or null."""
    return F.nullifzero(F.array_position("header", name))


def parse_csv_rows(
    files: DataFrame, positions: Mapping[str, Column], keep_cols: Sequence[str]
) -> DataFrame:
    """Explode CSV files into one row per data record, with a 1-based ``position``.

    ``positions`` maps each output column to its field position in the file's records. The columns
    in ``keep_cols`` are passed through from the input row.
    """
    with_positions = files.withColumn(
        "places", F.array(*positions.values()).cast("array<int>")
    )
    record = F.posexplode(split_csv_records(F.col("payload"))).alias(
        "position", "record"
    )
    cells = F.transform("places", lambda pos: unquote(F.try_element_at("fields", pos)))
    return (
        with_positions.select(*keep_cols, "places", record)
        .filter("position > 0")
        .withColumn("fields", evaluate_once(split_csv_fields("record")))
        .withColumn("cells", evaluate_once(cells))
        .selectExpr(
            *keep_cols,
            "position",
            *(f"cells[{i}] AS {name}" for i, name in enumerate(positions)),
        )
    )


def parse_csv_cells(
    files: DataFrame, keep_cols: Sequence[str], numbers: Column | None = None
) -> DataFrame:
    """Explode CSV files into one row per data record, with a ``cells`` array aligned to ``header``.

    ``position`` is the 1-based record number, or comes from the file's ``numbers`` array if given.
    """

    def with_position(record: Column, index: Column) -> Column:
        position = index + 1 if numbers is None else F.get(numbers, index)
        return F.struct(position.alias("position"), record.alias("record"))

    records = F.inline(
        F.transform(split_csv_data_records(F.col("payload")), with_position)
    )
    rows = files.select(*keep_cols, F.size("header").alias("width"), records)
    cells = evaluate_once(parse_csv_record(F.col("record"), F.col("width")))
    return rows.select(*keep_cols, "position", cells.alias("cells"))
