"""Write and read many small workbooks with per-sheet schemas, in a single Spark job each.

    <path>/for_workbook=<name>/for_sheet=<name>/part-*   one UTF-8 CSV file with a header row

Each sheet corresponds to one landed file, so it is written and read by a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.functions.evaluation import evaluate_once
from fieldtally.functions.payloads import parse_csv_header
from fieldtally.paths import escape_glob, is_folder
from fieldtally.sinks.partitioned import safe_folder_name, get_partition_path
from fieldtally.sinks.small_files import read_small_files, write_small_files
from fieldtally.sources.csv_files import scan_csv

_PARTITION_COLUMNS = ["for_workbook", "for_sheet"]


def to_csv_line(cells: Column) -> Column:
    """Serialize an array of strings as a CSV record.

    A single empty cell is quoted so that readers do not skip it as a blank line.
    """

    def escape_cell(cell: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(cell, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(cell.rlike(r'[",\r\n\ufeff]'), quoted).otherwise(cell)

    return F.regexp_replace(
        F.array_join(F.transform(cells, escape_cell), ",", ""), r"\A\z", '""'
    )


def write_workbooks(lines: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the ``text`` of each ``workbook`` and ``sheet``, sorted by ``order``."""
    write_small_files(_with_partition_columns(lines), path, _PARTITION_COLUMNS, "order")


def read_workbooks(manifest: DataFrame, path: str) -> DataFrame:
    """Read each sheet's ``payload`` and ``header``, joined to its row in ``manifest``.

    The original names cannot be recovered from folder names, so ``manifest`` lists each expected
    ``workbook`` and ``sheet``. Its columns are null for unlisted sheets.
    """
    files = read_small_files(manifest.sparkSession, path, _PARTITION_COLUMNS)
    sheets = files.join(
        _with_partition_columns(manifest), _PARTITION_COLUMNS, "left"
    ).drop(*_PARTITION_COLUMNS)
    return sheets.withColumn(
        "header", evaluate_once(parse_csv_header(F.col("payload")))
    )


def read_workbook_sheet(
    spark: SparkSession, path: str, workbook: str, sheet: str
) -> DataFrame:
    """Read one sheet with its headers as column names, scanning only its partition folder."""
    folder = get_partition_path(
        spark, get_partition_path(spark, path, "workbook", workbook), "sheet", sheet
    )
    if not is_folder(spark, folder):
        raise FileNotFoundError(f"{path} holds no sheet {sheet!r} of {workbook!r}")
    return scan_csv(spark, escape_glob(folder))


def _with_partition_columns(df: DataFrame) -> DataFrame:
    folder_names = (safe_folder_name(F.col(key)) for key in ("workbook", "sheet"))
    return df.withColumns(dict(zip(_PARTITION_COLUMNS, folder_names)))
