"""Workbook-style reports, each stored as a folder with one dataset per sheet."""

from __future__ import annotations

import logging
import re
from dataclasses import dataclass
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.operators.relational import MissingColumnsError, union_tables
from fieldtally.paths import count_paths, escape_glob, find_paths, is_folder
from fieldtally.sinks.datasets import CSV_DIALECT, preserve_headers, write_csv
from fieldtally.sinks.overwrite import create_overwrite_writer
from fieldtally.sources.csv_files import read_csv_with_header, scan_csv_strict
from fieldtally.sources.footers import validate_file_schemas
from fieldtally.sources.workbooks import MissingSheetError
from fieldtally.workspace import run_concurrently

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Report:
    """A report stored in ``folder``, which need not exist yet.

    A sheet is either a dataset folder (Parquet or CSV with headers) or a single ``<sheet>.csv``
    file exported from a spreadsheet.
    """

    spark: SparkSession
    folder: str

    def sheets(self) -> list[str]:
        """Return the sorted names of the existing sheets."""
        entries = find_paths(self.spark, f"{escape_glob(self.folder)}/[!_.]*")
        sheet_paths = (
            path
            for path in entries
            if path.endswith(".csv") or is_folder(self.spark, path)
        )
        return sorted(
            {path.rpartition("/")[2].removesuffix(".csv") for path in sheet_paths}
        )

    def read(self, sheet: str) -> DataFrame:
        """Read a sheet, or raise ``MissingSheetError`` listing the available sheets."""
        if sheet not in (available_sheets := self.sheets()):
            raise MissingSheetError(self.folder, sheet, available_sheets)
        path = escape_glob(f"{self.folder}/{sheet}")
        if count_paths(self.spark, path + "{,.csv}") > 1:
            raise FileExistsError(f"{self.folder} has two sheets named {sheet!r}")
        if self.is_parquet(sheet):
            return validate_file_schemas(
                self.spark.read.parquet(path), path, f"Sheet {sheet}"
            )
        if self._is_one_write(path):
            return read_csv_with_header(
                self.spark, [path], **CSV_DIALECT, multiLine=True
            )
        return scan_csv_strict(self.spark, path + "{,.csv}")

    def row_counts(self) -> DataFrame:
        """Read each ``sheet`` and return its ``row_count``."""
        row_count = F.count("*").alias("row_count")
        counts = (
            self.read(name).agg(F.lit(name).alias("sheet"), row_count)
            for name in self.sheets()
        )
        return union_tables(*counts)

    def is_parquet(self, sheet: str) -> bool:
        return (
            count_paths(
                self.spark, escape_glob(f"{self.folder}/{sheet}") + "/*.parquet"
            )
            > 0
        )

    def write(self, sheet: str, df: DataFrame, parquet: bool = False) -> None:
        """Create or overwrite a sheet, leaving the other sheets unchanged."""
        path = self.place_for(sheet)
        if parquet:
            create_overwrite_writer(df, path).parquet(path)
        else:
            write_csv(preserve_headers(df), path)

    def place_for(self, sheet: str) -> str:
        """Return a sheet's output path. If ``<sheet>.csv`` exists, raise rather than delete it."""
        if not sheet or sheet.startswith(("_", ".")) or "/" in sheet:
            raise ValueError(f"{sheet!r} cannot be the name of a sheet")
        path = f"{self.folder}/{sheet}"
        if count_paths(self.spark, escape_glob(f"{path}.csv")):
            raise FileExistsError(
                f"{path}.csv would stand beside the new sheet; move it first"
            )
        return path

    def _is_one_write(self, path: str) -> bool:
        """Return whether a folder's files all share one Spark write ID, and therefore a header."""
        first_part = "".join(find_paths(self.spark, f"{path}/part-00000-*")[:1])
        if not (
            write_id_match := re.search("/part-00000-([0-9a-f-]{36})[^/]*$", first_part)
        ):
            return False
        matching_count = count_paths(self.spark, f"{path}/part-*-{write_id_match[1]}*")
        return matching_count == count_paths(self.spark, f"{path}/[!_.]*")


def replace_sheet(
    report: Report, sheet: str, df: DataFrame, template: Report | None = None
) -> None:
    """Write one sheet to a report, along with copies of the template's other sheets.

    The template is read-only. If it is omitted, missing or invalid, only ``sheet`` is written.
    """
    template_sheets = _read_other_sheets(template, report, sheet) if template else {}
    for name in (sheet, *template_sheets):
        report.place_for(name)
    copy_tasks = (
        partial(report.write, name, sheet_df, template.is_parquet(name))
        for name, sheet_df in template_sheets.items()
    )
    run_concurrently(report.spark, partial(report.write, sheet, df), *copy_tasks)


def _read_other_sheets(
    template: Report, report: Report, sheet: str
) -> dict[str, DataFrame]:
    source, target = (
        find_paths(r.spark, escape_glob(r.folder)) for r in (template, report)
    )
    if source and source == target:
        return {}
    if not (names := template.sheets()):
        logger.warning(
            "There is no template at %s; going on without it", template.folder
        )
    try:
        return {name: template.read(name) for name in names if name != sheet}
    except (
        MissingColumnsError,
        FileExistsError,
        PySparkException,
        Py4JJavaError,
    ) as error:
        logger.warning(
            "Going on without the unusable template %s: %.300s", template.folder, error
        )
        return {}
