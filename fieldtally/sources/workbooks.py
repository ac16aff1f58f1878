"""Read and validate landed workbooks, each stored as a folder with one CSV file per sheet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.functions.payloads import decode_text
from fieldtally.functions.predicates import all_not_null
from fieldtally.operators.relational import union_tables
from fieldtally.sources.headers import (
    MATCHED_FIELDS,
    NAME,
    SHEET_FIELDS,
    DEFAULT_HEADER_RULES,
    HeaderRules,
    locate_fields,
)
from fieldtally.sources.landed import (
    SHEET_FILE,
    parse_csv_rows,
    filter_by_kind,
    with_header,
)

MANAGER_SHEET = "ABM"


class MissingSheetError(LookupError):
    """Raised when a workbook or report does not contain the requested sheet."""

    def __init__(self, workbook: str, sheet: str, available: Sequence[str]) -> None:
        super().__init__(
            f"{workbook!r} has no sheet {sheet!r}; its sheets are {list(available)}"
        )


def is_sheet(sheet: str) -> Column:
    """Return a predicate matching landed sheet files with exactly this sheet name."""
    return (F.col("kind") == SHEET_FILE) & (F.col("file_name") == f"{sheet}.csv")


def sheet_name() -> Column:
    return F.regexp_replace("file_name", r"\.csv\z", "")


def workbook_sheets(landed: DataFrame, sheet: str = MANAGER_SHEET) -> DataFrame:
    """List each workbook's sheet names, with a ``found`` flag and ``file_id`` for ``sheet``."""
    file_id = F.max(F.when(is_sheet(sheet), F.col("file_id")))
    names = F.sort_array(F.collect_set(sheet_name()))
    workbooks = filter_by_kind(landed, SHEET_FILE).groupBy("folder")
    return workbooks.agg(
        file_id.isNotNull().alias("found"),
        file_id.alias("file_id"),
        names.alias("sheets"),
    )


def open_sheet(
    landed: DataFrame, workbook: str, sheet: str = MANAGER_SHEET
) -> DataFrame:
    """Return a workbook sheet's landed file, or raise an error listing the available sheets."""
    files = landed.filter(F.col("folder") == workbook)
    listing = workbook_sheets(files, sheet).first()
    if listing is None or not listing["found"]:
        raise MissingSheetError(workbook, sheet, listing["sheets"] if listing else [])
    return files.filter(is_sheet(sheet))


def sheet_headers(landed: DataFrame) -> DataFrame:
    """Return the headers matched by the default and loose rules, per manager sheet and field."""
    stack_args = ", ".join(
        f"'{field}', header[place['{field}'] - 1], header[loose['{field}'] - 1]"
        for field in MATCHED_FIELDS
    )
    sheets = locate_fields(
        resolve_sheet_fields(landed), HeaderRules(loose=True), name="loose"
    )
    return sheets.selectExpr(
        "file_id",
        f"stack({len(MATCHED_FIELDS)}, {stack_args}) AS (field, header, loose_header)",
    )


def get_valid_sheets(
    landed: DataFrame,
    required: Sequence[str] = (NAME,),
    rules: HeaderRules = DEFAULT_HEADER_RULES,
) -> DataFrame:
    """Return manager sheets that have all ``required`` fields, with positions in ``place``."""
    return resolve_sheet_fields(landed, rules).filter(
        all_not_null(*(f"place['{f}']" for f in required))
    )


def parse_sheet_rows(
    landed: DataFrame,
    required: Sequence[str] = (NAME,),
    rules: HeaderRules = DEFAULT_HEADER_RULES,
) -> DataFrame:
    """Parse all manager sheets that have the ``required`` fields, leaving values as strings.

    ``missing_fields`` distinguishes a missing column from one whose cells are empty.
    """
    valid_sheets = get_valid_sheets(landed, required, rules)
    positions = {field: F.col("place")[field] for field in SHEET_FIELDS}
    return parse_csv_rows(
        valid_sheets, positions, ["file_id", "folder", "missing_fields"]
    )


def find_sheet_problems(
    landed: DataFrame,
    required: Sequence[str] = (NAME,),
    rules: HeaderRules = DEFAULT_HEADER_RULES,
) -> DataFrame:
    """Return sheets with missing fields: ``rejected`` if any is required, else ``incomplete``."""
    is_rejected = F.arrays_overlap("missing_fields", F.lit(list(required)))
    problem = F.when(is_rejected, "rejected").otherwise("incomplete").alias("problem")
    sheets = resolve_sheet_fields(landed, rules).select(
        "folder", "file_id", problem, "missing_fields"
    )
    return sheets.filter(F.size("missing_fields") > 0)


def find_workbook_problems(
    landed: DataFrame,
    required: Sequence[str] = (NAME,),
    rules: HeaderRules = DEFAULT_HEADER_RULES,
) -> DataFrame:
    """Return the result of ``find_sheet_problems`` plus workbooks that have no manager sheet.

    Those workbooks are marked ``no_sheet`` and list their available ``sheets``.
    """
    without_sheet = workbook_sheets(landed).filter("NOT found")
    return union_tables(
        find_sheet_problems(landed, required, rules),
        without_sheet.selectExpr("folder", "'no_sheet' AS problem", "sheets"),
    )


def find_template_errors(landed: DataFrame) -> DataFrame:
    """Validate each workbook as a template. ``fault`` holds the error code, or null if valid."""
    sheets = filter_by_kind(landed, SHEET_FILE).groupBy("folder", sheet_name())
    errors = sheets.agg(
        F.when(F.count("*") > 1, "repeated_sheet")
        .when(
            ~F.bool_and(decode_text(F.col("payload")).rlike(r"[^\r\n]")),
            "sheet_without_header",
        )
        .alias("fault")
    )
    return errors.groupBy("folder").agg(F.min("fault").alias("fault"))


def resolve_sheet_fields(
    landed: DataFrame, rules: HeaderRules = DEFAULT_HEADER_RULES
) -> DataFrame:
    """Return manager sheets with ``header``, field positions (``place``) and ``missing_fields``."""
    sheets = locate_fields(with_header(landed.filter(is_sheet(MANAGER_SHEET))), rules)
    missing = ", ".join(
        f"if(place['{field}'] IS NULL, '{field}', NULL)" for field in SHEET_FIELDS
    )
    return sheets.withColumn(
        "missing_fields", F.expr(f"array_compact(array({missing}))")
    )
