"""Validate landed files before ingestion."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.functions.evaluation import evaluate_once
from fieldtally.functions.payloads import split_csv_records, detect_encoding
from fieldtally.functions.predicates import all_not_null
from fieldtally.operators.joins import lookup_join
from fieldtally.sources.crm_pages import parse_page_records
from fieldtally.sources.headers import MONTH, NAME, locate_fields
from fieldtally.sources.landed import CRM_PAGE, LOG_FILE, with_header
from fieldtally.sources.logs import missing_log_headers
from fieldtally.sources.workbooks import MANAGER_SHEET, is_sheet
from fieldtally.workspace import materialize

OK = "ok"


@dataclass(frozen=True)
class AuditResult:
    """Validation results for the landed files.

    Attributes:
        files: Each file's encoding, verdict, record count and the earlier file it duplicates, if any.
        failed: Files whose verdict is not ``ok``, with all original columns including the payload.
    """

    files: DataFrame
    failed: DataFrame


def audit_files(landed_files: DataFrame) -> AuditResult:
    """Classify each file as ``empty``, ``malformed``, ``missing_columns`` or ``ok``.

    Payloads are read once and never shuffled; duplicates are detected by SHA-256 digest.
    """
    payload = F.col("payload")
    is_crm_page = F.col("kind") == CRM_PAGE
    csv_record_count = F.greatest(F.size(split_csv_records(payload)) - 1, F.lit(0))
    record_count = F.when(
        is_crm_page, F.array_size(parse_page_records("string"))
    ).otherwise(csv_record_count)
    parsed_files = locate_fields(with_header(landed_files)).withColumn(
        "records", evaluate_once(record_count)
    )
    is_invalid_log = (F.col("kind") == LOG_FILE) & (F.size(missing_log_headers()) > 0)
    is_invalid_sheet = is_sheet(MANAGER_SHEET) & ~all_not_null(
        f"place['{NAME}']", f"place['{MONTH}']"
    )
    verdict = (
        F.when(F.octet_length(payload) == 0, "empty")
        .when(F.isnull("records"), "malformed")
        .when(is_invalid_log | is_invalid_sheet, "missing_columns")
        .otherwise(OK)
    )
    is_ok = F.col("verdict") == OK
    audit_cols = {
        "encoding": detect_encoding(payload),
        "records": F.when(is_ok, F.col("records").cast("long")),
        "digest": F.sha2(payload, 256),
    }
    audited = materialize(
        parsed_files.withColumn("verdict", verdict)
        .withColumns({**audit_cols, "payload": F.when(~is_ok, payload)})
        .select(*landed_files.columns, "verdict", *audit_cols)
    )
    output_cols = ["file_id", "kind", "encoding", "verdict", "records"]
    originals = audited.groupBy("digest").agg(F.min("file_id").alias("original"))
    files = lookup_join(audited.select(*output_cols, "digest"), originals, ["digest"])
    return AuditResult(
        files.select(
            *output_cols, F.nullif("original", "file_id").alias("duplicate_of")
        ),
        audited.filter(~is_ok).select(*landed_files.columns, "verdict"),
    )
