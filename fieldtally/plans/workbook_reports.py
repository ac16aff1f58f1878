"""Jobs that republish each ingested workbook, enriched with joint-work counts or a summary."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.functions.dates import (
    SHORT_MONTH_FORMAT,
    truncate_to_month,
    parse_sheet_date,
)
from fieldtally.functions.payloads import (
    parse_csv_record,
    split_csv_data_records,
    decode_text,
)
from fieldtally.functions.text import has_text, normalize_name
from fieldtally.operators import cards, consolidation, joint_work
from fieldtally.operators.joins import lookup_join
from fieldtally.operators.relational import union_tables
from fieldtally.plans.consolidation import SUMMARY_LABELS, SUMMARY_SHEET
from fieldtally.plans.landed import report_rejected_logs, report_workbook_problems
from fieldtally.plans.manager_cards import JOINT_SHEET_LABELS
from fieldtally.sinks.datasets import quarantine_records
from fieldtally.sinks.workbooks import to_csv_line, read_workbooks, write_workbooks
from fieldtally.sources import workbooks
from fieldtally.sources.headers import MONTH, NAME
from fieldtally.sources.landed import SHEET_FILE, filter_by_kind, parse_csv_cells
from fieldtally.sources.logs import parse_log_rows, parse_name_lists
from fieldtally.sources.tables import read_table
from fieldtally.workspace import materialize, resolve_output_folder, run_concurrently

JOINT_WORKBOOKS = "ABM Joint Work by workbook"
FILLED_WORKBOOKS = "Workbooks with ABM Summary"

# Source headers (matched exactly) that are relabelled on output, mapped to their field names.
_HEADER_TO_FIELD = {
    "Call-Days": "call_days",
    "Actual-DR-Calls": "actual_dr_calls",
    "2PC-Freq-Cov-%": "tier2_freq_pct",
    "Total-DR-Cov-%": "total_cov_pct",
}


def publish_joint_workbooks(landed: DataFrame, output_dir: str) -> DataFrame:
    """Write each valid manager sheet as ``ABM <file_id>``, adding month and joint-work columns.

    Column order and values are preserved, except that names are normalised and months parsed.
    Returns the written sheets, each with its records' original ``positions`` in the source file.
    """
    sheets = workbooks.get_valid_sheets(landed, (NAME, MONTH)).selectExpr(
        "folder AS workbook",
        "'ABM ' || file_id AS sheet",
        "file_id",
        "header",
        "place",
        "payload",
    )
    sheet_keys = ["workbook", "sheet", "file_id"]
    records = parse_csv_cells(sheets, [*sheet_keys, "place"]).filter(
        has_text(_get_cell(NAME))
    )
    records = records.withColumns(
        {
            "manager": normalize_name(_get_cell(NAME)),
            "day": parse_sheet_date(_get_cell(MONTH)),
        }
    )
    companions = joint_work.monthly_companions(
        parse_log_rows(landed), joint_work.listed_names(parse_name_lists(landed))
    )
    records = materialize(records.withColumn("month_start", truncate_to_month("day")))
    enriched_df = cards.attach_joint_work(
        records, joint_work.joint_work_counts(companions)
    )

    path = f"{output_dir}/{JOINT_WORKBOOKS}"
    headers = sheets.select(
        *sheet_keys, to_csv_line(_build_joint_work_header()).alias("text")
    )
    lines = enriched_df.select(
        *sheet_keys,
        F.col("position").alias("order"),
        to_csv_line(_build_joint_work_cells()).alias("text"),
    )
    write_workbooks(union_tables(headers, lines), path)
    positions = F.sort_array(F.collect_list("position")).alias("positions")
    return read_workbooks(records.groupBy(*sheet_keys).agg(positions), path)


def publish_filled_workbooks(landed: DataFrame, output_dir: str) -> DataFrame:
    """Write a copy of each workbook that yields a summary, with that summary as one of its sheets.

    A workbook with a headerless sheet or duplicate sheet names cannot be copied reliably, so it is
    quarantined and only its summary is written. Returns the written sheets.
    """
    summaries = materialize(
        consolidation.consolidate(workbooks.parse_sheet_rows(landed), ["folder"])
    )
    present_fields = F.array_except(F.lit(list(SUMMARY_LABELS)), "missing_fields")
    fields_df = workbooks.get_valid_sheets(landed).select(
        "folder", F.explode(present_fields).alias("field")
    )
    ordered_fields = F.array_intersect(
        F.lit(list(SUMMARY_LABELS)), F.collect_set("field")
    )
    templates = materialize(
        workbooks.find_template_errors(landed)
        .join(summaries.select("folder").distinct(), "folder")
        .join(fields_df.groupBy("folder").agg(ordered_fields.alias("fields")), "folder")
        .withColumn("template_used", F.isnull("fault"))
    )
    invalid_df = templates.filter("NOT template_used").select("folder", "fault")
    quarantine_records(
        invalid_df,
        f"{output_dir}/Unusable templates",
        "Workbooks unusable as templates",
    )

    other_sheets = filter_by_kind(landed, SHEET_FILE).withColumn(
        "sheet", workbooks.sheet_name()
    )
    other_sheets = other_sheets.filter(F.col("sheet") != SUMMARY_SHEET).select(
        "folder", "sheet", "payload"
    )
    copies = lookup_join(
        other_sheets, templates.filter("template_used"), ["folder"], "inner"
    )
    headers = templates.withColumn("sheet", F.lit(SUMMARY_SHEET))
    label_cols = {field: F.lit(label) for field, label in SUMMARY_LABELS.items()}
    value_cols = {field: F.col(field).cast("string") for field in SUMMARY_LABELS}
    lines = union_tables(
        copies.select("folder", "sheet", decode_text(F.col("payload")).alias("text")),
        headers.select("folder", "sheet", _build_summary_line(label_cols)),
        lookup_join(summaries, headers, ["folder"]).select(
            "folder",
            "sheet",
            F.col(NAME).alias("order"),
            _build_summary_line(value_cols),
        ),
    )
    path = f"{output_dir}/{FILLED_WORKBOOKS}"
    write_workbooks(lines.withColumnRenamed("folder", "workbook"), path)
    output_exprs = ["folder AS workbook", "sheet", "template_used"]
    return read_workbooks(
        copies.selectExpr(*output_exprs).union(headers.selectExpr(*output_exprs)), path
    )


def workbook_joint_work(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Republish each ingested manager sheet with joint-work counts and return one row per cell."""
    landed = read_table(spark, data_dir, "landed_files")
    folder = resolve_output_folder(spark, output_dir)
    written_df, *_ = run_concurrently(
        spark,
        partial(publish_joint_workbooks, landed, folder),
        partial(report_workbook_problems, landed, folder, (NAME, MONTH)),
        partial(report_rejected_logs, landed, folder),
    )
    records = parse_csv_cells(
        written_df, ["file_id", "header"], numbers=F.col("positions")
    )
    return records.select(
        "*", F.posexplode("cells").alias("index", "value")
    ).selectExpr(
        "file_id",
        "position",
        "index + 1 AS column_no",
        "nvl(header[index], '') AS header",
        "value",
    )


def consolidate_into_templates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a copy of each workbook with its summary and return a profile of each sheet."""
    landed = read_table(spark, data_dir, "landed_files")
    folder = resolve_output_folder(spark, output_dir)
    written_df, _ = run_concurrently(
        spark,
        partial(publish_filled_workbooks, landed, folder),
        partial(report_workbook_problems, landed, folder),
    )

    def add_non_null_count(acc: Column, record: Column) -> Column:
        return acc + F.size(F.array_compact(parse_csv_record(record, F.size("header"))))

    return written_df.withColumn(
        "records", split_csv_data_records(F.col("payload"))
    ).select(
        F.col("workbook").alias("folder"),
        "sheet",
        "template_used",
        F.expr("transform(header, name -> nvl(name, '')) AS headers"),
        F.size("records").cast("long").alias("row_count"),
        F.aggregate("records", F.lit(0).cast("long"), add_non_null_count).alias(
            "filled"
        ),
    )


def _get_cell(field: str) -> Column:
    return F.element_at("cells", F.col("place")[field])


def _build_joint_work_header() -> Column:
    def relabel_header(header: Column, index: Column) -> Column:
        label_expr = F.when(
            index + 1 == F.col("place")[NAME], JOINT_SHEET_LABELS["manager"]
        )
        for source_header, field in _HEADER_TO_FIELD.items():
            label_expr = label_expr.when(
                header == source_header, JOINT_SHEET_LABELS[field]
            )
        return label_expr.otherwise(header)

    extra_headers = [
        JOINT_SHEET_LABELS["month_label"],
        JOINT_SHEET_LABELS["reps_worked"],
    ]
    return F.concat(F.transform("header", relabel_header), F.lit(extra_headers))


def _build_joint_work_cells() -> Column:
    def normalize_cell(cell: Column, index: Column) -> Column:
        return (
            F.when(index + 1 == F.col("place")[NAME], F.col("manager"))
            .when(index + 1 == F.col("place")[MONTH], F.col("day").cast("string"))
            .otherwise(cell)
        )

    extra_cells = F.array(
        F.date_format("month_start", SHORT_MONTH_FORMAT),
        F.col("reps_worked").cast("string"),
    )
    return F.concat(F.transform("cells", normalize_cell), extra_cells)


def _build_summary_line(cols_by_field: dict[str, Column]) -> Column:
    """Build a CSV record containing only the ``fields`` present in the workbook."""
    cells = F.map_from_arrays(
        F.lit(list(cols_by_field)), F.array(*cols_by_field.values())
    )
    return to_csv_line(F.transform("fields", lambda field: cells[field])).alias("text")
