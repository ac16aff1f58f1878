"""Tests for reports built from landed workbooks, using the stdlib CSV reader as a reference."""

import logging
import re
from collections import defaultdict
from contextlib import suppress
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from fieldtally.plans import workbook_reports
from fieldtally.plans.consolidation import SUMMARY_LABELS, consolidate_workbooks
from fieldtally.plans.manager_cards_sql import JOINT_WORK_COUNTS
from fieldtally.sinks.workbooks import read_workbook_sheet
from tests import plain_python
from tests.compare import assert_rows, run_sql
from tests.test_landed_files import write_decoded_tables

LABELS = {
    "Call-Days": "No. of Days",
    "Actual-DR-Calls": "No. of Calls",
    "2PC-Freq-Cov-%": "2 PC %Coverage",
    "Total-DR-Cov-%": "%Total Coverage",
}

# Synthetic edge-case workbooks: (folder, file name, content).
SHEETS = [
    (
        "East/ytd",
        "ABM.csv",
        b"Note,ABM-Name,Month Start,Call-Days,Call-Days,,Month Start\r\n"
        b'"a,""b""\r\nc", Ren\xe9 ,45970,20,21,x,45962,beyond\r\n, ,45962\r\n\r\n'
        b",Zed,2025-02-30,n/a\r\n,Zed,2025-02-30,n/a\r\n,Al",
    ),
    (
        "East/ytd",
        "Plan.csv",
        b'\xef\xbb\xbfMetric,Nov,Nov,\nDays, ,2,3,beyond\n""\n\n,"x\ny"',
    ),
    ("East/ytd", "ABM Summary.csv", b"Outdated\n1\n2\n3\n4\n"),
    ("East/ytd", ".csv", b"Only a header"),
    ("blank sheet", "ABM.csv", b"ABM Name,Month Start\nMo,2025-11-01"),
    ("blank sheet", "Blank.csv", b"\xef\xbb\xbf\r\n"),
    ("twice", "ABM.csv", b"ABM Name,Call Days\nMo,1"),
    ("twice", "ABM.csv", b"ABM Name,Coverage\nMo,50"),
    ("no rows", "ABM.csv", b"ABM Name,Month Start\n"),
    ("no sheet", "Notes.csv", b"Note\n1"),
]


@pytest.fixture
def awkward_dir(make, tmp_path):
    files = [
        dict(zip(("folder", "file_name", "payload"), s), kind="sheet_csv")
        for s in SHEETS
    ]
    log = 'User: Full Name,Work With,Date\nRENÉ,"Al, Bo, Guest",3-11-25'.encode()
    files += [
        {"kind": "log_csv", "payload": log},
        {"kind": "name_csv", "payload": b"N\nal\nbo"},
    ]
    pq.write_table(
        make.arrow("landed_files", *files), tmp_path / "landed_files.parquet"
    )
    return str(tmp_path)


@pytest.fixture(params=["small_dir", "awkward_dir"])
def books_dir(request):
    if request.param == "awkward_dir":
        request.getfixturevalue("without_broadcasts")
    return request.getfixturevalue(request.param)


def parse_excel_date(cell):
    with suppress(ValueError):
        if re.fullmatch(r"\d{4}-\d\d-\d\d", cell):
            return date.fromisoformat(cell)
    return (
        date(1899, 12, 30) + timedelta(int(cell))
        if re.fullmatch(r"\d{5}", cell)
        else None
    )


def test_joint_work_cells_match_reference_implementation(
    spark, make, books_dir, tmp_path
):
    decoded_dir = write_decoded_tables(
        make, books_dir, tmp_path / "decoded", need_month=True
    )
    counts = {
        (manager, month): n
        for manager, month, n in run_sql(JOINT_WORK_COUNTS, decoded_dir)[1]
    }
    expected = []
    for file in plain_python.read_manager_sheets(books_dir):
        _, header, records = plain_python.read_csv(file["payload"])
        name_col = plain_python.match_headers(header)["abm_name"][0]
        if not name_col or "Month Start" not in header:
            continue
        name_idx = header.index(name_col)
        month_idx = header.index("Month Start")
        labels = [
            *map(LABELS.get, header, header),
            "Month Start Formatted",
            "No. of TBMs Worked",
        ]
        labels[name_idx] = "ABM Name"
        for row_number, record in enumerate(records, 1):
            cells = (record + [""] * len(header))[: len(header)]
            manager, day = cells[name_idx].strip().lower(), parse_excel_date(
                cells[month_idx]
            )
            cells[name_idx], cells[month_idx] = manager, day and str(day)
            tbm_count = counts.get((manager, day and day.replace(day=1)), 0)
            cells += [day and f"{day:%b'%y}", str(tbm_count)]
            indexed_cells = enumerate(zip(labels, cells), 1) if manager else ()
            expected += [
                (file["file_id"], row_number, n, h, c or None)
                for n, (h, c) in indexed_cells
            ]
    assert any(row[3] == "No. of TBMs Worked" and row[4] != "0" for row in expected)
    assert_rows(workbook_reports.workbook_joint_work(spark, books_dir), expected)


def test_filled_workbook_sheets_match_reference_implementation(spark, books_dir):
    summaries = defaultdict(list)
    workbooks = defaultdict(list)
    expected = []
    for folder, *row in consolidate_workbooks(spark, books_dir).collect():
        summaries[folder].append(row)
    for file in plain_python.read_landed_files(books_dir, "sheet_csv"):
        _, header, records = plain_python.read_csv(file["payload"])
        workbooks[file["folder"]].append(
            (file["file_name"].removesuffix(".csv"), header, records)
        )
    for folder, rows in summaries.items():
        sheets = workbooks[folder]
        is_valid_template = len({name for name, header, _ in sheets if header}) == len(
            sheets
        )
        matches = [
            plain_python.match_headers(header)
            for name, header, _ in sheets
            if name == "ABM"
        ]
        labels = [
            SUMMARY_LABELS[field]
            for field in matches[0]
            if any(m[field][0] for m in matches)
        ]
        filled_count = sum(cell is not None for row in rows for cell in row)
        expected.append(
            (folder, "ABM Summary", is_valid_template, labels, len(rows), filled_count)
        )
        for name, header, records in sheets:
            filled_count = sum(
                cell != "" for record in records for cell in record[: len(header)]
            )
            if is_valid_template and name != "ABM Summary":
                expected.append(
                    (folder, name, True, header, len(records), filled_count)
                )
    assert_rows(workbook_reports.consolidate_into_templates(spark, books_dir), expected)


def test_sheets_are_independently_readable_and_overwritten_on_rerun(
    spark, make, awkward_dir, tmp_path, caplog
):
    output_dir = f"{tmp_path}/out"
    stale_files_df = make.files(
        "sheet_csv", b"ABM Name\nMo", folder="gone", file_name="ABM.csv"
    )
    workbook_reports.publish_filled_workbooks(stale_files_df, output_dir)
    with caplog.at_level(logging.WARNING):
        workbook_reports.consolidate_into_templates(spark, awkward_dir, output_dir)
    assert "Workbooks unusable as templates: 2" in caplog.text

    path = f"{output_dir}/{workbook_reports.FILLED_WORKBOOKS}"
    summary_df = read_workbook_sheet(spark, path, "East/ytd", "ABM Summary")
    assert summary_df.columns == ["ABM Name", "Call Days"]
    assert summary_df.collect() == [(" René ", "20.0"), ("Al", "0.0"), ("Zed", "0.0")]
    plan_df = read_workbook_sheet(spark, path, "East/ytd", "Plan")
    assert (plan_df.columns, plan_df.first()) == (
        ["Metric", "Nov", "Nov", ""],
        ("Days", " ", "2", "3"),
    )
    with pytest.raises(FileNotFoundError):
        read_workbook_sheet(spark, path, "gone", "ABM Summary")
