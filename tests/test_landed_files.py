"""Check landed-file queries against the standard library's CSV and JSON readers."""

import csv
import io
import logging
import os
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fieldtally.plans import consolidation, landed, manager_cards
from fieldtally.plans.manager_cards_sql import (
    JOINT_WORK_COUNTS,
    MANAGER_CARDS,
    TYPED_SHEET,
)
from fieldtally.sources import crm_pages, workbooks
from fieldtally.sources.csv_files import scan_csv, scan_first_column
from fieldtally.sources.headers import SHEET_FIELDS
from fieldtally.sources.landed import parse_csv_rows, read_landing_folder
from fieldtally.sources.logs import LOG_HEADERS
from fieldtally.streaming.joint_work import stream_joint_work
from tests import plain_python
from tests.builders import make_page_payload
from tests.compare import assert_matches_sql, assert_rows, run_sql

# Synthetic payloads that deliberately cover edge cases and corrupt files.
VALID_PAGE = make_page_payload(
    {"report_id": 1, "user": None}, None, {"user": {"name": 'Zoë "Z"'}, "extra": [1]}
)
INVALID_PAGES = [
    b"",
    b" ",
    b"null",
    VALID_PAGE[:-1],
    VALID_PAGE[:-20],
    VALID_PAGE + b"}",
    VALID_PAGE + VALID_PAGE,
    VALID_PAGE + b"," + VALID_PAGE,
    VALID_PAGE + b',"done":true',
    VALID_PAGE + b',"document":' + VALID_PAGE,
    VALID_PAGE + b",{}]}",
    b"[" + VALID_PAGE + b"]",
    b'{"records": [{"report_id": 1, "status": tru}, {"report_id": 2}]}',
    b'{"records": [{"status": "\xe9"}]}',
    b"{'records': []}",
    b'{"records": {"report_id": 1}}',
    b'{"records": "[]"}',
    b'{"records": null}',
    b'{"Records": []}',
]
LOGS = [
    b"",
    b"\xef\xbb\xbf",
    b"User: Full Name,Work With,Date",
    b'\r\n\n"Date",Date,User: Full Name,Work With\r\n'
    + b'1-2-25,x,Mo,"Al, ""Bo""\r\nCy"\r\n\r\n \n,,\n""\n',
    b"\xef\xbb\xbfUser: Full Name,Work With,Date\nRen\xc3\xa9,al,3-11-25,extra\nshort",
    b"\xef\xbb\xbfUser: Full Name,Work With,Date\nRen\xe9,al,3-11-25",
    b'User: Full Name,Work With,Date\rRen\xc3\xa9,5" tall\x85,3-11-25\rRen\xe9,\\,4-11-25',
    b"User: Full Name, Work With,Date\nMo,al,3-11-25",
]
NAME_LISTS = [b'Al\n"AL\xc2\xa0",x\n,y\n"Bo, Jr ."', b"\n\n"]
SHEETS = [
    b"",
    b",abm_name,Plan DR Calls,actual_dr calls,%,Month Start\n"
    + b"1,Mo,2,3,4,45962\n1, ,2\n,Ren\xe9,,,,45962",
    b"Name of ABM,Call Days,Call Days,ABM NAME\nMo,1,2,Bo\nMo,n/a",
    b"Manager,Month Start\nMo,45962",
]


@pytest.fixture(params=["given", "awkward"])
def files_dir(request, make, small_dir, tmp_path):
    if request.param == "given":
        return small_dir
    payloads_by_kind = {
        "crm_page": [VALID_PAGE, make_page_payload(), *INVALID_PAGES],
        "log_csv": LOGS,
        "name_csv": NAME_LISTS,
        "sheet_csv": SHEETS,
    }
    files = [
        {
            "kind": kind,
            "payload": payload,
            "folder": f"book {index}",
            "file_name": "ABM.csv",
        }
        for kind, payloads in payloads_by_kind.items()
        for index, payload in enumerate(payloads)
    ]
    pq.write_table(
        make.arrow("landed_files", *files), tmp_path / "landed_files.parquet"
    )
    pq.write_table(
        make.arrow("rep_names", {"tbm_name": "Al"}), tmp_path / "rep_names.parquet"
    )
    return str(tmp_path)


def write_decoded_tables(make, files_dir, output_dir, need_month):
    """Decode landed files into the three manually maintained tables the reference SQL reads."""
    sheet_rows = plain_python.sheet_rows(files_dir, need_month)
    tables = {
        "manager_sheet": [dict(zip(SHEET_FIELDS, row[3:])) for row in sheet_rows],
        "joint_work": [
            dict(zip(LOG_HEADERS, row[3:]))
            for row in plain_python.parse_log_rows(files_dir)
        ],
        "rep_names": [{"tbm_name": name} for _, name in plain_python.names(files_dir)],
    }
    output_dir.mkdir()
    for name, rows in tables.items():
        pq.write_table(make.arrow(name, *rows), output_dir / f"{name}.parquet")
    return str(output_dir)


def test_logs_match_reference(spark, files_dir):
    assert_rows(
        landed.scan_log_files(spark, files_dir), plain_python.parse_log_rows(files_dir)
    )


def test_name_lists_match_reference(spark, files_dir):
    names = plain_python.names(files_dir)
    entry_counts, file_counts = (
        Counter(name for _, name in rows) for rows in (names, set(names))
    )
    expected = [(name, entry_counts[name], file_counts[name]) for name in entry_counts]
    assert_rows(landed.scan_name_lists(spark, files_dir), expected)


def test_sheet_headers_match_reference(spark, files_dir):
    expected = []
    for file in plain_python.read_manager_sheets(files_dir):
        matches = plain_python.match_headers(plain_python.read_csv(file["payload"])[1])
        expected += [
            (file["file_id"], field, *headers) for field, headers in matches.items()
        ]
    assert_rows(landed.resolve_sheet_headers(spark, files_dir), expected)


def test_manager_sheets_match_reference(spark, files_dir):
    assert_rows(
        landed.scan_manager_sheets(spark, files_dir), plain_python.sheet_rows(files_dir)
    )


def test_audit_and_quarantine_match_reference(spark, files_dir, tmp_path):
    first_id_by_payload = {}
    expected = []
    expected_quarantine = []
    for file in sorted(
        plain_python.read_landed_files(files_dir), key=lambda file: file["file_id"]
    ):
        verdict, records = plain_python.reference_file_audit(file)
        encoding = plain_python.read_csv(file["payload"])[0]
        duplicate_of = first_id_by_payload.get(file["payload"])
        first_id_by_payload.setdefault(file["payload"], file["file_id"])
        expected.append(
            (file["file_id"], file["kind"], encoding, verdict, records, duplicate_of)
        )
        if verdict != "ok":
            expected_quarantine.append((file["file_id"], file["payload"], verdict))
    assert_rows(landed.landed_file_audit(spark, files_dir, f"{tmp_path}/out"), expected)
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/Quarantine")
    assert_rows(
        quarantine_df.select("file_id", "payload", "verdict"), expected_quarantine
    )


def test_cards_from_files_match_sql_on_decoded_rows(spark, make, files_dir, tmp_path):
    decoded_dir = write_decoded_tables(
        make, files_dir, tmp_path / "decoded", need_month=True
    )
    cards_df = manager_cards.manager_cards_from_files(spark, files_dir)
    assert_matches_sql(cards_df, MANAGER_CARDS, decoded_dir)


def test_streamed_log_counts_match_sql_on_decoded_rows(
    spark, make, files_dir, tmp_path
):
    decoded_dir = write_decoded_tables(
        make, files_dir, tmp_path / "decoded", need_month=True
    )
    pq.write_table(
        pq.read_table(f"{files_dir}/rep_names.parquet"),
        f"{decoded_dir}/rep_names.parquet",
    )
    assert_matches_sql(
        stream_joint_work(spark, files_dir), JOINT_WORK_COUNTS, decoded_dir
    )


def test_workbooks_are_consolidated_independently(spark, make, files_dir, tmp_path):
    decoded_dir = write_decoded_tables(
        make, files_dir, tmp_path / "decoded", need_month=False
    )
    folders = [row[2] for row in plain_python.sheet_rows(files_dir)]
    headers = {
        file["folder"]: plain_python.match_headers(
            plain_python.read_csv(file["payload"])[1]
        )
        for file in plain_python.read_manager_sheets(files_dir)
    }
    groups, expected = defaultdict(list), []
    for row_id, name, _, *metrics in run_sql(TYPED_SHEET, decoded_dir)[1]:
        groups[folders[row_id - 1], name].append(metrics)
    for (folder, name), rows in groups.items():
        days, calls, *ratios = (
            [v for v in column if v is not None] for column in zip(*rows)
        )
        sums = [
            sum(values, 0.0) if headers[folder][field][0] else None
            for field, values in [("call_days", days), ("actual_dr_calls", calls)]
        ]
        exact_ratios = ([Fraction(str(value)) for value in values] for values in ratios)
        means = [
            float(round(sum(values) / len(values), 2)) if values else None
            for values in exact_ratios
        ]
        expected.append((folder, name, *sums, *means))
    assert_rows(
        consolidation.consolidate_workbooks(spark, files_dir, f"{tmp_path}/out"),
        expected,
    )
    summary_df = consolidation.read_workbook_summary(
        spark, f"{tmp_path}/out", folders[0]
    )
    assert_rows(summary_df, [row for row in expected if row[0] == folders[0]])


def test_random_csv_round_trips(make):
    rng = random.Random(3)
    payloads, expected = [], []
    for file_id in range(1, 120):
        cells = [
            "".join(rng.choices('a é,"\n\r\\', k=rng.randint(0, 4))) for _ in range(18)
        ]
        records = [cells[start : start + 3] for start in range(0, 18, 3)]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting).writerows(records)
        payloads.append(
            buffer.getvalue().encode(rng.choice(["utf-8", "utf-8-sig", "latin-1"]))
        )
        expected += [
            (file_id, n, *(c or None for c in r)) for n, r in enumerate(records) if n
        ]
    positions = {name: F.lit(position) for position, name in enumerate("abc", 1)}
    assert_rows(
        parse_csv_rows(make.files("log_csv", *payloads), positions, ["file_id"]),
        expected,
    )


def test_large_fields_and_wide_records_are_not_truncated(make):
    payload = b'header\n"' + b'a"",\n' * 100_000 + b'"' + b"," * 50_000 + b"end"
    df = parse_csv_rows(
        make.files("log_csv", payload), {"a": F.lit(1), "z": F.lit(50_001)}, []
    )
    assert_rows(df, [(1, 'a",\n' * 100_000, "end")])


def test_invalid_page_is_quarantined_in_full(spark, make, tmp_path):
    wrong_type_page = make_page_payload({"report_id": 7}, {"report_id": "seven"})
    files_df = make.files(
        "crm_page", VALID_PAGE, make_page_payload(), wrong_type_page, *INVALID_PAGES
    )
    records_df = landed.load_pages(files_df, f"{tmp_path}/bad")
    assert_rows(
        records_df.select(
            "file_id", "position", "report_id", "user_name", "user_target_territory"
        ),
        [
            (1, 1, 1, None, None),
            (1, 2, None, None, None),
            (1, 3, None, 'Zoë "Z"', None),
        ],
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/bad").select("file_id")
    assert_rows(
        quarantine_df, [(file_id,) for file_id in range(3, len(INVALID_PAGES) + 4)]
    )


def test_flattening_drops_attributes_at_every_depth(spark):
    nested_df = spark.sql("""
        SELECT struct('r' AS type) AS attributes, 1 AS id,
               struct(struct('u' AS type) AS attributes, struct('T1' AS code) AS area) AS user
    """)
    assert crm_pages.flatten_records(nested_df).first().asDict() == {
        "id": 1,
        "user_area_code": "T1",
    }


def test_rejected_logs_are_reported_with_missing_columns(spark, make, tmp_path, caplog):
    with caplog.at_level(logging.WARNING):
        logs_df = make.files("log_csv", LOGS[0], LOGS[2], LOGS[-1])
        landed.report_rejected_logs(logs_df, str(tmp_path))
    assert "Logs without a required column: 2" in caplog.text
    assert_rows(
        spark.read.parquet(f"{tmp_path}/Rejected logs").select(
            "file_id", "missing_columns"
        ),
        [(1, list(LOG_HEADERS.values())), (3, ["Work With"])],
    )


def test_detects_workbook_problems_and_missing_sheets(make):
    sheets = [
        ("a", "abm.csv", b""),
        ("a", "Notes.csv", b""),
        ("b", "ABM.csv", SHEETS[3]),
    ]
    sheets.append(
        ("c", "ABM.csv", b"ABM Name,Month Start,Call Days,DR Calls,Call Avg,2PC Cov")
    )
    files_df = make(
        "landed_files",
        *(
            {"kind": "sheet_csv", "folder": f, "file_name": n, "payload": p}
            for f, n, p in sheets
        ),
    )
    assert_rows(
        workbooks.find_workbook_problems(files_df).select(
            "folder", "problem", "sheets"
        ),
        [
            ("a", "no_sheet", ["Notes", "abm"]),
            ("b", "rejected", None),
            ("c", "incomplete", None),
        ],
    )
    assert workbooks.open_sheet(files_df, "b").first()["file_id"] == 3
    with pytest.raises(workbooks.MissingSheetError, match=r"\['Notes', 'abm'\]"):
        workbooks.open_sheet(files_df, "a")


def test_files_on_disk_load_as_landed_files(spark, tmp_path):
    (tmp_path / "East + West 5%").mkdir()
    (tmp_path / "East + West 5%" / "ABM.csv").write_bytes(SHEETS[2])
    df = workbooks.parse_sheet_rows(
        read_landing_folder(spark, str(tmp_path), "sheet_csv")
    )
    assert_rows(
        df.select("folder", "call_days"), [("East + West 5%", c) for c in ("1", "n/a")]
    )


def test_latin_1_fallback_applies_per_csv_file(spark, tmp_path):
    (tmp_path / "a [1].csv").write_bytes('Name,Note\nRené,"x\ny"\n'.encode("utf-8-sig"))
    (tmp_path / "b 5%.csv").write_bytes("Name,Note\r\nZoë,z\r\n".encode("latin-1"))
    df = scan_csv(spark, str(tmp_path))
    assert df.columns == ["Name", "Note"]
    assert_rows(df, [("René", "x\ny"), ("Zoë", "z")])


def test_file_ids_are_assigned_in_modification_time_order(spark, tmp_path):
    paths = ["west/ytd/ABM.csv", "b.csv", "east/ytd/ABM.csv", "a.csv", "c.csv"]
    for minute, path in enumerate(tmp_path / path for path in paths):
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("Name\n")
        os.utime(path, (0, 1_700_000_000 + 60 * min(minute, 3)))
    files_df = read_landing_folder(spark, f"{tmp_path}/", "sheet_csv")
    expected = [
        (file_id, *path.rpartition("/")[::2]) for file_id, path in enumerate(paths, 1)
    ]
    assert_rows(files_df.select("file_id", "folder", "file_name"), expected)


def test_large_csv_file_is_split_across_partitions(spark, tmp_path):
    lines = (f'{row_id},"{"x, " * 30}"\r\n' for row_id in range(60_000))
    (tmp_path / "log.csv").write_bytes(
        f"\r\nId,Note\r\n{''.join(lines)}-1,é".encode("latin-1")
    )
    df = scan_csv(spark, f"{tmp_path}/log.csv")
    agg_exprs = F.count_distinct("task"), F.count_distinct("Id"), F.max("Note")
    stats = df.withColumn("task", F.spark_partition_id()).agg(*agg_exprs).first()
    assert stats[0] > 1 and stats[1:] == (60_001, "é")


def test_files_are_aligned_by_header_but_name_lists_by_position(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        "TBM Name,Nov,Nov,\nAl,1,2,3\nBo\n".encode("utf-8-sig")
    )
    (tmp_path / "b.csv").write_text("Name,Nov\nCy,4\n")
    (tmp_path / "c.csv").write_text("")
    df = scan_csv(spark, f"{tmp_path}/*.csv")
    assert df.columns == ["TBM Name", "Nov", "Nov", "", "Name"]
    assert_rows(
        df.toDF(*"abcde"),
        [
            ("Al", "1", "2", "3", None),
            ("Bo", *[None] * 4),
            (None, "4", None, None, "Cy"),
        ],
    )
    assert_rows(
        scan_first_column(spark, str(tmp_path), "name"), [("Al",), ("Bo",), ("Cy",)]
    )


def test_csv_records_have_no_field_count_limit(spark, tmp_path):
    (tmp_path / "wide.csv").write_text("Name\nAl" + ",x" * 30_000)
    assert_rows(scan_csv(spark, str(tmp_path)), [("Al",)])
