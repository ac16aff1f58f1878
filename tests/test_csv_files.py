"""Test CSV file reads against the standard library's parser, using synthetic edge cases."""

import bz2
import gzip
import random

import pytest
from pyspark.sql import functions as F

from fieldtally.operators.relational import MissingColumnsError
from fieldtally.plans.consolidation import publish_summary
from fieldtally.sinks.reports import Report
from fieldtally.sources import csv_records
from fieldtally.sources.csv_files import scan_csv
from tests.compare import assert_rows, read_csv_lines, collect_rows
from tests.plain_python import read_csv


def reference_parse_csv(payload):
    _, header, records = read_csv(payload)
    padded = ([*record, *[""] * len(header)][: len(header)] for record in records)
    return header, [tuple(field or None for field in record) for record in padded]


@pytest.fixture
def tiny_blocks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "37")
    session.conf.set("spark.sql.files.maxPartitionNum", "8")
    return session


@pytest.mark.parametrize(
    "text, encoding",
    [
        ('"Emp\nCode",Coverage\r\né,85\r\n7,\r\n', "utf-8-sig"),
        ('A,B\r\n"x\ny",2\r\n3,4\n5,é\r\n', "latin-1"),
        ('\rA,"B\r\n""b""",\r"x\ry",5" nail,é\r \r"a"b"c,"",3,4', "utf-8"),
    ],
)
def test_records_end_at_any_line_break_outside_quotes(spark, tmp_path, text, encoding):
    (tmp_path / "a [1] 5%.csv").write_bytes(text.encode(encoding))
    df = scan_csv(spark, str(tmp_path))
    assert (df.columns, collect_rows(df)) == reference_parse_csv(text.encode(encoding))


def test_random_files_match_reference_with_small_input_splits(
    tiny_blocks, tmp_path, caplog
):
    rng, expected = random.Random(1), []
    arbitrary_tokens = [
        '"',
        '"',
        '""',
        ",",
        ",",
        "\n",
        "\r",
        "\r\n",
        "a",
        "é",
        " ",
        "\\",
        "\0",
        "#",
    ]
    valid_tokens = [
        '"a,""b""",',
        '"",',
        '"""",',
        '" \\",',
        "é,",
        " a ,",
        "#,",
        ",",
        "\n",
        "\r",
        "\r\n",
    ]
    for index in range(120):
        body = "".join(
            rng.choices(
                arbitrary_tokens if index % 3 else valid_tokens, k=rng.randint(0, 150)
            )
        )
        payload = f"A,B,C\n{body}".encode(rng.choice(["utf-8", "utf-8-sig", "latin-1"]))
        (tmp_path / f"{index}.csv").write_bytes(payload)
        expected += reference_parse_csv(payload)[1]
    assert_rows(scan_csv(tiny_blocks, str(tmp_path)), expected)
    assert "ends inside quotes" in caplog.text


def test_distinguishes_multiline_headers_with_same_first_line(spark, tmp_path):
    (tmp_path / "a.csv").write_text('"Emp\nCode",Days\n7,20\n')
    (tmp_path / "b.csv").write_text('"Emp\nName",Days\nAl,21\n')
    df = scan_csv(spark, str(tmp_path))
    assert df.columns == ["Emp\nCode", "Days", "Emp\nName"]
    assert_rows(df, [("7", "20", None), (None, "21", "Al")])


def test_large_file_with_quoted_line_breaks_is_splittable(spark, tmp_path):
    note = "x,\r\n" * 8 + "y" * 80
    lines = (f'{row_id},"{note}"\n' for row_id in range(25_000))
    (tmp_path / "log.csv").write_bytes(f"Id,Note\n{''.join(lines)}".encode())
    assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 1
    df = scan_csv(spark, str(tmp_path))
    assert_rows(df.groupBy("Note").agg(F.count_distinct("Id")), [(note, 25_000)])


def test_multiline_header_does_not_corrupt_summary_or_template(spark, tmp_path):
    (tmp_path / "book").mkdir()
    sheet = b'ABM Name,"Emp\nCode",Total DR Cov %\r\nMo,2,80\r\nMo,1,90\r\n'
    (tmp_path / "book" / "ABM.csv").write_bytes(sheet)
    report = Report(spark, f"{tmp_path}/book")
    published = publish_summary(report.read("ABM"), f"{tmp_path}/out", report.folder)
    assert published.summary.first().total_cov_pct == 85.0
    _, header, records = read_csv(sheet)
    assert read_csv_lines(tmp_path / "out" / "ABM") == [header, *records]


def test_line_endings_are_detected_per_file_even_if_compressed(
    spark, tmp_path, monkeypatch
):
    expected = []
    max_line_bytes = []
    original_fn = csv_records._number_stretches
    for index, newline in enumerate(["\r", "\n", "\r\n"]):
        records = (f'{index}-{row},"two{newline}linés"{newline}' for row in range(300))
        payload = f'"Emp{newline}Code",Note{newline}{"".join(records)}'.encode()
        for suffix, compress in (
            ("", bytes),
            (".gz", gzip.compress),
            (".bz2", bz2.compress),
        ):
            (tmp_path / f"{index}.csv{suffix}").write_bytes(compress(payload))
            expected += reference_parse_csv(payload)[1]

    def record_max_line_bytes(lines):
        max_line_bytes.extend(lines.agg(F.max("bytes")).first())
        return original_fn(lines)

    monkeypatch.setattr(csv_records, "_number_stretches", record_max_line_bytes)
    df = scan_csv(spark, str(tmp_path))
    assert df.columns == ["Emp\rCode", "Note", "Emp\nCode", "Emp\r\nCode"]
    assert_rows(df.select(F.coalesce(*df.drop("Note").columns), "Note"), expected)
    assert max(max_line_bytes) < 20


def test_added_part_file_uses_own_header_and_requires_all_columns(
    spark, make, tmp_path
):
    report = Report(spark, str(tmp_path))
    report.write(
        "ABM", make.frame("Name string, Days int, Calls int", [("Mo", 20, 200)])
    )
    added_file = tmp_path / "ABM" / "part-by-hand.csv"
    added_file.write_text("Name,Calls,Days\nAl,190,19\n")
    df = report.read("ABM").select("Name", "Days", "Calls")
    assert_rows(df, [("Mo", "20", "200"), ("Al", "19", "190")])
    added_file.write_text("Name,Calls\nAl,190\n")
    with pytest.raises(MissingColumnsError, match=r"part-by-hand.csv lacks \['Days'\]"):
        report.read("ABM")
