import gzip

import pytest

from fieldtally.cli import main
from tests.compare import read_csv_lines

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def exports(tmp_path):
    """Write sample manual CSV exports in Latin-1 and UTF-8. All names are fictional."""
    (tmp_path / "book").mkdir()
    sheet_csv = (
        "ABM-Name,Month Start,Call-Days,Actual-DR-Calls\r\nRené,45962,20,200\r\n"
    )
    (tmp_path / "book" / "ABM.csv").write_bytes(sheet_csv.encode("latin-1"))
    (tmp_path / "log.csv").write_bytes(
        "Date,User: Full Name,Work With\n3-11-25,RENÉ,Al\n".encode()
    )
    (tmp_path / "names.csv").write_bytes("TBM Name\nal\n".encode("utf-8-sig"))
    return tmp_path


def run(job, **options):
    main(
        [
            job,
            *(
                arg
                for name, value in options.items()
                for arg in (f"--{name}", str(value))
            ),
        ]
    )


def test_monthly_job_publishes_and_rerun_reports_no_changes(tiny_dir, tmp_path, capsys):
    run("monthly", data=tiny_dir, output=tmp_path, month="2025-10", companies="1758")
    assert "approved_plan_days" in capsys.readouterr().out
    assert len(read_csv_lines(tmp_path / "final_KPI - Oct 2025")) > 1
    run("rerun", data=tiny_dir, output=tmp_path, month="2025-10", companies="1758")
    assert "true" not in capsys.readouterr().out


@pytest.mark.parametrize(
    ("job", "options", "shown"),
    [
        ("year-to-date", {"month": "2025-11"}, "2025-10-01"),
        ("explain", {"month": "2025-11"}, "no_scorecard"),
        ("sheets", {}, "loaded"),
        ("audit", {}, "crm_page"),
        ("merge", {}, "updated"),
        ("load", {}, "missing_pages"),
        ("workbooks", {}, "ABM Summary"),
        ("follow", {"feed": "call-totals"}, "actual_calls"),
    ],
)
def test_job_is_idempotent_with_same_output_dir(
    tiny_dir, tmp_path, capsys, job, options, shown
):
    outputs = []
    for _ in range(2):
        run(job, data=tiny_dir, output=tmp_path, **options)
        outputs.append(capsys.readouterr().out)
    assert shown in outputs[0]
    assert sorted(outputs[0].splitlines()) == sorted(outputs[1].splitlines())


def test_cards_job_reads_exported_files(exports, capsys):
    files = {"workbook": "book", "log": "log.csv", "names": "names.csv"}
    inputs = {option: exports / name for option, name in files.items()}
    run("cards", output=exports / "out", **inputs)
    assert "|rené|20|200|1|1|" in capsys.readouterr().out.replace(" ", "")


def test_cards_job_combines_name_lists_with_different_headers(exports, capsys):
    log_csv = 'Date,User: Full Name,Work With\n3-11-25,René,"Al,Cy"'
    (exports / "log.csv").write_text(log_csv, "utf-8")
    (exports / "names east.csv").write_text("Name\nCy\n")
    inputs = {"workbook": exports / "book", "log": exports / "log.csv"}
    run("cards", output=exports / "out", names=exports / "names*.csv", **inputs)
    assert "|rené|20|200|2|2|" in capsys.readouterr().out.replace(" ", "")


def test_cards_job_fails_if_any_log_is_missing_a_column(exports, capsys):
    files = {
        "workbook": "book",
        "log": "log*.csv.gz",
        "names": "names.csv",
        "output": "out",
    }
    options = {option: exports / name for option, name in files.items()}
    (exports / "log 1.csv.gz").write_bytes(
        gzip.compress((exports / "log.csv").read_bytes())
    )
    (exports / "log 2.csv.gz").write_bytes(
        gzip.compress(b"Date,User: Full Name\n4-11-25,Mo\n")
    )
    with pytest.raises(SystemExit) as exc_info:
        run("cards", **options)
    assert (
        "log 2.csv.gz lacks ['Work With']"
        in f"{exc_info.value}{capsys.readouterr().err}"
    )
    assert not (exports / "out").exists()

    valid_log = b"Note,Date,User: Full Name,Work With\nlate,4-11-25,Mo,Al\n"
    (exports / "log 2.csv.gz").write_bytes(gzip.compress(valid_log))
    run("cards", **options)
    assert "|rené|20|200|1|1|" in capsys.readouterr().out.replace(" ", "")


def test_consolidates_exported_sheet(exports):
    run("consolidate", sheet=exports / "book" / "ABM.csv", output=exports / "out")
    assert read_csv_lines(exports / "out" / "ABM Summary")[1:] == [
        ["René", "20.0", "200.0", "", "", ""]
    ]


@pytest.mark.parametrize(
    ("option", "path", "message"),
    [
        ("sheet", "absent.csv", "no input at .*absent.csv"),
        ("sheet", "log.csv", "no abm_name column among .*Work With"),
        ("workbook", ".", r"no sheet 'ABM'; its sheets are \['book', 'log', 'names'\]"),
    ],
)
def test_invalid_input_exits_with_clear_error_message(exports, option, path, message):
    with pytest.raises(SystemExit, match=message):
        run("consolidate", output=exports / "out", **{option: exports / path})


def test_cards_job_loads_layout_and_headers_from_config_files(exports, capsys):
    (exports / "sheet.csv").write_text(
        "Boss,Month Start,Call Days\nRené,45962,20\n", "utf-8"
    )
    (exports / "headers.json").write_text('{"exact": {"abm_name": "Boss"}}')
    (exports / "layout.json").write_text('{"rows": {"days": 7}, "months": {"12": 5}}')
    files = ("sheet.csv", "log.csv", "names.csv", "headers.json", "layout.json")
    options = {file.partition(".")[0]: exports / file for file in files}
    run("cards", output=exports / "out", months="2025-12", **options)
    assert (
        "|rené|7|5|2025-12-01|No.ofDays|NULL|20.0|"
        in capsys.readouterr().out.replace(" ", "")
    )

    (exports / "layout.json").write_text('{"rows": {"days": 1}, "column": 1}')
    with pytest.raises(SystemExit):
        run("cards", output=exports / "out", **options)
    assert "two things into one cell" in capsys.readouterr().err
