import logging
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from fieldtally.operators import joint_work
from fieldtally.operators.relational import MissingColumnsError
from fieldtally.plans import manager_cards
from fieldtally.plans.consolidation import consolidate_managers, publish_summary
from fieldtally.sinks.reports import Report
from fieldtally.sources.headers import HeaderRules
from tests.builders import nov
from tests.compare import assert_rows, read_csv_lines

HEADERS = (
    "ABM-Name,Month Start,Call-Days,Plan-DR-Calls,Actual-DR-Calls,Total Cov. %".split(
        ","
    )
)


def make_raw_sheet(make, rows, headers=HEADERS):
    schema = ", ".join(f"c{index} string" for index in range(len(headers)))
    return make.frame(schema, rows).toDF(*headers)


def names(make, *rep_names):
    return make("rep_names", *({"tbm_name": name} for name in rep_names))


def is_one_edit_apart(a, b):
    shorter, longer = sorted([a, b], key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(longer) - len(shorter) == 1 and any(
        longer[:index] + longer[index + 1 :] == shorter for index in range(len(longer))
    )


def expected_unlisted(companion_lists, rep_names):
    known_names = {name.strip().lower() for name in rep_names if name} - {""}
    counts = Counter(
        name.strip().lower()
        for text in companion_lists
        if text
        for name in text.split(",")
    )
    for companion in counts.keys() - known_names - {""}:
        suggestions = [
            name for name in known_names if is_one_edit_apart(companion, name)
        ]
        yield companion, counts[companion], len(suggestions), min(
            suggestions, default=None
        )


def test_typo_suggestions_match_brute_force_on_random_names(make):
    rng = random.Random(5)
    words = ["".join(rng.choices("ab𝒳", k=rng.randint(1, 5))) for _ in range(500)]
    rep_names = [*words[:60], "", None, "c" * 300]
    companion_lists = [*words[60:], "c" * 301, "c" * 9000, None]
    log_df = make("joint_work", *({"work_with": text} for text in companion_lists))
    unlisted_df = joint_work.unlisted_companions(
        log_df, joint_work.listed_names(names(make, *rep_names))
    )
    assert_rows(unlisted_df, expected_unlisted(companion_lists, rep_names))


def test_typo_suggestions_match_brute_force_on_dataset(spark, data_dir):
    companion_lists = pq.read_table(f"{data_dir}/joint_work.parquet")[
        "work_with"
    ].to_pylist()
    rep_names = pq.read_table(f"{data_dir}/rep_names.parquet")["tbm_name"].to_pylist()
    unlisted_df = manager_cards.unlisted_companions(spark, data_dir)
    assert_rows(unlisted_df, expected_unlisted(companion_lists, rep_names))


def test_counts_only_distinct_listed_companions(make):
    log_df = make(
        "joint_work",
        {"work_with": "Rep One, REP TWO,"},
        {"work_with": " rep one ,Guest", "user_full_name": "MO BOSS\t"},
        {"work_with": None, "user_full_name": "Alone"},
        {"work_with": "Rep One", "user_full_name": "Undated", "log_date": "31-11-25"},
    )
    names_df = joint_work.listed_names(
        names(make, "Rep One", "rep one", "Rep Two", " ", None)
    )
    counts_df = joint_work.joint_work_counts(
        joint_work.monthly_companions(log_df, names_df)
    )
    assert_rows(counts_df, [("mo boss", nov(1), 2), ("alone", nov(1), 0)])


def test_card_job_end_to_end(spark, make, tmp_path):
    name = "Zoë s/o D'Arc ."
    rows = [
        (name, "45962", "10.5", "9", "100", "50", "x"),
        (name.upper(), "?", "10", "9", "100", "", "y"),
    ]
    sheet_df = make_raw_sheet(
        make, [*rows, ("Idle", *[None] * 6)], [*HEADERS, "Manager"]
    )
    log_df = make_raw_sheet(
        make, [("3-11-25", "Al", name)], ["Date", "Work With", "User: Full Name"]
    )
    published = manager_cards.publish_cards(
        sheet_df, log_df, names(make, "Al"), str(tmp_path)
    )
    assert_rows(
        published.cards,
        [
            (name.lower(), 20, 200, 1, 1, 50.0, None, 110.0, 10.0),
            ("idle", 0, 0, 0, 0, *[None] * 4),
        ],
    )
    card_df = manager_cards.read_card(spark, str(tmp_path), name.lower())
    assert card_df.count() == 8
    assert card_df.filter("row_no = 1").first()["title"] == f"ABM: {name.lower()}"

    header, *lines = read_csv_lines(tmp_path / "ABM Joint Work")
    output_rows = [dict(zip(header, line)) for line in lines]
    first_row = next(row for row in output_rows if row["Manager"] == "x")
    assert (first_row["No. of Days"], first_row["Plan-DR-Calls"]) == ("10.5", "9")
    assert (first_row["Month Start Formatted"], first_row["No. of TBMs Worked"]) == (
        "Nov'25",
        "1",
    )


def test_card_job_rerun_removes_stale_managers(make, tmp_path):
    for manager in ("Leaver", "Joiner"):
        sheet_df = make("manager_sheet", {"abm_name": manager})
        log_df = make("joint_work")
        published = manager_cards.publish_cards(
            sheet_df, log_df, names(make), str(tmp_path)
        )
    assert_rows(published.cells.groupBy("manager").count(), [("joiner", 8)])


@pytest.mark.parametrize(
    "column", ["abm_name", "month_start", "user_full_name", "log_date"]
)
def test_card_job_validates_required_columns_before_writing(make, tmp_path, column):
    sheet_df, log_df = (
        make(name, {}).drop(column) for name in ("manager_sheet", "joint_work")
    )
    with pytest.raises(MissingColumnsError, match=column):
        manager_cards.publish_cards(sheet_df, log_df, names(make), str(tmp_path))
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(("loose", "calls"), [(False, "30.0"), (True, "3.0")])
def test_summary_is_sorted_by_name(make, tmp_path, caplog, loose, calls):
    rows = [("Mgr A", "", "2", "1", "10", coverage) for coverage in ("50", "90", "n/a")]
    rows += [(name, *[None] * 5) for name in ("mgr a", "Éva", " Mgr A", "\xa0", None)]
    with caplog.at_level(logging.WARNING):
        rules = HeaderRules(loose=loose)
        published = publish_summary(
            make_raw_sheet(make, rows), str(tmp_path), rules=rules
        )
    header, *lines = read_csv_lines(tmp_path / "ABM Summary")
    assert header[:3] == ["ABM Name", "Call Days", "Actual DR Calls"]
    assert [line[0] for line in lines] == [" Mgr A", "Mgr A", "mgr a", "Éva"]
    assert lines[1][1:] == ["6.0", calls, "", "", "70.0"]
    assert [row["position"] for row in published.first_rows.collect()] == [1, 2, 3, 4]
    assert published.blank_rows == 2
    assert "doctor_call_avg" in caplog.text


def test_summary_overwrites_only_its_template_sheet(spark, make, tmp_path):
    template = Report(spark, f"{tmp_path}/template")
    report = Report(spark, f"{tmp_path}/filled")
    notes = [('a,\n"b" ',), (None,), (None,)]
    template.write("Notes", make.frame("note string", notes))
    template.write("Numbers", spark.range(3), parquet=True)
    template.write("ABM Summary", spark.range(9))
    template_snapshot = {path: path.read_bytes() for path in tmp_path.rglob("part-*")}
    for _ in range(2):
        publish_summary(make("manager_sheet", {}), report.folder, template.folder)
    assert_rows(report.row_counts(), [("ABM Summary", 1), ("Notes", 3), ("Numbers", 3)])
    assert_rows(report.read("Notes"), notes)
    assert all(
        path.read_bytes() == content for path, content in template_snapshot.items()
    )

    publish_summary(make("manager_sheet", {}), template.folder, f"{template.folder}/")
    assert_rows(
        template.row_counts(), [("ABM Summary", 1), ("Notes", 3), ("Numbers", 3)]
    )
    publish_summary(
        make("manager_sheet", {}), f"{tmp_path}/fresh", f"{tmp_path}/no template"
    )
    assert Report(spark, f"{tmp_path}/fresh").sheets() == ["ABM Summary"]


def write_exported_template(template_dir, **sheets):
    template_dir.mkdir()
    for name, text in {"ABM Summary": "Outdated\n1\n", **sheets}.items():
        (template_dir / f"{name}.csv").write_text(text)
    return str(template_dir)


def test_template_preserves_duplicate_and_empty_headers(make, tmp_path):
    expected = [["Metric", "Nov", "Nov", "", "'q'"], ["Days", "1", "2", "3", " a, b "]]
    exported_csv = "Metric,Nov,Nov,,'q'\nDays,1,2,3,\" a, b \""
    template_dir = write_exported_template(tmp_path / "first", Plan=exported_csv)
    for report_name in ("second", "third"):
        publish_summary(
            make("manager_sheet", {}), f"{tmp_path}/{report_name}", template_dir
        )
        template_dir = f"{tmp_path}/{report_name}"
        assert read_csv_lines(tmp_path / report_name / "Plan") == expected
        assert sorted(path.name for path in (tmp_path / report_name).iterdir()) == [
            "ABM Summary",
            "Plan",
        ]


def test_publish_fails_if_output_contains_exported_summary(make, tmp_path):
    report_dir = write_exported_template(tmp_path / "report")
    with pytest.raises(FileExistsError, match="ABM Summary.csv"):
        publish_summary(make("manager_sheet", {}), report_dir, report_dir)
    assert [path.name for path in (tmp_path / "report").iterdir()] == [
        "ABM Summary.csv"
    ]


@pytest.mark.parametrize(
    "broken", ["Blank.csv", "Notes/part-0.csv", "Figures/part-0.parquet"]
)
def test_invalid_template_warns_and_falls_back_to_new_report(
    make, tmp_path, caplog, broken
):
    template_dir = write_exported_template(tmp_path / "template", Notes="Note\nfine\n")
    # Simulate a sheet with no header, a duplicate sheet name, or a corrupt Parquet file.
    (tmp_path / "template" / broken).parent.mkdir(exist_ok=True)
    (tmp_path / "template" / broken).write_text("\n\n")
    with caplog.at_level(logging.WARNING):
        publish_summary(make("manager_sheet", {}), f"{tmp_path}/report", template_dir)
    assert "unusable template" in caplog.text
    assert [path.name for path in (tmp_path / "report").iterdir()] == ["ABM Summary"]


def test_consolidation_prints_first_five_rows(spark, small_dir, capsys):
    consolidate_managers(spark, small_dir)
    printed_rows = [
        line.split("|") for line in capsys.readouterr().out.splitlines() if "|" in line
    ]
    assert [cells[2].strip() for cells in printed_rows] == [
        "position",
        "1",
        "2",
        "3",
        "4",
        "5",
    ]
