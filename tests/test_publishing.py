"""Tests for the outputs written by the monthly jobs."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fieldtally import Period, Settings
from fieldtally.operators.relational import MissingColumnsError
from fieldtally.plans.extracts import labelled_extracts, submitted_visits
from fieldtally.plans.leadership import leadership_summary
from fieldtally.plans.monthly_run import (
    MonthlyRun,
    Outputs,
    build_manifest,
    monthly_kpi_run,
    plan_company_scorecard,
)
from fieldtally.plans.monthly_run_sql import DATASETS
from fieldtally.plans.scorecards import (
    Scorecards,
    division_reports,
    rep_scorecard,
    rerun_month,
)
from fieldtally.plans.year_to_date import (
    backfill,
    compute_monthly_metrics,
    year_to_date_sheet,
)
from fieldtally.sinks.datasets import write_csv
from fieldtally.sinks.partitioned import (
    read_all_partitions,
    read_parquet_by_key,
    write_parquet_by_key,
    write_partitioned,
    write_partitioned_reports,
)
from tests.builders import SCHEMAS, nov
from tests.compare import assert_rows, read_csv_lines, collect_rows, run_sql

OCTOBER = Period.of_month(2025, 10)


@pytest.fixture(scope="module")
def published(spark, small_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("published")
    monthly_kpi_run(spark, small_dir, output_dir=str(output_dir))
    return output_dir


def test_monthly_run_publishes_all_outputs_with_period_suffix(published):
    titles = """
        Daily Work Summary Report, Holiday Master, User Details, DCR Junction, Leave Details,
        Assignment Status, KPI Leave Details, final_KPI, final_KPI_ABM, final_KPI_ZBM, KPI,
        KPI by division, Published figures, ABM_ZBM_focused_calls 27, ABM_ZBM_focused_calls 33,
        NSM_ZBM_summary"""
    expected = {f"{title.strip()} - Nov 2025" for title in titles.split(",")}
    assert {path.name for path in published.iterdir()} == expected
    focus_header = read_csv_lines(published / "ABM_ZBM_focused_calls 27 - Nov 2025")[0]
    assert focus_header == ["Employee Code", "Full Name", "HCP Count"]


def test_division_reports_match_overall_report_filtered_by_division(published):
    report_dirs = list(
        (published / "KPI by division - Nov 2025").glob("for_division=*")
    )
    assert "for_division=NP" in [report_dir.name for report_dir in report_dirs]
    for sheet in ("final_KPI_TBM", "final_KPI_ABM", "final_KPI_ZBM"):
        header, *all_rows = read_csv_lines(published / "KPI - Nov 2025" / sheet)
        for report_dir in report_dirs:
            division_header, *rows = read_csv_lines(report_dir / f"for_sheet={sheet}")
            division = report_dir.name.partition("=")[2]
            assert division_header == header
            assert sorted(rows) == sorted(row for row in all_rows if row[1] == division)


def test_activity_and_leave_columns_sum_to_total_days(published):
    header, *rows = read_csv_lines(published / "final_KPI - Nov 2025")
    pivot_start = header.index("Leaves") + 1
    assert "Conf. / Seminar" in header[pivot_start:]
    totals = [(sum(map(float, row[pivot_start:-1])), float(row[-1])) for row in rows]
    assert any(total for _, total in totals)
    assert all(total in (0, pivot_sum) for pivot_sum, total in totals)


def test_leadership_summaries_are_sorted_by_role_code_and_metric(published):
    summary_dirs = list(
        (published / "NSM_ZBM_summary - Nov 2025").glob("for_division=*")
    )
    assert summary_dirs and "for_division=NP" not in [
        path.name for path in summary_dirs
    ]
    for summary_dir in summary_dirs:
        _, *rows = read_csv_lines(summary_dir)
        metrics = list(dict.fromkeys(row[5] for row in rows))
        assert metrics[0] == "% Coverage For TBMs" and metrics[-1] == "No of Calls Made"
        sort_keys = [
            (role, (not code, code) if role == "ZBM" else (), metrics.index(metric))
            for _, code, _, _, role, metric, _ in rows
        ]
        assert sort_keys == sorted(sort_keys)


def test_rerun_overwrites_only_its_own_period(spark, make, tmp_path):
    def run_job(settings, *roster):
        job = MonthlyRun(make.tables(roster=roster), str(tmp_path), settings)
        return job.publish(Outputs.SCORECARDS | Outputs.REPORTS)

    run_job(Settings(period=OCTOBER), {})
    october_files = {path: path.read_bytes() for path in tmp_path.rglob("part-*")}
    run_job(Settings(), {}, {"division": "09"})
    written = run_job(
        Settings(), {"division": "33"}, {"division": "41", "designation": "ABM"}
    )

    assert all(path.read_bytes() == content for path, content in october_files.items())
    (report_dir,) = (tmp_path / "KPI by division - Nov 2025").glob("for_*")
    assert report_dir.name == "for_division=33"
    assert len(read_csv_lines(report_dir / "for_sheet=final_KPI_ZBM")) == 1
    assert_rows(
        build_manifest(spark, written, "Nov 2025"),
        [("rep_scorecard", "Nov 2025", 1, 1), ("manager_scorecard", "Nov 2025", 1, 1)],
    )


@pytest.mark.parametrize(
    "query",
    [
        monthly_kpi_run,
        plan_company_scorecard,
        rep_scorecard,
        division_reports,
        leadership_summary,
        submitted_visits,
        year_to_date_sheet,
    ],
)
def test_missing_input_column_fails_before_writing(spark, make, tmp_path, query):
    for name in SCHEMAS:
        table = make.arrow(name)
        remaining_columns = [
            column for column in table.column_names if column != "tier"
        ]
        pq.write_table(table.select(remaining_columns), tmp_path / f"{name}.parquet")
    with pytest.raises(MissingColumnsError, match="tier"):
        query(spark, str(tmp_path), output_dir=f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_monthly_run_validates_columns_of_supplied_tables(make, tmp_path):
    tables = make.tables() | {"assignments": make("assignments").drop("tier")}
    with pytest.raises(MissingColumnsError, match="tier"):
        MonthlyRun(tables, str(tmp_path)).publish()
    assert not list(tmp_path.iterdir())


def test_tour_plan_is_extracted_for_plan_company(make, tmp_path):
    tables = make.tables(tour_plan=[{"planned_calls": 4}, {"planned_calls": None}])
    MonthlyRun(tables, str(tmp_path), Settings().for_plan_company()).publish(
        Outputs.EXTRACTS
    )
    assert read_csv_lines(tmp_path / "MTP Details - Nov 2025")[1:] == [
        ["2", "E1", "2025-11-03", ""]
    ]


def test_labelled_extracts_count_non_empty_values_per_column(spark, data_dir):
    result_rows = labelled_extracts(spark, data_dir).orderBy("position").collect()
    for name, sql in list(DATASETS.items())[:6]:
        counts = [row["filled"] for row in result_rows if row["dataset"] == name]
        columns = list(zip(*run_sql(sql, data_dir)[1]))[name != "assignments_as_of" :]
        assert counts == [
            sum(cell not in (None, "") for cell in column) for column in columns
        ]
    labels = ", ".join(
        row["label"] for row in result_rows if row["dataset"] == "submitted_visits"
    )
    assert labels == (
        "Division, Employee Code, Date, DCR Status, DCR Filed Date, Account, "
        "Assignment Frequency, Specialty By Practice, Brand 1, Call Days"
    )


def test_business_labels_setting_renames_extract_headers(spark, make, tmp_path):
    tables = make.tables(
        roster=[{}], leave_requests=[{"from_date": nov(1), "to_date": nov(3)}]
    )
    job = MonthlyRun(tables, str(tmp_path), Settings(business_labels=True))
    manifest_df = build_manifest(spark, job.publish(Outputs.EXTRACTS), "Nov 2025")
    assert manifest_df.filter("employees = 1").count() == 3
    assert read_csv_lines(tmp_path / "User Details - Nov 2025")[0][:2] == [
        "Territory",
        "Full Name",
    ]
    assert dict(zip(*read_csv_lines(tmp_path / "KPI Leave Details - Nov 2025"))) == {
        "Employee Code": "E1",
        "Division": "27",
        "State": "Hill",
        "Leave Type": "Sick",
        "From Date": "2025-11-01",
        "To Date": "2025-11-03",
        "Total No. of Days": "2",
        "Sick": "2",
    }


def test_activity_names_allow_column_collisions_and_special_characters(make, tmp_path):
    activities = [
        "",
        " ",
        "'x'",
        "Division",
        "Leaves",
        "Sick",
        'a.`b`,\r\n"c"',
        "for_sheet",
        "sick",
    ]
    month = make.month(
        roster=[{}],
        masters=[{"kind": "activity", "entry_name": name} for name in activities],
        daily_work=[{"activity1": "sick"}],
        leave_requests=[{"from_date": nov(3), "to_date": nov(4)}],
    )
    scorecards = Scorecards(month)
    written = scorecards.publish(str(tmp_path))["TBM"]
    header, row = read_csv_lines(tmp_path / "final_KPI - Nov 2025")
    assert header[header.index("Leaves") :] == [
        "Leaves",
        *activities,
        "Sick",
        "Total Days",
    ]
    assert row[-3:] == ["1.0", "2", "3.0"]
    assert (
        scorecards.publish_reports(str(tmp_path))[1]["final_KPI_TBM"].read().count()
        == 1
    )
    assert_rows(written.written_headers(), enumerate(header, 1))
    assert_rows(written.read().select("division", "total_days"), [("27", 3.0)])


def test_rerun_compares_written_scorecard_with_same_company_baseline(make, tmp_path):
    roster = [{}, {"employee_code": "E2"}, {}, {"company_code": "1758"}]
    initial_work = [{"doctor_calls": 3}]
    complete_month = make.month(
        roster=roster, daily_work=[*initial_work, {"doctor_calls": 4}]
    )
    other_company_month = make.month(Settings().for_plan_company(), roster=roster)
    Scorecards(other_company_month, ["TBM"]).publish(str(tmp_path))
    with pytest.raises(FileNotFoundError):
        rerun_month(complete_month, str(tmp_path))
    Scorecards(make.month(roster=roster, daily_work=initial_work), ["TBM"]).publish(
        str(tmp_path)
    )
    # Simulate the partial output left by an interrupted rerun.
    partial_dir = tmp_path / "Published figures - Nov 2025" / "companies 1757" / "2"
    partial_dir.mkdir()
    (partial_dir / "part-0.parquet").write_bytes(b"cut off")
    changed = ("E1", 1.0, 3, 0, 2.0, 7, 0, True)
    for _ in range(2):
        diff_df = rerun_month(complete_month, str(tmp_path))
        assert_rows(
            diff_df,
            [(1, *changed), (2, "E2", 0.0, 0, 0, 0.0, 0, 0, False), (3, *changed)],
        )
    assert any(
        "final_KPI" in file and file.endswith(".csv") for file in diff_df.inputFiles()
    )
    assert len(read_csv_lines(tmp_path / "final_KPI - Nov 2025")) == 4
    assert (
        rerun_month(complete_month, str(tmp_path), baseline=2).filter("changed").count()
        == 0
    )


def test_incremental_backfill_matches_single_batch(make, tmp_path):
    months = [OCTOBER.start, nov(1)]
    settings = Settings()
    tables = make.tables(
        roster=[{}, {"employee_code": "E2", "joined_on": nov(30)}],
        daily_work=[{"work_date": day, "doctor_calls": day.month} for day in months],
        visits=[{"work_date": day} for day in months],
        assignments=[{}, {"account_id": 2, "deactivated_on": OCTOBER.end}],
    )
    batch_df = compute_monthly_metrics(tables, months, settings)
    assert_rows(
        batch_df.select("month_start", "roster_id", "actual_calls", "coverage_pct"),
        [(date(2025, 10, 1), 1, 10, 50.0), (nov(1), 1, 11, 100.0), (nov(1), 2, 0, 0.0)],
    )
    for month in (*months, months[0]):
        incremental_df = backfill(tables, [month], str(tmp_path), settings)
    assert_rows(incremental_df, collect_rows(batch_df))

    remaining_df = backfill(make.tables(), [OCTOBER.start], str(tmp_path), settings)
    assert_rows(remaining_df.groupBy("month_start").count(), [(nov(1), 2)])
    with pytest.raises(ValueError, match="first day"):
        backfill(tables, [date(2024, 11, 1)], str(tmp_path), settings)


def test_year_to_date_sheet_matches_prior_month_scorecard(spark, small_dir):
    columns = [
        "roster_id",
        "call_days",
        "actual_calls",
        "tier2_met_pct",
        "coverage_pct",
    ]
    sheet_df = year_to_date_sheet(spark, small_dir).filter(
        F.col("month_start") == OCTOBER.start
    )
    scorecard_df = rep_scorecard(spark, small_dir, Settings(period=OCTOBER))
    assert_rows(sheet_df.select(*columns), collect_rows(scorecard_df.select(*columns)))


@pytest.mark.parametrize(
    "precious", ["target/notes.txt", "target/.git/config", "target"]
)
def test_write_csv_does_not_overwrite_non_dataset_paths(spark, tmp_path, precious):
    (tmp_path / precious).parent.mkdir(parents=True, exist_ok=True)
    (tmp_path / precious).write_text("keep me")
    with pytest.raises(FileExistsError):
        write_csv(spark.range(1), f"{tmp_path}/target")
    assert (tmp_path / precious).read_text() == "keep me"


def test_csv_round_trip_preserves_whitespace_quotes_leading_zeros_and_nulls(
    make, tmp_path
):
    rows = [("007", ' a,"b"\nc\\ ', nov(3)), ("", "#", None), (None, None, None)]
    written = write_csv(
        make.frame("code string, note string, day date", rows), f"{tmp_path}/a [1]"
    )
    assert_rows(written.read(), rows)


def test_each_key_is_written_to_independently_readable_partition(spark, make, tmp_path):
    keys = ["a/b", "a_b", "A_B", "..", "09", "é:*", "x" * 300, ""]
    keys += [f"key {number}" for number in range(300)]
    rows = [(key, number) for key in keys for number in range(3)]
    df = make.frame("key string, n int", rows[::-1])
    path = f"{tmp_path}/keyed"
    write_parquet_by_key(df, path, "key", ["n"])
    assert_rows(read_all_partitions(spark, path, df.schema), rows)
    partitions = [
        pq.read_table(folder).to_pydict() for folder in tmp_path.glob("keyed/for_key=*")
    ]
    assert sorted(partition["key"] for partition in partitions) == [
        [key] * 3 for key in sorted(keys)
    ]
    assert all(partition["n"] == [0, 1, 2] for partition in partitions)
    for key in ("a/b", "09", "", "key 299"):
        assert_rows(
            read_parquet_by_key(spark, path, "key", key),
            [row for row in rows if row[0] == key],
        )
    with pytest.raises(FileNotFoundError, match="absent"):
        read_parquet_by_key(spark, path, "key", "absent")


def test_division_reports_limit_file_count_and_split_large_partitions(spark, tmp_path):
    df = spark.range(0, 90_000, numPartitions=20).selectExpr(
        "string(if(id % 3 > 0, 0, id % 10)) AS division",
        "sha2(string(id), 512) AS code",
    )
    sheets = {"Codes": (df, {"code": "Code"})}
    divisions_df = df.select("division").distinct()
    written = write_partitioned_reports(sheets, divisions_df, str(tmp_path), ["code"])
    assert written["Codes"].read().count() == 90_000
    assert 10 < len(list(tmp_path.glob("*/*/part-*"))) <= 20
    assert len(list(tmp_path.glob("for_division=0/*/part-*"))) > 1


def test_large_partition_is_sorted_across_multiple_files(spark, tmp_path):
    df = spark.range(60_000).selectExpr(
        "'27' AS division", "sha2(string(id), 512) AS code"
    )
    write_partitioned(df, str(tmp_path), "division", {"code": "Code"}, [F.asc("code")])
    assert len(list(tmp_path.glob("for_division=27/part-*"))) > 1
    _, *rows = read_csv_lines(tmp_path / "for_division=27")
    assert len(rows) == 60_000 and rows == sorted(rows)
