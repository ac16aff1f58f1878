"""End-to-end query tests on small synthetic datasets with hand-calculated results.

November 2025 begins on a Saturday, so its Sundays are the 2nd, 9th, 16th, 23rd and 30th.
"""

from datetime import date

import pyarrow.parquet as pq
import pytest

from fieldtally.plans import (
    consolidation,
    coverage,
    effort,
    extracts,
    leadership,
    leave,
    report_checks,
    visits,
    year_to_date,
)
from tests.builders import SCHEMAS, nov, make_state_rows
from tests.compare import assert_rows, read_csv_lines

OCT_1 = date(2025, 10, 1)
OCT_31 = date(2025, 10, 31)
DEC_1 = date(2025, 12, 1)


@pytest.fixture
def run(spark, make, tmp_path):
    """Return a function that runs a query on a data directory containing only the given rows."""

    def run_query(query, publish=False, **rows_by_table):
        for name in SCHEMAS:
            pq.write_table(
                make.arrow(name, *rows_by_table.get(name, ())),
                tmp_path / f"{name}.parquet",
            )
        options = {"output_dir": f"{tmp_path}/out"} if publish else {}
        return query(spark, str(tmp_path), **options)

    return run_query


def table(columns, *rows):
    return [dict(zip(columns.split(), row)) for row in rows]


def make_absence(from_date, to_date, **overrides):
    return {"from_date": from_date, "to_date": to_date, **overrides}


def make_holiday(holiday_date, **overrides):
    return {"kind": "holiday", "holiday_date": holiday_date, **overrides}


# R1 and R2 report to area A, zone ZA and national node N. R3 is missing from the org hierarchy.
# Z3's division has no representative.
ORGANIZATION = {
    "roster": table(
        "employee_code territory designation division",
        ("R1", "T1", "TBM", "27"),
        ("R2", "T2", "TBM", "27"),
        ("R3", "T3", "TBM", "33"),
        ("Z1", "old", "ZBM", "27"),
        ("Z1", "ZA", "ZBM", "27"),
        ("Z2", "ZB", "ZBM", "27"),
        ("Z3", "ZC", "ZBM", "99"),
        ("N1", "N", "NSM", "27"),
    ),
    "org_nodes": table(
        "node_code parent_code parent_name employee_code",
        ("T1", "A", "Mo"),
        ("T2", "A", "Mo"),
        ("A", "ZA", "Zoe"),
        ("ZA", "N", "Nia", "Z1"),
        ("ZB", "N", "Nia", "Z2"),
        ("ZC", "N", "Nia", "Z3"),
        ("N", None, None, "N1"),
    ),
    "daily_work": table(
        "employee_code doctor_calls activity2",
        *[("R1", 10), ("R1", 6), ("R2", 4, "Meeting")],
        *[("Z1", 3), ("Z2", 5), ("Z2", 1), ("Z3", 9), ("N1", 7)],
    ),
    "assignments": table(
        "employee_code account_id tier",
        *[("R1", 1, 1), ("R1", 2, 2), ("R1", 3, 2), ("R2", 4, 2), ("R2", 5, 2)],
    ),
    "visits": table(
        "employee_code account_id tier work_date",
        *[
            ("R1", 1, 1, nov(3)),
            ("R1", 2, 2, nov(3)),
            ("R1", 2, 2, nov(4)),
            ("R2", 4, 2, nov(3)),
        ],
    ),
}

MANAGER_CALLS = {
    "roster": table(
        "employee_code designation full_name territory",
        ("M1", "ABM", "Old Name", "A1"),
        ("M1", "ZBM", "Mo", "Z1"),
        ("M2", "ABM", None, "A2"),
        ("M3", "ABM", "No Territory", None),
        ("E1", "TBM", "Ana Rep", "T1"),
    ),
    "masters": table(
        "kind entry_name standard_specialty",
        ("specialty", "Ortho", "ENT"),
        ("specialty", "Ortho", "ORTHOPAEDICIAN"),
        ("specialty", "Ear", "ENT"),
    ),
    "visits": table(
        "visit_id employee_code division specialty account_id",
        (1, "M1", "27", "Ortho", 7),
        (1, "M1", "27", "Ortho", 7),
        (2, "M1", "27", "ortho", 8),
        (3, "M1", "27", "Ear", 8),
        (4, "M1", "33", "Ear", None),
        (5, "M2", "27", "Ortho", 7),
        (6, "M3", "27", "Ortho", 7),
        (7, "E1", "27", "Ortho", 7),
    ),
}


def test_focus_calls_count_visits_in_division_specialties(run):
    result_df = run(visits.focus_calls, **MANAGER_CALLS)
    assert_rows(result_df, [("27", "M1", "Mo", 2), ("33", "M1", "Mo", 0)])


def test_manager_visits_keep_duplicates_and_unmapped_specialties(run):
    result_df = run(visits.manager_visits, **MANAGER_CALLS)
    visit_specialties = [
        (1, "ORTHOPAEDICIAN"),
        (1, "ORTHOPAEDICIAN"),
        (2, None),
        (3, "ENT"),
        (4, "ENT"),
    ]
    assert_rows(
        result_df.select("full_name", "territory", "visit_id", "standard_specialty"),
        [
            *(("Mo", "Z1", *visit) for visit in visit_specialties),
            (None, "A2", 5, "ORTHOPAEDICIAN"),
        ],
    )


def test_national_effort_is_sum_of_zone_manager_effort(run):
    assert_rows(
        run(leadership.leader_effort, **ORGANIZATION),
        [("ZBM", "Z1", 1, 1.0, 3), ("ZBM", "Z2", 1, 2.0, 6), ("NSM", "N", 2, 3.0, 9)],
    )


def test_team_managers_are_null_for_unresolved_hierarchy(run):
    resolved = [("27", "ZBM", "ZA", "Zoe"), ("27", "NSM", "N", "Nia")]
    unresolved = [("33", "ZBM", None, None), ("33", "NSM", None, None)]
    assert_rows(run(leadership.team_managers, **ORGANIZATION), resolved + unresolved)


def test_leadership_summary_values(run):
    # 3 of 5 doctors visited; 20 calls in 2.5 days; of 4 in tier 2, 1 on target and 2 visited.
    team_metrics = [60.0, 8.0, 25.0, 50.0]
    expected = {
        ("27", "ZBM", "Z1"): [*team_metrics, 1.0, 3.0],
        ("27", "NSM", "N1"): [*team_metrics, 3.0, 9.0],
        ("33", "ZBM", None): [None] * 6,
        ("33", "NSM", None): [None] * 6,
    }
    result_df = run(leadership.leadership_summary, **ORGANIZATION)
    assert_rows(
        result_df.select(
            "division", "designation", "employee_code", "metric_order", "value"
        ),
        [
            (*leader, *metric)
            for leader in expected
            for metric in enumerate(expected[leader], 1)
        ],
    )


def test_year_to_date_summary_averages_over_representatives_and_months(run):
    october_report = {"employee_code": "R1", "work_date": OCT_1, "doctor_calls": 2}
    rows_by_table = ORGANIZATION | {
        "daily_work": [*ORGANIZATION["daily_work"], october_report]
    }
    # Expect the means of 2, 0, 8, 8 calls per day; 0, 0, 50, 0 percent; and 0, 0, 66.67, 50 percent.
    result_df = run(year_to_date.consolidate_year_to_date, **rows_by_table)
    assert_rows(result_df, [("Mo", 1, 3.5, 22.0, 4.5, 12.5, 29.17)])


def test_coverage_by_month_uses_active_assignments_and_caps_visits(run):
    result_df = run(
        coverage.coverage_by_month,
        assignments=[
            {},
            {"account_id": 2},
            *[{"account_id": 3, "deactivated_on": OCT_31}] * 2,
        ],
        visits=table(
            "account_id work_date",
            (1, OCT_1),
            (1, OCT_31),
            (1, nov(3)),
            (2, nov(3)),
            (3, nov(4)),
        ),
    )
    assert_rows(
        result_df,
        [
            ("1757", "E1", OCT_1, 4, 1, 25.0, None),
            ("1757", "E1", nov(1), 2, 2, 100.0, 1),
        ],
    )


def test_missing_reports_start_at_join_date_and_exclude_only_valid_absences(run):
    result_df = run(
        report_checks.missing_reports,
        roster=[{"joined_on": nov(22)}],
        masters=[make_holiday(nov(22)), make_holiday(nov(29), state_name="Vale")],
        daily_work=[{"work_date": nov(24)}, {"work_date": nov(25), "status": "Saved"}],
        leave_requests=[
            make_absence(nov(26), nov(27), leave_type="Comp Off"),
            make_absence(nov(28), nov(28), status="Rejected"),
            make_absence(nov(29), nov(28)),
        ],
    )
    assert_rows(result_df, [("E1", nov(day), "27") for day in (25, 28, 29)])


def test_filing_delays(run):
    filed_dates = [nov(2), *[nov(3)] * 17, nov(6), DEC_1, None]
    reports = [*({"filed_date": day} for day in filed_dates), {"work_date": OCT_1}]
    assert_rows(
        run(report_checks.filing_delays, daily_work=reports),
        [
            ("27", nov(1), 21, 1, 1, 1.5, 3, 28),
            ("27", OCT_1, 1, 1, 0, None, None, None),
        ],
    )


def test_visit_gaps_use_distinct_dates_per_employee_and_doctor(run):
    days = [OCT_31, nov(3), nov(3), nov(4), nov(14), nov(16)]
    calls = [
        *({"work_date": day} for day in days),
        {"employee_code": "E2", "work_date": nov(9)},
    ]
    assert_rows(run(visits.approx_visit_gaps, visits=calls), [("27", 1, 4, 2, 10, 10)])


def test_leave_by_month_splits_at_month_boundaries_and_reports_overlaps(run):
    requests = [
        make_absence(OCT_31, nov(4)),
        make_absence(nov(4), nov(5)),
        make_absence(date(2025, 12, 31), date.max),
    ]
    holidays = [make_holiday(nov(3))]
    result_df = run(
        leave.leave_by_month, roster=[{}], masters=holidays, leave_requests=requests
    )
    assert_rows(
        result_df, [("E1", OCT_1, 1, 1), ("E1", nov(1), 4, 3), ("E1", DEC_1, 1, 1)]
    )


def test_legacy_leave_rules_differ_for_two_states_and_reversed_dates(run):
    result_df = run(
        leave.leave_rule_differences,
        roster=[{"states": make_state_rows("Hill", "Vale")}],
        leave_requests=[
            make_absence(nov(3), nov(4)),
            make_absence(nov(5), nov(3), employee_code="E2"),
            make_absence(nov(3), nov(4), employee_code="E3"),
        ],
    )
    assert_rows(result_df, [("E1", 2, 4), ("E2", 0, 3)])


def test_leave_extract_has_one_row_per_request_and_state(run):
    result_df = run(
        extracts.leave_extract,
        roster=[
            {"states": make_state_rows("Hill", "Hill")},
            {"states": make_state_rows(None), "active": False},
        ],
        leave_requests=[
            make_absence(
                date(2024, 12, 30), date(2025, 1, 1), stated_days=2.5, status="Rejected"
            ),
            make_absence(date(2024, 12, 30), date(2026, 1, 1)),
            make_absence(nov(3), nov(3), active=False),
            make_absence(nov(3), None, employee_code="E2"),
        ],
    )
    expected = [(1, 2, "Hill"), (1, 2, None), (4, None, None)]
    assert_rows(result_df.select("request_id", "stated_days", "state_name"), expected)


def test_holiday_extract_filters_on_holiday_year(run):
    entries = [
        make_holiday(None),
        make_holiday(date(2024, 5, 1)),
        make_holiday(nov(3), holiday_year=2024),
    ]
    entries += [make_holiday(nov(3), company_code="1758"), {"kind": "activity"}]
    assert_rows(
        run(extracts.holiday_extract, masters=entries).select("entry_id"), [(1,), (2,)]
    )


def test_active_territories_include_all_companies_and_exclude_overseas(run):
    roster = [
        {"company_code": "1903", "states": make_state_rows("Hill", "Hill", None)},
        {"states": []},
    ]
    roster += [
        {"division_name": "Overseas"},
        {"division_name": "overseas"},
        {"active": None},
    ]
    result_df = run(extracts.active_territories, roster=roster).select(
        "roster_id", "state_name"
    )
    assert_rows(result_df, [(1, "Hill"), (1, "Hill"), (1, None), (4, "Hill")])


def test_consolidation_totals_weight_managers_equally(run):
    sheet = table(
        "abm_name call_days doctor_call_avg",
        *[("Mo", "10", "1"), ("Mo", "n/a", "1"), ("Mo", "1.5", "2"), ("mo", "2", "4")],
        *[("\xa0", "99", "99"), (None, "99", "99")],
    )
    result_df = run(consolidation.consolidation_totals, manager_sheet=sheet)
    assert_rows(result_df, [(6, 2, 2, 13.5, 0.0, (1.33 + 4) / 2, None, None)])


def test_activity_days_csv_output(run, tmp_path):
    run(
        effort.activity_days,
        publish=True,
        masters=[
            {"kind": "activity", "entry_name": n}
            for n in ("Meeting", "Field Work", "Camp")
        ],
        daily_work=table(
            "employee_code activity1 activity2",
            *[
                ("E1", "Field Work"),
                ("E1", "Meeting", "Field Work"),
                ("E2", "Unlisted", "Meeting"),
            ],
        ),
    )
    header, *rows = read_csv_lines(tmp_path / "out" / "Activity Days - Nov 2025")
    assert header == ["Employee Code", "Camp", "Field Work", "Meeting"]
    assert sorted(rows) == [["E1", "0.0", "1.5", "0.5"], ["E2", "0.0", "0.0", "0.5"]]


def test_leave_detail_and_summary_csv_output(run, tmp_path):
    requests = [
        make_absence(nov(1), nov(4)),
        make_absence(nov(7), nov(7), leave_type="Casual"),
    ]
    requests.append(make_absence(OCT_1, OCT_31, employee_code="E2"))
    for query in (leave.leave_days, leave.leave_summary):
        run(query, publish=True, roster=[{}], leave_requests=requests)

    header, *rows = read_csv_lines(tmp_path / "out" / "KPI Leave Details - Nov 2025")
    assert header[-4:] == ["to_date", "days", "Casual", "Sick"]
    assert sorted(map(",".join, rows)) == [
        "1,E1,27,Hill,Sick,2025-11-01,2025-11-04,3,0,3",
        "2,E1,27,Hill,Casual,2025-11-07,2025-11-07,1,1,0",
        "3,E2,27,,Sick,2025-10-01,2025-10-31,0,0,0",
    ]
    header, *rows = read_csv_lines(tmp_path / "out" / "Leave Summary - Nov 2025")
    assert header == ["Employee Code", "Casual", "Sick", "Leaves"]
    assert sorted(rows) == [["E1", "1", "3", "4"], ["E2", "0", "0", "0"]]
