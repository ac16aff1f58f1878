"""Tests for scorecard business rules against hand-calculated results."""

from datetime import date

import pytest

from fieldtally import Period, Settings
from fieldtally.operators import coverage, effort, leave
from tests.builders import nov, make_state_rows
from tests.compare import assert_rows, collect_rows

HOLIDAYS = [{"kind": "holiday", "holiday_date": nov(day)} for day in (5, 5, 9, 15)]
FIELD_WORK = [{"kind": "activity", "entry_name": "Field Work"}]

LISTED_ACCOUNTS = [
    {"account_id": a, "tier": t}
    for a, t in [(1, 1), (2, 2), (3, 2), (4, 2), (5, 3), (6, 5)]
]
CALLS = [
    {"account_id": account, "tier": tier, "work_date": nov(day)}
    for account, tier, day in [
        (1, 1, 3),
        (2, 2, 3),
        (2, 2, 4),
        (3, 2, 3),
        (3, 2, 3),
        (9, 1, 7),
    ]
]


def make_leave_request(from_date, to_date, **overrides):
    return {"from_date": from_date, "to_date": to_date, **overrides}


def test_split_activities_allocates_day_across_activities(make):
    daily_work_df = make(
        "daily_work",
        {"activity1": "Field Work", "day_duration": 0.5},
        {"activity1": "Field Work", "activity2": "Field Work"},
        {"activity1": None, "activity2": "Meeting", "day_duration": 0.5},
        {"activity1": None, "activity2": "Meeting", "day_duration": 1.0},
        {"activity1": None, "activity2": "Meeting"},
        {"activity1": None, "day_duration": 0.5},
        {"activity1": ""},
    )
    assert_rows(
        effort.split_activities(daily_work_df).select("report_id", "slot", "days"),
        [(1, 1, 1.0), (2, 1, 0.5), (2, 2, 0.5), (3, 2, 0.5), (7, 1, 1.0)],
    )


def test_coverage_counts_distinct_days_and_is_capped_at_assigned_accounts(make):
    tiers = (1, 1, 100.0), (3, 1, 33.33, 2, 66.67), (1, 0, 0.0), (0, 0, 0.0)
    expected = ("E1", *(metric for tier in tiers for metric in tier), 5, 4, 1, 80.0)
    assert_rows(
        make.month(assignments=LISTED_ACCOUNTS, visits=CALLS).coverage, [expected]
    )
    assert_rows(
        make.month(assignments=LISTED_ACCOUNTS, visits=CALLS * 3).coverage, [expected]
    )


@pytest.mark.parametrize(("once", "visited"), [(False, 5), (True, 4)])
def test_count_doctors_once_deduplicates_across_tiers(make, once, visited):
    calls = [*CALLS, {"account_id": 2, "tier": 3}]
    month = make.month(
        Settings(count_doctors_once=once), assignments=LISTED_ACCOUNTS, visits=calls
    )
    assert_rows(month.coverage.select("visited"), [(visited,)])


def test_missed_doctors_ignores_visits_by_other_employees(make):
    calls = [
        *CALLS,
        {"account_id": 4, "employee_code": "E2"},
        {"account_id": 5, "tier": None},
    ]
    missed_df = coverage.missed_doctors(
        make("visits", *calls), make("assignments", *LISTED_ACCOUNTS)
    )
    assert_rows(
        missed_df.select("account_id", "days", "shortfall"),
        [(3, 1, 1), (4, 0, 2), (5, 1, 2)],
    )


@pytest.mark.parametrize("legacy", [False, True])
def test_leave_days_under_current_and_legacy_rules(make, legacy):
    cases = [
        (make_leave_request(nov(3), nov(9)), 5, 5),
        (make_leave_request(nov(3), nov(9), employee_code="has no state"), 6, 6),
        (make_leave_request(date(2025, 10, 30), nov(3)), 2, 2),
        (make_leave_request(date(2025, 10, 6), date(2025, 10, 8)), 0, 0),
        (make_leave_request(nov(4), nov(4), stated_days=0.5), 1, 1),
        (make_leave_request(date(2025, 9, 1), date(2026, 2, 28)), 23, 0),
        (make_leave_request(date(2025, 12, 29), date(2026, 1, 3)), 0, 3),
        (make_leave_request(nov(12), nov(10)), 0, 3),
        (make_leave_request(nov(12), None), 0, 0),
        (make_leave_request(None, nov(12)), 0, 0),
    ]
    requests = [row for row, *_ in cases]
    month = make.month(
        Settings(legacy_leave=legacy),
        roster=[{}],
        masters=HOLIDAYS,
        leave_requests=requests,
    )
    expected = [
        (request_id, days[legacy]) for request_id, (_, *days) in enumerate(cases, 1)
    ]
    assert_rows(month.leave_days.select("request_id", "days"), expected)


@pytest.mark.parametrize(("legacy", "leaves"), [(False, 2), (True, 5)])
def test_only_legacy_rules_double_count_leave_for_two_states(make, legacy, leaves):
    month = make.month(
        Settings(legacy_leave=legacy),
        roster=[{"states": make_state_rows("Vale", "Hill", "Hill")}],
        masters=HOLIDAYS,
        leave_requests=[make_leave_request(nov(4), nov(6))],
    )
    assert_rows(leave.leave_summary(month.leave_days), [("E1", leaves)])


def test_leave_days_are_additive_across_adjacent_periods(make):
    def count_leave_days(start_day, end_day):
        month = make.month(
            Settings(period=Period(nov(start_day), nov(end_day))),
            roster=[{}],
            masters=HOLIDAYS,
            leave_requests=[make_leave_request(date(2025, 10, 1), date(9999, 12, 31))],
        )
        return month.leave_days.first()["days"]

    assert (
        count_leave_days(1, 14) + count_leave_days(15, 30)
        == count_leave_days(1, 30)
        == 23
    )


def test_total_days_is_zero_without_leave_request_in_year(make):
    employees = [{"employee_code": code} for code in ("E1", "E2", None)]
    month = make.month(
        roster=employees,
        masters=FIELD_WORK,
        daily_work=[*employees, {"activity1": "Not in the catalogue"}],
        leave_requests=[
            make_leave_request(date(2025, 10, 6), date(2025, 10, 6), employee_code="E2")
        ],
    )
    assert_rows(
        month.scorecards(["TBM"]).select(
            "employee_code", "accounted_days", "total_days"
        ),
        [("E1", 1.0, 0.0), ("E2", 1.0, 1.0), (None, 0.0, 0.0)],
    )


def test_calls_are_counted_once_and_repeated_per_territory(make):
    month = make.month(
        roster=[{}, {"territory": "T2"}, {"employee_code": "E2"}],
        daily_work=[
            {"activity2": "Meeting", "doctor_calls": 4, "status": None},
            {"doctor_calls": 6, "doctors_planned": 9, "status": "saved"},
            {"doctor_calls": 50, "status": "Saved"},
            {"employee_code": "E2", "activity1": "Meeting", "doctor_calls": 3},
        ],
    )
    columns = [
        "roster_id",
        "call_days",
        "planned_calls",
        "actual_calls",
        "call_average",
    ]
    assert_rows(
        month.scorecards(["TBM"]).select(*columns),
        [(1, 1.5, 9, 10, 6.67), (2, 1.5, 9, 10, 6.67), (3, 0.0, 0, 3, 0.0)],
    )


def test_tour_plan_overrides_planned_calls_in_multi_company_run(make):
    plan_company = {"company_code": "1758"}
    reported_calls = {"doctors_planned": 7, "doctor_calls": 5}
    month = make.month(
        Settings(companies=("1757", "1758")),
        daily_work=[
            plan_company | reported_calls,
            {"employee_code": "E2"} | reported_calls,
        ],
        tour_plan=[{}, {}, {"status": "Draft"}, {"employee_code": "E3"}],
    )
    assert_rows(
        month.effort().select("employee_code", "planned_calls", "actual_calls"),
        [("E1", 2, 5), ("E2", 7, 5), ("E3", 1, 0)],
    )


def test_metrics_do_not_depend_on_partitioning(make):
    month = make.month(
        roster=[{}], assignments=LISTED_ACCOUNTS, visits=CALLS, daily_work=[{}] * 5
    )
    expected = collect_rows(month.scorecards(["TBM"]))
    repartitioned = type(month)(
        {name: df.repartition(5) for name, df in month.tables.items()}
    )
    assert_rows(repartitioned.scorecards(["TBM"]), expected)
