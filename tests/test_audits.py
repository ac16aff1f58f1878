"""Tests for visit and daily report audits, using hand-computed expected results."""

from datetime import date

from fieldtally.operators import report_checks, specialties, visit_patterns
from fieldtally.plans.visits import approx_doctor_reach
from fieldtally.plans.visits_sql import EXACT_DOCTOR_REACH
from tests.builders import nov
from tests.compare import assert_rows, collect_rows, run_sql


def test_off_list_visits_excludes_visits_within_any_assignment_period(make):
    periods = [(2, 10), (4, 5), (12, 11), (20, 22), (20, 21)]
    assignments = make(
        "assignments",
        *(
            {"effective_on": nov(start), "deactivated_on": nov(end)}
            for start, end in periods
        ),
        {"effective_on": None},
        {"effective_on": None, "account_id": 2},
    )
    visits = [
        {"visit_id": day, "work_date": nov(day)}
        for day in (1, 2, 7, 10, 11, 12, 22, 23)
    ]
    other_visits = [
        {"visit_id": 102, "account_id": 2},
        {"visit_id": 103, "account_id": 3},
    ]
    result = visit_patterns.off_list_visits(
        make("visits", *visits, *visits, *other_visits), assignments
    )
    assert_rows(
        result.select("visit_id", "reason"),
        [
            *((visit_id, "not_in_force") for visit_id in (1, 11, 12, 23, 102)),
            (103, "never_assigned"),
        ],
    )


def test_shared_doctors_counts_only_same_day_division_conflicts(make):
    calls = [
        ("27", "E1", 3),
        ("27", "E2", 4),
        ("27", "E1", 4),
        ("33", "E1", 3),
        ("09", None, 5),
    ]
    rows = [
        {
            "visit_id": n,
            "division": division,
            "employee_code": employee,
            "work_date": nov(day),
        }
        for n, (division, employee, day) in enumerate(calls)
    ]
    result = visit_patterns.shared_doctors(
        make("visits", *rows, rows[0], {"account_id": 2})
    )
    assert_rows(result, [(1, nov(1), ["09", "27", "33"], 2, 5, 1)])


def test_plan_adherence_counts_on_schedule_rescheduled_and_missed_calls(make):
    planned_calls = [(1, 3), (1, 3), (1, 10), (2, 3), (3, 30)]
    actual_calls = [(1, nov(3)), (2, nov(4)), (4, nov(4)), (3, date(2025, 12, 30))]
    adherence = visit_patterns.plan_adherence(
        make(
            "tour_plan",
            *({"account_id": a, "plan_date": nov(day)} for a, day in planned_calls),
        ),
        make(
            "visits", *({"account_id": a, "work_date": day} for a, day in actual_calls)
        ),
    )
    assert_rows(adherence, [("E1", nov(1), 4, 1, 2, 1, 2)])


def test_leave_conflicts_include_open_ended_leave(make):
    periods = [
        (nov(3), date.max),
        (date(2025, 10, 1), nov(3)),
        (nov(9), nov(1)),
        (None, nov(9)),
    ]
    leave = make(
        "leave_requests",
        *({"from_date": start, "to_date": end} for start, end in periods),
    )
    work_dates = [nov(2), nov(3), date(2031, 1, 1), date(2025, 9, 30), None]
    reports = make("daily_work", *({"work_date": day} for day in work_dates))
    conflicts = report_checks.leave_conflicts(reports, leave)
    assert_rows(
        conflicts.select("report_id", "requests", "first_request_id"),
        [(1, 1, 2), (2, 2, 1), (3, 1, 1)],
    )


def test_reconciles_reported_calls_with_distinct_visits(make):
    reports = make(
        "daily_work", *({"doctor_calls": count} for count in (2, 1, 0, None, 0))
    )
    calls = [(1, 1), (1, 1), (65, 1), (2, 3), (3, 9)]
    visits = make(
        "visits", *({"visit_id": visit, "report_id": report} for visit, report in calls)
    )
    assert_rows(
        report_checks.call_reconciliation(reports, visits).select("report_id", "issue"),
        [(2, "overstated"), (3, "understated"), (4, "not_stated"), (9, "no_report")],
    )


def test_later_null_entry_clears_specialty_mapping(make):
    entries = [("Ortho", "ORTHOPAEDICIAN"), ("Ent", "ENT"), ("Ent", None), (None, "GP")]
    masters = make(
        "masters",
        *(
            {"kind": "specialty", "entry_name": a, "standard_specialty": b}
            for a, b in entries
        ),
    )
    visits = make(
        "visits", *({"specialty": s} for s in ("Ortho", " ORTHO", "Ent", "gp", None))
    )
    assert_rows(
        specialties.unmapped_specialties(visits, specialties.specialty_map(masters)),
        [(" ORTHO", 1, 1, "ORTHOPAEDICIAN"), ("Ent", 1, 1, None), ("gp", 1, 1, None)],
    )


def test_approx_doctor_reach_is_within_tolerance_of_exact_count(spark, data_dir):
    exact = {row[:-1]: row[-1] for row in run_sql(EXACT_DOCTOR_REACH, data_dir)[1]}
    estimates = {
        row[:-1]: row[-1] for row in collect_rows(approx_doctor_reach(spark, data_dir))
    }
    assert estimates.keys() == exact.keys()
    assert all(
        abs(estimates[key] - count) <= max(2, count * 0.05)
        for key, count in exact.items()
    )
