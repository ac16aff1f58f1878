"""Tests for monthly manager card updates and joint work day verification."""

from datetime import date
from unittest.mock import patch

import pytest

from fieldtally.operators.cards import CardLayout
from fieldtally.operators.joint_days import verify_joint_days
from fieldtally.operators.joint_work import listed_names
from fieldtally.operators.relational import MissingColumnsError
from fieldtally.plans.manager_cards import fill_cards, publish_cards
from fieldtally.sinks import card_store
from tests.builders import nov
from tests.compare import assert_rows, collect_rows

OCT, NOV, DEC = (date(2025, month, 1) for month in (10, 11, 12))
LAYOUT = CardLayout(
    title=(1, 2), rows={"days": 4}, column=9, months={10: 5, 11: 6, 12: 7}
)
CELL_COLUMNS = ("manager", "row_no", "column_no", "value")

SHEET = [
    {"month_start": "2025-10-01", "call_days": "10"},
    {"month_start": "someday", "call_days": "1"},
    {"call_days": "20"},
    {"abm_name": "Zoë/New", "call_days": "5"},
]


def run_fill_cards(make, output_dir, months, sheet_rows=SHEET):
    inputs = make("manager_sheet", *sheet_rows), make("joint_work"), make("rep_names")
    return fill_cards(*inputs, str(output_dir), months, LAYOUT)


def test_incremental_fill_matches_batch_fill_and_is_idempotent(make, tmp_path):
    batch_store = run_fill_cards(make, tmp_path / "together", [OCT, NOV, DEC])
    assert_rows(
        batch_store.card("mo boss").select(*CELL_COLUMNS[1:]),
        [(1, 2, None), (4, 5, 11.0), (4, 6, 31.0), (4, 7, 31.0)],
    )
    assert_rows(batch_store.card("zoë/new").select("column_no"), [(2,), (6,), (7,)])
    for months in ([OCT], [DEC, NOV], [NOV]):
        incremental_store = run_fill_cards(make, tmp_path / "singly", months)
    assert_rows(incremental_store.cells(), collect_rows(batch_store.cells()))


def test_refilling_a_month_overwrites_only_its_metrics(make, tmp_path):
    store = run_fill_cards(make, tmp_path, [OCT, NOV])
    schema = "manager string, row_no int, column_no int, value double"
    store.put(make.frame(schema, [("mo boss", 8, 6, 250.0)]))
    partial_write_dir = tmp_path / "ABM Cards by month" / "3" / "for_manager=HALF"
    partial_write_dir.mkdir(parents=True)
    (partial_write_dir / "part-0").write_text("left by a stopped run")
    run_fill_cards(make, tmp_path, [NOV], [{"call_days": "7"}])
    assert_rows(
        store.cells().filter("row_no > 1").select(*CELL_COLUMNS),
        [("mo boss", 4, 5, 11.0), ("mo boss", 4, 6, 7.0), ("mo boss", 8, 6, 250.0)],
    )


def test_initial_write_materializes_once_and_preserves_edge_case_cells(
    spark, make, tmp_path
):
    schema = "manager string, row_no int, column_no int, value double"
    edge_case_rows = [
        *[("a", 2, 3, 1.0)] * 2,
        ("", 2, 3, None),
        (None, None, None, None),
    ]
    for rows in (edge_case_rows, []):
        store = card_store.CardStore(spark, f"{tmp_path}/{len(rows)}")
        with patch.object(
            card_store, "materialize", wraps=card_store.materialize
        ) as spy:
            store.put(make.frame(schema, rows), clear_columns=[3])
        assert_rows(store.cells().select(*CELL_COLUMNS), rows)
        assert spy.call_count == 1


def test_publish_cards_follows_the_layout(make, tmp_path):
    inputs = make("manager_sheet", *SHEET[:3]), make("joint_work"), make("rep_names")
    cells_df = publish_cards(*inputs, str(tmp_path), LAYOUT).cells
    assert_rows(cells_df.select(*CELL_COLUMNS[1:]), [(1, 2, None), (4, 9, 31.0)])


def test_nothing_is_written_for_invalid_inputs(make, tmp_path):
    for months in ([], [date(2025, 1, 1)], [NOV, date(2024, 11, 1)]):
        with pytest.raises(ValueError, match="lacks a column"):
            run_fill_cards(make, tmp_path, months)
    inputs = (
        make("manager_sheet"),
        make("joint_work").drop("log_date"),
        make("rep_names"),
    )
    with pytest.raises(MissingColumnsError):
        fill_cards(*inputs, str(tmp_path), [NOV])
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    "places",
    [
        {"rows": {"bonus": 2}},
        {"rows": {"days": 2, "calls": 2}},
        {"title": (2, 3)},
        {"column": 0},
    ],
)
def test_invalid_layouts_are_rejected(places):
    with pytest.raises(ValueError, match="card"):
        CardLayout(**places)


def test_verify_joint_days_assigns_each_verdict(make):
    staff = [
        ("M", " MO BOSS"),
        ("M", "Mo Boss"),
        ("R", "Al"),
        ("X", "Twin"),
        ("Y", "Twin"),
    ]
    roster_df = make(
        "roster", *({"employee_code": c, "full_name": name} for c, name in staff)
    )
    entries = [
        {"work_with": "al, Al, Guest", "log_date": f"{day}-11-25"}
        for day in range(1, 7)
    ]
    joint_work_df = make("joint_work", *entries, entries[0], {"work_with": "Twin"})
    reports = [("M", 2, "Saved"), ("R", 3, None), ("M", 4, None)]
    reports += [(code, day, "Submitted") for code in "MR" for day in (5, 6)]
    visits = [
        ("M", 5, 1),
        ("M", 5, 1),
        ("M", 5, 2),
        ("M", 5, 3),
        ("R", 5, 1),
        ("R", 5, 2),
    ]
    visits += [("M", 6, 1), ("R", 6, 2), ("M", 6, None), ("R", 6, None)]
    verified_df = verify_joint_days(
        joint_work_df,
        listed_names(make("rep_names", {"tbm_name": "AL"}, {"tbm_name": "Twin"})),
        roster_df,
        make(
            "daily_work",
            *(
                {"employee_code": c, "work_date": nov(d), "status": s}
                for c, d, s in reports
            ),
        ),
        make(
            "visits",
            *(
                {"employee_code": c, "work_date": nov(d), "account_id": a}
                for c, d, a in visits
            ),
        ),
    )
    assert_rows(
        verified_df.selectExpr(
            "rep_code", "day(work_date)", "shared_accounts", "verdict"
        ),
        [
            (None, 3, 0, "unidentified"),
            ("R", 1, 0, "no_records"),
            ("R", 2, 0, "neither_in_field"),
            ("R", 3, 0, "manager_not_in_field"),
            ("R", 4, 0, "rep_not_in_field"),
            ("R", 5, 2, "same_accounts"),
            ("R", 6, 0, "separate_accounts"),
        ],
    )
