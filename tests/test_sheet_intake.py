"""Tests for idempotent manager sheet ingestion and quarantine replay, using synthetic sheets."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fieldtally.plans import sheet_intake
from fieldtally.plans.manager_cards_sql import CLEAN_MANAGER_SHEET
from fieldtally.plans.sheet_intake import RECOVERY_HEADER_RULES, SheetStore
from fieldtally.sources.headers import SHEET_FIELDS, HeaderRules, conform_sheet
from tests import plain_python
from tests.compare import assert_rows, run_sql

SHEETS = [
    b"ABM Name,Month Start,Visits Made\nAl,2025-11-01,5\n",
    b"Month,Manager_name (area),Period,Visits Made\nx,Bo,45962,7\nx,,45962,1\n",
    b"Boss,Reporting month,DR Calls\nCy,2025-12-01,9\n",
]


def make_landed_sheets(make, sheets=SHEETS):
    return make.files("sheet_csv", *sheets, file_name="ABM.csv")


def test_replay_rejected_sheets_matches_reference_implementation(
    spark, small_dir, tmp_path
):
    def resolve_column(header, exact, alias, fallback):
        normalized = {
            name: name.upper().replace(" ", "-").replace("_", "-")
            for name in header
            if name
        }
        alias_matches = [
            name for name, key in normalized.items() if alias in key or key in alias
        ]
        return exact if exact in header else [*alias_matches, fallback][0]

    file_outcomes, rows = [], []
    for file in plain_python.read_manager_sheets(small_dir):
        _, header, records = plain_python.read_csv(file["payload"])
        name_col, *metric_cols = (
            column for column, _ in plain_python.match_headers(header).values()
        )
        month_col, outcome = (
            "Month Start" if "Month Start" in header else None
        ), "loaded"
        if not (name_col and month_col):
            name_col = resolve_column(header, "ABM Name", "MANAGER-NAME", name_col)
            month_col = resolve_column(header, "Period", "MONTH", month_col)
            outcome, records = (
                ("recovered", records) if name_col and month_col else ("rejected", [])
            )
        file_outcomes.append(
            (file["file_id"], outcome, name_col, month_col, len(records))
        )
        for record in records:
            cells = (
                plain_python.get_cell(header, record, h)
                for h in (name_col, month_col, *metric_cols)
            )
            rows.append({"row_id": file["file_id"], **dict(zip(SHEET_FIELDS, cells))})
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "manager_sheet.parquet")
    aggregates = (
        "count(DISTINCT manager), count(month_start), coalesce(sum(actual_dr_calls), 0)"
    )
    sql = f"SELECT row_id, {aggregates} FROM ({CLEAN_MANAGER_SHEET}) GROUP BY ALL"
    totals = {file_id: values for file_id, *values in run_sql(sql, str(tmp_path))[1]}
    assert {"loaded", "recovered"} <= {file[1] for file in file_outcomes}
    assert_rows(
        sheet_intake.replay_rejected_sheets(spark, small_dir),
        [(*file, *totals.get(file[0], (0, 0, 0.0))) for file in file_outcomes],
    )


def test_interrupted_replay_recovers_without_data_loss_or_duplicates(
    spark, make, tmp_path, monkeypatch
):
    store = SheetStore(spark, str(tmp_path))
    original_write_part = sheet_intake.write_part
    store.load(make_landed_sheets(make, SHEETS[:2]))
    store.load(make_landed_sheets(make))
    missing_fields_df = store.quarantine().selectExpr(
        "file_id", "slice(missing_fields, 1, 2)"
    )
    assert_rows(
        missing_fields_df,
        [(file_id, ["abm_name", "month_start"]) for file_id in (2, 3)],
    )

    def fail_on_quarantine_write(df, path):
        if "/quarantine/" in path:
            raise InterruptedError
        original_write_part(df, path)

    rules = HeaderRules(
        RECOVERY_HEADER_RULES.exact,
        {**RECOVERY_HEADER_RULES.aliases, "actual_dr_calls": ["visits"]},
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(sheet_intake, "write_part", fail_on_quarantine_write)
        store.replay(rules)
    assert store.records().count() == 1

    for _ in range(2):
        store.replay(rules)
    assert_rows(
        sheet_intake.summarize_sheet_outcomes(store),
        [
            (1, "loaded", "ABM Name", "Month Start", 1, 1, 1, 0.0),
            (2, "recovered", "Manager_name (area)", "Period", 2, 1, 1, 7.0),
            (3, "rejected", None, "Reporting month", 0, 0, 0, 0.0),
        ],
    )
    assert_rows(store.quarantine().select("file_id"), [(3,)])


def test_custom_header_rules_take_precedence_over_defaults(spark):
    headers = ["ABM Name", "Boss's \\name", "Call Days", "days_out", "Month Start"]
    sheet_df = spark.createDataFrame([("a", "b", "1", "2", "m")], headers)
    rules = HeaderRules(
        {"abm_name": headers[1], "month_start": "absent"}, {"call_days": ["Out"]}
    )
    conformed_df = conform_sheet(sheet_df, rules).select(
        "abm_name", "call_days", "month_start"
    )
    assert_rows(conformed_df, [("b", "2", "m")])


@pytest.mark.parametrize(
    "rules", [{"exact": {"salary": "Pay"}}, {"aliases": {"call_days": "Out"}}]
)
def test_invalid_header_rules_are_rejected(rules):
    with pytest.raises(ValueError, match="field"):
        HeaderRules(**rules)
