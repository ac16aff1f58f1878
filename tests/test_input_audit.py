"""Test that the input audit classifies records using the same rules as the scorecards."""

from dataclasses import replace

from fieldtally import Period, Settings
from fieldtally.operators.extracts import exclude_drafts
from fieldtally.plans.input_audit import (
    RULES_BY_SOURCE,
    audit_inputs,
    scorecard_input_audit,
)
from fieldtally.plans.input_audit_sql import RECORD_REASONS
from fieldtally.plans.month import Month
from tests.compare import read_csv_lines, run_sql


def test_invalid_records_are_listed_for_review(spark, tiny_dir, tmp_path):
    scorecard_input_audit(spark, tiny_dir, output_dir=str(tmp_path))
    header, *lines = read_csv_lines(tmp_path / "Records for review - Nov 2025")
    invalid_records_sql = (
        f"FROM ({RECORD_REASONS}) WHERE reason IN ('incomplete', 'no_scorecard')"
    )
    _, expected = run_sql(
        f"SELECT source, record_id::VARCHAR, reason {invalid_records_sql}", tiny_dir
    )
    assert header[:3] == ["source", "record_id", "reason"]
    assert sorted(tuple(line[:3]) for line in lines) == sorted(expected) != []


def test_audit_respects_run_settings(spark, tiny_dir, tmp_path):
    settings = Settings(Period.of_month(2025, 10), ("1757", "1758"))
    month = Month.load(
        spark, tiny_dir, replace(settings, granted_leave_statuses=("Approved",))
    )
    audit = audit_inputs(month, str(tmp_path)).collect()
    reports = exclude_drafts(month.daily_work)
    filtered_inputs = (reports, month.visits, month.assignments, month.eligible_leave)
    for source, input_df in zip(RULES_BY_SOURCE, filtered_inputs):
        source_audit = [row for row in audit if row.source == source]
        eligible = [
            row
            for row in source_audit
            if row.reason in ("incomplete", "no_scorecard", "counted")
        ]
        assert (
            sum(row.row_count for row in source_audit) == month.tables[source].count()
        )
        assert sum(row.row_count for row in eligible) == input_df.count() > 0
