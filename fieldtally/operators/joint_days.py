"""Reconcile the manually maintained joint-work log against both employees' CRM reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.functions.predicates import all_not_null
from fieldtally.functions.text import normalize_name
from fieldtally.operators.extracts import filter_submitted, exclude_drafts
from fieldtally.operators.joins import lookup_join
from fieldtally.operators.joint_work import explode_log_entries
from fieldtally.settings import FIELD_WORK
from fieldtally.workspace import materialize

_PAIR_DAY_KEYS = ["manager_code", "rep_code", "work_date"]
_EMPLOYEE_DAY_KEYS = ["employee_code", "work_date"]

_VERDICT_SQL = """CASE
    WHEN manager_code IS NULL OR rep_code IS NULL THEN 'unidentified'
    WHEN on_record IS NULL THEN 'no_records'
    WHEN manager_out IS NULL AND rep_out IS NULL THEN 'neither_in_field'
    WHEN manager_out IS NULL THEN 'manager_not_in_field'
    WHEN rep_out IS NULL THEN 'rep_not_in_field'
    WHEN shared_accounts > 0 THEN 'same_accounts'
    ELSE 'separate_accounts'
END"""


def verify_joint_days(
    log: DataFrame,
    listed_reps: DataFrame,
    roster: DataFrame,
    daily_work: DataFrame,
    visits: DataFrame,
) -> DataFrame:
    """Assign a ``verdict`` to each day that a manager logged with a listed representative.

    Dates with no CRM reports from any employee are marked ``no_records`` and penalize no one.
    """
    joint_days = (
        explode_log_entries(log).withColumnRenamed("day", "work_date").distinct()
    )
    joint_days = lookup_join(
        joint_days, listed_reps, ["rep_name"], "left_semi", costly=True
    )
    codes = materialize(employee_codes(roster))
    joint_days = lookup_join(
        joint_days, codes.toDF("manager", "manager_code"), ["manager"], costly=True
    )
    joint_days = materialize(
        lookup_join(
            joint_days, codes.toDF("rep_name", "rep_code"), ["rep_name"], costly=True
        )
    )

    shared_counts = materialize(
        shared_accounts(joint_days.select(_PAIR_DAY_KEYS).dropna().distinct(), visits)
    )
    report_dates = materialize(
        daily_work.selectExpr("work_date", "true AS on_record").distinct()
    )
    field_days = exclude_drafts(daily_work).filter(
        f"'{FIELD_WORK}' IN (activity1, activity2)"
    )
    field_days = materialize(
        field_days.selectExpr(*_EMPLOYEE_DAY_KEYS, "true AS out").distinct()
    )
    for lookup in (
        shared_counts,
        report_dates,
        field_days.toDF("manager_code", "work_date", "manager_out"),
        field_days.toDF("rep_code", "work_date", "rep_out"),
    ):
        joint_days = lookup_join(joint_days, lookup, lookup.columns[:-1], costly=True)
    return joint_days.selectExpr(
        *("manager", "rep_name", "work_date", "manager_code", "rep_code"),
        "coalesce(shared_accounts, 0) AS shared_accounts",
        f"{_VERDICT_SQL} AS verdict",
    )


def employee_codes(roster: DataFrame) -> DataFrame:
    """Map each normalized ``name`` to its ``employee_code``, where it has exactly one."""
    by_name = roster.groupBy(normalize_name("full_name").alias("name"))
    code_bounds = by_name.agg(
        F.min("employee_code").alias("least"), F.max("employee_code").alias("most")
    )
    return code_bounds.filter("least = most").selectExpr(
        "name", "least AS employee_code"
    )


def shared_accounts(pairs: DataFrame, visits: DataFrame) -> DataFrame:
    """Count the accounts visited by both employees per pair and day, omitting zero counts.

    The calls of the employee with fewer calls are semi-joined to the other's. This avoids
    replicating a high-volume shared login's calls for every employee paired with it.
    """
    employee_days = pairs.select(
        F.explode(F.array(_PAIR_DAY_KEYS[:2])).alias("employee_code"), "work_date"
    )
    calls = (
        filter_submitted(visits)
        .filter(all_not_null("account_id"))
        .select(*_EMPLOYEE_DAY_KEYS, "account_id")
    )
    calls = lookup_join(
        calls, materialize(employee_days.distinct()), _EMPLOYEE_DAY_KEYS, "left_semi"
    )
    calls = materialize(calls.distinct())

    call_counts = calls.groupBy(_EMPLOYEE_DAY_KEYS).count()
    for role in ("manager", "rep"):
        role_counts = call_counts.toDF(f"{role}_code", "work_date", f"{role}_calls")
        pairs = lookup_join(
            pairs, role_counts, role_counts.columns[:-1], "inner", costly=True
        )
    join_sides = pairs.selectExpr(
        *_PAIR_DAY_KEYS,
        "if(manager_calls < rep_calls, manager_code, rep_code) AS employee_code",
        "if(manager_calls < rep_calls, rep_code, manager_code) AS other_code",
    )
    probe_calls = lookup_join(
        calls, materialize(join_sides), _EMPLOYEE_DAY_KEYS, "inner"
    )
    other_calls = calls.withColumnRenamed("employee_code", "other_code")
    matched_calls = lookup_join(
        probe_calls, other_calls, other_calls.columns, "left_semi", costly=True
    )
    return matched_calls.groupBy(_PAIR_DAY_KEYS).agg(
        F.count("*").alias("shared_accounts")
    )
