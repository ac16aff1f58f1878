"""Builders for small test input tables. All names and codes are synthetic."""

from __future__ import annotations

import json
from datetime import UTC, date, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fieldtally import Settings
from fieldtally.plans.month import Month
from fieldtally.sources.schemas import TABLE_SCHEMAS


def nov(day: int) -> date:
    return date(2025, 11, day)


def dec_timestamp(day: int) -> datetime:
    return datetime(2025, 12, day, tzinfo=UTC)


def make_state_rows(*names: str | None) -> list[dict]:
    return [{"state_name": name} for name in names]


def make_page_payload(*records: dict | None) -> bytes:
    return json.dumps(
        {"totalSize": len(records), "done": True, "records": records}
    ).encode()


SCHEMAS = TABLE_SCHEMAS | {
    "manager_sheet": """
        row_id bigint, abm_name string, month_start string, call_days string,
        actual_dr_calls string, doctor_call_avg string, tier2_freq_pct string, total_cov_pct string
    """,
    "joint_work": "user_full_name string, work_with string, log_date string",
    "rep_names": "tbm_name string",
}

_STAFF = {"company_code": "1757", "division": "27", "employee_code": "E1"}
_DOCTOR = {"account_id": 1, "tier": 1, "customer_type": "Doctor"}

# Default column values that let a row pass the filters under the default settings.
_DEFAULTS = {
    "visits": {**_STAFF, **_DOCTOR, "report_id": 1, "work_date": nov(3)}
    | {"status": "Submitted", "brand": "B"},
    "daily_work": {**_STAFF, "work_date": nov(3), "modified_at": dec_timestamp(1)}
    | {"status": "Submitted", "activity1": "Field Work"},
    "assignments": {**_STAFF, **_DOCTOR, "effective_on": date(2025, 1, 1)},
    "tour_plan": {**_STAFF, **_DOCTOR, "company_code": "1758", "plan_date": nov(3)}
    | {"status": "Approved", "designation": "TBM"},
    "leave_requests": {
        **_STAFF,
        "active": True,
        "status": "Approved",
        "leave_type": "Sick",
    },
    "roster": {
        **_STAFF,
        "territory": "T1",
        "designation": "TBM",
        "full_name": "Ana Rep",
    }
    | {
        "active": True,
        "joined_on": date(2020, 1, 1),
        "states": make_state_rows("Hill"),
    },
    "org_nodes": {"source_sheet": "main"},
    "masters": {"company_code": "1757", "division": "27", "state_name": "Hill"}
    | {"holiday_year": 2025, "active": "True"},
    "landed_files": {
        "folder": "inbox",
        "file_name": "file",
        "landed_at": dec_timestamp(20),
    },
    "crm_exports": {
        "export_name": "nightly",
        "page_no": 1,
        "landed_at": dec_timestamp(20),
    },
    "manager_sheet": {"abm_name": "Mo Boss", "month_start": "2025-11-01"},
    "joint_work": {"user_full_name": "Mo Boss", "log_date": "03-11-25"},
    "rep_names": {},
}


class TableBuilder:
    """Builds tables from partial rows, filling in defaults. Ids auto-increment unless given."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark

    def __call__(self, name: str, *rows: dict) -> DataFrame:
        return self.spark.createDataFrame(self.arrow(name, *rows))

    def arrow(self, name: str, *rows: dict) -> pa.Table:
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        id_column = schema.names[0] if schema.names[0].endswith("_id") else "unused"
        records = [
            {id_column: row_id, **_DEFAULTS[name], **row}
            for row_id, row in enumerate(rows, 1)
        ]
        return pa.Table.from_pylist(records, schema)

    def frame(self, schema: str, rows: list[tuple]) -> DataFrame:
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        records = [dict(zip(arrow_schema.names, row)) for row in rows]
        return self.spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))

    def files(self, kind: str, *payloads: bytes, **columns: str) -> DataFrame:
        return self(
            "landed_files", *({"kind": kind, "payload": p, **columns} for p in payloads)
        )

    def tables(self, **rows: list[dict]) -> dict[str, DataFrame]:
        """Build all tables, leaving those not specified empty."""
        return {name: self(name, *rows.get(name, ())) for name in SCHEMAS}

    def month(self, settings: Settings = Settings(), **rows: list[dict]) -> Month:
        return Month(self.tables(**rows), settings)
