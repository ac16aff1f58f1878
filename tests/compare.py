"""Helpers for comparing a DataFrame with a DuckDB query result or expected rows built in Python."""

from __future__ import annotations

import csv
import math
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "VARCHAR[]": "array<string>",
    "DATE[]": "array<date>",
}


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Query the tables in ``data_dir`` with DuckDB and return (name, Spark type) pairs and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        result = connection.execute(sql)
        dtypes = [(name, str(dtype)) for name, dtype, *_ in result.description]
        return [
            (name, _SPARK_TYPES.get(dtype, dtype.lower())) for name, dtype in dtypes
        ], result.fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, with timestamps as naive UTC."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return [tuple(map(_strip_timezone, row)) for row in zip(*columns)]


def read_csv_lines(folder: Path) -> list[list[str]]:
    """Return the header of a CSV dataset, followed by its records in part-file order."""
    headers, records = set(), []
    for part_path in sorted(folder.glob("part-*")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            header, *lines = csv.reader(csv_file)
        headers.add(tuple(header))
        records += lines
    (header,) = headers
    return [list(header), *records]


def capture_physical_plans(
    spark: SparkSession, action: Callable[[], object]
) -> list[str]:
    """Run ``action`` and return the physical plan of each query it triggers."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def list_executions() -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return [executions.apply(i) for i in range(executions.size())]

    last_id = max((run.executionId() for run in list_executions()), default=-1)
    action()
    return [
        run.physicalPlanDescription()
        for run in list_executions()
        if run.executionId() > last_id
    ]


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that ``df`` contains exactly the expected rows, in any order."""
    actual_rows = sorted(collect_rows(df), key=_row_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_row_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"columns {df.columns}\n     got {actual_row}\nexpected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as the result of ``sql``."""
    expected_dtypes, expected_rows = run_sql(sql, data_dir)
    assert df.dtypes == expected_dtypes, f"got {df.dtypes}\nexpected {expected_dtypes}"
    assert_rows(df, expected_rows)


def _strip_timezone(value: object) -> object:
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _row_sort_key(row: tuple) -> tuple:
    """Sort on non-float values first, so that floating-point error cannot reorder rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [value for value in row if isinstance(value, float)]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-12, abs_tol=1e-9)
    return actual == expected
