"""Generates a deliberately corrupted copy of the test tables to stress-test the queries."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from fieldtally.sources.schemas import MANUAL_TABLES, TABLE_SCHEMAS

_NON_NULLABLE_COLUMNS = {
    *"visit_id report_id modified_at assignment_id assignment_name plan_id request_id".split(),
    *"roster_id row_id source_sheet entry_id kind".split(),
    *"file_id folder file_name landed_at payload object_name export_name page_no".split(),
}
_SKEWED_COLUMNS = {
    "employee_code",
    "account_id",
    "abm_name",
    "user_full_name",
    "parent_code",
}
_EDGE_CASE_VALUES = {
    pa.string(): ["", " ", 'a,"b"\r\nc\\', "../x=*", "É𝒳.", "null", "#"],
    pa.date32(): [
        date(1500, 2, 28),
        date(2024, 11, 30),
        date(2025, 11, 30),
        date(2125, 1, 31),
    ],
    pa.int64(): [0, -7, 2**40],
    pa.int32(): [0, -1, 99],
    pa.float64(): [-0.5, float("nan"), float("inf")],
}


def write_corrupted_copy(source_dir: str, target_dir: Path, seed: int = 7) -> None:
    """Inject nulls, edge cases, duplicate keys and rows, and a hot key with a third of the rows."""
    rng = np.random.default_rng(seed)
    for name in (*TABLE_SCHEMAS, *MANUAL_TABLES):
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        if name == "visits":
            table = table.take(
                np.unique(table["visit_id"].to_numpy(), return_index=True)[1]
            )
        table = pa.table(
            [_corrupt_column(table, field, rng) for field in table.schema], table.schema
        )
        if name in ("visits", "joint_work", "rep_names"):
            table = pa.concat_tables(
                [table, table.filter(rng.random(len(table)) < 0.1)]
            )
        pq.write_table(table, target_dir / f"{name}.parquet")


def _corrupt_column(
    table: pa.Table, field: pa.Field, rng: np.random.Generator
) -> pa.ChunkedArray:
    column, size = table[field.name], len(table)
    if field.name in _NON_NULLABLE_COLUMNS:
        return column
    indices = np.where(
        rng.random(size) < 0.05, rng.integers(size, size=size), np.arange(size)
    )
    if field.name in _SKEWED_COLUMNS and column.null_count < size / 2:
        hot_key_index = pc.index(pc.is_valid(column), True).as_py()
        indices[rng.random(size) < 1 / 3] = hot_key_index
    if edge_cases := _EDGE_CASE_VALUES.get(field.type):
        column = pa.chunked_array([*column.chunks, pa.array(edge_cases, field.type)])
        edge_case_indices = size + rng.integers(len(edge_cases), size=size)
        indices = np.where(rng.random(size) < 0.02, edge_case_indices, indices)
    return column.take(pa.array(indices, mask=rng.random(size) < 0.05))
