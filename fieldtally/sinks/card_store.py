"""Versioned storage for manager cards, updated through the year by cell-level upserts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.operators.relational import union_tables
from fieldtally.sinks.editions import list_committed_versions
from fieldtally.sinks.partitioned import (
    read_all_partitions,
    read_parquet_by_key,
    write_parquet_by_key,
)
from fieldtally.workspace import materialize

CELL_SCHEMA = """
    manager string, row_no int, column_no int, month_start date, metric string, title string,
    value double
"""

_CELL_KEYS = ["manager", "row_no", "column_no"]


@dataclass(frozen=True)
class CardStore:
    """Manager cards stored in ``<folder>/<version>/for_manager=<name>``.

    Each update writes a new version that becomes visible only once committed. Readers never see a
    partial write, and an interrupted update can be retried safely.
    """

    spark: SparkSession
    folder: str

    def cells(self) -> DataFrame:
        """Return the cells of all cards. Monthly metric cells have a non-null ``month_start``."""
        empty_df = self.spark.createDataFrame([], CELL_SCHEMA).limit(0)
        if not (version := self._edition()):
            return empty_df
        return read_all_partitions(
            self.spark, f"{self.folder}/{version}", empty_df.schema
        )

    def card(self, manager: str) -> DataFrame:
        """Read one card's cells from its partition, given the manager's normalised name."""
        return read_parquet_by_key(
            self.spark, f"{self.folder}/{self._edition()}", "manager", manager
        )

    def put(self, cells: DataFrame, clear_columns: Sequence[int] = ()) -> None:
        """Upsert ``cells`` by manager, row and column, creating cards as needed.

        Monthly metrics in ``clear_columns`` are first deleted from every card. Cells without a
        month, such as notes and targets, are not cleared.
        """
        existing_df = self.cells()
        cells = materialize(cells)
        is_stale = (
            F.col("column_no").isin(*clear_columns) & F.col("month_start").isNotNull()
        )
        unchanged_df = existing_df.filter(~is_stale).join(
            cells.select(_CELL_KEYS), _CELL_KEYS, "left_anti"
        )
        merged_df = union_tables(unchanged_df, cells).to(existing_df.schema)
        if current_version := self._edition():
            # The write scans its input twice. The first version is just the materialized cells.
            merged_df = materialize(merged_df)
        write_parquet_by_key(
            merged_df, f"{self.folder}/{current_version + 1}", "manager", _CELL_KEYS[1:]
        )

    def _edition(self) -> int:
        return max(list_committed_versions(self.spark, self.folder), default=0)
