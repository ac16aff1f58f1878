"""Ingest landed manager sheets exactly once, quarantining those missing required columns."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.operators.cards import clean_sheet
from fieldtally.operators.joins import lookup_join
from fieldtally.operators.relational import merge_metrics, union_tables
from fieldtally.paths import escape_glob
from fieldtally.sinks.editions import list_committed_versions, write_part
from fieldtally.sources.headers import (
    MONTH,
    NAME,
    SHEET_FIELDS,
    DEFAULT_HEADER_RULES,
    HeaderRules,
)
from fieldtally.sources.schemas import TABLE_SCHEMAS
from fieldtally.sources.tables import declared_schema, read_table
from fieldtally.sources.workbooks import (
    MANAGER_SHEET,
    is_sheet,
    resolve_sheet_fields,
    parse_sheet_rows,
)
from fieldtally.workspace import (
    materialize,
    materialize_with_metrics,
    resolve_output_folder,
    run_concurrently,
)

logger = logging.getLogger(__name__)

SHEET_STORE = "Manager sheets"
REQUIRED_FIELDS = (NAME, MONTH)

# Name and month headers used by offices that do not follow the standard sheet template.
RECOVERY_HEADER_RULES = HeaderRules(
    exact={NAME: "ABM Name", MONTH: "Period"},
    aliases={NAME: ["Manager Name"], MONTH: ["Month"]},
)

_OUTCOME_SCHEMA = "outcome string, name_header string, month_header string"
_SCHEMAS = {
    "records": "file_id bigint, position int, folder string, "
    + ", ".join(f"{field} string" for field in SHEET_FIELDS),
    "accepted": f"file_id bigint, {_OUTCOME_SCHEMA}",
    "quarantine": f"{TABLE_SCHEMAS['landed_files']}, {_OUTCOME_SCHEMA}, missing_fields array<string>",
}


@dataclass(frozen=True)
class SheetStore:
    """Storage for the records of accepted sheets and for quarantined sheets awaiting review.

    Each load or replay is a batch. It adds ``records/<batch>`` and ``accepted/<batch>``, and then
    writes a full quarantine snapshot to ``quarantine/<batch>``. Only that last write commits the
    batch, so an interrupted batch reruns from the same state without data loss or duplicates.
    """

    spark: SparkSession
    folder: str

    def load(
        self, landed_files: DataFrame, rules: HeaderRules = DEFAULT_HEADER_RULES
    ) -> None:
        """Ingest new sheets, quarantining those without a name or month column."""
        sheets = landed_files.filter(is_sheet(MANAGER_SHEET))
        new_file_ids = materialize(
            sheets.select("file_id").join(self.files(), "file_id", "left_anti")
        )
        self._take_in(
            lookup_join(sheets, new_file_ids, ["file_id"], "left_semi"), rules, "loaded"
        )

    def replay(self, rules: HeaderRules) -> None:
        """Reprocess only the quarantined sheets, using new header rules."""
        self._take_in(self.quarantine(), rules, "recovered")

    def records(self) -> DataFrame:
        """Return the rows of all accepted sheets, with standard column names and string values."""
        return self._read("records", self._batches())

    def quarantine(self) -> DataFrame:
        """Return the rejected files, each with its payload and its ``missing_fields``."""
        return self._read("quarantine", self._batches()[-1:])

    def files(self) -> DataFrame:
        """Return every processed file, with its ``outcome`` and most recently matched headers."""
        accepted = self._read("accepted", self._batches())
        return accepted.union(self.quarantine().select(*accepted.columns))

    def _take_in(
        self, files: DataFrame, rules: HeaderRules, success_outcome: str
    ) -> None:
        landed_columns = declared_schema("landed_files").names
        is_rejected = F.arrays_overlap("missing_fields", F.lit(list(REQUIRED_FIELDS)))
        classified, metrics = materialize_with_metrics(
            resolve_sheet_fields(files.select(landed_columns), rules).select(
                *landed_columns,
                F.when(is_rejected, "rejected")
                .otherwise(success_outcome)
                .alias("outcome"),
                F.try_element_at("header", F.col("place")[NAME]).alias("name_header"),
                F.try_element_at("header", F.col("place")[MONTH]).alias("month_header"),
                "missing_fields",
            ),
            rejected=F.count_if(is_rejected),
        )
        batch_id = max(self._batches(), default=0) + 1
        records = parse_sheet_rows(
            classified.filter(~is_rejected), REQUIRED_FIELDS, rules
        )
        run_concurrently(
            self.spark,
            partial(self._write, "records", batch_id, records),
            partial(self._write, "accepted", batch_id, classified.filter(~is_rejected)),
        )
        still_quarantined = self.quarantine().join(
            classified.select("file_id"), "file_id", "left_anti"
        )
        self._write(
            "quarantine",
            batch_id,
            union_tables(still_quarantined, classified.filter(is_rejected)),
        )
        if metrics["rejected"]:
            logger.warning(
                "%d sheets are quarantined in %s", metrics["rejected"], self.folder
            )

    def _batches(self) -> list[int]:
        return list_committed_versions(self.spark, f"{self.folder}/quarantine")

    def _read(self, table: str, batch_ids: list[int]) -> DataFrame:
        paths = (
            escape_glob(f"{self.folder}/{table}/{batch_id}") for batch_id in batch_ids
        )
        return self.spark.read.schema(_SCHEMAS[table]).parquet(*paths)

    def _write(self, table: str, batch_id: int, rows: DataFrame) -> None:
        write_part(
            rows.select(self._read(table, []).columns),
            f"{self.folder}/{table}/{batch_id}",
        )


def summarize_sheet_outcomes(store: SheetStore) -> DataFrame:
    """Return each file's outcome, with control totals for its stored records."""
    records = store.records()
    row_counts = records.groupBy("file_id").agg(F.count("*").alias("row_count"))
    file_metrics = clean_sheet(records).groupBy("file_id")
    file_metrics = file_metrics.agg(
        F.count_distinct("manager").alias("managers"),
        F.count("month_start").alias("dated_rows"),
        F.sum("actual_dr_calls").alias("calls"),
    )
    totals = merge_metrics(["file_id"], row_counts, file_metrics)
    return store.files().join(totals, "file_id", "left").fillna(0)


def replay_rejected_sheets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: HeaderRules = RECOVERY_HEADER_RULES,
) -> DataFrame:
    """Load the landed sheets, replay rejected ones with ``rules``, and return per-file outcomes."""
    store = SheetStore(
        spark, f"{resolve_output_folder(spark, output_dir)}/{SHEET_STORE}"
    )
    store.load(read_table(spark, data_dir, "landed_files"))
    store.replay(rules)
    return summarize_sheet_outcomes(store)
