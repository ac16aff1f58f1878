"""The daily report store, with upserts for corrected and late-arriving reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.operators.relational import union_tables
from fieldtally.operators.versions import (
    get_report_upserts,
    exported_versions,
    landed_versions,
)
from fieldtally.plans.landed import load_pages
from fieldtally.sinks.stored_table import StoredTable, partition_by_id_range
from fieldtally.sources.schemas import TABLE_SCHEMAS
from fieldtally.sources.tables import Tables
from fieldtally.workspace import resolve_output_folder

# The daily report columns included in CRM pages.
REPORT_COLUMNS = """
    report_id company_code division territory employee_code full_name work_date filed_date
    modified_at day_duration activity1 activity2 doctors_planned doctor_calls status
""".split()


class ReportStore:
    """The latest version of each daily report, with its source page and position in that page.

    Batch 0 is the initial load from the CRM export; each later batch is one merge.
    """

    def __init__(self, spark: SparkSession, folder: str, range_bits: int = 22) -> None:
        schema = f"{TABLE_SCHEMAS['daily_work']}, file_id bigint, position int, exported boolean"
        partitioning = partition_by_id_range("report_id", range_bits)
        self.table = StoredTable(
            spark, f"{folder}/day_reports", schema, ["report_id"], partitioning
        )
        self._bad_pages = f"{folder}/bad_pages"

    def start_from(self, daily_work: DataFrame) -> bool:
        """Initialize the table from the export and return True, or False if already initialized."""
        if is_new := self.table.last_batch() < 0:
            self.table.upsert(exported_versions(daily_work), 0)
        return is_new

    def merge(
        self,
        landed_files: DataFrame,
        batch_id: int | None = None,
        export: DataFrame | None = None,
    ) -> None:
        """Upsert the CRM pages in ``landed_files`` and an optional newer ``export`` as one batch.

        The merge is idempotent: only new or changed reports are written.
        """
        batch_id = self.table.last_batch() + 1 if batch_id is None else batch_id
        incoming = landed_versions(
            load_pages(landed_files, f"{self._bad_pages}/batch={batch_id}")
        )
        if export is not None:
            incoming = union_tables(incoming, exported_versions(export))
        existing = self.table.matching(incoming, ["report_id"], before=batch_id)
        self.table.upsert(get_report_upserts(existing, incoming), batch_id)


def upsert_daily_work(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the export and CRM pages into the store, and return each report's ``outcome``."""
    tables = Tables(spark, data_dir)
    store = ReportStore(spark, resolve_output_folder(spark, output_dir))
    export = tables["daily_work"]
    landed_files = tables["landed_files"]
    is_new = store.start_from(export)
    store.merge(landed_files, export=None if is_new else export)
    outcome = (
        F.when(~F.col("exported"), "inserted")
        .when(F.isnull("file_id"), "kept")
        .otherwise("updated")
    )
    return store.table.read().select(*REPORT_COLUMNS, outcome.alias("outcome"))
