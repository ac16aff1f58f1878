"""Incrementally load export pages into the CRM tables, parsing each page only once."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.operators.relational import union_tables
from fieldtally.plans.crm_exports import audit_loaded_records
from fieldtally.sinks.stored_table import StoredTable, partition_by_id_range
from fieldtally.sources import crm_exports
from fieldtally.sources.crm_exports import CRM_OBJECTS, id_column
from fieldtally.sources.schemas import TABLE_SCHEMAS
from fieldtally.sources.tables import stream_table
from fieldtally.streaming.feed import Feed
from fieldtally.workspace import materialize, resolve_output_folder, run_concurrently

_PAGE_COLUMNS = ("file_id", "object_name", "export_name", "page_no", "readable")
_LEDGER_SCHEMA = """
    file_id bigint, object_name string, export_name string, page_no int, readable boolean,
    records bigint
"""


def export_table(spark: SparkSession, folder: str, name: str) -> StoredTable:
    """Return the table of a CRM object's latest records, with their lineage and delivery count."""
    schema = f"{TABLE_SCHEMAS[name]}, file_id bigint, position int, deliveries bigint"
    key = id_column(name)
    return StoredTable(
        spark,
        f"{folder}/exported_{name}",
        schema,
        [key],
        partition_by_id_range(key, 22),
    )


def crm_exports_feed(pages: DataFrame, folder: str) -> Feed:
    """Build a feed that upserts records into each object's ``export_table``.

    The feed's own table is an audit log of all pages, including unreadable ones.
    """
    spark = pages.sparkSession
    audit_table = StoredTable(
        spark,
        f"{folder}/export_pages",
        _LEDGER_SCHEMA,
        ["file_id"],
        partition_by_id_range("file_id", 20),
    )

    def upsert_records(parsed: DataFrame, name: str, batch_id: int) -> None:
        table = export_table(spark, folder, name)
        incoming = crm_exports.extract_records(parsed, name)
        existing = table.matching(incoming, table.keys, before=batch_id)
        table.upsert(
            crm_exports.deduplicate_records(union_tables(incoming, existing)), batch_id
        )

    def process_batch(landed: DataFrame, batch_id: int) -> None:
        parsed = materialize(crm_exports.parse_exports(landed))
        page_stats = parsed.groupBy(*_PAGE_COLUMNS).agg(
            F.sum(crm_exports.record_count()).alias("records")
        )
        non_empty_pages = audit_table.upsert(page_stats, batch_id).filter("records > 0")
        objects = non_empty_pages.select("object_name").distinct().collect()
        run_concurrently(
            spark,
            *(partial(upsert_records, parsed, name, batch_id) for (name,) in objects),
        )

    return Feed(pages, process_batch, audit_table)


def stream_crm_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest pages landed since the last run and return the same record audit as a batch load."""
    folder = resolve_output_folder(spark, output_dir)
    crm_exports_feed(stream_table(spark, data_dir, "crm_exports"), folder).catch_up()
    return audit_loaded_records(
        {n: export_table(spark, folder, n).read() for n in CRM_OBJECTS}
    )
