"""Load and validate paginated CRM exports, and run the monthly pipeline directly from them."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.functions.predicates import null_safe_not_in
from fieldtally.operators.relational import union_tables
from fieldtally.operators.versions import detect_record_changes, upsert_records
from fieldtally.paths import escape_glob
from fieldtally.plans.monthly_run import MonthlyRun, WrittenDatasets, build_manifest
from fieldtally.settings import DEFAULTS, Settings
from fieldtally.sinks.datasets import quarantine_records
from fieldtally.sinks.overwrite import (
    create_overwrite_writer,
    check_not_overwriting_input,
)
from fieldtally.sources import crm_exports
from fieldtally.sources.crm_exports import (
    CRM_OBJECTS,
    id_column,
    extract_latest_records,
    parse_exports,
)
from fieldtally.sources.tables import (
    Tables,
    declared_schema,
    read_table,
    require_declared_columns,
)
from fieldtally.workspace import materialize, resolve_output_folder, run_concurrently

LOADED_TABLES = "CRM tables"
MERGED_TABLES = "Merged CRM tables"
BAD_PAGES = "Bad export pages"

# The column summed in each published dataset to reconcile it with the CRM.
CONTROL_TOTAL_COLUMNS = {
    "daily_work_extract": "doctor_calls",
    "submitted_visits": "tier",
    "assignments_as_of": "tier",
    "leave_extract": "stated_days",
    "leave_days": "days",
    "rep_scorecard": "visited",
    "manager_scorecard": "total_days",
    "focus_calls": "hcp_count",
    "leadership_summary": "value",
}


def load_tables(pages: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Write one table per CRM object, overwriting any prior load, and quarantine unreadable pages.

    Pages are parsed once. Any other job can use the tables directory as its ``data_dir``.
    """
    return _store_tables(pages, extract_latest_records, output_dir, LOADED_TABLES)


def merge_tables(
    tables: Mapping[str, DataFrame], pages: DataFrame, output_dir: str
) -> dict[str, DataFrame]:
    """Upsert the exported records into a copy of each table, and quarantine unreadable pages.

    Each record replaces all rows with its id, or is inserted if new. ``tables`` are not modified.
    """
    for name in CRM_OBJECTS:
        check_not_overwriting_input(
            require_declared_columns(tables[name], name),
            f"{output_dir}/{MERGED_TABLES}",
        )

    def merge_table(parsed: DataFrame, name: str) -> DataFrame:
        updates = union_tables(
            tables[name].limit(0), extract_latest_records(parsed, name)
        )
        return upsert_records(tables[name], updates, id_column(name))

    return _store_tables(pages, merge_table, output_dir, MERGED_TABLES)


def _store_tables(
    pages: DataFrame,
    build_table: Callable[[DataFrame, str], DataFrame],
    output_dir: str,
    folder: str,
) -> dict[str, DataFrame]:
    spark = pages.sparkSession
    parsed = materialize(parse_exports(pages))

    def write_table(name: str) -> DataFrame:
        df = build_table(parsed, name)
        path = f"{output_dir}/{folder}/{name}.parquet"
        create_overwrite_writer(df, path).parquet(path)
        return spark.read.schema(df.schema).parquet(escape_glob(path))

    unreadable_pages = crm_exports.get_unreadable_pages(parsed)
    *tables, _ = run_concurrently(
        spark,
        *(partial(write_table, name) for name in CRM_OBJECTS),
        partial(
            quarantine_records,
            unreadable_pages,
            f"{output_dir}/{BAD_PAGES}",
            "Unreadable export pages",
        ),
    )
    return dict(zip(CRM_OBJECTS, tables))


def publish_from_pages(
    pages: DataFrame,
    reference_tables: Mapping[str, DataFrame],
    output_dir: str,
    settings: Settings = DEFAULTS,
) -> WrittenDatasets:
    """Load the export pages and publish the monthly datasets from them.

    The CRM does not export the organisation sheets or the specialty mapping, so they are read from
    ``org_nodes`` and ``masters`` in ``reference_tables``.
    """
    org_nodes = reference_tables["org_nodes"]
    specialties = reference_tables["masters"].filter("kind = 'specialty'")
    tables = load_tables(pages, output_dir)
    masters = union_tables(
        tables["masters"].filter(null_safe_not_in("kind", ["specialty"])), specialties
    )
    run = MonthlyRun(
        tables | {"org_nodes": org_nodes, "masters": masters}, output_dir, settings
    )
    return run.publish()


def audit_loaded_records(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the lineage, owner and non-null column count of every loaded record."""

    def audit_table(name: str) -> DataFrame:
        non_null_count_sql = " + ".join(
            f"int({column} IS NOT NULL)" for column in declared_schema(name).names
        )
        return tables[name].selectExpr(
            f"'{name}' AS object_name",
            f"{id_column(name)} AS record_id",
            *("file_id", "position", "deliveries", "company_code", "employee_code"),
            f"{non_null_count_sql} AS filled",
        )

    return union_tables(*map(audit_table, tables))


def load_crm_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the exports into seven tables and return one audit row per stored record."""
    pages = read_table(spark, data_dir, "crm_exports")
    return audit_loaded_records(
        load_tables(pages, resolve_output_folder(spark, output_dir))
    )


def monthly_run_from_pages(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the period's datasets from the exports and return a manifest with control totals."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    datasets = publish_from_pages(tables["crm_exports"], tables, folder, settings)
    return build_manifest(spark, datasets, settings.period.label, CONTROL_TOTAL_COLUMNS)


def export_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which exports are complete. Check this before closing a month."""
    return crm_exports.check_export_completeness(
        read_table(spark, data_dir, "crm_exports")
    )


def crm_export_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exports' inserts and updates to the stored tables, to explain a restated month."""
    tables = Tables(spark, data_dir)
    parsed = materialize(parse_exports(tables["crm_exports"]))

    def detect_changes(name: str) -> DataFrame:
        changes = detect_record_changes(
            tables[name], extract_latest_records(parsed, name), id_column(name)
        )
        return changes.select(F.lit(name).alias("object_name"), "*")

    return union_tables(
        *run_concurrently(
            spark, *(partial(detect_changes, name) for name in CRM_OBJECTS)
        )
    )
