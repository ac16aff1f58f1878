"""Parse paginated CRM object exports. Each row of ``crm_exports`` is one landed JSON page."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.functions.payloads import parse_json_document
from fieldtally.functions.predicates import all_not_null
from fieldtally.operators.relational import union_tables
from fieldtally.sources.crm_pages import parse_page_records
from fieldtally.sources.schemas import EXPORT_LOOKUPS
from fieldtally.sources.tables import declared_schema
from fieldtally.workspace import materialize

CRM_OBJECTS = tuple(EXPORT_LOOKUPS)


def id_column(name: str) -> str:
    return declared_schema(name).names[0]


def parse_exports(pages: DataFrame) -> DataFrame:
    """Parse each page of a known CRM object, storing its records in a column named after the object.

    If any part of a page fails to parse, its records are null and ``readable`` is false. Pages are
    not exploded, so once they are stored, one object's records can be read without scanning the rest.
    """
    page_cols = ["file_id", "object_name", "export_name", "page_no"]
    record_arrays = (
        _when_object(name, parse_page_records(_build_record_schema(name))).alias(name)
        for name in CRM_OBJECTS
    )
    is_readable = F.expr(" OR ".join(f"{name} IS NOT NULL" for name in CRM_OBJECTS))
    return (
        _filter_known_objects(pages)
        .select(*page_cols, *record_arrays)
        .withColumn("readable", is_readable)
    )


def record_count() -> Column:
    """Return the number of records on a parsed page, or 0 if it is unreadable."""
    return F.coalesce(*map(F.array_size, CRM_OBJECTS), F.lit(0))


def get_unreadable_pages(parsed_pages: DataFrame) -> DataFrame:
    return parsed_pages.filter("NOT readable").drop("readable", *CRM_OBJECTS)


def extract_records(parsed_pages: DataFrame, name: str) -> DataFrame:
    """Explode an object's records into table rows, keeping duplicates and dropping null ids.

    The table's columns are followed by ``file_id``, the 1-based ``position`` within the page, and
    a ``deliveries`` count of 1.
    """
    columns = (
        f"record.{'.'.join(path)} AS {column}"
        for column, path in _get_column_paths(name).items()
    )
    pages = parsed_pages.filter(F.col("object_name") == name)
    records = pages.select("file_id", F.posexplode(name).alias("index", "record"))
    flattened = records.selectExpr(
        *columns, "file_id", "index + 1 AS position", "1L AS deliveries"
    )
    return flattened.filter(all_not_null(id_column(name)))


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Keep the latest record per id, by ``file_id`` then ``position``, and sum its ``deliveries``."""
    key, *value_cols, _ = records.columns
    latest = records.groupBy(key).agg(
        F.max_by(F.struct(*value_cols), F.struct("file_id", "position")).alias("last"),
        F.sum("deliveries").alias("deliveries"),
    )
    return latest.select(key, "last.*", "deliveries")


def extract_latest_records(parsed_pages: DataFrame, name: str) -> DataFrame:
    return deduplicate_records(extract_records(parsed_pages, name))


def check_export_completeness(pages: DataFrame) -> DataFrame:
    """Check whether each export has its final page, all earlier pages and the expected record count."""

    def parse_page_summary(name: str) -> Column:
        ids_schema = f"array<struct<{id_column(name)}: bigint>>"
        fields = f"totalSize: bigint, done: boolean, records: {ids_schema}"
        common_schema = "struct<announced: bigint, done: boolean, records: array<struct<id: bigint>>>"
        return _when_object(
            name, parse_json_document(F.col("payload"), fields).cast(common_schema)
        )

    export_keys = ["object_name", "export_name"]
    page = F.coalesce(*map(parse_page_summary, CRM_OBJECTS)).alias("page")
    summaries = materialize(
        _filter_known_objects(pages).select(*export_keys, "file_id", "page_no", page)
    )
    is_readable = all_not_null("page.records")
    page_stats = summaries.groupBy(*export_keys, "page_no").agg(
        F.count("*").alias("files"),
        F.count_if(~is_readable).alias("bad_files"),
        F.max(F.when(is_readable, F.struct("file_id", "page.announced"))).alias(
            "latest"
        ),
        F.count_if(is_readable & F.col("page.done")).alias("last_pages"),
    )
    record_ids = summaries.select(*export_keys, F.inline("page.records")).distinct()
    received_page_count = F.count_if(F.expr("page_no >= 1 AND files > bad_files"))
    exports = union_tables(page_stats, record_ids).groupBy(*export_keys)
    exports = exports.agg(
        F.sum("files").alias("files"),
        F.sum("bad_files").alias("bad_files"),
        F.max_by("latest.announced", "latest.file_id").alias("expected"),
        F.count("id").alias("received"),
        (F.greatest(F.max("page_no"), F.lit(0)) - received_page_count).alias(
            "missing_pages"
        ),
        (F.sum("last_pages") > 0).alias("finished"),
    )
    is_complete = F.expr("finished AND missing_pages = 0 AND received <=> expected")
    return exports.withColumn("complete", is_complete)


def _filter_known_objects(pages: DataFrame) -> DataFrame:
    return pages.filter(F.col("object_name").isin(*CRM_OBJECTS))


def _when_object(name: str, value: Column) -> Column:
    return F.when(F.col("object_name") == name, value)


def _get_column_paths(name: str) -> dict[str, list[str]]:
    """Map each table column to its field path in the nested record."""
    paths = {column: [column] for column in declared_schema(name).names}
    for lookup, columns in EXPORT_LOOKUPS[name].items():
        paths |= {column: [*lookup.split("."), column] for column in columns.split()}
    return paths


def _build_record_schema(name: str) -> str:
    schema, tree = declared_schema(name), {}
    for *lookups, column in _get_column_paths(name).values():
        node = tree
        for lookup in lookups:
            node = node.setdefault(lookup, {})
        node[column] = schema[column].dataType.simpleString()

    def to_ddl(node: dict[str, Any] | str) -> str:
        if isinstance(node, str):
            return node
        return f"struct<{', '.join(f'{key}: {to_ddl(child)}' for key, child in node.items())}>"

    return to_ddl(tree)
