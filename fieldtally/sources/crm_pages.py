"""Parse result pages from the CRM query API: JSON objects with an array of nested ``records``."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldtally.functions.payloads import parse_json_document
from fieldtally.sources.landed import CRM_PAGE, filter_by_kind
from fieldtally.sources.schemas import DAY_REPORT_SCHEMA


def parse_page_records(record_schema: str) -> Column:
    """Parse the records in a page's ``payload``, returning null if any part fails to parse."""
    return parse_json_document(F.col("payload"), f"records: array<{record_schema}>")[
        "records"
    ]


def parse_pages(
    landed_files: DataFrame, record_schema: str = DAY_REPORT_SCHEMA
) -> DataFrame:
    """Return one row per page with its ``records``. Override the schema for other CRM objects."""
    records = parse_page_records(record_schema).alias("records")
    return filter_by_kind(landed_files, CRM_PAGE).select(
        "file_id", "folder", "file_name", records
    )


def get_invalid_pages(pages: DataFrame) -> DataFrame:
    """Return the parsed pages that are truncated, report an error or do not match the schema."""
    return pages.filter(F.isnull("records")).drop("records")


def scan_records(pages: DataFrame) -> DataFrame:
    """Explode parsed pages into one flat row per record, with its 1-based ``position`` in the page."""
    records = pages.select("file_id", F.posexplode("records").alias("index", "record"))
    return flatten_records(
        records.selectExpr("file_id", "index + 1 AS position", "record.*")
    )


def flatten_records(records: DataFrame) -> DataFrame:
    """Flatten nested lookups into columns named by field path, such as ``user_target_territory``.

    The CRM's ``attributes`` objects are dropped at every nesting level.
    """

    def iter_leaf_columns(
        schema: StructType, parent_path: tuple[str, ...]
    ) -> Iterator[Column]:
        for field in schema.fields:
            path = (*parent_path, field.name)
            if not isinstance(field.dataType, StructType):
                yield F.col(".".join(f"`{segment}`" for segment in path)).alias(
                    "_".join(path)
                )
            elif field.name != "attributes":
                yield from iter_leaf_columns(field.dataType, path)

    return records.select(*iter_leaf_columns(records.schema, ()))
