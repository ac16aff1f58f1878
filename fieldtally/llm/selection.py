"""Drop rows from a corpus at scan time to avoid shuffling document text.

Rows to drop are selected on a narrow projection and identified by file and row index. They are
then filtered out of the scan using one bitmap per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.llm.corpus import row_key
from fieldtally.operators.bitmaps import (
    MAX_BITMAP_BYTES,
    PAGE_BITS,
    probe_bitmap,
    build_bitmap,
)
from fieldtally.operators.relational import union_tables
from fieldtally.workspace import materialize, materialize_with_metrics


def ensure_addressable(docs: DataFrame) -> DataFrame:
    """Return ``docs`` if each row maps to a distinct Parquet row, otherwise a materialised copy."""
    plan = docs._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter") and plan.deterministic():
        plan = plan.child()
    is_scan = (
        plan.nodeName() == "LogicalRelation" and plan.relation().toString() == "parquet"
    )
    if is_scan and len(plan.relation().inputFiles()) == len(docs._jdf.inputFiles()):
        return docs
    return materialize(docs)


def row_address(docs: DataFrame) -> Column:
    """Build a unique ``row_key`` for documents returned by ``ensure_addressable``.

    Keys sort by id, then text, then a hash of the other columns. Input position only breaks ties
    between identical rows.
    """
    other_cols = F.struct("*").withField("text", F.isnull("text"))
    file_id, row_index = _file_and_row_index(docs)
    return row_key(content_hash(other_cols).alias("others_hash"), file_id, row_index)


def content_hash(row: Column) -> Column:
    """Hash a struct with fields of any type, including maps."""
    options = dict.fromkeys(
        ("timestampFormat", "timestampNTZFormat"), "yyyy-MM-dd HH:mm:ss.SSSSSS"
    )
    return F.xxhash64(F.to_json(row, options | {"timeZone": "UTC"}))


def drop_rows(
    docs: DataFrame, to_drop: DataFrame, max_bytes: int = MAX_BITMAP_BYTES
) -> DataFrame:
    """Drop the rows of ``docs`` whose ``row_address`` matches a ``row_key`` in ``to_drop``.

    The bitmaps use one bit per row. If they exceed ``max_bytes``, the files are filtered and
    materialised in batches, each using only the bitmaps for its own files.
    """
    pages = build_bitmap(to_drop, F.col("row_key.position"), F.col("row_key.file"))
    pages, metrics = materialize_with_metrics(pages, pages=F.count("*"))
    n_batches, peak_pages = 1, metrics["pages"]
    while peak_pages * PAGE_BITS > 8 * max_bytes and n_batches < metrics["pages"]:
        n_batches *= 2
        (peak_pages,) = (
            pages.groupBy(F.pmod("_owner", n_batches))
            .count()
            .agg(F.max("count"))
            .first()
        )
    rows = docs.select(F.struct("*").alias("row"), *_file_and_row_index(docs))

    def filter_batch(batch_id: int) -> DataFrame:
        batch_rows = rows.filter(F.pmod("file", n_batches) == batch_id)
        batch_pages = pages.filter(F.pmod("_owner", n_batches) == batch_id)
        flagged = probe_bitmap(
            batch_rows, batch_pages, "dropped", F.col("position"), F.col("file")
        )
        return flagged.filter("NOT dropped").select("row.*")

    if n_batches == 1:
        return filter_batch(0)
    return union_tables(
        *(materialize(filter_batch(batch_id)) for batch_id in range(n_batches))
    )


def _file_and_row_index(docs: DataFrame) -> tuple[Column, Column]:
    metadata = docs.metadataColumn("_metadata")
    return F.xxhash64(metadata["file_path"]).alias("file"), metadata["row_index"].alias(
        "position"
    )
