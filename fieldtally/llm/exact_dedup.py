"""Exact deduplication with skew-safe salted aggregation, using only DataFrame functions.

Digests are only used to find candidates. Rows with different digests differ, so a text with a
unique digest is never shuffled. The remaining rows are compared on their full text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.llm.corpus import row_key, text_or_empty
from fieldtally.llm.selection import ensure_addressable, drop_rows, row_address
from fieldtally.operators.bitmaps import flag_candidate_matches
from fieldtally.operators.joins import lookup_join
from fieldtally.workspace import materialize, materialize_with_metrics

NUM_SALTS = 256


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def find_exact_duplicate_groups(
    docs: DataFrame,
    salts: int = NUM_SALTS,
    digest: Callable[[Column], Column] = sha256,
    key: Column | None = None,
) -> DataFrame:
    """Assign every row to its group of identical texts.

    Returns ``doc_id``, ``keep_id`` (the group's largest id), ``group_size``, ``kept``, ``digest``
    and ``row_key`` (``key``, if provided). Null and empty texts form one group. A null id ranks
    below any other. Duplicate rows each count towards ``group_size`` and get the same result.
    Other columns are ignored, and empty input produces empty output. Texts are compared in full,
    regardless of length.
    """
    key = row_key() if key is None else key
    df = docs.select("doc_id", key.alias("row_key"), text_or_empty().alias("text"))
    df = df.withColumn("digest", digest(F.col("text")))
    digests = materialize(df.drop("text"))
    duplicate_digests, num_duplicates = _find_duplicate_digests(digests)
    candidates = flag_candidate_matches(
        df, duplicate_digests, "digest", num_duplicates
    ).filter("suspect")
    groups = materialize(aggregate_duplicates(candidates, salts).drop("text"))

    # A digest identifies its group unless there is a hash collision. Join those rows on text too.
    collisions, num_collisions = _find_duplicate_digests(groups)
    if num_collisions:
        colliding_rows = lookup_join(df, collisions, ["digest"], "left_semi")
        by_content = lookup_join(
            colliding_rows,
            aggregate_duplicates(colliding_rows, salts),
            ["digest", "text"],
        )
        by_digest = lookup_join(
            lookup_join(digests, collisions, ["digest"], "left_anti"),
            groups,
            ["digest"],
        )
        members = by_digest.unionByName(by_content.drop("text"))
    else:
        members = lookup_join(digests, groups, ["digest"])

    keep_id = F.coalesce("keep_id", "doc_id")
    return members.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        "digest",
        "row_key",
    )


def drop_exact_duplicates(docs: DataFrame, salts: int = NUM_SALTS) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id.

    Ties go to the lowest hash of the other columns, so the result is independent of input order.
    """
    docs = ensure_addressable(docs)
    groups = find_exact_duplicate_groups(docs, salts, key=row_address(docs))
    duplicates = materialize(
        groups.filter("group_size > 1").select("row_key", "digest", "kept")
    )
    rows_to_keep = duplicates.filter("kept").groupBy(
        "row_key.doc_id", "row_key.text_hash", "digest"
    )
    rows_to_keep = rows_to_keep.agg(F.min("row_key").alias("row_key"))
    return drop_rows(docs, duplicates.join(rows_to_keep, "row_key", "left_anti"))


def aggregate_duplicates(df: DataFrame, salts: int) -> DataFrame:
    """Aggregate to one row per text in three steps, each grouping by the full text.

    The salt comes from the partition id, so map-side aggregation emits one row per text and task.
    These are merged by digest and salt, so the final step sees at most ``salts`` rows per text.
    """
    partial_aggregates = (
        df.withColumn("salt", F.spark_partition_id() % salts)
        .groupBy("digest", "salt", "text")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    )
    return partial_aggregates.groupBy("digest", "text").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    )


def _find_duplicate_digests(df: DataFrame) -> tuple[DataFrame, int]:
    duplicate_digests = (
        df.groupBy("digest").count().filter("count > 1").select("digest")
    )
    materialized, metrics = materialize_with_metrics(
        duplicate_digests, digests=F.count("*")
    )
    return materialized, metrics["digests"]
