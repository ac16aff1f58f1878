"""Corpus reader and shared column expressions for document text and row keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.paths import escape_glob


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{escape_glob(data_dir)}/{table}.parquet")


def text_or_empty() -> Column:
    """Return the text exactly as stored, or an empty string if it is null."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def valid_utf8_text() -> Column:
    """Return ``text_or_empty`` with invalid UTF-8 replaced by U+FFFD, so it is safe to decode."""
    return F.make_valid_utf8(text_or_empty())


def word_count() -> Column:
    """Count the tokens separated by ASCII whitespace."""
    return F.regexp_count(text_or_empty(), F.lit("[^ \t\n\v\f\r]+")).cast("long")


def row_key(*extra_cols: Column) -> Column:
    """Build the join key for per-row results. The text hash disambiguates duplicate or null ids."""
    return F.struct(
        F.col("doc_id"), F.xxhash64(text_or_empty()).alias("text_hash"), *extra_cols
    )


def held_out(folds: int = 5) -> Column:
    """Flag documents to exclude from training: one in ``folds``, plus any with a null id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 0, F.lit(True))
