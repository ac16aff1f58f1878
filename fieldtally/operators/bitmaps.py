"""Size-bounded broadcast bitmaps for pre-filtering a table by set membership at scan time."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BITMAP_BYTES = 128 << 20

# ``bitmap_construct_agg`` packs 2 ** 15 bits into each of its values.
_PAGE_SHIFT = 15
PAGE_BITS = 1 << _PAGE_SHIFT

_BITS_PER_KEY = 64


def flag_candidate_matches(
    df: DataFrame,
    keys: DataFrame,
    on: str,
    key_count: int,
    max_bytes: int = MAX_BITMAP_BYTES,
    exact: bool = False,
) -> DataFrame:
    """Add a ``suspect`` flag for rows whose ``on`` value is in ``keys``, with few false positives.

    The keys are hashed into a broadcast bitmap of at most ``max_bytes``. Exceeding its capacity
    only raises the false positive rate; there are no false negatives.

    With ``exact``, each key is used directly as its bit position, so there are no false positives.
    The keys must then be non-negative integers, and the caller must bound the bitmap size using
    ``estimate_page_count``.
    """
    key = F.col(on).try_cast(df.schema[on].dataType.simpleString())
    hashed = F.pmod(
        F.xxhash64(key), hashed_page_count(key_count, max_bytes) * PAGE_BITS
    )
    position = key if exact else hashed
    return probe_bitmap(df, build_bitmap(keys, position), "suspect", position)


def hashed_page_count(key_count: int, max_bytes: int = MAX_BITMAP_BYTES) -> int:
    """Return the number of pages that ``flag_candidate_matches`` hashes ``key_count`` keys into."""
    return max(math.ceil(min(key_count * _BITS_PER_KEY, max_bytes * 8) / PAGE_BITS), 1)


def estimate_page_count(position: Column) -> Column:
    """Return an aggregate that estimates how many bitmap pages these bit positions occupy."""
    return F.approx_count_distinct(F.shiftright(position, _PAGE_SHIFT))


def build_bitmap(
    df: DataFrame, position: Column, group_key: Column | None = None
) -> DataFrame:
    """Build a paged bitmap with each row's bit ``position`` set, one per ``group_key`` if given."""
    hex_digits = F.hex(F.bitmap_construct_agg(position % PAGE_BITS))
    # An array of 64-bit words can be indexed in place, whereas a binary would be copied per row.
    words = F.transform(
        F.regexp_extract_all(hex_digits, F.lit(".{16}"), 0),
        lambda word: F.conv(word, 16, -10).cast("long"),
    )
    group_key, page = _page_key(position, group_key)
    return df.groupBy(group_key.alias("_owner"), page.alias("_page")).agg(
        words.alias("_words")
    )


def probe_bitmap(
    df: DataFrame,
    pages: DataFrame,
    name: str,
    position: Column,
    group_key: Column | None = None,
) -> DataFrame:
    """Add a boolean column ``name`` indicating whether each row's bit ``position`` is set.

    ``pages`` is broadcast, so the caller must bound its size.
    """
    group_key, page = _page_key(position, group_key)
    word = F.get("_words", F.shiftright(position % PAGE_BITS, 6).cast("int"))
    # Words were parsed as big-endian, so XOR with 56 reverses the byte index.
    is_set = F.getbit(word, (position % 64).cast("int").bitwiseXOR(56)).eqNullSafe(1)
    joined = df.join(
        F.broadcast(pages),
        (group_key == F.col("_owner")) & (page == F.col("_page")),
        "left",
    )
    return joined.withColumn(name, is_set).drop(*pages.columns)


def _page_key(position: Column, group_key: Column | None) -> tuple[Column, Column]:
    return F.lit(0) if group_key is None else group_key, F.shiftright(
        position, _PAGE_SHIFT
    )
