"""Near-duplicate detection with 64-bit SimHash fingerprints and pigeonhole blocking.

When split into ``n`` blocks, two fingerprints within Hamming distance ``d`` match exactly on at
least ``n - d`` blocks. A self-join on every combination of ``n - d`` blocks therefore finds all
near-duplicate pairs, and a Hamming distance check filters out the false positives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fieldtally.llm.batches import Batches, Columns, map_batches, map_text_column
from fieldtally.llm.components import Edges, connected_components, contract_to_stars
from fieldtally.llm.corpus import row_key, text_or_empty
from fieldtally.llm.selection import ensure_addressable, drop_rows, row_address
from fieldtally.operators.joins import lookup_join
from fieldtally.workspace import materialize, materialize_with_metrics

BITS = 64
SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4

# Skewed buckets are split into cells of about this many fingerprints.
CELL_SIZE = 1024

# Checking this many false candidates costs about as much as shuffling a fingerprint once more.
_MAX_RANDOM_COLLISIONS = 128

_HASHES_PER_CHUNK = 1 << 16


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    key: Column | None = None,
) -> DataFrame:
    """Assign each row to a connected component of near-duplicate fingerprints.

    Returns ``doc_id``, ``fingerprint``, ``component_id`` (the group's smallest id), ``group_size``,
    ``kept`` and ``row_key`` (``key``, if provided). Texts with no words have fingerprint zero and
    are matched normally. Null ids sort last. Duplicate rows all count towards the group size and
    get the same result. Other columns are ignored, and empty input gives empty output. Long texts
    are never truncated.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words, key))
    sort_key = F.struct(F.col("row_key.doc_id").isNull().alias("nameless"), "row_key")
    distinct, metrics = materialize_with_metrics(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("n")
        ),
        count=F.count("*"),
    )
    edges = find_near_duplicate_edges(
        distinct, max_distance, choose_block_count(metrics["count"], max_distance)
    )
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    duplicates = distinct.join(roots, "fingerprint", "left").filter(
        "n > 1 OR root IS NOT NULL"
    )
    duplicates = materialize(
        duplicates.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    components = duplicates.groupBy("root").agg(
        F.min("first")["row_key"].alias("keeper"), F.sum("n").alias("group_size")
    )
    groups = lookup_join(
        duplicates.select("fingerprint", "root"), materialize(components), ["root"]
    )

    canonical_key = F.coalesce("keeper", "row_key")
    return lookup_join(fingerprints, groups, ["fingerprint"]).select(
        "row_key.doc_id",
        "fingerprint",
        canonical_key["doc_id"].alias("component_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (F.col("row_key") == canonical_key).alias("kept"),
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group.

    Ties are broken by the lowest hash of the text and then of the other columns, so the result does
    not depend on input order.
    """
    docs = ensure_addressable(docs)
    groups = find_near_duplicate_groups(
        docs, shingle_words, max_distance, row_address(docs)
    )
    return drop_rows(docs, groups.filter("NOT kept"))


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, key: Column | None = None
) -> DataFrame:
    """Return ``row_key`` and ``fingerprint``, the bitwise majority of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text with fewer than
    ``shingle_words`` words is a single shingle. Tied bits are set to zero.
    """

    def hash_batch(texts: pa.Array) -> Columns:
        return [[_compute_simhash(text, shingle_words) for text in texts.to_pylist()]]

    key = row_key() if key is None else key
    rows = docs.select(
        key.alias("row_key"), text_or_empty().cast("binary").alias("text")
    )
    return map_text_column(rows, hash_batch, "fingerprint long")


def find_near_duplicate_edges(
    distinct_df: DataFrame,
    max_distance: int,
    num_blocks: int,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return edges ``a``, ``b`` with the same connected components as all near-duplicate pairs.

    The self-join on blocks is partitioned into tiles, one per pair of cells in a bucket, to spread
    skewed buckets across tasks. Each task emits only a spanning forest of the pairs it verifies.
    """
    fingerprint = F.col("fingerprint")
    masks = F.explode(
        F.lit(
            np.array(build_block_masks(num_blocks, max_distance), np.uint64).view(
                np.int64
            )
        )
    )
    bucketed = distinct_df.select(fingerprint, masks.alias("mask")).select(
        fingerprint,
        F.xxhash64("mask", fingerprint.bitwiseAND(F.col("mask"))).alias("bucket"),
    )
    cell_counts = bucketed.groupBy("bucket").agg(
        F.ceil(F.count("*") / cell_size).alias("cells")
    )
    skewed_buckets = materialize(cell_counts.filter("cells > 1"))
    tiles = (
        bucketed.join(skewed_buckets, "bucket", "left")
        .fillna(1, ["cells"])
        .withColumn("cell", F.pmod(F.xxhash64(fingerprint), "cells"))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("cells") - 1)))
        .groupBy("bucket", F.least("cell", "partner"), F.greatest("cell", "partner"))
        .agg(
            F.collect_list(F.when(F.expr("cell <= partner"), fingerprint)).alias(
                "left"
            ),
            F.collect_list(F.when(F.expr("cell >= partner"), fingerprint)).alias(
                "right"
            ),
        )
        .filter(F.size(F.array_union("left", "right")) > 1)
    )
    verify = partial(_find_spanning_edges, max_distance=max_distance)
    return map_batches(tiles.select("left", "right"), verify, "a long, b long")


def choose_block_count(num_fingerprints: int, max_distance: int) -> int:
    """Return the smallest block count that keeps random collisions rare. Affects performance only."""
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must be from 0 to {BITS - 1}")
    for num_blocks in range(max_distance + 1, BITS):
        key_bits = BITS * (num_blocks - max_distance) // num_blocks
        if num_fingerprints <= _MAX_RANDOM_COLLISIONS << key_bits:
            return num_blocks
    return BITS


def build_block_masks(num_blocks: int, max_distance: int) -> list[int]:
    """Return a bit mask for each combination of ``num_blocks - max_distance`` blocks."""
    bit_offsets = [BITS * block // num_blocks for block in range(num_blocks + 1)]
    block_masks = [(1 << high) - (1 << low) for low, high in pairwise(bit_offsets)]
    return [
        sum(subset) for subset in combinations(block_masks, num_blocks - max_distance)
    ]


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def _find_spanning_edges(tiles: Batches, max_distance: int) -> Iterator[Columns]:
    return contract_to_stars(_find_close_pairs(tiles, max_distance))


def _find_close_pairs(tiles: Batches, max_distance: int) -> Iterator[Edges]:
    for batch in tiles:
        for left, right in zip(
            _iter_list_values(batch["left"]), _iter_list_values(batch["right"])
        ):
            distance = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
            left_indices, right_indices = np.nonzero(
                (distance > 0) & (distance <= max_distance)
            )
            if len(left_indices):
                yield left[left_indices], right[right_indices]


def _iter_list_values(column: pa.ListArray) -> Iterator[np.ndarray]:
    values = column.values.to_numpy()
    return (values[start:end] for start, end in pairwise(column.offsets.to_pylist()))
