"""Pack tokenised documents into as few fixed-length sequences as possible.

Only documents longer than a sequence are split. The packing plan is computed from the histogram of
chunk lengths (see ``packing_plan``) and reserves a numbered slot for every chunk of each length.
Chunks are then ranked within each length, in parallel, and joined to the slots.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldtally.llm.batches import (
    Batches,
    Columns,
    replace_text_field,
    map_batches,
    slice_text_batches,
)
from fieldtally.llm.corpus import valid_utf8_text
from fieldtally.llm.literals import literal
from fieldtally.llm.packing_plan import Plan, plan_sequences
from fieldtally.llm.tokenizer import broadcast_tokenizer, get_worker_encoder
from fieldtally.workspace import materialize, shuffle_partitions

CAPACITY = 2048

_TOKEN_ID_DTYPE = np.dtype("<u4")
_BUCKETS_PER_TASK = 4


def chunk_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = 0
) -> DataFrame:
    """Tokenise each document, append ``end_id`` and split into chunks of ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (0-based), ``start``, ``length`` and ``ids`` (little-endian
    uint32). A document's last chunk may be shorter. Null or empty text yields only the end id.
    Duplicate rows are chunked independently, other columns are ignored, and empty input gives
    empty output. Long texts are never truncated.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def chunk_batches(batches: Batches) -> Iterator[Columns]:
        for batch in slice_text_batches(batches):
            doc_offsets, ids = get_worker_encoder(tokenizer).encode(batch["text"])
            ids = np.insert(ids, doc_offsets[1:], end_id).astype(
                _TOKEN_ID_DTYPE, copy=False
            )
            doc_lengths = np.diff(doc_offsets) + 1
            chunk_counts = -(-doc_lengths // capacity)
            row_idx = np.repeat(np.arange(len(batch)), chunk_counts)
            chunk_idx = (
                np.arange(len(row_idx))
                - (chunk_counts.cumsum() - chunk_counts)[row_idx]
            )
            lengths = np.minimum(doc_lengths[row_idx] - chunk_idx * capacity, capacity)
            offsets = (
                np.append(0, lengths.cumsum()) * _TOKEN_ID_DTYPE.itemsize
            ).astype(np.int32)
            buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
            chunks = pa.Array.from_buffers(pa.binary(), len(row_idx), buffers)
            yield batch["doc_id"].take(
                row_idx
            ), chunk_idx, chunk_idx * capacity, lengths, chunks

    texts = docs.select("doc_id", valid_utf8_text().alias("text"))
    schema = replace_text_field(texts, "piece int, start long, length long, ids binary")
    return map_batches(texts, chunk_batches, schema)


def pack_chunks(chunks: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within it, both 0-based with no gaps.

    ``chunks`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Existing
    ``sequence_id`` and ``offset`` columns are replaced; all others pass through. Every row gets its
    own slot, including duplicates. Chunks of equal length are assigned in a deterministic order,
    using ``ids_crc32``, if present, to distinguish documents that share an id.
    """
    spark = chunks.sparkSession
    key_cols = (
        "doc_id, piece, ids_crc32" if "ids_crc32" in chunks.columns else "doc_id, piece"
    )
    rows = materialize(
        chunks.drop("sequence_id", "offset").selectExpr(
            "struct(*) AS row", "int(length) AS length", f"xxhash64({key_cols}) AS draw"
        )
    )
    length = F.when(F.col("length").between(1, capacity), F.col("length")).otherwise(0)
    histogram = dict(sorted(rows.groupBy(length).count().collect()))
    slots = _build_slot_ranges(spark, plan_sequences(histogram, capacity))

    slot = F.col("rank") - F.col("first_rank")
    in_range = (
        (F.col("length") == F.col("slot_length"))
        & (slot >= 0)
        & (slot < F.col("slots"))
    )
    assigned = _rank_within_length(rows, histogram).join(F.broadcast(slots), in_range)
    return assigned.withColumn("turn", slot).selectExpr(
        "row.*",
        "first_sequence + turn DIV times AS sequence_id",
        "first_offset + turn % times * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: concatenated ``ids`` and ordered chunk metadata (``pieces``)."""
    metadata = F.struct("*").dropFields("sequence_id", "ids").alias("piece")
    chunks = F.sort_array(F.collect_list(F.struct("offset", metadata, "ids")))
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    sequences = packed.groupBy("sequence_id").agg(chunks.alias("parts"))
    return sequences.select(
        "sequence_id", ids.alias("ids"), F.col("parts.piece").alias("pieces")
    )


def _rank_within_length(df: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Add a 0-based ``rank`` within each length, bucketing frequent lengths to avoid skew.

    There is at most one bucket per length plus a few per task, which bounds the broadcast size.
    """
    bucket_size = sum(histogram.values()) / (
        _BUCKETS_PER_TASK * shuffle_partitions(df.sparkSession)
    )
    n_buckets = [
        math.ceil(histogram.get(length, 0) / max(bucket_size, 1))
        for length in range(max(histogram, default=0) + 1)
    ]
    keys = ["length", "cell"]
    salted = df.withColumn(
        "cell", F.pmod("draw", F.get(literal(n_buckets, "array<int>"), "length"))
    )
    cumsum = F.sum("count").over(Window.partitionBy("length").orderBy("cell"))
    offsets = (
        salted.groupBy(keys)
        .count()
        .select(*keys, (cumsum - F.col("count")).alias("before"))
    )
    row_num = F.row_number().over(Window.partitionBy(keys).orderBy("draw"))
    return salted.join(F.broadcast(offsets), keys).withColumn(
        "rank", F.col("before") + row_num - 1
    )


def _build_slot_ranges(spark: SparkSession, plan: Plan) -> DataFrame:
    """Build a table with one slot range per length entry of each configuration in the plan."""
    names = [
        "slot_length",
        "first_rank",
        "slots",
        "times",
        "first_sequence",
        "first_offset",
    ]
    ranges, next_rank, sequence_id = [], Counter(), 0
    for config, count in plan.items():
        offset = 0
        for length, repeats in config:
            ranges.append(
                (
                    length,
                    next_rank[length],
                    count * repeats,
                    repeats,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length] += count * repeats
            offset += length * repeats
        sequence_id += count
    columns = np.array(ranges, np.int64).reshape(-1, len(names)).T
    return spark.createDataFrame(pa.table(list(columns), names=names))
