"""Build packed sequences in the format used for model training."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.llm.arrays import flatten_binary_array
from fieldtally.llm.batches import Batches, Columns, map_batches
from fieldtally.llm.packing import (
    CAPACITY,
    assemble_sequences,
    chunk_documents,
    pack_chunks,
)


def chunk_with_checksums(
    docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY
) -> DataFrame:
    """Run ``chunk_documents`` and add ``ids_crc32``, a checksum of each chunk's token ids."""
    return chunk_documents(docs, tokenizer_file, capacity).withColumn(
        "ids_crc32", F.crc32("ids")
    )


def build_training_sequences(
    docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY
) -> DataFrame:
    """Return one row per sequence with ``sequence_id``, ordered ``pieces`` and ``input_ids``.

    Token ids are not padded. Each chunk's ``offset`` and ``length`` define its attention
    boundaries, and its ``doc_id`` and ``start`` identify its source. See ``chunk_documents`` for
    edge-case handling.
    """
    packed = pack_chunks(chunk_with_checksums(docs, tokenizer_file, capacity), capacity)
    sequences = assemble_sequences(packed)

    def unpack_token_ids(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            data, offsets = flatten_binary_array(batch["ids"])
            ids = pa.ListArray.from_arrays(
                (offsets // 4).astype(np.int32), data.view("<i4")
            )
            yield batch["sequence_id"], batch["pieces"], ids

    template = sequences.selectExpr(
        "sequence_id", "pieces", "CAST(NULL AS array<int>) AS input_ids"
    )
    return map_batches(sequences, unpack_token_ids, template.schema)


def extract_layout(sequences: DataFrame) -> DataFrame:
    """Explode ``build_training_sequences`` output to one row per chunk, reading no token ids."""
    chunks = sequences.select("sequence_id", F.inline("pieces"))
    return chunks.select(
        *chunks.drop("sequence_id", "offset").columns, "sequence_id", "offset"
    )
