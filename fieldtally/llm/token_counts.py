"""Count tokens without materializing token ids.

A document's token count is the sum of frequency times subword count over its distinct pre-tokens.
Each distinct pre-token in the corpus is tokenized once. Common pre-tokens, which would be hot keys
in the join, are broadcast; only the rare ones are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.llm.batches import (
    Batches,
    Columns,
    map_batches,
    map_text_column,
    slice_text_batches,
)
from fieldtally.llm.corpus import valid_utf8_text, text_or_empty
from fieldtally.llm.tokenizer import (
    TokenizerSpec,
    broadcast_tokenizer,
    get_worker_encoder,
)
from fieldtally.llm.word_table import WordTable
from fieldtally.workspace import materialize

BROADCAST_BYTES = 32 << 20

# A pre-token is a broadcast candidate if it occurs at least twice within this many text slices.
_SLICES_PER_COUNT = 6

# Overhead per broadcast word: an Arrow offset and a subword count.
_BYTES_PER_ENTRY = 8


def count_tokens(
    docs: DataFrame, tokenizer_file: str, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens``, counted without adding special tokens.

    Null or empty texts have zero tokens, and duplicate rows are counted separately.
    ``broadcast_bytes`` caps the size of the lookup table of common pre-tokens and affects
    performance only. Other columns are ignored, and empty input gives empty output. Long texts are
    never truncated.
    """
    spark = docs.sparkSession
    tokenizer = broadcast_tokenizer(spark, tokenizer_file)
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    texts = docs.select(
        "doc_id", n_bytes.alias("n_bytes"), valid_utf8_text().alias("text")
    )
    common_words = _with_subword_counts(
        _most_frequent_words(texts, tokenizer, broadcast_bytes), tokenizer
    )
    words, subword_counts = (
        column.combine_chunks() for column in common_words.toArrow().columns
    )
    common_words = spark.sparkContext.broadcast(
        WordTable(words, subword_counts.to_numpy())
    )

    frequencies = map_text_column(
        texts,
        lambda batch: _word_frequencies(batch, tokenizer.value, common_words.value),
        "common_tokens long, rare array<struct<word: string, times: int>>",
    )
    # Materialize the generated row ids so they stay stable across task retries.
    frequencies = materialize(
        frequencies.withColumn("row", F.monotonically_increasing_id())
    )
    rare_words = frequencies.select("row", F.inline("rare"))
    rare_tokens = (
        rare_words.join(
            _with_subword_counts(rare_words.select("word").distinct(), tokenizer),
            "word",
        )
        .groupBy("row")
        .agg(F.sum(F.col("times").cast("long") * F.col("pieces")).alias("rare_tokens"))
    )
    n_tokens = F.col("common_tokens") + F.zeroifnull("rare_tokens")
    return frequencies.join(rare_tokens, "row", "left").select(
        "doc_id", "n_bytes", n_tokens.alias("n_tokens")
    )


def _most_frequent_words(
    texts: DataFrame, tokenizer: Broadcast, max_bytes: int
) -> DataFrame:
    """Return the top pre-tokens that fit in ``max_bytes``, ranked by repeats within text chunks."""

    def count_words(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
        _, word_ids, words = tokenizer.value.pre_tokens(batch["text"])
        return words, np.bincount(word_ids)

    def find_repeated_words(batches: Batches) -> Iterator[Columns]:
        for slice_counts in batched(
            map(count_words, slice_text_batches(batches)), _SLICES_PER_COUNT
        ):
            words, counts = zip(*slice_counts)
            encoded = pa.concat_arrays(words).dictionary_encode()
            counts = np.bincount(encoded.indices, np.concatenate(counts)).astype(
                np.int64
            )
            yield encoded.dictionary.filter(counts > 1), counts[counts > 1]

    partial_counts = map_batches(
        texts.select("text"), find_repeated_words, "word string, times long"
    )
    band = F.floor(4 * F.log2(F.sum("times")))
    words = materialize(partial_counts.groupBy("word").agg(band.alias("band")))
    band_sizes = words.groupBy("band").agg(
        F.sum(F.octet_length("word") + _BYTES_PER_ENTRY)
    )
    bands = sorted(band_sizes.collect(), reverse=True)
    cumulative_bytes = accumulate(size for _, size in bands)
    selected_bands = [
        band for (band, _), total in zip(bands, cumulative_bytes) if total <= max_bytes
    ]
    return words.filter(F.col("band").isin(selected_bands)).select("word")


def _with_subword_counts(words: DataFrame, tokenizer: Broadcast) -> DataFrame:
    def count_subwords(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            yield batch["word"], get_worker_encoder(tokenizer).count(batch["word"])

    return map_batches(words, count_subwords, "word string, pieces int")


def _word_frequencies(
    texts: pa.Array, tokenizer: TokenizerSpec, common_words: WordTable
) -> Columns:
    """Return each text's token count for common pre-tokens and the frequencies of its rare ones."""
    text_offsets, word_ids, words = tokenizer.pre_tokens(texts)
    subword_counts = common_words.get(words, default=-1)

    base_keys = np.arange(len(texts) + 1) * len(words)
    keys = np.repeat(base_keys[:-1], np.diff(text_offsets)) + word_ids
    keys, counts = np.unique(keys, return_counts=True)
    row_ids, word_ids = np.divmod(keys, len(words))
    is_rare = subword_counts[word_ids] < 0
    common_tokens = np.bincount(
        row_ids, counts * subword_counts[word_ids] * ~is_rare, len(texts)
    )
    entries = pc.make_struct(
        words.take(word_ids[is_rare]), counts[is_rare], field_names=["word", "times"]
    )
    rare_offsets = np.searchsorted(keys[is_rare], base_keys).astype(np.int32)
    return common_tokens.astype(np.int64), pa.ListArray.from_arrays(
        rare_offsets, entries
    )
