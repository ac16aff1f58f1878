"""Group rare spelling variants under their canonical spelling.

Two words at edit distance 1 match everywhere outside the half in which they first differ. The
vocabulary is therefore split into blocks of words that match outside one span, and the span of an
oversized block is halved again. Each block is sorted and scanned independently; see ``edit_scan``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.llm.arrays import flatten_binary_array, find_run_offsets
from fieldtally.llm.batches import Batches, Columns, map_batches, rebatch_by_group
from fieldtally.llm.characters import to_code_points
from fieldtally.llm.corpus import valid_utf8_text
from fieldtally.llm.edit_scan import SortedWordLists
from fieldtally.operators.joins import lookup_join
from fieldtally.operators.relational import union_tables
from fieldtally.workspace import materialize, materialize_with_metrics

LETTERS = "A-Za-zÀ-ÿ"
MIN_LENGTH = 7
MIN_COUNT = 2
DOMINANCE_RATIO = 10
BLOCK_LETTERS = 8192

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SCAN_CHUNK_SIZE = 1 << 19

# Words in a block have length ``size`` or ``size + 1`` and differ only between ``head`` and ``tail``.
_BLOCK_KEY_SQL = "concat(size, ' ', head, ' ', left(word, head), right(word, tail))"
_SPAN_SQL = "substr(word, head + 1, length(word) - head - tail)"


def extract_words(
    docs: DataFrame, min_length: int = MIN_LENGTH, letters: str = LETTERS
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` ``letters``.

    Only A-Z is lowercased. Null or empty texts yield no words, and duplicate rows each yield their
    own. Other columns are ignored. Long texts are never truncated.
    """
    matches = F.regexp_extract_all(
        valid_utf8_text(), F.lit(f"[{letters}]{{{min_length},}}+"), 0
    )
    lowercased = F.translate("run", _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    word = F.when(F.lower("run") == F.col("run"), F.col("run")).otherwise(lowercased)
    return docs.select("doc_id", F.explode(matches).alias("run")).select(
        "doc_id", word.alias("word")
    )


def group_spellings(
    words: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    dominance: float = DOMINANCE_RATIO,
    block_letters: int = BLOCK_LETTERS,
) -> DataFrame:
    """Map each word that meets ``min_length`` and ``min_count`` to its canonical spelling.

    Returns ``word``, ``form``, ``root``, its count ``n``, ``n_near`` and ``form_n``. Neighbours are
    words at Levenshtein distance 1. ``form`` is the most frequent neighbour, provided it occurs at
    least ``dominance`` times as often; ties go to the first in sort order. ``root`` is the end of
    the chain of forms. Length, distance and order are based on code points. ``block_letters``
    affects performance only.

    Each row of ``words`` counts as one occurrence. Nulls and other columns are ignored, and empty
    input gives empty output. Long words are never truncated.
    """
    if min_length < 1 or dominance <= 1:
        raise ValueError("min_length must be at least 1, and dominance more than 1")
    counts = words.groupBy(F.make_valid_utf8("word").alias("word")).agg(
        F.count("*").alias("n")
    )
    vocabulary = materialize(
        counts.filter(f"length(word) >= {min_length} AND n >= {min_count}")
    )

    blocks = _assign_blocks(vocabulary, block_letters).selectExpr(
        f"{_BLOCK_KEY_SQL} AS block",
        f"{_SPAN_SQL} AS text",
        "length(word) = size AS asks",
        "tail",
        "word",
        "n",
    )
    sorted_blocks = blocks.repartition("block").sortWithinPartitions("block", "text")
    block_matches = map_batches(
        sorted_blocks,
        _scan_blocks,
        "word string, n_near long, best string, best_n long",
    )
    best_match = F.expr(
        "min(struct(-best_n AS rarity, best AS word)) FILTER (WHERE n_near > 0)"
    )
    matches = union_tables(vocabulary, block_matches).groupBy("word")
    matches = matches.agg(
        F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best_match.alias("best")
    )
    is_dominant = -F.col("best.rarity") >= dominance * F.col("n")
    word_forms = matches.select(
        "word",
        "n",
        F.zeroifnull("n_near").alias("n_near"),
        F.when(is_dominant, F.col("best.word")).alias("form"),
        F.when(is_dominant, -F.col("best.rarity")).alias("form_n"),
    )
    return _with_roots(materialize(word_forms)).select(
        "word", "form", "root", "n", "n_near", "form_n"
    )


def _assign_blocks(vocabulary: DataFrame, block_letters: int) -> DataFrame:
    """Assign each word to blocks for its length and its length minus one.

    Each neighbour pair belongs to exactly one block. A one-letter span cannot be halved, but its
    block size is bounded by the alphabet size.
    """
    sizes_sql = "explode(sequence(greatest(length(word) - 1, 1), length(word))) AS size"
    rows = vocabulary.selectExpr("word", "n", sizes_sql, "0 AS head", "0 AS tail")
    half_width_sql = "int((size - head - tail) DIV 2)"
    halves_sql = f"""filter(
        array(struct(head, size - head - {half_width_sql} AS tail), struct(head + {half_width_sql} AS head, tail)),
        span -> span.head + span.tail < size)"""
    assigned_dfs = []
    while True:
        rows = rows.selectExpr("word", "n", "size", f"inline({halves_sql})")
        rows = rows.withColumn("key", F.xxhash64(F.expr(_BLOCK_KEY_SQL)))
        block_sizes = rows.filter("size - head - tail > 1").groupBy("key")
        block_sizes = block_sizes.agg(
            *map(F.expr, ("sum(length(word) - head - tail) load", "count(*) words"))
        )
        oversized, metrics = materialize_with_metrics(
            block_sizes.filter(f"load > {block_letters} AND words > 1").select("key"),
            blocks=F.count("*"),
        )
        if not metrics["blocks"]:
            return union_tables(*assigned_dfs, rows)
        assigned_dfs.append(lookup_join(rows, oversized, ["key"], "left_anti"))
        rows = materialize(lookup_join(rows, oversized, ["key"], "left_semi"))


def _scan_blocks(batches: Batches) -> Iterator[Columns]:
    """Yield the neighbour count and most frequent neighbour of each matched word in a block."""
    for batch in rebatch_by_group(batches, "block", _SCAN_CHUNK_SIZE):
        left, right = _find_near_pairs(batch)
        word_indices = np.append(left, right)
        neighbour_indices = np.append(right, left)
        frequency_order = pc.sort_indices(
            batch, [("n", "descending"), ("word", "ascending")]
        ).to_numpy()
        best_rank = np.full(len(batch), len(batch))
        np.minimum.at(
            best_rank, word_indices, frequency_order.argsort()[neighbour_indices]
        )
        counts = np.bincount(word_indices, minlength=len(batch))
        matched_rows = np.flatnonzero(counts)
        best_matches = batch.take(frequency_order[best_rank[matched_rows]])
        yield batch["word"].take(matched_rows), counts[matched_rows], best_matches[
            "word"
        ], best_matches["n"]


def _find_near_pairs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique row pairs at edit distance 1 that first differ within their block's span."""
    code_points = to_code_points(
        flatten_binary_array(batch["text"])[0].tobytes().decode()
    )
    lengths = pc.utf8_length(batch["text"]).to_numpy().astype(np.intp)
    block_offsets = find_run_offsets(
        batch["block"].dictionary_encode().indices.to_numpy()
    )
    word_lists = SortedWordLists(code_points, lengths, block_offsets)
    has_candidates = (np.diff(block_offsets) > 1).repeat(np.diff(block_offsets))
    queries, matches = word_lists.near_pairs(
        np.flatnonzero(np.asarray(batch["asks"]) & has_candidates)
    )
    # An insertion after the span belongs to the next block, unless the word ends there.
    at_word_end = batch["tail"].to_numpy()[queries] == 0
    in_span = at_word_end | (
        word_lists.common_prefix(queries, matches) < lengths[queries]
    )
    keep_mask = in_span & ((queries < matches) | (lengths[queries] < lengths[matches]))
    return queries[keep_mask], matches[keep_mask]


def _with_roots(word_forms: DataFrame) -> DataFrame:
    """Add ``root`` by pointer jumping. Counts increase along a chain of forms, so it cannot cycle."""
    edges = word_forms.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        next_hops = lookup_join(edges, edges.toDF("root", "further"), ["root"])
        next_hops, metrics = materialize_with_metrics(
            next_hops, moved=F.count("further")
        )
        edges = next_hops.selectExpr("word", "coalesce(further, root) AS root")
        if not metrics["moved"]:
            return word_forms.join(edges, "word", "left").withColumn(
                "root", F.coalesce("root", "word")
            )
