"""Exact substring deduplication with suffix arrays.

A corpus-wide suffix array would not fit on one machine. Spans that may share a window are instead
partitioned into small buckets (the ``lane`` column; see ``anchors``), each with its own suffix
array (see ``suffix_array``). Equal windows sort together, and all but the earliest are duplicates.

Heavily duplicated text would skew its bucket, so it is salted across several. The first occurrences
from each are repartitioned with longer anchors until the global first occurrence is found.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldtally.llm.anchors import find_candidate_spans
from fieldtally.llm.arrays import (
    build_binary_array,
    lengths_to_offsets,
    flatten_binary_array,
    concat_ranges,
    find_run_offsets,
)
from fieldtally.llm.batches import (
    Batches,
    Columns,
    replace_text_field,
    map_batches,
    slice_text_batches,
    rebatch_by_group,
)
from fieldtally.llm.corpus import row_key, text_or_empty
from fieldtally.llm.suffix_array import suffix_array
from fieldtally.operators.bitmaps import flag_candidate_matches
from fieldtally.operators.joins import lookup_join
from fieldtally.operators.relational import union_tables
from fieldtally.workspace import materialize, materialize_with_metrics

MIN_BYTES = 100
BUCKET_BYTES = 32 << 10

# Texts are split into overlapping passages to bound row size regardless of document length.
_PASSAGE_WINDOWS = 1 << 14

# Sorting takes about 100 bytes of memory per byte of text.
_SORT_CHUNK_SIZE = 1 << 20
_COMPARE_CHUNK_SIZE = 1 << 19

_SPANS_SCHEMA = "array<struct<start: long, end: long>>"


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = MIN_BYTES, lane_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove every byte covered by a window of ``min_bytes`` that has an earlier occurrence.

    Returns ``doc_id``, ``n_bytes``, the maximal ``removed`` spans (``start`` and exclusive ``end``,
    in UTF-8 bytes) and the ``kept`` bytes; a span may split a multi-byte character. Occurrences are
    ordered by document id, then by offset. Windows may overlap, never cross documents, and are
    matched against the original input. The bucket size ``lane_bytes`` affects performance only.

    Nothing is removed from null, empty or short texts. Null ids sort last, and texts with the same
    id are ordered by hash. Duplicate rows are treated as one document and each get the same result.
    Other columns are ignored, and empty input gives empty output. Long texts are always scanned in
    full.
    """
    if min_bytes < 1 or lane_bytes < 1:
        raise ValueError("min_bytes and lane_bytes must be at least 1")
    rows = docs.select(
        row_key().alias("row_key"), text_or_empty().cast("binary").alias("text")
    )
    duplicates = _find_duplicate_spans(rows, min_bytes, lane_bytes).groupBy("row_key")
    spans = F.sort_array(F.collect_list(F.struct("start", "end")))
    doc_spans, metrics = materialize_with_metrics(
        duplicates.agg(spans.alias("spans")), keys=F.count("*")
    )

    flagged = flag_candidate_matches(rows, doc_spans, "row_key", metrics["keys"])
    unchanged = flagged.filter("NOT suspect").selectExpr(
        "row_key.doc_id",
        "bigint(octet_length(text)) AS n_bytes",
        f"CAST(array() AS {_SPANS_SCHEMA}) AS removed",
        "text AS kept",
    )
    candidates = flagged.filter("suspect").join(doc_spans, "row_key", "left")
    deduplicated = map_batches(
        candidates.select("row_key.doc_id", "text", "spans"),
        _remove_spans_from_batches,
        unchanged.schema,
    )
    return unchanged.union(deduplicated)


def trim_repeated_passages(
    docs: DataFrame, min_bytes: int = MIN_BYTES, lane_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return ``docs`` with the spans found by ``remove_repeated_passages`` removed from ``text``.

    A character is removed only if all its bytes are, so valid UTF-8 stays valid. Fully duplicated
    texts become empty, and nulls stay null. Other columns pass through unchanged, whatever their
    names. Ties, duplicate rows and long texts are handled as in ``remove_repeated_passages``.
    """
    if min_bytes < 1 or lane_bytes < 1:
        raise ValueError("min_bytes and lane_bytes must be at least 1")
    rows = docs.select(
        F.struct("*").alias("row"),
        row_key().alias("row_key"),
        text_or_empty().cast("binary").alias("text"),
    )
    doc_spans, metrics = materialize_with_metrics(
        _merge_overlapping_spans(
            _find_duplicate_spans(rows.drop("row"), min_bytes, lane_bytes)
        ),
        keys=F.count("*"),
    )
    flagged = flag_candidate_matches(rows, doc_spans, "row_key", metrics["keys"])
    candidates = (
        flagged.filter("suspect")
        .select("row", "row_key")
        .join(doc_spans, "row_key", "left")
    )
    text = F.col("row.text")
    trimmed = F.coalesce(_text_outside_spans(text.cast("binary"), F.col("spans")), text)
    deduplicated = candidates.select(
        F.col("row").withField("text", trimmed).alias("row")
    )
    return (
        flagged.filter("NOT suspect")
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def flag_duplicate_windows(
    text: np.ndarray, bucket_offsets: np.ndarray, ranks: np.ndarray, width: int
) -> np.ndarray:
    """Flag each byte offset whose window duplicates an earlier window in the same bucket.

    ``ranks`` is lower for earlier windows, and negative where no window starts.
    """
    order = suffix_array(text, bucket_offsets)
    starts = order[ranks.take(order) >= 0]
    windows = np.ndarray(len(text) - width + 1, f"S{width}", text, strides=1)
    bucket_ids = np.arange(len(bucket_offsets) - 1, dtype=np.int32).repeat(
        np.diff(bucket_offsets)
    )
    is_new_group = np.diff(bucket_ids.take(starts), prepend=-1) > 0
    step = -(-_COMPARE_CHUNK_SIZE // width)
    for pos in range(0, len(starts), step):
        chunk = windows[starts[pos : pos + step + 1]]
        is_new_group[pos + 1 : pos + step + 1] |= chunk[1:] != chunk[:-1]

    window_ranks = ranks.take(starts)
    group_starts = np.flatnonzero(is_new_group)
    is_duplicate = np.zeros(len(text), bool)
    is_duplicate[starts] = window_ranks > np.minimum.reduceat(
        window_ranks, group_starts
    ).take(is_new_group.cumsum() - 1)
    return is_duplicate


def _find_duplicate_spans(rows: DataFrame, width: int, lane_bytes: int) -> DataFrame:
    """Return ``row_key``, ``start`` and ``end`` of possibly overlapping spans covering all duplicates."""
    last_start = F.octet_length("text").cast("long") - width
    offsets = F.when(
        last_start >= 0, F.sequence(F.lit(0), last_start, F.lit(_PASSAGE_WINDOWS))
    )
    passages = rows.withColumn("offset", F.explode(offsets)).withColumn(
        "text", F.substring("text", F.col("offset") + 1, _PASSAGE_WINDOWS + width - 1)
    )
    duplicate_dfs = []
    for iteration in count():
        # Longer anchors mean less distinct text per bucket, so buckets can grow at the same cost.
        choices = max(width * 2 // 3 >> 2 * iteration, 1)
        bucketed = _deal(passages, width, choices, lane_bytes * (1 + 8 * iteration))
        schema = replace_text_field(rows, "start long, end long, undecided binary")
        runs, metrics = materialize_with_metrics(
            map_batches(bucketed, partial(_find_duplicate_runs, width=width), schema),
            open=F.count("undecided"),
        )
        duplicate_dfs.append(runs.filter("undecided IS NULL").drop("undecided"))
        if not metrics["open"]:
            return union_tables(*duplicate_dfs)
        passages = runs.filter("undecided IS NOT NULL").selectExpr(
            "row_key", "start AS offset", "undecided AS text"
        )


def _deal(passages: DataFrame, width: int, choices: int, lane_bytes: int) -> DataFrame:
    """Partition candidate duplicate spans into buckets, each sorted in document order."""
    keyed_passages = passages.withColumn("passage", F.xxhash64("row_key", "offset"))
    spans, metrics = materialize_with_metrics(
        find_candidate_spans(keyed_passages, width, choices).selectExpr(
            "owner", "passage", "start", f"stop - start + {width - 1} AS length"
        ),
        stretches=F.count("*"),
    )
    key_sizes = spans.groupBy("owner").agg(F.sum("length").alias("load"))
    hot_keys = materialize(key_sizes.filter(F.col("load") > lane_bytes // 4))
    sized_spans = lookup_join(spans, hot_keys, ["owner"]).fillna(1, ["load"])

    candidates = flag_candidate_matches(
        keyed_passages, spans, "passage", metrics["stretches"]
    ).filter("suspect")
    distinct = candidates.groupBy("passage").agg(
        F.inline(F.collect_set(F.struct(*passages.columns)))
    )
    num_salts = F.ceil(F.col("load") / lane_bytes)
    bucketed = distinct.join(sized_spans, "passage").select(
        F.xxhash64("owner", F.pmod(F.xxhash64("passage", "start"), num_salts)).alias(
            "lane"
        ),
        (num_salts > 1).alias("is_split"),
        F.xxhash64("row_key").alias("document"),
        (F.col("offset") + F.col("start")).alias("offset"),
        F.substring("text", F.col("start") + 1, F.col("length")).alias("text"),
        "row_key",
        "load",
    )
    # A batch's suffix sort takes as long as its largest bucket, so keep similar sizes together.
    return bucketed.repartition("lane").sortWithinPartitions(
        "load", "lane", F.isnull("row_key.doc_id"), "row_key"
    )


def _find_duplicate_runs(batches: Batches, width: int) -> Iterator[Columns]:
    """Yield runs of duplicate windows, plus salted buckets' first occurrences with their text."""
    for batch in rebatch_by_group(batches, "lane", _SORT_CHUNK_SIZE):
        text, row_offsets = flatten_binary_array(batch["text"])
        offset_deltas = batch["offset"].to_numpy() - row_offsets[:-1]
        window_counts = np.maximum(np.diff(row_offsets) - width + 1, 0)
        starts = concat_ranges(row_offsets[:-1], window_counts)
        rows = np.arange(len(batch)).repeat(window_counts)
        if not len(starts):
            continue
        doc_offsets = find_run_offsets(batch["document"].to_numpy())
        doc_ranks = doc_offsets[:-1].repeat(np.diff(doc_offsets))
        ranks = np.full(len(text), -1)
        ranks[starts] = ((doc_ranks << 32) + offset_deltas)[rows] + starts
        bucket_offsets = row_offsets[find_run_offsets(batch["lane"].to_numpy())]
        is_duplicate = flag_duplicate_windows(text, bucket_offsets, ranks, width)[
            starts
        ]

        run_offsets = find_run_offsets(rows, is_duplicate)
        run_starts = run_offsets[:-1]
        lengths = np.diff(run_offsets) + width - 1
        emit_mask = (
            is_duplicate[run_starts] | np.asarray(batch["is_split"])[rows[run_starts]]
        )
        run_starts = run_starts[emit_mask]
        lengths = lengths[emit_mask]
        pending_lengths = lengths * ~is_duplicate[run_starts]
        pending_text = build_binary_array(
            text[concat_ranges(starts[run_starts], pending_lengths)],
            lengths_to_offsets(pending_lengths),
        )
        pending_text = pending_text.take(
            pa.array(np.arange(len(run_starts)), mask=is_duplicate[run_starts])
        )
        span_starts = offset_deltas[rows[run_starts]] + starts[run_starts]
        yield batch["row_key"].take(
            rows[run_starts]
        ), span_starts, span_starts + lengths, pending_text


def _remove_spans_from_batches(batches: Batches) -> Iterator[Columns]:
    for batch in slice_text_batches(batches):
        texts = batch["text"].to_pylist()
        spans = batch["spans"].to_pylist()
        removed_spans, trimmed_texts = zip(*map(_remove_spans, texts, spans))
        yield batch["doc_id"], list(map(len, texts)), list(removed_spans), list(
            trimmed_texts
        )


def _remove_spans(text: bytes, spans: list[dict] | None) -> tuple[list[dict], bytes]:
    """Merge adjacent or overlapping sorted spans, and return them with the remaining bytes."""
    merged, segments, pos = [], [], 0
    for span in spans or ():
        if not merged or span["start"] > pos:
            segments.append(text[pos : span["start"]])
            merged.append(span)
        merged[-1]["end"] = pos = max(pos, span["end"])
    return merged, b"".join([*segments, text[pos:]])


def _merge_overlapping_spans(duplicates: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans into a sorted ``spans`` array per ``row_key``."""
    window_spec = Window.partitionBy("row_key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = duplicates.withColumn("opens", F.col("start") > prev_max_end)
    runs = flagged.withColumn("run", F.count_if("opens").over(window_spec)).groupBy(
        "row_key", "run"
    )
    span = F.struct(F.min("start").alias("start"), F.max("end").alias("end"))
    merged = runs.agg(span.alias("span")).groupBy("row_key")
    return merged.agg(F.sort_array(F.collect_list("span")).alias("spans"))


def _text_outside_spans(content: Column, spans: Column) -> Column:
    """Decode UTF-8 ``content``, dropping the characters fully covered by ``spans``."""

    def strip_spans(content: Column) -> Column:
        def find_char_boundary(pos: Column, direction: int) -> Column:
            positions = [pos + direction * step for step in range(4)]
            continuation_flags = (
                F.substring(content, p + 1, 1).between(b"\x80", b"\xbf")
                for p in positions
            )
            return F.coalesce(
                *(F.when(~flag, p) for flag, p in zip(continuation_flags, positions)),
                pos,
            )

        def align_span(span: Column) -> Column:
            start = find_char_boundary(span["start"], 1)
            end = find_char_boundary(span["end"], -1)
            return F.struct(start.alias("start"), end.alias("end"))

        def decode_slice(start: Column, end: Column) -> Column:
            return F.substring(content, start + 1, end - start).cast("string")

        aligned_spans = F.filter(
            F.transform(spans, align_span), lambda span: span["start"] < span["end"]
        )
        starts = F.array_prepend(aligned_spans["end"], F.lit(0).cast("long"))
        ends = F.array_append(aligned_spans["start"], F.length(content).cast("long"))
        return F.array_join(F.zip_with(starts, ends, decode_slice), "")

    # Bind the bytes to a lambda variable so they are evaluated once rather than per slice.
    return F.aggregate(F.array(), content, lambda acc, _: acc, strip_spans)
