"""Assign corpus windows to owners so that identical windows are always compared together.

A window's anchor (its minimizer) is the minimum hash of its fixed-length substrings. Identical
windows share an anchor, and adjacent windows usually do, so only one row per run of windows is
shuffled. A window whose anchor occurs once is unique. Every other window is routed to its anchor's
owner: a region of one of the passages containing the anchor. The owner is constant across a
duplicated span, so the span is shuffled as a unit.

Hash collisions can add false candidates but never cause missed matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.llm.arrays import flatten_binary_array, find_run_offsets
from fieldtally.llm.batches import Batches, Columns, map_batches, slice_text_batches

_REGION_WINDOWS = 1024
_WINDOWS_PER_CHUNK = 1 << 14
_BATCHES_PER_CHUNK = 64
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_RUN_SCHEMA = "passage long, start int, stop int"


def find_candidate_spans(passages: DataFrame, width: int, num_hashes: int) -> DataFrame:
    """Find spans of candidate duplicate windows, as ``owner``, ``passage``, ``start`` and ``stop``.

    ``passages`` has a numeric ``passage`` id and a binary ``text`` of at least ``width`` bytes.
    Each anchor is the minimum of ``num_hashes`` hashes; a larger value gives fewer, shorter
    anchors.
    """

    def generate_runs(batches: Batches) -> Iterator[Columns]:
        for batch in slice_text_batches(batches):
            anchors, rows, starts, stops = find_anchor_runs(
                batch["text"], width, num_hashes
            )
            yield anchors, batch["passage"].take(rows), starts, stops

    runs = map_batches(
        passages.select("passage", "text"), generate_runs, f"anchor long, {_RUN_SCHEMA}"
    )
    # Unlike hash partitioning, range partitioning spreads a skewed anchor across many tasks.
    salted = runs.withColumn("task", F.spark_partition_id()).repartitionByRange(
        "anchor", "task"
    )
    by_anchor = salted.drop("task").sortWithinPartitions("anchor")
    candidates = map_batches(by_anchor, _assign_owners, f"owner long, {_RUN_SCHEMA}")
    by_position = candidates.repartition("passage").sortWithinPartitions(
        "passage", "start"
    )
    return map_batches(by_position, _merge_adjacent_runs, f"owner long, {_RUN_SCHEMA}")


def find_anchor_runs(
    texts: pa.Array, width: int, num_hashes: int
) -> tuple[np.ndarray, ...]:
    """Return the anchor, row index, start and stop of each run of windows sharing an anchor.

    A run that extends past an occurrence of its anchor may contain duplicate windows, so it is
    split in two.
    """
    data, offsets = flatten_binary_array(texts)
    anchors, is_prefix = _compute_anchors(data, width, num_hashes)
    last_stops = offsets[1:] - width + 1
    splits = np.sort(
        np.concatenate([find_run_offsets(anchors), offsets[:-1], last_stops])
    )
    recurrences = np.flatnonzero(is_prefix[:-1] & (anchors[:-1] == anchors[1:]))
    first_of_run = find_run_offsets(splits.searchsorted(recurrences, "right"))[:-1]
    splits = np.sort(np.concatenate([splits, recurrences[first_of_run] + 1]))

    starts, stops = splits[:-1], splits[1:]
    rows = offsets[:-1].searchsorted(starts, "right") - 1
    is_valid = (starts < stops) & (starts < last_stops[rows])
    starts = starts[is_valid]
    stops = stops[is_valid]
    rows = rows[is_valid]
    return (
        anchors[starts].view(np.int64),
        rows,
        starts - offsets[rows],
        stops - offsets[rows],
    )


def _compute_anchors(
    data: np.ndarray, width: int, num_hashes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor and whether the window starts with it."""
    anchors = np.empty(len(data) - width + 1, np.uint64)
    is_prefix = np.empty(len(anchors), bool)
    for start in range(0, len(anchors), _WINDOWS_PER_CHUNK):
        end = start + _WINDOWS_PER_CHUNK
        minima = hashes = _hashes(data[start : end + width - 1], width - num_hashes + 1)
        for step in _doubling_steps(1, num_hashes):
            minima = np.minimum(minima[:-step], minima[step:])
        anchors[start:end], is_prefix[start:end] = (
            minima,
            minima == hashes[: len(minima)],
        )
    return anchors, is_prefix


def _hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every ``length``-byte substring by combining the hashes of two shorter substrings."""
    size = next(size for size in (8, 4, 2, 1) if size <= length)
    hashes = np.ndarray(len(data) - size + 1, f"<u{size}", data, strides=1).astype(
        np.uint64
    )
    for step in _doubling_steps(size, length):
        hashes = _mix_hash(hashes[:-step]) + hashes[step:]
    return _mix_hash(hashes)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    values ^= values >> 29
    return values


def _doubling_steps(span: int, target: int) -> Iterator[int]:
    """Yield the increments that grow ``span`` to ``target``, at most doubling it each time."""
    while span < target:
        yield (step := min(span, target - span))
        span += step


def _assign_owners(batches: Batches) -> Iterator[Columns]:
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        anchors, passages, starts, stops = map(
            np.asarray, pa.concat_batches(chunk).columns
        )
        offsets = find_run_offsets(anchors)
        sizes = np.diff(offsets)
        owners = np.minimum.reduceat(passages + starts // _REGION_WINDOWS, offsets[:-1])
        is_candidate = sizes > 1
        # The first and last anchors may continue in other chunks, where they are also first or
        # last. Use the anchor itself as the owner so that all chunks assign the same one.
        owners[[0, -1]], is_candidate[[0, -1]] = anchors[[0, -1]], True
        rows = np.flatnonzero(is_candidate.repeat(sizes))
        rows = rows[np.lexsort((starts[rows], passages[rows]))]
        rows = rows[
            find_run_offsets(anchors[rows], passages[rows], starts[rows], stops[rows])[
                :-1
            ]
        ]
        yield owners.repeat(sizes)[rows], passages[rows], starts[rows], stops[rows]


def _merge_adjacent_runs(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        owners, passages, starts, stops = map(np.asarray, batch.columns)
        gap_counts = np.cumsum(starts > np.roll(stops, 1))
        first = find_run_offsets(owners, passages, gap_counts)[:-1]
        yield owners[first], passages[first], starts[first], np.maximum.reduceat(
            stops, first
        )
