"""Block-compressed posting lists and top-k retrieval with Block-Max MaxScore.

A block holds up to ``BLOCK_SIZE`` varint-encoded (row delta, term frequency) pairs. Its last row
and maximum impact are stored uncompressed, so a search can skip the block without decompressing
it.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa

from fieldtally.llm.arrays import (
    build_binary_array,
    lengths_to_offsets,
    flatten_binary_array,
    concat_ranges,
    find_run_offsets,
)

BLOCK_SIZE = 64
BLOCKS_SCHEMA = "array<struct<last_row: int, highest: int, content: binary>>"

# Rows are searched in growing spans, each pruned with the score threshold from the earlier spans.
_FIRST_SPAN, _SPAN_GROWTH = 512, 6


def compute_impact(term_freqs: np.ndarray, damping: np.ndarray) -> np.ndarray:
    """Return BM25's saturated term frequency in millionths. ``damping`` is in thousandths."""
    return 1_000_000_000 * term_freqs // (1000 * term_freqs + damping)


def compress_postings(
    terms: np.ndarray, rows: np.ndarray, term_freqs: np.ndarray, damping: np.ndarray
) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
    """Compress postings sorted by term and row into (terms, document frequencies, blocks)."""
    term_offsets = find_run_offsets(terms)
    doc_freqs = np.diff(term_offsets)
    block_starts = np.flatnonzero(
        concat_ranges(np.zeros_like(doc_freqs), doc_freqs) % BLOCK_SIZE == 0
    )
    block_offsets = np.append(block_starts, len(rows))
    deltas = np.diff(rows, prepend=0)
    deltas[block_starts] = rows[block_starts]
    content, byte_offsets = _encode_varints(
        np.column_stack([deltas, term_freqs]).ravel()
    )
    max_impacts = np.maximum.reduceat(
        compute_impact(term_freqs, damping[rows]), block_starts
    )
    blocks = pa.StructArray.from_arrays(
        [
            rows[block_offsets[1:] - 1].astype(np.int32),
            max_impacts.astype(np.int32),
            build_binary_array(content, byte_offsets[2 * block_offsets]),
        ],
        ["last_row", "highest", "content"],
    )
    list_offsets = block_starts.searchsorted(term_offsets).astype(np.int32)
    return (
        terms[term_offsets[:-1]],
        doc_freqs,
        pa.ListArray.from_arrays(list_offsets, blocks),
    )


class Shard:
    """A subset of one shard's posting lists. A term is identified by the index of its list."""

    def __init__(self, posting_lists: pa.ListArray, damping: np.ndarray) -> None:
        self.damping = damping
        self.stride = len(damping) + 1
        last_rows, max_impacts, content = posting_lists.flatten().flatten()
        self.content, self.edges = flatten_binary_array(content)
        block_counts = posting_lists.value_lengths().to_numpy()
        terms = np.arange(len(posting_lists)).repeat(block_counts)
        self.keys = terms * self.stride + last_rows.to_numpy()
        # Append a sentinel block that matches no term to handle lookups past the end.
        self.terms = np.append(terms, -1)
        self.highest = np.append(max_impacts.to_numpy(), 0)
        self.bounds = np.maximum.reduceat(
            self.highest, lengths_to_offsets(block_counts)[:-1]
        )

    def best_rows(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> list[tuple[int, int]]:
        """Return the top ``k`` (row, score) pairs with score > 0. Ties go to the earlier row."""
        upper_bounds = weights * self.bounds[terms]
        order = upper_bounds.argsort()
        terms = terms[order]
        weights = weights[order]
        cum_bounds = upper_bounds[order].cumsum()
        heap: list[tuple[int, int]] = []
        start, stop = 0, _FIRST_SPAN
        while start < len(self.damping):
            threshold = heap[0][0] if len(heap) == k else 0
            # Terms before the pivot are non-essential: even combined, they cannot beat the threshold.
            pivot = cum_bounds.searchsorted(threshold, "right")
            if pivot == len(terms):
                break
            stop = min(stop, len(self.damping))
            candidates = self._traverse(terms[pivot:], weights[pivot:], start, stop)
            rows, scores = self._probe(
                *candidates, terms[:pivot], weights[:pivot], threshold
            )
            for entry in zip(scores.tolist(), (-rows).tolist()):
                (heapq.heappushpop if len(heap) == k else heapq.heappush)(heap, entry)
            start, stop = stop, stop * _SPAN_GROWTH
        return [(-negated_row, score) for score, negated_row in heap]

    def decompress(
        self, blocks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Decode the blocks and return each posting's index into ``blocks``, row and impact."""
        lengths = self.edges[blocks + 1] - self.edges[blocks]
        values, ends = _decode_varints(
            self.content[concat_ranges(self.edges[blocks], lengths)]
        )
        posting_offsets = ends.searchsorted(lengths_to_offsets(lengths)) // 2
        block_idx = np.arange(len(blocks)).repeat(
            posting_offsets[1:] - posting_offsets[:-1]
        )
        cum_deltas = lengths_to_offsets(values[::2])
        rows = cum_deltas[1:] - cum_deltas[posting_offsets[block_idx]]
        return block_idx, rows, compute_impact(values[1::2], self.damping[rows])

    def _traverse(
        self, terms: np.ndarray, weights: np.ndarray, start: int, stop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows in ``[start, stop)`` that match any term, with their partial scores."""
        first_block = self.keys.searchsorted(terms * self.stride + start)
        last_block = self.keys.searchsorted(terms * self.stride + stop - 1)
        block_counts = last_block - first_block + (self.terms[last_block] == terms)
        block_idx, rows, impacts = self.decompress(
            concat_ranges(first_block, block_counts)
        )
        scores = np.zeros(len(self.damping), np.int64)
        np.add.at(scores, rows, weights.repeat(block_counts)[block_idx] * impacts)
        rows = scores[start:stop].nonzero()[0] + start
        return rows, scores[rows]

    def _probe(
        self,
        rows: np.ndarray,
        scores: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        threshold: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Add term scores, highest upper bound first, pruning rows that cannot beat ``threshold``.

        A block is decompressed only for rows whose block-max upper bound still exceeds the
        threshold.
        """
        while len(rows) and len(terms):
            blocks = self.keys.searchsorted(terms[:, None] * self.stride + rows)
            max_impacts = self.highest[blocks] * (self.terms[blocks] == terms[:, None])
            is_candidate = scores + weights @ max_impacts > threshold
            rows = rows[is_candidate]
            scores = scores[is_candidate]
            mid = len(terms) // 2
            term_idx, row_idx = max_impacts[mid:, is_candidate].nonzero()
            blocks = blocks[mid:, is_candidate][term_idx, row_idx]
            run_starts = find_run_offsets(blocks)[:-1]
            block_idx, posting_rows, impacts = self.decompress(blocks[run_starts])
            gains = np.zeros(len(self.damping), np.int64)
            np.add.at(
                gains,
                posting_rows,
                weights[mid + term_idx[run_starts]][block_idx] * impacts,
            )
            scores = scores + gains[rows]
            terms = terms[:mid]
            weights = weights[:mid]
        return rows[scores > threshold], scores[scores > threshold]


def _encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return little-endian base-128 varints and offsets. The high bit marks a value's last byte."""
    offsets = lengths_to_offsets(
        1 + (128 ** np.arange(1, 5)).searchsorted(values, "right")
    )
    content = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        content[positions] = values & 127
        positions = positions[values > 127] + 1
        values = values[values > 127] >> 7
    content[offsets[1:] - 1] |= 128
    return content, offsets


def _decode_varints(content: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the decoded values and the position of each value's last byte."""
    ends = (content > 127).nonzero()[0]
    values = content[ends].astype(np.int64) & 127
    pending_idx = (content[ends - 1] < 128).nonzero()[0]
    positions = ends[pending_idx] - 1
    while len(pending_idx):
        values[pending_idx] = values[pending_idx] << 7 | content[positions]
        has_more = content[positions - 1] < 128
        pending_idx = pending_idx[has_more]
        positions = positions[has_more] - 1
    return values, ends
