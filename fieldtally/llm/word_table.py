"""Hash-indexed lookups in a large word table, with cost scaling by the number of words queried."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fieldtally.llm.arrays import (
    lengths_to_offsets,
    flatten_binary_array,
    concat_ranges,
)

_HASHED_AT_ONCE = 1 << 14

# 2 ** 64 / golden ratio, the standard constant for multiplicative (Fibonacci) hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True, eq=False)
class WordTable:
    """A lookup table from distinct ``words`` to ``values``.

    The index is built lazily on the first lookup. If the table is broadcast before then, the index
    is not serialized and each worker builds it once.
    """

    words: pa.Array
    values: np.ndarray

    def get(self, words: pa.Array, default: int) -> np.ndarray:
        """Return each word's value, or ``default``. String comparison resolves hash collisions."""
        index_hashes, row_ids = self._index
        query_hashes = _hashes(words)
        # Probe in hash order so the index is accessed sequentially rather than randomly.
        pending = query_hashes.argsort()
        slots = index_hashes.searchsorted(query_hashes[pending])
        result = np.full(len(words), default, self.values.dtype)
        while (in_bounds := slots < len(index_hashes)).any():
            same_hash = in_bounds & (
                index_hashes.take(slots, mode="clip") == query_hashes[pending]
            )
            pending = pending[same_hash]
            slots = slots[same_hash]
            same_word = np.asarray(
                pc.equal(words.take(pending), self.words.take(row_ids[slots]))
            )
            result[pending[same_word]] = self.values[row_ids[slots[same_word]]]
            pending = pending[~same_word]
            slots = slots[~same_word] + 1
        return result

    @cached_property
    def _index(self) -> tuple[np.ndarray, np.ndarray]:
        """The sorted word hashes and their corresponding row indices."""
        hashes = _hashes(self.words)
        row_ids = hashes.argsort().astype(np.int32)
        return hashes[row_ids], row_ids


def _hashes(words: pa.Array) -> np.ndarray:
    hashes = np.empty(len(words), np.uint64)
    for start in range(0, len(words), _HASHED_AT_ONCE):
        batch = slice(start, start + _HASHED_AT_ONCE)
        hashes[batch] = _sum_of_chunks(*flatten_binary_array(words[batch]))
    return hashes


def _sum_of_chunks(content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash each word by summing its 8-byte chunks, each mixed with the remaining byte count."""
    counts = np.diff(offsets) // 8 + 1
    starts = offsets[:-1].repeat(counts) + 8 * concat_ranges(
        np.zeros_like(counts), counts
    )
    remaining_bytes = offsets[1:].repeat(counts) - starts
    uint64_view = np.ndarray(
        len(content) + 1, "<u8", np.pad(content, (0, 8)), strides=1
    )
    chunks = uint64_view[starts] & _PREFIX_BYTE_MASKS.take(remaining_bytes, mode="clip")
    for _ in range(2):
        chunks = (chunks + remaining_bytes.view(np.uint64)) * _HASH_MULTIPLIER
        chunks ^= chunks >> 29
    return np.add.reduceat(chunks, lengths_to_offsets(counts)[:-1])
