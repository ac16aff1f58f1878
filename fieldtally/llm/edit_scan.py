"""Find words at edit distance one by scanning sorted lists with a banded Levenshtein matrix.

The DP matrix for a query and a candidate has one row per letter of the candidate. Adjacent words in
a sorted list share the rows of their common prefix, so only the remaining rows are computed. Once
every cell in a row is at least two, all words with that prefix are skipped.

Only the three cells around the diagonal can be below two, so a row is encoded as a small integer.
The scan is vectorized across queries, each with its own cursor and stack of rows.
"""

from __future__ import annotations

from functools import cache
from itertools import product

import numpy as np

from fieldtally.llm.arrays import concat_ranges

_DISTANCE_CAP = 2

# A row is encoded as a base-3 integer whose digits are its cells, from left to right.
_DP_ROWS = list(product(range(_DISTANCE_CAP + 1), repeat=3))
_INITIAL_ROW = _DP_ROWS.index((_DISTANCE_CAP, 0, 1))
_DEAD_ROW = _DP_ROWS.index((_DISTANCE_CAP,) * 3)
_IS_ONE_EDIT = np.array(_DP_ROWS) == 1

# Width and value of the padding between words, which lets the band read past either end of a word.
_MARGIN, _BLANK = 3, -1


class SortedWordLists:
    """Concatenated lists of distinct words, each sorted in ascending order.

    ``letters`` holds the code points of all words, and ``lists`` the word offsets of the lists.
    Every word in a list is either the same length as that list's queries or one letter longer.
    """

    def __init__(
        self, letters: np.ndarray, lengths: np.ndarray, lists: np.ndarray
    ) -> None:
        self.lengths, self.lists = lengths, lists
        self.starts = (lengths + _MARGIN).cumsum() - lengths
        self.letters = np.full(
            len(letters) + _MARGIN * (len(lengths) + 1), _BLANK, np.int32
        )
        self.letters[concat_ranges(self.starts, lengths)] = letters
        self.shared = self._common_prefixes()
        self.beyond = self._range_ends()

    def near_pairs(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pair each word index in ``queries`` with every word in its list at edit distance one."""
        list_idx = self.lists.searchsorted(queries, "right") - 1
        cursors = self.lists[list_idx]
        list_ends = self.lists[list_idx + 1]
        query_starts = self.starts[queries]
        depths = np.zeros(len(queries), np.intp)
        # A query's DP row for each depth is stored at the same index as its letter at that depth.
        dp_rows = np.full(len(self.letters), _INITIAL_ROW, np.uint8)
        pairs = [(queries[:0], queries[:0])]
        while len(queries):
            query_pos = query_starts + depths
            word_pos = self.starts.take(cursors) + depths
            letter = self.letters.take(word_pos)
            transition = dp_rows.take(query_pos)
            for shift in (-1, 0, 1):
                transition = 2 * transition + (
                    self.letters.take(query_pos + shift) == letter
                )
            dp_rows[query_pos + 1] = row = _next_rows().take(transition)
            depths += 1

            completed = np.flatnonzero(
                (self.letters.take(word_pos + 1) == _BLANK) & (row < _DEAD_ROW)
            )
            last_cell = 1 + self.lengths[queries[completed]] - depths[completed]
            matched = completed[_IS_ONE_EDIT[row[completed], last_cell]]
            if len(matched):
                pairs.append((queries[matched], cursors[matched]))

            pruned = np.flatnonzero(row == _DEAD_ROW)
            cursors[pruned] = self.beyond.take(word_pos[pruned])
            cursors[completed] += 1
            for advanced in (pruned, completed):
                depths[advanced] = self.shared.take(cursors[advanced])
            if not (active := cursors < list_ends).all():
                queries = queries[active]
                query_starts = query_starts[active]
                depths = depths[active]
                cursors = cursors[active]
                list_ends = list_ends[active]
        return tuple(map(np.concatenate, zip(*pairs)))

    def common_prefix(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return the length of the longest common prefix (LCP) of each pair of words."""
        scan_lengths = np.minimum(self.lengths[first], self.lengths[second]) + 1
        left, right = (
            self.letters[concat_ranges(self.starts[w], scan_lengths)]
            for w in (first, second)
        )
        mismatches = np.flatnonzero((left != right) | (left == _BLANK))
        offsets = scan_lengths.cumsum() - scan_lengths
        return mismatches[mismatches.searchsorted(offsets)] - offsets

    def _common_prefixes(self) -> np.ndarray:
        """Return each word's LCP length with its predecessor in its list, plus a trailing zero."""
        lcp = np.zeros(len(self.lengths) + 1, np.intp)
        word_idx = np.arange(1, len(self.lengths))
        lcp[word_idx] = self.common_prefix(word_idx - 1, word_idx)
        lcp[self.lists] = 0
        return lcp

    def _range_ends(self) -> np.ndarray:
        """Return a skip pointer per letter: the next word without the prefix that ends there."""
        words = np.arange(len(self.lengths)).repeat(self.lengths)
        depths = concat_ranges(np.zeros_like(self.lengths), self.lengths)
        depth_order = np.argsort(
            depths.astype(np.min_scalar_type(self.lengths.max())), kind="stable"
        )
        words = words[depth_order]
        depths = depths[depth_order]
        run_ends = np.flatnonzero(self.shared[words + 1] <= depths)
        skip_pointers = np.zeros(len(self.letters), np.int32)
        skip_pointers[self.starts[words] + depths] = (words[run_ends] + 1).repeat(
            np.diff(run_ends, prepend=-1)
        )
        return skip_pointers


@cache
def _next_rows() -> np.ndarray:
    """Build the transition table from a DP row and the band's three match flags to the next row."""
    table = []
    for prev_row, matches in product(_DP_ROWS, product((False, True), repeat=3)):
        row = [_DISTANCE_CAP]
        for diagonal, upper, match in zip(
            prev_row, (*prev_row[1:], _DISTANCE_CAP), matches
        ):
            row.append(
                min(diagonal + (not match), upper + 1, row[-1] + 1, _DISTANCE_CAP)
            )
        table.append(_DP_ROWS.index(tuple(row[1:])))
    return np.array(table, np.uint8)
