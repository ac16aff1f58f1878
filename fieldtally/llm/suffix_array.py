"""Non-recursive suffix array construction by grouping (GSACA; Baier 2016; Bertram et al. 2021).

A suffix's Lyndon prefix extends to the next smaller suffix, and suffixes sort by these prefixes
first. Phase 1 finds the groups of equal prefixes in descending order: a finished group's prefix is
appended to that of each member's previous smaller suffix, which moves into a new, higher group.
Phase 2 visits the groups in ascending order and sorts each by the suffixes that follow its
prefixes. No lexicographic renaming is needed.

Each step depends on the previous one, so the work is vectorised across many independent texts
(segments).
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from fieldtally.llm.arrays import concat_ranges, find_run_offsets

_INDEX_DTYPE = np.int32


def suffix_array(text: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of all segments, as positions in ``text``.

    ``text`` holds the bytes of all segments, delimited by ``offsets``. Suffixes never cross segments.
    """
    order = np.empty(len(text), _INDEX_DTYPE)
    # The extra entry is a sentinel for the empty suffix that ends each segment, and ranks lowest.
    rank = np.zeros(len(text) + 1, _INDEX_DTYPE)
    for step in reversed(_group_by_lyndon_prefix(text, offsets)):
        groups = step.bottoms.repeat(step.sizes)
        members = step.members.take(
            _argsort_rows(groups, step.repeats, rank.take(step.followers))
        )
        slots = concat_ranges(step.bottoms, step.sizes)
        order[slots] = members
        rank[members] = slots + 1
    return order


class _FinishedGroup(NamedTuple):
    """The groups finished in a single step, one per active segment.

    Each member's suffix is the group's prefix ``repeats`` times, then the suffix at ``followers``.
    """

    bottoms: np.ndarray
    sizes: np.ndarray
    members: np.ndarray
    repeats: np.ndarray
    followers: np.ndarray


def _group_by_lyndon_prefix(
    text: np.ndarray, offsets: np.ndarray
) -> list[_FinishedGroup]:
    """Return the Lyndon prefix groups of every segment in descending order.

    Unfinished suffixes form a doubly linked list. All larger suffixes are unlinked by the time a
    group is finished, so a member's neighbours are its previous and next smaller suffixes.
    """
    sentinel = len(text)
    non_empty = np.flatnonzero(np.diff(offsets))
    segment_starts = offsets[non_empty]
    group_ends = offsets[non_empty + 1]
    prev_links = np.arange(-1, sentinel, dtype=_INDEX_DTYPE)
    next_links = np.arange(1, sentinel + 2, dtype=_INDEX_DTYPE)
    prev_links[segment_starts] = next_links[group_ends - 1] = sentinel

    groups, steps = _SuffixGroups(text, offsets), []
    while len(group_ends):
        group_starts, members = groups.beneath(group_ends)
        # Consecutive members of the linked list share their smaller neighbours.
        successors = next_links.take(members)
        is_run_start = np.ones(len(members) + 1, bool)
        np.not_equal(successors[:-1], members[1:], out=is_run_start[1:-1])
        run_offsets = is_run_start.nonzero()[0]
        lengths = run_offsets[1:] - run_offsets[:-1]
        parents = prev_links.take(members[run_offsets[:-1]])
        followers = successors[run_offsets[1:] - 1]
        next_links[parents], prev_links[followers] = followers, parents
        has_parent = parents != sentinel
        groups.extend(parents[has_parent], lengths[has_parent])

        repeats = (run_offsets[1:].repeat(lengths) - np.arange(len(members))).astype(
            _INDEX_DTYPE
        )
        steps.append(
            _FinishedGroup(
                group_starts,
                group_ends - group_starts,
                members,
                repeats,
                followers.repeat(lengths),
            )
        )
        unfinished = group_starts > segment_starts
        segment_starts = segment_starts[unfinished]
        group_ends = group_starts[unfinished]
    return steps


class _SuffixGroups:
    """Suffixes grouped by the known part of their Lyndon prefix, initially the first byte.

    Each group covers a range of the suffix array and is identified by its start index. Members are
    stored in text order. Deletion is lazy: reassigned members stay listed and are skipped on read.
    """

    def __init__(self, text: np.ndarray, offsets: np.ndarray) -> None:
        self.group_of, self.top, self.first, self.listed, self.ending_at = (
            np.empty(len(text) + 1, _INDEX_DTYPE) for _ in range(5)
        )
        self.lists = np.empty(2 * len(text), _INDEX_DTYPE)
        self.used = 0
        keys = (np.arange(len(offsets) - 1).repeat(np.diff(offsets)) << 8 | text) << 31
        keys |= np.arange(len(text))
        keys.sort()
        run_offsets = find_run_offsets(keys >> 31)
        self._open(run_offsets[:-1], run_offsets, keys & ((1 << 31) - 1))

    def beneath(self, group_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the groups whose ranges end at ``group_ends``, and their current members."""
        groups = self.ending_at.take(group_ends)
        counts = self.listed.take(groups)
        candidates = self.lists[concat_ranges(self.first.take(groups), counts)]
        return (
            groups,
            candidates[self.group_of.take(candidates) == groups.repeat(counts)],
        )

    def extend(self, suffixes: np.ndarray, repeats: np.ndarray) -> None:
        """Split off suffixes whose prefixes grew by ``repeats`` Lyndon words, at their groups' ends."""
        groups = self.group_of.take(suffixes)
        order = _argsort_rows(groups, repeats, suffixes)
        groups = groups[order]
        run_offsets = find_run_offsets(groups, repeats[order])
        old_groups = groups[run_offsets[:-1]]
        new_groups = (
            self.top.take(old_groups)
            - groups.searchsorted(old_groups, "right")
            + run_offsets[:-1]
        ).astype(_INDEX_DTYPE)
        np.minimum.at(self.top, old_groups, new_groups)
        self.ending_at[np.maximum(new_groups, old_groups + 1)] = old_groups
        self._open(new_groups.astype(np.intp), run_offsets, suffixes[order])

    def _open(
        self, groups: np.ndarray, offsets: np.ndarray, members: np.ndarray
    ) -> None:
        sizes = offsets[1:] - offsets[:-1]
        self.top[groups] = group_ends = groups + sizes
        self.ending_at[group_ends] = groups
        self.first[groups], self.listed[groups] = self.used + offsets[:-1], sizes
        self.group_of[members] = groups.repeat(sizes)
        self.lists[self.used : self.used + len(members)] = members
        self.used += len(members)


def _argsort_rows(*keys: np.ndarray) -> np.ndarray:
    """Argsort distinct rows by ``keys``. Large inputs use packed integer keys, which sort faster."""
    if len(keys[0]) > 128:
        dims = [int(key.max()) + 1 for key in keys]
        if math.prod(dims) < 1 << 63:
            return np.ravel_multi_index(keys, dims).argsort()
    return np.lexsort(keys[::-1])
