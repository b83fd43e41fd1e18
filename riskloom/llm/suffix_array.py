"""Find maximal repeats in one shard of short byte strings using an enhanced suffix array.

Suffixes with a common prefix form an interval of the suffix array, and these intervals nest to form the
LCP interval tree. A single stack-based scan traverses the tree bottom-up (Abouelhoda, Kurtz and Ohlebusch,
2004). An interval's prefix is always right-maximal; it is a maximal repeat if it is also left-diverse,
meaning its occurrences are not all preceded by the same byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from riskloom.llm.arrays import parent_indices, expand_ranges

# Sentinel for differing preceding bytes, and for the byte before the start of a string, which never matches another.
_LEFT_DIVERSE = -1
_PREFIX_BYTES = 8


class SuffixArray(NamedTuple):
    """Sorted suffixes, with the string index, offset, length, preceding byte and ``lcp`` of each.

    ``lcp[rank]`` is the longest common prefix length of the suffixes at ``rank - 1`` and ``rank``, and 0 at both ends.
    """

    strings: np.ndarray
    offsets: np.ndarray
    lengths: np.ndarray
    left: np.ndarray
    lcp: np.ndarray


class Repeats(NamedTuple):
    """Maximal repeats: the length and occurrence count of each, followed by flat arrays of all occurrences."""

    lengths: np.ndarray
    sizes: np.ndarray
    strings: np.ndarray
    offsets: np.ndarray


def build_enhanced_suffix_array(
    data: np.ndarray, lengths: np.ndarray, min_length: int
) -> SuffixArray:
    """Sort all suffixes of at least ``min_length`` bytes from the short strings concatenated in ``data``."""
    width = max(int(lengths.max()), _PREFIX_BYTES)
    padded = np.zeros((len(lengths), 2 * width), np.uint8)
    padded[np.arange(2 * width) < lengths[:, None]] = data
    suffixes = sliding_window_view(padded, width, axis=1)
    counts = np.maximum(lengths - min_length + 1, 0)
    string_idx = parent_indices(counts)
    offsets = expand_ranges(0, counts)

    # Most suffixes differ in their first bytes, so sort that prefix as an integer and compare only ties in full.
    prefixes = suffixes[string_idx, offsets, :_PREFIX_BYTES]
    order = np.argsort(prefixes.view(">u8").ravel().astype(np.uint64))
    string_idx = string_idx[order]
    offsets = offsets[order]
    prefixes = prefixes.take(order, axis=0)
    lcp = np.zeros(len(order) + 1, np.int64)
    lcp[1:-1] = _common_prefix_lengths(prefixes[:-1], prefixes[1:])
    tied = np.flatnonzero(np.maximum(lcp[:-1], lcp[1:]) == _PREFIX_BYTES)
    tied_by_length = tied[np.argsort(lengths[string_idx[tied]] - offsets[tied])]
    full_suffixes = suffixes[string_idx[tied_by_length], offsets[tied_by_length]]
    order = np.argsort(full_suffixes.view(f"V{width}").ravel(), kind="stable")
    string_idx[tied], offsets[tied], full_suffixes = (
        string_idx[tied_by_length[order]],
        offsets[tied_by_length[order]],
        full_suffixes[order],
    )
    is_adjacent = np.diff(tied) == 1
    lcp[tied[1:][is_adjacent]] = _common_prefix_lengths(
        full_suffixes[:-1], full_suffixes[1:]
    )[is_adjacent]

    suffix_lengths = lengths[string_idx] - offsets
    lcp[1:-1] = np.minimum(
        lcp[1:-1], np.minimum(suffix_lengths[:-1], suffix_lengths[1:])
    )
    left_bytes = np.where(
        offsets > 0, padded[string_idx, offsets - 1].astype(np.int16), _LEFT_DIVERSE
    )
    return SuffixArray(string_idx, offsets, suffix_lengths, left_bytes, lcp)


def _common_prefix_lengths(rows: np.ndarray, next_rows: np.ndarray) -> np.ndarray:
    mismatches = np.ones((len(rows), rows.shape[1] + 1), bool)
    np.not_equal(rows, next_rows, out=mismatches[:, :-1])
    return mismatches.argmax(axis=1)


def _left_diverse_intervals(
    ranks: list[int], left_bytes: list[int], lcp_after: list[int]
) -> Iterator[tuple[int, int, int]]:
    """Yield the first rank, last rank and depth of each interval whose suffixes have differing preceding bytes."""
    stack: list[tuple[int, int, int]] = []
    for rank, left_byte, next_depth in zip(ranks, left_bytes, lcp_after, strict=True):
        first_rank = rank
        while stack and stack[-1][0] >= next_depth:
            depth, first_rank, interval_left_byte = stack.pop()
            left_byte = left_byte if left_byte == interval_left_byte else _LEFT_DIVERSE
            if depth > next_depth and left_byte == _LEFT_DIVERSE:
                yield first_rank, rank, depth
        if next_depth:
            stack.append((next_depth, first_rank, left_byte))


def find_maximal_repeats(
    data: np.ndarray, lengths: np.ndarray, copies: np.ndarray, min_length: int
) -> Repeats:
    """Find all maximal repeats of at least ``min_length`` bytes. ``copies`` is the occurrence count of each string."""
    suffix_array = build_enhanced_suffix_array(data, lengths, min_length)
    lcp = np.where(suffix_array.lcp >= min_length, suffix_array.lcp, 0)
    lcp_before, lcp_after = lcp[:-1], lcp[1:]

    # Skip subtrees whose suffixes are all preceded by the same byte, since they contain no maximal repeat.
    subtree_ids = np.cumsum(lcp_before == 0)
    is_left_diverse = (lcp_before > 0) & (
        (suffix_array.left != np.roll(suffix_array.left, 1))
        | (suffix_array.left == _LEFT_DIVERSE)
    )
    ranks = np.flatnonzero(
        np.isin(subtree_ids, subtree_ids[is_left_diverse], kind="table")
    )
    internal_nodes = _left_diverse_intervals(
        ranks.tolist(), suffix_array.left[ranks].tolist(), lcp_after[ranks].tolist()
    )

    # Duplicates of an entire string form an interval that is represented by a single leaf.
    has_duplicates = (suffix_array.offsets == 0) & (copies[suffix_array.strings] > 1)
    leaves = np.flatnonzero(
        has_duplicates & (suffix_array.lengths > np.maximum(lcp_before, lcp_after))
    )
    intervals = [
        np.fromiter(internal_nodes, (np.int64, 3)),
        np.column_stack([leaves, leaves, suffix_array.lengths[leaves]]),
    ]
    first_ranks, last_ranks, depths = np.concatenate(intervals).T
    occurrence_ranks = expand_ranges(first_ranks, last_ranks - first_ranks + 1)
    return Repeats(
        depths,
        last_ranks - first_ranks + 1,
        suffix_array.strings[occurrence_ranks],
        suffix_array.offsets[occurrence_ranks],
    )
