"""Executor-side routines on blocks of binned examples, used for split histograms and tree traversal.

Each example has one code per field: the bin index of a numeric or flag value, or the index of a categorical value.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

MAX_BINS = 32
# Sentinel threshold for leaves. No bin exceeds it and a leaf is its own left child, so a row stays in its leaf.
LEAF = 255
# The fastest mode of ``take``, for indices that are known to be in bounds.
UNCHECKED_INDEX_MODE = "wrap"

_STEPS_BETWEEN_CHECKS = 6

# (block ID, codes with one example per column, labels)
Block = tuple[int, np.ndarray, np.ndarray]


class Bins(NamedTuple):
    """Binning metadata: each measure's slot and thresholds, and each categorical field's slot offset and cardinality."""

    slots: int
    measures: Sequence[int]
    thresholds: Sequence[Sequence[float]]
    categories: Sequence[tuple[int, int]]

    @property
    def widths(self) -> list[int]:
        """The number of codes per field. The last code of a categorical field is reserved for unseen values."""
        return [len(edges) + 1 for edges in self.thresholds] + [
            size + 1 for _, size in self.categories
        ]

    @property
    def code_type(self) -> np.dtype:
        """The smallest dtype that can hold every code."""
        return np.min_scalar_type(max(self.widths))

    def codes(self, measures: pa.StructArray, indicators: pa.StructArray) -> np.ndarray:
        """Encode preprocessed examples as bin and category indices."""
        codes = [
            np.searchsorted(edges, values.to_numpy())
            for edges, values in zip(self.thresholds, measures.flatten())
        ]
        for (offset, size), slots in zip(self.categories, indicators.flatten()):
            codes.append(
                np.where(slots.to_numpy() < 0, size, slots.to_numpy() - offset)
            )
        return np.array(codes, self.code_type)

    def by_slot(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expand the codes into a flat row-major array with one bin per slot, and return it with the row offsets."""
        slot_bins = np.zeros((codes.shape[1], self.slots), np.uint8)
        row_offsets = np.arange(codes.shape[1]) * self.slots
        for run in np.split(
            np.arange(len(self.measures)),
            np.flatnonzero(np.diff(self.measures) != 1) + 1,
        ):
            slot_bins[:, self.measures[run[0]] : self.measures[run[-1]] + 1] = codes[
                run[0] : run[-1] + 1
            ].T
        slot_bins = slot_bins.reshape(-1)
        for (offset, size), values in zip(
            self.categories, codes[len(self.measures) :], strict=True
        ):
            slot_bins[(row_offsets + offset + values)[values < size]] = 1
        return slot_bins, row_offsets


class Nodes(NamedTuple):
    """Tree nodes as parallel arrays. A row goes to ``left``, or to ``left + 1`` if its bin in ``slot`` exceeds ``cut``."""

    slot: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    value: np.ndarray

    @classmethod
    def leaves(cls, values: Sequence[float]) -> Nodes:
        """Create one leaf node per value."""
        count = len(values)
        split_fields = (
            np.zeros(count, np.int16),
            np.full(count, LEAF, np.uint8),
            np.arange(count, dtype=np.int32),
        )
        return cls(*split_fields, np.array(values, np.float32))

    @classmethod
    def joined(cls, parts: Sequence[Nodes]) -> tuple[Nodes, np.ndarray]:
        """Concatenate ``parts``, and return the combined nodes with the offset of each part."""
        nodes = cls(*map(np.concatenate, zip(*parts)))
        offsets = np.cumsum([0, *(len(part.left) for part in parts)])
        for start, end in zip(offsets[:-1].tolist(), offsets[1:]):
            nodes.left[start:end] += start
        return nodes, offsets[:-1]

    def split(
        self,
        parents: np.ndarray,
        slots: np.ndarray,
        split_bins: np.ndarray,
        values: np.ndarray,
    ) -> Nodes:
        """Return a copy with two new leaves under each parent. ``values`` alternates between left and right children."""
        nodes, (_, leaf_offset) = self.joined([self, self.leaves(values)])
        nodes.slot[parents], nodes.cut[parents], nodes.left[parents] = (
            slots,
            split_bins,
            leaf_offset + 2 * np.arange(len(parents)),
        )
        return nodes

    def places(self, node_ids: np.ndarray) -> np.ndarray:
        """Return each node's index in ``node_ids``, or -1 if it is absent."""
        indices = np.full(len(self.left), -1)
        indices[node_ids] = np.arange(len(node_ids))
        return indices

    def step(
        self, slot_bins: np.ndarray, row_offsets: np.ndarray, node_ids: np.ndarray
    ) -> np.ndarray:
        """Advance each example one level down from its current node."""
        slot, cut, left = (
            values.take(node_ids, mode=UNCHECKED_INDEX_MODE) for values in self[:3]
        )
        return (
            left + (slot_bins.take(row_offsets + slot, mode=UNCHECKED_INDEX_MODE) > cut)
        ).astype(np.intp)

    def descend(
        self, slot_bins: np.ndarray, row_offsets: np.ndarray, root: int
    ) -> np.ndarray:
        """Traverse the tree from ``root`` and return each example's leaf index."""
        leaves = np.empty(len(row_offsets), np.intp)
        active_rows = np.arange(len(row_offsets))
        node_ids = np.full(len(row_offsets), root)
        while len(active_rows):
            for _ in range(_STEPS_BETWEEN_CHECKS):
                node_ids = self.step(slot_bins, row_offsets, node_ids)
            leaves[active_rows] = node_ids
            non_leaf = np.flatnonzero(self.cut.take(node_ids) != LEAF)
            active_rows = active_rows.take(non_leaf)
            row_offsets = row_offsets.take(non_leaf)
            node_ids = node_ids.take(non_leaf)
        return leaves


def thresholds(sample: pa.Table) -> pa.Table:
    """Compute one field's midpoint bin edges: a bin per distinct value, or quantile bins if these exceed ``MAX_BINS``."""
    values, counts = np.unique(sample["value"].to_numpy(), return_counts=True)
    bin_ends = np.arange(len(values) - 1)
    if len(values) > MAX_BINS:
        cumulative_counts = np.cumsum(counts[:-1])
        target_counts = np.arange(1, MAX_BINS) * len(sample) / MAX_BINS
        bin_ends = np.unique(
            np.abs(cumulative_counts - target_counts[:, None]).argmin(axis=1)
        )
    edges = values[bin_ends] / 2 + values[bin_ends + 1] / 2
    return pa.table({"field": sample["field"][: len(edges)], "value": edges})


def pack(
    bins: Bins, blocks: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bin each batch and serialise it as one row per block, assigning examples by key modulo ``blocks``."""
    for batch in filter(len, batches):
        keys, labels = (column.to_numpy() for column in batch.columns[:2])
        codes, order = bins.codes(*batch.columns[2:]).T, np.argsort(keys % blocks)
        block_ids, starts = np.unique(keys[order] % blocks, return_index=True)
        rows_by_block = np.split(order, starts[1:])
        buffers = (
            [values[rows].tobytes() for rows in rows_by_block]
            for values in (keys, labels, codes)
        )
        yield pa.record_batch(
            [block_ids.astype(np.int32), *buffers], ["block", "keys", "labels", "codes"]
        )


def assemble(bins: Bins, packed: Iterable[Sequence]) -> Iterator[Block]:
    """Deserialise the rows from :func:`pack` and merge them into blocks, each sorted by key."""
    chunks_by_block = {}
    for block_id, *chunk in packed:
        chunks_by_block.setdefault(block_id, []).append(chunk)
    for block_id in sorted(chunks_by_block):
        keys, labels, codes = map(b"".join, zip(*chunks_by_block.pop(block_id)))
        order = np.argsort(np.frombuffer(keys, np.int64))
        codes = np.frombuffer(codes, bins.code_type).reshape(len(order), -1)
        yield block_id, codes[order].T.copy(), np.frombuffer(labels, np.int8)[order]


def sum_leaf_values(
    bins: Bins, nodes: Nodes, roots: Sequence[int], examples: pa.StructArray
) -> pa.Array:
    """Sum each example's leaf values across all trees."""
    (slot_bins, row_offsets), total = bins.by_slot(
        bins.codes(*examples.flatten())
    ), np.zeros(len(examples))
    for root in roots:
        total += nodes.value.take(nodes.descend(slot_bins, row_offsets, root))
    return pa.array(total)
