"""Executor-side geometry for nearest-neighbour search: k-d tree partitioning and distance computation.

All distances are squared. This module imports nothing else from the library, so it can be shipped to executors.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa

_BLOCK_ROWS = 384
_PROBE_BATCH_SIZE = 1024
# Well above the floating-point error of a distance, so points on the boundary of a radius are not dropped.
_ROUNDING_MARGIN = 1e-12


def coordinates(rows: pa.Table) -> np.ndarray:
    """Return the ``position`` column as a matrix with one row per point."""
    return rows["position"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)


class KDTree:
    """A k-d tree that partitions the whole space. Each leaf cell holds from ``least`` to about ``most`` input points."""

    def __init__(self, points: np.ndarray, least: int, most: int):
        unbounded = np.full(points.shape[1], np.inf)
        boxes = [(-unbounded, unbounded)]
        splits = []
        points_by_node = {0: points}
        while len(splits) < len(boxes):
            (low, high), node_points = boxes[len(splits)], points_by_node.pop(
                len(splits)
            )
            split = (
                _find_median_split(node_points, least)
                if len(node_points) > most
                else None
            )
            if split is None:
                splits.append((0, 0.0, 0))
                continue
            axis, threshold = split
            axis_mask = np.arange(len(low)) == axis
            is_above = node_points[:, axis] > threshold
            splits.append((axis, threshold, len(boxes)))
            points_by_node[len(boxes)], points_by_node[len(boxes) + 1] = (
                node_points[~is_above],
                node_points[is_above],
            )
            boxes += [
                (low, np.where(axis_mask, threshold, high)),
                (np.where(axis_mask, threshold, low), high),
            ]
        self._boxes = np.array(boxes)
        # A node's two children are stored consecutively; child index 0 marks a leaf cell.
        self._axis, self._threshold, self._child = map(
            np.array, zip(*splits, strict=True)
        )

    def nodes(self) -> np.ndarray:
        """Return one row per node: its split axis, threshold and first child, then its lower and upper bounds."""
        return np.column_stack(
            [
                self._axis,
                self._threshold,
                self._child,
                self._boxes.reshape(len(self._boxes), -1),
            ]
        )

    def graft(self, subtrees: Mapping[int, np.ndarray]) -> None:
        """Replace leaf cells with subtrees, each given as the :meth:`nodes` of a tree built on points in that cell."""
        base_nodes = self.nodes()
        parts, num_nodes = [base_nodes], len(base_nodes)
        for cell, nodes in sorted(subtrees.items()):
            nodes = nodes.reshape(-1, base_nodes.shape[1]).copy()
            nodes[nodes[:, 2] > 0, 2] += num_nodes - 1
            nodes[:, 3:] = np.clip(nodes[:, 3:], *np.tile(self._boxes[cell], 2))
            base_nodes[cell], num_nodes = nodes[0], num_nodes + len(nodes) - 1
            parts.append(nodes[1:])
        all_nodes = np.concatenate(parts)
        self._axis, self._threshold, self._child = (
            all_nodes[:, 0].astype(int),
            all_nodes[:, 1],
            all_nodes[:, 2].astype(int),
        )
        self._boxes = all_nodes[:, 3:].reshape(len(all_nodes), 2, -1)

    def cell_of(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf cell that contains each point."""
        node_ids = np.zeros(len(points), dtype=np.int64)
        while (rows := np.flatnonzero(self._child[node_ids])).size:
            parents = node_ids[rows]
            node_ids[rows] = self._child[parents] + (
                points[rows, self._axis[parents]] > self._threshold[parents]
            )
        return node_ids

    def cells_within(
        self, points: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf cell that intersects any point's search radius, with the indices of those points."""
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            delta = points[rows] - np.clip(points[rows], *self._boxes[node])
            rows = rows[np.square(delta).sum(axis=1) <= radii[rows]]
            if rows.size and self._child[node]:
                stack += [(self._child[node], rows), (self._child[node] + 1, rows)]
            elif rows.size:
                yield node, rows


def _find_median_split(points: np.ndarray, least: int) -> tuple[int, float] | None:
    """Find a near-median split on the highest-variance axis that leaves ``least`` or more points on each side.

    The threshold lies midway between distinct values. If it fell on a run of duplicates, all their search
    radii would cross the split.
    """
    for axis in np.argsort(-points.std(axis=0), kind="stable"):
        values = np.sort(points[:, axis])
        median_idx = len(values) // 2
        candidates = (
            np.searchsorted(values, values[median_idx], side)
            for side in ("left", "right")
        )
        split_idx = min(candidates, key=lambda idx: abs(idx - median_idx))
        if least <= split_idx <= len(values) - least:
            below = values[split_idx - 1]
            above = values[split_idx]
            return axis, min((below + above) / 2, np.nextafter(above, -np.inf))
    return None


def _blocks(points: np.ndarray, count: int) -> tuple[KDTree, dict[int, np.ndarray]]:
    tree = KDTree(points, count, _BLOCK_ROWS)
    cell_ids = tree.cell_of(points)
    order = np.argsort(cell_ids, kind="stable")
    cells, starts = np.unique(cell_ids[order], return_index=True)
    return tree, dict(zip(cells, np.split(order, starts[1:]), strict=True))


def enclosing_radii(points: np.ndarray, count: int) -> np.ndarray:
    """Return a radius for each point that contains at least ``count`` points, or all of them if there are fewer."""
    radii = np.empty(len(points))
    for rows in _blocks(points, count)[1].values():
        block = points[rows]
        nearest = np.argpartition(
            _distance_lower_bounds(block, block), min(count, len(rows)) - 1, axis=1
        )[:, :count]
        radii[rows] = np.square(block[nearest] - block[:, None]).sum(axis=2).max(axis=1)
    return radii * (1 + _ROUNDING_MARGIN)


def find_nearest_within_radius(
    probes: np.ndarray, radii: np.ndarray, members: np.ndarray, count: int
) -> tuple[np.ndarray, ...]:
    """Return probe indices, member indices and distances for each probe's ``count`` nearest members within its radius."""
    tree, blocks = _blocks(members, count)
    matches = []
    for cell, probe_rows in tree.cells_within(probes, radii):
        for start in range(0, len(probe_rows), _PROBE_BATCH_SIZE):
            rows = probe_rows[start : start + _PROBE_BATCH_SIZE]
            block = blocks[cell]
            candidates = np.flatnonzero(
                _distance_lower_bounds(probes[rows], members[block])
                <= radii[rows, None]
            )
            probe_idx = rows[candidates // len(block)]
            member_idx = block[candidates % len(block)]
            matches.append(
                _select_k_nearest(
                    probe_idx,
                    member_idx,
                    np.square(probes[probe_idx] - members[member_idx]).sum(axis=1),
                    count,
                )
            )
    return _select_k_nearest(*map(np.concatenate, zip(*matches, strict=True)), count)


def _distance_lower_bounds(probes: np.ndarray, block: np.ndarray) -> np.ndarray:
    """Compute tight lower bounds on pairwise distances with one matrix product, which is much faster than subtracting."""
    a, b = probes - block[0], block - block[0]
    a_norms, b_norms = (
        np.square(points).sum(axis=1) * (1 - _ROUNDING_MARGIN) for points in (a, b)
    )
    return (
        np.column_stack([a, a_norms, np.ones(len(a))])
        @ np.column_stack([-2 * b, np.ones(len(b)), b_norms]).T
    )


def _select_k_nearest(
    probe_idx: np.ndarray, member_idx: np.ndarray, distances: np.ndarray, count: int
) -> tuple[np.ndarray, ...]:
    order = np.lexsort((member_idx, distances, probe_idx))
    rank = np.arange(len(order)) - np.searchsorted(probe_idx[order], probe_idx[order])
    top_k = order[rank < count]
    return probe_idx[top_k], member_idx[top_k], distances[top_k]
