"""Lattices of all segmentations of byte strings into vocabulary pieces, with N-best path search.

A forward Viterbi pass computes the best path score to each node. A backward A-star search uses these
scores as an exact heuristic, so complete paths are popped from its priority queue in score order
(Nagata, 1994). Scores are integers, which keeps ties exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

from riskloom.llm.arrays import index_in, offsets, parent_indices, expand_ranges, sums

NO_ALTERNATIVE_PATH = np.iinfo(np.int64).max


class PieceTrie(NamedTuple):
    """A byte trie rooted at node 0. ``steps[i]`` encodes the transition to node ``i + 1`` as ``256 * parent + byte``."""

    steps: np.ndarray
    piece_at: np.ndarray
    byte_pieces: np.ndarray
    scores: np.ndarray

    @classmethod
    def of(
        cls, pieces: Mapping[bytes, int], byte_pieces: np.ndarray, scores: np.ndarray
    ) -> PieceTrie:
        """Build a trie from a piece-to-id mapping, the fallback id of each byte and the score of each id."""
        prefixes = sorted(
            {piece[:end] for piece in pieces for end in range(len(piece) + 1)}
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        transitions = np.array(
            [256 * nodes[prefix[:-1]] + prefix[-1] for prefix in prefixes[1:]], np.int32
        )
        return cls(
            transitions,
            np.array([pieces.get(prefix, -1) for prefix in prefixes], np.int32),
            byte_pieces,
            scores,
        )

    def matches(
        self, data: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the byte offset, length and id of every match, with byte fallback for out-of-vocabulary characters."""
        remaining = np.repeat(lengths, lengths) - expand_ranges(0, lengths)
        positions = np.arange(len(data), dtype=np.int32)
        node = np.zeros(len(data), np.int32)
        results = []
        is_char_start = np.append(data & 0xC0 != 0x80, True)
        char_idx = np.cumsum(is_char_start)
        in_vocab = np.zeros(len(data) + 2, bool)
        while len(positions):
            size = len(results) + 1
            node = index_in(256 * node + data[positions + size - 1], self.steps) + 1
            piece = self.piece_at[node]
            starts = positions[piece >= 0]
            piece = piece[piece >= 0]
            results.append((starts, np.full(len(starts), size, np.int16), piece))
            in_vocab[
                char_idx[starts[char_idx[starts] == char_idx[starts + size - 1]]]
            ] = True
            can_extend = (node > 0) & (remaining[positions] > size)
            positions = positions[can_extend]
            node = node[can_extend]
        fallback_idx = np.flatnonzero(~in_vocab[char_idx[:-1]]).astype(np.int32)
        results.append(
            (
                fallback_idx,
                np.ones(len(fallback_idx), np.int16),
                self.byte_pieces[data[fallback_idx]],
            )
        )
        return tuple(map(np.concatenate, zip(*results, strict=True)))


class Lattice:
    """Lattices for a batch of short strings. A string of ``n`` bytes has ``n + 1`` nodes, and pieces are edges."""

    def __init__(self, trie: PieceTrie, data: np.ndarray, lengths: np.ndarray):
        self._bounds = offsets(lengths + 1)
        byte_offsets, sizes, pieces = trie.matches(data, lengths)
        tails = (np.arange(len(data)) + parent_indices(lengths)).astype(np.int32)[
            byte_offsets
        ]
        by_head = np.argsort(tails + sizes, kind="stable")
        heads = (tails + sizes)[by_head]
        self._tails = tails[by_head]
        self._pieces = pieces[by_head]
        self._weights = trie.scores[self._pieces]
        self._edges_into = offsets(np.bincount(heads, minlength=self._bounds[-1]))
        self._forward = self._viterbi(heads, expand_ranges(0, lengths + 1))
        self.scores = self._forward[self._bounds[1:] - 1]
        self.ids, self.counts, self.margins = self._trace_back(heads)

    def _viterbi(self, heads: np.ndarray, depths: np.ndarray) -> np.ndarray:
        """Compute the best path score to each node, one byte position per step, vectorized across all strings."""
        forward = np.where(depths == 0, 0, np.iinfo(np.int64).min // 2)
        head_depths = depths.astype(np.min_scalar_type(depths.max(initial=0)))[heads]
        by_depth = np.argsort(head_depths, kind="stable")
        for edges in np.split(by_depth, np.cumsum(np.bincount(head_depths))):
            np.maximum.at(
                forward,
                heads[edges],
                forward[self._tails[edges]] + self._weights[edges],
            )
        return forward

    def _trace_back(
        self, heads: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each best path's piece ids, piece count and score margin over the second-best path."""
        slack = self._forward[heads] - self._forward[self._tails] - self._weights
        tight_edges = np.flatnonzero(slack == 0)
        selected_edges = tight_edges[np.diff(heads[tight_edges], append=-1) != 0]
        best_edge = np.full(len(self._forward), -1)
        on_path = np.zeros(len(self._forward), bool)
        best_edge[heads[selected_edges]] = selected_edges
        nodes = self._bounds[1:] - 1
        while len(nodes := nodes[best_edge[nodes] >= 0]):
            on_path[nodes] = True
            nodes = self._tails[best_edge[nodes]]

        # The second-best path last rejoins the best path through the off-path edge with the least slack.
        slack[selected_edges] = NO_ALTERNATIVE_PATH
        incoming = np.flatnonzero(on_path[heads])
        margins = np.full(len(self._forward), NO_ALTERNATIVE_PATH)
        np.minimum.at(margins, heads[incoming], slack[incoming])
        counts = sums(on_path, np.diff(self._bounds))
        return (
            self._pieces[best_edge[on_path]],
            counts,
            np.minimum.reduceat(margins, self._bounds[:-1]),
        )

    def best_paths(
        self, string_idx: int, n_best: int
    ) -> list[tuple[int, tuple[int, ...]]]:
        """Return the score and piece ids of up to ``n_best`` top paths for one string, using backward A-star search."""
        start = int(self._bounds[string_idx])
        end = int(self._bounds[string_idx + 1]) - 1
        # Break ties in favor of the node closest to the start, so tied paths do not blow up the search.
        queue = [(-int(self._forward[end]), end, 0, 0, None)]
        paths = []
        push_count = 0
        while queue and len(paths) < n_best:
            _, node, _, suffix_score, path = heapq.heappop(queue)
            if node == start:
                paths.append((suffix_score, _backtrack(path)))
                continue
            edges = slice(self._edges_into[node], self._edges_into[node + 1])
            tails = self._tails[edges]
            columns = (
                tails,
                self._forward[tails],
                self._weights[edges],
                self._pieces[edges],
            )
            for tail, prefix_score, weight, piece in zip(
                *(column.tolist() for column in columns), strict=True
            ):
                push_count += 1
                heapq.heappush(
                    queue,
                    (
                        -(prefix_score + weight + suffix_score),
                        tail,
                        push_count,
                        weight + suffix_score,
                        (piece, path),
                    ),
                )
        return paths


def _backtrack(path: tuple | None) -> tuple[int, ...]:
    pieces = []
    while path:
        piece, path = path
        pieces.append(piece)
    return tuple(pieces)
