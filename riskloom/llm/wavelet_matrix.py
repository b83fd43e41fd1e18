"""Wavelet matrix: a sequence of ids stored as bit planes that support access, rank and select without unpacking.

Plane 0 holds the most significant bit of every id. The ids are then stably partitioned, zeros first, and
the next plane holds their next bit (Claude and Navarro, 2012). A rank query maps a position from one
plane to the next, so every operation takes one step per bit of an id.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS
_SELECT_BATCH_SIZE = 1 << 16
# Small enough for a batch of positions to stay in the CPU cache while the ids are reordered.
_MOVE_BATCH_SIZE = 1 << 16


class BitPlane:
    """A bit vector in 512-bit blocks with cumulative popcounts, giving constant-time rank for 6% space overhead."""

    def __init__(self, packed: bytes, length: int):
        self.packed, self._length = packed, length
        self._blocks = np.frombuffer(packed, "<u8").reshape(-1, _BLOCK_WORDS)
        popcounts = np.bitwise_count(self._blocks).sum(axis=1, dtype=np.int32)
        self._ones_before = np.cumsum(popcounts, dtype=np.int32) - popcounts
        self.zeros = length - int(popcounts.sum())

    @classmethod
    def of(cls, bits: np.ndarray) -> BitPlane:
        """Pack a boolean array, with padding so that rank can be queried at ``len(bits)``."""
        num_bytes = (len(bits) // _BLOCK_BITS + 1) * _BLOCK_BITS // 8
        return cls(
            np.packbits(bits, bitorder="little").tobytes().ljust(num_bytes, b"\0"),
            len(bits),
        )

    def bits(self) -> np.ndarray:
        """Unpack all bits into a boolean array."""
        return np.unpackbits(
            self._blocks.view(np.uint8), count=self._length, bitorder="little"
        ).view(bool)

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return self._blocks.view(np.uint8).take(positions >> 3) >> (positions & 7) & 1

    def rank(self, bits: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of the given bit before each position."""
        block, bit_offset = np.divmod(positions, _BLOCK_BITS)
        prefix_lengths = np.clip(
            bit_offset[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64
        ).astype(np.uint64)
        prefix_bits = self._blocks[block] << (np.uint64(64) - prefix_lengths)
        ones = self._ones_before[block] + np.bitwise_count(prefix_bits).sum(
            axis=1, dtype=np.int64
        )
        return np.where(bits, ones, positions - ones)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each zero-based k in ``ranks``."""
        block_ranks = (
            self._ones_before
            if bit
            else _BLOCK_BITS * np.arange(len(self._blocks)) - self._ones_before
        )
        block = np.searchsorted(block_ranks, ranks, "right") - 1
        words = self._blocks[block] if bit else ~self._blocks[block]
        word_idx, rank_in_word = _locate_ranks(
            np.bitwise_count(words), ranks - block_ranks[block]
        )
        target_words = np.take_along_axis(words, word_idx[:, None], axis=1)
        bit_offset, _ = _locate_ranks(
            np.unpackbits(target_words.view(np.uint8), axis=1, bitorder="little"),
            rank_in_word,
        )
        return _BLOCK_BITS * block + 64 * word_idx + bit_offset


def _locate_ranks(
    counts: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``counts``, return the column containing the given rank and the rank within that column."""
    is_before = np.cumsum(counts, axis=1, dtype=np.int16) <= ranks[:, None]
    return is_before.sum(axis=1), ranks - (counts * is_before).sum(
        axis=1, dtype=np.int64
    )


def _iter_positions_by_bit(bits: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the positions of the zeros, then of the ones, in batches of (start, offsets from start)."""
    for mask in (~bits, bits):
        for start in range(0, len(bits) + 1, _MOVE_BATCH_SIZE):
            yield start, np.flatnonzero(mask[start : start + _MOVE_BATCH_SIZE])


class WaveletMatrix(NamedTuple):
    """A sequence of ``length`` ids, stored as one plane per bit."""

    planes: tuple[BitPlane, ...]
    length: int

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        """Build the matrix with the minimum number of planes needed for the largest id."""
        max_id, planes = int(ids.max(initial=1)), []
        ids = ids.astype(np.min_scalar_type(max_id))
        for shift in reversed(range(max_id.bit_length())):
            bits = (ids & (1 << shift)) != 0
            planes.append(BitPlane.of(bits))
            if shift:
                low_bits = ids.astype(np.min_scalar_type((1 << shift) - 1), copy=False)
                ids = np.concatenate(
                    [
                        low_bits[start:].take(idx, mode="clip")
                        for start, idx in _iter_positions_by_bit(bits)
                    ]
                )
        return cls(tuple(planes), len(ids))

    def ids(self) -> np.ndarray:
        """Decode the full sequence by inverting each plane's permutation."""
        ids = np.zeros(self.length, np.uint8)
        for shift, plane in enumerate(reversed(self.planes)):
            remaining = ids.astype(np.min_scalar_type(1 << shift), copy=False)
            remaining[plane.zeros :] |= 1 << shift
            ids = np.empty_like(remaining)
            for start, idx in _iter_positions_by_bit(plane.bits()):
                ids[start:][idx], remaining = (
                    remaining[: len(idx)],
                    remaining[len(idx) :],
                )
        return ids

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the id at each position."""
        ids = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.at(positions)
            ids = 2 * ids + bits
            positions = plane.rank(bits, positions) + bits * plane.zeros
        return ids

    def _descend(self, ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map each position through the planes using its id's bits. After the last plane, equal ids are adjacent."""
        for shift, plane in zip(
            reversed(range(len(self.planes))), self.planes, strict=True
        ):
            bits = ids >> shift & 1
            positions = plane.rank(bits, positions) + bits * plane.zeros
        return positions

    def rank(self, ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each id before the corresponding position."""
        counts = self._descend(ids, positions) - self._descend(
            ids, np.zeros_like(positions)
        )
        return np.where(ids >> len(self.planes) == 0, counts, 0)

    def select(self, token: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``token`` for each zero-based k in ``ranks``."""
        positions = self._descend(np.array([token]), np.array([0])) + ranks
        for shift, plane in enumerate(reversed(self.planes)):
            bit = token >> shift & 1
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def positions(self, token: int) -> np.ndarray:
        """Return all positions of ``token`` in ascending order."""
        (count,) = self.rank(np.array([token]), np.array([self.length]))
        batches = np.array_split(np.arange(count), count // _SELECT_BATCH_SIZE + 1)
        return np.concatenate([self.select(token, ranks) for ranks in batches])
