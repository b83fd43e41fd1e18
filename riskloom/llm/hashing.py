"""Vectorized hashing of strings and sliding windows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

# The two multipliers of the SplitMix64 finalizer.
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_LOW_32_MASK = np.uint64(0xFFFFFFFF)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finalizer."""
    mixed = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def odd_multipliers(count: int) -> np.ndarray:
    """Return deterministic pseudorandom odd numbers. Multiplying by an odd number is a bijection at any bit width."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64)) | 1


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each string."""
    as_bytes = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, as_bytes), np.uint64, len(strings))


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash byte slices like :func:`hash_strings`, avoiding a per-slice Python call for lengths of 1 to 16 bytes.

    XXH3 has a short-input formula for each of three length ranges; the constants come from its specification.
    """
    padded = data.tobytes() + bytes(8)
    lengths = ends - starts
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=1)
    hashes = np.empty(len(starts), np.uint64)

    def select_by_length(
        min_length: int, max_length: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        idx = np.flatnonzero((lengths >= min_length) & (lengths <= max_length))
        return idx, uint64_view[starts[idx]], lengths[idx].astype(np.uint64)

    idx, head, size = select_by_length(1, 3)
    keyed = (
        (head & 255) << 16
        | (head >> (size >> 1 << 3) & 255) << 24
        | head >> (size - 1 << 3) & 255
        | size << 8
    )
    keyed = (keyed ^ 0x87275A9B) * 0xC2B2AE3D27D4EB4F
    keyed = (keyed ^ keyed >> 29) * 0x165667B19E3779F9
    hashes[idx] = keyed ^ keyed >> 32

    idx, head, size = select_by_length(4, 8)
    keyed = (head << 32 | head >> (size - 4 << 3) & _LOW_32_MASK) ^ 0xC73AB174C5ECD5A2
    keyed = (
        keyed ^ (keyed << 49 | keyed >> 15) ^ (keyed << 24 | keyed >> 40)
    ) * 0x9FB21C651E98DF25
    keyed = (keyed ^ ((keyed >> 35) + size)) * 0x9FB21C651E98DF25
    hashes[idx] = keyed ^ keyed >> 28

    idx, head, size = select_by_length(9, 16)
    head = head ^ 0x6782737BEA4239B9
    tail = uint64_view[ends[idx] - 8] ^ 0xAF56BC3B0996523A
    keyed = size + head.byteswap() + tail + ((head * tail) ^ _multiply_high(head, tail))
    keyed = (keyed ^ keyed >> 37) * 0x165667919E3779F9
    hashes[idx] = keyed ^ keyed >> 32

    idx = np.flatnonzero((lengths < 1) | (lengths > 16))
    hashes[idx] = [
        xxhash.xxh3_64_intdigest(padded[a:b])
        for a, b in zip(starts[idx].tolist(), ends[idx].tolist())
    ]
    return hashes


def _multiply_high(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the upper 64 bits of each 128-bit product."""
    (left_high, left_low), (right_high, right_low) = (
        (x >> 32, x & _LOW_32_MASK) for x in (left, right)
    )
    middle = left_high * right_low + (left_low * right_low >> 32)
    return (
        left_high * right_high
        + (middle >> 32)
        + (left_low * right_high + (middle & _LOW_32_MASK) >> 32)
    )


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``width`` values, indexed by start position."""
    hashes = values.astype(np.uint64, copy=False)
    current_width = 1
    for multiplier in odd_multipliers((width - 1).bit_length()):
        step = min(current_width, width - current_width)
        hashes = hashes[:-step] * multiplier + hashes[step:]
        current_width += step
    return mix64(hashes)


def minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the minimum in each sliding window of ``width`` hashes, taking the leftmost on ties.

    The selection depends only on the window's contents, so identical windows select the same relative position.
    """
    minima = (hashes & ~_LOW_32_MASK) | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return (minima & _LOW_32_MASK).view(np.int64)
