"""A log-frequency Bloom filter that stores approximate counts for large key sets in a few bits per key.

A count is quantised to a level on a logarithmic scale, and the pairs (key, 1) to (key, level) are inserted
into a Bloom filter. A lookup probes (key, 1), (key, 2), ... until the first miss (Talbot and Osborne,
2007). The level is never underestimated, and the probability of overestimating by ``d`` decays exponentially in ``d``.

The filter is partitioned by key into independent blocks so that it can be built in parallel. All
bits for a pair are in one machine word, so each probe takes a single memory access.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from riskloom.llm.arrays import offsets, expand_ranges
from riskloom.llm.hashing import mix64

# Gives a false positive rate of about 1% per probe.
BITS_PER_ENTRY = 12
_BITS_SET_PER_ENTRY = 5
# Levels 1 to 3 map to counts 1 to 3; after that, the lower bound grows by about 1.5x per level.
_LEVEL_LOWER_BOUNDS = np.unique(np.ceil(1.5 ** np.arange(108)).astype(np.int64))
_LEVEL_COUNTS = np.concatenate(
    [[0], np.sqrt(_LEVEL_LOWER_BOUNDS[:-1] * (_LEVEL_LOWER_BOUNDS[1:] - 1.0))]
)
MAX_LEVEL = len(_LEVEL_COUNTS) - 1


def quantise(counts: np.ndarray) -> np.ndarray:
    """Map each count to its log-scale level. A count of 0 maps to level 0."""
    return np.searchsorted(_LEVEL_LOWER_BOUNDS, counts, "right")


def dequantise(levels: np.ndarray) -> np.ndarray:
    """Estimate the count for each level as the geometric mean of its bounds."""
    return _LEVEL_COUNTS[levels]


def assign_blocks(keys: np.ndarray, num_blocks: int) -> np.ndarray:
    """Return each key's block index. The mapping is monotonic, so sorted keys are also sorted by block."""
    return ((keys >> 32) * np.uint64(num_blocks) >> 32).view(np.int64)


def _locate_bits(
    entries: np.ndarray, block_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index within the block and the bit mask for each entry (key + level)."""
    hashes = mix64(entries)
    masks = np.zeros_like(hashes)
    for i in range(_BITS_SET_PER_ENTRY):
        masks |= np.uint64(1) << (hashes >> 6 * i & 63)
    return ((hashes >> 32) * block_sizes >> 32).view(np.int64), masks


def build_block(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a filter block, as an array of 64-bit words, from distinct keys and their counts."""
    levels = quantise(counts)
    entries = np.repeat(keys, levels) + expand_ranges(1, levels).view(np.uint64)
    words = np.zeros(len(entries) * BITS_PER_ENTRY // 64 + 1, np.uint64)
    np.bitwise_or.at(words, *_locate_bits(entries, np.uint64(len(words))))
    return words


class FrequencyFilter(NamedTuple):
    """The concatenated words of all blocks and the size of each block. A block of size 0 is empty."""

    words: np.ndarray
    sizes: np.ndarray

    def levels(self, keys: np.ndarray, max_levels: np.ndarray) -> np.ndarray:
        """Look up each key's level, probing no higher than its entry in ``max_levels``."""
        levels = np.zeros(len(keys), np.int64)
        block_ids = assign_blocks(keys, len(self.sizes))
        starts = offsets(self.sizes)[block_ids]
        sizes = self.sizes.astype(np.uint64)[block_ids]
        active = np.flatnonzero((max_levels > 0) & (sizes > 0))
        level = 0
        while len(active):
            level += 1
            word_indices, masks = _locate_bits(
                keys[active] + np.uint64(level), sizes[active]
            )
            active = active[self.words[starts[active] + word_indices] & masks == masks]
            levels[active] = level
            active = active[max_levels[active] > level]
        return levels
