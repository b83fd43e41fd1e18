"""MinHash and min-max signatures of shingle sets, with LSH banding for similarity search."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from riskloom.llm.arrays import to_list_array, offsets, parent_indices, chunk_by_size
from riskloom.llm.batches import Arrays
from riskloom.llm.hashing import mix64, odd_multipliers
from riskloom.llm.words import ShingleSets

SKETCH_SCHEMA = "size long, fingerprint binary, bitmap array<long>, buckets array<long>"

# Chunk size that keeps the permuted values in the CPU cache between the write and the reduction.
_CACHED_SHINGLES = 1 << 16


class Banding(NamedTuple):
    """LSH parameters for a signature of ``bands * rows`` values. Two sets collide if any band matches in full."""

    bands: int
    rows: int

    @classmethod
    def tuned(
        cls, similarity: float, recall: float, max_signature_length: int
    ) -> Banding:
        """Return the most selective banding within the length limit that reaches ``recall`` at ``similarity``."""
        if not (0 < similarity <= 1 and 0 < recall < 1):
            raise ValueError(
                "The similarity has to lie in (0, 1] and the recall in (0, 1)."
            )
        for rows in range(max_signature_length, 0, -1):
            for bands in range(1, max_signature_length // rows + 1):
                if cls(bands, rows).collision_chance(similarity) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_signature_length} values cannot reach a recall of {recall} at a similarity of {similarity}."
        )

    def collision_chance(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity share a bucket."""
        return 1 - (1 - similarity**self.rows) ** self.bands


def _compute_signatures(
    sets: ShingleSets, permutations: int, reducers: tuple[np.ufunc, ...]
) -> np.ndarray:
    non_empty = np.flatnonzero(sets.sizes)
    bounds = offsets(sets.sizes[non_empty])
    values = sets.hashes.astype(np.uint32)
    multipliers = odd_multipliers(permutations).astype(np.uint32)
    extrema = np.empty((len(reducers), permutations, len(non_empty)), np.uint32)
    for start, end in chunk_by_size(sets.sizes[non_empty], _CACHED_SHINGLES):
        chunk = values[bounds[start] : bounds[end]]
        set_starts = bounds[start:end] - bounds[start]
        permuted = np.empty_like(chunk)
        for permutation, multiplier in enumerate(multipliers):
            np.multiply(chunk, multiplier, out=permuted)
            for reducer_idx, reducer in enumerate(reducers):
                reducer.reduceat(
                    permuted,
                    set_starts,
                    out=extrema[reducer_idx, permutation, start:end],
                )
    signatures = np.zeros((len(reducers) * permutations, len(sets.sizes)), np.uint32)
    signatures[:, non_empty] = np.concatenate(extrema)
    return signatures


def min_signatures(sets: ShingleSets, length: int) -> np.ndarray:
    """Return one MinHash signature column per set: its minimum under each of ``length`` permutations."""
    return _compute_signatures(sets, length, (np.minimum,))


def min_max_signatures(sets: ShingleSets, length: int) -> np.ndarray:
    """Return one signature column per set: its minima under ``length / 2`` permutations, followed by its maxima.

    The probability that two sets share a minimum, or a maximum, equals their Jaccard similarity. The two are
    sampled without replacement, so the fraction of matching values has slightly lower variance than with
    ``length`` minima, at half the hashing cost (Ji et al., 2013, "Min-Max Hash for Jaccard Similarity").
    """
    return _compute_signatures(sets, math.ceil(length / 2), (np.minimum, np.maximum))[
        :length
    ]


def build_sketches(
    sets: ShingleSets, signatures: np.ndarray, banding: Banding, bitmap_words: int
) -> Arrays:
    """Build the ``SKETCH_SCHEMA`` columns: each set's size, 128-bit fingerprint, bitmap and LSH buckets.

    Each element toggles one bit of the bitmap. Shared elements cancel out, so the Hamming distance between two
    bitmaps is at most the size of the sets' symmetric difference (Sandes et al., 2020, "Bitmap Filter").
    """
    n_sets = len(sets.sizes)
    buckets = odd_multipliers(banding.bands)[:, None]
    for row in signatures.reshape(banding.bands, banding.rows, n_sets).swapaxes(0, 1):
        buckets = mix64(buckets + row)
    bitmaps, (word, bit) = np.zeros(n_sets * bitmap_words, np.uint64), np.divmod(
        sets.hashes >> 32, 64
    )
    np.bitwise_xor.at(
        bitmaps,
        bitmap_words * parent_indices(sets.sizes) + word.view(np.int64) % bitmap_words,
        1 << bit,
    )
    return [
        sets.sizes,
        pa.array(map(xxhash.xxh3_128_digest, sets.each()), pa.binary()),
        to_list_array(bitmaps.view(np.int64), np.full(n_sets, bitmap_words)),
        to_list_array(buckets.T.ravel().view(np.int64), np.full(n_sets, banding.bands)),
    ]
