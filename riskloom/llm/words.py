"""Word tokenization and shingling for batches of texts. Words are delimited by ASCII whitespace."""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm.arrays import (
    flatten_binary_array,
    flatten_list_array,
    offsets,
    expand_ranges,
    sums,
)
from riskloom.llm.hashing import hash_slices, hash_strings, window_hashes

SHINGLE_WORDS = 5


class Words(NamedTuple):
    """Dictionary-encoded words of a batch of texts: codes into ``vocabulary`` and word counts per text."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_strings(self.vocabulary)[self.codes]

    def respelled(self, vocabulary: pa.Array) -> Words:
        """Replace the vocabulary, dropping words whose new entry is empty."""
        is_nonempty = (pc.binary_length(vocabulary).to_numpy() > 0)[self.codes]
        return Words(
            vocabulary, self.codes[is_nonempty], sums(is_nonempty, self.counts)
        )


class HashedWords(NamedTuple):
    """Word hashes and per-text word counts for a batch of texts, without a vocabulary."""

    values: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return self.values


class ShingleSets(NamedTuple):
    """The distinct shingles of each text in a batch as 64-bit hashes, sorted ascending within each text."""

    hashes: np.ndarray
    sizes: np.ndarray

    def each(self) -> list[np.ndarray]:
        """Return one view of ``hashes`` per text."""
        return [
            self.hashes[start:end]
            for start, end in pairwise(offsets(self.sizes).tolist())
        ]


def split_words(texts: pa.Array) -> Words:
    """Split texts into words without normalization. A null text has no words."""
    tokens, counts = flatten_list_array(pc.ascii_split_whitespace(texts))
    encoded = tokens.dictionary_encode()
    return Words(encoded.dictionary, encoded.indices.to_numpy(), counts).respelled(
        encoded.dictionary
    )


def split_lowercase_words(texts: pa.Array) -> Words:
    """Split texts into words, lowercasing ASCII letters only."""
    return split_words(pc.ascii_lower(texts))


def split_normalized_words(texts: pa.Array) -> Words:
    """Split texts into Unicode-lowercased words, keeping only letters, combining marks and digits."""
    words = split_lowercase_words(texts)
    return words.respelled(
        pc.replace_substring_regex(
            pc.utf8_lower(words.vocabulary), r"[^\pL\pM\pN]+", ""
        )
    )


def hash_words_with_spans(
    texts: pa.Array,
) -> tuple[HashedWords, np.ndarray, np.ndarray]:
    """Compute :func:`split_lowercase_words` hashes and :func:`word_spans` in one pass, without a vocabulary."""
    data, lengths = flatten_binary_array(pc.ascii_lower(texts))
    starts, ends, counts, text_starts = _find_word_spans(data, lengths)
    return (
        HashedWords(hash_slices(data, starts, ends), counts),
        starts - text_starts,
        ends - text_starts,
    )


def word_spans(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's start and exclusive end as byte offsets within its text."""
    starts, ends, _, text_starts = _find_word_spans(*flatten_binary_array(texts))
    return starts - text_starts, ends - text_starts


def _find_word_spans(
    data: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return word start and end offsets in ``data``, word counts per text, and the offset of each word's text."""
    bounds = offsets(lengths)
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[bounds] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    counts = np.diff(np.searchsorted(starts, bounds))
    return starts, ends, counts, np.repeat(bounds[:-1], counts)


def line_bounds(
    texts: pa.Array, words: Words | HashedWords, word_starts: np.ndarray
) -> np.ndarray:
    """Return the batch-wide index of each line's first word, followed by the total word count."""
    data, lengths = flatten_binary_array(texts)
    starts = word_starts + np.repeat(offsets(lengths)[:-1], words.counts)
    return np.union1d(
        np.searchsorted(starts, np.flatnonzero(data == ord("\n"))),
        offsets(words.counts),
    )


def build_shingle_sets(
    words: Words | HashedWords, width: int = SHINGLE_WORDS
) -> ShingleSets:
    """Build each text's set of ``width``-word shingles. A shorter text has one shingle, or none if it has no words."""
    padded_bounds = offsets(words.counts + width - 1)
    padded = np.zeros(padded_bounds[-1], np.uint64)
    padded[expand_ranges(padded_bounds[:-1], words.counts)] = words.hashes()
    counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    hashes = window_hashes(padded, width)[expand_ranges(padded_bounds[:-1], counts)]
    for text_hashes in ShingleSets(hashes, counts).each():
        text_hashes.sort()
    is_first_occurrence = np.ones(len(hashes), bool)
    is_first_occurrence[1:] = hashes[1:] != hashes[:-1]
    is_first_occurrence[offsets(counts)[:-1][counts > 0]] = True
    return ShingleSets(hashes[is_first_occurrence], sums(is_first_occurrence, counts))


def overlap(left: np.ndarray, right: np.ndarray) -> int:
    """Return the intersection size of two ascending arrays of distinct values."""
    if not len(right):
        return 0
    return np.count_nonzero(right.take(right.searchsorted(left), mode="clip") == left)
