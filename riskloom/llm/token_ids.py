"""Encode batches of texts as token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import string
from collections.abc import Callable
from itertools import batched, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from riskloom.llm.arrays import gather_ranges, offsets, sums
from riskloom.llm.words import split_words

# These steps guarantee that per-word encoding matches whole-text encoding: normalizers that never cross word
# boundaries, and a split into contractions, letters, single digits and other symbols that drops whitespace.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# A plain word is a run of these letters followed by a run of this punctuation. The steps above only lowercase and split it.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = '!"#$%&)*,.:;?'
_WORDS_PER_CALL = 128
_WORD_CACHE_SIZE = 800_000

Encoded = tuple[np.ndarray, np.ndarray]


def _is_plain_word(words: pa.Array) -> pa.Array:
    return pc.equal(pc.ascii_rtrim(pc.utf8_ltrim(words, _LETTERS), _PUNCTUATION), "")


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase plain words and split off their punctuation, as the tokenizer would, to improve deduplication."""
    letters = pc.utf8_lower(pc.ascii_rtrim(words, _PUNCTUATION))
    punctuation = pc.utf8_ltrim(words, _LETTERS)
    return pc.if_else(
        _is_plain_word(words),
        pc.binary_join_element_wise(letters, punctuation, pa.scalar(" ", words.type)),
        words,
    )


def _supports_per_word_encoding(description: dict) -> bool:
    added_tokens = [token["content"] for token in description["added_tokens"]]
    return (
        (description["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (description["pre_tokenizer"] or {}).get("pretokenizers")
        == _WORD_PRE_TOKENIZERS
        and description["model"].get("end_of_word_suffix") == "</w>"
        and all(
            token.split() == [token] and token.strip(_LETTERS + _PUNCTUATION)
            for token in added_tokens
        )
    )


def _take_encoded(encoded: Encoded, indices: np.ndarray) -> Encoded:
    ids, counts = encoded
    return (
        gather_ranges(ids, offsets(counts)[indices], counts[indices]),
        counts[indices],
    )


def _encode_by_word(texts: pa.Array, encode: Callable[[pa.Array], Encoded]) -> Encoded:
    """Encode each distinct word once, then assemble each text's token ids from the results."""
    words = split_words(texts)
    ids, tokens_per_word = _take_encoded(encode(words.vocabulary), words.codes)
    return ids, sums(tokens_per_word, words.counts)


def _encode_each(tokenizer: Tokenizer, texts: list[str]) -> Encoded:
    encodings = (
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
        for text in texts
    )
    id_lists = [np.array(encoding.ids, np.uint32) for encoding in encodings]
    return np.concatenate([np.empty(0, np.uint32), *id_lists]), np.fromiter(
        map(len, id_lists), np.int64
    )


class TokenEncoder:
    """Encoder that returns the same ids as ``tokenizers`` without added special tokens, truncation or padding.

    If the tokenizer lowercases text, drops whitespace and uses an end-of-word suffix, each distinct word is
    encoded only once, which is much faster. Results are kept in a bounded cache for later batches.
    """

    def __init__(self, description: str):
        self._tokenizer = Tokenizer.from_str(description)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _supports_per_word_encoding(json.loads(description))
        self._for_plain_words = Tokenizer(self._tokenizer.model)
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._for_plain_words.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), byte_level]
        )
        vocabulary = self._tokenizer.get_vocab()
        self._word_ends = np.array(
            [vocabulary[token] for token in vocabulary if token.endswith("</w>")]
        )
        self._slots: dict[str, int] = {}
        self._remembered = _encode_each(self._tokenizer, [])

    def encode(self, texts: pa.Array) -> Encoded:
        """Return the concatenated token ids and the token count of each text. Null texts have no tokens."""
        if not self._by_word:
            return _encode_each(self._tokenizer, texts.fill_null("").to_pylist())
        return _encode_by_word(
            texts,
            lambda words: _encode_by_word(_normalize_words(words), self._encode_words),
        )

    def _encode_words(self, vocabulary: pa.Array) -> Encoded:
        words = vocabulary.to_numpy(zero_copy_only=False)
        slots = np.fromiter(
            map(self._slots.get, words, repeat(-1)), np.int64, len(words)
        )
        cache_misses = np.flatnonzero(slots < 0)
        is_plain = _is_plain_word(vocabulary.take(cache_misses)).to_numpy(
            zero_copy_only=False
        ) & (words[cache_misses] != "")
        plain_idx = cache_misses[is_plain]
        other_idx = cache_misses[~is_plain]
        slots[np.concatenate([plain_idx, other_idx])] = len(self._slots) + np.arange(
            len(cache_misses)
        )
        parts = (
            self._remembered,
            self._encode_plain(words[plain_idx]),
            _encode_each(self._tokenizer, words[other_idx]),
        )
        encoded = tuple(map(np.concatenate, zip(*parts, strict=True)))
        # Frequent words tend to appear early, so cache the first words seen and never evict them.
        if len(self._slots) < _WORD_CACHE_SIZE:
            self._slots.update(
                zip(words[cache_misses], slots[cache_misses].tolist(), strict=True)
            )
            self._remembered = encoded
        return _take_encoded(encoded, slots)

    def _encode_plain(self, words: np.ndarray) -> Encoded:
        ids, _ = _encode_each(
            self._for_plain_words,
            [" ".join(batch) for batch in batched(words, _WORDS_PER_CALL)],
        )
        return ids, np.diff(np.flatnonzero(np.isin(ids, self._word_ends)), prepend=-1)
