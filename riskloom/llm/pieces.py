"""SentencePiece N-best encoding and decoding of full texts.

No piece crosses the start of a run of spaces, so a text's lattice is a chain of word lattices, and each
distinct word in a batch is searched once. The chain's N best paths differ from the best path only in the
N - 1 words with the smallest margin over their second-best segmentation, so only those need A-star search.
"""

from __future__ import annotations

import heapq
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten_binary_array,
    flatten_list_array,
    gather_ranges,
    offsets,
    sums,
)
from riskloom.llm.batches import computed_column
from riskloom.llm.piece_lattice import NO_ALTERNATIVE_PATH, Lattice, PieceTrie

N_BEST = 3

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_SPACE = ord(" ")
_SCORE_UNIT = 1e-6
_SEGMENTATIONS_TYPE = "array<struct<score: double, ids: array<int>>>"
_CHUNK_BYTES = 3 << 19
_IDS_PER_CHUNK = 1 << 19


class PieceModel(NamedTuple):
    """A SentencePiece vocabulary: a trie for encoding and the concatenated bytes of all pieces for decoding."""

    trie: PieceTrie
    spellings: np.ndarray
    lengths: np.ndarray

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Load a model that has byte fallback and applies no normalization other than adding a leading space.

        A unigram model's scores are log probabilities. A BPE model stores merge ranks instead, so the piece
        of rank ``r`` is assigned a probability proportional to ``1 / r`` (Zipf's law). The best path then
        uses the model's ids and decodes to the same text, but may differ from the result of BPE merging.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        byte_pieces = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        normal_ids = [
            piece_id
            for piece_id in ids
            if not any(check(piece_id) for check in special_checks)
        ]
        id_to_bytes = {
            piece_id: model.id_to_piece(piece_id).replace(_SPACE_MARK, " ").encode()
            for piece_id in normal_ids
        }
        probe = "A  \t\N{LATIN SMALL LIGATURE FI} "
        if (
            not all(map(model.is_byte, byte_pieces.tolist()))
            or model.normalize(probe) != f" {probe}".replace(" ", _SPACE_MARK)
            or any(b" " in piece.lstrip(b" ") for piece in id_to_bytes.values())
        ):
            raise ValueError(
                f"{path} has no byte fallback, rewrites its input, or has pieces of several words."
            )

        scores = np.array([model.get_score(piece_id) for piece_id in normal_ids])
        if np.all(scores == np.rint(scores)):
            zipf_weights = 1 / np.arange(1, len(scores) + 1)
            scores = np.log(zipf_weights / zipf_weights.sum())
        weights = np.full(len(ids), scores.min())
        weights[normal_ids] = scores
        bytes_to_id = {piece: piece_id for piece_id, piece in id_to_bytes.items()}
        trie = PieceTrie.of(
            bytes_to_id, byte_pieces, np.rint(weights / _SCORE_UNIT).astype(np.int64)
        )
        id_to_bytes |= {
            piece_id: bytes([byte])
            for byte, piece_id in enumerate(byte_pieces.tolist())
        }
        return cls(
            trie,
            *flatten_binary_array(
                pa.array([id_to_bytes.get(piece_id, b"") for piece_id in ids])
            ),
        )

    def log_probability(self, ids: list[int]) -> float:
        """Return the log probability of a sequence of piece ids."""
        return float(self.trie.scores[ids].sum() * _SCORE_UNIT)

    def encode(self, text: Column | str, n_best: int = N_BEST) -> Column:
        """Return the full text's ``n_best`` most likely segmentations, best first, as ``score`` and ``ids`` structs.

        If fewer exist, all are returned; a null or empty text has one segmentation with no ids. Tie-breaking
        depends only on the text, so identical texts get identical results. Each decodes to exactly the input.
        """
        kernel = partial(_encode_n_best, self.trie, n_best)
        return computed_column(
            [F.make_valid_utf8(text)], kernel, _SEGMENTATIONS_TYPE, _CHUNK_BYTES
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of ids. A null array gives an empty string; null, control and unknown ids are skipped."""
        return computed_column(
            [ids],
            partial(_decode_ids, self.spellings, self.lengths),
            "string",
            _IDS_PER_CHUNK,
        )

    def encode_documents(self, docs: DataFrame, n_best: int = N_BEST) -> DataFrame:
        """Return ``doc_id``, the best ``ids`` with ``n_tokens`` and ``score``, ``alternatives`` and ``restored``.

        ``alternatives`` holds the next-best segmentations, and ``restored`` is true if the ids decode to the
        original text. Each row is encoded independently, regardless of its id; other columns are ignored.
        """

        # Encoding and decoding in one step takes one Python worker per task instead of two.
        def encode_and_verify(texts: pa.Array) -> pa.StructArray:
            ranked = _encode_n_best(self.trie, n_best, texts)
            decoded = _decode_ids(
                self.spellings,
                self.lengths,
                ranked.values.field("ids").take(ranked.offsets[:-1]),
            )
            return pa.StructArray.from_arrays(
                [ranked, pc.equal(decoded, texts.fill_null(""))], ["ranked", "restored"]
            )

        result_type = f"struct<ranked: {_SEGMENTATIONS_TYPE}, restored: boolean>"
        result = computed_column(
            [F.make_valid_utf8("text")], encode_and_verify, result_type, _CHUNK_BYTES
        )
        encoded = docs.select("doc_id", result.alias("result")).select(
            "doc_id", "result.*"
        )
        with_best_ids = encoded.withColumn("ids", F.col("ranked")[0].ids)
        return with_best_ids.select(
            "doc_id",
            "ids",
            F.size("ids").cast("long").alias("n_tokens"),
            F.col("ranked")[0].score.alias("score"),
            F.slice("ranked", 2, n_best).alias("alternatives"),
            "restored",
        )


def _split_before_spaces(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Prepend a space to each non-empty text and split it before each run of spaces."""
    data, lengths = flatten_binary_array(texts)
    data = np.insert(data, offsets(lengths)[:-1][lengths > 0], _SPACE)
    bounds = offsets(lengths + (lengths > 0))
    is_word_start = np.append(data == _SPACE, True)
    is_word_start[1:-1] &= data[:-1] != _SPACE
    is_word_start[bounds] = True
    splits = np.flatnonzero(is_word_start)
    return to_binary_array(data, np.diff(splits)).dictionary_encode(), np.diff(
        np.searchsorted(splits, bounds)
    )


def _encode_n_best(trie: PieceTrie, n_best: int, texts: pa.Array) -> pa.ListArray:
    if n_best < 1:
        raise ValueError("At least one segmentation has to be asked for.")
    words, word_counts = _split_before_spaces(texts)
    lattice = Lattice(trie, *flatten_binary_array(words.dictionary))
    codes = words.indices.to_numpy()
    best_ids = gather_ranges(
        lattice.ids, offsets(lattice.counts)[codes], lattice.counts[codes]
    )
    id_bounds = offsets(lattice.counts[codes])
    word_bounds = offsets(word_counts)
    margins = lattice.margins[codes]
    get_best_paths = cache(lambda code: lattice.best_paths(code, n_best))

    scores, id_lists, candidate_counts = [], [], []
    for start, end, best_score in zip(
        word_bounds, word_bounds[1:], sums(lattice.scores[codes], word_counts)
    ):
        low_margin_words = (
            start + np.argsort(margins[start:end], kind="stable")[: n_best - 1]
        )
        candidates = [(best_score, ())]
        for word_idx in sorted(
            low_margin_words[margins[low_margin_words] < NO_ALTERNATIVE_PATH].tolist()
        ):
            paths = get_best_paths(codes[word_idx])
            expanded = [
                (total + score - paths[0][0], (*substitutions, (word_idx, path)))
                for total, substitutions in candidates
                for score, path in paths
            ]
            candidates = heapq.nlargest(
                n_best, expanded, key=lambda candidate: candidate[0]
            )
        for total, substitutions in candidates:
            parts, cursor = [], start
            for word_idx, path in substitutions:
                parts += best_ids[id_bounds[cursor] : id_bounds[word_idx]], np.array(
                    path, np.int32
                )
                cursor = word_idx + 1
            id_lists.append(
                np.concatenate([*parts, best_ids[id_bounds[cursor] : id_bounds[end]]])
            )
            scores.append(total * _SCORE_UNIT)
        candidate_counts.append(len(candidates))
    ids = to_list_array(
        np.concatenate(id_lists), np.array([len(ids) for ids in id_lists])
    )
    return to_list_array(
        pa.StructArray.from_arrays([pa.array(scores), ids], ["score", "ids"]),
        np.array(candidate_counts),
    )


def _decode_ids(
    spellings: np.ndarray, lengths: np.ndarray, id_lists: pa.ListArray
) -> pa.Array:
    ids, id_counts = flatten_list_array(id_lists)
    ids = ids.fill_null(-1).to_numpy()
    ids = np.where((ids >= 0) & (ids < len(lengths)), ids, len(lengths))
    sizes = np.append(lengths, 0)[ids]
    texts = to_binary_array(
        gather_ranges(spellings, offsets(lengths)[ids], sizes), sums(sizes, id_counts)
    )
    return pa.array(
        [text.decode(errors="replace").removeprefix(" ") for text in texts.to_pylist()],
        pa.string(),
    )
