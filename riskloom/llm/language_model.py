"""An n-gram language model that stores counts over the full training corpus in log-frequency Bloom filters.

Tokens are ASCII-lowercased words followed by an end token, and are identified by 64-bit hashes.

All n-grams are stored, including singletons. With count ``c``, ``N`` total tokens and vocabulary size ``V``,
the unigram probability is ``(c + V / (V + 1)) / (N + V)``. Given a context ``h`` with ``c(h) > 0``, the probability
is ``w * c(h, token) / c(h)`` plus ``1 - w`` times the probability given the next shorter context (Jelinek
and Mercer, 1980). Counts are not discounted, so no probability mass is lost. The exception is scoring a training
text, where the current occurrence is subtracted from each count (leave-one-out) so it cannot inflate its own score.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten_binary_array,
    flatten_list_array,
    index_in,
    offsets,
    expand_ranges,
    sums,
)
from riskloom.llm.batches import (
    PORTION_BYTES,
    arrow_schema,
    to_record_batch,
    map_portions,
)
from riskloom.llm.corpus import bulk_join, deduplicate_by_doc_id
from riskloom.llm.frequency_filter import (
    MAX_LEVEL,
    FrequencyFilter,
    assign_blocks,
    build_block,
    dequantise,
)
from riskloom.llm.hashing import mix64
from riskloom.llm.words import split_lowercase_words
from riskloom.operators.columns import union_all
from riskloom.workspace import materialize, materialized

ORDER = 3
CONTEXT_WEIGHT = 0.25
BASE_SMOOTHING = 0.1
MAX_BROADCAST_BYTES = 128 << 20
MAX_BROADCAST_WORDS = 1 << 22

_END_TOKEN = 0
_COUNT_BYTES = 16
_TOKENS_PER_BLOCK = 500_000
_CHUNK_BYTES = 4 << 20
# Per-row overhead, so that empty documents also count toward the bundle size.
_ROW_BYTES = 16
# The n-gram keys are several times larger than the stored texts, so they are shuffled in multiple passes.
_NUM_PASSES = 4
_PACKED_COUNTS_SCHEMA = "block long, keys binary, repeats binary"
_LOOKUP_REQUEST_SCHEMA = "bundle long, n long, block long, keys binary"
_LOOKUP_RESPONSE_SCHEMA = "bundle long, n long, block long, levels binary"
_SCORES_SCHEMA = "doc_id long, n_tokens long, score double, frequent_sum double, other_tokens array<long>"

# Maps (n, all n-gram keys in a batch of texts, maximum level per key) to the level of each key.
LevelLookup = Callable[[int, np.ndarray, np.ndarray], np.ndarray]


class _TokenBatch(NamedTuple):
    """Tokens for a batch of texts. Each text is prefixed with an end token that is used only as context."""

    hashes: np.ndarray
    places: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _TokenBatch:
        words = split_lowercase_words(texts)
        bounds = offsets(words.counts + 2)
        hashes = np.full(bounds[-1], _END_TOKEN, np.uint64)
        hashes[expand_ranges(bounds[:-1] + 1, words.counts)] = words.hashes()
        return cls(hashes, expand_ranges(0, words.counts + 2), words.counts + 1)

    def ngrams(self) -> Iterator[np.ndarray]:
        """Yield the keys of the n-grams ending at each token for n = 1, 2, ...; keys are valid from position ``n - 1``."""
        keys = self.hashes
        while True:
            yield keys
            keys = mix64(np.roll(keys, 1) + np.uint64(1)) + self.hashes


class LanguageModel(NamedTuple):
    """Materialized model tables: the exact ``count`` per ``token`` and the filter blocks for each n-gram order."""

    vocabulary: DataFrame
    filters: DataFrame
    order: int
    blocks: int
    tokens: int
    distinct_tokens: int


def train_language_model(docs: DataFrame, order: int = ORDER) -> LanguageModel:
    """Train a model by counting all n-grams of up to ``order`` tokens across the documents.

    A null or empty text counts as one end token, and long texts are not truncated. Null and duplicate ids are handled
    by :func:`~riskloom.llm.corpus.deduplicate_by_doc_id`. A model trained on no texts scores every document as 0.
    """
    texts = deduplicate_by_doc_id(docs).select("text")
    vocabulary = _build_vocabulary(texts)
    num_tokens, vocab_size = vocabulary.agg(
        F.zeroifnull(F.sum("count")), F.count("*")
    ).first()
    num_blocks = num_tokens // _TOKENS_PER_BLOCK + 1
    packed_counts = {
        1: vocabulary.mapInArrow(
            partial(_pack_vocabulary_counts, num_blocks), _PACKED_COUNTS_SCHEMA
        )
    }
    for n in range(2, order + 1):
        packed_counts[n] = map_portions(
            texts,
            partial(_pack_ngram_counts, n, num_blocks),
            _PACKED_COUNTS_SCHEMA,
            _CHUNK_BYTES,
        )
    filters = union_all(
        _build_filter_blocks(counts_df, n) for n, counts_df in packed_counts.items()
    )
    return LanguageModel(vocabulary, filters, order, num_blocks, num_tokens, vocab_size)


def _count_ngrams(n: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    tokens = _TokenBatch.of(texts)
    keys = next(islice(tokens.ngrams(), n - 1, None))
    return np.unique(keys[tokens.places >= max(n - 1, 1)], return_counts=True)


@materialized
def _build_vocabulary(texts: DataFrame) -> DataFrame:
    def count_tokens(texts: pa.Array):
        keys, counts = _count_ngrams(1, texts)
        return keys.view(np.int64), counts

    partial_counts = map_portions(
        texts, count_tokens, "token long, count long", _CHUNK_BYTES
    )
    return partial_counts.groupBy("token").agg(F.sum("count").alias("count"))


def _pack_by_block(
    keys: np.ndarray, counts: np.ndarray, blocks: int
) -> list[np.ndarray | pa.Array]:
    """Pack sorted keys into one row per block, holding all its keys plus (key, count) pairs for counts above 1.

    Counts are pre-aggregated per chunk of text, so a frequent n-gram does not skew its block.
    """
    block_ids, keys_per_block = np.unique(
        assign_blocks(keys, blocks), return_counts=True
    )
    is_repeated = counts > 1
    pairs = np.column_stack(
        [keys[is_repeated], counts[is_repeated].view(np.uint64)]
    ).ravel()
    packed_keys = to_binary_array(keys.view(np.uint8), 8 * keys_per_block)
    return [
        block_ids,
        packed_keys,
        to_binary_array(pairs.view(np.uint8), 16 * sums(is_repeated, keys_per_block)),
    ]


def _pack_ngram_counts(
    n: int, blocks: int, texts: pa.Array
) -> list[np.ndarray | pa.Array]:
    return _pack_by_block(*_count_ngrams(n, texts), blocks)


def _pack_vocabulary_counts(
    blocks: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch["token"].to_numpy().view(np.uint64)
        counts = batch["count"].to_numpy()
        sort_order = np.argsort(keys)
        yield pa.record_batch(
            _pack_by_block(keys[sort_order], counts[sort_order], blocks),
            ["block", "keys", "repeats"],
        )


def _to_uint8_array(column: pa.ChunkedArray) -> np.ndarray:
    chunks = (flatten_binary_array(chunk)[0] for chunk in column.chunks)
    return np.concatenate([np.empty(0, np.uint8), *chunks])


def _to_uint64_array(column: pa.ChunkedArray) -> np.ndarray:
    return _to_uint8_array(column).view(np.uint64)


@materialized
def _build_filter_blocks(dealt: DataFrame, n: int) -> DataFrame:
    def build_block_row(rows: pa.Table) -> pa.Table:
        keys, counts = np.unique(_to_uint64_array(rows["keys"]), return_counts=True)
        repeated_keys, repeat_counts = (
            _to_uint64_array(rows["repeats"]).reshape(-1, 2).T
        )
        np.add.at(
            counts,
            np.searchsorted(keys, repeated_keys),
            repeat_counts.astype(np.int64) - 1,
        )
        return pa.table(
            {
                "n": [n],
                "block": rows["block"][:1],
                "words": [build_block(keys, counts).tobytes()],
            }
        )

    return dealt.groupBy("block").applyInArrow(
        build_block_row, "n long, block long, words binary"
    )


@materialized
def score_documents(
    docs: DataFrame,
    model: LanguageModel,
    context_weight: float = CONTEXT_WEIGHT,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
    in_training: Column | bool = False,
) -> DataFrame:
    """Return ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` and ``score`` per ``doc_id``.

    ``score`` is the model's log10 probability of the full text. ``base_score`` is a baseline:
    the log10 probability under exact unigram counts with additive smoothing of ``BASE_SMOOTHING``.
    ``in_training`` flags the documents the model was trained on; it affects only ``score``.

    N-grams are shuffled to their filter blocks, so no process loads the full filters. The broadcast of exact
    counts is capped at ``max_broadcast_words`` entries and ``max_broadcast_bytes``; rarer tokens are looked up
    with a join. Neither limit changes the result.

    A null or empty text counts as one token. Null and duplicate ids are handled by
    :func:`~riskloom.llm.corpus.deduplicate_by_doc_id`. Other columns are ignored, and empty input returns no rows.
    """
    train_flag = F.zeroifnull(F.lit(in_training).cast("int")).alias("own")
    texts = deduplicate_by_doc_id(docs).select("text", "doc_id", train_flag)
    sc = docs.sparkSession.sparkContext
    max_words = min(max_broadcast_words, max_broadcast_bytes // _COUNT_BYTES)
    # At most k tokens can each exceed 1 / (k + 1) of the total count, which bounds the broadcast size.
    frequent_vocab = model.vocabulary.filter(
        F.col("count") > model.tokens // (max_words + 1)
    ).toArrow()
    frequent_vocab = sc.broadcast(
        (frequent_vocab["token"].to_numpy(), frequent_vocab["count"].to_numpy())
    )
    smoothing = _Smoothing(
        model.order, model.tokens, model.distinct_tokens, context_weight
    )

    def score_batch(
        texts: pa.Array,
        ids: pa.Array,
        train_flags: pa.Array,
        lookup_levels: LevelLookup,
    ):
        tokens, (frequent_tokens, counts) = _TokenBatch.of(texts), frequent_vocab.value
        scores = sums(
            np.log10(
                smoothing.probabilities(tokens, lookup_levels, train_flags.to_numpy())
            ),
            tokens.counts,
        )
        hashes = tokens.hashes[tokens.places > 0].view(np.int64)
        indices = index_in(hashes, frequent_tokens)
        log_counts = np.append(np.log10(counts + BASE_SMOOTHING), 0.0)[indices]
        other_tokens = to_list_array(
            hashes[indices < 0], sums(indices < 0, tokens.counts)
        )
        return ids, tokens.counts, scores, sums(log_counts, tokens.counts), other_tokens

    return _with_base_scores(_score_in_passes(texts, model, score_batch), model)


class _Smoothing(NamedTuple):
    order: int
    tokens: int
    distinct_tokens: int
    context_weight: float

    def probabilities(
        self, tokens: _TokenBatch, lookup_levels: LevelLookup, train_flags: np.ndarray
    ) -> np.ndarray:
        """Return each token's probability given its context. ``train_flags`` is 1 for each text in the training set."""
        ngrams, train_flags = tokens.ngrams(), np.repeat(train_flags, tokens.counts + 1)
        levels = lookup_levels(1, next(ngrams), np.full(len(tokens.hashes), MAX_LEVEL))
        pseudocount = self.distinct_tokens / (self.distinct_tokens + 1)
        counts = np.maximum(dequantise(levels) - train_flags, 0)
        probs = (
            (counts + pseudocount) / (self.tokens + self.distinct_tokens)
            if self.tokens
            else np.ones(len(levels))
        )
        for n in range(2, self.order + 1):
            is_valid = tokens.places >= n - 1
            context_levels = np.where(is_valid, np.roll(levels, 1), 0)
            # An n-gram is no more frequent than its prefix or suffix, which eliminates most false positives without probing.
            levels = np.minimum(context_levels, levels)
            levels[is_valid] = lookup_levels(
                n, next(ngrams)[is_valid], levels[is_valid]
            )
            counts, context_counts = (
                np.maximum(dequantise(x) - train_flags, 0)
                for x in (levels, context_levels)
            )
            ngram_probs = counts / np.maximum(context_counts, 1)
            probs += self.context_weight * (context_counts > 0) * (ngram_probs - probs)
        return probs[tokens.places > 0]


def _score_in_passes(
    texts: DataFrame, model: LanguageModel, score: Callable
) -> DataFrame:
    """Hash-partition texts into bundles of about ``PORTION_BYTES`` and score in passes, freeing disk after each."""
    (total_bytes,) = texts.agg(
        F.zeroifnull(F.sum(F.zeroifnull(F.octet_length("text")) + _ROW_BYTES))
    ).first()
    num_bundles = total_bytes // PORTION_BYTES + 1
    bundled = texts.withColumn(
        "bundle", F.pmod(F.xxhash64("doc_id"), F.lit(num_bundles))
    )
    pass_dfs = (
        bundled.filter(F.col("bundle") % _NUM_PASSES == i)
        for i in range(min(_NUM_PASSES, num_bundles))
    )
    return union_all(_score_bundles(pass_df, model, score) for pass_df in pass_dfs)


def _columns_sorted_by_id(bundle: pa.Table, *columns: str) -> list[pa.Array]:
    return [
        column.combine_chunks()
        for column in bundle.sort_by("doc_id").select(columns).columns
    ]


@materialized
def _lookup_bundle_levels(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the ``levels`` of the distinct n-grams per ``bundle``, ``n`` and ``block``, ordered by key.

    Each lookup shuffles an eight-byte key to its block and a one-byte level back.
    """
    order = model.order
    num_blocks = model.blocks
    schema = arrow_schema(_LOOKUP_REQUEST_SCHEMA)

    def build_requests(bundle: pa.Table) -> pa.Table:
        tokens = _TokenBatch.of(bundle["text"].combine_chunks())
        bundle_id = bundle["bundle"][0].as_py()
        batches = []
        for n, keys in zip(range(1, order + 1), tokens.ngrams()):
            keys, _ = np.unique(keys[tokens.places >= n - 1], return_counts=True)
            block_ids, keys_per_block = np.unique(
                assign_blocks(keys, num_blocks), return_counts=True
            )
            packed = to_binary_array(keys.view(np.uint8), 8 * keys_per_block)
            batches.append(
                to_record_batch(
                    [
                        np.full_like(block_ids, bundle_id),
                        np.full_like(block_ids, n),
                        block_ids,
                        packed,
                    ],
                    schema,
                )
            )
        return pa.Table.from_batches(batches)

    def probe_block(requests: pa.Table, block: pa.Table) -> pa.Table:
        # Look up each distinct key only once, since the most frequent keys also need the most probes.
        words = _to_uint64_array(block["words"])
        encoded = pa.array(_to_uint64_array(requests["keys"])).dictionary_encode()
        keys = encoded.dictionary.to_numpy()
        indices = encoded.indices.to_numpy()
        levels = FrequencyFilter(words, np.array([len(words)])).levels(
            keys, np.full(len(keys), MAX_LEVEL)
        )
        packed = to_binary_array(
            levels.astype(np.uint8)[indices],
            pc.binary_length(requests["keys"]).to_numpy() // 8,
        )
        return requests.drop_columns("keys").append_column(
            "levels", packed.cast(pa.binary())
        )

    requests_df = (
        texts.select("bundle", "text")
        .groupBy("bundle")
        .applyInArrow(build_requests, _LOOKUP_REQUEST_SCHEMA)
    )
    return (
        requests_df.groupBy("n", "block")
        .cogroup(model.filters.groupBy("n", "block"))
        .applyInArrow(probe_block, _LOOKUP_RESPONSE_SCHEMA)
    )


@materialized
def _score_bundles(
    texts: DataFrame, model: LanguageModel, score: Callable
) -> DataFrame:
    schema = arrow_schema(_SCORES_SCHEMA)

    def score_bundle(bundle: pa.Table, responses: pa.Table) -> pa.Table:
        def lookup_levels(
            n: int, keys: np.ndarray, max_levels: np.ndarray
        ) -> np.ndarray:
            levels = _to_uint8_array(
                responses.filter(pc.equal(responses["n"], n)).sort_by("block")["levels"]
            )
            return np.minimum(
                levels[np.unique(keys, return_inverse=True)[1]], max_levels
            )

        return pa.Table.from_batches(
            [
                to_record_batch(
                    score(
                        *_columns_sorted_by_id(bundle, "text", "doc_id", "own"),
                        lookup_levels,
                    ),
                    schema,
                )
            ]
        )

    responses_df = _lookup_bundle_levels(texts, model)
    return (
        texts.groupBy("bundle")
        .cogroup(responses_df.groupBy("bundle"))
        .applyInArrow(score_bundle, _SCORES_SCHEMA)
    )


def _with_base_scores(scored: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute the unigram baseline scores, joining in exact counts for tokens too rare to be broadcast."""
    other_tokens = scored.select("doc_id", F.explode("other_tokens").alias("token"))
    rare_counts = bulk_join(
        other_tokens, model.vocabulary, on=["token"], spread_by=["doc_id"]
    )
    log_count_sum = F.sum(F.log10(F.col("count") + BASE_SMOOTHING))
    rare_stats = rare_counts.groupBy("doc_id").agg(
        F.count("*").alias("n_rare"), log_count_sum.alias("rare_sum")
    )
    num_unknown = F.col("n_others") - F.zeroifnull("n_rare")
    log_numerator = (
        F.col("frequent_sum")
        + F.zeroifnull("rare_sum")
        + num_unknown * math.log10(BASE_SMOOTHING)
    )
    log_denominator = math.log10(
        model.tokens + BASE_SMOOTHING * (model.distinct_tokens + 1)
    )
    doc_stats = scored.withColumn("n_others", F.size("other_tokens"))
    return doc_stats.join(rare_stats, "doc_id", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_tokens") - num_unknown).alias("n_known"),
        (log_numerator - F.col("n_tokens") * log_denominator).alias("base_score"),
        "score",
    )
