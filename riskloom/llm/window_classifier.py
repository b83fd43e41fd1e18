"""A text classifier that scores sliding windows of words with a recurrent network and takes the maximum.

Each word is represented by two learned vectors: its own embedding and the sum of its character n-gram
embeddings, which also covers inflected, misspelled and out-of-vocabulary words.

Labels are available only for whole texts, and most words in a positive text are benign, so training uses
multiple-instance learning: a positive text is represented by its top-scoring window, a negative one by its
top-scoring window and by random ones. To bootstrap window selection, one dimension of every embedding is
initialized with the feature's evidence: a noisy-OR estimate of how likely that word or n-gram is to make a text
positive. Training uses out-of-fold estimates, so that the network learns how reliable they are on unseen texts.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm.arrays import (
    index_in,
    offsets,
    parent_indices,
    chunk_by_size,
    expand_ranges,
    sums,
)
from riskloom.llm.gru import Adam, BidirectionalGRU, sigmoid
from riskloom.llm.hashing import hash_strings, window_hashes
from riskloom.llm.words import Words, split_normalized_words

NGRAM_SIZES = (4, 5, 6)

_WINDOW_BATCH_SIZE = 384
_WORD_BATCH_SIZE = 20_000
_FEATURE_BATCH_SIZE = 500_000
_MIN_OCCURRENCES = 3
_EVIDENCE_FOLDS = 5
_EVIDENCE_PASSES = 40
_EVIDENCE_PRIOR_TEXTS = 3
_EVIDENCE_SCALE = 4
_UNEXPLAINED_FRACTION = 0.02
_NEGLIGIBLE_PROBABILITY = 1e-6
_LABEL_SMOOTHING = 0.002


class ClassifierConfig(NamedTuple):
    """Model architecture and training hyperparameters."""

    window_words: int = 96
    stride_words: int = 80
    max_features: int = 50_000
    embedding_size: int = 6
    hidden_size: int = 8
    epochs: int = 2
    steps_per_epoch: int = 100
    batch_windows: int = 48
    learning_rate: float = 0.015
    embedding_rate: float = 0.002


class VocabularyFeatures(NamedTuple):
    """Flattened features of each word in a vocabulary: the word itself, then its character n-grams."""

    values: np.ndarray
    is_ngram: np.ndarray
    counts: np.ndarray

    @classmethod
    def hashed(cls, vocabulary: pa.Array) -> VocabularyFeatures:
        """Extract features as 64-bit hashes. For n-grams, each word is padded with a space on both sides."""
        lengths = pc.utf8_length(vocabulary).to_numpy().astype(np.int64)
        padded = f" {' '.join(vocabulary.to_numpy(zero_copy_only=False))} "
        code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
        counts_by_size = [np.maximum(lengths + 3 - size, 0) for size in NGRAM_SIZES]
        counts = 1 + sum(counts_by_size)
        slots = offsets(counts)[:-1]
        word_starts = offsets(lengths + 1)[:-1]
        hashes = np.empty(counts.sum(), np.uint64)
        is_ngram = np.ones(counts.sum(), bool)
        hashes[slots], is_ngram[slots] = hash_strings(vocabulary), False
        for size, num_ngrams in zip(NGRAM_SIZES, counts_by_size, strict=True):
            hashes[expand_ranges(slots + 1, num_ngrams)] = window_hashes(
                code_points, size
            )[expand_ranges(word_starts, num_ngrams)]
            slots = slots + num_ngrams
        return cls(hashes, is_ngram, counts)

    @classmethod
    def among(
        cls, vocabulary: pa.Array, known_hashes: np.ndarray
    ) -> VocabularyFeatures:
        """Extract features as indices into ``known_hashes``, dropping unknown ones."""
        batches = []
        for start in range(0, len(vocabulary) + 1, _WORD_BATCH_SIZE):
            hashes, is_ngram, counts = cls.hashed(
                vocabulary[start : start + _WORD_BATCH_SIZE]
            )
            indices = index_in(hashes, known_hashes)
            is_known = indices >= 0
            batches.append(
                (indices[is_known], is_ngram[is_known], sums(is_known, counts))
            )
        return cls(*map(np.concatenate, zip(*batches, strict=True)))

    def of_words(self, codes: np.ndarray, bounds: np.ndarray) -> VocabularyFeatures:
        """Return the features of the given words. ``bounds`` must be ``offsets(self.counts)``."""
        indices = expand_ranges(bounds[codes], self.counts[codes])
        return VocabularyFeatures(
            self.values[indices], self.is_ngram[indices], self.counts[codes]
        )

    def vectors(self, embeddings: np.ndarray) -> np.ndarray:
        """Return each word's embedding concatenated with the sum of its n-gram embeddings."""
        bounds = offsets(self.counts)
        vectors = np.empty((2 * len(self.counts), embeddings.shape[1]), np.float32)
        for start, end in chunk_by_size(self.counts, _FEATURE_BATCH_SIZE):
            batch = slice(bounds[start], bounds[end])
            batch_vectors = vectors[2 * start : 2 * end]
            row_indices = (
                2 * parent_indices(self.counts[start:end]) + self.is_ngram[batch]
            )
            for dim, column in enumerate(embeddings.T):
                batch_vectors[:, dim] = np.bincount(
                    row_indices, column.take(self.values[batch]), len(batch_vectors)
                )
        return vectors.reshape(len(self.counts), 2 * embeddings.shape[1])


class Windows(NamedTuple):
    """Sliding windows over the words of a batch of texts: start offsets, lengths and window counts per text."""

    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    @classmethod
    def over(cls, words: Words, config: ClassifierConfig) -> Windows:
        """Build the windows. The last is aligned to the end of its text, so only short texts have partial windows."""
        max_start = np.maximum(words.counts - config.window_words, 0)
        counts = np.where(words.counts > 0, -(-max_start // config.stride_words) + 1, 0)
        text_idx = parent_indices(counts)
        starts = offsets(words.counts)[text_idx] + np.minimum(
            expand_ranges(0, counts) * config.stride_words, max_start[text_idx]
        )
        return cls(
            starts, np.minimum(words.counts, config.window_words)[text_idx], counts
        )

    def codes(
        self, words: Words, batch: np.ndarray | slice
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word codes of a batch of windows, shaped (step, window), and a mask of the non-padding steps."""
        steps = np.arange(self.lengths[batch].max())[:, None]
        return (
            words.codes.take(self.starts[batch] + steps, mode="clip"),
            steps < self.lengths[batch],
        )

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word ``values`` over each window."""
        prefix_sums = np.zeros(len(values) + 1)
        np.cumsum(values, dtype=np.float64, out=prefix_sums[1:])
        return prefix_sums[self.starts + self.lengths] - prefix_sums[self.starts]

    def highest(self, values: np.ndarray) -> np.ndarray:
        """Return the index of the window with the highest value for each text that has words."""
        return np.lexsort((-values, parent_indices(self.counts)))[
            offsets(self.counts)[:-1][self.counts > 0]
        ]


def _compute_logits(
    network: BidirectionalGRU, vectors: np.ndarray, words: Words, windows: Windows
) -> np.ndarray:
    logits = np.empty(len(windows.starts))
    for start in range(0, len(logits), _WINDOW_BATCH_SIZE):
        batch = slice(start, start + _WINDOW_BATCH_SIZE)
        codes, mask = windows.codes(words, batch)
        logits[batch] = network.forward(vectors.take(codes, axis=0), mask)[0]
    return logits


class WindowClassifier(NamedTuple):
    """A trained sliding-window classifier. Its size is bounded by its config alone."""

    design: ClassifierConfig
    features: np.ndarray
    embeddings: np.ndarray
    network: BidirectionalGRU

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the maximum window probability for each text, or 0 for a text without words."""
        words = split_normalized_words(texts)
        windows = Windows.over(words, self.design)
        vectors = VocabularyFeatures.among(words.vocabulary, self.features).vectors(
            self.embeddings
        )
        logits = _compute_logits(self.network, vectors, words, windows)
        scores = np.zeros(len(texts))
        scores[windows.counts > 0] = sigmoid(logits[windows.highest(logits)])
        return scores

    @classmethod
    def fit(
        cls,
        texts: pa.Array,
        is_positive: np.ndarray,
        odds: float,
        config: ClassifierConfig,
        seed: int,
    ) -> WindowClassifier:
        """Train on labelled texts from a population with ``odds`` positive texts per negative one.

        Training batches are class-balanced, and the prior log-odds are added to the intercept afterwards.
        If either class has no text with words, the model predicts only the prior.
        """
        rng = np.random.default_rng(seed)
        words = split_normalized_words(texts)
        is_positive = is_positive[words.counts > 0]
        words = words._replace(counts=words.counts[words.counts > 0])
        pa.default_memory_pool().release_unused()
        network = BidirectionalGRU.random(
            2 * config.embedding_size, config.hidden_size, rng
        )
        if is_positive.all() or not is_positive.any():
            network.readout[:], network.intercept[:] = 0, np.log(odds)
            return cls(
                config,
                np.empty(0, np.uint64),
                np.empty((0, config.embedding_size), np.float32),
                network,
            )

        features, evidence = _select_top_features(
            words, is_positive, config.max_features
        )
        embeddings = rng.normal(
            0, 0.003, (len(features), config.embedding_size)
        ).astype(np.float32)
        model = cls(config, features, embeddings, network)
        model._train(words, is_positive, evidence[1:], rng)
        embeddings[:, 0] += evidence[0]
        network.intercept[:] += np.log(odds)
        return model

    def _train(
        self,
        words: Words,
        is_positive: np.ndarray,
        evidence: np.ndarray,
        rng: np.random.Generator,
    ) -> None:
        """Train in place. Each fold's row of ``evidence`` is added to the first embedding dimension for its texts."""
        config = self.design
        features = VocabularyFeatures.among(words.vocabulary, self.features)
        windows = Windows.over(words, config)
        feature_bounds = offsets(features.counts)
        pa.default_memory_pool().release_unused()
        words, code_to_word, code_to_fold = _encode_by_fold(words)
        word_evidence = features.vectors(evidence.T).reshape(-1, 2, _EVIDENCE_FOLDS)[
            code_to_word, :, code_to_fold
        ]

        def add_evidence(vectors: np.ndarray, codes: np.ndarray | slice) -> np.ndarray:
            vectors[..., :: config.embedding_size] += word_evidence[codes]
            return vectors

        negative_windows = np.flatnonzero(np.repeat(~is_positive, windows.counts))
        optimizer = Adam(self.network, config.learning_rate)
        samples_per_pool = config.batch_windows // 4
        targets = np.repeat(
            np.float32([1 - _LABEL_SMOOTHING, _LABEL_SMOOTHING]), 2 * samples_per_pool
        )
        for epoch in range(config.epochs):
            if epoch:
                vectors = add_evidence(
                    features.vectors(self.embeddings)[code_to_word], slice(None)
                )
                top_windows = windows.highest(
                    _compute_logits(self.network, vectors, words, windows)
                )
            else:
                top_windows = windows.highest(
                    windows.totals(word_evidence.sum(axis=1)[words.codes])
                )
            pools = (
                top_windows[is_positive],
                top_windows[is_positive],
                top_windows[~is_positive],
                negative_windows,
            )
            for _ in range(config.steps_per_epoch):
                codes, mask = windows.codes(
                    words,
                    np.concatenate(
                        [rng.choice(pool, samples_per_pool) for pool in pools]
                    ),
                )
                batch = features.of_words(code_to_word[codes.ravel()], feature_bounds)
                vectors = add_evidence(
                    batch.vectors(self.embeddings).reshape(*codes.shape, -1), codes
                )
                logits, trace = self.network.forward(vectors, mask)
                gradients, d_vectors = self.network.backward(
                    trace, (sigmoid(logits) - targets) / len(targets)
                )
                optimizer.step(gradients)
                d_embeddings = d_vectors.reshape(-1, config.embedding_size)[
                    2 * parent_indices(batch.counts) + batch.is_ngram
                ]
                np.subtract.at(
                    self.embeddings, batch.values, config.embedding_rate * d_embeddings
                )


def _find_frequent_features(words: Words, is_positive: np.ndarray) -> np.ndarray:
    """Return the hashes of the features that occur at least ``_MIN_OCCURRENCES`` times in the positive texts."""
    word_freqs = np.bincount(words.codes[np.repeat(is_positive, words.counts)])
    positive_codes = np.flatnonzero(word_freqs)
    hash_batches = []
    for batch in np.array_split(
        positive_codes, len(positive_codes) // _WORD_BATCH_SIZE + 1
    ):
        features = VocabularyFeatures.hashed(words.vocabulary.take(batch))
        unique_hashes, inverse = np.unique(features.values, return_inverse=True)
        counts = np.bincount(inverse, np.repeat(word_freqs[batch], features.counts))
        hash_batches.append(
            np.repeat(unique_hashes, np.minimum(counts, _MIN_OCCURRENCES).astype(int))
        )
    unique_hashes, counts = np.unique(np.concatenate(hash_batches), return_counts=True)
    return unique_hashes[counts >= _MIN_OCCURRENCES]


def _select_top_features(
    words: Words, is_positive: np.ndarray, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top features' hashes and evidence: one row fitted on all texts, then one per held-out fold."""
    candidates = _find_frequent_features(words, is_positive)
    occurrences = _FeatureOccurrences.of(
        words,
        is_positive,
        VocabularyFeatures.among(words.vocabulary, candidates),
        len(candidates),
    )
    pa.default_memory_pool().release_unused()
    evidence = _EVIDENCE_SCALE * np.float32(
        [occurrences.noisy_or(fold) for fold in range(-1, _EVIDENCE_FOLDS)]
    )
    top_indices = np.lexsort((-occurrences.holders.sum(axis=0), -evidence.max(axis=0)))[
        :max_features
    ]
    return candidates[top_indices], evidence[:, top_indices]


def _encode_by_fold(words: Words) -> tuple[Words, np.ndarray, np.ndarray]:
    """Assign texts to folds round-robin, encode each (word, fold) pair, and also return each code's word and fold."""
    folds = np.repeat(
        np.arange(len(words.counts), dtype=np.int32) % _EVIDENCE_FOLDS, words.counts
    )
    pairs = _EVIDENCE_FOLDS * words.codes + folds
    is_present = np.zeros(_EVIDENCE_FOLDS * len(words.vocabulary), bool)
    is_present[pairs] = True
    pair_to_code = np.cumsum(is_present, dtype=np.int32) - 1
    return words._replace(codes=pair_to_code[pairs]), *np.divmod(
        np.flatnonzero(is_present), _EVIDENCE_FOLDS
    )


class _FeatureOccurrences(NamedTuple):
    """Each feature's document frequency per fold, and the distinct features of every positive text."""

    holders: np.ndarray
    features: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls,
        words: Words,
        is_positive: np.ndarray,
        features: VocabularyFeatures,
        num_features: int,
    ) -> _FeatureOccurrences:
        feature_bounds = offsets(features.counts)
        word_bounds = offsets(words.counts)
        doc_freqs = np.zeros((_EVIDENCE_FOLDS, num_features))
        positive_features = []
        counts = np.zeros(len(is_positive), np.int64)
        for start, end in chunk_by_size(words.counts, _WORD_BATCH_SIZE):
            batch = features.of_words(
                words.codes[word_bounds[start] : word_bounds[end]], feature_bounds
            )
            pairs = np.sort(
                np.repeat(start + parent_indices(words.counts[start:end]), batch.counts)
                << 32
                | batch.values
            )
            text_idx, feature_idx = np.divmod(
                pairs[np.diff(pairs, prepend=-1) > 0], 1 << 32
            )
            np.add.at(
                doc_freqs.reshape(-1),
                text_idx % _EVIDENCE_FOLDS * num_features + feature_idx,
                1.0,
            )
            np.add.at(counts, text_idx[is_positive[text_idx]], 1)
            positive_features.append(
                feature_idx[is_positive[text_idx]].astype(np.int32)
            )
        return cls(doc_freqs, np.concatenate(positive_features), counts)

    def noisy_or(self, held_out_fold: int) -> np.ndarray:
        """Estimate each feature's probability of making a text positive, using all folds except ``held_out_fold``.

        Expectation maximization splits responsibility for a positive text among its features,
        so a feature that only co-occurs with a more predictive one is down-weighted.
        """
        doc_freqs = (
            self.holders[np.arange(_EVIDENCE_FOLDS) != held_out_fold].sum(axis=0)
            + _EVIDENCE_PRIOR_TEXTS
        )
        bounds, batches = offsets(self.counts), []
        for start, end in chunk_by_size(self.counts, _FEATURE_BATCH_SIZE):
            mask = np.repeat(
                np.arange(start, end) % _EVIDENCE_FOLDS != held_out_fold,
                self.counts[start:end],
            )
            batches.append(
                (
                    self.features[bounds[start] : bounds[end]][mask],
                    sums(mask, self.counts[start:end]),
                )
            )
        probs = np.full(len(doc_freqs), 0.5 / (1 + self.counts.mean()))
        for _ in range(_EVIDENCE_PASSES):
            weights = np.zeros(len(probs))
            log_complement = np.log1p(-probs)
            is_active = probs > _NEGLIGIBLE_PROBABILITY
            for batch_idx, (features, counts) in enumerate(batches):
                mask = is_active.take(features)
                features, counts = batches[batch_idx] = features[mask], sums(
                    mask, counts
                )
                text_probs = 1 - (1 - _UNEXPLAINED_FRACTION) * np.exp(
                    sums(log_complement.take(features), counts)
                )
                np.add.at(weights, features, np.repeat(1 / text_probs, counts))
            probs *= weights / doc_freqs
        return probs
