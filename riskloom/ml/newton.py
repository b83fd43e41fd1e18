"""Newton's method for L2-regularised logistic regression, with each pass aggregated block-wise on the executors.

MLlib's solver computes the same aggregates row by row, deserialises the vectors again on every pass, and
needs two fits to apply a given penalty.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row

from riskloom.ml.preprocessing import INDICATORS, MEASURES, vector_size

# Limit on the feature vector size, because every task returns a dense slots-by-slots Hessian.
MAX_SLOTS = 1024

_BLOCK_ROWS = 5_000
# The solver converges when the expected loss reduction is at most this and the gradient is within tolerance.
_MIN_IMPROVEMENT = 1e-6
_GRADIENT_TOLERANCE = 1e-3
_LOSS_ROUNDING_TOLERANCE = 1e-12


class _Block(NamedTuple):
    """A block of examples, one per column: numeric features, active one-hot indices, labels and weights."""

    measures: np.ndarray
    indicators: np.ndarray
    labels: np.ndarray
    weights: np.ndarray

    @classmethod
    def from_row(cls, row: Row) -> _Block:
        labels = np.frombuffer(row.labels, np.int8)
        weights = np.frombuffer(row.weights)
        arrays = np.frombuffer(row.measures), np.frombuffer(row.indicators, np.int16)
        return cls(
            *(array.reshape(-1, len(labels)) for array in arrays), labels, weights
        )


class _LossStats(NamedTuple):
    """The loss, gradient and Hessian, plus the sum of absolute gradient contributions used to normalise the gradient."""

    loss: float
    gradient: np.ndarray
    hessian: np.ndarray
    scale: np.ndarray

    def plus(self, other: _LossStats) -> _LossStats:
        return _LossStats(*map(np.add, self, other))


class Solution(NamedTuple):
    """Solver result: coefficients (intercept last), convergence flag, iteration count and final max relative gradient."""

    terms: np.ndarray
    settled: bool
    steps: int
    gradient: float


def minimise_log_loss(examples: DataFrame, num_rows: int, max_iter: int) -> Solution:
    """Minimise the weighted log loss of all ``num_rows`` examples plus half the squared L2 norm of the coefficients.

    The input is read once. Only aggregates are collected, and their size depends solely on the number of slots.
    """
    num_features = vector_size(examples)
    measure_fields = examples.schema[MEASURES].dataType.names
    flat_df = examples.select(f"{MEASURES}.*", f"{INDICATORS}.*", "label", "weight")
    packed_df = flat_df.mapInArrow(
        partial(_pack_blocks, len(measure_fields)),
        ", ".join(f"{name} binary" for name in _Block._fields),
    )
    blocks = packed_df.rdd.map(_Block.from_row).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _descend(
            blocks, np.array([*map(int, measure_fields), num_features]), max_iter
        )
    finally:
        blocks.unpersist()


def _pack_blocks(
    measured: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Serialise each block as one row, appending a constant 1 to the measures for the intercept."""
    for batch in batches:
        for start in range(0, len(batch), _BLOCK_ROWS):
            *features, labels, weights = (
                column.to_numpy() for column in batch.slice(start, _BLOCK_ROWS).columns
            )
            measures = np.stack([*features[:measured], np.ones(len(labels))])
            arrays = (
                measures,
                np.array(features[measured:], np.int16),
                labels.astype(np.int8),
                weights,
            )
            yield pa.record_batch(
                [pa.array([array.tobytes()]) for array in arrays], list(_Block._fields)
            )


def _descend(blocks: RDD, slots: np.ndarray, max_iter: int) -> Solution:
    """Run Newton's method with backtracking line search. ``slots`` holds the coefficient indices of the measures."""
    terms = np.zeros(slots[-1] + 1)
    penalty_mask = np.append(np.ones(len(terms) - 1), 0.0)
    best_loss = np.inf
    step = np.zeros(len(terms))
    for iteration in range(1, max_iter + 1):
        candidate = terms - step
        penalised_terms = penalty_mask * candidate
        penalty = _LossStats(
            penalised_terms @ penalised_terms / 2,
            penalised_terms,
            np.diag(penalty_mask),
            np.abs(penalised_terms) + 1,
        )
        stats = penalty.plus(
            _reduce_loss_stats(
                blocks.mapPartitions(
                    partial(_compute_partition_stats, slots, candidate)
                )
            )
        )
        if not stats.loss <= best_loss * (1 + _LOSS_ROUNDING_TOLERANCE):
            step = step / 4
            continue
        if not np.isfinite(stats.hessian).all() or not stats.hessian[-1, -1] > 0:
            return Solution(terms, False, iteration, np.inf)
        # Precondition the Hessian to preserve precision: heavy-tailed features have very different scales.
        scaling = 1 / np.sqrt(np.diag(stats.hessian))
        step = (
            scaling
            * np.linalg.lstsq(
                stats.hessian * np.outer(scaling, scaling), scaling * stats.gradient
            )[0]
        )
        terms, best_loss = candidate, stats.loss
        relative_gradient = float(np.max(np.abs(stats.gradient) / stats.scale))
        if (
            stats.gradient @ step / 2 <= _MIN_IMPROVEMENT
            and relative_gradient <= _GRADIENT_TOLERANCE
        ):
            return Solution(terms - step, True, iteration, relative_gradient)
    return Solution(terms, False, max_iter, np.inf)


def _reduce_loss_stats(stats_rdd: RDD) -> _LossStats:
    """Sum the partition stats, in two stages if partitions far outnumber cores, to bound the data sent to the driver."""
    num_cores = stats_rdd.context.defaultParallelism
    if stats_rdd.getNumPartitions() > 4 * num_cores:
        keyed_rdd = stats_rdd.mapPartitionsWithIndex(
            lambda idx, partition: ((idx % num_cores, stats) for stats in partition)
        )
        stats_rdd = keyed_rdd.reduceByKey(_LossStats.plus, num_cores, int).values()
    return stats_rdd.reduce(_LossStats.plus)


def _compute_partition_stats(
    slots: np.ndarray, terms: np.ndarray, blocks: Iterable[_Block]
) -> list[_LossStats]:
    # Unseen categories map to an extra trailing slot, which is dropped from the result.
    terms, size = np.append(terms, 0.0), len(terms) + 1
    loss = 0.0
    gradient = np.zeros(size)
    scale = np.zeros(size)
    half_hessian = np.zeros((size, size))
    for measures, indicators, labels, weights in blocks:
        indicators = (indicators % size).astype(np.intp)
        signs = 1 - 2 * labels
        neg_margins = signs * (terms[slots] @ measures + terms[indicators].sum(axis=0))
        losses = np.logaddexp(0, neg_margins)
        errors = weights * np.exp(neg_margins - losses)
        residuals = signs * errors
        curvatures = errors * np.exp(-losses)
        weighted_measures = measures * curvatures

        loss += weights @ losses
        gradient[slots] += measures @ residuals
        scale[slots] += [np.abs(measure) @ errors for measure in measures]
        half_hessian[np.ix_(slots, slots)] += weighted_measures @ measures.T / 2
        for active_slots in indicators:
            gradient += np.bincount(active_slots, residuals, size)
            scale += np.bincount(active_slots, errors, size)
            half_hessian[np.diag_indices(size)] += (
                np.bincount(active_slots, curvatures, size) / 2
            )
            order = np.argsort(active_slots.astype(np.int16), kind="stable")
            starts = np.flatnonzero(np.diff(active_slots[order], prepend=-1))
            half_hessian[np.ix_(slots, active_slots[order[starts]])] += np.add.reduceat(
                weighted_measures.take(order, axis=1), starts, axis=1
            )
        for active_slots, other_slots in combinations(indicators, 2):
            np.add.at(
                half_hessian.reshape(-1), active_slots * size + other_slots, curvatures
            )
    return [
        _LossStats(
            loss, gradient[:-1], (half_hessian + half_hessian.T)[:-1, :-1], scale[:-1]
        )
    ]
