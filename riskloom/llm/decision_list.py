"""Ordered threshold rules, learned by sequential covering from Spark aggregates.

As in Cohen's RIPPER ("Fast Effective Rule Induction", 1995), a rule is grown one condition at a time
on two thirds of the rows and pruned on the other third. The rows it covers are then removed, and the
next rule is learned from the rest. All labelled rows are used, but only histograms are collected.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import accumulate, groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from riskloom.workspace import materialize, scratch_scope

# Bin width grows with the magnitude of a value, so the bin count is bounded for any feature range.
_BINS_PER_LOG_UNIT = 32
_FINEST_SCALE = 1e-3
_MIN_GAIN_BITS = 1.0


class Condition(NamedTuple):
    """``feature > threshold`` if ``above``, else ``feature <= threshold``. Missing values satisfy neither."""

    feature: str
    above: bool
    threshold: float

    def holds(self) -> Column:
        """Return the condition as a non-null boolean column."""
        value = _finite_or_null(self.feature)
        return F.coalesce(
            value > self.threshold if self.above else value <= self.threshold,
            F.lit(False),
        )

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold}"


class Rule(NamedTuple):
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def holds(self) -> Column:
        """Check whether a row satisfies all conditions."""
        return reduce(
            operator.and_,
            (condition.holds() for condition in self.conditions),
            F.lit(True),
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


class DecisionList(NamedTuple):
    """Rules that each predict the target class, in evaluation order."""

    rules: tuple[Rule, ...]

    def first_match(self) -> Column:
        """Build a ``CASE WHEN`` expression that returns the first matching rule as text, or null if none match."""
        case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
        for rule in self.rules:
            case_expr = case_expr.when(rule.holds(), str(rule))
        return case_expr


class _Coverage(NamedTuple):
    """Counts of positive rows (hits) and negative rows (misses) in the growing and pruning sets."""

    hits: int
    misses: int
    pruning_hits: int
    pruning_misses: int

    def plus(self, other: _Coverage, sign: int = 1) -> _Coverage:
        return _Coverage(
            *(left + sign * right for left, right in zip(self, other, strict=True))
        )

    def gain_over(self, baseline: _Coverage) -> float:
        """Return the FOIL information gain of narrowing ``baseline`` down to these rows."""
        if not self.hits:
            return 0.0
        precision, baseline_precision = (
            counts.hits / (counts.hits + counts.misses) for counts in (self, baseline)
        )
        return self.hits * math.log2(precision / baseline_precision)

    def pruning_precision(self) -> float:
        return (self.pruning_hits + 1) / (self.pruning_hits + self.pruning_misses + 2)


def learn_decision_list(
    df: DataFrame,
    features: Sequence[str],
    target: Column,
    max_rules: int = 12,
    max_conditions: int = 4,
    min_hits: int = 3,
) -> DecisionList:
    """Learn rules that match rows where ``target`` is true, ignoring rows where it is null.

    Learning stops at the first rule that covers fewer than ``min_hits`` positive rows or misclassifies
    at least half of its pruning rows. The list is empty unless both classes are present. Ties between
    conditions go to the earlier feature and then the lower threshold, so row order does not matter.
    """
    # Split on a hash of the features so that duplicate rows cannot leak between the growing and pruning sets.
    is_pruning = F.pmod(F.xxhash64(*features), F.lit(3)) == 0
    label_and_split = F.struct(target.alias("hit"), is_pruning.alias("pruning")).alias(
        "_role"
    )
    rules: list[Rule] = []
    with scratch_scope():
        uncovered = materialize(
            df.filter(target.isNotNull()).select(*features, label_and_split)
        )
        while len(rules) < max_rules and (
            prefixes := list(_grow_rule(uncovered, features, max_conditions))
        ):
            rule, coverage = _prune_rule(prefixes)
            if (
                coverage.pruning_precision() <= 0.5
                or coverage.hits + coverage.pruning_hits < min_hits
            ):
                break
            rules.append(rule)
            uncovered = uncovered.filter(~rule.holds())
    return DecisionList(tuple(rules))


def _grow_rule(
    df: DataFrame, features: Sequence[str], max_conditions: int
) -> Iterator[tuple[Rule, _Coverage]]:
    """Grow a rule greedily, yielding the rule and its coverage after each added condition."""
    rule = Rule(())
    for _ in range(max_conditions):
        candidates = _candidates(
            _histograms(df.filter(rule.holds()), features), features
        )
        gain, condition, coverage = max(
            candidates, key=lambda candidate: candidate[0], default=(0.0, None, None)
        )
        if gain < _MIN_GAIN_BITS:
            return
        non_redundant = (
            existing for existing in rule.conditions if existing[:2] != condition[:2]
        )
        rule = Rule((*non_redundant, condition))
        yield rule, coverage
        if not coverage.misses:
            return


def _prune_rule(prefixes: list[tuple[Rule, _Coverage]]) -> tuple[Rule, _Coverage]:
    """Return the shortest rule prefix whose pruning-set precision is within one standard error of the best."""
    best = max((coverage for _, coverage in prefixes), key=_Coverage.pruning_precision)
    precision = best.pruning_precision()
    std_error = math.sqrt(
        precision * (1 - precision) / (best.pruning_hits + best.pruning_misses + 2)
    )
    return next(
        prefix
        for prefix in prefixes
        if prefix[1].pruning_precision() >= precision - std_error
    )


def _finite_or_null(feature: str) -> Column:
    value = F.col(feature).cast("double")
    return F.when(F.abs(value) < math.inf, value)


def _histograms(df: DataFrame, features: Sequence[str]) -> list[Row]:
    is_hit = F.col("_role.hit")
    is_pruning = F.col("_role.pruning")
    values = df.select(
        "_role",
        F.posexplode(F.array(*map(_finite_or_null, features))).alias(
            "feature", "value"
        ),
    )
    bins = values.groupBy(
        "feature", F.floor(F.asinh(F.col("value") / _FINEST_SCALE) * _BINS_PER_LOG_UNIT)
    )
    predicates = (
        is_hit & ~is_pruning,
        ~is_hit & ~is_pruning,
        is_hit & is_pruning,
        ~is_hit & is_pruning,
    )
    counts = F.array(*map(F.count_if, predicates)).alias("counts")
    return bins.agg(
        F.min("value").alias("low"), F.max("value").alias("high"), counts
    ).collect()


def _candidates(
    histograms: list[Row], features: Sequence[str]
) -> Iterator[tuple[float, Condition, _Coverage]]:
    """Yield the ``<=`` and ``>`` conditions at each split between adjacent bins, with their gain and coverage."""
    for feature, group in groupby(
        sorted(histograms, key=lambda row: row.feature), key=lambda row: row.feature
    ):
        bins = list(group)
        baseline = reduce(_Coverage.plus, (_Coverage(*row.counts) for row in bins))
        non_null_bins = sorted(
            (row for row in bins if row.low is not None), key=lambda row: row.low
        )
        cumulative = list(
            accumulate(
                (_Coverage(*row.counts) for row in non_null_bins), _Coverage.plus
            )
        )
        for below, lower_bin, upper_bin in zip(
            cumulative, non_null_bins, non_null_bins[1:]
        ):
            threshold = _pick_round_threshold(lower_bin.high, upper_bin.low)
            for above, coverage in (
                (False, below),
                (True, cumulative[-1].plus(below, sign=-1)),
            ):
                yield coverage.gain_over(baseline), Condition(
                    features[feature], above, threshold
                ), coverage


def _pick_round_threshold(low: float, high: float) -> float:
    """Pick a threshold near the midpoint with few significant digits, so that the rule is easy to read."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 17))
    return next(
        (
            value
            for value in rounded
            if abs(value - midpoint) < (high - low) / 4 and value < high
        ),
        low,
    )
