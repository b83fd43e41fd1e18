"""Equi-joins that handle skewed join keys.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle and
nothing downstream reuses the partitioning. Joins against per-key aggregates meet neither condition,
so this module detects and salts hot keys explicitly.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from riskloom import settings

# Any key outside the 10,000 most frequent accounts for less than 1/10,000 of the rows.
_MAX_HOT_KEYS = 10_000
# Expected number of sampled rows for a key at the hot-key threshold; determines the sampling fraction.
_SAMPLED_ROWS_PER_HOT_KEY = 100
_SALTS_PER_PARTITION = 4
_MAX_SALTS = 4096
_SALT_COLUMN = "_salt"
# Maximum Bloom filter size in 64-bit words (8 MiB). More keys only raise the false positive rate.
_BLOOM_FILTER_WORDS = 1 << 20
_BLOOM_BITS_PER_KEY = 3


class HotKeys:
    """Lazily detected keys that have too many rows for a single task.

    Hot keys are estimated from a sample. The estimate affects only partitioning, never results.
    Detection is skipped for streams, where micro-batch size already bounds the rows per key. ``known``
    adds the hot keys of another DataFrame, which are computed once and cached for reuse.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], known: HotKeys | None = None
    ):
        self._df = df
        self._keys = list(keys)
        self._known = known

    @cached_property
    def _identity(self) -> Column:
        """The key expression: a single string key is used as is for predicate pushdown; other keys are hashed."""
        is_single_string_key = [
            self._df.schema[key].dataType for key in self._keys
        ] == [StringType()]
        return F.col(self._keys[0]) if is_single_string_key else F.xxhash64(*self._keys)

    @cached_property
    def _identities(self) -> list[str | int | None]:
        known = self._known._identities if self._known is not None else []
        if self._df.isStreaming:
            return known
        threshold = settings.HOT_KEY_ROWS.get(self._df.sparkSession)
        fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
        counts = (
            self._df.select(*self._keys)
            .sample(fraction=fraction, seed=0)
            .groupBy(self._identity)
            .count()
        )
        hot_keys_df = (
            counts.filter(F.col("count") >= threshold * fraction)
            .orderBy(F.desc("count"))
            .limit(_MAX_HOT_KEYS)
        )
        return known + [row[0] for row in hot_keys_df.collect()]

    def __bool__(self) -> bool:
        return bool(self._identities)

    def matches(self) -> Column:
        """Return a predicate matching hot keys in any DataFrame with the same key columns. Never evaluates to null."""
        is_hot = self._identity.isin(
            [value for value in self._identities if value is not None]
        )
        return (
            is_hot | self._identity.isNull()
            if None in self._identities
            else is_hot & self._identity.isNotNull()
        )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, based on the source files. For a join this is a very loose upper bound."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(df: DataFrame, max_bytes: int | None = None) -> bool:
    """Check whether the estimated size is within ``max_bytes``, which defaults to the library's broadcast threshold."""
    return estimate_size_bytes(df) <= (
        settings.BROADCAST_BYTES.get(df.sparkSession)
        if max_bytes is None
        else max_bytes
    )


def prune_to_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Drop unmatched rows at scan time with a semi join, if ``keys_df`` is small enough to broadcast.

    This avoids shuffling a large table when only a few of its keys are needed. It does not replace
    the actual join: if ``keys_df`` is too large, ``df`` is returned unfiltered.
    """
    if not is_broadcastable(keys_df):
        return df
    return df.join(
        F.broadcast(keys_df.distinct()), keys_df.columns, "left_semi"
    ).select(*df.columns)


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match ``keys_df`` (of any size) and rows that definitely do not.

    A bounded-size Bloom filter is applied at scan time, so only the possible matches need to be
    shuffled for an exact join. Null is treated as a regular key value.
    """

    def hash_to_word_and_mask(columns: Sequence[Column]) -> tuple[Column, Column]:
        key_hash = F.xxhash64(*columns)
        bit_positions = (
            F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
            for i in range(_BLOOM_BITS_PER_KEY)
        )
        bits = (
            F.call_function("shiftleft", F.lit(1).cast("long"), position)
            for position in bit_positions
        )
        return F.pmod(F.shiftright(key_hash, 32), F.lit(_BLOOM_FILTER_WORDS)), reduce(
            lambda a, b: a.bitwiseOR(b), bits
        )

    word_index, mask = hash_to_word_and_mask(
        [F.col(name).cast(df.schema[name].dataType) for name in keys_df.columns]
    )
    bloom_df = F.broadcast(
        keys_df.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    word_index, mask = hash_to_word_and_mask([F.col(name) for name in keys_df.columns])
    might_match = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.bitwise_not("_bits")) == 0
    )
    return df.join(bloom_df, might_match, "left_semi"), df.join(
        bloom_df, might_match, "left_anti"
    )


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter with :func:`prune_to_keys`, or with an approximate Bloom filter if the keys cannot be broadcast."""
    return (
        prune_to_keys(df, keys_df)
        if is_broadcastable(keys_df)
        else split_by_bloom_filter(df, keys_df)[0]
    )


def skew_join(
    left: DataFrame,
    *right_dfs: DataFrame,
    on: Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
    spread_by: Sequence[str] = (),
    broadcast_bytes: int | None = None,
) -> DataFrame:
    """Join a possibly skewed ``left`` with each of ``right_dfs`` in turn, using a left or inner join.

    The right sides are broadcast if all are small enough. Otherwise, left rows with a hot key are salted
    and the matching right rows are replicated for each salt; all other rows are joined as usual.

    ``hot`` saves a pass over ``left`` when the hot keys can be computed from a cheaper DataFrame.
    ``spread_by`` lists left columns that vary within a key, to distribute the salts more evenly.
    ``broadcast_bytes`` overrides the library's broadcast threshold.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"A {how} join would return the repeated right rows.")
    join_keys = list(on)
    hot = HotKeys(left, join_keys) if hot is None else hot
    if all(is_broadcastable(right, broadcast_bytes) for right in right_dfs):
        right_dfs = [F.broadcast(right) for right in right_dfs]
    elif hot:
        num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        num_salts = F.when(
            hot.matches(), min(_SALTS_PER_PARTITION * num_partitions, _MAX_SALTS)
        ).otherwise(1)
        # The partition ID distributes even exact duplicates and, unlike rand(), is stable across task retries.
        left = left.withColumn(
            _SALT_COLUMN, F.pmod(F.hash(F.spark_partition_id(), *spread_by), num_salts)
        )
        right_dfs = [
            right.withColumn(
                _SALT_COLUMN, F.explode(F.sequence(F.lit(0), num_salts - 1))
            )
            for right in right_dfs
        ]
        join_keys.append(_SALT_COLUMN)
    for right in right_dfs:
        left = left.join(right, join_keys, how)
    return left.drop(_SALT_COLUMN)


def many_to_many_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], left_id: str, right_id: str
) -> DataFrame:
    """Inner join two DataFrames that may both be skewed. The ID columns should vary within a join key.

    Keys that are hot on the right are salted on the right side; other hot keys are salted on the left.
    """
    hot_left = HotKeys(left, on)
    hot_right = HotKeys(right, on)
    if is_broadcastable(left) or not hot_left:
        return skew_join(
            right, left, on=on, how="inner", hot=hot_right, spread_by=[right_id]
        )
    is_hot_left_only = hot_left.matches() & ~hot_right.matches()
    left_salted_df = skew_join(
        left.filter(is_hot_left_only),
        right.filter(is_hot_left_only),
        on=on,
        how="inner",
        hot=hot_left,
        spread_by=[left_id],
    )
    right_salted_df = skew_join(
        right.filter(~is_hot_left_only),
        left.filter(~is_hot_left_only),
        on=on,
        how="inner",
        hot=hot_right,
        spread_by=[right_id],
    )
    return right_salted_df.unionByName(left_salted_df)
