"""A Bloom filter cascade: exact set membership as a column expression, for a known universe of keys.

The first level stores the listed keys. The second stores the unlisted keys that are false positives of
the first, the third stores the listed keys that are false positives of the second, and so on until none
remain (Larisch et al., 2017, "CRLite"). The first level that rejects a key determines its membership.
The cascade takes a few bytes per listed key regardless of key length, and lookups need no join.
"""

from __future__ import annotations

import math
import operator
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.workspace import materialize, scratch_scope

MAX_BYTES = 16 << 20

# A false positive rate of 0.5 would give the smallest cascade, but four times as many levels to build and probe.
_MAX_ERROR_RATE = 1 / 16
_MAX_PROBES = 12


class _BloomLevel(NamedTuple):
    number: int
    probes: int
    size: int
    words: tuple[int, ...] = ()

    def positions(self, key: Column) -> list[Column]:
        hashes = (
            F.xxhash64(F.lit(self.number), F.lit(probe), key)
            for probe in range(self.probes)
        )
        return [F.pmod(value, F.lit(64 * self.size)) for value in hashes]

    def filled_with(self, keys: DataFrame) -> _BloomLevel:
        bits = keys.select(
            F.explode(F.array(*self.positions(F.col("key")))).alias("bit")
        )
        word = F.bit_or(F.expr("shiftleft(1L, int(bit % 64))"))
        words_by_index = dict(bits.groupBy(F.shiftright("bit", 6)).agg(word).collect())
        return self._replace(
            words=tuple(words_by_index.get(index, 0) for index in range(self.size))
        )

    def accepts(self, key: Column) -> Column:
        def all_bits_set(words: Column) -> Column:
            bits = (
                F.getbit(F.get(words, F.shiftright(pos, 6)), pos % 64) == 1
                for pos in self.positions(key)
            )
            return reduce(operator.and_, bits)

        # Spark constant-folds this into one array literal; a list would be sent to the JVM element by element.
        words_literal = F.split(F.lit(",".join(map(str, self.words))), ",").cast(
            "array<long>"
        )
        return F.exists(F.array(words_literal), all_bits_set)


class BloomCascade(NamedTuple):
    """Distinguishes listed keys from all other keys in the universe it was built for."""

    levels: tuple[_BloomLevel, ...]

    @classmethod
    def build(
        cls, listed: DataFrame, universe: DataFrame, max_bytes: int = MAX_BYTES
    ) -> BloomCascade:
        """Build the cascade from two single-column key DataFrames. Duplicates are allowed and nulls are ignored.

        Listed keys outside the universe are never queried, so they are not stored. The cascade is sent to
        every task, so exceeding ``max_bytes`` raises ``ValueError``; the default fits millions of keys.
        """
        all_keys = listed.toDF("key").withColumn("listed", F.lit(True))
        all_keys = all_keys.union(
            universe.toDF("key").withColumn("listed", F.lit(False))
        ).dropna()
        flagged = all_keys.groupBy("key").agg(
            F.bool_or("listed").alias("listed"), F.bool_and("listed").alias("unused")
        )
        remaining = flagged.filter(~F.col("unused")).drop("unused")
        levels: list[_BloomLevel] = []
        with scratch_scope():
            while True:
                remaining = materialize(remaining)
                counts = dict(remaining.groupBy("listed").count().collect())
                stores_listed = len(levels) % 2 == 0
                if stores_listed not in counts:
                    return cls(tuple(levels))
                level = _create_empty_level(
                    len(levels), counts[stores_listed], counts.get(not stores_listed, 0)
                )
                if cls((*levels, level)).size_in_bytes() > max_bytes:
                    raise ValueError(
                        f"The cascade needs over {max_bytes} bytes; allow more or split the list."
                    )
                is_stored = F.col("listed") == stores_listed
                levels.append(level.filled_with(remaining.filter(is_stored)))
                remaining = remaining.filter(
                    is_stored | levels[-1].accepts(F.col("key"))
                )

    def contains(self, key: Column) -> Column:
        """Check whether the key is listed: exact within the universe, unreliable outside it, and false for null."""
        is_listed = F.when(key.isNull(), False)
        for level in self.levels:
            is_listed = is_listed.when(~level.accepts(key), level.number % 2 == 1)
        return is_listed.otherwise(len(self.levels) % 2 == 1)

    def size_in_bytes(self) -> int:
        """Return the total size of all bit arrays."""
        return sum(8 * level.size for level in self.levels)


def _create_empty_level(
    level_index: int, stored_count: int, other_count: int
) -> _BloomLevel:
    """Create an empty level sized to produce fewer false positives than the number of keys it stores."""
    error_rate = min(_MAX_ERROR_RATE, stored_count / (2 * max(other_count, 1)))
    probes = min(_MAX_PROBES, math.ceil(-math.log2(error_rate)))
    return _BloomLevel(
        level_index, probes, math.ceil(stored_count * probes / math.log(2) / 64)
    )
