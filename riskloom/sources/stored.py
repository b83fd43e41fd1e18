"""Mutable Parquet tables with atomic commits.

Data files are written first, followed by a commit log entry, and readers only see committed data.
An interrupted job therefore leaves the table in either its old or its new state. Each table supports
one writer at a time. Nothing is deleted here: unreferenced directories are left to the storage
retention policy, since a reader may still be using them.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom import settings
from riskloom.concurrency import map_concurrently
from riskloom.operators.columns import create_empty_df, union_named
from riskloom.operators.joins import is_broadcastable, split_by_bloom_filter
from riskloom.operators.latest import latest_per_key
from riskloom.sources import files

_BUCKET_COLUMN = "bucket"


class Commit(NamedTuple):
    """A completed commit's version number and metadata. Before the first commit, these are -1 and an empty dict."""

    number: int
    note: dict[str, Any]


class CommitLog:
    """A directory's versioned commit log. Commits are immutable, so an interrupted write cannot corrupt the latest."""

    def __init__(self, spark: SparkSession, base_path: str):
        self._spark, self._folder = spark, base_path

    def last(self) -> Commit:
        """Return the latest commit. The scan starts at a version hint, so its cost does not grow with the log."""
        version_hint = files.read_metadata(
            self._spark, f"{self._folder}/_newest.json"
        ) or {"number": 0}
        latest_commit = Commit(-1, {})
        version = version_hint["number"]
        while metadata := files.read_metadata(self._spark, self._path(version)):
            latest_commit = Commit(version, metadata)
            version = version + 1
        return latest_commit

    def append(self, metadata: dict[str, Any]) -> None:
        """Commit ``metadata`` as the next version."""
        version = self.last().number + 1
        files.write_note(self._spark, self._path(version), metadata)
        files.write_note(
            self._spark, f"{self._folder}/_newest.json", {"number": version}
        )

    def _path(self, version: int) -> str:
        return f"{self._folder}/_commits/{version:012}.json"


class _TableState(NamedTuple):
    parts: Sequence[str] = ()
    buckets: int = 1
    basis: Any = None


class KeyedTable:
    """A merge-on-read table with one row per key, stored as a base snapshot plus change sets.

    An upsert writes only its own rows, so its cost does not grow with the table. Keys may be null.
    Rows can be bucketed by a hash of the first key column, so that a few keys can be
    looked up without a full table scan.
    """

    MAX_CHANGE_SETS = 16
    # Compaction rewrites the base only once the change sets reach this fraction of its size.
    REWRITE_SHARE = 0.25

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        schema: StructType,
        keys: Sequence[str],
    ):
        self._spark = spark
        self._folder = base_path
        self._schema = schema
        self._keys = list(keys)
        self._log = CommitLog(spark, base_path)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._state().parts)

    def version(self) -> int:
        """Return the table version, which increases with every commit."""
        return self._log.last().number

    def basis(self) -> Any:
        """Return the source metadata recorded by the writer, used to detect upstream changes."""
        return self._state().basis

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot. Later upserts do not affect the returned DataFrame.

        If given, ``near`` must contain the first key column, and only the buckets matching its values are read.
        """
        state = self._state()
        if near is None or state.buckets == 1:
            return self._merge(state.parts)
        bucket_ids = [
            bucket
            for (bucket,) in near.select(self._bucket(state.buckets))
            .distinct()
            .collect()
        ]
        return self._merge(state.parts, F.col(_BUCKET_COLUMN).isin(bucket_ids))

    def replace(self, df: DataFrame, source_metadata: Any, size: int = 0) -> None:
        """Overwrite the table with ``df``. Its estimated ``size`` in bytes determines the number of buckets."""
        num_buckets = max(1, math.ceil(size / settings.BUCKET_BYTES.get(self._spark)))
        self._log.append(
            _TableState(
                [self._write(df, num_buckets)], num_buckets, source_metadata
            )._asdict()
        )

    def upsert(self, df: DataFrame, source_metadata: Any = None) -> None:
        """Insert or replace rows by key. Keys in ``df`` must be unique. The operation is idempotent."""
        state = self._state()
        parts = [*state.parts, self._write(df, state.buckets)]
        if len(parts) > 1 + self.MAX_CHANGE_SETS:
            parts = self._compact(parts, state.buckets)
        self._log.append(
            _TableState(parts, state.buckets, source_metadata or state.basis)._asdict()
        )

    def _state(self) -> _TableState:
        return _TableState(**self._log.last().note)

    def _bucket(self, num_buckets: int) -> Column:
        return F.pmod(F.xxhash64(self._keys[0]), F.lit(num_buckets)).alias(
            _BUCKET_COLUMN
        )

    def _write(self, df: DataFrame, num_buckets: int) -> str:
        part = f"rows-{uuid.uuid4().hex}"
        df = df.select(*self._schema.names)
        if num_buckets > 1:
            # The rebalance hint sends each bucket to one partition, but splits buckets skewed by a hot key.
            rebalanced_df = df.select("*", self._bucket(num_buckets)).hint(
                "rebalance", _BUCKET_COLUMN
            )
            df = rebalanced_df.sortWithinPartitions(_BUCKET_COLUMN, *self._keys)
        df.write.parquet(
            f"{self._folder}/{part}",
            partitionBy=_BUCKET_COLUMN if num_buckets > 1 else None,
        )
        return part

    def _merge(
        self, parts: Sequence[str], bucket_filter: Column | str = "true"
    ) -> DataFrame:
        if not parts:
            return create_empty_df(self._spark, self._schema)
        reader = self._spark.read.schema(
            StructType(list(self._schema)).add(_BUCKET_COLUMN, "long")
        )
        base_df, *change_sets = (
            reader.parquet(f"{self._folder}/{part}")
            .filter(bucket_filter)
            .drop(_BUCKET_COLUMN)
            for part in parts
        )
        if not change_sets:
            return base_df
        changes_df = change_sets[0]
        if len(change_sets) > 1:
            all_changes_df = union_named(dict(enumerate(change_sets)), "_change_no")
            changes_df = latest_per_key(
                all_changes_df, self._keys, ["_change_no"]
            ).drop("_change_no")
        keys_df = changes_df.select(*self._keys)
        changed_keys_df = keys_df.toDF(*(f"_changed_{key}" for key in self._keys))
        join_conditions = [
            F.col(key).eqNullSafe(F.col(f"_changed_{key}")) for key in self._keys
        ]
        if is_broadcastable(changes_df):
            return base_df.join(
                changed_keys_df, join_conditions, "left_anti"
            ).unionByName(changes_df)
        maybe_changed_df, unchanged_df = split_by_bloom_filter(base_df, keys_df)
        return unchanged_df.unionByName(
            maybe_changed_df.join(changed_keys_df, join_conditions, "left_anti")
        ).unionByName(changes_df)

    def _compact(self, parts: list[str], num_buckets: int) -> list[str]:
        base_bytes, *change_bytes = (
            files.size(self._spark, f"{self._folder}/{part}") for part in parts
        )
        retained_parts = (
            parts[:1] if sum(change_bytes) < self.REWRITE_SHARE * base_bytes else []
        )
        return [
            *retained_parts,
            self._write(self._merge(parts[len(retained_parts) :]), num_buckets),
        ]


class AppendOnlyTables:
    """Append-only tables written in numbered batches. Each batch is committed atomically across all tables."""

    def __init__(self, spark: SparkSession, base_path: str):
        self._spark = spark
        self._folder = base_path
        self._log = CommitLog(spark, base_path)

    def batches(self) -> int:
        """Return the number of committed batches."""
        return self._log.last().number + 1

    def append(self, tables: Mapping[str, DataFrame]) -> None:
        """Append the next batch, overwriting any uncommitted output from an interrupted attempt."""
        batch_id = self.batches()

        def write_table(name: str) -> None:
            tables[name].write.parquet(
                f"{self._folder}/{name}/batch={batch_id}", mode="overwrite"
            )

        map_concurrently(self._spark, write_table, tables)
        self._log.append({"tables": list(tables)})

    def read(self, name: str, schema: StructType) -> DataFrame:
        """Read all committed batches of a table."""
        num_batches = self.batches()
        if not num_batches:
            return create_empty_df(self._spark, schema)
        df = self._spark.read.schema(
            StructType(list(schema)).add("batch", "long")
        ).parquet(f"{self._folder}/{name}")
        return df.filter(F.col("batch") < num_batches).drop("batch")
