"""Helpers for reading raw tables as streams and writing streams to output tables.

No stream uses a watermark because applications can arrive months late and must still be counted. The
state therefore retains one small entry per key indefinitely and is stored in RocksDB rather than on the heap.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom import settings
from riskloom.operators.columns import nullify_non_finite
from riskloom.sources import files
from riskloom.sources.schemas import RAW_TABLE_SCHEMAS
from riskloom.sources.stored import KeyedTable
from riskloom.workspace import scratch_scope

_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_start_lock = threading.Lock()


def read_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table's Parquet files as a stream, using its declared schema."""
    path = f"{data_dir}/{name}.parquet"
    # The file source expects a directory or glob, so wrap a single file in a glob that matches only that file.
    source_path = (
        f"{data_dir}/{{{name}.parquet}}" if files.is_file(spark, path) else path
    )
    batch_bytes = settings.STREAM_BATCH_BYTES.get(spark)
    reader = spark.readStream.schema(RAW_TABLE_SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # The default maxFileAge would skip files more than a week older than the newest file seen.
    return nullify_non_finite(
        reader.option("maxFileAge", "36500d").parquet(source_path)
    )


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by ``key``, regardless of how late duplicates arrive.

    Streaming deduplication has no map-side combine. Rows are therefore first deduplicated per key
    and input partition, so that a burst of retries cannot skew a single task.
    """
    partially_deduped_df = stream_df.withColumn(
        "_origin", F.spark_partition_id()
    ).dropDuplicates([key, "_origin"])
    return partially_deduped_df.drop("_origin").dropDuplicates([key])


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs, so that a query can copy them at startup."""
    with _start_lock:
        unset_keys = [
            key for key in _STATE_DEFAULTS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _STATE_DEFAULTS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def run_stream(
    stream_df: DataFrame, job_dir: str, handle_batch: Callable[[DataFrame, int], None]
) -> None:
    """Call ``handle_batch`` on each micro-batch, resuming from the checkpoint in ``job_dir``.

    The last batch may be replayed after a restart, so ``handle_batch`` must be idempotent.
    Scratch tables are deleted after each batch is processed.
    The query stops once all available files are processed, unless the session sets a polling interval.
    """
    spark = stream_df.sparkSession
    poll_seconds = settings.STREAM_POLL_SECONDS.get(spark)
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{job_dir}/_progress"
    )
    writer = (
        writer.trigger(processingTime=f"{poll_seconds} seconds")
        if poll_seconds
        else writer.trigger(availableNow=True)
    )
    with _apply_state_defaults(spark):
        query = writer.foreachBatch(scratch_scope()(handle_batch)).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_streaming_aggregate(
    aggregate_df: DataFrame, job_dir: str, keys: list[str]
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregate into an output table, and return that table."""
    table = KeyedTable(aggregate_df.sparkSession, job_dir, aggregate_df.schema, keys)
    run_stream(aggregate_df, job_dir, lambda batch_df, _: table.upsert(batch_df))
    return table.read()
