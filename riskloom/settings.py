"""Performance settings read from the Spark session config. They control execution, not what is computed."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession

SEED = 42


class Setting(NamedTuple):
    """An integer Spark setting and its default value."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        """Return the session's value, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# A key with at least this many rows is treated as skewed and split across multiple tasks.
HOT_KEY_ROWS = Setting("spark.riskloom.hotKeyRows", 30_000)
# A join side up to this size is broadcast; a larger one is shuffled.
BROADCAST_BYTES = Setting("spark.riskloom.broadcastBytes", 10 * 1024 * 1024)
# Target number of points per cell in the nearest-neighbour search.
NEIGHBOUR_CELL_ROWS = Setting("spark.riskloom.neighbourCellRows", 8_000)
# Target bucket size for tables that are looked up by applicant.
BUCKET_BYTES = Setting("spark.riskloom.bucketBytes", 32 * 1024 * 1024)
# Maximum rows per partition when fitting. Tree models sample per partition, so this affects them like a seed.
FIT_PARTITION_ROWS = Setting("spark.riskloom.fitPartitionRows", 50_000)
# Trials run concurrently only while the combined size of their cached training data stays within this limit.
CONCURRENT_FIT_BYTES = Setting("spark.riskloom.concurrentFitBytes", 8 * 1024**3)
# Maximum new input per streaming micro-batch. At least one file is always read.
STREAM_BATCH_BYTES = Setting("spark.riskloom.streamBatchBytes", 64 * 1024**3)
# Polling interval for new files. At 0, the stream processes the available files and stops.
STREAM_POLL_SECONDS = Setting("spark.riskloom.streamPollSeconds", 0)
