"""Spark session setup for the CLI and tests."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# These settings do not affect results, so jobs can also run in a caller-provided session.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# In local mode, the default 200 shuffle partitions are mostly overhead, and Spark does not split files under 4 MB.
LOCAL_MODE_SETTINGS = {
    "spark.sql.shuffle.partitions": str(os.cpu_count()),
    "spark.sql.files.openCostInBytes": "256k",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, use the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("riskloom").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_local_mode(spark):
        for key, value in LOCAL_MODE_SETTINGS.items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


@contextmanager
def spark_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
