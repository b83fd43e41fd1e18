"""Helpers for persisting intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from riskloom.session import is_local_mode, spark_settings
from riskloom.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Without this, a finished query's shuffle files stay on disk until JVM garbage collection triggers cleanup.
EAGER_SHUFFLE_CLEANUP = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_setup_lock = threading.Lock()
_active_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def ensure_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, setting it as Spark's checkpoint directory if none is set."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured_dir or _create_local_temp_dir(spark))
    return configured_dir or sc.getCheckpointDir()


def _create_local_temp_dir(spark: SparkSession) -> str:
    if not is_local_mode(spark):
        raise RuntimeError(
            f"On a cluster, set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    return tempfile.mkdtemp(prefix="riskloom-")


def _generate_dir_path(spark: SparkSession, kind: str) -> str:
    return f"{ensure_shared_dir(spark).rstrip('/')}/riskloom-{kind}-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, out_dir: str | None = None) -> str:
    """Return ``out_dir`` if given, otherwise a unique directory path on shared storage."""
    return str(out_dir).rstrip("/") if out_dir else _generate_dir_path(spark, "output")


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of a ``with`` block. Lost partitions are recomputed.

    The cache is populated eagerly, so that concurrent readers reuse it and Spark has accurate size statistics.
    """
    df.persist()
    try:
        df.count()
        yield df
    finally:
        df.unpersist()


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df``, preserving its partitions and the row order within them."""
    ensure_shared_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch tables that the current thread wrote inside the ``with`` block."""
    with ExitStack() as scope:
        scope.callback(_active_scope.reset, _active_scope.set(scope))
        yield


def _write_scratch(
    df: DataFrame, scope: ExitStack | None, partition_by: str | None = None
) -> str:
    """Write ``df`` to a new scratch directory that is deleted when ``scope`` closes, or at process exit if unscoped."""
    path = _generate_dir_path(df.sparkSession, "scratch")
    df.write.parquet(path, mode="errorifexists", partitionBy=partition_by)
    if scope is None:
        files.remove_at_exit(df.sparkSession, path)
    else:
        scope.callback(files.remove, df.sparkSession, path)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back, so that later passes avoid recomputation and can prune columns."""
    return df.sparkSession.read.schema(df.schema).parquet(
        _write_scratch(df, _active_scope.get())
    )


def materialized[**Arguments](
    step: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Decorate a step to :func:`materialize` its result and clean up its intermediate scratch and shuffle files."""

    @wraps(step)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        parent_scope = _active_scope.get()
        with (
            scratch_scope(),
            spark_settings(SparkSession.active(), EAGER_SHUFFLE_CLEANUP),
        ):
            result = step(*args, **kwargs)
            return result.sparkSession.read.schema(result.schema).parquet(
                _write_scratch(result, parent_scope)
            )

    return wrapper


def materialize_partitions(
    df: DataFrame, column: str, values: Sequence[str]
) -> dict[str, DataFrame]:
    """Materialize ``df`` partitioned by ``column`` and return a DataFrame per value, each with its own size statistics."""
    spark = df.sparkSession
    path = _write_scratch(df, _active_scope.get(), partition_by=column)
    partition_dirs = files.list_names(spark, path)
    empty_df = df.drop(column).limit(0)
    reader = spark.read.schema(empty_df.schema)
    return {
        value: (
            reader.parquet(f"{path}/{column}={value}")
            if f"{column}={value}" in partition_dirs
            else empty_df
        )
        for value in values
    }
