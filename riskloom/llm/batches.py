"""Helpers for applying vectorized kernels to a text column in size-bounded chunks.

Task memory then scales with the chunk size or the longest single text, not with the partition size.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from riskloom.llm.arrays import chunk_by_size

PORTION_BYTES = 2 << 20

Arrays = Sequence[np.ndarray | pa.Array]


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(columns: Arrays, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from ``columns`` and cast it to ``schema``."""
    return pa.record_batch(list(columns), schema.names).cast(schema)


def _in_portions(columns: Sequence[pa.Array], limit: int) -> Iterator[list[pa.Array]]:
    length_fn = (
        pc.list_value_length if pa.types.is_list(columns[0].type) else pc.binary_length
    )
    for start, end in chunk_by_size(
        length_fn(columns[0]).fill_null(0).to_numpy(), limit
    ):
        yield [column[start:end] for column in columns]
    _release_memory()


def _release_memory() -> None:
    """Return freed memory to the OS.

    Arrow and the C heap used by NumPy would otherwise stay at peak usage for the lifetime of the worker.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def map_portions(
    df: DataFrame,
    kernel: Callable[..., Arrays],
    schema: str,
    portion_bytes: int = PORTION_BYTES,
) -> DataFrame:
    """Apply ``kernel`` to the columns of ``df`` in chunks.

    The text column must come first. The kernel returns the output columns, with any number of rows.
    """
    output_schema = arrow_schema(schema)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in _in_portions(batch.columns, portion_bytes):
                yield to_record_batch(kernel(*columns), output_schema)

    return df.mapInArrow(apply_kernel, schema)


def computed_column(
    inputs: Sequence[Column | str],
    kernel: Callable[..., np.ndarray | pa.Array],
    data_type: str,
    portion_bytes: int = PORTION_BYTES,
) -> Column:
    """Apply ``kernel`` to ``inputs`` in chunks as an Arrow UDF.

    The text column must come first. The kernel returns one value per row.
    """
    output_type = to_arrow_type(DataType.fromDDL(data_type))

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for columns in _in_portions(batch.flatten(), portion_bytes):
                yield pa.array(kernel(*columns)).cast(output_type)

    # The UDF is deterministic; marking it otherwise only stops Spark from re-evaluating it inside a filter.
    return F.arrow_udf(apply_kernel, data_type).asNondeterministic()(F.struct(*inputs))
