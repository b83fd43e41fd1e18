"""Binned training data blocks and fitted tree ensembles.

A block uses one byte per numeric, flag or categorical value, whereas MLlib uses four per vector slot. A fitted
ensemble is four flat arrays broadcast once per executor, whereas MLlib sends an object per node with every task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, fields
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, SparkContext, StorageLevel, cloudpickle
from pyspark.serializers import BatchedSerializer, CPickleSerializer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.ml import trees
from riskloom.ml.preprocessing import INDICATORS, MEASURES, category_slots, vector_size
from riskloom.ml.trees import Bins, Nodes, sum_leaf_values
from riskloom.sources import files
from riskloom.sources.schemas import APPLICANT_ID

cloudpickle.register_pickle_by_value(trees)

# As in MLlib, bin edges are estimated from a sample of about this size. All rows are binned and counted.
_THRESHOLD_SAMPLE_ROWS = 10_000
_BLOCK_ROWS = 65_536
# The block count is a multiple of this, so blocks divide evenly across common core counts.
_BLOCK_MULTIPLE = 24
_MAX_COLLECTED_PARTITIONS = 64
_NODES_PER_SAVED_ROW = 1 << 16


@contextmanager
def binned_blocks(examples: DataFrame, rows: int) -> Iterator[tuple[Bins, RDD]]:
    """Bin all examples and cache them on the executors, in blocks independent of cluster size and row order."""
    bins = _learn_bins(examples, rows)
    num_blocks = _BLOCK_MULTIPLE * math.ceil(rows / _BLOCK_ROWS / _BLOCK_MULTIPLE)
    num_cores = examples.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        num_blocks, num_cores * math.ceil(num_blocks / _BLOCK_MULTIPLE / num_cores)
    )
    keyed_df = examples.select(
        F.xxhash64(APPLICANT_ID).alias("key"),
        F.col("label").cast("byte"),
        MEASURES,
        INDICATORS,
    )
    packed_df = keyed_df.mapInArrow(
        partial(trees.pack, bins, num_blocks),
        "block int, keys binary, labels binary, codes binary",
    )
    blocks = cache_blocks(
        packed_df.repartitionById(num_partitions, "block").rdd.mapPartitions(
            partial(trees.assemble, bins)
        )
    )
    try:
        yield bins, blocks
    finally:
        blocks.unpersist()


def _learn_bins(examples: DataFrame, rows: int) -> Bins:
    sample_df = examples.filter(
        F.pmod(F.xxhash64(F.lit("bins"), APPLICANT_ID), F.lit(rows))
        < _THRESHOLD_SAMPLE_ROWS
    )
    values_df = sample_df.selectExpr(
        f"posexplode(array({MEASURES}.*)) AS (field, value)"
    )
    edges = (
        values_df.groupBy("field")
        .applyInArrow(trees.thresholds, "field int, value double")
        .dropna()
        .collect()
    )
    measure_slots = list(map(int, examples.schema[MEASURES].dataType.names))
    thresholds = [
        sorted(edge for field, edge in edges if field == index)
        for index in range(len(measure_slots))
    ]
    return Bins(
        vector_size(examples), measure_slots, thresholds, category_slots(examples)
    )


def cache_blocks(blocks: RDD) -> RDD:
    """Cache an RDD of one item per block. A serializer batch size of 1 stops ``zip`` copying them on every pass."""
    return blocks._reserialize(BatchedSerializer(CPickleSerializer(), 1)).persist(
        StorageLevel.MEMORY_AND_DISK
    )


def total(sums: RDD) -> np.ndarray:
    """Sum the per-partition arrays, using ``treeReduce`` when there are too many to collect."""
    return (
        sum(sums.collect())
        if sums.getNumPartitions() <= _MAX_COLLECTED_PARTITIONS
        else sums.treeReduce(np.add)
    )


def importances(gains: np.ndarray) -> list[float]:
    """Return each feature's importance as its fraction of the total gain."""
    return (gains / (gains.sum() or 1)).tolist()


@dataclass(frozen=True, eq=False)
class TreeEnsemble:
    """A fitted ensemble. Boosted trees sum to half the log odds of default; forest trees average to its probability."""

    nodes: Nodes
    bins: Bins
    roots: Sequence[int]
    boosted: bool
    importances: Sequence[float]
    settings: Mapping[str, object]

    @cached_property
    def _shared_nodes(self) -> Broadcast:
        return SparkContext.getOrCreate().broadcast(tuple(self.nodes))

    def probability(self) -> Column:
        """Return the probability of default, computed from the preprocessed, unassembled features."""
        bins = self.bins
        broadcast_nodes = self._shared_nodes
        roots = self.roots

        def predict_raw(examples: pa.Array) -> pa.Array:
            return sum_leaf_values(bins, Nodes(*broadcast_nodes.value), roots, examples)

        raw_score = F.arrow_udf(predict_raw, "double")(F.struct(MEASURES, INDICATORS))
        return (
            1 / (1 + F.exp(-2 * raw_score)) if self.boosted else raw_score / len(roots)
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the nodes as Parquet and the remaining fields as JSON metadata."""
        broadcast_nodes = self._shared_nodes

        def serialize_node_chunks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for start in (start for batch in batches for start in batch["id"].tolist()):
                chunks = (
                    [values[start : start + _NODES_PER_SAVED_ROW].tobytes()]
                    for values in broadcast_nodes.value
                )
                yield pa.record_batch([[start], *chunks], ["start", *Nodes._fields])

        schema = "start long" + "".join(f", `{name}` binary" for name in Nodes._fields)
        offsets_df = spark.range(0, len(self.nodes.left), _NODES_PER_SAVED_ROW)
        offsets_df.mapInArrow(serialize_node_chunks, schema).write.parquet(
            f"{folder}/nodes"
        )
        metadata = {
            field.name: getattr(self, field.name)
            for field in fields(self)
            if field.name != "nodes"
        }
        files.write_note(spark, f"{folder}/description.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> TreeEnsemble:
        """Load an ensemble written by :meth:`save`."""
        metadata = files.read_metadata(spark, f"{folder}/description.json")
        table = spark.read.parquet(f"{folder}/nodes").toArrow().sort_by("start")
        dtypes = {
            name: values.dtype for name, values in Nodes.leaves([])._asdict().items()
        }
        nodes = Nodes(
            *(
                np.frombuffer(b"".join(table[name].to_pylist()), dtypes[name])
                for name in dtypes
            )
        )
        return cls(nodes, **metadata | {"bins": Bins(*metadata["bins"])})
