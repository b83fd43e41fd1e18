"""Distributed connected components for graphs too large for one machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.joins import skew_join, estimate_size_bytes
from riskloom.workspace import materialize, materialized

TASK_BYTES = 8 << 20

_EDGE_BATCH_SIZE = 1_000_000


@materialized
def connected_components(links: DataFrame, task_bytes: int = TASK_BYTES) -> DataFrame:
    """Map each ``id`` to its ``component``, the smallest reachable id, given a materialized two-column edge list.

    The smallest id of each component is omitted from the output. Two steps alternate: each task locally
    contracts about ``task_bytes`` of edges, then joins move all edges towards their roots. The number of
    iterations is logarithmic in the longest path. Neither step collects a node's neighbours, so
    components can be of any size.
    """
    edges = links.toDF("high", "low")
    while True:
        coalesced_edges = edges.select("high", "low").coalesce(
            estimate_size_bytes(edges) // task_bytes + 1
        )
        edges = _link_to_grandparents(
            coalesced_edges.mapInArrow(_contract_partition, "high long, low long")
        )
        if edges.filter("moved").isEmpty():
            return edges.select(
                F.col("high").alias("id"), F.col("low").alias("component")
            )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        if edge_buffer.shape[1] >= _EDGE_BATCH_SIZE:
            yield _contract_to_stars(edge_buffer)
            edge_buffer = edge_buffer[:, :0]
        edge_buffer = np.hstack([edge_buffer, batch.columns])
    yield _contract_to_stars(edge_buffer)


def _contract_to_stars(edges: np.ndarray) -> pa.RecordBatch:
    """Replace ``edges`` with one edge from each node to the smallest node reachable through them."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch(
        [nodes[has_parent], nodes[roots[has_parent]]], ["high", "low"]
    )


@materialized
def _link_to_grandparents(edges: DataFrame) -> DataFrame:
    """Link each node to its grandparent and move its other edges to its parent (its smallest neighbour)."""
    edges = materialize(edges)
    parents = materialize(edges.groupBy("high").agg(F.min("low").alias("parent")))
    joined = skew_join(edges, parents, on=["high"], how="inner", spread_by=["low"])
    joined = skew_join(
        joined, parents.toDF("low", "parent_of_low"), on=["low"], spread_by=["high"]
    )
    is_parent_edge = F.col("low") == F.col("parent")
    src = F.when(is_parent_edge, F.col("high")).otherwise(F.col("parent"))
    dst = F.coalesce("parent_of_low", "low")
    moved = ~is_parent_edge | F.col("parent_of_low").isNotNull()
    grouped = joined.filter(src != dst).groupBy(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    return grouped.agg(F.bool_or(moved).alias("moved"))
