"""Exact k-nearest-neighbour search over all rows of a DataFrame, for low-dimensional vectors.

1. Partition the space into k-d tree cells with similar point counts. Tasks split each cell further using
   a bounded sample of its points, until the cells reach the target size.
2. For each point, use its own cell to find a radius guaranteed to contain enough neighbours.
3. Probe every cell within that radius and keep the closest points in each as candidates.
4. Select the closest candidates as the point's neighbours.

Points are only compared with nearby points. The cells affect how the work is distributed, never the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom import settings
from riskloom.functions.numbers import deterministic_uniform
from riskloom.operators import cells

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(cells)

_SAMPLED_POINTS_PER_CELL = 64
_MAX_CELLS_PER_DIVISION = 4096
# Upper bound of the extra jitter coordinate that allows identical points to be split across cells.
_TIE_BREAKER = 1e-12


def assign_home_cells(points_df: DataFrame, tree: cells.KDTree) -> DataFrame:
    """Add ``home``, the ID of the cell containing each ``position``."""

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield batch.append_column(
                "home", pa.array(tree.cell_of(cells.coordinates(pa.table(batch))))
            )

    return points_df.mapInArrow(
        assign_cells, StructType(list(points_df.schema)).add("home", "long")
    )


def fit_kd_tree(points_df: DataFrame, least: int) -> cells.KDTree:
    """Fit a k-d tree on any number of points, with cells near the configured size and of ``least`` points or more."""
    rows_per_cell, dimensions = points_df.agg(
        F.count("*"), F.max(F.size("position"))
    ).first()
    target_rows = settings.NEIGHBOUR_CELL_ROWS.get(points_df.sparkSession)

    def split_cell(sample: pa.Table) -> pa.Table:
        subtree = cells.KDTree(
            cells.coordinates(sample), least, _SAMPLED_POINTS_PER_CELL
        )
        return pa.table(
            {"home": sample["home"][:1], "nodes": [subtree.nodes().tobytes()]}
        )

    tree = cells.KDTree(np.empty((0, dimensions or 1)), least, _SAMPLED_POINTS_PER_CELL)
    while rows_per_cell > target_rows:
        rows_per_cell = max(target_rows, rows_per_cell / _MAX_CELLS_PER_DIVISION)
        sample_df = assign_home_cells(
            points_df.filter(
                deterministic_uniform(0, "key")
                < _SAMPLED_POINTS_PER_CELL / rows_per_cell
            ),
            tree,
        )
        subtrees = (
            sample_df.groupBy("home")
            .applyInArrow(split_cell, "home long, nodes binary")
            .collect()
        )
        tree.graft({cell_id: np.frombuffer(nodes) for cell_id, nodes in subtrees})
    return tree


def _candidates(points_df: DataFrame, count: int) -> DataFrame:
    """Pair each point with up to ``count`` candidates per nearby cell, including its ``count`` nearest overall."""
    tree = fit_kd_tree(points_df, count)
    coordinates = cells.coordinates

    def build_probes(cell_points: pa.Table) -> pa.Table:
        radii = cells.enclosing_radii(coordinates(cell_points), count)
        cell_ids, point_indices = zip(
            *tree.cells_within(coordinates(cell_points), radii), strict=True
        )
        probes = cell_points.append_column("radius", pa.array(radii)).take(
            np.concatenate(point_indices)
        )
        return probes.append_column(
            "cell",
            pa.array(np.repeat(cell_ids, [len(indices) for indices in point_indices])),
        )

    def search_cell(probes: pa.Table) -> pa.Table:
        cell_points = probes.filter(
            probes["home"].to_numpy() == probes["cell"].to_numpy()
        ).sort_by("key")
        probe_indices, neighbour_indices, distances = cells.find_nearest_within_radius(
            coordinates(probes),
            probes["radius"].to_numpy(),
            coordinates(cell_points),
            count,
        )
        query_points = probes.take(probe_indices)
        neighbours = cell_points.take(neighbour_indices)
        columns = [
            query_points["key"],
            query_points["position"],
            distances,
            neighbours["key"],
            neighbours["position"],
        ]
        return pa.table(
            columns,
            names=["key", "position", "distance", "other_key", "other_position"],
        )

    key_type = points_df.schema["key"].dataType.simpleString()
    point_schema = f"key {key_type}, position array<double>"
    assigned_df = assign_home_cells(points_df, tree)
    probes_df = assigned_df.groupBy("home").applyInArrow(
        build_probes, f"{point_schema}, home long, radius double, cell long"
    )
    pair_schema = f"{point_schema}, distance double, other_key {key_type}, other_position array<double>"
    return probes_df.groupBy("cell").applyInArrow(search_cell, pair_schema)


def nearest_neighbours(
    df: DataFrame, key: str, vector_col: str, count: int
) -> DataFrame:
    """Find each row's ``count`` nearest neighbours by Euclidean distance, excluding the row itself.

    Returns the key and vector columns plus ``neighbours``, an array of structs with ``distance``, ``key``
    and ``vector`` fields, sorted nearest first. Keys must be unique and vectors finite. The input is read
    three times, so materialize it first if it is expensive to compute.
    """
    position = F.array_append(vector_col, deterministic_uniform(1, key) * _TIE_BREAKER)
    points_df = df.select(F.col(key).alias("key"), position.alias("position"))
    # Each point is its own nearest match, so request one extra candidate.
    pairs_df = _candidates(points_df, count + 1).filter(
        F.col("key") != F.col("other_key")
    )
    dimensions = F.size("position") - 1
    other_vector = F.slice("other_position", 1, dimensions)
    neighbour = F.struct(
        "distance", F.col("other_key").alias("key"), other_vector.alias("vector")
    )
    pairs_by_point = pairs_df.groupBy(
        F.col("key").alias(key), F.slice("position", 1, dimensions).alias(vector_col)
    )
    return pairs_by_point.agg(
        F.slice(F.sort_array(F.collect_list(neighbour)), 1, count).alias("neighbours")
    )
