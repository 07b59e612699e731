"""Radius connectivity and nearest-neighbour joins that avoid all-pairs work in dense areas."""

import math
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.functions.geo import arc_length
from gaugeline.plans.materialize import (
    materialize_lookup,
    materialize,
    materialize_with_metrics,
    materialize_lookup_with_metrics,
)

AXES = ("x", "y", "z")
_CELL_COLUMNS = [f"_cell_{axis}" for axis in AXES]
_SUBCELL_COLUMNS = [f"_inner_{axis}" for axis in AXES]
# Up to this many points per cell, direct comparison is cheaper than another subdivision pass.
CROWD = 128
_SPLITS_PER_AXIS = 3
# Fractions of the radius used by successive passes of the nearest-neighbour search.
_SEARCH_RADIUS_FRACTIONS = (1 / 64, 1 / 16, 1 / 4, 1)


def clique_cell(radius: float) -> Column:
    """Return a point's grid cell, sized so that any two points in a cell are within ``radius``."""
    return F.struct(*_cell_indices(radius / math.sqrt(len(AXES)), AXES))


def find_edges_within_radius(points: DataFrame, radius: float) -> DataFrame:
    """Return edges ``a``-``b`` with the same connectivity as all point pairs within ``radius``.

    Each point's ``node`` identifies its ``clique_cell``. Points are joined on grid cells. Sparse
    cells are compared point by point, while dense cells are recursively split into bounding boxes.
    A box that is in range and no wider than the radius is internally connected, so one edge covers
    it. Boxes whose only node is already linked are pruned, so dense areas resolve in a few passes.
    """
    node = F.col("node")
    near_node = F.col("near_node")
    is_clique_in_range = (
        F.greatest(_max_squared_distance(), _squared_diameter()) <= radius**2
    )
    is_linked = [
        node == F.col("a"),
        near_node == F.col("b"),
        near_node == F.col("near_last_node"),
    ]
    cell_size = 2 * radius
    indexed_points = points.select(
        "node", *AXES, *_cell_indices(cell_size, _CELL_COLUMNS)
    )
    query_points = points.select("node", *AXES, F.inline(_candidate_cells(cell_size)))

    def select_edges(candidates: DataFrame) -> DataFrame:
        return candidates.filter(is_clique_in_range).select(
            node.alias("a"), near_node.alias("b")
        )

    edge_dfs = []
    while True:
        cell_counts = indexed_points.groupBy(*_CELL_COLUMNS).count()
        dense_cells, metrics = materialize_lookup_with_metrics(
            cell_counts.filter(F.col("count") > CROWD).drop("count"), cells=F.count("*")
        )
        if not metrics["cells"]:
            edge_dfs.append(
                select_edges(
                    query_points.join(
                        _point_bounding_boxes(indexed_points), _CELL_COLUMNS
                    )
                )
            )
            break

        sparse_points = indexed_points.join(dense_cells, _CELL_COLUMNS, "left_anti")
        indexed_points = indexed_points.join(dense_cells, _CELL_COLUMNS, "left_semi")
        cell_size /= _SPLITS_PER_AXIS
        indexed_points = materialize(
            indexed_points.select("*", *_subcell_indices(cell_size))
        )
        boxes = _subcell_bounding_boxes(indexed_points).unionByName(
            _point_bounding_boxes(sparse_points), allowMissingColumns=True
        )
        candidates = query_points.join(materialize_lookup(boxes), _CELL_COLUMNS)
        edge_dfs.append(select_edges(candidates))

        next_level_cells = [
            F.col(subcell).alias(cell)
            for subcell, cell in zip(_SUBCELL_COLUMNS, _CELL_COLUMNS)
        ]
        overlapping = candidates.filter(
            ~is_clique_in_range & (_min_squared_distance() <= radius**2)
        )
        unresolved = overlapping.join(
            materialize_lookup(edge_dfs[-1].distinct()), is_linked, "left_anti"
        )
        query_points, metrics = materialize_with_metrics(
            unresolved.select("node", *AXES, *next_level_cells).hint("rebalance"),
            visits=F.count("*"),
        )
        if not metrics["visits"]:
            break
        indexed_points = indexed_points.select("node", *AXES, *next_level_cells)
    return (
        reduce(DataFrame.unionByName, edge_dfs)
        .filter(F.col("a") != F.col("b"))
        .distinct()
    )


def join_nearest_within_radius(
    query_points: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    radius_m: int,
    condition: Column | None = None,
) -> DataFrame:
    """Join each query point to its nearest ``target``, with ``distance_m`` in whole metres.

    Both inputs have the join ``keys`` and ``x, y, z``; query points must be distinct rows. Targets
    must also satisfy ``condition``. Ties produce one row each; unmatched query points are dropped.

    The search radius starts small and expands only for unmatched query points. In dense areas a
    point is therefore compared only with nearby targets, not with everything within the radius.
    """
    query_columns = query_points.columns
    target_columns = targets.drop(*keys).columns
    offsets = [F.col(axis) - F.col("target")[axis] for axis in AXES]
    distance = F.round(arc_length(F.sqrt(sum(x * x for x in offsets)))).cast("long")
    rank = F.rank().over(Window.partitionBy(*query_columns).orderBy("distance_m"))
    match_dfs = []
    for fraction in _SEARCH_RADIUS_FRACTIONS:
        cell_size = 2 * (fraction * radius_m + 1)
        indexed_targets = targets.select(
            *keys,
            *_cell_indices(cell_size, _CELL_COLUMNS),
            F.struct(*target_columns).alias("target"),
        )
        candidates = query_points.select(
            "*", F.inline(_candidate_cells(cell_size))
        ).join(indexed_targets, [*keys, *_CELL_COLUMNS])
        within_radius = (
            candidates.filter(F.lit(True) if condition is None else condition)
            .select(*query_columns, "target", distance.alias("distance_m"))
            .filter(F.col("distance_m") <= fraction * radius_m)
        )
        # Spark applies this rank limit within each input partition before the shuffle.
        nearest = within_radius.withColumn("_rank", rank).filter(F.col("_rank") == 1)
        match_dfs.append(materialize(nearest.drop("_rank")))
        query_points = query_points.join(match_dfs[-1], query_columns, "left_anti")
    return reduce(DataFrame.unionByName, match_dfs)


def _cell_indices(cell_size: float, names: Sequence[str]) -> list[Column]:
    return [
        F.floor(F.col(axis) / cell_size).alias(name) for axis, name in zip(AXES, names)
    ]


def _subcell_indices(cell_size: float) -> list[Column]:
    """Return subcell indices, clamped to the parent cell to guard against rounding errors."""
    indices = []
    for axis, cell, name in zip(AXES, _CELL_COLUMNS, _SUBCELL_COLUMNS):
        min_index = F.col(cell) * _SPLITS_PER_AXIS
        index = F.greatest(min_index, F.floor(F.col(axis) / cell_size))
        indices.append(F.least(index, min_index + _SPLITS_PER_AXIS - 1).alias(name))
    return indices


def _candidate_cells(cell_size: float) -> Column:
    """Return the cells, two per axis, that a sphere one cell wide around the point overlaps."""
    min_indices = [F.floor(F.col(axis) / cell_size - 0.5) for axis in AXES]
    return F.array(
        *(
            F.struct(
                *(
                    (index + offset).alias(name)
                    for index, offset, name in zip(min_indices, offsets, _CELL_COLUMNS)
                )
            )
            for offsets in product((0, 1), repeat=len(AXES))
        )
    )


def _point_bounding_boxes(indexed_points: DataFrame) -> DataFrame:
    return indexed_points.select(
        *_CELL_COLUMNS,
        *(
            F.col(axis).alias(f"_{bound}_{axis}")
            for axis in AXES
            for bound in ("low", "high")
        ),
        *(F.col("node").alias(name) for name in ("near_node", "near_last_node")),
    )


def _subcell_bounding_boxes(indexed_points: DataFrame) -> DataFrame:
    return indexed_points.groupBy(*_CELL_COLUMNS, *_SUBCELL_COLUMNS).agg(
        *(F.min(axis).alias(f"_low_{axis}") for axis in AXES),
        *(F.max(axis).alias(f"_high_{axis}") for axis in AXES),
        F.min("node").alias("near_node"),
        F.max("node").alias("near_last_node"),
    )


def _squared_length(component_fn: Callable[[Column, Column, Column], Column]) -> Column:
    """Return the squared length of the vector with ``component_fn(point, low, high)`` per axis."""
    components = [
        component_fn(F.col(axis), F.col(f"_low_{axis}"), F.col(f"_high_{axis}"))
        for axis in AXES
    ]
    return sum(component * component for component in components)


def _max_squared_distance() -> Column:
    return _squared_length(
        lambda point, low, high: F.greatest(point - low, high - point)
    )


def _min_squared_distance() -> Column:
    return _squared_length(
        lambda point, low, high: F.greatest(low - point, point - high, F.lit(0))
    )


def _squared_diameter() -> Column:
    return _squared_length(lambda point, low, high: high - low)
