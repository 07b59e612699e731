"""Exact sums over all neighbours within a radius of each point, using pairs of bounding boxes.

Points are grouped into boxes, and dense boxes are subdivided. When two boxes lie entirely within
the radius of each other, each adds the other's totals once for all its points. Pairs entirely out
of range are pruned. Only pairs that straddle the radius are subdivided further, and point-level
comparisons are limited to the small boxes that remain unresolved.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import count, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.plans import proximity
from gaugeline.plans.materialize import (
    materialize_lookup,
    materialize,
    materialize_with_metrics,
)
from gaugeline.plans.proximity import AXES

_SPLITS_PER_AXIS = 3


def sum_within_radius(
    points: DataFrame, keys: Sequence[str], radius: float, measures: Sequence[str]
) -> DataFrame:
    """Return each point's ``home`` and its ``near_<measure>`` sums within ``radius``.

    ``points`` has one row per ``keys`` and position ``x, y, z``; only points with equal keys are
    neighbours. ``home`` is either the point itself or a box whose points are all within the radius
    of each other. It is excluded from the sums, so they never include a point's own measures.
    """
    box_key = [*keys, "box"]
    point_key = [*keys, *AXES]
    boxed_points = points.withColumn("box", _box_at_level(0, radius)).withColumn(
        "path", F.array("box")
    )
    contained_pairs = []
    leaf_pairs = []
    pairs_to_split = None
    for level in count(1):
        boxed_points = materialize(boxed_points)
        boxes = materialize(_aggregate_boxes(boxed_points, keys, measures))
        candidates = (
            _pair_adjacent_boxes(boxes, keys)
            if pairs_to_split is None
            else _expand_to_child_pairs(pairs_to_split, boxes, keys)
        )
        is_leaf_pair = F.greatest("own.size", "other.size") <= proximity.CROWD
        pair_type = (
            F.when(_squared_box_distance(_max_axis_distance) <= radius**2, "within")
            .when(is_leaf_pair, "close")
            .otherwise("split")
        )
        classified, metrics = materialize_with_metrics(
            candidates.filter(
                _squared_box_distance(_min_axis_distance) <= radius**2
            ).select(
                *keys,
                F.col("own.box").alias("box"),
                F.col("other.box").alias("other_box"),
                *(F.col("other")[name].alias(name) for name in measures),
                pair_type.alias("verdict"),
            ),
            undecided=F.count_if(F.col("verdict") == "split"),
        )
        contained_pairs.append(classified.filter(F.col("verdict") == "within"))
        leaf_pairs.append(
            classified.filter(F.col("verdict") == "close").select(*box_key, "other_box")
        )
        if not metrics["undecided"]:
            break
        pairs_to_split = classified.filter(F.col("verdict") == "split").select(
            *box_key, "other_box"
        )
        dense_boxes = boxes.filter(F.col("size") > proximity.CROWD).select(
            *box_key, "size"
        )
        next_box = F.when(
            F.col("size").isNotNull(), _box_at_level(level, radius)
        ).otherwise(F.col("box"))
        boxed_points = (
            boxed_points.join(materialize_lookup(dense_boxes), box_key, "left")
            .withColumn("box", next_box)
            .withColumn("path", F.array_append("path", F.col("box")))
            .drop("size")
        )

    is_self_pair = F.col("box") == F.col("other_box")
    box_sums = reduce(DataFrame.union, contained_pairs).groupBy(*box_key)
    box_sums = box_sums.agg(
        F.when(F.some(is_self_pair), F.col("box")).alias("home"),
        *(F.sum(F.when(~is_self_pair, F.col(name))).alias(name) for name in measures),
    )
    enclosing_boxes = boxed_points.select(
        *point_key, F.explode(F.array_distinct("path")).alias("box")
    )
    inherited_sums = enclosing_boxes.join(
        materialize_lookup(box_sums), box_key, "left"
    ).drop("box")
    unresolved_pairs = reduce(DataFrame.union, leaf_pairs)
    pairwise_sums = _sum_point_pairs(
        unresolved_pairs, boxed_points, keys, measures, radius
    )
    home_box = F.any_value("home", True)
    home = F.struct(
        home_box.alias("box"), F.when(home_box.isNull(), F.struct(*AXES)).alias("spot")
    )
    return (
        inherited_sums.unionByName(pairwise_sums, allowMissingColumns=True)
        .groupBy(*point_key)
        .agg(
            home.alias("home"),
            *(
                F.coalesce(F.sum(name), F.lit(0)).alias(f"near_{name}")
                for name in measures
            ),
        )
    )


def _box_at_level(level: int, radius: float) -> Column:
    """Return a point's box at ``level``, clamped to its parent to guard against rounding errors."""
    indices = []
    for axis in AXES:
        index = F.floor(F.col(axis) / (radius / _SPLITS_PER_AXIS**level))
        if level:
            min_index = F.col("box")[axis] * _SPLITS_PER_AXIS
            index = F.least(
                F.greatest(min_index, index), min_index + _SPLITS_PER_AXIS - 1
            )
        indices.append(index.alias(axis))
    return F.struct(F.lit(level).alias("level"), *indices)


def _aggregate_boxes(
    boxed_points: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compute the bounds and totals of each box. A box that was not split is its own ``parent``."""
    parent = F.try_element_at("path", F.lit(-2)).alias("parent")
    return boxed_points.groupBy(*keys, parent, "box").agg(
        F.count("*").alias("size"),
        *(F.min(axis).alias(f"low_{axis}") for axis in AXES),
        *(F.max(axis).alias(f"high_{axis}") for axis in AXES),
        *(F.sum(name).alias(name) for name in measures),
    )


def _boxes_as_structs(
    boxes: DataFrame, keys: Sequence[str], name: str, join_key: Column
) -> DataFrame:
    return boxes.select(
        *keys, join_key, F.struct(*boxes.drop(*keys, "parent").columns).alias(name)
    )


def _pair_adjacent_boxes(boxes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pair each top-level box (``own``) with itself and every adjacent box (``other``)."""
    adjacent_boxes = [
        F.struct(
            "box.level",
            *(
                (F.col("box")[axis] + offset).alias(axis)
                for axis, offset in zip(AXES, offsets)
            ),
        )
        for offsets in product((-1, 0, 1), repeat=len(AXES))
    ]
    own_boxes = _boxes_as_structs(
        boxes, keys, "own", F.explode(F.array(*adjacent_boxes)).alias("place")
    )
    return own_boxes.join(
        _boxes_as_structs(boxes, keys, "other", F.col("box").alias("place")),
        [*keys, "place"],
    )


def _expand_to_child_pairs(
    pairs: DataFrame, boxes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    for box_column, name in (("box", "own"), ("other_box", "other")):
        pairs = pairs.join(
            _boxes_as_structs(boxes, keys, name, F.col("parent").alias(box_column)),
            [*keys, box_column],
        )
    return pairs


def _sum_point_pairs(
    pairs: DataFrame,
    boxed_points: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    radius: float,
) -> DataFrame:
    """Sum neighbour measures per point by pairwise comparison of the small, unresolved boxes."""
    box_key = [*keys, "box"]
    points_by_box = (
        boxed_points.join(
            materialize_lookup(pairs.select(*box_key).distinct()), box_key, "left_semi"
        )
        .groupBy(*box_key)
        .agg(F.collect_list(F.struct(*AXES, *measures)).alias("points"))
    )
    joined = pairs.join(points_by_box, box_key).join(
        points_by_box.toDF(*keys, "other_box", "others"), [*keys, "other_box"]
    )
    offsets = [F.col("own")[axis] - F.col("other")[axis] for axis in AXES]
    return (
        joined.select(*keys, "others", F.explode("points").alias("own"))
        .select(*keys, "own", F.explode("others").alias("other"))
        .filter(
            (F.col("own") != F.col("other"))
            & (sum(x * x for x in offsets) <= radius**2)
        )
        .groupBy(*keys, *(F.col("own")[axis].alias(axis) for axis in AXES))
        .agg(*(F.sum(F.col("other")[name]).alias(name) for name in measures))
    )


def _squared_box_distance(
    axis_distance: Callable[[Column, Column, Column, Column], Column],
) -> Column:
    """Sum the squares of ``axis_distance`` between the ``own`` and ``other`` box bounds."""
    bounds = list(product(("own", "other"), ("low", "high")))
    distances = [
        axis_distance(*(F.col(f"{box}.{bound}_{axis}") for box, bound in bounds))
        for axis in AXES
    ]
    return sum(distance * distance for distance in distances)


def _min_axis_distance(
    low: Column, high: Column, other_low: Column, other_high: Column
) -> Column:
    return F.greatest(other_low - high, low - other_high, F.lit(0))


def _max_axis_distance(
    low: Column, high: Column, other_low: Column, other_high: Column
) -> Column:
    return F.greatest(other_high - low, high - other_low)
