"""Spatiotemporal join of one metric to recent, nearby readings of another."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.geo import to_cartesian
from gaugeline.functions.numbers import is_finite
from gaugeline.functions.times import MINUTE, floor_time
from gaugeline.plans.materialize import materialize
from gaugeline.plans.proximity import AXES, join_nearest_within_radius
from gaugeline.plans.slicing import TIME
from gaugeline.plans.timeline import asof_join

_POINT_KEY = ["device_id", TIME]


def pair_nearby(
    readings: DataFrame,
    metric: str,
    partner_metric: str,
    radius_m: int = 500,
    max_age: timedelta = 30 * MINUTE,
) -> DataFrame:
    """Join each ``metric`` point to the nearest ``partner_metric`` point up to ``max_age`` older.

    A point is a device's maximum finite value at one timestamp. Distance ties are broken by
    latest timestamp, then smallest device id. The spatial join runs before the as-of join to
    avoid a cross product of readings between high-frequency sensors.
    """
    points = materialize(
        readings.filter(F.col("metric_name").isin(metric, partner_metric))
        .filter(is_finite("metric_value"))
        .groupBy(TIME, "device_id", "metric_name")
        .agg(F.max(F.struct("metric_value", "latitude", "longitude")).alias("top"))
        .withColumns(to_cartesian("top.latitude", "top.longitude"))
        .withColumns(
            {"value": F.col("top.metric_value"), "period": floor_time(TIME, max_age)}
        )
        .drop("top")
    )
    metric_points, partner_points = (
        points.filter(F.col("metric_name") == x) for x in (metric, partner_metric)
    )

    time = F.col(TIME)
    is_fresh = (time >= F.col("target.fresh_from")) | (time <= F.col("target.fresh_to"))
    query_points = metric_points.select(*_POINT_KEY, "period", *AXES)
    targets = _location_validity_intervals(partner_points, max_age)
    nearest = join_nearest_within_radius(
        query_points, targets, ["period"], radius_m, is_fresh
    )
    probes = nearest.select(
        *_POINT_KEY, "distance_m", *(f"target.{axis}" for axis in AXES)
    )

    first_device = F.min(F.struct(TIME, "device_id", "value")).alias("latest")
    candidates = asof_join(
        probes, partner_points.groupBy(*AXES, TIME).agg(first_device), AXES
    )
    sort_key = F.struct("distance_m", -F.unix_micros(f"latest.{TIME}"), "latest")
    matches = candidates.groupBy(*_POINT_KEY).agg(F.min(sort_key).alias("best"))
    return metric_points.join(matches, _POINT_KEY, "left").select(
        *_POINT_KEY,
        "value",
        F.col("best.latest.device_id").alias("partner_id"),
        F.col(f"best.latest.{TIME}").alias("partner_timestamp"),
        F.col("best.latest.value").alias("partner_value"),
        "best.distance_m",
    )


def _location_validity_intervals(points: DataFrame, max_age: timedelta) -> DataFrame:
    """Compute when each location has a point at most ``max_age`` old, per ``max_age`` period.

    A location is fresh from its first point in the period onward (``fresh_from``), and until
    its last point from the previous period expires (``fresh_to``).
    """
    current_period = F.struct(
        "period", F.col("first").alias("fresh_from"), F.lit(None).alias("fresh_to")
    )
    next_period = F.struct(
        (F.col("period") + max_age).alias("period"),
        F.lit(None).alias("fresh_from"),
        (F.col("last") + max_age).alias("fresh_to"),
    )
    return (
        points.groupBy("period", *AXES)
        .agg(F.min(TIME).alias("first"), F.max(TIME).alias("last"))
        .select(*AXES, F.inline(F.array(current_period, next_period)))
        .groupBy("period", *AXES)
        .agg(
            F.min("fresh_from").alias("fresh_from"), F.max("fresh_to").alias("fresh_to")
        )
    )
