"""Geospatial analysis: heatmaps, neighbour comparison, and site and incident clustering."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.geo import to_cartesian, chord_length, grid_cell
from gaugeline.functions.numbers import is_finite
from gaugeline.functions.partitions import at_or_after
from gaugeline.functions.times import DAY, HOUR, to_utc
from gaugeline.operators.anomalies import detect_outliers
from gaugeline.operators.baselines import (
    BASELINE_KEY,
    SENSOR_KEY,
    filter_scorable,
    zscore_baselines,
)
from gaugeline.plans.components import connected_components, assign_node_ids
from gaugeline.plans.materialize import materialize_lookup, materialize
from gaugeline.plans.neighbourhoods import sum_within_radius
from gaugeline.plans.proximity import AXES, clique_cell, find_edges_within_radius

CELLS_PER_DEGREE = 200


def geo_grid_heatmap(
    readings: DataFrame,
    as_of: datetime | None = None,
    lookback: timedelta = 7 * DAY,
    cells_per_degree: int = CELLS_PER_DEGREE,
) -> DataFrame:
    """Aggregate each metric's recent finite values on a coordinate grid finer than districts."""
    return (
        readings.filter(
            at_or_after(to_utc(as_of) - lookback) & is_finite("metric_value")
        )
        .withColumns(grid_cell(cells_per_degree))
        .groupBy("cell_lat", "cell_lon", "metric_name")
        .agg(
            F.count("*").alias("sample_count"),
            F.count_distinct("device_id").alias("unique_devices"),
            F.avg("metric_value").alias("avg_value"),
            F.max("metric_value").alias("max_value"),
        )
    )


def neighbour_deviation(
    readings: DataFrame,
    as_of: datetime | None = None,
    lookback: timedelta = DAY,
    radius_m: float = 500.0,
) -> DataFrame:
    """Compare each sensor's recent mean with that of same-type sensors within ``radius_m``.

    A sensor that deviates from its neighbours is likely faulty, while a shared increase indicates
    a local event. Each sensor is located at its last reported position.
    """
    recent_readings = filter_scorable(readings).filter(
        at_or_after(to_utc(as_of) - lookback)
    )
    sensors = materialize(_get_latest_positions(recent_readings, SENSOR_KEY))
    point_key = [*BASELINE_KEY, *AXES]
    points = sensors.groupBy(*point_key).agg(
        F.count("*").alias("sensors"), F.sum("avg_value").alias("total")
    )
    nearby_totals = sum_within_radius(
        points, BASELINE_KEY, chord_length(radius_m), ["sensors", "total"]
    )
    enriched = materialize(sensors.join(materialize_lookup(nearby_totals), point_key))
    enriched = _with_cell_peer_totals(enriched, [*BASELINE_KEY, "home"])
    neighbour_count = F.col("near_sensors") + F.col("housemates")
    neighbour_avg = F.try_divide(
        F.col("near_total") + F.col("their_total"), neighbour_count
    )
    return enriched.select(
        *SENSOR_KEY,
        "avg_value",
        neighbour_count.alias("neighbour_count"),
        neighbour_avg.alias("neighbour_avg"),
        (F.col("avg_value") - neighbour_avg).alias("deviation"),
    )


def _with_cell_peer_totals(sensors: DataFrame, cell_key: list[str]) -> DataFrame:
    """Add the count (``housemates``) and sum (``their_total``) of the other sensors in each cell.

    Subtracting an extreme value from the cell total would cause catastrophic cancellation, so the
    largest-magnitude value is kept out of the sum. Any other value is no larger than one that
    remains in its peer total, so subtracting it loses no more precision than the sum itself.
    """
    value = F.col("avg_value")
    extreme = F.max(F.struct(F.abs(value), "device_id", "avg_value")).alias("wildest")
    sensors = sensors.join(
        materialize_lookup(sensors.groupBy(*cell_key).agg(extreme)), cell_key
    )
    is_extreme = F.col("device_id").eqNullSafe(F.col("wildest.device_id"))
    cell_totals = sensors.groupBy(*cell_key).agg(
        (F.count("*") - 1).alias("housemates"),
        F.sum(F.when(is_extreme, 0.0).otherwise(value)).alias("rest"),
    )
    total_excluding_self = F.col("rest") - value + F.col("wildest.avg_value")
    peer_total = F.when(is_extreme, F.col("rest")).otherwise(total_excluding_self)
    return sensors.join(materialize_lookup(cell_totals), cell_key).withColumn(
        "their_total", peer_total
    )


def sensor_sites(readings: DataFrame, radius_m: float = 200.0) -> DataFrame:
    """Cluster devices into sites by transitively linking those within ``radius_m`` of each other.

    Each device is located at its last reported position. A site's ID is its minimum device ID.
    """
    radius = chord_length(radius_m)
    positions = _get_latest_positions(readings, ["device_id"])
    devices = materialize(
        positions.select("device_id", *AXES, clique_cell(radius).alias("cell"))
    )
    cells = devices.groupBy("cell").agg(
        F.min("device_id").alias("site_id"), F.count("*").alias("site_size")
    )
    cells = assign_node_ids(cells, ["cell"])
    points = devices.join(cells, "cell").select("node", *AXES).distinct()

    cells = materialize(
        _with_component(cells, find_edges_within_radius(points, radius))
    )
    sites = cells.groupBy("component").agg(
        F.min("site_id").alias("site_id"), F.sum("site_size").alias("site_size")
    )
    cell_sites = cells.select("cell", "component").join(
        materialize_lookup(sites), "component"
    )
    return devices.join(cell_sites, "cell").select("device_id", "site_id", "site_size")


def anomaly_incidents(
    readings: DataFrame,
    threshold: float = 2.0,
    cells_per_degree: int = CELLS_PER_DEGREE,
) -> DataFrame:
    """Cluster each metric's anomalies in space and time so that an incident is reported once.

    Anomalies are bucketed by hour, latitude and longitude. Cells are adjacent if they differ by at
    most one step on every axis, and an incident is a connected component of adjacent cells.
    """
    axes = ["hour", "cell_lat", "cell_lon"]
    cell_key = ["metric_name", *axes]
    epoch_hour = F.floor(F.unix_seconds("event_timestamp") / HOUR.total_seconds())
    device_anomalies = materialize(
        detect_outliers(
            readings, zscore_baselines(filter_scorable(readings)), threshold
        )
        .withColumns({"hour": epoch_hour, **grid_cell(cells_per_degree)})
        .groupBy(*cell_key, "device_id")
        .agg(
            F.min("event_timestamp").alias("started_at"),
            F.max("event_timestamp").alias("ended_at"),
            F.count("*").alias("reading_count"),
        )
    )
    # Pick one representative device per cell so that each cell is counted exactly once below.
    cells = assign_node_ids(
        device_anomalies.groupBy(*cell_key).agg(F.min("device_id").alias("counter")),
        cell_key,
    )

    forward_offsets = [
        offset for offset in product((-1, 0, 1), repeat=len(axes)) if offset > (0, 0, 0)
    ]
    adjacent_cells = [
        F.struct(
            *((F.col(axis) + delta).alias(axis) for axis, delta in zip(axes, offset))
        )
        for offset in forward_offsets
    ]
    edges = (
        cells.select(
            "metric_name", F.col("node").alias("a"), F.inline(F.array(*adjacent_cells))
        )
        .join(cells.select(*cell_key, F.col("node").alias("b")), cell_key)
        .select("a", "b")
    )
    return (
        device_anomalies.join(_with_component(cells, edges), cell_key)
        .groupBy("metric_name", "component")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.count_if(F.col("device_id") == F.col("counter")).alias("cell_count"),
            F.sum("reading_count").alias("reading_count"),
            F.count_distinct("device_id").alias("device_count"),
            F.min("device_id").alias("first_device"),
        )
        .drop("component")
    )


def _get_latest_positions(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``avg_value`` and the latest ``x, y, z`` position per key.

    Timestamp ties are broken by highest latitude, then highest longitude.
    """
    # Devices rarely move, so this cheap pre-aggregation leaves about one row per key.
    position_stats = readings.groupBy(*keys, "latitude", "longitude").agg(
        F.max("event_timestamp").alias("time"),
        F.sum("metric_value").alias("total"),
        F.count("*").alias("readings"),
    )
    return (
        position_stats.groupBy(*keys)
        .agg(
            F.max(F.struct("time", "latitude", "longitude")).alias("last"),
            (F.sum("total") / F.sum("readings")).alias("avg_value"),
        )
        .withColumns(to_cartesian("last.latitude", "last.longitude"))
        .drop("last")
    )


def _with_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each node's ``component`` ID. An isolated node forms its own component."""
    labelled = nodes.join(connected_components(edges), "node", "left")
    return labelled.withColumn("component", F.coalesce("component", "node"))
