"""Geospatial queries: heatmaps, neighbour comparisons, site clusters and anomaly incidents."""

from pyspark.sql import DataFrame, SparkSession

from gaugeline.jobs.maintenance import write_repaired_districts
from gaugeline.operators import fusion, spatial
from gaugeline.queries import fragments as sql
from gaugeline.queries.settings import AS_OF
from gaugeline.sources.snapshot import load
from gaugeline.sources.storage import create_unique_dir

_GRID_CELL_SQL = "floor(latitude * 200)::BIGINT AS cell_lat, floor(longitude * 200)::BIGINT AS cell_lon"
_LATEST_POSITION_SQL = "max(struct_pack(event_timestamp, latitude, longitude)) AS place"
# The haversine distance in metres between the locations of rows ``a`` and ``b``.
_HAVERSINE_DISTANCE_SQL = """2 * 6371000 * asin(least(1, sqrt(
    pow(sin(radians(a.place.latitude - b.place.latitude) / 2), 2)
    + cos(radians(a.place.latitude)) * cos(radians(b.place.latitude))
      * pow(sin(radians(a.place.longitude - b.place.longitude) / 2), 2))))"""


def geo_grid_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the last week's metrics on a 1/200-degree grid."""
    return spatial.geo_grid_heatmap(load(spark, data_dir, "readings"), AS_OF)


GEO_GRID_HEATMAP_SQL = f"""
SELECT {_GRID_CELL_SQL}, metric_name, count(*) AS sample_count, count(DISTINCT device_id) AS unique_devices,
       avg(metric_value) AS avg_value, max(metric_value) AS max_value
FROM {sql.recent_readings("7 DAY")} WHERE isfinite(metric_value) GROUP BY ALL
"""


def neighbour_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sensor's mean over the last 24 hours with same-type sensors within 500 m."""
    return spatial.neighbour_deviation(load(spark, data_dir, "readings"), AS_OF)


NEIGHBOUR_DEVIATION_SQL = f"""
WITH sensors AS MATERIALIZED (
    SELECT device_id, device_type, metric_name, avg(metric_value) AS avg_value, {_LATEST_POSITION_SQL}
    FROM {sql.SCORABLE_READINGS} WHERE event_timestamp >= {sql.NOW} - INTERVAL 24 HOUR GROUP BY ALL)
SELECT a.device_id, a.device_type, a.metric_name, a.avg_value,
       count(b.device_id) AS neighbour_count, avg(b.avg_value) AS neighbour_avg,
       a.avg_value - neighbour_avg AS deviation
FROM sensors a LEFT JOIN sensors b
  ON a.device_type = b.device_type AND a.metric_name = b.metric_name
 AND a.device_id <> b.device_id AND {_HAVERSINE_DISTANCE_SQL} <= 500
GROUP BY 1, 2, 3, 4
"""


def sensor_site_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster devices into sites using connected components, linking devices within 200 m."""
    return spatial.sensor_sites(load(spark, data_dir, "readings"))


SENSOR_SITES_SQL = f"""
WITH RECURSIVE devices AS (SELECT device_id, {_LATEST_POSITION_SQL} FROM readings GROUP BY ALL),
links AS MATERIALIZED (
    SELECT a.device_id AS here, b.device_id AS there
    FROM devices a JOIN devices b ON {_HAVERSINE_DISTANCE_SQL} <= 200),
reached AS (
    SELECT device_id, device_id AS here FROM devices
    UNION SELECT device_id, there FROM reached JOIN links USING (here))
SELECT device_id, min(here) AS site_id, count(*) AS site_size FROM reached GROUP BY ALL
"""


def anomaly_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one incident per cluster of anomalies that are adjacent in space and time."""
    return spatial.anomaly_incidents(load(spark, data_dir, "readings"))


ANOMALY_INCIDENTS_SQL = f"""
WITH RECURSIVE anomalies AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY metric_name, hour, cell_lat, cell_lon) AS cell
    FROM (SELECT *, {_GRID_CELL_SQL}, floor(epoch(event_timestamp) / 3600)::BIGINT AS hour
          FROM {sql.SCORABLE_READINGS} JOIN {sql.compute_baselines(sql.SCORABLE_READINGS)}
               USING (device_type, metric_name)
          WHERE abs(metric_value - mean_val) > 2 * stddev_val)),
cells AS (SELECT DISTINCT cell, metric_name, hour, cell_lat, cell_lon FROM anomalies),
links AS MATERIALIZED (
    SELECT a.cell, b.cell AS other
    FROM (SELECT *, unnest([hour - 1, hour, hour + 1]) AS near_hour FROM cells) a
         JOIN cells b ON a.metric_name = b.metric_name AND a.near_hour = b.hour
    WHERE abs(a.cell_lat - b.cell_lat) <= 1 AND abs(a.cell_lon - b.cell_lon) <= 1),
reached AS (
    SELECT cell, cell AS origin FROM links GROUP BY cell HAVING cell = min(other)
    UNION SELECT other, origin FROM reached JOIN links USING (cell) WHERE other > origin)
SELECT metric_name, min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at,
       count(DISTINCT cell) AS cell_count, count(*) AS reading_count,
       count(DISTINCT device_id) AS device_count, min(device_id) AS first_device
FROM anomalies JOIN (SELECT cell, min(origin) AS incident FROM reached GROUP BY ALL) USING (cell)
GROUP BY metric_name, incident
"""


def air_traffic_fusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each CO2 reading to the nearest traffic count from the preceding 30 minutes."""
    joined = fusion.pair_nearby(
        load(spark, data_dir, "readings"), "co2_ppm", "vehicles"
    )
    traffic_columns = ["traffic_device_id", "traffic_timestamp", "vehicles"]
    return joined.toDF(
        "device_id", "event_timestamp", "co2_ppm", *traffic_columns, "distance_m"
    )


AIR_TRAFFIC_SQL = f"""
WITH points AS MATERIALIZED (
    SELECT metric_name, device_id, event_timestamp,
           max(struct_pack(metric_value, latitude, longitude)) AS place
    FROM readings WHERE isfinite(metric_value) GROUP BY ALL)
SELECT DISTINCT ON (a.device_id, a.event_timestamp)
       a.device_id, a.event_timestamp, a.place.metric_value AS co2_ppm,
       b.device_id AS traffic_device_id, b.event_timestamp AS traffic_timestamp,
       b.place.metric_value AS vehicles,
       CASE WHEN b.device_id IS NOT NULL THEN round({_HAVERSINE_DISTANCE_SQL})::BIGINT END AS distance_m
FROM (FROM points WHERE metric_name = 'co2_ppm') a
     LEFT JOIN (FROM points WHERE metric_name = 'vehicles') b
     ON epoch_us(b.event_timestamp) BETWEEN epoch_us(a.event_timestamp) - 1800000000
                                        AND epoch_us(a.event_timestamp)
        AND round({_HAVERSINE_DISTANCE_SQL}) <= 500
ORDER BY distance_m, traffic_timestamp DESC, traffic_device_id
"""


def district_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the readings with repaired districts and return the action taken per location."""
    readings = load(spark, data_dir, "readings")
    return write_repaired_districts(readings, create_unique_dir(spark, "readings"))


DISTRICT_REPAIRS_SQL = f"""
WITH given AS (
    SELECT latitude, longitude, district, struct_pack(latitude, longitude) AS place,
           nullif(trim(lower(nfc_normalize(district)), ' '), '') AS folded, count(*) AS n
    FROM readings GROUP BY ALL),
spellings AS (
    SELECT DISTINCT ON (folded) folded, district AS name
    FROM (SELECT folded, district, sum(n) AS n FROM given GROUP BY ALL) ORDER BY n DESC, district),
labels AS (
    SELECT DISTINCT ON (place) place, name
    FROM (SELECT place, name, sum(n) AS n FROM given JOIN spellings USING (folded) GROUP BY ALL)
    ORDER BY n DESC, name),
located AS (
    SELECT DISTINCT ON (a.place) a.place, b.name
    FROM given a JOIN labels b ON round({_HAVERSINE_DISTANCE_SQL}) <= 500
    WHERE a.folded IS NULL ORDER BY round({_HAVERSINE_DISTANCE_SQL}), b.name)
SELECT latitude, longitude, district, coalesce(s.name, l.name) AS repaired_district,
       CASE WHEN s.name = district THEN 'kept' WHEN s.name IS NOT NULL THEN 'respelled'
            WHEN l.name IS NOT NULL THEN 'located' ELSE 'unknown' END AS action, n AS reading_count
FROM given LEFT JOIN spellings s USING (folded) LEFT JOIN located l USING (place)
"""
