"""Tests comparing neighbour search and connected components to brute-force pairwise results."""

import math
import random
from statistics import fmean

import pytest

from gaugeline.jobs.maintenance import write_repaired_districts
from gaugeline.operators import fusion, spatial
from gaugeline.plans import proximity
from gaugeline.plans.components import connected_components
from gaugeline.schemas import LONG, struct
from gaugeline.session import MAX_GROUP_ROWS_KEY
from gaugeline.sources.tables import scan_processed
from tests.support import (
    NAN,
    NOW,
    assert_same_rows,
    column,
    at_minute,
    minutes,
    make_reading,
    table,
    collect_tuples,
)


@pytest.fixture(params=[1000, 8], ids=["point by point", "boxes"])
def either_crowd(request, monkeypatch):
    """Run a test once with no dense cells and once with dense cells subdivided several times."""
    monkeypatch.setattr(proximity, "CROWD", request.param)


@pytest.fixture(scope="module")
def places() -> dict[str, tuple[float, float]]:
    """Generate (latitude, longitude) coordinates keyed by device ID.

    Covers a dense cluster, sparse points, co-located devices, a chain, a pole and the antimeridian.
    """
    rng = random.Random(11)

    def sample_points(count: int, stddev: float) -> list[tuple[float, float]]:
        return [
            (rng.gauss(46.3, stddev), rng.gauss(-33.4, stddev)) for _ in range(count)
        ]

    points = (
        sample_points(250, 0.002) + sample_points(60, 0.02) + [(46.31, -33.41)] * 40
    )
    points += [(10 + step * 0.0017, 20.0) for step in range(30)]
    points += [
        (90.0, 0.0),
        (90.0, 77.0),
        (89.999, -120.0),
        (0.0, 180.0),
        (0.0, -179.999),
    ]
    return {f"d{index}": point for index, point in enumerate(points)}


def find_devices_within(locations: dict, device: str, radius_m: float) -> list[str]:
    """Return the other devices within ``radius_m`` metres of ``device`` by haversine distance."""

    def haversine_distance(a: tuple, b: tuple) -> float:
        lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a, *b))
        lon_term = (
            math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
        )
        return (
            2
            * 6_371_000
            * math.asin(math.sqrt(math.sin((lat_a - lat_b) / 2) ** 2 + lon_term))
        )

    others = (other for other in locations if other != device)
    return [
        other
        for other in others
        if haversine_distance(locations[device], locations[other]) <= radius_m
    ]


def groups_of(neighbours: dict) -> set[frozenset]:
    """Return the connected components using breadth-first search."""
    components, unvisited = set(), set(neighbours)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = {
                other for node in frontier for other in neighbours[node]
            } - component
        components.add(frozenset(component))
        unvisited -= component
    return components


@pytest.mark.usefixtures("either_crowd")
def test_neighbour_deviation(spark, places):
    values = {
        device: float(len(device) + index % 7) for index, device in enumerate(places)
    }
    rows = [
        make_reading(d, NOW, values[d], latitude=lat, longitude=lon)
        for d, (lat, lon) in places.items()
    ]
    rows += [
        make_reading("d0", NOW - minutes(5), values["d0"], latitude=80.0),
        make_reading("d1", value=NAN),
    ]
    rows += [
        make_reading("untyped", device_type=None),
        make_reading("other kind", metric="co2_ppm"),
    ]

    expected = [("other kind", 1.0, 0, None, None)]
    for device, value in values.items():
        neighbour_values = [
            values[other] for other in find_devices_within(places, device, 500)
        ]
        stats = (
            (fmean(neighbour_values), value - fmean(neighbour_values))
            if neighbour_values
            else (None, None)
        )
        expected.append((device, value, len(neighbour_values), *stats))
    deviations = spatial.neighbour_deviation(table(spark, rows), NOW)
    assert_same_rows(
        collect_tuples(deviations.drop("device_type", "metric_name")), expected
    )


@pytest.mark.usefixtures("either_crowd")
def test_extreme_outlier_causes_no_precision_loss_in_its_neighbour_average(spark):
    # Each scenario maps to (number of neighbour pairs, sensor spacing in degrees).
    scenarios = {"quiet": (1, 1e-4), "crowded": (15, 1e-4), "shared spot": (1, 0.0)}
    rows = [
        make_reading(f"d{n}", value=value, metric=scenario, latitude=46.3 + n * spacing)
        for scenario, (pair_count, spacing) in scenarios.items()
        for n, value in enumerate([3.4e38, *[20.1, 22.2] * pair_count])
    ]
    outliers = spatial.neighbour_deviation(table(spark, rows), NOW).filter(
        "device_id = 'd0'"
    )
    actual = dict(collect_tuples(outliers, "metric_name", "neighbour_avg"))
    assert actual == pytest.approx(dict.fromkeys(scenarios, 21.15), abs=1e-12)


@pytest.mark.usefixtures("either_crowd")
def test_sensor_sites(spark, places):
    rows = [
        make_reading(device, latitude=lat, longitude=lon)
        for device, (lat, lon) in places.items()
    ]
    rows += [make_reading("d0", NOW - minutes(5), latitude=80.0)]
    sites = groups_of(
        {device: find_devices_within(places, device, 200) for device in places}
    )
    expected = [(device, min(site), len(site)) for site in sites for device in site]
    assert_same_rows(
        collect_tuples(spatial.sensor_sites(table(spark, rows * 2))), expected
    )


@pytest.mark.usefixtures("either_crowd")
@pytest.mark.parametrize(("gap_m", "site_sizes"), [(199.9, {200}), (200.1, {100})])
def test_clusters_merge_only_if_closest_devices_are_within_radius(
    spark, gap_m, site_sizes
):
    degrees_per_metre = 180 / (math.pi * 6_371_000)
    offsets_m = [*range(0, -100, -1), *(gap_m + step for step in range(100))]
    rows = [
        make_reading(f"d{offset}", latitude=46 + offset * degrees_per_metre)
        for offset in offsets_m
    ]
    assert (
        set(column(spatial.sensor_sites(table(spark, rows)), "site_size")) == site_sizes
    )


def test_connected_components_handles_graph_too_large_for_one_task(spark, settings):
    settings(MAX_GROUP_ROWS_KEY, 150)
    rng = random.Random(2)
    chain = rng.sample(range(400), 400)
    edges = [
        *zip(chain, chain[1:]),
        *((-1, leaf) for leaf in range(1000, 1300)),
        (-5, -5),
    ]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(150)
    ]
    neighbours = {node: [] for edge in edges for node in edge}
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)

    graph = table(spark, [{"a": a, "b": b} for a, b in edges], struct(a=LONG, b=LONG))
    labels = collect_tuples(connected_components(graph))
    actual = {
        frozenset(node for node, c in labels if c == component)
        for _, component in labels
    }
    assert len(labels) == len(neighbours)
    assert actual == groups_of(neighbours)


def test_anomalies_merge_only_across_adjacent_cells(spark):
    def make_anomaly(device: str, hour: int, cell: int) -> dict:
        offset = (cell + 0.5) / 200
        return make_reading(
            device, at_minute(60 * hour), 100, latitude=offset, longitude=offset
        )

    rows = [make_reading(value=0)] * 100
    rows += [
        make_anomaly("b", 0, -1),
        make_anomaly("b", 0, -1),
        make_anomaly("a", 1, 0),
        make_anomaly("c", 1, 0),
    ]
    rows += [
        make_anomaly("b", 2, 1),
        make_anomaly("later", 4, 1),
        make_anomaly("further", 2, 3),
    ]
    incidents = spatial.anomaly_incidents(table(spark, rows)).drop("metric_name")
    assert sorted(collect_tuples(incidents)) == [
        (at_minute(0), at_minute(120), 3, 5, 3, "a"),
        (at_minute(120), at_minute(120), 1, 1, 1, "further"),
        (at_minute(240), at_minute(240), 1, 1, 1, "later"),
    ]


def test_grid_cells_round_toward_negative_infinity(spark):
    rows = [make_reading(latitude=-0.001, longitude=0.001), make_reading(value=NAN)]
    cells = spatial.geo_grid_heatmap(table(spark, rows), NOW)
    assert collect_tuples(cells, "cell_lat", "cell_lon") == [(-1, 0)]


def offset_latitude(metres: float) -> float:
    return 46.3 + math.degrees(metres / 6_371_000)


@pytest.mark.usefixtures("either_size")
def test_pair_nearby_matches_nearest_recent_reading_and_breaks_ties_by_recency_then_id(
    spark,
):
    def make_traffic(device: str, minute: float, metres: float, value=1) -> dict:
        return make_reading(
            device,
            at_minute(minute),
            value,
            "vehicles",
            latitude=offset_latitude(metres),
        )

    rows = [
        make_traffic("near", 50, 3),
        make_traffic("near", 50, 3, 7),
        make_traffic("near", 50, 900, NAN),
    ]
    rows += [make_traffic("far", minute, 500.4) for minute in range(0, 120, 10)] + [
        make_traffic("out", 150, 500.6)
    ]
    rows += [
        make_traffic("b", 200, 40),
        make_traffic("a", 200, -40.2),
        make_traffic("c", 205, 39.9),
    ]
    minute_offsets = (-1, 49, 50, 80, 81, 151, 201, 205)
    rows += [
        make_reading("air", at_minute(minute), minute, "co2_ppm")
        for minute in minute_offsets
    ]
    paired = fusion.pair_nearby(table(spark, rows * 2), "co2_ppm", "vehicles").orderBy(
        "value"
    )
    assert collect_tuples(paired.drop("device_id", "event_timestamp")) == [
        (-1, None, None, None, None),
        (49, "far", at_minute(40), 1, 500),
        (50, "near", at_minute(50), 7, 3),
        (80, "near", at_minute(50), 7, 3),
        (81, "far", at_minute(80), 1, 500),
        (151, None, None, None, None),
        (201, "a", at_minute(200), 1, 40),
        (205, "c", at_minute(205), 1, 40),
    ]


def test_districts_are_normalised_and_imputed_from_nearest_location(spark, tmp_path):
    cases = [
        (0, "Gr\u00e5", "Gr\u00e5", "kept", 3),
        (0, " GRA\u030a ", "Gr\u00e5", "respelled", 1),
        (0, "Bay", "Bay", "kept", 3),
        (0, " ", "Gr\u00e5", "located", 1),
        (600, "Bay", "Bay", "kept", 1),
        (290, None, "Gr\u00e5", "located", 1),
        (300, None, "Bay", "located", 1),
        (1101, "", None, "unknown", 1),
    ]
    rows = [
        make_reading(latitude=offset_latitude(x[0]), district=x[1])
        for x in cases
        for _ in range(x[4])
    ]
    repairs = write_repaired_districts(table(spark, rows), str(tmp_path))
    assert_same_rows(
        collect_tuples(repairs.drop("longitude")),
        [(offset_latitude(x[0]), *x[1:]) for x in cases],
    )
    stored = collect_tuples(
        scan_processed(spark, str(tmp_path)), "latitude", "district"
    )
    assert_same_rows(
        stored, [(offset_latitude(x[0]), x[2]) for x in cases for _ in range(x[4])]
    )
