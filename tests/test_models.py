"""Model tests: injected faults in small fleets, and accuracy on a snapshot's held-out day."""

import math
import random
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from gaugeline.models import degradation, forecast, level_shifts, multivariate, profiles
from gaugeline.queries import models
from gaugeline.sources.snapshot import load
from tests.support import (
    MIDNIGHT,
    NAN,
    NOW,
    column,
    data_dir,
    collect_dicts,
    make_reading,
    run_sql,
    table,
    collect_tuples,
)

HOUR = timedelta(hours=1)


def daily_wave(hour: float) -> float:
    return math.sin(2 * math.pi * hour / 24)


def roc_auc(scored: pd.DataFrame) -> float:
    """Compute ROC AUC with degraded events as the positive class. Ties count as half."""
    positives = scored["label"].sum()
    rank_sum = scored["score"].rank()[scored["label"] == 1].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (
        positives * (len(scored) - positives)
    )


def test_forecast_captures_daily_seasonality_without_data_leakage(spark):
    rows = [
        make_reading(at=MIDNIGHT + h * HOUR, value=20 + 5 * daily_wave(h))
        for h in range(-72, 0)
    ]
    rows += [
        make_reading(at=MIDNIGHT + h * HOUR, district="Too New") for h in range(-47, 5)
    ]
    rows += [
        make_reading(at=MIDNIGHT - HOUR, value=NAN),
        make_reading(at=MIDNIGHT, value=999),
    ]
    result = forecast.district_forecast(table(spark, rows), NOW).orderBy("hour_bucket")
    assert collect_tuples(result, "district", "actual", "forecast") == [
        (
            "Alderwick",
            999 if hour == 0 else None,
            pytest.approx(20 + 5 * daily_wave(hour)),
        )
        for hour in range(24)
    ]


def test_forecast_beats_training_mean_on_held_out_day(spark):
    snapshot = data_dir("sf0.01")
    means = run_sql(
        snapshot,
        """SELECT district, device_type, metric_name, avg(hourly) AS mean
           FROM (SELECT district, device_type, metric_name, date_trunc('hour', event_timestamp),
                        avg(metric_value) AS hourly
                 FROM readings WHERE isfinite(metric_value) AND event_timestamp < '2026-01-03'
                 GROUP BY ALL)
           GROUP BY ALL""",
    ).to_pandas()
    result = (
        models.district_forecast(spark, snapshot).toArrow().to_pandas().merge(means)
    )
    assert np.isfinite(result["forecast"]).all() and result["actual"].count() >= 500
    errors = (
        result[["forecast", "mean"]].sub(result["actual"], axis="index").abs().sum()
    )
    assert errors["forecast"] <= 0.8 * errors["mean"]


def test_sensors_cluster_by_profile_shape_regardless_of_scale(spark):
    rows = [
        make_reading(
            f"{peak}/{scale}",
            MIDNIGHT + hour * HOUR,
            scale * (9 + daily_wave(hour - peak)),
        )
        for peak in (0, 6, 12, 18)
        for scale in (1, 10, 1000)
        for hour in range(24)
    ]
    rows += [make_reading("flat", MIDNIGHT + hour * HOUR) for hour in range(24)]
    rows += [
        make_reading("mornings", MIDNIGHT + hour * HOUR, hour) for hour in range(12)
    ]
    rows += [make_reading("0/1", value=NAN)]

    peaks_by_cluster = defaultdict(list)
    for row in collect_dicts(profiles.profile_clusters(table(spark, rows))):
        peaks_by_cluster[row["cluster_id"]].append(row["device_id"].split("/")[0])
        assert row["distance"] == pytest.approx(0, abs=1e-9)
    assert sorted(peaks_by_cluster.values()) == [
        [peak] * 3 for peak in ("0", "12", "18", "6")
    ]


def test_single_profile_forms_one_cluster(spark):
    rows = [make_reading(at=MIDNIGHT + hour * HOUR, value=hour) for hour in range(24)]
    assert collect_tuples(profiles.profile_clusters(table(spark, rows))) == [
        ("d1", "temperature", 0, 0.0)
    ]


def test_snapshot_clusters_are_converged_compact_and_deterministic(spark):
    readings = load(spark, data_dir("sf0.01"), "readings")
    clusters = profiles.profile_clusters(readings).toArrow().to_pandas()
    rerun_clusters = (
        profiles.profile_clusters(readings.repartition(7)).toArrow().to_pandas()
    )
    assert len(clusters.merge(rerun_clusters.drop(columns="distance"))) == len(clusters)

    clusters = clusters.merge(
        profiles.build_daily_profiles(readings).toArrow().to_pandas()
    )
    points = np.stack(clusters["profile"])
    labels = clusters["cluster_id"].to_numpy()
    centroids = np.stack(
        [points[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert np.allclose(clusters["distance"], distances[np.arange(len(labels)), labels])
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    assert (clusters["distance"] ** 2).sum() <= 0.4 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


def test_saved_model_detects_degradation_regardless_of_reported_status(spark, tmp_path):
    rng = random.Random(1)

    def make_device_readings(
        device: str, is_degraded: bool, status: str, first_hour: int
    ) -> list[dict]:
        rows = []
        for hour in range(first_hour, first_hour + 12):
            event_time = MIDNIGHT + hour * HOUR
            processed_at = event_time + timedelta(
                seconds=rng.uniform(1, 3) * (4 if is_degraded else 1)
            )
            value = rng.gauss(20, 3 if is_degraded else 1)
            rows.append(
                make_reading(
                    device, event_time, value, status=status, processed_at=processed_at
                )
            )
        return rows

    def score_readings(rows: list[dict]) -> pd.DataFrame:
        scored = degradation.score_degradation(table(spark, rows), str(tmp_path))
        return scored.orderBy("device_id", "event_timestamp").toArrow().to_pandas()

    training_rows = [
        row
        for number in range(12)
        for row in make_device_readings(
            f"d{number}", number < 4, "degraded" if number < 4 else "active", -24
        )
    ]
    degradation.train_degradation_model(table(spark, training_rows), str(tmp_path))

    holdout_rows = make_device_readings(
        "worn", True, "active", 0
    ) + make_device_readings("sound", False, "active", 0)
    holdout_rows += [
        make_reading(
            "odd", value=NAN, metric="new", device_type=None, processed_at=None
        )
    ]
    scored = score_readings([*holdout_rows, make_reading("ignored", status="offline")])
    scores_by_device = scored.groupby("device_id")["score"]
    assert len(scored) == len(holdout_rows) and scored["score"].between(0, 1).all()
    assert scores_by_device.max()["sound"] < 0.5 < scores_by_device.min()["worn"]

    relabelled = score_readings([{**row, "status": "degraded"} for row in holdout_rows])
    assert (
        relabelled["score"].equals(scored["score"]) and relabelled["label"].eq(1).all()
    )


def test_score_is_one_half_without_degraded_training_examples(spark):
    readings = table(spark, [make_reading()])
    assert column(
        degradation.DegradationModel.fit(readings).score(readings), "score"
    ) == [0.5]


def test_degradation_classifier_meets_min_auc_on_held_out_day(spark):
    scored = (
        models.degraded_event_classifier(spark, data_dir("sf0.01"))
        .toArrow()
        .to_pandas()
    )
    assert len(scored) >= 1000 and roc_auc(scored) >= 0.75


def make_event_readings(device: str, number: int, **values: float) -> list[dict]:
    return [
        make_reading(device, NOW + number * HOUR, v, metric)
        for metric, v in values.items()
    ]


def test_flags_anomalous_combination_of_individually_normal_values(spark):
    rng = random.Random(4)
    rows = []
    for number in range(300):
        traffic = rng.uniform(0, 100)
        speed = 60 - traffic / 2 + rng.uniform(-2, 2)
        rows += make_event_readings(
            "road", number, vehicles=traffic, speed=speed, wind=rng.random(), volts=5
        )
    rows += make_event_readings("odd", 0, vehicles=80, speed=50, wind=0.5, volts=5)
    rows += make_event_readings("odd and partial", 0, vehicles=20, speed=20, wind=NAN)
    rows += make_event_readings(
        "partial", 0, vehicles=20, speed=50
    ) + make_event_readings("lone value", 0, vehicles=99)

    flagged = collect_dicts(
        multivariate.multivariate_anomalies(table(spark, rows)).orderBy("device_id")
    )
    assert [(row["device_id"], row["metric_count"]) for row in flagged] == [
        ("odd", 3),
        ("odd and partial", 2),
    ]
    assert all(
        row["max_single_z"] < 2 and row["main_metric"] != "wind" for row in flagged
    )


def test_multivariate_detection_handles_sparse_and_overrepresented_metrics(spark):
    rng = random.Random(5)
    rows = []
    for number in range(300):
        traffic = rng.uniform(0, 100)
        values = {"vehicles": traffic, "speed": 60 - traffic / 2 + rng.uniform(-2, 2)}
        if number % 5 == 0:
            values["battery_pct"] = 95 - traffic / 4 + rng.uniform(-1, 1)
        rows += make_event_readings("road", number, **values)
    for number in range(700):
        rows += make_event_readings("busy", number, vehicles=rng.uniform(90, 100))
    rows += make_event_readings("odd speed", 0, vehicles=80, speed=50)
    rows += make_event_readings("odd battery", 0, vehicles=80, speed=20, battery_pct=91)

    flagged = multivariate.multivariate_anomalies(table(spark, rows))
    assert dict(collect_tuples(flagged, "device_id", "metric_count")) == {
        "odd battery": 3,
        "odd speed": 2,
    }


def test_detectors_flag_small_fraction_of_snapshot_events_and_series(spark):
    snapshot = data_dir("sf0.01")
    readings = load(spark, snapshot, "readings")
    event_count = readings.select("device_id", "event_timestamp").distinct().count()
    flagged = collect_dicts(models.multivariate_anomalies(spark, snapshot))
    assert 0 < len(flagged) < 0.05 * event_count
    assert all(row["threshold"] < row["distance"] < math.inf for row in flagged)

    all_series = set(
        collect_tuples(readings.select("device_id", "metric_name").distinct())
    )
    shifted_series = set(
        collect_tuples(
            models.level_shift_detection(spark, snapshot), "device_id", "metric_name"
        )
    )
    assert shifted_series < all_series and 0 < len(shifted_series) < 0.2 * len(
        all_series
    )


def make_hourly_readings(faults: dict, hours, weather=lambda hour: 0) -> list[dict]:
    """Generate noisy hourly readings from a shared daily baseline plus per-device fault offsets."""
    rng = random.Random(6)
    return [
        make_reading(
            device, MIDNIGHT + hour * HOUR, rng.gauss(baseline + fault(hour), 0.3)
        )
        for hour in hours
        for baseline in [10 + 5 * daily_wave(hour) + weather(hour)]
        for device, fault in faults.items()
    ]


def test_level_shifts_flag_only_sustained_single_sensor_steps(spark):
    faults = {
        "stepped": lambda hour: 4 * (hour >= 100),
        "just stepped": lambda hour: -4 * (hour >= 190),
        "too soon to tell": lambda hour: 4 * (hour >= 197),
        "spiked": lambda hour: 50 * (hour == 100),
        "passing": lambda hour: 4 * (60 <= hour < 85),
        "drifting": lambda hour: hour / 2,
        **{f"sound {number}": lambda hour: 0 for number in range(20)},
    }
    rows = make_hourly_readings(
        faults, range(200), weather=lambda hour: 3 * (hour >= 150)
    )
    rows += [
        make_reading("stepped", value=NAN),
        make_reading("untyped", device_type=None),
    ]
    shifts = level_shifts.level_shifts(table(spark, rows)).orderBy("shifted_at")
    assert collect_tuples(shifts, "device_id", "shifted_at", "shift") == [
        ("stepped", MIDNIGHT + 100 * HOUR, pytest.approx(4, abs=0.5)),
        ("just stepped", MIDNIGHT + 190 * HOUR, pytest.approx(-4, abs=0.5)),
    ]


def test_level_shifts_ignore_seasonal_change_even_with_few_peers(spark):
    no_faults = {f"d{number}": lambda hour: 0 for number in range(10)}
    summer_rows = make_hourly_readings(
        {"d0": no_faults["d0"]}, range(-4800, -4728), weather=lambda hour: 15
    )
    readings = table(spark, summer_rows + make_hourly_readings(no_faults, range(72)))
    assert level_shifts.level_shifts(readings).isEmpty()
