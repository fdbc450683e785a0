"""Tests for forecasts and backtests against hand-computed values and a reference implementation."""

import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from tests.comparison import assert_same_rows
from wakeline.functions.geodesy_arrays import geodesic_km
from wakeline.learning import forecasts
from wakeline.learning.network import Network, get_first_valid_network
from wakeline.queries import models
from wakeline.schema import FEATURES, TABLE_SCHEMAS, TRACK_KEYS
from wakeline.sources.tables import read_table

# Length of one degree of longitude at the WGS-84 equator.
KM_PER_DEGREE = 6378.137 * math.pi / 180


def make_constant_network(direction: float) -> Network:
    untrained = Network.untrained(1)
    return Network(1, "identity", untrained.scaler, untrained.units, direction)


def km(*coordinates: float) -> float:
    return geodesic_km(*np.array(coordinates)[:, None]).item()


def reference_backtest(tables_dir: str, network: Network) -> list[tuple]:
    pdf = pd.read_parquet(f"{tables_dir}/feature_rows.parquet").sort_values("row_id")
    pdf = pdf[np.isfinite(pdf[list(FEATURES)]).all(axis=1) & (pdf.lat.abs() <= 90)]
    errors_by_key = defaultdict(list)
    for track_key, group in pdf.groupby(list(TRACK_KEYS)):
        fixes = list(group.itertuples())
        for i, start in enumerate(fixes):
            lon, lat = start.lon, start.lat
            for step, (previous, target) in enumerate(
                zip(fixes[i:], fixes[i + 1 : i + 13]), 1
            ):
                state = np.array([lon, lat, start.temp_gradient, previous.time_travel])
                angle = math.pi * network.predict(state[:, None]).item()
                east = -math.cos(angle)
                north = -math.sin(angle) / math.cos(math.radians(lon))
                cos_lat = math.cos(math.radians(target.lat))
                step_length = math.hypot(
                    (target.lon - previous.lon) * cos_lat, target.lat - previous.lat
                )
                scale = step_length / math.hypot(east * cos_lat, north)
                lon, lat = lon + scale * east, lat + scale * north
                forecast_error = km(lon, min(max(lat, -90), 90), target.lon, target.lat)
                baseline_error = km(start.lon, start.lat, target.lon, target.lat)
                errors_by_key[*map(int, track_key), step].append(
                    (forecast_error, baseline_error)
                )
    return [
        (*key, len(errors), *np.mean(errors, axis=0).tolist())
        for key, errors in errors_by_key.items()
    ]


def test_single_forecast_step(spark):
    rows = [(1, 1, 1, 0.0, 0.0, 0.0, 0.0, 0.0), (2, 1, 1, 60.0, 10.0, 7.0, 100.0, None)]
    df = spark.createDataFrame(rows, TABLE_SCHEMAS["feature_rows"])
    # At 30 degrees, lon decreases by 0.005 * cos 30 and lat by 0.005 * sin 30 / cos 60.
    expected = (1, 1, 1, 1 / 6, 60 - 0.0025 * math.sqrt(3), 9.995, 400.0)
    assert_same_rows(
        forecasts.forecast_tracks(df, make_constant_network(1 / 6), steps=1),
        [expected],
        1e-12,
    )


def test_westward_forecast_error_on_eastward_track_is_twice_the_distance(spark):
    rows = [
        (n, 1, 1, lon, 0.0, 0.0, 0.0, None) for n, lon in enumerate([0.0, 0.01, 0.04])
    ]
    df = spark.createDataFrame(rows, TABLE_SCHEMAS["feature_rows"])
    step_distances = [(1, 2, 0.02 * KM_PER_DEGREE), (2, 1, 0.04 * KM_PER_DEGREE)]
    expected = [
        (1, 1, step, count, 2 * distance, distance)
        for step, count, distance in step_distances
    ]
    assert_same_rows(
        forecasts.backtest_forecasts(df, make_constant_network(0.0)), expected
    )


@pytest.mark.parametrize("stretch_rows", [5, 4096])
def test_backtest_matches_reference_implementation(
    spark, odd_dir, monkeypatch, stretch_rows
):
    monkeypatch.setattr(forecasts, "STRETCH_ROWS", stretch_rows)
    network = get_first_valid_network(read_table(spark, odd_dir, "saved_models"))
    expected = reference_backtest(odd_dir, network)
    assert_same_rows(models.trajectory_backtest(spark, odd_dir), expected)


def test_backtest_is_empty_without_model(spark, empty_dir):
    assert models.trajectory_backtest(spark, empty_dir).isEmpty()
