"""Tests that compare approximate and sampled results with exact values."""

import math
from collections import defaultdict

import numpy as np
import pytest

from tests.comparison import run_sql
from wakeline.operators.evaluation import valid_predictions
from wakeline.operators.ordered import OrderedGroups
from wakeline.queries import evaluation, evaluation_sql, tracks, tracks_sql


@pytest.fixture(params=["medium_dir", "odd_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def get_sorted_values_by_key(
    query: str, keys: str, value_expr: str, folder: str
) -> dict[tuple, list]:
    grouped_query = f"""SELECT {keys}, list({value_expr} ORDER BY {value_expr}) FROM ({query})
        WHERE {value_expr} IS NOT NULL GROUP BY ALL"""
    return {row[:-1]: row[-1] for row in run_sql(grouped_query, folder)[1]}


def assert_near_rank(
    estimate: float, values: list[float], quantile: float, slack: float
) -> None:
    low = values[max(math.floor((quantile - slack) * len(values)), 1) - 1]
    high = values[min(math.ceil((quantile + slack) * len(values)) + 1, len(values)) - 1]
    assert low * (1 - 1e-8) <= estimate <= high * (1 + 1e-8)


def assert_close_to_true_density(curve: list[tuple], values: list[float]) -> None:
    indices, grid, density = np.array(sorted(curve)).T
    bandwidth = np.std(values, ddof=1) * len(values) ** -0.2
    kernels = (
        np.exp(-0.5 * ((grid[:, None] - values) / bandwidth) ** 2)
        / bandwidth
        / math.sqrt(2 * math.pi)
    )
    assert indices.tolist() == list(range(200))
    assert grid == pytest.approx(np.linspace(min(values), max(values), 200))
    assert density == pytest.approx(
        kernels.mean(axis=1), abs=0.001 * kernels.mean(axis=1).max()
    )


def test_temperature_density_approximates_exact_kde(spark, folder):
    temps = get_sorted_values_by_key(
        tracks_sql.CLEAN_FIXES, "peng_number, trip", "temp", folder
    )
    curves = defaultdict(list)
    for row in tracks.temperature_density(spark, folder).collect():
        curves[row[:2]].append(row[2:])
    assert set(curves) == {
        track_key for track_key, values in temps.items() if values[0] < values[-1]
    }
    for track_key, curve in curves.items():
        assert_close_to_true_density(curve, temps[track_key])


def test_speed_quantiles_are_within_rank_tolerance(spark, folder):
    speeds = get_sorted_values_by_key(tracks_sql.SPEEDS, "peng_number", "speed", folder)
    rows = tracks.speed_quartiles_approx(spark, folder).collect()
    assert {row[:1]: row.n_values for row in rows} == {
        k: len(v) for k, v in speeds.items()
    }
    for row in rows:
        for estimate, quantile in zip(row[2:], (0.25, 0.5, 0.75, 0.95), strict=True):
            assert_near_rank(estimate, speeds[row[:1]], quantile, slack=0.01)


def test_error_quantiles_are_within_rank_tolerance(spark, folder):
    errors = get_sorted_values_by_key(
        evaluation_sql.EVALUATED_ROWS, "test_number", "180 * ae", folder
    )
    rows = evaluation.error_quantiles_approx(spark, folder).collect()
    assert len(rows) == 6 * len(errors)
    for row in rows:
        assert row.n_values == len(errors[row[:1]])
        assert_near_rank(row.ae_deg, errors[row[:1]], row.percent / 100, slack=0.002)


def test_trip_lengths_approximate_geodesic_lengths(spark, folder):
    hops = get_sorted_values_by_key(
        tracks_sql.CONSISTENT_HOPS, "peng_number, trip", "delta_space", folder
    )
    rows = tracks.trip_length_approx(spark, folder).collect()
    assert {row[:2]: row.n_hops for row in rows} == {k: len(v) for k, v in hops.items()}
    for row in rows:
        assert row[3:] == pytest.approx(
            (sum(hops[row[:2]]), max(hops[row[:2]])), rel=0.006, abs=0
        )
