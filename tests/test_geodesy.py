"""Test distances against numerically integrated geodesics, and bearings against compass angles."""

import numpy as np
import pytest

from wakeline.functions import geodesy, geodesy_arrays

COORDINATES_SCHEMA = "lon1 double, lat1 double, lon2 double, lat2 double"
START, END = ("lon1", "lat1"), ("lon2", "lat2")
HALF_MERIDIAN_KM = 20003.931458625
EQUATOR_DEGREE_KM = 111.319490793274


def integrate_geodesics(count: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """Integrate random geodesics on the ellipsoid with 3D RK4; return endpoints and lengths."""
    rng = np.random.default_rng(0)
    lon, azimuth = rng.uniform(-np.pi, np.pi, (2, count))
    lat = np.arcsin(rng.uniform(-1, 1, count))
    length = np.concatenate(
        [np.geomspace(0.01, 19_000, count - 50), np.full(50, 19_950)]
    )
    e2 = geodesy.ECCENTRICITY_SQUARED
    zero = np.zeros(count)
    axis_scale = np.array([[1], [1], [1 / (1 - e2)]])
    up = np.array([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])
    east = np.array([-np.sin(lon), np.cos(lon), zero])
    heading = np.sin(azimuth) * east + np.cos(azimuth) * np.cross(up, east, axis=0)
    origin = (
        geodesy.EQUATOR_RADIUS_KM * up / axis_scale / np.sqrt(1 - e2 * np.sin(lat) ** 2)
    )

    def derivative(state: np.ndarray) -> np.ndarray:
        normal = (origin + state[0]) * axis_scale
        velocity = state[1]
        curvature_factor = (velocity**2 * axis_scale).sum(axis=0) / (normal**2).sum(
            axis=0
        )
        return np.array([velocity, -curvature_factor * normal])

    state, step = np.array([0 * origin, heading]), length / 1000
    for _ in range(1000):
        k1 = derivative(state)
        k2 = derivative(state + step / 2 * k1)
        k3 = derivative(state + step / 2 * k2)
        state = state + step / 6 * (
            k1 + 2 * k2 + 2 * k3 + derivative(state + step * k3)
        )
    x, y, z = (origin + state[0]) * axis_scale
    return (
        np.degrees([lon, lat, np.arctan2(y, x), np.arctan2(z, np.hypot(x, y))]).T,
        length,
    )


@pytest.fixture(params=["columns", "arrays"])
def measure(request, spark):
    def measure_with_spark(endpoints):
        df = spark.createDataFrame(
            np.asarray(endpoints, float).tolist(), COORDINATES_SCHEMA
        )
        return [
            row.km for row in geodesy.with_geodesic_km(df, "km", START, END).collect()
        ]

    def measure_with_numpy(endpoints):
        return geodesy_arrays.geodesic_km(*np.asarray(endpoints, float).T).tolist()

    return measure_with_spark if request.param == "columns" else measure_with_numpy


def test_distances_match_integrated_geodesic_lengths(measure):
    endpoints, lengths = integrate_geodesics()
    assert measure(endpoints) == pytest.approx(lengths, rel=1e-8)


def test_polar_equatorial_and_antipodal_distances(measure):
    expected = {
        (0, -90, 77, 90): HALF_MERIDIAN_KM,
        (10, 0, 50, 90): HALF_MERIDIAN_KM / 2,
        (0, 0, 180, 0): HALF_MERIDIAN_KM,
        (-61, -63, 119, 63): HALF_MERIDIAN_KM,
        (0, 0, 170, 0): 170 * EQUATOR_DEGREE_KM,
        (179.5, 0, -179.5, 0): EQUATOR_DEGREE_KM,
    }
    assert measure(list(expected)) == pytest.approx(list(expected.values()), rel=1e-9)


def test_identical_positions_have_zero_distance(measure):
    assert measure([(-61.1, -63.3, -61.1, -63.3), (-60, 5, 300, 5)]) == [0, 0]


def test_null_coordinates_return_null_distance(spark):
    df = spark.createDataFrame(
        [(None, None, 1.0, 2.0), (1.0, None, 90.0, 2.0)], COORDINATES_SCHEMA
    )
    result_df = geodesy.with_geodesic_km(df, "km", START, END)
    assert result_df.columns == [*df.columns, "km"]
    assert (
        result_df.select("km", geodesy.haversine_km(START, END)).collect()
        == [(None, None)] * 2
    )


def test_haversine_approximates_geodesic_distance(spark):
    endpoints, lengths = integrate_geodesics()
    df = spark.createDataFrame(
        [*endpoints.tolist(), [-61.0, -63.0, 119.0, 63.0]], COORDINATES_SCHEMA
    )
    distances = [km for (km,) in df.select(geodesy.haversine_km(START, END)).collect()]
    assert distances == pytest.approx([*lengths, HALF_MERIDIAN_KM], rel=0.0051)


def test_bearings_match_compass_angles_and_direction_labels_swap_axes(spark):
    destinations = [(0.0, 1.0), (1.0, 0.0), (0.0, -1.0), (-1.0, 0.0)]
    df = spark.createDataFrame(
        [(0.0, 0.0, *point) for point in destinations], COORDINATES_SCHEMA
    )
    angles = df.select(
        geodesy.bearing(START, END), geodesy.direction_label(END, START)
    ).collect()
    assert np.allclose(angles, [(0, -0.5), (90, 1), (180, 0.5), (-90, 0)])
