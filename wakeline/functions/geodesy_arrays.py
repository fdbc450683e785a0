"""NumPy implementation of the geodesic distance in ``geodesy``, for kernels run on executors."""

import numpy as np

from wakeline.functions.geodesy import (
    BISECTION_STEPS,
    ECCENTRICITY_SQUARED,
    EQUATOR_RADIUS_KM,
    FLATTENING,
    SHORT_CHORD_THRESHOLD,
)


def geodesic_km(
    lon1: np.ndarray, lat1: np.ndarray, lon2: np.ndarray, lat2: np.ndarray
) -> np.ndarray:
    """Return WGS-84 distances in km between finite positions given as equal-length arrays."""
    dlon = np.radians(lon2 - lon1 - 360 * np.rint((lon2 - lon1) / 360))
    dlat = np.radians(lat2 - lat1)
    cos_sum = np.cos(np.radians(lat1 + lat2))
    reduced_lat1, reduced_lat2 = np.arctan(
        (1 - FLATTENING) * np.tan(np.radians([lat1, lat2]))
    )
    curvature_east = np.sqrt(1 - ECCENTRICITY_SQUARED * (1 - cos_sum) / 2)
    curvature_north = curvature_east**3 / (1 - ECCENTRICITY_SQUARED)
    north = (
        2
        * np.sin(dlat / 2)
        / curvature_north
        * (1 + ECCENTRICITY_SQUARED * cos_sum * dlat**2 / 8)
    )
    north_sq = north**2
    east_sq = 4 * np.cos(reduced_lat1) * np.cos(reduced_lat2) * np.sin(dlon / 2) ** 2
    chord = np.sqrt(north_sq + east_sq)
    angle_sq = (
        (north_sq * curvature_north + east_sq * curvature_east)
        / np.where(chord > 0, chord, 1)
    ) ** 2
    length = chord * (1 + angle_sq / 24 + 3 * angle_sq**2 / 640)
    is_long = chord > SHORT_CHORD_THRESHOLD
    if is_long.any():
        length[is_long] = _long_geodesic(
            reduced_lat1[is_long], reduced_lat2[is_long], np.abs(dlon[is_long])
        )
    return EQUATOR_RADIUS_KM * length


def geodetic_to_ecef(lon: np.ndarray, lat: np.ndarray) -> np.ndarray:
    """Convert WGS-84 positions to ECEF coordinates in km, one (x, y, z) row per position."""
    lon, lat = np.radians(lon), np.radians(lat)
    sin_lat = np.sin(lat)
    normal_radius = EQUATOR_RADIUS_KM / np.sqrt(1 - ECCENTRICITY_SQUARED * sin_lat**2)
    parallel_radius = normal_radius * np.cos(lat)
    z = (1 - ECCENTRICITY_SQUARED) * normal_radius * sin_lat
    return np.column_stack(
        [parallel_radius * np.cos(lon), parallel_radius * np.sin(lon), z]
    )


def _long_geodesic(
    reduced_lat1: np.ndarray, reduced_lat2: np.ndarray, dlon: np.ndarray
) -> np.ndarray:
    min_lat, max_lat = np.sort(np.abs([reduced_lat1, reduced_lat2]), axis=0)
    sin_far = np.sin(max_lat)
    sin_near = -np.sign(reduced_lat1 * reduced_lat2) * np.sin(min_lat)
    radius = np.cos(max_lat)
    radius_sq_diff = np.sin(max_lat - min_lat) * np.sin(max_lat + min_lat)

    def compute_arc_terms(azimuth: np.ndarray) -> tuple[np.ndarray, ...]:
        east = np.sin(azimuth) * radius
        north1 = np.cos(azimuth) * radius
        north2 = np.sqrt(north1**2 + radius_sq_diff)
        arc_to_equator = np.arctan2(sin_far, north1)
        arc_from_equator = np.arctan2(sin_near, north2)
        sphere_dlon = np.arctan2(east * sin_far, north1) + np.arctan2(
            east * sin_near, north2
        )
        return (
            east,
            arc_from_equator + arc_to_equator,
            np.cos(arc_from_equator - arc_to_equator),
            sphere_dlon,
        )

    azimuth = np.full_like(dlon, np.pi / 2)
    for step in range(2, BISECTION_STEPS + 2):
        east, arc, _, sphere_dlon = compute_arc_terms(azimuth)
        azimuth += (
            np.sign(dlon - sphere_dlon + FLATTENING * east * arc) * np.pi / 2**step
        )

    east, arc, cos_2sigma_m, sphere_dlon = compute_arc_terms(azimuth)
    cos_sq_alpha = 1 - east**2
    harmonic_term = np.cos(arc) * (2 * cos_2sigma_m**2 - 1)
    u2 = cos_sq_alpha * ECCENTRICITY_SQUARED / (1 - ECCENTRICITY_SQUARED)
    a = 1 + u2 * (64 + u2 * (5 * u2 - 12)) / 256
    b = u2 * (128 + u2 * (37 * u2 - 64)) / 512
    c = FLATTENING / 16 * cos_sq_alpha * (4 + FLATTENING * (4 - 3 * cos_sq_alpha))
    length = (
        (1 - FLATTENING)
        * a
        * (arc - b * np.sin(arc) * (cos_2sigma_m + b / 4 * harmonic_term))
    )
    computed_dlon = sphere_dlon - (1 - c) * FLATTENING * east * (
        arc + c * np.sin(arc) * (cos_2sigma_m + c * harmonic_term)
    )
    return length + east * (dlon - computed_dlon)
