"""Distances and bearings between positions given as (longitude, latitude) in degrees.

Distances are geodesics on the WGS-84 ellipsoid, accurate to at least eight digits between any two
points. Nearly all segments are short and use a closed form: the chord length, corrected for the
surface curvature along it. For the rare long segment, the initial azimuth is found by
bisection, which also converges near the antipode (Karney, "Algorithms for geodesics", 2013), and
the length is computed with the series of Vincenty (1975).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.schema import DEGREES_PER_UNIT

# WGS-84 ellipsoid parameters.
EQUATOR_RADIUS_KM = 6378.137
FLATTENING = 1 / 298.257223563
ECCENTRICITY_SQUARED = FLATTENING * (2 - FLATTENING)

# Midpoint of the ellipsoid's minimum and maximum radii of curvature.
SPHERE_RADIUS_KM = 6367.5

# Chords up to this length, in equatorial radii (about 190 km), use the closed form.
SHORT_CHORD_THRESHOLD = 0.03
BISECTION_STEPS = 20

Position = tuple[str, str]

_F = f"{FLATTENING!r}D"
_E2 = f"{ECCENTRICITY_SQUARED!r}D"


def with_geodesic_km(
    df: DataFrame, output_col: str, start: Position, end: Position
) -> DataFrame:
    """Add the distance in km between two positions: 0 if they are equal, null if either is null.

    Intermediate terms are added in successive projections so that each is evaluated once per row.
    """
    (lon1, lat1), (lon2, lat2) = start, end
    projections = [
        {
            "_dlon": f"radians({lon2} - {lon1} - 360 * rint(({lon2} - {lon1}) / 360))",
            "_dlat": f"radians({lat2} - {lat1})",
            "_cos_sum": f"cos(radians({lat1} + {lat2}))",
            "_parallel1": _parallel_radius_sql(lat1),
            "_parallel2": _parallel_radius_sql(lat2),
        },
        {"_curve_east": f"sqrt(1 - {_E2} * (1 - _cos_sum) / 2)"},
        {"_curve_north": f"_curve_east * _curve_east * _curve_east / (1 - {_E2})"},
        {
            "_north2": "pow(2 * sin(_dlat / 2) / _curve_north"
            f" * (1 + {_E2} * _cos_sum * _dlat * _dlat / 8), 2)",
            "_east2": "4 * _parallel1 * _parallel2 * pow(sin(_dlon / 2), 2)",
        },
        {
            "_chord": "sqrt(_north2 + _east2)",
            "_turn2": "try_divide(pow(_north2 * _curve_north + _east2 * _curve_east, 2),"
            " _north2 + _east2)",
        },
    ]
    for projection in projections:
        df = df.selectExpr(
            "*", *(f"{expr} AS {alias}" for alias, expr in projection.items())
        )
    distance_sql = f"""{EQUATOR_RADIUS_KM}D * CASE
        WHEN _chord = 0 THEN 0D
        WHEN _chord <= {SHORT_CHORD_THRESHOLD}D THEN _chord * (1 + _turn2 / 24 + 3 * _turn2 * _turn2 / 640)
        WHEN _chord IS NOT NULL THEN {_long_geodesic_sql(lat1, lat2)} END"""
    return df.withColumn(output_col, F.expr(distance_sql)).drop(
        *(c for projection in projections for c in projection)
    )


def _parallel_radius_sql(lat: str) -> str:
    return (
        f"cos(radians({lat})) / sqrt(1 - {_E2} + {_E2} * pow(cos(radians({lat})), 2))"
    )


def _sin_reduced_latitude_sql(lat: str) -> str:
    return f"sin(atan((1 - {_F}) * tan(radians({lat}))))"


def _let_sql(name: str, fields: dict[str, str], body: str) -> str:
    """Build SQL that evaluates ``fields`` once and binds them in ``body`` as ``name.field``."""
    struct_args = ", ".join(f"'{field}', {expr}" for field, expr in fields.items())
    return f"transform(array(named_struct({struct_args})), {name} -> {body})[0]"


def _long_geodesic_sql(lat1: str, lat2: str) -> str:
    """Build SQL for the length of an arbitrary geodesic, in equatorial radii.

    By symmetry, the geodesic is normalised to start at the point farther from the equator, in the
    southern hemisphere, and run east. Its longitude span then increases with its initial azimuth.
    """
    endpoint_terms = {
        "far": _sin_reduced_latitude_sql(f"greatest(abs({lat1}), abs({lat2}))"),
        "near": _sin_reduced_latitude_sql(
            f"-sign({lat1} * {lat2}) * least(abs({lat1}), abs({lat2}))"
        ),
        "radius": "least(_parallel1, _parallel2)",
        "widening": "abs(_parallel1 - _parallel2) * (_parallel1 + _parallel2)",
    }

    def build_arc_terms(azimuth: str) -> dict[str, str]:
        east = f"sin({azimuth}) * _ends.radius"
        north1 = f"cos({azimuth}) * _ends.radius"
        north2 = f"sqrt(pow({north1}, 2) + _ends.widening)"
        return {
            "east": east,
            "tilt": f"1 - pow({east}, 2)",
            "arc": f"(atan2(_ends.near, {north2}) + atan2(_ends.far, {north1}))",
            "mid": f"cos(atan2(_ends.near, {north2}) - atan2(_ends.far, {north1}))",
            "gain": f"(atan2({east} * _ends.near, {north2}) + atan2({east} * _ends.far, {north1}))",
        }

    trial_terms = build_arc_terms("_azimuth")
    lon_residual = f"abs(_dlon) - {trial_terms['gain']} + {_F} * {trial_terms['east']} * {trial_terms['arc']}"
    bisection_sql = f"""aggregate(sequence(2, {BISECTION_STEPS + 1}), pi() / 2,
        (_azimuth, _step) -> _azimuth + sign({lon_residual}) * pi() / shiftleft(1, _step))"""

    u2 = f"(_line.tilt * {_E2} / (1 - {_E2}))"
    series_terms = {
        "a": f"1 + {u2} * (64 + {u2} * (5 * {u2} - 12)) / 256",
        "b": f"{u2} * (128 + {u2} * (37 * {u2} - 64)) / 512",
        "c": f"{_F} / 16 * _line.tilt * (4 + {_F} * (4 - 3 * _line.tilt))",
        "wave": "cos(_line.arc) * (2 * _line.mid * _line.mid - 1)",
    }
    length = f"""(1 - {_F}) * _k.a
        * (_line.arc - _k.b * sin(_line.arc) * (_line.mid + _k.b / 4 * _k.wave))"""
    computed_dlon = f"""_line.gain - (1 - _k.c) * {_F} * _line.east
        * (_line.arc + _k.c * sin(_line.arc) * (_line.mid + _k.c * _k.wave))"""
    # Correct along the parallel for the longitude residual left by the bisection.
    corrected_length = f"{length} + _line.east * (abs(_dlon) - ({computed_dlon}))"

    length_sql = _let_sql(
        "_line",
        build_arc_terms("_aim.azimuth"),
        _let_sql("_k", series_terms, corrected_length),
    )
    return _let_sql(
        "_ends",
        endpoint_terms,
        _let_sql("_aim", {"azimuth": bisection_sql}, length_sql),
    )


def haversine_km(start: Position, end: Position) -> Column:
    """Return the great-circle distance in km: cheaper than the geodesic and within 0.51% of it."""
    (lon1, lat1), (lon2, lat2) = start, end
    half_chord = F.expr(
        f"""sqrt(pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1}))
            * cos(radians({lat2})) * pow(sin(radians(({lon2} - {lon1}) % 360) / 2), 2))"""
    )
    # Rounding can push the half chord of antipodal points just above 1, where asin returns NaN.
    return 2 * SPHERE_RADIUS_KM * F.nanvl(F.asin(half_chord), F.pi() / 2)


def polar_angle(x: Column, y: Column) -> Column:
    """Return the polar angle of the point (x, y) in degrees, within (-180, 180]."""
    angle = F.degrees(F.atan2(y, x))
    return angle + F.when(angle <= -180.0, 360.0).otherwise(0.0)


def bearing(start: Position, end: Position) -> Column:
    """Return the initial great-circle bearing in degrees: 0 is north and 90 is east."""
    (lon1, lat1), (lon2, lat2) = start, end
    phi1 = f"radians({lat1})"
    phi2 = f"radians({lat2})"
    dlon = f"radians({lon2} - {lon1})"
    north = F.expr(
        f"cos({phi1}) * sin({phi2}) - sin({phi1}) * cos({phi2}) * cos({dlon})"
    )
    return polar_angle(north, F.expr(f"sin({dlon}) * cos({phi2})"))


def direction_label(position: Position, previous: Position) -> Column:
    """Return the direction used as the training label, scaled to the range -1 to 1.

    This is not a compass bearing: it points back to the previous position, with longitude and
    latitude swapped. Archived datasets and saved models all use this convention.
    """
    return bearing(position[::-1], previous[::-1]) / DEGREES_PER_UNIT
