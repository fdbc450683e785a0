"""Time steps, distances, speeds and bearings along tracks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.clock import km_per_hour, epoch_micros, micros_to_seconds
from wakeline.functions.geodesy import bearing, haversine_km, with_geodesic_km
from wakeline.functions.names import track_label
from wakeline.functions.values import (
    FISHING_DEPTH,
    at_surface,
    has_position,
    has_time,
    is_finite,
    alias_columns,
    valid_or_null,
)
from wakeline.operators.ordered import PrecedingAggregate, OrderedGroups
from wakeline.operators.skew import GroupSizes
from wakeline.schema import TIME_ORDER, TRACK_KEYS

POSITION = ("lon", "lat")
PREVIOUS_POSITION = ("lon_shift", "lat_shift")


def surface_readings(
    fixes: DataFrame, fishing_depth: float = FISHING_DEPTH
) -> DataFrame:
    """Return the near-surface fixes, labelled by track and with invalid values set to null."""
    validated_columns = (
        valid_or_null(name).alias(name) for name in ("temp", *POSITION)
    )
    surface = fixes.where(at_surface(fishing_depth))
    return surface.select("seq", track_label(), "datetime", "depth", *validated_columns)


def surface_tracks(
    fixes: DataFrame,
    fishing_depth: float = FISHING_DEPTH,
    sizes: GroupSizes | None = None,
) -> OrderedGroups:
    """Group timestamped surface fixes by track, in time order. Passing ``sizes`` can save a scan."""
    surface = fixes.where(has_time() & at_surface(fishing_depth))
    return OrderedGroups.of(surface, TRACK_KEYS, TIME_ORDER, sizes)


def positioned_tracks(fixes: DataFrame) -> OrderedGroups:
    """Group timestamped surface positions by track, in time order."""
    positioned = fixes.where(has_time() & at_surface() & has_position())
    return OrderedGroups.of(
        positioned.select(*TRACK_KEYS, *TIME_ORDER, *POSITION), TRACK_KEYS, TIME_ORDER
    )


def _with_distance_and_speed(rows: DataFrame) -> DataFrame:
    delta_time = micros_to_seconds(F.col("delta_micros"))
    return with_geodesic_km(
        rows, "delta_space", PREVIOUS_POSITION, POSITION
    ).withColumns(
        {
            "delta_time": delta_time,
            "speed": km_per_hour(F.col("delta_space"), delta_time),
        }
    )


def with_speeds(
    fixes: OrderedGroups, is_surface: Column | None = None
) -> OrderedGroups:
    """Keep the complete surface fixes and add the time, distance and speed of the hop to each.

    ``delta_time`` (s) is the time since the previous surface fix. A fix is complete if it has a
    ``delta_time``, a temperature and a position. ``delta_space`` (km) is the distance from the
    previous *complete* fix, located at ``lon_shift`` and ``lat_shift``. ``speed`` (km/h) is
    therefore overstated after an incomplete fix; ``consistent_hops`` measures time and distance
    between the same two fixes.

    If ``is_surface`` is given, ``fixes`` may also contain other readings. All rows are then kept,
    and the added columns are null except for the complete surface fixes.
    """

    def when_surface(value: Column) -> Column:
        return value if is_surface is None else F.when(is_surface, value)

    has_measurements = when_surface(is_finite("temp") & has_position())
    measured_flag = F.when(has_measurements, 1).otherwise(0)
    lagged = fixes.with_earlier(
        _previous_time=PrecedingAggregate.last(when_surface(epoch_micros())),
        _previous_lon=PrecedingAggregate.last(F.when(has_measurements, F.col("lon"))),
        _previous_lat=PrecedingAggregate.last(F.when(has_measurements, F.col("lat"))),
        _measured=PrecedingAggregate.sum(measured_flag),
        _first_measured=PrecedingAggregate.first(when_surface(measured_flag)),
    )
    # A track's first fix has no time step, so it is incomplete even if it has all measurements.
    is_complete = has_measurements & F.col("_previous_time").isNotNull()
    has_previous_complete = F.col("_measured") > F.col("_first_measured")
    hop_columns = {
        "delta_micros": epoch_micros() - F.col("_previous_time"),
        "lon_shift": F.when(has_previous_complete, F.col("_previous_lon")),
        "lat_shift": F.when(has_previous_complete, F.col("_previous_lat")),
    }
    if is_surface is None:
        lagged = lagged.where(is_complete)
    else:
        hop_columns = {
            name: F.when(is_complete, value) for name, value in hop_columns.items()
        }
    return (
        lagged.with_columns(**hop_columns)
        .drop(
            "_previous_time",
            "_previous_lon",
            "_previous_lat",
            "_measured",
            "_first_measured",
        )
        .transform(_with_distance_and_speed)
    )


def _position_pairs(fixes: DataFrame) -> DataFrame:
    """Pair each surface position after a track's first with the previous one and the elapsed time."""
    paired = positioned_tracks(fixes).with_earlier(
        prev_seq=PrecedingAggregate.last(F.col("seq")),
        previous_time=PrecedingAggregate.last(epoch_micros()),
        lon_shift=PrecedingAggregate.last(F.col("lon")),
        lat_shift=PrecedingAggregate.last(F.col("lat")),
    )
    return paired.rows.where(F.col("lon_shift").isNotNull()).withColumn(
        "delta_micros", epoch_micros() - F.col("previous_time")
    )


def consistent_hops(fixes: DataFrame) -> DataFrame:
    """Compute the time, distance, speed and compass bearing between consecutive surface positions."""
    return _with_distance_and_speed(_position_pairs(fixes)).select(
        "seq",
        *TRACK_KEYS,
        "prev_seq",
        "delta_time",
        "delta_space",
        "speed",
        F.when(F.col("delta_space") > 0, bearing(PREVIOUS_POSITION, POSITION)).alias(
            "bearing"
        ),
    )


def raw_path_lengths(fixes: DataFrame) -> DataFrame:
    """Compute each track's uncleaned surface path length and longest hop by haversine distance."""
    hops = _position_pairs(fixes).withColumn(
        "km", haversine_km(PREVIOUS_POSITION, POSITION)
    )
    return hops.groupBy(*TRACK_KEYS).agg(
        *alias_columns(
            n_hops=F.count("*"), path_km=F.sum("km"), longest_hop_km=F.max("km")
        )
    )
