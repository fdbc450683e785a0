"""Per-trip and per-day aggregates of animal activity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.clock import km_per_hour, micros_to_seconds
from wakeline.functions.geodesy import with_geodesic_km
from wakeline.functions.values import (
    at_surface,
    finite_or_null,
    has_time,
    is_fishing,
    alias_columns,
)
from wakeline.operators.cleaning import clean_tracks
from wakeline.operators.kinematics import POSITION
from wakeline.operators.ordered import PrecedingAggregate, OrderedGroups
from wakeline.schema import TRACK_KEYS


def summarise_trips(tracks: OrderedGroups) -> DataFrame:
    """Aggregate cleaned tracks: time span, path length, max displacement, mean speed and temperature."""
    with_start = tracks.with_earlier(
        start_lon=PrecedingAggregate.first(F.col("lon")),
        start_lat=PrecedingAggregate.first(F.col("lat")),
    )
    path_km = F.sum("delta_space")
    travel_seconds = micros_to_seconds(F.sum("delta_micros"))
    return (
        with_geodesic_km(
            with_start.rows, "from_start", ("start_lon", "start_lat"), POSITION
        )
        .groupBy(*tracks.keys)
        .agg(
            *alias_columns(
                n_fixes=F.count("*"),
                start_time=F.min("datetime"),
                end_time=F.max("datetime"),
                path_km=path_km,
                travel_seconds=travel_seconds,
                mean_speed=km_per_hour(path_km, travel_seconds),
                reach_km=F.zeroifnull(F.max("from_start")),
                mean_temp=F.avg("temp"),
            )
        )
    )


def daily_activity(fixes: DataFrame) -> DataFrame:
    """Aggregate by animal and day: trip, surface and fishing counts, max depth and cleaned distance.

    Tracks are cleaned before being split by day. A segment that crosses midnight is attributed to
    the day on which it ends.
    """
    day = F.col("datetime").cast("date").alias("day")
    reading_stats = (
        fixes.where(has_time())
        .groupBy(*TRACK_KEYS, day)
        .agg(
            *alias_columns(
                n_surface=F.count_if(at_surface()),
                n_fishing=F.count_if(is_fishing()),
                max_depth=F.max(finite_or_null("depth")),
            )
        )
    )
    distances = (
        clean_tracks(fixes)
        .rows.groupBy(*TRACK_KEYS, day)
        .agg(F.sum("delta_space").alias("path_km"))
    )
    return (
        reading_stats.unionByName(distances, allowMissingColumns=True)
        .groupBy("peng_number", "day")
        .agg(
            *alias_columns(
                n_trips=F.count("n_surface"),
                n_surface=F.sum("n_surface"),
                n_fishing=F.sum("n_fishing"),
                max_depth=F.max("max_depth"),
                path_km=F.zeroifnull(F.sum("path_km")),
            )
        )
    )
