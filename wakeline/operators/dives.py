"""Detect fishing dives: the runs of consecutive deep readings that the surface filter discards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.values import (
    FISHING_DEPTH,
    at_surface,
    has_position,
    has_time,
    is_finite,
)
from wakeline.operators.ordered import PrecedingAggregate, OrderedGroups
from wakeline.operators.skew import GroupSizes
from wakeline.schema import TIME_ORDER, TRACK_KEYS


def find_dives(
    fixes: DataFrame,
    fishing_depth: float = FISHING_DEPTH,
    sizes: GroupSizes | None = None,
) -> OrderedGroups:
    """Return one row per run of consecutive fishing readings, in time order within each track.

    Receivers do not work under water, so a dive is assigned the last known surface position.
    Passing precomputed track ``sizes`` can save a scan.
    """
    is_surface = at_surface(fishing_depth)
    has_surface_position = is_surface & has_position()
    readings = fixes.where(has_time() & is_finite("depth"))
    # Gaps and islands: all readings of a dive have the same count of preceding surface readings.
    return (
        OrderedGroups.of(readings, TRACK_KEYS, TIME_ORDER, sizes)
        .with_earlier(
            surfacings=PrecedingAggregate.sum(is_surface.cast("int")),
            last_lon=PrecedingAggregate.last(
                F.when(has_surface_position, F.col("lon"))
            ),
            last_lat=PrecedingAggregate.last(
                F.when(has_surface_position, F.col("lat"))
            ),
        )
        .where(~is_surface)
        .merge_runs(
            "surfacings",
            start_time=F.min("datetime"),
            end_time=F.max("datetime"),
            n_fixes=F.count("*"),
            max_depth=F.max("depth"),
            lon=F.max("last_lon"),
            lat=F.max("last_lat"),
        )
    )


def numbered_dives(
    fixes: DataFrame,
    fishing_depth: float = FISHING_DEPTH,
    sizes: GroupSizes | None = None,
) -> DataFrame:
    """Return the dives of each track, numbered from 1."""
    dives = find_dives(fixes, fishing_depth, sizes).with_earlier(
        earlier=PrecedingAggregate.count()
    )
    dive_columns = ("start_time", "end_time", "n_fixes", "max_depth", "lon", "lat")
    return dives.rows.selectExpr(*TRACK_KEYS, "earlier + 1 AS dive_no", *dive_columns)
