"""Sessionize continuous logger records into individual outings from the colony."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.clock import SECONDS_PER_HOUR, epoch_micros, micros_to_seconds
from wakeline.functions.geodesy import with_geodesic_km
from wakeline.functions.values import at_surface, has_time, alias_columns
from wakeline.operators.cleaning import SPEED_LIMIT
from wakeline.operators.kinematics import POSITION, with_speeds
from wakeline.operators.ordered import PrecedingAggregate, OrderedGroups
from wakeline.operators.skew import GroupTable
from wakeline.schema import MEASUREMENT_COLUMNS, TIME_ORDER, TRACK_KEYS
from wakeline.sources.scratch import materialize

MAX_GAP_HOURS = 6.0


@dataclass(frozen=True)
class Colony:
    """The nesting site in degrees, and the radius in km within which an animal is at the colony."""

    lon: float = -60.76
    lat: float = -62.94
    radius_km: float = 2.0


def _with_colony_distance(fixes: DataFrame, colony: Colony) -> DataFrame:
    """Add the distance to the colony in km for fixes whose speed implies a plausible position."""
    is_plausible = F.col("speed") < SPEED_LIMIT
    colony_coords = {
        "home_lon": F.when(is_plausible, float(colony.lon)),
        "home_lat": F.lit(float(colony.lat)),
    }
    return with_geodesic_km(
        fixes.withColumns(colony_coords), "range_km", tuple(colony_coords), POSITION
    )


def _sessionize(fixes: DataFrame, colony: Colony, max_gap_hours: float) -> DataFrame:
    """Assign session IDs (``spell``) to timestamped fixes, splitting at gaps and radius crossings."""
    tracks = OrderedGroups.of(fixes.where(has_time()), TRACK_KEYS, TIME_ORDER)
    exceeds_gap = (
        micros_to_seconds(epoch_micros() - F.col("previous_time"))
        > max_gap_hours * SECONDS_PER_HOUR
    )
    segment_start = F.col("resumes").cast("int")
    is_away = F.col("range_km") > colony.radius_km
    location_state = F.when(
        is_away.isNotNull(), F.struct("stretch", is_away.alias("away"))
    )
    crosses_radius = (F.col("last.stretch") == F.col("stretch")) & (
        F.col("last.away") != is_away
    )
    session_start = (F.col("resumes") | F.col("crosses")).cast("int")
    return (
        with_speeds(
            tracks.with_earlier(previous_time=PrecedingAggregate.last(epoch_micros())),
            at_surface(),
        )
        .transform(lambda df: _with_colony_distance(df, colony), costly=True)
        .with_columns(resumes=exceeds_gap.eqNullSafe(True))
        .keep(*MEASUREMENT_COLUMNS, "range_km", "resumes")
        .with_earlier(pauses=PrecedingAggregate.sum(segment_start))
        .with_columns(stretch=F.col("pauses") + segment_start)
        .with_earlier(last=PrecedingAggregate.last(location_state))
        .with_columns(crosses=crosses_radius.eqNullSafe(True))
        .with_earlier(begun=PrecedingAggregate.sum(session_start))
        .with_columns(spell=F.col("begun") + session_start)
        .keep(*MEASUREMENT_COLUMNS, "range_km", "crosses", "spell")
        .rows
    )


def _away_sessions(sessionized_df: DataFrame, colony: Colony) -> DataFrame:
    session_aggs = alias_columns(
        start_time=F.min("datetime"),
        end_time=F.max("datetime"),
        n_rows=F.count("*"),
        reach_km=F.max("range_km"),
        crossed=F.bool_or("crosses"),
    )
    sessions_df = materialize(
        sessionized_df.groupBy(*TRACK_KEYS, "spell").agg(*session_aggs)
    )
    is_away = F.col("reach_km") > colony.radius_km
    return (
        OrderedGroups.of(
            sessions_df.withColumn("from_end", -F.col("spell")),
            TRACK_KEYS,
            ["from_end"],
        )
        .with_earlier(crossed_back=PrecedingAggregate.last(F.col("crossed")))
        .where(is_away)
        .reorder("spell")
        .with_earlier(earlier=PrecedingAggregate.count())
        .with_columns(
            outing_no=F.col("earlier") + 1,
            whole=F.expr("(crossed AND crossed_back) IS TRUE"),
        )
        .keep("outing_no", "start_time", "end_time", "n_rows", "reach_km", "whole")
        .rows
    )


@dataclass(frozen=True)
class Outings:
    """The outings detected in logger records, together with their fixes.

    Gaps longer than the limit split a record into segments. A fix with a plausible speed is away
    if it lies outside the colony radius. Any other fix, such as one under water, inherits the state
    of the previous plausible fix in its segment, or of the first if none precedes it. An outing is
    a consecutive run of away fixes within a segment.
    """

    marked: DataFrame
    table: GroupTable

    @classmethod
    def find(
        cls,
        fixes: DataFrame,
        colony: Colony = Colony(),
        max_gap_hours: float = MAX_GAP_HOURS,
    ) -> Outings:
        """Split tracks of any length into outings. Fixes without a timestamp are ignored."""
        sessionized_df = materialize(_sessionize(fixes, colony, max_gap_hours))
        outings_df = materialize(_away_sessions(sessionized_df, colony))
        by_animal = OrderedGroups.of(outings_df, ["peng_number"], ["trip", "outing_no"])
        indexed_df = by_animal.with_earlier(earlier=PrecedingAggregate.count()).rows
        numbered_df = indexed_df.withColumn("outing_trip", F.col("earlier") + 1).drop(
            "earlier"
        )
        return cls(
            sessionized_df, GroupTable.store(numbered_df, [*TRACK_KEYS, "spell"])
        )

    def summary(self) -> DataFrame:
        """Return each outing's times, fix count and maximum range, numbered from 1 per record.

        ``whole`` is true if both the departure and the return were recorded. ``outing_trip``
        numbers the outings across all records of an animal.
        """
        detail_exprs = (
            "start_time",
            "end_time",
            "n_rows AS n_fixes",
            "reach_km",
            "whole",
        )
        return self.table.rows.selectExpr(
            *TRACK_KEYS, "outing_no", *detail_exprs, "outing_trip"
        )

    def fixes(self) -> DataFrame:
        """Return the outings' measurements as a fixes table, with ``outing_trip`` as ``trip``."""
        trips_df = self.table.rows.select(*self.table.keys, "n_rows", "outing_trip")
        fixes = self.table.narrowed(trips_df).join(self.marked, spread_by="seq")
        return fixes.selectExpr(
            "seq",
            "peng_number",
            "outing_trip AS trip",
            "datetime",
            *MEASUREMENT_COLUMNS,
        )
