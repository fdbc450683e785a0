"""Quality checks on each track's raw timestamps, and extraction of a track in time order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.clock import epoch_micros, micros_to_seconds
from wakeline.functions.names import track_label
from wakeline.functions.values import finite_or_null, has_time, alias_columns
from wakeline.operators.ordered import PrecedingAggregate, OrderedGroups
from wakeline.operators.quantiles import with_quantiles
from wakeline.schema import MEASUREMENT_COLUMNS, TIME_ORDER, TRACK_KEYS


def clock_report(fixes: DataFrame) -> DataFrame:
    """Report missing, late and duplicate timestamps, and the median and maximum step, per track.

    A fix is late if one that arrived before it has a later timestamp. A step is the seconds between
    consecutive fixes in time order; the median and maximum only include positive steps.
    """
    step, n_fixes = F.col("step"), F.col("n_fixes")
    step_counts = (
        OrderedGroups.of(fixes.select(*TRACK_KEYS, *TIME_ORDER), TRACK_KEYS, ["seq"])
        .with_earlier(latest_seen=PrecedingAggregate.max(F.col("datetime")))
        .with_columns(late=F.col("datetime") < F.col("latest_seen"))
        .keep("datetime", "late")
        .reorder(*TIME_ORDER)
        .with_earlier(previous_time=PrecedingAggregate.last(epoch_micros()))
        .with_columns(step=micros_to_seconds(epoch_micros() - F.col("previous_time")))
        .tally(
            "step",
            n_fixes=F.count("*"),
            n_timed=F.count("datetime"),
            n_late=F.count_if("late"),
        )
    )
    return (
        with_quantiles(
            step_counts,
            {"median": 0.5},
            positive=F.when(step > 0, n_fixes).otherwise(0),
        )
        .rows.groupBy(*TRACK_KEYS)
        .agg(
            *alias_columns(
                n_fixes=F.sum(n_fixes),
                n_no_time=F.sum(n_fixes - F.col("n_timed")),
                n_late=F.sum("n_late"),
                n_same_time=F.sum(F.when(step == 0, n_fixes).otherwise(0)),
                median_step=F.max("positive_median"),
                longest_step=F.max(F.when(step > 0, step)),
            )
        )
    )


def select_track(df: DataFrame, animal: int, trip: int) -> DataFrame:
    """Return the rows of one track, using a filter that is pushed down to the scan."""
    return df.where((F.col("peng_number") == animal) & (F.col("trip") == trip))


def get_largest_track(fixes: DataFrame) -> DataFrame:
    """Return the fixes of the track with the most rows, breaking ties by lowest animal, then trip."""
    largest = (
        fixes.groupBy(*TRACK_KEYS).count().orderBy(F.desc("count"), *TRACK_KEYS).first()
    )
    return (
        fixes
        if largest is None
        else select_track(fixes, largest.peng_number, largest.trip)
    )


def reindex_fixes(fixes: DataFrame) -> DataFrame:
    """Number each track's fixes from 0 in time order, with null timestamps last."""
    fixes = fixes.withColumn("untimed", ~has_time())
    tracks = OrderedGroups.of(fixes, TRACK_KEYS, ["untimed", *TIME_ORDER])
    return tracks.with_earlier(row_no=PrecedingAggregate.count()).rows.select(
        "seq",
        track_label(),
        "row_no",
        "datetime",
        *(finite_or_null(name).alias(name) for name in MEASUREMENT_COLUMNS)
    )
