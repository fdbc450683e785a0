"""Downsample tracks to a regular time interval."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.clock import time_bin_index, time_bin_start
from wakeline.operators.ordered import PrecedingAggregate, OrderedGroups
from wakeline.operators.ranges import explode_range
from wakeline.schema import MEASUREMENT_COLUMNS

BIN_MINUTES = 5


def _fill_missing_bins(
    tracks: OrderedGroups, columns: Sequence[str], minutes: int
) -> DataFrame:
    """Return one row per track and ``bin``, with the means of the surrounding non-empty bins.

    Each non-empty bin explodes into itself and the empty bins before it, avoiding a calendar join.
    """
    non_empty_bins = (
        tracks.with_columns(occupied=time_bin_index(minutes))
        .merge_runs(
            "occupied", n_fixes=F.count("*"), **{name: F.avg(name) for name in columns}
        )
        .with_earlier(
            **{
                f"previous_{n}": PrecedingAggregate.last(F.col(n))
                for n in ("occupied", *columns)
            }
        )
    )
    first_bin = F.coalesce(F.col("previous_occupied") + 1, "occupied")
    return explode_range(
        non_empty_bins.rows, "bin", first_bin, F.col("occupied")
    ).withColumns(
        {
            "bin_start": time_bin_start(F.col("bin"), minutes),
            "empty": F.col("bin") < F.col("occupied"),
        }
    )


def bin_means(
    tracks: OrderedGroups,
    columns: Sequence[str] = (*MEASUREMENT_COLUMNS, "speed"),
    minutes: int = BIN_MINUTES,
) -> DataFrame:
    """Average time-ordered tracks per time bin. Empty bins within a track are kept, with nulls."""
    has_fixes = ~F.col("empty")
    return _fill_missing_bins(tracks, columns, minutes).select(
        *tracks.keys,
        "bin_start",
        F.when(has_fixes, F.col("n_fixes")).otherwise(0).alias("n_fixes"),
        *(F.when(has_fixes, F.col(name)).alias(name) for name in columns),
    )


def interpolated_means(
    tracks: OrderedGroups,
    columns: Sequence[str] = ("lon", "lat", "temp"),
    minutes: int = BIN_MINUTES,
) -> DataFrame:
    """Average time-ordered tracks per time bin, and fill empty bins by linear interpolation."""
    fraction = "(bin - previous_occupied) / (occupied - previous_occupied)"
    value_exprs = (
        f"if(empty, previous_{name} + ({name} - previous_{name}) * {fraction}, {name}) AS {name}"
        for name in columns
    )
    bins_df = _fill_missing_bins(tracks, columns, minutes)
    return bins_df.selectExpr(
        *tracks.keys, "bin_start", *value_exprs, "empty AS filled"
    )
