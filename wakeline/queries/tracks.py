"""Queries on the ``fixes`` table of typed, uncleaned logger readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.names import track_label
from wakeline.operators import (
    activity,
    cleaning,
    distributions,
    dives,
    kinematics,
    lines,
    maps,
    resample,
    thinning,
    timing,
)
from wakeline.operators.clipping import iterative_sigma_clip
from wakeline.operators.fates import trace_fixes
from wakeline.operators.features import with_features
from wakeline.operators.jumps import filter_jumps
from wakeline.operators.ordered import OrderedGroups
from wakeline.plans.outings import cut_outings
from wakeline.plans.track_table import store_track_table
from wakeline.schema import LABELLED_COLUMNS, MEASUREMENT_COLUMNS, TRACK_KEYS
from wakeline.sources.scratch import new_scratch_path
from wakeline.sources.sinks import write_by_track
from wakeline.sources.tables import read_table


def _read_fixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fixes")


def _get_surface_speeds(spark: SparkSession, tables_dir: str) -> OrderedGroups:
    return kinematics.with_speeds(
        kinematics.surface_tracks(_read_fixes(spark, tables_dir))
    )


def _get_clean_tracks(spark: SparkSession, tables_dir: str) -> OrderedGroups:
    return cleaning.clean_tracks(_read_fixes(spark, tables_dir))


def surface_fixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return near-surface fixes, with invalid values set to null."""
    return kinematics.surface_readings(_read_fixes(spark, tables_dir))


def track_speeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the time delta, geodesic distance and speed of each complete surface fix."""
    hop_columns = ("delta_time", "lon_shift", "lat_shift", "delta_space", "speed")
    return _get_surface_speeds(spark, tables_dir).rows.select(
        "seq", *TRACK_KEYS, "datetime", "lon", "lat", *hop_columns
    )


def track_hops_consistent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute time delta, distance, speed and bearing from the same pair of surface positions."""
    return kinematics.consistent_hops(_read_fixes(spark, tables_dir))


def trip_length_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate each track's path length and longest hop before cleaning."""
    return kinematics.raw_path_lengths(_read_fixes(spark, tables_dir))


def speed_outlier_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return moving fixes, flagging speeds three standard deviations from the track mean."""
    flagged_tracks = cleaning.with_speed_outliers(
        _get_surface_speeds(spark, tables_dir).keep("speed")
    )
    return flagged_tracks.rows.where(cleaning.is_moving()).selectExpr(
        "seq", *TRACK_KEYS, "speed", "mean AS speed_mean", "sd AS speed_sd", "outlier"
    )


def clean_fixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return surface fixes with plausible speeds, excluding speed and temperature outliers."""
    hop_columns = ("delta_time", "delta_space", "speed")
    return _get_clean_tracks(spark, tables_dir).rows.select(
        "seq", *TRACK_KEYS, "datetime", *MEASUREMENT_COLUMNS, *hop_columns
    )


def movement_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the model features and direction label for each cleaned fix."""
    return with_features(_get_clean_tracks(spark, tables_dir)).rows.select(
        "seq", track_label(), *LABELLED_COLUMNS
    )


def cleaning_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the fixes removed by each cleaning rule, per track."""
    return cleaning.count_removals(_read_fixes(spark, tables_dir))


def stored_track_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a table bucketed by track and sorted by time, then trace each fix's outcome from it."""
    fixes = _read_fixes(spark, tables_dir)
    output_dir = new_scratch_path(spark, "track-table")
    return trace_fixes(store_track_table(fixes, output_dir, name="wakeline_fixes"))


def speed_limit_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each track's cleaning results at speed limits of 60 and 72 km/h."""
    return cleaning.compare_speed_limits(_read_fixes(spark, tables_dir))


def sigma_bounds_by_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute three-sigma bounds and outlier counts per track and measurement column."""
    return cleaning.sigma_bounds(_read_fixes(spark, tables_dir))


def iterated_sigma_clipping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run three-sigma speed clipping to convergence and return each moving fix's removal round."""
    moving_speed = F.when(cleaning.is_moving(), F.col("speed"))
    speeds = (
        _get_surface_speeds(spark, tables_dir)
        .keep("speed")
        .with_columns(speed=moving_speed)
    )
    return iterative_sigma_clip(speeds, "speed").select(
        "seq", *TRACK_KEYS, "speed", "removed_round"
    )


def iterated_speed_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return all surface positions, marked as kept if reachable from the last kept position."""
    return filter_jumps(_read_fixes(spark, tables_dir))


def resample_five_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resample each cleaned track to five-minute means, including empty bins."""
    means_df = resample.bin_means(_get_clean_tracks(spark, tables_dir))
    stored_df = write_by_track(
        means_df, new_scratch_path(spark, "resampled"), ["bin_start"]
    )
    return stored_df.select(means_df.columns)


def resample_interpolated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resample tracks to five-minute bins, interpolating position and temperature across gaps."""
    return resample.interpolated_means(_get_clean_tracks(spark, tables_dir))


def longest_track_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the track with the most rows, indexed from 0 in time order."""
    return timing.reindex_fixes(
        timing.get_largest_track(_read_fixes(spark, tables_dir))
    )


def track_clock_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report out-of-order rows, duplicate timestamps, median interval and longest gap per track."""
    return timing.clock_report(_read_fixes(spark, tables_dir))


def speed_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute box plot statistics of each track's speeds before, during and after speed cleaning."""
    return distributions.speed_boxes(_get_surface_speeds(spark, tables_dir))


def speed_quartiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate each animal's speed quartiles and upper tail, to help choose a speed limit."""
    return distributions.approximate_speed_quantiles(
        _get_surface_speeds(spark, tables_dir).rows
    )


def temperature_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the temperature histogram of each cleaned track."""
    return distributions.histogram(_get_clean_tracks(spark, tables_dir), "temp")


def temperature_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute a kernel density estimate of each cleaned track's temperatures."""
    return distributions.kernel_density(_get_clean_tracks(spark, tables_dir), "temp")


def track_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convert cleaned tracks to polylines with depth, in segments of up to 1,000 points."""
    return lines.line_pieces(
        _get_clean_tracks(spark, tables_dir), time="datetime", shade="depth"
    ).drop(*TRACK_KEYS)


def track_lines_simplified(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return all cleaned fixes, flagging the vertices of each track's simplified polyline."""
    simplified_df = thinning.thin_lines(_get_clean_tracks(spark, tables_dir))
    return simplified_df.select("seq", *TRACK_KEYS, "lon", "lat", "kept")


def trip_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarise each cleaned trip's time range, distance, speed and water temperature."""
    return activity.summarise_trips(_get_clean_tracks(spark, tables_dir))


def colony_outings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segment the logger records into outings from the colony."""
    outings = cut_outings(
        _read_fixes(spark, tables_dir), new_scratch_path(spark, "outings")
    )
    return outings.drop("outing_trip")


def animal_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate trips, surface and fishing fixes, depth and distance by animal and day."""
    return activity.daily_activity(_read_fixes(spark, tables_dir))


def dive_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each fishing dive with the last known surface position as its location."""
    return dives.numbered_dives(_read_fixes(spark, tables_dir))


def fishing_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate dive counts, animal counts and depth by grid cell."""
    return maps.aggregate_dives_by_cell(
        dives.find_dives(_read_fixes(spark, tables_dir)).rows
    )


def sea_temperature_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate the cleaned tracks' sea surface temperatures by month and grid cell."""
    return maps.aggregate_temperatures_by_cell(
        _get_clean_tracks(spark, tables_dir).rows
    )
