"""Gridded maps of the study area."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.clock import epoch_micros, micros_to_seconds
from wakeline.functions.geodesy import polar_angle
from wakeline.functions.values import is_finite, alias_columns, on_study_map
from wakeline.schema import DEGREES_PER_UNIT, LABEL, TRACK_KEYS

CELLS_PER_DEGREE = 100
CELL_KEYS = ("cell_x", "cell_y")

# Below this mean resultant length, a cell's directions cancel out and their mean is undefined.
MIN_CONSISTENCY = 1e-9


def with_grid_cell(df: DataFrame) -> DataFrame:
    """Keep the rows within the study map bounds and add their grid cell indices."""
    coordinates = {"cell_x": F.col("lon"), "cell_y": F.col("lat")}
    return df.where(on_study_map()).withColumns(
        {
            name: F.floor(CELLS_PER_DEGREE * degrees)
            for name, degrees in coordinates.items()
        }
    )


def aggregate_dives_by_cell(dives: DataFrame) -> DataFrame:
    """Compute the dive count, distinct animals, total dive time and mean maximum depth per cell."""
    # Sum as decimals, which stay exact where a dense cell would overflow a 64-bit integer.
    duration = (epoch_micros("end_time") - epoch_micros("start_time")).cast(
        "decimal(20, 0)"
    )
    return (
        with_grid_cell(dives)
        .groupBy(*CELL_KEYS)
        .agg(
            *alias_columns(
                n_dives=F.count("*"),
                n_animals=F.count_distinct("peng_number"),
                dive_seconds=micros_to_seconds(F.sum(duration)),
                mean_max_depth=F.avg("max_depth"),
            )
        )
    )


def aggregate_temperatures_by_cell(clean_fixes: DataFrame) -> DataFrame:
    """Compute the fix count, distinct tracks and water temperature statistics per month and cell."""
    month = F.trunc(F.col("datetime").cast("date"), "month").alias("month")
    return (
        with_grid_cell(clean_fixes)
        .groupBy(month, *CELL_KEYS)
        .agg(
            *alias_columns(
                n_fixes=F.count("*"),
                n_tracks=F.count_distinct(*TRACK_KEYS),
                mean_temp=F.avg("temp"),
                min_temp=F.min("temp"),
                max_temp=F.max("temp"),
            )
        )
    )


def aggregate_headings_by_cell(df: DataFrame) -> DataFrame:
    """Compute the direction label's circular mean and mean resultant length (0 to 1) per cell."""
    angle = F.radians(DEGREES_PER_UNIT * F.col(LABEL))
    x, y = F.avg(F.cos(angle)), F.avg(F.sin(angle))
    has_mean = F.hypot(x, y) >= MIN_CONSISTENCY
    return (
        with_grid_cell(df.where(is_finite(LABEL)))
        .groupBy(*CELL_KEYS)
        .agg(
            *alias_columns(
                n_rows=F.count("*"),
                mean_direction_deg=F.when(has_mean, polar_angle(x, y)),
                consistency=F.when(
                    has_mean, F.least(F.hypot(x, y), F.lit(1.0))
                ).otherwise(0.0),
            )
        )
    )
