"""Time arithmetic in integer microseconds, so that sums are exact and order-independent."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3600.0


def epoch_micros(col_name: str = "datetime") -> Column:
    """Convert a TIMESTAMP_NTZ column to epoch microseconds, ignoring the session time zone."""
    # Passing a format makes Spark reinterpret the timestamp without a session time zone shift.
    return F.unix_micros(F.to_timestamp_ltz(col_name, F.lit("yyyy")))


def micros_to_seconds(duration_micros: Column) -> Column:
    """Convert a duration from microseconds to seconds."""
    return duration_micros / float(MICROS_PER_SECOND)


def km_per_hour(distance_km: Column, duration_seconds: Column) -> Column:
    """Return the speed in km/h, or null if the duration is zero."""
    return F.try_divide(distance_km * SECONDS_PER_HOUR, duration_seconds)


def time_bin_index(minutes: int) -> Column:
    """Return the index of the time bin containing ``datetime``, counted from the Unix epoch."""
    width_micros = F.lit(minutes * 60 * MICROS_PER_SECOND)
    return F.call_function(
        "div", epoch_micros() - F.pmod(epoch_micros(), width_micros), width_micros
    )


def time_bin_start(bin_index: Column, minutes: int) -> Column:
    """Return the start of the given time bin as a TIMESTAMP_NTZ."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return epoch + bin_index * F.expr(f"INTERVAL {minutes} MINUTES")
