"""File name parsing and track labels. The file name is the only source of a file's track keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw exports are named viaje<trip>_newpeng<animal>[suffix].csv.
LOGGER_PREFIX = "viaje"
LOGGER_SUFFIX = ".csv"
LOGGER_GLOB = f"{LOGGER_PREFIX}*{LOGGER_SUFFIX}"
_TRACK_NAME_PATTERN = r"(?s)\Aviaje(\d{1,18})_newpeng(\d{1,18})(?:[_.].*)?\.csv\z"

# Stage snapshots are named penguin<animal>_trip<trip>_<stage>.csv.
FINAL_GLOB = "penguin*_final.csv"
_FINAL_NAME_PATTERN = r"\Apenguin(\d{1,18})_trip(\d{1,18})_final\.csv\z"
_SNAPSHOT_NAME_FORMAT = "penguin%02d_trip%d_%s"


def _extract_file_name_number(pattern: str, group: int) -> Column:
    return F.regexp_extract("file_name", pattern, group).try_cast("bigint")


def is_logger_file() -> Column:
    """Return true if ``file_name`` looks like a raw export, even without valid track keys."""
    return F.col("file_name").startswith(LOGGER_PREFIX) & F.col("file_name").endswith(
        LOGGER_SUFFIX
    )


def parse_logger_track() -> dict[str, Column]:
    """Extract the animal and trip from a raw export's ``file_name``; null if it does not match."""
    return {
        "peng_number": _extract_file_name_number(_TRACK_NAME_PATTERN, 2),
        "trip": _extract_file_name_number(_TRACK_NAME_PATTERN, 1),
    }


def is_final_file() -> Column:
    """Return true if ``file_name`` matches the pattern for a track's archived final stage."""
    return F.col("file_name").rlike(_FINAL_NAME_PATTERN)


def parse_final_track() -> dict[str, Column]:
    """Extract the animal and trip from the ``file_name`` of an archived final stage."""
    return {
        "peng_number": _extract_file_name_number(_FINAL_NAME_PATTERN, 1),
        "trip": _extract_file_name_number(_FINAL_NAME_PATTERN, 2),
    }


def track_label() -> Column:
    """Build the track label used in datasets and charts, such as ``peng5-trip1``."""
    return F.concat(F.lit("peng"), "peng_number", F.lit("-trip"), "trip").alias(
        "pengs_trips"
    )


def snapshot_name(stage: Column) -> Column:
    """Build the name of a track's stage snapshot, such as ``penguin05_trip1_step2``."""
    return F.format_string(_SNAPSHOT_NAME_FORMAT, "peng_number", "trip", stage)
