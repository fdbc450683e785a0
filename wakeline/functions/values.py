"""Column helpers for validating values and filtering by depth and study area."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Depth threshold in metres. Shallower readings count as surface travel, all others as fishing.
FISHING_DEPTH = 5.0

# Bounding box of the study map in degrees. Positions at or west of WEST are outliers.
WEST = -61.4
EAST = -60.7
SOUTH = -63.2
NORTH = -62.9


def is_finite(name: str) -> Column:
    """True where the column is neither NaN nor infinite. Uses a range to allow predicate pushdown."""
    return F.expr(f"`{name}` > double('-inf') AND `{name}` < double('inf')")


def all_finite(names: Iterable[str]) -> Column:
    """True where every named column is finite."""
    return reduce(operator.and_, map(is_finite, names))


def finite_or_null(name: str) -> Column:
    """Return the column with NaN and infinite values replaced by null."""
    return F.when(is_finite(name), F.col(name))


def is_valid_latitude(value: Column) -> Column:
    """True within [-90, 90]. GPS receivers without a lock report values far outside this range."""
    return value.between(-90.0, 90.0)


def valid_or_null(name: str) -> Column:
    """Return a measurement column with invalid values replaced by null."""
    return (
        F.when(is_valid_latitude(F.col(name)), F.col(name))
        if name == "lat"
        else finite_or_null(name)
    )


def has_position() -> Column:
    """True for a GPS fix with a finite longitude and a valid latitude."""
    return is_finite("lon") & is_valid_latitude(F.col("lat"))


def has_time() -> Column:
    """True for a GPS fix with a non-null timestamp."""
    return F.col("datetime").isNotNull()


def at_surface(fishing_depth: float = FISHING_DEPTH) -> Column:
    """True for a finite depth less than ``fishing_depth``, including negatives from sensor drift."""
    return (F.col("depth") > -math.inf) & (F.col("depth") < fishing_depth)


def is_fishing(fishing_depth: float = FISHING_DEPTH) -> Column:
    """True for a finite depth of at least ``fishing_depth``."""
    return (F.col("depth") >= fishing_depth) & (F.col("depth") < math.inf)


def in_study_area(west: float = WEST) -> Column:
    """True for a finite longitude east of the western boundary."""
    return (F.col("lon") > west) & (F.col("lon") < math.inf)


def on_study_map() -> Column:
    """True for a position inside the bounding box of the study map."""
    return (
        (F.col("lon") > WEST)
        & (F.col("lon") <= EAST)
        & F.col("lat").between(SOUTH, NORTH)
    )


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each expression with its keyword, for use in ``select`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]
