"""Row-level audit trail of the cleaning status and derived values of every fix."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.values import at_surface, has_time, alias_columns
from wakeline.operators.cleaning import CLEAN, SIGMAS, SPEED_LIMIT, with_cleaning_status
from wakeline.operators.features import with_features
from wakeline.operators.kinematics import with_speeds
from wakeline.operators.ordered import PrecedingAggregate, OrderedGroups
from wakeline.schema import TIME_ORDER, TRACK_KEYS

# Status labels for complete surface fixes, indexed by the number of cleaning rules passed.
HOP_STATUSES = (
    "no_speed",
    "still",
    "too_fast",
    "speed_outliers",
    "temp_outliers",
    "clean",
)


def trace_fixes(
    fixes: DataFrame, speed_limit: float = SPEED_LIMIT, sigmas: float = SIGMAS
) -> DataFrame:
    """Return each fix with its row number in the track, its status (``fate``) and derived values.

    ``row_no`` counts from 0 in time order, with null timestamps last. The status is ``no_time``,
    ``not_surface``, ``incomplete`` or one of ``HOP_STATUSES``. A rejected fix keeps the speed used
    to evaluate it, and only clean fixes have features. No rows are dropped, so all steps share one
    sort and nothing has to be joined back.
    """
    is_surface = has_time() & at_surface()
    is_clean = F.col("passed") == CLEAN
    tracks = OrderedGroups.of(fixes, TRACK_KEYS, TIME_ORDER).with_earlier(
        place=PrecedingAggregate.count()
    )
    hops = with_speeds(tracks, is_surface)
    counted = hops.with_totals(n_fixes=F.count("*"), n_timed=F.count("datetime"))
    traced = with_features(with_cleaning_status(counted, speed_limit, sigmas), is_clean)

    status = (
        F.when(
            F.col("delta_micros").isNotNull(),
            F.lit(list(HOP_STATUSES))[F.col("passed")],
        )
        .when(is_surface, "incomplete")
        .when(has_time(), "not_surface")
        .otherwise("no_time")
    )
    # Null timestamps sort first; rotate the row numbers to put them last.
    row_no = (F.col("place") + F.col("n_timed")) % F.col("n_fixes")
    features = ("temp_gradient", "time_travel", "direction")
    return traced.rows.select(
        "seq",
        *TRACK_KEYS,
        *alias_columns(row_no=row_no, fate=status),
        "speed",
        *(F.when(is_clean, F.col(name)).alias(name) for name in features),
    )
