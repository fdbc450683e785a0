"""Filter implausible fixes with a speed limit, then the three-sigma rule on speed and temperature."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.statistics import sample_stddev
from wakeline.functions.values import at_surface, has_time, alias_columns, valid_or_null
from wakeline.operators.kinematics import surface_tracks, with_speeds
from wakeline.operators.ordered import OrderedGroups
from wakeline.operators.skew import GroupTable
from wakeline.schema import MEASUREMENT_COLUMNS, TRACK_KEYS

# Speeds in km/h that no animal reaches: the default limit, and a looser one for comparison.
SPEED_LIMIT = 60
LAX_SPEED_LIMIT = 72

# Values at least this many sample standard deviations from their track's mean are outliers.
SIGMAS = 3.0

# Status codes for the ``passed`` column. Each equals the number of cleaning rules the hop passed.
NO_SPEED, STILL, TOO_FAST, SPEED_OUTLIER, TEMP_OUTLIER, CLEAN = range(6)


def is_moving(speed_limit: float = SPEED_LIMIT) -> Column:
    """Return true where the speed is nonzero and below the limit."""
    return (F.col("speed") != 0) & (F.col("speed") < speed_limit)


def is_outlier(
    value: str, mean: str = "mean", sd: str = "sd", sigmas: float = SIGMAS
) -> Column:
    """Return true where the value is at least ``sigmas`` standard deviations from the mean.

    The bounds are inclusive, so every value of a constant group is flagged. A single value has no
    standard deviation and is never flagged.
    """
    margin = f"{sigmas}D * {sd}"
    return F.expr(
        f"({value} >= {mean} + {margin} OR {value} <= {mean} - {margin}) IS TRUE"
    )


def with_outlier_flag(
    groups: OrderedGroups, column: str, condition: Column, sigmas: float = SIGMAS
) -> OrderedGroups:
    """Apply the sigma rule to ``column`` over the rows of each group that match ``condition``.

    Adds their ``mean`` and ``sd``, and the ``outlier`` flag, which is false for the other rows.
    """
    value = F.when(condition, F.col(column))
    # Force sd to exactly 0 for constant groups; merging partial aggregates can leave rounding error.
    sd = "sd * if(_least = _greatest, 0, 1)"
    return (
        groups.with_totals(
            mean=F.avg(value),
            sd=F.stddev_samp(value),
            _least=F.min(value),
            _greatest=F.max(value),
        )
        .with_columns(
            sd=F.expr(sd),
            outlier=value.isNotNull() & is_outlier(column, "mean", sd, sigmas),
        )
        .drop("_least", "_greatest")
    )


def with_speed_outliers(
    hops: OrderedGroups, speed_limit: float = SPEED_LIMIT
) -> OrderedGroups:
    """Flag speed outliers among each track's moving hops. See ``with_outlier_flag``."""
    return with_outlier_flag(hops, "speed", is_moving(speed_limit))


def with_cleaning_status(
    hops: OrderedGroups,
    speed_limit: float = SPEED_LIMIT,
    sigmas: float = SIGMAS,
    name: str = "passed",
) -> OrderedGroups:
    """Add each hop's cleaning status, from ``NO_SPEED`` to ``CLEAN``, as the column ``name``.

    Each sigma rule applies only to the hops that passed the preceding rules. Speeds are not
    recomputed after removals.
    """
    speed, status = F.col("speed"), F.col(name)
    speed_status = (
        F.when(speed.isNull(), NO_SPEED)
        .when(speed == 0, STILL)
        .when(speed >= speed_limit, TOO_FAST)
        .otherwise(CLEAN)
    )
    hops = hops.with_columns(**{name: speed_status})
    for column, outlier_status in (("speed", SPEED_OUTLIER), ("temp", TEMP_OUTLIER)):
        hops = (
            with_outlier_flag(hops, column, status == CLEAN, sigmas)
            .with_columns(
                **{name: F.when(F.col("outlier"), outlier_status).otherwise(status)}
            )
            .drop("mean", "sd", "outlier")
        )
    return hops


def clean_surface_fixes(
    surface: OrderedGroups, speed_limit: float = SPEED_LIMIT, sigmas: float = SIGMAS
) -> OrderedGroups:
    """Return the surface fixes that pass every cleaning rule, with their hop columns."""
    flagged = with_cleaning_status(with_speeds(surface), speed_limit, sigmas)
    return flagged.where(F.col("passed") == CLEAN).drop("passed")


def clean_tracks(fixes: DataFrame) -> OrderedGroups:
    """Clean a table of typed fixes with the default rules."""
    return clean_surface_fixes(surface_tracks(fixes))


def count_removals(fixes: DataFrame) -> DataFrame:
    """Count, per track, the fixes removed by each cleaning rule and the fixes that remain."""
    statuses = {
        "n_no_speed": NO_SPEED,
        "n_still": STILL,
        "n_too_fast": TOO_FAST,
        "n_speed_outliers": SPEED_OUTLIER,
        "n_temp_outliers": TEMP_OUTLIER,
        "n_clean": CLEAN,
    }
    fix_counts = fixes.groupBy(*TRACK_KEYS).agg(
        *alias_columns(
            n_fixes=F.count("*"),
            n_timed=F.count("datetime"),
            n_surface=F.count_if(has_time() & at_surface()),
        )
    )
    hop_counts = (
        with_cleaning_status(with_speeds(surface_tracks(fixes)).keep("speed", "temp"))
        .rows.groupBy(*TRACK_KEYS)
        .agg(
            F.count("*").alias("n_hops"),
            *(
                F.count_if(F.col("passed") == status).alias(name)
                for name, status in statuses.items()
            ),
        )
    )
    return (
        fix_counts.join(hop_counts, list(TRACK_KEYS), "left")
        .fillna(0, ["n_hops", *statuses])
        .selectExpr(
            *TRACK_KEYS,
            "n_fixes",
            "n_fixes - n_timed AS n_no_time",
            "n_timed - n_surface AS n_not_surface",
            "n_surface - n_hops AS n_incomplete",
            *statuses,
        )
    )


def compare_speed_limits(
    fixes: DataFrame, limits: Sequence[int] = (SPEED_LIMIT, LAX_SPEED_LIMIT)
) -> DataFrame:
    """Summarise the cleaning results per track and speed limit. Hops are computed only once."""
    hops = with_speeds(surface_tracks(fixes)).keep("speed", "temp")
    summaries = []
    for limit in limits:
        hops = with_cleaning_status(hops, limit, name=f"passed_{limit}")
        clean_speed = F.when(F.col(f"passed_{limit}") == CLEAN, F.col("speed"))
        summary = alias_columns(
            n_moving=F.count_if(is_moving(limit)),
            n_clean=F.count(clean_speed),
            mean_speed=F.avg(clean_speed),
            max_speed=F.max(clean_speed),
        )
        summaries.append(F.struct(*summary))
    per_track = hops.rows.groupBy(*TRACK_KEYS).agg(
        F.array(*summaries).alias("outcomes")
    )
    exploded_limits = F.posexplode(F.lit(list(limits)).cast("array<bigint>")).alias(
        "at", "speed_limit"
    )
    return (
        fixes.select(*TRACK_KEYS)
        .distinct()
        .join(per_track, list(TRACK_KEYS), "left")
        .select("*", exploded_limits)
        .withColumn("outcome", F.get("outcomes", "at"))
        .select(*TRACK_KEYS, "speed_limit", "outcome.*")
        .fillna(0, ["n_moving", "n_clean"])
    )


def sigma_bounds(
    fixes: DataFrame,
    columns: Sequence[str] = MEASUREMENT_COLUMNS,
    sigmas: float = SIGMAS,
) -> DataFrame:
    """Return the sigma bounds and outlier count of the surface readings per track and column."""
    surface = fixes.where(at_surface()).select(
        *TRACK_KEYS, "seq", *(valid_or_null(name).alias(name) for name in columns)
    )
    stats, reports = {}, []
    for name in columns:
        mean, sd = f"{name}_mean", f"{name}_sd"
        stats |= {mean: F.avg(name), sd: sample_stddev(F.col(name))}
        report = alias_columns(
            column_name=F.lit(name),
            n_values=F.count(name),
            mean=F.max(mean),
            sd=F.max(sd),
            low=F.max(mean) - sigmas * F.max(sd),
            high=F.max(mean) + sigmas * F.max(sd),
            n_outliers=F.count_if(is_outlier(name, mean, sd, sigmas)),
        )
        reports.append(F.struct(*report))
    track_stats = surface.groupBy(*TRACK_KEYS).agg(
        *alias_columns(n_rows=F.count("*"), **stats)
    )
    return (
        GroupTable.store(track_stats, TRACK_KEYS)
        .join(surface, spread_by="seq")
        .groupBy(*TRACK_KEYS)
        .agg(F.array(*reports).alias("reports"))
        .select(*TRACK_KEYS, F.inline("reports"))
        .where("n_values > 0")
    )
