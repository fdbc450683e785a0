"""Error metrics for predicted directions: per row, per track and per test run.

Except for ``valid_predictions`` and ``first_values``, the functions expect finite, deduplicated
predictions.
"""

import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.statistics import r2_score, sample_stddev
from wakeline.functions.values import all_finite, is_finite, alias_columns
from wakeline.operators.ranks import top_n_per_group
from wakeline.operators.skew import GroupTable
from wakeline.schema import DEGREES_PER_UNIT, LABEL
from wakeline.session import run_concurrently

RUN_COLUMN = "test_number"
RUN_TRACK_KEYS = (RUN_COLUMN, "pengs_trips")
PREDICTION_COLUMN = "direction_pred"
TRACK_METRICS = (
    "mae",
    "mse",
    "mape",
    "rmse",
    "mae_deg",
    "mse_deg",
    "mape_deg",
    "rmse_deg",
)

# Lower bound on the MAPE denominator, so a label of 0 gives a very large but finite error.
MAPE_EPSILON = sys.float_info.epsilon

N_WORST_TRACKS = 10


def valid_predictions(predictions: DataFrame) -> DataFrame:
    """Keep the rows with a finite label and prediction, and drop exact duplicates."""
    return predictions.where(all_finite([LABEL, PREDICTION_COLUMN])).distinct()


def absolute_error(scale: float = 1.0) -> Column:
    """Return the absolute difference between label and prediction, without angular wraparound."""
    return F.abs(F.col(LABEL) * scale - F.col(PREDICTION_COLUMN) * scale)


def error_degrees() -> Column:
    """Return the absolute error in degrees."""
    return DEGREES_PER_UNIT * absolute_error()


def circular_error() -> Column:
    """Return the shortest angular distance between label and prediction, in degrees."""
    angle = error_degrees() % 360
    return F.least(angle, 360 - angle)


def degree_errors() -> dict[str, Column]:
    """Return aggregate expressions for the row count, and the MAE and RMSE in degrees."""
    error = error_degrees()
    rmse = F.sqrt(F.avg(error * error))
    return {"n_rows": F.count("*"), "mae_deg": F.avg(error), "rmse_deg": rmse}


def r2() -> Column:
    """Return an aggregate expression for the predictions' coefficient of determination."""
    return r2_score(F.col(LABEL), F.col(PREDICTION_COLUMN))


def track_metrics(predictions: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Compute MAE, MSE, MAPE and RMSE in units and degrees, plus ``extra_aggs``, per run and track."""
    metrics = {"n_rows": F.count("*")}
    for suffix, scale in (("", 1.0), ("_deg", DEGREES_PER_UNIT)):
        error = absolute_error(scale)
        divisor = F.greatest(F.abs(F.col(LABEL) * scale), F.lit(MAPE_EPSILON))
        metrics |= {
            f"mae{suffix}": F.avg(error),
            f"mse{suffix}": F.avg(error * error),
            f"mape{suffix}": 100 * F.avg(error / divisor),
            f"rmse{suffix}": F.sqrt(F.avg(error * error)),
        }
    return predictions.groupBy(*RUN_TRACK_KEYS).agg(
        *alias_columns(**metrics, **extra_aggs)
    )


def run_scores(predictions: DataFrame) -> DataFrame:
    """Compute the row count and R2 of each run."""
    return predictions.groupBy(RUN_COLUMN).agg(
        *alias_columns(n_rows=F.count("*"), r2=r2())
    )


def run_and_total_scores(predictions: DataFrame) -> DataFrame:
    """Return ``run_scores`` plus ``r2_total``, the R2 pooled over all runs."""
    return run_scores(predictions).withColumn(
        "r2_total", predictions.agg(r2()).scalar()
    )


def with_errors(predictions: DataFrame, id_column: str = "row_id") -> DataFrame:
    """Add the row-level error, track-level metrics and run-level R2 to each prediction.

    ``predictions`` is read three times and should be materialized or cached.
    """
    track_table, run_table = run_concurrently(
        predictions.sparkSession,
        lambda: GroupTable.store(track_metrics(predictions), RUN_TRACK_KEYS),
        lambda: GroupTable.store(run_scores(predictions), [RUN_COLUMN]),
    )
    row_errors = alias_columns(
        ae=absolute_error(),
        direction_deg=F.col(LABEL) * DEGREES_PER_UNIT,
        direction_pred_deg=F.col(PREDICTION_COLUMN) * DEGREES_PER_UNIT,
        ae_deg=absolute_error(DEGREES_PER_UNIT),
    )
    joined = run_table.join(
        track_table.join(predictions, spread_by=id_column), spread_by=id_column
    )
    other_columns = (name for name in predictions.columns if name != RUN_COLUMN)
    return joined.select(RUN_COLUMN, *other_columns, *row_errors, *TRACK_METRICS, "r2")


def first_values(predictions: DataFrame) -> DataFrame:
    """Return the first finite label, prediction and error per run and track, by ``row_id``."""

    def first_where(value: Column, condition: Column) -> Column:
        return F.min_by(value, F.when(condition, F.col("row_id")))

    return predictions.groupBy(*RUN_TRACK_KEYS).agg(
        *alias_columns(
            first_row_id=F.min("row_id"),
            direction=first_where(F.col(LABEL), is_finite(LABEL)),
            direction_pred=first_where(
                F.col(PREDICTION_COLUMN), is_finite(PREDICTION_COLUMN)
            ),
            ae=first_where(absolute_error(), all_finite([LABEL, PREDICTION_COLUMN])),
        )
    )


def circular_errors(predictions: DataFrame) -> DataFrame:
    """Compute the circular MAE and RMSE of each run, alongside the unwrapped MAE."""
    circular = circular_error()
    return predictions.groupBy(RUN_COLUMN).agg(
        *alias_columns(
            n_rows=F.count("*"),
            n_wrapped=F.count_if(absolute_error() > 1),
            mae_deg=F.avg(error_degrees()),
            circular_mae_deg=F.avg(circular),
            circular_rmse_deg=F.sqrt(F.avg(circular * circular)),
        )
    )


def error_stability(predictions: DataFrame) -> DataFrame:
    """Compute each track's MAE variation across runs and the MAE of the ensemble mean."""
    across_runs = (
        predictions.groupBy(*RUN_TRACK_KEYS)
        .agg(F.avg(error_degrees()).alias("error"))
        .groupBy("pengs_trips")
        .agg(
            *alias_columns(
                n_runs=F.count("*"),
                mae_deg_mean=F.avg("error"),
                mae_deg_sd=sample_stddev(F.col("error")),
                mae_deg_min=F.min("error"),
                mae_deg_max=F.max("error"),
            )
        )
    )
    ensemble = (
        predictions.groupBy("pengs_trips", "row_id")
        .agg(F.avg(F.col(LABEL) - F.col(PREDICTION_COLUMN)).alias("miss"))
        .groupBy("pengs_trips")
        .agg((DEGREES_PER_UNIT * F.avg(F.abs("miss"))).alias("ensemble_mae_deg"))
    )
    return across_runs.join(ensemble, "pengs_trips")


def worst_tracks(predictions: DataFrame, top_n: int = N_WORST_TRACKS) -> DataFrame:
    """Return the ``top_n`` tracks with the highest MAE per run. Each task emits only its local top N."""
    errors = predictions.groupBy(*RUN_TRACK_KEYS).agg(*alias_columns(**degree_errors()))
    worst = top_n_per_group(
        errors, RUN_COLUMN, [F.round("mae_deg", 6).desc(), "pengs_trips"], top_n
    )
    return worst.select(
        RUN_COLUMN, F.col("place").cast("bigint"), "pengs_trips", "n_rows", "mae_deg"
    )
