"""Model evaluation queries on the ``predictions`` table of repeated test runs."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators import error_charts, evaluation
from wakeline.plans.reports import write_evaluation
from wakeline.sources.scratch import new_scratch_path
from wakeline.sources.tables import read_table


def _read_usable_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.valid_predictions(read_table(spark, tables_dir, "predictions"))


def prediction_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each prediction with its error, its track's metrics and its run's R2."""
    return write_evaluation(
        _read_usable_predictions(spark, tables_dir),
        new_scratch_path(spark, "evaluation"),
    )


def track_error_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute MAE, MSE, MAPE and RMSE per run and track, sorted by track for plotting."""
    metrics_df = evaluation.track_metrics(_read_usable_predictions(spark, tables_dir))
    return metrics_df.orderBy("pengs_trips", "test_number")


def run_r2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the coefficient of determination (R2) per run and across all runs."""
    return evaluation.run_and_total_scores(_read_usable_predictions(spark, tables_dir))


def first_prediction_per_track(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the first finite label, prediction and error for each run and track."""
    return evaluation.first_values(read_table(spark, tables_dir, "predictions"))


def circular_error_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute circular errors per run, which linear errors overstate near the 180-degree wraparound."""
    return evaluation.circular_errors(_read_usable_predictions(spark, tables_dir))


def track_error_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each track's error variability across runs and the error of an averaged ensemble."""
    return evaluation.error_stability(_read_usable_predictions(spark, tables_dir))


def worst_tracks_per_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the ten tracks with the highest MAE in each run."""
    return evaluation.worst_tracks(_read_usable_predictions(spark, tables_dir))


def error_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute box plot statistics for each error metric across all runs."""
    return error_charts.error_boxes(_read_usable_predictions(spark, tables_dir))


def error_box_stats_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute box plot statistics of the per-track errors in each run."""
    return error_charts.error_boxes_by_run(_read_usable_predictions(spark, tables_dir))


def error_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute approximate quantiles of the row-level errors in each run."""
    return error_charts.approximate_error_quantiles(
        _read_usable_predictions(spark, tables_dir)
    )


def prediction_scatter_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute a 2D histogram of predicted versus actual values for each run."""
    return error_charts.scatter_grid(_read_usable_predictions(spark, tables_dir))


def prediction_scatter_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return an unbiased sample of each run's points for a predicted versus actual scatter plot."""
    return error_charts.scatter_sample(_read_usable_predictions(spark, tables_dir))
