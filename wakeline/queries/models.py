"""Queries that train and apply direction models, on ``feature_rows`` and ``saved_models``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.learning import forecasts, linear, scoring
from wakeline.learning.baselines import persistence_errors
from wakeline.learning.grid import PARAM_GRID
from wakeline.learning.network import get_first_valid_network
from wakeline.learning.sittings import Budget
from wakeline.operators.dataset import complete_rows
from wakeline.operators.search_results import learning_curves
from wakeline.plans import modelling
from wakeline.plans.datasets import split_dataset
from wakeline.plans.pipelines import export_network
from wakeline.plans.reports import write_model_predictions
from wakeline.plans.selection import select_model
from wakeline.sources.scratch import new_scratch_path
from wakeline.sources.sinks import create_small_df
from wakeline.sources.tables import read_table

_PREDICTION_COLUMNS = ("row_id", "split", "direction", "direction_pred")
_SCORE_COLUMNS = ("fold_scores", "mean_test_score", "std_test_score", "rank_test_score")

_NARROW_GRID = {
    "activation": ("identity", "tanh"),
    "alpha": (0.001,),
    "hidden_size": (2, 20),
    "learning_rate_init": (0.005,),
    "solver": ("adam",),
}
_WIDENED_GRID = _NARROW_GRID | {"activation": ("identity", "tanh", "relu")}
_SOLVER_GRID = {
    "hidden_size": (10,),
    "learning_rate_init": (0.01, 0.001),
    "solver": ("sgd", "adam"),
}
_FIRST_RUN_BUDGET = Budget(jobs=4)


def _read_feature_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feature_rows")


def _read_saved_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "saved_models")


def direction_persistence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute per-track errors of the persistence baseline, which repeats the last direction."""
    return persistence_errors(_read_feature_rows(spark, tables_dir))


def linear_direction_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the linear direction model and return its coefficients for each penalty in the grid."""
    return modelling.fit_linear(
        _read_feature_rows(spark, tables_dir), new_scratch_path(spark, "linear")
    )


def linear_direction_cv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-validate the linear model, which serves as the baseline for the networks."""
    return linear.cross_validate(complete_rows(_read_feature_rows(spark, tables_dir)))


def network_direction_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit one network and return its predictions for the training set and the 25% holdout."""
    features_df = _read_feature_rows(spark, tables_dir)
    return modelling.fit_network(
        features_df, new_scratch_path(spark, "network")
    ).select(*_PREDICTION_COLUMNS)


def track_holdout_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare a network's errors on held-out rows of training tracks and on held-out tracks."""
    features_df = _read_feature_rows(spark, tables_dir)
    return modelling.compare_holdouts(features_df, new_scratch_path(spark, "holdouts"))


def network_training_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return a network's training error and validation score per epoch, up to early stopping."""
    features_df = _read_feature_rows(spark, tables_dir)
    return modelling.train_with_curve(features_df, new_scratch_path(spark, "training"))


def boosted_trees_direction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit boosted trees and return their predictions for the training set and the 25% holdout."""
    features_df = _read_feature_rows(spark, tables_dir)
    return modelling.fit_trees(features_df, new_scratch_path(spark, "trees")).select(
        *_PREDICTION_COLUMNS
    )


def direction_model_tuning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the grid search and return each candidate's cross-validation scores and rank."""
    search = modelling.tune_network(
        _read_feature_rows(spark, tables_dir), new_scratch_path(spark, "search")
    )
    return search.ranking.select("candidate", *PARAM_GRID, *_SCORE_COLUMNS)


def custom_grid_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search a small grid, extend it in a second run, and return each candidate's scores and run."""
    features_df = _read_feature_rows(spark, tables_dir)
    output_dir = new_scratch_path(spark, "custom-search")
    modelling.tune_network(features_df, output_dir, _NARROW_GRID)
    ranking = modelling.tune_network(features_df, output_dir, _WIDENED_GRID).ranking
    has_enough_rows = complete_rows(features_df).count() >= modelling.MIN_SCORED_ROWS
    return ranking.where(F.lit(has_enough_rows)).select(
        *PARAM_GRID, "run_number", *_SCORE_COLUMNS
    )


def search_learning_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the learning curve of each fit in a solver search that is paused once mid-fit."""
    features_df = _read_feature_rows(spark, tables_dir)
    output_dir = new_scratch_path(spark, "paused-search")
    modelling.tune_network(
        features_df, output_dir, _SOLVER_GRID, budget=_FIRST_RUN_BUDGET
    )
    search = modelling.tune_network(features_df, output_dir, _SOLVER_GRID)
    return learning_curves(search.fit_log, _SOLVER_GRID)


def model_family_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return out-of-fold predictions and ranks for the linear, boosted-tree and network models."""
    selection = select_model(
        _read_feature_rows(spark, tables_dir), new_scratch_path(spark, "selection")
    )
    # The ranking has one row per candidate, so it is small enough to broadcast.
    ranks = F.broadcast(
        selection.ranking.select("candidate", "mean_test_score", "rank_test_score")
    )
    return selection.predictions.join(ranks, "candidate")


def direction_model_repeated_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the predictions of ten networks that differ only in their initial weights."""
    dataset = split_dataset(_read_feature_rows(spark, tables_dir))
    test_runs = modelling.repeat_tests(
        dataset, new_scratch_path(spark, "repeated-tests")
    )
    predictions = modelling.predict_runs(
        complete_rows(dataset.rows), test_runs.networks
    )
    return predictions.select("test_number", *_PREDICTION_COLUMNS)


def saved_model_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the direction of each row with every valid saved network."""
    features_df = _read_feature_rows(spark, tables_dir)
    models = _read_saved_models(spark, tables_dir)
    return write_model_predictions(
        features_df, models, new_scratch_path(spark, "scoring")
    )


def exported_model_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score rows with the first valid saved network, exported and reloaded as a PipelineModel."""
    model = export_network(
        _read_saved_models(spark, tables_dir), new_scratch_path(spark, "export")
    )
    if model is None:
        return create_small_df(spark, [], "row_id bigint, direction_pred double")
    return model.transform(_read_feature_rows(spark, tables_dir)).select(
        "row_id", "direction_pred"
    )


def saved_model_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank the saved networks by their error on the labelled rows."""
    return scoring.rank_models(
        _read_feature_rows(spark, tables_dir), _read_saved_models(spark, tables_dir)
    )


def saved_model_feature_reliance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the importance of each of the four features for the first valid saved network."""
    network = get_first_valid_network(_read_saved_models(spark, tables_dir))
    return scoring.compute_feature_importance(
        _read_feature_rows(spark, tables_dir), network
    )


def trajectory_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast the next hour of each track with the first valid saved network."""
    network = get_first_valid_network(_read_saved_models(spark, tables_dir))
    return forecasts.forecast_tracks(_read_feature_rows(spark, tables_dir), network)


def trajectory_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backtest the first valid saved network's forecasts against the recorded tracks."""
    network = get_first_valid_network(_read_saved_models(spark, tables_dir))
    return forecasts.backtest_forecasts(_read_feature_rows(spark, tables_dir), network)
