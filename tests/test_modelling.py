"""Test the model training jobs: holdout accuracy, saved outputs and resuming training."""

import math

import numpy as np
import pandas as pd
import pytest

from tests.comparison import assert_same_rows, run_sql
from tests.least_squares import load_complete_features, linear_r2, r2
from tests.odd_tables import generate_labelled_rows, write_tables
from wakeline.queries import logger, logger_sql, models
from wakeline.sources.sinks import read_result
from wakeline.sources.tables import read_table

PREDICTION_COLUMNS = ("row_id", "direction_pred")


@pytest.fixture
def feature_rows(spark, medium_dir):
    return read_table(spark, medium_dir, "feature_rows")


def r2_gain_over_linear(predictions: pd.DataFrame, folder: str) -> float:
    predictions = predictions.set_index("row_id").sort_index()
    pdf = load_complete_features(folder).loc[predictions.index]
    is_test = (predictions.split == "test").values
    return r2(pdf.direction[is_test], predictions.direction_pred[is_test]) - linear_r2(
        pdf, is_test
    )


@pytest.mark.parametrize(
    "query", [models.network_direction_fit, models.boosted_trees_direction]
)
@pytest.mark.parametrize("size", [1, 3])
def test_predictions_are_finite_for_tiny_datasets(spark, tmp_path, query, size):
    rows = query(
        spark, write_tables(tmp_path, feature_rows=generate_labelled_rows(size))
    ).collect()
    assert len(rows) == size and all(math.isfinite(row.direction_pred) for row in rows)


def test_extended_grid_search_fits_only_new_candidates(spark, medium_dir):
    ranking = (
        models.custom_grid_search(spark, medium_dir)
        .orderBy("rank_test_score")
        .collect()
    )
    baseline = linear_r2(load_complete_features(medium_dir))
    assert [row.rank_test_score for row in ranking] == [1, 2, 3, 4, 5, 6]
    assert all(row.run_number == 1 + (row.activation == "relu") for row in ranking)
    assert ranking[0].hidden_size == 20 and ranking[0].mean_test_score > baseline + 0.15
    assert all(
        r.mean_test_score < baseline + 0.02
        for r in ranking
        if r.activation == "identity"
    )


def test_training_curve_is_empty_below_twenty_rows(spark, tmp_path):
    tables_dir = write_tables(tmp_path, feature_rows=generate_labelled_rows(19))
    assert models.network_training_curve(spark, tables_dir).isEmpty()


def test_search_scores_every_candidate_and_saves_best_model(
    spark, medium_dir, shared_dir
):
    existing_dirs = set(shared_dir.glob("search-*"))
    ranking = (
        models.direction_model_tuning(spark, medium_dir)
        .toPandas()
        .sort_values("candidate")
    )
    fold_scores = np.stack(ranking.fold_scores)
    mean_scores = ranking.mean_test_score.to_numpy()
    baseline = linear_r2(load_complete_features(medium_dir))
    assert ranking.candidate.tolist() == list(range(243)) and fold_scores.shape == (
        243,
        5,
    )
    assert mean_scores == pytest.approx(fold_scores.mean(axis=1))
    assert ranking.std_test_score.to_numpy() == pytest.approx(fold_scores.std(axis=1))
    assert ranking.rank_test_score.tolist() == [
        1 + (mean_scores > score).sum() for score in mean_scores
    ]
    assert mean_scores.max() > baseline + 0.15
    assert mean_scores[ranking.activation == "identity"].max() < baseline + 0.02

    (output_dir,) = set(shared_dir.glob("search-*")) - existing_dirs
    best = read_result(spark, f"{output_dir}/winners", "json").first()
    (model,) = read_result(spark, f"{output_dir}/model").collect()
    assert (
        best["best_candidate"] == mean_scores.argmax()
        and len(best["all_scores"]) == 243
    )
    assert (model.activation, len(model.units)) == (
        best["activation"],
        best["hidden_size"],
    )


def test_repeated_runs_share_test_split_but_differ_in_predictions(spark, medium_dir):
    predictions = models.direction_model_repeated_tests(spark, medium_dir).toPandas()
    runs = [run.sort_values("row_id") for _, run in predictions.groupby("test_number")]
    in_area_pdf = load_complete_features(medium_dir).query("lon > -61.4")
    assert sorted(set(predictions.test_number)) == list(range(1, 11))
    assert all(run.row_id.tolist() == in_area_pdf.index.tolist() for run in runs)
    assert len({tuple(run.split) for run in runs}) == 1
    assert len({tuple(run.direction_pred) for run in runs}) == 10
    assert np.mean([r2_gain_over_linear(run, medium_dir) for run in runs]) > 0.15


def test_study_on_malformed_files_reports_counts_and_scores_for_every_run(
    spark, odd_dir
):
    counts_sql = f"""SELECT count(*), count(DISTINCT (peng_number, trip)), count(temp_gradient),
        ceil(count(*) / 4)::INT FROM ({logger_sql.LATEST_TRACKS}) WHERE lon > -61.4"""
    results = logger.study_end_to_end(spark, odd_dir).collect()
    assert [row[1:5] for row in results] == run_sql(counts_sql, odd_dir)[1] * 10
    assert results[0].r2_total == pytest.approx(np.mean([row.r2 for row in results]))


def test_search_and_repeated_tests_exclude_incomplete_rows(spark, odd_dir):
    pdf = load_complete_features(odd_dir)
    mean_scores = [
        row.mean_test_score
        for row in models.direction_model_tuning(spark, odd_dir).collect()
    ]
    assert len(mean_scores) == 243 and max(mean_scores) > linear_r2(pdf) + 0.15
    predictions = models.direction_model_repeated_tests(spark, odd_dir).toPandas()
    assert (
        sorted(predictions.row_id) == pdf.query("lon > -61.4").index.repeat(10).tolist()
    )
    assert np.isfinite(predictions.direction_pred).all()


def test_study_on_empty_input_reports_every_run(spark, empty_dir):
    results_df = logger.study_end_to_end(spark, empty_dir).select(
        "test_number", "n_rows", "r2"
    )
    assert_same_rows(results_df, [(run, 0, None) for run in range(1, 11)])
