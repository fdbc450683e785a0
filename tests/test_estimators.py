"""Tests for the ``pyspark.ml`` stages and model selection on shared cross-validation folds."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import PolynomialExpansion
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, run_sql
from tests.least_squares import load_complete_features, linear_r2, r2
from tests.odd_tables import generate_labelled_rows, logger_file_lines, write_tables
from tests.test_file_jobs import write_files
from wakeline.cli import main
from wakeline.learning.estimators import (
    FeatureScaler,
    NetworkRegressor,
    R2Evaluator,
    RidgeRegressor,
)
from wakeline.operators.dataset import FOLDS, complete_rows
from wakeline.plans.pipelines import export_network
from wakeline.plans.season import score_files
from wakeline.plans.selection import FAMILIES, load_selected_model, select_model
from wakeline.queries import logger_sql
from wakeline.queries.models import model_family_selection
from wakeline.schema import FEATURES
from wakeline.sources.landing import Landing
from wakeline.sources.sinks import read_result
from wakeline.sources.tables import read_table

PREDICTION_COLUMNS = ("row_id", "direction_pred")


@pytest.fixture(scope="module")
def rows(spark, medium_dir):
    return read_table(spark, medium_dir, "feature_rows")


@pytest.fixture(scope="module")
def selected(rows, tmp_path_factory):
    """Run model selection and return the output folder, result and models captured before saving."""
    folder = str(tmp_path_factory.mktemp("selection"))
    fitted_models = {}
    original_save = PipelineModel.save

    def capture_and_save(model, path):
        fitted_models[path.split("/")[-2]] = model
        original_save(model, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(PipelineModel, "save", capture_and_save)
        return folder, select_model(rows, folder), fitted_models


def test_pipeline_with_builtin_stage_fits_saves_and_loads(rows, medium_dir, tmp_path):
    stages = [
        FeatureScaler(outputCol="scaled"),
        PolynomialExpansion(inputCol="scaled", outputCol="features"),
        NetworkRegressor(activation="tanh", hiddenSize=10),
    ]
    Pipeline(stages=stages).save(f"{tmp_path}/unfitted")
    model = Pipeline.load(f"{tmp_path}/unfitted").fit(rows)
    model.save(f"{tmp_path}/fitted")
    loaded = PipelineModel.load(f"{tmp_path}/fitted")
    before, after = (m.transform(rows) for m in (model, loaded))
    assert_same_rows(
        after.select(*PREDICTION_COLUMNS),
        before.select(*PREDICTION_COLUMNS),
        tolerance=0,
    )
    assert np.shape(loaded.stages[-1].getOrDefault("units")) == (10, 14 + 2)
    assert (
        R2Evaluator().evaluate(after)
        > linear_r2(load_complete_features(medium_dir)) + 0.15
    )


def test_incomplete_rows_are_excluded_from_training_and_get_null_predictions(
    spark, odd_dir
):
    edge_case_df = read_table(spark, odd_dir, "feature_rows")
    stages = [FeatureScaler(handleInvalid="keep"), RidgeRegressor(alpha=0)]
    scaler, ridge_model = Pipeline(stages=stages).fit(edge_case_df).stages
    scored_df = ridge_model.transform(scaler.transform(edge_case_df))
    assert R2Evaluator().evaluate(scored_df) == pytest.approx(
        linear_r2(load_complete_features(odd_dir))
    )
    for row in scored_df.collect():
        has_finite_features = np.isfinite(
            np.array([row[name] for name in FEATURES], float)
        ).all()
        assert (row.direction_pred is not None) == has_finite_features
    with pytest.raises(ValueError, match="no complete row"):
        NetworkRegressor().fit(scaler.transform(edge_case_df.where("lon IS NULL")))
    with pytest.raises(ValueError, match="finite value"):
        FeatureScaler().fit(edge_case_df.where("lon IS NULL"))


def test_training_scan_converts_each_vector_once(spark, capsys):
    vectors = [
        Vectors.dense(1, 2),
        Vectors.dense(np.inf, 0),
        None,
        Vectors.sparse(2, {1: 5}),
    ]
    records = [(row_id, vector, 0.5) for row_id, vector in enumerate(vectors)]
    df = spark.createDataFrame(records, ["row_id", "features", "direction"])
    training_df, inputs = RidgeRegressor()._training_rows(df)
    training_df.explain()
    assert capsys.readouterr().out.count("UDF(") == 1
    assert training_df.select("row_id", *inputs.features).collect() == [
        (0, 1, 2),
        (3, 0, 5),
    ]


def test_evaluator_computes_each_prediction_once_and_skips_missing_values(spark):
    def predict(row_id):
        calls.add(1)
        return {0: None, 1: float("nan")}.get(row_id, row_id + 1.0)

    calls = spark.sparkContext.accumulator(0)
    labelled_df = spark.range(7).withColumn("direction", F.col("id").cast("double"))
    scored_df = labelled_df.withColumn("direction_pred", F.udf(predict, "double")("id"))
    assert R2Evaluator().evaluate(scored_df) == pytest.approx(0.5) and calls.value == 7


def test_fit_with_multiple_param_maps_matches_individual_fits(rows):
    scaled_df = FeatureScaler().fit(rows).transform(rows)
    network = NetworkRegressor(maxPasses=10)
    param_maps = [
        {network.solver: "sgd"},
        {network.hiddenSize: 3, network.maxPasses: 4},
    ]
    for model, params in zip(network.fit(scaled_df, param_maps), param_maps):
        assert model.getOrDefault("units") == network.fit(
            scaled_df, params
        ).getOrDefault("units")


def test_all_families_are_scored_on_same_held_out_folds(selected, medium_dir):
    _, selection, _ = selected
    features_pdf = load_complete_features(medium_dir)
    predictions = selection.predictions.toPandas()
    ranking = {row.candidate: row for row in selection.ranking.collect()}
    means = {name: row.mean_test_score for name, row in ranking.items()}
    assert predictions.groupby("row_id").fold.nunique().max() == 1
    for name, group in predictions.groupby("candidate"):
        scores = [
            r2(fold.direction, fold.direction_pred) for _, fold in group.groupby("fold")
        ]
        assert (
            sorted(group.row_id) == features_pdf.index.tolist()
            and np.ptp(group.fold.value_counts()) <= 1
        )
        assert ranking[name].fold_scores == pytest.approx(scores)
        assert means[name] == pytest.approx(np.mean(scores))
        assert ranking[name].rank_test_score == 1 + sum(
            m > means[name] for m in means.values()
        )
        assert name == "linear" or means[name] > means["linear"] + 0.15

    linear = predictions.query("candidate == 'linear'").sort_values("row_id")
    inputs = features_pdf[list(FEATURES)].to_numpy()
    design = np.column_stack(
        [(inputs - inputs.mean(0)) / inputs.std(0), np.ones(len(inputs))]
    )
    for fold in range(FOLDS):
        is_train = (linear.fold != fold).to_numpy()
        normal_matrix = design[is_train].T @ design[is_train] + np.diag(
            [0.0005] * 4 + [0]
        )
        weights = np.linalg.solve(
            normal_matrix, design[is_train].T @ features_pdf.direction[is_train]
        )
        assert linear.direction_pred[~is_train].to_numpy() == pytest.approx(
            design[~is_train] @ weights
        )


def test_best_model_per_family_is_saved_with_its_scaler(spark, selected, rows):
    folder, selection, fitted_models = selected
    ranking = selection.ranking.orderBy("rank_test_score").collect()
    complete_df = complete_rows(rows)
    report = read_result(spark, f"{folder}/winner", "text").collect()
    assert report[1].value == f"candidate: {ranking[0].candidate}"
    loaded = {family: load_selected_model(spark, folder, family) for family in FAMILIES}
    for family, model in loaded.items():
        before, after = (
            m.transform(complete_df).select(*PREDICTION_COLUMNS)
            for m in (fitted_models[family], model)
        )
        assert_same_rows(after, before, tolerance=0)
    best_params = {row.family: row.settings for row in reversed(ranking)}
    assert loaded["trees"].stages[-1].getMaxDepth() == int(
        best_params["trees"]["maxDepth"]
    )
    assert (
        loaded["network"].stages[-1].getOrDefault("activation")
        == best_params["network"]["activation"]
    )
    assert load_selected_model(spark, folder).uid == loaded[ranking[0].family].uid


def test_cli_scores_raw_files_with_selected_tree_model(spark, selected, tmp_path):
    folder, _, fitted_models = selected
    landing = write_files(tmp_path / "landing", logger_file_lines())
    main(["score", landing, f"{folder}/models/trees", str(tmp_path)])
    scored_df = read_result(spark, f"{tmp_path}/predictions")
    expected_df = fitted_models["trees"].transform(scored_df.drop("direction_pred"))
    assert scored_df.count() > 100
    assert_same_rows(scored_df, expected_df.select(scored_df.columns), tolerance=0)


def test_exported_network_matches_per_track_errors_of_stored_model(
    spark, odd_dir, tmp_path
):
    model = export_network(read_table(spark, odd_dir, "saved_models"), str(tmp_path))
    landing = Landing(
        *(read_table(spark, odd_dir, n) for n in ("logger_lines", "logger_files"))
    )
    errors_df = score_files(spark, landing, model, str(tmp_path))
    expected_sql = f"SELECT * REPLACE (NULL AS model_id) FROM ({logger_sql.TRACK_PREDICTION_ERRORS})"
    assert_same_rows(errors_df, run_sql(expected_sql, odd_dir)[1])


def test_selection_with_custom_candidates_and_columns_on_constant_label(
    spark, tmp_path
):
    constant_label_df = (
        spark.range(20).selectExpr("id", "sin(id) AS x", "0.5D AS y").coalesce(1)
    )
    candidates = {
        "first": {"family": "linear"},
        "second": {"family": "linear", "alpha": 9},
    }
    ranking = select_model(
        constant_label_df, str(tmp_path), candidates, ["x"], "y", ["id"]
    ).ranking
    assert_same_rows(
        ranking.select("mean_test_score", "rank_test_score"), [(1.0, 1)] * 2
    )
    with pytest.raises(ValueError, match="family"):
        select_model(constant_label_df, str(tmp_path), {"forest": {"family": "forest"}})


def test_selection_is_empty_with_fewer_than_twenty_rows(spark, tmp_path):
    folder = write_tables(tmp_path, feature_rows=generate_labelled_rows(19))
    assert model_family_selection(spark, folder).isEmpty()
