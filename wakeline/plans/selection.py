"""Model selection across direction model families, using cross-validation on shared folds."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from statistics import fmean, pstdev
from typing import Any

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.statistics import r2_score
from wakeline.functions.values import all_finite
from wakeline.learning.estimators import (
    FeatureScaler,
    NetworkRegressor,
    R2Evaluator,
    RidgeRegressor,
    TreeRegressor,
)
from wakeline.operators.dataset import FOLDS, ROW_ID, with_random_folds
from wakeline.operators.evaluation import PREDICTION_COLUMN
from wakeline.plans.modelling import MIN_SCORED_ROWS
from wakeline.plans.pipelines import load_pipeline, save_pipeline
from wakeline.schema import FEATURES, LABEL
from wakeline.session import run_concurrently
from wakeline.sources.scratch import materialize, scratch_scope
from wakeline.sources.sinks import (
    read_result,
    create_small_df,
    write_report,
    write_table,
)

FAMILIES = {
    "linear": RidgeRegressor,
    "trees": TreeRegressor,
    "network": NetworkRegressor,
}

# Maps each candidate name to its ``family`` and any params for that family's estimator.
Candidates = Mapping[str, Mapping[str, Any]]

CANDIDATES: Candidates = {
    "linear": {"family": "linear", "alpha": 0.0005},
    "trees3": {"family": "trees", "maxDepth": 3},
    "trees6": {"family": "trees", "maxDepth": 6},
    "tanh": {"family": "network", "activation": "tanh", "hiddenSize": 50},
    "relu": {"family": "network", "activation": "relu", "hiddenSize": 50},
}

_RANKING_SCHEMA = (
    "candidate string, family string, settings map<string, string>, fold_scores array<double>,"
    " mean_test_score double, std_test_score double, rank_test_score bigint"
)


@dataclass(frozen=True)
class ModelSelectionResult:
    """The stored candidate ``ranking`` and the candidates' out-of-fold ``predictions``."""

    ranking: DataFrame
    predictions: DataFrame


@dataclass(frozen=True)
class _ModelFamily:
    """An estimator and the hyperparameters of each of its candidates."""

    estimator: Estimator
    candidates: Candidates

    def param_map(self, candidate: str) -> dict:
        params = self.candidates[candidate].items()
        return {self.estimator.getParam(name): value for name, value in params}

    def settings(self, candidate: str) -> dict[str, str]:
        params = self.estimator.extractParamMap(self.param_map(candidate))
        return {param.name: str(value) for param, value in params.items()}

    def cross_validate(self, rows: DataFrame) -> tuple[Model, list[DataFrame]]:
        """Return the best model refitted on all rows, and each candidate's out-of-fold predictions."""
        cv_model = CrossValidator(
            estimator=self.estimator,
            estimatorParamMaps=list(map(self.param_map, self.candidates)),
            evaluator=R2Evaluator(labelCol=self.estimator.getLabelCol()),
            numFolds=FOLDS,
            foldCol="fold",
            parallelism=len(self.candidates),
            collectSubModels=True,
        ).fit(rows)
        return cv_model.bestModel, [
            model.transform(rows.where(F.col("fold") == fold)).withColumn(
                "candidate", F.lit(name)
            )
            for fold, models in enumerate(cv_model.subModels)
            for name, model in zip(self.candidates, models)
        ]


def _group_candidates_by_family(
    candidates: Candidates, label: str, ids: Sequence[str]
) -> dict[str, _ModelFamily]:
    candidates_by_family = defaultdict(dict)
    for name, config in candidates.items():
        params = dict(config)
        candidates_by_family[params.pop("family", None)][name] = params
    if not candidates_by_family or set(candidates_by_family) - set(FAMILIES):
        raise ValueError(
            f"There must be candidates, each with a family out of {list(FAMILIES)}."
        )
    return {
        name: _ModelFamily(
            FAMILIES[name](labelCol=label, idCols=list(ids)), family_candidates
        )
        for name, family_candidates in candidates_by_family.items()
    }


def _build_ranking(
    families: Mapping[str, _ModelFamily], predictions_df: DataFrame, label: str
) -> list[dict]:
    r2_expr = r2_score(F.col(label), F.col(PREDICTION_COLUMN))
    fold_scores = defaultdict(list)
    for name, _, r2 in sorted(
        predictions_df.groupBy("candidate", "fold").agg(r2_expr).collect()
    ):
        fold_scores[name].append(r2)
    mean_scores = {name: fmean(scores) for name, scores in fold_scores.items()}
    return [
        {
            "candidate": name,
            "family": family_name,
            "settings": family.settings(name),
            "fold_scores": fold_scores[name],
            "mean_test_score": mean_scores[name],
            "std_test_score": pstdev(fold_scores[name]),
            "rank_test_score": 1
            + sum(score > mean_scores[name] for score in mean_scores.values()),
        }
        for family_name, family in families.items()
        for name in family.candidates
    ]


def select_model(
    rows: DataFrame,
    output_dir: str,
    candidates: Candidates = CANDIDATES,
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
    ids: Sequence[str] = ROW_ID,
) -> ModelSelectionResult:
    """Rank linear, tree and network models on the same folds, and save each family's best model.

    Uses the same rows and folds as ``tune_network``, and standardises the features once. Writes
    ``ranking``, ``predictions`` and the ``winner`` report; ties go to the first candidate. Each
    family's best model is refitted on all rows and saved under ``models`` as a ``PipelineModel``
    that accepts unscaled rows. Both tables are empty if there are too few rows to score a fold.
    """
    spark = rows.sparkSession
    families = _group_candidates_by_family(candidates, label, ids)
    complete_df = rows.where(all_finite([*features, label])).select(
        *ids, *features, label
    )

    def write_predictions(dfs: Sequence[DataFrame]) -> DataFrame:
        projected_dfs = (
            df.select("candidate", *ids, "fold", label, PREDICTION_COLUMN) for df in dfs
        )
        return write_table(
            reduce(DataFrame.union, projected_dfs), f"{output_dir}/predictions"
        )

    def write_ranking(records: Sequence[dict]) -> DataFrame:
        return write_table(
            create_small_df(spark, records, _RANKING_SCHEMA), f"{output_dir}/ranking"
        )

    if complete_df.count() < MIN_SCORED_ROWS:
        placeholder_columns = {
            "candidate": F.lit(""),
            "fold": F.expr("0L"),
            PREDICTION_COLUMN: F.lit(0.0),
        }
        empty_df = complete_df.limit(0).withColumns(placeholder_columns)
        return ModelSelectionResult(write_ranking([]), write_predictions([empty_df]))

    def cross_validate_and_save(family_name: str) -> list[DataFrame]:
        best_model, out_of_fold_dfs = families[family_name].cross_validate(scaled_df)
        save_pipeline(
            spark,
            PipelineModel([scaler, best_model]),
            f"{output_dir}/models/{family_name}",
        )
        return out_of_fold_dfs

    with scratch_scope(spark):
        scaler = FeatureScaler(inputCols=list(features)).fit(complete_df)
        with_folds_df = scaler.transform(with_random_folds(complete_df, ids))
        scaled_df = materialize(with_folds_df.select(*ids, "fold", "features", label))
        family_predictions = run_concurrently(
            spark, *(partial(cross_validate_and_save, name) for name in families)
        )
        predictions_df = write_predictions(
            [df for dfs in family_predictions for df in dfs]
        )
    ranking = _build_ranking(families, predictions_df, label)
    best_candidate = min(ranking, key=lambda record: record["rank_test_score"])
    write_report(spark, f"{output_dir}/winner", best_candidate)
    return ModelSelectionResult(write_ranking(ranking), predictions_df)


def load_selected_model(
    spark: SparkSession, output_dir: str, family: str | None = None
) -> PipelineModel:
    """Load the best model last saved by ``select_model``, either overall or for ``family``."""
    if family is None:
        ranking = read_result(spark, f"{output_dir}/ranking").collect()
        family = min(ranking, key=lambda row: row.rank_test_score).family
    return load_pipeline(spark, f"{output_dir}/models/{family}")
