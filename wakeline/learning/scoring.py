"""Batch scoring, model ranking and feature importance for saved networks."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.statistics import explained_variance_fraction
from wakeline.functions.values import all_finite, is_finite, alias_columns
from wakeline.learning.network import (
    Network,
    get_model_features,
    predict_array,
    iter_valid_networks,
    with_predictions,
)
from wakeline.operators.dataset import complete_rows
from wakeline.operators.evaluation import PREDICTION_COLUMN, degree_errors
from wakeline.operators.ordered import PrecedingAggregate, OrderedGroups
from wakeline.schema import DEGREES_PER_UNIT, FEATURES, LABEL
from wakeline.sources.scratch import materialize

# Maximum number of models serialised with a task. Additional models are scored in separate scans.
MODELS_PER_SCAN = 256


def score_rows(
    df: DataFrame, models_df: DataFrame, models_per_scan: int = MODELS_PER_SCAN
) -> DataFrame:
    """Score every row that has finite features with every valid model, without a shuffle."""
    valid_df = df.where(all_finite(get_model_features(models_df)))
    pages = list(iter_valid_networks(models_df, models_per_scan)) or [[]]
    return reduce(DataFrame.union, (with_predictions(valid_df, page) for page in pages))


def rank_models(df: DataFrame, models_df: DataFrame) -> DataFrame:
    """Compute each valid model's error metrics on the labelled rows and rank the models by RMSE."""
    r2 = explained_variance_fraction(F.col(LABEL), F.col(PREDICTION_COLUMN))
    metrics_df = (
        score_rows(df.where(is_finite(LABEL)), models_df)
        .groupBy("model_id")
        .agg(*alias_columns(**degree_errors(), r2=r2))
    )
    leaderboard_df = materialize(
        metrics_df.withColumns({"board": F.lit(0), "error": F.round("rmse_deg", 6)})
    )
    ordered_models = OrderedGroups.of(leaderboard_df, ["board"], ["error", "model_id"])
    ranked_df = ordered_models.with_earlier(ahead=PrecedingAggregate.count()).rows
    return ranked_df.selectExpr(*metrics_df.columns, "ahead + 1 AS place")


def compute_feature_importance(df: DataFrame, network: Network | None) -> DataFrame:
    """Compute the increase in a network's RMSE on the complete rows when each feature is ablated."""
    variants = [network, *map(network.without, FEATURES)] if network else []

    def rmse(variant_idx: int) -> Column:
        error = F.col(LABEL) - F.get("predictions", variant_idx)
        return DEGREES_PER_UNIT * F.sqrt(F.avg(error * error))

    importances = (
        alias_columns(
            feature=F.lit(name),
            rmse_deg=rmse(variant_idx),
            rmse_rise_deg=rmse(variant_idx) - rmse(0),
        )
        for variant_idx, name in enumerate(FEATURES, 1)
    )
    return (
        complete_rows(df)
        .withColumn("predictions", predict_array(variants))
        .agg(F.array(*map(F.struct, importances)).alias("effects"))
        .select(F.inline("effects"))
        .where("rmse_deg IS NOT NULL")
    )
