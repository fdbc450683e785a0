"""``pyspark.ml`` pipeline stages for the feature scaler and the direction models.

The stages exchange features through a vector column, so they can be chained in a ``Pipeline``,
tuned by a ``CrossValidator``, and saved and loaded like built-in stages. Fitted state is only a few
hundred numbers and is stored in params. Param names follow ``pyspark.ml`` conventions.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import astuple
from typing import Any

import numpy as np
from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasHandleInvalid,
    HasInputCols,
    HasLabelCol,
    HasOutputCol,
    HasPredictionCol,
)
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.statistics import r2_score
from wakeline.functions.values import all_finite, finite_or_null
from wakeline.learning import trees
from wakeline.learning.grid import Hyperparameters, expand_grid
from wakeline.learning.linear import LinearModel, Moments
from wakeline.learning.network import Network, predict_array
from wakeline.learning.shards import sharded
from wakeline.learning.training import EarlyStopping, Fit, train
from wakeline.operators.dataset import ROW_ID, SEED, Scaler
from wakeline.operators.evaluation import PREDICTION_COLUMN
from wakeline.schema import FEATURES, LABEL

# Network param names for the fields of ``Hyperparameters`` and ``EarlyStopping``, in field order.
HYPERPARAMS = ("activation", "alpha", "hiddenSize", "learningRateInit", "solver")
EARLY_STOPPING_PARAMS = ("passesPerCheck", "patience", "tolerance", "maxPasses")


def _make_param(name: str, converter: Callable[[Any], Any], doc: str) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class _BaseStage(DefaultParamsReadable, DefaultParamsWritable):
    """Base stage that accepts params as keyword arguments, overriding the class ``DEFAULTS``."""

    DEFAULTS: Mapping[str, Any] = {}

    def __init__(self, **params: Any) -> None:
        super().__init__()
        self._setDefault(**self.DEFAULTS)
        self._set(**params)


class FeatureScaler(
    _BaseStage, Estimator, HasInputCols, HasOutputCol, HasHandleInvalid
):
    """Computes each input column's mean and population standard deviation (1 if constant).

    Unlike the built-in scaler, it takes scalar columns and ignores missing values.
    """

    DEFAULTS = {
        "inputCols": list(FEATURES),
        "outputCol": "features",
        "handleInvalid": "skip",
    }

    def _fit(self, dataset: DataFrame) -> FeatureScalerModel:
        scaler = Scaler.fit(dataset, self.getInputCols())
        if None in scaler.mean.values():
            raise ValueError("Every input column needs a finite value to be scaled by.")
        model = FeatureScalerModel(
            mean=[*scaler.mean.values()], scale=[*scaler.scale.values()]
        )
        return self._copyValues(model)


class FeatureScalerModel(
    _BaseStage, Model, HasInputCols, HasOutputCol, HasHandleInvalid
):
    """Adds a vector column of standardised features.

    Rows with a missing input are dropped, unless ``handleInvalid`` is ``keep``, which fills in NaN.
    """

    DEFAULTS = FeatureScaler.DEFAULTS

    mean = _make_param(
        "mean", TypeConverters.toListFloat, "the mean of each input column"
    )
    scale = _make_param(
        "scale", TypeConverters.toListFloat, "the scale of each input column"
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        input_cols = self.getInputCols()
        handle_invalid = self.getHandleInvalid()
        if handle_invalid not in ("skip", "keep"):
            raise ValueError(
                f"handleInvalid must be skip or keep, not {handle_invalid}."
            )
        statistics = zip(
            input_cols, self.getOrDefault("mean"), self.getOrDefault("scale")
        )
        scaled = (
            (finite_or_null(name) - mean) / scale for name, mean, scale in statistics
        )
        vectors = array_to_vector(
            F.array(*(F.coalesce(value, F.lit(np.nan)) for value in scaled))
        )
        df = (
            dataset.where(all_finite(input_cols))
            if handle_invalid == "skip"
            else dataset
        )
        return df.withColumn(self.getOutputCol(), vectors)


def _vector_to_nullable_array(vector_col: str) -> Column:
    return F.when(F.col(vector_col).isNotNull(), vector_to_array(F.col(vector_col)))


def _unpack_features(array_col: Column, size: int) -> dict[str, Column]:
    """Split an array column into one column per element, keyed by feature name (``x0``, ...)."""
    return {f"x{i}": array_col[i].alias(f"x{i}") for i in range(size)}


class NetworkModel(_BaseStage, Model, HasFeaturesCol, HasPredictionCol):
    """Adds the prediction of a single-hidden-layer network, or null if a feature is missing."""

    DEFAULTS = {"predictionCol": PREDICTION_COLUMN}

    activation = _make_param(
        "activation", TypeConverters.toString, "identity, tanh or relu"
    )
    units = _make_param(
        "units",
        TypeConverters.toListListFloat,
        "each unit's input weights, bias and output weight",
    )
    outputBias = _make_param(
        "outputBias", TypeConverters.toFloat, "the bias of the output"
    )

    @classmethod
    def of(cls, network: Network) -> NetworkModel:
        """Build a model from a network's weights. Input vectors must already be scaled."""
        weights = {"units": network.units.tolist(), "outputBias": network.output_bias}
        return cls(activation=network.activation, **weights)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        activation, units, bias = map(
            self.getOrDefault, ("activation", "units", "outputBias")
        )
        inputs = _unpack_features(
            _vector_to_nullable_array(self.getFeaturesCol()), len(units[0]) - 2
        )
        network = Network(1, activation, Scaler.identity(inputs), np.array(units), bias)
        prediction = predict_array([network], list(inputs.values()))[0]
        return dataset.withColumn(
            self.getPredictionCol(), F.nanvl(prediction, F.lit(None))
        )


def to_pipeline_model(network: Network) -> PipelineModel:
    """Convert a network and its scaler to a ``PipelineModel`` that takes unscaled features."""
    input_cols = list(network.scaler.features)
    scaler = network.scaler
    mean, scale = (
        [values[name] for name in input_cols] for values in (scaler.mean, scaler.scale)
    )
    scaler_model = FeatureScalerModel(inputCols=input_cols, mean=mean, scale=scale)
    return PipelineModel([scaler_model, NetworkModel.of(network)])


class _BaseRegressor(
    _BaseStage, Estimator, HasFeaturesCol, HasLabelCol, HasPredictionCol
):
    """Base regressor that trains on rows with finite features and label, and raises if none exist."""

    DEFAULTS = {
        "labelCol": LABEL,
        "predictionCol": PREDICTION_COLUMN,
        "idCols": list(ROW_ID),
    }

    idCols = _make_param(
        "idCols", TypeConverters.toListString, "the columns that identify a row"
    )

    def _training_rows(self, dataset: DataFrame) -> tuple[DataFrame, Scaler]:
        """Return the valid rows with a column added per feature, and an identity scaler for them."""
        features_col = self.getFeaturesCol()
        label_col = self.getLabelCol()
        labelled_df = dataset.where(
            F.col(features_col).isNotNull() & all_finite([label_col])
        )
        if first_row := labelled_df.select(features_col).first():
            base_cols = [*self.getOrDefault("idCols"), features_col, label_col]
            array_col = f"{self.uid}_values"
            # The explode stops Spark from repeating the vector conversion for each feature's filter.
            df = labelled_df.select(
                *base_cols,
                F.explode(F.array(_vector_to_nullable_array(features_col))).alias(
                    array_col
                ),
            )
            inputs = _unpack_features(F.col(array_col), len(first_row[0]))
            df = df.select(*base_cols, *inputs.values()).where(all_finite(inputs))
            if np.isfinite(first_row[0].toArray()).all() or not df.isEmpty():
                return df, Scaler.identity(inputs)
        raise ValueError("There is no complete row to learn from.")

    def _model_of(self, network: Network) -> NetworkModel:
        return self._copyValues(NetworkModel.of(network))


class RidgeRegressor(_BaseRegressor):
    """Fits a ridge regression in one scan and returns it as a network with one identity unit."""

    DEFAULTS = _BaseRegressor.DEFAULTS | {"alpha": Hyperparameters().alpha}

    alpha = _make_param(
        "alpha", TypeConverters.toFloat, "the penalty on the sum of squared weights"
    )

    def _fit(self, dataset: DataFrame) -> NetworkModel:
        train_df, scaler = self._training_rows(dataset)
        moments_row = train_df.agg(
            *Moments.aggregates([*scaler.features, self.getLabelCol()])
        ).first()
        model = LinearModel.fit(
            Moments.from_row(moments_row), self.getOrDefault("alpha"), scaler
        )
        return self._model_of(model.as_network(1))


class NetworkRegressor(_BaseRegressor):
    """Trains a single-hidden-layer network on random shards. Raises if training diverges.

    Networks for multiple param maps, e.g. from a ``CrossValidator``, train in the same Spark jobs.
    """

    DEFAULTS = {
        **_BaseRegressor.DEFAULTS,
        **dict(zip(HYPERPARAMS, astuple(Hyperparameters()))),
        **dict(zip(EARLY_STOPPING_PARAMS, astuple(EarlyStopping()))),
        "seed": 1,
    }

    activation = _make_param(
        "activation", TypeConverters.toString, "identity, tanh or relu"
    )
    alpha = _make_param(
        "alpha", TypeConverters.toFloat, "the penalty on the sum of squared weights"
    )
    hiddenSize = _make_param(
        "hiddenSize", TypeConverters.toInt, "the number of hidden units"
    )
    learningRateInit = _make_param(
        "learningRateInit", TypeConverters.toFloat, "the rate of sgd or adam"
    )
    solver = _make_param("solver", TypeConverters.toString, "lbfgs, sgd or adam")
    passesPerCheck = _make_param(
        "passesPerCheck", TypeConverters.toInt, "passes between validations"
    )
    patience = _make_param(
        "patience", TypeConverters.toInt, "the stale checks running that end a fit"
    )
    tolerance = _make_param(
        "tolerance", TypeConverters.toFloat, "the gain in R2 that a check must show"
    )
    maxPasses = _make_param(
        "maxPasses", TypeConverters.toInt, "the most passes over the rows"
    )
    seed = _make_param("seed", TypeConverters.toInt, "chooses the starting weights")

    def _settings(self) -> Hyperparameters:
        hyperparams = zip(vars(Hyperparameters()), map(self.getOrDefault, HYPERPARAMS))
        return expand_grid({name: [value] for name, value in hyperparams})[0]

    def fitMultiple(
        self, dataset: DataFrame, paramMaps: Sequence[Mapping[Param, Any]]
    ) -> Iterator[tuple[int, NetworkModel]]:
        """Fit one network per param map, sharing Spark jobs unless a map sets a column param."""
        if any(
            param.name.endswith(("Col", "Cols"))
            for param_map in paramMaps
            for param in param_map
        ):
            return super().fitMultiple(dataset, paramMaps)
        train_df, scaler = self._training_rows(dataset)
        estimators = [self.copy(param_map) for param_map in paramMaps]
        fits = []
        fits_by_stopping = defaultdict(list)
        for estimator in estimators:
            seed = estimator.getOrDefault("seed")
            fits.append(
                Fit.start(estimator._settings(), seed, n_features=len(scaler.features))
            )
            fits_by_stopping[
                EarlyStopping(*map(estimator.getOrDefault, EARLY_STOPPING_PARAMS))
            ].append(fits[-1])
        id_cols = self.getOrDefault("idCols")
        label_col = self.getLabelCol()
        with sharded(train_df, scaler, id_cols, len(fits), label_col) as shards:
            for early_stopping, fit_group in fits_by_stopping.items():
                train(shards, fit_group, early_stopping)
        return enumerate(
            [
                estimator._model_of(fit.network(scaler))
                for estimator, fit in zip(estimators, fits)
            ]
        )

    def _fit(self, dataset: DataFrame) -> NetworkModel:
        return next(self.fitMultiple(dataset, [{}]))[1]


class TreeRegressor(_BaseRegressor):
    """Trains Spark's gradient-boosted trees with early stopping on a 20% validation split."""

    DEFAULTS = _BaseRegressor.DEFAULTS | {
        "maxDepth": max(trees.DEPTHS),
        "maxIter": trees.MAX_TREES,
        "stepSize": trees.STEP_SIZE,
    }

    maxDepth = _make_param(
        "maxDepth", TypeConverters.toInt, "the greatest depth of a tree"
    )
    maxIter = _make_param("maxIter", TypeConverters.toInt, "the most trees")
    stepSize = _make_param(
        "stepSize", TypeConverters.toFloat, "the weight of each further tree"
    )

    def _fit(self, dataset: DataFrame) -> GBTRegressionModel:
        params = {param.name: value for param, value in self.extractParamMap().items()}
        id_cols, (train_df, scaler) = params.pop("idCols"), self._training_rows(dataset)
        with trees.validated(train_df.drop(*scaler.features), id_cols) as training_data:
            return training_data.boost(GBTRegressor(seed=SEED, **params))


class R2Evaluator(_BaseStage, Evaluator, HasLabelCol, HasPredictionCol):
    """Computes R2. Constant labels score 1 if predicted exactly and 0 otherwise."""

    DEFAULTS = {"labelCol": LABEL, "predictionCol": PREDICTION_COLUMN}

    def _evaluate(self, dataset: DataFrame) -> float:
        columns = self.getLabelCol(), self.getPredictionCol()
        # Mask invalid rows with null: a filter would evaluate the prediction UDF a second time.
        masked_cols = (F.when(all_finite(columns), F.col(name)) for name in columns)
        score = dataset.agg(r2_score(*masked_cols)).first()[0]
        if score is None:
            raise ValueError("A score needs at least two predicted rows.")
        return score
