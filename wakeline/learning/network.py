"""A trained single-hidden-layer network, with helpers for serialisation and batch inference."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wakeline.operators.dataset import Scaler
from wakeline.operators.evaluation import PREDICTION_COLUMN
from wakeline.schema import FEATURES, saved_model_schema, hidden_unit_fields
from wakeline.sources.sinks import create_small_df, write_table

# Activations run in place. ReLU compares with a zero array, which is faster in NumPy than a scalar.
ACTIVATIONS = {
    "identity": lambda x: x,
    "tanh": lambda x: np.tanh(x, out=x),
    "relu": lambda x: np.maximum(x, np.zeros(x.shape[-2:], x.dtype), out=x),
}


@dataclass(frozen=True, eq=False)
class Network:
    """A network and its scaler. ``units`` has one row of ``hidden_unit_fields`` per hidden unit."""

    model_id: int
    activation: str
    scaler: Scaler
    units: np.ndarray
    output_bias: float

    @classmethod
    def from_row(cls, row: Row) -> Network:
        """Deserialise a valid row of a saved models table."""
        scaler = Scaler(row.feature_mean.asDict(), row.feature_scale.asDict())
        fields = hidden_unit_fields(scaler.features)
        units = np.array([[unit[name] for name in fields] for unit in row.units])
        return cls(row.model_id, row.activation, scaler, units, row.output_bias)

    @classmethod
    def untrained(cls, model_id: int, features: Sequence[str] = FEATURES) -> Network:
        """Return a fallback model that always predicts 0, for when there is no training data."""
        units = np.zeros((1, len(hidden_unit_fields(features))))
        return cls(model_id, "identity", Scaler.identity(features), units, 0.0)

    def without(self, feature: str) -> Network:
        """Return a copy with one feature's weights zeroed, equivalent to fixing it at its mean."""
        keep_mask = [
            name != f"w_{feature}" for name in hidden_unit_fields(self.scaler.features)
        ]
        return replace(self, units=self.units * keep_mask)

    def to_record(self) -> dict[str, Any]:
        """Serialise the model as a row of a saved models table."""
        fields = hidden_unit_fields(self.scaler.features)
        return {
            "model_id": self.model_id,
            "activation": self.activation,
            "feature_mean": dict(self.scaler.mean),
            "feature_scale": dict(self.scaler.scale),
            "units": [dict(zip(fields, unit)) for unit in self.units.tolist()],
            "output_bias": self.output_bias,
        }

    def predict(self, features: Sequence[np.ndarray]) -> np.ndarray:
        """Predict from one unscaled array per feature.

        Matrix multiplication results can vary with a row's position in the batch. Element-wise
        operations guarantee identical predictions for identical features.
        """
        mean, scale = self.scaler.mean, self.scaler.scale
        predictions = np.full(len(features[0]), self.output_bias)
        with np.errstate(all="ignore"):
            scaled = [
                (raw - mean[name]) / scale[name] for name, raw in zip(mean, features)
            ]
            for *weights, bias, w_out in self.units:
                pre_activation = sum(
                    (weight * values for weight, values in zip(weights, scaled)), bias
                )
                predictions += w_out * ACTIVATIONS[self.activation](pre_activation)
        return predictions


def get_model_features(models_df: DataFrame) -> list[str]:
    """Return the feature column names of the networks in a saved models table."""
    return models_df.schema["feature_mean"].dataType.names


def is_valid_model(features: Sequence[str] = FEATURES) -> Column:
    """True for a model with a known activation, at least one unit, finite values and no zero scale."""

    def build_finite_check(*fields: str) -> str:
        return " AND ".join(f"abs({field}) < double('inf')" for field in fields)

    scale_fields = [f"feature_scale.{name}" for name in features]
    unit_fields = (f"unit.{name}" for name in hidden_unit_fields(features))
    conditions = [
        build_finite_check(
            "output_bias", *scale_fields, *(f"feature_mean.{name}" for name in features)
        ),
        *(f"{scale} != 0" for scale in scale_fields),
        "array_size(units) > 0",
        f"forall(units, unit -> {build_finite_check(*unit_fields)})",
    ]
    is_valid = F.col("activation").isin(*ACTIVATIONS) & F.expr(" AND ".join(conditions))
    return is_valid.eqNullSafe(True)


def iter_valid_networks(
    models_df: DataFrame, page_size: int
) -> Iterator[list[Network]]:
    """Yield the valid models in ascending ``model_id`` order, in pages of at most ``page_size``."""
    remaining_df = valid_df = models_df.where(
        is_valid_model(get_model_features(models_df))
    )
    while page := [
        Network.from_row(row)
        for row in remaining_df.orderBy("model_id").take(page_size)
    ]:
        yield page
        if len(page) < page_size:
            return
        remaining_df = valid_df.where(F.col("model_id") > page[-1].model_id)


def get_first_valid_network(models_df: DataFrame) -> Network | None:
    """Return the valid model with the lowest ``model_id``, or None if there is none."""
    return next(iter_valid_networks(models_df, 1), [None])[0]


def save_networks(
    spark: SparkSession, networks: Sequence[Network], path: str
) -> DataFrame:
    """Write networks and their scalers to a saved models table and return that table."""
    records = (network.to_record() for network in networks)
    schema = saved_model_schema(networks[0].scaler.features if networks else FEATURES)
    return write_table(create_small_df(spark, records, schema), path)


def predict_array(
    networks: Sequence[Network], feature_cols: Sequence[Column] = ()
) -> Column:
    """Return an array column with one prediction per network, computed by an Arrow UDF.

    ``feature_cols`` defaults to the columns named by the first network's scaler.
    """

    def predict_batch(features: pa.Array) -> pa.Array:
        arrays = [
            values.to_numpy(zero_copy_only=False) for values in features.flatten()
        ]
        predictions = np.column_stack([network.predict(arrays) for network in networks])
        offsets = np.arange(len(predictions) + 1, dtype=np.int32) * len(networks)
        return pa.ListArray.from_arrays(offsets, predictions.ravel())

    if not networks:
        return F.array().cast("array<double>")
    return F.arrow_udf(predict_batch, "array<double>")(
        F.struct(*feature_cols or networks[0].scaler.features)
    )


def with_predictions(df: DataFrame, networks: Sequence[Network]) -> DataFrame:
    """Explode each row into one row per network, adding its ``model_id`` and prediction."""
    model_ids = F.lit([network.model_id for network in networks]).cast("array<bigint>")
    exploded = F.posexplode(predict_array(networks)).alias(
        "model_id", PREDICTION_COLUMN
    )
    return df.select("*", exploded).withColumn("model_id", F.get(model_ids, "model_id"))
