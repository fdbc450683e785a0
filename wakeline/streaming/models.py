"""Streaming inference and online model training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.values import all_finite, alias_columns
from wakeline.learning.grid import Hyperparameters
from wakeline.learning.linear import LinearModel, Moments
from wakeline.learning.network import Network, predict_array, with_predictions
from wakeline.learning.saved_state import SavedState
from wakeline.learning.shards import sharded
from wakeline.learning.training import EarlyStopping, Fit, train
from wakeline.operators.dataset import Scaler, complete_rows
from wakeline.operators.evaluation import (
    PREDICTION_COLUMN,
    degree_errors,
    error_degrees,
    r2,
)
from wakeline.schema import FEATURES, LABEL, TABLE_SCHEMAS, TRACK_KEYS
from wakeline.session import run_concurrently
from wakeline.sources.batch_table import BATCH_COLUMN
from wakeline.sources.scratch import cached
from wakeline.sources.sinks import create_small_df
from wakeline.streaming.job import StreamJob, TableJob

LINEAR_ALPHA = 0.0005

# Use a low learning rate and aggressive early stopping for each batch. The last marginal gains
# come from overfitting the batch's few tracks, which makes the model forget earlier batches.
BATCH_SETTINGS = Hyperparameters(learning_rate_init=0.001)
BATCH_EARLY_STOPPING = EarlyStopping(patience=1, tolerance=0.02)

_BATCH_SCORES_SCHEMA = (
    "n_rows bigint, n_tracks bigint, mae_deg double, rmse_deg double, r2 double,"
    " passes bigint, validation_r2 double"
)


class DirectionScoringJob(TableJob):
    """Appends one prediction per input row, null if there is no model or a feature is not finite."""

    name = "predictions"
    schema = "row_id bigint, model_id bigint, direction_pred double, ae_deg double"

    def __init__(
        self, spark: SparkSession, output_dir: str, network: Network | None
    ) -> None:
        super().__init__(spark, output_dir)
        self._network = network

    def transform(self, stream_df: DataFrame) -> DataFrame:
        network = self._network
        prediction = F.get(predict_array([network] if network else []), 0)
        return stream_df.withColumn(
            PREDICTION_COLUMN, F.when(all_finite(FEATURES), prediction)
        ).select(
            "row_id",
            F.lit(network.model_id if network else None)
            .cast("bigint")
            .alias("model_id"),
            PREDICTION_COLUMN,
            F.when(all_finite([LABEL, PREDICTION_COLUMN]), error_degrees()).alias(
                "ae_deg"
            ),
        )


class LinearRefitJob(StreamJob):
    """Saves the exact linear fit over all rows so far to the ``model`` table after each batch.

    The streaming state is a single row of aggregated moments.
    """

    output_mode = "complete"

    def __init__(
        self, spark: SparkSession, output_dir: str, alpha: float = LINEAR_ALPHA
    ) -> None:
        super().__init__(spark, output_dir)
        self._alpha = alpha
        self._models = self.table(
            "model", f"{TABLE_SCHEMAS['saved_models']}, n_rows bigint", ["model_id"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return complete_rows(stream_df).agg(*Moments.aggregates())

    def store(self, batch_df: DataFrame, batch: int) -> None:
        (moments_row,) = batch_df.collect()
        if moments_row.n_rows:
            network = LinearModel.fit(
                Moments.from_row(moments_row), self._alpha
            ).as_network(1)
            record = {**network.to_record(), "n_rows": moments_row.n_rows}
            self._models.upsert(
                create_small_df(self.spark, [record], self._models.schema), batch
            )

    def model(self) -> DataFrame:
        """Return the current model in the ``saved_models`` table format."""
        return self._models.read().drop(BATCH_COLUMN)

    def result(self) -> DataFrame:
        feature_fields = (
            alias_columns(
                feature=F.lit(name),
                n_rows=F.col("n_rows"),
                mean=F.col("feature_mean")[name],
                scale=F.col("feature_scale")[name],
                weight=F.col("units")[0][f"w_{name}"],
                intercept=F.col("output_bias"),
            )
            for name in FEATURES
        )
        return self.model().select(F.inline(F.array(*map(F.struct, feature_fields))))


class OnlineTrainingJob(StreamJob):
    """Trains one network incrementally, evaluating on each batch before training on it.

    All error metrics in ``scores`` are therefore out-of-sample, and the first batch has none. The
    scaler is fitted on the first batch and then frozen, since the weights depend on it.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        settings: Hyperparameters = BATCH_SETTINGS,
        early_stopping: EarlyStopping = BATCH_EARLY_STOPPING,
    ) -> None:
        super().__init__(spark, output_dir)
        self._settings = settings
        self._stopping = early_stopping
        self._state = SavedState(spark, f"{output_dir}/state")
        self._scores = self.table("scores", _BATCH_SCORES_SCHEMA)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return complete_rows(stream_df)

    def store(self, batch_df: DataFrame, batch: int) -> None:
        previous_state = self._state.load(through=batch - 1)
        count_aggs = {"n_rows": F.count("*"), "n_tracks": F.count_distinct(*TRACK_KEYS)}
        with cached(batch_df):
            if previous_state:
                fit, scaler = previous_state[0].restarted(), previous_state[1]
                predictions_df = with_predictions(batch_df, [fit.network(scaler)])
                metrics = predictions_df.agg(
                    *alias_columns(**(count_aggs | degree_errors()), r2=r2())
                ).first()
            else:
                fit, scaler = Fit.start(self._settings), Scaler.fit(batch_df)
                metrics = batch_df.agg(*alias_columns(**count_aggs)).first()
            if not metrics.n_rows:
                return
            with sharded(batch_df, scaler) as training_data:
                train(training_data, [fit], self._stopping)
        fit.raise_if_diverged()
        metrics_df = create_small_df(
            self.spark,
            [metrics.asDict() | fit.best_check._asdict()],
            _BATCH_SCORES_SCHEMA,
        )
        run_concurrently(
            self.spark,
            lambda: self._state.save(fit, scaler, batch),
            lambda: self._scores.write(metrics_df, batch),
        )

    def network(self) -> Network | None:
        """Return the latest trained network, or None if none has been saved."""
        state = self._state.load()
        return state[0].network(state[1]) if state else None

    def result(self) -> DataFrame:
        scores_df = self._scores.read()
        return scores_df.select(BATCH_COLUMN, *scores_df.drop(BATCH_COLUMN).columns)
