"""Gradient-boosted regression trees, as an alternative to the neural networks."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.operators.dataset import ROW_ID, SEED, random_order
from wakeline.operators.evaluation import PREDICTION_COLUMN, absolute_error
from wakeline.schema import FEATURES, LABEL
from wakeline.session import run_concurrently
from wakeline.sources.scratch import cached

DEPTHS = (4, 6)
MAX_TREES = 1000
STEP_SIZE = 0.25

# One in this many training rows is held out for hyperparameter tuning.
VALIDATION_INTERVAL = 5


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted model that adds a ``direction_pred`` column, with its selected hyperparameters."""

    model: PipelineModel
    max_depth: int
    n_trees: int
    step_size: float
    validation_mse: float


@dataclass(frozen=True)
class TrainValidationData:
    """Cached training data whose ``held_out`` rows are the validation set for early stopping."""

    rows: DataFrame
    n_rows: int
    n_held_out: int

    @property
    def validates(self) -> bool:
        """Whether both splits are non-empty. If not, the data is tiny and a single tree is fitted."""
        return 0 < self.n_held_out < self.n_rows

    def boost(self, regressor: GBTRegressor) -> GBTRegressionModel:
        """Fit the regressor, stopping early when the validation error plateaus."""
        if self.validates:
            return regressor.fit(
                self.rows, {regressor.validationIndicatorCol: "held_out"}
            )
        return regressor.fit(self.rows, {regressor.maxIter: 1})


@contextmanager
def validated(rows: DataFrame, ids: Sequence[str]) -> Iterator[TrainValidationData]:
    """Split rows into training and validation sets by a hash of their ids."""
    is_held_out = F.pmod(random_order("trees", ids), F.lit(VALIDATION_INTERVAL)) == 0
    with cached(rows.withColumn("held_out", is_held_out)) as split_df:
        yield TrainValidationData(
            split_df, *split_df.agg(F.count("*"), F.count_if("held_out")).first()
        )


def fit_boosted_trees(
    train_df: DataFrame,
    ids: Sequence[str] = ROW_ID,
    depths: Sequence[int] = DEPTHS,
    max_trees: int = MAX_TREES,
) -> BoostedTrees | None:
    """Fit one model per depth with early stopping and return the one with the lowest validation MSE.

    The rows must have no missing values. Returns None if the input is empty.
    """
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")

    def fit_candidate(data: TrainValidationData, depth: int) -> BoostedTrees:
        regressor = GBTRegressor(
            labelCol=LABEL,
            predictionCol=PREDICTION_COLUMN,
            maxDepth=depth,
            maxIter=max_trees,
            stepSize=STEP_SIZE,
            seed=SEED,
        )
        gbt_model, rows = data.boost(regressor), data.rows
        predictions = gbt_model.transform(
            rows.where("held_out") if data.validates else rows
        )
        mse = predictions.agg(F.avg(absolute_error() ** 2)).first()[0]
        model = PipelineModel([assembler, gbt_model])
        return BoostedTrees(model, depth, gbt_model.getNumTrees, STEP_SIZE, mse)

    with validated(
        assembler.transform(train_df).select(*ids, "features", LABEL), ids
    ) as data:
        if not data.n_rows:
            return None
        candidates = run_concurrently(
            train_df.sparkSession, *(partial(fit_candidate, data, d) for d in depths)
        )
    return min(candidates, key=lambda candidate: candidate.validation_mse)
