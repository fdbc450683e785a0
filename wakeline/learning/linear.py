"""Ridge regression of direction on the standardised features.

Means and covariances are sufficient statistics, so fitting takes one aggregation and solving a
4x4 linear system. Per-fold moments can be merged exactly.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from wakeline.functions.statistics import explained_variance_fraction
from wakeline.functions.values import alias_columns
from wakeline.learning.grid import PARAM_GRID
from wakeline.learning.network import Network
from wakeline.operators.dataset import FOLDS, Scaler, with_consecutive_folds
from wakeline.schema import FEATURES, LABEL, LABELLED_COLUMNS
from wakeline.sources.sinks import create_small_df

ALPHAS = PARAM_GRID["alpha"]
_FOLD_SCORES_SCHEMA = (
    "alpha double, fold bigint, n_train bigint, n_test bigint, mae double, score double"
)


@dataclass(frozen=True, eq=False)
class Moments:
    """Row count, means, covariances, minima and maxima of the features followed by the label."""

    n_rows: int
    mean: np.ndarray
    covariance: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @staticmethod
    def aggregates(columns: Sequence[str] = LABELLED_COLUMNS) -> list[Column]:
        """Return the aggregate expressions that ``from_row`` parses. Input rows must be complete."""
        pairs = (sorted((a, b)) for a in columns for b in columns)
        return alias_columns(
            n_rows=F.count("*"),
            mean=F.array(*map(F.avg, columns)),
            covariance=F.array(*(F.covar_pop(*pair) for pair in pairs)),
            low=F.array(*map(F.min, columns)),
            high=F.array(*map(F.max, columns)),
        )

    @classmethod
    def from_row(cls, row: Row) -> Moments:
        """Parse a result row of ``aggregates``. Its row count must be at least 1."""
        mean, low, high = np.array([row.mean, row.low, row.high])
        return cls(
            row.n_rows, mean, np.reshape(row.covariance, (len(mean), -1)), low, high
        )

    @classmethod
    def merge(cls, parts: Sequence[Moments]) -> Moments:
        """Merge the moments of disjoint sets of rows."""
        sizes = [part.n_rows for part in parts]
        mean = np.average([part.mean for part in parts], axis=0, weights=sizes)
        second_moments = [
            part.covariance + np.outer(part.mean - mean, part.mean - mean)
            for part in parts
        ]
        return cls(
            sum(sizes),
            mean,
            np.average(second_moments, axis=0, weights=sizes),
            np.min([part.low for part in parts], axis=0),
            np.max([part.high for part in parts], axis=0),
        )

    def scaler(self) -> Scaler:
        """Build a scaler that standardises the features using these moments."""
        has_variance = self.low < self.high
        mean = np.where(has_variance, self.mean, self.low).tolist()
        scale = np.sqrt(np.where(has_variance, self.covariance.diagonal(), 1)).tolist()
        return Scaler(dict(zip(FEATURES, mean)), dict(zip(FEATURES, scale)))


@dataclass(frozen=True, eq=False)
class LinearModel:
    """A fitted ridge model with weights on standardised features and its training R2, if defined."""

    alpha: float
    n_rows: int
    scaler: Scaler
    weights: dict[str, float]
    intercept: float
    r2: float | None

    @classmethod
    def fit(
        cls, moments: Moments, alpha: float, scaler: Scaler | None = None
    ) -> LinearModel:
        """Minimise the sum of squared errors plus ``alpha`` times the sum of squared weights."""
        scaler = scaler or moments.scaler()
        features = scaler.features
        has_variance = moments.low < moments.high
        scale = np.array([*(scaler.scale[name] for name in features), 1])
        offset = np.array([*(scaler.mean[name] for name in features), 0])
        mean = (np.where(has_variance, moments.mean, moments.low) - offset) / scale
        gram = (
            moments.n_rows
            * moments.covariance
            * np.outer(has_variance / scale, has_variance / scale)
        )
        weights = np.linalg.solve(
            gram[:-1, :-1] + alpha * np.eye(len(features)), gram[:-1, -1]
        )
        residual_coefs = np.append(-weights, 1)
        r2 = (
            float(1 - residual_coefs @ gram @ residual_coefs / gram[-1, -1])
            if has_variance[-1]
            else None
        )
        weights_by_feature = dict(zip(features, weights.tolist()))
        return cls(
            alpha,
            moments.n_rows,
            scaler,
            weights_by_feature,
            float(residual_coefs @ mean),
            r2,
        )

    def prediction(self) -> Column:
        """Return a column expression that predicts from the unscaled features."""
        terms = (
            f"({name} - {self.scaler.mean[name]}D) * {weight / self.scaler.scale[name]}D"
            for name, weight in self.weights.items()
        )
        return F.expr(" + ".join([f"{self.intercept}D", *terms]))

    def as_network(self, model_id: int) -> Network:
        """Convert to a network with one identity unit, so it can be saved and scored like others."""
        unit = [*self.weights.values(), 0.0, 1.0]
        return Network(
            model_id, "identity", self.scaler, np.array([unit]), self.intercept
        )


def fit_linear_models(
    complete_df: DataFrame, alphas: Sequence[float] = ALPHAS
) -> list[LinearModel]:
    """Fit one model per alpha in a single scan of complete rows. Empty input gives an empty list."""
    moments_row = complete_df.agg(*Moments.aggregates()).first()
    if not moments_row.n_rows:
        return []
    return [LinearModel.fit(Moments.from_row(moments_row), alpha) for alpha in alphas]


def cross_validate(
    complete_df: DataFrame, alphas: Sequence[float] = ALPHAS, folds: int = FOLDS
) -> DataFrame:
    """Run k-fold cross-validation on consecutive folds and return the metrics per alpha and fold.

    One scan computes fold moments and one scores all models. Features are standardised over all rows.
    """
    df = with_consecutive_folds(complete_df, folds)
    moments_rows = df.groupBy("fold").agg(*Moments.aggregates()).collect()
    if len(moments_rows) < folds:
        return create_small_df(df.sparkSession, [], _FOLD_SCORES_SCHEMA)
    fold_moments = [Moments.from_row(row) for row in sorted(moments_rows)]
    total_moments = Moments.merge(fold_moments)

    def predict_fold(fold: int, alpha: float) -> Column:
        train_moments = Moments.merge(fold_moments[:fold] + fold_moments[fold + 1 :])
        model = LinearModel.fit(train_moments, alpha, total_moments.scaler())
        return F.when(F.col("fold") == fold, model.prediction())

    def score_alpha(alpha: float) -> Column:
        prediction = F.coalesce(*(predict_fold(fold, alpha) for fold in range(folds)))
        abs_error = F.abs(F.col(LABEL) - prediction)
        score = explained_variance_fraction(F.col(LABEL), prediction)
        return F.struct(
            *alias_columns(alpha=F.lit(alpha), mae=F.avg(abs_error), score=score)
        )

    return (
        df.groupBy("fold")
        .agg(
            *alias_columns(
                n_test=F.count("*"), scores=F.array(*map(score_alpha, alphas))
            )
        )
        .select(
            "*",
            F.inline("scores"),
            (total_moments.n_rows - F.col("n_test")).alias("n_train"),
        )
        .select("alpha", "fold", "n_train", "n_test", "mae", "score")
    )
