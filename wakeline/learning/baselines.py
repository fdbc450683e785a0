"""Naive baselines for evaluating direction models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.names import track_label
from wakeline.functions.values import is_finite, alias_columns
from wakeline.operators.evaluation import (
    PREDICTION_COLUMN,
    circular_error,
    degree_errors,
    r2,
)
from wakeline.operators.ordered import PrecedingAggregate, OrderedGroups
from wakeline.schema import LABEL, TRACK_KEYS


def persistence_errors(df: DataFrame) -> DataFrame:
    """Compute per-track error metrics for a baseline that predicts the last known direction."""
    labelled_df = df.where(is_finite(LABEL)).select(*TRACK_KEYS, "row_id", LABEL)
    metrics = alias_columns(
        **degree_errors(), circular_mae_deg=F.avg(circular_error()), r2=r2()
    )
    return (
        OrderedGroups.of(labelled_df, TRACK_KEYS, ["row_id"])
        .with_earlier(**{PREDICTION_COLUMN: PrecedingAggregate.last(F.col(LABEL))})
        .rows.where(F.col(PREDICTION_COLUMN).isNotNull())
        .groupBy(*TRACK_KEYS)
        .agg(track_label(), *metrics)
        .drop(*TRACK_KEYS)
    )
