"""Prepare a labelled dataset: study area filter, train/test split, folds and feature scaling."""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.names import track_label
from wakeline.functions.statistics import is_constant
from wakeline.functions.values import (
    all_finite,
    finite_or_null,
    in_study_area,
    alias_columns,
    on_study_map,
)
from wakeline.operators.ranks import values_at_ranks
from wakeline.schema import FEATURES, LABELLED_COLUMNS, TRACK_KEYS

TRAIN, TEST = "train", "test"
TEST_SHARE = 0.25
FOLDS = 5
SEED = 42
ROW_ID = ("row_id",)


def random_order(salt: str, id_columns: Sequence[str], seed: int = SEED) -> Column:
    """Hash the ID columns into a pseudorandom sort key that is deterministic across task retries."""
    return F.xxhash64(F.lit(f"{salt}/{seed}"), *id_columns)


def complete_rows(df: DataFrame) -> DataFrame:
    """Return the rows whose features and label are all finite."""
    return df.where(all_finite(LABELLED_COLUMNS))


def with_split(
    df: DataFrame,
    id_columns: Sequence[str] = ROW_ID,
    test_fraction: float = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split``: ``TEST`` for exactly ceil(n * test_fraction) random rows, else ``TRAIN``.

    Avoids a shuffle or sort by looking up only the hash of the last test row as a cutoff.
    Rows with the same ``id_columns`` get the same split, which can make the test set larger.
    """
    row_hash = random_order("split", id_columns, seed)
    expected_cutoff = (test_fraction - 0.5) * 2**64
    cutoff = values_at_ranks(
        df, row_hash, lambda n: [math.ceil(n * test_fraction) - 1], expected_cutoff
    )
    is_test = row_hash <= cutoff[0] if cutoff else F.lit(False)
    return df.withColumn("split", F.when(is_test, TEST).otherwise(TRAIN))


def filter_split(df: DataFrame, split: str) -> DataFrame:
    """Return the ``TRAIN`` or ``TEST`` rows of a split dataset."""
    return df.where(F.col("split") == split)


def _block_number(sort_key: Column, starts: Sequence[int]) -> Column:
    """Return the block index: the number of ``starts`` less than or equal to ``sort_key``."""
    return sum(
        ((sort_key >= start).cast("bigint") for start in starts),
        F.lit(0).cast("bigint"),
    )


def random_fold_starts(n_rows: int) -> list[int]:
    """Return the rank at which each fold starts in the random fold ordering."""
    return [fold * n_rows // FOLDS for fold in range(FOLDS)]


def with_random_folds(df: DataFrame, id_columns: Sequence[str] = ROW_ID) -> DataFrame:
    """Add ``fold``: random folds of nearly equal size for the network hyperparameter search."""
    row_hash = random_order("fold", id_columns)
    starts = values_at_ranks(df, row_hash, random_fold_starts)
    return df.withColumn("fold", _block_number(row_hash, starts[1:]))


def with_consecutive_folds(
    df: DataFrame, n_folds: int = FOLDS, order_by: str = "row_id"
) -> DataFrame:
    """Add ``fold``: consecutive blocks of a unique column. Earlier folds may have one extra row."""

    def get_start_ranks(n: int) -> list[int]:
        return [
            fold * (n // n_folds) + min(fold, n % n_folds) for fold in range(1, n_folds)
        ]

    starts = values_at_ranks(df, F.col(order_by), get_start_ranks)
    return df.withColumn("fold", _block_number(F.col(order_by), starts))


def empty_columns(df: DataFrame) -> list[str]:
    """Return the names of all-null columns. Short-circuits on the first fully populated row."""
    if not df.dropna().isEmpty():
        return []
    counts = df.agg(*(F.count(df[i]) for i in range(len(df.columns)))).first()
    return [name for name, count in zip(df.columns, counts) if count == 0]


def area_cut_report(df: DataFrame) -> DataFrame:
    """Report each track's bounding box and how many of its rows pass the study area filter."""
    lon = finite_or_null("lon")
    lat = finite_or_null("lat")
    report = alias_columns(
        n_rows=F.count("*"),
        n_kept=F.count_if(in_study_area()),
        n_west=F.count(lon) - F.count_if(in_study_area()),
        n_on_map=F.count_if(on_study_map()),
        lon_min=F.min(lon),
        lon_max=F.max(lon),
        lat_min=F.min(lat),
        lat_max=F.max(lat),
    )
    return df.groupBy(*TRACK_KEYS).agg(track_label(), *report).drop(*TRACK_KEYS)


def feature_statistics(
    train: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute the mean and scale of each feature's finite values in a single scan.

    The scale is the population standard deviation, or 1 for a constant feature.
    """

    def describe(name: str) -> Column:
        value = F.col(name)
        statistics = alias_columns(
            feature=F.lit(name),
            n_values=F.count(value),
            n_missing=F.count("*") - F.count(value),
            mean=F.when(is_constant(value), F.min(value)).otherwise(F.avg(value)),
            scale=F.when(is_constant(value), 1.0).otherwise(F.stddev_pop(value)),
        )
        return F.struct(*statistics)

    values = train.select(*(finite_or_null(name).alias(name) for name in features))
    return values.agg(F.array(*map(describe, features)).alias("all")).select(
        F.inline("all")
    )


@dataclass(frozen=True)
class Scaler:
    """The mean and scale of each feature in a training set; ``None`` if it had no finite values."""

    mean: Mapping[str, float | None]
    scale: Mapping[str, float | None]

    @property
    def features(self) -> tuple[str, ...]:
        """The feature names, in model input order."""
        return tuple(self.mean)

    @classmethod
    def identity(cls, features: Collection[str]) -> Scaler:
        """Return a scaler that leaves the given features unchanged."""
        return cls(dict.fromkeys(features, 0.0), dict.fromkeys(features, 1.0))

    @classmethod
    def fit(cls, train: DataFrame, features: Sequence[str] = FEATURES) -> Scaler:
        """Fit a scaler on the training set."""
        stats = feature_statistics(train, features).collect()
        return cls(
            {row.feature: row.mean for row in stats},
            {row.feature: row.scale for row in stats},
        )


def standardise(df: DataFrame, scaler: Scaler | None) -> DataFrame:
    """Scale the features with a fitted scaler. A test set is never scaled by its own statistics."""
    if scaler is None:
        raise ValueError("Fit a Scaler on the training set before scaling other rows.")
    return df.withColumns(
        {
            name: F.try_divide(
                finite_or_null(name) - F.lit(mean),
                F.lit(scaler.scale[name]).cast("double"),
            )
            for name, mean in scaler.mean.items()
        }
    )
