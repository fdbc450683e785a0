"""Tests for train/test splitting and feature scaling against a pandas reference."""

import math

import numpy as np
import pandas as pd
import pytest

from wakeline.operators.dataset import (
    Scaler,
    standardise,
    with_consecutive_folds,
    with_split,
)
from wakeline.queries import datasets
from wakeline.schema import FEATURES
from wakeline.sources.tables import read_table


@pytest.fixture(params=["medium_dir", "odd_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_split_is_exact_uniform_and_deterministic(spark, folder):
    split_pdf = (
        datasets.split_train_test(spark, folder).toPandas().sort_values("row_id")
    )
    source_df = read_table(spark, folder, "feature_rows")
    is_test = split_pdf.split == "test"
    assert len(split_pdf) == source_df.count() and is_test.sum() == math.ceil(
        len(split_pdf) / 4
    )
    for group_keys in (
        [split_pdf.peng_number, split_pdf.trip],
        np.arange(len(split_pdf)) // 100,
    ):
        sizes = is_test.groupby(group_keys).size()
        test_counts = is_test.groupby(group_keys).sum()
        assert ((test_counts - sizes / 4).abs() <= 3 * np.sqrt(sizes)).all()
    repartitioned_test_rows = (
        with_split(source_df.repartition(7)).where("split = 'test'").collect()
    )
    assert {row.row_id for row in repartitioned_test_rows} == set(
        split_pdf.row_id[is_test]
    )


@pytest.mark.parametrize("size", [0, 1, 3, 7])
def test_split_and_fold_assignment_handle_tiny_tables(spark, size):
    df = spark.range(size).selectExpr("id * id AS row_id")
    assert with_split(df).where("split = 'test'").count() == math.ceil(size / 4)
    folds = [row.fold for row in sorted(with_consecutive_folds(df).collect())]
    assert folds == [
        fold for fold, part in enumerate(np.array_split(range(size), 5)) for _ in part
    ]


def test_both_splits_are_scaled_with_training_statistics(spark, folder):
    prepared = (
        datasets.dataset_prepare(spark, folder)
        .toPandas()
        .set_index("row_id")
        .sort_index()
    )
    source = pd.read_parquet(f"{folder}/feature_rows.parquet").replace(
        [np.inf, -np.inf], np.nan
    )
    source = source[source.lon > -61.4].set_index("row_id").sort_index()
    features = source[list(FEATURES)]
    train = features[prepared.split == "train"]
    assert (prepared.split == "test").sum() == math.ceil(len(source) / 4)
    expected = (features - train.mean()) / train.std(ddof=0)
    pd.testing.assert_frame_equal(prepared[list(FEATURES)], expected, rtol=0, atol=1e-9)
    pd.testing.assert_series_equal(prepared.direction, source.direction)


def test_standardise_handles_constant_and_all_null_features(spark):
    df = spark.range(9).selectExpr("0.1D AS lon", "double(NULL) AS lat")
    scaled_df = standardise(df, Scaler.fit(df, ["lon", "lat"]))
    assert scaled_df.distinct().collect() == [(0.0, None)]


def test_standardise_requires_fitted_scaler(spark):
    with pytest.raises(ValueError, match="Fit a Scaler"):
        standardise(spark.range(1), None)
