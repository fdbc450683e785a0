"""Test the linear models, which are fitted from moments, against row-level least squares."""

import numpy as np
import pytest

from tests.comparison import assert_same_rows
from tests.least_squares import load_complete_features, design_matrix, r2, fit_ridge
from tests.odd_tables import generate_labelled_rows, write_tables
from wakeline.queries import models, streams
from wakeline.schema import FEATURES

ALPHAS = (0.00005, 0.0005, 0.005)


@pytest.fixture(scope="module")
def constant_lat_dir(tmp_path_factory) -> str:
    rows = [(*row[:4], -63.1, *row[5:]) for row in generate_labelled_rows(23)]
    return write_tables(tmp_path_factory.mktemp("constant"), feature_rows=rows)


@pytest.fixture(params=["medium_dir", "odd_dir", "constant_lat_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_fit_matches_least_squares(spark, folder):
    pdf = load_complete_features(folder)
    design = design_matrix(pdf)
    labels = pdf.direction.to_numpy()
    fits = {alpha: fit_ridge(design, labels, alpha) for alpha in ALPHAS}
    expected = [
        (a, len(pdf), *w.tolist(), r2(labels, design @ w)) for a, w in fits.items()
    ]
    assert_same_rows(models.linear_direction_fit(spark, folder), expected)


def test_cross_validation_matches_refitting_each_fold(spark, folder):
    pdf, expected = load_complete_features(folder), []
    design = design_matrix(pdf)
    labels = pdf.direction.to_numpy()
    for fold, test in enumerate(np.array_split(np.arange(len(pdf)), 5)):
        train = np.delete(np.arange(len(pdf)), test)
        for alpha in ALPHAS:
            predicted = design[test] @ fit_ridge(design[train], labels[train], alpha)
            mae = float(np.abs(labels[test] - predicted).mean())
            expected.append(
                (alpha, fold, len(train), len(test), mae, r2(labels[test], predicted))
            )
    assert_same_rows(models.linear_direction_cv(spark, folder), expected)


def test_streaming_fit_matches_least_squares(spark, odd_dir):
    pdf = load_complete_features(odd_dir)
    intercept, *weights = fit_ridge(
        design_matrix(pdf), pdf.direction.to_numpy(), 0.0005
    ).tolist()
    expected = [
        (name, len(pdf), pdf[name].mean(), pdf[name].std(ddof=0), weight, intercept)
        for name, weight in zip(FEATURES, weights)
    ]
    assert_same_rows(streams.stream_linear_refit(spark, odd_dir), expected)


def test_handles_too_few_rows_and_constant_label(spark, empty_dir, tmp_path):
    tables_dir = write_tables(
        tmp_path, feature_rows=[(*row[:-1], 0.1) for row in generate_labelled_rows(4)]
    )
    assert models.linear_direction_fit(spark, empty_dir).isEmpty()
    assert models.linear_direction_cv(spark, tables_dir).isEmpty()
    expected = [(alpha, 4, 0.1, 0.0, 0.0, 0.0, 0.0, None) for alpha in ALPHAS]
    assert_same_rows(models.linear_direction_fit(spark, tables_dir), expected)
