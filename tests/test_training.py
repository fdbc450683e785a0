"""Tests for the network trainer: gradients, solvers, shards and held-out rows."""

import tracemalloc
from dataclasses import replace

import numpy as np
import pytest
from tests.odd_tables import generate_labelled_rows
from wakeline.learning import shards
from wakeline.learning.grid import (
    CANDIDATES,
    Hyperparameters,
    expand_grid,
    hyperparam_columns,
)
from wakeline.operators.dataset import complete_rows
from wakeline.schema import TABLE_SCHEMAS


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(
        generate_labelled_rows(4000), TABLE_SCHEMAS["feature_rows"]
    )


@pytest.mark.parametrize(
    "grid", [{"depth": [1]}, {"solver": ["newton"]}, {"alpha": []}], ids=str
)
def test_expand_grid_rejects_invalid_grids(grid):
    with pytest.raises(ValueError):
        expand_grid(grid)


def test_candidate_ids_decode_identically_in_python_and_spark(spark):
    decoded = spark.range(len(CANDIDATES)).select(*hyperparam_columns("id")).collect()
    assert tuple(Hyperparameters(*row) for row in decoded) == CANDIDATES
    assert CANDIDATES[81 + 2 * 27 + 9 + 2] == Hyperparameters(
        "tanh", 0.005, 10, 0.01, "adam"
    )
