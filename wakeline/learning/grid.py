"""Hyperparameter grid for the neural network grid search."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

ParamGrid = Mapping[str, Sequence[str | float]]

# Values to search for each hyperparameter; alpha is the L2 penalty. Candidates are indexed from 0
# in this order, with the last hyperparameter varying fastest.
PARAM_GRID = {
    "activation": ("identity", "tanh", "relu"),
    "alpha": (0.00005, 0.0005, 0.005),
    "hidden_size": (5, 10, 50),
    "learning_rate_init": (0.01, 0.001, 0.0001),
    "solver": ("lbfgs", "sgd", "adam"),
}

HYPERPARAMS_SCHEMA = "activation string, alpha double, hidden_size bigint, learning_rate_init double, solver string"


@dataclass(frozen=True)
class Hyperparameters:
    """Network architecture and training hyperparameters. The defaults work well on logger tracks."""

    activation: str = "relu"
    alpha: float = 0.0005
    hidden_size: int = 50
    learning_rate_init: float = 0.01
    solver: str = "adam"


def normalize_grid(grid: ParamGrid) -> ParamGrid:
    """Validate a grid, order it like ``PARAM_GRID``, deduplicate values and fill in defaults."""
    if unknown := set(grid) - set(PARAM_GRID):
        raise ValueError(f"There are no settings {sorted(unknown)}.")
    normalized = {
        n: tuple(dict.fromkeys(grid.get(n, [getattr(Hyperparameters(), n)])))
        for n in PARAM_GRID
    }
    for name, values in normalized.items():
        if (
            not values
            or name in ("activation", "solver")
            and set(values) - set(PARAM_GRID[name])
        ):
            raise ValueError(f"{list(values)} are no possible values of {name}.")
    return normalized


def expand_grid(grid: ParamGrid) -> tuple[Hyperparameters, ...]:
    """Return every combination of a grid's values, ordered by candidate index."""
    return tuple(
        Hyperparameters(*values) for values in product(*normalize_grid(grid).values())
    )


CANDIDATES = expand_grid(PARAM_GRID)


def grid_value_index(
    param_name: str, candidate_col: str = "candidate", grid: ParamGrid = PARAM_GRID
) -> Column:
    """Decode a candidate index into an index into one hyperparameter's list of values."""
    grid, names = normalize_grid(grid), list(PARAM_GRID)
    stride = math.prod(len(grid[name]) for name in names[names.index(param_name) + 1 :])
    return F.expr(f"{candidate_col} div {stride} % {len(grid[param_name])}")


def hyperparam_columns(
    candidate_col: str = "candidate", grid: ParamGrid = PARAM_GRID
) -> list[Column]:
    """Decode a candidate index into one column per hyperparameter."""
    column_types = dict(field.split() for field in HYPERPARAMS_SCHEMA.split(", "))
    return [
        F.lit(list(values))[grid_value_index(name, candidate_col, grid)]
        .cast(column_types[name])
        .alias(name)
        for name, values in normalize_grid(grid).items()
    ]
