"""NumPy reference implementation of ridge regression on raw rows, used to verify fitted models."""

import numpy as np
import pandas as pd

from wakeline.schema import FEATURES, LABELLED_COLUMNS


def load_complete_features(folder: str) -> pd.DataFrame:
    """Load the feature rows with no missing or infinite values, indexed and sorted by row id."""
    df = (
        pd.read_parquet(f"{folder}/feature_rows.parquet")
        .set_index("row_id")
        .sort_index()
    )
    return df[np.isfinite(df[list(LABELLED_COLUMNS)]).all(axis=1)]


def design_matrix(df: pd.DataFrame) -> np.ndarray:
    """Return an intercept column and the standardised features. Constant features become 0."""
    features = df[list(FEATURES)]
    scaled = (features - features.mean()) / features.std(ddof=0).where(
        features.nunique() > 1, np.inf
    )
    return np.column_stack([np.ones(len(df)), scaled])


def fit_ridge(design: np.ndarray, labels: np.ndarray, alpha: float = 0.0) -> np.ndarray:
    """Fit ridge regression and return the intercept and weights. The intercept is not penalised."""
    penalty = np.sqrt(alpha) * np.eye(design.shape[1])[1:]
    targets = np.concatenate([labels, np.zeros(len(penalty))])
    return np.linalg.lstsq(np.vstack([design, penalty]), targets, rcond=None)[0]


def r2(y_true: np.ndarray, y_pred: np.ndarray) -> float:
    """Return the coefficient of determination."""
    return float(1 - np.mean((y_true - y_pred) ** 2) / np.var(y_true))


def linear_r2(df: pd.DataFrame, is_test: np.ndarray | None = None) -> float:
    """Return the R2 of a linear fit on the held-out rows, or in-sample if ``is_test`` is None."""
    design = design_matrix(df)
    labels = df.direction.to_numpy()
    train, test = (slice(None), slice(None)) if is_test is None else (~is_test, is_test)
    return r2(labels[test], design[test] @ fit_ridge(design[train], labels[train]))
