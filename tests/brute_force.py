"""Brute-force reference implementations for validating the distributed statistics."""

import numpy as np
import pandas as pd


def auc(scores, labels) -> float:
    """Compute ROC AUC by comparing every positive-negative pair."""
    scores = np.asarray(scores, float)
    labels = np.asarray(labels, bool)
    return float((np.sign(scores[labels, None] - scores[None, ~labels]).mean() + 1) / 2)


def segment_mean_score(df: pd.DataFrame, segment_col: str, label_col: str) -> pd.Series:
    """Return a baseline score for each row: the mean label of its segment."""
    return df.groupby(segment_col, dropna=False)[label_col].transform("mean")


def fit_logistic_regression(
    x: np.ndarray, y: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return maximum-likelihood coefficients and standard errors, using Newton's method on unaggregated rows."""
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        fisher_information = (x.T * (p * (1 - p))) @ x
        beta += np.linalg.solve(fisher_information, x.T @ (y - p))
    return beta, np.sqrt(np.diag(np.linalg.inv(fisher_information)))


def ols_fitted_values(x: pd.DataFrame, y) -> np.ndarray:
    """Return OLS fitted values, using an intercept and one-hot encoded string columns."""
    design_matrix = np.column_stack(
        [np.ones(len(x)), pd.get_dummies(x, dummy_na=True).to_numpy(float)]
    )
    return (
        design_matrix
        @ np.linalg.lstsq(design_matrix, np.asarray(y, float), rcond=None)[0]
    )


def r_squared(x: pd.DataFrame, y) -> float:
    y = np.asarray(y, float)
    return float(
        1 - ((y - ols_fitted_values(x, y)) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    )


def distances_to_centroids(
    vectors: pd.DataFrame, clusters: pd.Series
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's distance to its assigned centroid and to the nearest centroid."""
    centroids = vectors.astype(float).groupby(clusters).mean()
    distances = np.linalg.norm(
        vectors.to_numpy(float)[:, None] - centroids.to_numpy()[None], axis=2
    )
    assigned_distances = distances[
        np.arange(len(vectors)), centroids.index.get_indexer(clusters[vectors.index])
    ]
    return assigned_distances, distances.min(axis=1)
