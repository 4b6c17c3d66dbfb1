"""Dense NumPy reference implementations of the models, for inputs small enough to collect."""

import numpy as np
from pyspark.sql import DataFrame


def collect_active_buckets(term_counts_df: DataFrame) -> np.ndarray:
    return np.unique(
        np.concatenate([row.term_counts.indices for row in term_counts_df.collect()])
    )


def dense_features(rows: list, idf: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    features = np.zeros((len(rows), len(buckets)))
    for i, row in enumerate(rows):
        features[i, np.searchsorted(buckets, row.term_counts.indices)] = (
            row.term_counts.values
        )
    return features * idf[buckets]


def extract_labels(rows: list) -> np.ndarray:
    return np.array([row.issue_label for row in rows])


def fit_logistic_newton(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """Return the weights and intercept that minimize mean log loss + penalty / 2 * sum(weights**2)."""
    design_matrix = np.column_stack([features, np.ones(len(labels))])
    ridge = np.diag([penalty] * features.shape[1] + [0.0])
    coefficients = np.zeros(design_matrix.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-design_matrix @ coefficients))
        gradient = design_matrix.T @ (p - labels) / len(labels) + ridge @ coefficients
        hessian = (design_matrix.T * p * (1 - p)) @ design_matrix / len(labels) + ridge
        coefficients -= np.linalg.solve(hessian, gradient)
    return coefficients[:-1], coefficients[-1]


def mean_log_loss(log_odds: np.ndarray, labels: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, log_odds) - labels * log_odds))
