"""Naive reference implementations of the models and metrics, for small in-memory datasets."""

import numpy as np
import pandas as pd

from holdfast.queries import shared_sql
from holdfast.schema import CATEGORICAL_FEATURES, FLAGS, MEASURES
from tests.compare import run_sql


def roc_auc(labels, scores) -> float:
    """Compute ROC AUC by comparing the scores of every positive-negative pair."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2
    )


def r_squared(actual: pd.Series, predicted: pd.Series) -> float:
    """Compute the coefficient of determination (R-squared)."""
    return 1 - ((actual - predicted) ** 2).mean() / actual.var(ddof=0)


def model_inputs(
    data_dir: str, train_index: pd.Index | slice = slice(None)
) -> tuple[pd.DataFrame, pd.Series]:
    """Return the imputed, scaled and one-hot encoded features and the labels of labelled customers, indexed by ID."""
    features = run_sql(
        f"FROM {shared_sql.with_features(shared_sql.LABELLED)}", data_dir
    ).to_pandas()
    features = features.set_index("customer_id")
    numeric_features = features[list(MEASURES)].astype(float)
    numeric_features = numeric_features.fillna(
        numeric_features.loc[train_index].median()
    )
    dummies = []
    for name in CATEGORICAL_FEATURES:
        if name == "tenure_group":
            values = features[name]
            levels = ["6-12m", "12-24m", "24-48m", "48-72m"]
        else:
            values = features[name].fillna(features[name].loc[train_index].mode().min())
            levels = sorted(set(values.loc[train_index]))[1:]
        dummies.append(
            pd.get_dummies(values.astype(pd.CategoricalDtype(levels)), prefix=name)
        )
    scaled = (
        numeric_features - numeric_features.loc[train_index].mean()
    ) / numeric_features.loc[train_index].std(ddof=0)
    return (
        pd.concat([scaled, features[list(FLAGS)], *dummies], axis=1).astype(float),
        features.label,
    )


class LogisticProblem:
    """Class-balanced log-loss with an L2 penalty. The first weight is the intercept, which is not penalized."""

    def __init__(self, inputs: pd.DataFrame, labels: pd.Series):
        self._design = np.column_stack([np.ones(len(inputs)), inputs])
        self._labels = labels.to_numpy()
        self._row_weights = len(labels) / (2 * np.bincount(self._labels)[self._labels])
        self._penalized = np.arange(self._design.shape[1]) > 0

    def objective(self, weights: np.ndarray) -> float:
        """Compute the weighted log-loss plus the L2 penalty."""
        log_odds = self._design @ weights
        losses = np.logaddexp(0, log_odds) - self._labels * log_odds
        return self._row_weights @ losses + (weights[1:] ** 2).sum() / 2

    def gradient(self, weights: np.ndarray) -> np.ndarray:
        """Compute the gradient of the objective with respect to the weights."""
        errors = 1 / (1 + np.exp(-(self._design @ weights))) - self._labels
        return self._design.T @ (self._row_weights * errors) + self._penalized * weights

    def improved(self, weights: np.ndarray) -> np.ndarray:
        """Return the weights after one Newton step, solved by conjugate gradients to scale to many features."""
        p = 1 / (1 + np.exp(-(self._design @ weights)))
        curvature = self._row_weights * p * (1 - p)
        residual = -self.gradient(weights)
        direction = residual
        for _ in range(80):
            hessian_product = (
                self._design.T @ (curvature * (self._design @ direction))
                + self._penalized * direction
            )
            residual_norm_sq = residual @ residual
            step_size = residual_norm_sq / (direction @ hessian_product)
            weights = weights + step_size * direction
            residual = residual - step_size * hessian_product
            direction = residual + residual @ residual / residual_norm_sq * direction
        return weights

    def optimum(self) -> np.ndarray:
        """Solve for the optimal weights using Newton's method."""
        weights = np.zeros(self._design.shape[1])
        for _ in range(15):
            p = 1 / (1 + np.exp(-self._design @ weights))
            hessian = (
                self._design.T * self._row_weights * p * (1 - p)
            ) @ self._design + np.diag(self._penalized)
            weights -= np.linalg.solve(hessian, self.gradient(weights))
        return weights
