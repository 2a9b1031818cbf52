"""Linear models on standardized features, fitted from sums aggregated on the executors.

Each pass over the data yields a few small matrices, and only these are collected. MLlib's linear
regression is unsuitable here: it has no minimum-norm solution for collinear features, and its Huber
loss estimates a scale parameter, whereas we need a fixed threshold in credits.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termcast.models.batches import collect_sum
from termcast.operators.encoding import Scaler

_NEWTON_STEP_LENGTHS = (1.0, 0.5, 0.2)


@dataclass(frozen=True)
class LinearFit:
    """A fitted linear model. `coefficients` holds one weight per standardized feature, plus "intercept"."""

    scaler: Scaler
    coefficients: dict[str, float]
    passes: int
    mean_loss: float | None = None


def fit_least_squares(
    rows: DataFrame, features: Sequence[str], label: str
) -> LinearFit:
    """Minimize the squared error in two passes, choosing the minimum-norm solution if there are several."""
    scaler, design_df = _standardize_features(rows, features, label)
    return LinearFit(
        scaler, _coefficients_by_name(features, _least_squares(design_df)), passes=2
    )


def fit_huber(
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    threshold: float = 1.0,
    max_passes: int = 200,
) -> LinearFit:
    """Minimize the mean Huber loss, which is quadratic up to the threshold and linear beyond it.

    Each pass evaluates several candidate steps and keeps the best: a reweighted least-squares (IRLS) step, which
    always lowers the loss, and Newton steps, which converge in a few passes near the optimum.
    """
    scaler, design_df = _standardize_features(rows, features, label)
    candidates, passes = _least_squares(design_df)[None, :], 2
    n_weights = candidates.shape[1]
    while True:
        sums = collect_sum(
            design_df, lambda columns: _huber_sums(columns, candidates, threshold)
        )
        means = sums.reshape(len(candidates), -1) / scaler.n_rows
        passes = passes + 1
        best_idx = np.argmin(means[:, 0])
        weights = candidates[best_idx]
        loss = means[best_idx, 0]
        neg_gradient = means[best_idx, 1 : 1 + n_weights]
        hessian, weighted_gram = means[best_idx, 1 + n_weights :].reshape(
            2, n_weights, n_weights
        )
        newton_step, irls_step = _solve(hessian, neg_gradient), _solve(
            weighted_gram, neg_gradient
        )
        if max(np.abs(newton_step).max(), np.abs(irls_step).max()) < 1e-6:
            return LinearFit(
                scaler, _coefficients_by_name(features, weights), passes, float(loss)
            )
        if passes >= max_passes:
            raise ArithmeticError(
                f"The Huber fit has not converged after {passes} passes"
            )
        candidates = weights + np.array(
            [*(length * newton_step for length in _NEWTON_STEP_LENGTHS), irls_step]
        )


def _standardize_features(
    rows: DataFrame, features: Sequence[str], label: str
) -> tuple[Scaler, DataFrame]:
    """Return the fitted scaler and a DataFrame of the scaled features, the intercept and the label."""
    scaler = Scaler.fit(rows, features)
    if scaler.n_rows == 0:
        raise ValueError("There are no rows to fit on")
    return scaler, rows.select(
        *map(scaler.z_score, features), F.lit(1.0), F.col(label).cast("double")
    )


def _coefficients_by_name(
    features: Sequence[str], weights: np.ndarray
) -> dict[str, float]:
    return dict(zip([*features, "intercept"], weights.tolist()))


def _solve(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    return np.linalg.pinv(matrix, rcond=1e-11, hermitian=True) @ vector


def _least_squares(design_df: DataFrame) -> np.ndarray:
    gram = collect_sum(
        design_df, lambda columns: (columns @ columns.T).ravel()
    ).reshape(len(design_df.columns), -1)
    return _solve(gram[:-1, :-1], gram[:-1, -1])


def _huber_sums(
    columns: np.ndarray, candidates: np.ndarray, threshold: float
) -> np.ndarray:
    """Compute each candidate's loss, negative gradient, Hessian and reweighted Gram matrix."""
    x, y = columns[:-1], columns[-1]
    sums = []
    for residual in y - candidates @ x:
        clipped = np.clip(residual, -threshold, threshold)
        weight = threshold / np.maximum(np.abs(residual), threshold)
        sums += [
            clipped @ (residual - clipped / 2),
            x @ clipped,
            (x * (weight == 1)) @ x.T,
            (x * weight) @ x.T,
        ]
    return np.concatenate([np.ravel(part) for part in sums])
