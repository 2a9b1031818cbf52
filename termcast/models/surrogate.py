"""Local linear surrogate model (LIME; Ribeiro et al., 2016), used as an alternative explanation of a forecast.

Each row is perturbed by replacing some of its features with the values of a typical student. The
surrogate regresses the ensemble's predictions for these samples on the feature masks, giving more weight
to samples close to the original row. All rows share the same masks, so the regression is solved once, and
applying it to a row is a matrix product.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from termcast.domain import SEED
from termcast.models.batches import once_per_distinct_row, with_batch_columns
from termcast.models.ensemble import TreeEnsemble
from termcast.operators.features import model_inputs

_KERNEL_WIDTH = 0.75


def with_surrogate(
    df: DataFrame,
    model: TreeEnsemble,
    typical: Sequence[float],
    n_neighbours: int = 128,
    seed: int = SEED,
) -> DataFrame:
    """Add the ensemble's `raw_rate` and the surrogate's `intercept`, `fidelity` and `weights`.

    Each weight, in feature order, is the change in rate from using the row's value instead of the typical
    one. `fidelity` is the weighted R2 over the perturbed samples; near 1, the linear approximation is reliable.
    """
    used_indices = model.used_features()
    if n_neighbours < 4 * len(used_indices):
        raise ValueError(
            f"A model that reads {len(used_indices)} features needs at least {4 * len(used_indices)} neighbours"
        )
    masks = _sample_feature_masks(len(used_indices), n_neighbours, seed)
    kernel_weights = np.exp(
        -(~masks).sum(axis=1) / (_KERNEL_WIDTH**2 * max(len(used_indices), 1))
    )
    kernel_weights /= kernel_weights.sum()
    design_matrix = np.column_stack([np.ones(len(masks)), masks])
    weighted_pinv = np.linalg.pinv(
        design_matrix * np.sqrt(kernel_weights)[:, None]
    ) * np.sqrt(kernel_weights)
    typical_column = np.asarray(typical, dtype=float)[:, None]

    def predict_perturbed(feature_matrix: np.ndarray, mask: np.ndarray) -> np.ndarray:
        perturbed = feature_matrix.copy()
        perturbed[used_indices[~mask]] = typical_column[used_indices[~mask]]
        return model.predict(perturbed)

    @once_per_distinct_row
    def fit(feature_matrix: np.ndarray) -> tuple[np.ndarray, ...]:
        predictions = np.stack(
            [predict_perturbed(feature_matrix, mask) for mask in masks]
        )
        deltas = predictions - predictions[0]
        coefficients = weighted_pinv @ deltas
        residual_var = kernel_weights @ (deltas - design_matrix @ coefficients) ** 2
        total_var = kernel_weights @ (deltas - kernel_weights @ deltas) ** 2
        fidelity = 1 - np.divide(
            residual_var, total_var, out=np.zeros_like(total_var), where=total_var > 0
        )
        weights = np.zeros(feature_matrix.shape)
        weights[used_indices] = coefficients[1:]
        return predictions[0], predictions[0] + coefficients[0], fidelity, weights

    schema = "raw_rate double, intercept double, fidelity double, weights array<double>"
    return with_batch_columns(df, model_inputs(df, model.features), fit, schema)


def _sample_feature_masks(n_features: int, n_masks: int, seed: int) -> np.ndarray:
    """Sample complementary pairs of masks, where True keeps a feature. The first mask keeps all features."""
    base_masks = np.random.default_rng(seed).random((n_masks // 2, n_features)) < 0.5
    base_masks[0] = True
    return np.vstack([base_masks, ~base_masks])
