"""Credit load recommendations, based on forecasts for every load lighter than the one a student requested.

The forecast changes only where the load, or its ratio to the student's average load, crosses a split threshold. Only
loads adjacent to those thresholds are scored, so a mistyped load of a million credits costs no more than one of fifty.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termcast.models.batches import once_per_distinct_row, with_batch_columns
from termcast.models.ensemble import TreeEnsemble
from termcast.operators.features import model_inputs

_LOADS_PER_BATCH = 2**18


def recommend_loads(df: DataFrame, model: TreeEnsemble, safe_rate: float) -> DataFrame:
    """Return rows with a positive load and a `pred_pass_rate` below `safe_rate`. Expects up-to-date features.

    Adds `best_rate`, the highest rate of any integer load up to the requested one, and the largest safe
    `advised_load` with its `advised_rate` and `advised_credits`. The last three are null if no load is safe.
    """

    @once_per_distinct_row
    def compute_advice(columns: np.ndarray) -> np.ndarray:
        return _compute_load_advice(model, columns, safe_rate)

    ddl = "pred_pass_rate double, advised_load double, advised_rate double, best_rate double"
    advice_df = with_batch_columns(
        df.filter("tc_dangky > 0"),
        model_inputs(df, model.features),
        compute_advice,
        ddl,
    )
    load, rate = (
        F.when(F.col("advised_load") > 0, F.col(name))
        for name in ("advised_load", "advised_rate")
    )
    at_risk_df = advice_df.filter("advised_load < tc_dangky")
    return at_risk_df.withColumns(
        {
            "advised_load": load.cast("int"),
            "advised_rate": rate,
            "advised_credits": load * rate,
        }
    )


def _compute_load_advice(
    model: TreeEnsemble, columns: np.ndarray, safe_rate: float
) -> np.ndarray:
    """Return each row's predicted rate, its largest safe load (or 0), that load's rate, and the best rate of any load."""
    load_idx, ratio_idx, avg_load_idx = map(
        model.features.index, ("tc_dangky", "load_ratio", "hist_avg_tc_dangky")
    )
    is_split = model.left != model.right
    load_thresholds, ratio_thresholds = (
        np.unique(model.threshold[is_split & (model.split_feature == i)])
        for i in (load_idx, ratio_idx)
    )
    predicted_rates = model.predict(columns).clip(0, 1)
    advice = np.array(
        [predicted_rates, columns[load_idx], predicted_rates, predicted_rates]
    )

    at_risk_idx = np.flatnonzero(predicted_rates.round(9) < safe_rate)
    chunk_size = 1 + _LOADS_PER_BATCH // (
        1 + len(load_thresholds) + 3 * len(ratio_thresholds)
    )
    for row_idx in (
        at_risk_idx[start : start + chunk_size]
        for start in range(0, len(at_risk_idx), chunk_size)
    ):
        requested = columns[load_idx, row_idx, None]
        divisor = np.where(
            columns[avg_load_idx, row_idx] == 0, 1.0, columns[avg_load_idx, row_idx]
        )
        ratio_loads = np.floor(divisor[:, None] * ratio_thresholds)
        breakpoints = [
            requested,
            np.tile(np.floor(load_thresholds), (len(row_idx), 1)),
            ratio_loads - 1,
            ratio_loads,
            ratio_loads + 1,
        ]
        loads = np.sort(np.hstack(breakpoints).clip(1, requested), axis=1)

        unique_idx = np.nonzero(np.diff(loads, axis=1, prepend=0))
        candidates = columns.take(row_idx[unique_idx[0]], axis=1)
        rates = np.full(loads.shape, -1.0)
        candidates[load_idx], candidates[ratio_idx] = (
            loads[unique_idx],
            loads[unique_idx] / divisor[unique_idx[0]],
        )
        rates[unique_idx] = model.predict(candidates).clip(0, 1)

        safe_loads = np.where(rates.round(9) >= safe_rate, loads, 0)
        max_safe_idx = (np.arange(len(row_idx)), safe_loads.argmax(axis=1))
        advice[1:, row_idx] = (
            safe_loads[max_safe_idx],
            rates[max_safe_idx],
            rates.max(axis=1),
        )
    return advice
