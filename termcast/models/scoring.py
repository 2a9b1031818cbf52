"""Scoring a DataFrame with a saved tree ensemble.

Real ensembles have too many nodes to compile into a CASE expression, and joining rows to nodes would
shuffle every row once per tree. Instead, the trees are sent to the executors as size-limited arrays, and
each task traverses them one batch at a time. Rows are never shuffled.
"""

import logging
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termcast.domain import FEATURES
from termcast.functions.numbers import quoted
from termcast.models.batches import (
    once_per_distinct_row,
    sum_batch_vectors,
    with_batch_columns,
)
from termcast.models.ensemble import TreeEnsemble, build_ensemble
from termcast.models.leaf_paths import leaf_paths
from termcast.models.shapley import largest_first, shapley_values
from termcast.operators.features import model_inputs

log = logging.getLogger(__name__)

# Enough for 4,000 full trees of depth 10, the largest model that tuning can choose; about 400 MB.
MAX_NODES = 8_200_000


def load_ensemble(
    nodes_df: DataFrame, features: Sequence[str] = FEATURES, max_nodes: int = MAX_NODES
) -> TreeEnsemble:
    """Collect one model's rows of a node table to the driver and build its ensemble."""
    table = nodes_df.drop("model_name", "gain").limit(max_nodes + 1).toArrow()
    if not 0 < table.num_rows <= max_nodes:
        raise ValueError(f"A model must have from 1 to {max_nodes} nodes")
    model = build_ensemble(table, features)
    if model.n_damaged:
        log.warning(
            "%d nodes of the model are incomplete, so its forecasts lack part of their trees",
            model.n_damaged,
        )
    return model


def with_scores(df: DataFrame, models: Mapping[str, TreeEnsemble]) -> DataFrame:
    """Add each model's unclipped prediction as a column named after it. All models must use the same features."""
    (features,) = {model.features for model in models.values()}
    ddl = ", ".join(f"{quoted(name)} double" for name in models)
    return with_batch_columns(
        df,
        model_inputs(df, features),
        lambda columns: [model.predict(columns) for model in models.values()],
        ddl,
    )


def with_raw_rate(df: DataFrame, model: TreeEnsemble) -> DataFrame:
    return with_scores(df, {"raw_rate": model})


def with_scores_for_inputs(
    df: DataFrame, model: TreeEnsemble, inputs: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add one model's unclipped prediction for each named set of input columns, using a single Python UDF."""

    def score_batch(columns: np.ndarray) -> list[np.ndarray]:
        return [
            model.predict(input_set) for input_set in np.split(columns, len(inputs))
        ]

    ddl = ", ".join(f"{quoted(name)} double" for name in inputs)
    return with_batch_columns(
        df,
        [column for names in inputs.values() for column in model_inputs(df, names)],
        score_batch,
        ddl,
    )


def with_attributions(df: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Add `raw_rate` and its Shapley decomposition: `expected_value` and `attributions` in feature order.

    `ranking` lists the feature indices in descending order of absolute attribution.
    """
    paths = leaf_paths(model)

    @once_per_distinct_row
    def explain_batch(columns: np.ndarray) -> tuple[np.ndarray, ...]:
        attributions = shapley_values(paths, columns)
        return model.predict(columns), attributions, largest_first(attributions)

    ddl = "raw_rate double, attributions array<double>, ranking array<int>"
    explained_df = with_batch_columns(
        df, model_inputs(df, model.features), explain_batch, ddl
    )
    return explained_df.withColumn("expected_value", F.lit(paths.expected_value))


def staged_errors(df: DataFrame, model: TreeEnsemble, label: str) -> DataFrame:
    """Compute the `rmse` of the model truncated after each `tree_no`. Tasks return one sum per tree, not per row."""

    def sum_squared_errors(columns: np.ndarray) -> np.ndarray:
        residual, sums = columns[-1], []
        for output in model.tree_outputs(columns[:-1]):
            residual = residual - output
            sums += [residual @ residual, len(residual)]
        return np.array(sums)

    totals_df = sum_batch_vectors(
        df.select(*model_inputs(df, model.features), F.col(label).cast("double")),
        sum_squared_errors,
    )
    tree_numbers = F.split(F.lit(",".join(map(str, model.tree_numbers))), ",").cast(
        "array<int>"
    )
    return totals_df.groupBy(
        F.get(tree_numbers, F.expr("int(position div 2)")).alias("tree_no")
    ).agg(
        F.sqrt(F.min_by("total", "position") / F.max_by("total", "position")).alias(
            "rmse"
        )
    )
