"""Model evaluation and selection on held-out terms. All inputs are materialized `with_vector` output."""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import replace
from itertools import product
from typing import NamedTuple

from pyspark.ml import Estimator
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termcast.domain import SEED, TERM_COL
from termcast.functions.credits import clip_to_load
from termcast.functions.metrics import rmse
from termcast.functions.terms import format_term
from termcast.models import large_fits
from termcast.models.boosting import MAX_BINS, boosted_trees, fit_boosted
from termcast.models.settings import BoostSettings
from termcast.operators.splits import strict_split, split_train_valid
from termcast.session import Item, Result, map_concurrently
from termcast.sources.scratch import get_checkpoint_dir, create_small_df

MAX_CONCURRENT_FITS = 5
FOREST_TREES = 100


def fit_in_parallel(
    df: DataFrame, fit: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one fit on `df` per item concurrently, and return the results in order.

    A fit is a long chain of short jobs, so overlapping several keeps executors busy. Each also caches its own
    residuals for all rows, so concurrency decreases as the number of partitions per core grows.
    """
    spark = df.sparkSession
    partitions_per_core = math.ceil(
        df.rdd.getNumPartitions() / spark.sparkContext.defaultParallelism
    )
    return map_concurrently(
        spark,
        fit,
        items,
        at_once=max(1, MAX_CONCURRENT_FITS // max(1, partitions_per_core)),
    )


class MeanBaseline(NamedTuple):
    """Training and validation row counts, and the validation RMSE of always predicting the training mean."""

    n_train: int
    n_valid: int
    rmse: float


def mean_baseline(df: DataFrame, label: str) -> MeanBaseline:
    """Compute the baseline for a DataFrame with a `split` column. Raises if the training or validation set is empty."""
    moments_df = df.groupBy("split").agg(F.count("*"), F.avg(label), F.var_pop(label))
    stats_by_split = {split: stats for split, *stats in moments_df.collect()}
    if not {"train", "valid"} <= set(stats_by_split):
        raise ValueError("Judging a model needs both training and validation rows")
    (n_train, train_mean, _), (n_valid, valid_mean, variance) = (
        stats_by_split["train"],
        stats_by_split["valid"],
    )
    return MeanBaseline(
        n_train, n_valid, (variance + (valid_mean - train_mean) ** 2) ** 0.5
    )


def prepare_training_data(
    df: DataFrame, label: str
) -> AbstractContextManager[DataFrame | large_fits.BinnedRows]:
    """Prepare rows with a `split` column for reuse across `validation_rmse` calls. A large table is binned once."""
    train_df, valid_df = split_train_valid(df)
    if not large_fits.is_large(train_df) or valid_df.isEmpty():
        return nullcontext(df)
    return large_fits.binned_split(df, boosted_trees(BoostSettings(), label))


def validation_rmse(
    dataset: DataFrame | large_fits.BinnedRows, settings: BoostSettings, label: str
) -> float:
    """Fit boosted trees on the "train" rows and return the RMSE of their unclipped predictions on the "valid" rows."""
    with (
        prepare_training_data(dataset, label)
        if isinstance(dataset, DataFrame)
        else nullcontext(dataset)
    ) as prepared:
        if isinstance(prepared, large_fits.BinnedRows):
            return large_fits.boost(prepared, boosted_trees(settings, label))[1][-1]
        train_df, valid_df = split_train_valid(prepared)
        return (
            fit_boosted(train_df, settings, label)
            .transform(valid_df)
            .agg(rmse(label, "prediction"))
            .first()[0]
        )


def validation_errors(
    df: DataFrame, candidates: Sequence[BoostSettings], label: str
) -> list[float]:
    """Return the `validation_rmse` of each candidate configuration."""
    with prepare_training_data(df, label) as prepared:
        return fit_in_parallel(
            df, lambda settings: validation_rmse(prepared, settings, label), candidates
        )


def walk_forward_validate(
    df: DataFrame, valid_terms: Sequence[int], settings: BoostSettings, label: str
) -> DataFrame:
    """Return one row per fold, fitting a new model on all earlier terms and evaluating it on the fold's term."""

    def split_at(term: int) -> DataFrame:
        return df.withColumn("split", strict_split(term))

    baselines = fit_in_parallel(
        df, lambda term: mean_baseline(split_at(term), label), valid_terms
    )
    large_folds = [
        term
        for term, baseline in zip(valid_terms, baselines)
        if baseline.n_train > large_fits.MAX_MLLIB_ROWS
    ]
    small_folds = [term for term in valid_terms if term not in large_folds]
    errors = dict(
        zip(
            small_folds,
            fit_in_parallel(
                df,
                lambda term: validation_rmse(split_at(term), settings, label),
                small_folds,
            ),
        )
    )
    if large_folds:
        errors.update(
            _evaluate_large_folds(
                df, sorted(set(large_folds)), boosted_trees(settings, label)
            )
        )
    return create_small_df(
        df.sparkSession,
        [
            (fold, format_term(term), *baseline, settings.n_estimators, errors[term])
            for fold, (term, baseline) in enumerate(
                zip(valid_terms, baselines), start=1
            )
        ],
        "fold int, valid_term string, n_train bigint, n_valid bigint, baseline_rmse double, trees int, rmse double",
    )


def _evaluate_large_folds(
    df: DataFrame, terms: Sequence[int], estimator: GBTRegressor
) -> dict[int, float]:
    """Return RMSE by term, binning once. The ascending `terms` get odd segment ids, the periods between them even ids."""
    segment_id = sum(
        (F.col(TERM_COL) >= term).cast("int") + (F.col(TERM_COL) > term).cast("int")
        for term in terms
    )
    with large_fits.binned(
        df.filter(F.col(TERM_COL) <= terms[-1]),
        estimator,
        segment_id,
        range(1, 2 * len(terms), 2),
    ) as binned_rows:
        return {
            term: errors[-1]
            for term, (_, errors) in zip(
                terms, large_fits.boost_folds(binned_rows, estimator)
            )
        }


def run_grid_search(
    df: DataFrame,
    base_settings: BoostSettings,
    label: str,
    depths: Sequence[int] = (3, 5),
    leaf_sizes: Sequence[int] = (5, 100),
    feature_percents: Sequence[int] = (50, 100),
) -> DataFrame:
    """Return one row per combination of the three hyperparameters. Ties for the best RMSE go to the lower values."""

    def build_settings(depth: int, leaf_size: int, percent: int) -> BoostSettings:
        return replace(
            base_settings,
            max_depth=depth,
            min_child_weight=leaf_size,
            colsample_bytree=percent / 100,
        )

    baseline = mean_baseline(df, label)
    grid = list(product(depths, leaf_sizes, feature_percents))
    errors = validation_errors(df, [build_settings(*params) for params in grid], label)
    _, best_params = min(zip(errors, grid))
    return create_small_df(
        df.sparkSession,
        [
            (
                *params,
                *baseline,
                base_settings.n_estimators,
                error,
                params == best_params,
            )
            for params, error in zip(grid, errors)
        ],
        "max_depth int, min_leaf_rows int, feature_pct int, n_train bigint, n_valid bigint, baseline_rmse double,"
        " trees int, rmse double, is_best boolean",
    )


def credit_estimators(boost_settings: BoostSettings) -> dict[str, Estimator]:
    """Return three estimators of completed credits, simplest first."""
    label = "tc_hoanthanh"
    return {
        # A small ridge penalty keeps the normal equations solvable when indicators are constant or collinear.
        "linear": LinearRegression(labelCol=label, regParam=1e-6, solver="normal"),
        "forest": RandomForestRegressor(
            labelCol=label,
            numTrees=FOREST_TREES,
            maxDepth=8,
            minInstancesPerNode=5,
            featureSubsetStrategy="0.5",
            maxBins=MAX_BINS,
            seed=SEED,
        ),
        "boosted": boosted_trees(boost_settings, label),
    }


def fit_and_forecast_all(
    df: DataFrame, estimators: Mapping[str, Estimator]
) -> DataFrame:
    """Fit each estimator on the "train" rows; return `pred_tc_hoanthanh` for each "valid" row and `model_kind`."""
    get_checkpoint_dir(df.sparkSession)
    train_df, valid_df = split_train_valid(df)
    models = fit_in_parallel(
        df, lambda estimator: large_fits.fit(estimator, train_df), estimators.values()
    )
    for kind, model in zip(estimators, models):
        valid_df = model.setPredictionCol(kind).transform(valid_df)
    unpivoted_df = valid_df.unpivot(
        df.drop("features").columns, list(estimators), "model_kind", "pred_tc_hoanthanh"
    )
    return unpivoted_df.withColumn(
        "pred_tc_hoanthanh", clip_to_load("pred_tc_hoanthanh")
    )
