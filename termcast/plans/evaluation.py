"""Jobs that evaluate saved models and baselines against actual results."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termcast.domain import (
    CANDIDATE_MODEL,
    CREDIT_COLS,
    HOLDOUT_TERM,
    LIVE_MODEL,
    STUDENT_ID_COL,
    TERM_COL,
)
from termcast.functions.terms import term_label
from termcast.models.scoring import with_raw_rate, with_scores
from termcast.operators import evaluation
from termcast.operators.baselines import backtest_naive
from termcast.operators.forecasts import with_forecast
from termcast.operators.history import previous_term
from termcast.operators.panel import select_with_term_label
from termcast.plans.dataset import Dataset, Source
from termcast.sources.scratch import materialize

DEFAULT_MODELS = (LIVE_MODEL, CANDIDATE_MODEL)


def batch_score(
    spark: SparkSession, source: Source, models: Sequence[str] = DEFAULT_MODELS
) -> DataFrame:
    """Score every student and term in the history, returning an unclipped `<model>_rate` column per model."""
    dataset = Dataset(spark, source)
    ensembles = {f"{name}_rate": dataset.model(name) for name in models}
    return select_with_term_label(with_scores(dataset.features, ensembles), *ensembles)


def regression_metrics(
    spark: SparkSession,
    source: Source,
    models: Sequence[str] = DEFAULT_MODELS,
    valid_term: str = HOLDOUT_TERM,
) -> DataFrame:
    """Compute each model's MSE, RMSE, R2 and MAPE on the holdout term, for both rates and credits."""
    dataset = Dataset(spark, source)
    return evaluation.model_metrics(
        dataset.features_in(valid_term), {name: dataset.model(name) for name in models}
    )


def staged_holdout_error(
    spark: SparkSession,
    source: Source,
    valid_term: str = HOLDOUT_TERM,
    patience: int = 50,
) -> DataFrame:
    """Compute every saved model's holdout error after each tree, and find its early-stopping point."""
    dataset = Dataset(spark, source)
    holdout_df = materialize(dataset.features_in(valid_term))
    error_dfs = [
        evaluation.error_by_tree(holdout_df, dataset.model(name), patience).select(
            F.lit(name).alias("model_name"), "*"
        )
        for name in dataset.model_names()
    ]
    return reduce(DataFrame.unionByName, error_dfs)


def error_by_segment(
    spark: SparkSession,
    source: Source,
    model: str = LIVE_MODEL,
    valid_term: str = HOLDOUT_TERM,
) -> DataFrame:
    """Break down a model's holdout bias and error by cohort, admission method, subject group and history length."""
    dataset = Dataset(spark, source)
    return evaluation.error_by_segment(
        with_raw_rate(dataset.features_in(valid_term), dataset.model(model))
    )


def forecast_calibration(
    spark: SparkSession,
    source: Source,
    model: str = LIVE_MODEL,
    valid_term: str = HOLDOUT_TERM,
    step_pct: int = 5,
) -> DataFrame:
    """Measure calibration on the holdout by comparing forecast and actual completion in each forecast bin."""
    dataset = Dataset(spark, source)
    return evaluation.calibration(
        with_forecast(dataset.features_in(valid_term), dataset.model(model)), step_pct
    )


def naive_backtest(spark: SparkSession, source: Source) -> DataFrame:
    """Backtest the three naive baselines on every past term, as a benchmark for the models."""
    errors_df = backtest_naive(Dataset(spark, source).panel)
    return errors_df.select(
        term_label().alias("hoc_ky"), "method", "n_rows", "rmse", "mape"
    )


def blend_weight_sweep(
    spark: SparkSession,
    source: Source,
    model: str = LIVE_MODEL,
    valid_term: str = HOLDOUT_TERM,
) -> DataFrame:
    """Evaluate a blend of the model and the last-term baseline on the holdout, over a range of weights."""
    dataset = Dataset(spark, source)
    features_df = dataset.features.withColumn("prev_rate", previous_term()["prev_rate"])
    holdout_df = features_df.filter(F.col(TERM_COL) == dataset.term(valid_term))
    return evaluation.sweep_blend_weights(
        with_raw_rate(holdout_df, dataset.model(model))
    )


def risk_threshold_sweep(
    spark: SparkSession,
    source: Source,
    model: str = LIVE_MODEL,
    valid_term: str = HOLDOUT_TERM,
) -> DataFrame:
    """Compute precision and recall of the at-risk flag on the holdout, for thresholds from 50% to 95%."""
    dataset = Dataset(spark, source)
    return evaluation.sweep_risk_thresholds(
        with_raw_rate(dataset.features_in(valid_term), dataset.model(model))
    )


def case_studies(
    spark: SparkSession,
    source: Source,
    model: str = LIVE_MODEL,
    valid_term: str = HOLDOUT_TERM,
    k: int = 5,
) -> DataFrame:
    """Return the k best and k worst holdout forecasts, each with its top contributing feature."""
    dataset = Dataset(spark, source)
    cases_df = evaluation.best_and_worst_cases(
        dataset.features_in(valid_term), dataset.model(model), k
    )
    return cases_df.select(
        "kind",
        "rank_no",
        STUDENT_ID_COL,
        *CREDIT_COLS,
        "pred_tc_hoanthanh",
        "top_feature",
        "top_attribution",
    )
