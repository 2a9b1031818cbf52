"""Jobs that each compute one feature group per student and term from the student's prior terms."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession

from termcast.domain import CREDIT_COLS, PANEL_KEY
from termcast.functions.credits import pass_rate
from termcast.operators import history
from termcast.operators.legacy_history import (
    LEGACY_FEATURES,
    with_legacy_credit_history,
)
from termcast.operators.panel import select_with_term_label
from termcast.plans.dataset import Dataset, Source
from termcast.sources.scratch import materialize


def _select_panel_features(
    spark: SparkSession, source: Source, features: Mapping[str, Column]
) -> DataFrame:
    return select_with_term_label(
        Dataset(spark, source).panel.withColumns(features), *features
    )


def gpa_history(spark: SparkSession, source: Source) -> DataFrame:
    """Compute GPA features from prior terms: mean, spread, last two values and trend."""
    return _select_panel_features(spark, source, history.grade_history())


def credit_history(spark: SparkSession, source: Source) -> DataFrame:
    """Compute credit features from prior terms, plus each term's load relative to the usual load and its pass rate."""
    features = history.credit_history()
    features_df = Dataset(spark, source).panel.withColumns(features)
    return select_with_term_label(
        features_df,
        *features,
        history.load_ratio().alias("load_ratio"),
        pass_rate().alias("pass_rate")
    )


def credit_history_compat(spark: SparkSession, source: Source) -> DataFrame:
    """Reproduce the legacy credit history, including its leakage across students, to reconcile older reports."""
    panel_df = materialize(
        Dataset(spark, source).panel.select(*PANEL_KEY, *CREDIT_COLS)
    )
    return select_with_term_label(
        with_legacy_credit_history(panel_df), *LEGACY_FEATURES
    )


def term_sequence(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each term's sequence number per student and the length of any enrollment gap before it."""
    return _select_panel_features(spark, source, history.term_sequence())


def previous_term_features(spark: SparkSession, source: Source) -> DataFrame:
    """Compute lag features: each student's previous results and their latest change."""
    return _select_panel_features(spark, source, history.previous_term())


def extended_history(spark: SparkSession, source: Source) -> DataFrame:
    """Compute cumulative grades, pass rates, credit totals and the failing-term count from prior terms."""
    return _select_panel_features(spark, source, history.extended_history())


def rolling_stats(spark: SparkSession, source: Source, longest: int = 3) -> DataFrame:
    """Compute rolling statistics per student over windows of up to `longest` prior terms."""
    return _select_panel_features(spark, source, history.rolling_stats(longest=longest))


def trend_slope(spark: SparkSession, source: Source) -> DataFrame:
    """Compute GPA and pass-rate trend slopes over prior terms."""
    return select_with_term_label(
        history.with_trend_slopes(Dataset(spark, source).panel),
        "gpa_slope",
        "rate_slope",
    )


def recency_weighted_rate(
    spark: SparkSession, source: Source, decay: float = 0.5
) -> DataFrame:
    """Compute the historical pass rate, giving more weight to recent terms."""
    return _select_panel_features(
        spark, source, history.recency_weighted_rate(decay=decay)
    )
