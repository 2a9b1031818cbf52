"""Jobs that build the pass-rate model's features, for past terms and for requests."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termcast.domain import (
    COHORT_COL,
    FEATURES,
    HOLDOUT_TERM,
    METHOD_FEATURES,
    NEXT_TERM,
    PANEL_KEY,
    ADMISSION_SCORE_COLS,
    SNAPSHOT_TERM,
    STUDENT_ID_COL,
)
from termcast.functions.terms import term_label
from termcast.operators import features
from termcast.operators.drift import measure_drift
from termcast.operators.incremental import store_features, open_panel_table
from termcast.operators.panel import select_with_term_label
from termcast.operators.requests import with_latest_features
from termcast.operators.splits import holdout_split
from termcast.plans.dataset import Dataset, Source
from termcast.sources.output import Output
from termcast.sources.scratch import leaves_no_scratch


def context_features(spark: SparkSession, source: Source) -> DataFrame:
    """Build the admission and calendar features: study year, admission method, scores and online-teaching flags."""
    dataset = Dataset(spark, source)
    features_df = dataset.panel.join(
        dataset.students, STUDENT_ID_COL, "left"
    ).withColumns(features.context_features())
    derived_cols = (
        "so_nam_hoc",
        "score_gap",
        *METHOD_FEATURES,
        "avg_score",
        "covid_online_thpt",
        "covid_online_dh",
    )
    return select_with_term_label(
        features_df, COHORT_COL, "tohop_xt", *ADMISSION_SCORE_COLS, *derived_cols
    )


@leaves_no_scratch
def feature_table(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Build the features and label for every student and term, and write them to `feature_table`.

    Downstream jobs read this table when `Inputs.feature_store` points to it.
    """
    table = open_panel_table(
        spark, Output(spark, output, "feature_table").path("feature_table")
    )
    store_features(table, Dataset(spark, source).whole_features)
    return select_with_term_label(
        table.read(), "cpa", "gpa", "tc_hoanthanh", "tohop_xt", *FEATURES, "pass_rate"
    )


def preview_features(spark: SparkSession, source: Source, rows: int = 200) -> DataFrame:
    """Return the first rows of the feature table, ordered by student and term."""
    dataset = Dataset(spark, source)
    # Features never depend on later terms, so it is safe to limit the panel before building them.
    preview_df = features.build_features(
        dataset.panel.orderBy(*PANEL_KEY).limit(rows), dataset.students
    )
    preview_cols = (
        "tc_dangky",
        "so_nam_hoc",
        "hist_avg_gpa",
        "hist_pass_rate",
        "pass_rate",
    )
    row_no = F.row_number().over(Window.orderBy(*PANEL_KEY))
    return preview_df.select(
        row_no.alias("row_no"),
        STUDENT_ID_COL,
        term_label().alias("hoc_ky"),
        *preview_cols,
    )


def training_matrix(
    spark: SparkSession, source: Source, valid_term: str = HOLDOUT_TERM
) -> DataFrame:
    """Return the feature table as numeric model inputs, with the label and a single-term holdout split."""
    dataset = Dataset(spark, source)
    split = holdout_split(dataset.term(valid_term))
    return select_with_term_label(
        dataset.features,
        split.alias("split"),
        *features.model_inputs(dataset.features),
        "pass_rate",
    )


def prediction_frame(
    spark: SparkSession, source: Source, snapshot_term: str = SNAPSHOT_TERM
) -> DataFrame:
    """Build model inputs for each request from the student's features in the snapshot term."""
    requests_df = Dataset(spark, source).snapshot_requests(snapshot_term)
    return requests_df.select(
        "request_id", STUDENT_ID_COL, "in_snapshot", *features.model_inputs(requests_df)
    )


def latest_per_student(spark: SparkSession, source: Source) -> DataFrame:
    """Join each request to the features from its student's latest term, so students on leave still have features."""
    dataset = Dataset(spark, source)
    cast_exprs = [f"double({name}) AS {name}" for name in FEATURES]
    return with_latest_features(dataset.requests, dataset.features).selectExpr(
        "request_id", STUDENT_ID_COL, "last_term", *cast_exprs
    )


def asof_features(
    spark: SparkSession, source: Source, next_term: str = NEXT_TERM
) -> DataFrame:
    """Build point-in-time model inputs for each request's target term from all of the student's earlier results."""
    requests_df = Dataset(spark, source).fresh_requests(next_term)
    target_term = term_label().alias("target_term")
    return requests_df.select(
        "request_id",
        STUDENT_ID_COL,
        target_term,
        "n_previous",
        *features.model_inputs(requests_df),
    )


@leaves_no_scratch
def feature_drift(
    spark: SparkSession,
    source: Source,
    snapshot_term: str = SNAPSHOT_TERM,
    next_term: str = NEXT_TERM,
) -> DataFrame:
    """Measure drift of snapshot and fresh request features from the training data. Run before relying on forecasts."""
    dataset = Dataset(spark, source)
    request_dfs = {
        "snapshot": dataset.snapshot_requests(snapshot_term),
        "fresh": dataset.fresh_requests(next_term),
    }
    return measure_drift(dataset.features, request_dfs)
