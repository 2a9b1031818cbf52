"""Jobs that fit models of completed credits. All train strictly before `valid_term` and validate on it.

For a quick trial run, pass `max_trees` to cap the configured number of boosted trees.
"""

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termcast.domain import (
    ADMISSION_CODE_COLS,
    COHORT_COL,
    CREDIT_COLS,
    HOLDOUT_TERM,
    PANEL_KEY,
    STUDENT_ID_COL,
    TERM_COL,
)
from termcast.functions.credits import non_negative_load, clip_to_load
from termcast.functions.metrics import accuracy
from termcast.functions.terms import parse_term, term_label
from termcast.models import linear, selection
from termcast.models.boosting import (
    fit_with_early_stopping,
    fit_with_patience,
    with_vector,
)
from termcast.models.intervals import CreditIntervals
from termcast.models.large_fits import store_examples
from termcast.models.recurrent import EPOCHS, fit_recurrent, with_recurrent_forecast
from termcast.models.settings import COMPARISON, DIRECT
from termcast.operators.baselines import PeerRates
from termcast.operators.direct_features import (
    DIRECT_NUMERIC_COLS,
    DIRECT_VECTOR_COLS,
    DirectFeatures,
    filled_students,
    with_direct_numeric_features,
)
from termcast.operators.history import with_trend_slopes
from termcast.operators.panel import select_with_term_label
from termcast.operators.sequences import with_prior_sequences
from termcast.operators.skew import skew_aware_join
from termcast.operators.splits import strict_split, split_train_valid
from termcast.plans.dataset import Dataset, Source
from termcast.sources.output import Output
from termcast.sources.scratch import leaves_no_scratch, materialize, create_small_df

LABEL = "tc_hoanthanh"
FORECAST = "pred_tc_hoanthanh"
LINEAR_FEATURES = (
    "hist_avg_gpa",
    "cpa_mean",
    "overall_rate",
    "tc_dangky",
    "diff_diem",
    COHORT_COL,
    "gpa_slope",
)


def _filter_labeled_rows(rows: DataFrame, valid_term: str) -> DataFrame:
    """Keep labeled rows up to and including the validation term."""
    return rows.filter(
        F.col(LABEL).isNotNull() & (F.col(TERM_COL) <= parse_term(valid_term))
    )


def _with_split(rows: DataFrame, valid_term: str) -> DataFrame:
    return rows.withColumn("split", strict_split(parse_term(valid_term)))


def _build_pass_rate_examples(
    spark: SparkSession, source: Source, valid_term: str
) -> DataFrame:
    """Assemble the pass-rate model's feature vectors and add the `split` column."""
    features_df = with_vector(
        _filter_labeled_rows(Dataset(spark, source).features, valid_term)
    )
    return _with_split(
        materialize(features_df.select(*PANEL_KEY, *CREDIT_COLS, "features")),
        valid_term,
    )


def _with_direct_vector(rows: DataFrame, featurizer: DirectFeatures) -> DataFrame:
    return with_vector(
        featurizer.with_vectors(rows, sparse=True),
        DIRECT_NUMERIC_COLS,
        DIRECT_VECTOR_COLS,
    )


def _fit_direct_model(
    panel_df: DataFrame,
    featurizer: DirectFeatures,
    out: Output,
    valid_term: str,
    max_trees: int | None,
    patience: int,
) -> tuple[GBTRegressionModel, DataFrame]:
    """Fit with early stopping, report holdout metrics and return the model and its validation forecasts."""
    labeled_df = _filter_labeled_rows(featurizer.of_terms(panel_df), valid_term)
    examples_df = _with_split(
        store_examples(
            labeled_df.select(
                *PANEL_KEY, LABEL, *DIRECT_NUMERIC_COLS, *ADMISSION_CODE_COLS
            )
        ),
        valid_term,
    )
    assembled_df = _with_direct_vector(examples_df, featurizer)
    if patience > 1:
        model, _ = fit_with_patience(
            assembled_df, DIRECT.capped(max_trees), LABEL, patience
        )
    else:
        model = fit_with_early_stopping(assembled_df, DIRECT.capped(max_trees), LABEL)
    valid_df = _with_direct_vector(
        examples_df.filter("split = 'valid'"), featurizer
    ).select(*PANEL_KEY, *CREDIT_COLS, "features")
    forecasts_df = model.transform(valid_df).withColumn(
        FORECAST, clip_to_load("prediction")
    )
    out.report(
        "holdout_metrics", forecasts_df.agg(*accuracy(LABEL, FORECAST)).first().asDict()
    )
    return model, forecasts_df


def direct_credit_model(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    valid_term: str = HOLDOUT_TERM,
    max_trees: int | None = None,
    patience: int = 1,
) -> DataFrame:
    """Fit boosted trees to completed credits with early stopping, and forecast the validation term."""
    dataset = Dataset(spark, source)
    out = Output(spark, output, "direct_credit_model")
    featurizer = DirectFeatures.fit(dataset.students)
    model, forecasts_df = _fit_direct_model(
        dataset.whole_panel, featurizer, out, valid_term, max_trees, patience
    )
    return select_with_term_label(
        forecasts_df,
        F.col("tc_dangky").cast("int"),
        LABEL,
        FORECAST,
        F.lit(model.getNumTrees).alias("trees"),
    )


@leaves_no_scratch
def direct_credit_submission(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    valid_term: str = HOLDOUT_TERM,
    max_trees: int | None = None,
    patience: int = 1,
) -> DataFrame:
    """The whole direct forecast: fit the credit model, fall back on peers for new students, write `submission.csv`."""
    dataset = Dataset(spark, source)
    out = Output(spark, output, "direct_credit_submission")
    requests_df = dataset.requests.select("request_id", STUDENT_ID_COL, "tc_dangky")
    panel_df = materialize(dataset.panel)
    featurizer = DirectFeatures.fit(dataset.students)
    model, _ = _fit_direct_model(
        panel_df, featurizer, out, valid_term, max_trees, patience
    )

    peer_rates = PeerRates.fit(panel_df, featurizer.students)
    rates_df = peer_rates.with_rate(peer_rates.known_students).select(
        STUDENT_ID_COL, "has_history", "rate"
    )
    features_df = skew_aware_join(
        requests_df,
        rates_df.join(featurizer.of_next_term(panel_df), STUDENT_ID_COL, "left"),
        [STUDENT_ID_COL],
    )
    has_history = F.col("has_history")
    fallback = F.coalesce("rate", peer_rates.means.overall_mean) * non_negative_load()
    forecasts_df = model.transform(_with_direct_vector(features_df, featurizer)).select(
        "request_id",
        STUDENT_ID_COL,
        F.when(has_history, "model").otherwise("fallback").alias("source"),
        clip_to_load(
            F.when(has_history, F.col("prediction")).otherwise(fallback)
        ).alias(FORECAST),
    )
    return out.submission(forecasts_df)


def compare_models(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    valid_term: str = HOLDOUT_TERM,
    max_trees: int | None = None,
) -> DataFrame:
    """Forecast the validation term with a linear model, a random forest and boosted trees; flag the lowest RMSE."""
    estimators = selection.credit_estimators(COMPARISON.capped(max_trees))
    forecasts_df = selection.fit_and_forecast_all(
        _build_pass_rate_examples(spark, source, valid_term), estimators
    )
    metric_rows = (
        forecasts_df.groupBy("model_kind").agg(*accuracy(LABEL, FORECAST)).collect()
    )
    metrics = sorted(
        (row.asDict() for row in metric_rows),
        key=lambda row: list(estimators).index(row["model_kind"]),
    )
    Output(spark, output, "compare_models").report("model_metrics", metrics)

    best = min(metrics, key=lambda row: row["rmse"], default=None)
    summary_rows = [(row["model_kind"], row["rmse"], row is best) for row in metrics]
    summary_df = create_small_df(
        spark, summary_rows, "model_kind string, rmse double, is_best boolean"
    )
    return forecasts_df.join(F.broadcast(summary_df), "model_kind").select(
        "model_kind",
        STUDENT_ID_COL,
        term_label().alias("hoc_ky"),
        LABEL,
        FORECAST,
        "rmse",
        "is_best",
    )


@leaves_no_scratch
def grid_search(
    spark: SparkSession,
    source: Source,
    valid_term: str = HOLDOUT_TERM,
    max_trees: int | None = None,
) -> DataFrame:
    """Compute the validation error of boosted trees over a fixed grid of depth, leaf size and feature fraction."""
    return selection.run_grid_search(
        _build_pass_rate_examples(spark, source, valid_term),
        COMPARISON.capped(max_trees),
        LABEL,
    )


def credit_intervals(
    spark: SparkSession, source: Source, valid_term: str = HOLDOUT_TERM
) -> DataFrame:
    """Forecast P10, P50 and P90 credits for the validation term, to show advisers the uncertainty."""
    train_df, valid_df = split_train_valid(
        _build_pass_rate_examples(spark, source, valid_term)
    )
    return select_with_term_label(
        CreditIntervals.fit(train_df).transform(valid_df),
        LABEL,
        "credits_p10",
        "credits_p50",
        "credits_p90",
    )


def _build_linear_training_set(
    spark: SparkSession, source: Source, valid_term: str
) -> DataFrame:
    dataset = Dataset(spark, source)
    features_df = with_direct_numeric_features(
        with_trend_slopes(dataset.panel), filled_students(dataset.students)
    )
    train_df, _ = split_train_valid(
        _with_split(_filter_labeled_rows(features_df, valid_term), valid_term)
    )
    return materialize(train_df.select(*LINEAR_FEATURES, LABEL))


@leaves_no_scratch
def linear_credit_model(
    spark: SparkSession, source: Source, valid_term: str = HOLDOUT_TERM
) -> DataFrame:
    """Fit an interpretable least-squares baseline on seven standardized features and return its coefficients."""
    model = linear.fit_least_squares(
        _build_linear_training_set(spark, source, valid_term), LINEAR_FEATURES, LABEL
    )
    scaler = model.scaler
    return create_small_df(
        spark,
        [
            (
                name,
                scaler.n_rows,
                scaler.means.get(name),
                scaler.deviations.get(name),
                weight,
            )
            for name, weight in model.coefficients.items()
        ],
        "feature string, n_rows bigint, feature_mean double, feature_std double, coefficient double",
    )


@leaves_no_scratch
def robust_credit_model(
    spark: SparkSession,
    source: Source,
    valid_term: str = HOLDOUT_TERM,
    threshold: float = 1.0,
) -> DataFrame:
    """Return the linear model's coefficients under Huber loss, which is robust to outliers from mistyped credits."""
    model = linear.fit_huber(
        _build_linear_training_set(spark, source, valid_term),
        LINEAR_FEATURES,
        LABEL,
        threshold,
    )
    return create_small_df(
        spark,
        [
            (name, model.scaler.n_rows, weight, model.mean_loss, model.passes)
            for name, weight in model.coefficients.items()
        ],
        "feature string, n_rows bigint, coefficient double, mean_loss double, passes int",
    )


def sequence_credit_model(
    spark: SparkSession,
    source: Source,
    valid_term: str = HOLDOUT_TERM,
    epochs: int = EPOCHS,
) -> DataFrame:
    """Forecast the validation term with a recurrent network over each student's sequence of raw term results."""
    dataset = Dataset(spark, source)
    sequences_df = with_prior_sequences(dataset.panel).drop(
        "posted_at", "record_id", "gpa", "cpa"
    )
    examples_df = materialize(
        _filter_labeled_rows(sequences_df, valid_term).join(
            dataset.students, STUDENT_ID_COL, "left"
        )
    )
    train_df, valid_df = split_train_valid(_with_split(examples_df, valid_term))
    forecasts_df = with_recurrent_forecast(
        valid_df, *fit_recurrent(train_df, epochs=epochs)
    )
    return select_with_term_label(
        forecasts_df, "seq_len", LABEL, clip_to_load("prediction").alias(FORECAST)
    )
