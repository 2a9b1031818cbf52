"""Jobs that forecast completed credits for each request, using a saved model or a baseline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termcast.domain import (
    FEATURES,
    LIVE_MODEL,
    NEXT_TERM,
    PANEL_KEY,
    SNAPSHOT_TERM,
    STUDENT_ID_COL,
)
from termcast.functions.numbers import clip
from termcast.models.scoring import with_scores_for_inputs
from termcast.operators.baselines import PeerRates, with_naive_forecasts
from termcast.operators.forecasts import (
    blend_with_last_term,
    route_by_history,
    with_predicted_credits,
    with_forecast,
)
from termcast.operators.history import AFTER_TERM, pass_rate_history
from termcast.operators.legacy_history import with_legacy_credit_history
from termcast.operators.requests import (
    with_fresh_and_snapshot_features,
    with_fresh_features,
    with_history,
    with_snapshot_features,
)
from termcast.plans.dataset import Dataset, Source
from termcast.sources.output import Output
from termcast.sources.scratch import leaves_no_scratch, materialize

_FORECAST_COLUMNS = (
    "request_id",
    STUDENT_ID_COL,
    "raw_rate",
    "pred_pass_rate",
    "pred_tc_hoanthanh",
)


@leaves_no_scratch
def credit_forecast(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    model: str = LIVE_MODEL,
    snapshot_term: str = SNAPSHOT_TERM,
) -> DataFrame:
    """Forecast each request's pass rate and credits from the snapshot term, and write `submission.csv`."""
    dataset = Dataset(spark, source)
    out = Output(spark, output, "credit_forecast")
    forecasts_df = with_forecast(
        dataset.snapshot_requests(snapshot_term), dataset.model(model, out)
    )
    return out.submission(forecasts_df.select(*_FORECAST_COLUMNS))


def credit_forecast_compat(
    spark: SparkSession,
    source: Source,
    model: str = LIVE_MODEL,
    snapshot_term: str = SNAPSHOT_TERM,
) -> DataFrame:
    """Compute the snapshot forecast with legacy credit history features, for reconciliation with older reports."""
    dataset = Dataset(spark, source)
    features_df = with_legacy_credit_history(
        materialize(dataset.features.select(*PANEL_KEY, *FEATURES, "tc_hoanthanh"))
    )
    requests_df = with_snapshot_features(
        dataset.requests, features_df, dataset.term(snapshot_term)
    )
    return with_forecast(requests_df, dataset.model(model)).select(*_FORECAST_COLUMNS)


def asof_forecast(
    spark: SparkSession,
    source: Source,
    model: str = LIVE_MODEL,
    next_term: str = NEXT_TERM,
    snapshot_term: str = SNAPSHOT_TERM,
) -> DataFrame:
    """Forecast each request from fresh features; `rate_change` is the difference from the snapshot forecast."""
    dataset = Dataset(spark, source)
    requests_df, snapshot_cols = with_fresh_and_snapshot_features(
        dataset.requests,
        dataset.panel,
        dataset.students,
        next_term,
        dataset.term(snapshot_term),
    )
    scored_df = with_scores_for_inputs(
        requests_df,
        dataset.model(model),
        {"raw_rate": FEATURES, "stale_rate": snapshot_cols},
    )
    rate_change = F.col("pred_pass_rate") - clip("stale_rate", 0.0, 1.0)
    return with_predicted_credits(scored_df).select(
        "request_id",
        STUDENT_ID_COL,
        "pred_pass_rate",
        "pred_tc_hoanthanh",
        rate_change.alias("rate_change"),
    )


def naive_forecast(
    spark: SparkSession, source: Source, next_term: str = NEXT_TERM
) -> DataFrame:
    """Forecast credits from each student's last-term, mean and recent pass rates."""
    dataset = Dataset(spark, source)
    requests_df = with_history(
        dataset.requests, dataset.panel, pass_rate_history(AFTER_TERM), next_term
    )
    return with_naive_forecasts(requests_df).select(
        "request_id", STUDENT_ID_COL, "pred_last", "pred_mean", "pred_last3"
    )


def cold_start_fallback(spark: SparkSession, source: Source) -> DataFrame:
    """Forecast for students with no results using the cohort, admission method, subject group or global mean rate."""
    dataset = Dataset(spark, source)
    forecasts_df = PeerRates.fit(dataset.panel, dataset.students).forecast_newcomers(
        dataset.requests
    )
    return forecasts_df.select(
        "request_id", STUDENT_ID_COL, "level", "rate", "pred_tc_hoanthanh"
    )


def blend_forecasts(
    spark: SparkSession,
    source: Source,
    model: str = LIVE_MODEL,
    next_term: str = NEXT_TERM,
    model_weight: float = 0.5,
) -> DataFrame:
    """Compute a weighted average of the model forecast from fresh features and the last-term baseline."""
    dataset = Dataset(spark, source)
    blended_df = blend_with_last_term(
        with_forecast(dataset.fresh_requests(next_term), dataset.model(model)),
        model_weight,
    )
    return blended_df.select(
        "request_id",
        STUDENT_ID_COL,
        "model_credits",
        "naive_credits",
        "pred_tc_hoanthanh",
    )


@leaves_no_scratch
def routed_forecast(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    model: str = LIVE_MODEL,
    next_term: str = NEXT_TERM,
) -> DataFrame:
    """Write `submission.csv` from the model for established students, and from simpler rules for the others."""
    dataset = Dataset(spark, source)
    out = Output(spark, output, "routed_forecast")
    panel_df = materialize(dataset.panel.drop("posted_at", "record_id", "cpa"))
    requests_df = with_fresh_features(
        dataset.requests, panel_df, dataset.students, next_term
    )
    routed_df = route_by_history(
        with_forecast(requests_df, dataset.model(model, out)),
        PeerRates.fit(panel_df, dataset.students),
    )
    return out.submission(
        routed_df.select(
            "request_id", STUDENT_ID_COL, "n_previous", "source", "pred_tc_hoanthanh"
        )
    )
