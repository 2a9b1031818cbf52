"""Jobs that explain a saved model's forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termcast.domain import (
    HOLDOUT_TERM,
    LIVE_MODEL,
    SEED,
    SNAPSHOT_TERM,
    STUDENT_ID_COL,
    TERM_COL,
)
from termcast.functions.notes import DEFAULT_NOTE_LENGTH
from termcast.models.scoring import with_attributions
from termcast.models.surrogate import with_surrogate
from termcast.operators import explanations, importance
from termcast.operators.explanation_store import ExplanationStore
from termcast.operators.requests import with_snapshot_features
from termcast.plans.dataset import Dataset, Source
from termcast.sources.output import Output
from termcast.sources.scratch import leaves_no_scratch, materialize


def shapley_values(
    spark: SparkSession,
    source: Source,
    model: str = LIVE_MODEL,
    snapshot_term: str = SNAPSHOT_TERM,
) -> DataFrame:
    """Compute exact Shapley values per request and feature; their sum plus `expected_value` is the raw rate."""
    dataset = Dataset(spark, source)
    attributions_df = with_attributions(
        dataset.snapshot_requests(snapshot_term), dataset.model(model)
    )
    long_df = explanations.per_feature(attributions_df, "attributions", "attribution")
    return long_df.select(
        "request_id", "feature", "feature_value", "attribution", "expected_value"
    )


def top_contributions(
    spark: SparkSession,
    source: Source,
    model: str = LIVE_MODEL,
    snapshot_term: str = SNAPSHOT_TERM,
    k: int = DEFAULT_NOTE_LENGTH,
) -> DataFrame:
    """Return the top k contributing features for each request's forecast."""
    dataset = Dataset(spark, source)
    attributions_df = with_attributions(
        dataset.snapshot_requests(snapshot_term), dataset.model(model)
    )
    top_k_df = explanations.top_contributions(attributions_df, k)
    return top_k_df.select(
        "request_id", "rank_no", "feature", "attribution", "direction"
    )


@leaves_no_scratch
def annotated_forecast(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    model: str = LIVE_MODEL,
    snapshot_term: str = SNAPSHOT_TERM,
    k: int = DEFAULT_NOTE_LENGTH,
) -> DataFrame:
    """Write every request to `annotated.csv` with its forecast and a note on its top k contributing features."""
    dataset = Dataset(spark, source)
    out = Output(spark, output, "annotated_forecast")
    requests_df = dataset.snapshot_requests(snapshot_term)
    k = explanations.checked_note_length(k)
    annotated_df = explanations.with_answers(
        with_attributions(requests_df, dataset.model(model, out)), F.col("tc_dangky"), k
    )
    stored_df = out.table(
        "annotated",
        annotated_df.select(*dataset.requests.columns, *explanations.ANSWER_COLUMNS),
    )
    out.csv("annotated", stored_df)
    return stored_df


@leaves_no_scratch
def stored_explanations(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    model: str = LIVE_MODEL,
    snapshot_term: str = SNAPSHOT_TERM,
) -> DataFrame:
    """Return each request's attributions, reusing the `explanations` store if features and model are unchanged."""
    dataset = Dataset(spark, source)
    store = ExplanationStore(
        spark, Output(spark, output, "stored_explanations").path("explanations")
    )
    result = store.explain(
        materialize(dataset.snapshot_requests(snapshot_term)),
        ["request_id"],
        dataset.nodes_of(model),
    )
    literal_cols = {
        "expected_value": F.lit(result.expected_value),
        "reused": F.lit(result.reused),
    }
    return result.rows.select("request_id", "attributions").withColumns(literal_cols)


def global_importance(
    spark: SparkSession,
    source: Source,
    model: str = LIVE_MODEL,
    valid_term: str = HOLDOUT_TERM,
) -> DataFrame:
    """Rank a model's features by split gain and by mean absolute attribution on the holdout."""
    dataset = Dataset(spark, source)
    attributions_df = with_attributions(
        dataset.features_in(valid_term), dataset.model(model)
    )
    ranked_df = importance.rank_features(attributions_df, dataset.nodes_of(model))
    return ranked_df.select(
        "feature",
        "n_splits",
        "gain_share",
        "mean_abs",
        "gain_rank",
        "attribution_rank",
        "in_top10",
    )


def attribution_summary(
    spark: SparkSession,
    source: Source,
    model: str = LIVE_MODEL,
    valid_term: str = HOLDOUT_TERM,
) -> DataFrame:
    """Summarize the direction and magnitude of each feature's holdout attributions; importance alone is unsigned."""
    dataset = Dataset(spark, source)
    return importance.attribution_directions(
        with_attributions(dataset.features_in(valid_term), dataset.model(model))
    )


def approx_global_importance(
    spark: SparkSession, source: Source, model: str = LIVE_MODEL, seed: int = SEED
) -> DataFrame:
    """Estimate each feature's mean absolute attribution over the full history from a sample, to within 5%."""
    dataset = Dataset(spark, source)
    return importance.estimate_mean_abs_attributions(
        dataset.features, dataset.panel_keys.count(), dataset.model(model), seed=seed
    )


def local_surrogate_explanations(
    spark: SparkSession,
    source: Source,
    model: str = LIVE_MODEL,
    snapshot_term: str = SNAPSHOT_TERM,
    seed: int = SEED,
) -> DataFrame:
    """Explain each request with a local linear surrogate model, as a cross-check on the Shapley values.

    Returns one row per request and feature. `weight` is the change in rate from having `feature_value`
    instead of `typical_value`, the median in the snapshot term. `intercept` plus a request's weights
    approximates its `raw_rate`, and `fidelity`, from 0 to 1, measures the surrogate's local goodness of fit.
    """
    dataset = Dataset(spark, source)
    term = dataset.term(snapshot_term)
    ensemble = dataset.model(model)
    snapshot_df = materialize(dataset.features.filter(F.col(TERM_COL) == term))
    feature_medians = explanations.typical_features(snapshot_df)
    surrogate_df = with_surrogate(
        with_snapshot_features(dataset.requests, snapshot_df, term),
        ensemble,
        feature_medians,
        seed=seed,
    )
    return explanations.per_feature(surrogate_df, "weights", "weight").select(
        "request_id",
        STUDENT_ID_COL,
        "feature",
        "feature_value",
        F.get(F.lit(feature_medians), "position").alias("typical_value"),
        "weight",
        "intercept",
        "raw_rate",
        "fidelity",
    )
