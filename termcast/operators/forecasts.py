"""Forecasts of completed credits from a model's raw rate, optionally combined with the baselines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termcast.functions.credits import credits_from_rate
from termcast.functions.numbers import clip
from termcast.models.ensemble import TreeEnsemble
from termcast.models.scoring import with_raw_rate
from termcast.operators.baselines import PeerRates

MIN_TERMS_FOR_MODEL = 2


def with_predicted_credits(scored_df: DataFrame) -> DataFrame:
    """Add `pred_pass_rate` (`raw_rate` clipped to [0, 1]) and the unrounded `pred_tc_hoanthanh`."""
    clipped_df = scored_df.withColumn("pred_pass_rate", clip("raw_rate", 0.0, 1.0))
    return clipped_df.withColumn(
        "pred_tc_hoanthanh", credits_from_rate("pred_pass_rate")
    )


def with_forecast(df: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Score feature rows, adding `raw_rate`, `pred_pass_rate` and `pred_tc_hoanthanh`."""
    return with_predicted_credits(with_raw_rate(df, model))


def blend_with_last_term(forecasts: DataFrame, model_weight: float = 0.5) -> DataFrame:
    """Blend forecasts from fresh features with the last-term baseline where available, clipping the result at 0."""
    components_df = forecasts.withColumns(
        {
            "model_credits": F.col("pred_tc_hoanthanh"),
            "naive_credits": credits_from_rate("last_rate"),
        }
    )
    blended = model_weight * F.col("model_credits") + (1 - model_weight) * F.col(
        "naive_credits"
    )
    return components_df.withColumn(
        "pred_tc_hoanthanh",
        F.greatest(F.coalesce(blended, "model_credits"), F.lit(0.0)),
    )


def route_by_history(forecasts: DataFrame, peer_rates: PeerRates) -> DataFrame:
    """Keep forecasts from fresh features only for students with enough history, and record each row's `source`.

    Students with one previous term use its rate ("naive"); those with no last rate use the peer rate ("fallback").
    """
    source = (
        F.when(F.col("n_previous") >= MIN_TERMS_FOR_MODEL, "model")
        .when(F.col("last_rate").isNotNull(), "naive")
        .otherwise("fallback")
    )
    rate = F.expr(
        "CASE source WHEN 'model' THEN pred_pass_rate WHEN 'naive' THEN last_rate ELSE rate END"
    )
    routed_df = peer_rates.with_rate(forecasts).withColumn("source", source)
    return routed_df.withColumn(
        "pred_tc_hoanthanh", F.greatest(credits_from_rate(rate), F.lit(0.0))
    )
