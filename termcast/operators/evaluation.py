"""Evaluation of saved models on labelled feature rows, usually from the holdout term."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termcast.domain import COHORT_COL, STUDENT_ID_COL
from termcast.functions.credits import credits_from_rate, has_outcome, term_pass_rate
from termcast.functions.metrics import accuracy, rmse
from termcast.functions.notes import attribution_at, feature_name
from termcast.functions.numbers import clip, round_for_comparison
from termcast.models.ensemble import TreeEnsemble
from termcast.models.scoring import staged_errors, with_attributions, with_scores
from termcast.operators.forecasts import with_forecast

SEGMENTS = {
    "cohort": COHORT_COL,
    "method": "ptxt",
    "subject_group": "tohop_xt",
    "history": "n_previous",
}


def model_metrics(df: DataFrame, models: Mapping[str, TreeEnsemble]) -> DataFrame:
    """Compute accuracy metrics per model and `target`: the unclipped "rate" and the forecast "credits"."""
    scored_df = with_scores(df, models).unpivot(
        ["pass_rate", "tc_dangky", "tc_hoanthanh"],
        list(models),
        "model_name",
        "raw_rate",
    )
    target_cols = {
        "rate": ("pass_rate", "raw_rate"),
        "credits": ("tc_hoanthanh", credits_from_rate(clip("raw_rate", 0.0, 1.0))),
    }
    metrics = [
        F.struct(F.lit(target).alias("target"), *accuracy(*cols))
        for target, cols in target_cols.items()
    ]
    metrics_df = scored_df.groupBy("model_name").agg(F.array(*metrics).alias("targets"))
    return metrics_df.select("model_name", F.inline("targets"))


def error_by_tree(df: DataFrame, model: TreeEnsemble, patience: int = 50) -> DataFrame:
    """Compute the staged `rmse` at each `tree_no`, and the `best_tree_no` so far.

    `stopped` is true from the point where early stopping would have ended training, `patience` trees
    after the last improvement.
    """
    # An unpartitioned window is safe: there is one row per tree, and model size is checked on load.
    running_window = Window.orderBy("tree_no")
    best_tree_no = F.min(F.struct(round_for_comparison("rmse"), "tree_no")).over(
        running_window
    )["tree_no"]
    trees_since_best = F.col("tree_no") - F.col("best_tree_no")
    errors_df = staged_errors(df, model, "pass_rate").withColumn(
        "best_tree_no", best_tree_no
    )
    return errors_df.withColumn(
        "stopped", F.max(trees_since_best).over(running_window) >= patience
    )


def error_by_segment(
    scored_df: DataFrame, segments: Mapping[str, str] = SEGMENTS
) -> DataFrame:
    """Compute the bias and RMSE of `raw_rate` per `dimension` and `segment`. Null is its own segment."""
    map_args = [
        expr
        for name, column in segments.items()
        for expr in (F.lit(name), F.col(column).cast("string"))
    ]
    long_df = scored_df.select(
        "pass_rate",
        "raw_rate",
        F.explode(F.create_map(*map_args)).alias("dimension", "segment"),
    )
    return long_df.groupBy("dimension", "segment").agg(
        F.count("*").alias("n_rows"),
        F.avg("pass_rate").alias("mean_actual"),
        F.avg(F.col("raw_rate") - F.col("pass_rate")).alias("bias"),
        rmse("pass_rate", "raw_rate").alias("rmse"),
    )


def calibration(forecasts: DataFrame, step_pct: int = 5) -> DataFrame:
    """Compare forecasts with actuals per predicted-rate bin starting at `from_pct`. The last bin includes rate 1."""
    bin_index = F.least(
        F.floor(round_for_comparison(F.col("pred_pass_rate") * 100 / step_pct)),
        F.lit(99 // step_pct),
    )
    return (
        forecasts.filter(has_outcome())
        .groupBy((bin_index * step_pct).cast("int").alias("from_pct"))
        .agg(
            F.count("*").alias("n_rows"),
            F.avg("pred_pass_rate").alias("mean_forecast"),
            F.avg(term_pass_rate()).alias("mean_actual"),
            F.sum("pred_tc_hoanthanh").alias("credits_forecast"),
            F.sum("tc_hoanthanh").alias("credits_completed"),
        )
    )


def sweep_blend_weights(
    scored_df: DataFrame, weight_pcts: Sequence[int] = range(0, 101, 10)
) -> DataFrame:
    """Compute the RMSE in credits of blending `raw_rate`, at each weight, with the `prev_rate` baseline.

    The squared error is quadratic in the weight, so three means are enough to evaluate all weights at once.
    """
    model_rate = clip("raw_rate", 0.0, 1.0)
    model_error, naive_error = (
        credits_from_rate(rate) - F.col("tc_hoanthanh")
        for rate in (model_rate, F.coalesce("prev_rate", model_rate))
    )
    moments_df = scored_df.filter(has_outcome()).agg(
        F.count("*").alias("n_rows"),
        F.avg(model_error * model_error).alias("model"),
        F.avg(model_error * naive_error).alias("both"),
        F.avg(naive_error * naive_error).alias("naive"),
    )
    w = F.col("weight_pct") / 100
    mse = (
        w * w * F.col("model")
        + 2 * w * (1 - w) * F.col("both")
        + (1 - w) * (1 - w) * F.col("naive")
    )
    errors_df = moments_df.withColumn(
        "weight_pct", F.explode(F.lit(list(weight_pcts)))
    ).select("weight_pct", "n_rows", F.sqrt(F.abs(mse)).alias("rmse"))
    rank_window = Window.orderBy(round_for_comparison("rmse"), F.desc("weight_pct"))
    return errors_df.withColumn("is_best", F.row_number().over(rank_window) == 1)


def sweep_risk_thresholds(
    scored_df: DataFrame, threshold_pcts: Sequence[int] = range(50, 100, 5)
) -> DataFrame:
    """Compute the precision and recall of flagging a `raw_rate` below each threshold, against the actual pass rate."""
    alpha = F.col("alpha_pct")
    flagged = F.col("raw_rate") < alpha / 100
    at_risk = 100 * F.col("tc_hoanthanh").cast("bigint") < alpha * F.col(
        "tc_dangky"
    ).cast("bigint")
    thresholds = F.lit(list(threshold_pcts))
    outcomes = {
        "tp": flagged & at_risk,
        "fp": flagged & ~at_risk,
        "fn": ~flagged & at_risk,
        "tn": ~flagged & ~at_risk,
    }
    counts_df = (
        scored_df.filter(has_outcome())
        .withColumn("alpha_pct", F.explode(thresholds))
        .groupBy("alpha_pct")
        .agg(
            *(F.count_if(condition).alias(name) for name, condition in outcomes.items())
        )
    )
    confusion_df = (
        scored_df.sparkSession.tvf.explode(thresholds)
        .toDF("alpha_pct")
        .join(counts_df, "alpha_pct", "left")
    )
    return confusion_df.fillna(0).withColumns(
        {
            "precision_rate": F.expr("try_divide(tp, tp + fp)"),
            "recall_rate": F.expr("try_divide(tp, tp + fn)"),
        }
    )


def best_and_worst_cases(df: DataFrame, model: TreeEnsemble, k: int = 5) -> DataFrame:
    """Return the k best and k worst forecasts by absolute error in credits, each with its top feature attribution."""
    abs_error = round_for_comparison(
        F.abs(F.col("pred_tc_hoanthanh") - F.col("tc_hoanthanh"))
    )
    sort_keys = F.explode(
        F.create_map(F.lit("best"), abs_error, F.lit("worst"), -abs_error)
    ).alias("kind", "order")
    # Spark keeps only k rows of each kind per partition before the shuffle.
    top_k_df = (
        with_forecast(df.filter(has_outcome()), model)
        .select("*", sort_keys)
        .withColumn(
            "rank_no",
            F.row_number().over(
                Window.partitionBy("kind").orderBy("order", STUDENT_ID_COL)
            ),
        )
        .filter(F.col("rank_no") <= k)
    )
    top_position = F.col("ranking")[0]
    return with_attributions(top_k_df, model).withColumns(
        {
            "top_feature": feature_name(top_position),
            "top_attribution": attribution_at(top_position),
        }
    )
