"""Global feature importance of a model."""

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from termcast.domain import FEATURES, SEED, STUDENT_ID_COL
from termcast.functions.notes import is_upward
from termcast.functions.numbers import fill_null, round_for_comparison
from termcast.models.ensemble import TreeEnsemble
from termcast.models.scoring import with_attributions
from termcast.operators.explanations import per_feature
from termcast.sources.scratch import create_small_df

# An estimate must be within 5% plus 0.0002 of the true importance, even at four standard errors.
_RELATIVE_TOLERANCE = 0.05
_ABSOLUTE_TOLERANCE = 0.0002
_STANDARD_ERRORS = 4


def _build_feature_index(spark: SparkSession) -> DataFrame:
    return create_small_df(
        spark,
        enumerate(name.upper() for name in FEATURES),
        "position int, feature string",
    )


def mean_abs_attributions(attributions_df: DataFrame) -> DataFrame:
    """Return one row per `feature` with its `position`, mean absolute attribution `mean_abs` and `n_rows`."""
    long_df = attributions_df.select(
        F.posexplode("attributions").alias("position", "value")
    )
    means_df = long_df.groupBy("position").agg(
        F.count("*").alias("n_rows"), F.avg(F.abs("value")).alias("mean_abs")
    )
    return (
        _build_feature_index(attributions_df.sparkSession)
        .join(means_df, "position", "left")
        .fillna({"n_rows": 0})
    )


def rank_features(
    attributions_df: DataFrame, nodes: DataFrame, top_k: int = 10
) -> DataFrame:
    """Rank the features by their share of the split gain in one model's nodes and by mean absolute attribution."""
    splits_df = nodes.groupBy("feature").agg(
        F.count("*").alias("n_splits"), F.sum("gain").alias("gain")
    )
    metrics_df = (
        mean_abs_attributions(attributions_df)
        .join(splits_df, "feature", "left")
        .fillna(0, ["n_splits", "gain"])
    )

    def rank_by(metric_col: str) -> Column:
        return F.row_number().over(
            Window.orderBy(round_for_comparison(metric_col).desc(), "position")
        )

    # Unpartitioned windows are safe here: there is only one row per feature.
    total_gain = F.sum("gain").over(Window.partitionBy())
    return (
        metrics_df.withColumn(
            "gain_share", fill_null(F.try_divide("gain", total_gain), 0.0)
        )
        .withColumns(
            {
                "gain_rank": rank_by("gain_share"),
                "attribution_rank": rank_by("mean_abs"),
            }
        )
        .withColumn(f"in_top{top_k}", F.col("attribution_rank") <= top_k)
    )


def attribution_directions(attributions_df: DataFrame) -> DataFrame:
    """Summarize attributions per `feature`: range, mean, negative share and `slope` against the feature value.

    The slope is positive if higher values raise the forecast, and null if the feature is constant.
    """
    return (
        per_feature(attributions_df, "attributions", "attribution")
        .groupBy("feature")
        .agg(
            F.min("attribution").alias("min_attribution"),
            F.avg("attribution").alias("mean_attribution"),
            F.max("attribution").alias("max_attribution"),
            F.avg((~is_upward("attribution")).cast("double")).alias("share_down"),
            F.regr_slope("attribution", "feature_value").alias("slope"),
        )
    )


def sample_students(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Return all rows for a random sample of students, deterministic across runs and partitionings.

    Students are sampled by a hash of their id. Spark pushes this predicate down to the scans, so no features are
    built for students outside the sample.
    """
    return df.filter(
        F.xxhash64(F.lit(seed), STUDENT_ID_COL) / 2.0**64 + 0.5 <= fraction
    )


def estimate_mean_abs_attributions(
    features_df: DataFrame,
    n_rows: int,
    model: TreeEnsemble,
    initial_sample_size: int = 20_000,
    seed: int = SEED,
) -> DataFrame:
    """Estimate each feature's `mean_abs` over a feature table of `n_rows` rows from a sample of students.

    The sample grows until every standard error is within tolerance or all rows are included.
    """
    fraction = min(1.0, initial_sample_size / max(n_rows, 1))
    while True:
        estimates = _ratio_estimates(
            with_attributions(sample_students(features_df, fraction, seed), model)
        ).collect()
        growth_factor = _required_sample_growth(estimates, fraction)
        if growth_factor <= 1 or fraction == 1.0:
            break
        fraction = min(1.0, fraction * growth_factor * 1.5)
    rows = [
        (FEATURES[row.position].upper(), n_rows, row.n_explained, row.mean_abs)
        for row in sorted(estimates)
    ]
    schema = "feature string, n_rows bigint, n_explained bigint, mean_abs double"
    return create_small_df(features_df.sparkSession, rows, schema)


def _ratio_estimates(attributions_df: DataFrame) -> DataFrame:
    """Estimate each feature's mean absolute attribution and that mean's variance, with students as sampling units."""
    abs_sums = F.array(
        *(F.expr(f"sum(abs(attributions[{i}]))") for i in range(len(FEATURES)))
    )
    student_totals_df = attributions_df.groupBy(STUDENT_ID_COL).agg(
        F.count("*").alias("n"), abs_sums.alias("sizes")
    )
    mean = F.sum("size") / F.sum("n")
    residual_var = (
        F.var_samp("size")
        - 2 * mean * F.covar_samp("size", "n")
        + mean * mean * F.var_samp("n")
    )
    return (
        student_totals_df.select("n", F.posexplode("sizes").alias("position", "size"))
        .groupBy("position")
        .agg(
            F.sum("n").alias("n_explained"),
            mean.alias("mean_abs"),
            (residual_var / (F.count("*") * F.avg("n") ** 2)).alias("variance"),
        )
    )


def _required_sample_growth(estimates: list[Row], fraction: float) -> float:
    """Return the factor by which the sample must grow for every feature's estimate to be within tolerance."""
    if not estimates or estimates[0].variance is None:
        return 10.0
    max_std_errors = [
        (_RELATIVE_TOLERANCE * row.mean_abs + _ABSOLUTE_TOLERANCE) / _STANDARD_ERRORS
        for row in estimates
    ]
    return max(
        (1 - fraction) * row.variance / std_error**2
        for row, std_error in zip(estimates, max_std_errors)
    )
