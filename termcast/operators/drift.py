"""Feature drift between a model's training data and forecast requests."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termcast.domain import FEATURES
from termcast.functions.numbers import round_for_comparison
from termcast.operators.features import model_inputs
from termcast.operators.ordering import with_exclusive_cumsum
from termcast.sources.scratch import materialize, scratch_scope, create_small_df


def measure_drift(
    train_df: DataFrame, request_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute both means, the exact Kolmogorov-Smirnov `distance` and `n_outside` per request DataFrame and feature.

    `n_outside` counts the rows outside the training range. Rows are aggregated to counts per value, followed by
    a distributed cumulative sum in value order, so no single task processes all values of a feature.
    """
    spark = train_df.sparkSession
    dataset_ids = range(1 + len(request_dfs))
    long_dfs = [
        df.select(
            F.lit(i).alias("side"),
            F.posexplode(F.array(*model_inputs(df))).alias("position", "exact"),
        )
        for i, df in enumerate([train_df, *request_dfs.values()])
    ]
    value_cols = [F.when(F.col("side") == i, F.col("exact")) for i in dataset_ids]
    by_value = reduce(DataFrame.union, long_dfs).groupBy(
        "position", round_for_comparison("exact").alias("value")
    )
    agg_df = by_value.agg(
        F.array(*map(F.count, value_cols)).alias("n"),
        F.array(*map(F.sum, value_cols)).alias("total"),
    )
    n, total = F.col("n"), F.col("total")

    with scratch_scope(spark):
        counts_df = materialize(agg_df)
        sizes = [
            size or 0
            for size in counts_df.filter("position = 0")
            .agg(*(F.sum(n[i]) for i in dataset_ids))
            .first()
        ]
        cumsum_df = with_exclusive_cumsum(
            counts_df, ["value"], {f"below{i}": n[i] for i in dataset_ids}, ["position"]
        )
        n_below = [F.col(f"below{i}") for i in dataset_ids]
        ecdfs = [F.try_divide(n_below[i] + n[i], F.lit(sizes[i])) for i in dataset_ids]
        is_out_of_range = (n_below[0] + n[0] == 0) | (n_below[0] == sizes[0])
        agg_exprs = [
            F.struct(
                F.try_divide(F.sum(total[i]), F.lit(sizes[i])),
                F.max(F.abs(ecdfs[i] - ecdfs[0])),
                F.when(
                    F.lit(bool(sizes[0] and sizes[i])),
                    F.sum(n[i] * is_out_of_range.cast("int")),
                ),
            )
            for i in dataset_ids
        ]
        feature_stats = {
            position: stats
            for position, *stats in cumsum_df.groupBy("position")
            .agg(*agg_exprs)
            .collect()
        }

    rows = []
    for position, feature in enumerate(FEATURES):
        (train_mean, *_), *request_stats = feature_stats.get(
            position, [(None, None, None)] * len(dataset_ids)
        )
        for name, size, metrics in zip(request_dfs, sizes[1:], request_stats):
            rows.append((name, feature.upper(), sizes[0], size, train_mean, *metrics))
    return create_small_df(
        spark,
        rows,
        "frame string, feature string, n_train bigint, n_requests bigint, train_mean double, request_mean double,"
        " distance double, n_outside bigint",
    )
