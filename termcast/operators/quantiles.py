"""Exact quantiles of groups that are too large for one task.

Spark's `percentile` keeps all distinct values of a group in one buffer. This module aggregates rows into
value counts, groups those into narrow buckets, and sorts only the buckets that contain a target rank.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termcast.sources.scratch import checkpoint

# Buckets are about 0.1% wide, so fewer than 1.5 million of them cover all finite doubles.
_BUCKETS_PER_LOG_UNIT = 1024


def value_counts(
    rows: DataFrame, groups: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compute the count `n` per group, `measure` and `value` in one pass, including null values."""
    numeric = rows.select(
        *groups, *(F.col(measure).cast("double") for measure in measures)
    )
    unpivoted = numeric.unpivot(list(groups), list(measures), "measure", "value")
    return checkpoint(
        unpivoted.groupBy(*groups, "measure", "value").agg(F.count("*").alias("n"))
    )


def compute_quantiles(
    counts: DataFrame, groups: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute one quantile column per probability p, for each group and measure of `value_counts` with non-null values.

    The quantile is the value at position p * (n - 1), interpolated linearly. Null groups are excluded.
    """
    keys = [*groups, "measure"]
    value = F.col("value")
    bucketed = counts.filter(value.isNotNull()).withColumn(
        "range",
        F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT),
    )
    positions = {name: p * (F.col("total") - 1) for name, p in probabilities.items()}

    def contains_rank(rank: Column) -> Column:
        return (F.col("end") - F.col("n") <= rank) & (rank < F.col("end"))

    group_window = Window.partitionBy(keys)
    is_target = reduce(
        or_,
        (
            contains_rank(F.floor(pos)) | contains_rank(F.ceil(pos))
            for pos in positions.values()
        ),
    )
    target_buckets = (
        bucketed.groupBy(*keys, "range")
        .agg(F.sum("n").alias("n"))
        .withColumns(
            {
                "end": F.sum("n").over(group_window.orderBy("range")),
                "total": F.sum("n").over(group_window),
            }
        )
        .filter(is_target)
        .select(*keys, "range", "total", (F.col("end") - F.col("n")).alias("before"))
    )
    bucket_window = Window.partitionBy(*keys, "range").orderBy("value")
    ranked = bucketed.join(target_buckets, [*keys, "range"]).withColumn(
        "end", F.col("before") + F.sum("n").over(bucket_window)
    )

    def interpolate(pos: Column) -> Column:
        low = F.max(F.when(contains_rank(F.floor(pos)), value))
        high = F.max(F.when(contains_rank(F.ceil(pos)), value))
        fraction = F.max(pos - F.floor(pos))
        return F.when(low == high, low).otherwise(
            low * (1 - fraction) + high * fraction
        )

    return ranked.groupBy(keys).agg(
        *(interpolate(pos).alias(name) for name, pos in positions.items())
    )


def medians(
    rows: DataFrame, groups: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Eagerly compute the exact `<measure>_median` of each measure, returning one row per group."""
    quantiles = compute_quantiles(
        value_counts(rows, groups, measures), groups, {"median": 0.5}
    )
    pivot_cols = [
        F.max(F.when(F.col("measure") == name, F.col("median"))).alias(f"{name}_median")
        for name in measures
    ]
    return checkpoint(quantiles.groupBy(*groups).agg(*pivot_cols))
