"""Global row numbers, lags and cumulative sums that avoid moving all rows to a single partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termcast.functions.numbers import ColumnOrName, fill_null
from termcast.sources.scratch import checkpoint, materialize, create_small_df


def with_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Sort the rows and add consecutive row numbers starting at 1. The output partitions are in sort order.

    Each range partition numbers its rows locally, then adds the row count of the preceding partitions.
    The checkpoint fixes the sampled range bounds, which could otherwise differ between the two steps.
    """
    position_cols = {
        "_part": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    partitioned = checkpoint(df.orderBy(*order_by).withColumns(position_cols))
    partition_stats = (
        partitioned.groupBy("_part").agg(F.min("_place"), F.count("*")).collect()
    )

    offsets, next_row_number = [], 1
    for partition_id, min_row_id, n_rows in sorted(partition_stats):
        offsets.append((partition_id, next_row_number - min_row_id))
        next_row_number += n_rows
    offsets_df = create_small_df(df.sparkSession, offsets, "_part int, _shift bigint")
    joined = partitioned.join(F.broadcast(offsets_df), "_part")
    return joined.select(
        *df.columns, (F.col("_place") + F.col("_shift")).alias(output_col)
    )


def with_global_lag(
    df: DataFrame, order_by: Sequence[ColumnOrName], input_col: str, output_col: str
) -> DataFrame:
    """Add the previous row's `input_col` value in global sort order, or null for the first row."""
    numbered = with_row_number(df, order_by, "_number")
    lagged = numbered.select(
        (F.col("_number") + 1).alias("_number"), F.col(input_col).alias(output_col)
    )
    return numbered.join(lagged, "_number", "left").drop("_number")


def with_exclusive_cumsum(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    amounts: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the sum of each amount over all preceding rows, globally or per `within` group of any size.

    Each range partition computes local sums, then offsets its first group by that group's total in earlier partitions.
    Only one row per partition is shuffled to a single task. `order_by` must have no ties, and the rows are read twice.
    """
    keys = {"_range": F.spark_partition_id(), "_group": F.struct(F.lit(0), *within)}
    partitioned = materialize(
        df.repartitionByRange(*within, *order_by).withColumns(keys)
    )

    totals = partitioned.groupBy(*keys).agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    last_group_totals = totals.groupBy("_range").agg(
        F.max(F.struct("_group", *amounts)).alias("last")
    )
    running_totals = {
        name: F.sum(name).over(Window.partitionBy("_group").orderBy("_range"))
        for name in amounts
    }
    next_partition = F.lead("_range").over(Window.orderBy("_range"))
    offsets = last_group_totals.select("_range", "last.*").withColumns(
        {**running_totals, "_range": next_partition}
    )

    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cumsums = {
        name: fill_null(name, 0) + fill_null(F.sum(amount).over(window), 0)
        for name, amount in amounts.items()
    }
    return (
        partitioned.join(F.broadcast(offsets), list(keys), "left")
        .withColumns(cumsums)
        .drop(*keys)
    )
