"""Means of one metric grouped by each of several categorical columns, computed in a single pass."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termcast.operators.skew import join_summary
from termcast.sources.scratch import checkpoint


def _null_safe_join_key(column: str) -> Column:
    """Wrap the value in an array so that nulls match in an equi-join."""
    return F.array(F.col(column).cast("string"))


@dataclass(frozen=True)
class GroupMeans:
    """`groups` holds a count and a sum per column and category; `count` and `mean` cover all rows."""

    groups: DataFrame
    count: int
    mean: float | None

    @classmethod
    def fit(
        cls, df: DataFrame, group_cols: Sequence[str], total: Column, count: Column
    ) -> Self:
        """Fit on pre-aggregated rows, each representing `count` values that sum to `total`. Null is a category."""
        category_map = F.create_map(
            *(
                expr
                for name in group_cols
                for expr in (F.lit(name), _null_safe_join_key(name))
            )
        )
        long_df = df.select(
            F.explode(category_map).alias("column", "_category"),
            total.alias("t"),
            count.alias("n"),
        )
        sum_exprs = [F.sum("t").alias("t"), F.sum("n").alias("n")]
        groups_df = checkpoint(long_df.groupBy("column", "_category").agg(*sum_exprs))
        totals = (
            groups_df.filter(F.col("column") == group_cols[0]).agg(*sum_exprs).first()
        )
        return cls(groups_df, totals.n or 0, totals.t / totals.n if totals.n else None)

    @property
    def overall_mean(self) -> Column:
        return F.lit(self.mean).cast("double")

    def with_group_mean(self, df: DataFrame, column: str) -> DataFrame:
        """Add `<column>_count` and `<column>_mean` for each row's category; null for unseen categories."""
        lookup_df = self.groups.filter(F.col("column") == column).select(
            "_category",
            F.col("n").alias(f"{column}_count"),
            F.try_divide("t", "n").alias(f"{column}_mean"),
        )
        return join_summary(
            df.withColumn("_category", _null_safe_join_key(column)),
            lookup_df,
            ["_category"],
        ).drop("_category")
