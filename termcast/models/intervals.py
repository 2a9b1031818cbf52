"""Prediction intervals for completed credits.

A regression tree groups the training rows into leaves of similar students, and each leaf's completion
rate quantiles are used for every student assigned to that leaf. This is the single-tree form of
Meinshausen's (2006) quantile regression forest; its quantiles can't cross.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termcast.domain import SEED
from termcast.functions.credits import has_outcome, non_negative_load, term_pass_rate
from termcast.models.boosting import MAX_BINS
from termcast.operators.skew import join_summary
from termcast.sources.scratch import checkpoint


@dataclass(frozen=True)
class CreditIntervals:
    """A quantile model of completed credits. `leaf_rates` holds each leaf's completion rates at `percents`."""

    tree: DecisionTreeRegressionModel
    leaf_rates: DataFrame
    percents: Sequence[int]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        percentiles: Sequence[int] = (10, 50, 90),
        max_depth: int = 7,
        min_leaf_rows: int = 200,
    ) -> Self:
        """Fit on materialized `with_vector` output, using rows that have both registered and completed credits."""
        labeled_df = train_df.filter(has_outcome()).withColumn("rate", term_pass_rate())
        tree = DecisionTreeRegressor(
            labelCol="rate",
            leafCol="leaf",
            maxDepth=max_depth,
            minInstancesPerNode=min_leaf_rows,
            maxBins=MAX_BINS,
            seed=SEED,
        ).fit(labeled_df)
        rates = F.percentile_approx(
            "rate", [percentile / 100 for percentile in percentiles], 1000
        )
        return cls(
            tree,
            checkpoint(
                tree.transform(labeled_df).groupBy("leaf").agg(rates.alias("rates"))
            ),
            percentiles,
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a `credits_p<percentile>` column per percentile, ranging from 0 to the registered credits."""
        credit_cols = {
            f"credits_p{percentile}": F.col("rates")[i] * non_negative_load()
            for i, percentile in enumerate(self.percents)
        }
        assigned_df = self.tree.transform(df).drop("features", "prediction")
        return (
            join_summary(assigned_df, self.leaf_rates, ["leaf"])
            .withColumns(credit_cols)
            .drop("leaf", "rates")
        )
