"""Baseline forecasts from a student's own historical pass rates or from peer group averages."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termcast.domain import COHORT_COL, STUDENT_ID_COL, TERM_COL
from termcast.functions.credits import (
    credits_from_rate,
    has_outcome,
    non_negative_load,
    term_pass_rate,
)
from termcast.functions.metrics import mape, rmse
from termcast.operators.group_means import GroupMeans
from termcast.operators.history import pass_rate_history
from termcast.operators.skew import skew_aware_join
from termcast.sources.scratch import materialize

NAIVE_METHODS = ("last", "mean", "last3")

# Fallback peer groups for students with no history, in priority order.
PEER_LEVELS = {"cohort": COHORT_COL, "method": "ptxt", "subject_group": "tohop_xt"}


def with_naive_forecasts(df: DataFrame) -> DataFrame:
    """Add `pred_last`, `pred_mean` and `pred_last3`. Requires the `history.pass_rate_history` columns."""
    return df.withColumns(
        {
            f"pred_{method}": credits_from_rate(f"{method}_rate")
            for method in NAIVE_METHODS
        }
    )


def backtest_naive(panel: DataFrame) -> DataFrame:
    """Compute the RMSE and MAPE of each naive method for each historical term."""
    history_df = panel.withColumns(pass_rate_history()).filter(has_outcome())
    wide_df = history_df.select(
        TERM_COL,
        "tc_hoanthanh",
        *(credits_from_rate(f"{name}_rate").alias(name) for name in NAIVE_METHODS),
    )
    return (
        wide_df.unpivot(
            [TERM_COL, "tc_hoanthanh"], list(NAIVE_METHODS), "method", "forecast"
        )
        .dropna(subset="forecast")
        .groupBy(TERM_COL, "method")
        .agg(
            F.count("*").alias("n_rows"),
            rmse("tc_hoanthanh", "forecast").alias("rmse"),
            mape("tc_hoanthanh", "forecast").alias("mape"),
        )
    )


@dataclass(frozen=True)
class PeerRates:
    """Mean term pass rates by cohort, admission method and subject group.

    `known_students` holds every student with results or an admission record, their groups and `has_history`.
    """

    known_students: DataFrame
    means: GroupMeans

    @classmethod
    def fit(cls, panel: DataFrame, students: DataFrame) -> Self:
        rate = term_pass_rate()
        totals_df = panel.groupBy(STUDENT_ID_COL).agg(
            F.sum(rate).alias("rate_total"), F.count(rate).alias("n_rates")
        )
        group_cols = list(PEER_LEVELS.values())
        known_df = materialize(
            totals_df.join(
                students.select(STUDENT_ID_COL, *group_cols), STUDENT_ID_COL, "full"
            )
        )
        means = GroupMeans.fit(
            known_df, group_cols, F.col("rate_total"), F.col("n_rates")
        )
        return cls(
            known_df.select(
                STUDENT_ID_COL,
                *group_cols,
                F.col("n_rates").isNotNull().alias("has_history"),
            ),
            means,
        )

    def with_groups(self, requests: DataFrame) -> DataFrame:
        """Add the student's peer group columns and `has_history` to each request."""
        return skew_aware_join(requests, self.known_students, [STUDENT_ID_COL]).fillna(
            {"has_history": False}
        )

    def with_rate(self, df: DataFrame) -> DataFrame:
        """Add the first available peer group `rate` and its `level`, falling back to the global mean."""
        input_cols = df.columns
        rates, levels = [], []
        for level, group_col in PEER_LEVELS.items():
            df = self.means.with_group_mean(df, group_col)
            rates.append(
                F.when(F.col(group_col).isNotNull(), F.col(f"{group_col}_mean"))
            )
            levels.append(F.when(rates[-1].isNotNull(), level))
        return df.select(
            *input_cols,
            F.coalesce(*levels, F.lit("global")).alias("level"),
            F.coalesce(*rates, self.means.overall_mean).alias("rate"),
        )

    def forecast_newcomers(self, requests: DataFrame) -> DataFrame:
        """Return the requests of students with no history, adding `level`, `rate` and `pred_tc_hoanthanh`."""
        cold_start_df = self.with_rate(
            self.with_groups(requests).filter("NOT has_history")
        )
        return cold_start_df.withColumn(
            "pred_tc_hoanthanh", F.col("rate") * non_negative_load()
        )
