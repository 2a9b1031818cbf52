"""Window features over a student's earlier terms.

Each feature group maps column names to window expressions, for use with `DataFrame.withColumns` on a panel. All
share the same partitioning and ordering, so any number of them costs one shuffle and one sort. Lags
are measured in rows, not calendar terms.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from termcast.domain import STUDENT_ID_COL, TERM_COL
from termcast.functions.credits import failed_credits, term_pass_rate
from termcast.functions.numbers import ColumnOrName, fill_null
from termcast.functions.terms import term_label, term_ordinal

# Default values of the model's history features before a student's first term.
FIRST_TERM_DEFAULTS = {
    "hist_avg_gpa": 0.0,
    "hist_gpa_std": 0.0,
    "lag1_gpa": 0.0,
    "lag2_gpa": 0.0,
    "trend_gpa": 0.0,
    "hist_avg_tc_dangky": 0.0,
    "hist_pass_rate": 1.0,
    "lag1_pass_rate": 1.0,
    "total_fail_credits": 0,
}

FAILING_RATE_THRESHOLD = 0.5


@dataclass(frozen=True)
class HistoryWindow:
    """Defines the window of history for each row of a panel.

    By default it covers the preceding rows with the same `key`. With `includes_own_row` it also covers
    the current row, giving the end-of-term features needed to forecast the next term.
    """

    key: str = STUDENT_ID_COL
    order: str = TERM_COL
    includes_own_row: bool = False

    @property
    def timeline(self) -> WindowSpec:
        return Window.partitionBy(self.key).orderBy(self.order)

    def _offset(self, lag: int) -> int:
        return lag - 1 if self.includes_own_row else lag

    def rows(self, without_latest: int = 0) -> WindowSpec:
        return self.timeline.rowsBetween(
            Window.unboundedPreceding, -self._offset(1 + without_latest)
        )

    def latest_rows(self, n_rows: int) -> WindowSpec:
        return self.timeline.rowsBetween(-self._offset(n_rows), -self._offset(1))

    def value(self, column: ColumnOrName, lag: int = 1) -> Column:
        return F.lag(column, self._offset(lag)).over(self.timeline)


BEFORE_TERM = HistoryWindow()
AFTER_TERM = HistoryWindow(includes_own_row=True)


def _with_defaults(features: dict[str, Column]) -> dict[str, Column]:
    return {
        name: fill_null(expr, FIRST_TERM_DEFAULTS.get(name, 0))
        for name, expr in features.items()
    }


def grade_history(window: HistoryWindow = BEFORE_TERM) -> dict[str, Column]:
    """Return the GPA mean and standard deviation, the last two GPAs, and the latest GPA minus the mean."""
    frame = window.rows()
    features = _with_defaults(
        {
            "hist_avg_gpa": F.avg("gpa").over(frame),
            "hist_gpa_std": F.stddev_samp("gpa").over(frame),
            "lag1_gpa": window.value("gpa"),
            "lag2_gpa": window.value("gpa", 2),
        }
    )
    return {**features, "trend_gpa": features["lag1_gpa"] - features["hist_avg_gpa"]}


def _cumulative_pass_rate(frame: WindowSpec) -> Column:
    return F.try_divide(
        F.sum("tc_hoanthanh").over(frame), F.sum("tc_dangky").over(frame)
    )


def credit_history(window: HistoryWindow = BEFORE_TERM) -> dict[str, Column]:
    """Return the average credit load, the cumulative pass rate and its one-term lag, and total failed credits."""
    frame = window.rows()
    return _with_defaults(
        {
            "hist_avg_tc_dangky": F.avg("tc_dangky").over(frame),
            "hist_pass_rate": _cumulative_pass_rate(frame),
            "lag1_pass_rate": _cumulative_pass_rate(window.rows(without_latest=1)),
            "total_fail_credits": F.sum(failed_credits()).over(frame),
        }
    )


def load_ratio() -> Column:
    """Divide the term's registered credits by the average load from `credit_history`, or by 1 if that is 0."""
    avg_load = F.col("hist_avg_tc_dangky")
    return F.col("tc_dangky") / F.when(avg_load == 0, 1.0).otherwise(avg_load)


def term_count(window: HistoryWindow = BEFORE_TERM) -> dict[str, Column]:
    return {"n_previous": F.count("*").over(window.rows()).cast("int")}


def term_sequence(window: HistoryWindow = BEFORE_TERM) -> dict[str, Column]:
    """Return the term's sequence number per student, and the half-years since their previous and first terms."""
    timeline = window.timeline
    ordinal = term_ordinal(window.order)
    index = F.row_number().over(timeline)
    return {
        "term_index": index,
        "n_previous": index - 1,
        "is_new": index == 1,
        "term_ordinal": ordinal,
        "term_gap": ordinal - F.lag(ordinal).over(timeline),
        "term_offset": ordinal - F.first(ordinal).over(timeline),
    }


def previous_term(window: HistoryWindow = BEFORE_TERM) -> dict[str, Column]:
    """Return lagged results and their term-over-term deltas; null where a row or value is missing."""
    rate = term_pass_rate()
    lag1_gpa = window.value("gpa")
    lag2_gpa = window.value("gpa", 2)
    lag1_rate = window.value(rate)
    return {
        "prev_tc_dangky": window.value("tc_dangky"),
        "prev_tc_hoanthanh": window.value("tc_hoanthanh"),
        "prev_cpa": window.value("cpa"),
        "prev_gpa": lag1_gpa,
        "prev_gpa2": lag2_gpa,
        "prev_rate": lag1_rate,
        "delta_gpa": lag1_gpa - lag2_gpa,
        "delta_rate": lag1_rate - window.value(rate, 2),
    }


def extended_history(window: HistoryWindow = BEFORE_TERM) -> dict[str, Column]:
    """Return cumulative GPA and pass rate statistics, credit totals and the failing term count; 0 where undefined."""
    frame, rate = window.rows(), term_pass_rate()
    return _with_defaults(
        {
            "cpa_mean": F.avg("cpa").over(frame),
            "cpa_std": F.stddev_samp("cpa").over(frame),
            "rate_mean": F.avg(rate).over(frame),
            "rate_std": F.stddev_samp(rate).over(frame),
            "total_dangky": F.sum("tc_dangky").over(frame),
            "total_hoanthanh": F.sum("tc_hoanthanh").over(frame),
            "overall_rate": _cumulative_pass_rate(frame),
            "n_failing": F.count(F.when(rate < FAILING_RATE_THRESHOLD, 1))
            .over(frame)
            .cast("int"),
        }
    )


def rolling_stats(
    window: HistoryWindow = BEFORE_TERM, longest: int = 3
) -> dict[str, Column]:
    """Return rolling GPA and pass rate statistics over the last 1 to `longest` terms; null without enough values."""
    frames = {k: window.latest_rows(k) for k in range(2, longest + 1)}
    rate = term_pass_rate()
    return {
        "gpa_mean_1": window.value("gpa"),
        **{f"gpa_mean_{k}": F.avg("gpa").over(frame) for k, frame in frames.items()},
        **{
            f"gpa_std_{k}": F.stddev_samp("gpa").over(frame)
            for k, frame in frames.items()
        },
        **{f"rate_mean_{k}": F.avg(rate).over(frame) for k, frame in frames.items()},
    }


def pass_rate_history(window: HistoryWindow = BEFORE_TERM) -> dict[str, Column]:
    """Return the term pass rate's last value, mean, three-term mean and standard deviation; null where undefined."""
    frame, rate = window.rows(), term_pass_rate()
    return {
        "last_rate": window.value(rate),
        "mean_rate": F.avg(rate).over(frame),
        "last3_rate": F.avg(rate).over(window.latest_rows(3)),
        "rate_spread": F.stddev_samp(rate).over(frame),
    }


def recency_weighted_rate(
    window: HistoryWindow = BEFORE_TERM, decay: float = 0.5
) -> dict[str, Column]:
    """Return the exponentially weighted mean pass rate, where each additional lag multiplies the weight by `decay`.

    It is computed as a running mean because powers of the decay would overflow on a long history.
    """
    frame, rate = window.rows(), term_pass_rate()

    def make_state(mean: Column, weight: Column) -> Column:
        return F.struct(mean.alias("mean"), weight.alias("weight"))

    def update_state(acc: Column, row: Column) -> Column:
        mean = acc["mean"]
        decayed_weight = acc["weight"] * decay
        next_state = make_state(
            mean + (row["rate"] - mean) / (decayed_weight + 1), decayed_weight + 1
        )
        return F.when(row["rate"].isNull(), make_state(mean, decayed_weight)).otherwise(
            next_state
        )

    rates = F.collect_list(F.struct(rate.alias("rate"))).over(frame)
    final_state = F.aggregate(rates, make_state(F.lit(0.0), F.lit(0.0)), update_state)
    n_rates = F.count(rate).over(frame).cast("int")
    return {
        "weighted_rate": F.when(n_rates > 0, final_state["mean"]),
        "n_rates": n_rates,
    }


def with_trend_slopes(
    panel: DataFrame, window: HistoryWindow = BEFORE_TERM
) -> DataFrame:
    """Add `gpa_slope` and `rate_slope`: the least-squares slope per term, or 0 with fewer than two points."""
    frame = window.rows()
    slopes = {
        "gpa_slope": F.regr_slope("gpa", "_index").over(frame),
        "rate_slope": F.regr_slope(term_pass_rate(), "_index").over(frame),
    }
    indexed_df = panel.withColumn("_index", F.row_number().over(window.timeline))
    return indexed_df.withColumns(_with_defaults(slopes)).drop("_index")


def get_latest_rows(panel: DataFrame, window: HistoryWindow = BEFORE_TERM) -> DataFrame:
    """Return each student's latest row, reusing the sort order of the history features."""
    is_last = F.lead(window.order).over(window.timeline).isNull()
    return panel.withColumn("_last", is_last).filter("_last").drop("_last")


def summarize_student_history(panel: DataFrame) -> DataFrame:
    """Aggregate each student's full history into one row. Not a model input, as it would leak future terms."""
    indexed_df = panel.withColumn("_index", F.row_number().over(BEFORE_TERM.timeline))
    summary_df = indexed_df.groupBy(STUDENT_ID_COL).agg(
        F.max("_index").alias("n_terms"),
        F.min(TERM_COL).alias("first_term"),
        F.max(TERM_COL).alias("last_term"),
        fill_null(F.sum("tc_dangky"), 0).alias("total_dangky"),
        fill_null(F.sum("tc_hoanthanh"), 0).alias("total_hoanthanh"),
        fill_null(F.regr_slope("gpa", "_index"), 0.0).alias("gpa_slope"),
    )
    return summary_df.withColumns(
        {name: term_label(name) for name in ("first_term", "last_term")}
    )
