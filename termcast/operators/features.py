"""Feature table for the pass-rate model: point-in-time student features as of the start of each term."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termcast.domain import (
    COHORT_COL,
    COHORT_EXAM_AVERAGE,
    FEATURES,
    METHOD_CODES,
    ONLINE_COHORTS,
    ONLINE_TERMS,
    STUDENT_ID_COL,
    TERM_COL,
)
from termcast.functions.credits import pass_rate
from termcast.functions.numbers import null_to_false, number_or_zero
from termcast.functions.terms import parse_term, start_year
from termcast.operators import history
from termcast.operators.history import BEFORE_TERM, HistoryWindow


def context_features() -> dict[str, Column]:
    """Return the features derived from a row's admission columns and term."""
    cohort = F.col(COHORT_COL)
    exam_averages = ", ".join(
        f"{year}, {score}D" for year, score in COHORT_EXAM_AVERAGE.items()
    )
    return {
        "so_nam_hoc": F.try_subtract(start_year() + 1, cohort),
        "score_gap": F.col("diem_trungtuyen") - F.col("diem_chuan"),
        **{
            f"ptxt_{code}": F.expr(f"double(ptxt <=> '{code}')")
            for code in METHOD_CODES
        },
        "avg_score": F.try_element_at(F.expr(f"map({exam_averages})"), cohort),
        "covid_online_thpt": null_to_false(cohort.isin(*ONLINE_COHORTS)).cast("int"),
        "covid_online_dh": null_to_false(
            F.col(TERM_COL).isin(*map(parse_term, ONLINE_TERMS))
        ).cast("int"),
    }


def history_features(window: HistoryWindow = BEFORE_TERM) -> dict[str, Column]:
    """Return the features derived from a student's earlier results."""
    return {**history.grade_history(window), **history.credit_history(window)}


def with_row_features(df: DataFrame) -> DataFrame:
    """Add the row-level features. Requires the term, credit, history feature and admission columns."""
    return df.withColumns({**context_features(), "load_ratio": history.load_ratio()})


def build_features(panel: DataFrame, students: DataFrame) -> DataFrame:
    """Add the admission columns, `n_previous`, all `FEATURES` and the `pass_rate` label to the panel.

    No feature leaks results from the current term, a later term or another student. The windows and the
    join share one shuffle by student. Features with a missing input stay null.
    """
    history_df = panel.withColumns({**history_features(), **history.term_count()})
    return with_row_features(
        history_df.join(students, STUDENT_ID_COL, "left")
    ).withColumn("pass_rate", pass_rate())


def model_inputs(df: DataFrame, features: Sequence[str] = FEATURES) -> list[Column]:
    """Return the model input columns as doubles in feature order, with 0 for missing columns or invalid values."""
    existing_cols = {name.lower() for name in df.columns}
    return [
        number_or_zero(name) if name in existing_cols else F.lit(0.0).alias(name)
        for name in features
    ]
