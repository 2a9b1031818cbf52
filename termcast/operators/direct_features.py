"""Features for the models that forecast completed credits directly rather than a pass rate."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termcast.domain import (
    ADMISSION_COLS,
    ADMISSION_CODE_COLS,
    COHORT_COL,
    LAST_TRAINING_COHORT,
    STUDENT_ID_COL,
)
from termcast.functions.numbers import number_or_zero
from termcast.operators import history
from termcast.operators.encoding import Vocabularies, with_encoded_codes
from termcast.operators.history import AFTER_TERM, BEFORE_TERM, HistoryWindow
from termcast.operators.imputation import fill_scores
from termcast.session import map_concurrently
from termcast.sources.scratch import materialize

_HISTORY_COLS = (
    "prev_tc_dangky",
    "prev_tc_hoanthanh",
    "prev_gpa",
    "prev_gpa2",
    "prev_rate",
    "delta_gpa",
    "hist_avg_gpa",
    "cpa_mean",
    "total_dangky",
    "total_hoanthanh",
    "overall_rate",
    "rate_mean_3",
    "n_previous",
)
DIRECT_NUMERIC_COLS = (
    "tc_dangky",
    COHORT_COL,
    "diem_trungtuyen",
    "diem_chuan",
    "diff_diem",
    *_HISTORY_COLS,
)
DIRECT_VECTOR_COLS = ("ptxt_vector", "tohop_vector")


def fit_code_vocabularies(
    students: DataFrame, last_cohort: int = LAST_TRAINING_COHORT
) -> Vocabularies:
    """Fit vocabularies on past cohorts only, so one-hot indices stay stable when a new cohort arrives."""
    return Vocabularies.fit(
        students.filter(F.col(COHORT_COL) <= last_cohort), ADMISSION_CODE_COLS
    )


def filled_students(students: DataFrame) -> DataFrame:
    """Return the admission columns with imputed scores and `diff_diem`, the entrance score minus the cut-off."""
    score_gap = F.col("diem_trungtuyen") - F.col("diem_chuan")
    return fill_scores(students).select(
        STUDENT_ID_COL, *ADMISSION_COLS, score_gap.alias("diff_diem")
    )


def _direct_history_features(window: HistoryWindow) -> dict[str, Column]:
    all_features = {
        **history.previous_term(window),
        **history.grade_history(window),
        **history.extended_history(window),
        **history.rolling_stats(window),
        **history.term_count(window),
    }
    return {name: all_features[name] for name in _HISTORY_COLS}


def with_direct_numeric_features(
    panel: DataFrame, students: DataFrame, window: HistoryWindow = BEFORE_TERM
) -> DataFrame:
    """Add the admission codes from `filled_students`, and all `DIRECT_NUMERIC_COLS` as doubles with 0 for null."""
    joined_df = panel.withColumns(_direct_history_features(window)).join(
        students, STUDENT_ID_COL, "left"
    )
    return joined_df.withColumns(
        {name: number_or_zero(name) for name in DIRECT_NUMERIC_COLS}
    )


@dataclass(frozen=True)
class DirectFeatures:
    """Preprocessing state fitted on admission data: `students` with imputed scores, and code vocabularies."""

    students: DataFrame
    vocabularies: Vocabularies

    @classmethod
    def fit(cls, students: DataFrame) -> Self:
        students = materialize(students)
        steps = (filled_students, fit_code_vocabularies)
        return cls(
            *map_concurrently(students.sparkSession, lambda step: step(students), steps)
        )

    def of_terms(self, panel: DataFrame) -> DataFrame:
        """Return the numeric features and admission codes as of the start of each term."""
        return with_direct_numeric_features(panel, self.students)

    def of_next_term(self, panel: DataFrame) -> DataFrame:
        """Return each student's numeric features and admission codes for the next term, excluding its credit load."""
        latest_df = history.get_latest_rows(
            with_direct_numeric_features(panel, self.students, AFTER_TERM)
        )
        return latest_df.select(
            STUDENT_ID_COL, *ADMISSION_CODE_COLS, *DIRECT_NUMERIC_COLS
        ).drop("tc_dangky")

    def with_vectors(self, df: DataFrame, sparse: bool = False) -> DataFrame:
        """Add `DIRECT_VECTOR_COLS` as arrays or MLlib vectors. They are wide, so call this after the last shuffle."""
        encode = (
            self.vocabularies.with_sparse_indicators
            if sparse
            else self.vocabularies.with_indicators
        )
        return with_encoded_codes(df, encode, "vector")
