"""Imputation of missing admission scores and grades."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termcast.domain import (
    COHORT_COL,
    GRADE_COLS,
    PANEL_KEY,
    ADMISSION_SCORE_COLS,
    STUDENT_ID_COL,
)
from termcast.operators.history import BEFORE_TERM
from termcast.operators.quantiles import medians
from termcast.operators.skew import join_summary
from termcast.sources.scratch import checkpoint, materialize

_FILLED_FLAGS = {"diem_trungtuyen": "score_filled", "diem_chuan": "cutoff_filled"}

# The relative rank error of `percentile_approx` is at most 1 / accuracy.
_MEDIAN_ACCURACY = 1000


def _compute_group_means(
    rows: DataFrame, groups: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    return checkpoint(
        rows.groupBy(*groups).agg(
            *(F.avg(name).alias(f"{name}_mean") for name in measures)
        )
    )


def fill_scores(students: DataFrame, statistic: str = "median") -> DataFrame:
    """Fill missing admission scores with the cohort's exact "median" or "mean".

    `score_filled` and `cutoff_filled` flag the imputed values.
    """
    aggregators = {"median": medians, "mean": _compute_group_means}
    if statistic not in aggregators:
        raise ValueError(f"The statistic must be one of {list(aggregators)}")
    flag_cols, imputed_cols = {}, {}
    for score, flag in _FILLED_FLAGS.items():
        fill_value = F.col(f"{score}_{statistic}")
        flag_cols[flag] = F.col(score).isNull() & fill_value.isNotNull()
        imputed_cols[score] = F.coalesce(score, fill_value)
    joined = join_summary(
        students,
        aggregators[statistic](students, [COHORT_COL], ADMISSION_SCORE_COLS),
        [COHORT_COL],
    )
    return joined.withColumns({**flag_cols, **imputed_cols}).select(
        *students.columns, *flag_cols
    )


def fill_grades(panel: DataFrame, students: DataFrame) -> DataFrame:
    """Forward-fill missing grades per student, falling back to the cohort's exact median.

    `gpa_source` and `cpa_source` record the source of each value: own, carried, cohort or none.
    """
    ffill_cols = [
        F.last(grade, True).over(BEFORE_TERM.rows()).alias(f"{grade}_carried")
        for grade in GRADE_COLS
    ]
    grades = panel.select(*PANEL_KEY, *GRADE_COLS, *ffill_cols)
    rows = materialize(
        grades.join(students.select(STUDENT_ID_COL, COHORT_COL), STUDENT_ID_COL, "left")
    )

    output_cols = []
    for grade in GRADE_COLS:
        source_cols = {
            "own": grade,
            "carried": f"{grade}_carried",
            "cohort": f"{grade}_median",
        }
        source_labels = [
            F.when(F.col(column).isNotNull(), source)
            for source, column in source_cols.items()
        ]
        output_cols.append(F.coalesce(*source_cols.values()).alias(grade))
        output_cols.append(
            F.coalesce(*source_labels, F.lit("none")).alias(f"{grade}_source")
        )
    return join_summary(
        rows, medians(rows, [COHORT_COL], GRADE_COLS), [COHORT_COL]
    ).select(*PANEL_KEY, *output_cols)


def estimate_fill_values(panel: DataFrame, students: DataFrame) -> DataFrame:
    """Compute exact counts and an approximate median (fixed-size sketch) per cohort and measure in one pass."""
    admitted = students.dropna(subset=COHORT_COL)
    scores = admitted.select(
        COHORT_COL, *ADMISSION_SCORE_COLS, F.lit(False).alias("is_result")
    )
    grades = panel.join(admitted, STUDENT_ID_COL).select(
        COHORT_COL, *GRADE_COLS, F.lit(True).alias("is_result")
    )
    summaries = [
        F.struct(
            F.lit(measure).alias("measure"),
            F.count(measure).alias("n_values"),
            (
                F.count_if(F.col("is_result") == (measure in GRADE_COLS))
                - F.count(measure)
            ).alias("n_missing"),
            F.percentile_approx(measure, 0.5, _MEDIAN_ACCURACY).alias("fill_value"),
        )
        for measure in (*ADMISSION_SCORE_COLS, *GRADE_COLS)
    ]
    rows = scores.unionByName(grades, allowMissingColumns=True)
    return (
        rows.groupBy(COHORT_COL)
        .agg(F.array(*summaries).alias("measures"))
        .select(COHORT_COL, F.inline("measures"))
    )
