"""Data quality checks for inconsistent results, credit load outliers and key violations."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termcast.domain import COHORT_COL, PANEL_KEY, STUDENT_ID_COL, TERM_COL
from termcast.functions.numbers import null_to_false, fill_null
from termcast.functions.terms import start_year, term_key
from termcast.operators.history import AFTER_TERM
from termcast.operators.panel import has_student_id, with_term
from termcast.operators.quantiles import compute_quantiles, value_counts
from termcast.operators.skew import join_summary
from termcast.sources.scratch import checkpoint, materialize

MAX_GRADE = 4
MAX_CREDIT_LOAD = 40
IQR_MULTIPLIER = 1.5
MIN_TERMS_FOR_QUARTILES = 4


def find_rule_violations(
    df: DataFrame, keep_cols: tuple[str, ...], rules: Mapping[str, Column]
) -> DataFrame:
    """Return the rows that match any rule, with one flag per rule. A rule that evaluates to null counts as false."""
    flagged = df.select(
        *keep_cols, *(null_to_false(rule).alias(name) for name, rule in rules.items())
    )
    return flagged.filter(" OR ".join(rules))


def find_inconsistent_results(panel: DataFrame, students: DataFrame) -> DataFrame:
    """Return the panel rows with invalid or inconsistent credits, grades or dates."""
    registered, completed, gpa, cpa = map(
        F.col, ("tc_dangky", "tc_hoanthanh", "gpa", "cpa")
    )
    cumulative_window = AFTER_TERM.rows()
    rules = {
        "over_completed": completed > registered,
        "bad_credits": ~null_to_false((registered > 0) & (completed >= 0)),
        "missing_grade": gpa.isNull() | cpa.isNull(),
        "grade_out_of_range": ~gpa.between(0, MAX_GRADE) | ~cpa.between(0, MAX_GRADE),
        "cpa_conflict": ~cpa.between(
            F.min(gpa).over(cumulative_window), F.max(gpa).over(cumulative_window)
        ),
        "rate_conflict": (gpa == 0) & (completed > 0),
        "before_admission": start_year() < F.col(COHORT_COL),
    }
    return find_rule_violations(
        panel.join(students, STUDENT_ID_COL, "left"), PANEL_KEY, rules
    )


def find_credit_outliers(panel: DataFrame) -> DataFrame:
    """Return the rows whose registered credits lie outside Tukey's fences for their term or student."""
    credit_load = F.col("tc_dangky")

    def is_outlier(q1: Column, q3: Column) -> Column:
        margin = IQR_MULTIPLIER * (q3 - q1)
        return ~credit_load.between(q1 - margin, q3 + margin)

    window = Window.partitionBy(STUDENT_ID_COL)
    stats = {
        "own": F.percentile(credit_load, [0.25, 0.75]).over(window),
        "n_terms": F.count("*").over(window),
    }
    student_outlier = (F.col("n_terms") >= MIN_TERMS_FOR_QUARTILES) & is_outlier(
        F.col("own")[0], F.col("own")[1]
    )
    credit_loads = materialize(
        panel.filter(credit_load.isNotNull())
        .withColumns(stats)
        .select(*PANEL_KEY, credit_load, student_outlier.alias("by_student"))
    )
    quartiles = compute_quantiles(
        value_counts(credit_loads, [TERM_COL], ["tc_dangky"]),
        [TERM_COL],
        {"q1": 0.25, "q3": 0.75},
    )
    rules = {
        "by_term": is_outlier(F.col("q1"), F.col("q3")),
        "by_student": F.col("by_student"),
    }
    return find_rule_violations(
        join_summary(credit_loads, checkpoint(quartiles), [TERM_COL]),
        (*PANEL_KEY, "tc_dangky"),
        rules,
    )


def check_columns(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """Return one row per column in `checks`, with a `present` flag and counts of missing and invalid values."""

    def summarize_column(name: str) -> Column:
        is_present = name in df.columns
        has_value = (
            null_to_false(F.col(name).cast("string") != "")
            if is_present
            else F.lit(False)
        )
        is_invalid = (
            has_value & ~null_to_false(checks[name]) if is_present else F.lit(False)
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(is_present).alias("present"),
            F.count("*").alias("n_rows"),
            F.count_if(~has_value).alias("n_missing"),
            F.count_if(is_invalid).alias("n_unusable"),
        )

    return df.agg(F.array(*map(summarize_column, checks)).alias("reports")).select(
        F.inline("reports")
    )


def check_requests(requests: DataFrame, max_load: int = MAX_CREDIT_LOAD) -> DataFrame:
    """Count space-padded ids, invalid term labels and credits that aren't a number from 1 to `max_load`."""
    checks = {
        STUDENT_ID_COL: F.col(STUDENT_ID_COL) == F.trim(STUDENT_ID_COL),
        "hoc_ky": term_key().isNotNull(),
        "tc_dangky": F.col("tc_dangky").try_cast("double").between(1, max_load),
    }
    return check_columns(requests, checks)


def _union_with_tag(**sources: DataFrame) -> DataFrame:
    """Union the DataFrames, tagging rows with their keyword in `side`, so one aggregation can replace outer joins."""
    combined, *remaining = (
        df.withColumn("side", F.lit(source)) for source, df in sources.items()
    )
    for df in remaining:
        combined = combined.unionByName(df, allowMissingColumns=True)
    return combined


def find_key_violations(
    records: DataFrame, admission: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return the ids with duplicates in a raw input or no admission entry, which would fan out or miss in a join."""
    ids = _union_with_tag(
        n_records=with_term(records).select(*PANEL_KEY),
        n_admissions=admission.select(STUDENT_ID_COL),
        n_requests=requests.select(STUDENT_ID_COL),
    )

    def count_rows(source: str) -> Column:
        return fill_null(
            F.sum(F.when(F.col("side") == source, F.col("count"))), 0
        ).alias(source)

    counts = (
        ids.dropna(subset=STUDENT_ID_COL)
        .groupBy(*PANEL_KEY, "side")
        .count()
        .groupBy(STUDENT_ID_COL)
        .agg(
            count_rows("n_records"),
            F.count(F.when(has_student_id(), F.col(TERM_COL))).alias("n_terms"),
            count_rows("n_admissions"),
            count_rows("n_requests"),
        )
        .withColumn(
            "joined_rows", F.col("n_records") * F.greatest("n_admissions", F.lit(1))
        )
    )
    rules = {
        "spare_records": F.col("n_records") > F.col("n_terms"),
        "repeated_admission": F.col("n_admissions") > 1,
        "repeated_request": F.col("n_requests") > 1,
        "no_admission": F.col("n_admissions") == 0,
    }
    return find_rule_violations(counts, tuple(counts.columns), rules)


def summarize_request_coverage(
    requests: DataFrame, postings: DataFrame, admission: DataFrame, snapshot_term: int
) -> DataFrame:
    """Count the requests whose student is in the snapshot term, and break down the unmatched ones by reason."""
    combined = _union_with_tag(
        request=requests.select(STUDENT_ID_COL, "tc_dangky"),
        result=postings.select(*PANEL_KEY),
        admission=admission.select(STUDENT_ID_COL),
    )
    source = F.col("side")
    has_id = null_to_false(has_student_id())
    coverage = (
        F.when(~has_id, "no_id")
        .when(F.bool_or(F.col(TERM_COL) == snapshot_term), "in_snapshot")
        .when(F.bool_or(source == "result"), "other_terms")
        .when(F.bool_or(source == "admission"), "admitted_only")
        .otherwise("unknown")
    )
    per_student = combined.groupBy(STUDENT_ID_COL).agg(
        coverage.alias("coverage"),
        F.count_if(source == "request").alias("n"),
        F.sum("tc_dangky").alias("credits"),
    )
    totals = (
        per_student.filter("n > 0")
        .groupBy("coverage")
        .agg(
            F.sum("n").alias("n_requests"),
            F.count_if(has_id).alias("n_students"),
            fill_null(F.sum("credits"), 0).alias("credits"),
        )
    )
    global_window = (
        Window.partitionBy()
    )  # At most five rows, one per coverage category.
    return totals.withColumn(
        "share", F.col("n_requests") / F.sum("n_requests").over(global_window)
    )
