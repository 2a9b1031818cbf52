"""Clean raw postings and admission entries into the panel and student tables that all jobs use.

The panel has one row per student and term. Postings are deduplicated before any per-student processing,
so even the most frequent id has at most one row per term, and windows and joins by
student aren't skewed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termcast.domain import (
    ADMISSION_COLS,
    CREDIT_COLS,
    PANEL_KEY,
    RESULT_COLS,
    ADMISSION_SCORE_COLS,
    STUDENT_ID_COL,
    TERM_COL,
)
from termcast.functions.numbers import finite_or_null, null_to_false
from termcast.functions.terms import term_key, term_label
from termcast.operators.skew import estimate_skew, latest_per_key, skew_aware_join
from termcast.session import get_shuffle_partitions

# Deduplication keeps the posting that sorts highest by these columns for each student and term.
POSTING_ORDER = ("posted_at", "record_id")
PANEL_COLUMNS = (*PANEL_KEY, *POSTING_ORDER, *RESULT_COLS)
FEW_POSTINGS = 200_000


def has_student_id() -> Column:
    """Check that the student id is neither null nor empty. Ids aren't trimmed or normalized."""
    return F.col(STUDENT_ID_COL) != ""


def with_term(rows: DataFrame) -> DataFrame:
    """Add the term key parsed from `hoc_ky`, or null if the label is invalid."""
    # The generator blocks predicate pushdown, so later filters on the key don't parse the label again.
    return rows.withColumn(TERM_COL, F.explode(F.array(term_key())))


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Return the postings with a student id and a valid term, replacing non-finite grades with null."""
    grade_cols = [finite_or_null(grade).alias(grade) for grade in ("cpa", "gpa")]
    valid_records = with_term(records.filter(has_student_id())).filter(
        F.col(TERM_COL).isNotNull()
    )
    return valid_records.select(*PANEL_KEY, *POSTING_ORDER, *grade_cols, *CREDIT_COLS)


def build_panel(records: DataFrame) -> DataFrame:
    """Return the latest posting per student and term, so that a regrade replaces the original result."""
    return latest_per_key(filter_valid_records(records), PANEL_KEY, POSTING_ORDER)


def build_panel_by_student(records: DataFrame) -> DataFrame:
    """Build the same rows as `build_panel`, with one shuffle that later windows, joins and bucketing by student reuse.

    Only hot keys are deduplicated before that shuffle, to avoid overloading one task. Detecting them triggers
    an eager scan of the ids. Partitions aren't coalesced, since rows grow much wider once features are added.
    """
    id_hash = F.xxhash64(STUDENT_ID_COL)
    n_postings, hot_keys = estimate_skew(records, id_hash)
    if n_postings <= FEW_POSTINGS:
        return build_panel(records)
    postings = filter_valid_records(records)
    if hot_keys:
        is_hot_key = id_hash.isin(hot_keys)
        postings = postings.filter(~is_hot_key).unionByName(
            build_panel(records.filter(is_hot_key))
        )
    partitioned = postings.repartition(
        get_shuffle_partitions(records.sparkSession), STUDENT_ID_COL
    )
    return latest_per_key(partitioned, PANEL_KEY, POSTING_ORDER)


def select_with_term_label(panel: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the student id, the standard term label as `hoc_ky`, and the given columns."""
    return panel.select(STUDENT_ID_COL, term_label().alias("hoc_ky"), *columns)


def _clean_admission(admission: DataFrame) -> DataFrame:
    return admission.filter(has_student_id()).withColumns(
        {score: finite_or_null(score) for score in ADMISSION_SCORE_COLS}
    )


def build_students(admission: DataFrame) -> DataFrame:
    """Return the id and values of each student's latest admission entry, so that joins on student never fan out."""
    latest = latest_per_key(
        _clean_admission(admission), [STUDENT_ID_COL], ["admission_id"]
    )
    return latest.select(STUDENT_ID_COL, "admission_id", *ADMISSION_COLS)


def summarize_admission(admission: DataFrame) -> DataFrame:
    """Return each student's latest admission entry, their entry count, and whether the entries conflict."""
    values = F.struct(*ADMISSION_COLS)
    per_student = (
        _clean_admission(admission)
        .groupBy(STUDENT_ID_COL)
        .agg(
            F.max(F.struct("admission_id", *ADMISSION_COLS)).alias("entry"),
            F.count("*").alias("n_entries"),
            (F.min(values) != F.max(values)).alias("conflicting"),
        )
    )
    return per_student.select(STUDENT_ID_COL, "entry.*", "n_entries", "conflicting")


def with_admission(rows: DataFrame, students: DataFrame) -> DataFrame:
    """Add `admitted` and the admission columns to raw rows, which may be skewed by student id."""
    joined = skew_aware_join(
        rows, students.withColumn("admitted", F.lit(True)), [STUDENT_ID_COL]
    )
    return joined.fillna({"admitted": False})


def rejection_reason() -> Column:
    """Return the rejection reason for a posting from `with_term`, or null if it is valid."""
    return (
        F.when(~null_to_false(has_student_id()), "no_student")
        .when(~null_to_false(F.trim("hoc_ky") != ""), "no_term")
        .when(F.col(TERM_COL).isNull(), "bad_term")
    )


def get_invalid_records(records: DataFrame) -> DataFrame:
    """The postings without a student or a valid term, whole and with their `reason`."""
    return (
        with_term(records)
        .withColumn("reason", rejection_reason())
        .dropna(subset="reason")
        .drop(TERM_COL)
    )


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the distinct postings excluded from the panel, with `reason`, `kept_record_id` and `deliveries`."""
    duplicate_keys = (
        filter_valid_records(records)
        .groupBy(*PANEL_KEY)
        .agg(
            F.max(F.struct(*POSTING_ORDER))["record_id"].alias("kept_record_id"),
            F.count("*").alias("n"),
        )
        .filter("n > 1")
        .drop("n")
    )
    superseded = F.when(F.col("kept_record_id") != F.col("record_id"), "superseded")
    return (
        skew_aware_join(
            records.withColumn(TERM_COL, term_key()), duplicate_keys, PANEL_KEY
        )
        .withColumn("reason", F.coalesce(rejection_reason(), superseded))
        .dropna(subset="reason")
        .groupBy(*records.columns, "reason", "kept_record_id")
        .agg(F.count("*").alias("deliveries"))
    )


def collect_terms(postings: DataFrame) -> list[int]:
    """Collect the distinct term keys of valid postings or a panel, oldest first. The calendar bounds their number."""
    return sorted(
        row[TERM_COL] for row in postings.select(TERM_COL).distinct().collect()
    )


def collect_raw_terms(records: DataFrame) -> list[int]:
    """Like `collect_terms`, for raw postings. Each distinct label is parsed only once."""
    labels = records.filter(has_student_id()).select("hoc_ky").distinct()
    return collect_terms(with_term(labels).dropna())


def get_latest_term(terms: list[int]) -> int:
    if not terms:
        raise ValueError("The history has no valid term")
    return max(terms)


def has_term_label(records: DataFrame, label: str) -> bool:
    """Return whether any student has a posting with exactly this label. The scan stops at the first match."""
    return not records.filter(has_student_id() & (F.col("hoc_ky") == label)).isEmpty()
