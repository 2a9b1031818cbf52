"""Jobs for data profiling and data quality checks."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termcast.domain import PANEL_KEY, SNAPSHOT_TERM
from termcast.functions.terms import term_label
from termcast.operators import profiling, quality
from termcast.operators.history import summarize_student_history
from termcast.operators.panel import select_with_term_label
from termcast.operators.skew import materialize_with_small_partitions
from termcast.plans.dataset import Dataset, Source


def profile_tables(spark: SparkSession, source: Source) -> DataFrame:
    """Profile missing values, distinct values and numeric range for every column of the three raw input tables."""
    tables = Dataset(spark, source).deliveries
    profile_dfs = [
        profiling.profile_columns(df).select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    ]
    return materialize_with_small_partitions(
        reduce(DataFrame.unionByName, profile_dfs), list(tables.values())
    )


def term_labels(spark: SparkSession, source: Source) -> DataFrame:
    """List each raw term label in the postings with its canonical form and chronological position."""
    return profiling.profile_term_labels(Dataset(spark, source).records)


def terms_per_student(spark: SparkSession, source: Source) -> DataFrame:
    """Count students by history length, including admitted students who have no results yet."""
    dataset = Dataset(spark, source)
    return profiling.count_students_by_history_length(
        dataset.postings, dataset.students
    )


def student_span(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize each student's history in one row: length, first and last term, credits and grade trend."""
    return summarize_student_history(Dataset(spark, source).panel)


def credit_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Compute summary statistics, including exact quartiles, for credits and grades in each term."""
    stat_cols = (
        "n_values",
        "n_missing",
        "mean_value",
        "std_value",
        "min_value",
        "q1",
        "q2",
        "q3",
        "max_value",
    )
    stats_df = profiling.describe_terms(Dataset(spark, source).panel)
    return stats_df.select(term_label().alias("hoc_ky"), "measure", *stat_cols)


def approx_term_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate student counts and grade quantiles per term, per year and overall, from raw postings."""
    return profiling.approx_period_stats(Dataset(spark, source).postings)


def credit_outliers(spark: SparkSession, source: Source) -> DataFrame:
    """Find credit loads that are outliers for the term or for the student."""
    return select_with_term_label(
        quality.find_credit_outliers(Dataset(spark, source).panel),
        "tc_dangky",
        "by_term",
        "by_student",
    )


def quality_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Find term results with inconsistent credits, grades or dates."""
    dataset = Dataset(spark, source)
    flagged_df = quality.find_inconsistent_results(dataset.panel, dataset.students)
    return select_with_term_label(flagged_df, *flagged_df.drop(*PANEL_KEY).columns)


def key_integrity(spark: SparkSession, source: Source) -> DataFrame:
    """Find student IDs that are duplicated in a raw input table or have no admission record."""
    dataset = Dataset(spark, source)
    tables = [dataset.records, dataset.admission, dataset.requests]
    return materialize_with_small_partitions(
        quality.find_key_violations(*tables), tables
    )


def request_validation(
    spark: SparkSession, source: Source, max_load: int = quality.MAX_CREDIT_LOAD
) -> DataFrame:
    """Count missing and invalid request values that the forecast jobs would silently ignore."""
    return quality.check_requests(Dataset(spark, source).requests, max_load).drop(
        "present"
    )


def snapshot_coverage(
    spark: SparkSession, source: Source, snapshot_term: str = SNAPSHOT_TERM
) -> DataFrame:
    """Report how many requests the snapshot term covers, and why the rest would be scored on zero-filled features."""
    dataset = Dataset(spark, source)
    return quality.summarize_request_coverage(
        dataset.requests,
        dataset.postings,
        dataset.admission,
        dataset.term(snapshot_term),
    )
