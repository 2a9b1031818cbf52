"""Data profiling for exploring the inputs before modelling."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termcast.domain import CREDIT_COLS, GRADE_COLS, PANEL_KEY, STUDENT_ID_COL, TERM_COL
from termcast.functions.numbers import finite_or_null, fill_null, quoted
from termcast.functions.terms import (
    start_year,
    term_key,
    term_label,
    term_no,
    term_ordinal,
)
from termcast.operators.quantiles import compute_quantiles, value_counts
from termcast.sources.scratch import checkpoint

_NUMERIC_TYPES = ("int", "double")

# Sketch sizes for errors of about 0.8% in a distinct count and at most 0.1% in a quantile's rank.
_HLL_PRECISION_BITS = 14
_QUANTILE_ACCURACY = 1000


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with missing and exact distinct counts, plus min, max and mean for ints and doubles.

    NaN and infinities count as missing. The input is scanned once: each cell is unpivoted to a row with one field
    per data type, and equal values are partially aggregated before the shuffle.
    """
    other_types = sorted({dtype for _, dtype in df.dtypes} - set(_NUMERIC_TYPES))

    def cell_struct(position: int, name: str, dtype: str) -> Column:
        value, null = F.col(quoted(name)), F.lit(None)
        number = (
            finite_or_null(value.cast("double"))
            if dtype in _NUMERIC_TYPES
            else null.cast("double")
        )
        fields = [
            (value if dtype == other else null.cast(other)).alias(f"slot{i}")
            for i, other in enumerate(other_types)
        ]
        return F.struct(
            F.lit(position).alias("position"), number.alias("number"), *fields
        )

    unpivoted = df.select(
        F.inline(
            F.array(*(cell_struct(i, *column) for i, column in enumerate(df.dtypes)))
        )
    )
    counts = unpivoted.groupBy(unpivoted.columns).agg(F.count("*").alias("n"))
    is_missing = F.expr(
        " AND ".join(f"{field} IS NULL" for field in unpivoted.columns[1:])
    )
    n, number = F.col("n"), F.col("number")
    summary = counts.groupBy("position").agg(
        F.sum(n).alias("n_rows"),
        fill_null(F.sum(F.when(is_missing, n)), 0).alias("n_missing"),
        F.count_if(~is_missing).alias("n_distinct"),
        F.min(number).alias("min_value"),
        F.max(number).alias("max_value"),
        (F.sum(number * n) / F.sum(F.when(number.isNotNull(), n))).alias("mean_value"),
    )
    names = df.sparkSession.tvf.posexplode(F.lit(df.columns)).toDF(
        "position", "column_name"
    )
    return (
        names.join(summary, "position", "left")
        .drop("position")
        .fillna(0, ["n_rows", "n_missing", "n_distinct"])
    )


def profile_term_labels(records: DataFrame) -> DataFrame:
    """Return each raw term label with its row count and, if valid, its standard form and chronological position."""
    counts = (
        records.dropna(subset="hoc_ky")
        .groupBy("hoc_ky")
        .agg(F.count("*").alias("n_rows"))
    )
    labels = checkpoint(counts.withColumn(TERM_COL, term_key()))
    # Raw labels have unbounded cardinality, but the calendar bounds the terms that are ranked and broadcast.
    ranks = (
        labels.select(TERM_COL)
        .dropna()
        .distinct()
        .withColumn("term_rank", F.rank().over(Window.orderBy(TERM_COL)))
    )
    return labels.join(F.broadcast(ranks), TERM_COL, "left").select(
        "hoc_ky",
        "n_rows",
        term_label().alias("standard_label"),
        start_year().alias("start_year"),
        (start_year() + 1).alias("end_year"),
        term_no().alias("term_no"),
        term_ordinal().alias("term_ordinal"),
        "term_rank",
    )


def count_students_by_history_length(
    postings: DataFrame, students: DataFrame
) -> DataFrame:
    """Count students by number of terms, including admitted students with no terms."""
    keys = postings.select(*PANEL_KEY).unionByName(
        students.select(STUDENT_ID_COL), allowMissingColumns=True
    )
    term_counts = keys.groupBy(STUDENT_ID_COL).agg(
        F.count_distinct(TERM_COL).cast("int").alias("n_terms")
    )
    histogram = term_counts.groupBy("n_terms").agg(F.count("*").alias("n_students"))
    # An unpartitioned window is safe here: the histogram has at most one row per calendar term.
    window = Window.orderBy("n_terms")
    total_students = F.sum("n_students").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return histogram.withColumns(
        {
            "share": F.col("n_students") / total_students,
            "cumulative_share": F.sum("n_students").over(window) / total_students,
        }
    )


def describe_terms(panel: DataFrame) -> DataFrame:
    """Compute counts, mean, sample standard deviation, range and exact quartiles of credits and grades per term.

    Returns one row per term and measure. The panel is scanned once; all statistics are derived from its value counts.
    """
    keys = [TERM_COL, "measure"]
    counts = value_counts(panel, [TERM_COL], (*CREDIT_COLS, *GRADE_COLS))
    value, n = F.col("value"), F.col("n")
    n_values = fill_null(F.sum(F.when(value.isNotNull(), n)), 0)
    means = counts.groupBy(keys).agg(
        F.try_divide(F.sum(value * n), n_values).alias("mean_value")
    )
    sum_of_squares = F.sum(n * (value - F.col("mean_value")) ** 2)
    summary = (
        counts.join(means, keys)
        .groupBy(*keys, "mean_value")
        .agg(
            n_values.alias("n_values"),
            (F.sum(n) - n_values).alias("n_missing"),
            F.sqrt(F.try_divide(sum_of_squares, n_values - 1)).alias("std_value"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
    )
    return summary.join(
        compute_quantiles(counts, [TERM_COL], {"q1": 0.25, "q2": 0.5, "q3": 0.75}),
        keys,
        "left",
    )


def approx_period_stats(postings: DataFrame) -> DataFrame:
    """Compute row counts, and approximate student counts and GPA quantiles, per term, academic year and "all".

    The postings are scanned once, and only fixed-size sketches are shuffled.
    """
    stats = (
        postings.withColumn("year", start_year())
        .rollup("year", TERM_COL)
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_estimate(
                F.hll_sketch_agg(STUDENT_ID_COL, _HLL_PRECISION_BITS)
            ).alias("approx_students"),
            F.percentile_approx("gpa", [0.1, 0.5, 0.9], _QUANTILE_ACCURACY).alias(
                "gpa"
            ),
        )
    )
    year = F.col("year")
    rollup_label = F.when(year.isNull(), "all").otherwise(
        F.format_string("%04d-%04d", year, year + 1)
    )
    gpa_cols = [
        F.col("gpa")[i].alias(name)
        for i, name in enumerate(("gpa_p10", "gpa_p50", "gpa_p90"))
    ]
    return stats.select(
        F.coalesce(term_label(), rollup_label).alias("period"),
        "n_rows",
        "approx_students",
        *gpa_cols,
    )
