"""Jobs that impute, encode, scale and split data for models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termcast.domain import (
    ADMISSION_CODE_COLS,
    COHORT_COL,
    HOLDOUT_TERM,
    LAST_TRAINING_COHORT,
    PANEL_KEY,
    ADMISSION_SCORE_COLS,
    STUDENT_ID_COL,
    TERM_COL,
)
from termcast.functions.credits import pass_rate
from termcast.functions.terms import parse_term
from termcast.operators import encoding, imputation, splits
from termcast.operators.direct_features import (
    DIRECT_NUMERIC_COLS,
    DIRECT_VECTOR_COLS,
    DirectFeatures,
    fit_code_vocabularies,
)
from termcast.operators.encoding import Scaler, Vocabularies
from termcast.operators.panel import select_with_term_label
from termcast.operators.sequences import SEQUENCE_LENGTH, build_student_sequences
from termcast.plans.dataset import Dataset, Source
from termcast.sources import files
from termcast.sources.output import Output
from termcast.sources.scratch import materialize


def impute_by_cohort(
    spark: SparkSession, source: Source, statistic: str = "median"
) -> DataFrame:
    """Impute missing admission scores with the cohort median or mean, and flag the imputed values."""
    scores_df = Dataset(spark, source).students.select(
        STUDENT_ID_COL, COHORT_COL, *ADMISSION_SCORE_COLS
    )
    return imputation.fill_scores(scores_df, statistic)


def forward_fill(spark: SparkSession, source: Source) -> DataFrame:
    """Forward-fill missing grades per student, falling back to the cohort median."""
    dataset = Dataset(spark, source)
    return select_with_term_label(
        imputation.fill_grades(dataset.panel, dataset.students),
        "gpa",
        "gpa_source",
        "cpa",
        "cpa_source",
    )


def approx_cohort_medians(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each cohort's median scores and grades in a single pass, for use in imputation."""
    dataset = Dataset(spark, source)
    return imputation.estimate_fill_values(dataset.panel, dataset.students)


def one_hot_fitted(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    last_cohort: int = LAST_TRAINING_COHORT,
) -> DataFrame:
    """One-hot encode admission method and subject group using vocabularies fitted on past cohorts.

    The first run saves the `vocabularies` table; later runs with the same output folder reuse it.
    """
    students_df = Dataset(spark, source).students.select(
        STUDENT_ID_COL, COHORT_COL, *ADMISSION_CODE_COLS
    )
    out = Output(spark, output, "one_hot_fitted")
    if files.exists(spark, out.path("vocabularies/_SUCCESS")):
        vocabularies_df = spark.read.parquet(out.path("vocabularies"))
    else:
        vocabularies_df = out.table(
            "vocabularies", fit_code_vocabularies(students_df, last_cohort).entries
        )
    encoded_df = encoding.with_encoded_codes(
        students_df, Vocabularies(vocabularies_df).with_indicators, "vector"
    )
    return encoded_df.select(STUDENT_ID_COL, *DIRECT_VECTOR_COLS)


def label_encode(spark: SparkSession, source: Source) -> DataFrame:
    """Label-encode admission method and subject group as indices into the sorted codes."""
    students_df = Dataset(spark, source).students.select(
        STUDENT_ID_COL, *ADMISSION_CODE_COLS
    )
    indexed_df = encoding.with_encoded_codes(
        students_df,
        Vocabularies.fit(students_df, ADMISSION_CODE_COLS).with_index,
        "index",
    )
    return indexed_df.select(STUDENT_ID_COL, "ptxt_index", "tohop_index")


def frequency_target_encode(
    spark: SparkSession, source: Source, valid_term: str = HOLDOUT_TERM
) -> DataFrame:
    """Encode admission method and subject group by frequency and mean pass rate in the terms before `valid_term`."""
    dataset = Dataset(spark, source)
    joined_df = dataset.panel.join(dataset.students, STUDENT_ID_COL, "left")
    examples_df = materialize(
        joined_df.select(
            *PANEL_KEY, *ADMISSION_CODE_COLS, pass_rate().alias("pass_rate")
        )
    )
    train_df = examples_df.filter(F.col(TERM_COL) < parse_term(valid_term))
    encoded_df = encoding.with_frequency_and_target(
        examples_df, train_df, encoding.CODE_PREFIXES, F.col("pass_rate")
    )
    return select_with_term_label(
        encoded_df, "ptxt_freq", "ptxt_target", "tohop_freq", "tohop_target"
    )


def standard_scale(
    spark: SparkSession, source: Source, valid_term: str = HOLDOUT_TERM
) -> DataFrame:
    """Standardize numeric features with statistics from before `valid_term`, and log-transform the credit label."""
    numeric_cols = ("gpa", "cpa", "tc_dangky", "score_gap")
    features_df = materialize(
        Dataset(spark, source).features.select(
            *PANEL_KEY, *numeric_cols, "tc_hoanthanh"
        )
    )
    scaler = Scaler.fit(
        features_df.filter(F.col(TERM_COL) < parse_term(valid_term)), numeric_cols
    )
    log_credits = F.when(F.col("tc_hoanthanh") >= 0, F.log1p("tc_hoanthanh"))
    z_scores = [scaler.z_score(name).alias(f"z_{name}") for name in numeric_cols]
    return select_with_term_label(
        features_df, *z_scores, log_credits.alias("log_credits")
    )


def padded_sequences(
    spark: SparkSession, source: Source, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return each student's latest terms as fixed-length arrays with a padding mask, for sequence models."""
    return build_student_sequences(Dataset(spark, source).panel, length)


def direct_feature_table(
    spark: SparkSession, source: Source, valid_term: str = HOLDOUT_TERM
) -> DataFrame:
    """Build the features for forecasting credits directly: imputed scores, one-hot codes and prior-term history."""
    dataset = Dataset(spark, source)
    featurizer = DirectFeatures.fit(dataset.students)
    split = splits.strict_split(parse_term(valid_term))
    features_df = featurizer.with_vectors(featurizer.of_terms(dataset.panel))
    return select_with_term_label(
        features_df,
        split.alias("split"),
        "tc_hoanthanh",
        *DIRECT_NUMERIC_COLS,
        *DIRECT_VECTOR_COLS,
    )


def split_summary(
    spark: SparkSession, source: Source, valid_term: str = HOLDOUT_TERM
) -> DataFrame:
    """Report each split's size and mean label, and how much training data comes after the holdout term."""
    dataset = Dataset(spark, source)
    return splits.summarize_holdout(dataset.panel, dataset.term(valid_term))


def strict_time_split(
    spark: SparkSession, source: Source, valid_term: str = HOLDOUT_TERM
) -> DataFrame:
    """Assign each panel row to a temporal split, restricting training to terms before `valid_term`."""
    split = splits.strict_split(parse_term(valid_term))
    return select_with_term_label(
        Dataset(spark, source).panel, "record_id", split.alias("split")
    )


def rolling_origin_folds(
    spark: SparkSession, source: Source, folds: int = 5
) -> DataFrame:
    """Build time-series cross-validation folds: each validates on one regular term and trains on all prior terms."""
    dataset = Dataset(spark, source)
    folds_df = splits.with_folds(
        select_with_term_label(dataset.panel_keys, TERM_COL),
        splits.select_fold_terms(dataset.terms, folds),
    )
    return folds_df.select("fold", STUDENT_ID_COL, "hoc_ky", "valid_term", "split")
