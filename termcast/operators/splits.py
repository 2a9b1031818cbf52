"""Time-based train/validation splits of a panel."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termcast.domain import STUDENT_ID_COL, TERM_COL
from termcast.functions.credits import pass_rate
from termcast.functions.terms import format_term


def holdout_split(valid_term: int) -> Column:
    """Label rows "valid" in `valid_term` and "train" in all other terms, including later ones."""
    return F.when(F.col(TERM_COL) == valid_term, "valid").otherwise("train")


def strict_split(valid_term: int | Column) -> Column:
    """Label rows "train" before `valid_term`, "valid" in it and "unused" after it, to prevent temporal leakage."""
    term = F.col(TERM_COL)
    return (
        F.when(term < valid_term, "train")
        .when(term == valid_term, "valid")
        .otherwise("unused")
    )


def split_train_valid(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    return df.filter("split = 'train'"), df.filter("split = 'valid'")


def summarize_holdout(panel_df: DataFrame, valid_term: int) -> DataFrame:
    """Return the size and mean label of each `holdout_split` set; `n_later` counts rows after `valid_term`."""
    return panel_df.groupBy(holdout_split(valid_term).alias("split")).agg(
        F.lit(format_term(valid_term)).alias("valid_term"),
        F.count("*").alias("n_rows"),
        F.count_distinct(STUDENT_ID_COL).alias("n_students"),
        F.count_distinct(TERM_COL).alias("n_terms"),
        F.count_if(F.col(TERM_COL) > valid_term).alias("n_later"),
        F.avg(pass_rate()).alias("mean_pass_rate"),
    )


def select_fold_terms(terms: Sequence[int], folds: int = 5) -> list[int]:
    """Return the latest regular terms that have an earlier term to train on, in chronological order."""
    if folds < 1:
        raise ValueError("There must be at least one fold")
    return [term for term in sorted(terms)[1:] if term % 10 in (1, 2)][-folds:]


def with_folds(panel_df: DataFrame, valid_terms: Sequence[int]) -> DataFrame:
    """Explode each row into one row per fold it belongs to, adding `fold`, `valid_term` and `split`."""
    cutoffs = F.posexplode(F.lit(list(valid_terms)).cast("array<int>")).alias(
        "_place", "_cutoff"
    )
    term_labels = F.lit([format_term(term) for term in valid_terms]).cast(
        "array<string>"
    )
    fold_cols = {
        "fold": F.col("_place") + 1,
        "valid_term": F.get(term_labels, "_place"),
        "split": strict_split(F.col("_cutoff")),
    }
    return (
        panel_df.select("*", cutoffs)
        .withColumns(fold_cols)
        .filter("split != 'unused'")
        .drop("_place", "_cutoff")
    )
