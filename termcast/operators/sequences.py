"""Student histories as fixed-length arrays for sequence models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termcast.domain import STUDENT_ID_COL, TERM_COL
from termcast.functions.numbers import fill_null
from termcast.operators.history import BEFORE_TERM

SEQUENCE_LENGTH = 8
SEQUENCE_COLUMNS = {
    "gpa_seq": "gpa",
    "cpa_seq": "cpa",
    "dangky_seq": "tc_dangky",
    "hoanthanh_seq": "tc_hoanthanh",
}


def _timestep_struct() -> Column:
    return F.struct(
        TERM_COL,
        *(fill_null(column, 0).alias(column) for column in SEQUENCE_COLUMNS.values())
    )


def _pad_sequences(timesteps: Column, length: int) -> dict[str, Column]:
    seq_len = F.size(timesteps)
    padding = F.array_repeat(F.lit(0), length - seq_len)
    return {
        "seq_len": seq_len,
        **{
            name: F.concat(timesteps[column], padding)
            for name, column in SEQUENCE_COLUMNS.items()
        },
        "mask": F.concat(F.array_repeat(F.lit(1), seq_len), padding),
    }


def build_student_sequences(
    panel: DataFrame, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return each student's latest `length` terms, oldest first and right-padded with zeros (`mask` is 0 there)."""
    newest_first = F.sort_array(F.collect_list(_timestep_struct()), asc=False)
    timesteps = panel.groupBy(STUDENT_ID_COL).agg(
        F.reverse(F.slice(newest_first, 1, length)).alias("_steps")
    )
    return timesteps.withColumns(_pad_sequences(F.col("_steps"), length)).drop("_steps")


def with_prior_sequences(panel: DataFrame, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add the same arrays as `build_student_sequences` to each row, computed over its preceding terms."""
    timesteps = panel.withColumn(
        "_steps",
        F.collect_list(_timestep_struct()).over(BEFORE_TERM.latest_rows(length)),
    )
    return timesteps.withColumns(_pad_sequences(F.col("_steps"), length)).drop("_steps")
