"""Column expressions for documents, using only built-in Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from termcast.functions.numbers import ColumnOrName, null_to_false, fill_null

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"
N_FOLDS = 5


def text_or_empty(text: ColumnOrName = "text") -> Column:
    return fill_null(text, "")


def utf8_bytes(text: ColumnOrName = "text") -> Column:
    return text_or_empty(text).cast("binary")


def word_count(text: ColumnOrName = "text") -> Column:
    return F.regexp_count(text_or_empty(text), F.lit(WORD)).cast("long")


def in_fold(fold: int) -> Column:
    """Check whether a row is in `fold`, assigned by CRC-32 of the `doc_id` string modulo 5. False for null ids."""
    return null_to_false(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % N_FOLDS == fold
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Inside lambdas, Spark would otherwise recompute it on each use."""
    return F.transform(F.array(value), lambda x: func(x))[0]
