"""Conversions between credits and completion rates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from termcast.functions.numbers import ColumnOrName, as_column, clip, fill_null


def pass_rate() -> Column:
    """Return the pass-rate model's label: completed / registered credits, unclipped, or 0 if undefined."""
    return fill_null(F.try_divide("tc_hoanthanh", "tc_dangky"), 0.0)


def term_pass_rate() -> Column:
    """Return the fraction of credits completed, clipped to [0, 1]; null unless registered credits are positive."""
    return F.when(
        F.col("tc_dangky") > 0,
        clip(F.try_divide("tc_hoanthanh", "tc_dangky"), 0.0, 1.0),
    )


def failed_credits() -> Column:
    return F.col("tc_dangky").cast("bigint") - F.col("tc_hoanthanh")


def has_outcome() -> Column:
    """Check that a row is usable for evaluation: positive registered credits and non-null completed credits."""
    return (F.col("tc_dangky") > 0) & F.col("tc_hoanthanh").isNotNull()


def credits_from_rate(rate: ColumnOrName) -> Column:
    """Convert a pass rate to completed credits. A null credit load is treated as 0; a negative one is not clipped."""
    return as_column(rate) * fill_null("tc_dangky", 0)


def non_negative_load() -> Column:
    """Return registered credits, replacing null and negative values with 0."""
    return F.greatest("tc_dangky", F.lit(0))


def clip_to_load(credits: ColumnOrName) -> Column:
    """Clip a credit forecast to the feasible range, from 0 to the registered credits."""
    return F.greatest(F.least(credits, non_negative_load()), F.lit(0.0))
