"""Credit history as computed by the legacy single-machine reports, for migration reconciliation.

Those reports lagged running totals by one row over the whole sorted table. A student's first term
therefore shows the final pass rate of the student with the next lower id, and a missing value resets
the following row to its default. Models should use `history.credit_history`, which has neither bug.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termcast.domain import STUDENT_ID_COL, TERM_COL
from termcast.functions.credits import failed_credits
from termcast.functions.numbers import fill_null
from termcast.operators.history import BEFORE_TERM
from termcast.operators.ordering import with_global_lag

LEGACY_FEATURES = ("hist_pass_rate", "lag1_pass_rate", "total_fail_credits")


def with_legacy_credit_history(panel: DataFrame) -> DataFrame:
    """Add or replace the three `LEGACY_FEATURES`. The panel is read twice.

    Only each student's final pass rate needs a global sort; the rest uses windows partitioned by student.
    """

    def final_total(column: str) -> Column:
        return F.when(F.max_by(column, TERM_COL).isNotNull(), F.sum(column))

    def previous_total(value: Column) -> Column:
        return F.when(
            BEFORE_TERM.value(value).isNotNull(), F.sum(value).over(BEFORE_TERM.rows())
        )

    final_rates = panel.groupBy(STUDENT_ID_COL).agg(
        _legacy_pass_rate(final_total("tc_hoanthanh"), final_total("tc_dangky")).alias(
            "_closing"
        )
    )
    lagged_rates = with_global_lag(
        final_rates, [STUDENT_ID_COL], "_closing", "_inherited"
    ).drop("_closing")
    student_rate = _legacy_pass_rate(
        previous_total(F.col("tc_hoanthanh")), previous_total(F.col("tc_dangky"))
    )
    is_first_term = BEFORE_TERM.value(TERM_COL).isNull()
    return (
        panel.join(lagged_rates, STUDENT_ID_COL)
        .withColumns(
            {
                "hist_pass_rate": F.when(
                    is_first_term, fill_null("_inherited", 1.0)
                ).otherwise(student_rate),
                "total_fail_credits": fill_null(previous_total(failed_credits()), 0),
            }
        )
        .withColumn(
            "lag1_pass_rate", fill_null(BEFORE_TERM.value("hist_pass_rate"), 1.0)
        )
        .drop("_inherited")
    )


def _legacy_pass_rate(completed: Column, registered: Column) -> Column:
    """Divide completed by registered credits, returning signed infinity for x / 0, and 1 for 0 / 0 or null totals."""
    signed_infinity = F.when(
        (registered == 0) & (completed != 0), F.signum(completed) * float("inf")
    )
    return F.coalesce(F.try_divide(completed, registered), signed_infinity, F.lit(1.0))
