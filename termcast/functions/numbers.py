"""Null-aware numeric expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name with backticks so Spark reads it literally, even if it contains dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    value = as_column(value)
    return F.when(F.abs(value) < float("inf"), value)


def number_or_zero(name: str) -> Column:
    """Cast the column to double, replacing null, non-numeric and non-finite values with 0."""
    cast_expr = f"try_cast({quoted(name)} AS DOUBLE)"
    return F.expr(
        f"IF(abs({cast_expr}) < double('inf'), {cast_expr}, 0D) AS {quoted(name)}"
    )


def fill_null(value: ColumnOrName, default: float | str | bool) -> Column:
    return F.coalesce(value, F.lit(default))


def null_to_false(condition: Column) -> Column:
    """Treat a null condition as false."""
    return fill_null(condition, False)


def clip(value: ColumnOrName, low: float, high: float) -> Column:
    """Clip the value to [low, high]. Unlike `least` and `greatest`, this preserves nulls."""
    value = as_column(value)
    return F.when(value <= low, low).when(value >= high, high).otherwise(value)


def round_for_comparison(value: ColumnOrName) -> Column:
    """Round to nine decimal places so that ranks and thresholds ignore floating-point noise."""
    return F.rint(as_column(value) * 1e9) / 1e9
