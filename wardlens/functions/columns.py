"""General-purpose column helpers."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def null_as_false(condition: ColumnOrName) -> Column:
    """Coalesce a null condition to false."""
    return F.coalesce(condition, F.lit(False))


def is_finite(value: ColumnOrName) -> Column:
    """Return false for NaN and infinities, and null for null. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: ColumnOrName) -> Column:
    return F.when(is_finite(value), as_column(value))


def clip(value: ColumnOrName, low: float, high: float) -> Column:
    """Clip a value to a range. Unlike ``least`` and ``greatest``, this preserves nulls."""
    value = as_column(value)
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Divide integers or intervals using exact arithmetic, truncating toward zero."""
    return F.call_function("div", dividend, divisor)
