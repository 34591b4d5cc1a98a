"""Numeric rules of the JVM: truncating, saturating conversion to INT."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MAX = 2147483647
INT_MIN = -2147483648


def saturating_int(x: Column) -> Column:
    """Truncate a double toward zero and clamp to the INT range; NaN gives 0."""
    return (F.when(x.isNull(), F.lit(None).cast("int"))
            .when(F.isnan(x), F.lit(0))
            .when(x >= INT_MAX, F.lit(INT_MAX))
            .when(x <= INT_MIN, F.lit(INT_MIN))
            .otherwise(x.cast("int")))


def exact(text_or_double: Column, scale: int = 10) -> Column:
    """A money amount as an exact decimal, for order-independent sums."""
    return text_or_double.cast("string").try_cast(f"decimal(38,{scale})")
