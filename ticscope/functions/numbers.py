"""Column expressions for exact arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticscope.functions.geometry import as_column


def wide(column: Column | str) -> Column:
    """Cast an integer column to ``decimal(38,0)`` for sums and products that would overflow 64 bits."""
    return as_column(column).cast("decimal(38,0)")


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, digits: int
) -> Column:
    """Divide two integer columns, rounding half away from zero. Return null if ``denominator`` is 0.

    Floating-point division would round some exact ties in the wrong direction.
    """
    numerator = wide(numerator)
    denominator = F.nullif(wide(denominator), F.lit(0))
    adjusted_numerator = F.abs(numerator) * (2 * 10**digits) + denominator
    scaled_quotient = F.call_function("div", adjusted_numerator, denominator * 2)
    return (
        F.when(numerator < 0, -scaled_quotient).otherwise(scaled_quotient) / 10**digits
    )
