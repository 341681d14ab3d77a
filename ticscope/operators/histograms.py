"""Exact order statistics for integers, computed from frequency counts instead of sorted rows.

Only a group's distinct values are shuffled and sorted, regardless of its row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def histogram(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the ``frequency``, inclusive cumulative count (``up_to``) and group ``size`` per group and value."""
    window = Window.partitionBy(*keys)
    return (
        df.groupBy(*keys, value_col)
        .agg(F.count("*").alias("frequency"))
        .withColumns(
            {
                "up_to": F.sum("frequency").over(window.orderBy(value_col)),
                "size": F.sum("frequency").over(window),
            }
        )
    )


def lower_median(value_col: str) -> Column:
    """Aggregate a ``histogram`` to its median, taking the lower middle value when the count is even."""
    return F.min(F.when(F.col("up_to") * 2 >= F.col("size"), F.col(value_col)))


def upper_median(value_col: str) -> Column:
    """Aggregate a ``histogram`` to its median, taking the upper middle value when the count is even."""
    return F.min(F.when(F.col("up_to") * 2 > F.col("size"), F.col(value_col)))
