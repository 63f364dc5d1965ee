"""Exact statistics on scaled integers.

Readings are integers (tenths of a unit).  Means are rounded half-even at each
level, so values are carried as integers scaled by a power of ten and rounded
with ``rint`` (IEEE round-half-even) only where a level ends.  Integer sums do
not depend on partitioning or arrival order, so results are reproducible.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` rounded half-even to a whole number, as a
    bigint; null when the denominator is 0 or null.

    Both operands are integers well below 2**53, so the double quotient is
    correctly rounded and an exact tie k + 0.5 is represented exactly."""
    return F.rint(numerator / F.nullif(denominator, F.lit(0))).cast("long")


def tenths(value: Column) -> Column:
    """A one-decimal double as an exact integer count of tenths."""
    return F.rint(value * 10).cast("long")


def by_kind(element: Column, largest: Column, smallest: Column, mean: Column) -> Column:
    return F.when(element.endswith("X"), largest).when(element.endswith("N"), smallest).otherwise(mean)
