"""Yearly series repairs and smoothing.

Windows here run over one series ordered by year: the national series (one
row per year, so a single small partition) or one station's series
(partitioned by station, at most one row per year).  Their size is bounded
by the year span, not by the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from climarc.functions.stats import tenths


def mask_out_of_range(value: Column, lo: float = -60.0, hi: float = 60.0) -> Column:
    """Null outside [lo, hi]; the bounds themselves are kept."""
    return F.when(value.between(lo, hi), value)


def interpolate_gaps(df: DataFrame, col: str, order: str = "year", partition: Sequence[str] = ()) -> DataFrame:
    """Fill a null whose previous and next rows both have a value with their
    unrounded mean; adds ``filled``.  Neighbours are adjacent rows, not
    calendar years; other nulls stay null."""
    w = Window.partitionBy(*partition).orderBy(order) if partition else Window.orderBy(order)
    prev, nxt = F.lag(col).over(w), F.lead(col).over(w)
    fill = F.col(col).isNull() & prev.isNotNull() & nxt.isNotNull()
    return df.withColumn("filled", fill).withColumn(col, F.when(F.col("filled"), (prev + nxt) / 2).otherwise(F.col(col)))


def annualize_precipitation(prcp: Column, truncate: bool) -> Column:
    """Mean daily precipitation (one decimal, mm) times 365, computed on
    exact tenths; ``truncate`` floors to whole millimetres."""
    t365 = tenths(prcp) * 365
    return F.floor(t365 / 10).cast("int") if truncate else t365 / 10


def trailing_mean(df: DataFrame, col: str, years: int, order: str = "year") -> DataFrame:
    """Mean and count of non-null ``col`` over the calendar years
    [y - years + 1, y]; absent years are simply absent."""
    w = Window.orderBy(order).rangeBetween(-(years - 1), 0)
    return df.select("*", F.avg(col).over(w).alias(f"{col}_{years}y"), F.count(col).over(w).cast("int").alias("n_years"))
