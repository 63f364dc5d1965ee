"""Versions of the yearly figures: what each station-year said, and when.

Deliveries repeat and revise monthly records, so a station-year changes over
time.  Its history is computed from all lines at once, whatever the order in
which they were processed: every delivery time of a station-year carries on the
months that it didn't bring."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from climarc import ELEMENTS
from climarc.functions.stats import by_kind, rounded_ratio
from climarc.operators import decode
from climarc.operators.aggregate import WIDE

YEAR = ["station_id", "year"]


def _carried_on(column: str, *key: str) -> Column:
    """The newest value of a struct column up to a row's delivery time."""
    return F.last(column, ignorenulls=True).over(Window.partitionBy(*key).orderBy("modified_at").rowsBetween(Window.unboundedPreceding, 0))


def station_year_versions(lines: DataFrame) -> DataFrame:
    """One row per station-year and stretch of time in which its five values
    stayed the same; ``valid_to`` is null for the current one.

    Lines with one ``modified_at`` arrive together.  Groups are combined before
    the shuffle, and a window holds the delivery times of one station-year."""
    values = decode.record_values(decode.record_headers(lines))
    months = [f"month_{m}" for m in range(1, 13)]
    newest = [F.max(F.when(F.col("month") == m + 1, F.struct("batch_id", "line_no", "file", "m10"))).alias(name) for m, name in enumerate(months)]
    brought = values.where(F.col("element").isin(*ELEMENTS)).groupBy(*YEAR, "element", "modified_at").agg(*newest)

    known = brought.select(*YEAR, "element", "modified_at", F.array_compact(F.array(*[_carried_on(name, *YEAR, "element")["m10"] for name in months])).alias("m10"))
    n = F.size("m10")
    total = F.aggregate("m10", F.lit(0).cast("bigint"), lambda a, b: a + b)
    mean = rounded_ratio(total, F.when(n > 0, 10 * n)) / 10
    value = by_kind(F.col("element"), F.array_max("m10") / 100, F.array_min("m10") / 100, mean)
    figures = known.select(*YEAR, "element", "modified_at", F.struct(value.alias("value")).alias("figure"))

    wide = figures.groupBy(*YEAR, "modified_at").agg(*[F.max(F.when(F.col("element") == e, F.col("figure"))).alias(c) for e, c in zip(ELEMENTS, WIDE)])
    states = wide.select(*YEAR, "modified_at", F.struct(*[_carried_on(c, *YEAR)["value"].alias(c) for c in WIDE]).alias("state"))
    times = Window.partitionBy(*YEAR).orderBy("modified_at")
    changed = states.withColumn("before", F.lag("state").over(times)).where(~F.col("state").eqNullSafe(F.col("before")))
    return changed.select(*YEAR, F.col("modified_at").alias("valid_from"), F.lead("modified_at").over(times).alias("valid_to"), "state.*")


def as_of(versions: DataFrame, moment: datetime) -> DataFrame:
    """The yearly figures as they were at ``moment``."""
    time = F.lit(moment)
    current = (F.col("valid_from") <= time) & (F.col("valid_to").isNull() | (F.col("valid_to") > time))
    return versions.where(current).select(*YEAR, *WIDE)
