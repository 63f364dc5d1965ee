"""Monthly, station-year and national statistics.

The statistic follows the element's last letter at every level: X (TMAX)
takes the largest value, N (TMIN) the smallest, anything else the mean,
rounded half-even to one decimal where a level ends.  Averages are
unweighted means of rounded means (record → station-year → nation), never a
flat mean of readings.

Internally values travel as exact integers:

* ``m10`` -- a monthly value in tenths of the raw unit (hundredths of °C),
* ``t``   -- a station or national value in tenths of the final unit.

Every aggregation here is a ``groupBy`` with fixed-size buffers (max, min,
sum, count), so Spark combines map-side before the shuffle and a hot key
(one station delivered many times) shrinks to one buffer per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climarc import ELEMENTS
from climarc.functions.stats import by_kind, rounded_ratio, tenths

WIDE = [e.lower() for e in ELEMENTS]


def _wide_from_m10(element: Column, m10: Column) -> list[Column]:
    """Conditional aggregates turning per-record ``m10`` values into the
    five station-year columns (°C, °C, °C, mm/day, cm)."""
    out = []
    for el in ELEMENTS:
        v = F.when(element == el, m10)
        if el.endswith("X"):
            col = F.max(v) / 100
        elif el.endswith("N"):
            col = F.min(v) / 100
        else:
            col = rounded_ratio(F.sum(v), 10 * F.count(v)) / 10
        out.append(col.alias(el.lower()))
    return out


def station_year_wide(values: DataFrame) -> DataFrame:
    """Station-year table from per-record values (``record_values`` rows):
    one row per station and year having a record of one of the five
    elements, even one without readings; a column is null when its element
    has no reading that year.  One shuffle, keyed by (station_id, year)."""
    five = values.where(F.col("element").isin(*ELEMENTS))
    return five.groupBy("station_id", "year").agg(*_wide_from_m10(F.col("element"), F.col("m10")))


def latest_record_lines(records: DataFrame, payload: Sequence[str] = ("body",)) -> DataFrame:
    """The current record per (station_id, year, month, element): greatest
    modified_at, then batch_id, then line_no (file breaks the last tie).

    ``max`` over a struct is a bounded partial aggregate, so a record
    delivered hundreds of times is reduced map-side instead of gathering all
    its versions in one task (as a ``row_number`` window would).  Only the
    ``payload`` columns travel through the shuffle."""
    key = ["station_id", "year", "month", "element"]
    latest = F.max(F.struct("modified_at", "batch_id", "line_no", "file", *payload)).alias("w")
    return records.groupBy(*key).agg(latest).select(
        *key, "w.file", "w.batch_id", "w.line_no", "w.modified_at", *[f"w.{c}" for c in payload]
    )


def monthly_from_values(values: DataFrame) -> DataFrame:
    """monthly_stats rows from per-record values: records with readings only."""
    return values.where(F.col("n") > 0).select(
        "station_id",
        "year",
        "month",
        "element",
        (F.col("m10") / 10).alias("value"),
        F.col("n").cast("int").alias("n_days"),
    )


def station_year_long(monthly: DataFrame) -> DataFrame:
    """Per station, year and element: largest / smallest / mean of monthly
    values, divided by 10 and rounded half-even to one decimal."""
    m10 = tenths(F.col("value"))
    el = F.col("element")
    agg = monthly.groupBy("station_id", "year", "element").agg(
        F.max(m10).alias("mx"), F.min(m10).alias("mn"), F.sum(m10).alias("s"), F.count(m10).alias("c")
    )
    value = by_kind(el, F.col("mx") / 100, F.col("mn") / 100, rounded_ratio(F.col("s"), 10 * F.col("c")) / 10)
    return agg.select("station_id", "year", "element", value.alias("value"), F.col("c").cast("int").alias("n_months"))


def national_year_long(station_long: DataFrame, country: str = "XQ") -> DataFrame:
    """Per year and element over the country's stations: largest, smallest
    or rounded mean of station values, each station weighing the same."""
    t = tenths(F.col("value"))
    el = F.col("element")
    agg = (
        station_long.where(F.col("station_id").startswith(country))
        .groupBy("year", "element")
        .agg(F.max(t).alias("mx"), F.min(t).alias("mn"), F.sum(t).alias("s"), F.count(t).alias("c"))
    )
    value = by_kind(el, F.col("mx") / 10, F.col("mn") / 10, rounded_ratio(F.col("s"), F.col("c")) / 10)
    return agg.select("year", "element", value.alias("value"), F.col("c").cast("int").alias("n_stations"))


def national_from_station_year(station_year: DataFrame, group: Sequence[str] = ("year",)) -> DataFrame:
    """National (or any group's) yearly row from station-year rows: largest
    tmax, smallest tmin, rounded mean of the non-null station values of the
    other columns.  Each station-year counts once."""
    cols = []
    for name in WIDE:
        c = F.col(name)
        if name.endswith("x"):
            cols.append(F.max(c).alias(name))
        elif name.endswith("n"):
            cols.append(F.min(c).alias(name))
        else:
            t = tenths(c)
            cols.append((rounded_ratio(F.sum(t), F.count(t)) / 10).alias(name))
    return station_year.groupBy(*group).agg(*cols)
