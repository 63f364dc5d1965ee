"""Daily observations: one row per station, day and element.

Current records (one per station, month and element) are expanded into
their day slots; a slot gives a row when its reading is present and the
date exists (no 30 February).  The expansion is a ``posexplode``, a narrow
per-row generator with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climarc.functions import records as rec

DAILY_COLUMNS = ["station_id", "obs_date", "element", "value", "mflag", "qflag", "sflag"]
MONTH = ["station_id", "element", "first", "n_days"]


def expand_days(records: DataFrame) -> DataFrame:
    """Daily rows from records carrying ``readings`` and flag arrays."""
    zipped = F.arrays_zip(
        F.col("readings").alias("value"), F.col("mflags").alias("mflag"), F.col("qflags").alias("qflag"), F.col("sflags").alias("sflag")
    )
    months = _with_calendar(records, "readings", "mflags", "qflags", "sflags")
    return _dated(months.select(*MONTH, F.posexplode(zipped).alias("pos", "d")).select(*MONTH, "pos", "d.*"))


def expand_lines(records: DataFrame) -> DataFrame:
    """Daily rows from records that still carry their line as ``body``: a slot
    is decoded once it is a row of its own."""
    slot = F.col("slot")
    flags = [rec.flag(slot, offset).alias(name) for offset, name in ((5, "mflag"), (6, "qflag"), (7, "sflag"))]
    slots = _with_calendar(records, "body").select(*MONTH, F.posexplode(rec.day_slots(F.col("body"))).alias("pos", "slot"))
    return _dated(slots.select(*MONTH, "pos", rec.reading(slot).alias("value"), *flags))


def _with_calendar(records: DataFrame, *days: str) -> DataFrame:
    """Records with the first day of their month and its number of days, which
    is null before the year 1: worked out once a record, not once a day."""
    first = F.make_date(F.col("year"), F.col("month"), F.lit(1))
    n_days = F.when(F.col("year") >= 1, F.day(F.last_day(first)))
    return records.select("station_id", "element", first.alias("first"), n_days.alias("n_days"), *days)


def _dated(days: DataFrame) -> DataFrame:
    """Days that have a reading and exist, with their date."""
    valid = F.col("value").isNotNull() & (F.col("pos") < F.col("n_days"))
    date = F.date_add("first", F.col("pos")).alias("obs_date")
    return days.where(valid).select("station_id", date, "element", "value", "mflag", "qflag", "sflag")


def days_of_months(records: DataFrame) -> DataFrame:
    """The rows of ``expand_lines`` gathered by record, as ``days``: a month's
    observations stay in one row, so nothing needs to be gathered again."""
    key = ["station_id", "year", "month", "element"]
    readings = F.slice(rec.readings_array(F.col("body")), F.lit(1), F.col("n_days"))
    months = _with_calendar(records, "year", "month", "body").select(*key, rec.day_slots(F.col("body")).alias("slots"), readings.alias("readings"))

    def day(value: Column, pos: Column) -> Column:
        flags = [rec.flag(F.col("slots")[pos], offset).alias(name) for offset, name in ((5, "mflag"), (6, "qflag"), (7, "sflag"))]
        return F.when(value.isNotNull(), F.struct((pos + 1).alias("day"), value.alias("value"), *flags))

    days = F.array_compact(F.transform("readings", day))
    return months.where(F.size(F.array_compact("readings")) > 0).select(*key, days.alias("days"))


def export_lines(daily: DataFrame) -> DataFrame:
    """Fixed-width monthly record lines rebuilt from daily observations, one a
    row or gathered by ``days_of_months``.

    Prints the 31 slots of each station, year, month and element: value
    right-aligned in 5 (-9999 when absent), then the measurement, quality and
    source flags (a space for null)."""
    months = daily
    if "days" not in daily.columns:
        day = F.struct(F.dayofmonth("obs_date").alias("day"), "value", "mflag", "qflag", "sflag")
        year, month = F.year("obs_date").alias("year"), F.month("obs_date").alias("month")
        months = daily.groupBy("station_id", year, month, "element").agg(F.collect_list(day).alias("days"))  # 31 at most
    flags = ("mflag", "qflag", "sflag")
    slot = lambda day: F.concat(F.lpad(day["value"].cast("string"), 5, " "), *[F.coalesce(day[name], F.lit(" ")) for name in flags])
    slots = F.map_from_entries(F.transform("days", lambda day: F.struct(day["day"], slot(day))))
    empty = F.lit(f"{rec.MISSING:>5}   ")
    body = F.concat(
        F.rpad(F.col("station_id"), 11, " "),
        F.lpad(F.col("year").cast("string"), 4, "0"),
        F.lpad(F.col("month").cast("string"), 2, "0"),
        F.rpad(F.col("element"), 4, " "),
        *[F.coalesce(F.col("slots")[F.lit(d)], empty) for d in range(1, rec.DAYS + 1)],
    )
    return months.select("station_id", "year", "month", "element", slots.alias("slots")).select("station_id", "year", "month", "element", body.alias("line"))
