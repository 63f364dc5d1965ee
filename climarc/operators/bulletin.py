"""The monthly climate bulletin of a country."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def national_bulletin(monthly: DataFrame, country: str = "XQ", start: int = 1991, end: int = 2020, bound: float = 600.0) -> DataFrame:
    """Per month: how warm and wet it was against the stations' own normals of
    ``start`` to ``end``, its rank among the same month of all years, and how
    many stations had their highest or lowest value so far.

    ``monthly`` has one value (tenths of a unit) per station, month and element.
    Normals and earlier extremes come from windows over one station's values for
    one calendar month, so one shuffle serves both.  A TMAX value beyond
    ``bound`` sets no record.  The first year of a station sets none either."""
    el, value = F.col("element"), F.col("value")
    rows = monthly.where(F.col("station_id").startswith(country) & el.isin("TMAX", "TMIN", "TAVG", "PRCP"))
    # Highs of TMAX and lows of TMIN are both the greatest ``height`` so far.
    height = F.when((el == "TMAX") & (F.abs(value) <= bound), value).when(el == "TMIN", -value)
    series = Window.partitionBy("station_id", "month", "element")
    earlier = series.orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    judged = rows.withColumn("height", height).select(
        "year",
        "month",
        "element",
        (value / 10).alias("amount"),
        F.avg(F.when(F.col("year").between(start, end), value / 10)).over(series).alias("normal"),
        (F.col("height") > F.max("height").over(earlier)).alias("record"),
    )
    with_normal = F.col("normal").isNotNull()
    warm, wet = (el == "TAVG") & with_normal, (el == "PRCP") & with_normal
    months = judged.groupBy("year", "month").agg(
        F.avg(F.when(warm, F.col("amount") - F.col("normal"))).alias("tavg_anomaly"),
        F.count_if(warm).cast("int").alias("n_stations"),
        F.sum(F.when(wet, F.col("amount"))).alias("fallen"),
        F.sum(F.when(wet, F.col("normal"))).alias("usual"),
        F.count_if((el == "TMAX") & F.col("record")).cast("int").alias("new_highs"),
        F.count_if((el == "TMIN") & F.col("record")).cast("int").alias("new_lows"),
    )
    # Equal anomalies may differ in their last digits, as sums depend on the order of rows.
    order = Window.partitionBy("month").orderBy(F.col("tavg_anomaly").desc_nulls_last(), "year")
    step = F.coalesce(F.lag("tavg_anomaly").over(order) - F.col("tavg_anomaly") >= 1e-9, F.lit(True))
    ranked = months.withColumn("place", F.when(step, F.row_number().over(order))).withColumn("place", F.max("place").over(order))
    return ranked.select(
        "year",
        "month",
        "tavg_anomaly",
        F.when(F.col("tavg_anomaly").isNotNull(), F.col("place")).alias("warm_rank"),
        "n_stations",
        F.when(F.col("usual") != 0, 100 * F.col("fallen") / F.col("usual")).alias("prcp_pct"),
        "new_highs",
        "new_lows",
    )
