"""Climate indices: drought, warm days and cold nights, climate zones.

Each compares a station with its own past.  Current records are unique per
station and month, so what is gathered for a station is bounded by the calendar,
however often its records were delivered."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from climarc.functions.distributions import gamma_tails, normal_quantile
from climarc.functions.stats import tenths


def _standardised(amount: pd.Series, dry: pd.Series, mean: pd.Series, spread: pd.Series) -> pd.Series:
    """Normal quantiles of amounts under a share ``dry`` of zeros and a gamma
    distribution of the others; ``spread`` is ln(mean) less the mean logarithm."""
    out = pd.Series(float("nan"), amount.index)
    known = spread.notna()
    x, q, m, a = (column[known].to_numpy(float) for column in (amount, dry, mean, spread))
    shape = (1 + (1 + 4 * a / 3) ** 0.5) / (4 * a)
    below, above = 0 * x, 1 + 0 * x
    wet = x > 0
    below[wet], above[wet] = gamma_tails(shape[wet], x[wet] / m[wet] * shape[wet])
    out[known] = normal_quantile(q + (1 - q) * below, (1 - q) * above)
    return out


def drought_index(monthly: DataFrame, months: int = 3) -> DataFrame:
    """Standardised precipitation index over ``months`` months, for every month
    whose predecessors are known too.

    The mean daily amount of those months is set against the same months of all
    years at the station: zeros keep their share, the others get a gamma
    distribution.  The index is the standard normal quantile, negative when it
    was dry, and null where fewer than two different positive amounts are known.
    One shuffle by station serves all steps."""
    month = F.col("year") * 12 + F.col("month")
    wet = monthly.where((F.col("element") == "PRCP") & (F.col("value") >= 0))
    rows = wet.select("station_id", "year", "month", month.alias("at"), tenths(F.col("value")).alias("tenths"))
    order = Window.partitionBy("station_id").orderBy("at")
    first = F.lag("at", months - 1).over(order) if months > 1 else F.col("at")
    # Sums of tenths are whole numbers, so equal amounts are equal exactly.
    total = F.sum("tenths").over(order.rowsBetween(1 - months, 0))
    amounts = rows.select("*", first.alias("first"), total.alias("total")).where(F.col("at") - F.col("first") == months - 1)

    years = Window.partitionBy("station_id", "month")
    positive = F.when(F.col("total") > 0, F.col("total"))
    amounts = amounts.withColumn("mean", F.avg(positive).over(years))
    off = positive / F.col("mean") - 1
    spread = F.when(F.min(positive).over(years) < F.max(positive).over(years), F.avg(off - F.log1p(off)).over(years))
    dry = F.avg((F.col("total") == 0).cast("double")).over(years)
    index = F.pandas_udf(_standardised, "double")(F.col("total").cast("double"), "dry", "mean", "spread")
    return amounts.withColumn("spread", spread).withColumn("dry", dry).select(
        "station_id", "year", "month", (F.col("total") / (100 * months)).alias(f"prcp_{months}m"), index.alias("spi")
    )


def _ranked(values: Column, percent: int) -> Column:
    """The value at rank ceil(percent / 100 * n) of a sorted array."""
    return F.element_at(values, F.ceil(percent * F.size(values) / 100).cast("int"))


def warm_day_cold_night_shares(daily: DataFrame, start: int = 1991, end: int = 2020, around: int = 2, warm: int = 90, cold: int = 10) -> DataFrame:
    """Per station and year, the percentage of daily maxima above, and of daily
    minima below, the limits of their calendar days.

    A day's limits are ranks among the readings of the years ``start`` to ``end``
    on it and on ``around`` days on either side, across New Year too.  29 February
    and flagged readings are left out; days without such readings don't count.

    Readings are gathered once by calendar day, at most one a year, and each day
    lends its array to its neighbours, so daily rows never meet in a join."""
    date = F.col("obs_date")
    leap_day = (F.month(date) == 2) & (F.day(date) == 29)
    good = daily.where(F.col("element").isin("TMAX", "TMIN") & F.col("qflag").isNull() & ~leap_day)
    # Days since New Year in a year without 29 February.
    day = F.datediff(F.make_date(F.lit(2001), F.month(date), F.day(date)), F.lit("2001-01-01").cast("date"))
    readings = good.select("station_id", "element", day.alias("day"), F.struct(F.year(date).alias("year"), "value").alias("reading"))
    days = readings.repartition("station_id", "element").groupBy("station_id", "element", "day").agg(F.collect_list("reading").alias("readings"))

    base = F.transform(F.filter("readings", lambda r: r["year"].between(start, end)), lambda r: r["value"])
    lent = days.withColumn("base", base).withColumn("shift", F.explode(F.array(*[F.lit(i) for i in range(-around, around + 1)])))
    calendar = lent.groupBy("station_id", "element", F.pmod(F.col("day") + F.col("shift"), F.lit(365)).alias("day")).agg(
        F.sort_array(F.flatten(F.collect_list("base"))).alias("base"), F.max(F.when(F.col("shift") == 0, F.col("readings"))).alias("readings")
    )
    is_warm = F.col("element") == "TMAX"
    limit = F.when(is_warm, _ranked(F.col("base"), warm)).otherwise(_ranked(F.col("base"), cold))
    judged = calendar.where(F.size("base") > 0).select("station_id", "element", limit.alias("limit"), F.explode("readings").alias("r"))
    beyond = F.when(is_warm, F.col("r.value") > F.col("limit")).otherwise(F.col("r.value") < F.col("limit"))
    share = lambda element: F.avg(F.when(F.col("element") == element, F.when(beyond, 100.0).otherwise(0.0)))
    return judged.groupBy("station_id", F.col("r.year").alias("year")).agg(share("TMAX").alias("warm_days_pct"), share("TMIN").alias("cold_nights_pct"))


def climate_zones(normals: DataFrame, stations: DataFrame) -> DataFrame:
    """The Köppen zone of each listed station that has monthly normals of
    temperature and precipitation for all twelve months.

    BW desert, BS steppe, A tropical, EF ice, ET tundra, C temperate, D cold.
    Dryness comes first; its limit depends on the temperature and on whether the
    rain falls in the warmer half of the year.  Values are compared to nine
    decimals, so the order of sums decides nothing."""
    is_t, is_p = F.col("element") == "TAVG", F.col("element") == "PRCP"
    april = F.col("month").between(4, 9)
    t, mm = F.when(is_t, F.col("normal")), F.when(is_p, F.col("normal") * 365 / 12)
    exactly = lambda column: F.round(column, 9)
    year = normals.where(is_t | is_p).groupBy("station_id").agg(
        F.count(t).alias("n_t"), F.count(mm).alias("n_mm"), F.avg(t).alias("t_mean"), F.sum(mm).alias("annual_mm"),
        exactly(F.min(t)).alias("coldest"), exactly(F.max(t)).alias("warmest"),
        exactly(F.avg(F.when(april, t))).alias("t_april"), exactly(F.avg(F.when(~april, t))).alias("t_october"),
        F.sum(F.when(april, mm)).alias("mm_april"), F.sum(F.when(~april, mm)).alias("mm_october"),
    ).where("n_t = 12 and n_mm = 12")
    northern = F.col("t_april") >= F.col("t_october")
    summer, winter = F.when(northern, F.col("mm_april")).otherwise(F.col("mm_october")), F.when(northern, F.col("mm_october")).otherwise(F.col("mm_april"))
    mostly = lambda part: (F.col("annual_mm") > 0) & (exactly(part - 0.7 * F.col("annual_mm")) >= 0)
    limit = 20 * F.col("t_mean") + F.when(mostly(winter), 0).when(mostly(summer), 280).otherwise(140)
    zone = (
        F.when(exactly(F.col("annual_mm") - limit / 2) < 0, "BW")
        .when(exactly(F.col("annual_mm") - limit) < 0, "BS")
        .when(F.col("coldest") >= 18, "A")
        .when(F.col("warmest") <= 0, "EF")
        .when(F.col("warmest") <= 10, "ET")
        .when(F.col("coldest") > 0, "C")
        .otherwise("D")
    )
    return stations.join(year, "station_id").select("station_id", "name", "latitude", "longitude", "t_mean", "annual_mm", zone.alias("zone"))
