"""Climate statistics over daily observations, monthly statistics and
station-year tables.

Daily observations are unique per (station_id, obs_date, element), so any
window over one station and element holds at most one row per calendar day
of the archive: run detection (dry spells, heat waves) is bounded by the
date span whatever the data volume.  All other statistics are plain
``groupBy`` aggregations with map-side combining.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from climarc import ELEMENTS


def _year(df: DataFrame) -> DataFrame:
    return df.withColumn("year", F.year("obs_date"))


def station_inventory(daily: DataFrame) -> DataFrame:
    ym = F.year("obs_date") * 100 + F.month("obs_date")
    return daily.groupBy("station_id", "element").agg(
        F.min(F.year("obs_date")).alias("first_year"),
        F.max(F.year("obs_date")).alias("last_year"),
        F.count("*").alias("n_days"),
        F.count_distinct(ym).cast("int").alias("n_months"),
    )


def station_coverage(daily: DataFrame) -> DataFrame:
    y = F.col("year")
    leap = ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)
    days_in_year = F.when(leap, F.lit(366)).otherwise(F.lit(365))
    agg = _year(daily).groupBy("station_id", "year", "element").agg(F.count("*").cast("int").alias("n_days"))
    return agg.select("station_id", "year", "element", "n_days", days_in_year.alias("days_in_year")).withColumn(
        "coverage", F.col("n_days") / F.col("days_in_year")
    )


def approx_reporting_stations(daily: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct stations per year: fixed-size sketches merged
    map-side, so no station list per year is ever gathered."""
    return _year(daily).groupBy("year").agg(F.approx_count_distinct("station_id", rsd).alias("n_stations_est"))


def approx_daily_quantiles(daily: DataFrame, accuracy: int = 10000) -> DataFrame:
    tmax = _year(daily.where(F.col("element") == "TMAX"))
    q = F.percentile_approx("value", [0.5, 0.95], accuracy)
    agg = tmax.groupBy("station_id", "year").agg(F.count("*").cast("int").alias("n_days"), q.alias("q"))
    return agg.select("station_id", "year", "n_days", (F.col("q")[0] / 10).alias("p50"), (F.col("q")[1] / 10).alias("p95"))


def approx_national_daily_quantiles(daily: DataFrame, country: str = "XQ", accuracy: int = 10000) -> DataFrame:
    """Pooled quantiles per year and element.  ``percentile_approx`` keeps a
    bounded summary per group and merges partial summaries, so a year with
    billions of readings is still combined map-side."""
    rows = _year(daily.where(F.col("station_id").startswith(country) & F.col("element").isin("TMAX", "TMIN", "PRCP")))
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    agg = rows.groupBy("year", "element").agg(F.count("*").alias("n_readings"), q.alias("q"))
    return agg.select(
        "year", "element", "n_readings", *[(F.col("q")[i] / 10).alias(n) for i, n in enumerate(["p50", "p90", "p99"])]
    )


def annual_precipitation_totals(daily: DataFrame) -> DataFrame:
    prcp = _year(daily.where(F.col("element") == "PRCP"))
    return prcp.groupBy("station_id", "year").agg(
        (F.sum("value") / 10).alias("total_mm"),
        F.count("*").cast("int").alias("n_days"),
        F.count(F.when(F.col("value") >= 10, 1)).cast("int").alias("wet_days"),
    )


def record_extremes(daily: DataFrame) -> DataFrame:
    ok = daily.where(F.col("qflag").isNull() & F.col("element").isin("TMAX", "TMIN"))
    el = F.col("element")
    hi = F.min(F.when(el == "TMAX", F.struct((-F.col("value")).alias("v"), F.col("obs_date").alias("d")))).alias("hi")
    lo = F.min(F.when(el == "TMIN", F.struct(F.col("value").alias("v"), F.col("obs_date").alias("d")))).alias("lo")
    agg = ok.groupBy("station_id").agg(hi, lo)
    return agg.select(
        "station_id",
        (-F.col("hi.v") / 10).alias("max_tmax"),
        F.col("hi.d").alias("max_tmax_date"),
        (F.col("lo.v") / 10).alias("min_tmin"),
        F.col("lo.d").alias("min_tmin_date"),
    )


def hottest_days(daily: DataFrame, k: int = 10) -> DataFrame:
    """Top k unflagged TMAX readings.  ``orderBy().limit(k)`` plans as a
    per-partition top-k merged on one task: only k rows per partition move."""
    top = (
        daily.where((F.col("element") == "TMAX") & F.col("qflag").isNull())
        .orderBy(F.col("value").desc(), F.col("station_id").asc(), F.col("obs_date").asc())
        .limit(k)
        .select("station_id", "obs_date", "value")
    )
    w = Window.orderBy(F.col("value").desc(), F.col("station_id").asc(), F.col("obs_date").asc())
    return top.select(F.row_number().over(w).alias("hot_rank"), "station_id", "obs_date", (F.col("value") / 10).alias("tmax"))


def climate_day_counts(daily: DataFrame) -> DataFrame:
    rows = _year(daily.where(F.col("element").isin("TMAX", "TMIN", "PRCP")))
    el, v = F.col("element"), F.col("value")

    def count_if(element: str, cond) -> F.Column:
        has = F.count(F.when(el == element, 1))
        return F.when(has > 0, F.count(F.when((el == element) & cond, 1))).cast("int")

    return rows.groupBy("station_id", "year").agg(
        count_if("TMAX", v >= 350).alias("hot_days"),
        count_if("TMIN", v < 0).alias("frost_days"),
        count_if("PRCP", v >= 10).alias("wet_days"),
    )


def _runs(days: DataFrame, partition: list[str]) -> DataFrame:
    """Group consecutive calendar days of ``days`` into runs: within a
    partition, consecutive dates minus their row number give one constant
    (the classic gaps-and-islands key)."""
    w = Window.partitionBy(*partition).orderBy("obs_date")
    return days.withColumn("run", F.date_sub(F.col("obs_date"), F.row_number().over(w).cast("int")))


def longest_dry_spell(daily: DataFrame, dry_below: int = 10) -> DataFrame:
    prcp = _year(daily.where(F.col("element") == "PRCP"))
    dry = _runs(prcp.where(F.col("value") < dry_below), ["station_id", "year"])
    runs = dry.groupBy("station_id", "year", "run").agg(F.count("*").alias("n"), F.min("obs_date").alias("start"))
    best = runs.groupBy("station_id", "year").agg(F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("start"))).alias("b"))
    years = prcp.select("station_id", "year").distinct()
    return years.join(best, ["station_id", "year"], "left").select(
        "station_id",
        "year",
        F.coalesce(-F.col("b.neg_n"), F.lit(0)).cast("int").alias("max_dry_days"),
        F.col("b.start").alias("run_start"),
    )


def heat_wave_events(daily: DataFrame, hot_from: int = 350, min_days: int = 3) -> DataFrame:
    """Runs of at least ``min_days`` consecutive hot days (unflagged TMAX
    ≥ 35.0 °C); runs cross year ends."""
    hot = daily.where((F.col("element") == "TMAX") & F.col("qflag").isNull() & (F.col("value") >= hot_from))
    runs = _runs(hot, ["station_id"])
    waves = runs.groupBy("station_id", "run").agg(
        F.min("obs_date").alias("start_date"),
        F.max("obs_date").alias("end_date"),
        F.count("*").cast("int").alias("n_days"),
        (F.max("value") / 10).alias("peak_tmax"),
    )
    return waves.where(F.col("n_days") >= min_days).drop("run")


def snow_season(daily: DataFrame) -> DataFrame:
    snow = daily.where((F.col("element") == "SNWD") & (F.col("value") > 0))
    season = F.when(F.month("obs_date") >= 7, F.year("obs_date")).otherwise(F.year("obs_date") - 1)
    return snow.groupBy("station_id", season.alias("season_year")).agg(
        F.min("obs_date").alias("first_snow_date"),
        F.max("obs_date").alias("last_snow_date"),
        F.count("*").cast("int").alias("snow_days"),
    )


def snow_cover_trend(daily: DataFrame, min_years: int = 10) -> DataFrame:
    """Days with snow on the ground per station and year with readings, beside
    the station's change per decade (null with fewer than ``min_years`` years).
    The window holds one row per year of a station."""
    years = _year(daily.where(F.col("element") == "SNWD")).groupBy("station_id", "year").agg(
        F.count_if(F.col("value") > 0).cast("int").alias("snow_days"), F.count("*").cast("int").alias("n_days")
    )
    station = Window.partitionBy("station_id")
    slope = F.regr_slope(F.col("snow_days").cast("double"), F.col("year").cast("double")).over(station)
    return years.withColumn("change_per_decade", F.when(F.count("*").over(station) >= min_years, 10 * slope))


def implausible_readings(daily: DataFrame, bound: int = 600) -> DataFrame:
    el, v = F.col("element"), F.col("value")
    temp = el.isin("TMAX", "TMIN", "TAVG") & ((v < -bound) | (v > bound))
    negative = el.isin("PRCP", "SNOW", "SNWD") & (v < 0)
    return daily.where(temp | negative).select("station_id", "obs_date", "element", "value", "qflag")


def quality_flag_summary(daily: DataFrame) -> DataFrame:
    return (
        _year(daily.where(F.col("qflag").isNotNull()))
        .groupBy("station_id", "year", "element", "qflag")
        .agg(F.count("*").cast("int").alias("n_readings"))
    )


def climate_normals(monthly: DataFrame, start: int = 1991, end: int = 2020) -> DataFrame:
    rows = monthly.where(F.col("element").isin(*ELEMENTS) & F.col("year").between(start, end))
    return rows.groupBy("station_id", "month", "element").agg(
        F.avg(F.col("value") / 10).alias("normal"), F.count_distinct("year").cast("int").alias("n_years")
    )


def seasonal_means(monthly: DataFrame) -> DataFrame:
    m = F.col("month")
    season = (
        F.when(m.isin(12, 1, 2), F.lit("DJF")).when(m.isin(3, 4, 5), F.lit("MAM")).when(m.isin(6, 7, 8), F.lit("JJA")).otherwise(F.lit("SON"))
    )
    season_year = F.when(m == 12, F.col("year") + 1).otherwise(F.col("year"))
    tavg = monthly.where(F.col("element") == "TAVG")
    return tavg.groupBy("station_id", season_year.alias("season_year"), season.alias("season")).agg(
        F.avg(F.col("value") / 10).alias("tavg"), F.count("*").cast("int").alias("n_months")
    )


def monthly_national_series(monthly: DataFrame, country: str = "XQ") -> DataFrame:
    tavg = monthly.where((F.col("element") == "TAVG") & F.col("station_id").startswith(country))
    return tavg.groupBy("year", "month").agg(
        F.avg(F.col("value") / 10).alias("tavg"), F.count_distinct("station_id").cast("int").alias("n_stations")
    )


def station_anomalies(station_year: DataFrame, start: int = 1991, end: int = 2020) -> DataFrame:
    rows = station_year.where(F.col("tavg").isNotNull()).select("station_id", "year", "tavg")
    base = rows.where(F.col("year").between(start, end)).groupBy("station_id").agg(F.avg("tavg").alias("baseline"))
    return rows.join(base, "station_id").withColumn("anomaly", F.col("tavg") - F.col("baseline"))


def station_trend_slopes(station_year: DataFrame, min_years: int = 10) -> DataFrame:
    rows = station_year.where(F.col("tavg").isNotNull())
    agg = rows.groupBy("station_id").agg(
        (F.regr_slope(F.col("tavg"), F.col("year").cast("double")) * 10).alias("slope_per_decade"),
        F.count("*").cast("int").alias("n_years"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
    return agg.where(F.col("n_years") >= min_years)


def station_precip_rank(station_year: DataFrame) -> DataFrame:
    """Competition rank of stations by prcp within each year: one more than the
    stations with a larger amount.  The window runs over a year's distinct
    amounts, which are few as they have one decimal."""
    rows = station_year.where(F.col("prcp").isNotNull()).select("year", "station_id", "prcp")
    amounts = rows.groupBy("year", "prcp").count()
    larger = Window.partitionBy("year").orderBy(F.col("prcp").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = amounts.select("year", "prcp", (F.coalesce(F.sum("count").over(larger), F.lit(0)) + 1).cast("int").alias("prcp_rank"))
    return rows.join(ranks, ["year", "prcp"]).select("year", "station_id", "prcp", "prcp_rank")


def snow_depth_normals(monthly: DataFrame, daily: DataFrame, start: int = 1991, end: int = 2020) -> DataFrame:
    """Per station and month, the mean snow depth (cm) and the mean number of
    days with snow, over the years with a monthly value."""
    depth = monthly.where((F.col("element") == "SNWD") & F.col("year").between(start, end)).select("station_id", "year", "month", "value")
    snowy = daily.where((F.col("element") == "SNWD") & (F.col("value") > 0))
    days = snowy.groupBy("station_id", F.year("obs_date").alias("year"), F.month("obs_date").alias("month")).agg(F.count("*").alias("days"))
    joined = depth.join(days, ["station_id", "year", "month"], "left")
    return joined.groupBy("station_id", "month").agg(
        F.avg(F.col("value") / 10).alias("snow_depth"), F.avg(F.coalesce("days", F.lit(0))).alias("snow_days"), F.count("*").cast("int").alias("n_years")
    )


def station_extreme_return_levels(daily: DataFrame, years: int = 20) -> DataFrame:
    """Per station, a Gumbel distribution fitted by moments to the yearly maxima
    of unflagged TMAX (°C), and the level exceeded once in ``years`` years."""
    good = daily.where((F.col("element") == "TMAX") & F.col("qflag").isNull())
    maxima = good.groupBy("station_id", F.year("obs_date").alias("year")).agg((F.max("value") / 10).alias("top"))
    fitted = maxima.groupBy("station_id").agg(
        F.count("*").cast("int").alias("n_years"), F.avg("top").alias("mean"), (F.stddev_samp("top") * (math.sqrt(6) / math.pi)).alias("scale")
    )
    location = F.col("mean") - 0.5772156649 * F.col("scale")
    level = location - F.col("scale") * math.log(-math.log(1 - 1 / years))
    return fitted.select("station_id", "n_years", location.alias("location"), "scale", level.alias(f"return_level_{years}"))
