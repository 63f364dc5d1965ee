"""Jobs over the current archive: daily observations and the climate
statistics derived from them, from monthly statistics and from the
station-year tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climarc.operators import aggregate as agg
from climarc.operators import climate as cl
from climarc.operators import daily as dl
from climarc.operators import bulletin, decode, indices, quality
from climarc.plans import archive
from climarc.sources import inputs
from climarc.sources.tables import TableStore


def current_daily(lines: DataFrame, by_month: bool = False) -> DataFrame:
    """Daily observations of the current records of ``lines`` (not stored), one a
    row or those of a record together."""
    latest = agg.latest_record_lines(decode.record_headers(lines), payload=["body"])
    return dl.days_of_months(latest) if by_month else dl.expand_lines(latest)


def _daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_daily(inputs.dly_lines(spark, data_dir))


def _monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.monthly_from_values(archive.latest_values(inputs.dly_lines(spark, data_dir)))


def daily_observations(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """One row per station, day and element with a reading and its flags,
    stored as a table divided by year, beside where each reading came from."""
    store = store or TableStore.for_inputs(spark, data_dir)
    daily = _daily(spark, data_dir).withColumn("origin", F.lit("archive"))
    return store.write("daily_observations", daily, layout="year:obs_date").select(*dl.DAILY_COLUMNS)


def station_inventory(spark, data_dir):
    """First/last year, days and months with data per station and element."""
    return cl.station_inventory(_daily(spark, data_dir))


def station_coverage(spark, data_dir):
    """Days with a reading against days in the year, per station-year-element."""
    return cl.station_coverage(_daily(spark, data_dir))


def approx_reporting_stations(spark, data_dir):
    """Approximate distinct reporting stations per year."""
    return cl.approx_reporting_stations(_daily(spark, data_dir))


def approx_daily_quantiles(spark, data_dir):
    """Approximate median and 95th percentile of daily TMAX per station-year."""
    return cl.approx_daily_quantiles(_daily(spark, data_dir))


def approx_national_daily_quantiles(spark, data_dir, country: str = "XQ"):
    """Approximate pooled quantiles of the country's daily readings."""
    lines = inputs.dly_lines(spark, data_dir).where(F.col("line").startswith(country))
    return cl.approx_national_daily_quantiles(current_daily(lines), country)


def annual_precipitation_totals(spark, data_dir):
    """Yearly precipitation sums over reported days, per station."""
    return cl.annual_precipitation_totals(_daily(spark, data_dir))


def record_extremes(spark, data_dir):
    """All-time highest TMAX and lowest TMIN per station, with first dates."""
    return cl.record_extremes(_daily(spark, data_dir))


def hottest_days_top10(spark, data_dir, k: int = 10):
    """The k hottest unflagged daily maxima of the archive."""
    return cl.hottest_days(_daily(spark, data_dir), k)


def climate_day_counts(spark, data_dir):
    """Hot, frost and wet days per station-year."""
    return cl.climate_day_counts(_daily(spark, data_dir))


def longest_dry_spell(spark, data_dir):
    """Longest run of dry days per station-year and its first day."""
    return cl.longest_dry_spell(_daily(spark, data_dir))


def heat_wave_events(spark, data_dir):
    """Runs of three or more days at or above 35 °C, per station."""
    return cl.heat_wave_events(_daily(spark, data_dir))


def snow_season(spark, data_dir):
    """First and last snow-covered day per station and winter."""
    return cl.snow_season(_daily(spark, data_dir))


def implausible_readings(spark, data_dir):
    """Daily readings outside physical bounds."""
    return cl.implausible_readings(_daily(spark, data_dir))


def quality_flag_summary(spark, data_dir):
    """Readings per quality flag, station, year and element."""
    return cl.quality_flag_summary(_daily(spark, data_dir))


def climate_normals(spark, data_dir, start: int = 1991, end: int = 2020):
    """Monthly normals per station and element over a reference period."""
    return cl.climate_normals(_monthly(spark, data_dir), start, end)


def seasonal_means(spark, data_dir):
    """Seasonal (DJF, MAM, JJA, SON) mean temperature per station."""
    return cl.seasonal_means(_monthly(spark, data_dir))


def monthly_national_series(spark, data_dir, country: str = "XQ"):
    """National monthly mean temperature: mean of station monthly means."""
    lines = inputs.dly_lines(spark, data_dir).where(F.col("line").startswith(country))
    return cl.monthly_national_series(agg.monthly_from_values(archive.latest_values(lines)), country)


def station_anomalies(spark, data_dir, start: int = 1991, end: int = 2020):
    """Station-year tavg as a departure from the station's own baseline."""
    return cl.station_anomalies(archive.station_year_latest(inputs.dly_lines(spark, data_dir)), start, end)


def station_trend_slopes(spark, data_dir, min_years: int = 10):
    """Least-squares warming rate per station, °C per decade."""
    return cl.station_trend_slopes(archive.station_year_latest(inputs.dly_lines(spark, data_dir)), min_years)


def station_precip_rank(spark, data_dir):
    """Stations ranked by mean daily precipitation within each year."""
    return cl.station_precip_rank(archive.station_year_all_lines(inputs.dly_lines(spark, data_dir)))


def country_year_table(spark, data_dir):
    """National yearly statistics of every country at once."""
    sy = archive.station_year_all_lines(inputs.dly_lines(spark, data_dir))
    by_country = agg.national_from_station_year(sy.withColumn("country", F.substring("station_id", 1, 2)), ["country", "year"])
    # Two-letter codes: at most 26 * 26 rows, a proven bound for a broadcast.
    names = F.broadcast(inputs.countries(spark, data_dir).select(F.col("code").alias("country"), F.col("name").alias("country_name")))
    return by_country.join(names, "country", "left").select(
        "country", "country_name", "year", "tmax", "tmin", "tavg", "prcp", "snwd"
    )


def snow_depth_normals(spark, data_dir):
    """Monthly snow depth and days with snow per station, 1991-2020."""
    return cl.snow_depth_normals(_monthly(spark, data_dir), _daily(spark, data_dir))


def station_extreme_return_levels(spark, data_dir):
    """20-year return level of the yearly maximum temperature per station."""
    return cl.station_extreme_return_levels(_daily(spark, data_dir))


def drought_index(spark, data_dir, months: int = 3):
    """Standardised precipitation index of every station and month."""
    return indices.drought_index(_monthly(spark, data_dir), months)


def warm_day_cold_night_shares(spark, data_dir):
    """Yearly shares of unusually warm days and cold nights per station."""
    return indices.warm_day_cold_night_shares(_daily(spark, data_dir))


def daily_quality_checks(spark, data_dir):
    """Temperature readings that contradict others of their station."""
    return quality.failed_checks(_daily(spark, data_dir))


def snow_cover_trend(spark, data_dir, min_years: int = 10):
    """Yearly days with snow on the ground per station, and their change."""
    return cl.snow_cover_trend(_daily(spark, data_dir), min_years)


def national_monthly_bulletin(spark, data_dir, country: str = "XQ"):
    """How warm, wet and record-breaking each month was in one country."""
    lines = inputs.dly_lines(spark, data_dir).where(F.col("line").startswith(country))
    return bulletin.national_bulletin(agg.monthly_from_values(archive.latest_values(lines)), country)
