"""Chart-ready tables: national trend series and station maps.

Trends rewrite the stored ``national_year`` table and read it.  Maps read the
stored ``station_year`` and ``stations`` tables, and change neither; where one
isn't stored yet, they compute what they need of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climarc.operators import maps, series
from climarc.plans import archive
from climarc.plans.stations import parsed_stations
from climarc.sources.tables import TableStore


def _store(spark, data_dir, store):
    return store or TableStore.for_inputs(spark, data_dir)


def temperature_trend(
    spark: SparkSession, data_dir: str, start: int = 1951, end: int = 2018, country: str = "XQ", store: TableStore | None = None
) -> DataFrame:
    """National tmax/tmin/tavg per year in [start, end]; tmax outside
    ±60 °C is removed and isolated gaps are interpolated."""
    store = _store(spark, data_dir, store)
    archive.national_year_table(spark, data_dir, country=country, store=store)
    nat = store.read("national_year").where(F.col("year").between(start, end))
    nat = nat.select("year", series.mask_out_of_range(F.col("tmax")).alias("tmax"), "tmin", "tavg")
    return series.interpolate_gaps(nat, "tmax").select("year", "tmax", "tmin", "tavg").orderBy("year")


def precipitation_trend(
    spark: SparkSession, data_dir: str, start: int = 1951, end: int = 2018, country: str = "XQ", store: TableStore | None = None
) -> DataFrame:
    """National mean daily precipitation × 365 per year in [start, end]."""
    store = _store(spark, data_dir, store)
    archive.national_year_table(spark, data_dir, country=country, store=store)
    nat = store.read("national_year").where(F.col("year").between(start, end))
    return nat.select("year", series.annualize_precipitation(F.col("prcp"), truncate=False).alias("prcp_mm")).orderBy("year")


def _map_inputs(spark, data_dir, store, year):
    store = _store(spark, data_dir, store)
    if store.exists("station_year"):
        years = store.read("station_year")
    else:
        lines = archive.inputs.dly_lines(spark, data_dir)
        years = archive.station_year_all_lines(lines.where(F.substring("line", 12, 4) == f"{year:04d}"))
    stations = store.read("stations") if store.exists("stations") else parsed_stations(spark, data_dir)
    return years, stations


def precipitation_map(spark: SparkSession, data_dir: str, year: int = 2018, store: TableStore | None = None) -> DataFrame:
    """Annual precipitation (mm), band and coordinates per listed station."""
    sy, stations = _map_inputs(spark, data_dir, store, year)
    return maps.precipitation_map(sy, stations, year)


def temperature_maps(spark: SparkSession, data_dir: str, year: int = 2018, store: TableStore | None = None) -> DataFrame:
    """tavg, tmax and tmin map series per listed station, banded."""
    sy, stations = _map_inputs(spark, data_dir, store, year)
    return maps.temperature_maps(sy, stations, year)


def precipitation_band_counts(spark: SparkSession, data_dir: str, year: int = 2018, store: TableStore | None = None) -> DataFrame:
    """Stations per band of the precipitation map (always seven rows)."""
    return maps.band_counts(precipitation_map(spark, data_dir, year, store))


def national_moving_average(spark: SparkSession, data_dir: str, country: str = "XQ", years: int = 5) -> DataFrame:
    """Trailing five-year mean of the national mean temperature."""
    nat = archive.national_year_table(spark, data_dir, country=country)
    out = series.trailing_mean(nat.select("year", "tavg"), "tavg", years)
    return out.select("year", "tavg", F.col(f"tavg_{years}y").alias("tavg_5y"), "n_years")


def station_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-station tmax series with implausible values removed and isolated
    gaps filled, as the national repair but within each station."""
    sy = archive.station_year_all_lines(archive.inputs.dly_lines(spark, data_dir))
    masked = sy.select("station_id", "year", series.mask_out_of_range(F.col("tmax")).alias("tmax"))
    return series.interpolate_gaps(masked, "tmax", partition=["station_id"]).select("station_id", "year", "tmax", "filled")
