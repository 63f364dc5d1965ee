"""Located, banded station tables for point maps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climarc.functions import bands
from climarc.functions.stats import tenths
from climarc.operators.series import annualize_precipitation


def join_stations(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Attach name and coordinates by station id; unlisted stations drop out.

    No broadcast hint: the station list grows with the archive, so the
    choice is left to the planner's size estimate and to adaptive execution,
    which broadcasts the side only once its measured size is below the
    broadcast threshold."""
    return df.join(stations.select("station_id", "name", "longitude", "latitude"), "station_id", "inner")


def precipitation_map(station_year: DataFrame, stations: DataFrame, year: int) -> DataFrame:
    rows = station_year.where((F.col("year") == year) & F.col("prcp").isNotNull())
    located = join_stations(rows.select("station_id", "prcp"), stations)
    mm = annualize_precipitation(F.col("prcp"), truncate=True)
    band = bands.band_by_edges(F.col("annual_mm"), bands.PRECIPITATION_EDGES_MM)
    return (
        located.select("station_id", "name", "longitude", "latitude", mm.alias("annual_mm"))
        .withColumn("band", band.cast("int"))
        .withColumn("band_label", bands.band_label(F.col("band"), bands.PRECIPITATION_LABELS))
    )


def temperature_maps(station_year: DataFrame, stations: DataFrame, year: int) -> DataFrame:
    rows = station_year.where(F.col("year") == year).select("station_id", "tavg", "tmax", "tmin")
    located = join_stations(rows, stations)
    long = located.unpivot(["station_id", "name", "longitude", "latitude"], ["tavg", "tmax", "tmin"], "metric", "value")
    long = long.where(F.col("value").isNotNull())
    band = F.lit(None).cast("int")
    for metric, (lo, hi, n) in bands.TEMPERATURE_BANDS.items():
        band = F.when(F.col("metric") == metric, equal_width_band_tenths(F.col("value"), lo, hi, n)).otherwise(band)
    return long.withColumn("band", band)


def equal_width_band_tenths(value, lo: float, hi: float, n: int):
    """Equal-width band on exact tenths: 0 below ``lo``, n + 1 from ``hi``,
    else floor((value - lo) / w) + 1 with w = (hi - lo) / n."""
    t = tenths(value)
    lo10, hi10 = round(lo * 10), round(hi * 10)
    w10 = (hi10 - lo10) / n
    inside = (F.floor((t - lo10) / F.lit(w10)) + 1).cast("int")
    return F.when(t < lo10, F.lit(0)).when(t >= hi10, F.lit(n + 1)).otherwise(inside)


def band_counts(precip_map: DataFrame) -> DataFrame:
    """Stations per precipitation band, all seven bands present."""
    spark = precip_map.sparkSession
    all_bands = spark.createDataFrame(
        [(i + 1, label) for i, label in enumerate(bands.PRECIPITATION_LABELS)], "band int, band_label string"
    )
    counts = precip_map.groupBy("band").agg(F.count("*").alias("n"))
    return all_bands.join(counts, "band", "left").select("band", "band_label", F.coalesce("n", F.lit(0)).cast("long").alias("n_stations"))
