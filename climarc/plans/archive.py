"""Archive jobs: from delivered station-file lines to station-year and
national-year tables.

* ``station_year_table`` (flagship) counts every delivered record line,
  repeats and re-deliveries included.
* ``*_from_latest`` count each month once, from its latest delivery.

All of them read ``dly_lines`` with column pruning; the national jobs push
``line LIKE '<country>%'`` into the Parquet scan, because the station id is
the first 11 characters of a record line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climarc.operators import aggregate as agg
from climarc.operators import decode, deliveries
from climarc.sources import inputs
from climarc.sources.tables import TableStore

STATION_YEAR_COLUMNS = ["station_id", "year", "tmax", "tmin", "tavg", "prcp", "snwd"]
NATIONAL_COLUMNS = ["year", "tmax", "tmin", "tavg", "prcp", "snwd"]


def _store(spark: SparkSession, data_dir: str, store: TableStore | None) -> TableStore:
    return store or TableStore.for_inputs(spark, data_dir)


def _country_lines(lines: DataFrame, country: str | None) -> DataFrame:
    return lines.where(F.col("line").startswith(country)) if country else lines


def station_year_all_lines(lines: DataFrame) -> DataFrame:
    """Station-year table counting every record line (flagship statistics)."""
    values = decode.record_values(decode.record_headers(lines))
    return agg.station_year_wide(values).select(*STATION_YEAR_COLUMNS)


def latest_values(lines: DataFrame) -> DataFrame:
    """Per-record values of the current record of each month.  They are taken
    before the records are compared, so two numbers a line are sorted and
    shuffled instead of its readings."""
    values = decode.record_values(decode.record_headers(lines))
    return agg.latest_record_lines(values, payload=["n", "m10"])


def station_year_latest(lines: DataFrame) -> DataFrame:
    """Station-year table counting each month once (its latest delivery)."""
    return agg.station_year_wide(latest_values(lines)).select(*STATION_YEAR_COLUMNS)


def station_year_table(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Flagship: each station's yearly max, min and mean temperature, mean
    daily precipitation and mean snow depth, from every delivered line.
    Overwrites the stored ``station_year`` table in (station_id, year)
    order and returns the stored rows."""
    sy = station_year_all_lines(inputs.dly_lines(spark, data_dir))
    return _store(spark, data_dir, store).write("station_year", sy, order_by=["station_id", "year"])


def national_year_table(
    spark: SparkSession, data_dir: str, country: str = "XQ", store: TableStore | None = None
) -> DataFrame:
    """Yearly national statistics of one country from its station-year rows:
    hottest maximum, coldest minimum, rounded mean of station means.
    Overwrites the stored ``national_year`` table in year order."""
    sy = station_year_all_lines(_country_lines(inputs.dly_lines(spark, data_dir), country))
    nat = agg.national_from_station_year(sy.where(F.col("station_id").startswith(country)))
    return _store(spark, data_dir, store).write("national_year", nat.select(*NATIONAL_COLUMNS), order_by=["year"])


def station_year_from_latest(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Station-year table counting each month once, from its latest
    delivery.  Overwrites the stored ``current_station_year`` table."""
    sy = station_year_latest(inputs.dly_lines(spark, data_dir))
    return _store(spark, data_dir, store).write("current_station_year", sy, order_by=["station_id", "year"])


def national_year_from_latest(
    spark: SparkSession, data_dir: str, country: str = "XQ", store: TableStore | None = None
) -> DataFrame:
    """National yearly statistics from the de-duplicated station-year table.
    Overwrites the stored ``current_national_year`` table."""
    sy = station_year_latest(_country_lines(inputs.dly_lines(spark, data_dir), country))
    nat = agg.national_from_station_year(sy.where(F.col("station_id").startswith(country)))
    return _store(spark, data_dir, store).write("current_national_year", nat.select(*NATIONAL_COLUMNS), order_by=["year"])


def decode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record line as a typed monthly record with readings and flags."""
    return decode.decode_records(inputs.dly_lines(spark, data_dir))


def quarantine_bad_lines(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Non-blank lines that are not records, stored in a side table."""
    bad = decode.quarantine_bad_lines(inputs.dly_lines(spark, data_dir))
    return _store(spark, data_dir, store).write("quarantined_lines", bad)


def latest_records(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """The current archive: latest delivered record per station, month and
    element.  Stored as ``current_records``, replacing the previous one."""
    lines = agg.latest_record_lines(decode.record_headers(inputs.dly_lines(spark, data_dir)))
    keep = ["station_id", "year", "month", "element", "file", "batch_id", "line_no"]
    return _store(spark, data_dir, store).write("current_records", decode.decode_flags(lines, keep))


def monthly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly statistic per station, month and element of current records."""
    return agg.monthly_from_values(latest_values(inputs.dly_lines(spark, data_dir)))


def station_year_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-year statistic for every element, long form."""
    return agg.station_year_long(monthly_stats(spark, data_dir))


def national_year_long(spark: SparkSession, data_dir: str, country: str = "XQ") -> DataFrame:
    """National statistic per year and element, long form."""
    lines = _country_lines(inputs.dly_lines(spark, data_dir), country)
    monthly = agg.monthly_from_values(latest_values(lines))
    return agg.national_year_long(agg.station_year_long(monthly), country)


def duplicate_record_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-year values that change when each month is counted once
    instead of once per delivered line."""
    lines = inputs.dly_lines(spark, data_dir)
    a = station_year_all_lines(lines).alias("a")
    b = station_year_latest(lines).alias("b")
    joined = a.join(b, ["station_id", "year"], "full_outer")
    diffs = F.array(
        *[
            F.when(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")), F.struct(
                F.lit(c).alias("element"), F.col(f"a.{c}").alias("all_lines_value"), F.col(f"b.{c}").alias("latest_value")
            ))
            for c in agg.WIDE
        ]
    )
    return (
        joined.select("station_id", "year", F.explode(F.array_compact(diffs)).alias("d"))
        .select("station_id", "year", "d.element", "d.all_lines_value", "d.latest_value")
    )


def delivery_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-day-elements whose reading differs between delivered lines
    of the same record, with the earliest and latest delivered values."""
    return deliveries.revisions(decode.record_headers(inputs.dly_lines(spark, data_dir)))


def delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery: files, lines, blank and unusable lines, and records that
    are new, repeated or revised."""
    return deliveries.report(inputs.dly_lines(spark, data_dir))
