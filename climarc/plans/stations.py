"""Station-list jobs: loading the list and checking it against the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climarc.operators import decode
from climarc.operators import stations as st
from climarc.sources import inputs
from climarc.sources.tables import TableStore, append_rows


def parsed_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated station rows (no write)."""
    return st.load_stations(inputs.station_lines(spark, data_dir))[0]


def station_list_load(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Parse the station list, quarantine malformed lines and conflicting
    ids, and append the rest to the stored ``stations`` table."""
    store = store or TableStore.for_inputs(spark, data_dir)
    stations, quarantine = st.load_stations(inputs.station_lines(spark, data_dir))
    stored = append_rows(store, "stations", stations.select(*st.STATION_COLUMNS), ["station_id"])
    store.write("station_quarantine", quarantine)
    return stored


def station_list_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids listed more than once with disagreeing coordinates or names."""
    return st.station_list_conflicts(inputs.station_lines(spark, data_dir))


def station_name_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinates by exact name; the greatest id wins a shared name."""
    return st.station_name_lookup(parsed_stations(spark, data_dir))


def duplicate_station_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names carried by more than one listed station."""
    return st.duplicate_station_names(parsed_stations(spark, data_dir))


def unlisted_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations with record lines but no valid station-list entry."""
    headers = decode.record_headers(inputs.dly_lines(spark, data_dir))
    per_station = headers.groupBy("station_id").agg(
        F.count("*").alias("n_lines"), F.min("year").alias("first_year"), F.max("year").alias("last_year")
    )
    return per_station.join(parsed_stations(spark, data_dir), "station_id", "left_anti")


def stations_without_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed stations without a single reading in any delivery."""
    records = decode.record_headers(inputs.dly_lines(spark, data_dir))
    with_data = decode.record_values(records).where(F.col("n") > 0).select("station_id").distinct()
    return parsed_stations(spark, data_dir).join(with_data, "station_id", "left_anti").select("station_id", "name")
