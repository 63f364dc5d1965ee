"""The archive jobs from their real starting point: folders of text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climarc.operators import aggregate as agg
from climarc.operators import stations as st
from climarc.plans import archive
from climarc.sources import text
from climarc.sources.tables import TableStore, append_rows


def results_from_station_files(spark: SparkSession, daily_root: str, stations_root: str, store: TableStore, country: str = "XQ") -> DataFrame:
    """Located yearly statistics per listed station, from station files under
    ``<daily_root>/batch_id=<n>/`` and station lists under ``stations_root``.

    Stores the lines with their origin (``dly_lines``, which the other archive
    jobs read), the station list, and the station-year and national tables."""
    lines = store.write("dly_lines", text.scan_daily_files(spark, daily_root))
    loaded, quarantine = st.load_stations(text.scan_station_files(spark, stations_root))
    stations = append_rows(store, "stations", loaded.select(*st.STATION_COLUMNS), ["station_id"])
    store.write("station_quarantine", quarantine)
    years = store.write("station_year", archive.station_year_all_lines(lines), order_by=["station_id", "year"])
    national = agg.national_from_station_year(years.where(F.col("station_id").startswith(country)))
    store.write("national_year", national.select(*archive.NATIONAL_COLUMNS), order_by=["year"])
    return years.join(stations, "station_id").select(*["station_id", "name", "latitude", "longitude"], *archive.STATION_YEAR_COLUMNS[1:])
