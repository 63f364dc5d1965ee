"""The raw input tables, one Parquet dataset each under a data folder.

* ``dly_lines``     -- file, batch_id, line_no, modified_at, line
* ``station_lines`` -- file, line_no, line
* ``obs_feed``      -- msg_id, station_id, obs_date, element, value, flags,
  obs_time, received_at
* ``countries``     -- code, name

Reading through ``spark.read.parquet`` lets Catalyst prune columns and push
filters (for instance ``file LIKE 'XQ%'`` or ``modified_at >= cutoff``) into
the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DLY_LINES_SCHEMA = "file string, batch_id bigint, line_no int, modified_at timestamp, line string"
STATION_LINES_SCHEMA = "file string, line_no int, line string"
OBS_FEED_SCHEMA = (
    "msg_id bigint, station_id string, obs_date date, element string, value int, "
    "mflag string, qflag string, sflag string, obs_time string, received_at timestamp"
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def dly_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered station-file lines; the widest input."""
    return read_input(spark, data_dir, "dly_lines")


def station_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "station_lines")


def obs_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "obs_feed")


def countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "countries")
