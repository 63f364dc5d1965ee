"""The fixed-width station list.

Characters (not bytes): id 1-11, latitude 13-20, longitude 22-30, elevation
32-37, name 42-71, network flag 73-75, WMO number 81-85.  Only id,
coordinates and the whole name are kept.  Identical lines for an id count
once; an id whose lines disagree on coordinates or name is quarantined
entirely rather than guessed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climarc.functions import records as rec

STATION_COLUMNS = ["station_id", "latitude", "longitude", "name"]


def parse_station_lines(lines: DataFrame) -> DataFrame:
    """Non-blank station-list lines with parsed fields and the first failed
    check in ``reason`` (null for a well-formed line)."""
    body = rec.strip_cr(F.col("line"))
    sid = F.substring(body, 1, 11)
    lat = F.trim(F.substring(body, 13, 8)).try_cast("double")
    lon = F.trim(F.substring(body, 22, 9)).try_cast("double")
    name = F.trim(F.substring(body, 42, 30))
    reason = (
        F.when((F.length(sid) < 11) | (F.instr(sid, " ") > 0), F.lit("bad station id"))
        .when(lat.isNull() | ~lat.between(-90.0, 90.0), F.lit("bad latitude"))
        .when(lon.isNull() | ~lon.between(-180.0, 180.0), F.lit("bad longitude"))
        .when(F.length(name) == 0, F.lit("empty name"))
    )
    return (
        lines.withColumn("body", body)
        .where(~rec.is_blank(F.col("body")))
        .select(
            "file",
            "line_no",
            "line",
            sid.alias("station_id"),
            lat.alias("latitude"),
            lon.alias("longitude"),
            name.alias("name"),
            reason.alias("reason"),
        )
    )


def _versions(parsed: DataFrame) -> DataFrame:
    """Per station id: well-formed line count and distinct versions."""
    good = parsed.where(F.col("reason").isNull())
    version = F.struct("latitude", "longitude", "name")
    return good.groupBy("station_id").agg(
        F.count("*").cast("int").alias("n_lines"),
        F.count_distinct(version).cast("int").alias("n_versions"),
        F.min(version).alias("v"),
    )


def load_stations(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(stations, quarantine).  Stations: one row per id with a single
    agreed version.  Quarantine: malformed lines and the lines of
    conflicting ids, each with a reason."""
    parsed = parse_station_lines(lines)
    versions = _versions(parsed)
    stations = versions.where(F.col("n_versions") == 1).select("station_id", "v.latitude", "v.longitude", "v.name")
    conflicting = versions.where(F.col("n_versions") > 1).select("station_id")
    bad = parsed.where(F.col("reason").isNotNull()).select("file", "line_no", "line", "reason")
    conflict_lines = (
        parsed.where(F.col("reason").isNull())
        .join(conflicting, "station_id", "left_semi")
        .select("file", "line_no", "line", F.lit("conflicting versions of the station id").alias("reason"))
    )
    return stations, bad.unionByName(conflict_lines)


def station_list_conflicts(lines: DataFrame) -> DataFrame:
    return _versions(parse_station_lines(lines)).where(F.col("n_versions") > 1).select("station_id", "n_lines", "n_versions")


def station_name_lookup(stations: DataFrame) -> DataFrame:
    """Per exact name, the station with the greatest id."""
    best = F.max(F.struct("station_id", "longitude", "latitude")).alias("s")
    return stations.groupBy("name").agg(best).select("name", "s.station_id", "s.longitude", "s.latitude")


def duplicate_station_names(stations: DataFrame) -> DataFrame:
    """Names carried by two or more stations.  The id list of a name is
    bounded by the station list, and only shared names are collected."""
    counts = stations.groupBy("name").agg(F.count("*").alias("n"))
    shared = stations.join(counts.where("n > 1"), "name", "left_semi")
    return shared.groupBy("name").agg(
        F.count("*").cast("int").alias("n_stations"), F.sort_array(F.collect_set("station_id")).alias("station_ids")
    )
