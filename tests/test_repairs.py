"""Hand-worked cases of jobs whose answers are easy to get subtly wrong."""

import pytest

from climarc.operators import climate, feed

STATIONS = "station_id string, latitude double, longitude double, name string"


def test_lateness_ignores_the_session_time_zone(spark):
    rows = spark.sql("select 1 msg_id, 's' station_id, date'2024-03-01' obs_date, 'TMAX' element, 5 value, timestamp'2024-03-09 01:00:00+00:00' received_at")
    for zone in ("UTC", "Asia/Shanghai", "America/Lima"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            assert feed.late_arrivals(rows).first().delay_hours == pytest.approx(169)
            assert feed.station_latency(rows).first().median_hours == pytest.approx(169)
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_ranks_share_and_skip_places(spark):
    rows = [("a", 2000, 3.0), ("b", 2000, 5.0), ("c", 2000, 3.0), ("d", 2000, 1.0), ("e", 2001, 1.0), ("f", 2001, None)]
    got = climate.station_precip_rank(spark.createDataFrame(rows, "station_id string, year int, prcp double"))
    assert {r.station_id: r.prcp_rank for r in got.collect()} == {"b": 1, "a": 2, "c": 2, "d": 4, "e": 1}


def test_return_levels_and_snow_normals(spark):
    daily = spark.sql("""select * from values ('s', date'2000-07-01', 'TMAX', 300, null), ('s', date'2001-07-01', 'TMAX', 320, null), ('s', date'2001-07-02', 'TMAX', 999, 'X'),
        ('t', date'2000-07-01', 'TMAX', 250, null), ('s', date'2000-01-01', 'SNWD', 40, null), ('s', date'2000-01-02', 'SNWD', 0, null) as d(station_id, obs_date, element, value, qflag)""")
    got = {r.station_id: r for r in climate.station_extreme_return_levels(daily).collect()}
    scale = 6**0.5 / 3.141592653589793 * 2**0.5
    assert got["s"].scale == pytest.approx(scale) and got["s"].return_level_20 == pytest.approx(31 - 0.5772156649 * scale + 2.970195249 * scale)
    assert got["t"].n_years == 1 and got["t"].scale is None and got["t"].return_level_20 is None
    monthly = spark.sql("select * from values ('s', 2000, 1, 'SNWD', 20.0D), ('s', 2001, 1, 'SNWD', 10.0D), ('s', 2021, 1, 'SNWD', 90.0D) as m(station_id, year, month, element, value)")
    row = climate.snow_depth_normals(monthly, daily).first()
    assert (row.snow_depth, row.snow_days, row.n_years) == (1.5, 0.5, 2)
