"""Reference SQL (DuckDB dialect) for the station-list, feed and chart jobs."""

from climarc.plans.archive_sql import RECORD_VALUES, STATION_YEAR_WIDE

STATIONS = r"""
sl AS (
  SELECT file, line_no, line,
         CASE WHEN suffix(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END AS body
  FROM station_lines
),
sp AS (
  SELECT file, line_no, line, substr(body, 1, 11) AS station_id,
         TRY_CAST(trim(substr(body, 13, 8)) AS DOUBLE) AS latitude,
         TRY_CAST(trim(substr(body, 22, 9)) AS DOUBLE) AS longitude,
         trim(substr(body, 42, 30)) AS name
  FROM sl WHERE NOT regexp_full_match(body, ' *')
),
good AS (
  SELECT * FROM sp
  WHERE length(station_id) = 11 AND strpos(station_id, ' ') = 0
    AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND length(name) > 0
),
ver AS (
  SELECT station_id, CAST(count(*) AS INTEGER) AS n_lines,
         CAST(count(DISTINCT (latitude, longitude, name)) AS INTEGER) AS n_versions,
         min(latitude) AS latitude, min(longitude) AS longitude, min(name) AS name
  FROM good GROUP BY station_id
),
stations AS (SELECT station_id, latitude, longitude, name FROM ver WHERE n_versions = 1)"""

STATION_LIST_LOAD_SQL = "WITH" + STATIONS + " SELECT * FROM stations"

STATION_LIST_CONFLICTS_SQL = "WITH" + STATIONS + " SELECT station_id, n_lines, n_versions FROM ver WHERE n_versions > 1"

STATION_NAME_LOOKUP_SQL = "WITH" + STATIONS + r"""
SELECT name, station_id, longitude, latitude FROM stations
QUALIFY row_number() OVER (PARTITION BY name ORDER BY station_id DESC) = 1"""

DUPLICATE_STATION_NAMES_SQL = "WITH" + STATIONS + r"""
SELECT name, CAST(count(*) AS INTEGER) AS n_stations, list(station_id ORDER BY station_id) AS station_ids
FROM stations GROUP BY name HAVING count(*) > 1"""

UNLISTED_STATIONS_SQL = "WITH" + RECORD_VALUES + "," + STATIONS + r"""
SELECT station_id, count(*) AS n_lines, min(year) AS first_year, max(year) AS last_year
FROM rval WHERE station_id NOT IN (SELECT station_id FROM stations) GROUP BY station_id"""

STATIONS_WITHOUT_DATA_SQL = "WITH" + RECORD_VALUES + "," + STATIONS + r"""
SELECT station_id, name FROM stations
WHERE station_id NOT IN (SELECT station_id FROM rval WHERE n > 0)"""

FEED = STATIONS + r""",
fq AS (
  SELECT f.*, CASE WHEN f.station_id IS NULL THEN 'no_station'
                   WHEN upper(trim(f.element)) NOT IN ('TMAX', 'TMIN', 'TAVG', 'PRCP', 'SNWD') THEN 'unknown_element'
                   WHEN f.station_id NOT IN (SELECT station_id FROM stations) THEN 'unlisted_station' END AS reason
  FROM obs_feed f
),
valid AS (
  SELECT msg_id, station_id, obs_date, upper(trim(element)) AS element, NULLIF(value, -9999) AS value,
         mflag, qflag, sflag, received_at
  FROM fq WHERE reason IS NULL
)"""

FEED_QUARANTINE_SQL = "WITH" + FEED + r"""
SELECT msg_id, station_id, obs_date, element, value, timezone('UTC', received_at) AS received_at, reason
FROM fq WHERE reason IS NOT NULL"""

FEED_LATE_ARRIVALS_SQL = "WITH" + FEED + r"""
SELECT msg_id, station_id, obs_date, element, value, timezone('UTC', received_at) AS received_at,
       (epoch_us(timezone('UTC', received_at)) - epoch_us(CAST(obs_date + 1 AS TIMESTAMP))) / 3.6e9 AS delay_hours
FROM valid WHERE timezone('UTC', received_at) > CAST(obs_date + 8 AS TIMESTAMP)"""

FEED_RESEND_REPORT_SQL = "WITH" + FEED + r"""
SELECT station_id, obs_date, element, CAST(count(*) AS INTEGER) AS n_messages,
       CAST(count(DISTINCT coalesce(CAST(value AS VARCHAR), 'missing')) AS INTEGER) AS n_values,
       timezone('UTC', min(received_at)) AS first_received_at, timezone('UTC', max(received_at)) AS last_received_at
FROM valid GROUP BY station_id, obs_date, element HAVING count(*) >= 2"""

FEED_CURRENT_OBSERVATIONS_SQL = "WITH" + FEED + r"""
SELECT station_id, obs_date, element, value, mflag, qflag, sflag, msg_id, timezone('UTC', received_at) AS received_at,
       CAST(count(*) OVER (PARTITION BY station_id, obs_date, element) AS INTEGER) AS n_messages
FROM valid
QUALIFY row_number() OVER (PARTITION BY station_id, obs_date, element ORDER BY received_at DESC, msg_id DESC) = 1"""

_SY = "WITH" + RECORD_VALUES + ", sy AS (" + STATION_YEAR_WIDE.format(source="rval") + ")," + STATIONS

PRECIPITATION_MAP_SQL = _SY + r"""
, m AS (
  SELECT sy.station_id, s.name, s.longitude, s.latitude,
         CAST(floor(CAST(round_even(sy.prcp * 10, 0) AS BIGINT) * 365 / 10) AS INTEGER) AS annual_mm
  FROM sy JOIN stations s USING (station_id) WHERE sy.year = 2018 AND sy.prcp IS NOT NULL
)
SELECT *, CASE WHEN annual_mm < 300 THEN 1 WHEN annual_mm < 600 THEN 2 WHEN annual_mm < 1200 THEN 3
               WHEN annual_mm < 1600 THEN 4 WHEN annual_mm < 2400 THEN 5 WHEN annual_mm < 3200 THEN 6 ELSE 7 END AS band,
       CASE WHEN annual_mm < 300 THEN '0-300' WHEN annual_mm < 600 THEN '300-600' WHEN annual_mm < 1200 THEN '600-1200'
            WHEN annual_mm < 1600 THEN '1200-1600' WHEN annual_mm < 2400 THEN '1600-2400' WHEN annual_mm < 3200 THEN '2400-3200'
            ELSE '3200+' END AS band_label
FROM m"""

TEMPERATURE_MAPS_SQL = _SY + r"""
, l AS (
  SELECT sy.station_id, s.name, s.longitude, s.latitude, u.metric, u.value
  FROM sy JOIN stations s USING (station_id),
       LATERAL (VALUES ('tavg', sy.tavg, -40, 320, 9), ('tmax', sy.tmax, 0, 400, 8), ('tmin', sy.tmin, -400, 100, 5)) AS u(metric, value, lo, hi, n)
  WHERE sy.year = 2018 AND u.value IS NOT NULL
)
SELECT station_id, name, longitude, latitude, metric, value,
       CAST(CASE WHEN t < lo THEN 0 WHEN t >= hi THEN n + 1 ELSE floor((t - lo) / ((hi - lo) / n)) + 1 END AS INTEGER) AS band
FROM (SELECT l.*, CAST(round_even(value * 10, 0) AS BIGINT) AS t,
             CASE metric WHEN 'tavg' THEN -40 WHEN 'tmax' THEN 0 ELSE -400 END AS lo,
             CASE metric WHEN 'tavg' THEN 320 WHEN 'tmax' THEN 400 ELSE 100 END AS hi,
             CASE metric WHEN 'tavg' THEN 9 WHEN 'tmax' THEN 8 ELSE 5 END AS n FROM l)"""

STATION_PRECIP_RANK_SQL = "WITH" + RECORD_VALUES + ", sy AS (" + STATION_YEAR_WIDE.format(source="rval") + r""")
SELECT year, station_id, prcp, CAST(rank() OVER (PARTITION BY year ORDER BY prcp DESC) AS INTEGER) AS prcp_rank
FROM sy WHERE prcp IS NOT NULL"""

GRID_CELL_CLIMATE_SQL = "WITH" + RECORD_VALUES.replace("FROM rday", "FROM rday") + ", " + r"""latest AS (
  SELECT * FROM rval
  QUALIFY row_number() OVER (PARTITION BY station_id, year, month, element
                             ORDER BY modified_at DESC, batch_id DESC, line_no DESC, file DESC) = 1
), sy AS (""" + STATION_YEAR_WIDE.format(source="latest") + ")," + STATIONS + r"""
SELECT sy.year, CAST(floor(s.latitude) AS INTEGER) AS lat_cell, CAST(floor(s.longitude) AS INTEGER) AS lon_cell,
       avg(sy.tavg) AS tavg_mean, CAST(count(*) AS INTEGER) AS n_stations
FROM sy JOIN stations s USING (station_id) WHERE sy.tavg IS NOT NULL GROUP BY ALL"""

NEAREST_STATION_SQL = "WITH" + STATIONS + r"""
, d AS (
  SELECT a.station_id, b.station_id AS neighbor_id,
         2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(b.latitude - a.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS distance_km
  FROM stations a JOIN stations b ON a.station_id <> b.station_id
)
SELECT station_id, neighbor_id, distance_km FROM d
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY distance_km, neighbor_id) = 1"""

_NATIONAL = "WITH" + RECORD_VALUES + ", sy AS (" + STATION_YEAR_WIDE.format(source="rval") + r"""),
nat AS (
  SELECT year, max(tmax) AS tmax, min(tmin) AS tmin,
         CAST(round_even(sum(CAST(round_even(tavg * 10, 0) AS BIGINT))::DOUBLE / nullif(count(tavg), 0), 0) AS BIGINT) / 10 AS tavg,
         CAST(round_even(sum(CAST(round_even(prcp * 10, 0) AS BIGINT))::DOUBLE / nullif(count(prcp), 0), 0) AS BIGINT) / 10 AS prcp
  FROM sy WHERE starts_with(station_id, 'XQ') GROUP BY year
)"""

TEMPERATURE_TREND_SQL = _NATIONAL + r"""
, r AS (SELECT year, CASE WHEN tmax BETWEEN -60 AND 60 THEN tmax END AS tmax, tmin, tavg FROM nat WHERE year BETWEEN 1951 AND 2018)
SELECT year,
       CASE WHEN tmax IS NULL AND lag(tmax) OVER w IS NOT NULL AND lead(tmax) OVER w IS NOT NULL
            THEN (lag(tmax) OVER w + lead(tmax) OVER w) / 2 ELSE tmax END AS tmax,
       tmin, tavg
FROM r WINDOW w AS (ORDER BY year)"""

PRECIPITATION_TREND_SQL = _NATIONAL + r"""
SELECT year, CAST(round_even(prcp * 10, 0) AS BIGINT) * 365 / 10 AS prcp_mm FROM nat WHERE year BETWEEN 1951 AND 2018"""

NATIONAL_MOVING_AVERAGE_SQL = _NATIONAL + r"""
SELECT year, tavg, avg(tavg) OVER w AS tavg_5y, CAST(count(tavg) OVER w AS INTEGER) AS n_years
FROM nat WINDOW w AS (ORDER BY year RANGE BETWEEN 4 PRECEDING AND CURRENT ROW)"""

PRECIPITATION_BAND_COUNTS_SQL = "WITH m AS (" + PRECIPITATION_MAP_SQL + r"""),
b(band, band_label) AS (VALUES (1, '0-300'), (2, '300-600'), (3, '600-1200'), (4, '1200-1600'), (5, '1600-2400'), (6, '2400-3200'), (7, '3200+'))
SELECT b.band, b.band_label, CAST(count(m.station_id) AS BIGINT) AS n_stations
FROM b LEFT JOIN m ON m.band = b.band GROUP BY b.band, b.band_label"""

COUNTRY_RECORDS_EXTRACT_SQL = r"""
SELECT file, batch_id, line_no, line FROM dly_lines WHERE starts_with(file, 'XQ')"""

COUNTRY_YEAR_TABLE_SQL = "WITH" + RECORD_VALUES + ", sy AS (" + STATION_YEAR_WIDE.format(source="rval") + r""")
SELECT substr(station_id, 1, 2) AS country, c.name AS country_name, year, max(tmax) AS tmax, min(tmin) AS tmin,
       CAST(round_even(sum(CAST(round_even(tavg * 10, 0) AS BIGINT))::DOUBLE / nullif(count(tavg), 0), 0) AS BIGINT) / 10 AS tavg,
       CAST(round_even(sum(CAST(round_even(prcp * 10, 0) AS BIGINT))::DOUBLE / nullif(count(prcp), 0), 0) AS BIGINT) / 10 AS prcp,
       CAST(round_even(sum(CAST(round_even(snwd * 10, 0) AS BIGINT))::DOUBLE / nullif(count(snwd), 0), 0) AS BIGINT) / 10 AS snwd
FROM sy LEFT JOIN countries c ON c.code = substr(station_id, 1, 2)
GROUP BY substr(station_id, 1, 2), c.name, year"""

FEED_STREAM_INGEST_SQL = "WITH" + FEED + r"""
, ontime AS (SELECT * FROM valid WHERE NOT (timezone('UTC', received_at) > CAST(obs_date + 8 AS TIMESTAMP)))
SELECT station_id, obs_date, element, value, mflag, qflag, sflag, msg_id, timezone('UTC', received_at) AS received_at,
       CAST(count(*) OVER (PARTITION BY station_id, obs_date, element) AS INTEGER) AS n_messages
FROM ontime
QUALIFY row_number() OVER (PARTITION BY station_id, obs_date, element ORDER BY received_at DESC, msg_id DESC) = 1"""
