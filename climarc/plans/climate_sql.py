"""Reference SQL (DuckDB dialect) for the climate jobs over the input
tables, built on the daily-observation and monthly-statistic definitions of
``archive_sql``."""

from climarc.plans.archive_sql import DAILY, LATEST_VALUES, STATION_YEAR_WIDE

_D = "WITH" + DAILY

STATION_INVENTORY_SQL = _D + r"""
SELECT station_id, element, min(year(obs_date)) AS first_year, max(year(obs_date)) AS last_year,
       count(*) AS n_days, CAST(count(DISTINCT year(obs_date) * 100 + month(obs_date)) AS INTEGER) AS n_months
FROM daily GROUP BY station_id, element"""

STATION_COVERAGE_SQL = _D + r"""
SELECT station_id, CAST(year(obs_date) AS INTEGER) AS year, element, CAST(count(*) AS INTEGER) AS n_days,
       CASE WHEN (year(obs_date) % 4 = 0 AND year(obs_date) % 100 <> 0) OR year(obs_date) % 400 = 0 THEN 366 ELSE 365 END AS days_in_year,
       count(*) / CASE WHEN (year(obs_date) % 4 = 0 AND year(obs_date) % 100 <> 0) OR year(obs_date) % 400 = 0 THEN 366 ELSE 365 END AS coverage
FROM daily GROUP BY station_id, year(obs_date), element"""

ANNUAL_PRECIPITATION_TOTALS_SQL = _D + r"""
SELECT station_id, CAST(year(obs_date) AS INTEGER) AS year, sum(value) / 10 AS total_mm,
       CAST(count(*) AS INTEGER) AS n_days, CAST(count(*) FILTER (WHERE value >= 10) AS INTEGER) AS wet_days
FROM daily WHERE element = 'PRCP' GROUP BY station_id, year(obs_date)"""

RECORD_EXTREMES_SQL = _D + r"""
, hi AS (SELECT station_id, value, obs_date FROM daily WHERE element = 'TMAX' AND qflag IS NULL
         QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY value DESC, obs_date) = 1),
lo AS (SELECT station_id, value, obs_date FROM daily WHERE element = 'TMIN' AND qflag IS NULL
       QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY value, obs_date) = 1)
SELECT coalesce(hi.station_id, lo.station_id) AS station_id, hi.value / 10 AS max_tmax, hi.obs_date AS max_tmax_date,
       lo.value / 10 AS min_tmin, lo.obs_date AS min_tmin_date
FROM hi FULL OUTER JOIN lo ON hi.station_id = lo.station_id"""

HOTTEST_DAYS_TOP10_SQL = _D + r"""
SELECT CAST(row_number() OVER (ORDER BY value DESC, station_id, obs_date) AS INTEGER) AS hot_rank,
       station_id, obs_date, value / 10 AS tmax
FROM daily WHERE element = 'TMAX' AND qflag IS NULL
ORDER BY value DESC, station_id, obs_date LIMIT 10"""

CLIMATE_DAY_COUNTS_SQL = _D + r"""
SELECT station_id, CAST(year(obs_date) AS INTEGER) AS year,
       CAST(CASE WHEN count(*) FILTER (WHERE element = 'TMAX') > 0 THEN count(*) FILTER (WHERE element = 'TMAX' AND value >= 350) END AS INTEGER) AS hot_days,
       CAST(CASE WHEN count(*) FILTER (WHERE element = 'TMIN') > 0 THEN count(*) FILTER (WHERE element = 'TMIN' AND value < 0) END AS INTEGER) AS frost_days,
       CAST(CASE WHEN count(*) FILTER (WHERE element = 'PRCP') > 0 THEN count(*) FILTER (WHERE element = 'PRCP' AND value >= 10) END AS INTEGER) AS wet_days
FROM daily WHERE element IN ('TMAX', 'TMIN', 'PRCP') GROUP BY station_id, year(obs_date)"""

LONGEST_DRY_SPELL_SQL = _D + r"""
, p AS (SELECT station_id, obs_date, year(obs_date) AS year, value FROM daily WHERE element = 'PRCP'),
dry AS (SELECT *, obs_date - CAST(row_number() OVER (PARTITION BY station_id, year ORDER BY obs_date) AS INTEGER) AS grp
        FROM p WHERE value < 10),
runs AS (SELECT station_id, year, count(*) AS n, min(obs_date) AS start FROM dry GROUP BY station_id, year, grp),
best AS (SELECT station_id, year, n, start FROM runs
         QUALIFY row_number() OVER (PARTITION BY station_id, year ORDER BY n DESC, start) = 1),
years AS (SELECT DISTINCT station_id, year FROM p)
SELECT y.station_id, CAST(y.year AS INTEGER) AS year, CAST(coalesce(b.n, 0) AS INTEGER) AS max_dry_days, b.start AS run_start
FROM years y LEFT JOIN best b USING (station_id, year)"""

HEAT_WAVE_EVENTS_SQL = _D + r"""
, hot AS (SELECT station_id, obs_date, value,
                 obs_date - CAST(row_number() OVER (PARTITION BY station_id ORDER BY obs_date) AS INTEGER) AS grp
          FROM daily WHERE element = 'TMAX' AND qflag IS NULL AND value >= 350)
SELECT station_id, min(obs_date) AS start_date, max(obs_date) AS end_date, CAST(count(*) AS INTEGER) AS n_days,
       max(value) / 10 AS peak_tmax
FROM hot GROUP BY station_id, grp HAVING count(*) >= 3"""

SNOW_SEASON_SQL = _D + r"""
SELECT station_id, CAST(CASE WHEN month(obs_date) >= 7 THEN year(obs_date) ELSE year(obs_date) - 1 END AS INTEGER) AS season_year,
       min(obs_date) AS first_snow_date, max(obs_date) AS last_snow_date, CAST(count(*) AS INTEGER) AS snow_days
FROM daily WHERE element = 'SNWD' AND value > 0 GROUP BY ALL"""

IMPLAUSIBLE_READINGS_SQL = _D + r"""
SELECT station_id, obs_date, element, value, qflag FROM daily
WHERE (element IN ('TMAX', 'TMIN', 'TAVG') AND (value < -600 OR value > 600))
   OR (element IN ('PRCP', 'SNOW', 'SNWD') AND value < 0)"""

QUALITY_FLAG_SUMMARY_SQL = _D + r"""
SELECT station_id, CAST(year(obs_date) AS INTEGER) AS year, element, qflag, CAST(count(*) AS INTEGER) AS n_readings
FROM daily WHERE qflag IS NOT NULL GROUP BY ALL"""

_M = "WITH" + LATEST_VALUES + r""",
monthly AS (SELECT station_id, year, month, element, m10 / 10 AS value, CAST(n AS INTEGER) AS n_days FROM latest WHERE n > 0)"""

CLIMATE_NORMALS_SQL = _M + r"""
SELECT station_id, month, element, avg(value / 10) AS normal, CAST(count(DISTINCT year) AS INTEGER) AS n_years
FROM monthly WHERE element IN ('TMAX', 'TMIN', 'TAVG', 'PRCP', 'SNWD') AND year BETWEEN 1991 AND 2020
GROUP BY station_id, month, element"""

SEASONAL_MEANS_SQL = _M + r"""
SELECT station_id, CAST(CASE WHEN month = 12 THEN year + 1 ELSE year END AS INTEGER) AS season_year,
       CASE WHEN month IN (12, 1, 2) THEN 'DJF' WHEN month IN (3, 4, 5) THEN 'MAM' WHEN month IN (6, 7, 8) THEN 'JJA' ELSE 'SON' END AS season,
       avg(value / 10) AS tavg, CAST(count(*) AS INTEGER) AS n_months
FROM monthly WHERE element = 'TAVG' GROUP BY ALL"""

MONTHLY_NATIONAL_SERIES_SQL = _M + r"""
SELECT year, month, avg(value / 10) AS tavg, CAST(count(DISTINCT station_id) AS INTEGER) AS n_stations
FROM monthly WHERE element = 'TAVG' AND starts_with(station_id, 'XQ') GROUP BY year, month"""

_SY_LATEST = "WITH" + LATEST_VALUES + ", sy AS (" + STATION_YEAR_WIDE.format(source="latest") + ")"

STATION_ANOMALIES_SQL = _SY_LATEST + r"""
, base AS (SELECT station_id, avg(tavg) AS baseline FROM sy WHERE tavg IS NOT NULL AND year BETWEEN 1991 AND 2020 GROUP BY station_id)
SELECT station_id, year, tavg, baseline, tavg - baseline AS anomaly FROM sy JOIN base USING (station_id) WHERE tavg IS NOT NULL"""

STATION_TREND_SLOPES_SQL = _SY_LATEST + r"""
SELECT station_id, 10 * regr_slope(tavg, year) AS slope_per_decade, CAST(count(*) AS INTEGER) AS n_years,
       min(year) AS first_year, max(year) AS last_year
FROM sy WHERE tavg IS NOT NULL GROUP BY station_id HAVING count(*) >= 10"""
