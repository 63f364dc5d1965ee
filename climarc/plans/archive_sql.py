"""Reference SQL (DuckDB dialect) for the archive jobs, over views named like
the input tables.  Tests run it next to the Spark jobs as an independent
statement of what each job returns."""

# Record lines, decoded day by day: one row per (record line, day 1-31).
RECORD_DAYS = r"""
src AS (
  SELECT file, batch_id, line_no, modified_at, line,
         CASE WHEN suffix(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END AS body
  FROM dly_lines
),
rec AS (
  SELECT file, batch_id, line_no, modified_at, body,
         substr(body, 1, 11) AS station_id,
         TRY_CAST(substr(body, 12, 4) AS INTEGER) AS year,
         TRY_CAST(substr(body, 16, 2) AS INTEGER) AS month,
         substr(body, 18, 4) AS element
  FROM src
  WHERE length(body) >= 21
    AND strpos(substr(body, 1, 11), ' ') = 0
    AND regexp_full_match(substr(body, 12, 6), '[0-9]{6}')
    AND TRY_CAST(substr(body, 16, 2) AS INTEGER) BETWEEN 1 AND 12
    AND strpos(substr(body, 18, 4), ' ') = 0
),
slot AS (
  SELECT r.*, u.d, substr(r.body, 22 + 8 * (u.d - 1), 5) AS t,
         substr(r.body, 27 + 8 * (u.d - 1), 1) AS mf,
         substr(r.body, 28 + 8 * (u.d - 1), 1) AS qf,
         substr(r.body, 29 + 8 * (u.d - 1), 1) AS sf
  FROM rec r, range(1, 32) AS u(d)
),
rday AS (
  SELECT file, batch_id, line_no, modified_at, station_id, year, month, element, d,
         NULLIF(CASE WHEN length(t) = 5 AND regexp_full_match(t, ' *[+-]?[0-9]+ *')
                     THEN TRY_CAST(trim(t) AS INTEGER) END, -9999) AS v,
         NULLIF(NULLIF(mf, ''), ' ') AS mflag,
         NULLIF(NULLIF(qf, ''), ' ') AS qflag,
         NULLIF(NULLIF(sf, ''), ' ') AS sflag
  FROM slot
)"""

# Per record line: number of readings and the monthly value in tenths of the raw unit.
RECORD_VALUES = RECORD_DAYS + r""",
rval AS (
  SELECT file, batch_id, line_no, modified_at, station_id, year, month, element,
         count(v) AS n,
         CASE WHEN element LIKE '%X' THEN 10 * max(v)::BIGINT
              WHEN element LIKE '%N' THEN 10 * min(v)::BIGINT
              ELSE CAST(round_even((10 * sum(v))::DOUBLE / nullif(count(v), 0), 0) AS BIGINT) END AS m10
  FROM rday
  GROUP BY file, batch_id, line_no, modified_at, station_id, year, month, element
)"""

STATION_YEAR_WIDE = r"""
SELECT station_id, year,
       max(CASE WHEN element = 'TMAX' THEN m10 END) / 100 AS tmax,
       min(CASE WHEN element = 'TMIN' THEN m10 END) / 100 AS tmin,
       CAST(round_even(sum(CASE WHEN element = 'TAVG' THEN m10 END)::DOUBLE / (10 * nullif(count(CASE WHEN element = 'TAVG' THEN m10 END), 0)), 0) AS BIGINT) / 10 AS tavg,
       CAST(round_even(sum(CASE WHEN element = 'PRCP' THEN m10 END)::DOUBLE / (10 * nullif(count(CASE WHEN element = 'PRCP' THEN m10 END), 0)), 0) AS BIGINT) / 10 AS prcp,
       CAST(round_even(sum(CASE WHEN element = 'SNWD' THEN m10 END)::DOUBLE / (10 * nullif(count(CASE WHEN element = 'SNWD' THEN m10 END), 0)), 0) AS BIGINT) / 10 AS snwd
FROM {source}
WHERE element IN ('TMAX', 'TMIN', 'TAVG', 'PRCP', 'SNWD')
GROUP BY station_id, year"""

LATEST_VALUES = RECORD_VALUES + r""",
latest AS (
  SELECT * FROM rval
  QUALIFY row_number() OVER (PARTITION BY station_id, year, month, element
                             ORDER BY modified_at DESC, batch_id DESC, line_no DESC, file DESC) = 1
)"""

STATION_YEAR_TABLE_SQL = "WITH" + RECORD_VALUES + STATION_YEAR_WIDE.format(source="rval")

STATION_YEAR_FROM_LATEST_SQL = "WITH" + LATEST_VALUES + STATION_YEAR_WIDE.format(source="latest")


def _national(source: str, country: str = "XQ") -> str:
    mean = "CAST(round_even(sum(CAST(round_even({c} * 10, 0) AS BIGINT))::DOUBLE / nullif(count({c}), 0), 0) AS BIGINT) / 10 AS {c}"
    return f"""
SELECT year, max(tmax) AS tmax, min(tmin) AS tmin,
       {mean.format(c='tavg')}, {mean.format(c='prcp')}, {mean.format(c='snwd')}
FROM {source}
WHERE starts_with(station_id, '{country}')
GROUP BY year"""


NATIONAL_YEAR_TABLE_SQL = "WITH" + RECORD_VALUES + ", sy AS (" + STATION_YEAR_WIDE.format(source="rval") + ")" + _national("sy")

NATIONAL_YEAR_FROM_LATEST_SQL = (
    "WITH" + LATEST_VALUES + ", sy AS (" + STATION_YEAR_WIDE.format(source="latest") + ")" + _national("sy")
)

DECODE_RECORDS_SQL = "WITH" + RECORD_DAYS + r"""
SELECT file, batch_id, line_no, timezone('UTC', modified_at) AS modified_at, station_id, year, month, element,
       list(v ORDER BY d) AS readings, list(mflag ORDER BY d) AS mflags,
       list(qflag ORDER BY d) AS qflags, list(sflag ORDER BY d) AS sflags
FROM rday GROUP BY ALL"""

QUARANTINE_BAD_LINES_SQL = r"""
WITH src AS (
  SELECT file, batch_id, line_no, line,
         CASE WHEN suffix(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END AS body
  FROM dly_lines
), checked AS (
  SELECT file, batch_id, line_no, line,
         CASE WHEN length(body) < 21 THEN 'shorter than the 21-character header'
              WHEN strpos(substr(body, 1, 11), ' ') > 0 THEN 'space in station id'
              WHEN NOT regexp_full_match(substr(body, 12, 6), '[0-9]{6}') THEN 'year or month not digits'
              WHEN NOT (TRY_CAST(substr(body, 16, 2) AS INTEGER) BETWEEN 1 AND 12) THEN 'month outside 1-12'
              WHEN strpos(substr(body, 18, 4), ' ') > 0 THEN 'space in element' END AS reason
  FROM src
  WHERE NOT regexp_full_match(body, ' *')
)
SELECT * FROM checked WHERE reason IS NOT NULL"""

MONTHLY_STATS_SQL = "WITH" + LATEST_VALUES + r"""
SELECT station_id, year, month, element, m10 / 10 AS value, CAST(n AS INTEGER) AS n_days
FROM latest WHERE n > 0"""

_STATION_YEAR_LONG = r"""
SELECT station_id, year, element,
       CASE WHEN element LIKE '%X' THEN max(m10) / 100
            WHEN element LIKE '%N' THEN min(m10) / 100
            ELSE CAST(round_even(sum(m10)::DOUBLE / (10 * count(m10)), 0) AS BIGINT) / 10 END AS value,
       CAST(count(*) AS INTEGER) AS n_months
FROM latest WHERE n > 0
GROUP BY station_id, year, element"""

STATION_YEAR_LONG_SQL = "WITH" + LATEST_VALUES + _STATION_YEAR_LONG

NATIONAL_YEAR_LONG_SQL = "WITH" + LATEST_VALUES + ", syl AS (" + _STATION_YEAR_LONG + r""")
SELECT year, element,
       CASE WHEN element LIKE '%X' THEN max(value)
            WHEN element LIKE '%N' THEN min(value)
            ELSE CAST(round_even(sum(CAST(round_even(value * 10, 0) AS BIGINT))::DOUBLE / count(*), 0) AS BIGINT) / 10 END AS value,
       CAST(count(*) AS INTEGER) AS n_stations
FROM syl WHERE starts_with(station_id, 'XQ')
GROUP BY year, element"""

LATEST_RECORDS_SQL = "WITH" + RECORD_DAYS + r""",
lines AS (
  SELECT file, batch_id, line_no, modified_at, station_id, year, month, element,
         list(v ORDER BY d) AS readings, list(mflag ORDER BY d) AS mflags,
         list(qflag ORDER BY d) AS qflags, list(sflag ORDER BY d) AS sflags
  FROM rday GROUP BY ALL
)
SELECT station_id, year, month, element, file, batch_id, line_no, readings, mflags, qflags, sflags
FROM lines
QUALIFY row_number() OVER (PARTITION BY station_id, year, month, element
                           ORDER BY modified_at DESC, batch_id DESC, line_no DESC, file DESC) = 1"""

DAILY = RECORD_DAYS + r""",
latest AS (
  SELECT file, batch_id, line_no, station_id, year, month, element FROM rec
  QUALIFY row_number() OVER (PARTITION BY station_id, year, month, element
                             ORDER BY modified_at DESC, batch_id DESC, line_no DESC, file DESC) = 1
),
daily AS (
  SELECT r.station_id, make_date(r.year, r.month, r.d) AS obs_date, r.element, r.v AS value,
         r.mflag, r.qflag, r.sflag
  FROM rday r JOIN latest l USING (file, batch_id, line_no, station_id, year, month, element)
  WHERE r.v IS NOT NULL AND r.year >= 1 AND r.d <= day(last_day(make_date(r.year, r.month, 1)))
)"""

DAILY_OBSERVATIONS_SQL = "WITH" + DAILY + " SELECT * FROM daily"
